import random
import re
from functools import partial
from itertools import combinations

import pytest

from reviewlytics.llm import decontamination
from reviewlytics.llm.decontamination import (
    SpacedSeeds,
    drop_contaminated,
    mark_contaminated,
)
from reviewlytics.operators.frames import join_lookup
from tests.llm.corpus import EDGE_CASE_TEXTS, column, documents, random_text
from tests.support import rows, table

ITEMS_SCHEMA = "item_id long, text string"


def matched_words(text: str, items: list[str]) -> list[int]:
    """Find matched word positions by brute force, checking every window of every alignment."""
    words = re.findall(r"\w+", text.lower())
    matched_positions = set()
    for item_words in (item.split() for item in items if len(item.split()) >= 7):
        for offset in range(-len(item_words), len(words)):
            aligned_matches = [
                i
                for i, word in enumerate(item_words, offset)
                if 0 <= i < len(words) and words[i] == word
            ]
            for start in aligned_matches:
                window_matches = [i for i in aligned_matches if start <= i < start + 13]
                matched_positions.update(
                    window_matches
                    if len(window_matches) >= min(11, len(item_words))
                    else []
                )
    return sorted(matched_positions)


@pytest.mark.parametrize("is_large", [False, True], ids=["broadcast", "shuffled"])
def test_overlaps_match_brute_force(spark, monkeypatch, is_large):
    rng = random.Random(3)
    items = [
        " ".join(rng.choices("ab", k=size)) for size in (3, 6, 7, 9, 11, 12, 13, 30)
    ]
    texts = [
        " ".join(rng.choices("abc", [6, 6, 1], k=rng.randint(0, 40)))
        for _ in range(300)
    ]
    if is_large:
        monkeypatch.setattr(decontamination, "_MAX_FILTER_WORDS", 1)
        monkeypatch.setattr(
            decontamination, "join_lookup", partial(join_lookup, max_broadcast_bytes=0)
        )

    marked_df = mark_contaminated(
        documents(spark, texts), table(spark, ITEMS_SCHEMA, enumerate(items))
    )

    expected = [matched_words(text, items) for text in texts]
    assert column(marked_df, "matched_words") == expected
    assert 50 < sum(map(bool, expected)) < 250


def test_detects_overlap_with_two_substitutions_but_not_three(spark):
    item_words = random_text(13).split()
    substitutions = [*combinations(range(13), 2), *combinations(range(13), 3)]
    passages = (
        ", ".join(
            "zz" if i in positions else word.upper()
            for i, word in enumerate(item_words)
        )
        for positions in substitutions
    )
    docs = documents(
        spark,
        [f"{random_text(5, 1)} {passage}\n{random_text(5, 2)}" for passage in passages],
    )

    marked_df = mark_contaminated(
        docs, table(spark, ITEMS_SCHEMA, [(7, " ".join(item_words))])
    )

    assert column(marked_df, "item_ids") == [
        [7] if len(positions) == 2 else [] for positions in substitutions
    ]


def test_handles_edge_cases_in_documents_and_benchmark(spark):
    item = random_text(20, 1)
    null_id_item = random_text(20, 2)
    item_halves = [" ".join(item.split()[:10]), " ".join(item.split()[10:])]
    clean_texts = [*EDGE_CASE_TEXTS, *item_halves]
    contaminated_texts = [f"{random_text(60_000)} {item}", null_id_item, item, item]
    doc_ids = [0] * len(clean_texts) + [0, 1, None, None]
    docs = documents(spark, clean_texts + contaminated_texts, doc_ids).coalesce(1)
    benchmark_df = table(
        spark,
        ITEMS_SCHEMA,
        [(5, item), (5, item), (9, item), (None, null_id_item), (1, None), (2, "")],
    )

    contaminated_df = mark_contaminated(docs, benchmark_df).filter("contaminated")

    assert rows(contaminated_df, "doc_id", "item_ids") == [
        (None, [5]),
        (None, [5]),
        (0, [5]),
        (1, []),
    ]
    assert rows(drop_contaminated(docs, benchmark_df), "text") == rows(
        documents(spark, clean_texts), "text"
    )
    assert drop_contaminated(docs, benchmark_df.limit(0)).count() == len(doc_ids)


@pytest.mark.parametrize("masks", [("1111111",), ("101",), ("0111",), ("1" * 14,), ()])
def test_rejects_masks_that_could_miss_an_overlap(masks):
    with pytest.raises(ValueError, match="(?i)mask"):
        SpacedSeeds(masks)
