import hashlib
import random
from collections import Counter
from itertools import groupby

import pytest
from hypothesis import given
from hypothesis import strategies as st

from reviewlytics.llm import queries
from reviewlytics.llm.minimizers import split_by_minimizer
from reviewlytics.llm.repeats import remove_repeats
from reviewlytics.llm.suffix_array import suffix_array
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_text, write_texts
from tests.support import rows

repetitive_chunks_strategy = st.lists(
    st.sampled_from([b"a", b"b", b"ab", b"aab", b"\x00", b"\xff"]), max_size=200
)


def remove_repeats_brute_force(
    texts: list[str | None], width: int
) -> list[tuple[list, bytes]]:
    """Return each text's removed spans and remaining bytes by counting every sliding window."""
    encoded = [(text or "").encode() for text in texts]
    window_counts = Counter(
        data[n : n + width] for data in encoded for n in range(len(data) - width + 1)
    )
    results = []
    for data in encoded:
        mask = bytearray(len(data))
        for start in range(len(data) - width + 1):
            if window_counts[data[start : start + width]] > 1:
                mask[start : start + width] = b"\1" * width
        spans = [
            list(span)
            for is_removed, span in groupby(range(len(data)), mask.__getitem__)
            if is_removed
        ]
        remaining = bytes(
            byte for byte, is_removed in zip(data, mask) if not is_removed
        )
        results.append(([(span[0], span[-1] + 1) for span in spans], remaining))
    return results


@given(repetitive_chunks_strategy.map(b"".join) | st.binary(max_size=300))
def test_suffix_array_matches_naive_sort(text):
    assert suffix_array(text).tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )


def test_suffix_array_handles_long_pathological_inputs():
    fibonacci = [b"b", b"a"]
    while len(fibonacci[-1]) < 4000:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    number_sequence = b" ".join(b"%04d" % n for n in range(1000))

    for text in (
        fibonacci[-1],
        number_sequence,
        number_sequence[::-1],
        b"a" * 3000,
        random_text(400).encode() * 3,
    ):
        assert suffix_array(text).tolist() == sorted(
            range(len(text)), key=lambda n: text[n:]
        )


@given(
    st.lists(repetitive_chunks_strategy.map(b"".join), max_size=4),
    st.integers(1, 20),
    st.integers(0, 10),
)
def test_identical_windows_share_a_minimizer(texts, ngram_size, extra_width):
    width = ngram_size + extra_width
    minimizers = {}
    starts = []
    for text_idx, minimizer, first, end, may_have_duplicates in zip(
        *split_by_minimizer(texts, width, ngram_size)
    ):
        windows = [
            texts[text_idx][start : start + width] for start in range(first, end)
        ]
        starts += [(text_idx, start) for start in range(first, end)]
        assert all(
            minimizers.setdefault(window, minimizer) == minimizer for window in windows
        )
        assert may_have_duplicates or len(set(windows)) == len(windows)

    assert starts == [
        (n, s) for n, text in enumerate(texts) for s in range(len(text) - width + 1)
    ]


def test_repeated_passages_match_brute_force(spark, tmp_path, sample_texts):
    passage = random_text(100, 1, "abcdefgh")
    long_text = random_text(30_000, 2)
    texts = [
        *EDGE_CASE_TEXTS,
        *sample_texts,
        *(f"{sep}{passage[:199]}{sep}{passage[200:400]}{sep}" for sep in "XY"),
        *(f"{prefix}{passage[410:]}{passage[:99]}" for prefix in ("é", "ũ")),
        "short copy",
        "short copy",
        long_text,
        long_text[1000:1150],
        long_text[1150:1300],
        long_text[126_000:132_000],
        "y" * 200,
        "z" * 201,
    ]

    actual = rows(queries.repeated_passages(spark, write_texts(tmp_path, texts)))

    sizes = [len((text or "").encode()) for text in texts]
    assert actual == [
        (
            n,
            sizes[n],
            sizes[n] - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        for n, (spans, remaining) in enumerate(remove_repeats_brute_force(texts, 200))
    ]


@pytest.mark.parametrize(
    ("width", "max_anchor_bytes"), [(16, 2**19), (16, 300), (16, 0), (1, 0)]
)
def test_handles_skewed_minimizers_and_null_or_duplicate_ids(
    spark, width, max_anchor_bytes
):
    rng = random.Random(6)
    texts = ["".join(rng.choices("ab", k=rng.randint(0, 120))) for _ in range(200)]
    texts += [texts[0], texts[1], "ab" * 2000, "aab" * 9 + "c", None]
    ids = [(None, 1)[n % 2] for n in range(len(texts))]

    cleaned = remove_repeats(
        documents(spark, texts, ids), width, max_anchor_bytes
    ).collect()

    actual = [
        (row.text or "", list(map(tuple, row.removed)), bytes(row.kept))
        for row in cleaned
    ]
    expected = [
        (text or "", *result)
        for text, result in zip(texts, remove_repeats_brute_force(texts, width))
    ]
    assert sorted(actual) == sorted(expected)
