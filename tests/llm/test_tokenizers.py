"""Test token counting, encoding and decoding against the reference tokenizer libraries."""

import hashlib
import json
import random
from functools import cache
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from reviewlytics.errors import ConfigurationError, MissingInputError
from reviewlytics.llm import bpe, queries
from reviewlytics.llm.backtracking import BacktrackingEncoder
from reviewlytics.llm.queries import PIECE_MODEL, WORD_TOKENIZER
from reviewlytics.llm.token_counts import load_counter
from reviewlytics.llm.tokenizer_files import tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    column,
    documents,
    random_text,
    write_texts,
)
from tests.support import rows, table

BYTE_TOKENIZER = "byte_bpe_50k.json"

TOKENIZER_EDGE_CASES = [
    *EDGE_CASE_TEXTS,
    "<s> a</s><unk><0x41> ▁▁b ▁",
    "a<|endoftext|>b <|startoftext|><|endoftext|> <|ENDOFTEXT|> </w> x</w>",
    "It's I'LL they'd've !'s ''t 3.14 \x7f",
    " " * 70 + "indented\n\n\r\n" + " " * 17,
    random_text(3000).replace(" ", ""),
    "=" * 501 + "a" * 333,
]

FRAGMENTS = [*"aaeeth  '\n▁é1.", "the", "ing", "<|endoftext|>", "́", "Σ", "漢", "'s"]
texts_strategy = st.lists(
    st.lists(
        st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8"), max_size=80
    ).map("".join),
    min_size=1,
)


def read_tokenizer_bytes(name: str) -> bytes:
    return Path(tokenizer_path(name).removeprefix("file://")).read_bytes()


def to_binary_array(texts) -> pa.Array:
    return pa.array([(text or "").encode() for text in texts], pa.binary())


@cache
def counters():
    model = read_tokenizer_bytes(PIECE_MODEL)
    return load_counter(model), SentencePieceProcessor(model_proto=model)


@cache
def codecs(name: str):
    return bpe.Codec(read_tokenizer_bytes(name)), Tokenizer.from_buffer(
        read_tokenizer_bytes(name)
    )


def assert_token_counts_match(texts) -> None:
    counter, reference = counters()
    assert counter.count(to_binary_array(texts)).to_pylist() == [
        len(reference.encode(t or "")) for t in texts
    ]


def reference_round_trip(name: str, text: str | None) -> dict:
    reference = codecs(name)[1]
    ids = reference.encode(text or "", add_special_tokens=False).ids
    return {
        "token_ids": ids,
        "decoded": reference.decode(ids, skip_special_tokens=False),
    }


def assert_round_trip_matches(name: str, texts) -> None:
    actual = codecs(name)[0].round_trip(to_binary_array(texts)).to_pylist()
    assert actual == [reference_round_trip(name, text) for text in texts]


@settings(deadline=None)
@given(texts_strategy)
def test_matches_reference_on_arbitrary_text(texts):
    assert_token_counts_match(texts)
    assert_round_trip_matches(WORD_TOKENIZER, texts)
    assert_round_trip_matches(BYTE_TOKENIZER, texts)


def test_matches_reference_on_first_two_unicode_planes():
    characters = [chr(n) for n in range(0x20000) if not 0xD800 <= n < 0xE000]
    texts = [
        "a".join(characters[start : start + 20])
        for start in range(0, len(characters), 20)
    ]

    assert_token_counts_match(texts)
    assert_round_trip_matches(WORD_TOKENIZER, texts)


def test_matches_reference_on_all_fast_path_character_pairs():
    assert_round_trip_matches(
        WORD_TOKENIZER, [char.join(bpe._PLAIN) for char in bpe._PLAIN]
    )


def test_whole_word_tokens_match_single_token_encodings():
    counter, reference = counters()
    words = [
        piece for piece in counter.pieces if piece.startswith("▁") and len(piece) > 1
    ]

    single_token_words = {
        word for word in words if reference.encode(word[1:], out_type=str) == [word]
    }

    assert (
        set(counter.whole.to_pylist()).intersection(words)
        == single_token_words
        != set()
    )


def test_merges_only_distinct_out_of_vocabulary_words(monkeypatch):
    counter, merged_words = counters()[0], []
    original_merge = counter.merge
    monkeypatch.setattr(
        counter,
        "merge",
        lambda w: merged_words.extend(w.to_pylist()) or original_merge(w),
    )

    assert_token_counts_match(["the zorblat of the zorblat"])

    assert merged_words == ["▁zorblat"]


@pytest.mark.parametrize("seed", range(40))
def test_backtracking_matches_naive_bpe_on_random_merge_tables(seed):
    rng = random.Random(seed)
    vocab = {"a": 0, "b": 1}
    merges = []
    while len(merges) < 14:
        left, right = rng.choices(
            list(vocab), [len(token) ** -2 for token in vocab], k=2
        )
        if left + right not in vocab:
            vocab[left + right] = len(vocab)
            merges.append((left, right))
    encoder = BacktrackingEncoder(vocab, merges)

    for size in range(60):
        parts = rng.choices("ab", [3, 1], k=size)
        while candidates := [
            (merges.index(p), n) for n, p in enumerate(pairwise(parts)) if p in merges
        ]:
            index = min(candidates)[1]
            parts[index : index + 2] = [parts[index] + parts[index + 1]]
        assert encoder.encode("".join(parts)) == [vocab[part] for part in parts]


def test_queries_match_reference_tokenizers(spark, tmp_path, sample_texts):
    texts = [
        *TOKENIZER_EDGE_CASES,
        *sample_texts,
        random_text(60_000),
        "a " * 4095 + "a",
        "a " * 4096 + "a",
    ]
    data_dir = write_texts(tmp_path, texts)
    reference = counters()[1]

    def get_expected_counts(text: str) -> tuple:
        return (
            len(text.encode()),
            len(reference.encode(text)),
            len(reference.encode(text)) > 4096,
        )

    def summarize_round_trip(token_ids: list[int], decoded: str) -> tuple:
        parts = " ".join(map(str, token_ids)), decoded
        return len(token_ids), *(
            hashlib.sha256(part.encode()).hexdigest() for part in parts
        )

    counts = rows(queries.document_token_counts(spark, data_dir))
    assert counts == [
        (n, *get_expected_counts(text or "")) for n, text in enumerate(texts)
    ]
    assert [row[2:] for row in counts[-2:]] == [(4096, False), (4097, True)]
    expected = [
        (n, *summarize_round_trip(**reference_round_trip(WORD_TOKENIZER, text)))
        for n, text in enumerate(texts)
    ]
    assert rows(queries.bpe_round_trip(spark, data_dir)) == expected


def test_byte_level_round_trip_is_lossless(spark):
    path = tokenizer_path(BYTE_TOKENIZER)

    decoded_df = bpe.decode(
        bpe.encode(documents(spark, TOKENIZER_EDGE_CASES).coalesce(1), path), path
    )

    assert column(decoded_df, "decoded") == [
        text or "" for text in TOKENIZER_EDGE_CASES
    ]


def test_decode_skips_null_and_unknown_token_ids(spark):
    token_id_lists = [None, [], [-1, 320, None, 10**10, 321]]
    encoded_df = table(
        spark, "doc_id long, token_ids array<long>", enumerate(token_id_lists)
    ).coalesce(1)

    decoded_df = bpe.decode(encoded_df, tokenizer_path(WORD_TOKENIZER))

    assert column(decoded_df, "decoded") == ["", "", "a</w> b</w>"]


def test_unsupported_or_missing_tokenizer_raises(spark, tmp_path, monkeypatch):
    config = json.loads(read_tokenizer_bytes(WORD_TOKENIZER))
    docs = documents(spark, ["a"])
    config["model"]["dropout"] = 0.1
    (tmp_path / "random.json").write_text(json.dumps(config))

    with pytest.raises(ConfigurationError, match="dropout"):
        bpe.encode(docs, str(tmp_path / "random.json"))
    with pytest.raises(MissingInputError):
        bpe.encode(docs, str(tmp_path / "absent.json"))
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ConfigurationError, match="TOKENIZER_DIR"):
        tokenizer_path(WORD_TOKENIZER)
