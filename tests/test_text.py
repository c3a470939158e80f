import re
import sys
import unicodedata
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from reviewlytics.functions.arrays import value_counts
from reviewlytics.functions.text import (
    dominant_script,
    normalize_text,
    tokenize,
    unigrams_and_bigrams,
)
from tests.support import evaluate_column_function

FRAGMENTS = [
    *"ahwZ9_@#'.İΣß²é\u0301ጥ።👍𝔘 \t\n\x1c\x85\xa0\u2028\u200b",
    "http",
    "www",
    "  ",
]


def normalize_in_python(text: str) -> str:
    segments = re.split(r"[@#]\w+|(?:http|www)\S+", text.lower())
    valid_chars = (
        c for c in "".join(segments) if c.isalnum() or c.isspace() or c == "_"
    )
    return " ".join("".join(valid_chars).split())


def test_normalize_text_examples(spark):
    cases = {
        "Awww!! It's @x OK": "a its ok",
        "see http://example.invalid/a?b=1, #great www": "see www",
        "ጥሩ መተግበሪያ። GOOD_1": "ጥሩ መተግበሪያ good_1",
        "ΟΔΟΣ İ e\u0301 ²½": "οδος i e ²½",
        "a\xa0\x1c - b\r\n": "a b",
        "👍 !": "",
        None: "",
    }
    assert evaluate_column_function(spark, normalize_text, cases) == list(
        cases.values()
    )


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=100, max_size=100
    )
)
def test_normalize_and_tokenize_match_python_reference(spark, texts):
    assert evaluate_column_function(spark, normalize_text, texts) == [
        normalize_in_python(t) for t in texts
    ]
    assert evaluate_column_function(spark, tokenize, texts) == [
        re.findall(r"\w+", t.lower()) for t in texts
    ]


def test_normalize_matches_python_for_all_unicode_3_2_characters(spark):
    characters = map(chr, range(sys.maxunicode + 1))
    assigned_chars = [
        c
        for c in characters
        if unicodedata.ucd_3_2_0.category(c) not in ("Cn", "Co", "Cs")
    ]
    texts = [
        "x".join(assigned_chars[start : start + 100])
        for start in range(0, len(assigned_chars), 100)
    ]

    assert evaluate_column_function(spark, normalize_text, texts) == [
        normalize_in_python(t) for t in texts
    ]


def test_dominant_script_uses_letter_count_and_breaks_ties_by_priority(spark):
    cases = {
        "ab ጥሩ": "ethiopic",
        "abc ጥሩ": "latin",
        "é ت": "latin",
        "تط a": "other",
        "1_²": "none",
    }
    assert evaluate_column_function(spark, dominant_script, cases) == list(
        cases.values()
    )


def test_counts_unigrams_and_overlapping_bigrams(spark):
    token_lists = [[], ["a"], ["b", "a", "a", "a"], ["x", "y"] * 20_000]

    actual = evaluate_column_function(
        spark,
        lambda t: value_counts(unigrams_and_bigrams(t)),
        token_lists,
        "array<string>",
    )

    for counts, tokens in zip(actual, token_lists):
        assert dict(counts) == Counter(
            [*tokens, *map(" ".join, zip(tokens, tokens[1:]))]
        )
