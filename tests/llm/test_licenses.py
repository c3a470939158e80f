import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from reviewlytics.llm import queries
from reviewlytics.llm.license_texts import PHRASES, TEMPLATES
from reviewlytics.llm.licenses import LicenseScanner
from reviewlytics.llm.suffix_automaton import SuffixAutomaton
from tests.llm.corpus import EDGE_CASE_TEXTS, random_text, write_texts
from tests.support import rows

SCANNER = LicenseScanner()
MIT_GRANT = max((text for label, text in TEMPLATES if label == "mit"), key=len).split()


@given(st.lists(st.text("abc", max_size=8), max_size=4), st.text("abcd", max_size=30))
def test_matching_statistics_equal_brute_force(sequences, text):
    automaton = SuffixAutomaton(sequences)
    matches_by_end = {
        end: (length, state)
        for end, length, state in automaton.matching_statistics(text)
    }

    for end in range(1, len(text) + 1):
        match_lengths = [
            n
            for n in range(1, end + 1)
            if any(text[end - n : end] in seq for seq in sequences)
        ]
        length, state = matches_by_end.get(end, (0, None))
        assert length == max(match_lengths, default=0)
        if length:
            candidate_ends = [
                (i, pos)
                for i, seq in enumerate(sequences)
                for pos in range(len(seq) + 1)
            ]
            expected_ends = [
                (i, pos)
                for i, pos in candidate_ends
                if sequences[i][:pos].endswith(text[end - length : end])
            ]
            expected_completed = [
                i for i, seq in enumerate(sequences) if seq and text[:end].endswith(seq)
            ]
            assert sorted(automaton.ends[state]) == expected_ends
            actual_completed = [
                i for i in automaton.completed[state] if len(sequences[i]) <= length
            ]
            assert sorted(actual_completed) == expected_completed


def summarize_license_mentions(text: str | None) -> tuple:
    lowercase_text = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_text)
    mentions = [
        (start, label)
        for start in range(len(words))
        for label, phrase in PHRASES
        if words[start : start + len(phrase.split())] == phrase.split()
    ]
    starts = [start for start, _ in mentions]
    labels = ",".join(sorted({label for _, label in mentions}))
    return (
        len(words),
        len(mentions),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def test_license_mentions_match_brute_force(spark, tmp_path, sample_texts):
    texts = [
        *EDGE_CASE_TEXTS,
        *sample_texts,
        *(text for _, text in TEMPLATES),
        "CC-BY cc_by CC\nBY cc cc by by; MIT License mit licensed, submit license",
        "GNU GNU General Public License Apache License",
        f"{random_text(60_000)} MIT license",
    ]

    findings = rows(queries.license_findings(spark, write_texts(tmp_path, texts)))

    assert [row[1:6] for row in findings] == [
        summarize_license_mentions(text) for text in texts
    ]
    for *_, base_labels, labels, score in findings:
        assert (
            set(base_labels.split(",")) - {""} <= set(labels.split(","))
            and 0 <= score <= 1
        )


@pytest.mark.parametrize(
    ("label", "text"), TEMPLATES, ids=[label for label, _ in TEMPLATES]
)
def test_each_template_matches_only_its_own_license(label, text):
    result = SCANNER.scan(f"{random_text(7)} {text} {random_text(5)}".encode())

    assert result["notices"] == [(label, 7, result["n_words"] - 5, 1.0)]


def test_detects_one_span_per_edited_notice():
    edited_notice = " ".join(
        [*MIT_GRANT[:20], "by Alder Ltd", *MIT_GRANT[21:50], *MIT_GRANT[56:]]
    )

    result = SCANNER.scan(f"{edited_notice} {random_text(30)} {edited_notice}".encode())

    notice_length = (result["n_words"] - 30) // 2
    assert [notice[:3] for notice in result["notices"]] == [
        ("mit", 0, notice_length),
        ("mit", notice_length + 30, 2 * notice_length + 30),
    ]
    assert result["labels"] == ["mit"] and result["n_phrases"] == 0
    assert 0.85 < result["coverage"] < 1


def test_scattered_or_reordered_fragments_are_not_detected_as_notices():
    fragments = [" ".join(MIT_GRANT[start : start + 29]) for start in (0, 29, 58)]

    for text in (
        " ".join(reversed(fragments)),
        f" {random_text(21)} ".join(fragments),
        "under the MIT dome",
    ):
        result = SCANNER.scan(text.encode())
        assert result["labels"] == [] and 0 < result["coverage"] < 0.8


def test_detects_short_template_within_fragment_of_longer_template():
    result = SCANNER.scan(b"Licensed under the Apache License, Version 2.0.")

    assert result["notices"] == [("apache", 1, 5, 1.0)]
