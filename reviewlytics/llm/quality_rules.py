"""Quality rules: a table of thresholds, compiled into one projection of built-in functions."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlytics.functions.arrays import bind
from reviewlytics.llm.documents import Documents


class QualityRule(NamedTuple):
    """A document passes if ``measure``, divided by ``per`` if given, lies within the bounds."""

    name: str
    measure: str
    per: str | None
    at_least: float | None
    at_most: float | None


RULES = (
    QualityRule("length", "n_words", None, 50, None),
    QualityRule("repeated_words", "n_repeat_words", "n_words", None, 0.5),
    QualityRule("word_length", "word_chars", "n_words", 3, 12),
    QualityRule("symbols", "n_symbols", "n_words", None, 0.1),
    QualityRule("capitals", "n_capitals", "word_chars", None, 0.3),
    QualityRule("lettered_words", "n_lettered_words", "n_words", 0.8, None),
    QualityRule("stop_words", "n_stop_words", "n_words", 0.02, None),
    QualityRule("repeated_lines", "n_dup_lines", "n_lines", None, 0.4),
    QualityRule("bullet_lines", "n_bullet_lines", "n_lines", None, 0.9),
    QualityRule("ellipsis_lines", "n_ellipsis_lines", "n_lines", None, 0.3),
)

# Common function words in English, German, French and Spanish, one language per line.
STOP_WORDS = """
    the be to of and a in that have it for with is was on as
    der die das und den von zu mit sich des auf für ist nicht ein
    le la les de un une et en du que qui dans pour pas est
    el los las y del se por con no una su para es al lo
""".split()

_WORD = r"[^\x20\x09-\x0D]+"
_WINDOW_WORDS = 3


def apply_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Add quality metrics, ``failed_rules`` (rule names) and ``kept`` (true if no rule failed).

    Words are delimited by ASCII whitespace, and blank lines are ignored. The metrics are:

    - ``n_words``, ``word_chars`` (code points in words), ``n_stop_words``, ``n_lettered_words``.
    - ``n_repeat_words``: words covered by a word trigram that occurs more than once in the text.
    - ``n_symbols`` (any of ``#*$%&|<>``), ``n_capitals``.
    - ``n_lines``, ``n_dup_lines`` (duplicates of an earlier line), ``n_bullet_lines``,
      ``n_ellipsis_lines``.

    Bounds are inclusive, and a ratio with a zero denominator passes. All metrics are 0 for a null
    or empty text, so it fails only the length rule. Rows are evaluated independently, including
    duplicates, in O(n log n) time and without a shuffle. Other columns pass through unless an
    output column has the same name.
    """
    documents = Documents(docs)
    text = documents.text
    words = F.regexp_extract_all(text, F.lit(_WORD), 0)
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD))
    metric_names: list[str] = []

    def compute_metrics(tokenized: Column) -> Column:
        metrics = _quality_metrics(
            text, tokenized["words"], tokenized["lines"], stop_words
        )
        metric_names.extend(metrics)
        return F.struct(
            *(value.cast("long").alias(name) for name, value in metrics.items())
        )

    def evaluate_rules(metrics: Column) -> Column:
        rule_results = F.array(
            *(F.when(_fails_rule(rule, metrics), rule.name) for rule in rules)
        )
        failed_rules = F.array_compact(rule_results.cast("array<string>"))
        return F.struct(
            *(metrics[name].alias(name) for name in metric_names),
            failed_rules.alias("failed_rules"),
            (F.size(failed_rules) == 0).alias("kept"),
        )

    tokenized = F.struct(words.alias("words"), lines.alias("lines"))
    return documents.extend(bind(bind(tokenized, compute_metrics), evaluate_rules))


def _fails_rule(rule: QualityRule, metrics: Column) -> Column:
    value = metrics[rule.measure]
    if rule.per:
        value = F.try_divide(value, metrics[rule.per])
    return (value < F.lit(rule.at_least)) | (value > F.lit(rule.at_most))


def _quality_metrics(
    text: Column, words: Column, lines: Column, stop_words: Sequence[str]
) -> dict[str, Column]:
    def count_matches(pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern))

    def count_matching_lines(pattern: str) -> Column:
        return F.size(F.filter(lines, lambda line: line.rlike(pattern)))

    case_fns = (str.lower, str.capitalize, str.upper)
    stop_word_variants = sorted(
        {case_fn(word) for word in stop_words for case_fn in case_fns}
    )
    return {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_stop_words": F.size(
            F.filter(words, lambda word: word.isin(stop_word_variants))
        ),
        "n_lettered_words": count_matches(r"\p{L}[^\x20\x09-\x0D]*"),
        "n_repeat_words": _count_repeated_words(words),
        "n_symbols": count_matches(r"[#*$%&|<>]"),
        "n_capitals": count_matches(r"\p{Lu}"),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_bullet_lines": count_matching_lines(r"\A\s*[-*•‣◦]\s"),
        "n_ellipsis_lines": count_matching_lines(r"(\.\.\.|…)\s*+\z"),
    }


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams, found by sorting and comparing neighbours."""
    ngram_count = F.greatest(F.size(words) - (_WINDOW_WORDS - 1), F.lit(0))

    def build_ngram(_word: Column, start: Column) -> Column:
        ngram = F.concat_ws(
            " ", *(words[start + offset] for offset in range(_WINDOW_WORDS))
        )
        return F.struct(ngram.alias("words"), start.alias("start"))

    def find_repeated_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            before, after = (
                F.get(sorted_ngrams, index + offset)["words"] for offset in (-1, 1)
            )
            return (entry["words"] == before) | (entry["words"] == after)

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        def count_new_words(start: Column, index: Column) -> Column:
            return F.least(start - F.get(starts, index - 1), F.lit(_WINDOW_WORDS))

        return F.aggregate(
            F.transform(starts, count_new_words), F.lit(0), lambda acc, n: acc + n
        )

    ngrams = F.sort_array(F.transform(F.slice(words, 1, ngram_count), build_ngram))
    return bind(bind(ngrams, find_repeated_starts), count_covered_words)
