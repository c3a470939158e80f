from datetime import datetime
from decimal import Decimal

from reviewlytics.functions import numbers, parsing
from tests.support import evaluate_column_function


def test_only_exact_missing_markers_become_null(spark):
    non_markers = ["none", "na", " N/A", "Null", " "]
    actual = evaluate_column_function(
        spark, parsing.null_if_missing, [*parsing.MISSING_MARKERS, *non_markers]
    )
    assert actual == [None] * len(parsing.MISSING_MARKERS) + non_markers


def test_parse_whole_number_accepts_only_valid_integers(spark):
    valid = {"4": 4, " +4.00 ": 4, "-007": -7, "999999999": 999_999_999}
    invalid = [
        "4.5",
        "4.",
        ".0",
        "1e0",
        "five",
        "٣",
        "4\n",
        "\t4",
        "1234567890",
        "",
        None,
    ]
    actual = evaluate_column_function(
        spark, parsing.parse_whole_number, [*valid, *invalid]
    )
    assert actual == [*valid.values(), *[None] * len(invalid)]


def test_parse_time_requires_valid_timestamp_in_exact_format(spark):
    valid = [
        f"{day} 02:30:59"
        for day in ("2024-02-29", "2024-03-10", "1582-10-10", "0001-01-01")
    ]
    invalid = [
        *(
            "2023-02-29 00:00:00",
            "2024-01-01 24:00:00",
            "2024-01-01 23:59:60",
            "2024-01-01",
        ),
        *("0000-01-01 00:00:00", "2024-1-01 00:00:00", "2024-01-01T00:00:00", None),
        *("2024-01-01 00:00:00\n", "2024-01-01 00:00:00.5", "2024-01-01 00:00:00Z"),
    ]
    actual = evaluate_column_function(spark, parsing.parse_time, valid + invalid)
    assert actual == [*map(datetime.fromisoformat, valid), *[None] * len(invalid)]


def test_rounded_mean_is_exact_and_rounds_half_away_from_zero(spark):
    scale_factor = 10**16
    pairs = [[107, 40], [-107, 40], [107 * scale_factor - 1, 40 * scale_factor], [0, 0]]
    actual = evaluate_column_function(
        spark, lambda p: numbers.rounded_mean(p[0], p[1]), pairs, "array<bigint>"
    )
    assert actual == [Decimal("2.68"), Decimal("-2.68"), Decimal("2.67"), None]


def test_percent_text_matches_python_float_formatting(spark):
    percentages = [
        count / total * 100 for total in (16, 80, 2000) for count in range(total + 1)
    ]
    assert evaluate_column_function(
        spark, numbers.percent_text, percentages, "double"
    ) == [f"{pct:.1f}%" for pct in percentages]


def test_format_percent_rounds_half_to_even(spark):
    pairs = [[1, 2000], [3, 2000], [21, 50], [1, 1]]
    actual = evaluate_column_function(
        spark, lambda p: numbers.format_percent(p[0], p[1]), pairs, "array<bigint>"
    )
    assert actual == ["0.0%", "0.2%", "42.0%", "100.0%"]
