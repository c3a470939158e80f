"""DuckDB expression builders shared by the ``*_sql`` modules."""

_NULL_MARKERS = """'', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND',
    '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'"""
_WORD_CHARS = r"\p{L}\p{N}_"
_WHITESPACE_CHARS = r"\p{Z}\x09-\x0d\x1c-\x1f\x{85}"


def null_if_missing(expr: str) -> str:
    """Build an expression that replaces missing-value markers with null."""
    return f"(CASE WHEN {expr} NOT IN ({_NULL_MARKERS}) THEN {expr} END)"


def parse_timestamp(expr: str) -> str:
    """Build an expression that parses a timestamp, yielding null unless it round-trips exactly."""
    parsed = f"try_strptime({expr}, '%Y-%m-%d %H:%M:%S')"
    return f"""(CASE WHEN strftime({parsed}, '%Y-%m-%d %H:%M:%S') = {expr}
        AND year({parsed}) BETWEEN 1 AND 9999 THEN {parsed} END)"""


def normalize_text(expr: str) -> str:
    """Normalize review text. U+0130 is expanded first because DuckDB lowercases per character."""
    lowercased = f"lower(replace(coalesce({expr}, ''), 'İ', 'i' || chr(775)))"
    without_tags_or_urls = f"regexp_replace({lowercased}, '[@#][{_WORD_CHARS}]+|(http|www)[^{_WHITESPACE_CHARS}]+', '', 'g')"
    without_punctuation = f"regexp_replace({without_tags_or_urls}, '[^{_WORD_CHARS}{_WHITESPACE_CHARS}]', '', 'g')"
    return f"trim(regexp_replace({without_punctuation}, '[{_WHITESPACE_CHARS}]+', ' ', 'g'), ' ')"


def mean_to_two_decimals(expr: str) -> str:
    """Build an exact mean aggregate, rounded half away from zero using integer arithmetic."""
    hundredths = (
        f"(200 * abs(sum({expr})) + count({expr})) // nullif(2 * count({expr}), 0)"
    )
    return (
        f"((sign(sum({expr})) * ({hundredths}))::DECIMAL(14,0) * 0.01)::DECIMAL(12,2)"
    )
