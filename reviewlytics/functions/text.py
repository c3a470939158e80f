"""Normalise and tokenize review text in any script."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from reviewlytics.functions.arrays import bind

# Contents of regex character classes. Java's \w and \s are ASCII-only, and its Unicode variant
# of \w includes combining marks, so both classes are defined explicitly.
WORD_CHARACTERS = r"\p{L}\p{N}_"
SPACE_CHARACTERS = r"\p{Z}\t-\r\x1c-\x1f\x85"

_TAG = rf"[@#][{WORD_CHARACTERS}]+"
_LINK = rf"(?:http|www)[^{SPACE_CHARACTERS}]+"
_SYMBOL = rf"[^{WORD_CHARACTERS}{SPACE_CHARACTERS}]"
_UNUSUAL_SPACE = rf"[\P{{Print}}&&[{SPACE_CHARACTERS}]]"

# The lookahead is only for speed: no alternative starts with a space or a letter other than h or w.
_NOISE = f"(?![abcdefgijklmnopqrstuvxyz ])(?:{_TAG}|{_LINK}|{_SYMBOL})"

_ETHIOPIC_RANGE = r"\x{1200}-\x{139F}"
_LATIN_RANGE = r"\x{0000}-\x{024F}"


def normalize_text(text: Column) -> Column:
    """Lowercase the text, then collapse and trim whitespace. Null becomes an empty string.

    Mentions, hashtags, links, punctuation and emoji are removed without inserting a space, so
    "It's" becomes "its".
    """
    lowered = F.lower(F.coalesce(text, F.lit("")))
    cleaned = F.regexp_replace(
        F.regexp_replace(lowered, _NOISE, ""), _UNUSUAL_SPACE, " "
    )
    return F.trim(F.regexp_replace(cleaned, "  +", " "))


def strip_spaces(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    space = f"[{SPACE_CHARACTERS}]"
    stripped = F.regexp_replace(text, rf"\A{space}++|(?<!{space}){space}++\z", "")
    # The regex is tried at every position, so only run it on text that needs trimming.
    edge_chars = F.concat(F.substring(text, 1, 1), F.substring(text, -1, 1))
    return F.when(edge_chars.rlike(space), stripped).otherwise(text)


def split_tokens(normalized: Column) -> Column:
    """Split normalised text on spaces. Empty text produces a single empty token."""
    return F.split(normalized, " ")


def tokenize(text: Column) -> Column:
    """Extract lowercase tokens (runs of word characters) from raw text."""
    lowered = F.lower(F.coalesce(text, F.lit("")))
    return F.regexp_extract_all(lowered, F.lit(f"[{WORD_CHARACTERS}]+"), 0)


def bigrams(tokens: Column) -> Column:
    """Return each pair of adjacent tokens, joined by a space."""

    def build_bigrams(words: Column) -> Column:
        next_words = F.slice(words, 2, F.size(words))
        return F.transform(
            next_words, lambda word, i: F.concat(words[i], F.lit(" "), word)
        )

    return bind(tokens, build_bigrams)


def unigrams_and_bigrams(tokens: Column) -> Column:
    """Return the tokens followed by their ``bigrams``."""
    return bind(tokens, lambda words: F.concat(words, bigrams(words)))


def dominant_script(text: Column) -> Column:
    """Return the script with the most letters: 'ethiopic', 'latin' or 'other'.

    Ties are broken in that order. Returns 'none' for text without letters.
    """

    def classify_script(letters: Column) -> Column:
        ethiopic_count = F.length(
            F.regexp_replace(letters, f"[^{_ETHIOPIC_RANGE}]+", "")
        )
        latin_count = F.length(F.regexp_replace(letters, f"[^{_LATIN_RANGE}]+", ""))
        other_count = F.length(letters) - ethiopic_count - latin_count
        is_ascii = F.length(letters) == F.octet_length(letters)
        return (
            F.when(letters == "", "none")
            .when(is_ascii, "latin")
            .when(ethiopic_count >= F.greatest(latin_count, other_count), "ethiopic")
            .when(latin_count >= other_count, "latin")
            .otherwise("other")
        )

    return bind(F.regexp_replace(text, r"\P{L}+", ""), classify_script)
