"""Word-by-word lookup of review text against a lookup table."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType

from reviewlytics import schemas
from reviewlytics.functions.arrays import bind, nested_literal
from reviewlytics.functions.text import split_tokens
from reviewlytics.operators.frames import join_lookup

# Limits for inlining a table in the query plan: at most 25 MB, typically about 1% of that.
MAX_INLINE_WORDS = 100_000
MAX_INLINE_ENTRY_BYTES = 256

Conversion = Callable[[Column, Column], Column]


class WordLookup:
    """A lookup table that maps each unique ``word`` to an ``entry`` struct.

    A table within the limits above is inlined as a query literal, so the lookup is a projection
    that needs no shuffle. A larger table is joined to the exploded words.
    """

    def __init__(self, table: DataFrame, max_inline_words: int = MAX_INLINE_WORDS):
        self._table = table.select("word", "entry").filter(F.col("word") != "")
        self._buckets = _collect_buckets(self._table, max_inline_words)

    @property
    def is_inline(self) -> bool:
        """Whether the table is small enough to inline in the query plan."""
        return self._buckets is not None

    def map_words(
        self,
        reviews: DataFrame,
        output_col: str,
        convert: Conversion,
        *,
        text: str,
        key: str,
    ) -> DataFrame:
        """Add ``output_col``, an array of ``convert(word, entry)`` for each word, in order.

        Args:
            convert: Receives a null entry for a word that is not in the table.
            text: Name of the normalised text column.
            key: Name of a unique, non-null column to use as the join key.
        """
        words = split_tokens(F.col(text))
        if self.is_inline:
            return reviews.withColumn(output_col, self._convert_inline(words, convert))

        indexed_value = F.struct(
            "position", convert(F.col("word"), F.col("entry")).alias("value")
        )
        exploded = reviews.select(key, F.posexplode(words).alias("position", "word"))
        ordered_values = (
            join_lookup(exploded, self._table, ["word"], "left")
            .groupBy(key)
            .agg(F.sort_array(F.collect_list(indexed_value))["value"].alias(output_col))
        )
        return reviews.join(ordered_values, key, "left").select(
            *reviews.columns, output_col
        )

    def _convert_inline(self, words: Column, convert: Conversion) -> Column:
        def get_entry(buckets: Column, word: Column) -> Column:
            return buckets[F.pmod(F.hash(word), F.lit(len(self._buckets)))][word]

        buckets_type = ArrayType(
            MapType(schemas.STRING, self._table.schema["entry"].dataType)
        )
        return bind(
            nested_literal(self._buckets, buckets_type),
            lambda buckets: F.transform(
                words, lambda w: convert(w, get_entry(buckets, w))
            ),
        )


def _collect_buckets(table: DataFrame, max_words: int) -> list[dict] | None:
    """Collect the table into small hash buckets, since Spark map lookups are linear scans.

    Returns None if the table exceeds the inline limits. Oversized entries are never collected.
    """
    record = F.struct(F.hash("word").alias("hash"), "word", "entry")
    within_limit = F.octet_length(F.to_json(record)) <= MAX_INLINE_ENTRY_BYTES
    rows = [
        row[0] for row in table.select(F.when(within_limit, record)).take(max_words + 1)
    ]
    if len(rows) > max_words or None in rows:
        return None
    buckets: list[dict] = [{} for _ in range(len(rows) // 2 + 1)]
    for word_hash, word, entry in rows:
        buckets[word_hash % len(buckets)][word] = entry.asDict()
    return buckets
