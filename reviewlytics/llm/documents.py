"""Corpus table readers, and helpers that preserve input columns across an operator."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlytics.operators.frames import evaluate_once, join_skewed
from reviewlytics.schemas import INT, LONG, STRING, require_columns, struct
from reviewlytics.sources import files
from reviewlytics.sources.parquet_files import read_parquet, repartition_if_needed
from reviewlytics.sources.scratch import materialize

TABLES = {
    "documents": struct(
        doc_id=LONG, text=STRING, lang=STRING, source=STRING, n_chars=LONG
    ),
    "labels": struct(doc_id=LONG, quality=INT),
    "benchmark": struct(item_id=LONG, text=STRING),
}

ROW_KEY = ["id_hash", "text_hash"]

_CORPUS_BYTES_PER_FILE = 64 * 2**20
_MIN_FILES = 4


def read_table(spark: SparkSession, directory: str, name: str) -> DataFrame:
    """Read a corpus table from ``<name>.parquet`` in ``directory``."""
    path = files.join(directory, f"{name}.parquet")
    return read_parquet(spark, path, TABLES[name], f"the {name} table")


def read_documents(spark: SparkSession, directory: str) -> DataFrame:
    """Read the documents, repartitioning if the file layout would leave most cores idle."""
    return repartition_if_needed(read_table(spark, directory, "documents"), "doc_id")


def in_fold(n_folds: int, fold: int) -> Column:
    """Test whether the ``doc_id`` string hashes to ``fold`` by CRC-32. Null ids are in no fold."""
    checksum = F.crc32(F.col("doc_id").cast("string").cast("binary"))
    return (checksum % n_folds).eqNullSafe(fold)


def skew_safe_join(
    df: DataFrame,
    derived_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    uses: DataFrame | None = None,
    deal_by: Sequence[str] = (),
) -> DataFrame:
    """Join corpus rows with possibly skewed keys to a table that scales with the corpus.

    If ``derived_df`` fits the session's broadcast threshold, it is broadcast to avoid a shuffle.
    Otherwise, this falls back to ``join_skewed``.
    """
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    if _estimated_bytes(derived_df) <= threshold:
        return df.join(F.broadcast(derived_df), list(keys), how)
    return join_skewed(df, derived_df, keys, how, uses, deal_by)


def _estimated_bytes(df: DataFrame) -> int:
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


class Documents:
    """DataFrame wrapper that aliases input columns by position to avoid name collisions."""

    def __init__(self, df: DataFrame) -> None:
        self._names = {f"given_{i}": name for i, name in enumerate(df.columns)}
        self.rows = df.toDF(*self._names)

    def __getitem__(self, name: str) -> Column:
        """Return the first input column with the given name."""
        return F.col(self._alias(name))

    @property
    def text(self) -> Column:
        """The text column, with nulls replaced by empty strings."""
        return F.coalesce(self["text"].cast("string"), F.lit(""))

    @property
    def utf8(self) -> Column:
        """The text column as UTF-8 bytes; never null."""
        return self.text.cast("binary")

    def keyed(self) -> DataFrame:
        """Add the ``ROW_KEY`` columns. The key is never null and only duplicate rows share it."""
        hashes = (F.xxhash64(self["doc_id"]), F.xxhash64(self.text))
        return self.rows.withColumns(dict(zip(ROW_KEY, hashes)))

    def save(self, derived_df: DataFrame) -> DataFrame:
        """Materialize a shuffled DataFrame derived from these documents.

        If the session has far more shuffle partitions than the corpus needs, repartition first to
        avoid small files, since each file costs a commit and a footer regardless of size.
        """
        target_files = (
            _estimated_bytes(self.rows) // _CORPUS_BYTES_PER_FILE + _MIN_FILES
        )
        partitions = int(
            derived_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        return materialize(
            derived_df.repartition(target_files)
            if 8 * target_files < partitions
            else derived_df
        )

    def without(self, name: str) -> list[Column]:
        """Return all input columns except ``name``."""
        return [F.col(alias) for alias in self._names if alias != self._alias(name)]

    def replace(self, df: DataFrame, name: str, value: Column) -> DataFrame:
        """Return ``df`` with the input column ``name`` replaced by ``value``."""
        return df.withColumn(self._alias(name), value)

    def restore(self, df: DataFrame, /, **results: Column) -> DataFrame:
        """Select the input columns under their original names, followed by ``results``."""
        passthrough = {
            alias: name
            for alias, name in self._names.items()
            if name.lower() not in results
        }
        return df.select(*passthrough, *results.values()).toDF(
            *passthrough.values(), *results
        )

    def extend(self, result: Column) -> DataFrame:
        """Append a struct's fields to the input columns, evaluating the struct once per row."""
        df = evaluate_once(self.rows, "result", result)
        fields = df.schema["result"].dataType.names
        return self.restore(df, **{name: F.col("result")[name] for name in fields})

    def _alias(self, name: str) -> str:
        require_columns(self._names.values(), [name], "the documents")
        return next(
            alias for alias, original in self._names.items() if original == name
        )
