"""Read stage inputs from CSV or Parquet, validate them and cast them to a declared schema."""

from collections import Counter
from collections.abc import Collection, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    FractionalType,
    IntegralType,
    StructField,
    StructType,
)

from reviewlytics import schemas
from reviewlytics.errors import SchemaError
from reviewlytics.functions.parsing import normalize_name, parse_whole_number
from reviewlytics.operators.frames import join_lookup, number_rows
from reviewlytics.sources import csv_files, files
from reviewlytics.sources.parquet_files import read_parquet

# monotonically_increasing_id() stores the row index within a partition in its lower 33 bits.
_ROWS_PER_TASK = 2**33


def normalize_names(names: Iterable[str]) -> list[str]:
    """Normalise column names, raising ``SchemaError`` if the result contains duplicates."""
    normalized = [normalize_name(name) for name in names]
    duplicates = sorted(
        name for name, count in Counter(normalized).items() if name and count > 1
    )
    if duplicates:
        raise SchemaError(f"More than one column is named {', '.join(duplicates)}")
    return normalized


def read_input(
    spark: SparkSession, path: str, schema: StructType, description: str
) -> DataFrame:
    """Read ``path`` with ``schema``, as CSV if it ends in ``.csv`` and as Parquet otherwise.

    CSV columns are matched by normalised name, in any order. Extra columns are dropped.
    """
    if csv_files.is_csv(path):
        return _cast_to_schema(_scan(spark, path, schema, description), schema)
    return read_parquet(spark, path, schema, description)


def read_raw_reviews(spark: SparkSession, path: str) -> DataFrame:
    """Read raw reviews from CSV or Parquet, normalising column names and casting types.

    If ``seq`` is missing, it is generated in order of file name, then row position.
    """
    raw_df = _scan(
        spark, path, schemas.RAW_REVIEWS, "the raw reviews", optional={"seq"}
    )
    if "seq" not in raw_df.columns:
        seq = F.col("_file_no") * _ROWS_PER_TASK + F.col("_position")
        raw_df = _with_file_number(raw_df).withColumn("seq", seq)
    return _cast_to_schema(raw_df, schemas.RAW_REVIEWS)


def read_analyzed_reviews(
    spark: SparkSession, path: str, batch_id: int = 1
) -> DataFrame:
    """Read analysed reviews from CSV or Parquet, normalising column names and casting types.

    If the ``batch_id`` column is missing, it is filled with the ``batch_id`` argument.
    """
    schema = schemas.ANALYZED_REVIEWS
    df = _scan(spark, path, schema, "the analysed reviews", optional={"batch_id"})
    if "batch_id" not in df.columns:
        df = df.withColumn("batch_id", F.lit(batch_id))
    return _cast_to_schema(df, schema)


def read_as_given(
    spark: SparkSession, path: str, required_col: str, description: str
) -> DataFrame:
    """Read all columns of an external file, normalising only the required column's name."""
    df, names = _read_source(spark, path, description)
    schemas.require_columns(names, [required_col], f"{description} at {path}")
    return df.withColumnRenamed(df.columns[names.index(required_col)], required_col)


def _read_source(
    spark: SparkSession, path: str, description: str
) -> tuple[DataFrame, list[str]]:
    """Return the source DataFrame and its normalised column names. CSV is read as strings."""
    files.require(spark, path, description)
    if not csv_files.is_csv(path):
        df = spark.read.parquet(path)
        return df, normalize_names(df.columns)
    header = csv_files.read_header(spark, path)
    names = normalize_names(header)
    string_schema = StructType([StructField(name, schemas.STRING) for name in header])
    return csv_files.read_csv(spark, path, string_schema), names


def _scan(
    spark: SparkSession,
    path: str,
    schema: StructType,
    description: str,
    optional: Collection[str] = (),
) -> DataFrame:
    """Read the source with normalised column names, adding ``_file`` and ``_position``."""
    df, names = _read_source(spark, path, description)
    index_in_partition = F.monotonically_increasing_id().bitwiseAND(_ROWS_PER_TASK - 1)
    position = (
        index_in_partition if csv_files.is_csv(path) else F.col("_metadata.row_index")
    )
    df = df.select("*", "_metadata.file_path", position).toDF(
        *names, "_file", "_position"
    )
    required = [name for name in schema.names if name not in optional]
    schemas.require_columns(names, required, f"{description} at {path}")
    return df


def _with_file_number(df: DataFrame) -> DataFrame:
    """Add ``_file_no`` in natural sort order, zero-padding numbers so part 9 precedes part 10."""
    files_df = files.list_input_files(df).select(
        files.strip_scheme(F.col("uri")).alias("_file")
    )
    padded_path = F.regexp_replace("_file", "[0-9]+", "0" * 20 + "$0")
    sort_keys = [F.regexp_replace(padded_path, "0*([0-9]{20,})", "$1"), "_file"]
    normalized_df = df.withColumn("_file", files.strip_scheme(F.col("_file")))
    return join_lookup(
        normalized_df, number_rows(files_df, sort_keys, "_file_no"), ["_file"]
    )


def _cast_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    dtypes = {field.name: field.dataType for field in df.schema}
    return df.select(
        *(
            _cast_column(F.col(f.name), dtypes[f.name], f.dataType).alias(f.name)
            for f in schema
        )
    )


def _cast_column(
    column: Column, source_type: DataType, target_type: DataType
) -> Column:
    if source_type == target_type:
        return column
    if source_type == schemas.STRING and isinstance(target_type, IntegralType):
        return F.coalesce(column.try_cast(target_type), parse_whole_number(column))
    if isinstance(source_type, FractionalType) and isinstance(
        target_type, IntegralType
    ):
        return F.when(column % 1 == 0, column.try_cast(target_type))
    return column.try_cast(target_type)
