"""Read Parquet with an explicit schema."""

from itertools import islice
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from reviewlytics.schemas import DOUBLE, INT, LONG, STRING, TIME, require_columns
from reviewlytics.sources import files

_FEW_FILES = 4
_MIN_SPLIT_BYTES = 4 * 2**20

# SQL literals that never occur in review data, used to mark columns missing from a file.
_MISSING_COLUMN_SENTINELS = {
    STRING: "'this column is absent from its file (5f0c1d7e)'",
    INT: "-2147480533",
    LONG: "-9223372036854770533L",
    DOUBLE: "-1.0533E308D",
    TIME: "TIMESTAMP_NTZ '0001-02-03 04:05:06.070533'",
}


def read_parquet(
    spark: SparkSession, path: str, schema: StructType, description: str
) -> DataFrame:
    """Read a file or folder with ``schema``, raising on missing columns instead of null-filling."""
    files.require(spark, path, description)
    df = spark.read.schema(schema).parquet(path)
    for footer in _read_footers(df, 1):
        file_schema = footer.getFileMetaData().getSchema()
        if not all(map(file_schema.containsField, schema.names)):
            # Partition columns are encoded in folder names, so only partition discovery finds them.
            discovered_cols = map(str.lower, spark.read.parquet(path).columns)
            require_columns(discovered_cols, schema.names, f"{description} at {path}")
            return df.select(*schema.names)
    return df


def with_sentinel_defaults(schema: StructType) -> StructType:
    """Add sentinel defaults to ``schema`` so tasks can distinguish missing columns from nulls."""

    def add_default(field: StructField) -> StructField:
        metadata = {"EXISTS_DEFAULT": _MISSING_COLUMN_SENTINELS[field.dataType]}
        return StructField(field.name, field.dataType, metadata=metadata)

    return StructType(list(map(add_default, schema)))


def first_missing_column(schema: StructType) -> Column:
    """Return the name of the first column missing from each row's source file, or null.

    The data must have been read with a schema from ``with_sentinel_defaults``.
    """
    return F.coalesce(*(F.when(_is_sentinel(field), field.name) for field in schema))


def validated_columns(schema: StructType) -> list[Column]:
    """Return columns that fail the job on evaluation if they are missing from the source file.

    The data must have been read with a schema from ``with_sentinel_defaults``.
    """

    def validate(field: StructField) -> Column:
        message = F.concat(
            "_metadata.file_path", F.lit(f" lacks the column {field.name}")
        )
        return F.when(_is_sentinel(field), F.raise_error(message)).otherwise(
            F.col(field.name)
        )

    return [validate(field).alias(field.name) for field in schema]


def repartition_if_needed(df: DataFrame, key: str) -> DataFrame:
    """Repartition a Parquet scan by the unique ``key`` to parallelise expensive per-row work.

    Only shuffles when there are so few splits or row groups that most cores would be idle.
    """
    footers = _read_footers(df, _FEW_FILES + 1)
    if len(footers) > _FEW_FILES:
        return df
    group_sizes = [
        group.getCompressedSize() for footer in footers for group in footer.getBlocks()
    ]
    num_tasks = min(len(group_sizes), sum(group_sizes) // _MIN_SPLIT_BYTES + 1)
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(num_cores, key) if 2 * num_tasks <= num_cores else df


def _is_sentinel(field: StructField) -> Column:
    return F.col(field.name) == F.expr(_MISSING_COLUMN_SENTINELS[field.dataType])


def _read_footers(df: DataFrame, limit: int) -> list:
    """Read ``ParquetMetadata`` for the first ``limit`` files without fetching the full listing."""
    spark = df.sparkSession
    reader = getattr(spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
    resolved = (
        files.resolve(spark, unquote(uri))
        for uri in islice(df._jdf.inputFiles(), limit)
    )
    return [
        reader.readFooter(fs.getConf(), hadoop_path) for fs, hadoop_path in resolved
    ]
