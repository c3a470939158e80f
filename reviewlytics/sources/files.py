"""Small-file I/O and folder listings on any Hadoop-compatible file system.

Used for commit metadata, keyword documents and reports, never for review data.
"""

from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlytics.errors import ConflictError, MissingInputError


def join(folder: str, *segments: str) -> str:
    """Append path segments to a folder path or URI."""
    return "/".join([folder.rstrip("/"), *segments])


def strip_scheme(uri: Column) -> Column:
    """Strip the scheme and leading slashes so URIs compare equal however Spark formats them."""
    return F.regexp_replace(uri, "^[^/]*/+", "")


def list_input_files(df: DataFrame) -> DataFrame:
    """Return the ``uri`` of each input file, reusing the listing from Spark's query planning."""
    spark, jvm = df.sparkSession, df.sparkSession._jvm
    string_encoder = getattr(jvm, "org.apache.spark.sql.Encoders").STRING()
    array_seq = getattr(jvm, "scala.collection.immutable.ArraySeq")
    input_files = array_seq.unsafeWrapArray(df._jdf.inputFiles())
    uris = spark._jsparkSession.createDataset(input_files, string_encoder)
    return DataFrame(uris.toDF(), spark).toDF("uri")


def resolve(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI, so later processes resolve it to the same location."""
    fs, hadoop_path = resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = resolve(spark, path)
    return fs.exists(hadoop_path)


def require(spark: SparkSession, path: str, description: str) -> None:
    """Raise ``MissingInputError`` unless ``path`` exists."""
    if not exists(spark, path):
        raise MissingInputError(f"Cannot find {description} at {path}")


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether an existing path is a file."""
    fs, hadoop_path = resolve(spark, path)
    return fs.getFileStatus(hadoop_path).isFile()


def names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of non-hidden entries, or an empty list if the folder is missing."""
    fs, hadoop_path = resolve(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    entries = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in entries if not name.startswith((".", "_")))


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file as bytes."""
    fs, hadoop_path = resolve(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small file as UTF-8 text."""
    return read_bytes(spark, path).decode("utf-8")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file, creating parent folders and overwriting any existing file."""
    fs, hadoop_path = resolve(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode("utf-8"))
    finally:
        stream.close()


def create_if_absent(spark: SparkSession, path: str) -> bool:
    """Create an empty file if it does not exist, and return whether it was created."""
    fs, hadoop_path = resolve(spark, path)
    return fs.createNewFile(hadoop_path)


def publish_text(spark: SparkSession, folder: str, name: str, text: str) -> None:
    """Atomically create a new file by writing a temporary file and renaming it."""
    temp_path = join(folder, f"_draft-{uuid4().hex}")
    write_text(spark, temp_path, text)
    fs, target_path = resolve(spark, join(folder, name))
    if fs.exists(target_path) or not fs.rename(
        resolve(spark, temp_path)[1], target_path
    ):
        raise ConflictError(
            f"{join(folder, name)} was written by another job in the meantime"
        )
