"""Write job output as CSV or Parquet."""

from pyspark.sql import DataFrame

from reviewlytics.errors import ConflictError
from reviewlytics.sources import csv_files, files


def save(frame: DataFrame, folder: str) -> DataFrame:
    """Write ``frame`` to a new folder and read it back. Existing folders are never overwritten.

    The format is CSV if the folder name ends in ``.csv`` and Parquet otherwise.
    """
    spark = frame.sparkSession
    if files.exists(spark, folder):
        raise ConflictError(
            f"{folder} already exists; name a new folder for the result"
        )
    if csv_files.is_csv(folder):
        csv_files.write_csv(frame, folder)
        return csv_files.read_csv(spark, folder, frame.schema)
    frame.write.parquet(folder)
    return spark.read.schema(frame.schema).parquet(folder)
