"""A folder of input tables, each a Parquet file or folder named ``<table>.parquet``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from reviewlytics.schemas import INPUT_TABLES
from reviewlytics.sources import files
from reviewlytics.sources.parquet_files import read_parquet


@dataclass(frozen=True)
class Tables:
    """Reads input tables by name with their declared schemas, e.g. ``tables["banks"]``."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the path of the named table."""
        return files.join(self.folder, f"{name}.parquet")

    def __getitem__(self, name: str) -> DataFrame:
        return read_parquet(
            self.spark, self.path(name), INPUT_TABLES[name], f"the {name} table"
        )
