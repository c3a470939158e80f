"""Working space in the shared folder that ``spark.checkpoint.dir`` names."""

import logging
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from reviewlytics.errors import ConfigurationError
from reviewlytics.session import is_local
from reviewlytics.sources import files

log = logging.getLogger(__name__)

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_materialized: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_scope: ContextVar["Scope"] = ContextVar("scratch_scope")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It may be unset only in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(_CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not is_local(spark):
        raise ConfigurationError(
            f"Set {_CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="reviewlytics-"))
    return sc.getCheckpointDir()


def new_output_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder to use as a job's default output location."""
    folder = _unique_path(spark, prefix)
    log.info("The %s output goes to %s", prefix, folder)
    return folder


def materialize(frame: DataFrame, reader: SparkSession | None = None) -> DataFrame:
    """Write ``frame`` to a temporary Parquet table and read it back.

    This truncates lineage, survives executor loss, and gives downstream plans column pruning
    and accurate sizes for join planning. The table is deleted by ``drop_materialized`` or on
    application exit. ``reader`` is the session to read it with, defaulting to that of ``frame``.
    """
    spark = reader or frame.sparkSession
    path = _unique_path(spark, "intermediate")
    frame.write.parquet(path)
    fs, hadoop_path = files.resolve(spark, path)
    fs.deleteOnExit(hadoop_path)
    materialized_df = spark.read.schema(frame.schema).parquet(path)
    _materialized[materialized_df] = path
    if scope := _scope.get(None):
        scope.tables.append(materialized_df)
    return materialized_df


def drop_materialized(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames returned by ``materialize``, ignoring any others."""
    for df in dfs:
        path = _materialized.pop(df, None)
        if path:
            fs, hadoop_path = files.resolve(df.sparkSession, path)
            fs.cancelDeleteOnExit(hadoop_path)
            fs.delete(hadoop_path, True)


class Scope:
    """Tracks the tables materialised within a ``scratch_scope``."""

    def __init__(self) -> None:
        self.tables: list[DataFrame] = []

    def keep(self, *results: object) -> None:
        """Exclude any tracked tables in ``results`` from cleanup when the scope exits."""
        self.tables = [
            df for df in self.tables if all(df is not result for result in results)
        ]


@contextmanager
def scratch_scope() -> Iterator[Scope]:
    """Drop tables materialised in the block on exit, so loops do not accumulate scratch files."""
    scope = Scope()
    token = _scope.set(scope)
    try:
        yield scope
    finally:
        _scope.reset(token)
        drop_materialized(*scope.tables)


def _unique_path(spark: SparkSession, prefix: str) -> str:
    return files.join(
        get_shared_folder(spark), "reviewlytics", f"{prefix}-{uuid4().hex}"
    )
