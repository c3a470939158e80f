"""Base class for streaming jobs, providing a file source, checkpoints and exactly-once writes."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from reviewlytics.errors import ConflictError
from reviewlytics.session import is_local
from reviewlytics.sources import files
from reviewlytics.sources.parquet_files import validated_columns, with_sentinel_defaults
from reviewlytics.sources.scratch import materialize, scratch_scope
from reviewlytics.sources.versioned import Update, VersionedTables

MAX_BATCH_BYTES = 64 * 2**30

# State is never evicted, so it must be stored on disk. Explicit session settings take precedence.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """Reads Parquet files as they arrive and applies each micro-batch to the tables exactly once.

    The micro-batch id is committed atomically with its changes, so a batch replayed after a
    restart is skipped if it was already applied. If a file is missing a column the job needs,
    the job fails with the file name before applying the batch.
    """

    name: str
    source_schema: StructType

    def __init__(self, tables: VersionedTables):
        self.tables = tables
        self.spark = tables.spark

    @abstractmethod
    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Define the streaming transformation, which may be stateful and runs in update mode."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, update: Update) -> None:
        """Write one micro-batch of ``transform`` output to the tables."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's result as of the latest committed micro-batch."""

    def start(
        self,
        landing_path: str,
        every: str | None = None,
        max_batch_bytes: int = MAX_BATCH_BYTES,
    ) -> StreamingQuery:
        """Start the query, resuming from its checkpoint.

        ``every`` is a trigger interval such as '1 minute'. If omitted, the query processes all
        available data and stops.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.transform(self._source(landing_path, max_batch_bytes))
            .writeStream.outputMode("update")
            .option(
                "checkpointLocation",
                files.join(self.tables.location, "progress", self.name),
            )
            .foreachBatch(self._commit)
            .trigger(**trigger)
        )
        with _state_defaults(self.spark):
            return writer.start()

    def catch_up(
        self, landing_path: str, max_batch_bytes: int = MAX_BATCH_BYTES
    ) -> DataFrame:
        """Process all files added since the last checkpoint, then stop and return ``read()``."""
        query = self.start(landing_path, max_batch_bytes=max_batch_bytes)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.read()

    def _source(self, landing_path: str, max_batch_bytes: int) -> DataFrame:
        files.require(self.spark, landing_path, "the landing folder")
        if files.is_file(self.spark, landing_path):
            # The file source accepts only folders and globs, so convert a file path to a glob.
            landing_path = f"{landing_path[:-1]}[{landing_path[-1]}]"
        reader = self.spark.readStream.schema(
            with_sentinel_defaults(self.source_schema)
        )
        stream_df = reader.option("maxBytesPerTrigger", max_batch_bytes).parquet(
            landing_path
        )
        return stream_df.select(validated_columns(self.source_schema))

    def _commit(self, batch_df: DataFrame, batch_id: int) -> None:
        metadata_key = f"{self.name}_batch"
        with scratch_scope(), self.tables.update() as update:
            # Replayed batches must also be computed so that Spark updates its state store.
            materialized_df = materialize(batch_df, self.spark)
            last_committed_id = update.marks.get(metadata_key, -1)
            if batch_id < last_committed_id:
                raise ConflictError(
                    f"The progress of '{self.name}' is older than its tables"
                )
            if batch_id > last_committed_id:
                self.apply(materialized_df, update)
                update.marks[metadata_key] = batch_id


@contextmanager
def _state_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply state store defaults, which a query copies from the session on start."""
    defaults = dict(_STATE_SETTINGS)
    if is_local(spark):
        # Each shuffle partition has its own RocksDB instance; Spark's default of 200 is excessive
        # on a single machine.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_keys = defaults.keys() - spark.conf.getAll.keys()
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
