"""Stream analysed reviews into the warehouse."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlytics import schemas
from reviewlytics.functions.numbers import total
from reviewlytics.operators import loading
from reviewlytics.plans.load import register_banks
from reviewlytics.sources.versioned import Update
from reviewlytics.sources.warehouse import Warehouse, append_reviews
from reviewlytics.streaming.job import StreamJob


class LoadStream(StreamJob):
    """Validates rows individually, routing valid ones to ``reviews`` and the rest to ``rejects``.

    Missing banks are registered when the job is created.
    """

    name = "load"
    source_schema = schemas.ANALYZED_REVIEWS

    def __init__(
        self,
        warehouse: Warehouse,
        apps: DataFrame,
        source: str = loading.DEFAULT_SOURCE,
    ):
        super().__init__(warehouse)
        register_banks(warehouse, apps)
        self._apps = apps
        self._source_name = source

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return loading.validate_rows(stream_df, self._apps)

    def apply(self, batch_df: DataFrame, update: Update) -> None:
        accepted_df = loading.accepted_rows(batch_df, self._source_name)
        append_reviews(update, loading.with_bank_id(accepted_df, update.read("banks")))
        update.append("rejects", loading.rejected_rows(batch_df))

    def read(self) -> DataFrame:
        """Summarise loaded and rejected reviews per ``batch_id``."""
        snapshot = self.tables.snapshot()
        loaded_df = snapshot.read("reviews").filter(F.col("batch_id").isNotNull())
        combined_df = loaded_df.select("batch_id", "rating", "review_date").unionByName(
            snapshot.read("rejects").select("batch_id", "reason"),
            allowMissingColumns=True,
        )
        is_loaded = F.col("reason").isNull()
        return combined_df.groupBy("batch_id").agg(
            F.count_if(is_loaded).alias("loaded_count"),
            total(F.col("rating")).alias("rating_sum"),
            F.count_if(is_loaded & F.col("review_date").isNull()).alias(
                "undated_count"
            ),
            F.count("reason").alias("quarantined_count"),
        )
