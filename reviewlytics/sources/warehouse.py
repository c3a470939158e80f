"""Bank and review tables stored as Parquet and updated through atomic commits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reviewlytics import schemas
from reviewlytics.errors import ConflictError
from reviewlytics.sources.versioned import Update, VersionedTables

# ``batch_id`` records the batch that loaded a review; it is null for pre-existing rows.
TABLES = {
    "banks": schemas.BANKS,
    "reviews": schemas.struct(schemas.STORED_REVIEWS, batch_id=schemas.LONG),
    "rejects": schemas.REJECTED_REVIEWS,
}

# High-water mark keys, so loads never scan for the maximum id or reuse an id.
LAST_BANK_ID = "last_bank_id"
LAST_REVIEW_ID = "last_review_id"


class Warehouse(VersionedTables):
    """The ``banks``, ``reviews`` and load ``rejects`` tables, all empty at a new location."""

    def __init__(self, spark: SparkSession, location: str, **extra_schemas: StructType):
        super().__init__(spark, location, TABLES | extra_schemas)

    def start_from(
        self, banks: str | None = None, reviews: str | None = None
    ) -> "Warehouse":
        """Initialise from existing Parquet tables, which are read in place and never modified.

        Bank ids referenced only by orphaned reviews count as used, so new banks never reuse them.
        """
        with self.update() as update:
            if update.version:
                raise ConflictError(
                    f"The warehouse at {self.location} is already in use"
                )
            for table, path in {"banks": banks, "reviews": reviews}.items():
                if path:
                    update.adopt(table, path)
            df = update.read("reviews").unionByName(
                update.read("banks"), allowMissingColumns=True
            )
            max_bank_id, max_review_id = df.agg(
                F.max("bank_id"), F.max("review_id")
            ).first()
            update.marks.update(
                {LAST_BANK_ID: max_bank_id or 0, LAST_REVIEW_ID: max_review_id or 0}
            )
        return self


def append_reviews(update: Update, df: DataFrame) -> tuple[DataFrame, int]:
    """Append reviews with newly generated ids and return the written rows and their count.

    ``df`` must already include ``bank_id``. Each partition generates ids in its own range, so
    ids have gaps but need no coordination.
    """
    last_id = update.marks.get(LAST_REVIEW_ID, 0)
    reviews_df = df.withColumn(
        "review_id", F.monotonically_increasing_id() + last_id + 1
    )
    written_df = update.append("reviews", reviews_df)
    row_count, max_id = written_df.agg(F.count("*"), F.max("review_id")).first()
    if row_count:
        update.marks[LAST_REVIEW_ID] = max_id
    return written_df, row_count
