"""Jobs that ingest landed app store records and CSV exports into tables."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlytics import schemas
from reviewlytics.operators import exports, ingest
from reviewlytics.operators.frames import to_local_relation, join_lookup
from reviewlytics.schemas import INT, STRING, TIME
from reviewlytics.sources import files
from reviewlytics.sources.outputs import save
from reviewlytics.sources.parquet_files import (
    first_missing_column,
    with_sentinel_defaults,
)
from reviewlytics.sources.scratch import materialize
from reviewlytics.sources.versioned import Snapshot, VersionedTables

log = logging.getLogger(__name__)

CURRENT_REVIEWS = schemas.struct(
    store_id=STRING,
    app_id=STRING,
    content=STRING,
    score=INT,
    posted_at=TIME,
    first_fetched_at=TIME,
    last_fetched_at=TIME,
)


@dataclass(frozen=True)
class IngestResult:
    """Ingested reviews, review counts per configured bank, and skipped sources."""

    reviews: DataFrame
    per_bank: dict[str, int]
    skipped_sources: list[str]


def ingest_reviews(
    spark: SparkSession,
    sources: Sequence[str],
    apps: DataFrame,
    output: str,
    feed: ingest.Feed = ingest.Feed(),
) -> IngestResult:
    """Ingest landed Parquet records into raw review files, sorted newest first within each bank.

    ``sources`` may list one path per app or a single shared path. Missing sources and files that
    lack a column or cannot be fully read are logged and skipped. Nothing is written if there are
    no reviews. ``output`` is a new directory, written as CSV if its name ends in ``.csv``.
    """
    records, skipped = _read_landed(spark, sources, feed)
    for source, reason in skipped.items():
        log.warning("Skipped %s: %s", source, reason)

    reviews = ingest.collect_reviews(records, apps, feed, keep=("place",))
    counts = (
        apps.select("bank")
        .join(ingest.count_reviews_per_bank(reviews), "bank", "left")
        .fillna(0)
    )
    counts_by_bank = dict(
        sorted(counts.collect(), key=lambda row: (-row.review_count, row.bank))
    )
    log.info("Collected %d reviews: %s", sum(counts_by_bank.values()), counts_by_bank)
    if banks_without_reviews := [
        bank for bank, count in counts_by_bank.items() if not count
    ]:
        log.warning(
            "No reviews were collected for %s", ", ".join(banks_without_reviews)
        )
    if any(counts_by_bank.values()):
        # Adding the row hash ("place") to the sort key lets the range partitioner split skewed dates.
        save(
            reviews.orderBy("bank", F.desc_nulls_last("date"), "place").drop("place"),
            output,
        )
    return IngestResult(reviews.drop("place"), counts_by_bank, list(skipped))


def _read_landed(
    spark: SparkSession, sources: Sequence[str], feed: ingest.Feed
) -> tuple[DataFrame, dict[str, str]]:
    """Return the feed's records from valid files, and a mapping of skipped paths to reasons.

    ``ignoreCorruptFiles`` silently keeps partially read files, so a file is valid only if the
    number of rows read matches the count in its Parquet footer. Records are read once, and only
    the invalid file paths and their reasons are collected to the driver.
    """
    skipped = {
        source: "it is missing" for source in sources if not files.exists(spark, source)
    }
    reader = spark.read.options(ignoreCorruptFiles=True, ignoreMissingFiles=True)
    existing_sources = [source for source in sources if source not in skipped]
    scan = reader.schema(with_sentinel_defaults(schemas.STORE_REVIEWS)).parquet(
        *existing_sources
    )
    path = F.col("_metadata.file_path").alias("path")
    row_hash = F.xxhash64(path, "_metadata.row_index").alias("place")
    record = F.struct(
        "app_id", "lang", "country", "content", "score", "posted_at", row_hash
    )
    missing_column = first_missing_column(schemas.STORE_REVIEWS).alias("absent")
    landed = materialize(
        scan.select(
            path, missing_column, F.when(feed.accepts(), record).alias("record")
        )
    )

    input_files = files.list_input_files(scan).select(F.col("uri").alias("path"))
    expected_counts = scan.groupBy(path).agg(F.count("*").alias("stated"))
    actual_counts = landed.groupBy("path", "absent").agg(
        F.count("*").alias("delivered")
    )
    reason = F.coalesce(
        F.concat(F.lit("it lacks the column "), F.max("absent")),
        F.when(F.sum("delivered") == F.sum("stated"), None).otherwise(
            "it is empty or damaged"
        ),
    )
    invalid_files = to_local_relation(
        input_files.unionByName(expected_counts, allowMissingColumns=True)
        .unionByName(actual_counts, allowMissingColumns=True)
        .groupBy(files.strip_scheme(F.col("path")).alias("file"))
        .agg(
            F.max_by("path", F.col("delivered").isNotNull()).alias("path"),
            reason.alias("reason"),
        )
        .filter(F.col("reason").isNotNull())
    )
    skipped |= {
        unquote(row.path): row.reason for row in sorted(invalid_files.collect())
    }
    valid_rows = join_lookup(landed, invalid_files, ["path"], "left_anti")
    return valid_rows.filter(F.col("record").isNotNull()).select("record.*"), skipped


def import_exports(landed: DataFrame, output: str) -> DataFrame:
    """Save records from valid exports to ``reviews`` and list invalid files in ``unusable``."""
    invalid_exports = exports.audit_exports(landed).filter(
        F.col("status") != exports.STATUS_OK
    )
    unusable = save(
        invalid_exports.drop("record_count"), files.join(output, "unusable")
    )
    for status, count in sorted(unusable.groupBy("status").count().collect()):
        log.warning("Set %d export files aside as %s", count, status)
    return save(exports.read_records(landed), files.join(output, "reviews"))


class CurrentReviews:
    """A merge-on-read table holding the latest version of each app store review.

    A merge appends only the increment's latest records to ``pending``, and readers resolve them
    against ``settled``. The two are compacted once ``pending`` exceeds ``max_pending_share`` of
    ``settled``, so the amortised merge cost scales with the increment rather than the table.
    """

    def __init__(
        self, spark: SparkSession, location: str, max_pending_share: float = 0.5
    ):
        table_schemas = dict.fromkeys(["settled", "pending"], CURRENT_REVIEWS)
        self._tables = VersionedTables(spark, location, table_schemas)
        self._max_pending_share = max_pending_share

    def merge(self, records: DataFrame) -> None:
        """Upsert reviews. Stale and duplicate records do not replace the current version."""
        with self._tables.update() as txn:
            row_counts = txn.marks
            increment = ingest.get_current_reviews(records)
            if not row_counts.get("settled"):
                row_counts.update(
                    settled=txn.replace("settled", increment).count(), pending=0
                )
                return
            row_counts["pending"] += txn.append("pending", increment).count()
            if row_counts["pending"] > row_counts["settled"] * self._max_pending_share:
                row_counts.update(
                    settled=txn.replace(
                        "settled", _resolve_latest_versions(txn)
                    ).count(),
                    pending=0,
                )
                txn.clear("pending")

    def read(self) -> DataFrame:
        """Return the latest record for each ``store_id``."""
        return _resolve_latest_versions(self._tables.snapshot())


def _resolve_latest_versions(snapshot: Snapshot) -> DataFrame:
    base = snapshot.read("settled")
    pending = snapshot.read("pending")
    if not snapshot.marks.get("pending"):
        return base
    matched = base.join(pending, "store_id", "left_semi")
    unmatched = base.join(pending, "store_id", "left_anti")
    return unmatched.unionByName(
        ingest.merge_current_reviews(matched.unionByName(pending))
    )
