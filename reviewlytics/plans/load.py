"""Load analysed reviews into the warehouse."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from reviewlytics import schemas
from reviewlytics.operators import loading
from reviewlytics.operators.copies import drop_existing_keys
from reviewlytics.operators.frames import to_local_relation
from reviewlytics.sources.scratch import materialize
from reviewlytics.sources.warehouse import LAST_BANK_ID, Warehouse, append_reviews

log = logging.getLogger(__name__)

# Limit on failed batch IDs kept on the driver and logged; larger sets are materialised as a table.
_FEW_BATCHES = 100


@dataclass(frozen=True)
class LoadResult:
    """Result of a warehouse load.

    Attributes:
        offered: Valid rows from the batches that passed validation.
        inserted: The appended rows, with their IDs, ``batch_id`` and ``bank_name``.
        inserted_count: Number of appended rows.
        failed_batches: The ``batch_id`` of each batch rejected in full because of an invalid row.
    """

    offered: DataFrame
    inserted: DataFrame
    inserted_count: int
    failed_batches: DataFrame


def register_banks(warehouse: Warehouse, apps: DataFrame) -> DataFrame:
    """Insert configured banks that are missing from the bank table, and return the new rows."""
    with warehouse.update() as txn:
        last_id = txn.marks.get(LAST_BANK_ID, 0)
        missing_banks = loading.find_missing_banks(apps, txn.read("banks"))
        new_banks = to_local_relation(loading.assign_bank_ids(missing_banks, last_id))
        if count := len(new_banks.collect()):
            txn.append("banks", new_banks.coalesce(1))
            txn.marks[LAST_BANK_ID] = last_id + count
    log.info("Registered %d new banks", count)
    return new_banks


def validate_batches(
    analyzed: DataFrame,
    apps: DataFrame,
    max_topic_length: int | None = loading.MAX_TOPIC_LENGTH,
) -> tuple[DataFrame, DataFrame]:
    """Return all rows with their rejection reason, if any, and the IDs of failed batches."""
    validated = loading.validate_rows(analyzed, apps, max_topic_length)
    failed_batches = to_local_relation(
        loading.failed_batches(validated).limit(_FEW_BATCHES + 1)
    )
    sample_ids = sorted(row.batch_id for row in failed_batches.collect())
    if len(sample_ids) > _FEW_BATCHES:
        failed_batches = materialize(loading.failed_batches(validated))
    if sample_ids:
        log.warning(
            "Batches with values too big for the table load nothing, such as %s",
            sample_ids,
        )
        validated = loading.mark_rolled_back(validated, failed_batches)
    return validated, failed_batches


def load_reviews(
    warehouse: Warehouse,
    analyzed: DataFrame,
    apps: DataFrame,
    *,
    skip_stored: bool = False,
    keep_rejects: bool = False,
    load_id: str | None = None,
    source: str = loading.DEFAULT_SOURCE,
    max_topic_length: int | None = loading.MAX_TOPIC_LENGTH,
) -> LoadResult:
    """Register missing banks, then append the batches that pass validation in a single commit.

    Args:
        skip_stored: Skip reviews already in the table, matching on ``loading.NATURAL_KEY``.
        keep_rejects: Append rejected rows to the ``rejects`` table.
        load_id: Idempotency key. A load whose ID is already committed inserts no reviews.
        source: The value of the ``source`` column.
        max_topic_length: A longer topic label fails its batch. None disables the limit.
    """
    register_banks(warehouse, apps)
    validated, failed_batches = validate_batches(analyzed, apps, max_topic_length)
    with warehouse.update() as txn:
        valid_rows = loading.with_bank_id(
            loading.accepted_rows(validated, source), txn.read("banks")
        )
        if load_id in txn.marks.get("loads", []):
            log.info("Load %s is already in the review table", load_id)
            schema = schemas.struct(valid_rows.schema, review_id=schemas.LONG)
            return LoadResult(
                valid_rows,
                warehouse.spark.createDataFrame([], schema),
                0,
                failed_batches,
            )

        new_rows = valid_rows
        if skip_stored:
            new_rows = drop_existing_keys(
                valid_rows, txn.read("reviews"), loading.NATURAL_KEY
            )
        inserted, count = append_reviews(txn, new_rows)
        if keep_rejects:
            txn.append("rejects", loading.rejected_rows(validated))
        if load_id:
            txn.marks.setdefault("loads", []).append(load_id)
    log.info("Inserted %d reviews", count)
    return LoadResult(valid_rows, inserted, count, failed_batches)
