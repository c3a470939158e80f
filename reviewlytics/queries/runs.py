"""Whole runs, from the raw reviews to the report."""

from pyspark.sql import DataFrame, SparkSession

from reviewlytics.operators import reporting
from reviewlytics.plans.deliveries import add_delivery, summarize_deliveries
from reviewlytics.plans.full_run import FullRun
from reviewlytics.plans.ingest import ingest_reviews
from reviewlytics.queries.reviews import ReviewTables
from reviewlytics.sources import files
from reviewlytics.sources.parquet_files import repartition_if_needed
from reviewlytics.sources.scratch import new_output_folder


def raw_to_report(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full pipeline (clean, score, cluster, load, report) and return findings per bank.

    Each stage saves its output. Reviews are loaded into empty warehouse tables, which are then
    queried for the findings. Only reviews with topic modeling tokens and a bank name are loaded.
    """
    return _get_bank_findings(ReviewTables(spark, folder).new_run().run())


def store_to_report(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the landed store records into a raw CSV and run the full pipeline on it.

    Returns the same schema as ``raw_to_report``. The CSV is sorted newest first, so deduplication
    keeps the latest occurrence of each review.
    """
    tables = ReviewTables(spark, folder)
    raw_path = files.join(new_output_folder(spark, "ingest"), "raw_reviews.csv")
    ingest_result = ingest_reviews(
        spark, [tables.path("store_reviews")], tables["apps"], raw_path
    )
    run = tables.new_run(raw_path)
    if any(ingest_result.per_bank.values()):
        run.run()
    return _get_bank_findings(run)


def resume_stopped_run(spark: SparkSession, folder: str) -> DataFrame:
    """Simulate failure recovery: interrupt a run twice, resume it, and summarize stage outputs.

    The second interruption is the worst case: the load has committed its rows but is not yet
    marked complete. Each restart relies only on state persisted by earlier attempts.
    """
    initial_run = ReviewTables(spark, folder).new_run().run(until="sentiment")

    def restart() -> FullRun:
        return FullRun(spark, initial_run.inputs, initial_run.location)

    restart().run(until="topics").attempt("load")
    restart().run()
    return restart().run().progress()


def extend_finished_run(spark: SparkSession, folder: str) -> DataFrame:
    """Complete a run, load the export files incrementally, and return metrics per bank.

    New reviews are assigned to existing topics without refitting, so reports stay comparable. The
    delivery is loaded twice, each time from persisted state; the second load is a no-op.
    """
    tables = ReviewTables(spark, folder)
    location = tables.new_run().run().location
    for _ in range(2):
        add_delivery(
            FullRun.open(spark, location),
            repartition_if_needed(tables["review_exports"], "file_id"),
        )
    return summarize_deliveries(FullRun.open(spark, location))


def _get_bank_findings(run: FullRun) -> DataFrame:
    snapshot = run.warehouse.snapshot()
    aggregates = reporting.aggregate_reviews(
        snapshot.read("reviews"), "bank_id", "sentiment_label"
    )
    findings = reporting.bank_findings(aggregates, snapshot.read("banks"))
    return findings.drop("positive_pct", "neutral_pct")
