"""All stages from the raw reviews to the report, in a run that can be stopped and resumed.

Below the run's location::

    clean/<attempt>/  sentiment/<attempt>/  topics/<attempt>/    saved reviews
    clean/<attempt>-keys/  topics/<attempt>-model/               for adding later deliveries
    topic_keywords.json   warehouse/   report/
    journal/<stage>-<attempt>.json                               one per finished stage

Every attempt at a stage writes to a folder of its own, and later stages read only the folder
that the journal names. What a stopped attempt left behind is therefore never used.
"""

import json
import logging
from dataclasses import asdict, dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlytics import schemas
from reviewlytics.errors import (
    ConfigurationError,
    EmptyTableError,
    MissingInputError,
    StageError,
)
from reviewlytics.functions.numbers import total
from reviewlytics.operators import cleaning
from reviewlytics.operators.frames import union_all
from reviewlytics.operators.loading import MAX_TOPIC_LENGTH
from reviewlytics.plans import stages
from reviewlytics.plans.load import load_reviews
from reviewlytics.plans.report import Report
from reviewlytics.schemas import BINARY, LONG, struct
from reviewlytics.session import run_concurrently
from reviewlytics.sources import files
from reviewlytics.sources.inputs import (
    read_analyzed_reviews,
    read_input,
    read_raw_reviews,
)
from reviewlytics.sources.outputs import save
from reviewlytics.sources.scratch import scratch_scope
from reviewlytics.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

STAGES = ("clean", "sentiment", "topics", "load", "report")

_STAGE_SCHEMAS = {
    "clean": schemas.CLEAN_REVIEWS,
    "sentiment": schemas.SCORED_REVIEWS,
    "topics": schemas.THEMED_REVIEWS,
}
_DEDUP_KEY_SCHEMA = struct(copy_key=BINARY)
_DELIVERY_TABLES = {
    "delivered_keys": _DEDUP_KEY_SCHEMA,
    "delivered_counts": struct(
        batch_id=LONG, bank_id=LONG, added_count=LONG, unknown_count=LONG
    ),
}


@dataclass(frozen=True)
class RunInputs:
    """Input paths for a run, each CSV or Parquet. See ``stages.read_tokenizer``."""

    raw_reviews: str
    sentiment_lexicon: str
    stop_words: str | None
    lemmas: str | None
    apps: str


class FullRun:
    """A pipeline run at one location. All state is stored in files, so any process can resume it."""

    def __init__(self, spark: SparkSession, inputs: RunInputs, location: str):
        self.spark = spark
        self.inputs = inputs
        self.location = location
        self.warehouse = Warehouse(
            spark, files.join(location, "warehouse"), **_DELIVERY_TABLES
        )
        self._journal = files.join(location, "journal")

    @classmethod
    def open(cls, spark: SparkSession, location: str) -> "FullRun":
        """Open an existing run, using the inputs recorded in its journal."""
        journal_dir = files.join(location, "journal")
        for name in files.names(spark, journal_dir):
            record = json.loads(files.read_text(spark, files.join(journal_dir, name)))
            return cls(spark, RunInputs(**record["inputs"]), location)
        raise MissingInputError(f"There is no run at {location}")

    def run(self, until: str = STAGES[-1]) -> "FullRun":
        """Run the stages up to and including ``until``, skipping completed ones."""
        for stage in STAGES[: STAGES.index(until) + 1]:
            if self._records(stage):
                log.info("Stage '%s' is already finished", stage)
                continue
            record = {"inputs": asdict(self.inputs), **self.attempt(stage)}
            name = f"{stage}-{record['attempt']}.json"
            files.publish_text(
                self.spark, self._journal, name, json.dumps(record, indent=1)
            )
        return self

    def attempt(self, stage: str) -> dict:
        """Run one stage without marking it complete in the journal. Safe to retry."""
        handlers = (self._clean, self._score, self._cluster, self._load, self._report)
        handler = handlers[STAGES.index(stage)]
        attempt_id = uuid4().hex
        try:
            with scratch_scope():
                metrics = handler(files.join(self.location, stage, attempt_id))
        except Exception as error:
            raise StageError(
                f"Stage '{stage}' failed, so the run stops here: {error}"
            ) from error
        return {"attempt": attempt_id, "figures": metrics}

    def require(self, stage: str) -> dict:
        """Return a stage's journal record, or raise ``MissingInputError`` if it is incomplete."""
        records = self._records(stage)
        if not records:
            raise MissingInputError(
                f"Stage '{stage}' has not finished at {self.location}"
            )
        return records[0]

    def output(self, stage: str) -> str:
        """Return the output directory of a completed analysis stage."""
        return files.join(self.location, stage, self.require(stage)["attempt"])

    def model(self) -> str:
        """Return the directory containing the topic model's vocabulary, centroids and labels."""
        return f"{self.output('topics')}-model"

    def copy_keys(self) -> DataFrame:
        """Return the deduplication key (``copy_key``) of every raw row, including dropped rows."""
        return self.spark.read.schema(_DEDUP_KEY_SCHEMA).parquet(
            f"{self.output('clean')}-keys"
        )

    def saved(self, stage: str) -> DataFrame:
        """Read the reviews saved by a stage. Empty for an incomplete analysis stage."""
        if stage == "load":
            return self.warehouse.read("reviews")
        paths = [self.output(stage)] if self._records(stage) else []
        return self.spark.read.schema(_STAGE_SCHEMAS[stage]).parquet(*paths)

    def progress(self) -> DataFrame:
        """Return the row count, rating sum and completion count per stage that saves reviews."""
        summaries = [
            self.saved(stage).agg(
                F.lit(stage).alias("stage"),
                F.count("*").alias("row_count"),
                total(F.col("rating")).alias("rating_sum"),
                F.lit(len(self._records(stage))).alias("completions"),
            )
            for stage in (*_STAGE_SCHEMAS, "load")
        ]
        return union_all(summaries)

    def _records(self, stage: str) -> list[dict]:
        names = [
            n
            for n in files.names(self.spark, self._journal)
            if n.startswith(f"{stage}-")
        ]
        paths = (files.join(self._journal, name) for name in names)
        records = [json.loads(files.read_text(self.spark, path)) for path in paths]
        if any(record["inputs"] != asdict(self.inputs) for record in records):
            raise ConfigurationError(
                f"The run at {self.location} was started with other inputs"
            )
        return records

    def _clean(self, output: str) -> dict:
        spark = self.spark
        raw_path = self.inputs.raw_reviews

        def save_dedup_keys() -> None:
            parsed = cleaning.parse_reviews(read_raw_reviews(spark, raw_path))
            save(
                parsed.select(cleaning.dedup_key().alias("copy_key")), f"{output}-keys"
            )

        result, _ = run_concurrently(
            spark, lambda: stages.run_cleaning(spark, raw_path, output), save_dedup_keys
        )
        return result.figures

    def _score(self, output: str) -> dict:
        lexicon_path = self.inputs.sentiment_lexicon
        return stages.run_sentiment(
            self.spark, self.output("clean"), lexicon_path, output
        ).figures

    def _cluster(self, output: str) -> dict:
        inputs = self.inputs
        scored_path = self.output("sentiment")
        tokenizer = stages.read_tokenizer(
            self.spark, inputs.stop_words, inputs.lemmas, inputs.apps
        )
        output_paths = output, files.join(self.location, "topic_keywords.json")
        result = stages.run_topics(
            self.spark, scored_path, tokenizer, *output_paths, model=f"{output}-model"
        )
        return result.figures

    def _load(self, _output: str) -> dict:
        topics_record = self.require("topics")
        if (max_length := topics_record["figures"]["longest_label"]) > MAX_TOPIC_LENGTH:
            log.warning(
                "A topic label of %d characters is stored whole, over the limit",
                max_length,
            )
        analyzed = read_analyzed_reviews(self.spark, self.output("topics"))
        apps = read_input(
            self.spark, self.inputs.apps, schemas.APPS, "the app configuration"
        )
        result = load_reviews(
            self.warehouse,
            analyzed,
            apps,
            load_id=topics_record["attempt"],
            max_topic_length=None,
        )
        return {"inserted": result.inserted_count}

    def _report(self, _output: str) -> dict:
        snapshot = self.warehouse.snapshot()
        report = Report.from_reviews(snapshot.read("reviews"), snapshot.read("banks"))
        try:
            report.publish(files.join(self.location, "report"))
        except EmptyTableError as error:
            log.warning("No report was written. %s", error)
            return {"published": False}
        return {"published": True}
