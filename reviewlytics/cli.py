"""The command line: the stages, the whole run, table upkeep, streams and ready-made queries."""

import argparse
import inspect
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from reviewlytics import schemas
from reviewlytics.errors import ConfigurationError, ReviewlyticsError
from reviewlytics.operators.ingest import Feed
from reviewlytics.operators.kmeans import KMeans
from reviewlytics.operators.sentiment import SentimentScorer
from reviewlytics.operators.terms import Tokenizer
from reviewlytics.plans import maintenance, outside, stages
from reviewlytics.plans.deliveries import add_delivery
from reviewlytics.plans.full_run import STAGES, FullRun, RunInputs
from reviewlytics.plans.ingest import import_exports, ingest_reviews
from reviewlytics.plans.load import load_reviews
from reviewlytics.plans.models import load_themes
from reviewlytics.plans.relational_load import load_into_database
from reviewlytics.plans.report import Report
from reviewlytics.queries.catalog import all_queries
from reviewlytics.queries.reviews import ReviewTables
from reviewlytics.session import build_session
from reviewlytics.sources.csv_files import read_exports
from reviewlytics.sources.database import Database
from reviewlytics.sources.inputs import read_analyzed_reviews, read_input
from reviewlytics.sources.outputs import save
from reviewlytics.sources.warehouse import Warehouse
from reviewlytics.streaming import analyzed_reviews, raw_reviews, store_reviews
from reviewlytics.streaming.job import StreamJob

log = logging.getLogger(__name__)

_REQUIRED_OPTIONS = {
    "input": "the reviews to read",
    "output": "a new folder for the result",
    "apps": "the table of bank codes, app ids and bank names",
    "lexicon": "the sentiment lexicon",
    "keywords": "the JSON file to write the themes' keywords to",
    "warehouse": "the folder of the bank and review tables",
    "database": "a JSON file with the JDBC url and further connection properties",
    "load-id": "names this load, so that starting it again adds nothing",
    "tables": "a folder with one <table>.parquet per input table",
    "landing": "the folder in which Parquet files arrive",
    "run": "the folder of a finished run",
    "location": "the folder of the job's tables and progress",
}

_WORD_LIST_OPTIONS = {
    "stop-words": "the words that never describe a theme; by default English ones and bank names",
    "lemmas": "the base forms of nouns; by default words stay as written",
}

_AS_WRITTEN_HELP = (
    "take another tool's uncleaned file, which needs only a review column"
)

_STREAMS = (
    "ingest",
    "clean",
    "daily-sentiment",
    "topic-counts",
    "load",
    "ratings",
    "alerts",
)


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("reviewlytics").setLevel(logging.INFO)
    try:
        options.command(build_session(options.master), options)
    except ReviewlyticsError as error:
        log.error("%s", error)
        return 1
    return 0


def _ingest(spark: SparkSession, options: Namespace) -> None:
    """Collect landed store records into raw review CSV files."""
    feed = Feed(options.lang, options.country, options.score)
    ingest_reviews(spark, options.sources, _apps(spark, options), options.output, feed)


def _import_exports(spark: SparkSession, options: Namespace) -> None:
    """Read a folder of small CSV files with differing headers, setting unusable ones aside."""
    import_exports(read_exports(spark, options.input), options.output)


def _clean(spark: SparkSession, options: Namespace) -> None:
    """Type, deduplicate and normalise raw reviews."""
    stages.run_cleaning(spark, options.input, options.output, options.strict)


def _sentiment(spark: SparkSession, options: Namespace) -> None:
    """Score reviews with a lexicon."""
    if options.as_written:
        outside.score_external_reviews(
            spark, options.input, _scorer(spark, options), options.output
        )
    else:
        paths = options.input, options.lexicon, options.output
        stages.run_sentiment(spark, *paths, legacy=options.legacy)


def _topics(spark: SparkSession, options: Namespace) -> None:
    """Cluster reviews into themes."""
    stage = outside.cluster_as_written if options.as_written else stages.run_topics
    arguments = (
        options.input,
        _tokenizer(spark, options),
        options.output,
        options.keywords,
    )
    stage(spark, *arguments, kmeans=KMeans(k=options.k), model=options.model)


def _load(spark: SparkSession, options: Namespace) -> None:
    """Append analysed reviews to the Parquet bank and review tables."""
    load_reviews(
        Warehouse(spark, options.warehouse),
        read_analyzed_reviews(spark, options.input),
        _apps(spark, options),
        skip_stored=options.skip_stored,
        keep_rejects=True,
        load_id=options.load_id,
    )


def _load_database(spark: SparkSession, options: Namespace) -> None:
    """Load analysed reviews into a relational database."""
    database = Database.from_file(spark, options.database)
    analyzed = read_analyzed_reviews(spark, options.input)
    load_into_database(database, analyzed, _apps(spark, options), options.load_id)


def _report(spark: SparkSession, options: Namespace) -> None:
    """Write the Markdown report and its chart data."""
    if options.database:
        report = Report.from_database(Database.from_file(spark, options.database))
    else:
        tables = Warehouse(spark, options.warehouse).snapshot()
        report = Report.from_reviews(tables.read("reviews"), tables.read("banks"))
    report.publish(options.output)


def _run(spark: SparkSession, options: Namespace) -> None:
    """Go from raw reviews to the report. The same command resumes a run that stopped."""
    paths = (
        options.input,
        options.lexicon,
        options.stop_words,
        options.lemmas,
        options.apps,
    )
    FullRun(spark, RunInputs(*paths), options.output).run(options.until)


def _extend(spark: SparkSession, options: Namespace) -> None:
    """Add a folder of CSV exports to a finished run, under its themes, and report again."""
    add_delivery(FullRun.open(spark, options.run), read_exports(spark, options.input))


def _rescore(spark: SparkSession, options: Namespace) -> None:
    """Update the sentiment of all stored reviews with a lexicon."""
    warehouse = Warehouse(spark, options.warehouse)
    changed = maintenance.rescore_reviews(warehouse, _scorer(spark, options))
    log.info("The sentiment of %d reviews changed", changed.count())


def _relabel(spark: SparkSession, options: Namespace) -> None:
    """Replace the topics of all stored reviews by one new set of themes."""
    warehouse = Warehouse(spark, options.warehouse)
    tokenizer = _tokenizer(spark, options)
    maintenance.relabel_topics(
        warehouse, tokenizer, options.keywords, KMeans(k=options.k)
    )


def _compact(spark: SparkSession, options: Namespace) -> None:
    """Rewrite the many small files that frequent loads leave as fewer, larger ones."""
    Warehouse(spark, options.warehouse).compact()


def _delete_retired(spark: SparkSession, options: Namespace) -> None:
    """Delete the banks that are no longer configured, with their reviews."""
    maintenance.delete_retired_banks(
        Warehouse(spark, options.warehouse), _apps(spark, options)
    )


def _remove_repeats(spark: SparkSession, options: Namespace) -> None:
    """Remove the copies that repeated loads left in the review table."""
    maintenance.deduplicate_stored_reviews(Warehouse(spark, options.warehouse))


def _stream(spark: SparkSession, options: Namespace) -> None:
    """Keep a table current from a landing folder, going on from the saved progress."""
    job = _build_stream_job(ReviewTables(spark, options.tables), options)
    job.start(options.landing, options.every).awaitTermination()


def _build_stream_job(tables: ReviewTables, options: Namespace) -> StreamJob:
    place = tables.spark, options.location
    match options.job:
        case "ingest":
            return store_reviews.IngestStream(*place, tables["apps"])
        case "clean":
            return raw_reviews.CleanStream(*place)
        case "daily-sentiment":
            return raw_reviews.DailySentimentStream(*place, tables.scorer())
        case "load":
            return analyzed_reviews.LoadStream(Warehouse(*place), tables["apps"])
        case "ratings":
            return store_reviews.CurrentRatingsStream(*place)
        case "alerts":
            return store_reviews.LowRatingAlertStream(*place)
        case "topic-counts" if options.model:
            themes = load_themes(tables.spark, options.model)
            return store_reviews.TopicCountStream(*place, tables.tokenizer(), themes)
    raise ConfigurationError(f"The stream {options.job} needs --model")


def _query(spark: SparkSession, options: Namespace) -> None:
    """Run one of the ready-made analyses over a folder of tables."""
    result = all_queries()[options.name](spark, options.tables)
    if options.output:
        save(result, options.output)
    else:
        result.show(truncate=60)


def _apps(spark: SparkSession, options: Namespace) -> DataFrame:
    return read_input(spark, options.apps, schemas.APPS, "the app configuration")


def _scorer(spark: SparkSession, options: Namespace) -> SentimentScorer:
    lexicon = read_input(
        spark, options.lexicon, schemas.SENTIMENT_LEXICON, "the sentiment lexicon"
    )
    return SentimentScorer(lexicon)


def _tokenizer(spark: SparkSession, options: Namespace) -> Tokenizer:
    return stages.read_tokenizer(
        spark, options.stop_words, options.lemmas, options.apps
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="reviewlytics",
        description="Analyse app-store reviews. Paths that end in .csv are CSV, others Parquet.",
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names it"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(command: Callable, *required: str) -> argparse.ArgumentParser:
        added = commands.add_parser(
            command.__name__.strip("_").replace("_", "-"),
            help=command.__doc__,
            description=command.__doc__,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        added.set_defaults(command=command)
        for name in required:
            added.add_argument(f"--{name}", required=True, help=_REQUIRED_OPTIONS[name])
        return added

    ingest = add(_ingest, "apps", "output")
    ingest.add_argument(
        "sources", nargs="+", help="Parquet files or folders of store records"
    )
    ingest.add_argument(
        "--lang", default=Feed.lang, help="the language that was fetched"
    )
    ingest.add_argument(
        "--country", default=Feed.country, help="the country that was fetched"
    )
    ingest.add_argument(
        "--score", type=int, help="take only reviews with this many stars"
    )

    add(_import_exports, "input", "output")

    clean = add(_clean, "input", "output")
    clean.add_argument(
        "--strict", action="store_true", help="fail on a rating such as 4.5"
    )

    sentiment = add(_sentiment, "input", "lexicon", "output")
    wording = sentiment.add_mutually_exclusive_group()
    wording.add_argument(
        "--legacy", action="store_true", help="score empty reviews as 'nan'"
    )
    wording.add_argument("--as-written", action="store_true", help=_AS_WRITTEN_HELP)

    topics = add(_topics, "input", "output", "keywords")
    topics.add_argument("--as-written", action="store_true", help=_AS_WRITTEN_HELP)
    topics.add_argument(
        "--model", help="a new folder to save the vocabulary and centroids in"
    )

    load = add(_load, "input", "apps", "warehouse")
    load.add_argument("--load-id", help=_REQUIRED_OPTIONS["load-id"])
    load.add_argument(
        "--skip-stored", action="store_true", help="leave out known reviews"
    )

    add(_load_database, "input", "apps", "database", "load-id")

    origin = add(_report, "output").add_mutually_exclusive_group(required=True)
    for name in ("warehouse", "database"):
        origin.add_argument(f"--{name}", help=_REQUIRED_OPTIONS[name])

    run = add(_run, "input", "lexicon", "apps", "output")
    run.add_argument(
        "--until", choices=STAGES, default=STAGES[-1], help="the last stage to run"
    )

    add(_extend, "run", "input")
    add(_rescore, "warehouse", "lexicon")
    relabel = add(_relabel, "warehouse", "keywords")
    add(_compact, "warehouse")
    add(_delete_retired, "warehouse", "apps")
    add(_remove_repeats, "warehouse")

    for fitting in (topics, relabel):
        fitting.add_argument(
            "-k", type=int, default=KMeans.k, help="the number of themes"
        )
        fitting.add_argument(
            "--apps", help="the banks whose names are stop words by default"
        )
    for tokenizing in (topics, relabel, run):
        for name, meaning in _WORD_LIST_OPTIONS.items():
            tokenizing.add_argument(f"--{name}", help=meaning)

    stream = add(_stream, "landing", "location", "tables")
    stream.add_argument("job", choices=_STREAMS)
    stream.add_argument(
        "--every", help="such as '1 minute'; without it, stop once caught up"
    )
    stream.add_argument("--model", help="the saved themes, for topic-counts")

    query = add(_query, "tables")
    query.add_argument(
        "name", choices=all_queries(), metavar="NAME", help="one of those below"
    )
    query.add_argument(
        "--output", help="a new folder for the result; else its start is printed"
    )
    query.epilog = "\n".join(
        f"{name}\n    {inspect.getdoc(function).splitlines()[0]}"
        for name, function in all_queries().items()
    )
    return parser
