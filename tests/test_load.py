"""Tests for loading and maintaining the Parquet bank and review tables."""

import json

import pytest
from pyspark.sql import functions as F

from reviewlytics import schemas
from reviewlytics.errors import SchemaError
from reviewlytics.operators import loading
from reviewlytics.plans import load, maintenance
from reviewlytics.queries.reviews import ReviewTables
from reviewlytics.queries.shared_sql import normalize_text
from reviewlytics.queries.warehouse_sql import REPORT_TOTALS
from reviewlytics.sources import files
from reviewlytics.sources.inputs import read_analyzed_reviews
from reviewlytics.sources.warehouse import Warehouse
from tests import dense
from tests.support import Stopped, assert_matches_sql, rows, stop, table

STORED_COLUMNS = schemas.STORED_REVIEWS.names


@pytest.fixture
def tables(spark, awkward_tables) -> ReviewTables:
    return ReviewTables(spark, awkward_tables)


def test_load_preserves_existing_rows_and_inserts_or_rejects_each_new_row(tables):
    warehouse = tables.warehouse()
    analyzed_df = tables["analyzed_reviews"]
    rows_before = rows(tables["stored_reviews"])

    result = load.load_reviews(
        warehouse, analyzed_df, tables["apps"], keep_rejects=True
    )

    rows_after = rows(warehouse.read("reviews"), *STORED_COLUMNS)
    assert rows_after[: len(rows_before)] == rows_before
    assert (
        len({row[0] for row in rows_after}) == len(rows_before) + result.inserted_count
    )
    assert (
        result.inserted_count + warehouse.read("rejects").count() == analyzed_df.count()
    )
    assert rows(result.failed_batches) == [(3,), (4,), (5,), (6,)]
    banks = set(rows(warehouse.read("banks"), "bank_id", "bank_name"))
    assert set(rows(result.inserted, "bank_id", "bank_name")) <= banks


def test_register_banks_skips_orphaned_bank_ids_and_is_idempotent(tables):
    warehouse = tables.warehouse()

    new_banks_df = load.register_banks(warehouse, tables["apps"])
    version = warehouse.version

    assert rows(new_banks_df) == [
        (12, "Alder Bank ", "E"),
        (13, "Narra Bank", "NA"),
        (14, "alder bank", "b"),
    ]
    assert load.register_banks(warehouse, tables["apps"]).isEmpty()
    assert warehouse.version == version


def test_load_is_idempotent_only_for_same_load_id(spark, tables, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    load_args = warehouse, tables["analyzed_reviews"], tables["apps"]

    inserted_counts = [
        load.load_reviews(*load_args, load_id=load_id).inserted_count
        for load_id in "aab"
    ]

    assert inserted_counts[0] == inserted_counts[2] > inserted_counts[1] == 0
    assert len(set(rows(warehouse.read("reviews"), "review_id"))) == sum(
        inserted_counts
    )


def test_read_analyzed_csv_normalizes_column_names_and_requires_score(spark, tmp_path):
    header = "Unnamed: 0,Bank,source,date,rating,review,sentiment_label,topic_cluster,topic_label"
    (tmp_path / "short.csv").write_text(f"{header}\n")
    (tmp_path / "whole.csv").write_text(
        f"{header}, Compound_Score\n0,A,,,4.0,ok,,3.0,,0.25\n"
    )

    analyzed_df = read_analyzed_reviews(spark, str(tmp_path / "whole.csv"))

    assert rows(analyzed_df, "bank", "rating", "topic_cluster", "compound_score") == [
        ("A", 4, 3, 0.25)
    ]
    with pytest.raises(SchemaError, match="compound_score"):
        read_analyzed_reviews(spark, str(tmp_path / "short.csv"))


@pytest.mark.parametrize("kind", ["double", "decimal(4,1)"])
def test_fractional_parquet_rating_is_read_as_null(spark, tmp_path, kind):
    input_df = table(
        spark,
        schemas.ANALYZED_REVIEWS,
        [{"review": rating} for rating in ("4.0", "4.7", "NaN", "1e12")],
    )
    input_df.withColumn("rating", F.col("review").try_cast(kind)).write.parquet(
        str(tmp_path / "in")
    )

    actual = rows(
        read_analyzed_reviews(spark, str(tmp_path / "in")), "review", "rating"
    )

    assert actual == [("1e12", None), ("4.0", 4), ("4.7", None), ("NaN", None)]


@pytest.mark.parametrize("folder", ["sample_tables", "awkward_tables"])
def test_relabel_assigns_one_label_per_topic_and_preserves_other_columns(
    spark, request, folder, tmp_path
):
    tables = ReviewTables(spark, request.getfixturevalue(folder))
    warehouse = tables.warehouse()
    keywords_path = tmp_path / "keywords.json"
    texts_sql = f"SELECT review_id AS seq, {normalize_text('review_text')} AS review FROM stored_reviews"
    corpus = dense.dense_corpus(tables.folder, f"clean AS ({texts_sql})")

    first_result = rows(
        maintenance.relabel_topics(warehouse, tables.tokenizer(), str(keywords_path))
    )
    second_result = rows(
        maintenance.relabel_topics(warehouse, tables.tokenizer(), str(keywords_path))
    )

    topic_columns = ("review_id", "topic_cluster", "topic_label")
    other_columns = [name for name in STORED_COLUMNS if name not in topic_columns[1:]]
    assert rows(warehouse.read("reviews"), *other_columns) == rows(
        tables["stored_reviews"], *other_columns
    )
    assert [row[:3] for row in first_result] == rows(
        tables["stored_reviews"], *topic_columns
    )
    assert second_result == [(row[0], *row[3:], *row[3:]) for row in first_result]
    review_ids, clusters, labels = zip(
        *(
            row
            for row in rows(warehouse.read("reviews"), *topic_columns)
            if any(row[1:])
        )
    )
    assert (
        list(review_ids) == corpus.seqs
        and dense.evaluate_clustering(corpus.weights, clusters)[1] >= 0.98
    )
    dense.assert_topic_labels_match(corpus.weights, corpus.terms, clusters, labels)
    assert len(json.loads(keywords_path.read_text(encoding="utf-8"))["topics"]) == len(
        set(labels)
    )


def test_rescore_updates_only_sentiment_columns_and_is_idempotent(tables):
    warehouse = tables.warehouse()
    other_columns = [
        name for name in STORED_COLUMNS if not name.startswith("sentiment")
    ]

    changes_df = maintenance.rescore_reviews(warehouse, tables.scorer())

    updated_rows = rows(
        warehouse.read("reviews"), "review_id", "sentiment_label", "sentiment_score"
    )
    assert set(rows(changes_df, "review_id", "new_label", "new_score")) <= set(
        updated_rows
    )
    assert rows(warehouse.read("reviews"), *other_columns) == rows(
        tables["stored_reviews"], *other_columns
    )
    assert maintenance.rescore_reviews(warehouse, tables.scorer()).isEmpty()


def test_deleting_retired_bank_cascades_only_to_its_reviews(tables):
    warehouse = tables.warehouse()

    maintenance.delete_retired_banks(warehouse, tables["apps"])
    rerun_df = maintenance.delete_retired_banks(warehouse, tables["apps"])

    expected_rows = [row for row in rows(tables["stored_reviews"]) if row[1] != 8]
    assert rows(warehouse.read("reviews"), *STORED_COLUMNS) == expected_rows
    assert rows(warehouse.read("banks")) == rows(tables["banks"])[:2]
    assert rerun_df.filter("deleted").isEmpty()


def test_deduplication_preserves_remaining_rows(tables):
    warehouse = tables.warehouse()

    removed_ids = set(
        rows(maintenance.deduplicate_stored_reviews(warehouse), "review_id")
    )

    expected_rows = [
        row for row in rows(tables["stored_reviews"]) if row[:1] not in removed_ids
    ]
    assert (
        removed_ids
        and rows(warehouse.read("reviews"), *STORED_COLUMNS) == expected_rows
    )
    assert maintenance.deduplicate_stored_reviews(warehouse).isEmpty()


def test_maintenance_failure_before_commit_leaves_tables_unchanged(tables, monkeypatch):
    warehouse = tables.warehouse()
    monkeypatch.setattr(files, "publish_text", stop)

    with pytest.raises(Stopped):
        maintenance.rescore_reviews(warehouse, tables.scorer())
    with pytest.raises(Stopped):
        maintenance.delete_retired_banks(warehouse, tables["apps"])
    with pytest.raises(Stopped):
        maintenance.deduplicate_stored_reviews(warehouse)

    assert rows(warehouse.read("reviews"), *STORED_COLUMNS) == rows(
        tables["stored_reviews"]
    )
    assert rows(warehouse.read("banks")) == rows(tables["banks"])


def test_report_totals_count_each_batch_exactly_once(spark, tables, tmp_path):
    validated_df, _ = load.validate_batches(tables["analyzed_reviews"], tables["apps"])
    totals = maintenance.ReportTotals(spark, str(tmp_path))
    totals.rebuild(tables["stored_reviews"], tables["banks"])

    for batch_ids in ([2], [0, 2], [1], [0, 1]):
        totals.add(
            loading.accepted_rows(validated_df).filter(
                F.col("batch_id").isin(batch_ids)
            )
        )

    assert_matches_sql(totals.read(), REPORT_TOTALS, tables.folder)
