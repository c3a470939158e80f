"""Tests for atomic table updates and scratch storage."""

from pathlib import Path
from urllib.parse import urlparse

import pytest

from reviewlytics.errors import ConflictError, SchemaError
from reviewlytics.schemas import LONG, struct
from reviewlytics.sources.outputs import save
from reviewlytics.sources.scratch import drop_materialized, materialize, scratch_scope
from reviewlytics.sources.versioned import VersionedTables
from tests.support import rows

SCHEMAS = dict.fromkeys(["left", "right"], struct(id=LONG))


@pytest.fixture
def tables(spark, tmp_path) -> VersionedTables:
    return VersionedTables(spark, str(tmp_path), SCHEMAS)


def test_failed_update_leaves_all_tables_unchanged(spark, tables):
    with tables.update() as update:
        update.append("left", spark.range(1))

    with pytest.raises(KeyboardInterrupt), tables.update() as update:
        update.replace("left", spark.range(5))
        update.append("right", spark.range(5))
        assert update.read("right").count() == 5 and tables.read("right").isEmpty()
        raise KeyboardInterrupt

    assert rows(tables.read("left")) == [(0,)] and tables.read("right").isEmpty()
    assert len(tables.unused_folders()) == 2


def test_reader_keeps_snapshot_when_table_is_replaced(spark, tables):
    with tables.update() as update:
        update.append("left", spark.range(2))
    snapshot_df = tables.read("left")

    with tables.update() as update:
        update.replace("left", snapshot_df.filter("id = 1"))

    assert rows(snapshot_df) == [(0,), (1,)] and rows(tables.read("left")) == [(1,)]


def test_append_rejects_mismatched_column_type(spark, tables):
    with pytest.raises(SchemaError, match="id"), tables.update() as update:
        update.append("left", spark.range(1).selectExpr("string(id) AS id"))


def test_compaction_preserves_rows(spark, tables):
    for start in range(3):
        with tables.update() as update:
            update.append("left", spark.range(start, start + 1))

    tables.compact()

    assert rows(tables.read("left")) == [(0,), (1,), (2,)]
    assert len(tables.snapshot().folders["left"]) == 1


def test_second_concurrent_commit_raises_conflict(tables):
    with pytest.raises(ConflictError), tables.update() as slow_writer:
        slow_writer.marks["writer"] = "slower"
        with tables.update() as fast_writer:
            fast_writer.marks["writer"] = "faster"

    assert tables.snapshot().marks == {"writer": "faster"}


def test_reopened_tables_load_latest_commit(spark, tables):
    for commit_number in range(1, 21):
        with tables.update() as update:
            update.marks["number"] = commit_number
        reopened = VersionedTables(spark, tables.location, SCHEMAS)
        assert reopened.snapshot().marks == {"number": commit_number}


def get_first_input_file(df) -> Path:
    return Path(urlparse(df.inputFiles()[0]).path)


def test_scratch_tables_use_checkpoint_dir_and_are_dropped_unless_kept(spark):
    with scratch_scope() as scope:
        temp_df = materialize(spark.range(1))
        retained_df = materialize(spark.range(1))
        scope.keep(retained_df)

    assert get_first_input_file(retained_df).is_relative_to(
        spark.conf.get("spark.checkpoint.dir")
    )
    assert (
        get_first_input_file(retained_df).exists()
        and not get_first_input_file(temp_df).exists()
    )


def test_saved_results_are_not_dropped_or_overwritten(spark, tmp_path):
    saved_df = save(spark.range(1), str(tmp_path / "result"))

    drop_materialized(saved_df)
    with pytest.raises(ConflictError, match="already exists"):
        save(spark.range(5), str(tmp_path / "result"))

    assert rows(saved_df) == [(0,)]
