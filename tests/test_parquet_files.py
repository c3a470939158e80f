import pytest

from reviewlytics import schemas
from reviewlytics.errors import SchemaError
from reviewlytics.sources.parquet_files import repartition_if_needed
from reviewlytics.sources.tables import Tables
from tests.support import rows, table, write_parquet


def test_missing_column_raises_schema_error(spark, tmp_path):
    write_parquet(tmp_path / "apps.parquet", schemas.BANKS, [])
    with pytest.raises(SchemaError, match="the apps table.*app_id, bank$"):
        Tables(spark, str(tmp_path))["apps"]


def test_reads_partition_column_from_directory_names(spark, tmp_path):
    apps = [("A/1 %", "app.a", "Alder Bank")]
    table(spark, schemas.APPS, apps).write.partitionBy("bank").parquet(
        f"{tmp_path}/apps.parquet"
    )
    assert rows(Tables(spark, str(tmp_path))["apps"]) == apps


def test_table_with_many_files_is_not_repartitioned(spark, tmp_path):
    spark.range(0, 100, 1, 10).write.parquet(str(tmp_path / "numbers"))
    df = spark.read.parquet(str(tmp_path / "numbers"))
    assert repartition_if_needed(df, "id") is df
