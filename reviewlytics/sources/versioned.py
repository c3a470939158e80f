"""Versioned Parquet tables with atomic multi-table commits.

A plain overwrite deletes a table before writing its replacement, and cannot span two tables.
Instead, each change is written as the next numbered partition of a folder, and becomes visible
when a small commit file recording each table's partition counts is published::

    <location>/reviews/<random>/part_no=3/*.parquet
    <location>/commits/000000000007.json

Readers ignore files left by jobs that stop before committing. Nothing is ever overwritten or
deleted, so DataFrames on an older commit stay valid. Only one job should write at a time.
"""

import json
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from functools import reduce
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reviewlytics.errors import SchemaError
from reviewlytics.schemas import LONG, struct
from reviewlytics.sources import files
from reviewlytics.sources.outputs import save


class VersionedTables:
    """The tables under one location, by name and schema. One that was never written is empty."""

    def __init__(
        self, spark: SparkSession, location: str, schemas: Mapping[str, StructType]
    ):
        self.spark = spark
        self.location = location
        self.schemas = schemas
        self._commits = files.join(location, "commits")
        self._version = 0

    @property
    def version(self) -> int:
        """The latest commit version, or 0 if there are no commits.

        Versions are contiguous, so an exponential search finds the latest without listing
        the entire commit log.
        """
        step = 1
        while step:
            if files.exists(self.spark, self.commit_path(self._version + step)):
                self._version += step
                step *= 2
            else:
                step //= 2
        return self._version

    def snapshot(self) -> "Snapshot":
        """Return a snapshot of all tables and metadata as of the latest commit."""
        return Snapshot(self, self.version)

    def read(self, table: str) -> DataFrame:
        """Read a table as of the latest commit."""
        return self.snapshot().read(table)

    @contextmanager
    def update(self) -> Iterator["Update"]:
        """Commit the changes made in the block, unless it raises or changes nothing."""
        update = Update(self, self.version)
        before = update.as_json()
        yield update
        if (after := update.as_json()) != before:
            files.publish_text(
                self.spark, self._commits, _commit_file_name(update.version + 1), after
            )

    def compact(self) -> None:
        """Rewrite each table that has multiple ``part_no`` partitions into a single one."""
        with self.update() as update:
            for table in self.schemas:
                if sum(update.folders.get(table, {}).values()) > 1:
                    update.replace(table, update.read(table))

    def unused_folders(self) -> list[str]:
        """List folders not referenced by the latest commit, for a retention policy to expire."""
        referenced_folders = self.snapshot().folders
        return [
            files.join(self.location, table, folder)
            for table in self.schemas
            for folder in files.names(self.spark, files.join(self.location, table))
            if folder not in referenced_folders.get(table, [])
        ]

    def commit_path(self, version: int) -> str:
        """Return the path of the commit file for ``version``."""
        return files.join(self._commits, _commit_file_name(version))


class Snapshot:
    """The state of all tables as of a given commit.

    Attributes:
        folders: Partition counts by table and folder. Tables have one folder, plus one per failure.
        adopted: External data paths by table.
        marks: Small metadata values committed with the tables, such as the last id used.
    """

    def __init__(self, tables: VersionedTables, version: int):
        commit = {"folders": {}, "adopted": {}, "marks": {}}
        if version:
            commit = json.loads(
                files.read_text(tables.spark, tables.commit_path(version))
            )
        self.tables, self.version = tables, version
        self.folders: dict[str, dict[str, int]] = commit["folders"]
        self.adopted: dict[str, list[str]] = commit["adopted"]
        self.marks: dict[str, Any] = commit["marks"]

    def read(self, table: str) -> DataFrame:
        """Read a table with its declared schema."""
        spark = self.tables.spark
        schema = self.tables.schemas[table]
        reader = spark.read.schema(struct(schema, part_no=LONG))
        table_dir = files.join(self.tables.location, table)
        managed_dfs = (
            reader.parquet(files.join(table_dir, folder)).filter(
                f"part_no < {num_parts}"
            )
            for folder, num_parts in self.folders.get(table, {}).items()
        )
        external_df = spark.read.schema(schema).parquet(*self.adopted.get(table, []))
        return reduce(
            DataFrame.union, (df.drop("part_no") for df in managed_dfs), external_df
        )

    def as_json(self) -> str:
        """Serialise this state to JSON for a commit file."""
        commit = {"folders": self.folders, "adopted": self.adopted, "marks": self.marks}
        return json.dumps(commit, indent=1)


class Update(Snapshot):
    """A pending transaction. It reads its own writes, which others cannot see until commit."""

    def append(self, table: str, df: DataFrame) -> DataFrame:
        """Append ``df`` to the table and return the written rows.

        Columns outside the table's schema are written and returned, but are not part of the table.
        """
        dtypes = {field.name: field.dataType for field in df.schema}
        if invalid := [
            f.name
            for f in self.tables.schemas[table]
            if dtypes.get(f.name) != f.dataType
        ]:
            raise SchemaError(
                f"Rows for {table} lack, or mistype, {', '.join(invalid)}"
            )
        spark = self.tables.spark
        table_dir = files.join(self.tables.location, table)
        folders = self.folders.setdefault(table, {})
        folder, part_no = next(reversed(folders.items()), (None, 0))
        # Never reuse a partition number reserved by an uncommitted write.
        if not folder or not files.create_if_absent(
            spark, files.join(table_dir, folder, f"_taken-{part_no}")
        ):
            folder, part_no = uuid4().hex, 0
        written_df = save(df, files.join(table_dir, folder, f"part_no={part_no}"))
        folders[folder] = part_no + 1
        return written_df

    def replace(self, table: str, df: DataFrame) -> DataFrame:
        """Replace the table with ``df``, which may derive from it, and return the written rows."""
        self.clear(table)
        return self.append(table, df)

    def clear(self, table: str) -> None:
        """Truncate the table without deleting its data files."""
        self.folders.pop(table, None)
        self.adopted.pop(table, None)

    def adopt(self, table: str, path: str) -> None:
        """Register external Parquet data as part of the table without copying it."""
        files.require(self.tables.spark, path, f"the {table} table")
        self.adopted.setdefault(table, []).append(
            files.qualify_path(self.tables.spark, path)
        )


def _commit_file_name(version: int) -> str:
    return f"{version:012d}.json"
