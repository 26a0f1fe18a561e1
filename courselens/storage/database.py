"""Versioned tables and reports, registered under stable names in the session catalog."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courselens.operators.differences import diff_rows
from courselens.session import run_concurrently, pairs_per_task, get_shuffle_partitions
from courselens.storage.folders import Folder

RELEASE_VIEW = "current_release"

_VERSION_PREFIX = "courselens_version_"


class ReleaseError(Exception):
    """Raised when there is no previous release to roll back to or compare with."""


@dataclass(frozen=True)
class Release:
    """The single row of :data:`RELEASE_VIEW`: each report's version in the current and previous releases."""

    number: int = 0
    versions: Mapping[str, str] = field(default_factory=dict)
    previous: Mapping[str, str] = field(default_factory=dict)


class Database:
    """A catalog database called ``name``, created on demand and stored in ``folder``.

    Each write creates a new version folder before updating the catalog. Published files are never
    renamed, overwritten or deleted, so this works on object stores and running queries keep reading
    the version they started with. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, name: str, folder: str):
        self.spark = spark
        self.name = name
        self.folder = Folder(spark, folder)

    def read(self, relation: str) -> DataFrame:
        """Read the current version of a table or report."""
        # The cached file listing goes stale when another session changes the table's location.
        self.spark.catalog.refreshTable(_quote_identifier(self.name, relation))
        return self.spark.read.table(_quote_identifier(self.name, relation))

    def store(
        self, tables: Mapping[str, DataFrame], bucket_keys: Mapping[str, str]
    ) -> None:
        """Save each of ``tables`` under its name and compute statistics for the planner.

        A table listed in ``bucket_keys`` is bucketed and sorted by that column to avoid shuffles in joins
        and aggregations on it. Bucketing is skipped for skewed keys, since each bucket is read by one task.

        If the schema and bucketing are unchanged, the table is swapped in a single catalog update, so readers
        always see a complete version. Otherwise it is dropped and replaced, and is briefly unavailable.
        """
        version = self._new_version(tables)
        staging_tables = {
            name: _quote_identifier(self.name, f"{name}_{version}") for name in tables
        }
        writes = (
            partial(
                self._write_table,
                df,
                staging_tables[name],
                self._path(version, name),
                bucket_keys.get(name),
            )
            for name, df in tables.items()
        )
        try:
            run_concurrently(self.spark, *writes)
            for name in tables:
                self._point_table(
                    _quote_identifier(self.name, name),
                    staging_tables[name],
                    self._path(version, name),
                )
        finally:
            # The staging tables are external, so dropping them removes only the metadata, not the files.
            for table in staging_tables.values():
                self.spark.sql(f"DROP TABLE IF EXISTS {table}")
        run_concurrently(
            self.spark,
            *(partial(self._analyze, name, bucket_keys.get(name)) for name in tables),
        )

    def publish(self, reports: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Write all ``reports``, then publish each as a view under its name and return the views.

        A view always returns one complete version, and all reports switch atomically in a single catalog
        update. The exception is a new report or one whose schema changed, which appears just before that update.
        """
        version = self._new_version(reports)
        paths = {name: self._path(version, name) for name in reports}
        run_concurrently(
            self.spark,
            *(partial(df.write.parquet, paths[name]) for name, df in reports.items()),
        )
        self._switch(dict.fromkeys(reports, version))
        return {name: self.read(name) for name in reports}

    def release(self) -> Release:
        """Return the current release, or release 0 if nothing has been published."""
        exists = self.spark.catalog.tableExists(
            _quote_identifier(self.name, RELEASE_VIEW)
        )
        return Release(*self.read(RELEASE_VIEW).first()) if exists else Release()

    def roll_back(self) -> Release:
        """Republish the versions that the last release replaced. A second rollback undoes the first."""
        self._switch(self._replaced_versions())
        return self.release()

    def changes(self) -> dict[str, DataFrame]:
        """Return the row-level diff (:func:`diff_rows`) of each report that the last release replaced."""
        return {
            name: diff_rows(self._version_rows(version, name), self.read(name))
            for name, version in self._replaced_versions().items()
        }

    def superseded_folders(self) -> list[str]:
        """List version folders that no table, view or rollback needs, for a retention job to delete between runs."""
        definitions = " ".join(map(self._definition, self._relations()))
        versions = (
            name for name in self.folder.names() if name.startswith(_VERSION_PREFIX)
        )
        return [
            (self.folder / version).path
            for version in versions
            if version not in definitions
        ]

    def _new_version(self, relations: Iterable[str]) -> str:
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(self.name)} LOCATION ?",
            [self.folder.full_path],
        )
        for name in sorted(self._relations().intersection([*relations, RELEASE_VIEW])):
            if _VERSION_PREFIX not in self._definition(name):
                raise ValueError(
                    f"{self.name}.{name} exists and was not made by courselens"
                )
        return (
            f"{_VERSION_PREFIX}{datetime.now(UTC):%Y%m%d_%H%M%S}_{uuid.uuid4().hex[:8]}"
        )

    def _relations(self) -> set[str]:
        tables = self.spark.sql(
            f"SHOW TABLES IN {_quote_identifier(self.name)}"
        ).collect()
        return {table.tableName for table in tables if not table.isTemporary}

    def _definition(self, relation: str) -> str:
        return self.spark.sql(
            f"SHOW CREATE TABLE {_quote_identifier(self.name, relation)}"
        ).first()[0]

    def _path(self, version: str, relation: str) -> str:
        return f"{self.folder.full_path}/{version}/{relation}"

    def _write_table(
        self, df: DataFrame, table: str, path: str, bucket_key: str | None
    ) -> None:
        num_buckets = get_shuffle_partitions(self.spark)
        writer = df.write
        if bucket_key and _has_balanced_buckets(df, bucket_key, num_buckets):
            # Repartitioning uses the same hash as bucketing, so each bucket is written as one sorted file.
            writer = (
                df.repartition(num_buckets, bucket_key)
                .write.bucketBy(num_buckets, bucket_key)
                .sortBy(bucket_key)
            )
        writer.saveAsTable(table, format="parquet", path=path)

    def _analyze(self, name: str, bucket_key: str | None) -> None:
        columns_clause = (
            f"FOR COLUMNS {_quote_identifier(bucket_key)}" if bucket_key else ""
        )
        self.spark.sql(
            f"ANALYZE TABLE {_quote_identifier(self.name, name)} COMPUTE STATISTICS {columns_clause}"
        )

    def _layout(self, table: str) -> list:
        metadata = json.loads(
            self.spark.sql(f"DESCRIBE EXTENDED {table} AS JSON").first()[0]
        )
        return [
            metadata.get(key)
            for key in (
                "type",
                "columns",
                "num_buckets",
                "bucket_columns",
                "sort_columns",
            )
        ]

    def _point_table(self, table: str, staging_table: str, path: str) -> None:
        if self.spark.catalog.tableExists(table) and self._layout(
            table
        ) == self._layout(staging_table):
            self.spark.sql(f"ALTER TABLE {table} SET LOCATION ?", [path])
        else:
            self.spark.sql(f"DROP TABLE IF EXISTS {table}")
            self.spark.sql(f"ALTER TABLE {staging_table} RENAME TO {table}")

    def _replaced_versions(self) -> dict[str, str]:
        release = self.release()
        replaced = {
            name: version
            for name, version in release.previous.items()
            if version != release.versions[name]
        }
        if not replaced:
            raise ReleaseError(f"the last release of {self.name} replaced no report")
        return replaced

    def _version_rows(self, version: str, report: str) -> DataFrame:
        return self.spark.read.parquet(self._path(version, report))

    def _switch(self, target_versions: Mapping[str, str]) -> None:
        """Stage every view for the next release, overwriting any staged by an interrupted run, then commit it."""
        current = self.release()
        number = current.number + 1
        versions = {**current.versions, **target_versions}
        for name, version in versions.items():
            self._point_view(
                name,
                self._report_query(
                    name, current.versions.get(name, version), version, number
                ),
            )
        select_list = f"{number} AS number, {_map_literal(versions)} AS versions, {_map_literal(current.versions)} AS previous"
        self._point_view(RELEASE_VIEW, f"SELECT {select_list}")

    def _report_query(
        self, report: str, old_version: str, new_version: str, release_number: int
    ) -> str:
        """Build a query that reads ``old_version`` before ``release_number`` and ``new_version`` from then on.

        The optimiser treats the release number as a constant, so it prunes the other branch and scans one version.
        """
        old_query, new_query = (
            f"SELECT * FROM {_quote_identifier('parquet', self._path(version, report))}"
            for version in (old_version, new_version)
        )
        if (
            old_version == new_version
            or self._version_rows(old_version, report).schema
            != self._version_rows(new_version, report).schema
        ):
            return new_query
        is_released = f"(SELECT number FROM {_quote_identifier(self.name, RELEASE_VIEW)}) >= {release_number}"
        return f"{old_query} WHERE NOT {is_released} UNION ALL {new_query} WHERE {is_released}"

    def _point_view(self, name: str, query: str) -> None:
        view = _quote_identifier(self.name, name)
        # CREATE OR REPLACE would drop the view first, whereas ALTER VIEW is a single catalog update.
        self.spark.sql(
            f"{'ALTER' if self.spark.catalog.tableExists(view) else 'CREATE'} VIEW {view} AS {query}"
        )


def _has_balanced_buckets(df: DataFrame, bucket_key: str, num_buckets: int) -> bool:
    """Return whether the largest bucket is within the per-task limit or at most twice the average size."""
    bucket_sizes = df.groupBy(F.pmod(F.hash(bucket_key), F.lit(num_buckets))).count()
    max_rows, total_rows = bucket_sizes.agg(
        F.zeroifnull(F.max("count")), F.zeroifnull(F.sum("count"))
    ).first()
    return max_rows <= max(
        pairs_per_task(df.sparkSession), 2 * total_rows / num_buckets
    )


def _map_literal(entries: Mapping[str, str]) -> str:
    """Render ``entries`` as a SQL map literal, since view definitions cannot be parameterised."""
    escaped = (
        text.replace("\\", "\\\\").replace("'", "\\'")
        for entry in entries.items()
        for text in entry
    )
    literals = ", ".join(f"'{text}'" for text in escaped)
    return f"CAST(map({literals}) AS MAP<STRING, STRING>)"


def _quote_identifier(*parts: str) -> str:
    return ".".join(f"`{part.replace('`', '``')}`" for part in parts)
