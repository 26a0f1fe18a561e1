"""A merge-on-read Parquet table that records upserts and deletes in an append-only change log."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from courselens.operators.joins import lookup_join
from courselens.operators.ranking import last_per_key
from courselens.session import get_shuffle_partitions
from courselens.storage.folders import Folder

DELETED_COLUMN = "_deleted"


class KeyedTable:
    """A table with one row per non-null key, stored as partitioned Parquet ``snapshots`` and later ``changes``.

    Each write goes to a new partition named after its version, and is committed once Spark writes the
    ``_SUCCESS`` marker. Incomplete writes are therefore never read, and files are never overwritten.
    Concurrent writers are not supported.

    Rows with the same key are merged on read. The latest version wins, unless ``resolve`` provides a
    custom merge function. If lookup key columns are given in ``found_by``, snapshots are
    hash-partitioned by them.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        found_by: Sequence[str] = (),
        resolve: Callable[[DataFrame], DataFrame] | None = None,
        compact_after: int = 500,
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.keys = list(keys)
        self.found_by = list(found_by)
        self.resolve = resolve
        self.compact_after = compact_after

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self.last_version() >= 0

    def last_version(self) -> int:
        """Return the latest committed version, or -1 if there is none."""
        return max(map(_parse_version, self._written("*")), default=-1)

    def create(self, df: DataFrame) -> None:
        """Write ``df`` as version 0 if the table does not exist. Keys in ``df`` must be unique."""
        if not self.exists():
            self._write_snapshot(df, 0)

    def commit(
        self, df: DataFrame, version: int | None = None, deleted: Column | None = None
    ) -> None:
        """Upsert ``df``, treating rows that match ``deleted`` as deletes. Keys in ``df`` must be unique.

        ``version`` defaults to the next version. The commit is a no-op if the table has already reached it.
        """
        last_version = self.last_version()
        version = last_version + 1 if version is None else version
        if version > last_version:
            changes_df = df.select(
                *self._columns(),
                (F.lit(False) if deleted is None else deleted).alias(DELETED_COLUMN),
            )
            self._write(changes_df, f"changes/version={version}")
            if len(self._live()[1]) >= self.compact_after:
                self.compact()

    def compact(self) -> None:
        """Write the current rows as a new snapshot. Runs automatically after ``compact_after`` commits."""
        if self._live()[1]:
            self._write_snapshot(self.read(), self.last_version())

    def read(self, among: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally semi-joined to ``among``, which holds a subset of the key columns.

        If ``among`` includes the ``found_by`` columns, Spark applies dynamic partition pruning to the snapshot.
        """
        snapshot_paths, change_paths = self._live()
        snapshot_df = _filter_by_keys(
            self._snapshot_rows(snapshot_paths, among), among
        ).select(self.schema.names)
        if not change_paths:
            return snapshot_df
        changes_df = _filter_by_keys(self._change_rows(change_paths), among)
        if self.resolve:
            matched_df = snapshot_df.join(changes_df, self.keys, "left_semi")
            merged_df = self.resolve(
                matched_df.unionByName(changes_df.select(snapshot_df.columns))
            )
        else:
            latest_df = (
                last_per_key(changes_df, self.keys, ["version"])
                if len(change_paths) > 1
                else changes_df
            )
            merged_df = latest_df.filter(~F.col(DELETED_COLUMN))
        unchanged_df = snapshot_df.join(changes_df, self.keys, "left_anti")
        return unchanged_df.select(snapshot_df.columns).union(
            merged_df.select(snapshot_df.columns)
        )

    def changes(self, version: int) -> DataFrame:
        """Return the rows of one commit, including the :data:`DELETED_COLUMN` flag."""
        change_paths = [
            path for path in self._written("changes") if _parse_version(path) == version
        ]
        return self._change_rows(change_paths).drop("version")

    def superseded_folders(self) -> list[str]:
        """List the folders older than the latest snapshot, for a retention job to delete."""
        snapshot_version = max(
            map(_parse_version, self._written("snapshots")), default=0
        )
        return [
            path
            for path in self._written("*")
            if _parse_version(path) < snapshot_version
        ]

    def _written(self, subfolder: str) -> list[str]:
        markers = self.folder.glob(f"{subfolder}/version=*/write=*/_SUCCESS")
        return sorted(
            (marker.removesuffix("/_SUCCESS") for marker in markers), key=_parse_version
        )

    def _live(self) -> tuple[list[str], list[str]]:
        """Return the paths of the latest snapshot, if any, and of the changes committed after it."""
        snapshot_paths = self._written("snapshots")[-1:]
        snapshot_version = max(map(_parse_version, snapshot_paths), default=-1)
        return snapshot_paths, [
            path
            for path in self._written("changes")
            if _parse_version(path) > snapshot_version
        ]

    def _snapshot_rows(self, paths: list[str], among: DataFrame | None) -> DataFrame:
        df = self.spark.read.schema(
            StructType([*self.schema]).add("bucket", "long")
        ).parquet(*paths)
        if (
            not paths
            or not self.found_by
            or among is None
            or not set(self.found_by) <= set(among.columns)
        ):
            return df
        # At most one row per partition. Dynamic partition pruning requires a filter on this side of the join.
        buckets_df = (
            among.select(self._bucket(_parse_bucket_count(paths[0])))
            .filter(F.col("bucket") >= 0)
            .distinct()
        )
        return df.join(F.broadcast(buckets_df), "bucket", "left_semi")

    def _change_rows(self, paths: list[str]) -> DataFrame:
        change_schema = (
            StructType([*self.schema])
            .add(DELETED_COLUMN, "boolean")
            .add("version", "long")
        )
        options = {"basePath": f"{self.folder.path}/changes"} if paths else {}
        return (
            self.spark.read.schema(change_schema)
            .options(**options)
            .parquet(*paths)
            .select(change_schema.names)
        )

    def _bucket(self, num_buckets: int) -> Column:
        lookup_columns = (
            F.col(name).cast(self.schema[name].dataType) for name in self.found_by
        )
        return F.pmod(F.xxhash64(*lookup_columns), F.lit(num_buckets)).alias("bucket")

    def _columns(self) -> list[Column]:
        return [F.col(column.name).cast(column.dataType) for column in self.schema]

    def _write_snapshot(self, df: DataFrame, version: int) -> None:
        num_buckets = get_shuffle_partitions(self.spark) if self.found_by else 0
        self._write(
            df.select(*self._columns()), f"snapshots/version={version}", num_buckets
        )

    def _write(self, df: DataFrame, partition: str, num_buckets: int = 0) -> None:
        if num_buckets:
            df = df.select("*", self._bucket(num_buckets)).hint("rebalance", "bucket")
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        path = f"{self.folder.path}/{partition}/write={uuid.uuid4().hex}_{num_buckets}"
        writer.parquet(path, partitionBy="bucket" if num_buckets else None)


def _filter_by_keys(df: DataFrame, among: DataFrame | None) -> DataFrame:
    return df if among is None else lookup_join(df, among, among.columns, "left_semi")


def _parse_version(path: str) -> int:
    return int(path.split("/")[-2].removeprefix("version="))


def _parse_bucket_count(path: str) -> int:
    return int(path.rpartition("_")[2])
