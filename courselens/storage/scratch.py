"""Intermediate results, stored in the cluster's shared folder so that they survive executor loss."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from courselens.session import run_concurrently
from courselens.storage.folders import Folder, TemporaryFolder, temporary_folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_PREFIX = "courselens"
_active_scope: ContextVar[Folder | None] = ContextVar("scratch_scope", default=None)


def get_shared_folder(spark: SparkSession) -> Folder:
    """The folder named by ``spark.checkpoint.dir``. A local session without one uses its warehouse."""
    sc = spark.sparkContext
    path = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not path:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
            )
        path = spark.conf.get("spark.sql.warehouse.dir")
    return Folder(spark, path)


def create_application_folder(spark: SparkSession) -> Folder:
    """Create a subfolder of the shared folder and mark it for deletion when the application exits."""
    folder = TemporaryFolder(get_shared_folder(spark), _PREFIX)
    folder.remove_at_exit()
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the intermediate results created inside the block when it exits.

    DataFrames built on them are unusable afterwards, so write or collect them inside the block.
    """
    with temporary_folder(get_shared_folder(spark), _PREFIX) as folder:
        token = _active_scope.set(folder)
        try:
            yield
        finally:
            _active_scope.reset(token)


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path that is cleaned up with the active :func:`scratch_scope`, or else on application exit."""
    parent = _active_scope.get() or create_application_folder(spark)
    return f"{parent.path}/{uuid.uuid4().hex}"


def materialize(rows: DataFrame, reader: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back, using the ``reader`` session if given.

    This truncates the lineage, allows downstream column pruning and gives the planner an accurate size.
    """
    spark = reader or rows.sparkSession
    path = new_scratch_path(spark)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Run :func:`materialize` on several independent DataFrames concurrently."""
    return run_concurrently(
        dfs[0].sparkSession, *(partial(materialize, df) for df in dfs)
    )
