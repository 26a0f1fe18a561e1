"""Helpers shared by the tests."""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from courselens import specifications
from courselens.sources.schemas import SCHEMAS

Tables = Mapping[str, Sequence[tuple]]


def create_arrow_table(rows: Iterable[tuple], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(schema),
    )


def create_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from ``rows`` via Arrow, so that no Python worker is needed."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(create_arrow_table(rows, schema), schema)


def append_rows(base_dir: Path, table: str, rows: Iterable[tuple]) -> None:
    """Append ``rows`` to ``table`` as a new Parquet file."""
    table_dir = base_dir / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    # Write to a hidden file and rename it, so that a running stream never reads a partial file.
    final_path = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    temp_path = table_dir / "_arriving"
    pq.write_table(create_arrow_table(rows, SCHEMAS[table]), temp_path)
    temp_path.rename(final_path)


def write_tables(base_dir: Path, tables: Tables) -> str:
    """Write every source table to ``base_dir``; those missing from ``tables`` are written empty."""
    for table in SCHEMAS:
        append_rows(base_dir, table, tables.get(table, []))
    return str(base_dir)


def run_sql(base_dir: str | Path, sql: str) -> pa.Table:
    """Run ``sql`` in DuckDB against views of the tables in ``base_dir``."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = Path(base_dir) / f"{table}.parquet"
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return pa.table(connection.sql(sql))


def run_spec_query(base_dir: str | Path, name: str) -> pa.Table:
    """Run the SQL specification of a query or shared term against the tables in ``base_dir``."""
    return run_sql(base_dir, specifications.build_sql_statement(name))


def to_multiset(rows: DataFrame | pa.Table | Iterable[tuple]) -> Counter:
    """Convert rows to a multiset for order-independent comparison that preserves duplicates."""
    if isinstance(rows, DataFrame):
        rows = rows.collect()
    elif isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns))
    return Counter(map(tuple, rows))


def get_executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return the final physical plan chosen by adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def count_scanned_rows(df: DataFrame, path_part: str) -> int:
    """Count the rows that the last execution of ``df`` scanned from paths containing ``path_part``."""

    def count_subtree_rows(node) -> int:
        node_type = node.getClass().getSimpleName()
        if node_type == "FileSourceScanExec":
            matches_path = (
                path_part in node.relation().location().rootPaths().toString()
            )
            return node.metrics().apply("numOutputRows").value() if matches_path else 0
        if node_type.endswith("QueryStageExec"):
            return count_subtree_rows(node.plan())
        return sum(
            count_subtree_rows(node.children().apply(index))
            for index in range(node.children().size())
        )

    return count_subtree_rows(df._jdf.queryExecution().executedPlan().executedPlan())


def count_spark_jobs(func: Callable, df: DataFrame, *args) -> int:
    """Count the Spark jobs triggered by calling ``func``."""
    sc = df.sparkSession.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        func(df, *args)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    return len(sc.statusTracker().getJobIdsForGroup(job_group))


def measure_shuffle_write(
    spark: SparkSession, action: Callable[[], object]
) -> tuple[int, int]:
    """Return the total shuffle records and bytes written by the jobs that ``action`` triggers."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    stage_ids = {
        stage_id
        for job in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job).stageIds
    }
    stages = [
        sc._jsc.sc().statusStore().lastStageAttempt(n)
        for n in stage_ids
        if tracker.getStageInfo(n)
    ]
    return sum(stage.shuffleWriteRecords() for stage in stages), sum(
        stage.shuffleWriteBytes() for stage in stages
    )


def max_task_row_fraction(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition of ``df``, as a measure of skew."""
    sizes = [
        size
        for _, size in df.select(F.spark_partition_id().alias("task"))
        .groupBy("task")
        .count()
        .collect()
    ]
    return max(sizes) / sum(sizes)


class SimulatedCrash(Exception):
    """Raised to simulate the process being terminated."""


@contextmanager
def stop_at(owner: type, method: str, call: int = 1) -> Iterator[None]:
    """Patch a method to raise :class:`SimulatedCrash` instead of running on invocation number ``call``."""
    original = getattr(owner, method)
    call_counter = count(1)

    def call_or_crash(*args):
        if next(call_counter) == call:
            raise SimulatedCrash
        return original(*args)

    with patch.object(owner, method, call_or_crash):
        yield
