"""Import the platform's tables from CSV files and quarantine malformed records."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courselens.functions.text import is_blank, is_word
from courselens.functions.totals import count_cells_where, sum_text_length
from courselens.session import run_concurrently
from courselens.sources.csv_records import TOO_FEW, TOO_MANY, CsvDialect, CsvRecords
from courselens.sources.schemas import (
    EXPORT_SCHEMAS,
    SCHEMAS,
    SETTINGS_SCHEMAS,
    SourceError,
)
from courselens.storage.folders import Folder
from courselens.storage.publishing import publish
from courselens.storage.scratch import scratch_scope

QUARANTINE = "quarantine"


def import_csv(
    spark: SparkSession,
    csv_dir: str,
    output_dir: str,
    dialect: CsvDialect = CsvDialect(),
    max_broken_share: float = 1,
) -> DataFrame:
    """Load each table from ``<csv_dir>/<table>.csv`` into ``<output_dir>/<table>.parquet`` for downstream jobs.

    The six exports are required; the logs and settings lists are optional. Malformed records are routed to
    ``<output_dir>/quarantine``. Nothing is written if a table's fraction of malformed records exceeds
    ``max_broken_share``, or if any settings list entry is malformed, since the reports would silently lose courses.

    Returns one row per table, computed from the written output: counts of loaded records and of records with
    too few or too many fields, plus control totals for the loaded values.
    """
    tables = [
        table
        for table in SCHEMAS
        if table in EXPORT_SCHEMAS or Folder(spark, f"{csv_dir}/{table}.csv").exists()
    ]
    with scratch_scope(spark):
        read_tasks = (
            partial(CsvRecords.read, spark, f"{csv_dir}/{table}.csv", table, dialect)
            for table in tables
        )
        parsed = run_concurrently(spark, *read_tasks)
        run_concurrently(
            spark,
            *(
                partial(_check_broken_share, records, max_broken_share)
                for records in parsed
            ),
        )
        results = {f"{records.table}.parquet": records.sound for records in parsed}
        results[QUARANTINE] = reduce(
            DataFrame.union, (records.broken for records in parsed)
        )
        written = publish(spark, results, output_dir)

    load_stats = reduce(
        DataFrame.union,
        (_summarize_table(table, written[f"{table}.parquet"]) for table in tables),
    )
    reasons = {"short_rows": TOO_FEW, "long_rows": TOO_MANY}
    counts = (
        F.count_if(F.col("reason") == reason).alias(name)
        for name, reason in reasons.items()
    )
    totals = load_stats.join(
        written[QUARANTINE].groupBy("table_name").agg(*counts), "table_name", "left"
    ).fillna(0)
    return totals.select(*load_stats.columns[:2], *reasons, *load_stats.columns[2:])


def _check_broken_share(records: CsvRecords, max_broken_share: float) -> None:
    threshold = 0 if records.table in SETTINGS_SCHEMAS else max_broken_share
    if threshold < 1:
        malformed_count = records.broken.count()
        total_count = records.parsed.count()
        if malformed_count > threshold * total_count:
            raise SourceError(
                f"{malformed_count} of the {total_count} records of {records.table} are broken"
            )


def _summarize_table(table: str, df: DataFrame) -> DataFrame:
    return df.agg(
        F.lit(table).alias("table_name"),
        F.count("*").alias("loaded_rows"),
        count_cells_where(F.isnull, df.schema).alias("null_cells"),
        count_cells_where(is_blank, df.schema).alias("blank_cells"),
        count_cells_where(partial(is_word, word="NULL"), df.schema).alias(
            "null_text_cells"
        ),
        sum_text_length(df.schema).alias("text_length"),
    )
