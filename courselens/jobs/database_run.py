"""Load the catalog exports into database tables and build the reports from those tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courselens.functions.totals import count_cells_where, sum_text_length
from courselens.jobs.reports import build_catalog_reports
from courselens.plans.rules import Mode
from courselens.sources.catalog import Catalog
from courselens.sources.readers import DatabaseSource
from courselens.sources.schemas import EXPORT_SCHEMAS, SETTINGS_SCHEMAS
from courselens.storage.database import Database
from courselens.storage.scratch import scratch_scope

# Bucket each table by its join or grouping key. Certificates are omitted: they are aggregated before any shuffle.
BUCKET_KEYS = {
    "assignments": "channel_id",
    "channels": "channel_id",
    "visibility": "channel_id",
    "content_items": "content_id",
}


def run_in_database(
    source_catalog: Catalog, database: Database, mode: Mode = Mode.AS_WRITTEN
) -> DataFrame:
    """Store the exports in ``database``, then build the four reports from its tables and publish them there.

    Returns one row of control totals per ``source`` table and ``report``, computed by reading each back by name.
    """
    db_catalog = store_catalog(source_catalog, database)
    with scratch_scope(db_catalog.spark):
        reports = build_catalog_reports(db_catalog, mode)
        database.publish(reports)
    kinds = dict.fromkeys(EXPORT_SCHEMAS | SETTINGS_SCHEMAS, "source") | dict.fromkeys(
        reports, "report"
    )
    return reduce(
        DataFrame.union,
        (
            _summarize_relation(database.read(name), name, kind)
            for name, kind in kinds.items()
        ),
    )


def store_catalog(source_catalog: Catalog, database: Database) -> Catalog:
    """Store the six exports and three settings lists unchanged, and return a catalog backed by ``database``."""
    source_catalog.open_all()
    tables = {name: source_catalog.table(name) for name in EXPORT_SCHEMAS}
    database.store(
        tables | {name: source_catalog.list_table(name) for name in SETTINGS_SCHEMAS},
        BUCKET_KEYS,
    )
    return Catalog(
        DatabaseSource(source_catalog.spark, database.name), source_catalog.settings
    )


def _summarize_relation(df: DataFrame, name: str, kind: str) -> DataFrame:
    return df.agg(
        F.lit(name).alias("relation_name"),
        F.lit(kind).alias("kind"),
        F.count("*").alias("row_count"),
        count_cells_where(F.isnull, df.schema).alias("null_cells"),
        sum_text_length(df.schema).alias("text_length"),
    )
