"""Full-name lookups for the staff numbers and usernames referenced in the exports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courselens.functions.text import full_name
from courselens.operators.joins import lookup_join
from courselens.sources.catalog import Catalog

# The full name produced when both first and last name are missing. Reports use it for unknown users.
UNKNOWN_NAME = " "


def build_name_lookup(catalog: Catalog, known_by: str) -> DataFrame:
    """Map each value of the ``users`` column ``known_by`` to its ``full_name``, taking the minimum on conflict."""
    return catalog.users.groupBy(known_by).agg(F.min(full_name()).alias("full_name"))


def with_person_name(
    df: DataFrame,
    catalog: Catalog,
    join_key: str,
    name_column: str,
    known_by: str = "external_id",
) -> DataFrame:
    """Add ``name_column``: the full name of the user whose ``known_by`` matches ``join_key``, or null if unmatched."""
    return lookup_join(
        df,
        build_name_lookup(catalog, known_by).toDF(join_key, name_column),
        join_key,
        "left",
    )
