"""Table-level control totals, used to verify that a job copied its data unchanged."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType


def count_cells_where(predicate: Callable[[str], Column], schema: StructType) -> Column:
    """Return an aggregate expression that counts the cells matching ``predicate`` across all columns."""
    return sum(F.count_if(predicate(name)) for name in schema.names)


def sum_text_length(schema: StructType) -> Column:
    """Return an aggregate expression for the total length of all string columns, in code points."""
    string_columns = (
        field.name for field in schema if isinstance(field.dataType, StringType)
    )
    return sum(
        (F.zeroifnull(F.sum(F.length(name))) for name in string_columns),
        F.lit(0).cast("long"),
    )
