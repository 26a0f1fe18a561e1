"""Parallel record boundary detection for large CSV files with multiline quoted values.

A line's starting quote state is unknown in isolation, but its end state can be computed for both cases.
Each line, and so each sequence of lines, is a transition that preserves, toggles or resets the state. The
transitions are composed within each file split and then across splits, using one summary row per split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from courselens.storage.scratch import materialize

_SPLIT_KEY = ["source_file", "split"]


def assemble_records(
    text_df: DataFrame, separator: str, line_separator: str, encoding: str
) -> DataFrame:
    """Return each record's raw ``text``, its ``source_file`` and whether it ``is_first`` in that file.

    ``text_df`` must come directly from Spark's text reader. Lines are shuffled once, by split, and empty
    lines between records are skipped.
    """
    split_window = Window.partitionBy(_SPLIT_KEY).orderBy("place")
    lines = _with_prior_quote_state(
        _scan_lines(text_df, separator, encoding), split_window
    )
    entered_quoted = F.col("entered_quoted")
    fragments = materialize(
        lines.join(_resolve_split_start_states(lines), _SPLIT_KEY)
        .withColumns(
            {
                "continues": _starts_quoted(entered_quoted),
                "is_open": _ends_quoted(entered_quoted),
            }
        )
        .filter(F.col("continues") | (F.col("text") != ""))
        .withColumn("record", F.count_if(~F.col("continues")).over(split_window))
        .groupBy(*_SPLIT_KEY, "record")
        .agg(
            _concat_lines(["place"], line_separator),
            F.max_by("is_open", "place").alias("is_open"),
        )
        .withColumn("is_first", (F.col("split") == 0) & (F.col("record") == 1))
    )

    # Record 0 continues a record from an earlier split. Only a split's first and last fragments can be partial.
    has_start = F.col("record") > 0
    order_by = ["split", "record"]
    is_complete = has_start & ~F.col("is_open")
    cross_split_records = (
        fragments.filter(~is_complete)
        .withColumn(
            "number",
            F.count_if(has_start).over(
                Window.partitionBy("source_file").orderBy(order_by)
            ),
        )
        .groupBy("source_file", "number")
        .agg(
            _concat_lines(order_by, line_separator),
            F.bool_or("is_first").alias("is_first"),
        )
        .drop("number")
    )
    return (
        fragments.filter(is_complete)
        .select(cross_split_records.columns)
        .union(cross_split_records)
    )


def _scan_lines(text_df: DataFrame, separator: str, encoding: str) -> DataFrame:
    """Flag whether each line ends inside quotes if it starts unquoted (``if_plain``) or quoted (``if_quoted``)."""
    line = (
        F.col("value")
        if encoding.upper() == "UTF-8"
        else F.decode(F.col("value").cast("binary"), encoding)
    )
    # A quote only opens a value at the start of a field, and a doubled quote closes and reopens it.
    closed_quotes = '(?:"[^"]*+")*+'
    open_quote_pattern = (
        rf'(?s)\A(?:{closed_quotes}(?!")(?>.*?\Q{separator}\E))*+{closed_quotes}"'
    )
    has_quote = line.contains('"')
    return text_df.select(
        F.col("_metadata.file_path").alias("source_file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("place"),
        line.alias("text"),
        (has_quote & line.rlike(open_quote_pattern)).alias("if_plain"),
        (~has_quote | F.concat(F.lit('"'), line).rlike(open_quote_pattern)).alias(
            "if_quoted"
        ),
    )


def _resolve_split_start_states(lines: DataFrame) -> DataFrame:
    """Compute whether each split starts inside a quoted value (``entered_quoted``)."""
    end_states = (
        F.max_by(_ends_quoted(F.lit(start_state)), "place")
        for start_state in (False, True)
    )
    splits = (
        lines.groupBy(_SPLIT_KEY)
        .agg(*end_states)
        .toDF(*_SPLIT_KEY, "if_plain", "if_quoted")
    )
    splits = _with_prior_quote_state(
        splits, Window.partitionBy("source_file").orderBy("split")
    )
    return materialize(
        splits.select(*_SPLIT_KEY, _starts_quoted(F.lit(False)).alias("entered_quoted"))
    )


def _with_prior_quote_state(transitions: DataFrame, window: WindowSpec) -> DataFrame:
    """Add the preceding transitions' toggle parity (``flipped``) and effective start state, if known (``settled``).

    A transition with the same end state for both inputs makes the actual start state irrelevant. Later rows
    behave as if the window had started in the state that, given the toggles so far, produces that end state.
    """
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    if_plain = F.col("if_plain")
    if_quoted = F.col("if_quoted")
    flipped = F.count_if(if_plain & ~if_quoted).over(preceding) % 2 == 1
    start_state = F.last(
        F.when(if_plain == if_quoted, if_plain != F.col("flipped")), ignorenulls=True
    ).over(preceding)
    return transitions.withColumn("flipped", flipped).withColumn("settled", start_state)


def _starts_quoted(entered_quoted: Column) -> Column:
    return F.coalesce("settled", entered_quoted) != F.col("flipped")


def _ends_quoted(entered_quoted: Column) -> Column:
    return F.when(_starts_quoted(entered_quoted), F.col("if_quoted")).otherwise(
        F.col("if_plain")
    )


def _concat_lines(order_by: list[str], line_separator: str) -> Column:
    return F.array_join(
        F.sort_array(F.collect_list(F.struct(*order_by, "text")))["text"],
        line_separator,
    ).alias("text")
