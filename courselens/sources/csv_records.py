"""Read CSV files that may contain malformed records or invalid values."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType

from courselens.sources.csv_splits import assemble_records
from courselens.sources.readers import FILE_FORMATS
from courselens.sources.schemas import REQUIRED_COLUMNS, SCHEMAS, SourceError
from courselens.storage.scratch import materialize

TOO_FEW = "too_few_fields"
TOO_MANY = "too_many_fields"
BAD_QUOTES = "bad_quotes"
MISSING_VALUE = "missing_value"
BAD_VALUE = "bad_value"

# A cast alone would also accept a bare year, and would drop a time zone without applying it.
_LOG_TIMESTAMP_PATTERN = r"\A\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d+)?\z"

# The parser preallocates space for this many fields, and fails on a record with more.
_MAX_FIELDS = 1 << 20
_CORRUPT_RECORD_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "raw_text",
}

# Encodings in which line endings can be detected from any byte offset, and extensions of unsplittable compressed files.
_SPLITTABLE_ENCODINGS = {"UTF-8", "ISO-8859-1"}
_UNSPLITTABLE_FILE_PATTERN = r"\.(?:deflate|gz|gzip|lz4|snappy|zst|zstd)$"


@dataclass(frozen=True)
class CsvDialect:
    """CSV format options. Quoting follows RFC 4180: an unquoted empty field is null, and ``""`` is the empty string.

    A file of up to ``whole_file_bytes`` is parsed by a single task. Larger files are split, which costs a shuffle and
    several times the work, so it is only worthwhile when the cluster would otherwise wait minutes for that task.
    """

    header: bool = True
    separator: str = ","
    line_end: str = "\n"
    encoding: str = "UTF-8"
    whole_file_bytes: int = 8 << 30

    def is_split(self) -> Column:
        """Return whether a row's file is split. Spark evaluates this from the listing, without opening the file."""
        is_large = F.col("_metadata.file_size") > self.whole_file_bytes
        is_unsplittable = F.col("_metadata.file_name").rlike(_UNSPLITTABLE_FILE_PATTERN)
        return (
            is_large
            & ~is_unsplittable
            & F.lit(self.encoding.upper() in _SPLITTABLE_ENCODINGS)
        )

    def reader_options(self) -> dict:
        """Return the Spark CSV reader options for this dialect."""
        options = {
            "header": self.header,
            "sep": self.separator,
            "lineSep": self.line_end,
            "encoding": self.encoding,
        }
        return FILE_FORMATS["csv"] | options | {"maxColumns": _MAX_FIELDS}

    def record(self, columns: list[str]) -> Column:
        """Serialize the given columns as a CSV record."""
        quote = F.lit('"')
        quoted = (
            F.concat(quote, F.replace(name, quote, F.lit('""')), quote)
            for name in columns
        )
        return F.concat_ws(
            self.separator, *(F.ifnull(field, F.lit("")) for field in quoted)
        )

    def field_count(self, record: Column) -> Column:
        """Count the fields in a raw record: the number of separators outside quotes, plus one."""
        separator = rf"\Q{self.separator}\E"
        unquoted = F.regexp_replace(record, rf'(?<=^|{separator})(?:"[^"]*+")++', "")
        return F.regexp_count(unquoted, F.lit(separator)) + 1


@dataclass(frozen=True)
class CsvRecords:
    """A table's parsed CSV records, classified as valid (:attr:`sound`) or invalid (:attr:`broken`)."""

    table: str
    dialect: CsvDialect
    parsed: DataFrame

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        path: str,
        table: str,
        dialect: CsvDialect = CsvDialect(),
    ) -> CsvRecords:
        """Parse the file or directory at ``path``.

        A header that does not match the declared schema fails the run, since every record would be misread.
        """
        schema = StructType(
            [
                StructField(name, StringType())
                for name in [*SCHEMAS[table].names, "raw_text"]
            ]
        )
        try:
            records = spark.read.load(
                path,
                "csv",
                schema,
                **dialect.reader_options(),
                **_CORRUPT_RECORD_OPTIONS,
            )
            lines = spark.read.text(path, lineSep=dialect.line_end).filter(
                dialect.is_split()
            )
        except AnalysisException as error:
            raise SourceError(f"table {table} cannot be read from {path}") from error
        parsed = records.filter(~dialect.is_split()).select(
            *schema.names, F.col("_metadata.file_path")
        )
        if not lines.isEmpty():
            parsed = parsed.union(_parse_splits(lines, schema, dialect))
        # Spark only checks the field count when it reads every column, so materialize before any column pruning.
        return cls(
            table, dialect, materialize(parsed.toDF(*schema.names, "source_file"))
        )

    @property
    def sound(self) -> DataFrame:
        """The records with the expected field count and valid values, cast to the table's schema.

        Any string is valid in an export. Only logs and settings lists have typed and required columns.
        """
        valid_records = self.parsed.filter(
            F.isnull("raw_text") & F.isnull(self._first_fault())
        )
        return valid_records.select(*map(_cast_column, SCHEMAS[self.table]))

    @property
    def broken(self) -> DataFrame:
        """The invalid records, with ``table_name``, ``source_file``, ``raw_text``, ``field_count`` and ``reason``.

        For a missing or invalid value, ``column_name`` names the column and ``raw_text`` is rebuilt with quoted fields.
        """
        columns = SCHEMAS[self.table].names
        record = F.btrim("raw_text", F.lit(self.dialect.line_end))
        field_count = self.dialect.field_count(record)
        value_error = F.when(F.isnull("raw_text"), self._first_fault())
        parse_error = (
            F.when(field_count < len(columns), TOO_FEW)
            .when(field_count > len(columns), TOO_MANY)
            .otherwise(BAD_QUOTES)
        )
        return self.parsed.filter(
            F.isnotnull("raw_text") | F.isnotnull(value_error)
        ).select(
            F.lit(self.table).alias("table_name"),
            "source_file",
            F.coalesce(record, self.dialect.record(columns)).alias("raw_text"),
            F.coalesce(field_count, F.lit(len(columns))).alias("field_count"),
            F.coalesce(value_error[0], parse_error).alias("reason"),
            value_error[1].alias("column_name"),
        )

    def _first_fault(self) -> Column:
        """Return the reason and column name of a record's first validation error, or null if it has none."""
        errors = [F.lit(None).cast("array<string>")]
        for column in SCHEMAS[self.table]:
            if column.name in REQUIRED_COLUMNS.get(self.table, ()):
                errors.append(
                    F.when(F.isnull(column.name), F.lit([MISSING_VALUE, column.name]))
                )
            if column.dataType != StringType():
                cast_failed = F.isnotnull(column.name) & F.isnull(_cast_column(column))
                errors.append(F.when(cast_failed, F.lit([BAD_VALUE, column.name])))
        return F.coalesce(*errors)


def _cast_column(column: StructField) -> Column:
    raw_value = F.col(column.name)
    if column.dataType == TimestampNTZType():
        raw_value = F.when(raw_value.rlike(_LOG_TIMESTAMP_PATTERN), raw_value)
    return raw_value.try_cast(column.dataType).alias(column.name)


def _parse_splits(
    lines: DataFrame, schema: StructType, dialect: CsvDialect
) -> DataFrame:
    """Parse ``lines`` into the rows that Spark's CSV reader would produce, each with its source file."""
    records = assemble_records(
        lines, dialect.separator, dialect.line_end, dialect.encoding
    )
    options = {
        name: str(value)
        for name, value in (dialect.reader_options() | _CORRUPT_RECORD_OPTIONS).items()
    }
    records = records.withColumn("fields", F.from_csv("text", schema.toDDL(), options))
    if dialect.header:
        expected_columns = schema.names[:-1]
        header_matches = F.array(
            *(F.lower(F.col("fields")[name]) for name in expected_columns)
        ) == F.lit(expected_columns)
        error_message = F.concat(
            F.lit("CSV header does not conform to the schema in "), "source_file"
        )
        header_check = F.assert_true(
            header_matches & F.isnull("fields.raw_text"), error_message
        )
        records = records.filter(
            ~F.when(F.col("is_first"), F.isnull(header_check)).otherwise(False)
        )
    return records.select("fields.*", "source_file")
