"""File and database readers for the platform's source tables."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Protocol

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from courselens.sources.schemas import SCHEMAS, SourceError, conform_to_schema

# Reader options for each supported file format.
FILE_FORMATS: dict[str, dict] = {
    "parquet": {},
    "orc": {},
    # RFC 4180 with a header. An unquoted empty field is null and "" is the empty string; Spark
    # only distinguishes them when nullValue is a sentinel that never occurs in the data.
    "csv": {
        "header": True,
        "enforceSchema": False,
        "multiLine": True,
        "escape": '"',
        "charToEscapeQuoteEscaping": '"',
        "nullValue": "\0null\0",
    },
}


class Source(Protocol):
    """Interface for reading tables by name with their declared schemas."""

    spark: SparkSession

    def read(self, table: str) -> DataFrame:
        """Read the table's current contents as a batch DataFrame."""

    def stream(self, table: str) -> DataFrame:
        """Read the table as a streaming DataFrame."""


@dataclass(frozen=True)
class FolderSource:
    """A folder with one ``<table>.<format>`` file or directory per table, in one of :data:`FILE_FORMATS`.

    ``max_batch_bytes`` limits the streaming micro-batch size, so a backlog is processed incrementally.
    """

    spark: SparkSession
    folder: str
    file_format: str = "parquet"
    max_batch_bytes: int = 256 * 1024**3

    def read(self, table: str) -> DataFrame:
        path = f"{self.folder}/{table}.{self.file_format}"
        try:
            return conform_to_schema(
                self.spark.read.load(
                    path, self.file_format, **FILE_FORMATS[self.file_format]
                ),
                table,
            )
        except AnalysisException as error:
            raise SourceError(f"table {table} cannot be read from {path}") from error

    def stream(self, table: str) -> DataFrame:
        self.read(
            table
        )  # Validate first: an explicit schema would silently fill missing columns with nulls.
        # Use a glob so the path can match either a single file or a directory of incoming files.
        path = f"{self.folder}/{{{table}}}.{self.file_format}"
        # The default maxFileAge would skip files modified more than a week before the newest file.
        options = FILE_FORMATS[self.file_format] | {
            "maxBytesPerTrigger": self.max_batch_bytes,
            "maxFileAge": "36500d",
        }
        return self.spark.readStream.load(
            path, self.file_format, SCHEMAS[table], **options
        )


@dataclass(frozen=True)
class DatabaseSource:
    """A database in the session's table catalog, such as a metastore schema or a JDBC catalog."""

    spark: SparkSession
    database: str

    def read(self, table: str) -> DataFrame:
        try:
            return conform_to_schema(
                self.spark.read.table(f"{self.database}.{table}"), table
            )
        except AnalysisException as error:
            raise SourceError(
                f"table {table} cannot be read from database {self.database}"
            ) from error

    def stream(self, table: str) -> DataFrame:
        return conform_to_schema(
            self.spark.readStream.table(f"{self.database}.{table}"), table
        )
