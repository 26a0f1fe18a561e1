"""The catalog passed to every plan: the platform's tables and the team's settings."""

from __future__ import annotations

from functools import cached_property, partial

from pyspark.sql import DataFrame, Row, SparkSession

from courselens.session import run_concurrently, apply_runtime_defaults
from courselens.settings import Settings, SurveyTemplate, Workspace
from courselens.sources.readers import FolderSource, Source
from courselens.sources.schemas import EXPORT_SCHEMAS, SCHEMAS, SourceError

# Settings lists are maintained by hand and become literal filters that are pushed down to the file scans.
MAX_LIST_ENTRIES = 10_000


def _table_property(name: str) -> property:
    return property(lambda catalog: catalog.table(name), doc=f"The ``{name}`` table.")


class Catalog:
    """Tables and settings for a single run.

    Each table is opened lazily and its DataFrame is reused. This pins its file listing, so everything
    derived from one ``Catalog`` sees the same snapshot of an export folder.
    """

    assignments = _table_property("assignments")
    channels = _table_property("channels")
    content_items = _table_property("content_items")
    visibility = _table_property("visibility")
    users = _table_property("users")
    certificates = _table_property("certificates")
    assignment_changes = _table_property("assignment_changes")
    content_updates = _table_property("content_updates")

    def __init__(self, source: Source, settings: Settings | None = None):
        self.source = source
        self.spark = apply_runtime_defaults(source.spark)
        self.settings = settings or Settings()
        self._tables: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        """Return the named table with its declared schema."""
        if name not in self._tables:
            self._tables[name] = self.source.read(name)
        return self._tables[name]

    def open_all(self) -> None:
        """Eagerly open the six exports and three lists. A missing table or column raises :class:`SourceError`."""
        export_loaders = [partial(self.table, name) for name in EXPORT_SCHEMAS]
        list_loaders = [
            lambda: self.team_ids,
            lambda: self.workspaces,
            lambda: self.survey_templates,
        ]
        run_concurrently(self.spark, *export_loaders, *list_loaders)

    @cached_property
    def team_ids(self) -> list[str]:
        """Staff numbers of the curation team."""
        if self.settings.team_ids is not None:
            return list(self.settings.team_ids)
        return [row.user_id for row in self._read_list("team_members")]

    @cached_property
    def workspaces(self) -> list[Workspace]:
        """The workspaces that make up the content library."""
        if self.settings.workspaces is not None:
            return list(self.settings.workspaces)
        return [Workspace(*row) for row in self._read_list("workspaces")]

    @cached_property
    def survey_templates(self) -> list[SurveyTemplate]:
        """The surveys that must be cloned before they are placed."""
        if self.settings.survey_templates is not None:
            return list(self.settings.survey_templates)
        return [SurveyTemplate(*row) for row in self._read_list("survey_templates")]

    def list_table(self, name: str) -> DataFrame:
        """Return a settings list as a DataFrame, falling back to the source table if it is not configured."""
        configured_entries = {
            "team_members": self.settings.team_ids
            and tuple(zip(self.settings.team_ids)),
            "workspaces": self.settings.workspaces,
            "survey_templates": self.settings.survey_templates,
        }[name]
        return (
            self.table(name)
            if configured_entries is None
            else self.spark.createDataFrame(list(configured_entries), SCHEMAS[name])
        )

    def _read_list(self, name: str) -> list[Row]:
        rows = self.table(name).take(MAX_LIST_ENTRIES + 1)
        if len(rows) > MAX_LIST_ENTRIES:
            raise SourceError(
                f"settings list {name} has more than {MAX_LIST_ENTRIES} entries"
            )
        if any(value is None for row in rows for value in row):
            raise SourceError(f"settings list {name} has a null value")
        return rows


def open_catalog(
    spark: SparkSession, folder: str, settings: Settings | None = None
) -> Catalog:
    """Return a catalog backed by the ``<table>.parquet`` entries in ``folder``."""
    return Catalog(FolderSource(spark, str(folder)), settings)
