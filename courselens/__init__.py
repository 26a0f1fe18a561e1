"""Reports, audits and streaming monitors for a learning catalog, built on Apache Spark."""

from courselens.settings import Settings, SurveyTemplate, Workspace
from courselens.sources.catalog import Catalog, open_catalog

__all__ = ["Catalog", "Settings", "SurveyTemplate", "Workspace", "open_catalog"]
