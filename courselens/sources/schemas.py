"""Declared schemas for the export, change log and settings tables.

All export columns are strings. The reports distinguish null, the empty string and the literal
string ``NULL``, so values are not parsed or normalised on load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


class SourceError(Exception):
    """Raised when a source table is missing or does not match its declared schema."""


def _string_fields(*names: str) -> list[StructField]:
    return [StructField(name, StringType()) for name in names]


_ITEM_FIELDS = _string_fields(
    "content_id",
    "name",
    "origin_channel_id",
    "is_published",
    "publisher_username",
    "last_version_at",
)
_LOG_TIMESTAMP_FIELDS = [
    StructField("changed_at", TimestampNTZType()),
    StructField("logged_at", TimestampNTZType()),
]

EXPORT_SCHEMAS = {
    "assignments": StructType(
        _string_fields(
            "channel_id",
            "channel_external_id",
            "channel_name",
            "channel_type",
            "channel_categories",
            "master_external_id",
            "content_id",
            "content_name",
        )
    ),
    "channels": StructType(
        _string_fields(
            "channel_id",
            "channel_number",
            "channel_name",
            "description",
            "duration",
            "creator_id",
            "created_at",
            "notifies_instructor",
            "in_catalog",
            "icon_href",
        )
    ),
    "content_items": StructType(_ITEM_FIELDS),
    "visibility": StructType(_string_fields("channel_id", "profile_ids")),
    "users": StructType(
        _string_fields("external_id", "username", "first_name", "last_name")
    ),
    "certificates": StructType(_string_fields("channel_id", "user_id", "issued_at")),
}

LOG_SCHEMAS = {
    "assignment_changes": StructType(
        [
            StructField("change_id", LongType()),
            *_string_fields(
                "change_type", "channel_id", "content_id", "content_name", "editor_id"
            ),
            *_LOG_TIMESTAMP_FIELDS,
        ]
    ),
    "content_updates": StructType(
        [StructField("update_id", LongType()), *_ITEM_FIELDS, *_LOG_TIMESTAMP_FIELDS]
    ),
}

SETTINGS_SCHEMAS = {
    "team_members": StructType(_string_fields("user_id")),
    "workspaces": StructType(
        [
            *_string_fields("channel_id", "workspace_name"),
            StructField("holds_assessments", BooleanType()),
        ]
    ),
    "survey_templates": StructType(_string_fields("content_id", "template_name")),
}

SCHEMAS = EXPORT_SCHEMAS | LOG_SCHEMAS | SETTINGS_SCHEMAS

# Columns that the jobs require to be non-null. All export columns are nullable.
REQUIRED_COLUMNS = {
    "assignment_changes": ["change_id", "changed_at", "logged_at"],
    "content_updates": ["update_id", "changed_at", "logged_at"],
    **{name: schema.names for name, schema in SETTINGS_SCHEMAS.items()},
}


def conform_to_schema(df: DataFrame, table: str) -> DataFrame:
    """Select and cast the declared columns of ``table``, raising :class:`SourceError` if any are missing."""
    schema = SCHEMAS[table]
    missing_columns = [name for name in schema.names if name not in df.columns]
    if missing_columns:
        raise SourceError(f"table {table} has no column {', '.join(missing_columns)}")
    return df.selectExpr(
        *(
            f"CAST({column.name} AS {column.dataType.simpleString()}) AS {column.name}"
            for column in schema
        )
    )
