"""Course profiles: one descriptive row for each of the team's courses.

A course has many ``assignments`` rows and can have several ``channels``, ``visibility`` and
``users`` rows. Its profile is the combination that sorts first. The sources are independent, so
each is deduplicated to its first row before joining, which avoids building the cross product.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courselens.functions.parsing import date_of
from courselens.functions.text import unquote
from courselens.operators.ranking import first_per_key
from courselens.plans.kinds import get_course_rows
from courselens.plans.people import UNKNOWN_NAME, with_person_name
from courselens.plans.scope import get_course_scope, get_course_scoping_rows
from courselens.sources.catalog import Catalog

PROFILE_COLUMNS = (
    "created_on",
    "channel_id",
    "channel_external_id",
    "channel_type",
    "course_name",
    "description",
    "duration",
    "in_catalog",
    "segments",
    "creator_id",
    "notifies_instructor",
    "creator_name",
    "icon_href",
)

# Listed in sort precedence, used to resolve conflicts between a course's `channels` rows.
_DETAIL_COLUMNS = (
    "created_on",
    "description",
    "duration",
    "in_catalog",
    "segments",
    "creator_id",
    "notifies_instructor",
    "icon_href",
)


def get_course_identities(catalog: Catalog) -> DataFrame:
    """Return each course's external id, type and name, taken from its row with the lowest ``content_id``."""
    return extract_course_identities(get_course_rows(catalog))


def get_course_headers(catalog: Catalog) -> DataFrame:
    """Deduplicate course rows on their channel columns, keeping the lowest ``content_id`` of each group."""
    headers = get_course_rows(catalog).groupBy(
        "channel_id", "channel_external_id", "channel_type", "channel_name"
    )
    return headers.agg(F.min(F.struct("content_id"))["content_id"].alias("content_id"))


def extract_course_identities(course_rows: DataFrame) -> DataFrame:
    """Build the :func:`get_course_identities` output from course rows or :func:`get_course_headers` output."""
    order_by = ["content_id", "channel_external_id", "channel_type", "course_name"]
    course_rows = course_rows.withColumn("course_name", unquote("channel_name"))
    return first_per_key(
        course_rows.select("channel_id", *order_by), ["channel_id"], order_by
    ).drop("content_id")


def get_scoped_course_identities(catalog: Catalog) -> DataFrame:
    """Return :func:`get_course_identities` filtered to the team's courses."""
    return get_course_identities(catalog).join(
        get_course_scope(catalog).select("channel_id"), "channel_id"
    )


def get_channel_details(
    catalog: Catalog, last_column: str = _DETAIL_COLUMNS[-1]
) -> DataFrame:
    """Return the profile details through ``last_column`` for each channel that meets the course scope criteria.

    Later columns only break ties among rows that agree on the earlier ones, so a rule that needs
    the creation date does not have to read and shuffle descriptions or inline images.
    """
    detail_columns = _DETAIL_COLUMNS[: _DETAIL_COLUMNS.index(last_column) + 1]
    channel_rows = get_course_scoping_rows(catalog).withColumn(
        "created_on", date_of("created_at")
    )
    return first_per_key(
        channel_rows.select("channel_id", *detail_columns),
        ["channel_id"],
        detail_columns,
    )


def build_course_profiles(catalog: Catalog) -> DataFrame:
    """Return one profile for each of the team's courses, regardless of source row order or duplicates."""
    return with_details(
        catalog, get_course_identities(catalog), get_channel_details(catalog)
    ).select(*PROFILE_COLUMNS)


def with_details(catalog: Catalog, courses: DataFrame, details: DataFrame) -> DataFrame:
    """Inner join ``courses`` to :func:`get_channel_details` output and add ``creator_name``."""
    enriched = with_person_name(
        courses.join(details, "channel_id"), catalog, "creator_id", "creator_name"
    )
    return enriched.fillna({"creator_name": UNKNOWN_NAME})
