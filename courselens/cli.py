"""Command-line interface: ``courselens <command>``, or ``spark-submit courselens/__main__.py <command>``."""

from __future__ import annotations

import inspect
import logging
import sys
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courselens import queries
from courselens.jobs.audit_refresh import LibraryFlags
from courselens.jobs.channel_typing import type_channels
from courselens.jobs.csv_import import QUARANTINE, import_csv
from courselens.jobs.database_run import run_in_database
from courselens.jobs.fixes import apply_audit_fixes
from courselens.jobs.log_merge import ContentItems, Placements
from courselens.jobs.reports import publish_reports, run_curation
from courselens.jobs.retirement import retire_test_courses
from courselens.jobs.transcripts import publish_transcripts
from courselens.plans.replay import replay_changes
from courselens.plans.rules import Mode
from courselens.session import build_session
from courselens.settings import Settings
from courselens.sources.catalog import Catalog
from courselens.sources.csv_records import CsvDialect
from courselens.sources.readers import FILE_FORMATS, DatabaseSource, FolderSource
from courselens.sources.schemas import SourceError
from courselens.storage.database import Database, ReleaseError
from courselens.storage.publishing import publish
from courselens.storage.scratch import scratch_scope
from courselens.streaming.alerts import TemplateAlerts, WithdrawalAlerts
from courselens.streaming.certificates import CertificateStatus, DailyCertificates
from courselens.streaming.drafts import UnpublishedCourses
from courselens.streaming.sessions import EditSessions
from courselens.streaming.stale_tests import StaleTestAlerts

MONITORS = {
    "daily-certificates": DailyCertificates,
    "certificate-status": CertificateStatus,
    "unpublished-courses": UnpublishedCourses,
    "template-alerts": TemplateAlerts,
    "edit-sessions": EditSessions,
    "withdrawal-alerts": WithdrawalAlerts,
    "stale-test-alerts": StaleTestAlerts,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 0 on success, 1 if source validation fails or a release is missing."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("courselens").setLevel(logging.INFO)
    if arguments.command == "list":
        for name, query in get_named_queries().items():
            print(f"{name:34}{inspect.getdoc(query)}")
        return 0
    try:
        arguments.run(build_session(arguments.master), arguments)
    except (SourceError, ReleaseError) as error:
        print(f"courselens: {error}", file=sys.stderr)
        return 1
    return 0


def get_named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the functions defined in :mod:`courselens.queries`, keyed by name in definition order."""
    functions = {
        name: value
        for name, value in vars(queries).items()
        if inspect.isfunction(value)
    }
    return {
        name: function
        for name, function in functions.items()
        if function.__module__ == queries.__name__
    }


def _publish(spark: SparkSession, arguments: Namespace) -> None:
    """Publish the four reports."""
    publish_reports(
        _load_catalog(spark, arguments), arguments.output, arguments.rules
    ).show(truncate=False)


def _store(spark: SparkSession, arguments: Namespace) -> None:
    """Store the exports as tables of a database, and publish the four reports there as views."""
    catalog = _load_catalog(spark, arguments)
    run_in_database(catalog, _get_database(spark, arguments), arguments.rules).show(
        truncate=False
    )


def _changes(spark: SparkSession, arguments: Namespace) -> None:
    """Count the rows that the last release of a database added to each report and removed from it."""
    row_delta = F.col("rows_after") - F.col("rows_before")
    totals = [
        F.zeroifnull(F.sum(F.greatest(delta, F.lit(0))))
        for delta in (row_delta, -row_delta)
    ]
    for report, changes in _get_database(spark, arguments).changes().items():
        added, removed = changes.agg(*totals).first()
        print(f"{report}: {added} rows added, {removed} removed")


def _roll_back(spark: SparkSession, arguments: Namespace) -> None:
    """Make the reports of a database show again what they did before its last release."""
    print(f"now at release {_get_database(spark, arguments).roll_back().number}")


def _import(spark: SparkSession, arguments: Namespace) -> None:
    """Load the exports, and any logs and settings lists, from CSV files, and quarantine the broken records."""
    line_end = "\r\n" if arguments.crlf else "\n"
    has_header = not arguments.no_header
    dialect = CsvDialect(
        has_header,
        arguments.separator,
        line_end,
        arguments.encoding,
        arguments.split_above,
    )
    import_csv(
        spark, arguments.input, arguments.output, dialect, arguments.max_broken_share
    ).show(truncate=False)
    quarantine = spark.read.parquet(f"{arguments.output}/{QUARANTINE}")
    quarantine.groupBy("table_name", "reason", "column_name").count().show(
        100, truncate=False
    )


def _fix(spark: SparkSession, arguments: Namespace) -> None:
    """Write the catalog with survey templates replaced by clones and readable durations as HH:MM."""
    changes = apply_audit_fixes(_load_catalog(spark, arguments), arguments.output)
    changes.groupBy("rule_name").sum("changed_rows").show()


def _curate(spark: SparkSession, arguments: Namespace) -> None:
    """Publish the content listing and the course audit."""
    run_curation(
        _load_catalog(spark, arguments), arguments.output, arguments.rules
    ).show(truncate=False)


def _validate(spark: SparkSession, arguments: Namespace) -> None:
    """Split the channel export into a typed table and a quarantine."""
    type_channels(_load_catalog(spark, arguments), arguments.output).groupBy(
        "accepted"
    ).count().show()


def _retire(spark: SparkSession, arguments: Namespace) -> None:
    """Write the catalog without the stale test courses that nothing depends on, and an archive of those."""
    retire_test_courses(_load_catalog(spark, arguments), arguments.output).groupBy(
        "status"
    ).count().show()


def _transcripts(spark: SparkSession, arguments: Namespace) -> None:
    """Publish each learner's training record, and the certificates that are in none."""
    records = publish_transcripts(_load_catalog(spark, arguments), arguments.output)
    records.selectExpr(
        "count(DISTINCT user_id) AS learners", "sum(certificate_count) AS certificates"
    ).show()


def _sync(spark: SparkSession, arguments: Namespace) -> None:
    """Bring the stored items, placements and library flags up to date from the change logs."""
    catalog = _load_catalog(spark, arguments)
    ContentItems(catalog, f"{arguments.output}/content_items").catch_up()
    Placements(catalog, f"{arguments.output}/placements").catch_up()
    findings = LibraryFlags(catalog, f"{arguments.output}/library_flags").catch_up()
    findings.groupBy("rule_name", "outcome").count().orderBy(
        "rule_name", "outcome"
    ).show(truncate=False)


def _monitor(spark: SparkSession, arguments: Namespace) -> None:
    """Run a monitor, resuming from where it stopped."""
    MONITORS[arguments.name](_load_catalog(spark, arguments), arguments.output).start(
        arguments.every
    ).awaitTermination()


def _query(spark: SparkSession, arguments: Namespace) -> None:
    """Run one query on Parquet exports and publish its result."""
    with scratch_scope(spark):
        result = get_named_queries()[arguments.name](
            spark, arguments.input, _load_settings(arguments)
        )
        publish(spark, {arguments.name: result}, arguments.output)[
            arguments.name
        ].show()


def _load_settings(arguments: Namespace) -> Settings:
    settings = (
        Settings.from_json(arguments.settings.read_text(encoding="utf-8"))
        if arguments.settings
        else Settings()
    )
    overrides = {
        name: value
        for name in ("audit_date", "database")
        if (value := vars(arguments).get(name))
    }
    if vars(arguments).get("as_of"):
        overrides.setdefault("audit_date", arguments.as_of.date())
    return replace(settings, **overrides)


def _get_database(spark: SparkSession, arguments: Namespace) -> Database:
    return Database(
        spark, _load_settings(arguments).database or "courselens", arguments.output
    )


def _load_catalog(spark: SparkSession, arguments: Namespace) -> Catalog:
    if arguments.format == "database":
        catalog = Catalog(
            DatabaseSource(spark, arguments.input), _load_settings(arguments)
        )
    else:
        catalog = Catalog(
            FolderSource(spark, arguments.input, arguments.format),
            _load_settings(arguments),
        )
    return (
        replay_changes(catalog, arguments.as_of)
        if vars(arguments).get("as_of")
        else catalog
    )


def _log_time(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    if timestamp.tzinfo:
        raise ArgumentTypeError("the times of the logs have no zone")
    return timestamp


def _build_parser() -> ArgumentParser:
    common = ArgumentParser(add_help=False)
    common.add_argument("--output", required=True, help="folder for the results")
    common.add_argument(
        "--settings", type=Path, help="JSON file that overrides the default settings"
    )
    common.add_argument("--master", help="Spark master, unless spark-submit gives one")
    exports = ArgumentParser(add_help=False)
    exports.add_argument("--input", required=True, help="where the exports are")
    exports.add_argument(
        "--audit-date", type=date.fromisoformat, help="YYYY-MM-DD; today by default"
    )
    database = ArgumentParser(add_help=False)
    database.add_argument("--database", help="the database whose views the reports are")
    dialect = ArgumentParser(add_help=False, parents=[exports])
    dialect.add_argument(
        "--no-header", action="store_true", help="the files start with a record"
    )
    dialect.add_argument(
        "--separator", default=CsvDialect.separator, help="between the fields"
    )
    dialect.add_argument(
        "--crlf",
        action="store_true",
        help="records end in a carriage return and a line feed",
    )
    dialect.add_argument("--encoding", default=CsvDialect.encoding, help="of the files")
    dialect.add_argument(
        "--split-above",
        type=int,
        default=CsvDialect.whole_file_bytes,
        help="bytes of a file that one task may parse",
    )
    source = ArgumentParser(add_help=False, parents=[exports])
    source.add_argument(
        "--format",
        choices=[*FILE_FORMATS, "database"],
        default="parquet",
        help="of the input",
    )
    reports = ArgumentParser(add_help=False, parents=[database])
    reports.add_argument(
        "--rules",
        type=Mode,
        choices=list(Mode),
        default=Mode.AS_WRITTEN,
        help="form of the rules",
    )
    reports.add_argument(
        "--as-of",
        type=_log_time,
        help="apply the change logs up to this time, whose day is the default audit date",
    )

    parser = ArgumentParser(
        prog="courselens",
        description="Reports, audits and monitors for a learning catalog.",
    )
    commands = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str,
        run: Callable[[SparkSession, Namespace], None],
        *parents: ArgumentParser,
    ) -> ArgumentParser:
        command = commands.add_parser(
            name, help=run.__doc__, description=run.__doc__, parents=[common, *parents]
        )
        command.set_defaults(run=run)
        return command

    add_command("publish", _publish, source, reports)
    add_command("store", _store, source, reports)
    add_command("changes", _changes, database)
    add_command("roll-back", _roll_back, database)
    add_command("import", _import, dialect).add_argument(
        "--max-broken-share",
        type=float,
        default=1,
        help="write nothing if more of a table is broken, such as 0.01",
    )
    add_command("fix", _fix, source)
    add_command("curate", _curate, source, reports)
    add_command("validate", _validate, source)
    add_command("retire", _retire, source)
    add_command("transcripts", _transcripts, source)
    add_command("sync", _sync, source)
    monitor = add_command("monitor", _monitor, source)
    monitor.add_argument("name", choices=list(MONITORS))
    monitor.add_argument(
        "--every", help='keep running at this interval, such as "1 minute"'
    )
    add_command("query", _query, exports).add_argument(
        "name", choices=list(get_named_queries()), metavar="name"
    )
    commands.add_parser("list", help="Show the queries and what each returns.")
    return parser
