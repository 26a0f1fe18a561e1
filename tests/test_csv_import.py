"""Tests for importing CSV files written without Spark. All records are synthetic, some deliberately malformed."""

from __future__ import annotations

import gzip
from dataclasses import replace
from datetime import datetime
from random import Random

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import SparkRuntimeException

from courselens import open_catalog, queries
from courselens.jobs.csv_import import QUARANTINE, import_csv
from courselens.sources.csv_records import (
    BAD_VALUE,
    MISSING_VALUE,
    TOO_FEW,
    TOO_MANY,
    CsvDialect,
    CsvRecords,
)
from courselens.sources.schemas import EXPORT_SCHEMAS, SCHEMAS, SourceError
from tests.messy_catalog import generate_messy_catalog
from tests.support import to_multiset, run_spec_query

CSV_FRAGMENTS = [
    '"',
    '""',
    ",",
    ";",
    "\\",
    "\n",
    "\r",
    "\r\n",
    " ",
    "\t",
    "\0",
    "#",
    "NULL",
    "ç",
    "🎧",
    "\N{BOM}",
    "a",
]


def record(fields, separator=","):
    return separator.join(
        "" if field is None else '"' + str(field).replace('"', '""') + '"'
        for field in fields
    )


def read(spark, folder, text, dialect=CsvDialect(header=False), table="certificates"):
    (folder / "export.csv").write_bytes(text.encode(dialect.encoding))
    return CsvRecords.read(spark, str(folder / "export.csv"), table, dialect)


def session_with_split_size(spark, split_size):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", split_size)
    return session


def write_exports(folder, tables):
    folder.mkdir()
    for table in EXPORT_SCHEMAS | tables:
        lines = [",".join(SCHEMAS[table].names), *map(record, tables.get(table, []))]
        (folder / f"{table}.csv").write_bytes("\n".join(lines).encode())
    return str(folder)


@pytest.mark.parametrize("whole", [1 << 30, 0], ids=["whole", "split"])
@pytest.mark.parametrize("separator, line_end", [(",", "\n"), (";", "\r\n")])
def test_preserves_valid_values_and_raw_text_of_malformed_records(
    spark, tmp_path, separator, line_end, whole
):
    rng = Random(1)

    def random_value():
        return (
            None
            if rng.random() < 0.15
            else "".join(rng.choices(CSV_FRAGMENTS, k=rng.choice([0, 1, 1, 2, 3, 6])))
        )

    rows = [
        tuple(random_value() for _ in range(rng.choice([2, 3, 3, 3, 4, 9])))
        for _ in range(20_000)
    ]
    rows += [
        ("lone",),
        ("",),
        ("long", "x\n," * 700_000),
        ("long", "y\r\n" * 700_000, None),
        ("wide",) * 30_000,
    ]
    text = line_end.join(record(row, separator) for row in rows)
    dialect = CsvDialect(
        header=False, separator=separator, line_end=line_end, whole_file_bytes=whole
    )
    records = read(session_with_split_size(spark, "128k"), tmp_path, text, dialect)
    assert to_multiset(records.sound.toArrow()) == to_multiset(
        row for row in rows if len(row) == 3
    )
    assert to_multiset(
        records.broken.select("raw_text", "field_count", "reason").toArrow()
    ) == to_multiset(
        (record(row, separator), len(row), TOO_FEW if len(row) < 3 else TOO_MANY)
        for row in rows
        if len(row) != 3
    )


def test_parses_unquoted_fields_with_literal_embedded_quotes(spark, tmp_path):
    records = read(
        spark, tmp_path, ' a , NULL,\n\n#b,5" disk,\\\n5" disk,7" disk,c,d\n,\n'
    )
    assert to_multiset(records.sound) == to_multiset(
        [(" a ", " NULL", None), ("#b", '5" disk', "\\")]
    )
    assert to_multiset(records.broken.select("raw_text", "reason")) == to_multiset(
        [('5" disk,7" disk,c,d', TOO_MANY), (",", TOO_FEW)]
    )


def test_reads_latin1_with_crlf_and_keeps_record_matching_header(spark, tmp_path):
    lines = [
        "channel_id,profile_ids",
        "c1,CAPACITAÇÃO",
        "channel_id,profile_ids",
        "c2",
        '"a\r\nb",',
        "",
    ]
    dialect = CsvDialect(line_end="\r\n", encoding="ISO-8859-1")
    records = read(spark, tmp_path, "\r\n".join(lines), dialect, "visibility")
    assert to_multiset(records.sound) == to_multiset(
        [("c1", "CAPACITAÇÃO"), ("channel_id", "profile_ids"), ("a\r\nb", None)]
    )
    assert to_multiset(records.broken.select("raw_text")) == to_multiset([("c2",)])


def test_rejects_reordered_header(spark, tmp_path):
    with pytest.raises(Py4JJavaError, match="CSV header does not conform"):
        read(
            spark,
            tmp_path,
            "profile_ids,channel_id\nA,c1\n",
            CsvDialect(),
            "visibility",
        )


def test_split_read_matches_whole_file_read_at_any_split_boundary(spark, tmp_path):
    rng = Random(2)
    # Multiline values whose lines resemble a complete record, or the start or end of one.
    values = [
        'a,b,c\n"d","e","f"\n',
        "\n\n",
        ",\n,",
        '"\n"',
        '",\n,"',
        "ç\n" * 60,
        "",
        None,
    ]
    lines = [record(rng.choices(values, k=rng.choice([2, 3, 3, 4]))) for _ in range(40)]
    lines += 3 * ["", 'a,5" disk,c', "channel_id,user_id,issued_at", '"a"b,c,"d\ne"']
    rng.shuffle(lines)
    text = "\n".join(
        ["", '"Channel_Id",user_id,issued_at', *lines, 'a,b,"never\nclosed']
    )
    dialect = CsvDialect(encoding="ISO-8859-1")
    unsplit_records = read(spark, tmp_path, text, dialect)
    split_records = read(
        session_with_split_size(spark, "61"),
        tmp_path,
        text,
        replace(dialect, whole_file_bytes=0),
    )
    assert (
        to_multiset(split_records.sound)
        == to_multiset(unsplit_records.sound)
        != to_multiset([])
    )
    assert (
        to_multiset(split_records.broken)
        == to_multiset(unsplit_records.broken)
        != to_multiset([])
    )


def test_splits_only_large_uncompressed_files_and_validates_each_header(
    spark, tmp_path
):
    rows = [(f"c{number}", "A\nB") for number in range(300)]
    payloads = [
        "\n".join(["\N{BOM}channel_id,profile_ids", *map(record, part)]).encode()
        for part in (rows, rows[:1])
    ]
    files = {
        "large.csv": payloads[0],
        "also large.csv": payloads[0],
        "small.csv": payloads[1],
        "empty.csv": b"",
    }
    for name, content in (
        files | {"packed.csv.gz": gzip.compress(payloads[0])}
    ).items():
        (tmp_path / name).write_bytes(content)
    session = session_with_split_size(spark, "1k")
    dialect = CsvDialect(whole_file_bytes=100)
    splits = (
        session.read.text(str(tmp_path))
        .filter(dialect.is_split())
        .select("_metadata.*")
        .distinct()
    )
    assert to_multiset(splits.groupBy("file_name").count()) == to_multiset(
        [("large.csv", 4), ("also%20large.csv", 4)]
    )
    assert to_multiset(
        CsvRecords.read(session, str(tmp_path), "visibility", dialect).sound
    ) == to_multiset(3 * rows + rows[:1])

    (tmp_path / "swapped.csv").write_bytes(
        payloads[0].replace(b"channel_id,profile_ids", b"profile_ids,channel_id")
    )
    with pytest.raises(
        SparkRuntimeException, match="CSV header does not conform .*swapped.csv"
    ):
        CsvRecords.read(session, str(tmp_path), "visibility", dialect)


def test_import_loads_or_quarantines_every_record_and_is_idempotent(spark, tmp_path):
    tables = generate_messy_catalog(seed=2) | {"users": []}
    malformed = {
        "visibility": [("c1",), ("c1",), ("c2", "A", "x")],
        "channels": [tables["channels"][0][:-1]],
    }
    csv_dir = write_exports(
        tmp_path / "csv",
        {name: tables[name] + malformed.get(name, []) for name in EXPORT_SCHEMAS},
    )
    for _ in range(2):
        totals = import_csv(spark, csv_dir, str(tmp_path / "out"))
    malformed_counts = {"visibility": (2, 1), "channels": (1, 0)}
    assert to_multiset(row[:4] for row in totals.collect()) == to_multiset(
        (n, len(tables[n]), *malformed_counts.get(n, (0, 0))) for n in EXPORT_SCHEMAS
    )
    assert to_multiset(totals.filter("table_name = 'users'")) == to_multiset(
        [("users", *[0] * 7)]
    )

    imported = open_catalog(spark, tmp_path / "out")
    assert all(
        to_multiset(imported.table(name)) == to_multiset(tables[name])
        for name in EXPORT_SCHEMAS
    )
    quarantined = pq.read_table(tmp_path / "out" / QUARANTINE).to_pylist()
    assert to_multiset(
        (row["table_name"], row["raw_text"]) for row in quarantined
    ) == to_multiset(
        (name, record(row)) for name, rows in malformed.items() for row in rows
    )
    assert all(
        row["source_file"].endswith(f"/csv/{row['table_name']}.csv")
        for row in quarantined
    )


def test_imported_logs_and_lists_are_typed_for_downstream_jobs(
    spark, tmp_path, messy_dir
):
    tables = generate_messy_catalog(seed=2)
    output = str(tmp_path / "out")
    totals = import_csv(
        spark, write_exports(tmp_path / "csv", tables), output, max_broken_share=0
    )
    assert to_multiset(totals.select("table_name", "loaded_rows")) == to_multiset(
        (name, len(tables[name])) for name in SCHEMAS
    )
    for name in SCHEMAS.keys() - EXPORT_SCHEMAS:
        assert to_multiset(pq.read_table(f"{output}/{name}.parquet")) == to_multiset(
            tables[name]
        )
    assert to_multiset(queries.publication_history(spark, output)) == to_multiset(
        run_spec_query(messy_dir, "publication_history")
    )


@pytest.mark.parametrize("whole", [1 << 30, 0], ids=["whole", "split"])
def test_quarantines_log_entries_with_invalid_id_or_timestamp(spark, tmp_path, whole):
    timestamp = "2024-03-02T10:00:00.000001"

    def make_entry(change_id="1", changed_at=timestamp, logged_at=timestamp):
        return record(
            [change_id, "add", None, "", 'a "b",\nc', "10", changed_at, logged_at]
        )

    expected_errors = {
        make_entry(change_id="1.5"): (BAD_VALUE, "change_id"),
        make_entry(change_id=None, changed_at="x"): (MISSING_VALUE, "change_id"),
        make_entry(changed_at="2024"): (BAD_VALUE, "changed_at"),
        make_entry(changed_at="2024-02-30 10:00:00"): (BAD_VALUE, "changed_at"),
        make_entry(changed_at=f"{timestamp}-03:00"): (BAD_VALUE, "changed_at"),
        make_entry(logged_at=""): (BAD_VALUE, "logged_at"),
        make_entry(logged_at=None): (MISSING_VALUE, "logged_at"),
        "x,add": (TOO_FEW, None),
    }
    text = "\n".join(
        [",".join(SCHEMAS["assignment_changes"].names), make_entry(), *expected_errors]
    )
    records = read(
        spark, tmp_path, text, CsvDialect(whole_file_bytes=whole), "assignment_changes"
    )
    assert to_multiset(records.sound) == to_multiset(
        [
            (
                1,
                "add",
                None,
                "",
                'a "b",\nc',
                "10",
                *[datetime.fromisoformat(timestamp)] * 2,
            )
        ]
    )
    assert {
        row.raw_text: (row.reason, row.column_name) for row in records.broken.collect()
    } == expected_errors


@pytest.mark.parametrize(
    "table, rows",
    [
        ("visibility", [("c1",), ("c2",), ("c3", "A")]),
        ("team_members", [("1",), ("2",), ("3", "x")]),
    ],
)
def test_writes_nothing_if_malformed_records_exceed_threshold_or_occur_in_a_list(
    spark, tmp_path, table, rows
):
    with pytest.raises(SourceError, match=f"of the 3 records of {table} are broken"):
        import_csv(
            spark,
            write_exports(tmp_path / "csv", {table: rows}),
            str(tmp_path / "out"),
            max_broken_share=0.5,
        )
    assert not (tmp_path / "out").exists()


def test_writes_nothing_if_export_is_missing(spark, tmp_path):
    csv_dir = write_exports(tmp_path / "csv", {})
    (tmp_path / "csv" / "users.csv").unlink()
    with pytest.raises(SourceError, match="table users cannot be read"):
        import_csv(spark, csv_dir, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()
