"""Tests for WARC write/read round trips and fixity audits of deliberately corrupted replicas."""

from __future__ import annotations

import gzip
import hashlib
import tracemalloc
from datetime import UTC, datetime
from random import Random

import pytest

from courselens.llm import fixity, warc
from courselens.llm.fixity import MerkleForest, TreeShape
from courselens.llm.warc import read_segments, write_warc
from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.support import to_multiset, create_df

TREE_SHAPE = TreeShape(range_bytes=2_000, fanout=4, inner_levels=2)
PAGES = [
    (n, f"https://example.org/{n}", f"<p>{generate_text(n, 40)}</p>")
    for n in range(200)
]


def write_archive(spark, folder, rows, **options):
    pages = with_conflicting_columns(
        create_df(spark, rows, "page_id BIGINT, url STRING, html STRING"),
        "file",
        "offset",
    )
    index = write_warc(pages, str(folder), datetime(2024, 1, 1, tzinfo=UTC), **options)
    return index.orderBy("file", "offset").collect()


def build_merkle_forest(spark, folder, files):
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)
    return MerkleForest.of(read_segments(spark, str(folder)), TREE_SHAPE)


def flip_bit(content, position):
    return content[:position] + bytes([content[position] ^ 1]) + content[position + 1 :]


@pytest.mark.parametrize("compress", [True, False])
def test_warc_round_trip_preserves_edge_case_pages(spark, tmp_path, compress):
    nested_record = "WARC/1.1\r\nContent-Length: 0\r\n\r\n\r\n\r\n"
    rows = [
        *PAGES[:9],
        PAGES[0],
        (None, None, None),
        (20, "a b\r\né", nested_record),
        (21, "", "é" + generate_text(1, 700_000)),
    ]
    folder = tmp_path / "an archive"
    index = write_archive(spark, folder, rows, file_bytes=2_000_000, compress=compress)
    segments = read_segments(spark, str(folder)).orderBy("file", "offset").collect()
    assert to_multiset(entry[:1] for entry in index) == to_multiset(
        row[:1] for row in rows
    )
    assert [(*entry[1:], "readable") for entry in index] == [
        (*segment[:3], segment.state) for segment in segments
    ]
    assert {"about:blank", "a%20b%0D%0A%C3%A9", PAGES[1][1]} <= {
        segment.target_uri for segment in segments
    }
    blocks = {page_id: (html or "").encode() for page_id, _, html in rows}
    for entry, segment in zip(index, segments):
        stored_bytes = (folder / entry.file).read_bytes()[entry.offset :][
            : entry.length
        ]
        assert segment.digest == hashlib.sha256(stored_bytes).hexdigest()
        record = gzip.decompress(stored_bytes) if compress else stored_bytes
        assert record.partition(b"\r\n\r\n")[2] == blocks[entry.page_id] + b"\r\n\r\n"


def test_audit_locates_each_corruption_type(spark, tmp_path):
    offsets = [
        entry.offset
        for entry in write_archive(spark, tmp_path / "plain", PAGES[:6], compress=False)
    ]
    gzip_offsets = [
        entry.offset for entry in write_archive(spark, tmp_path / "packed", PAGES[:6])
    ]
    plain, gzipped = (
        next((tmp_path / name).iterdir()).read_bytes() for name in ("plain", "packed")
    )
    replica = {
        "deep/intact.warc": plain,
        "block.warc": flip_bit(plain, offsets[2] - 10),
        "header.warc": plain.replace(b"example.org/3", b"example.net/3"),
        "rot.warc.gz": flip_bit(gzipped, gzip_offsets[2] + 60),
        "cut.warc.gz": gzipped[:-5],
        "gap.warc": plain[: offsets[4]] + plain[offsets[5] :],
        "tail.warc": plain + b"\0" * 100_000,
    }
    primary = {name: gzipped if name.endswith("gz") else plain for name in replica} | {
        "lost.warc": plain[: offsets[1]]
    }
    report = fixity.audit(
        build_merkle_forest(spark, tmp_path / "a", primary),
        build_merkle_forest(spark, tmp_path / "b", replica),
    )
    expected_findings = [
        ("block.warc", "primary", offsets[1], "differs"),
        ("block.warc", "replica", offsets[1], "bad_digest"),
        ("header.warc", "primary", offsets[3], "differs"),
        ("header.warc", "replica", offsets[3], "differs"),
        ("rot.warc.gz", "primary", gzip_offsets[2], "only_here"),
        ("rot.warc.gz", "replica", gzip_offsets[2], "unreadable"),
        ("cut.warc.gz", "primary", gzip_offsets[5], "only_here"),
        ("cut.warc.gz", "replica", gzip_offsets[5], "unreadable"),
        ("gap.warc", "primary", offsets[4], "only_here"),
        ("gap.warc", "primary", offsets[5], "moved"),
        ("gap.warc", "replica", offsets[4], "moved"),
        ("tail.warc", "replica", len(plain), "unreadable"),
        ("lost.warc", "primary", 0, "only_here"),
    ]
    assert to_multiset(
        report.select("intact", "file", "side", "offset", "finding")
    ) == to_multiset(
        [
            (True, "deep/intact.warc", None, None, None),
            *((False, *finding) for finding in expected_findings),
        ]
    )


def test_shared_corruption_empty_file_and_missing_record_are_reported_once_per_side(
    spark, tmp_path
):
    offsets = [
        entry.offset
        for entry in write_archive(spark, tmp_path / "plain", PAGES, compress=False)
    ]
    plain = next((tmp_path / "plain").iterdir()).read_bytes()
    primary = {"rotten.warc": flip_bit(plain, offsets[2] - 10), "gap.warc": plain}
    replica = primary | {
        "gap.warc": plain[: offsets[1]] + plain[offsets[2] :],
        "void.warc": b"",
    }
    report = fixity.audit(
        build_merkle_forest(spark, tmp_path / "a", primary),
        build_merkle_forest(spark, tmp_path / "b", replica),
    )
    assert to_multiset(
        report.select("file", "equal", "intact", "side", "offset", "length", "finding")
    ) == to_multiset(
        [
            (
                "rotten.warc",
                True,
                False,
                "primary",
                offsets[1],
                offsets[2] - offsets[1],
                "bad_digest",
            ),
            (
                "rotten.warc",
                True,
                False,
                "replica",
                offsets[1],
                offsets[2] - offsets[1],
                "bad_digest",
            ),
            (
                "gap.warc",
                False,
                False,
                "primary",
                offsets[1],
                offsets[2] - offsets[1],
                "only_here",
            ),
            (
                "gap.warc",
                False,
                False,
                "primary",
                offsets[2],
                len(plain) - offsets[2],
                "moved",
            ),
            (
                "gap.warc",
                False,
                False,
                "replica",
                offsets[1],
                len(plain) - offsets[2],
                "moved",
            ),
            ("void.warc", False, False, "replica", 0, 0, "empty"),
        ]
    )


def test_locate_damage_matches_brute_force_on_random_corruption(spark, tmp_path):
    def corrupt(content):
        for _ in range(rng.randrange(4)):
            start = rng.randrange(len(content))
            end = start + rng.choice([0, 1, 1, 900])
            content = (
                content[:start]
                + rng.randbytes(rng.choice([end - start] * 3 + [0, 7]))
                + content[end:]
            )
        return content

    rng, files = Random(1), {}
    for compress in True, False:
        (name,) = {
            entry.file
            for entry in write_archive(
                spark, tmp_path / str(compress), PAGES, compress=compress
            )
        }
        files |= {
            f"{n}/{name}": (tmp_path / str(compress) / name).read_bytes()
            for n in range(6)
        }
    forests, segments_by_side = [], {}
    for side in "primary", "replica":
        forests.append(
            build_merkle_forest(
                spark,
                tmp_path / side,
                {name: corrupt(content) for name, content in files.items()},
            )
        )
        segments_by_side[side] = set(
            read_segments(spark, str(tmp_path / side)).collect()
        )
    findings = fixity.locate_damage(*forests).collect()
    common_segments = set.intersection(*segments_by_side.values())
    for side, segments in segments_by_side.items():
        byte_ranges = [
            (row.file, range(row.offset, row.offset + row.length))
            for row in findings
            if row.side == side
        ]
        flagged = [
            segment
            for segment in segments
            for file, span in byte_ranges
            if segment.file == file and segment.offset in span
        ]
        assert (
            to_multiset(flagged)
            == to_multiset(
                segment
                for segment in segments
                if segment not in common_segments or segment.state != "readable"
            )
            != to_multiset([])
        )


def test_large_record_is_verified_with_bounded_memory(tmp_path):
    chunk, digest = bytes(1 << 20), hashlib.sha1()
    for _ in range(140):
        digest.update(chunk)
    headers = (
        "WARC-Record-ID: <big>",
        f"WARC-Block-Digest: sha1:{digest.hexdigest()}",
        f"Content-Length: {140 << 20}",
    )
    with gzip.open(tmp_path / "large.warc.gz", "wb", 1) as file:
        file.writelines(
            [
                "\r\n".join(["WARC/1.1", *headers, "", ""]).encode(),
                *[chunk] * 140,
                b"\r\n\r\n",
            ]
        )
    tracemalloc.start()
    try:
        (segment,) = warc._read_files(tmp_path.as_uri(), [("large.warc.gz",)])
        assert tracemalloc.get_traced_memory()[1] < 40 << 20
    finally:
        tracemalloc.stop()
    assert segment[4:6] == ("readable", "<big>")


def test_diff_trees_traverses_only_the_corrupted_branch(spark, tmp_path):
    index = write_archive(spark, tmp_path / "a", PAGES)
    content = (tmp_path / "a" / index[0].file).read_bytes()
    forests = build_merkle_forest(spark, tmp_path / "a", {}), build_merkle_forest(
        spark, tmp_path / "b", {index[0].file: flip_bit(content, 50_000)}
    )
    *node_counts, segment_count = (
        level.count() for level in fixity.diff_trees(*forests)
    )
    assert max(node_counts) <= 2 * TREE_SHAPE.fanout and segment_count <= 12


def test_merkle_roots_ignore_duplicates_null_rows_and_extra_columns(spark, tmp_path):
    write_archive(spark, tmp_path, PAGES[:20])
    segments = read_segments(spark, str(tmp_path))
    dirty_segments = segments.union(segments).union(
        create_df(spark, [(None,) * 7], segments.schema)
    )
    forests = MerkleForest.of(segments), MerkleForest.of(
        with_conflicting_columns(dirty_segments, "node", "parent")
    )
    assert to_multiset(
        fixity.audit(*forests).select("intact", "finding")
    ) == to_multiset([(True, None)])
    with pytest.raises(ValueError, match="shapes"):
        fixity.audit(forests[0], MerkleForest(TREE_SHAPE, forests[1].levels))


def test_empty_archives_produce_empty_report(spark, tmp_path):
    assert write_archive(spark, tmp_path, []) == []
    empty_forest = build_merkle_forest(spark, tmp_path, {})
    assert fixity.audit(empty_forest, empty_forest).isEmpty()
