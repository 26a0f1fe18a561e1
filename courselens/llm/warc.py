"""Write web pages to WARC 1.1 files and read WARC files as record-level byte ranges."""

from __future__ import annotations

import base64
import hashlib
import io
import math
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from string import punctuation
from typing import BinaryIO
from urllib.parse import quote, unquote, urlsplit

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courselens.llm.runtime import (
    create_output_dir,
    map_partitions,
    prepare_session,
    task_output,
)
from courselens.session import get_shuffle_partitions
from courselens.storage.folders import Folder
from courselens.storage.scratch import materialize

READABLE = "readable"
BAD_DIGEST = "bad_digest"
UNREADABLE = "unreadable"
EMPTY = "empty"

_SEGMENT_SCHEMA = "file string, offset long, length long, digest string, state string, record_id string, target_uri string"
_GZIP_MAGIC, _GZIP_FORMAT = b"\x1f\x8b\x08", 31
_RECORD_START = re.compile(rb"\x1f\x8b\x08|WARC/1\.[01]\r\n")
_HEADER = re.compile(rb"WARC/1\.[01]\r\n((?:[^\r\n]++\r\n)++)\r\n")
_FIELD = re.compile(r"^([\w-]+):[ \t]*(.*?)[ \t]*\r$", re.MULTILINE)
_RECORD_END = b"\r\n\r\n"
_MAX_HEADER = 1 << 16
_READ_AHEAD = 1 << 22


def write_warc(
    pages_df: DataFrame,
    output_dir: str,
    captured_at: datetime,
    file_bytes: int = 1 << 30,
    compress: bool = True,
) -> DataFrame:
    """Write each row's ``html`` as a WARC resource record and return an index of the records.

    ``output_dir`` must be empty. Each file holds about ``file_bytes`` of HTML, gzipped per record if
    ``compress`` is set. The index has ``page_id``, ``file``, ``offset`` and ``length`` columns. Output is
    byte-for-byte deterministic. A null ``html`` becomes an empty block and a null ``url`` becomes
    ``about:blank``. Duplicate rows are preserved. Only ``page_id``, ``url`` and ``html`` are read.
    """
    folder_uri = create_output_dir(prepare_session(pages_df.sparkSession), output_dir)
    num_files = math.ceil(
        (pages_df.agg(F.sum(F.octet_length("html"))).first()[0] or 1) / file_bytes
    )
    records_df = pages_df.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("binary"),
        F.col("html").cast("binary"),
    )
    partitioned_df = records_df.select(
        F.pmod(F.xxhash64(*records_df.columns), F.lit(num_files))
        .cast("int")
        .alias("file"),
        "*",
    )
    num_partitions = min(num_files, get_shuffle_partitions(pages_df.sparkSession))
    partitioned_df = partitioned_df.repartitionById(
        num_partitions, "file"
    ).sortWithinPartitions(*partitioned_df.columns)
    write_partition = partial(
        _write_files,
        folder_uri,
        f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}",
        compress,
    )
    return materialize(
        map_partitions(
            partitioned_df,
            write_partition,
            "page_id long, file string, offset long, length long",
        )
    )


def read_segments(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Split every WARC file under ``archive_dir`` into segments that cover each byte exactly once.

    Each segment has a ``file`` (relative to ``archive_dir``), ``offset``, ``length``, the SHA-256
    ``digest`` of its stored bytes and a ``state``:

    - ``readable``: a valid record, with its ``record_id`` and ``target_uri``.
    - ``bad_digest``: a record whose block does not match the digest in its header.
    - ``unreadable``: unparseable bytes up to the next record.
    - ``empty``: the single zero-length segment of an empty file.

    Records may be uncompressed or individually gzipped. Files and records are streamed, so they
    can be any size.
    """
    folder = Folder(prepare_session(spark), archive_dir)
    reader = spark.read.options(
        recursiveFileLookup=True, pathGlobFilter="*.{warc,warc.gz}"
    ).format("binaryFile")
    # Reuse Spark's file listing, since scanning the DataFrame would skip empty files.
    paths = sorted(urlsplit(uri).path for uri in reader.load(folder.path).inputFiles())
    names = pa.array(
        [unquote(path.removeprefix(f"{urlsplit(folder.uri).path}/")) for path in paths],
        pa.string(),
    )
    files_df = spark.createDataFrame(
        pa.table({"name": names, "number": pa.array(range(len(names)), pa.int32())})
    )
    partitioned_df = files_df.repartitionById(
        min(len(names), get_shuffle_partitions(spark)) or 1, "number"
    ).select("name")
    return map_partitions(
        partitioned_df, partial(_read_files, folder.uri), _SEGMENT_SCHEMA
    )


def _write_files(
    folder_uri: str, date: str, compress: bool, rows: Iterator[tuple]
) -> Iterator[tuple]:
    for file_index, pages in groupby(rows, itemgetter(0)):
        name = f"pages-{file_index:06d}.warc{'.gz' * compress}"
        with task_output(folder_uri, name) as stream:
            for _, page_id, url, html in pages:
                offset = stream.tell()
                record = _serialize_record(
                    f"{name}:{offset}", date, url or b"about:blank", html or b""
                )
                length = stream.write(
                    zlib.compress(record, 1, _GZIP_FORMAT) if compress else record
                )
                yield page_id, name, offset, length


def _serialize_record(location: str, date: str, url: bytes, block: bytes) -> bytes:
    digest = hashlib.sha256(block).hexdigest()
    header = (
        "WARC/1.1",
        "WARC-Type: resource",
        f"WARC-Record-ID: <{uuid.uuid5(uuid.NAMESPACE_URL, f'{location} {date} {digest}').urn}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {quote(url, safe=punctuation)}",
        f"WARC-Block-Digest: sha256:{digest}",
        "Content-Type: text/html; charset=utf-8",
        f"Content-Length: {len(block)}",
    )
    return "\r\n".join(header).encode() + _RECORD_END + block + _RECORD_END


def _read_files(folder_uri: str, names: Iterator[tuple]) -> Iterator[tuple]:
    filesystem, folder_path = FileSystem.from_uri(folder_uri)
    for (name,) in names:
        with filesystem.open_input_file(f"{folder_path}/{name}") as file:
            stream, start, size = io.BufferedReader(file, _READ_AHEAD), 0, file.size()
            if not size:
                yield name, 0, 0, _compute_digest(stream, 0, 0), EMPTY, None, None
            while start < size:
                end, state, header = _parse_record_at(stream, start) or (
                    _find_next_record(stream, start),
                    UNREADABLE,
                    {},
                )
                identifiers = header.get("warc-record-id"), header.get(
                    "warc-target-uri"
                )
                yield name, start, end - start, _compute_digest(
                    stream, start, end
                ), state, *identifiers
                start = end


def _parse_record_at(
    stream: BinaryIO, start: int
) -> tuple[int, str, dict[str, str]] | None:
    """Return the end offset, state and header of the record at ``start``, or None if it is malformed or truncated."""
    stream.seek(start)
    is_compressed = stream.read(len(_GZIP_MAGIC)) == _GZIP_MAGIC
    stream.seek(start)
    chunks = (
        _decompress_member(stream)
        if is_compressed
        else iter(partial(stream.read, _MAX_HEADER), b"")
    )
    try:
        if not (match := _HEADER.match(first_chunk := next(chunks, b""))):
            return None
        header = {
            name.lower(): value
            for name, value in _FIELD.findall(match[1].decode(errors="replace"))
        }
        if not re.fullmatch("[0-9]{1,18}", length := header.get("content-length", "")):
            return None
        expected_digest = header.get("warc-block-digest", "")
        state, trailer = _verify_block(
            chain([first_chunk[match.end() :]], chunks), int(length), expected_digest
        )
    except zlib.error:
        return None
    if (trailer if is_compressed else trailer[: len(_RECORD_END)]) != _RECORD_END:
        return None
    return (
        (
            stream.tell()
            if is_compressed
            else start + match.end() + int(length) + len(_RECORD_END)
        ),
        state,
        header,
    )


def _decompress_member(stream: BinaryIO) -> Iterator[bytes]:
    """Yield decompressed chunks of the current gzip member, leaving the stream at the member's end.

    Chunks are large enough that a WARC header fits in the first one.
    """
    decompressor = zlib.decompressobj(_GZIP_FORMAT)
    while not decompressor.eof:
        chunk = b""
        while not decompressor.eof and len(chunk) < _MAX_HEADER:
            if not (compressed_bytes := stream.read(8192)):
                raise zlib.error("the member is cut short")
            chunk += decompressor.decompress(compressed_bytes)
        stream.seek(-len(decompressor.unused_data), io.SEEK_CUR)
        yield chunk


def _verify_block(
    chunks: Iterator[bytes], length: int, expected_digest: str
) -> tuple[str, bytes]:
    """Verify the block at the start of ``chunks`` and return its state and the bytes read past its end.

    ``expected_digest`` may be hex or Base32. It is not checked if its algorithm is unsupported.
    """
    algorithm, _, value = expected_digest.lower().partition(":")
    is_supported = algorithm in ("md5", "sha1", "sha256", "sha512")
    digest = hashlib.new(algorithm if is_supported else "sha1")
    trailer = b""
    for chunk in chunks:
        digest.update(chunk[:length])
        trailer = trailer + chunk[length:]
        length = max(length - len(chunk), 0)
        if len(trailer) > len(_RECORD_END):
            break
    encoded_digests = digest.hexdigest(), base64.b32encode(
        digest.digest()
    ).decode().lower().rstrip("=")
    return (
        BAD_DIGEST
        if is_supported and value.rstrip("=") not in encoded_digests
        else READABLE
    ), trailer


def _find_next_record(stream: BinaryIO, start: int) -> int:
    """Return the offset of the first complete record after ``start``, or the end of the file if there is none."""
    position = start + 1
    while True:
        stream.seek(position)
        window = stream.read(_MAX_HEADER)
        for match in _RECORD_START.finditer(window):
            if _parse_record_at(stream, position + match.start()):
                return position + match.start()
        if len(window) < _MAX_HEADER:
            return position + len(window)
        position += len(window) - len("WARC/1.1\r\n")


def _compute_digest(stream: BinaryIO, start: int, end: int) -> str:
    digest = hashlib.sha256()
    stream.seek(start)
    for position in range(start, end, _READ_AHEAD):
        digest.update(stream.read(min(_READ_AHEAD, end - position)))
    return digest.hexdigest()
