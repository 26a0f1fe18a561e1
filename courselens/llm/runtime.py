"""Spark session and cluster file system utilities for the corpus operators."""

from __future__ import annotations

import io
import pickle
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import batched
from pathlib import Path

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from courselens.session import apply_runtime_defaults
from courselens.storage.folders import Folder
from courselens.storage.scratch import create_application_folder

_PACKAGE_DIR = Path(__file__).parents[1]

_RUNTIME_DEFAULTS = {
    # Python workers use memory outside the JVM heap, and hold several batch-sized arrays at once.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    # Each step materializes its output, so its shuffle files need not wait for garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}

_ship_lock = threading.Lock()
_shipped_to: set[str] = set()


def prepare_session(spark: SparkSession) -> SparkSession:
    """Apply defaults for unset session configs, and make the library importable on the executors."""
    for name, value in _RUNTIME_DEFAULTS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    sc = spark.sparkContext
    with _ship_lock:
        # If the package is not a directory, it came from an archive that spark-submit has already distributed.
        if _PACKAGE_DIR.is_dir() and sc.applicationId not in _shipped_to:
            sc.addPyFile(
                write_shared_file(
                    spark, f"{_PACKAGE_DIR.name}-{uuid.uuid4().hex}.zip", _zip_package()
                )
            )
            _shipped_to.add(sc.applicationId)
    return apply_runtime_defaults(spark)


def write_shared_file(spark: SparkSession, name: str, content: bytes) -> str:
    """Write a file that any executor can fetch for as long as the application runs, and return its URI."""
    folder = create_application_folder(spark)
    folder.add_file(name, content)
    return (folder / name).uri


@dataclass(frozen=True)
class MemoryMappedValue[T]:
    """A value containing large NumPy arrays, stored in a shared file that tasks memory-map.

    Unlike a broadcast variable, it uses no heap in the driver, the executors or their Python workers.
    """

    file_name: str
    parts: tuple[slice, ...]

    @classmethod
    def of(cls, spark: SparkSession, value: T) -> MemoryMappedValue[T]:
        buffers: list[pickle.PickleBuffer] = []
        name = f"mapped-{uuid.uuid4().hex}"
        content = bytearray()
        parts = []
        for part in pickle.dumps(value, 5, buffer_callback=buffers.append), *map(
            pickle.PickleBuffer.raw, buffers
        ):
            parts.append(slice(len(content), len(content) + len(part)))
            content += bytes(part) + bytes(-len(part) % 64)
        spark.sparkContext.addFile(write_shared_file(spark, name, content))
        return cls(name, tuple(parts))

    def open(self) -> T:
        """Load the value from the memory-mapped file. Its arrays are read-only."""
        content = memoryview(
            pa.memory_map(SparkFiles.get(self.file_name)).read_buffer()
        )
        pickled, *buffers = (content[part] for part in self.parts)
        return pickle.loads(pickled, buffers=buffers)


def create_output_dir(spark: SparkSession, path: str) -> str:
    """Create an output directory and return its URI. Raise ``FileExistsError`` if it is not empty."""
    folder = Folder(spark, path)
    if folder.names():
        raise FileExistsError(f"{path} is not empty")
    folder.create()
    return folder.uri


@contextmanager
def task_output(folder_uri: str, name: str) -> Iterator[pa.NativeFile]:
    """Open an output stream to a temporary file that is renamed to ``name`` once the write completes.

    Each task attempt writes its own hidden file, so failed and speculative attempts cannot corrupt the output.
    """
    fs, folder = FileSystem.from_uri(folder_uri)
    temp_path = f"{folder}/_{name}.{uuid.uuid4().hex}"
    with fs.open_output_stream(temp_path, compression=None) as stream:
        yield stream
    fs.move(temp_path, f"{folder}/{name}")


def unused_name(purpose: str) -> str:
    """Generate a temporary column name that does not collide with the caller's columns."""
    return f"_{purpose}_{uuid.uuid4().int}"


def with_arrow_columns(
    df: DataFrame, func: Callable[..., pa.Array], schema_ddl: str, *inputs: Column | str
) -> DataFrame:
    """Apply ``func`` to Arrow batches of ``inputs`` and add the resulting ``schema_ddl`` struct fields as columns.

    Only the input columns are sent to Python. Existing columns with the same name as a field are replaced.
    """
    schema = StructType.fromDDL(schema_ddl)
    result_col = unused_name("computed")

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield func(*batch.flatten())
        _release_memory()

    # Mark the UDF nondeterministic, or Spark would inline it into downstream filters and evaluate it twice.
    computed = df.withColumn(
        result_col,
        F.arrow_udf(process_batches, schema).asNondeterministic()(F.struct(*inputs)),
    )
    return computed.withColumns(
        {name: F.col(result_col)[name] for name in schema.names}
    ).drop(result_col)


def map_partitions(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], schema_ddl: str
) -> DataFrame:
    """Apply ``func`` to each partition's row iterator, for inherently sequential work such as file I/O."""
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        input_rows = (
            row
            for batch in batches
            for row in zip(*(column.to_pylist() for column in batch.columns))
        )
        for output_rows in batched(func(input_rows), 1024):
            yield pa.record_batch(list(zip(*output_rows)), schema)

    return df.mapInArrow(process_batches, schema_ddl)


def _release_memory() -> None:
    """Release unused memory to the OS. The worker outlives its task, and sits idle while the JVM needs the memory."""
    pa.default_memory_pool().release_unused()
    # The system pool trims the C library's heap, where NumPy arrays are allocated.
    pa.system_memory_pool().release_unused()


def _zip_package() -> bytes:
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in _PACKAGE_DIR.rglob("*.py"):
            archive.writestr(
                module.relative_to(_PACKAGE_DIR.parent).as_posix(), module.read_bytes()
            )
    return content.getvalue()
