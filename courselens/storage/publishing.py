"""Staged publishing of results to an output directory."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from courselens.session import run_concurrently
from courselens.storage.folders import Folder, temporary_folder

RETIRED_FOLDER = "_retired"

_STAGING_FOLDER = "_staging"


def publish(
    spark: SparkSession,
    results: Mapping[str, DataFrame],
    output_dir: str,
    sparing: Iterable[DataFrame] = (),
) -> dict[str, DataFrame]:
    """Write each result to ``<output_dir>/<name>`` as Parquet and return DataFrames over the written files.

    All results are staged and then renamed into place, so a failed write leaves the previous output
    intact and readers never see partial results. This requires a file system with atomic renames.
    A crash between renames leaves some results missing until the next run, but never mixes old and new
    results. Raises ``ValueError`` if a result would replace an input file of a DataFrame in ``sparing``.

    Output from earlier runs is never deleted. Replaced results and staging folders left by killed
    runs are archived in ``<output_dir>/_retired``, which no job reads.
    """
    output = Folder(spark, output_dir)
    source_files = [path for df in sparing for path in df.inputFiles()]
    if any((output / name).holds_any(source_files) for name in results):
        raise ValueError(f"publishing to {output_dir} would replace a source table")
    archive = (
        output
        / RETIRED_FOLDER
        / f"{datetime.now(UTC):%Y%m%dT%H%M%SZ}-{uuid.uuid4().hex[:8]}"
    )
    for name in output.names():
        if name.startswith(f"{_STAGING_FOLDER}-"):
            (output / name).move_to(archive / name)

    with temporary_folder(output, _STAGING_FOLDER) as staging:
        run_concurrently(
            spark,
            *(
                partial(df.write.parquet, (staging / name).path)
                for name, df in results.items()
            ),
        )
        for name in results:
            if (output / name).exists():
                (output / name).move_to(archive / name)
        for name in results:
            (staging / name).move_to(output / name)
    return {
        name: spark.read.schema(df.schema).parquet((output / name).path)
        for name, df in results.items()
    }
