"""Base class for streaming monitors."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from courselens.sources.catalog import Catalog
from courselens.storage.keyed_table import KeyedTable
from courselens.storage.scratch import materialize, scratch_scope


class Monitor(ABC):
    """A resumable streaming job that stores its checkpoint and result table under ``folder``.

    Micro-batch n is committed as table version n + 1, so replaying a batch after a restart is
    idempotent. Version 0 is reserved for the initial snapshot.

    Late rows must always be processed, and duplicates can arrive years after the original. Monitors
    therefore never drop rows by watermark, and keep their per-row state as small as possible.
    """

    # Result table definition. See the corresponding KeyedTable parameters.
    schema: str
    keys: list[str]
    found_by: Sequence[str] = ()
    resolve: Callable[[DataFrame], DataFrame] | None = None

    def __init__(self, catalog: Catalog, folder: str):
        self.catalog = catalog
        self.folder = folder
        self.table = KeyedTable(
            catalog.spark,
            f"{folder}/result",
            self.schema,
            self.keys,
            self.found_by,
            self.resolve,
        )

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as ``"1 minute"``, or with ``availableNow`` by default."""
        stream = self._stream()
        self._prepare()
        writer = (
            stream.writeStream.outputMode("update")
            .foreachBatch(self._on_batch)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
        )
        return (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        ).start()

    def catch_up(self) -> DataFrame:
        """Process all available data and return the result."""
        self.start().awaitTermination()
        return self.read()

    def read(self, among: DataFrame | None = None) -> DataFrame:
        """Return the result as of the last completed batch, optionally filtered to the keys in ``among``."""
        return self.table.read(among)

    def _prepare(self) -> None:
        """Precompute any data the monitor needs from the static tables."""

    @abstractmethod
    def _stream(self) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to :meth:`_merge`."""

    @abstractmethod
    def _merge(self, batch: DataFrame, version: int) -> None:
        """Commit the changes from one micro-batch as ``version``."""

    def _on_batch(self, batch: DataFrame, batch_id: int) -> None:
        # Materializing the batch updates the streaming state exactly once and moves the merge to the
        # catalog's session. The streaming session runs without AQE, so it has no adaptive skew handling.
        with scratch_scope(self.catalog.spark):
            self._merge(materialize(batch, reader=self.catalog.spark), batch_id + 1)
