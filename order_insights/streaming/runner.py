"""Write a stream to a table with checkpointing, so it can be stopped and resumed at any time."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from order_insights.sources.keyed_table import KeyedTable
from order_insights.sources.storage import Path, child, is_file, require_input

# Maximum bytes of input files per micro-batch when processing a backlog.
BATCH_BYTES = 64 * 1024**3

# Late rows are never dropped, so state is never evicted and must be stored on disk.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_settings_lock = threading.Lock()


@dataclass(frozen=True)
class LiveTable:
    """A stored ``table`` and the stream of ``changes`` that updates it.

    ``store`` writes one micro-batch. On restart, Spark replays the unfinished batch with the same
    rows and batch ID. Writes are versioned by that ID and reads use the preceding version, so
    replays neither lose nor double-count rows. ``view`` adds derived columns at read time.
    """

    table: KeyedTable
    changes: DataFrame
    store: Callable[[DataFrame, int], None]
    view: Callable[[DataFrame], DataFrame] = lambda df: df

    def start(self, every: str | None = None) -> StreamingQuery:
        """Process available data and stop, or trigger at interval ``every``, such as "1 minute"."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = self.changes.writeStream.outputMode("update").foreachBatch(self.store)
        with _settings_lock, _apply_default_settings(self.table.spark, _STATE_SETTINGS):
            return writer.trigger(**trigger).start(
                checkpointLocation=child(self.table.path, "_checkpoint")
            )

    def catch_up(self) -> DataFrame:
        """Process all available data and return the updated table contents."""
        self.start().awaitTermination()
        return self.view(self.table.read())


def read_parquet_stream(
    spark: SparkSession, path: Path, schema: StructType, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Read a Parquet directory or a single file as a stream with an explicit schema."""
    path = require_input(spark, path)
    if is_file(spark, path):
        # The file source accepts only directories and globs, so use a glob matching just this file.
        parent, separator, filename = path.rpartition("/")
        path = f"{parent}{separator}{{{filename}}}"
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(path)
    )


@contextmanager
def _apply_default_settings(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply settings the user has not set. A streaming query copies them on start."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
