"""Shared plumbing for the continuous jobs.

Every stream runs with an ``availableNow`` trigger by default: it processes
all files that have arrived, commits, and stops; the next call with the same
checkpoint folder resumes exactly where it stopped. A long-running service
can pass ``trigger={"processingTime": "1 minute"}`` instead.

Sinks that hold one result version per micro-batch write to
``<sink>/batch_id=<n>``. A retried batch (after a failure between write and
commit) rewrites exactly its own folder, so nothing is added twice. Readers
take, per key, the row from the newest batch.

State is kept in RocksDB, on each executor's disk, unless the session names
another state store: ids and balances are remembered for ever, and Spark's
default store holds all of them in memory. RocksDB's count of rows is off, as it
costs one more lookup for every row written.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

Trigger = dict


def batch_path(sink: str, batch_id: int) -> str:
    """The folder that holds micro-batch ``batch_id`` of ``sink``."""
    return f"{sink.rstrip('/')}/batch_id={batch_id}"


def write_batch(df: DataFrame, sink: str, batch_id: int) -> None:
    """Write one micro-batch's rows to its own folder, replacing a retry's."""
    df.write.mode("overwrite").parquet(batch_path(sink, batch_id))


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
ROW_COUNT = "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"


@contextmanager
def _state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state in RocksDB; a stream copies the
    session's settings when it starts, and the session gets its own back."""
    chosen = spark.conf.getAll
    added = {k: v for k, v in ((STATE_STORE, ROCKSDB), (ROW_COUNT, "false")) if k not in chosen}
    for name, value in added.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in added:
            spark.conf.unset(name)


def run(
    writer: DataStreamWriter, checkpoint: str, trigger: Trigger | None = None
) -> None:
    """Start a stream with its checkpoint and wait until it has caught up."""
    writer = writer.option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True}))
    with _state_on_disk(SparkSession.active()):
        query = writer.start()
    if (trigger or {"availableNow": True}).get("availableNow"):
        query.awaitTermination()
    else:
        query.processAllAvailable()


def for_each_batch(fn: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """Wrap a batch function: the micro-batch is computed once and kept for
    the function's several writes (a stateful plan must not run twice), and
    empty micro-batches write nothing."""

    def handle(df: DataFrame, batch_id: int) -> None:
        kept = df.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            if not kept.isEmpty():
                fn(kept, batch_id)
        finally:
            kept.unpersist()

    return handle


def read_batches(spark: SparkSession, sink: str, schema: str | None = None) -> DataFrame:
    """All rows written to a batch-folder sink, with their ``batch_id``."""
    reader = spark.read
    if schema:
        reader = reader.schema(f"{schema}, batch_id bigint")
    return reader.parquet(sink)


def latest_per_key(batches: DataFrame, key: str) -> DataFrame:
    """Per key, the row written by the newest batch (a grouped ``max_by``,
    so each key's versions are reduced map-side)."""
    values = [c for c in batches.columns if c not in (key, "batch_id")]
    return (
        batches.groupBy(key)
        .agg(F.max_by(F.struct(*values), "batch_id").alias("_row"))
        .select(key, *(F.col(f"_row.{c}").alias(c) for c in values))
    )
