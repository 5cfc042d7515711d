"""Helpers for writing streams to the warehouse with exactly-once semantics per micro-batch.

Every stream takes `every`, a trigger interval such as "1 minute". If it is set, the query keeps running in the
background. Otherwise the query processes all available data, and the call blocks until it finishes.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from marketyard.sources.warehouse import Release, Warehouse

# Duplicates must be detected however late they arrive, so state never expires. Keep it on disk, not on the heap.
_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def get_checkpoint_path(warehouse: Warehouse, name: str) -> str:
    """Return a stream's checkpoint location, which is under the warehouse root so it stays in sync with the tables."""
    return warehouse.root / f"_streams/{name}"


def run(
    writer: DataStreamWriter, warehouse: Warehouse, name: str, every: str | None
) -> StreamingQuery:
    """Start a streaming query, resuming from the checkpoint for `name` if there is one."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    with _use_streaming_conf(warehouse.spark):
        query = writer.trigger(**trigger).start(
            checkpointLocation=get_checkpoint_path(warehouse, name)
        )
    if not every:
        query.awaitTermination()
    return query


def publish_batches(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    process_batch: Callable[[Release, DataFrame], None],
    every: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Publish each micro-batch as a release, using `process_batch` to write its tables.

    The batch ID is committed with the tables, so an already published batch is skipped if Spark replays it on restart.
    """
    batch_id_key = f"stream:{name}"

    def publish_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= warehouse.marks.get(batch_id_key, -1):
            # Stateful operators commit their state only when their output is consumed.
            batch.write.format("noop").mode("append").save()
            return
        with warehouse.release() as release:
            process_batch(release, batch)
            release.marks[batch_id_key] = batch_id

    return run(
        stream.writeStream.outputMode(output_mode).foreachBatch(publish_batch),
        warehouse,
        name,
        every,
    )


@contextmanager
def _use_streaming_conf(spark: SparkSession) -> Iterator[None]:
    """Temporarily set streaming defaults, preserving user overrides. A query copies the session config at startup."""
    defaults = dict(_ROCKSDB_STATE_STORE_CONF)
    if spark.sparkContext.master.startswith("local"):
        # Each shuffle partition opens a state store, and local mode gains nothing from more partitions than cores.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    missing_conf = {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }
    for key, value in missing_conf.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in missing_conf:
            spark.conf.unset(key)
