"""Scratch storage in the cluster's shared checkpoint directory, which survives executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from marketyard.errors import MarketyardError
from marketyard.sources.files import HadoopFolder

# Parquet codec for data that consists mostly of IDs, which Snappy fails to compress.
COMPRESSION_CODEC = "zstd"


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by spark.checkpoint.dir. Only a local session may do without the setting."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise MarketyardError(
                "Set spark.checkpoint.dir to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="marketyard-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the scratch root."""
    return f"{get_scratch_root(spark).rstrip('/')}/marketyard-{uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared directory, truncating the lineage."""
    get_scratch_root(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Write `rows` to Parquet and read them back. Unlike `checkpoint`, this gives Spark accurate size statistics.

    Use it for results that are usually small, such as the rows affected by a change log, so that Spark can
    broadcast them and avoid shuffling the large side of a join. Also use it for iterative joins: a checkpoint
    inherits Spark's size estimate, which grows so quickly that computing it stalls the planner.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark)
    rows.write.parquet(path, compression=compression)
    HadoopFolder(spark, path).remove_at_exit()
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache `rows` for the duration of a `with` block, giving Spark accurate size statistics.

    The cache is released on exit, so this suits streaming micro-batches. Partitions lost with an executor are
    recomputed.
    """
    rows.persist()
    try:
        rows.count()
        yield rows
    finally:
        rows.unpersist()
