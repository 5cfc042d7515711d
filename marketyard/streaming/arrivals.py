"""Read Parquet files as a streaming source."""

import math

from pyspark.sql import DataFrame, SparkSession

from marketyard.model.tables import Table
from marketyard.sources.extract import require_columns
from marketyard.sources.files import HadoopFolder
from marketyard.sources.warehouse import Warehouse

# Minimum compressed input size that justifies a separate task.
_BYTES_PER_TASK = 1 << 20


def read_file_stream(
    spark: SparkSession, folder: str, table: Table, files_per_batch: int
) -> DataFrame:
    """Stream the existing and newly arriving files in a folder, using the table's declared schema."""
    return (
        spark.readStream.schema(table.schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


def read_backlog_stream(
    warehouse: Warehouse, path: str, table: Table, num_batches: int
) -> DataFrame:
    """Stream a backlog in about `num_batches` micro-batches, so a restart reprocesses at most one.

    A folder is streamed in place. Spark cannot monitor a single file or split it across micro-batches, so a
    single file is repartitioned into the warehouse on first use.
    """
    spark = warehouse.spark
    backlog_df = spark.read.schema(table.schema).parquet(path)
    source = HadoopFolder(spark, path)
    require_columns(spark, path, table)
    if source.is_file():
        backlog_table_name = f"{table.name}_backlog"
        if backlog_table_name not in warehouse:
            tasks_by_size = math.ceil(
                source.usage().bytes / num_batches / _BYTES_PER_TASK
            )
            tasks_per_batch = min(tasks_by_size, spark.sparkContext.defaultParallelism)
            warehouse.publish(
                backlog_table_name,
                backlog_df.repartition(num_batches * tasks_per_batch),
            )
        backlog_df = warehouse.read(backlog_table_name)
        path = warehouse.root / warehouse.folders(backlog_table_name)[0]
    return read_file_stream(
        spark,
        path,
        table,
        max(1, math.ceil(len(backlog_df.inputFiles()) / num_batches)),
    )
