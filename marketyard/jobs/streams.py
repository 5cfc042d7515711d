"""Streaming jobs. Each processes its backlog in roughly `batches` micro-batches and returns its output table.

When rerun with the same `output_dir`, a job processes only the files added to its source directory since the last run.
"""

from pyspark.sql import DataFrame, SparkSession

from marketyard.jobs.defaults import EXTRACT_TIME
from marketyard.model.feeds import CSV_RECORDS, DOCUMENT_FEED, ROW_CHANGES
from marketyard.model.tables import ITEMS, Table
from marketyard.sources.extract import get_current_tables, get_table_path
from marketyard.sources.warehouse import Warehouse
from marketyard.streaming.arrivals import read_backlog_stream
from marketyard.streaming.category_sales import (
    CATEGORY_SALES_TABLE,
    track_category_sales,
)
from marketyard.streaming.change_lag import HOURLY_LAG_TABLE, track_change_lag
from marketyard.streaming.document_sync import read_document_versions, sync_documents
from marketyard.streaming.order_status import read_current_status, track_order_status
from marketyard.streaming.payment_files import summarize_daily_outcomes, ingest_payments

DEFAULT_NUM_BATCHES = 3


def stream_order_status(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Track the current status of each non-deleted order, handling late and duplicate change events."""
    warehouse = Warehouse(spark, output_dir)
    changes = _ingest_new_rows(warehouse, data_dir, ROW_CHANGES, batches)
    track_order_status(
        changes,
        get_current_tables(warehouse, data_dir, EXTRACT_TIME)["order_headers"],
        warehouse,
    )
    return read_current_status(warehouse)


def stream_document_sync(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Upsert the document feed into the five collections and return the final version for each key."""
    warehouse = Warehouse(spark, output_dir)
    sync_documents(
        _ingest_new_rows(warehouse, data_dir, DOCUMENT_FEED, batches), warehouse
    )
    return read_document_versions(warehouse)


def stream_category_sales(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Maintain running sales totals by month and category, deduplicating redelivered item records."""
    warehouse = Warehouse(spark, output_dir)
    items = _ingest_new_rows(warehouse, data_dir, ITEMS, batches)
    track_category_sales(
        items, get_current_tables(warehouse, data_dir, EXTRACT_TIME), warehouse
    )
    return warehouse.read(CATEGORY_SALES_TABLE)


def stream_payment_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Stage or quarantine each payment record, and count the outcomes per day."""
    warehouse = Warehouse(spark, output_dir)
    records = _ingest_new_rows(warehouse, data_dir, CSV_RECORDS, batches)
    ingest_payments(
        records, get_current_tables(warehouse, data_dir, EXTRACT_TIME), warehouse
    )
    return summarize_daily_outcomes(warehouse)


def stream_change_lag(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Track the lag between each change's event time and arrival time, per table and hour."""
    warehouse = Warehouse(spark, output_dir)
    track_change_lag(
        _ingest_new_rows(warehouse, data_dir, ROW_CHANGES, batches), warehouse
    )
    return HOURLY_LAG_TABLE.read(warehouse)


def _ingest_new_rows(
    warehouse: Warehouse, data_dir: str, table: Table, batches: int
) -> DataFrame:
    return read_backlog_stream(
        warehouse, get_table_path(data_dir, table.name), table, batches
    )
