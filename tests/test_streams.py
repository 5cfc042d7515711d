"""Streaming results must not depend on arrival order, micro-batch boundaries or a crash at any point."""

import random
import time
from pathlib import Path

import pytest

from marketyard.jobs import streams
from marketyard.model.tables import ITEMS
from marketyard.scratch import get_scratch_root
from marketyard.sources.extract import open_tables
from marketyard.streaming.arrivals import read_file_stream
from marketyard.streaming.category_sales import (
    CATEGORY_SALES_TABLE,
    track_category_sales,
)
from tests.comparison import collect_sorted_rows
from tests.marketplaces import SMALL_DATASET, write_table

STREAM_SOURCES = {
    "stream_order_status": "row_changes",
    "stream_document_sync": "document_feed",
    "stream_category_sales": "order_items",
    "stream_payment_files": "csv_records",
    "stream_change_lag": "row_changes",
}


def test_running_stream_picks_up_new_files_and_preserves_session_config(
    spark, small_dir, tmp_path, reopen
):
    def read_stored_sales():
        warehouse = reopen()
        return (
            collect_sorted_rows(warehouse.read(CATEGORY_SALES_TABLE), "gross_sales")
            if CATEGORY_SALES_TABLE in warehouse
            else []
        )

    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    items_stream = read_file_stream(spark, str(landing_dir), ITEMS, files_per_batch=1)
    queries = track_category_sales(
        items_stream, open_tables(spark, small_dir), reopen(), every="100 milliseconds"
    )
    try:
        write_table(
            tmp_path / "items.parquet", ITEMS.name, SMALL_DATASET["order_items"]
        )
        (tmp_path / "items.parquet").rename(landing_dir / "items.parquet")
        expected = [(580,), (70,), (990,)]
        deadline = time.monotonic() + 120
        while read_stored_sales() != expected and time.monotonic() < deadline:
            time.sleep(0.5)
        assert read_stored_sales() == expected
    finally:
        for query in queries:
            query.stop()
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_payment_stream_does_not_leak_scratch_files_or_cached_data(
    spark, odd_dir, output_dir
):
    scratch_dir = Path(get_scratch_root(spark).removeprefix("file:"))
    paths_before = set(scratch_dir.glob("*")) | set(scratch_dir.glob("*/rdd-*"))
    streams.stream_payment_files(spark, odd_dir, output_dir)
    assert set(scratch_dir.glob("*")) | set(scratch_dir.glob("*/rdd-*")) <= paths_before
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()
