import re
from dataclasses import replace
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from marketyard.errors import ConstraintError, InputError
from marketyard.jobs import changes, lookups, marts, reports
from marketyard.jobs.sql import get_expected_sql
from marketyard.plans.marts import MARTS
from tests.comparison import assert_matches_sql, get_physical_plan, collect_sorted_rows
from tests.marketplaces import (
    SMALL_DATASET,
    make_change,
    write_marketplace,
    write_table,
)

JANUARY = date(2018, 1, 1)
FEBRUARY = date(2018, 2, 1)
NEXT_YEAR = date(2019, 1, 1)


def test_sales_dashboard_matches_expected_rows(spark, small_dir):
    assert marts.sales_dashboard(spark, small_dir).collect() == [
        (1, NEXT_YEAR, "computers_accessories", 1, 1, 990, 10, 1000),
        (2, FEBRUARY, "unknown", 2, 2, 70, 5, 75),
        (3, JANUARY, "computers_accessories", 1, 2, 580, 20, 600),
    ]


def test_review_fanout_doubles_customer_total_only_in_mart(spark, small_dir):
    columns = (
        "customer_id",
        "orders_count",
        "total_payment_value",
        "avg_review_score",
        "customer_segment",
    )
    unaffected_rows = [
        ("c2", 3, 75, 1.0, "repeat_customer"),
        ("c3", 1, 1000, None, "high_value"),
        ("c4", 0, 0, None, "standard"),
    ]
    mart_df = marts.customer_segments(spark, small_dir)
    corrected_df = marts.customer_segments_counted_once(spark, small_dir)
    assert collect_sorted_rows(mart_df, *columns) == [
        ("c1", 1, 1200, 3.5, "high_value"),
        *unaffected_rows,
    ]
    assert collect_sorted_rows(corrected_df, *columns) == [
        ("c1", 1, 600, 3.5, "standard"),
        *unaffected_rows,
    ]


def test_review_fanout_doubles_seller_items_only_in_mart(spark, small_dir):
    unaffected_row = (FEBRUARY, "s2", "PR", 2, 2, 70, 1.0)
    mart_df = marts.seller_performance_monthly(spark, small_dir)
    corrected_df = marts.seller_performance_counted_once(spark, small_dir)
    assert collect_sorted_rows(mart_df) == [
        (JANUARY, "s1", "SP", 1, 4, 1160, 3.5),
        unaffected_row,
    ]
    assert collect_sorted_rows(corrected_df) == [
        (JANUARY, "s1", "SP", 1, 2, 580, 3.5),
        unaffected_row,
    ]


def test_dashboard_reads_snapshot_in_position_order(spark, sample_dir, output_dir):
    marts.refresh_marts(spark, sample_dir, output_dir, names=("customer_segments",))
    positions = [
        row.position
        for row in marts.segments_dashboard(
            spark, "/no/tables/here", output_dir
        ).collect()
    ]
    assert positions == list(
        range(1, marts.customer_segments(spark, sample_dir).count() + 1)
    )


def test_mart_with_duplicate_key_is_not_published(
    spark, small_dir, output_dir, reopen, monkeypatch
):
    totals = collect_sorted_rows(marts.refresh_marts(spark, small_dir, output_dir))
    assert (
        collect_sorted_rows(marts.refresh_marts(spark, small_dir, output_dir)) == totals
    )
    monkeypatch.setitem(
        MARTS,
        "customer_segments",
        replace(MARTS["customer_segments"], key=("customer_state",)),
    )
    with pytest.raises(ConstraintError, match="customer_segments"):
        marts.refresh_marts(spark, small_dir, output_dir)
    assert reopen().release_no == 2


def test_incremental_refresh_applies_new_changes_and_skips_unaffected_partitions(
    spark, tmp_path, output_dir, reopen
):
    def refresh_and_list_files(*change_log):
        data_dir = write_marketplace(
            tmp_path / f"input-{reopen().release_no}",
            SMALL_DATASET | {"row_changes": change_log},
        )
        mart_df = marts.refresh_sales_mart_incrementally(spark, data_dir, output_dir)
        assert_matches_sql(
            mart_df.toArrow(),
            get_expected_sql("refresh_sales_mart_incrementally"),
            data_dir,
        )
        return set(mart_df.inputFiles())

    first_update = make_change(
        1, "order_headers", "update", "o5", "order_purchase_timestamp", "2017-05-05"
    )
    second_update = make_change(
        2, "order_headers", "update", "o5", "order_purchase_timestamp", "2018-02-05"
    )
    first_files = refresh_and_list_files(first_update)
    second_files = refresh_and_list_files(first_update, second_update)
    assert [path.split("/")[-2] for path in first_files & second_files] == [
        "sales_month=2018-01-01"
    ]
    assert refresh_and_list_files(first_update, second_update) == second_files


def test_incremental_refresh_handles_all_null_order_dates(spark, tmp_path):
    undated_orders = {"order_headers": [("o1", "c1"), ("o2", "c2")]}
    deletion = {"row_changes": [make_change(1, "order_headers", "delete", "o2")]}
    mart_df = marts.refresh_sales_mart_incrementally(
        spark, write_marketplace(tmp_path, SMALL_DATASET | undated_orders | deletion)
    )
    assert collect_sorted_rows(mart_df, "sales_month", "gross_sales") == [(None, 580)]


def test_incremental_refresh_reads_only_changed_partition_and_updates_dashboard(
    spark, small_with, output_dir
):
    data_dir = small_with()
    marts.refresh_sales_mart_incrementally(spark, data_dir, output_dir)
    # Corrupt the order and item files in the extract and in all other month partitions, so reading them fails.
    for file in [
        *Path(output_dir).glob("order_*/*/*/*.parquet"),
        *Path(data_dir).glob("order_*.parquet"),
    ]:
        if "2018-02-01" not in file.parent.name:
            file.write_bytes(b"unreadable")
    write_table(
        Path(data_dir, "row_changes.parquet"),
        "row_changes",
        [make_change(1, "order_headers", "delete", "o2")],
    )
    marts.refresh_sales_mart_incrementally(spark, data_dir, output_dir)
    for dashboard_df in (
        marts.sales_dashboard(spark, data_dir, output_dir),
        marts.sales_dashboard(spark, output_dir),
    ):
        assert [row.gross_sales for row in dashboard_df.collect()] == [990, 20, 580]


def test_incremental_refresh_handles_ancient_dates_and_runs_after_other_jobs(
    spark, small_with, output_dir
):
    mistyped_date_update = make_change(
        1, "order_headers", "update", "o5", "order_purchase_timestamp", "0019-03-05"
    )
    data_dir = small_with(
        row_changes=[
            mistyped_date_update,
            make_change(2, "order_headers", "delete", "o2"),
        ]
    )
    for other_job in (
        marts.sales_dashboard,
        marts.refresh_marts,
        changes.apply_order_updates,
    ):
        other_job(spark, data_dir, output_dir)
        mart_df = marts.refresh_sales_mart_incrementally(spark, data_dir, output_dir)
        assert collect_sorted_rows(mart_df, "sales_month", "gross_sales") == [
            (date(19, 3, 1), 990),
            (JANUARY, 580),
            (FEBRUARY, 20),
        ]


def test_missing_column_raises_instead_of_reading_as_null(spark, small_with):
    path = Path(small_with(), "order_payments.parquet")
    pq.write_table(
        pq.read_table(path).rename_columns({"payment_value": "amount"}), path
    )
    with pytest.raises(InputError, match="payment_value"):
        marts.geo_sales_summary(spark, str(path.parent))


def test_mart_scans_only_required_columns(spark, small_dir):
    scans = re.findall(
        r"FileScan parquet \[(.*?)\]",
        get_physical_plan(marts.customer_segments(spark, small_dir)),
    )
    assert sorted(re.sub(r"#\d+L?", "", columns) for columns in scans) == [
        "customer_id,customer_unique_id,customer_state",
        "order_id,customer_id,order_purchase_timestamp",
        "order_id,payment_value",
        "order_id,review_score",
    ]


def test_sales_can_be_grouped_by_composite_dimension(spark, small_dir):
    sales_df = reports.sales_by_dimension(spark, small_dir, ("state+month",))
    expected = [("?|2019-01", 990), ("RJ|2018-02", 70), ("SP|2018-01", 580)]
    assert collect_sorted_rows(sales_df, "dimension_value", "gross_sales") == expected
    assert "products.parquet" not in get_physical_plan(sales_df)


def test_delivery_is_on_time_until_end_of_estimated_day(spark, small_dir):
    by_seller_df = reports.seller_on_time_delivery(spark, small_dir, by=("seller_id",))
    assert collect_sorted_rows(by_seller_df) == [
        ("s1", 1, 1, 1.0, None),
        ("s2", 1, 0, 0.0, 3.0),
    ]


def test_order_detail_pushes_down_order_id_filter(spark, small_dir):
    detail_df = lookups.order_detail(spark, small_dir, "o1")
    scans = [
        line
        for line in get_physical_plan(detail_df).splitlines()
        if "FileScan" in line and "/order_" in line
    ]
    assert scans and all("EqualTo(order_id,o1)" in scan for scan in scans)
    assert collect_sorted_rows(detail_df, "order_item_id", "payment_value") == [
        (1, 200),
        (1, 400),
        (2, 200),
        (2, 400),
    ]
    assert collect_sorted_rows(
        lookups.order_detail(spark, small_dir, "o4"), "customer_id", "price"
    ) == [("c2", None)]
    assert lookups.order_detail(spark, small_dir, "unknown").isEmpty()
