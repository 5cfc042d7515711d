"""Tests for applying the full change log to month-partitioned tables and syncing the affected documents."""

from datetime import date

import pytest

from marketyard.jobs import (
    change_log,
    changes,
    ingestion,
    layouts,
    loading,
    marts,
    reports,
)
from marketyard.jobs.defaults import EXTRACT_TIME, RUN_TIME
from marketyard.jobs.sync import build_documents
from marketyard.model.documents import COLLECTIONS
from marketyard.model.tables import MONTH_COLUMN
from marketyard.sources.document_store import to_collection_schema, read_collection
from marketyard.sources.extract import open_tables
from marketyard.sources.months import ORDER_CHILD_TABLES
from tests.comparison import collect_sorted_rows, sum_scan_metric
from tests.marketplaces import SMALL_DATASET, make_change, make_csv_feed

CHANGE_LOG_ROWS = [
    make_change(1, "sellers", "update", "s1", "seller_city", "Guarujá"),
    make_change(
        2,
        "category_translation",
        "update",
        "informatica",
        "product_category_name_english",
        "computers",
    ),
    make_change(
        3, "order_headers", "update", "o5", "order_purchase_timestamp", "2018-02-05"
    ),
    make_change(4, "order_headers", "update", "o4", "order_status", "shipped"),
    make_change(
        5, "customers", "update", "c1", "customer_zip_code_prefix", "4000000000"
    ),
    *[make_change(6, "order_headers", "delete", "o3")] * 2,
    make_change(7, "products", "delete", "p3"),
    make_change(8, "customers", "delete", "c4", statement=50),
    make_change(9, "customers", "delete", "c2", statement=50),
    make_change(10, "products", "rekey", "p2", "product_id", "p3"),
    make_change(11, "products", "rekey", "p3", "product_id", "p4"),
    make_change(12, "sellers", "rekey", "s1", "seller_id", "s9"),
]


def read_order_months(warehouse, table_name):
    return set(
        collect_sorted_rows(warehouse.read(table_name), "order_id", MONTH_COLUMN)
    )


def test_phases_apply_sequentially_and_rerun_is_idempotent(
    spark, small_with, output_dir, reopen
):
    data_dir = small_with(row_changes=CHANGE_LOG_ROWS)
    result = collect_sorted_rows(
        change_log.apply_change_log(spark, data_dir, output_dir)
    )
    outcomes_by_key = {row_key: outcome for _, row_key, *outcome in result}
    assert [
        outcomes_by_key[key]
        for key in ("informatica", "s1", "o3", "p3", "p2", "c4", "o1")
    ] == [
        ["informatica", [2], 1],
        ["s1", [1], 2],
        [None, [], 0],
        [None, [], 0],
        ["p3", [], 1],
        ["c4", [], 0],
        ["o1", [], 6],
    ]
    warehouse = reopen()
    expected_reasons = {
        5: "type",
        8: "in_use",
        9: "in_use",
        11: "unknown_row",
        12: "unsupported",
    }
    assert sorted(
        collect_sorted_rows(
            warehouse.read(change_log.REJECTED_CHANGES_TABLE), "change_id", "reason"
        )
    ) == list(expected_reasons.items())
    sellers = collect_sorted_rows(
        warehouse.read("sellers"), "seller_city", "updated_at"
    )
    assert sellers == [("Guarujá", RUN_TIME), ("londrina", EXTRACT_TIME)]
    assert collect_sorted_rows(
        warehouse.read("order_headers").filter("month(updated_at) = 4"), "order_id"
    ) == [("o4",), ("o5",)]

    assert (
        collect_sorted_rows(change_log.apply_change_log(spark, data_dir, output_dir))
        == result
    )
    assert all(
        reopen().folders(name) == warehouse.folders(name) for name in warehouse.names
    )


def test_failure_in_last_phase_publishes_nothing(
    spark, small_with, output_dir, reopen, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    monkeypatch.setattr(change_log, "judge_rekeys", raise_interrupted)
    with pytest.raises(InterruptedError):
        change_log.apply_change_log(
            spark, small_with(row_changes=CHANGE_LOG_ROWS), output_dir
        )
    assert reopen().names == []


def test_child_rows_share_order_partition_and_month_filters_prune_partitions(
    spark, small_with, output_dir, reopen
):
    csv_records = make_csv_feed(
        ("order_headers", "o.csv", "2019-03-02", ["n1,c1,created,2019-03-01,,,,"]),
        ("order_payments", "p.csv", "2019-03-02", ["n1,1,card,1,5"]),
    )
    reviews = [*SMALL_DATASET["order_reviews"], ("r9", "n1", 3)]
    data_dir = small_with(
        row_changes=CHANGE_LOG_ROWS, csv_records=csv_records, order_reviews=reviews
    )
    layouts.partition_core_by_month(spark, data_dir, output_dir)
    assert ("n1", None) in read_order_months(reopen(), "order_reviews")
    jobs = (
        ingestion.merge_order_files,
        ingestion.load_payment_files_all_or_nothing,
        changes.apply_order_updates,
    )
    for job in (*jobs, change_log.apply_change_log, loading.load_core_with_quarantine):
        job(spark, data_dir, output_dir)
        warehouse = reopen()
        order_months = read_order_months(warehouse, "order_headers")
        purchase_month_exprs = "order_id", "trunc(order_purchase_timestamp, 'month')"
        assert order_months == set(
            collect_sorted_rows(warehouse.read("order_headers"), *purchase_month_exprs)
        )
        assert all(
            read_order_months(warehouse, name) <= order_months
            for name in ORDER_CHILD_TABLES
        )
        is_month_updated = job in (
            changes.apply_order_updates,
            change_log.apply_change_log,
        )
        assert (
            ("o5", date(2018, 2, 1)) in read_order_months(warehouse, "order_payments")
        ) == is_month_updated

    january_range = {"first_month": date(2018, 1, 1), "last_month": date(2018, 1, 1)}
    totals_df = layouts.partition_core_by_month(
        spark, data_dir, output_dir, **january_range
    )
    assert (totals_df.collect(), sum_scan_metric(totals_df, "numFiles")) == (
        [(date(2018, 1, 1), 1, 2, 2, 2, 580, 600)],
        4,
    )
    assert (
        sum_scan_metric(
            reports.payments_by_type_monthly(spark, output_dir, **january_range),
            "numOutputRows",
        )
        == 3
    )
    for input_dir in (data_dir, output_dir):
        assert collect_sorted_rows(
            marts.sales_by_category_monthly(spark, input_dir, **january_range),
            "gross_sales",
        ) == [(580,)]


def test_incremental_sync_matches_rebuild_and_timestamps_only_changed_documents(
    spark, sample_dir, output_dir, reopen
):
    def collect_contents_and_timestamps(documents_df, collection):
        rows = documents_df.select(collection.columns).collect()
        rows_by_key = {row[: len(collection.key)]: row for row in rows}
        return {key: row[:-1] for key, row in rows_by_key.items()}, {
            key: row.updated_at for key, row in rows_by_key.items()
        }

    change_log.sync_changed_documents(spark, sample_dir, output_dir)
    warehouse = reopen()
    report = {
        row.collection_name: row
        for row in warehouse.read(change_log.CHANGED_DOCUMENTS_TABLE).collect()
    }
    source_tables = open_tables(spark, sample_dir)
    updated_tables = {
        name: warehouse.read(name) if name in warehouse else source_tables[name]
        for name in source_tables
    }
    for name, collection in COLLECTIONS.items():
        old_docs, new_docs = (
            collect_contents_and_timestamps(
                to_collection_schema(
                    build_documents(tables, name, RUN_TIME), collection
                ),
                collection,
            )[0]
            for tables in (source_tables, updated_tables)
        )
        expected_timestamps = {
            key: EXTRACT_TIME if old_docs.get(key) == content else RUN_TIME
            for key, content in new_docs.items()
        }
        assert collect_contents_and_timestamps(
            read_collection(warehouse, collection), collection
        ) == (new_docs, expected_timestamps)
        updated_count = sum(
            old_docs[key] != new_docs[key] for key in old_docs.keys() & new_docs.keys()
        )
        assert report[name][1:5] == (
            len(new_docs.keys() - old_docs.keys()),
            updated_count,
            len(old_docs.keys() - new_docs.keys()),
            0,
        )
    assert (
        sum(report["customer_profiles"][1:]) < 0.5 * source_tables["customers"].count()
    )

    change_log.sync_changed_documents(spark, sample_dir, output_dir)
    assert all(
        reopen().folders(name) == warehouse.folders(name) for name in COLLECTIONS
    )
    assert {
        row[1:] for row in reopen().read(change_log.CHANGED_DOCUMENTS_TABLE).collect()
    } == {(0, 0, 0, 0, 0)}
