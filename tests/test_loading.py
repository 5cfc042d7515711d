from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from marketyard.errors import ConstraintError, InputError
from marketyard.jobs import (
    changes,
    documents,
    geography,
    ingestion,
    layouts,
    loading,
    marts,
    operations,
)
from marketyard.jobs.sql import get_expected_sql
from marketyard.model.documents import COLLECTIONS
from marketyard.model.tables import RELATIONS, TABLES
from marketyard.parallel import run_in_parallel
from marketyard.plans.marts import MARTS
from marketyard.sources.core_tables import GEOLOCATION_CLEAN
from marketyard.sources.warehouse import Warehouse
from tests.comparison import assert_matches_sql, assert_same_rows, collect_sorted_rows
from tests.marketplaces import (
    EDGE_CASE_DATASET,
    SMALL_DATASET,
    make_change,
    make_csv_feed,
    write_marketplace,
    write_table,
)

LATER_RUN_TIME = datetime(2019, 3, 2)


@pytest.fixture(scope="module")
def loaded(spark, odd_dir, tmp_path_factory):
    warehouse_dir = str(tmp_path_factory.mktemp("core"))
    loading.load_core_with_quarantine(spark, odd_dir, warehouse_dir)
    return Warehouse(spark, warehouse_dir)


def test_every_input_row_is_loaded_or_quarantined(loaded):
    report_df = loaded.read("load_report")
    quarantine_counts_df = (
        loaded.read("load_quarantine").groupBy("table_name", "outcome").count()
    )
    assert collect_sorted_rows(quarantine_counts_df) == collect_sorted_rows(
        report_df.filter("outcome != 'loaded'")
    )
    assert dict(collect_sorted_rows(report_df.groupBy("table_name").sum())) == {
        name: len(EDGE_CASE_DATASET[name]) for name in TABLES
    }
    for name, count in collect_sorted_rows(
        report_df.filter("outcome = 'loaded'"), "table_name", "row_count"
    ):
        assert count == loaded.read(name).count()
    assert (
        loaded.read(GEOLOCATION_CLEAN.name).agg(F.sum("source_rows")).first()[0]
        == loaded.read("geolocation").count()
    )


def test_children_of_rejected_parent_are_quarantined_as_orphans(loaded):
    rejected_df = loaded.read("load_quarantine").filter(
        F.col("row_json").rlike('"(c8|o9)"')
    )
    expected = {
        ("customers", "invalid"),
        ("order_headers", "orphan"),
        ("order_items", "orphan"),
    }
    assert expected <= set(collect_sorted_rows(rejected_df, "table_name", "outcome"))


def test_surrogate_keys_are_unique_and_propagated_to_child_tables(loaded):
    for name, table in TABLES.items():
        keys = [
            key
            for (key,) in collect_sorted_rows(
                loaded.read(GEOLOCATION_CLEAN.name if name == "geolocation" else name),
                table.surrogate,
            )
        ]
        assert sorted(keys) == list(range(1, len(keys) + 1))
    for relation in RELATIONS:
        key_columns = (relation.column, relation.parent.surrogate)
        parent_keys = dict(
            collect_sorted_rows(loaded.read(relation.parent.name), *key_columns)
        )
        assert all(
            parent_keys.get(natural_key) == surrogate_key
            for natural_key, surrogate_key in collect_sorted_rows(
                loaded.read(relation.child.name), *key_columns
            )
        )


def test_defaults_are_filled(loaded):
    product = loaded.read("products").filter("product_id = 'p1'").first()
    order = loaded.read("order_headers").filter("order_id = 'o1'").first()
    assert (product.specifications, product.photo_urls, order.lifecycle) == (
        "{}",
        [],
        "[]",
    )
    assert order.created_at == order.updated_at == datetime(2019, 3, 1)


def test_reload_is_idempotent(spark, odd_dir, loaded):
    loading.load_core_with_quarantine(spark, odd_dir, loaded.root.path)
    reloaded = Warehouse(spark, loaded.root.path)
    for name in loaded.names:
        assert reloaded.folders(name) != loaded.folders(name)
        assert reloaded.read(name).columns == loaded.read(name).columns
        assert collect_sorted_rows(reloaded.read(name)) == collect_sorted_rows(
            loaded.read(name)
        )


def test_newer_extract_preserves_surrogate_keys_and_never_reuses_them(
    spark, small_dir, tmp_path, output_dir, reopen
):
    loading.load_core_with_quarantine(spark, small_dir, output_dir, strict=True)
    newer_dir = write_marketplace(
        tmp_path / "newer",
        SMALL_DATASET | {"customers": [("c0", "u0"), *SMALL_DATASET["customers"][:3]]},
    )
    loading.load_core_with_quarantine(spark, newer_dir, output_dir, LATER_RUN_TIME)
    customers = collect_sorted_rows(
        reopen().read("customers"), "customer_id", "customer_sk", "day(created_at)"
    )
    assert customers == [("c0", 5, 2), ("c1", 1, 1), ("c2", 2, 1), ("c3", 3, 1)]


def test_strict_run_publishes_nothing_if_any_row_is_invalid(
    spark, tmp_path, output_dir, reopen
):
    data_dir = write_marketplace(
        tmp_path / "input", SMALL_DATASET | {"order_reviews": [("r1", "o1", 6)]}
    )
    with pytest.raises(ConstraintError, match="order_reviews"):
        operations.run_load_to_dashboard(spark, data_dir, output_dir, strict=True)
    assert reopen().names == []


def test_interrupted_run_resumes_after_last_completed_stage(
    spark, small_dir, output_dir, reopen, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(operations, "build_collections", raise_interrupted)
        operations.run_load_to_dashboard(spark, small_dir, output_dir)
    assert "customer_segments" in reopen() and "product_catalog" not in reopen()

    monkeypatch.setattr(operations, "load_core", raise_interrupted)
    monkeypatch.setattr(operations, "write_marts", raise_interrupted)
    dashboard_df = operations.run_load_to_dashboard(spark, small_dir, output_dir)
    assert [row.gross_sales for row in dashboard_df.collect()] == [990, 70, 580]
    assert collect_sorted_rows(
        reopen().read("top_customers"), "position", "customer_id"
    )[0] == (1, "c3")
    assert "customer_sk" in reopen().read("segments_dashboard").columns


def test_create_core_tables_rerun_adds_only_missing_tables(
    spark, small_dir, odd_dir, tmp_path, output_dir, reopen
):
    write_table(
        tmp_path / "partial" / "sellers.parquet", "sellers", SMALL_DATASET["sellers"]
    )
    with pytest.raises(InputError):
        loading.create_core_tables(
            spark, str(tmp_path / "partial"), output_dir, namespace="shop"
        )
    seller_dirs = reopen().folders("sellers")
    first_run = collect_sorted_rows(
        loading.create_core_tables(spark, small_dir, output_dir, namespace="shop")
    )
    assert reopen().folders("sellers") == seller_dirs
    spark.sql("DROP TABLE shop.sellers")
    assert (
        collect_sorted_rows(
            loading.create_core_tables(
                spark, odd_dir, output_dir, LATER_RUN_TIME, namespace="shop"
            )
        )
        == first_run
    )
    assert spark.sql("SELECT count(*) FROM shop.sellers").first() == (2,)
    assert spark.catalog.getDatabase("shop").description


def test_customer_keys_are_stable_across_runs(spark, odd_dir, output_dir):
    first_run = collect_sorted_rows(
        loading.assign_customer_keys(spark, odd_dir, output_dir)
    )
    assert (
        collect_sorted_rows(loading.assign_customer_keys(spark, odd_dir, output_dir))
        == first_run
    )


def test_refresh_runs_are_logged(spark, small_dir, output_dir, reopen):
    log = operations.monitor_refresh_runs(spark, small_dir, output_dir).collect()
    assert sorted(entry.output_name for entry in log) == sorted([*MARTS, *COLLECTIONS])
    for entry in log:
        assert entry.row_count == reopen().read(entry.output_name).count()
        assert min(entry.duration_seconds, entry.file_count, entry.stored_bytes) > 0


def test_job_results_on_warehouse_match_results_on_accepted_rows(
    spark, sample_dir, tmp_path, output_dir, reopen
):
    operations.run_load_to_dashboard(spark, sample_dir, output_dir)
    accepted_dir = write_marketplace(tmp_path / "admitted", {})
    for name, table in TABLES.items():
        df = reopen().read(name).select(*table.columns)
        if name == "geolocation":
            points_df = spark.read.parquet(f"{sample_dir}/{name}.parquet")
            df = points_df.filter(
                "(length(geolocation_state) > 2) IS NOT TRUE"
            ).distinct()
        pq.write_table(df.toArrow(), f"{accepted_dir}/{name}.parquet")

    jobs = [
        geography.clean_geolocation,
        geography.attach_geolocation,
        geography.shipping_distance_by_lane,
        geography.sellers_within_radius,
        geography.match_city_names,
        geography.group_linked_place_names,
        documents.build_geo_analytics,
        marts.geo_sales_summary,
    ]
    results = run_in_parallel(spark, jobs, lambda job: job(spark, output_dir).toArrow())
    for job, result in results.items():
        assert_matches_sql(result, get_expected_sql(job.__name__), accepted_dir)
    stored_df = (
        reopen().read("geo_analytics").select(COLLECTIONS["geo_analytics"].columns)
    )
    assert_matches_sql(
        stored_df.toArrow(), get_expected_sql("build_geo_analytics"), accepted_dir
    )
    assert_same_rows(
        *(
            collect_sorted_rows(geography.zip_median_points(spark, data_dir))
            for data_dir in (output_dir, accepted_dir)
        )
    )


def test_catalog_tables_track_latest_release(spark, small_with, output_dir, reopen):
    data_dir = small_with(
        row_changes=[make_change(1, "order_headers", "delete", "o2")],
        csv_records=make_csv_feed(
            ("order_payments", "a.csv", "2019-03-02", ["o4,1,card,1,5"])
        ),
    )
    loading.create_core_tables(spark, data_dir, output_dir, namespace="following")
    steps = [
        (ingestion.load_payment_files_all_or_nothing, [5, 6]),
        (layouts.partition_core_by_month, [5, 6]),
        (changes.delete_orders_cascade, [4, 5]),
        (changes.rekey_products_cascade, [4, 5]),
    ]
    for job, expected_counts in steps:
        job(spark, data_dir, output_dir)
        catalog_tables = [
            spark.table(f"following.{name}")
            for name in ("order_headers", "order_payments")
        ]
        assert [table.count() for table in catalog_tables] == expected_counts
        unused_paths = [
            path.partition(output_dir)[2] for path in reopen().unused_paths()
        ]
        assert not [
            file
            for table in catalog_tables
            for file in table.inputFiles()
            if any(path in file for path in unused_paths)
        ]
    assert "previous_product_id" in spark.table("following.order_items").columns
