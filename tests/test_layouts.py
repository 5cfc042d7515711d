from collections import Counter
from datetime import date, datetime
from itertools import pairwise

from pyspark.sql import functions as F

from marketyard.jobs import layouts
from marketyard.jobs.layouts import MONTHLY_ORDERS, YEARLY_ORDERS
from marketyard.sources.layouts import ShardLayout, split_tiers
from tests.comparison import (
    assert_matches_sql,
    get_physical_plan,
    collect_sorted_rows,
    sum_scan_metric,
)


def count_scanned_files(df):
    return sum_scan_metric(df, "numFiles")


def test_monthly_partitioning_is_idempotent_and_prunes_reads(
    spark, small_dir, output_dir, reopen
):
    first_run = collect_sorted_rows(
        layouts.partition_orders_by_month(spark, small_dir, output_dir)
    )
    assert (
        collect_sorted_rows(
            layouts.partition_orders_by_month(spark, small_dir, output_dir)
        )
        == first_run
    )
    january_df = MONTHLY_ORDERS.read(
        reopen(), MONTHLY_ORDERS.name_for(date(2018, 1, 31))
    )
    assert (
        collect_sorted_rows(january_df, "order_id"),
        count_scanned_files(january_df),
    ) == ([("o1",)], 1)


def test_adding_year_empties_default_partition_and_leaves_others_unchanged(
    spark, small_dir, output_dir, reopen
):
    columns = ("partition_name", "rows_before", "rows_after")
    first_run = collect_sorted_rows(
        layouts.extend_yearly_partitions(spark, small_dir, output_dir), *columns
    )
    assert first_run[2:] == [
        ("orders_2018", 4, 4),
        ("orders_2019", 0, 1),
        ("orders_future", 1, 0),
    ]
    files = sorted(reopen().read(YEARLY_ORDERS.table).inputFiles())
    assert len({path.split("/")[-3] for path in files}) == 2

    second_run = collect_sorted_rows(
        layouts.extend_yearly_partitions(spark, small_dir, output_dir), *columns
    )
    assert second_run == [
        (name, rows_after, rows_after) for name, _, rows_after in first_run
    ]
    assert sorted(reopen().read(YEARLY_ORDERS.table).inputFiles()) == files


def test_each_tier_scans_only_its_own_partitions(spark, small_dir, output_dir, reopen):
    layouts.scan_hot_and_cold_orders(spark, small_dir, output_dir)
    tiers = split_tiers(
        reopen().read("orders_tiered"), "sales_month", date(2018, 3, 31), hot_months=2
    )
    assert {tier: count_scanned_files(df) for tier, df in tiers.items()} == {
        "hot": 2,
        "cold": 1,
    }


def test_status_and_period_filters_are_pushed_down_to_clustered_files(spark, small_dir):
    filtered_df = layouts.cluster_and_filter_orders(spark, small_dir)
    assert "EqualTo(order_status,delivered)" in get_physical_plan(filtered_df)
    assert (
        "GreaterThanOrEqual(order_purchase_timestamp_day,2018-01-01)"
        in get_physical_plan(filtered_df)
    )
    period = {"start": datetime(2018, 2, 1), "end": datetime(2018, 2, 20)}
    any_status_df = layouts.cluster_and_filter_orders(
        spark, small_dir, status=None, **period
    )
    assert collect_sorted_rows(any_status_df, "order_id") == [("o2",), ("o3",)]


def test_sharded_catalog_preserves_special_characters_in_category_names(
    spark, odd_dir, small_dir, output_dir, reopen
):
    sharded_df = layouts.shard_product_catalog(spark, odd_dir, output_dir)
    sql = """
        SELECT product_id, coalesce(product_category_name_english, 'uncategorized') AS translated_name
        FROM products LEFT JOIN category_translation USING (product_category_name)"""
    assert_matches_sql(sharded_df.drop("bucket").toArrow(), sql, odd_dir)
    assert set(
        collect_sorted_rows(layouts.shard_product_catalog(spark, small_dir))
    ) <= set(collect_sorted_rows(sharded_df))
    category_df = ShardLayout(
        "products_sharded", "translated_name", "product_id", 8
    ).read(reopen(), "Mode/é=1")
    assert (
        collect_sorted_rows(category_df, "product_id"),
        count_scanned_files(category_df),
    ) == ([("p5",)], 1)


def test_largest_state_is_evenly_distributed_across_buckets(
    spark, odd_dir, large_sample_dir
):
    for data_dir in (odd_dir, large_sample_dir):
        sharded_df = layouts.shard_sellers_by_state(spark, data_dir)
        assert_matches_sql(
            sharded_df.drop("bucket").toArrow(),
            "SELECT seller_id, seller_state FROM sellers",
            data_dir,
        )
    bucket_sizes = Counter(
        bucket
        for (bucket,) in collect_sorted_rows(
            sharded_df.filter(F.col("seller_state") == "SP"), "bucket"
        )
    )
    assert sorted(bucket_sizes) == list(range(8))
    assert all(
        0.5 <= size / (bucket_sizes.total() / 8) <= 2 for size in bucket_sizes.values()
    )


def test_large_categories_are_evenly_distributed_across_buckets(
    spark, large_sample_dir
):
    products = collect_sorted_rows(
        layouts.shard_product_catalog(spark, large_sample_dir),
        "translated_name",
        "bucket",
    )
    (largest_category, _), *_ = Counter(name for name, _ in products).most_common()
    for bucket_sizes in (
        Counter(b for _, b in products),
        Counter(b for name, b in products if name == largest_category),
    ):
        assert len(bucket_sizes) == 8 and all(
            0.5 <= size / (bucket_sizes.total() / 8) <= 2
            for size in bucket_sizes.values()
        )


def test_distinct_values_get_separate_partition_directories(spark, reopen):
    names = [
        "Toys",
        "toys",
        "玩具",
        "Игрушки",
        "x" * 80 + "a",
        "x" * 80 + "b",
        "",
        "none",
        None,
    ]
    layout = ShardLayout("named", "name", "id", buckets=1)
    layout.write(
        reopen(), spark.createDataFrame(list(enumerate(names)), "id int, name string")
    )
    assert len(
        {path.split("/")[-3] for path in reopen().read("named").inputFiles()}
    ) == len(names)
    assert sum_scan_metric(layout.read(reopen(), "Toys"), "numOutputRows") == 1


def test_clustered_files_cover_disjoint_ranges(
    spark, large_sample_dir, output_dir, reopen, small_files
):
    filtered_df = layouts.cluster_and_filter_orders(spark, large_sample_dir, output_dir)
    stored_df = reopen().read("orders_clustered")
    clustering_key = F.expr(
        "concat_ws('\\0', coalesce(order_status, ''), string(order_purchase_timestamp))"
    )
    grouped_by_file = stored_df.groupBy(F.input_file_name().alias("file"))
    ranges = sorted(
        grouped_by_file.agg(F.min(clustering_key), F.max(clustering_key))
        .drop("file")
        .collect()
    )
    assert len(ranges) == 24 and all(
        previous[1] <= current[0] for previous, current in pairwise(ranges)
    )
    assert sum_scan_metric(filtered_df, "numOutputRows") < 0.4 * stored_df.count()
