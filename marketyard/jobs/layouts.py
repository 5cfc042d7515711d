"""Jobs that partition, cluster and shard orders, products and sellers so common queries scan less data."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketyard.functions.measures import sum_money, coalesce_zero
from marketyard.functions.times import purchase_month
from marketyard.jobs.defaults import EXTRACT_TIME
from marketyard.model.tables import MONTH_COLUMN, ORDERS
from marketyard.operators.rows import with_labels, union_all
from marketyard.plans.categories import get_catalog_products
from marketyard.sources.extract import get_current_tables, open_tables
from marketyard.sources.layouts import (
    RangePartitions,
    ShardLayout,
    balanced,
    cluster_by_columns,
    filter_time_range,
    split_tiers,
)
from marketyard.sources.months import (
    ORDER_CHILD_TABLES,
    is_month_partitioned,
    replace_tables,
    is_in_month_range,
)
from marketyard.sources.warehouse import Warehouse

PURCHASE_TIME_COLUMN = "order_purchase_timestamp"
MONTHLY_ORDERS = RangePartitions(
    "orders_monthly", PURCHASE_TIME_COLUMN, "month", stem="orders"
)
YEARLY_ORDERS = RangePartitions(
    "orders_yearly", PURCHASE_TIME_COLUMN, "year", stem="orders"
)


def partition_orders_by_month(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first: date = date(2016, 1, 1),
    last: date = date(2018, 12, 1),
) -> DataFrame:
    """Write orders to monthly partitions from `first` to `last` and return each order's partition."""
    warehouse = Warehouse(spark, output_dir)
    MONTHLY_ORDERS.write(
        warehouse, open_tables(spark, data_dir)["order_headers"], first, last
    )
    return warehouse.read(MONTHLY_ORDERS.table).select(
        "order_id", "partition_name", "order_status", PURCHASE_TIME_COLUMN
    )


def partition_core_by_month(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_month: date | None = None,
    last_month: date | None = None,
    extracted_at: datetime = EXTRACT_TIME,
) -> DataFrame:
    """Partition the stored orders, items, payments and reviews by purchase month and return monthly totals.

    Marts, reports and change jobs use these tables, and all later writes preserve the partitioning. Tables that are
    already partitioned are not rewritten. If a month range is given, only those partitions are read.
    """
    warehouse = Warehouse(spark, output_dir)
    table_names = [ORDERS.name, *ORDER_CHILD_TABLES]
    tables = get_current_tables(warehouse, data_dir, extracted_at)
    if unpartitioned := {
        name: tables[name]
        for name in table_names
        if not is_month_partitioned(warehouse, name)
    }:
        with warehouse.release() as release:
            replace_tables(release, unpartitioned, split=True)
    combined = union_all(
        with_labels(warehouse.read(name), part=name) for name in table_names
    )
    count_aliases = dict(
        zip(
            table_names,
            ("orders_count", "items_count", "payments_count", "reviews_count"),
        )
    )
    by_month = combined.filter(
        is_in_month_range(F.col(MONTH_COLUMN), first_month, last_month)
    ).groupBy(F.col(MONTH_COLUMN).alias("sales_month"))
    return by_month.agg(
        *(
            F.count_if(F.col("part") == name).alias(alias)
            for name, alias in count_aliases.items()
        ),
        coalesce_zero(sum_money("price")).alias("gross_sales"),
        coalesce_zero(sum_money("payment_value")).alias("total_payment_value"),
    )


def extend_yearly_partitions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_year: int = 2016,
    new_year: int = 2019,
) -> DataFrame:
    """Add a `new_year` partition to the yearly orders table and compare per-partition row counts before and after.

    If the table does not exist, it is first created with partitions from `first_year` through `new_year - 1`.
    """
    warehouse = Warehouse(spark, output_dir)
    if YEARLY_ORDERS.table not in warehouse:
        orders = open_tables(spark, data_dir)["order_headers"]
        YEARLY_ORDERS.write(
            warehouse, orders, date(first_year, 1, 1), date(new_year - 1, 1, 1)
        )
    before = with_labels(
        warehouse.read(YEARLY_ORDERS.table).select("partition_name"), is_after=False
    )
    YEARLY_ORDERS.add(warehouse, date(new_year, 1, 1))
    after = with_labels(
        warehouse.read(YEARLY_ORDERS.table).select(
            "partition_name", PURCHASE_TIME_COLUMN
        ),
        is_after=True,
    )

    partition_names = F.lit([*YEARLY_ORDERS.declared(warehouse), YEARLY_ORDERS.default])
    declared_partitions = spark.tvf.explode(partition_names).toDF("partition_name")
    by_partition = union_all([declared_partitions, before, after]).groupBy(
        "partition_name"
    )
    return by_partition.agg(
        F.count_if(~F.col("is_after")).alias("rows_before"),
        F.count_if("is_after").alias("rows_after"),
        F.min(PURCHASE_TIME_COLUMN).alias("first_purchase"),
        F.max(PURCHASE_TIME_COLUMN).alias("last_purchase"),
    )


def scan_hot_and_cold_orders(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = date(2019, 2, 28),
    hot_months: int = 3,
) -> DataFrame:
    """Partition orders by month and summarize the hot (recent) and cold (historical) tiers in separate scans."""
    orders = open_tables(spark, data_dir)["order_headers"].withColumn(
        "sales_month", purchase_month()
    )
    by_month = balanced(orders, "sales_month")
    partitioned = Warehouse(spark, output_dir).publish(
        "orders_tiered", by_month, ["sales_month"]
    )
    tiers = split_tiers(partitioned, "sales_month", as_of, hot_months)
    combined = union_all(with_labels(df, tier=tier) for tier, df in tiers.items())
    return combined.groupBy("tier", "sales_month", "order_status").agg(
        F.count("*").alias("orders_count"),
        F.count_distinct("customer_id").alias("customers_count"),
    )


def cluster_and_filter_orders(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cluster_by: tuple[str, ...] = ("order_status", PURCHASE_TIME_COLUMN),
    start: datetime = datetime(2018, 1, 1),
    end: datetime = datetime(2018, 4, 1),
    status: str | None = "delivered",
) -> DataFrame:
    """Write orders clustered for lookups and return those purchased in [`start`, `end`), optionally by `status`."""
    orders = cluster_by_columns(
        open_tables(spark, data_dir)["order_headers"], cluster_by
    )
    filtered = filter_time_range(
        Warehouse(spark, output_dir).publish("orders_clustered", orders),
        PURCHASE_TIME_COLUMN,
        start,
        end,
    )
    if status is not None:
        filtered = filtered.filter(F.col("order_status") == status)
    return filtered.select(
        "order_id",
        "customer_id",
        "order_status",
        PURCHASE_TIME_COLUMN,
        "order_delivered_customer_date",
    )


def shard_product_catalog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, buckets: int = 8
) -> DataFrame:
    """Shard products by English category name and a hash of the product ID, and return each product's shard."""
    layout = ShardLayout(
        "products_sharded",
        prefix="translated_name",
        hashed="product_id",
        buckets=buckets,
    )
    sharded = layout.write(
        Warehouse(spark, output_dir), get_catalog_products(open_tables(spark, data_dir))
    )
    return sharded.select("product_id", "translated_name", "bucket")


def shard_sellers_by_state(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, buckets: int = 8
) -> DataFrame:
    """Shard sellers by state and a hash of the seller ID. Hashing reduces skew, as most sellers are in one state."""
    layout = ShardLayout(
        "sellers_sharded", prefix="seller_state", hashed="seller_id", buckets=buckets
    )
    sharded = layout.write(
        Warehouse(spark, output_dir), open_tables(spark, data_dir)["sellers"]
    )
    return sharded.select("seller_id", "seller_state", "bucket")
