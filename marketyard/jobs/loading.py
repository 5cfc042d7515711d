"""Jobs that load an extract into warehouse tables and assign surrogate keys."""

import hashlib
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketyard.functions.measures import coalesce_zero
from marketyard.jobs.defaults import EXTRACT_TIME
from marketyard.model.tables import (
    CUSTOMERS,
    GEOLOCATION,
    LOAD_TIERS,
    TABLES,
    Table,
    get_child_relations,
)
from marketyard.operators.joins import skew_join
from marketyard.operators.keys import (
    assign_surrogate_keys,
    get_max_surrogate_key,
    resolve_foreign_keys,
)
from marketyard.operators.records import parse_records
from marketyard.operators.rows import with_labels, union_all
from marketyard.parallel import run_in_parallel
from marketyard.sources.core_tables import LOAD_REPORT, create_missing_tables, load_core
from marketyard.sources.extract import LazyTables, open_tables, read_table
from marketyard.sources.namespace import register_tables
from marketyard.sources.warehouse import Warehouse

CUSTOMER_KEYS_TABLE = "customer_keys"


def create_core_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = EXTRACT_TIME,
    namespace: str | None = None,
) -> DataFrame:
    """Create the nine core tables, register them as `<namespace>.<table>` and summarize each via the catalog.

    The setup runs a second time, dated one day later, so `last_updated_at` shows that it is idempotent.
    The default namespace is derived from the warehouse path to avoid collisions between warehouses.
    """
    extract = open_tables(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    namespace = (
        namespace
        or f"marketplace_{hashlib.sha256(warehouse.root.path.encode()).hexdigest()[:12]}"
    )
    for setup_time in (run_time, run_time + timedelta(days=1)):
        create_missing_tables(warehouse, extract, setup_time)
        register_tables(warehouse, TABLES, namespace, "Core tables of the marketplace")
    return union_all(
        _summarize_table(spark.table(f"{namespace}.{name}"), TABLES[name])
        for name in TABLES
    )


def load_core_with_quarantine(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = EXTRACT_TIME,
    strict: bool = False,
) -> DataFrame:
    """Load the valid rows of an extract into the keyed core tables and return outcome counts per table.

    The nine tables and the quarantine are published atomically, so an interrupted load is safe to rerun.
    """
    warehouse = Warehouse(spark, output_dir)
    with warehouse.release() as release:
        load_core(release, open_tables(spark, data_dir), run_time, strict)
    return warehouse.read(LOAD_REPORT)


def assign_customer_keys(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign surrogate keys to customers from the extract, then from delivered files, preserving existing keys."""
    warehouse = Warehouse(spark, output_dir)
    initial_key_map = extend_customer_keys(
        warehouse, read_table(spark, data_dir, "customers"), load_no=1
    )
    delivered_customers = parse_records(
        read_table(spark, data_dir, "csv_records"), CUSTOMERS
    )
    updated_key_map = extend_customer_keys(warehouse, delivered_customers, load_no=2)
    first_load_keys = initial_key_map.filter("load_no = 1").selectExpr(
        "customer_id", "customer_sk AS first_load_sk"
    )
    comparison = updated_key_map.join(first_load_keys, "customer_id", "left")
    return comparison.select("customer_id", "load_no", "first_load_sk", "customer_sk")


def extend_customer_keys(
    warehouse: Warehouse, customers: DataFrame, load_no: int
) -> DataFrame:
    """Append surrogate keys for customer IDs missing from the stored key map and return the full map."""
    new_ids = customers.select("customer_id").dropna().distinct()
    max_key = 0
    if CUSTOMER_KEYS_TABLE in warehouse:
        existing_keys = warehouse.read(CUSTOMER_KEYS_TABLE)
        new_ids = new_ids.join(existing_keys, "customer_id", "left_anti")
        max_key = get_max_surrogate_key(existing_keys, "customer_sk")
    with warehouse.release() as release:
        new_keys = assign_surrogate_keys(new_ids, CUSTOMERS.key, "customer_sk", max_key)
        release.append(CUSTOMER_KEYS_TABLE, with_labels(new_keys, load_no=load_no))
    return warehouse.read(CUSTOMER_KEYS_TABLE)


def resolve_item_keys(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign surrogate keys to parent tables, resolve foreign keys and return the keys of each order item.

    No validation is performed: a null or unknown ID resolves to a null key. Tables are stored as `keyed_<table>`.
    """

    def write_keyed_table(name: str) -> None:
        table = TABLES[name]
        df = resolve_foreign_keys(
            read_table(spark, data_dir, name), table, keyed_tables
        )
        release.replace(
            f"keyed_{name}",
            (
                assign_surrogate_keys(df, table.key, table.surrogate)
                if get_child_relations(table)
                else df
            ),
        )

    with Warehouse(spark, output_dir).release() as release:
        keyed_tables = LazyTables(lambda name: release.read(f"keyed_{name}"))
        for tier in LOAD_TIERS:
            run_in_parallel(
                spark,
                [table.name for table in tier if table is not GEOLOCATION],
                write_keyed_table,
            )

    products = keyed_tables["products"].select("product_sk", "category_sk")
    items = skew_join(
        keyed_tables["order_items"],
        keyed_tables["order_headers"].select("order_sk", "customer_sk"),
        "order_sk",
    )
    return skew_join(items, products, "product_sk").select(
        "order_id",
        "order_item_id",
        "order_sk",
        "product_sk",
        "seller_sk",
        "customer_sk",
        "category_sk",
    )


def _summarize_table(df: DataFrame, table: Table) -> DataFrame:
    default_count_expr = " + ".join(
        f"int({name} <=> {default})" for name, default in table.defaults.items()
    )
    return df.agg(
        F.lit(table.name).alias("table_name"),
        F.count("*").alias("row_count"),
        F.lit(len(df.columns)).alias("column_count"),
        coalesce_zero(F.sum(F.expr(default_count_expr or "0"))).alias("default_cells"),
        F.max("updated_at").alias("last_updated_at"),
    )
