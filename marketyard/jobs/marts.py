"""Jobs that compute, store and read the reporting marts."""

from collections import ChainMap
from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketyard.jobs.defaults import EXTRACT_TIME
from marketyard.model.tables import ITEMS, MONTH_COLUMN, ORDERS, PRODUCTS
from marketyard.operators.constraints import require_unique_key
from marketyard.operators.rows import Tables
from marketyard.parallel import run_in_parallel
from marketyard.plans import marts
from marketyard.plans.categories import with_english_category
from marketyard.plans.marts import MARTS
from marketyard.plans.order_moves import (
    find_affected_months,
    apply_order_moves,
    get_order_months,
    find_order_moves,
)
from marketyard.sources.extract import (
    get_current_tables,
    open_tables,
    read_table,
    get_table_versions,
)
from marketyard.sources.layouts import balanced
from marketyard.sources.months import (
    is_in_months,
    is_month_partitioned,
    read_core,
    replace_tables,
)
from marketyard.sources.warehouse import Release, Snapshot, Warehouse

SALES_MART_TABLE = "sales_by_category_monthly"
# Incremental sales mart state: source table versions, each order's month in those versions, and moves applied since.
SALES_BASIS_MARK = "sales_mart_basis"
BASE_MONTHS_TABLE = "sales_mart_order_months"
APPLIED_MOVES_TABLE = "sales_mart_moves"


def sales_by_category_monthly(
    spark: SparkSession,
    data_dir: str,
    first_month: date | None = None,
    last_month: date | None = None,
) -> DataFrame:
    """Aggregate sales by category and month, optionally within a range of months."""
    return marts.sales_by_category_monthly(
        open_tables(spark, data_dir, first_month, last_month)
    )


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's activity and segment. Join fan-out counts a payment once per review of its order."""
    return marts.customer_segments(open_tables(spark, data_dir))


def customer_segments_counted_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer mart without join fan-out, counting each payment and review once."""
    return marts.customer_segments(open_tables(spark, data_dir), fan_out=False)


def seller_performance_monthly(
    spark: SparkSession,
    data_dir: str,
    first_month: date | None = None,
    last_month: date | None = None,
) -> DataFrame:
    """Return monthly sales and review score per seller. Join fan-out counts an item once per review of its order."""
    return marts.seller_performance_monthly(
        open_tables(spark, data_dir, first_month, last_month)
    )


def seller_performance_counted_once(
    spark: SparkSession,
    data_dir: str,
    first_month: date | None = None,
    last_month: date | None = None,
) -> DataFrame:
    """Build the seller mart without join fan-out, counting each item once and each review once per seller."""
    return marts.seller_performance_monthly(
        open_tables(spark, data_dir, first_month, last_month), fan_out=False
    )


def geo_sales_summary(
    spark: SparkSession,
    data_dir: str,
    first_month: date | None = None,
    last_month: date | None = None,
) -> DataFrame:
    """Aggregate orders and payments by customer city and month."""
    return marts.geo_sales_summary(
        open_tables(spark, data_dir, first_month, last_month)
    )


def audit_mart_double_counting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers and sellers whose mart totals are inflated by orders with multiple reviews."""
    return marts.find_double_counting(open_tables(spark, data_dir))


def write_marts(
    release: Release, tables: Tables, names: Iterable[str] = tuple(MARTS)
) -> None:
    """Fully recompute the named marts. A duplicate key in any mart aborts the release."""

    def write_mart(name: str) -> None:
        release.replace(name, MARTS[name].build(tables))
        require_unique_key(release.read(name), MARTS[name].key, name)
        if name == SALES_MART_TABLE:
            release.marks[SALES_BASIS_MARK] = None

    run_in_parallel(release.spark, names, write_mart)


def refresh_marts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    names: tuple[str, ...] = tuple(MARTS),
) -> DataFrame:
    """Overwrite the stored marts and return their control totals. Readers see the previous versions until commit."""
    warehouse = Warehouse(spark, output_dir)
    with warehouse.release() as release:
        write_marts(release, open_tables(spark, data_dir), names)
    return marts.compute_control_totals({name: warehouse.read(name) for name in names})


def sales_dashboard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the stored sales mart, latest month and best-selling category first. Build it if missing."""
    warehouse = Warehouse(spark, output_dir)
    return marts.sales_dashboard(
        _load_or_build_mart(warehouse, data_dir, SALES_MART_TABLE)
    )


def segments_dashboard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the stored customer mart, highest total paid first. Build it if missing."""
    warehouse = Warehouse(spark, output_dir)
    return marts.segments_dashboard(
        _load_or_build_mart(warehouse, data_dir, "customer_segments")
    )


def refresh_sales_mart_incrementally(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply order deletes and date corrections to the dashboard's sales mart by overwriting affected month partitions.

    The first run stores the mart, orders and items partitioned by month, as does any run after another job has replaced
    the mart or its source tables. Applied order moves are stored with the mart, so later runs read and rewrite only
    the months whose moves have changed.
    """
    warehouse = Warehouse(spark, output_dir)
    if not is_month_partitioned(warehouse, ITEMS.name) or warehouse.marks.get(
        SALES_BASIS_MARK
    ) != _get_sales_source_versions(warehouse, data_dir):
        with warehouse.release() as release:
            _initialize_sales_mart(release, data_dir)

    with warehouse.release() as release:
        applied_moves = release.read(APPLIED_MOVES_TABLE)
        changes = read_table(spark, data_dir, "row_changes")
        release.replace(
            APPLIED_MOVES_TABLE,
            find_order_moves(release.read(BASE_MONTHS_TABLE), changes),
        )
        moves = release.read(APPLIED_MOVES_TABLE)
        if affected_months := _collect_months(
            find_affected_months(moves, applied_moves)
        ):
            source_months = _collect_months(
                moves.filter(is_in_months(F.col("new_month"), affected_months))
                .select("old_month")
                .distinct()
            )
            partition_filter = is_in_months(
                F.col(MONTH_COLUMN), affected_months | source_months
            )
            orders, items = (
                read_core(release, table.name, partition_filter)
                for table in (ORDERS, ITEMS)
            )
            table_overrides = {
                ORDERS.name: apply_order_moves(orders, moves),
                ITEMS.name: items,
            }
            sales = marts.sales_by_category_monthly(
                ChainMap(
                    table_overrides, get_current_tables(release, data_dir, EXTRACT_TIME)
                )
            )
            updated_sales = balanced(
                sales.filter(is_in_months(F.col("sales_month"), affected_months)),
                "sales_month",
            )
            release.replace_partitions(
                SALES_MART_TABLE, updated_sales, "sales_month", affected_months
            )
    return warehouse.read(SALES_MART_TABLE)


def _initialize_sales_mart(release: Release, data_dir: str) -> None:
    tables = get_current_tables(release, data_dir, EXTRACT_TIME)
    unpartitioned_tables = {
        table.name: tables[table.name]
        for table in (ORDERS, ITEMS)
        if not is_month_partitioned(release, table.name)
    }
    order_months = get_order_months(tables[ORDERS.name])
    empty_moves = find_order_moves(
        order_months, read_table(release.spark, data_dir, "row_changes")
    ).limit(0)
    sales = balanced(marts.sales_by_category_monthly(tables), "sales_month")
    write_tasks = [
        lambda: replace_tables(release, unpartitioned_tables, split=True),
        lambda: release.replace(SALES_MART_TABLE, sales, ["sales_month"]),
        lambda: release.replace_all(
            {BASE_MONTHS_TABLE: order_months, APPLIED_MOVES_TABLE: empty_moves}
        ),
    ]
    run_in_parallel(release.spark, write_tasks, lambda task: task())
    release.marks[SALES_BASIS_MARK] = _get_sales_source_versions(release, data_dir)


def _get_sales_source_versions(snapshot: Snapshot, data_dir: str) -> dict[str, list]:
    """Return the versions of the stored orders and items tables, plus a checksum of the product categories."""
    tables = get_current_tables(snapshot, data_dir, EXTRACT_TIME)
    products = with_english_category(tables[PRODUCTS.name], tables)
    checksum = products.agg(
        F.bit_xor(F.xxhash64("product_id", "product_category_name_english"))
    ).first()
    return get_table_versions(snapshot, [ORDERS.name, ITEMS.name]) | {
        PRODUCTS.name: list(checksum)
    }


def _collect_months(months_df: DataFrame) -> set[date | None]:
    """Collect a column of distinct months to the driver. It holds at most one row per calendar month."""
    return {month for (month,) in months_df.collect()}


def _load_or_build_mart(warehouse: Warehouse, data_dir: str, name: str) -> DataFrame:
    """Read a mart from the output warehouse, falling back to the input. Build it if neither has it."""
    if name not in warehouse:
        if name in (input_warehouse := Warehouse(warehouse.spark, data_dir)):
            return input_warehouse.read(name)
        with warehouse.release() as release:
            write_marts(release, open_tables(warehouse.spark, data_dir), [name])
    return warehouse.read(name)
