"""Read and write orders and their items, payments and reviews, partitioned by the order's purchase month.

Once a warehouse's orders are partitioned, so are all stored child tables, and every write through this module
preserves that. Rows without a month go to the default partition. The partition column is hidden from jobs.
"""

from collections.abc import Collection, Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketyard.functions.times import date_lit, purchase_month
from marketyard.model.tables import MONTH_COLUMN, ORDERS, get_child_relations
from marketyard.operators.joins import skew_join
from marketyard.parallel import run_in_parallel
from marketyard.sources.layouts import balanced
from marketyard.sources.warehouse import Release, Snapshot

ORDER_CHILD_TABLES = [relation.child.name for relation in get_child_relations(ORDERS)]


def is_month_partitioned(stored: Snapshot, name: str = ORDERS.name) -> bool:
    return name in stored and MONTH_COLUMN in stored.schema(name).names


def read_core(stored: Snapshot, name: str, months: Column | None = None) -> DataFrame:
    """Read a core table. If it is partitioned by month, only partitions matching the `months` predicate are scanned."""
    df = stored.read(name)
    return (
        df.filter(months)
        if months is not None and is_month_partitioned(stored, name)
        else df
    ).drop(MONTH_COLUMN)


def is_in_months(month: Column, months: Collection[date | None]) -> Column:
    """Return a predicate for whether `month` is in `months`. A None in `months` matches null."""
    return month.isin([date_lit(value) for value in months if value]) | (
        month.isNull() & F.lit(None in months)
    )


def is_in_month_range(
    month: Column, start_month: date | None, end_month: date | None
) -> Column:
    """Return a predicate for whether `month` is in the inclusive month range. Either bound may be None."""
    meets_lower_bound = (
        month >= date_lit(start_month.replace(day=1)) if start_month else F.lit(True)
    )
    return (
        meets_lower_bound & (month <= date_lit(end_month))
        if end_month
        else meets_lower_bound
    )


def replace_tables(
    release: Release, changed_tables: Mapping[str, DataFrame], split: bool = False
) -> None:
    """Replace core tables in their layout; `split` enables month partitioning. Child rows follow their order's month."""
    was_partitioned = is_month_partitioned(release)
    partitioned_tables = (
        [ORDERS.name, *ORDER_CHILD_TABLES] if split or was_partitioned else []
    )
    release.replace_all(
        {
            name: df
            for name, df in changed_tables.items()
            if name not in partitioned_tables
        }
    )
    stale_partitions = []
    if ORDERS.name in changed_tables and partitioned_tables:
        old_months_df = _read_order_months(release) if was_partitioned else None
        release.replace(
            ORDERS.name,
            balanced(
                changed_tables[ORDERS.name].withColumn(MONTH_COLUMN, purchase_month()),
                MONTH_COLUMN,
            ),
            [MONTH_COLUMN],
        )
        stale_partitions = (
            _find_stale_partitions(old_months_df, _read_order_months(release))
            if was_partitioned
            else []
        )

    def write_child_table(name: str) -> None:
        if name in changed_tables or (name in release and not was_partitioned):
            release.replace(
                name,
                _partition_by_order_month(
                    release,
                    (
                        changed_tables[name]
                        if name in changed_tables
                        else release.read(name)
                    ),
                ),
                [MONTH_COLUMN],
            )
        elif name in release and stale_partitions:
            df = read_core(
                release, name, is_in_months(F.col(MONTH_COLUMN), stale_partitions)
            )
            release.replace_partitions(
                name,
                _partition_by_order_month(release, df),
                MONTH_COLUMN,
                stale_partitions,
            )

    run_in_parallel(release.spark, partitioned_tables[1:], write_child_table)


def append_rows(release: Release, name: str, df: DataFrame) -> None:
    """Append rows to a stored core table, preserving its partitioning."""
    if not is_month_partitioned(release, name):
        release.append(name, df)
    elif name == ORDERS.name:
        replace_tables(release, {name: read_core(release, name).unionByName(df)})
    else:
        release.replace_partitions(
            name,
            _partition_by_order_month(
                release, df.select(read_core(release, name).columns)
            ),
            MONTH_COLUMN,
            [],
        )


def _read_order_months(stored: Snapshot) -> DataFrame:
    return stored.read(ORDERS.name).select("order_id", MONTH_COLUMN)


def _partition_by_order_month(stored: Snapshot, df: DataFrame) -> DataFrame:
    return balanced(skew_join(df, _read_order_months(stored), "order_id"), MONTH_COLUMN)


def _find_stale_partitions(
    old_months_df: DataFrame, new_months_df: DataFrame
) -> list[date | None]:
    """Return partitions that may hold child rows of moved, added or deleted orders. Collects at most one row per month."""
    joined_df = old_months_df.toDF("order_id", "old").join(
        new_months_df.toDF("order_id", "new"), "order_id", "full"
    )
    return [
        row.old
        for row in joined_df.filter("NOT (old <=> new)")
        .select("old")
        .distinct()
        .collect()
    ]
