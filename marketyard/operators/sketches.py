"""Approximate profiling with one scan per table and a fixed-size sketch per column. Raw values are not shuffled."""

import math
from collections.abc import Callable, Collection, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketyard.operators.profiling import COLUMN_KEY, QUARTILES, aggregate_per_column
from marketyard.operators.rows import Tables

ColumnsByTable = Mapping[str, Collection[str]]

# 2**14 HyperLogLog registers give a standard error of 0.8%.
_REGISTER_BITS = 14
# A frequent-items sketch of this size has a count error below 0.04% of the rows.
_MAX_TRACKED_VALUES = 10_000


def estimate_distinct(tables: Tables, columns_by_table: ColumnsByTable) -> DataFrame:
    """Return the exact `value_count` and a HyperLogLog `distinct_estimate` for each column."""

    def build_metrics(column: str) -> Mapping[str, str]:
        # Hash first to support all data types and to count empty strings, which the sketch would ignore.
        sketch_sql = f"hll_sketch_agg(IF({column} IS NULL, NULL, xxhash64({column})), {_REGISTER_BITS})"
        return {
            "distinct_estimate": f"least(hll_sketch_estimate({sketch_sql}), count({column}))"
        }

    return _aggregate_sketches(tables, columns_by_table, build_metrics)


def estimate_quartiles(
    tables: Tables, columns_by_table: ColumnsByTable, rank_error: float = 0.001
) -> DataFrame:
    """Return each numeric column's exact count, min and max, and approximate quartiles within `rank_error`."""
    probabilities_sql = ", ".join(
        str(probability) for probability in QUARTILES.values()
    )

    def build_metrics(column: str) -> Mapping[str, str]:
        return {
            "min_value": f"double(min({column}))",
            "quartiles": f"percentile_approx(double({column}), array({probabilities_sql}), {math.ceil(1 / rank_error)})",
            "max_value": f"double(max({column}))",
        }

    quartile_exprs = [
        f"quartiles[{index}] AS {name}" for index, name in enumerate(QUARTILES)
    ]
    stats_df = _aggregate_sketches(tables, columns_by_table, build_metrics)
    return stats_df.selectExpr(
        *COLUMN_KEY, "value_count", "min_value", *quartile_exprs, "max_value"
    )


def estimate_hot_keys(
    tables: Tables, columns_by_table: ColumnsByTable, min_share: float
) -> DataFrame:
    """Return the values estimated to account for at least `min_share` of each column's non-null rows."""
    # Request one extra item because null may be among the top k.
    top_k = math.ceil(1 / min_share) + 1
    max_items_tracked = max(_MAX_TRACKED_VALUES, 10 * top_k)
    stats_df = _aggregate_sketches(
        tables,
        columns_by_table,
        lambda column: {
            "top": f"approx_top_k(string({column}), {top_k}, {max_items_tracked})"
        },
    )
    return (
        stats_df.select(
            *COLUMN_KEY,
            "value_count",
            F.inline("top").alias("key_value", "estimated_rows"),
        )
        .filter(
            F.isnotnull("key_value")
            & (F.col("estimated_rows") >= F.col("value_count") * min_share)
        )
        .select(*COLUMN_KEY, "key_value", "value_count", "estimated_rows")
    )


def _aggregate_sketches(
    tables: Tables,
    columns_by_table: ColumnsByTable,
    build_metrics: Callable[[str], Mapping[str, str]],
) -> DataFrame:
    projected_tables = {
        name: tables[name].select(*columns)
        for name, columns in columns_by_table.items()
        if columns
    }
    return aggregate_per_column(
        projected_tables,
        lambda field: {
            "value_count": f"count(`{field.name}`)",
            **build_metrics(f"`{field.name}`"),
        },
    )
