"""Helpers for comparing Spark results with DuckDB queries and hand-written expected rows."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from marketyard.model.feeds import FEEDS
from marketyard.model.tables import TABLES


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query over the tables and feeds in `data_dir`."""
    with duckdb.connect() as connection:
        for name in TABLES | FEEDS:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(sql))


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in a deterministic order, optionally selecting only `columns`."""
    selected = df.selectExpr(*columns) if columns else df
    return sorted((tuple(row) for row in selected.collect()), key=repr)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string. This is the final adaptive plan if `df` has been collected."""
    return df._jdf.queryExecution().executedPlan().toString()


def sum_scan_metric(df: DataFrame, metric_name: str) -> int:
    """Execute a query and sum a metric, such as numFiles or numOutputRows, across its file scans."""

    def sum_metric(node) -> int:
        node_type = node.getClass().getSimpleName()
        if node_type == "FileSourceScanExec":
            return node.metrics().apply(metric_name).value()
        if node_type == "AdaptiveSparkPlanExec" or node_type.endswith("QueryStageExec"):
            return sum_metric(
                node.executedPlan()
                if node_type == "AdaptiveSparkPlanExec"
                else node.plan()
            )
        return sum(
            sum_metric(node.children().apply(index))
            for index in range(node.children().size())
        )

    df.collect()
    return sum_metric(df._jdf.queryExecution().executedPlan())


def assert_matches_sql(actual: pa.Table, sql: str, data_dir: str) -> None:
    """Assert that `actual` has the same column names, types and rows as the result of `sql`."""
    expected = run_sql(sql, data_dir)
    assert _normalize_type(pa.struct(actual.schema)) == _normalize_type(
        pa.struct(expected.schema)
    )
    assert_same_rows(actual.to_pylist(), expected.to_pylist())


def assert_same_rows(actual: list, expected: list) -> None:
    """Assert that the rows match, ignoring order. Floats are compared with a tolerance, all other values exactly."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for left, right in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert _rows_equal(left, right), f"\n  actual: {left}\nexpected: {right}"


def _normalize_type(data_type: pa.DataType):
    if pa.types.is_struct(data_type):
        return [(field.name, _normalize_type(field.type)) for field in data_type]
    if pa.types.is_list(data_type):
        return ("list", _normalize_type(data_type.value_type))
    return str(data_type)


def _flatten_values(value) -> list:
    if isinstance(value, dict):
        value = tuple(value.values())
    if isinstance(value, (list, tuple)):
        return [
            len(value),
            *(leaf for element in value for leaf in _flatten_values(element)),
        ]
    return [value]


def _sort_key(row) -> tuple:
    leaves = _flatten_values(row)
    non_float_key = ["" if isinstance(leaf, float) else repr(leaf) for leaf in leaves]
    return non_float_key, [leaf for leaf in leaves if isinstance(leaf, float)]


def _rows_equal(left, right) -> bool:
    left = _flatten_values(left)
    right = _flatten_values(right)
    return len(left) == len(right) and all(map(_values_equal, left, right))


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right
