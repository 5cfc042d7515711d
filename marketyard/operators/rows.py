"""Row-level DataFrame helpers shared across operators."""

from collections.abc import Iterable, Mapping
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketyard.functions.times import timestamp_lit
from marketyard.model.tables import Table

Tables = Mapping[str, DataFrame]

_REPEATS_PER_CHUNK = 100_000
_MAX_LOCAL_REPEATS = 16


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def with_labels(df: DataFrame, **labels: object) -> DataFrame:
    """Prepend a literal column for each keyword argument."""
    return df.select(*(F.lit(value).alias(name) for name, value in labels.items()), "*")


def deduplicate_with_counts(df: DataFrame) -> DataFrame:
    """Deduplicate rows and add each row's occurrence count as `copies`. Nulls compare equal."""
    return df.groupBy(*df.columns).agg(F.count("*").alias("copies"))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR. Evaluates to false if there are none."""
    return reduce(lambda left, right: left | right, conditions, F.lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND. Evaluates to true if there are none."""
    return reduce(lambda left, right: left & right, conditions, F.lit(True))


def with_computed_column(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column whose expensive expression is evaluated only once per row.

    Catalyst inlines a projected expression into every filter that uses it, but never inlines generator output.
    """
    return df.select("*", F.explode(F.array(expr)).alias(name))


def with_defaults(df: DataFrame, table: Table) -> DataFrame:
    """Fill null or missing JSON and array columns with the table's default values."""
    default_exprs = {
        name: F.expr(f"coalesce({name}, {default})" if name in df.columns else default)
        for name, default in table.defaults.items()
    }
    return df.withColumns(default_exprs)


def with_audit_columns(df: DataFrame, run_time: datetime) -> DataFrame:
    """Set `updated_at` to the run time, and `created_at` too unless the row already has one."""
    run_timestamp = timestamp_lit(run_time)
    created_at = (
        F.coalesce("created_at", run_timestamp)
        if "created_at" in df.columns
        else run_timestamp
    )
    return df.withColumns({"created_at": created_at, "updated_at": run_timestamp})


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the shuffle partition count. Passing it explicitly stops AQE from coalescing small, costly partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def repeat_rows(
    df: DataFrame, count_column: str, chunk: int = _REPEATS_PER_CHUNK
) -> DataFrame:
    """Repeat each row the number of times given in `count_column`, distributing large counts across tasks."""
    chunk_offsets = F.sequence(F.lit(0), F.col(count_column) - 1, F.lit(chunk))
    chunks_df = df.filter(F.col(count_column) > _MAX_LOCAL_REPEATS).withColumn(
        "_start", F.explode(chunk_offsets)
    )
    low_count_df = df.filter(
        F.col(count_column).between(1, _MAX_LOCAL_REPEATS)
    ).withColumn("_start", F.lit(0))
    repeat_indices = F.sequence(
        F.lit(1), F.least(F.col(count_column) - F.col("_start"), F.lit(chunk))
    )
    distributed_df = chunks_df.repartition(
        get_shuffle_partitions(df), *chunks_df.columns
    ).unionByName(low_count_df)
    return distributed_df.withColumn("_repeat", F.explode(repeat_indices)).drop(
        count_column, "_start", "_repeat"
    )
