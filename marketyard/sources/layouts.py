"""Partitioning, sharding and clustering strategies that reduce the files scanned by common queries."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import date, datetime
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from marketyard.functions.times import timestamp_lit, date_lit, format_month
from marketyard.operators.rows import get_shuffle_partitions
from marketyard.sources.warehouse import Warehouse


def balanced(df: DataFrame, *partition_by: str) -> DataFrame:
    """Rebalance before a partitioned write to avoid small files and split skewed partitions across tasks."""
    return df.hint("rebalance", *partition_by)


@dataclass(frozen=True)
class RangePartitions:
    """A table range-partitioned by month or year. Rows in undeclared periods go to a default partition."""

    table: str
    time: str
    grain: Literal["month", "year"]
    stem: str

    column = "partition_name"

    @property
    def default(self) -> str:
        return f"{self.stem}_future"

    def name_for(self, day: date) -> str:
        """Return the name of the partition that covers `day`."""
        return f"{self.stem}_{day.year:04d}" + (
            f"_{day.month:02d}" if self.grain == "month" else ""
        )

    def declared(self, warehouse: Warehouse) -> list[str]:
        """Return the declared partition names, including empty partitions but excluding the default one."""
        return warehouse.marks[self._mark]

    def write(
        self, warehouse: Warehouse, df: DataFrame, start_date: date, end_date: date
    ) -> None:
        """Replace the table, declaring a partition for every period from `start_date` to `end_date` inclusive."""
        months = range(
            start_date.year * 12 + start_date.month - 1,
            end_date.year * 12 + end_date.month,
        )
        partition_names = sorted(
            {self.name_for(date(month // 12, month % 12 + 1, 1)) for month in months}
        )
        with warehouse.release() as release:
            release.replace(
                self.table, self._assigned(df, partition_names), [self.column]
            )
            release.marks[self._mark] = partition_names

    def add(self, warehouse: Warehouse, day: date) -> None:
        """Declare the partition that covers `day` and move its rows into it. Only the default partition is read."""
        partition_name = self.name_for(day)
        if partition_name in self.declared(warehouse):
            return
        reassigned_df = self._assigned(
            self.read(warehouse, self.default), [partition_name]
        )
        with warehouse.release() as release:
            release.replace_partitions(
                self.table, reassigned_df, self.column, [self.default]
            )
            release.marks[self._mark] = [*self.declared(warehouse), partition_name]

    def read(self, warehouse: Warehouse, partition_name: str) -> DataFrame:
        """Read a single partition, pruning the others."""
        return warehouse.read(self.table).filter(F.col(self.column) == partition_name)

    @property
    def _mark(self) -> str:
        return f"partitions:{self.table}"

    def _assigned(self, df: DataFrame, partition_names: Collection[str]) -> DataFrame:
        month = F.translate(format_month(F.col(self.time).cast("date")), "-", "_")
        period_partition = F.concat(
            F.lit(f"{self.stem}_"),
            month if self.grain == "month" else month.substr(1, 4),
        )
        partition = F.when(
            period_partition.isin(*partition_names), period_partition
        ).otherwise(self.default)
        return balanced(df.withColumn(self.column, partition), self.column)


@dataclass(frozen=True)
class ShardLayout:
    """A table partitioned by a prefix column for pruning, and by a hash bucket to spread skewed values."""

    table: str
    prefix: str
    hashed: str
    buckets: int

    def write(self, warehouse: Warehouse, df: DataFrame) -> DataFrame:
        """Replace the table and return it as stored, including each row's `bucket`."""
        bucket = F.pmod(F.xxhash64(self.hashed), F.lit(self.buckets)).cast("int")
        partition_columns = {
            "shard": _encode_partition_value(F.col(self.prefix)),
            "bucket": bucket,
        }
        # Range partitioning spreads both a large partition's rows and many small partitions' files across tasks.
        sort_keys = [*partition_columns, self.hashed]
        sorted_df = (
            df.withColumns(partition_columns)
            .repartitionByRange(get_shuffle_partitions(df), *sort_keys)
            .sortWithinPartitions(*sort_keys)
        )
        return warehouse.publish(self.table, sorted_df, list(partition_columns)).drop(
            "shard"
        )

    def read(self, warehouse: Warehouse, value: str | None) -> DataFrame:
        """Read the rows whose prefix column equals `value`, pruning the other shards."""
        prefix_value = F.lit(value).cast("string")
        shard_df = warehouse.read(self.table).filter(
            F.col("shard") == _encode_partition_value(prefix_value)
        )
        return shard_df.filter(F.col(self.prefix).eqNullSafe(prefix_value)).drop(
            "shard"
        )


def cluster_by_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Sort `df` so that each file covers a narrow range of `columns`, which enables data skipping.

    Spark does not push timestamp_ntz filters down to Parquet, so each such column gets a companion `<name>_day`
    date column, which `filter_time_range` also filters on.
    """
    timestamp_columns = [
        name
        for name in columns
        if isinstance(df.schema[name].dataType, TimestampNTZType)
    ]
    with_dates_df = df.withColumns(
        {f"{name}_day": F.col(name).cast("date") for name in timestamp_columns}
    )
    # The hash acts as a salt, so a skewed value can be split across several files.
    return (
        with_dates_df.withColumn("_spread", F.xxhash64("*"))
        .orderBy(*columns, "_spread")
        .drop("_spread")
    )


def filter_time_range(
    df: DataFrame, time_column: str, start: datetime, end: datetime
) -> DataFrame:
    """Return the rows whose `time_column` is in the half-open interval [`start`, `end`)."""
    if f"{time_column}_day" in df.columns:
        df = df.filter(
            F.col(f"{time_column}_day").between(
                date_lit(start.date()), date_lit(end.date())
            )
        )
    return df.filter(
        (F.col(time_column) >= timestamp_lit(start))
        & (F.col(time_column) < timestamp_lit(end))
    )


def split_tiers(
    df: DataFrame, month_column: str, as_of: date, hot_months: int
) -> dict[str, DataFrame]:
    """Split a table partitioned by `month_column` into 'hot' and 'cold' tiers, each scanning only its own partitions.

    The hot tier covers the `hot_months` months ending with the month of `as_of`, plus any later months.
    """
    is_hot = F.col(month_column) >= F.add_months(
        F.lit(as_of.replace(day=1)), 1 - hot_months
    )
    return {
        "hot": df.filter(is_hot),
        "cold": df.filter(~is_hot | F.isnull(month_column)),
    }


def _encode_partition_value(value: Column) -> Column:
    """Encode a value as a name safe on any file system: a readable slug plus a hash that keeps values distinct."""
    slug = F.regexp_replace(F.lower(value), "[^a-z0-9]+", "_").substr(1, 32)
    return F.coalesce(
        F.concat(slug, F.lit("-"), F.sha2(value, 256).substr(1, 32)), F.lit("none")
    )
