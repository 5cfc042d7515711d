"""Read the marketplace's tables and feeds by name."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from datetime import date, datetime
from functools import cache

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketyard.errors import InputError
from marketyard.functions.times import purchase_month
from marketyard.model.feeds import FEEDS
from marketyard.model.tables import MONTH_COLUMN, ORDERS, TABLES, Table
from marketyard.operators.rows import Tables, with_audit_columns
from marketyard.sources.files import HadoopFolder
from marketyard.sources.months import read_core, is_in_month_range
from marketyard.sources.warehouse import Snapshot, Warehouse


class LazyTables(Mapping[str, DataFrame]):
    """A mapping of the nine tables, each loaded on first access, so a job requires only the tables it reads."""

    def __init__(self, load_table: Callable[[str], DataFrame]):
        self._open = cache(load_table)

    def __getitem__(self, name: str) -> DataFrame:
        return self._open(TABLES[name].name)

    def __iter__(self) -> Iterator[str]:
        return iter(TABLES)

    def __len__(self) -> int:
        return len(TABLES)


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of a table or feed in an input folder. It may be a single Parquet file or a folder."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table or feed from an input folder with its declared schema. Raises if a column is missing."""
    path = get_table_path(data_dir, name)
    table = (TABLES | FEEDS)[name]
    try:
        df = spark.read.schema(table.schema).parquet(path)
    except AnalysisException as error:
        raise InputError(f"Table {name} cannot be read at {path}") from error
    require_columns(spark, path, table)
    return df


def require_columns(spark: SparkSession, path: str, table: Table) -> None:
    """Raise if the Parquet data at `path` is missing a declared column. Only one file is checked."""
    actual_columns = {
        name.lower()
        for name in HadoopFolder(spark, path).parquet_columns() or table.columns
    }
    if missing_columns := [
        name for name in table.columns if name not in actual_columns
    ]:
        raise InputError(
            f"{path} lacks these columns of table {table.name}: {', '.join(missing_columns)}"
        )


def open_tables(
    spark: SparkSession,
    data_dir: str,
    start_month: date | None = None,
    end_month: date | None = None,
) -> Tables:
    """Return the tables in `data_dir`, which is either an extract or a warehouse they were loaded into.

    If `start_month` or `end_month` is given, orders are filtered to that inclusive range, and month-partitioned
    tables are pruned to the same range.
    """
    warehouse = Warehouse(spark, data_dir)

    def load_table(name: str) -> DataFrame:
        partition_filter = (
            is_in_month_range(F.col(MONTH_COLUMN), start_month, end_month)
            if start_month or end_month
            else None
        )
        df = (
            read_core(warehouse, name, partition_filter)
            if name in warehouse
            else read_table(spark, data_dir, name)
        )
        return (
            df.filter(is_in_month_range(purchase_month(), start_month, end_month))
            if name == ORDERS.name and (start_month or end_month)
            else df
        )

    return LazyTables(load_table)


def get_current_tables(
    snapshot: Snapshot, data_dir: str, extracted_at: datetime
) -> Tables:
    """Return a feed's target tables from `snapshot` or else `data_dir`. Missing audit columns use `extracted_at`."""
    input_tables = open_tables(snapshot.spark, data_dir)

    def load_table(name: str) -> DataFrame:
        df = read_core(snapshot, name) if name in snapshot else input_tables[name]
        return (
            df if "updated_at" in df.columns else with_audit_columns(df, extracted_at)
        )

    return LazyTables(load_table)


def get_table_versions(
    snapshot: Snapshot, names: Iterable[str] = TABLES
) -> dict[str, list]:
    """Return a fingerprint for change detection for each named table present in a warehouse or extract folder."""

    def get_version(name: str) -> list | None:
        if name in snapshot:
            return snapshot.folders(name)
        file_name = f"{name}.parquet"
        return (
            [*snapshot.root.usage(file_name), snapshot.root.modified_at(file_name)]
            if snapshot.root.exists(file_name)
            else None
        )

    return {name: version for name in names if (version := get_version(name))}
