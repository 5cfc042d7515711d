"""Jobs that profile an extract before it is loaded."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketyard.model.tables import RELATIONS, TABLES
from marketyard.operators import profiling, sketches
from marketyard.operators.rows import union_all
from marketyard.parallel import run_in_parallel
from marketyard.plans import distribution, reports
from marketyard.sources.csv_files import PARSE_ERROR_COLUMNS, read_csv_table
from marketyard.sources.extract import LazyTables, open_tables
from marketyard.sources.warehouse import Warehouse

# The column tested for uniqueness in each table. Reviews use order_id to check for at most one review per order.
CANDIDATE_KEYS = {name: table.id_column for name, table in TABLES.items()} | {
    "order_reviews": "order_id"
}

KEY_COLUMNS = {
    name: [
        column
        for column in table.columns
        if column.endswith(("_id", "_zip_code_prefix"))
    ]
    for name, table in TABLES.items()
}
QUARTILE_COLUMNS = {
    "order_items": ["price", "freight_value"],
    "order_payments": ["payment_value"],
    "geolocation": ["geolocation_lat", "geolocation_lng"],
}
SHUFFLE_KEYS = {
    "geolocation": ["geolocation_zip_code_prefix"],
    "order_items": ["seller_id", "product_id"],
    "order_headers": ["customer_id"],
}


def explore_csv_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files: Mapping[str, str] | None = None,
    line_breaks: Mapping[str, bool] | None = None,
) -> DataFrame:
    """Read the nine CSV files of an extract, store their profiles and return a summary per table.

    `files` overrides a table's default path, `<table>.csv`, with a file or directory under `data_dir`. `line_breaks`
    says whether a table has multiline values, which otherwise takes an extra scan to detect. Each CSV is parsed once
    into `staged_<table>`, which all profiles read. `csv_flaws` counts malformed records and values that do not fit
    the schema; the staged tables keep both as raw text.
    """

    def read_csv(name: str) -> DataFrame:
        path = f"{data_dir}/{(files or {}).get(name, f'{name}.csv')}"
        return read_csv_table(spark, path, TABLES[name], (line_breaks or {}).get(name))

    def count_parse_errors(name: str) -> DataFrame:
        count_exprs = (
            "count(malformed_record) AS malformed_records",
            "coalesce(sum(size(unfit_values)), 0) AS unfit_values",
        )
        return release.read(f"staged_{name}").selectExpr(
            f"'{name}' AS table_name", *count_exprs
        )

    parsed_tables = run_in_parallel(spark, TABLES, read_csv)
    warehouse = Warehouse(spark, output_dir)
    with warehouse.release() as release:
        release.replace_all(
            {f"staged_{name}": df for name, df in parsed_tables.items()}
        )
        tables = LazyTables(
            lambda name: release.read(f"staged_{name}").drop(*PARSE_ERROR_COLUMNS)
        )
        profiles = {
            "csv_flaws": lambda: union_all(map(count_parse_errors, TABLES)),
            "table_summary": lambda: profiling.profile_table_shapes(tables),
            "column_completeness": lambda: profiling.profile_completeness(tables),
            "numeric_columns": lambda: profiling.describe_numbers(tables),
            "text_columns": lambda: profiling.describe_text(tables),
            "key_profile": lambda: profiling.key_profile(tables, CANDIDATE_KEYS),
            "relationship_audit": lambda: profiling.audit_relations(tables, RELATIONS),
            "orders_by_month": lambda: reports.orders_by_month(tables["order_headers"]),
            "counts_by_state": lambda: reports.counts_by_state(tables),
        }
        run_in_parallel(
            spark, profiles, lambda name: release.replace(name, profiles[name]())
        )

    null_counts = (
        warehouse.read("column_completeness")
        .groupBy("table_name")
        .agg(F.sum("null_count").alias("null_cells"))
    )
    duplicate_counts = warehouse.read("key_profile").select(
        "table_name", "duplicate_rows"
    )
    return (
        warehouse.read("table_summary")
        .join(null_counts, "table_name")
        .join(duplicate_counts, "table_name")
    )


def table_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size and columns of each table."""
    return profiling.profile_table_shapes(open_tables(spark, data_dir))


def column_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the completeness of each column, ranking the least complete first."""
    return profiling.profile_completeness(open_tables(spark, data_dir))


def describe_numeric_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, standard deviation, min, max and exact quartiles of each numeric column."""
    return profiling.describe_numbers(open_tables(spark, data_dir))


def describe_text_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the cardinality and most frequent value of each string and datetime column."""
    return profiling.describe_text(open_tables(spark, data_dir))


def duplicate_and_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exact duplicate rows in each table and check whether its candidate key is unique."""
    return profiling.key_profile(open_tables(spark, data_dir), CANDIDATE_KEYS)


def relationship_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit referential integrity by counting distinct and orphaned key values for each relationship."""
    return profiling.audit_relations(open_tables(spark, data_dir), RELATIONS)


def top_value_shares(spark: SparkSession, data_dir: str, top: int = 5) -> DataFrame:
    """Return the top categories by products and by sales, and the top states by sellers."""
    return distribution.top_value_shares(open_tables(spark, data_dir), top)


def shard_key_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the data skew of each candidate shard key."""
    return distribution.compute_shard_key_concentration(open_tables(spark, data_dir))


def approx_key_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of the ID and zip prefix columns in a single scan."""
    return sketches.estimate_distinct(open_tables(spark, data_dir), KEY_COLUMNS)


def approx_column_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles of the amount and coordinate columns in a single scan."""
    return sketches.estimate_quartiles(open_tables(spark, data_dir), QUARTILE_COLUMNS)


def approx_hot_keys(
    spark: SparkSession, data_dir: str, min_share: float = 0.005
) -> DataFrame:
    """Estimate, in a single scan, which join key values are frequent enough to cause task skew."""
    return sketches.estimate_hot_keys(
        open_tables(spark, data_dir), SHUFFLE_KEYS, min_share
    )
