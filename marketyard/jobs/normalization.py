"""Jobs that convert between the normalized entity tables and the denormalized wide table used for analysis."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketyard.functions.measures import coalesce_zero
from marketyard.model.tables import Table
from marketyard.operators.profiling import null_cells
from marketyard.operators.rows import union_all
from marketyard.plans import normal_forms, wide
from marketyard.sources.extract import open_tables
from marketyard.sources.warehouse import Warehouse


def orders_wide_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denormalize orders into a wide table with one row per combination of item, payment and review."""
    return wide.build_wide_orders(open_tables(spark, data_dir))


def normalize_wide_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split the wide Parquet table at `data_dir` into eight entity tables, store them and report their sizes."""
    warehouse = Warehouse(spark, output_dir)
    warehouse.publish_all(wide.split_entities(spark.read.parquet(data_dir)))
    return union_all(
        _summarize_entity(warehouse.read(entity.name), entity)
        for entity in wide.ENTITY_TABLES
    )


def location_dependency_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct addresses of each customer, person and seller that appears in orders."""
    return normal_forms.count_distinct_locations(open_tables(spark, data_dir))


def check_partial_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the wide view's columns depend on only part of its key, as the 2NF decomposition assumes."""
    return normal_forms.partial_dependencies(open_tables(spark, data_dir))


def check_transitive_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the wide view's transitive dependencies hold, as the 3NF decomposition assumes."""
    return normal_forms.transitive_dependencies(open_tables(spark, data_dir))


def _summarize_entity(df: DataFrame, entity: Table) -> DataFrame:
    return df.agg(
        F.lit(entity.name).alias("entity"),
        F.count("*").alias("row_count"),
        F.count_distinct(*entity.key).alias("key_count"),
        coalesce_zero(F.sum(null_cells(df))).alias("null_cells"),
    )
