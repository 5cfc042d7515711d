"""Parsing and validation of records from ingested CSV files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketyard.functions.csv_text import split_record
from marketyard.functions.values import parse_as
from marketyard.model.tables import Table, get_parent_relations
from marketyard.operators.constraints import violates_value_rule, build_not_null_rules
from marketyard.operators.joins import flag_existing_keys, skew_join
from marketyard.operators.rows import Tables, any_of, with_computed_column

# Columns needed to trace a record to its source and correct it.
LINEAGE_COLUMNS = ("record_id", "file_name", "line_no", "received_at", "record_text")


def parse_records(records_df: DataFrame, table: Table) -> DataFrame:
    """Parse the raw CSV records for `table` into its declared column types, skipping header lines.

    `malformed` flags invalid quoting or a wrong field count; all values are then null. A value that cannot be
    cast to its type is also null, and its column is listed in `bad_columns` to distinguish it from a missing value.
    """
    columns = table.flat_columns
    raw_df = records_df.filter(
        (F.col("table_name") == table.name) & (F.col("line_no") > 1)
    )
    split_df = with_computed_column(
        raw_df, "_fields", split_record(F.col("record_text"), len(columns))
    )
    raw_values = {
        name: F.expr(f"_fields[{index}]") for index, name in enumerate(columns)
    }
    typed_df = split_df.withColumns(
        {name: parse_as(raw_values[name], table.columns[name]) for name in columns}
    )
    cast_failures = [
        F.when(raw_values[name].isNotNull() & F.isnull(name), name) for name in columns
    ]
    return typed_df.select(
        *LINEAGE_COLUMNS,
        F.isnull("_fields").alias("malformed"),
        *columns,
        F.array_compact(F.array(*cast_failures)).alias("bad_columns"),
    )


def validate_records(df: DataFrame, table: Table, parent_tables: Tables) -> DataFrame:
    """Add a `fault` column with the first check that each conformed record fails, or null if it is valid.

    Checks run in order: 'malformed', 'type' (failed cast), 'missing' (null in a required column), 'negative',
    'invalid' (any other range or state rule violation) and 'orphan' (foreign key not found in `parent_tables`).
    """
    relations_by_flag = {
        f"_has_{rel.column}": rel
        for rel in get_parent_relations(table)
        if rel.needs_parent
    }
    for flag_column, relation in relations_by_flag.items():
        df = flag_existing_keys(
            df, parent_tables[relation.parent.name], relation.column, flag_column
        )
    rejection_reason = (
        F.when(F.col("malformed"), "malformed")
        .when(F.size("bad_columns") > 0, "type")
        .when(any_of(build_not_null_rules(table).values()), "missing")
        .when(any_of(F.col(name) < 0 for name in table.ranges), "negative")
        .when(violates_value_rule(table), "invalid")
        .when(
            any_of(
                F.isnotnull(rel.column) & ~F.col(flag_column)
                for flag_column, rel in relations_by_flag.items()
            ),
            "orphan",
        )
    )
    return df.withColumn("fault", rejection_reason).drop(*relations_by_flag)


def flag_duplicates(
    validated_df: DataFrame, table: Table, existing_df: DataFrame
) -> DataFrame:
    """Set `fault` to 'duplicate' on valid records whose key is in `existing_df` or in an earlier valid record."""
    first_records_df = (
        validated_df.filter("fault IS NULL")
        .groupBy(*table.key)
        .agg(F.min("record_id").alias("_first"))
    )
    new_keys_df = first_records_df.join(
        existing_df.select(*table.key).distinct(), list(table.key), "left_anti"
    )
    duplicate_reason = F.when(
        ~F.col("record_id").eqNullSafe(F.col("_first")), "duplicate"
    )
    flagged_df = skew_join(validated_df, new_keys_df, table.key).withColumn(
        "fault", F.coalesce("fault", duplicate_reason)
    )
    return flagged_df.drop("_first")
