"""Data quality checks that report an extract's core constraint violations. Duplicate rows are reported separately."""

from pyspark.sql import DataFrame, SparkSession

from marketyard.model.tables import (
    AMOUNT_TYPE,
    ITEMS,
    PAYMENTS,
    RELATIONS,
    REVIEWS,
    TABLES,
)
from marketyard.operators import constraints
from marketyard.operators.rows import union_all
from marketyard.parallel import run_in_parallel
from marketyard.sources.extract import open_tables

# Keys known to have duplicates in extracts. review_id alone is not a key, but document stores assume it is unique.
UNIQUE_KEYS = {
    "item": (ITEMS, ITEMS.key),
    "payment": (PAYMENTS, PAYMENTS.key),
    "review": (REVIEWS, REVIEWS.key),
    "review_id": (REVIEWS, ("review_id",)),
}

# Tables with required columns other than the IDs, which extracts always populate.
TRANSACTION_TABLES = ("order_headers", "order_items", "order_payments", "order_reviews")


def check_required_values(
    spark: SparkSession, data_dir: str, names: tuple[str, ...] = TRANSACTION_TABLES
) -> DataFrame:
    """Report nulls in the required columns of the given tables."""
    tables = open_tables(spark, data_dir)
    violations_df = union_all(
        constraints.find_rule_violations(
            tables[name], TABLES[name], constraints.build_not_null_rules(TABLES[name])
        )
        for name in names
    )
    return violations_df.drop("bad_value")


def check_value_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report negative measurements and amounts, and out-of-range scores."""
    tables = open_tables(spark, data_dir)
    return union_all(
        constraints.find_rule_violations(
            tables[name], table, constraints.build_range_rules(table), AMOUNT_TYPE
        )
        for name, table in TABLES.items()
        if table.ranges
    )


def check_state_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report state codes longer than two characters."""
    tables = open_tables(spark, data_dir)
    return union_all(
        constraints.find_rule_violations(
            tables[name], table, constraints.build_state_length_rules(table)
        )
        for name, table in TABLES.items()
        if table.states
    )


def check_json_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report specifications that are not JSON objects, and lifecycles that are neither arrays nor objects."""
    tables = open_tables(spark, data_dir)
    return union_all(
        constraints.find_json_violations(tables[name], table)
        for name, table in TABLES.items()
        if table.json_kinds
    )


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate natural keys, and whether their rows are exact duplicates or conflict."""
    tables = open_tables(spark, data_dir)

    def check_key(key_name: str) -> DataFrame:
        table, key_columns = UNIQUE_KEYS[key_name]
        return constraints.find_duplicate_keys(
            tables[table.name].select(*table.columns), key_columns
        ).selectExpr(
            f"'{key_name}' AS key_name",
            f"{key_columns[0]} AS key_first",
            f"string({key_columns[1] if key_columns[1:] else 'NULL'}) AS key_second",
            "row_count",
            "distinct_rows",
        )

    return union_all(run_in_parallel(spark, UNIQUE_KEYS, check_key).values())


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orphan rows whose foreign key has no matching parent."""
    tables = open_tables(spark, data_dir)
    return union_all(
        constraints.find_orphans(tables, relation) for relation in RELATIONS
    )
