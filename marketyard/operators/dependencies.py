"""Functional dependency checks, used to decide how to normalize a wide table."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def count_distinct_per_key(
    df: DataFrame, key_columns: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Count each column's distinct non-null values per key, ignoring keys that contain a null."""
    return (
        df.dropna(subset=list(key_columns))
        .groupBy(*key_columns)
        .agg(*(F.count_distinct(name).alias(name) for name in columns))
    )


def check_functional_dependencies(
    df: DataFrame,
    determinant: Sequence[str],
    dependents: Mapping[tuple, Sequence[str]],
    label_columns: Sequence[str],
) -> DataFrame:
    """Check whether `determinant` determines each column set in `dependents`, whose keys populate `label_columns`.

    Returns one row per set with `keys_checked` (determinant values without nulls), `violating_keys` (those for
    which any dependent column has multiple non-null values) and whether the dependency `holds`.
    """
    # A column has multiple values exactly when min != max, which avoids a distinct count.
    violation_flags = [
        F.expr(
            " OR ".join(f"min({column}) != max({column})" for column in columns)
        ).alias(f"varies_{index}")
        for index, columns in enumerate(dependents.values())
    ]
    result_structs = [
        F.struct(*map(F.lit, label), F.count("*"), F.count_if(f"varies_{index}"))
        for index, label in enumerate(dependents)
    ]
    per_key_df = (
        df.dropna(subset=list(determinant)).groupBy(*determinant).agg(*violation_flags)
    )
    totals_df = per_key_df.select(F.inline(F.array(*result_structs))).toDF(
        *label_columns, "keys_checked", "violating_keys"
    )
    return totals_df.withColumn("holds", F.col("violating_keys") == 0)
