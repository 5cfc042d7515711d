"""Surrogate key assignment and foreign key resolution."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketyard.model.tables import Table, get_parent_relations
from marketyard.operators.ids import pack_ids, get_packed_sort_keys, unpack_ids
from marketyard.operators.joins import skew_join
from marketyard.operators.ranking import add_row_numbers
from marketyard.operators.rows import Tables
from marketyard.scratch import COMPRESSION_CODEC, materialize


def assign_surrogate_keys(
    df: DataFrame,
    key_columns: Sequence[str],
    surrogate_column: str,
    after: int = 0,
    eligible: Column | None = None,
) -> DataFrame:
    """Fill a null or missing `surrogate_column` with sequential keys from `after` + 1, in `key_columns` order.

    Assignment is deterministic regardless of partitioning. If `eligible` is given, rows that fail it pass through
    without a new key. The output is in sorted runs, so files written from it support efficient lookups.
    """
    if surrogate_column not in df.columns:
        df = df.selectExpr(f"CAST(NULL AS bigint) AS {surrogate_column}", "*")
    needs_key = (
        F.isnull(surrogate_column)
        if eligible is None
        else F.isnull(surrogate_column) & eligible
    )
    # Any number of ineligible rows may share a key, so salt them with a row hash to avoid skew in the sort.
    salted_df = pack_ids(
        df.withColumns(
            {"_skipped": ~needs_key, "_spread": F.when(~needs_key, F.xxhash64("*"))}
        )
    )
    sort_keys = get_packed_sort_keys(salted_df, ["_skipped", *key_columns, "_spread"])
    numbered_df = unpack_ids(
        add_row_numbers(
            salted_df,
            sort_keys,
            "_number",
            store=partial(materialize, compression=COMPRESSION_CODEC),
        )
    )
    surrogate_key = F.when(F.col("_skipped"), F.col(surrogate_column)).otherwise(
        F.col("_number") + after
    )
    return numbered_df.withColumn(surrogate_column, surrogate_key).drop(
        "_number", "_skipped", "_spread"
    )


def get_max_surrogate_key(df: DataFrame, surrogate_column: str) -> int:
    """Return the highest surrogate key in use, or 0 if there is none."""
    return df.agg(F.max(surrogate_column)).first()[0] or 0


def resolve_foreign_keys(
    df: DataFrame, table: Table, parent_tables: Tables, needed_only: bool = False
) -> DataFrame:
    """Look up each parent's surrogate key (required parents only if `needed_only`); null or unknown IDs get null."""
    df = pack_ids(df)
    for relation in get_parent_relations(table):
        if relation.needs_parent or not needed_only:
            parent_keys_df = parent_tables[relation.parent.name].select(
                relation.column, relation.parent.surrogate
            )
            df = skew_join(
                df.drop(relation.parent.surrogate),
                pack_ids(parent_keys_df),
                relation.column,
            )
    return unpack_ids(df)


def get_identifier_columns(df: DataFrame, table: Table) -> list[str]:
    """Return the surrogate key and ID columns of `table` that are present in `df`."""
    return [name for name in (table.surrogate, table.id_column) if name in df.columns]
