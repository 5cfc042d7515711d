"""Joins on potentially skewed keys, such as a best-selling product or a null foreign key."""

import zlib
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SIEVE_WORDS = 1 << 17


def skew_join(
    left_df: DataFrame,
    right_df: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    nulls_match: bool = False,
) -> DataFrame:
    """Equi-join on string or integer columns, splitting hot keys in `left_df` across multiple tasks.

    For inner joins, either side may be skewed. Spark still broadcasts a side that it measures as small.

    Adaptive query execution (AQE) splits a skewed partition only if both inputs come directly from a shuffle and
    nothing downstream relies on the join's partitioning. A plain join is ineligible if one side is aggregated by
    the join key, or if another join or a distinct count on that key follows. Also comparing a hash of the key,
    seeded per join, leaves the result unchanged but forces a dedicated shuffle, so the join is always eligible.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    right_aliases = {key: f"_right_{key}" for key in join_keys}
    seed = zlib.crc32(" ".join([*left_df.columns, *right_df.columns]).encode())

    def seeded_hash(columns: Sequence[str]) -> str:
        return f"hash({seed}L, {', '.join(f'string({column})' for column in columns)})"

    equality_op = "<=>" if nulls_match else "="
    conditions = [
        f"{seeded_hash(join_keys)} = {seeded_hash(list(right_aliases.values()))}"
    ]
    conditions += [
        f"{key} {equality_op} {alias}" for key, alias in right_aliases.items()
    ]
    joined_df = left_df.join(
        right_df.withColumnsRenamed(right_aliases),
        F.expr(" AND ".join(conditions)),
        how,
    )
    return joined_df.drop(*right_aliases.values())


def semi_join(table: DataFrame, rows: DataFrame, column: str) -> DataFrame:
    """Return rows of `table` whose `column` value occurs in `rows`. If `rows` is small, `table` is not shuffled."""
    return skew_join(table, rows.select(column).distinct(), column, "left_semi")


def apply_bloom_filter(
    table: DataFrame, rows: DataFrame, *key: str, how: str = "left_semi"
) -> DataFrame:
    """Filter `table` to keys in `rows`, plus false positives, without shuffling it. 'left_anti' returns the rest.

    The keys are broadcast as a Bloom filter of bounded size, so the false positive rate grows with the key count.
    """
    key_hash = f"xxhash64({', '.join(f'string({column})' for column in key)})"
    word_index = f"pmod({key_hash}, {_SIEVE_WORDS})"
    bit_mask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
        for shift in (52, 58)
    )
    bloom_df = rows.groupBy(F.expr(f"{word_index} AS _word")).agg(
        F.expr(f"bit_or({bit_mask}) AS _bits")
    )
    return table.join(
        F.broadcast(bloom_df),
        F.expr(f"{word_index} = _word AND (_bits | {bit_mask}) = _bits"),
        how,
    )


def matching(table: DataFrame, rows: DataFrame, *key: str) -> DataFrame:
    """Semi-join `table` with `rows`. Reads `rows` twice, but a Bloom filter drops most non-matches pre-shuffle."""
    return skew_join(
        apply_bloom_filter(table, rows, *key), rows.select(*key), key, "left_semi"
    )


def anti_join(table: DataFrame, rows: DataFrame, *key: str) -> DataFrame:
    """Return rows of `table` whose key is not in `rows`. Rereads both inputs, but most rows are never shuffled."""
    false_positives_df = skew_join(
        apply_bloom_filter(table, rows, *key), rows.select(*key), key, "left_anti"
    )
    return apply_bloom_filter(table, rows, *key, how="left_anti").unionByName(
        false_positives_df
    )


def flag_existing_keys(
    rows: DataFrame, known: DataFrame, on: str | Sequence[str], flag_column: str
) -> DataFrame:
    """Add a boolean `flag_column` indicating whether each row's key exists in `known`, whose keys must be unique."""
    join_keys = [on] if isinstance(on, str) else list(on)
    joined_df = skew_join(
        rows, known.selectExpr(*join_keys, f"true AS {flag_column}"), join_keys
    )
    return joined_df.withColumn(flag_column, F.isnotnull(flag_column))
