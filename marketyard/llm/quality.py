"""Quality rules with adaptive thresholds per language and source. Text is processed only by built-in functions.

Each task summarizes the signals of its documents in KLL quantile sketches, which are merged per language and
source, per language and globally. The thresholds are quartile-based outlier bounds rather than fixed percentiles,
so no rows are dropped from a clean source and all outliers are dropped from a noisy one.
"""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketyard.llm.corpus import (
    DOC_KEY_COLUMNS,
    WHITESPACE_CHARS,
    identity,
    let,
    text_or_empty,
)
from marketyard.operators.joins import skew_join
from marketyard.scratch import materialize

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
GROUP_COLUMNS = ["lang", "source"]
COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_capitals",
]

# A sketch of this size has a rank error of about 0.3%.
_SKETCH_SIZE = 1000
_NUM_MERGE_BUCKETS = 64


class QualityRule(NamedTuple):
    """A rule on the ratio of two counts. `least_spread` is a floor on the spread for groups with little variance."""

    name: str
    count: str
    per: str
    least_spread: float
    two_sided: bool = False

    @property
    def signal(self) -> Column:
        return F.col(self.count) / F.greatest(self.per, F.lit(1))


QUALITY_RULES = (
    QualityRule("word_length", "word_chars", "n_words", 0.3, two_sided=True),
    QualityRule("symbols", "n_symbols", "n_words", 0.015),
    QualityRule("duplicate_lines", "n_dup_lines", "n_lines", 0.06),
    QualityRule("repeated_words", "n_repeat_words", "n_words", 0.06),
    QualityRule("capitals", "n_capitals", "word_chars", 0.04),
)


def evaluate_quality(
    docs: DataFrame, spread_multiplier: float = 6.0, min_group_size: int = 30
) -> DataFrame:
    """Return the text counts and quality result for each row of `docs` (`doc_id`, `text`, `lang`, `source`).

    `base_failed` flags texts with fewer than 50 words, or with more than half of their words in repeated
    trigrams. `broken_rules` lists the signals outside the thresholds from `fit_thresholds`; a group with fewer
    than `min_group_size` distinct texts falls back to the language thresholds, then to the corpus thresholds.
    `kept` is true if the text passes both checks.

    A null text has zero words. A null language or source forms its own group. Duplicate rows each get a result,
    other columns are ignored, and empty input produces empty output.
    """
    results_df = _apply_quality_rules(docs, spread_multiplier, min_group_size)
    return results_df.select(
        "doc_id",
        *COUNT_COLUMNS,
        "n_lines",
        "base_failed",
        "kept",
        "broken_rules",
        *GROUP_COLUMNS,
    )


def filter_by_quality(
    docs: DataFrame, spread_multiplier: float = 6.0, min_group_size: int = 30
) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, preserving all columns."""
    join_keys = [*DOC_KEY_COLUMNS, *GROUP_COLUMNS]
    rejected_df = materialize(
        _apply_quality_rules(docs, spread_multiplier, min_group_size)
        .filter(~F.col("kept"))
        .select(*join_keys)
        .distinct()
    )
    keyed_df = docs.select(
        *identity(), *_group_key_columns(), F.struct("*").alias("row")
    )
    return skew_join(
        keyed_df, rejected_df, join_keys, "left_anti", nulls_match=True
    ).select("row.*")


def sketch_signals(counts_df: DataFrame) -> DataFrame:
    """Return up to 64 rows per language and source, each with `n_texts` and a sketch of every rule's signal.

    Bucketing prevents a single task from merging all sketches of a large source. Texts are deduplicated, and those
    that fail the base rules are excluded.
    """
    distinct_df = (
        counts_df.filter(~F.col("base_failed"))
        .select(*GROUP_COLUMNS, "text_hash", *COUNT_COLUMNS, "n_lines")
        .distinct()
    )
    return (
        distinct_df.withColumn("part", F.spark_partition_id() % _NUM_MERGE_BUCKETS)
        .groupBy(*GROUP_COLUMNS, "part")
        .agg(
            F.count("*").alias("n_texts"),
            *(
                F.kll_sketch_agg_double(rule.signal, _SKETCH_SIZE).alias(rule.name)
                for rule in QUALITY_RULES
            ),
        )
    )


def fit_thresholds(
    sketches_df: DataFrame, spread_multiplier: float, min_group_size: int
) -> DataFrame:
    """Compute `fences`, the (`low`, `high`) bounds per rule, for each group (`level` 0), language (1) and the corpus (2).

    The sketches may come from any number of runs. Each bound is `spread_multiplier` spreads from the median. The
    spread is twice the distance to the nearer quartile, so outliers cannot inflate it unless they are half of a group.
    """
    merged_df = sketches_df.rollup(*GROUP_COLUMNS).agg(
        (F.grouping("lang") + F.grouping("source")).alias("level"),
        F.sum("n_texts").alias("n_texts"),
        *(
            F.kll_merge_agg_double(rule.name, _SKETCH_SIZE).alias(rule.name)
            for rule in QUALITY_RULES
        ),
    )

    def compute_bounds(rule: QualityRule) -> Column:
        q1, median, q3 = (
            F.kll_sketch_get_quantile_double(rule.name, F.lit(rank))
            for rank in (0.25, 0.5, 0.75)
        )
        margin = spread_multiplier * F.greatest(
            2 * F.least(median - q1, q3 - median), F.lit(rule.least_spread)
        )
        low = median - margin if rule.two_sided else F.lit(0.0)
        return F.struct(low.alias("low"), (median + margin).alias("high")).alias(
            rule.name
        )

    eligible_df = merged_df.filter(
        (F.col("n_texts") >= min_group_size) | (F.col("level") == len(GROUP_COLUMNS))
    )
    return eligible_df.select(
        "level",
        *GROUP_COLUMNS,
        "n_texts",
        F.struct(*map(compute_bounds, QUALITY_RULES)).alias("fences"),
    )


def compute_text_counts(text: Column) -> Column:
    """Return a struct of the counts used by the quality rules."""

    def count_chars(pattern: str) -> Column:
        return F.length(text) - F.length(F.regexp_replace(text, pattern, ""))

    def build_counts(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": count_chars("[#*$%&|<>]"),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_capitals": count_chars(r"\p{Lu}"),
            "n_lines": F.size(lines),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    all_words = F.array_remove(F.split(text, f"[{WHITESPACE_CHARS}]"), "")
    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(f"[^{WHITESPACE_CHARS}]")
    )
    return let(
        all_words,
        lambda words: let(non_blank_lines, lambda lines: build_counts(words, lines)),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once.

    Candidates are found by sorting integers that pack a trigram's hash in the high bits and its position in the
    low bits. Only those candidates are then sorted and compared as strings.
    """

    def filter_duplicates(sorted_entries: Column, key_fn) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            return (key_fn(entry) == key_fn(F.get(sorted_entries, index - 1))) | (
                key_fn(entry) == key_fn(F.get(sorted_entries, index + 1))
            )

        return F.filter(sorted_entries, is_duplicate)

    def pack_hash_and_position(start: Column) -> Column:
        return F.shiftleft(
            F.xxhash64(words[start], words[start + 1], words[start + 2]), 32
        ).bitwiseOR(start)

    def resolve_trigram(entry: Column) -> Column:
        start = entry.bitwiseAND(0xFFFFFFFF).cast("int")
        text = F.concat_ws(" ", words[start], words[start + 1], words[start + 2])
        return F.struct(text.alias("text"), start.alias("at"))

    def count_covered_words(starts: Column) -> Column:
        covered_lengths = F.transform(
            starts,
            lambda start, index: F.least(F.lit(3), F.get(starts, index + 1) - start),
        )
        return F.aggregate(covered_lengths, F.lit(0), lambda acc, x: acc + x)

    sorted_by_hash = F.sort_array(
        F.transform(F.sequence(F.lit(0), F.size(words) - 3), pack_hash_and_position)
    )
    candidates = let(
        sorted_by_hash,
        lambda entries: filter_duplicates(
            entries, lambda entry: F.shiftright(entry, 32)
        ),
    )
    sorted_by_text = F.sort_array(F.transform(candidates, resolve_trigram))
    duplicates = let(
        sorted_by_text,
        lambda entries: filter_duplicates(entries, lambda entry: entry["text"]),
    )
    return F.when(
        F.size(words) > 3, let(F.sort_array(duplicates["at"]), count_covered_words)
    ).otherwise(0)


def _group_key_columns() -> list[Column]:
    return [F.col(name).cast("string").alias(name) for name in GROUP_COLUMNS]


def _apply_quality_rules(
    docs: DataFrame, spread_multiplier: float, min_group_size: int
) -> DataFrame:
    count_cols = F.inline(F.array(compute_text_counts(text_or_empty())))
    metrics_df = docs.select(
        F.col("doc_id").cast("long"), *identity(), *_group_key_columns(), count_cols
    )
    too_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    counts_df = materialize(
        metrics_df.withColumn(
            "base_failed", (F.col("n_words") < MIN_WORDS) | too_repetitive
        )
    )
    thresholds_df = materialize(
        fit_thresholds(sketch_signals(counts_df), spread_multiplier, min_group_size)
    )

    def join_fallback_thresholds(df: DataFrame, level: int) -> DataFrame:
        join_keys = ["level", *GROUP_COLUMNS[: len(GROUP_COLUMNS) - level]]
        fallback_df = thresholds_df.filter(F.col("level") == level).select(
            *join_keys, F.col("fences").alias("wider")
        )
        # Broadcast the corpus-level thresholds, which are a single row.
        fallback_df = (
            F.broadcast(fallback_df) if level == len(GROUP_COLUMNS) else fallback_df
        )
        keyed_df = df.withColumn(
            "level",
            F.when(F.isnull("fences"), level).cast(
                thresholds_df.schema["level"].dataType
            ),
        )
        joined_df = skew_join(keyed_df, fallback_df, join_keys, nulls_match=True)
        return joined_df.withColumn("fences", F.coalesce("fences", "wider")).drop(
            "wider"
        )

    with_group_thresholds_df = skew_join(
        counts_df,
        thresholds_df.filter("level = 0").select(*GROUP_COLUMNS, "fences"),
        GROUP_COLUMNS,
        nulls_match=True,
    )
    with_thresholds_df = reduce(
        join_fallback_thresholds, (1, 2), with_group_thresholds_df
    )
    violations = [
        F.when(
            ~rule.signal.between(
                F.col(f"fences.{rule.name}.low"), F.col(f"fences.{rule.name}.high")
            ),
            rule.name,
        )
        for rule in QUALITY_RULES
    ]
    evaluated_df = with_thresholds_df.withColumn(
        "broken_rules", F.concat_ws(",", *violations)
    )
    return evaluated_df.withColumn(
        "kept", ~F.col("base_failed") & (F.col("broken_rules") == "")
    )
