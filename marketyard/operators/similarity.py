"""Exact best-match search by trigram similarity, without comparing all pairs of names."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketyard.functions.places import trigrams
from marketyard.operators.joins import skew_join
from marketyard.operators.rows import with_labels, union_all
from marketyard.scratch import checkpoint

# Most names match exactly or closely, so try high thresholds first, which generate few candidate pairs.
_STRICT_THRESHOLDS = (1.0, 0.6)
# Prevents floating-point error from pruning a pair that lies exactly on a threshold.
_FLOAT_TOLERANCE = 1e-9


def find_best_matches(
    names_df: DataFrame, reference_df: DataFrame, threshold: float
) -> DataFrame:
    """For each distinct (`scope`, `name`), find the most similar reference name in the same scope.

    Returns `scope`, `name`, `match` and `similarity`, the Jaccard index of the two trigram sets. The smallest
    name wins ties, and names with no match at or above `threshold` are omitted.

    Uses prefix and positional filtering (Xiao, Wang, Lin and Yu, 2008): with trigrams sorted rarest first, two
    names can meet a threshold only if they share a trigram early enough for the rest to supply the required
    overlap. This avoids joining on frequent trigrams, which would approach a cross join.
    """
    all_names_df = union_all(
        [
            with_labels(names_df, is_known=False),
            with_labels(reference_df, is_known=True),
        ]
    )
    sorted_ngrams_df = checkpoint(_sort_ngrams_by_frequency(all_names_df))
    unmatched_df = sorted_ngrams_df.filter("NOT is_known")
    candidates_df = sorted_ngrams_df.filter("is_known")
    match_dfs = []
    for strict_threshold in (
        cutoff for cutoff in _STRICT_THRESHOLDS if cutoff > threshold
    ):
        match_dfs.append(
            checkpoint(
                _match_at_threshold(unmatched_df, candidates_df, strict_threshold)
            )
        )
        unmatched_df = unmatched_df.join(match_dfs[-1], ["scope", "name"], "left_anti")
    return union_all(
        [*match_dfs, _match_at_threshold(unmatched_df, candidates_df, threshold)]
    )


def _sort_ngrams_by_frequency(names_df: DataFrame) -> DataFrame:
    distinct_df = names_df.select("is_known", "scope", "name").distinct()
    ngrams_df = checkpoint(distinct_df).withColumn("gram", F.explode(trigrams("name")))
    frequencies_df = ngrams_df.filter("is_known").groupBy("scope", "gram").count()
    return (
        skew_join(ngrams_df, frequencies_df, ["scope", "gram"])
        .groupBy("is_known", "scope", "name")
        .agg(
            F.sort_array(F.collect_list(F.struct("count", "gram")))["gram"].alias(
                "grams"
            )
        )
    )


def _match_at_threshold(
    unmatched_df: DataFrame, candidates_df: DataFrame, threshold: float
) -> DataFrame:
    min_similarity = threshold - _FLOAT_TOLERANCE
    candidate_prefixes_df = _explode_prefix_ngrams(candidates_df, min_similarity).toDF(
        "scope", "match", "match_grams", "match_skipped", "gram"
    )
    pairs_df = skew_join(
        _explode_prefix_ngrams(unmatched_df, min_similarity),
        candidate_prefixes_df,
        ["scope", "gram"],
        "inner",
    )

    name_size = F.size("grams")
    match_size = F.size("match_grams")
    max_overlap = F.least(
        name_size - F.col("skipped"), match_size - F.col("match_skipped")
    )
    overlap = F.size(F.array_intersect("grams", "match_grams"))
    scored_df = pairs_df.filter(
        max_overlap >= (name_size + match_size) * min_similarity / (1 + min_similarity)
    ).withColumn("similarity", overlap / (name_size + match_size - overlap))
    best_matches_df = scored_df.groupBy("scope", "name").agg(
        F.min_by("match", F.struct(-F.col("similarity"), "match")).alias("match"),
        F.max("similarity").alias("similarity"),
    )
    return best_matches_df.filter(F.col("similarity") >= threshold)


def _explode_prefix_ngrams(names_df: DataFrame, threshold: float) -> DataFrame:
    ngram_count = F.size("grams")
    prefix = F.slice(
        "grams", 1, (ngram_count - F.ceil(ngram_count * threshold) + 1).cast("int")
    )
    return names_df.select(
        "scope", "name", "grams", F.posexplode(prefix).alias("skipped", "gram")
    )
