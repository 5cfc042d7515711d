"""Predict low review scores from review text to identify dissatisfied customers."""

from datetime import datetime

from pyspark.ml.feature import HashingTF, NGram
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketyard.functions.times import timestamp_lit
from marketyard.learning.classifier import with_predicted_probability
from marketyard.plans.activity import filter_valid_scores
from marketyard.scratch import checkpoint

LOW_SCORE_THRESHOLD = 2

# Matches a word, including combining accents, or a single symbol such as an emoji.
_TOKEN_PATTERN = r"[\p{L}\p{M}\p{N}]+|\p{So}"
_NUM_HASH_FEATURES = 1 << 16
# Regularize strongly because the term features are high-dimensional and sparse.
_L2_PENALTY = 500.0


def predict_low_score_probability(reviews: DataFrame, cutoff: datetime) -> DataFrame:
    """Return `low_probability` and the actual `is_low` for each distinct review with text created on or after `cutoff`.

    The model is trained on earlier reviews. Its features are binary indicators of the unigrams and bigrams in the
    full lowercased message; the bigrams capture negation.
    """
    reviews_with_text = filter_valid_scores(reviews).filter(
        "review_creation_date IS NOT NULL AND trim(review_comment_message) != ''"
    )
    tokenized_df = reviews_with_text.distinct().select(
        "review_id",
        "order_id",
        (F.col("review_score") <= LOW_SCORE_THRESHOLD).alias("is_low"),
        (F.col("review_creation_date") < timestamp_lit(cutoff)).alias("is_past"),
        F.regexp_extract_all(
            F.lower("review_comment_message"), F.lit(_TOKEN_PATTERN), 0
        ).alias("words"),
    )
    bigrams_df = NGram(n=2, inputCol="words", outputCol="pairs").transform(tokenized_df)
    hashing_tf = HashingTF(
        numFeatures=_NUM_HASH_FEATURES,
        binary=True,
        inputCol="terms",
        outputCol="features",
    )
    hashed_df = hashing_tf.transform(
        bigrams_df.withColumn("terms", F.concat("words", "pairs"))
    )
    features_df = checkpoint(hashed_df.drop("words", "pairs", "terms"))
    train_df = features_df.filter("is_past")
    scoring_df = features_df.filter("NOT is_past")
    return with_predicted_probability(
        train_df, scoring_df, "is_low", "low_probability", _L2_PENALTY
    ).drop("is_past", "features")
