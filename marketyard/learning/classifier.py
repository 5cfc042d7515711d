"""Logistic regression with a base-rate fallback for empty or single-class training data."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_predicted_probability(
    train_df: DataFrame,
    scoring_df: DataFrame,
    label_col: str,
    output_col: str,
    l2_penalty: float,
) -> DataFrame:
    """Fit on the `features` of `train_df` and add the probability that `label_col` is true to `scoring_df`.

    `l2_penalty` is divided by the training row count, so regularization weakens as the data grows. If the
    training data has fewer than two classes, every row gets the Laplace-smoothed base rate.
    """
    examples = train_df.select(
        "features", F.col(label_col).cast("double").alias("label")
    )
    row_count, positive_count = examples.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    if positive_count in (0, row_count):
        return scoring_df.withColumn(
            output_col, F.lit((positive_count + 1) / (row_count + 2))
        )
    model = LogisticRegression(regParam=l2_penalty / row_count, tol=1e-3).fit(examples)
    return model.transform(scoring_df).select(
        *scoring_df.columns, vector_to_array("probability")[1].alias(output_col)
    )
