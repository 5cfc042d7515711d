"""Machine learning jobs for customer segmentation and risk scoring."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from marketyard.jobs.defaults import EXTRACT_TIME
from marketyard.learning.late_delivery import predict_late_delivery_risk
from marketyard.learning.review_text import predict_low_score_probability
from marketyard.learning.segments import assign_behaviour_clusters
from marketyard.sources.extract import open_tables

# Models are trained on data available before this time and score the records after it.
TRAINING_CUTOFF = datetime(2018, 10, 1)


def cluster_customers_by_behaviour(
    spark: SparkSession,
    data_dir: str,
    as_of: date = EXTRACT_TIME.date(),
    clusters: int = 5,
) -> DataFrame:
    """Cluster customers by purchasing behaviour."""
    return assign_behaviour_clusters(open_tables(spark, data_dir), as_of, clusters)


def predict_late_delivery(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Score new orders by late-delivery risk so that logistics can intervene early."""
    return predict_late_delivery_risk(open_tables(spark, data_dir), cutoff)


def predict_low_score_from_text(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the probability of a low score from the text of each new review."""
    return predict_low_score_probability(
        open_tables(spark, data_dir)["order_reviews"], cutoff
    )
