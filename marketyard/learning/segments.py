"""Customer segmentation with k-means on recency, frequency and monetary (RFM) features."""

from datetime import date

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketyard.operators.rows import Tables
from marketyard.parallel import run_in_parallel
from marketyard.plans.reports import summarize_person_behaviour
from marketyard.scratch import checkpoint

# Log-transform counts and amounts so that a few heavy buyers do not form their own clusters.
_FEATURE_EXPRESSIONS = (
    "double(recency_days)",
    "log1p(orders_count)",
    "log1p(greatest(total_spend, 0))",
)
_GRID_CELLS_PER_STDDEV = 10
_NUM_RESTARTS = 4


def assign_behaviour_clusters(
    tables: Tables, as_of: date, num_clusters: int
) -> DataFrame:
    """Return recency, order count, spend and a k-means `cluster` for each person with a dated order."""
    input_tables = {name: tables[name] for name in ("customers", "order_payments")}
    input_tables["order_headers"] = tables["order_headers"].filter(
        "order_purchase_timestamp IS NOT NULL"
    )
    buyers = summarize_person_behaviour(input_tables, as_of).filter("orders_count > 0")
    rfm_df = checkpoint(
        buyers.select(
            "customer_unique_id", "recency_days", "orders_count", "total_spend"
        )
    )
    if rfm_df.isEmpty():
        return rfm_df.withColumn("cluster", F.lit(0))

    features = _standardize_features(rfm_df)
    model = _fit_best_kmeans(rfm_df, features, num_clusters)
    features_df = rfm_df.withColumn("features", array_to_vector(F.array(*features)))
    return model.transform(features_df).drop("features")


def _standardize_features(rfm_df: DataFrame) -> list[Column]:
    stats = rfm_df.selectExpr(
        *(f"struct(avg({expr}), stddev_pop({expr}))" for expr in _FEATURE_EXPRESSIONS)
    ).first()
    return [
        (F.expr(expr) - mean) / (stddev or 1.0)
        for expr, (mean, stddev) in zip(_FEATURE_EXPRESSIONS, stats)
    ]


def _fit_best_kmeans(
    rfm_df: DataFrame, features: list[Column], num_clusters: int
) -> KMeansModel:
    """Return the lowest-cost model of several restarts, fitted on weighted cells of a fine grid instead of all rows."""
    grid = rfm_df.groupBy(
        F.array(
            *(F.floor(feature * _GRID_CELLS_PER_STDDEV) for feature in features)
        ).alias("cell")
    )
    centroid = array_to_vector(F.array(*map(F.avg, features)))
    weighted_cells = checkpoint(
        grid.agg(centroid.alias("features"), F.count("*").alias("persons")).orderBy(
            "cell"
        )
    )

    def fit_with_seed(seed: int) -> KMeansModel:
        # The default block solver fails when there are fewer distinct points than clusters.
        kmeans = KMeans(
            k=num_clusters,
            seed=seed,
            tol=0.01,
            solver="row",
            weightCol="persons",
            predictionCol="cluster",
        )
        return kmeans.fit(weighted_cells)

    models = run_in_parallel(rfm_df.sparkSession, range(_NUM_RESTARTS), fit_with_seed)
    return min(models.values(), key=lambda model: model.summary.trainingCost)
