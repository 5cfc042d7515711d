"""Predict the risk that an order misses its estimated delivery date, using features known at purchase time."""

from datetime import datetime

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketyard.functions.measures import coalesce_zero
from marketyard.functions.times import timestamp_lit
from marketyard.learning.classifier import with_predicted_probability
from marketyard.operators.joins import skew_join
from marketyard.operators.rows import Tables
from marketyard.plans.activity import with_customer_columns
from marketyard.plans.delivery import days_late
from marketyard.plans.geography import with_shipping_km
from marketyard.scratch import checkpoint, materialize

_NUM_FOLDS = 5
# Pseudo-count added to both actual and expected late orders, to smooth the target encoding towards the base rate.
_PRIOR_LATE_ORDERS = 3
_L2_PENALTY = 1.0


def predict_late_delivery_risk(tables: Tables, cutoff: datetime) -> DataFrame:
    """Return `late_risk` and the actual `is_late` for orders with a delivery estimate placed on or after `cutoff`.

    The model is trained on orders placed and delivered before the cutoff. Its features are the promised lead time,
    the distance to the farthest seller, and target encodings of the order's sellers and calendar month.
    """
    orders = checkpoint(
        with_customer_columns(
            _prepare_orders(tables, cutoff), tables, "customer_zip_code_prefix"
        )
    )
    base_rate = orders.agg(F.avg("lesson")).first()[0] or 0.0

    shipments = (
        tables["order_items"].select("order_id", "seller_id").dropna().distinct()
    )
    shipments = skew_join(shipments, orders, "order_id", "inner")
    shipments = _with_target_encoding(
        checkpoint(shipments.drop("customer_id")), "seller_id", base_rate
    )
    shipments = with_shipping_km(
        skew_join(shipments, tables["sellers"], "seller_id"), tables["geolocation"]
    )
    seller_features = shipments.groupBy("order_id").agg(
        F.max("km").alias("km"), F.max("track_record").alias("seller_record")
    )

    features = [
        F.col("promised_days"),
        coalesce_zero(F.sqrt("km")),
        F.isnull("km").cast("int"),
        coalesce_zero("seller_record"),
        F.col("track_record"),
    ]
    features_df = _with_target_encoding(orders, "month", base_rate).join(
        seller_features, "order_id", "left"
    )
    feature_vector = array_to_vector(F.array(*features)).alias("features")
    features_df = checkpoint(
        features_df.select("order_id", "is_late", "lesson", feature_vector)
    )
    train_df = features_df.filter("lesson IS NOT NULL")
    scoring_df = features_df.filter("lesson IS NULL")
    return with_predicted_probability(
        train_df, scoring_df, "is_late", "late_risk", _L2_PENALTY
    ).drop("lesson", "features")


def _prepare_orders(tables: Tables, cutoff: datetime) -> DataFrame:
    """Select the training and scoring orders. Only training rows have a label (`lesson`, 1 if late) and a `fold`."""
    purchase_ts = F.col("order_purchase_timestamp")
    cutoff_ts = timestamp_lit(cutoff)
    is_training = (purchase_ts < cutoff_ts) & (
        F.col("order_delivered_customer_date") < cutoff_ts
    )
    orders_with_estimate = tables["order_headers"].filter(
        "order_estimated_delivery_date IS NOT NULL"
    )
    return orders_with_estimate.filter(is_training | (purchase_ts >= cutoff_ts)).select(
        "order_id",
        "customer_id",
        F.month(purchase_ts).alias("month"),
        F.datediff("order_estimated_delivery_date", purchase_ts).alias("promised_days"),
        (days_late() > 0).alias("is_late"),
        F.when(is_training, (days_late() > 0).cast("int")).alias("lesson"),
        F.when(is_training, F.pmod(F.hash("order_id"), F.lit(_NUM_FOLDS))).alias(
            "fold"
        ),
    )


def _with_target_encoding(df: DataFrame, key: str, base_rate: float) -> DataFrame:
    """Add `track_record`, the smoothed log ratio of actual to expected late orders for the row's `key`.

    Training rows are encoded out-of-fold to prevent target leakage. Scoring rows are assigned to an extra,
    empty fold, so their encoding uses all training folds.
    """
    fold_exprs = [
        f"ln(({_PRIOR_LATE_ORDERS} + count_if(fold != {fold} AND lesson = 1))"
        f" / ({_PRIOR_LATE_ORDERS} + count_if(fold != {fold}) * double({base_rate})))"
        for fold in range(_NUM_FOLDS + 1)
    ]
    encodings_df = materialize(
        df.groupBy(key).agg(F.array(*map(F.expr, fold_exprs)).alias("records"))
    )
    encoding_expr = F.expr(f"records[coalesce(fold, {_NUM_FOLDS})]")
    return (
        skew_join(df, encodings_df, key)
        .withColumn("track_record", encoding_expr)
        .drop("records")
    )
