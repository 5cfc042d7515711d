from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketyard.jobs import learning
from marketyard.learning.late_delivery import predict_late_delivery_risk
from marketyard.learning.review_text import predict_low_score_probability
from marketyard.model.tables import REVIEWS
from marketyard.sources.extract import open_tables
from tests.comparison import assert_matches_sql, collect_sorted_rows
from tests.marketplaces import write_marketplace

BUYERS_SQL = """
    SELECT customer_unique_id, (DATE '2019-03-01' - max(order_purchase_timestamp)::DATE)::INTEGER AS recency_days,
        count(DISTINCT order_id) AS orders_count, coalesce(sum(payment_value), 0)::DECIMAL(22, 2) AS total_spend
    FROM order_headers JOIN customers USING (customer_id) LEFT JOIN order_payments USING (order_id)
    WHERE order_purchase_timestamp IS NOT NULL
    GROUP BY ALL"""

NEW_ORDERS_SQL = """
    SELECT order_id, order_delivered_customer_date::DATE > order_estimated_delivery_date::DATE AS is_late
    FROM order_headers
    WHERE order_purchase_timestamp >= '2018-10-01' AND order_estimated_delivery_date IS NOT NULL"""

NEW_REVIEWS_SQL = """
    SELECT review_id, order_id, review_score <= 2 AS is_low
    FROM (SELECT DISTINCT * FROM order_reviews)
    WHERE review_score BETWEEN 1 AND 5 AND review_creation_date >= '2018-10-01'
        AND regexp_matches(review_comment_message, '[^ ]')"""

PREDICTION_CASES = [
    (learning.predict_late_delivery, NEW_ORDERS_SQL, "is_late", "late_risk", 0.70),
    (
        learning.predict_low_score_from_text,
        NEW_REVIEWS_SQL,
        "is_low",
        "low_probability",
        0.78,
    ),
]


def compute_roc_auc(labels, scores):
    positive_ranks = scores.rank()[labels]
    num_positives = labels.sum()
    return (positive_ranks.sum() - num_positives * (num_positives + 1) / 2) / (
        num_positives * (~labels).sum()
    )


@pytest.mark.parametrize(
    ("job", "sql", "label", "score", "least"),
    PREDICTION_CASES,
    ids=["delivery", "reviews"],
)
def test_predictions_cover_all_new_rows_and_meet_min_auc(
    spark, request, job, sql, label, score, least
):
    for fixture_name in ("empty_dir", "odd_dir", "large_sample_dir"):
        data_dir = request.getfixturevalue(fixture_name)
        result = job(spark, data_dir).toArrow()
        assert_matches_sql(result.drop_columns(score), sql, data_dir)
        assert all(0 <= value <= 1 for value in result[score].to_pylist())
    labelled = result.to_pandas().dropna(subset=label)
    assert compute_roc_auc(labelled[label].astype(bool), labelled[score]) >= least


def test_late_delivery_risk_has_no_target_leakage(spark, sample_dir):
    tables = dict(open_tables(spark, sample_dir))
    baseline_risks = dict(
        collect_sorted_rows(
            predict_late_delivery_risk(tables, learning.TRAINING_CUTOFF),
            "order_id",
            "late_risk",
        )
    )
    before_cutoff = F.expr("order_purchase_timestamp < TIMESTAMP_NTZ '2018-10-01'")
    outcome_columns = (
        "order_status",
        "order_approved_at",
        "order_delivered_carrier_date",
        "order_delivered_customer_date",
    )
    masked_columns = {
        name: F.when(before_cutoff, F.col(name)) for name in outcome_columns
    }
    tables["order_headers"] = tables["order_headers"].withColumns(masked_columns)
    assert dict(
        collect_sorted_rows(
            predict_late_delivery_risk(tables, learning.TRAINING_CUTOFF),
            "order_id",
            "late_risk",
        )
    ) == pytest.approx(baseline_risks)


def test_reviews_are_scored_on_full_lowercased_text(spark):
    # Synthetic review texts.
    training_examples = [
        ("ruim", 1),
        ("nada bom", 2),
        ("bom", 5),
        ("nada ruim", 4),
    ] * 30
    test_texts = [
        "Nada BOM",
        "nada bom",
        "nada ruim",
        "zzz",
        "...",
        "zzz " * 20_000 + "nada bom",
    ]
    before_cutoff = datetime(2018, 1, 1)
    after_cutoff = datetime(2019, 1, 1)
    rows = [
        (f"old{index}", "o", score, None, text, before_cutoff, None)
        for index, (text, score) in enumerate(training_examples)
    ]
    rows += [
        (str(index), "o", 3, None, text, after_cutoff, None)
        for index, text in enumerate(test_texts)
    ]
    scored_df = predict_low_score_probability(
        spark.createDataFrame(rows, REVIEWS.schema), learning.TRAINING_CUTOFF
    )
    mixed_case, negative, positive, out_of_vocab, no_tokens, long_text = (
        row[-1] for row in collect_sorted_rows(scored_df)
    )
    assert mixed_case == negative == long_text
    assert negative > out_of_vocab == no_tokens > positive


@pytest.mark.parametrize("data", ["sample_dir", "large_sample_dir"])
def test_five_clusters_explain_two_thirds_of_variance(spark, request, data):
    data_dir = request.getfixturevalue(data)
    result = learning.cluster_customers_by_behaviour(spark, data_dir).toArrow()
    assert_matches_sql(result.drop_columns("cluster"), BUYERS_SQL, data_dir)
    customers = result.to_pandas()
    features = customers[["recency_days", "orders_count", "total_spend"]].astype(float)
    features[["orders_count", "total_spend"]] = np.log1p(
        features[["orders_count", "total_spend"]].clip(lower=0)
    )
    features = (features - features.mean()) / features.std(ddof=0)
    residuals = features - features.groupby(customers["cluster"]).transform("mean")
    assert sorted(customers["cluster"].unique()) == [0, 1, 2, 3, 4]
    assert (residuals**2).to_numpy().sum() <= 0.33 * (features**2).to_numpy().sum()


def test_clustering_handles_few_or_identical_customers(
    spark, odd_dir, empty_dir, tmp_path
):
    identical_features_dataset = {
        "customers": [("c1", "u1"), ("c2", "u2")],
        "order_headers": [
            ("o1", "c1", None, "2018-01-01"),
            ("o2", "c2", None, "2018-01-01 12:00"),
        ],
        "order_payments": [("o1", 1, "card", 1, -5)],
    }
    for data_dir in (
        empty_dir,
        odd_dir,
        write_marketplace(tmp_path, identical_features_dataset),
    ):
        result = learning.cluster_customers_by_behaviour(spark, data_dir).toArrow()
        assert_matches_sql(result.drop_columns("cluster"), BUYERS_SQL, data_dir)
        assert set(result["cluster"].to_pylist()) <= set(range(5))
    assert len(result["cluster"].unique()) == 1
