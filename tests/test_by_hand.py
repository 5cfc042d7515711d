"""Check job results against hand-computed values on the small dataset. The added rows are synthetic."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from marketyard.jobs import (
    changes,
    constraints,
    documents,
    ingestion,
    loading,
    lookups,
    marts,
    normalization,
    profiling,
    reports,
    streams,
    sync,
)
from marketyard.jobs.defaults import RUN_TIME
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.marketplaces import (
    SMALL_DATASET,
    make_change,
    make_csv_feed,
    document,
    add_feed_ids,
    write_marketplace,
)

JANUARY = date(2018, 1, 1)
FEBRUARY = date(2018, 2, 1)
NEXT_YEAR = date(2019, 1, 1)
FIRST_ORDER_TIME = datetime(2018, 1, 31, 23, 59, 59)
BOX, CHART = (
    f"https://img.shop.example/stock/{name}.jpg" for name in ("box", "size-chart")
)
DELIVERY_ATTEMPTS_JSON = '[{"event":"delivery_attempt","result":"failed","at":"2018-02-21 08:00:00"},{"event":"scan"},7]'


@pytest.fixture(scope="module")
def flawed_dir(tmp_path_factory):
    """Write the small dataset with added data quality issues, attributes and feeds, and return its directory."""
    overrides = {
        "sellers": [*SMALL_DATASET["sellers"], ("s3", 100, "cubatão", "SPX")],
        "products": [
            (
                "p1",
                "informatica",
                *[None] * 7,
                '{"color":"black","warranty":null,"size":1}',
                [BOX, None, CHART, BOX],
            ),
            (
                "p2",
                None,
                None,
                None,
                None,
                -5,
                None,
                None,
                None,
                '{"color":"Black","warranty":1}',
                [CHART],
            ),
            ("p3", "untranslated"),
        ],
        "order_headers": [
            *SMALL_DATASET["order_headers"][:3],
            ("o4", "c2", "shipped", "2018-02-20", *[None] * 4, DELIVERY_ATTEMPTS_JSON),
            SMALL_DATASET["order_headers"][4],
        ],
        "order_items": [
            *SMALL_DATASET["order_items"],
            SMALL_DATASET["order_items"][2],
            ("o3", 1, "p2", "s3", None, 30, 1),
        ],
        "csv_records": make_csv_feed(
            (
                "order_headers",
                "o.csv",
                "2019-03-01",
                ["n1,c1,created,2019-03-01,2019-02-30,NA,,soon"],
            ),
            ("order_items", "i.csv", "2019-03-01", ["n1,1.0,p1,s1,,1.005,-2"]),
            (
                "order_payments",
                "p.csv",
                "2019-03-02",
                ["o4,1,card,1,2.50", "o4,2,card,,1", "n9,1,card,1,5", "o4"],
            ),
        ),
        "row_changes": [
            make_change(
                1, "order_headers", "update", "o1", "order_status", "returned", day=5
            ),
            *[
                make_change(
                    2, "order_headers", "update", "o1", "order_status", "shipped"
                )
            ]
            * 2,
            make_change(3, "order_headers", "delete", "o2"),
            make_change(5, "products", "update", "p1", "product_weight_g", "5", day=4),
            make_change(9, "customers", "update", "c1", "customer_city", "itu"),
            make_change(13, "customers", "update", "c1", "customer_state", "long"),
        ],
        "document_feed": add_feed_ids(
            (1, "product_catalog", document(2, product_id="p1")),
            (1, "product_catalog", document(3, product_id="p1")),
            (1, "product_catalog", document(3, product_id="p2")),
            (2, "product_catalog", document(2, product_id="p1")),
            (2, "product_catalog", document(3, product_id="p2")),
            (2, "product_catalog", document(3, product_id="ghost")),
            (2, "product_catalog", document(9, product_id=3)),
        ),
    }
    return write_marketplace(
        tmp_path_factory.mktemp("flawed"), SMALL_DATASET | overrides
    )


def test_product_documents(spark, small_dir):
    catalog_df = documents.build_product_catalog(spark, small_dir)
    assert collect_sorted_rows(
        catalog_df,
        "product_id",
        "category",
        "sales_metrics",
        "review_summary",
        "updated_at",
    ) == [
        ("p1", ("informatica", "computers_accessories"), (2, 1570), (3.5, 2), RUN_TIME),
        ("p2", (None, "uncategorized"), (1, 50), (1.0, 1), RUN_TIME),
        ("p3", ("untranslated", "uncategorized"), (1, 20), (1.0, 1), RUN_TIME),
    ]


def test_customer_documents(spark, small_dir):
    profiles_df = documents.build_customer_profiles(spark, small_dir)
    assert collect_sorted_rows(
        profiles_df,
        "customer_id",
        "order_metrics",
        "payment_summary",
        "review_summary",
        "segment",
    ) == [
        ("c1", (1, FIRST_ORDER_TIME, FIRST_ORDER_TIME), (600, 2), (3.5, 2), "standard"),
        (
            "c2",
            (3, datetime(2018, 2, 1), datetime(2018, 2, 20)),
            (75, 2),
            (1.0, 2),
            "repeat_customer",
        ),
        (
            "c3",
            (1, datetime(2019, 1, 1), datetime(2019, 1, 1)),
            (1000, 1),
            (None, 0),
            "high_value",
        ),
        ("c4", (0, None, None), (0, 0), (None, 0), "standard"),
    ]


def test_seller_and_geo_documents(spark, small_dir):
    assert collect_sorted_rows(
        documents.build_seller_documents(spark, small_dir).drop("updated_at")
    ) == [
        ("s1", ("SP", "santos", 100), [(JANUARY, 1, 2, 580, 3.5)], (3.5, 2)),
        ("s2", ("PR", "londrina", 300), [(FEBRUARY, 2, 2, 70, 1.0)], (1.0, 2)),
    ]
    top_locations = collect_sorted_rows(
        documents.top_places_in_state(spark, small_dir),
        "position",
        "geo_key",
        "sales_metrics",
    )
    assert top_locations == [(1, "SP:santos", (600, 1)), (2, "SP:campinas", (0, 0))]
    santos_df = documents.build_geo_analytics(spark, small_dir).filter(
        "city = 'santos'"
    )
    assert_same_rows(collect_sorted_rows(santos_df, "centroid"), [((-23.85, -46.35),)])


def test_review_and_order_documents(spark, flawed_dir):
    reviews_df = documents.build_review_documents(spark, flawed_dir).filter(
        "review_id = 'r3'"
    )
    assert collect_sorted_rows(
        reviews_df, "order_id", "product_context", "customer_context"
    ) == [
        ("o2", [("p2", None)], ("c2", "RJ", "rio")),
        ("o3", [("p2", None), ("p3", "untranslated")], ("c2", "RJ", "rio")),
    ]
    orders_df = documents.build_order_summaries(spark, flawed_dir).filter(
        "order_id IN ('o1', 'o4')"
    )
    assert collect_sorted_rows(
        orders_df,
        "order_id",
        "items_count",
        "gross_sales",
        "total_payment_value",
        "timeline",
    ) == [
        (
            "o1",
            2,
            580,
            600,
            [("purchased", FIRST_ORDER_TIME), ("delivered", datetime(2018, 2, 10, 23))],
        ),
        (
            "o4",
            0,
            0,
            0,
            [
                ("purchased", datetime(2018, 2, 20)),
                ("delivery_attempt", datetime(2018, 2, 21, 8)),
            ],
        ),
    ]


def test_partial_dependencies(spark, small_with):
    data_dir = small_with(order_reviews=[("r", "o1", 1), ("r", "o2", 2)])
    dependencies_df = normalization.check_partial_dependencies(spark, data_dir)
    assert collect_sorted_rows(dependencies_df.filter("NOT holds")) == [
        ("review_id", "review_score", 1, 1, False)
    ]
    assert dict(
        collect_sorted_rows(dependencies_df, "determinant", "keys_checked")
    ) == {
        "order_id": 5,
        "customer_id": 3,
        "product_id": 3,
        "seller_id": 2,
        "order_id+payment_sequential": 5,
        "review_id": 1,
    }


def test_transitive_and_location_dependencies(spark, flawed_dir):
    violations_df = (
        normalization.check_transitive_dependencies(spark, flawed_dir)
        .filter("NOT holds")
        .drop("holds")
    )
    assert collect_sorted_rows(violations_df) == [
        (3, 2, 2, 1),
        (5, 1, 5, 1),
        (6, 1, 5, 1),
    ]
    counts_df = normalization.location_dependency_counts(spark, flawed_dir).filter(
        "key_column = 'customer_unique_id'"
    )
    assert collect_sorted_rows(counts_df.drop("key_column")) == [
        ("u1", 1, 1, 1),
        ("u2", 1, 1, 1),
        ("u3", 0, 0, 0),
    ]


def test_wide_extract_fans_out_order_child_rows(spark, small_dir):
    row_counts_df = (
        normalization.orders_wide_extract(spark, small_dir).groupBy("order_id").count()
    )
    assert dict(collect_sorted_rows(row_counts_df)) == {
        "o1": 8,
        "o2": 1,
        "o3": 1,
        "o4": 1,
        "o5": 1,
    }


def test_sync_reports(spark, flawed_dir):
    batch_report_df = sync.sync_batch_report(spark, flawed_dir).drop("collection_name")
    assert collect_sorted_rows(batch_report_df) == [
        (1, 3, 0, 1, 2, 0, 0),
        (2, 4, 1, 0, 1, 1, 1),
    ]
    freshness = collect_sorted_rows(
        sync.catalog_freshness(spark, flawed_dir),
        "product_id",
        "freshness",
        "lag_seconds",
    )
    assert freshness == [
        ("ghost", "orphan", None),
        ("p1", "stale", 122_400),
        ("p2", "fresh", 0),
        ("p3", "missing", None),
    ]


def test_profiling_and_constraint_checks(spark, flawed_dir):
    assert ("sellers", 3, 4) in collect_sorted_rows(
        profiling.table_summary(spark, flawed_dir).drop("column_names")
    )
    shares_df = profiling.top_value_shares(spark, flawed_dir).filter(
        "distribution = 'items_by_category'"
    )
    expected = [
        (1, "informatica", 3, 3 / 7),
        (2, None, 3, 3 / 7),
        (3, "untranslated", 1, 1 / 7),
    ]
    assert collect_sorted_rows(shares_df.drop("distribution")) == expected
    assert collect_sorted_rows(constraints.check_value_ranges(spark, flawed_dir)) == [
        ("products", "p2", "product_weight_g", -5)
    ]
    assert collect_sorted_rows(constraints.check_state_codes(spark, flawed_dir)) == [
        ("sellers", "s3", "seller_state", "SPX")
    ]
    assert collect_sorted_rows(constraints.check_unique_keys(spark, flawed_dir)) == [
        ("item", "o2", "1", 2, 1),
        ("item", "o3", "1", 2, 2),
        ("review_id", "r3", None, 2, 2),
    ]


def test_key_resolution_record_parsing_and_updates(spark, small_dir, flawed_dir):
    item_keys = collect_sorted_rows(
        loading.resolve_item_keys(spark, small_dir).filter("order_id > 'o1'")
    )
    assert item_keys == [
        ("o2", 1, 2, 2, 2, 2, None),
        ("o3", 1, 3, 3, 2, 2, None),
        ("o5", 1, 5, 1, None, 3, 1),
    ]
    timestamps = collect_sorted_rows(
        ingestion.parse_order_timestamps(spark, flawed_dir)
    )
    assert timestamps == [(2, "n1", datetime(2019, 3, 1), *[None] * 4, 2)]
    item = ingestion.conform_item_records(spark, flawed_dir).first()
    assert (item.price, item.freight_value, item.bad_columns) == (
        Decimal("1.01"),
        -2,
        ["order_item_id"],
    )
    updated_df = (
        changes.apply_customer_updates(spark, flawed_dir)
        .filter("changes_accepted > 0")
        .drop("updated_at")
    )
    assert collect_sorted_rows(updated_df) == [("c1", 100, "itu", "SP", 1)]


def test_customer_and_payment_reports(spark, small_dir, flawed_dir):
    assert collect_sorted_rows(marts.audit_mart_double_counting(spark, small_dir)) == [
        ("customer", "c1", 1200, 600, "high_value", "standard"),
        ("seller", "s1", 1160, 580, None, None),
    ]
    assert collect_sorted_rows(reports.customer_behaviour(spark, small_dir))[0] == (
        "u1",
        2,
        1,
        600,
        FIRST_ORDER_TIME,
        394,
        2,
        3.5,
    )
    unbalanced_df = reports.reconcile_order_payments(spark, flawed_dir).filter(
        "outcome != 'balanced'"
    )
    assert collect_sorted_rows(unbalanced_df, "order_id", "difference", "outcome") == [
        ("o2", -55, "underpaid"),
        ("o3", -31, "underpaid"),
        ("o4", 0, "no_items"),
    ]
    assert collect_sorted_rows(
        reports.payments_by_type_monthly(spark, small_dir, last_month=FEBRUARY)
    ) == [
        (JANUARY, "card", 1, 1, 400, 2 / 3, 1.0),
        (JANUARY, "voucher", 1, 1, 200, 1 / 3, 1.0),
        (FEBRUARY, "card", 2, 2, 75, 1.0, 1.0),
    ]


def test_volume_and_delivery_reports(spark, small_dir):
    monthly_orders = collect_sorted_rows(reports.orders_by_month(spark, small_dir))
    assert monthly_orders == [(1, "2018-01", 1), (2, "2018-02", 3), (3, "2019-01", 1)]
    growth_df = (
        reports.monthly_growth(spark, small_dir)
        .filter("table_name = 'order_headers'")
        .orderBy("sales_month")
    )
    assert [row[2:] for row in growth_df.take(4)] == [
        (1, None, None, 1),
        (3, 2, 2, 4),
        (0, -3, -1, 4),
        (0, 0, None, 4),
    ]
    order_counts_df = reports.counts_by_state(spark, small_dir).filter(
        "subject = 'orders'"
    )
    assert collect_sorted_rows(order_counts_df) == [
        ("orders", "RJ", 3, 1),
        ("orders", "SP", 1, 2),
    ]
    assert collect_sorted_rows(reports.delivery_status_by_month(spark, small_dir))[
        1
    ] == (FEBRUARY, 3, 1, 2, 1 / 3, 0)
    lead_times = dict(
        collect_sorted_rows(
            reports.delivery_lead_time_by_state(spark, small_dir),
            "customer_state",
            "median_days",
        )
    )
    assert lead_times == {"RJ": 13, "SP": pytest.approx(10 - 3599 / 86_400), None: 4}
    on_time_stats = collect_sorted_rows(
        reports.state_on_time_delivery(spark, small_dir)
    )
    assert on_time_stats == [
        ("RJ", 1, 0, 0.0, 3.0),
        ("SP", 1, 1, 1.0, None),
        (None, 1, 1, 1.0, None),
    ]


def test_lookups(spark, flawed_dir):
    assert collect_sorted_rows(
        lookups.filter_products_by_specification(spark, flawed_dir), "product_id"
    ) == [("p1",)]
    assert collect_sorted_rows(
        lookups.filter_orders_by_lifecycle(spark, flawed_dir)
    ) == [("o4", "shipped", 1, 2)]
    assert collect_sorted_rows(lookups.filter_products_by_photo(spark, flawed_dir)) == [
        ("p1", 2, True, 3),
        ("p2", 1, False, 1),
    ]
    spec_keys = collect_sorted_rows(lookups.audit_specification_keys(spark, flawed_dir))
    assert spec_keys == [
        ("color", 2, 1, True),
        ("size", 1, 1, False),
        ("warranty", 2, 1, True),
    ]
    assert collect_sorted_rows(lookups.uncategorized_share(spark, flawed_dir)) == [
        (3, 1, 1, 2, 200 / 3)
    ]


def test_streaming_jobs(spark, flawed_dir):
    statuses = collect_sorted_rows(
        streams.stream_order_status(spark, flawed_dir, batches=1),
        "order_id",
        "order_status",
    )
    assert dict(statuses) == {
        "o1": "returned",
        "o3": "canceled",
        "o4": "shipped",
        "o5": "delivered",
    }
    sales = collect_sorted_rows(
        streams.stream_category_sales(spark, flawed_dir, batches=1)
    )
    assert sales[1] == (FEBRUARY, "unknown", 2, 3, 100, 6)
    payments_df = streams.stream_payment_files(spark, flawed_dir, batches=1).drop(
        "received_day"
    )
    assert collect_sorted_rows(payments_df) == [
        ("accepted", 2, Decimal("3.50")),
        ("malformed", 1, None),
        ("orphan", 1, None),
    ]
    lag_df = streams.stream_change_lag(spark, flawed_dir, batches=1).filter(
        "table_name = 'order_headers'"
    )
    assert [row[2:] for row in collect_sorted_rows(lag_df)] == [
        (2, 1, 5400, 7200),
        (1, 0, 0, 0),
    ]
