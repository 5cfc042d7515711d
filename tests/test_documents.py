import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from marketyard.jobs import documents, streams, sync
from marketyard.jobs.defaults import RUN_TIME
from marketyard.jobs.sql import get_expected_sql
from marketyard.model.documents import COLLECTIONS, PRODUCT_CATALOG, REVIEW_DOCUMENTS
from marketyard.plans.documents import BUILDERS
from marketyard.sources.document_store import (
    QUARANTINE_TABLE,
    to_collection_schema,
    upsert_built_documents,
    read_collection,
    upsert_feed,
)
from marketyard.sources.extract import open_tables
from marketyard.sources.json_files import from_json_lines, to_json_lines
from tests.comparison import (
    assert_matches_sql,
    get_physical_plan,
    collect_sorted_rows,
    sum_scan_metric,
)
from tests.marketplaces import SMALL_DATASET, document, add_feed_ids


@pytest.mark.parametrize("name", COLLECTIONS)
def test_json_round_trip_preserves_all_document_columns(spark, odd_dir, name):
    collection = COLLECTIONS[name]
    built_df = BUILDERS[name](open_tables(spark, odd_dir), RUN_TIME)
    assert built_df.columns == collection.columns
    round_trip_df = from_json_lines(to_json_lines(built_df, collection), collection)
    assert {
        column: dtype
        for column, dtype in round_trip_df.dtypes
        if column in collection.content
    } == collection.content
    assert round_trip_df.filter("size(violations) > 0").isEmpty()

    def collect_documents(df):
        rows = (
            row.asDict()
            for row in df.select(collection.columns).orderBy(*collection.key).collect()
        )
        return [
            row | {column: json.loads(row[column]) for column in collection.json_text}
            for row in rows
        ]

    assert (
        collect_documents(round_trip_df)
        == collect_documents(to_collection_schema(built_df, collection))
        == collect_documents(built_df)
    )


def test_export_writes_explicit_nulls_and_embeds_specifications(
    spark, odd_dir, small_dir, output_dir, reopen
):
    for data_dir in (small_dir, odd_dir):
        exported_df = documents.export_catalog_documents(spark, data_dir, output_dir)
    (export_dir,) = reopen().folders(documents.CATALOG_EXPORT_TABLE)
    lines = [
        line
        for path in Path(output_dir, export_dir).glob("part-*")
        for line in path.read_bytes().splitlines()
    ]
    products = {doc["product_id"]: doc for doc in map(json.loads, lines)}
    assert len(lines) == len(products) == exported_df.count()
    assert products["pj1"]["specifications"] == {
        "color": "black",
        "warranty": 1,
        "a.b": 100,
        "": 0,
    }
    assert products["p2"] == {
        "product_id": "p2",
        "category": {"name": None, "translated_name": "uncategorized"},
        "dimensions": {
            "weight_g": None,
            "length_cm": None,
            "height_cm": None,
            "width_cm": None,
        },
        "specifications": {},
        "photos": [],
        "updated_at": {"$date": "2019-04-01T00:00:00Z"},
    }


@pytest.mark.parametrize(
    ("level", "expected"),
    [
        ("state", [("?", 1000, 0), ("PR", 0, 1), ("RJ", 75, 0), ("SP", 600, 1)]),
        (
            "zip",
            [
                ("100", 600, 1),
                ("101", 0, 0),
                ("200", 75, 0),
                ("300", 0, 1),
                ("?", 1000, 0),
            ],
        ),
    ],
)
def test_geo_analytics_aggregates_by_state_or_zip_prefix(
    spark, small_dir, level, expected
):
    geo_df = documents.build_geo_analytics(spark, small_dir, level=level)
    assert (
        collect_sorted_rows(
            geo_df,
            "geo_key",
            "sales_metrics.total_payment_value",
            "seller_metrics.sellers_count",
        )
        == expected
    )


def test_queries_prune_unused_nested_fields(spark, small_dir, output_dir):
    result_df = documents.find_documents(
        spark,
        small_dir,
        output_dir,
        collection="customer_profiles",
        where="location.state = 'SP'",
        fields=("customer_id", "location.city"),
        order_by=("payment_summary.total_payment_value:desc",),
        limit=1,
    )
    assert result_df.collect() == [("c1", "santos")]
    plan = get_physical_plan(result_df)
    assert "EqualTo(location.state,SP)" in plan and "TakeOrderedAndProject" in plan
    assert "zip_code_prefix" not in plan and "payments_count" not in plan
    assert (
        documents.top_customers(spark, "/no/tables/here", output_dir)
        .first()
        .customer_id
        == "c3"
    )


def test_sync_overwrites_newer_documents_and_is_idempotent(
    spark, odd_dir, output_dir, reopen
):
    snapshots = []
    for _ in range(2):
        report_df = sync.sync_document_collections(spark, odd_dir, output_dir)
        snapshots.append(
            {
                name: collect_sorted_rows(read_collection(reopen(), collection))
                for name, collection in COLLECTIONS.items()
            }
        )
    assert snapshots[0] == snapshots[1]
    assert report_df.filter("inserted > 0").isEmpty()
    catalog_df = read_collection(reopen(), PRODUCT_CATALOG).filter(
        "product_id IN ('p3', 'ghost')"
    )
    assert collect_sorted_rows(catalog_df, "product_id", "year(updated_at)") == [
        ("ghost", 2018),
        ("p3", 2019),
    ]

    exported_df = documents.export_document_collections(
        spark, "/no/tables/here", output_dir
    )
    assert collect_sorted_rows(
        exported_df, "collection_name", "document_count"
    ) == collect_sorted_rows(report_df, "collection_name", "stored_after")


def test_built_documents_failing_validation_are_not_stored(spark, small_dir, reopen):
    reviews_df = documents.build_review_documents(spark, small_dir).withColumn(
        "review_score", F.col("review_score") + 1
    )
    with reopen().release() as release:
        report = upsert_built_documents(release, REVIEW_DOCUMENTS, reviews_df).first()
    assert (report.built, report.inserted, report.failed, report.stored_after) == (
        3,
        3,
        1,
        3,
    )


def test_interrupted_upsert_resumes_from_first_uncommitted_batch(
    spark, odd_dir, output_dir, reopen, monkeypatch
):
    attempted_batches = []

    def fail_once_on_second_batch(release, feed_df, collections):
        attempted_batches.append(feed_df.first().batch_no)
        upsert_feed(release, feed_df, collections)
        if attempted_batches == [1, 2]:
            raise InterruptedError

    monkeypatch.setattr(sync, "upsert_feed", fail_once_on_second_batch)
    with pytest.raises(InterruptedError):
        sync.upsert_catalog_documents(spark, odd_dir, output_dir)
    catalog_df = sync.upsert_catalog_documents(spark, odd_dir, output_dir)
    assert attempted_batches == [1, 2, 2, 3, 4]
    assert_matches_sql(
        catalog_df.toArrow(), get_expected_sql("upsert_catalog_documents"), odd_dir
    )
    invalid_df = sync.validate_documents(spark, odd_dir).filter(
        "collection_name = 'product_catalog'"
    )
    assert collect_sorted_rows(
        reopen().read(QUARANTINE_TABLE), "feed_id"
    ) == collect_sorted_rows(invalid_df.select("feed_id").distinct())


def test_late_arriving_rows_of_committed_batches_are_upserted_or_quarantined_once(
    spark, small_with, output_dir, reopen
):
    feed = add_feed_ids(
        (1, "product_catalog", document(product_id="a")),
        (2, "product_catalog", "broken"),
        (2, "product_catalog", document(5, product_id="b")),
        (1, "product_catalog", document(product_id="late")),
        (2, "product_catalog", document(3, product_id="b")),
        (1, "product_catalog", "broken and late"),
    )
    sync.upsert_catalog_documents(spark, small_with(document_feed=feed[:3]), output_dir)
    full_feed_dir = small_with(document_feed=feed)
    expected = [("a", 1), ("b", 3), ("late", 4)]
    assert (
        collect_sorted_rows(
            sync.upsert_catalog_documents(spark, full_feed_dir, output_dir),
            "product_id",
            "feed_id",
        )
        == expected
    )
    assert (
        collect_sorted_rows(
            streams.stream_document_sync(spark, full_feed_dir, output_dir, 1),
            "document_key",
            "feed_id",
        )
        == expected
    )
    assert collect_sorted_rows(reopen().read(QUARANTINE_TABLE), "feed_id") == [
        (2,),
        (6,),
    ]


def test_fractional_values_and_nested_dates_from_feed_are_queryable(
    spark, small_with, output_dir
):
    dates = {"created_at": {"$date": "2018-05-01T10:00:00Z"}}
    feed = add_feed_ids(
        (
            1,
            "product_catalog",
            document(product_id="p", dimensions={"length_cm": 12.5}),
        ),
        (
            1,
            "review_documents",
            document(review_id="r", order_id="o", review_score=1, dates=dates),
        ),
    )
    streams.stream_document_sync(
        spark, small_with(document_feed=feed), output_dir, batches=1
    )
    assert (
        documents.find_documents(
            spark, output_dir, where="dimensions.length_cm = 12.5"
        ).count()
        == 1
    )
    created_at_filter = "dates.created_at = TIMESTAMP_NTZ '2018-05-01 10:00:00'"
    assert (
        documents.find_documents(
            spark, output_dir, collection="review_documents", where=created_at_filter
        ).count()
        == 1
    )


def test_fallback_snapshot_refreshes_only_when_input_changes(
    spark, small_dir, small_with, output_dir, reopen
):
    assert documents.top_customers(spark, small_dir, output_dir).count() == 4
    updated_dir = small_with(customers=[*SMALL_DATASET["customers"], ("c5", "u5")])
    for _ in range(2):
        assert (
            documents.top_customers(spark, updated_dir, output_dir).count(),
            reopen().release_no,
        ) == (5, 2)


def test_lookups_on_clustered_collections_skip_most_rows_after_upserts(
    spark, large_sample_dir, small_with, output_dir, reopen, small_files
):
    sync.cluster_document_collections(spark, large_sample_dir, output_dir)
    product_id = documents.catalog_by_category(spark, output_dir).first().product_id
    newer_timestamp = {"$date": "2020-01-01T00:00:00Z"}
    recategorized_doc = document(
        product_id=product_id,
        category={"translated_name": "new"},
        updated_at=newer_timestamp,
    )
    sync.upsert_catalog_documents(
        spark,
        small_with(
            document_feed=add_feed_ids((1, "product_catalog", recategorized_doc))
        ),
        output_dir,
    )
    assert collect_sorted_rows(
        documents.catalog_by_category(spark, output_dir, category="new"), "product_id"
    ) == [(product_id,)]
    assert (
        documents.catalog_by_category(spark, output_dir).first().product_id
        != product_id
    )

    lookups = {
        "product_catalog": documents.catalog_by_category(spark, output_dir),
        "seller_performance": documents.sellers_in_state(spark, output_dir, state="JU"),
        "review_documents": documents.low_score_reviews(spark, output_dir),
        "customer_profiles": documents.find_customer_profiles(spark, output_dir),
    }
    for name, result_df in lookups.items():
        assert (
            0
            < sum_scan_metric(result_df, "numOutputRows")
            < 0.3 * reopen().read(name).count()
        )
