"""Check that small change sets shuffle few rows. The IDs are synthetic."""

from marketyard.jobs.defaults import RUN_TIME
from marketyard.model.tables import ORDERS
from marketyard.operators import joins
from marketyard.operators.referential import delete_rows
from marketyard.plans.document_changes import prune_source_tables
from marketyard.plans.documents import customer_profiles
from tests.comparison import collect_sorted_rows
from tests.shuffles import NUM_ROWS, measure_shuffle_write, make_non_broadcast_tables


def test_incremental_document_rebuild_avoids_full_table_shuffle(spark):
    tables = make_non_broadcast_tables(spark)
    customer_keys_df = (
        tables["customers"].select("customer_id").filter("customer_id < '01'")
    )
    profiles_df = customer_profiles(
        prune_source_tables("customer_profiles", customer_keys_df, tables), RUN_TIME
    )
    assert measure_shuffle_write(profiles_df, "Records") < NUM_ROWS / 4
    assert collect_sorted_rows(profiles_df, "customer_id") == collect_sorted_rows(
        customer_keys_df
    )


def test_small_cascade_delete_avoids_shuffling_unaffected_items(spark):
    tables = make_non_broadcast_tables(spark)
    delete_keys_df = (
        tables["order_headers"]
        .filter("order_id < '01'")
        .selectExpr("order_id AS row_key")
    )
    items_df = delete_rows(tables, ORDERS, delete_keys_df, RUN_TIME)["order_items"]
    assert measure_shuffle_write(items_df, "Records") < NUM_ROWS / 4
    assert collect_sorted_rows(items_df) == collect_sorted_rows(
        tables["order_items"].filter("order_id >= '01'")
    )


def test_saturated_bloom_filter_does_not_change_join_results(spark, monkeypatch):
    monkeypatch.setattr(joins, "_SIEVE_WORDS", 1)
    df = spark.range(600).selectExpr("int(nullif(id % 300, 6)) AS key", "id")
    keys_df = spark.range(0, 600, 3).selectExpr("nullif(id % 300, 6) AS key")
    assert collect_sorted_rows(
        joins.matching(df, keys_df, "key")
    ) == collect_sorted_rows(df.join(keys_df, "key", "left_semi"))
    assert collect_sorted_rows(
        joins.anti_join(df, keys_df, "key")
    ) == collect_sorted_rows(df.join(keys_df, "key", "left_anti"))
