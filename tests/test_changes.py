"""Tests for the tables written by the file ingestion and change jobs, and for their behavior on rerun."""

from decimal import Decimal

import pytest

from marketyard.jobs import changes, constraints, ingestion, loading
from marketyard.jobs.defaults import EXTRACT_TIME, RUN_TIME
from marketyard.jobs.sql import get_expected_sql
from marketyard.model.tables import ORDERS, RELATIONS, SELLERS, TABLES
from marketyard.operators.referential import rekey_rows
from marketyard.operators.rows import with_audit_columns
from marketyard.sources.core_tables import GEOLOCATION_CLEAN, insert_rows
from tests.comparison import assert_matches_sql, collect_sorted_rows
from tests.marketplaces import SMALL_DATASET, make_change, make_csv_feed

WRITING_JOBS = (
    ingestion.merge_order_files,
    ingestion.load_payment_files_all_or_nothing,
    changes.apply_order_updates,
    changes.apply_product_updates,
    changes.delete_orders_cascade,
    changes.delete_parents_restrict,
    changes.delete_categories_set_null,
    changes.rekey_products_cascade,
)


@pytest.fixture
def run_twice(spark, odd_dir, output_dir, reopen):
    """Provide a function that runs a job twice, asserts it is idempotent, and returns the warehouse."""

    def run(job):
        snapshots = []
        for _ in range(2):
            job(spark, odd_dir, output_dir)
            warehouse = reopen()
            snapshots.append(
                {
                    name: collect_sorted_rows(warehouse.read(name))
                    for name in TABLES
                    if name in warehouse
                }
            )
        assert snapshots[0] and snapshots[0] == snapshots[1]
        return warehouse

    return run


def test_payment_files_load_atomically_and_only_once(run_twice):
    warehouse = run_twice(ingestion.load_payment_files_all_or_nothing)
    new_payments_df = warehouse.read("order_payments").filter("order_id = 'o4'")
    assert collect_sorted_rows(
        new_payments_df, "payment_sequential", "payment_value"
    ) == [(1, Decimal("10.01")), (2, 0), (4, 1)]
    assert collect_sorted_rows(
        warehouse.read("payment_refusals"), "file_name", "line_no", "fault"
    ) == [
        ("again.csv", 3, "duplicate"),
        ("again.csv", 4, "duplicate"),
        ("bad.csv", 2, "negative"),
        ("bad.csv", 3, "type"),
        ("bad.csv", 4, "missing"),
        ("bad.csv", 5, "orphan"),
        ("bad.csv", 6, "malformed"),
        ("shadowed.csv", 2, "duplicate"),
    ]


def test_order_merge_preserves_lifecycle_on_update_and_defaults_to_empty_on_insert(
    run_twice,
):
    warehouse = run_twice(ingestion.merge_order_files)
    merged_df = warehouse.read("order_headers").filter("order_id IN ('n1', 'o1')")
    assert collect_sorted_rows(
        merged_df, "order_id", "order_status", "lifecycle", "created_at"
    ) == [
        ("n1", "b", "[]", RUN_TIME),
        ("o1", "shipped", None, EXTRACT_TIME),
    ]
    reason_counts_df = warehouse.read("order_quarantine").groupBy("reason").count()
    assert dict(collect_sorted_rows(reason_counts_df)) == {
        "malformed": 1,
        "missing": 3,
        "orphan": 1,
        "type": 2,
    }


def test_rejected_updates_are_stored_with_reason(run_twice):
    rejected_df = run_twice(changes.apply_order_updates).read(
        "order_headers_rejected_updates"
    )
    expected = {
        4: "missing",
        6: "type",
        7: "column",
        8: "column",
        10: "type",
        12: "unknown_row",
    }
    assert dict(collect_sorted_rows(rejected_df, "change_id", "reason")) == expected


def test_cascade_delete_preserves_existing_orphans(run_twice):
    warehouse = run_twice(changes.delete_orders_cascade)
    for name in ("order_items", "order_payments", "order_reviews"):
        assert collect_sorted_rows(
            warehouse.read(name).filter("order_id IN ('o2', 'ghost')"), "order_id"
        ) == [("ghost",)]


def test_referenced_row_blocks_entire_delete_statement(run_twice):
    warehouse = run_twice(changes.delete_parents_restrict)
    remaining_df = warehouse.read("customers").filter(
        "customer_id IN ('c1', 'c4', 'C1')"
    )
    assert collect_sorted_rows(remaining_df, "customer_id") == [("c1",), ("c4",)]
    assert warehouse.read("sellers").filter("seller_id = 's6'").isEmpty()
    assert collect_sorted_rows(
        warehouse.read("blocked_deletes"), "row_key", "statement_id"
    ) == [("c1", 100), ("p1", 26)]


def test_category_delete_keeps_products_and_nulls_foreign_key(run_twice):
    warehouse = run_twice(changes.delete_categories_set_null)
    category_filter = "product_category_name = 'moda'"
    assert warehouse.read("category_translation").filter(category_filter).isEmpty()
    assert collect_sorted_rows(
        warehouse.read("products").filter(category_filter), "product_id", "category_sk"
    ) == [("p5", None)]


def test_key_changes_are_validated_only_once(run_twice):
    warehouse = run_twice(changes.rekey_products_cascade)
    expected = {"p2": "taken", "p3": "contested", "p4": "contested", "p5": "missing"}
    assert collect_sorted_rows(
        warehouse.read("refused_rekeys"), "row_key", "reason"
    ) == list(expected.items())
    rekeyed_df = warehouse.read("products").filter("previous_product_id IS NOT NULL")
    assert collect_sorted_rows(rekeyed_df, "previous_product_id", "product_id") == [
        ("p1", "q1")
    ]


def test_surrogate_key_changes_cascade(spark):
    df = with_audit_columns(spark.range(1, 3).toDF("order_sk"), EXTRACT_TIME)
    key_mapping_df = spark.sql("SELECT 2L AS row_key, 20L AS new_value")
    updated_tables = rekey_rows(
        dict.fromkeys(TABLES, df), ORDERS, key_mapping_df, RUN_TIME, column="order_sk"
    )
    assert sorted(updated_tables) == [
        "order_headers",
        "order_items",
        "order_payments",
        "order_reviews",
    ]
    assert collect_sorted_rows(updated_tables["order_reviews"]) == [
        (1, EXTRACT_TIME, EXTRACT_TIME, None),
        (20, EXTRACT_TIME, RUN_TIME, 2),
    ]


def test_malformed_reviews_are_stored_as_raw_text(spark, odd_dir, output_dir, reopen):
    ingestion.read_review_files(spark, odd_dir, output_dir)
    malformed_rows = collect_sorted_rows(
        reopen().read("malformed_reviews"), "file_name", "line_no", "record_text"
    )
    assert len(malformed_rows) == 4 and malformed_rows[-1] == (
        "r.csv",
        8,
        'r7,o1,1,"open,c,,',
    )


def test_surrogate_key_of_deleted_row_is_not_reused(spark, reopen):
    def insert_seller(seller_id):
        seller_df = spark.createDataFrame(
            [(seller_id, None, None, None)], SELLERS.schema
        )
        with reopen().release() as release:
            insert_rows(release, {}, SELLERS, seller_df, RUN_TIME)

    existing_df = spark.createDataFrame(
        [(7, "a", None, None, None)], f"seller_sk bigint, {SELLERS.schema}"
    )
    reopen().publish("sellers", with_audit_columns(existing_df, EXTRACT_TIME))
    insert_seller("b")
    reopen().publish("sellers", reopen().read("sellers").filter("seller_id != 'b'"))
    insert_seller("c")
    assert collect_sorted_rows(reopen().read("sellers"), "seller_id", "seller_sk") == [
        ("a", 7),
        ("c", 9),
    ]


def test_running_all_jobs_in_sequence_preserves_core_table_integrity(
    spark, odd_dir, output_dir, reopen
):
    for job in (loading.load_core_with_quarantine, *WRITING_JOBS):
        job(spark, odd_dir, output_dir)
    warehouse = reopen()
    for name, table in TABLES.items():
        keys = [
            key
            for (key,) in collect_sorted_rows(
                warehouse.read(
                    GEOLOCATION_CLEAN.name if name == "geolocation" else name
                ),
                table.surrogate,
            )
        ]
        assert None not in keys and len(set(keys)) == len(keys)
    for relation in RELATIONS:
        key_columns = (relation.column, relation.parent.surrogate)
        parent_keys = dict(
            collect_sorted_rows(warehouse.read(relation.parent.name), *key_columns)
        )
        assert all(
            parent_keys.get(natural_key) == key
            for natural_key, key in collect_sorted_rows(
                warehouse.read(relation.child.name), *key_columns
            )
        )
    assert (
        constraints.check_foreign_keys(spark, output_dir)
        .filter("table_name != 'products'")
        .isEmpty()
    )
    assert constraints.check_required_values(spark, output_dir).isEmpty()
    assert ("n1",) in collect_sorted_rows(warehouse.read("order_headers"), "order_id")


def test_replayed_update_does_not_overwrite_later_merge(spark, small_with, output_dir):
    initial_changes = [
        make_change(
            1, "order_headers", "update", "o4", "order_status", "approved", day=2
        )
    ]
    data_dir = small_with(
        row_changes=initial_changes,
        csv_records=make_csv_feed(
            ("order_headers", "o.csv", "2019-03-20", ["o4,c2,delivered,2018-02-20,,,,"])
        ),
    )
    changes.apply_order_updates(spark, data_dir, output_dir)
    ingestion.merge_order_files(spark, data_dir, output_dir)
    late_data_dir = small_with(
        row_changes=[
            *initial_changes,
            make_change(
                2, "order_headers", "update", "o4", "order_status", "created", day=1
            ),
        ]
    )
    order = (
        changes.apply_order_updates(spark, late_data_dir, output_dir)
        .filter("order_id = 'o4'")
        .first()
    )
    assert (order.order_status, order.updated_at) == ("delivered", RUN_TIME)


def test_incremental_payment_load_matches_single_run(
    spark, small_with, output_dir, reopen
):
    records = make_csv_feed(
        (
            "order_payments",
            "refused.csv",
            "2019-03-01",
            ["o4,3,card,1,5", "o4,9,card,1,-5"],
        ),
        (
            "order_payments",
            "grows.csv",
            "2019-03-01",
            ["o4,4,card,1,5", "o4,5,card,1,5"],
        ),
        (
            "order_payments",
            "spoiled.csv",
            "2019-03-01",
            ["o4,6,card,1,5", "ghost,1,card,1,5"],
        ),
        ("order_payments", "repeats.csv", "2019-03-02", ["o4,3,card,1,5"]),
    )
    first_batch_max_line = {
        "refused.csv": 3,
        "grows.csv": 2,
        "spoiled.csv": 2,
        "repeats.csv": 0,
    }
    first_batch = [
        record for record in records if record[3] <= first_batch_max_line[record[2]]
    ]
    for batch in (
        first_batch,
        [record for record in records if record not in first_batch],
    ):
        outcomes_df = ingestion.load_payment_files_all_or_nothing(
            spark, small_with(csv_records=batch), output_dir
        )
    single_run_dir = small_with(csv_records=records)
    assert_matches_sql(
        outcomes_df.toArrow(),
        get_expected_sql("load_payment_files_all_or_nothing"),
        single_run_dir,
    )
    assert collect_sorted_rows(
        reopen().read("order_payments").filter("order_id = 'o4'"), "payment_sequential"
    ) == [(4,), (5,)]


def test_file_merge_is_idempotent_and_retries_orphans_when_parents_arrive(
    spark, small_with, output_dir, reopen
):
    files = [
        (
            "order_items",
            "i.csv",
            "2019-03-02",
            ["n1,1,p1,s1,,5,1", "o2,01,p2,s2,,60,5", "o3,1,p1,s1,,-1,0"],
        ),
        ("order_headers", "o.csv", "2019-03-05", ["n1,c9,created,2019-03-01,,,,"]),
        (
            "customers",
            "c.csv",
            "2019-03-09",
            ["c9,u9,100,santos,SP", "c8,u8,4000000000,santos,SP"],
        ),
        ("order_items", "stale.csv", "2019-03-01", ["o2,1,p2,s2,,55,5"]),
    ]
    items = [
        *SMALL_DATASET["order_items"],
        SMALL_DATASET["order_items"][2],
        ("n1", 2, "p1", "s1", None, 7, 0),
    ]

    def load_files(num_files):
        data_dir = small_with(
            order_items=items, csv_records=make_csv_feed(*files[:num_files])
        )
        outcomes = (
            ingestion.load_delivered_files(spark, data_dir, output_dir)
            .orderBy("record_id")
            .collect()
        )
        return [row.outcome for row in outcomes], {
            name: collect_sorted_rows(reopen().read(name)) for name in reopen().names
        }

    assert load_files(2)[0] == ["orphan", "updated", "invalid", "orphan"]
    initial_keys = set(
        collect_sorted_rows(
            reopen().read("order_items"), "order_id", "order_item_id", "order_item_sk"
        )
    )
    outcomes, tables = load_files(4)
    assert outcomes == [
        "inserted",
        "updated",
        "invalid",
        "inserted",
        "inserted",
        "type",
        "superseded",
    ]
    assert load_files(4) == (outcomes, tables)

    items_df = reopen().read("order_items")
    assert initial_keys < set(
        collect_sorted_rows(items_df, "order_id", "order_item_id", "order_item_sk")
    )
    assert collect_sorted_rows(
        items_df.filter("order_id IN ('n1', 'o2')"),
        "order_sk",
        "int(price)",
        "created_at",
        "updated_at",
    ) == [
        (2, 60, EXTRACT_TIME, RUN_TIME),
        (6, 5, RUN_TIME, RUN_TIME),
        (6, 7, EXTRACT_TIME, EXTRACT_TIME),
    ]
    assert collect_sorted_rows(
        reopen().read("order_headers").filter("order_id = 'n1'"),
        "customer_sk",
        "lifecycle",
    ) == [(5, "[]")]
    quarantined = collect_sorted_rows(
        reopen().read(ingestion.RECORD_QUARANTINE_TABLE),
        "file_name",
        "line_no",
        "outcome",
    )
    assert quarantined == [("c.csv", 3, "type"), ("i.csv", 4, "invalid")]
