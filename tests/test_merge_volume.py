"""Check that upserting a small batch shuffles few existing rows. All IDs are synthetic."""

from marketyard.jobs.defaults import RUN_TIME
from marketyard.model.tables import CUSTOMERS
from marketyard.sources import core_tables
from marketyard.sources.warehouse import Warehouse
from tests.comparison import collect_sorted_rows
from tests.shuffles import NUM_ROWS, measure_shuffle_write, make_non_broadcast_tables


def test_small_upsert_does_not_shuffle_target_table(spark, output_dir, monkeypatch):
    tables = make_non_broadcast_tables(spark)
    written_tables = {}
    monkeypatch.setattr(
        core_tables,
        "replace_tables",
        lambda release, changed: written_tables.update(changed),
    )
    updates_df = tables["customers"].filter("customer_id < '01'")
    with Warehouse(updates_df.sparkSession, output_dir).release() as release:
        core_tables.upsert_rows(release, tables, CUSTOMERS, updates_df, RUN_TIME)
    merged_df = written_tables["customers"]
    assert measure_shuffle_write(merged_df, "Records") < NUM_ROWS / 4
    assert collect_sorted_rows(merged_df, "customer_id") == collect_sorted_rows(
        tables["customers"], "customer_id"
    )
    assert collect_sorted_rows(
        merged_df.filter("updated_at > created_at"), "customer_id"
    ) == collect_sorted_rows(updates_df, "customer_id")
