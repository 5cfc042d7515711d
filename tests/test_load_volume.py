"""Test that the load minimises shuffle volume. All IDs are synthetic."""

from marketyard.jobs.defaults import RUN_TIME
from marketyard.jobs.operations import run_load_to_dashboard
from marketyard.jobs.sync import build_documents
from marketyard.model.documents import COLLECTIONS
from marketyard.model.tables import PAYMENTS
from marketyard.operators.keys import resolve_foreign_keys
from marketyard.operators.rows import with_labels, repeat_rows
from marketyard.plans.geography import clean_geolocation
from marketyard.plans.marts import MARTS
from marketyard.sources.document_store import to_collection_schema
from marketyard.sources.extract import open_tables
from tests.shuffles import NUM_ROWS, measure_shuffle_write, make_non_broadcast_tables


def test_resolve_foreign_keys_shuffles_fewer_bytes_than_string_ids(spark):
    tables = make_non_broadcast_tables(spark)
    parents = {"order_headers": with_labels(tables["order_headers"], order_sk=1)}
    assert (
        measure_shuffle_write(
            resolve_foreign_keys(tables["order_payments"], PAYMENTS, parents), "Bytes"
        )
        < 2 * NUM_ROWS * 32
    )


def test_repeat_rows_avoids_shuffle_for_small_counts(spark):
    repeated_df = repeat_rows(
        spark.range(100).selectExpr("id", "IF(id = 0, 500L, 2L) AS times"), "times"
    )
    assert (measure_shuffle_write(repeated_df, "Records"), repeated_df.count()) == (
        1,
        698,
    )


def test_surrogate_key_joins_match_natural_key_joins(
    spark, sample_dir, output_dir, reopen
):
    run_load_to_dashboard(spark, sample_dir, output_dir)
    core_tables = open_tables(spark, output_dir)
    warehouse = reopen()
    expected = {
        name: to_collection_schema(
            build_documents(core_tables, name, RUN_TIME), collection
        )
        for name, collection in COLLECTIONS.items()
    }
    expected |= {name: mart.build(core_tables) for name, mart in MARTS.items()}
    for name, expected_df in expected.items():
        assert sorted(map(repr, warehouse.read(name).collect())) == sorted(
            map(repr, expected_df.collect())
        ), name
    expected_geo_df = clean_geolocation(core_tables["geolocation"])
    actual_geo_df = warehouse.read("geolocation_clean").select(expected_geo_df.columns)
    assert sorted(map(repr, actual_geo_df.collect())) == sorted(
        map(repr, expected_geo_df.collect())
    )
