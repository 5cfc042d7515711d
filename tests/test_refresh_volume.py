"""Check that a mart refresh shuffles packed IDs rather than string IDs. All IDs are synthetic."""

import pytest

from marketyard.plans.marts import MARTS
from tests.shuffles import NUM_ROWS, measure_shuffle_write, make_non_broadcast_tables


@pytest.mark.parametrize("name", ["customer_segments", "geo_sales_summary"])
def test_mart_shuffles_fewer_bytes_per_row_than_one_string_id(spark, name):
    mart_df = MARTS[name].build(make_non_broadcast_tables(spark))
    length_prefixed_id_bytes = 32 + 4
    assert measure_shuffle_write(
        mart_df, "Bytes"
    ) < length_prefixed_id_bytes * measure_shuffle_write(mart_df, "Records")


def test_packed_ids_shuffle_fewer_bytes_than_string_ids(spark, monkeypatch):
    tables = make_non_broadcast_tables(spark)
    packed_shuffle_bytes = measure_shuffle_write(
        MARTS["geo_sales_summary"].build(tables), "Bytes"
    )
    monkeypatch.setattr(
        "marketyard.plans.marts.packed_tables",
        lambda tables, *names: tables,
        raising=False,
    )
    assert packed_shuffle_bytes < 0.9 * measure_shuffle_write(
        MARTS["geo_sales_summary"].build(tables), "Bytes"
    )
