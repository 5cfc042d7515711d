"""Test ID packing and unpacking. All IDs are synthetic."""

from marketyard.operators.ids import pack_ids, get_packed_sort_keys, unpack_ids

HEX_ID = "0123456789abcdef" * 2
IDS = [
    HEX_ID,
    HEX_ID.upper(),
    HEX_ID + "\n",
    HEX_ID + "0",
    HEX_ID[1:],
    HEX_ID[:16],
    "0" * 32,
    "f" * 32,
    "\0" * 16,
    "",
    "é",
    "o1",
]


def test_packed_ids_round_trip_and_preserve_string_order(spark):
    packed_df = pack_ids(
        spark.createDataFrame(
            [(order_id,) for order_id in [*IDS, None]], "order_id string"
        )
    ).distinct()
    sorted_df = unpack_ids(
        packed_df.orderBy(*get_packed_sort_keys(packed_df, ["order_id"]))
    )
    assert [row.order_id for row in sorted_df.collect()] == [None, *sorted(IDS)]
