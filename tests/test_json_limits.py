"""Test that valid JSON exceeding Spark's parser limits is distinguished from malformed JSON. All data is synthetic."""

from marketyard.functions.json_text import json_kind
from marketyard.jobs import constraints, sync
from tests.comparison import collect_sorted_rows
from tests.marketplaces import JSON_TEXTS, add_feed_ids

LONG_NUMBER = "1" * 1001
OVER_LIMIT_JSON = [
    f'{{"a": {LONG_NUMBER}}}',
    f'{{"{"k" * 60_000}": null}}',
    '{"a":' + "[" * 1200 + "]" * 1200 + "}",
]
MALFORMED_JSON = [text[:-1] for text in OVER_LIMIT_JSON] + [
    OVER_LIMIT_JSON[0] + " x",
    OVER_LIMIT_JSON[2].replace("[]", "[}"),
]


def test_over_limit_number_does_not_affect_json_validity(spark):
    rows = [(text, f'[{LONG_NUMBER}, {{"a": {text}}}]') for text in JSON_TEXTS]
    df = spark.createDataFrame(rows, "alone string, beside string")
    invalid_flags_df = df.select(
        "alone", *(json_kind(spark, name) == "invalid" for name in df.columns)
    )
    assert [
        text
        for text, standalone_invalid, nested_invalid in invalid_flags_df.collect()
        if standalone_invalid != nested_invalid
    ] == []


def test_json_kind_check_flags_only_malformed_or_non_object_specifications(
    spark, small_with
):
    products = [
        (f"p{index}", *[None] * 8, text)
        for index, text in enumerate([*OVER_LIMIT_JSON, LONG_NUMBER, *MALFORMED_JSON])
    ]
    violations_df = constraints.check_json_kinds(spark, small_with(products=products))
    assert collect_sorted_rows(violations_df, "row_key", "found_kind") == [
        ("p3", "number"),
        *((f"p{n}", "invalid") for n in range(4, 9)),
    ]


def test_documents_exceeding_parser_limits_are_reported_as_over_limit(
    spark, small_with
):
    feed = add_feed_ids(
        *((1, "product_catalog", text) for text in OVER_LIMIT_JSON + MALFORMED_JSON)
    )
    problems = (
        sync.validate_documents(spark, small_with(document_feed=feed))
        .orderBy("feed_id")
        .collect()
    )
    assert [row.problem for row in problems] == ["over_limit"] * 3 + ["not_object"] * 5
