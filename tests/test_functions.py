import json
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from marketyard.functions.csv_text import split_record
from marketyard.functions.json_text import json_kind
from marketyard.functions.places import haversine_km, trigrams
from marketyard.functions.times import seconds_between, format_timestamp
from marketyard.functions.values import parse_as
from marketyard.operators.attributes import (
    filter_by_array_elements,
    filter_by_json_fields,
)
from tests.comparison import collect_sorted_rows
from tests.marketplaces import JSON_TEXTS


def evaluate(spark, texts, expression):
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return dict(df.select("text", expression).collect())


@pytest.mark.parametrize(
    ("data_type", "fitting", "unfit"),
    [
        (
            "int",
            {"007": 7, "-2147483648": -(2**31)},
            ["2147483648", "+1", " 1", "1\n", "1.0", "١", "-"],
        ),
        (
            "decimal(12,2)",
            {
                "1.005": Decimal("1.01"),
                "-1.005": Decimal("-1.01"),
                "0" * 50 + "1." + "4" * 50: Decimal("1.44"),
            },
            ["9999999999.995", "9" * 50, "1e2", ".5", "5.", "1,5"],
        ),
        (
            "timestamp_ntz",
            {
                "2020-02-29": datetime(2020, 2, 29),
                "2018-11-04 00:30:00": datetime(2018, 11, 4, 0, 30),
            },
            [
                "2019-02-29",
                "0000-01-01",
                "2019-3-1",
                "2019-03-01 24:00:00",
                "2019-03-01 23:59:60",
                "now",
            ],
        ),
    ],
)
def test_parse_as_requires_exact_format(spark, data_type, fitting, unfit):
    expected = fitting | dict.fromkeys(unfit)
    assert evaluate(spark, expected, parse_as(F.col("text"), data_type)) == expected


def test_split_record_returns_null_for_malformed_csv(spark):
    # Synthetic records; the last seven are intentionally malformed.
    expected = {
        'a,"b,\n""c""",\\': ["a", 'b,\n"c"', "\\"],
        '"NA",, NA': [None, None, " NA"],
        '"' + '""x' * 100_000 + '",,': ['"x' * 100_000, None, None],
        **dict.fromkeys(
            ["", "a,b", "a,b,c,", 'a,b,"c', 'a,b"b,c', 'a,"b" ,c', 'a,b,"c"\n']
        ),
    }
    assert evaluate(spark, expected, split_record(F.col("text"), 3)) == expected


def test_json_kind_matches_strict_parser(spark):
    kind_by_type = {
        dict: "object",
        list: "array",
        str: "string",
        bool: "boolean",
        type(None): "null",
    }

    def get_expected_kind(text):
        try:
            return kind_by_type.get(
                type(json.loads(text, parse_constant=int)), "number"
            )
        except ValueError:
            return "invalid"

    # Synthetic inputs: each sample truncated at every length, and extended with each kind of trailing content.
    texts = {text[:end] for text in JSON_TEXTS for end in range(len(text) + 1)}
    texts |= {
        text + suffix
        for text in JSON_TEXTS
        for suffix in ("]", "}", ",1", ',"a":1', "]//", " 1", '"', "\x00")
    }
    assert evaluate(spark, texts, json_kind(spark, "text")) == {
        text: get_expected_kind(text) for text in texts
    }


@pytest.mark.parametrize(
    ("value", "matching"),
    [
        ("12", ['"12"']),
        (12, ["1.2e1", "12", "12.0"]),
        (True, ["true"]),
        ("true", ['"true"']),
        (None, ["null"]),
    ],
)
def test_json_field_filter_matches_type_and_value(spark, value, matching):
    literals = [
        '"12"',
        "12",
        "12.0",
        "1.2e1",
        "[12]",
        "true",
        '"true"',
        "null",
        '"null"',
    ]
    df = spark.createDataFrame(
        [(literal, f'{{"a.b":{literal}}}') for literal in literals],
        "value string, text string",
    )
    assert collect_sorted_rows(
        filter_by_json_fields(df, "text", {"a.b": value}), "value"
    ) == [(literal,) for literal in matching]


def test_array_filter_matches_any_or_all_elements(spark):
    rows = [(1, ["a", None]), (2, ["b", "a", "a"]), (3, []), (4, None)]
    df = spark.createDataFrame(rows, "id int, urls array<string>")
    assert collect_sorted_rows(
        filter_by_array_elements(df, "urls", ["a", "b", "b"]), "id", "matched"
    ) == [(1, 1), (2, 2)]
    assert collect_sorted_rows(
        filter_by_array_elements(df, "urls", ["a", "b"], require_all=True), "id"
    ) == [(2,)]


def test_timestamp_functions_ignore_daylight_saving(spark):
    df = spark.sql(
        "SELECT TIMESTAMP_NTZ '2018-11-04 00:30:00.5' AS a, TIMESTAMP_NTZ '2018-11-04 02:30:00' AS b"
    )
    result = df.select(format_timestamp(F.col("a")), seconds_between("a", "b")).first()
    assert result == ("2018-11-04 00:30:00", Decimal("7199.5"))


def test_trigrams_use_unicode_code_points(spark):
    expected = {"aaaa": ["  a", " aa", "aaa", "aa "], "😀": ["  😀", " 😀 "]}
    assert evaluate(spark, expected, trigrams("text")) == expected


def test_great_circle_distances(spark):
    point_pairs = [
        (0.0, 0.0, 0.0, 180.0),
        (0.0, 179.5, 0.0, -179.5),
        (-23.1, -46.7, -23.1, -46.7),
        (None, 0.0, 0.0, 0.0),
    ]
    df = spark.createDataFrame(point_pairs, "a double, b double, c double, d double")
    distances = [km for (km,) in df.select(haversine_km("a", "b", "c", "d")).collect()]
    assert distances == [pytest.approx(20015.087), pytest.approx(111.19493), 0.0, None]
