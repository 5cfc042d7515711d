"""Tool call linking and validation tests. All calls and results are synthetic."""

import json
import random

from pyspark.sql import functions as F

from marketyard.llm import tool_calls
from marketyard.llm.json_schema import find_schema_violations
from marketyard.llm.tool_calls import compute_dependency_depths, link_tool_calls
from tests.comparison import collect_sorted_rows

CALLS_SCHEMA = "conv_id long, turn long, call_id string, tool string, arguments string, depends_on array<string>"
RESULTS_SCHEMA = "conv_id long, turn long, call_id string, content string"
ARGUMENTS_SCHEMA = {
    "type": "object",
    "required": ["city"],
    "additionalProperties": False,
    "properties": {
        "city": {"type": "string", "minLength": 1},
        "days": {"type": ["integer", "null"], "minimum": 1, "exclusiveMaximum": 8},
        "stops": {
            "type": "array",
            "maxItems": 2,
            "items": {
                "required": ["by"],
                "properties": {"by": {"enum": ["bus", 7]}},
                "additionalProperties": {"const": 1},
            },
        },
    },
}
EXPECTED_VIOLATIONS = {
    '{"city": "Lyon", "days": 2.0, "stops": [{"by": 7, "n": 1}]}': [],
    '{"city": "Lyon", "days": null}': [],
    '{"city": "", "days": 8}': ["$.city: minLength", "$.days: exclusiveMaximum"],
    '{"city": 5, "days": "0"}': ["$.city: type", "$.days: type"],
    '{"days": 0.5, "x": 1}': [
        "$.city: required",
        "$.days: minimum",
        "$.days: type",
        "$.x: additionalProperties",
    ],
    '{"city": "a", "stops": [{"by": "7"}, {"n": 2}, 3]}': [
        "$.stops: maxItems",
        "$.stops[0].by: enum",
        "$.stops[1].by: required",
        "$.stops[1].n: const",
    ],
    "[]": ["$: type"],
    "null": ["$: type"],
}
RECURSIVE_SCHEMA = {
    "properties": {"size": {"type": "integer"}, "parts": {"items": {"$ref": "#"}}}
}
NULLABLE_SCHEMA = {
    "anyOf": [{"$ref": "#/$defs/a~1b"}, {"type": "null"}],
    "$defs": {"a/b": {"required": ["x"]}},
}
ONE_OF_SCHEMA = {
    "oneOf": [{"type": "string", "pattern": "^[A-Z]{2}$"}, {"type": "integer"}]
}
TUPLE_SCHEMA = {"prefixItems": [{"type": "string"}, {"type": "number"}], "items": False}
COMPOSED_SCHEMA_CASES = [
    (
        RECURSIVE_SCHEMA,
        {"parts": [{"parts": [{"parts": [{"size": "1"}]}]}]},
        ["$.parts[0].parts[0].parts[0].size: type"],
    ),
    (RECURSIVE_SCHEMA, {"size": 1, "parts": [{"parts": []}]}, []),
    (NULLABLE_SCHEMA, None, []),
    (NULLABLE_SCHEMA, {"x": 1}, []),
    (NULLABLE_SCHEMA, {}, ["$.x: required"]),
    (ONE_OF_SCHEMA, "SP", []),
    (ONE_OF_SCHEMA, "sp", ["$: pattern"]),
    (ONE_OF_SCHEMA, 1.5, ["$: oneOf"]),
    (TUPLE_SCHEMA, ["a", 1], []),
    (TUPLE_SCHEMA, [1, 1, 1], ["$: items", "$[0]: type"]),
    (
        {"allOf": [{"minimum": 2}, {"allOf": [{"maximum": 0}, {"minimum": 3}]}]},
        1,
        ["$: maximum", "$: minimum"],
    ),
    ({"allOf": [{"$ref": "#"}, {"$ref": "#"}], "type": "string"}, [[1]], ["$: type"]),
    ({"uniqueItems": True}, [{"a": 1, "b": 2}, {"b": 2, "a": 1.0}], ["$: uniqueItems"]),
    ({"uniqueItems": True, "pattern": "x"}, [1, "1", None], []),
    (
        {"maxProperties": 1, "properties": {"a": False}},
        {"a": 1, "b": 2},
        ["$.a: properties", "$: maxProperties"],
    ),
    ({"minProperties": 1}, {}, ["$: minProperties"]),
    ({"anyOf": [{"minimum": 5}, {"maximum": 0}]}, 3, ["$: anyOf unchecked"]),
    (
        {"$ref": "other.json#/a", "not": {}},
        3,
        ["$: $ref unchecked", "$: not unchecked"],
    ),
    (
        {"patternProperties": {"^a": {}}, "additionalProperties": False},
        {"ab": 1},
        ["$: patternProperties unchecked"],
    ),
]


def link(spark, calls, results):
    tools = [("weather", json.dumps(ARGUMENTS_SCHEMA))] * 2 + [
        ("free", "{}"),
        ("even", '{"multipleOf": 2}'),
        (None, None),
    ]
    return link_tool_calls(
        spark.createDataFrame(calls, CALLS_SCHEMA)
        .coalesce(2)
        .withColumn("link", F.lit(1)),
        spark.createDataFrame(results, RESULTS_SCHEMA)
        .coalesce(2)
        .withColumn("tool", F.lit("other")),
        spark.createDataFrame(tools, "tool string, parameters string").coalesce(1),
    )


def collect_dependency_depths(spark, dependencies):
    return dict(
        compute_dependency_depths(
            spark.createDataFrame(
                list(dependencies.items()), "node long, needs array<long>"
            )
        ).collect()
    )


def test_validates_schema_keywords_at_any_depth(spark):
    df = spark.createDataFrame([(text,) for text in EXPECTED_VIOLATIONS], "text string")
    violations = find_schema_violations(
        F.parse_json("text"), F.parse_json(F.lit(json.dumps(ARGUMENTS_SCHEMA)))
    )
    assert dict(df.select("text", violations).collect()) == EXPECTED_VIOLATIONS


def test_resolves_refs_and_unions_and_reports_unsupported_keywords(spark):
    cases = [
        (case_id, json.dumps(schema), json.dumps(value))
        for case_id, (schema, value, _) in enumerate(COMPOSED_SCHEMA_CASES)
    ]
    df = spark.createDataFrame(cases, "number long, schema string, text string")
    violations_df = df.select(
        "number", find_schema_violations(F.parse_json("text"), F.parse_json("schema"))
    )
    assert dict(violations_df.collect()) == {
        case_id: expected
        for case_id, (_, _, expected) in enumerate(COMPOSED_SCHEMA_CASES)
    }


def test_unsupported_keyword_marks_arguments_as_unchecked(spark):
    linked_df = link(spark, [(1, 0, "a", "even", "3", [])], [(1, 1, "a", "done")])
    assert collect_sorted_rows(linked_df, "problems", "violations") == [
        ("unchecked_arguments", "$: multipleOf unchecked")
    ]


def test_calls_are_linked_ordered_validated_and_serialized(spark):
    long_text = json.dumps({"note": "x" * 500_000})
    calls = [
        (
            1,
            0,
            "b",
            "weather",
            '{ "days": 2.50, "city": "K\\u00f6ln" }',
            ["c", "a", None, "a"],
        ),
        *[(1, 1, "a", "free", long_text, None)] * 2,
        (1, 1, "c", "free", "{}", []),
        (2, 0, "a", "free", "{}", ["b"]),
        (2, 1, "b", "free", "{}", ["a"]),
        (2, 2, "c", "free", "{}", ["b"]),
        (2, 3, "d", "lost", "{} and", ["nowhere"]),
        (2, None, "d", "free", "{}", []),
        (None, None, None, None, None, None),
        (None, 4, "a", "free", "", []),
    ]
    results = [
        (1, 2, "b", '{"z": [1, {"y": 0, "x": null}], "a": true}'),
        (1, 2, "a", None),
        (1, 0, "c", "early"),
    ]
    results += [
        (1, 1, "c", "again"),
        (1, 9, "z", ""),
        (2, 5, "d", 'it\'s "plain"'),
        (None, 5, "a", "1"),
        (None,) * 4,
    ]
    rows = link(spark, calls, results).collect()
    assert sorted(
        (
            (row.conv_id or 0, row.position, row.call_id, row.depth, row.problems)
            for row in rows
        )
    ) == [
        (0, 0, "a", 0, "malformed_arguments"),
        (0, 1, None, 0, "missing_id,missing_result,unknown_tool,malformed_arguments"),
        (0, 2, None, None, "missing_id,missing_call"),
        (1, 0, "a", 0, ""),
        (1, 1, "c", 0, "conflicting_results,result_before_call"),
        (1, 2, "b", 1, "invalid_arguments"),
        (1, 3, "z", None, "missing_call"),
        (
            2,
            0,
            "d",
            0,
            "conflicting_calls,unknown_dependency,unknown_tool,malformed_arguments",
        ),
        (2, 1, "a", None, "missing_result,cycle"),
        (2, 2, "b", None, "missing_result,cycle"),
        (2, 3, "c", None, "missing_result,cycle"),
    ]
    json_by_call = {(row.conv_id, row.call_id): row.canonical_json for row in rows}
    assert json_by_call[1, "b"] == (
        '{"arguments":{"city":"Köln","days":2.5},"depends_on":["a","c"],"id":"b","name":"weather",'
        '"result":{"a":true,"z":[1,{"x":null,"y":0}]}}'
    )
    assert json.loads(json_by_call[2, "d"])["arguments"] == "{} and"
    for text in json_by_call.values():
        assert text == json.dumps(
            json.loads(text), sort_keys=True, separators=(",", ":"), ensure_ascii=False
        )


def test_depths_match_reference_on_cyclic_graph(spark):
    rng = random.Random(1)
    node_groups = [range(start, start + 12) for start in range(0, 240, 12)]
    dependencies = {
        node: rng.sample(group, rng.randrange(3))
        for group in node_groups
        for node in group
    }
    expected = {}
    while ready := [
        node
        for node in dependencies.keys() - expected.keys()
        if expected.keys() >= set(dependencies[node])
    ]:
        expected |= {
            node: max((expected[dep] + 1 for dep in dependencies[node]), default=0)
            for node in ready
        }
    assert collect_dependency_depths(spark, dependencies) == expected and len(
        expected
    ) < len(dependencies)


def test_long_chain_converges_in_few_iterations(spark, monkeypatch):
    iterations = []
    original_contract = tool_calls._contract
    monkeypatch.setattr(
        tool_calls,
        "_contract",
        lambda state: iterations.append(1) or original_contract(state),
    )
    chain = {node: [node - 1] * (node > 0) for node in range(100)}
    assert collect_dependency_depths(spark, chain) == {node: node for node in chain}
    assert len(iterations) <= 7


def test_empty_input_returns_no_rows(spark):
    assert collect_sorted_rows(link(spark, [], [])) == []
