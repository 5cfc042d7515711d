"""Validate JSON against a JSON Schema in a single column expression. The schema is a column, so it can vary by row.

Supported keywords are `type`, `enum`, `const`, `pattern`, `required`, `properties`, `additionalProperties`, `items`,
`prefixItems`, `uniqueItems`, `allOf`, local `$ref`, and the bounds on numbers and on the sizes of strings, arrays and
objects. `anyOf` and `oneOf` are checked when the value's type determines the branch, as with optional fields.
Any other rule that applies to a value is reported as unchecked rather than silently ignored.
"""

import operator

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketyard.functions.json_text import as_map
from marketyard.llm.corpus import let

UNCHECKED_SUFFIX = " unchecked"

_KIND_BY_FIRST_CHARACTER = {
    "{": "object",
    "[": "array",
    '"': "string",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}
_BOUND_KEYWORDS = {
    "minimum": ("number", operator.lt),
    "maximum": ("number", operator.gt),
    "exclusiveMinimum": ("number", operator.le),
    "exclusiveMaximum": ("number", operator.ge),
    "minLength": ("string", operator.lt),
    "maxLength": ("string", operator.gt),
    "minItems": ("array", operator.lt),
    "maxItems": ("array", operator.gt),
    "minProperties": ("object", operator.lt),
    "maxProperties": ("object", operator.gt),
}
_UNION_KEYWORDS = ("anyOf", "oneOf")
_UNSUPPORTED_KEYWORDS = (
    "$dynamicRef additionalItems contains dependencies dependentRequired dependentSchemas if multipleOf not "
    "patternProperties propertyNames unevaluatedItems unevaluatedProperties"
).split()


def find_schema_violations(value: Column, schema: Column) -> Column:
    """Validate the variant `value` against the variant `schema` and return a sorted array of "path: keyword" errors.

    A rule that cannot be evaluated is reported as "path: keyword unchecked". The value is traversed breadth-first, as
    deep as the schema can reach. Patterns use Java regex syntax, and an invalid pattern raises an error.
    """

    def visit_level(state: Column, _: Column) -> Column:
        nodes = state["nodes"]
        violations = F.concat(
            state["found"],
            F.flatten(F.transform(nodes, lambda node: _node_violations(node, schema))),
        )
        next_nodes = F.flatten(
            F.transform(
                nodes,
                lambda node: _concat_non_null(
                    _child_nodes(node), _subschema_nodes(node, schema)
                ),
            )
        )
        return F.struct(
            F.filter(next_nodes, lambda node: node["rules"].isNotNull()).alias("nodes"),
            violations.alias("found"),
        )

    root = F.array(_make_node(F.lit("$"), value, schema))
    initial_state = F.struct(root.alias("nodes"), _empty_string_array().alias("found"))
    final_state = F.aggregate(
        F.sequence(F.lit(0), _max_traversal_depth(value, schema)),
        initial_state,
        visit_level,
    )
    return F.sort_array(F.array_distinct(final_state["found"]))


def _max_traversal_depth(value: Column, schema: Column) -> Column:
    """Return an upper bound on the traversal depth.

    Each nesting keyword is visited once, or once per level of the value if the schema contains references.
    """

    def depth_bound(schema_json: Column) -> Column:
        nesting_pattern = '"(properties|additionalProperties|items|prefixItems|allOf|anyOf|oneOf|[$]ref)":'
        # Spark does not parse JSON nested more than 1,000 levels deep.
        value_depth = F.least(
            F.regexp_count(F.to_json(value), F.lit(r"[\[{]")), F.lit(1000)
        )
        return F.regexp_count(schema_json, F.lit(nesting_pattern)) * F.when(
            schema_json.contains('"$ref":'), value_depth + 1
        ).otherwise(1)

    return let(F.to_json(schema), depth_bound)


def _make_node(
    path: Column, value: Column, schema: Column, visited_refs: Column | None = None
) -> Column:
    """Build a traversal node from a value and one of its schemas, tracking `visited_refs` to break reference cycles."""
    visited_refs = _empty_string_array() if visited_refs is None else visited_refs
    return F.struct(
        path.alias("path"),
        value.alias("value"),
        as_map(schema).alias("rules"),
        visited_refs.alias("followed"),
    )


def _empty_string_array() -> Column:
    return F.array().cast("array<string>")


def _try_cast_variant(value: Column, data_type: str) -> Column:
    return F.try_variant_get(value, "$", data_type)


def _array_elements(value: Column) -> Column:
    return _try_cast_variant(value, "array<variant>")


def _elements_as_json(value: Column) -> Column:
    return F.transform(_array_elements(value), lambda element: F.to_json(element))


def _concat_non_null(*arrays: Column) -> Column:
    """Concatenate the arrays, skipping any array that is null."""
    return F.flatten(F.array_compact(F.array(*arrays)))


def _kind(value_json: Column) -> Column:
    kinds = F.create_map(
        *(F.lit(part) for pair in _KIND_BY_FIRST_CHARACTER.items() for part in pair)
    )
    return F.coalesce(kinds[F.substring(value_json, 1, 1)], F.lit("number"))


def _matches_type(value: Column, kind: Column, rules: Column) -> Column:
    """Return whether the value matches the `type` keyword in `rules`, or null if no type is specified."""
    value_types = F.array(
        kind,
        F.when(
            (kind == "number") & (_try_cast_variant(value, "double") % 1 == 0),
            "integer",
        ).otherwise(kind),
    )
    allowed_types = F.coalesce(
        _try_cast_variant(rules["type"], "array<string>"),
        F.array(_try_cast_variant(rules["type"], "string")),
    )
    return F.arrays_overlap(allowed_types, value_types)


def _candidate_branches(node: Column, union_keyword: str) -> Column:
    """Return the branches of a union that are compatible with the value's type."""

    def is_candidate(branch: Column) -> Column:
        type_matches = _matches_type(
            node["value"], _kind(F.to_json(node["value"])), as_map(branch)
        )
        return F.coalesce(type_matches, F.to_json(branch) != "false")

    return F.filter(_array_elements(node["rules"][union_keyword]), is_candidate)


def _resolve_ref(reference: Column, schema: Column) -> Column:
    """Resolve a JSON Pointer such as #/$defs/place within `schema`, returning null if it has no target."""

    def descend(subschema: Column, key: Column) -> Column:
        return as_map(subschema)[
            F.regexp_replace(F.regexp_replace(key, "~1", "/"), "~0", "~")
        ]

    keys = F.regexp_extract_all(reference, F.lit("/([^/]*)"))
    return F.when(reference.rlike("^#(/|$)"), F.aggregate(keys, schema, descend))


def _child_nodes(node: Column) -> Column:
    """Return a node for each object property or array element of the node's value, paired with its schema."""
    rules = node["rules"]

    def make_property_node(entry: Column) -> Column:
        schema = F.coalesce(
            as_map(rules["properties"])[entry["key"]],
            _additional_properties_schema(rules),
        )
        return _make_node(
            F.concat_ws(".", node["path"], entry["key"]), entry["value"], schema
        )

    def make_element_node(element: Column, index: Column) -> Column:
        schema = F.coalesce(
            F.get(_array_elements(rules["prefixItems"]), index), rules["items"]
        )
        return _make_node(
            F.format_string("%s[%d]", node["path"], index), element, schema
        )

    return _concat_non_null(
        F.transform(F.map_entries(as_map(node["value"])), make_property_node),
        F.transform(_array_elements(node["value"]), make_element_node),
    )


def _additional_properties_schema(rules: Column) -> Column:
    """Return the schema for undeclared properties, or null if the unsupported `patternProperties` could match them."""
    return F.when(rules["patternProperties"].isNull(), rules["additionalProperties"])


def _subschema_nodes(node: Column, schema: Column) -> Column:
    """Return a node for each additional subschema that the node's value must satisfy."""
    reference = _try_cast_variant(node["rules"]["$ref"], "string")
    subschemas = _concat_non_null(
        _array_elements(node["rules"]["allOf"]),
        F.when(
            ~F.array_contains(node["followed"], reference),
            F.array(_resolve_ref(reference, schema)),
        ),
        *(
            let(
                _candidate_branches(node, union),
                lambda branches: F.when(F.array_size(branches) == 1, branches),
            )
            for union in _UNION_KEYWORDS
        ),
    )
    visited_refs = F.concat(node["followed"], F.array_compact(F.array(reference)))
    return F.transform(
        subschemas,
        lambda subschema: _make_node(
            node["path"], node["value"], subschema, visited_refs
        ),
    )


def _node_violations(node: Column, schema: Column) -> Column:
    value, rules = node["value"], node["rules"]
    present_keys = F.map_keys(as_map(value))
    measures = {
        "number": _try_cast_variant(value, "double"),
        "string": F.length(_try_cast_variant(value, "string")),
        "array": F.array_size(_array_elements(value)),
        "object": F.array_size(present_keys),
    }

    def format_violations(conditions: dict[str, Column], suffix: str = "") -> Column:
        messages = (
            F.when(
                rules[keyword].isNotNull() & condition,
                F.concat(node["path"], F.lit(f": {keyword}{suffix}")),
            )
            for keyword, condition in conditions.items()
        )
        return F.array_compact(F.array(*messages))

    def check_value(value_json: Column) -> Column:
        kind = _kind(value_json)
        has_duplicates = (
            F.array_size(F.array_distinct(_elements_as_json(value))) < measures["array"]
        )
        has_extra_items = measures["array"] > F.array_size(
            _concat_non_null(_array_elements(rules["prefixItems"]))
        )
        violation_conditions = {
            "type": ~_matches_type(value, kind, rules),
            "enum": ~F.array_contains(_elements_as_json(rules["enum"]), value_json),
            "const": F.to_json(rules["const"]) != value_json,
            "pattern": (kind == "string")
            & ~F.regexp_like(
                _try_cast_variant(value, "string"),
                _try_cast_variant(rules["pattern"], "string"),
            ),
            "uniqueItems": (F.to_json(rules["uniqueItems"]) == "true") & has_duplicates,
            "items": (F.to_json(rules["items"]) == "false") & has_extra_items,
            **{
                union: F.array_size(_candidate_branches(node, union)) == 0
                for union in _UNION_KEYWORDS
            },
        }
        for keyword, (bounded_kind, violates_bound) in _BOUND_KEYWORDS.items():
            violation_conditions[keyword] = violates_bound(
                measures[bounded_kind], _try_cast_variant(rules[keyword], "double")
            ) & (kind == bounded_kind)
        return format_violations(violation_conditions)

    def format_key_violations(keys: Column, template: str) -> Column:
        return F.transform(
            keys, lambda key: F.format_string(template, node["path"], key)
        )

    def is_ambiguous(branches: Column) -> Column:
        has_type_only_branch = F.exists(
            branches,
            lambda branch: F.map_keys(as_map(branch)).eqNullSafe(F.lit(["type"])),
        )
        return (F.array_size(branches) > 1) & ~has_type_only_branch

    unchecked_conditions = {
        "anyOf": let(_candidate_branches(node, "anyOf"), is_ambiguous),
        "oneOf": F.array_size(_candidate_branches(node, "oneOf")) > 1,
        "$ref": as_map(
            _resolve_ref(_try_cast_variant(rules["$ref"], "string"), schema)
        ).isNull(),
        "items": _array_elements(rules["items"]).isNotNull(),
    }
    declared_properties = as_map(rules["properties"])
    undeclared_keys = F.array_except(
        present_keys, _concat_non_null(F.map_keys(declared_properties))
    )
    forbidden_keys = F.map_keys(
        F.map_filter(
            declared_properties,
            lambda _, subschema: ~_try_cast_variant(subschema, "boolean"),
        )
    )
    return _concat_non_null(
        let(F.to_json(value), check_value),
        format_key_violations(
            F.array_except(
                _try_cast_variant(rules["required"], "array<string>"), present_keys
            ),
            "%s.%s: required",
        ),
        format_key_violations(
            F.array_intersect(forbidden_keys, present_keys), "%s.%s: properties"
        ),
        F.when(
            F.to_json(_additional_properties_schema(rules)) == "false",
            format_key_violations(undeclared_keys, "%s.%s: additionalProperties"),
        ),
        format_violations(unchecked_conditions, UNCHECKED_SUFFIX),
        format_key_violations(
            F.filter(
                F.map_keys(rules), lambda keyword: keyword.isin(_UNSUPPORTED_KEYWORDS)
            ),
            f"%s: %s{UNCHECKED_SUFFIX}",
        ),
    )
