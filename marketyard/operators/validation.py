"""Schema validation of documents against their collection's field rules."""

import re
from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from marketyard.functions.json_text import (
    get_path,
    exceeds_parser_limits,
    json_kind,
    as_map,
    parse_json,
    parse_json_date,
)
from marketyard.model.documents import COLLECTIONS, Collection, FieldRule
from marketyard.operators.rows import with_computed_column

# SQL predicates that check the JSON type of the value at `path` in the variant `root`. Casting to an empty
# struct detects an object without reading its fields.
_VARIANT_TYPE_SQL = "schema_of_variant(try_variant_get({root}, '{path}'))"
_TYPE_CHECKS = {
    "string": f"{_VARIANT_TYPE_SQL} = 'STRING'",
    "number": f"substring_index({_VARIANT_TYPE_SQL}, '(', 1) IN ('BIGINT', 'DECIMAL', 'DOUBLE')",
    "int": f"{_VARIANT_TYPE_SQL} = 'BIGINT' AND try_variant_get({{root}}, '{{path}}', 'int') IS NOT NULL",
    "object": "try_variant_get({root}, '{path}', 'struct<>') IS NOT NULL",
}


def is_valid() -> Column:
    """Return a predicate that is true when a validated document has no violations."""
    return F.size("violations") == 0


def validate_feed(
    feed_df: DataFrame, collections: Sequence[Collection] = (*COLLECTIONS.values(),)
) -> DataFrame:
    """Return the feed rows for the given collections, with the parsed `document`, `updated_at` and `violations`.

    Each violation has a `field_path` and a `problem`: 'not_object' if the body is not a JSON object, 'over_limit'
    if valid JSON exceeds parser limits, else 'missing', 'type' or 'range'. All collections are validated in one pass.
    """
    filtered_df = feed_df.filter(
        F.col("collection_name").isin(*(collection.name for collection in collections))
    )
    parsed_df = with_computed_column(
        filtered_df, "document", parse_json(feed_df.sparkSession, "body")
    )
    timestamped_df = parsed_df.withColumn(
        "updated_at", parse_json_date(get_path(F.col("document"), "updated_at"))
    )
    field_violations = dispatch_by_collection(
        collections,
        lambda collection: _build_violations_column(collection, _json_violation_sql),
    )
    parse_error = F.when(
        exceeds_parser_limits(F.col("document"), "body"), "over_limit"
    ).otherwise("not_object")
    root_violations = F.array(
        F.struct(F.lit("$").alias("field_path"), parse_error.alias("problem"))
    )
    is_object = F.expr(_TYPE_CHECKS["object"].format(root="document", path="$"))
    return with_computed_column(
        timestamped_df,
        "violations",
        F.when(is_object, field_violations).otherwise(root_violations),
    )


def validate_documents(documents_df: DataFrame, collection: Collection) -> DataFrame:
    """Add `violations` to typed documents. The schema enforces most types, so this mainly checks nulls and ranges."""
    json_type_columns = {
        f"_{name}_kind": json_kind(documents_df.sparkSession, name)
        for name in collection.json_text
    }

    def build_violation_sql(field: FieldRule) -> str:
        null_violation = (
            None if field.nullable else "missing" if field.required else "type"
        )
        cases = {f"{field.path} IS NULL": null_violation}
        if field.elements:
            cases[f"exists({field.path}, element -> element IS NULL)"] = "type"
        if field.path in collection.json_text:
            cases[f"_{field.path}_kind != '{field.kind}'"] = "type"
        if field.range:
            cases[field.range.excludes(field.path)] = "range"
        return _case_when_sql(cases)

    validated_df = documents_df.withColumns(json_type_columns).withColumn(
        "violations", _build_violations_column(collection, build_violation_sql)
    )
    return validated_df.drop(*json_type_columns)


def extract_typed_fields(collection: Collection) -> list[Column]:
    """Extract the collection's typed columns from a valid `document`. Values that cannot be cast become null."""
    column_types = {**dict.fromkeys(collection.key, "string"), **collection.content}
    document = F.col("document")
    fields = [
        _extract_typed_value(document, f"$.{name}", DataType.fromDDL(type_ddl)).alias(
            name
        )
        for name, type_ddl in column_types.items()
    ]
    return [*fields, F.col("updated_at")]


def _extract_typed_value(root: Column, path: str, data_type: DataType) -> Column:
    """Cast the value at `path` to `data_type`. Dates and timestamps at any depth may use the document date format."""
    cast_value = F.try_variant_get(root, path, data_type.simpleString())
    variant_value = F.try_variant_get(root, path, "variant")
    if not re.search(r"\b(date|timestamp_ntz)\b", data_type.simpleString()):
        return cast_value
    if isinstance(data_type, ArrayType):
        elements = F.try_variant_get(root, path, "array<variant>")
        return F.transform(
            elements,
            lambda element: _extract_typed_value(element, "$", data_type.elementType),
        )
    if isinstance(data_type, StructType):
        fields = [
            _extract_typed_value(root, f"{path}.{field.name}", field.dataType).alias(
                field.name
            )
            for field in data_type
        ]
        return F.when(as_map(variant_value).isNotNull(), F.struct(*fields))
    return F.coalesce(
        parse_json_date(variant_value, fraction=True).cast(data_type), cast_value
    )


def dispatch_by_collection(
    collections: Iterable[Collection], build_expr: Callable[[Collection], Column]
) -> Column:
    """Return a column that evaluates `build_expr(collection)` for the collection each row belongs to."""
    collection_name = F.col("collection_name")
    return F.coalesce(
        *(
            F.when(collection_name == collection.name, build_expr(collection))
            for collection in collections
        )
    )


def _build_violations_column(
    collection: Collection, build_violation_sql: Callable[[FieldRule], str]
) -> Column:
    struct_exprs = [
        f"struct('{rule.path}' AS field_path, {build_violation_sql(rule)} AS problem)"
        for rule in collection.validator
    ]
    return F.expr(
        f"filter(array({', '.join(struct_exprs)}), finding -> finding.problem IS NOT NULL)"
    )


def _json_violation_sql(field: FieldRule) -> str:
    def build_extract_sql(data_type: str) -> str:
        return f"try_variant_get(document, '$.{field.path}', '{data_type}')"

    if field.kind == "date":
        type_check_sql = f"{field.path} IS NOT NULL"
    elif field.kind == "array":
        element_check_sql = _TYPE_CHECKS[field.elements].format(
            root="element", path="$"
        )
        type_check_sql = f"forall({build_extract_sql('array<variant>')}, element -> {element_check_sql})"
    else:
        type_check_sql = _TYPE_CHECKS[field.kind].format(
            root="document", path=f"$.{field.path}"
        )

    cases = (
        {
            f"{type_check_sql} AND {field.range.excludes(build_extract_sql('int'))}": "range"
        }
        if field.range
        else {}
    )
    cases[type_check_sql] = None
    cases[f"{build_extract_sql('variant')} IS NULL"] = (
        "missing" if field.required else None
    )
    if field.nullable:
        cases[f"is_variant_null({build_extract_sql('variant')})"] = None
    return _case_when_sql({**cases, "true": "type"})


def _case_when_sql(cases: Mapping[str, str | None]) -> str:
    """Build a SQL CASE expression that returns the violation for the first matching condition."""
    branches = [
        f"WHEN {condition} THEN {repr(violation) if violation else 'NULL'}"
        for condition, violation in cases.items()
    ]
    return f"CASE {' '.join(branches)} END"
