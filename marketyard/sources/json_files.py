"""Convert documents to and from JSON Lines, the import format of a document store."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType, TimestampNTZType

from marketyard.errors import ConstraintError
from marketyard.functions.json_text import to_json_date
from marketyard.model.documents import Collection
from marketyard.operators.rows import with_labels
from marketyard.operators.validation import (
    validate_feed,
    is_valid,
    extract_typed_fields,
)
from marketyard.scratch import checkpoint
from marketyard.sources.warehouse import Release


def export_documents(
    release: Release,
    name: str,
    documents_df: DataFrame,
    collection: Collection,
    report_columns: Sequence[Column | str],
) -> DataFrame:
    """Write documents as JSON Lines, read them back, and return the `report_columns` of each.

    Raises if any line fails validation against the collection, so that nothing is published.
    """
    release.replace_lines(name, to_json_lines(documents_df, collection))
    exported_df = checkpoint(
        from_json_lines(release.read(name), collection).select(
            *report_columns, "violations"
        )
    )
    if invalid_row := exported_df.filter(~is_valid()).first():
        raise ConstraintError(f"{name} holds an invalid document: {invalid_row}")
    return exported_df.drop("violations")


def to_json_lines(documents_df: DataFrame, collection: Collection) -> DataFrame:
    """Serialize each document to a single-line JSON `body`, with explicit nulls and timestamps as document dates.

    A stored document that already has a raw `body` keeps it instead of being serialized again.
    """
    typed_fields = [
        field
        for field in documents_df.schema
        if field.name in set(collection.columns) - set(collection.json_text)
    ]
    document_struct = F.struct(
        *(
            _to_json_value(F.col(field.name), field.dataType).alias(field.name)
            for field in typed_fields
        )
    )
    body = F.to_json(
        document_struct.withField("updated_at", to_json_date(F.col("updated_at"))),
        {"ignoreNullFields": "false"},
    )
    # Append free-form objects as raw JSON to preserve numeric precision.
    for name in collection.json_text:
        body = F.concat(
            F.regexp_replace(body, r"\}\z", f',"{name}":'), name, F.lit("}")
        )
    if "body" in documents_df.columns:
        body = F.coalesce("body", body)
    # Valid JSON has line breaks only between tokens, so replacing them with spaces is safe.
    return documents_df.select(F.regexp_replace(body, r"[\r\n]", " ").alias("body"))


def from_json_lines(lines_df: DataFrame, collection: Collection) -> DataFrame:
    """Parse JSON Lines into the collection's typed columns, plus the parsed `document` and its `violations`."""
    validated_df = validate_feed(
        with_labels(lines_df, collection_name=collection.name), [collection]
    )
    return validated_df.select(
        *extract_typed_fields(collection), "document", "violations"
    )


def _to_json_value(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, TimestampNTZType):
        return to_json_date(value, fraction=True)
    if isinstance(data_type, ArrayType):
        return F.transform(
            value, lambda element: _to_json_value(element, data_type.elementType)
        )
    if isinstance(data_type, StructType):
        fields = [
            _to_json_value(value[field.name], field.dataType).alias(field.name)
            for field in data_type
        ]
        return F.when(value.isNotNull(), F.struct(*fields))
    return value
