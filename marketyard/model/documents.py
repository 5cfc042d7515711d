"""Definitions of the five document collections: keys, storage schemas and validation rules."""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Literal

from marketyard.model.tables import SCORE_RANGE, Range

FieldKind = Literal["string", "int", "number", "date", "object", "array"]


@dataclass(frozen=True)
class FieldRule:
    """Validation rule for the field at a dotted path. Optional fields may be missing."""

    path: str
    kind: FieldKind
    required: bool = False
    nullable: bool = False
    elements: FieldKind | None = None
    range: Range | None = None


@dataclass(frozen=True)
class Collection:
    """A document collection. Every document has the string `key` fields and an `updated_at` date.

    `content` maps the remaining fields to their storage types, and `rules` holds their validation rules.
    Fields in `json_text` are free-form objects stored as JSON strings. `lookups` lists the common filter fields.
    """

    name: str
    key: tuple[str, ...]
    lookups: tuple[str, ...]
    content: Mapping[str, str]
    rules: tuple[FieldRule, ...]
    json_text: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [*self.key, *self.content, "updated_at"]

    @property
    def layout(self) -> tuple[str, ...]:
        """The fields that stored documents are sorted by."""
        return *self.lookups, *self.key

    @property
    def validator(self) -> list[FieldRule]:
        key_rules = [FieldRule(name, "string", required=True) for name in self.key]
        return [*key_rules, *self.rules, FieldRule("updated_at", "date", required=True)]


LOCATION_TYPE = "struct<state:string,city:string,zip_code_prefix:bigint>"
REVIEW_SUMMARY_TYPE = "struct<avg_score:double,review_count:bigint>"
DIMENSION_FIELDS = ("weight_g", "length_cm", "height_cm", "width_cm")

PRODUCT_CATALOG = Collection(
    "product_catalog",
    key=("product_id",),
    lookups=("category.translated_name",),
    content={
        "category": "struct<name:string,translated_name:string>",
        "dimensions": "struct<weight_g:double,length_cm:double,height_cm:double,width_cm:double>",
        "specifications": "string",
        "photos": "array<string>",
        "sales_metrics": "struct<total_orders:bigint,total_revenue:decimal(22,2)>",
        "review_summary": REVIEW_SUMMARY_TYPE,
    },
    rules=(
        FieldRule("category", "object"),
        FieldRule("category.name", "string", nullable=True),
        FieldRule("category.translated_name", "string", nullable=True),
        FieldRule("dimensions", "object"),
        *(
            FieldRule(f"dimensions.{name}", "number", nullable=True)
            for name in DIMENSION_FIELDS
        ),
        FieldRule("specifications", "object"),
        FieldRule("photos", "array", elements="string"),
        FieldRule("sales_metrics", "object"),
        FieldRule("review_summary", "object"),
    ),
    json_text=("specifications",),
)

CUSTOMER_PROFILES = Collection(
    "customer_profiles",
    key=("customer_id",),
    lookups=("segment", "location.state"),
    content={
        "customer_unique_id": "string",
        "location": LOCATION_TYPE,
        "order_metrics": (
            "struct<orders_count:bigint,first_order_at:timestamp_ntz,last_order_at:timestamp_ntz>"
        ),
        "payment_summary": "struct<total_payment_value:decimal(22,2),payments_count:bigint>",
        "review_summary": REVIEW_SUMMARY_TYPE,
        "segment": "string",
    },
    rules=(
        FieldRule("customer_unique_id", "string", nullable=True),
        FieldRule("location", "object"),
        FieldRule("order_metrics", "object"),
        FieldRule("payment_summary", "object"),
        FieldRule("review_summary", "object"),
        FieldRule("segment", "string", nullable=True),
    ),
)

SELLER_PERFORMANCE = Collection(
    "seller_performance",
    key=("seller_id",),
    lookups=("location.state",),
    content={
        "location": LOCATION_TYPE,
        "monthly_metrics": (
            "array<struct<sales_month:date,orders_count:bigint,items_count:bigint,"
            "gross_sales:decimal(22,2),avg_review_score:double>>"
        ),
        "review_summary": REVIEW_SUMMARY_TYPE,
    },
    rules=(
        FieldRule("location", "object"),
        FieldRule("monthly_metrics", "array", elements="object"),
        FieldRule("review_summary", "object"),
    ),
)

GEO_ANALYTICS = Collection(
    "geo_analytics",
    key=("geo_key",),
    lookups=("state",),
    content={
        "state": "string",
        "city": "string",
        "sales_metrics": "struct<total_payment_value:decimal(22,2),orders_count:bigint>",
        "customer_metrics": "struct<customers_count:bigint>",
        "seller_metrics": "struct<sellers_count:bigint>",
        "centroid": "struct<lat:double,lng:double>",
    },
    rules=(
        FieldRule("state", "string", nullable=True),
        FieldRule("city", "string", nullable=True),
        FieldRule("sales_metrics", "object"),
        FieldRule("customer_metrics", "object"),
        FieldRule("seller_metrics", "object"),
    ),
)

REVIEW_DOCUMENTS = Collection(
    "review_documents",
    key=("review_id", "order_id"),
    lookups=("review_score",),
    content={
        "review_score": "int",
        "product_context": "array<struct<product_id:string,category:string>>",
        "customer_context": "struct<customer_id:string,state:string,city:string>",
        "comment": "struct<title:string,message:string>",
        "dates": "struct<created_at:timestamp_ntz,answered_at:timestamp_ntz>",
    },
    rules=(
        FieldRule("review_score", "int", required=True, range=SCORE_RANGE),
        FieldRule("product_context", "array", elements="object"),
        FieldRule("customer_context", "object"),
        FieldRule("comment", "object"),
        FieldRule("comment.title", "string", nullable=True),
        FieldRule("comment.message", "string", nullable=True),
        FieldRule("dates", "object"),
    ),
)

COLLECTIONS = {
    collection.name: collection
    for collection in (
        PRODUCT_CATALOG,
        CUSTOMER_PROFILES,
        SELLER_PERFORMANCE,
        GEO_ANALYTICS,
        REVIEW_DOCUMENTS,
    )
}
