"""Definitions of the nine relational tables: schemas, keys, constraints and foreign key relations."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Literal

AMOUNT_TYPE = "decimal(12,2)"
COORDINATE_TYPE = "decimal(10,7)"
TIMESTAMP_TYPE = "timestamp_ntz"

STATE_CODE_LENGTH = 2
# Partition column for tables partitioned by order purchase month.
MONTH_COLUMN = "order_month"


@dataclass(frozen=True)
class Range:
    """Inclusive bounds of a numeric column."""

    low: int
    high: int | None = None

    def excludes(self, value: str) -> str:
        """Return a SQL predicate that is true when `value` is out of range."""
        return (
            f"{value} < {self.low}"
            if self.high is None
            else f"{value} NOT BETWEEN {self.low} AND {self.high}"
        )


NON_NEGATIVE = Range(0)
SCORE_RANGE = Range(1, 5)


@dataclass(frozen=True)
class Table:
    """A table's source schema and row constraints. Nulls satisfy every constraint except `required`."""

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    surrogate: str | None = None
    required: tuple[str, ...] = ()
    ranges: Mapping[str, Range] = field(default_factory=dict)
    states: tuple[str, ...] = ()
    json_kinds: Mapping[str, tuple[str, ...]] = field(default_factory=dict)
    defaults: Mapping[str, str] = field(default_factory=dict)

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )

    @property
    def id_column(self) -> str:
        """The first column, which foreign keys and change requests use to identify a row."""
        return next(iter(self.columns))

    @property
    def flat_columns(self) -> list[str]:
        """The columns present in CSV files. JSON and array columns are omitted and take their defaults."""
        return [name for name in self.columns if name not in self.defaults]


@dataclass(frozen=True)
class Relation:
    """A foreign key from a child table to its parent. The column has the same name as the parent's ID column."""

    child: Table
    parent: Table
    on_delete: Literal["cascade", "restrict", "set_null"]

    @property
    def column(self) -> str:
        return self.parent.id_column

    @property
    def needs_parent(self) -> bool:
        """Whether a child row that references a missing parent is rejected rather than left unlinked."""
        return self.on_delete != "set_null"


# The source files spell "length" as "lenght" in the first two names.
PRODUCT_MEASURE_COLUMNS = (
    "product_name_lenght",
    "product_description_lenght",
    "product_photos_qty",
    "product_weight_g",
    "product_length_cm",
    "product_height_cm",
    "product_width_cm",
)

ORDER_TIMESTAMP_COLUMNS = (
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)

CATEGORIES = Table(
    "category_translation",
    {"product_category_name": "string", "product_category_name_english": "string"},
    key=("product_category_name",),
    surrogate="category_sk",
    required=("product_category_name", "product_category_name_english"),
)

CUSTOMERS = Table(
    "customers",
    {
        "customer_id": "string",
        "customer_unique_id": "string",
        "customer_zip_code_prefix": "bigint",
        "customer_city": "string",
        "customer_state": "string",
    },
    key=("customer_id",),
    surrogate="customer_sk",
    required=("customer_id", "customer_unique_id"),
    states=("customer_state",),
)

SELLERS = Table(
    "sellers",
    {
        "seller_id": "string",
        "seller_zip_code_prefix": "bigint",
        "seller_city": "string",
        "seller_state": "string",
    },
    key=("seller_id",),
    surrogate="seller_sk",
    required=("seller_id",),
    states=("seller_state",),
)

PRODUCTS = Table(
    "products",
    {
        "product_id": "string",
        "product_category_name": "string",
        **dict.fromkeys(PRODUCT_MEASURE_COLUMNS, "int"),
        "specifications": "string",
        "photo_urls": "array<string>",
    },
    key=("product_id",),
    surrogate="product_sk",
    required=("product_id",),
    ranges=dict.fromkeys(PRODUCT_MEASURE_COLUMNS, NON_NEGATIVE),
    json_kinds={"specifications": ("object",)},
    defaults={"specifications": "'{}'", "photo_urls": "CAST(array() AS array<string>)"},
)

ORDERS = Table(
    "order_headers",
    {
        "order_id": "string",
        "customer_id": "string",
        "order_status": "string",
        **dict.fromkeys(ORDER_TIMESTAMP_COLUMNS, TIMESTAMP_TYPE),
        "lifecycle": "string",
    },
    key=("order_id",),
    surrogate="order_sk",
    required=("order_id", "customer_id", "order_status", "order_purchase_timestamp"),
    json_kinds={"lifecycle": ("array", "object")},
    defaults={"lifecycle": "'[]'"},
)

ITEMS = Table(
    "order_items",
    {
        "order_id": "string",
        "order_item_id": "int",
        "product_id": "string",
        "seller_id": "string",
        "shipping_limit_date": TIMESTAMP_TYPE,
        "price": AMOUNT_TYPE,
        "freight_value": AMOUNT_TYPE,
    },
    key=("order_id", "order_item_id"),
    surrogate="order_item_sk",
    required=("order_id", "order_item_id", "price", "freight_value"),
    ranges={"price": NON_NEGATIVE, "freight_value": NON_NEGATIVE},
)

PAYMENTS = Table(
    "order_payments",
    {
        "order_id": "string",
        "payment_sequential": "int",
        "payment_type": "string",
        "payment_installments": "int",
        "payment_value": AMOUNT_TYPE,
    },
    key=("order_id", "payment_sequential"),
    surrogate="payment_sk",
    required=("order_id", "payment_sequential", "payment_type", "payment_value"),
    ranges={"payment_installments": NON_NEGATIVE, "payment_value": NON_NEGATIVE},
)

REVIEWS = Table(
    "order_reviews",
    {
        "review_id": "string",
        "order_id": "string",
        "review_score": "int",
        "review_comment_title": "string",
        "review_comment_message": "string",
        "review_creation_date": TIMESTAMP_TYPE,
        "review_answer_timestamp": TIMESTAMP_TYPE,
    },
    key=("review_id", "order_id"),
    surrogate="review_sk",
    required=("review_id", "order_id", "review_score"),
    ranges={"review_score": SCORE_RANGE},
)

GEOLOCATION = Table(
    "geolocation",
    {
        "geolocation_zip_code_prefix": "bigint",
        "geolocation_lat": COORDINATE_TYPE,
        "geolocation_lng": COORDINATE_TYPE,
        "geolocation_city": "string",
        "geolocation_state": "string",
    },
    surrogate="geolocation_sk",
    required=("geolocation_zip_code_prefix",),
    states=("geolocation_state",),
)

# Load order: every table's parents are in earlier tiers.
LOAD_TIERS = (
    (CATEGORIES, CUSTOMERS, SELLERS),
    (PRODUCTS, ORDERS),
    (ITEMS, PAYMENTS, REVIEWS, GEOLOCATION),
)

TABLES = {table.name: table for tier in LOAD_TIERS for table in tier}

RELATIONS = (
    Relation(PRODUCTS, CATEGORIES, on_delete="set_null"),
    Relation(ORDERS, CUSTOMERS, on_delete="restrict"),
    Relation(ITEMS, ORDERS, on_delete="cascade"),
    Relation(ITEMS, PRODUCTS, on_delete="restrict"),
    Relation(ITEMS, SELLERS, on_delete="restrict"),
    Relation(PAYMENTS, ORDERS, on_delete="cascade"),
    Relation(REVIEWS, ORDERS, on_delete="cascade"),
)


def get_parent_relations(child: Table) -> list[Relation]:
    """Return the foreign key relations from `child` to its parent tables."""
    return [relation for relation in RELATIONS if relation.child is child]


def get_child_relations(parent: Table) -> list[Relation]:
    """Return the foreign key relations that reference `parent`."""
    return [relation for relation in RELATIONS if relation.parent is parent]
