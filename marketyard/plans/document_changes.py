"""Detect changed source rows, find the affected documents and prune the inputs for an incremental rebuild."""

from collections import ChainMap

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketyard.model.tables import CATEGORIES, GEOLOCATION, TABLES
from marketyard.operators.joins import matching, apply_bloom_filter
from marketyard.operators.rows import Tables, with_labels, union_all
from marketyard.plans.geography import address, geo_key
from marketyard.scratch import materialize

_JOIN_KEYS = ("order_id", "customer_id", "product_id", "seller_id", "geo_key")
_ADDRESS_PREFIXES = {
    "customers": "customer",
    "sellers": "seller",
    "geolocation": "geolocation",
}

# Maps each collection to (key field, driving tables, lookups). The driving tables determine which documents exist.
# Each lookup is (table, join key, table to filter against), where None means filter against the scope itself.
_COLLECTION_DEPENDENCIES = {
    "product_catalog": (
        "product_id",
        ["products"],
        [
            ("order_items", "product_id", None),
            ("order_reviews", "order_id", "order_items"),
        ],
    ),
    "customer_profiles": (
        "customer_id",
        ["customers"],
        [
            ("order_headers", "customer_id", None),
            ("order_payments", "order_id", "order_headers"),
            ("order_reviews", "order_id", "order_headers"),
        ],
    ),
    "seller_performance": (
        "seller_id",
        ["sellers"],
        [
            ("order_items", "seller_id", None),
            ("order_headers", "order_id", "order_items"),
            ("order_reviews", "order_id", "order_items"),
        ],
    ),
    "geo_analytics": (
        "geo_key",
        ["customers", "sellers"],
        [
            ("geolocation", "geo_key", None),
            ("order_headers", "customer_id", "customers"),
            ("order_payments", "order_id", "order_headers"),
        ],
    ),
    "review_documents": (
        "order_id",
        ["order_headers"],
        [
            ("order_items", "order_id", None),
            ("order_reviews", "order_id", None),
            ("customers", "customer_id", "order_headers"),
            ("products", "product_id", "order_items"),
        ],
    ),
}


def source_rows(tables: Tables) -> DataFrame:
    """Return a `checksum` for every source row, with the join keys that link the row to documents.

    Geolocation rows are aggregated into one checksum per `geo_key`.
    """

    def compute_checksums(name: str) -> DataFrame:
        table = TABLES[name]
        df = _with_geo_key(tables, name)
        # xxhash64 skips nulls, so hash each column's null flag as well.
        checksum = F.xxhash64(
            F.lit(name), *table.columns, *map(F.isnull, table.columns)
        )
        if table is GEOLOCATION:
            return df.groupBy("geo_key").agg(
                F.xxhash64(F.sum(checksum.cast("decimal(20,0)"))).alias("checksum")
            )
        join_keys = (
            table.key
            if table is CATEGORIES
            else [column for column in _JOIN_KEYS if column in df.columns]
        )
        return df.select(checksum.alias("checksum"), *join_keys)

    return union_all(
        with_labels(compute_checksums(name), table_name=name) for name in TABLES
    )


def find_changed_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the old and new versions of changed source rows. Only checksums are shuffled for the comparison."""
    combined = union_all([with_labels(before, sign=-1), with_labels(after, sign=1)])
    changed_checksums = (
        combined.groupBy("checksum")
        .agg(F.sum("sign").alias("gain"))
        .filter("gain != 0")
    )
    return matching(combined, materialize(changed_checksums), "checksum").drop("sign")


def find_affected_documents(
    collection: str, changed_rows: DataFrame, tables: Tables
) -> DataFrame:
    """Return the distinct key field values of all documents in `collection` that may depend on `changed_rows`."""

    def get_table_changes(*table_names: str) -> DataFrame:
        return changed_rows.filter(F.col("table_name").isin(*table_names))

    def filter_by_keys(df: DataFrame, keys_df: DataFrame, join_key: str) -> DataFrame:
        return matching(df, keys_df.filter(F.isnotnull(join_key)), join_key)

    affected_customers = union_all(
        [
            changed_rows,
            filter_by_keys(tables["order_headers"], changed_rows, "order_id"),
        ]
    )
    indirect_changes = {
        "product_catalog": lambda: [
            filter_by_keys(
                tables["products"],
                get_table_changes(CATEGORIES.name),
                CATEGORIES.id_column,
            ),
            filter_by_keys(
                tables["order_items"], get_table_changes("order_reviews"), "order_id"
            ),
        ],
        "customer_profiles": lambda: [affected_customers],
        "seller_performance": lambda: [
            filter_by_keys(tables["order_items"], changed_rows, "order_id")
        ],
        "geo_analytics": lambda: [
            filter_by_keys(
                _with_geo_key(tables, "customers"), affected_customers, "customer_id"
            )
        ],
        "review_documents": lambda: [
            filter_by_keys(
                tables["order_headers"], get_table_changes("customers"), "customer_id"
            ),
            filter_by_keys(
                tables["order_items"], get_table_changes("products"), "product_id"
            ),
        ],
    }
    key_field = _COLLECTION_DEPENDENCIES[collection][0]
    return (
        union_all(
            df.select(key_field)
            for df in [changed_rows, *indirect_changes[collection]()]
        )
        .dropna()
        .distinct()
    )


def prune_source_tables(collection: str, scope: DataFrame, tables: Tables) -> Tables:
    """Filter the tables so that they build exactly the documents in `scope`, from `find_affected_documents`.

    Lookup tables are Bloom-filtered to avoid a shuffle. Their few false positives have no document to join to.
    """
    key_field, driving_tables, lookups = _COLLECTION_DEPENDENCIES[collection]
    pruned = {
        name: apply_bloom_filter(_with_geo_key(tables, name), scope, key_field)
        for name in driving_tables
    }
    for name, join_key, filter_table in lookups:
        pruned[name] = apply_bloom_filter(
            _with_geo_key(tables, name),
            pruned[filter_table] if filter_table else scope,
            join_key,
        )
    pruned |= {
        name: matching(_with_geo_key(tables, name), scope, key_field)
        for name in driving_tables
    }
    return ChainMap({name: df.drop("geo_key") for name, df in pruned.items()}, tables)


def _with_geo_key(tables: Tables, name: str) -> DataFrame:
    if name not in _ADDRESS_PREFIXES:
        return tables[name]
    _, city, state = address(_ADDRESS_PREFIXES[name])
    return tables[name].withColumn("geo_key", geo_key([state, city]))
