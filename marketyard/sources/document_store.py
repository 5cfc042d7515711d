"""Read and write the five document collections, stored in the warehouse as nested Parquet.

A stored document has its collection's typed columns, which support column pruning and filtering. Documents from
the feed also keep their `batch_no`, `feed_id` and raw `body`, so fields outside the schema are not lost.
Every write is sorted by the collection's lookup fields, so filters on those fields skip most files.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketyard.model.documents import Collection
from marketyard.model.feeds import DOCUMENT_FEED
from marketyard.operators.ids import pack_ids, get_packed_sort_keys, unpack_ids
from marketyard.operators.joins import matching, skew_join, anti_join
from marketyard.operators.rows import union_all
from marketyard.operators.validation import (
    validate_documents,
    validate_feed,
    is_valid,
    extract_typed_fields,
)
from marketyard.parallel import run_in_parallel
from marketyard.scratch import COMPRESSION_CODEC, materialize
from marketyard.sources.json_files import to_json_lines
from marketyard.sources.upserts import UpsertTable
from marketyard.sources.warehouse import Release, Snapshot

QUARANTINE_TABLE = "document_quarantine"

_FEED_COLUMNS = ("batch_no", "feed_id", "body")
_ACTIONS = ("inserted", "updated", "removed", "failed", "unchanged")


def read_collection(snapshot: Snapshot, collection: Collection) -> DataFrame:
    """Return the latest version of each document in a collection."""
    return _get_upsert_table(collection).read(snapshot)


def to_collection_schema(documents_df: DataFrame, collection: Collection) -> DataFrame:
    """Cast built documents to the collection's schema, with null feed columns."""
    content_exprs = [
        f"CAST({name} AS {data_type}) AS {name}"
        for name, data_type in collection.content.items()
    ]
    null_feed_exprs = [
        f"CAST(NULL AS {DOCUMENT_FEED.columns[name]}) AS {name}"
        for name in _FEED_COLUMNS
    ]
    return documents_df.selectExpr(
        *collection.key, *content_exprs, "updated_at", *null_feed_exprs
    )


def upsert_feed(
    release: Release, feed_df: DataFrame, collections: Sequence[Collection]
) -> None:
    """Upsert the valid documents of a feed batch into their collections and quarantine the invalid ones.

    The latest `updated_at` is kept for each key, with ties broken by highest batch number, then highest feed ID.
    The operation is idempotent: a replayed row changes nothing and is quarantined only once.
    """
    validated_df = validate_feed(feed_df, collections).persist()
    collections_by_name = {collection.name: collection for collection in collections}

    def write_table(name: str) -> None:
        if name == QUARANTINE_TABLE:
            invalid_df = (
                validated_df.filter(~is_valid())
                .drop("document", "updated_at")
                .dropDuplicates(["feed_id"])
            )
            new_df = (
                invalid_df.join(release.read(name), "feed_id", "left_anti")
                if name in release
                else invalid_df
            )
            release.append(name, new_df)
            return
        valid_df = validated_df.filter(is_valid() & (F.col("collection_name") == name))
        _get_upsert_table(collections_by_name[name]).upsert(
            release,
            valid_df.select(
                *extract_typed_fields(collections_by_name[name]), *_FEED_COLUMNS
            ),
        )

    try:
        run_in_parallel(
            feed_df.sparkSession, [*collections_by_name, QUARANTINE_TABLE], write_table
        )
    finally:
        validated_df.unpersist()


def upsert_built_documents(
    release: Release, collection: Collection, documents_df: DataFrame
) -> DataFrame:
    """Upsert newly built documents, which must be unique by key. Nothing is deleted.

    Documents that fail validation are written to `<collection>_failed` instead. Returns a single-row report.
    """
    validated_df = materialize(
        validate_documents(documents_df, collection), COMPRESSION_CODEC
    )
    built_df = to_collection_schema(validated_df.filter(is_valid()), collection)
    existing_df = (
        read_collection(release, collection)
        if collection.name in release
        else built_df.limit(0)
    )
    untouched_df = existing_df.join(built_df, list(collection.key), "left_anti")
    _replace(
        release,
        collection,
        built_df.unionByName(untouched_df),
        validated_df.filter(~is_valid()),
    )

    tagged_dfs = [
        validated_df.select(
            F.when(is_valid(), "built").otherwise("failed").alias("tag")
        ),
        existing_df.selectExpr("'before' AS tag"),
        release.read(collection.name).selectExpr("'stored_after' AS tag"),
    ]
    count_exprs = [
        f"count_if(tag = '{tag}') AS {tag}"
        for tag in ("built", "failed", "before", "stored_after")
    ]
    totals_df = union_all(tagged_dfs).selectExpr(*count_exprs)
    return totals_df.selectExpr(
        f"'{collection.name}' AS collection_name",
        "built",
        "stored_after - before AS inserted",
        "built - (stored_after - before) AS replaced",
        "stored_after - built AS untouched",
        "stored_after",
        "failed",
    )


def replace_documents_in_scope(
    release: Release,
    collection: Collection,
    scope_df: DataFrame,
    documents_df: DataFrame,
) -> DataFrame:
    """Replace a subset of a collection with `documents_df`. `scope_df` selects the subset by one key field.

    An unchanged document keeps its `updated_at`, and one that fails validation keeps its stored version.
    Returns a single-row report.
    """
    key_columns = list(collection.key)
    existing_df = read_collection(release, collection)
    validated_df = materialize(
        validate_documents(documents_df, collection), COMPRESSION_CODEC
    )
    content = F.struct(
        *(
            F.col(name).cast(data_type).alias(name)
            for name, data_type in collection.content.items()
        )
    )
    old_df = matching(existing_df, scope_df, *scope_df.columns).select(
        *key_columns, content.alias("old")
    )
    action_expr = """
        CASE WHEN new IS NULL THEN 'removed' WHEN NOT valid THEN 'failed' WHEN old IS NULL THEN 'inserted'
             WHEN old <=> new THEN 'unchanged' ELSE 'updated'
        END AS action"""
    joined_df = validated_df.select(
        *key_columns, content.alias("new"), is_valid().alias("valid")
    ).join(old_df, key_columns, "full")
    actions_df = materialize(
        joined_df.selectExpr(*key_columns, action_expr), COMPRESSION_CODEC
    )
    if not actions_df.filter("action != 'unchanged'").isEmpty():
        changed_df = actions_df.filter("action IN ('inserted', 'updated', 'removed')")
        upserts_df = to_collection_schema(
            validated_df.join(changed_df, key_columns, "left_semi"), collection
        )
        merged_df = upserts_df.unionByName(
            anti_join(existing_df, changed_df, *key_columns)
        )
        _replace(release, collection, merged_df, validated_df.filter(~is_valid()))
    count_exprs = [f"count_if(action = '{action}') AS {action}" for action in _ACTIONS]
    return actions_df.selectExpr(
        f"'{collection.name}' AS collection_name", *count_exprs
    )


def _replace(
    release: Release,
    collection: Collection,
    documents_df: DataFrame,
    failed_df: DataFrame,
) -> None:
    packed_df = pack_ids(documents_df)
    release.replace_all(
        {
            collection.name: unpack_ids(
                packed_df.orderBy(*get_packed_sort_keys(packed_df, collection.layout))
            ),
            f"{collection.name}_failed": to_json_lines(failed_df, collection),
        }
    )


@dataclass(frozen=True)
class _SortedUpsertTable(UpsertTable):
    """An upsert table for selective reads. Stale rows are dropped on write, so reads skip comparing base versions."""

    layout: tuple[str, ...]

    def read(self, snapshot: Snapshot) -> DataFrame:
        base_folder, *delta_folders = snapshot.folders(self.name)
        base_df = snapshot.read(self.name, [base_folder])
        if not delta_folders:
            return base_df
        delta_df = snapshot.read(self.name, delta_folders)
        return (
            super()
            ._winners(delta_df)
            .unionByName(base_df.join(delta_df, list(self.key), "left_anti"))
        )

    def upsert(self, release: Release, batch_df: DataFrame) -> None:
        if self.name in release:
            key_columns = list(self.key)
            version = F.struct(*self.version)
            matched_df = release.read(self.name, release.folders(self.name)[:1]).join(
                batch_df.select(key_columns), key_columns, "left_semi"
            )
            joined_df = skew_join(
                batch_df,
                matched_df.select(*key_columns, version.alias("_settled")),
                key_columns,
            )
            batch_df = joined_df.filter(
                F.isnull("_settled") | (version > F.col("_settled"))
            ).drop("_settled")
        super().upsert(release, batch_df)

    def _winners(self, df: DataFrame) -> DataFrame:
        return super()._winners(df).orderBy(*self.layout)


def _get_upsert_table(collection: Collection) -> UpsertTable:
    return _SortedUpsertTable(
        collection.name,
        collection.key,
        ("updated_at", "batch_no", "feed_id"),
        collection.layout,
    )
