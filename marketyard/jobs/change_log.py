"""Jobs that apply the full change log in a single release and propagate the changes to the document collections."""

from collections import ChainMap
from collections.abc import MutableMapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketyard.functions.measures import coalesce_zero
from marketyard.functions.times import timestamp_lit
from marketyard.jobs.changes import (
    DELETE_RESTRICTED_TABLES,
    SEEN_REKEYS_TABLE,
    UPDATABLE_COLUMNS,
    stage_updates,
    filter_unseen_changes,
)
from marketyard.jobs.defaults import EXTRACT_TIME, RUN_TIME
from marketyard.jobs.sync import (
    SOURCES_CURRENT_MARK,
    build_collections,
    build_documents,
)
from marketyard.model.documents import COLLECTIONS, PRODUCT_CATALOG
from marketyard.model.feeds import ROW_CHANGES
from marketyard.model.tables import (
    CATEGORIES,
    GEOLOCATION,
    ORDERS,
    PRODUCTS,
    RELATIONS,
    TABLES,
)
from marketyard.operators.ids import pack_ids, unpack_ids
from marketyard.operators.joins import flag_existing_keys, skew_join
from marketyard.operators.referential import (
    delete_rows,
    validate_deletes,
    judge_rekeys,
    rekey_rows,
)
from marketyard.operators.rows import Tables, with_labels, union_all
from marketyard.operators.updates import filter_changes
from marketyard.parallel import run_in_parallel
from marketyard.plans import document_changes
from marketyard.plans.document_queries import integer_dimensions
from marketyard.scratch import COMPRESSION_CODEC, materialize
from marketyard.sources.document_store import (
    replace_documents_in_scope,
    read_collection,
)
from marketyard.sources.extract import get_current_tables, read_table
from marketyard.sources.months import replace_tables
from marketyard.sources.warehouse import Release, Warehouse

SEEN_CHANGES_TABLE = "seen_changes"
REJECTED_CHANGES_TABLE = "rejected_changes"
CHANGE_REPORT_TABLE = "change_log_report"
DOCUMENT_SOURCES_TABLE = "document_sources"
CHANGED_DOCUMENTS_TABLE = "changed_documents_report"

StagedTables = MutableMapping[str, DataFrame]


def apply_change_log(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
    extracted_at: datetime = EXTRACT_TIME,
) -> DataFrame:
    """Apply all updates, deletes and key changes in one release, and report the outcome for each parent row.

    Updates run first, then order and category deletes, then restricted deletes, then product key changes. Each change
    is processed once, and rejections are recorded with a reason in `rejected_changes`. The result has one row per
    category, customer, seller, product and order, with its `key_after` (null if deleted), its `applied_updates` and
    its remaining `referring_rows`. If there are no new changes, the previous run's result is returned.
    """
    warehouse = Warehouse(spark, output_dir)
    with warehouse.release() as release:
        _apply_change_log(release, data_dir, run_time, extracted_at)
    return warehouse.read(CHANGE_REPORT_TABLE)


def sync_changed_documents(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
    extracted_at: datetime = EXTRACT_TIME,
) -> DataFrame:
    """Apply the change log, rebuild only the documents that depend on changed rows, and return the product catalog.

    Missing collections are first built from the current tables. Changes are detected by row checksum, so writes from
    other jobs are picked up too. A document's timestamp is updated only if its content changed, and the document is
    deleted if its source row no longer exists. Counts per outcome are written to `changed_documents_report`.
    """
    warehouse = Warehouse(spark, output_dir)
    if not all(name in warehouse for name in COLLECTIONS):
        with warehouse.release() as release:
            initial_tables = get_current_tables(release, data_dir, extracted_at)
            build_collections(release, initial_tables, extracted_at)
            _record_document_sources(release, initial_tables)

    with warehouse.release() as release:
        has_baseline = release.marks.get(SOURCES_CURRENT_MARK)
        initial_tables = get_current_tables(warehouse, data_dir, extracted_at)
        before_df = (
            release.read(DOCUMENT_SOURCES_TABLE)
            if has_baseline
            else document_changes.source_rows(initial_tables)
        )
        _apply_change_log(release, data_dir, run_time, extracted_at)
        tables = get_current_tables(release, data_dir, extracted_at)
        after_df = _record_document_sources(release, tables)
        # If another job built the collections, there is no baseline to diff against, so treat every row as changed.
        changed_df = (
            materialize(document_changes.find_changed_rows(before_df, after_df))
            if has_baseline
            else union_all([before_df, after_df])
        )

        def sync_collection(name: str) -> DataFrame:
            scope_df = materialize(
                document_changes.find_affected_documents(name, changed_df, tables),
                COMPRESSION_CODEC,
            )
            rebuilt_df = build_documents(
                document_changes.prune_source_tables(name, scope_df, tables),
                name,
                run_time,
            )
            return replace_documents_in_scope(
                release, COLLECTIONS[name], scope_df, rebuilt_df
            )

        release.replace(
            CHANGED_DOCUMENTS_TABLE,
            union_all(run_in_parallel(spark, COLLECTIONS, sync_collection).values()),
        )
    catalog_df = read_collection(warehouse, PRODUCT_CATALOG)
    return catalog_df.select(
        "product_id",
        "category",
        integer_dimensions(),
        "sales_metrics",
        "review_summary",
        "updated_at",
    )


def _record_document_sources(release: Release, tables: Tables) -> DataFrame:
    release.replace(DOCUMENT_SOURCES_TABLE, document_changes.source_rows(tables))
    release.marks[SOURCES_CURRENT_MARK] = True
    return release.read(DOCUMENT_SOURCES_TABLE)


def _apply_change_log(
    release: Release, data_dir: str, run_time: datetime, extracted_at: datetime
) -> None:
    changes = materialize(
        filter_unseen_changes(
            read_table(release.spark, data_dir, "row_changes"),
            release,
            SEEN_CHANGES_TABLE,
        ).distinct()
    )
    if CHANGE_REPORT_TABLE in release and changes.isEmpty():
        return
    current_tables = get_current_tables(release, data_dir, extracted_at)
    initial_tables = {
        name: current_tables[name] for name in TABLES if name != GEOLOCATION.name
    }
    staged_tables = ChainMap({}, initial_tables)

    updates = run_in_parallel(
        release.spark,
        UPDATABLE_COLUMNS,
        partial(
            stage_updates,
            release,
            initial_tables,
            changes,
            stamp=timestamp_lit(run_time),
        ),
    )
    staged_tables.update({name: staged.rows for name, staged in updates.items()})
    validation_dfs = [staged.judged for staged in updates.values()]
    for phase in ((ORDERS.name, CATEGORIES.name), DELETE_RESTRICTED_TABLES):
        validation_dfs += run_in_parallel(
            release.spark,
            phase,
            lambda name: _apply_deletes(staged_tables, changes, name, run_time),
        ).values()
    post_delete_tables = {name: staged_tables[name] for name in UPDATABLE_COLUMNS}

    requests_df = filter_unseen_changes(
        filter_changes(changes, PRODUCTS, "rekey"), release, SEEN_REKEYS_TABLE
    )
    rekeys_df = materialize(
        judge_rekeys(staged_tables[PRODUCTS.name], PRODUCTS, requests_df)
    )
    validation_dfs += [
        rekeys_df,
        _find_unmatched_changes(requests_df, staged_tables, PRODUCTS.name),
        _find_unsupported_changes(changes),
    ]
    valid_rekeys_df = rekeys_df.filter("reason IS NULL")
    replace_tables(
        release,
        staged_tables | rekey_rows(staged_tables, PRODUCTS, valid_rekeys_df, run_time),
    )

    rejected_df = union_all(
        df.select(*ROW_CHANGES.columns, "reason") for df in validation_dfs
    ).filter("reason IS NOT NULL")
    processed_ids = {
        SEEN_CHANGES_TABLE: changes.select("change_id"),
        SEEN_REKEYS_TABLE: requests_df.select("change_id"),
    }
    release.append_all({REJECTED_CHANGES_TABLE: rejected_df, **processed_ids})
    applied_df = union_all(
        with_labels(staged.applied, table_name=name) for name, staged in updates.items()
    )
    final_tables = get_current_tables(release, data_dir, extracted_at)
    release.replace(
        CHANGE_REPORT_TABLE,
        _build_change_report(
            initial_tables,
            post_delete_tables,
            valid_rekeys_df,
            applied_df,
            final_tables,
        ),
    )


def _apply_deletes(
    staged_tables: StagedTables, changes: DataFrame, name: str, run_time: datetime
) -> DataFrame:
    """Apply a table's deletes to `staged_tables` in place, and return the rejected deletes with their `reason`."""
    table = TABLES[name]
    requests_df = filter_changes(changes, table, "delete")
    blocked_request_dfs = []
    if name in DELETE_RESTRICTED_TABLES:
        blocked_keys_df = validate_deletes(staged_tables, table, requests_df).filter(
            "blocking_rows > 0"
        )
        blocked_statements_df = materialize(
            blocked_keys_df.select("statement_id").distinct()
        )
        requests_df = flag_existing_keys(
            requests_df, blocked_statements_df, "statement_id", "refused"
        )
        blocked_request_dfs = [
            with_labels(requests_df.filter("refused"), reason="in_use")
        ]
        requests_df = requests_df.filter("NOT refused")
    rejected_df = union_all(
        [
            _find_unmatched_changes(requests_df, staged_tables, name),
            *blocked_request_dfs,
        ]
    )
    staged_tables.update(delete_rows(staged_tables, table, requests_df, run_time))
    return rejected_df


def _find_unmatched_changes(
    requests_df: DataFrame, tables: Tables, name: str
) -> DataFrame:
    unmatched_df = skew_join(
        requests_df,
        _select_row_keys(tables, name).select("row_key"),
        "row_key",
        "left_anti",
    )
    return with_labels(unmatched_df, reason="unknown_row")


def _find_unsupported_changes(changes: DataFrame) -> DataFrame:
    table_name = F.col("table_name")
    operation = F.col("operation")
    is_supported_edit = table_name.isin(*UPDATABLE_COLUMNS) & operation.isin(
        "update", "delete"
    )
    return with_labels(
        changes.filter(
            ~is_supported_edit
            & ((table_name != PRODUCTS.name) | (operation != "rekey"))
        ),
        reason="unsupported",
    )


def _select_row_keys(tables: Tables, name: str) -> DataFrame:
    return tables[name].select(
        F.lit(name).alias("table_name"), F.col(TABLES[name].id_column).alias("row_key")
    )


def _build_change_report(
    initial_tables: Tables,
    post_delete_tables: Tables,
    rekeys_df: DataFrame,
    applied_df: DataFrame,
    final_tables: Tables,
) -> DataFrame:
    key_dfs = [
        *(_select_row_keys(initial_tables, name) for name in post_delete_tables),
        *(
            _select_row_keys(post_delete_tables, name).withColumn(
                "kept_key", F.col("row_key")
            )
            for name in post_delete_tables
        ),
        rekeys_df.select("table_name", "row_key", "new_value"),
        applied_df.select("table_name", "row_key", "change_id"),
    ]
    id_columns = ("row_key", "kept_key", "new_value", "key_after")
    grouped_by_key = pack_ids(union_all(key_dfs), id_columns).groupBy(
        "table_name", "row_key"
    )
    outcomes_df = grouped_by_key.agg(
        F.coalesce(F.max("new_value"), F.max("kept_key")).alias("key_after"),
        F.sort_array(F.collect_list("change_id")).alias("applied_updates"),
    )
    references_df = union_all(
        final_tables[relation.child.name].selectExpr(
            f"'{relation.parent.name}' AS table_name", f"{relation.column} AS key_after"
        )
        for relation in RELATIONS
    )
    reference_counts_df = (
        pack_ids(references_df, id_columns).groupBy("table_name", "key_after").count()
    )
    report_df = unpack_ids(
        skew_join(outcomes_df, reference_counts_df, ["table_name", "key_after"]),
        id_columns,
    )
    return report_df.select(
        *outcomes_df.columns, coalesce_zero("count").alias("referring_rows")
    )
