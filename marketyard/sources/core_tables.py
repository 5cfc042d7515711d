"""Load, insert into and upsert the core tables, and manage their surrogate keys."""

from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketyard.errors import ConstraintError
from marketyard.model.tables import (
    GEOLOCATION,
    LOAD_TIERS,
    TABLES,
    Table,
    get_parent_relations,
)
from marketyard.operators.joins import apply_bloom_filter, skew_join, anti_join
from marketyard.operators.keys import (
    assign_surrogate_keys,
    get_max_surrogate_key,
    resolve_foreign_keys,
)
from marketyard.operators.ranking import get_latest_per_key
from marketyard.operators.rows import (
    Tables,
    any_of,
    repeat_rows,
    union_all,
    with_audit_columns,
    with_defaults,
)
from marketyard.parallel import run_in_parallel
from marketyard.plans.admission import (
    LOADED,
    get_accepted_rows,
    validate_rows,
    count_outcomes,
    get_rejected_rows,
)
from marketyard.plans.geography import CLEAN_GEOLOCATION_KEY, clean_geolocation
from marketyard.scratch import COMPRESSION_CODEC, materialize
from marketyard.sources.extract import LazyTables
from marketyard.sources.months import append_rows, read_core, replace_tables
from marketyard.sources.warehouse import Release, Snapshot, Warehouse

LOAD_REPORT = "load_report"
LOAD_QUARANTINE = "load_quarantine"
# Geolocation points aggregated into a keyed table, with one row per zip prefix and location.
GEOLOCATION_CLEAN = replace(
    GEOLOCATION, name="geolocation_clean", key=CLEAN_GEOLOCATION_KEY
)


def create_missing_tables(
    warehouse: Warehouse, extract: Tables, run_time: datetime
) -> None:
    """Create the tables missing from the warehouse, without validation. Each is published as soon as it is written."""

    def create_table(name: str) -> None:
        with warehouse.release() as release:
            replace_tables(
                release,
                {
                    name: with_audit_columns(
                        with_defaults(extract[name], TABLES[name]), run_time
                    )
                },
            )

    run_in_parallel(
        warehouse.spark,
        [name for name in TABLES if name not in warehouse],
        create_table,
    )


def load_core(
    release: Release, extract: Tables, run_time: datetime, strict: bool = False
) -> None:
    """Overwrite the nine core tables with the valid rows of an extract, loading parent tables first.

    Also writes all rejected rows to the quarantine table and outcome counts to the load report. Existing rows
    keep their surrogate key and `created_at`. With `strict`, a constraint violation raises `ConstraintError`.

    Geolocation points are aggregated and keyed in `geolocation_clean`. The accepted points are also kept in
    `geolocation`, because medians and distinct point counts cannot be derived from means.
    """
    loaded_tables = LazyTables(partial(read_core, release))

    def load_table(name: str) -> DataFrame:
        table = TABLES[name]
        validated_df = validate_rows(extract[name], table, loaded_tables)
        # Key assignment also materializes the validated rows, so the quarantine and report read only what they need.
        is_accepted = F.col("outcome") == LOADED
        validated_df = (
            materialize(validated_df, COMPRESSION_CODEC)
            if table is GEOLOCATION
            else _assign_surrogate_keys(release, validated_df, table, is_accepted)
        )
        if strict:
            _require_no_rejects(validated_df, table)
        write_tasks = [
            partial(
                _write_core_table,
                release,
                table,
                get_accepted_rows(validated_df),
                run_time,
            )
        ]
        if table is GEOLOCATION:
            write_tasks.append(
                partial(
                    store_places,
                    release,
                    get_accepted_rows(validated_df),
                    run_time,
                    has_copies=False,
                )
            )
        run_in_parallel(release.spark, write_tasks, lambda task: task())
        return validated_df

    validated_dfs = {}
    for tier in LOAD_TIERS:
        validated_dfs |= run_in_parallel(
            release.spark, [table.name for table in tier], load_table
        )
    rejected_df = union_all(
        get_rejected_rows(df, TABLES[name]) for name, df in validated_dfs.items()
    )
    report_df = union_all(
        count_outcomes(df, TABLES[name]) for name, df in validated_dfs.items()
    )
    release.replace_all(
        {LOAD_QUARANTINE: repeat_rows(rejected_df, "row_count"), LOAD_REPORT: report_df}
    )


def store_places(
    release: Release, points: DataFrame, run_time: datetime, has_copies: bool = True
) -> None:
    """Aggregate geolocation points into `geolocation_clean`. Existing locations keep their surrogate key."""
    _write_core_table(
        release,
        GEOLOCATION_CLEAN,
        _assign_surrogate_keys(
            release, clean_geolocation(points, has_copies), GEOLOCATION_CLEAN
        ),
        run_time,
    )


def ensure_surrogate_keys(release: Release, tables: Tables, table: Table) -> None:
    """If a table has no surrogate keys, write it with them and the required foreign keys, without validation."""
    if not has_surrogate_keys(release, table):
        # The hash tie-breaker lets the sort split a heavily duplicated key in an unvalidated table across partitions.
        resolved_df = resolve_foreign_keys(
            tables[table.name], table, tables, needed_only=True
        ).withColumn("_tie", F.xxhash64("*"))
        keyed_df = assign_surrogate_keys(
            resolved_df, [*table.key, "_tie"], table.surrogate
        )
        replace_tables(release, {table.name: keyed_df.drop("_tie")})


def insert_rows(
    release: Release, tables: Tables, table: Table, rows: DataFrame, run_time: datetime
) -> None:
    """Append valid rows with new keys to a table. `tables` must contain its current data and its parent tables."""
    if table.name not in release:
        replace_tables(release, {table.name: tables[table.name]})
    inserts_df = with_defaults(rows.select(table.flat_columns), table)
    append_rows(
        release,
        table.name,
        _add_audit_and_key_columns(release, tables, table, inserts_df, run_time),
    )
    _record_key_high_water_mark(release, table)


def upsert_rows(
    release: Release, tables: Tables, table: Table, rows: DataFrame, run_time: datetime
) -> None:
    """Upsert valid rows, which must be unique per key. Matched rows have their source columns overwritten.

    If several existing rows match an incoming key, they are deduplicated to one.
    """
    existing_df = tables[table.name]
    key_columns = list(table.key)
    rows = rows.select(table.flat_columns)
    foreign_keys = [
        relation.parent.surrogate
        for relation in get_parent_relations(table)
        if relation.parent.surrogate in existing_df.columns
    ]
    preserved_df = existing_df.drop(
        *foreign_keys, *(name for name in table.flat_columns if name not in key_columns)
    )
    matched_df = skew_join(
        apply_bloom_filter(preserved_df, rows, *key_columns), rows, key_columns, "inner"
    )
    updates_df = materialize(
        get_latest_per_key(matched_df, key_columns, preserved_df.columns),
        COMPRESSION_CODEC,
    )
    inserts_df = with_defaults(
        rows.join(updates_df.select(key_columns), key_columns, "left_anti"), table
    )
    upserted_df = _add_audit_and_key_columns(
        release,
        _prune_parent_tables(rows, table, tables),
        table,
        union_all([updates_df, inserts_df]),
        run_time,
    )

    has_null_foreign_key = any_of(map(F.isnull, foreign_keys))
    unmatched_dfs = [
        anti_join(existing_df.filter(~has_null_foreign_key), rows, *key_columns)
    ]
    if foreign_keys:
        # Backfill the foreign keys of rows that were loaded before their late-arriving parent.
        unresolved_df = existing_df.filter(has_null_foreign_key)
        parent_tables = _prune_parent_tables(unresolved_df, table, tables)
        unmatched_dfs.append(
            resolve_foreign_keys(
                skew_join(
                    unresolved_df, rows.select(key_columns), key_columns, "left_anti"
                ),
                table,
                parent_tables,
            )
        )
    replace_tables(release, {table.name: union_all([*unmatched_dfs, upserted_df])})
    _record_key_high_water_mark(release, table)


def _prune_parent_tables(rows: DataFrame, table: Table, tables: Tables) -> Tables:
    """Bloom-filter the parent tables down to the keys referenced by `rows`. False positives may remain."""
    join_keys = {
        relation.parent.name: relation.column
        for relation in get_parent_relations(table)
    }
    return LazyTables(
        lambda name: apply_bloom_filter(tables[name], rows, join_keys[name])
    )


def _write_core_table(
    release: Release, table: Table, rows: DataFrame, run_time: datetime
) -> None:
    replace_tables(
        release, {table.name: with_audit_columns(with_defaults(rows, table), run_time)}
    )
    _record_key_high_water_mark(release, table)


def _add_audit_and_key_columns(
    release: Release, tables: Tables, table: Table, rows: DataFrame, run_time: datetime
) -> DataFrame:
    """Add audit columns to `rows`, plus surrogate and foreign keys if the stored table has surrogate keys."""
    if has_surrogate_keys(release, table):
        rows = resolve_foreign_keys(rows, table, tables)
        rows = assign_surrogate_keys(
            rows,
            table.key,
            table.surrogate,
            _record_key_high_water_mark(release, table),
        )
    return with_audit_columns(rows, run_time)


def _assign_surrogate_keys(
    release: Release, rows: DataFrame, table: Table, eligible: Column | None = None
) -> DataFrame:
    """Assign surrogate keys to `rows`. Existing rows keep their key and `created_at`; others get a new key."""
    if has_surrogate_keys(release, table):
        earliest_key = F.min(F.struct(table.surrogate, "created_at")).alias("old")
        existing_keys = release.read(table.name).groupBy(*table.key).agg(earliest_key)
        joined_df = skew_join(
            rows, existing_keys.select(*table.key, "old.*"), table.key, nulls_match=True
        )
        rows = joined_df.select(table.surrogate, *rows.columns, "created_at")
    return assign_surrogate_keys(
        rows,
        table.key,
        table.surrogate,
        _record_key_high_water_mark(release, table),
        eligible,
    )


def has_surrogate_keys(snapshot: Snapshot, table: Table) -> bool:
    """Return whether the table exists in the snapshot and has a surrogate key column."""
    return (
        table.name in snapshot and table.surrogate in snapshot.schema(table.name).names
    )


def _record_key_high_water_mark(release: Release, table: Table) -> int:
    """Record and return the highest surrogate key ever issued, so that keys of deleted rows are never reused."""
    if not has_surrogate_keys(release, table):
        return 0
    mark_name = f"last_key:{table.name}"
    release.marks[mark_name] = max(
        get_max_surrogate_key(release.read(table.name), table.surrogate),
        release.marks.get(mark_name, 0),
    )
    return release.marks[mark_name]


def _require_no_rejects(validated_df: DataFrame, table: Table) -> None:
    rejected_df = get_rejected_rows(validated_df, table)
    # Exact duplicates do not violate any constraint in a table without a key.
    violation = rejected_df.filter(
        "row_count > 0" if table.key else "outcome != 'copy'"
    ).first()
    if violation:
        raise ConstraintError(
            f"A row of {table.name} was rejected as '{violation.outcome}': {violation.row_json}"
        )
