"""Jobs that ingest CSV files delivered by partners."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketyard.functions.measures import sum_money
from marketyard.jobs.defaults import EXTRACT_TIME, RUN_TIME
from marketyard.model.tables import (
    CUSTOMERS,
    ITEMS,
    ORDER_TIMESTAMP_COLUMNS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    REVIEWS,
    SELLERS,
    TABLES,
    Table,
)
from marketyard.operators.joins import flag_existing_keys, apply_bloom_filter, skew_join
from marketyard.operators.ranking import get_latest_per_key
from marketyard.operators.records import (
    LINEAGE_COLUMNS,
    parse_records,
    flag_duplicates,
    validate_records,
)
from marketyard.operators.rows import Tables, with_labels, union_all, with_audit_columns
from marketyard.parallel import run_in_parallel
from marketyard.scratch import COMPRESSION_CODEC, checkpoint, materialize
from marketyard.sources.core_tables import (
    ensure_surrogate_keys,
    insert_rows,
    upsert_rows,
)
from marketyard.sources.extract import get_current_tables, read_table
from marketyard.sources.months import replace_tables
from marketyard.sources.warehouse import Release, Warehouse

PAYMENT_FILES_TABLE = "payment_files"
PAYMENT_RECORDS_TABLE = "payment_records"
RECORD_OUTCOMES_TABLE = "record_outcomes"
RECORD_QUARANTINE_TABLE = "record_quarantine"

# Tables loaded from delivered files (parents first), and the sort columns that determine the latest record per key.
_INGESTED_TABLES = (CUSTOMERS, ORDERS, ITEMS, PAYMENTS, REVIEWS)
_ARRIVAL_ORDER = ["received_at", "record_id"]


def read_review_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage delivered reviews as typed rows and store malformed records in their raw form."""
    records = checkpoint(_read_conformed_records(spark, data_dir, REVIEWS))
    warehouse = Warehouse(spark, output_dir)
    warehouse.publish_all(
        {
            "review_staging": records.filter("NOT malformed").select(
                "record_id", *REVIEWS.columns
            ),
            "malformed_reviews": records.filter("malformed").select(*LINEAGE_COLUMNS),
        }
    )
    staged = with_labels(warehouse.read("review_staging"), malformed=False)
    malformed = with_labels(warehouse.read("malformed_reviews"), malformed=True)
    return union_all([staged, malformed]).select(
        "record_id", "malformed", *REVIEWS.columns
    )


def parse_order_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the five timestamps of each well-formed order record and count the parse failures."""
    records = _read_conformed_records(spark, data_dir, ORDERS).filter("NOT malformed")
    return records.selectExpr(
        "record_id",
        "order_id",
        *ORDER_TIMESTAMP_COLUMNS,
        "size(bad_columns) AS unparsed_count"
    )


def conform_item_records(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Cast each well-formed item record to the table schema and list the columns that failed to cast."""
    records = _read_conformed_records(spark, data_dir, ITEMS).filter("NOT malformed")
    return with_audit_columns(
        records.select("record_id", *ITEMS.columns, "bad_columns"), run_time
    )


def load_payment_files_all_or_nothing(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
    extracted_at: datetime = EXTRACT_TIME,
) -> DataFrame:
    """Append the payment files in which every record is valid, and return each file's validation result.

    Every record is logged with its `fault`, so the result does not depend on how deliveries are batched into runs and
    nothing is loaded twice. If a late-arriving record invalidates a loaded file, that file's payments are rolled back.
    """
    warehouse = Warehouse(spark, output_dir)
    key = list(PAYMENTS.key)
    tables = get_current_tables(warehouse, data_dir, extracted_at)
    records = _read_conformed_records(spark, data_dir, PAYMENTS)
    history_dfs = []
    non_file_payments = tables[PAYMENTS.name]
    if PAYMENT_RECORDS_TABLE in warehouse:
        history_dfs = [
            warehouse.read(PAYMENT_RECORDS_TABLE)
            .drop("was_loaded")
            .withColumnRenamed("loaded", "was_loaded")
        ]
        records = records.join(history_dfs[0], "record_id", "left_anti")
        non_file_payments = skew_join(
            non_file_payments,
            history_dfs[0].filter("was_loaded").select(key),
            key,
            "left_anti",
        )
    validated = checkpoint(
        union_all(
            [
                with_labels(
                    validate_records(records, PAYMENTS, tables), was_loaded=False
                ),
                *history_dfs,
            ]
        )
    )
    validated = checkpoint(flag_duplicates(validated, PAYMENTS, non_file_payments))

    file_results = _summarize_file_validation(validated)
    audit_tables = {
        PAYMENT_FILES_TABLE: file_results,
        PAYMENT_RECORDS_TABLE: skew_join(
            validated, file_results.select("file_name", "loaded"), "file_name"
        ),
        "payment_refusals": validated.filter("fault IS NOT NULL").select(
            *LINEAGE_COLUMNS, "fault"
        ),
    }
    with warehouse.release() as release:
        release.replace_all(audit_tables)
        record_log = release.read(PAYMENT_RECORDS_TABLE)
        rollback_keys = record_log.filter("was_loaded AND NOT loaded").select(key)
        if history_dfs and not rollback_keys.isEmpty():
            replace_tables(
                release,
                {
                    PAYMENTS.name: skew_join(
                        tables[PAYMENTS.name], rollback_keys, key, "left_anti"
                    )
                },
            )
        insert_rows(
            release,
            tables,
            PAYMENTS,
            record_log.filter("loaded AND NOT was_loaded"),
            run_time,
        )
    return warehouse.read(PAYMENT_FILES_TABLE)


def load_delivered_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
    extracted_at: datetime = EXTRACT_TIME,
) -> DataFrame:
    """Upsert delivered customers, orders, items, payments and reviews in one release and return each record's outcome.

    Records rejected as 'malformed', 'type', 'missing', 'invalid' or 'orphan' are written to `record_quarantine`.
    The latest valid record per key is 'inserted' or 'updated', and the rest are 'superseded'. Surrogate keys are added
    to tables that lack them. Later runs process only new records and retry orphans, whose parent may have arrived.
    """
    warehouse = Warehouse(spark, output_dir)
    records = read_table(spark, data_dir, "csv_records")
    prior_outcomes = (
        warehouse.read(RECORD_OUTCOMES_TABLE).filter("outcome != 'orphan'")
        if RECORD_OUTCOMES_TABLE in warehouse
        else None
    )
    if prior_outcomes is not None:
        orphans = (
            warehouse.read(RECORD_QUARANTINE_TABLE)
            .filter("outcome = 'orphan'")
            .drop("outcome")
        )
        records = records.join(
            warehouse.read(RECORD_OUTCOMES_TABLE), "record_id", "left_anti"
        ).unionByName(orphans)

    def load_table(table: Table) -> DataFrame | None:
        ensure_surrogate_keys(
            release, get_current_tables(release, data_dir, extracted_at), table
        )
        if table in _INGESTED_TABLES:
            tables = get_current_tables(release, data_dir, extracted_at)
            return _merge_records(
                release, tables, table, records, prior_outcomes, run_time
            )
        return None

    with warehouse.release() as release:
        results = {}
        for tier in (
            (CUSTOMERS, SELLERS, PRODUCTS),
            (ORDERS,),
            (ITEMS, PAYMENTS, REVIEWS),
        ):
            results |= run_in_parallel(
                spark,
                [table.name for table in tier],
                lambda name: load_table(TABLES[name]),
            )
        results = union_all(results[table.name] for table in _INGESTED_TABLES)
        outcomes = [results.select("table_name", "outcome", "row_key", *_ARRIVAL_ORDER)]
        rejected = [
            results.filter("fault IS NOT NULL").select(
                "table_name", *LINEAGE_COLUMNS, "outcome"
            )
        ]
        if prior_outcomes is not None:
            outcomes.append(prior_outcomes)
            rejected.append(
                warehouse.read(RECORD_QUARANTINE_TABLE).filter("outcome != 'orphan'")
            )
        release.replace_all(
            {
                RECORD_OUTCOMES_TABLE: union_all(outcomes),
                RECORD_QUARANTINE_TABLE: union_all(rejected),
            }
        )
    return warehouse.read(RECORD_OUTCOMES_TABLE).select(
        "record_id", "table_name", "outcome"
    )


def merge_order_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
    extracted_at: datetime = EXTRACT_TIME,
) -> DataFrame:
    """Upsert the latest valid record per order from delivered files and return all orders with their merge `action`."""
    warehouse = Warehouse(spark, output_dir)
    tables = get_current_tables(warehouse, data_dir, extracted_at)
    validated = checkpoint(
        validate_records(
            _read_conformed_records(spark, data_dir, ORDERS), ORDERS, tables
        )
    )
    valid_records = validated.filter("fault IS NULL").select(
        *_ARRIVAL_ORDER, *ORDERS.flat_columns
    )
    latest_records = materialize(
        get_latest_per_key(valid_records, ORDERS.key, _ARRIVAL_ORDER)
    )
    actions = flag_existing_keys(
        latest_records, tables[ORDERS.name], "order_id", "resent"
    ).selectExpr("order_id", "IF(resent, 'updated', 'inserted') AS action")
    rejected = validated.filter("fault IS NOT NULL").selectExpr(
        *LINEAGE_COLUMNS, "fault AS reason"
    )
    with warehouse.release() as release:
        upsert_rows(release, tables, ORDERS, latest_records, run_time)
        release.replace_all({"merged_orders": actions, "order_quarantine": rejected})

    merged = warehouse.read(ORDERS.name).join(
        warehouse.read("merged_orders"), "order_id", "left"
    )
    return merged.fillna({"action": "kept"}).select(
        *ORDERS.flat_columns, "action", "updated_at"
    )


def _merge_records(
    release: Release,
    tables: Tables,
    table: Table,
    records: DataFrame,
    prior_outcomes: DataFrame | None,
    run_time: datetime,
) -> DataFrame:
    """Upsert a table's valid records unless superseded by a later one, and return all records with their `outcome`."""
    key = list(table.key)
    validated = validate_records(parse_records(records, table), table, tables)
    validated = materialize(
        validated.withColumn(
            "row_key", F.when(F.isnull("fault"), F.to_json(F.struct(*key)))
        ),
        COMPRESSION_CODEC,
    )
    candidates = validated.select("row_key", *_ARRIVAL_ORDER)
    if prior_outcomes is not None:
        candidates = candidates.unionByName(
            prior_outcomes.filter(F.col("table_name") == table.name).select(
                candidates.columns
            )
        )
    latest_ids = get_latest_per_key(
        candidates.filter("row_key IS NOT NULL"), ["row_key"], _ARRIVAL_ORDER
    )
    payloads = validated.select("record_id", *table.flat_columns)
    latest_records = materialize(
        payloads.join(latest_ids, "record_id", "left_semi").dropDuplicates(
            ["record_id"]
        ),
        COMPRESSION_CODEC,
    )

    existing_keys = apply_bloom_filter(
        tables[table.name].select(key), latest_records, *key
    ).distinct()
    action_expr = "IF(resent, 'updated', 'inserted') AS action"
    actions = materialize(
        flag_existing_keys(latest_records, existing_keys, key, "resent").selectExpr(
            "record_id", action_expr
        )
    )
    upsert_rows(release, tables, table, latest_records, run_time)
    outcome = F.expr(
        "coalesce(IF(fault = 'negative', 'invalid', fault), action, 'superseded')"
    )
    return with_labels(
        validated.join(actions, "record_id", "left"), table_name=table.name
    ).withColumn("outcome", outcome)


def _read_conformed_records(
    spark: SparkSession, data_dir: str, table: Table
) -> DataFrame:
    return parse_records(read_table(spark, data_dir, "csv_records"), table)


def _summarize_file_validation(validated: DataFrame) -> DataFrame:
    is_valid_file = F.count("fault") == 0
    first_error = F.min(
        F.when(F.isnotnull("fault"), F.struct("line_no", "record_id", "fault"))
    )
    return validated.groupBy("file_name").agg(
        F.count("*").alias("record_count"),
        F.count("fault").alias("fault_count"),
        is_valid_file.alias("loaded"),
        first_error["line_no"].alias("first_bad_line"),
        first_error["fault"].alias("first_fault"),
        F.when(is_valid_file, sum_money("payment_value"))
        .otherwise(0)
        .alias("loaded_value"),
    )
