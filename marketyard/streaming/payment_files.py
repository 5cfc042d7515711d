"""Streaming ingestion of payment records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketyard.functions.measures import sum_money
from marketyard.model.tables import ORDERS, PAYMENTS
from marketyard.operators.joins import semi_join
from marketyard.operators.records import (
    LINEAGE_COLUMNS,
    parse_records,
    validate_records,
)
from marketyard.operators.rows import Tables, with_labels, union_all
from marketyard.scratch import cached
from marketyard.sources.warehouse import Release, Snapshot, Warehouse
from marketyard.streaming.runner import publish_batches

STAGING_TABLE = "payment_staging"
QUARANTINE_TABLE = "payment_quarantine"


def ingest_payments(
    records: DataFrame, tables: Tables, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Validate each streamed payment record independently and append it to the staging or quarantine table."""

    def process_batch(release: Release, batch: DataFrame) -> None:
        with cached(batch) as parsed:
            orders = semi_join(tables[ORDERS.name], parsed, "order_id")
            with cached(
                validate_records(parsed, PAYMENTS, {ORDERS.name: orders})
            ) as validated:
                accepted = (
                    validated.filter("fault IS NULL")
                    .select(*LINEAGE_COLUMNS, *PAYMENTS.columns)
                    .drop("record_text")
                )
                rejected = validated.filter("fault IS NOT NULL").selectExpr(
                    *LINEAGE_COLUMNS, "fault AS outcome"
                )
                release.append_all(
                    {STAGING_TABLE: accepted, QUARANTINE_TABLE: rejected}
                )

    return publish_batches(
        parse_records(records, PAYMENTS),
        warehouse,
        "payment_files",
        process_batch,
        every,
    )


def summarize_daily_outcomes(snapshot: Snapshot) -> DataFrame:
    """Return the record count and accepted payment value per received date and outcome."""
    records = union_all(
        [
            with_labels(snapshot.read(STAGING_TABLE), outcome="accepted"),
            snapshot.read(QUARANTINE_TABLE),
        ]
    )
    return records.groupBy(
        F.to_date("received_at").alias("received_day"), "outcome"
    ).agg(
        F.count("*").alias("record_count"),
        sum_money("payment_value").alias("accepted_value"),
    )
