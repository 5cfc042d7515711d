"""Schemas of the three incremental feeds that deliver changes made after an extract."""

from marketyard.model.tables import TIMESTAMP_TYPE, Table

CSV_RECORDS = Table(
    "csv_records",
    {
        "record_id": "bigint",
        "table_name": "string",
        "file_name": "string",
        "line_no": "int",
        "received_at": TIMESTAMP_TYPE,
        "record_text": "string",
    },
)

ROW_CHANGES = Table(
    "row_changes",
    {
        "change_id": "bigint",
        "statement_id": "bigint",
        "table_name": "string",
        "operation": "string",
        "row_key": "string",
        "column_name": "string",
        "new_value": "string",
        "changed_at": TIMESTAMP_TYPE,
        "received_at": TIMESTAMP_TYPE,
    },
)

DOCUMENT_FEED = Table(
    "document_feed",
    {
        "feed_id": "bigint",
        "batch_no": "int",
        "collection_name": "string",
        "body": "string",
    },
)

FEEDS = {feed.name: feed for feed in (CSV_RECORDS, ROW_CHANGES, DOCUMENT_FEED)}

# Conflicting changes are resolved last-write-wins, ordered by these columns.
CHANGE_ORDER_COLUMNS = ("changed_at", "change_id")
