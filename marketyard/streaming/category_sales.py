"""Monthly sales by category, updated incrementally from a stream of order items.

The job runs as two chained queries because Spark only splits skewed join keys in stateless queries.
The first enriches each item with its month and category; the second deduplicates redeliveries and aggregates.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketyard.functions.measures import sum_money
from marketyard.model.tables import ITEMS
from marketyard.operators.rows import Tables
from marketyard.plans.sales import sales_lines
from marketyard.sources.warehouse import Release, Warehouse
from marketyard.streaming.runner import publish_batches, run, get_checkpoint_path

CATEGORY_SALES_TABLE = "category_sales"


def track_category_sales(
    items: DataFrame, tables: Tables, warehouse: Warehouse, every: str | None = None
) -> list[StreamingQuery]:
    """Maintain sales totals for a stream of items, looking up orders, products and categories in `tables`."""
    lines = sales_lines(items, tables, ["month", "category"])
    lines = lines.select(*ITEMS.columns, "sales_month", "category_name")
    staging_path = get_checkpoint_path(warehouse, "sales_lines_data")
    enrichment_query = run(
        lines.writeStream.format("parquet").option("path", staging_path),
        warehouse,
        "sales_lines",
        every,
    )

    def process_batch(release: Release, totals: DataFrame) -> None:
        release.replace(CATEGORY_SALES_TABLE, totals)

    totals = _aggregate_category_sales(
        warehouse.spark.readStream.schema(lines.schema).parquet(staging_path)
    )
    return [
        enrichment_query,
        publish_batches(
            totals, warehouse, CATEGORY_SALES_TABLE, process_batch, every, "complete"
        ),
    ]


def _aggregate_category_sales(lines: DataFrame) -> DataFrame:
    # Streaming aggregations don't support distinct counts, so each line also emits a row with a null item.
    # Deduplication leaves exactly one such row per order and category, and counting those gives the order count.
    item_or_null = F.explode(
        F.array(F.struct(*ITEMS.flat_columns[1:]), F.lit(None))
    ).alias("item")
    deduplicated = lines.select(
        "sales_month", "category_name", "order_id", item_or_null
    ).dropDuplicates()
    return deduplicated.groupBy("sales_month", "category_name").agg(
        F.count_if(F.isnull("item")).alias("orders_count"),
        F.count("item").alias("items_count"),
        sum_money("item.price").alias("gross_sales"),
        sum_money("item.freight_value").alias("freight_total"),
    )
