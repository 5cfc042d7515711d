"""Query interface for document collections."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from marketyard.operators.ranking import SortOrder


def find(
    documents_df: DataFrame,
    where: Column | str | None = None,
    fields: Sequence[Column | str] = ("*",),
    order_by: SortOrder = (),
    limit: int | None = None,
) -> DataFrame:
    """Filter, sort, limit and project nested documents by any dotted path.

    Nested filters and projections are pushed down to the Parquet scan, and a sort with a limit keeps only the
    top rows in each task.
    """
    if where is not None:
        documents_df = documents_df.filter(where)
    if order_by:
        documents_df = documents_df.orderBy(*order_by)
    if limit is not None:
        documents_df = documents_df.limit(limit)
    return documents_df.select(*fields)
