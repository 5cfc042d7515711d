"""Compact, lossless encoding of source IDs to reduce shuffle size.

IDs make up most of a shuffled row, and Spark's default codec cannot compress random digits. An ID of 32 lower-case
hex digits is packed into 16 bytes. Any other ID keeps its bytes and gets a prefix of zeros, which compresses well
and makes it longer than 16 bytes. Packing therefore preserves equality, but not necessarily sort order.
"""

from collections.abc import Collection, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketyard.model.tables import CUSTOMERS, ORDERS, PRODUCTS, SELLERS
from marketyard.operators.rows import Tables

_SURROGATE_KEYS = {
    table.id_column: table.surrogate for table in (CUSTOMERS, ORDERS, PRODUCTS, SELLERS)
}
_SOURCE_ID_COLUMNS = {name: f"_source_{name}" for name in _SURROGATE_KEYS}
_ID_COLUMNS = (
    *_SURROGATE_KEYS,
    *_SOURCE_ID_COLUMNS.values(),
    "customer_unique_id",
    "review_id",
)
_PACKED_BYTES = 16


def pack_id_sql(id_expr: str) -> str:
    """Return a SQL expression that packs a string ID into binary. Nulls are preserved."""
    is_hex = f"{id_expr} RLIKE '(?s)^[0-9a-f]{{{2 * _PACKED_BYTES}}}(?!.)'"
    return f"IF({is_hex}, unhex({id_expr}), concat(X'{'00' * (_PACKED_BYTES + 1)}', binary({id_expr})))"


def unpack_id_sql(packed_expr: str) -> str:
    """Return a SQL expression that decodes a packed ID to its original string."""
    non_hex_id = f"string(substring({packed_expr}, {_PACKED_BYTES + 2}))"
    return f"IF(length({packed_expr}) = {_PACKED_BYTES}, lower(hex({packed_expr})), {non_hex_id})"


def pack_ids(df: DataFrame, columns: Collection[str] = _ID_COLUMNS) -> DataFrame:
    """Pack the ID `columns` that are present in `df` as strings."""
    string_columns = [
        name for name, dtype in df.dtypes if name in columns and dtype == "string"
    ]
    return df.withColumns({name: F.expr(pack_id_sql(name)) for name in string_columns})


def unpack_ids(df: DataFrame, columns: Collection[str] = _ID_COLUMNS) -> DataFrame:
    """Restore the ID `columns` to strings, whether they were packed or replaced with surrogate keys."""
    source_columns = {
        name: source
        for name, source in _SOURCE_ID_COLUMNS.items()
        if name in columns and source in df.columns
    }
    if source_columns:
        df = df.withColumns(
            {name: F.col(source) for name, source in source_columns.items()}
        ).drop(*source_columns.values())
    packed_columns = [
        name for name, dtype in df.dtypes if name in columns and dtype == "binary"
    ]
    return df.withColumns(
        {name: F.expr(unpack_id_sql(name)) for name in packed_columns}
    )


def replace_ids_with_surrogates(df: DataFrame) -> DataFrame:
    """Replace IDs with their even smaller surrogate keys, saving the original IDs for `unpack_ids`.

    Only use this on validated tables, where every foreign key has been resolved to its parent's surrogate key.
    """
    surrogate_keys = {
        name: key for name, key in _SURROGATE_KEYS.items() if key in df.columns
    }
    with_source_ids_df = df.withColumns(
        {_SOURCE_ID_COLUMNS[name]: F.col(name) for name in surrogate_keys}
    )
    return with_source_ids_df.withColumns(
        {name: F.col(key) for name, key in surrogate_keys.items()}
    )


def get_source_id_columns(df: DataFrame, id_column: str) -> list[str]:
    """Return the column, if any, in which `replace_ids_with_surrogates` saved the original `id_column`."""
    return [column for column in df.columns if column == _SOURCE_ID_COLUMNS[id_column]]


def packed_tables(tables: Tables, *table_names: str) -> Tables:
    """Return the named tables with their IDs packed."""
    return {name: pack_ids(tables[name]) for name in table_names}


def get_packed_sort_keys(packed_df: DataFrame, columns: Iterable[str]) -> list[Column]:
    """Return sort expressions that order packed rows by the unpacked values of `columns`."""
    packed_columns = {
        name
        for name, dtype in packed_df.dtypes
        if name in _ID_COLUMNS and dtype == "binary"
    }
    return [
        F.expr(unpack_id_sql(name)) if name in packed_columns else F.col(name)
        for name in columns
    ]
