"""Exact data profiling for any set of named tables."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType, StructField, TimestampNTZType

from marketyard.functions.measures import coalesce_zero
from marketyard.functions.times import format_timestamp
from marketyard.model.tables import Relation
from marketyard.operators.joins import skew_join
from marketyard.operators.quantiles import compute_exact_quantiles
from marketyard.operators.rows import Tables, deduplicate_with_counts, union_all
from marketyard.parallel import run_in_parallel
from marketyard.scratch import materialize

COLUMN_KEY = ["table_name", "column_name"]
QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}


def aggregate_per_column(
    tables: Tables, build_metrics: Callable[[StructField], Mapping[str, str]]
) -> DataFrame:
    """Return one row of metrics per table and column, scanning each table once.

    `build_metrics(field)` maps metric names to SQL aggregate expressions. An empty mapping skips the column.
    """
    metric_dfs = []
    for table_name, df in tables.items():
        struct_exprs = []
        for field in df.schema:
            if agg_exprs := [
                f"{sql} AS {metric}" for metric, sql in build_metrics(field).items()
            ]:
                struct_exprs.append(
                    f"struct('{table_name}' AS table_name, '{field.name}' AS column_name, {', '.join(agg_exprs)})"
                )
        if struct_exprs:
            metric_dfs.append(
                df.selectExpr(f"inline(array({', '.join(struct_exprs)}))")
            )
    return union_all(metric_dfs)


def unpivot_values(
    tables: Tables, convert: Callable[[StructField], Column | None]
) -> tuple[DataFrame, DataFrame]:
    """Unpivot the columns for which `convert` returns an expression, dropping null values.

    Returns the (`column_no`, `value`) rows and a lookup from `column_no` to table and column name. An integer
    is a much cheaper grouping key than two strings.
    """
    unpivoted_dfs, name_structs = [], []
    for table_name, df in tables.items():
        value_exprs = {
            field.name: expr
            for field in df.schema
            if (expr := convert(field)) is not None
        }
        if value_exprs:
            exploded_df = df.select(F.posexplode(F.array(*value_exprs.values())))
            unpivoted_dfs.append(
                exploded_df.selectExpr(
                    f"pos + {len(name_structs)} AS column_no", "col AS value"
                )
            )
            name_structs += [
                f"struct('{table_name}' AS table_name, '{name}' AS column_name)"
                for name in value_exprs
            ]
    lookup_df = unpivoted_dfs[0].sparkSession.sql(
        f"SELECT pos AS column_no, col.* FROM posexplode(array({', '.join(name_structs)}))"
    )
    return union_all(unpivoted_dfs).filter("value IS NOT NULL"), lookup_df


def null_cells(df: DataFrame) -> Column:
    """Return an expression that counts the null values in each row."""
    return F.expr(" + ".join(f"int(`{name}` IS NULL)" for name in df.columns))


def profile_table_shapes(tables: Tables) -> DataFrame:
    """Return the row count, column count and column names of each table."""
    return union_all(
        df.agg(
            F.lit(table_name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.lit(len(df.columns)).alias("column_count"),
            F.lit(df.columns).alias("column_names"),
        )
        for table_name, df in tables.items()
    )


def profile_completeness(tables: Tables) -> DataFrame:
    """Return each column's data type and null statistics, ranking columns that have nulls by null percentage."""
    counts_df = aggregate_per_column(
        tables,
        lambda field: {
            "data_type": f"'{field.dataType.simpleString()}'",
            "non_null_count": f"count(`{field.name}`)",
            "null_count": f"count(*) - count(`{field.name}`)",
        },
    )
    # Use decimal arithmetic so that half-even rounding detects exact ties.
    scaled_null_count = (F.col("null_count") * 100).cast("decimal(18,0)")
    row_count = (F.col("null_count") + F.col("non_null_count")).cast("decimal(18,0)")
    null_percent = F.bround(F.try_divide(scaled_null_count, row_count), 2).cast(
        "decimal(5,2)"
    )
    # The window processes only one row per column, regardless of table size.
    has_nulls = F.col("null_count") > 0
    null_rank = F.row_number().over(
        Window.partitionBy(has_nulls).orderBy(F.desc("null_percent"), *COLUMN_KEY)
    )
    return counts_df.withColumn("null_percent", null_percent).withColumn(
        "null_rank", F.when(has_nulls, null_rank)
    )


def describe_numbers(tables: Tables) -> DataFrame:
    """Return the count, mean, sample standard deviation, min, max and exact quartiles of each numeric column."""

    def to_double(field: StructField) -> Column | None:
        return (
            F.col(field.name).cast("double")
            if isinstance(field.dataType, NumericType)
            else None
        )

    values_df, lookup_df = unpivot_values(tables, to_double)
    quantiles = {"min_value": 0, **QUARTILES, "max_value": 1}
    stats_df = compute_exact_quantiles(
        values_df, ["column_no"], "value", quantiles, moments=True
    )
    return (
        lookup_df.join(stats_df, "column_no", "left")
        .drop("column_no")
        .fillna(0, ["value_count"])
    )


def describe_text(tables: Tables) -> DataFrame:
    """Return the count, distinct count and mode of each string or timestamp column. The smallest value wins ties."""

    def to_string(field: StructField) -> Column | None:
        if isinstance(field.dataType, TimestampNTZType):
            return format_timestamp(F.col(field.name))
        return F.col(field.name) if isinstance(field.dataType, StringType) else None

    values_df, lookup_df = unpivot_values(tables, to_string)
    counts_df = values_df.groupBy("column_no", "value").count()
    stats_df = counts_df.groupBy("column_no").agg(
        F.sum("count").alias("value_count"),
        F.count("*").alias("unique_count"),
        F.min(F.struct(-F.col("count"), "value"))["value"].alias("top_value"),
        F.max("count").alias("top_count"),
    )
    return (
        lookup_df.join(stats_df, "column_no", "left")
        .drop("column_no")
        .fillna(0, ["value_count", "unique_count"])
    )


def key_profile(tables: Tables, key_columns: Mapping[str, str]) -> DataFrame:
    """Count the duplicate rows, distinct keys and duplicate keys of each table in `key_columns`.

    Only the key column is shuffled for the whole table. Full rows are compared only for duplicate keys.
    """

    def profile_table(table_name: str) -> DataFrame:
        df = tables[table_name]
        key_column = key_columns[table_name]
        duplicate_keys_df = materialize(
            df.groupBy(key_column).count().filter("count > 1")
        )
        deduplicated_df = deduplicate_with_counts(
            skew_join(
                df,
                duplicate_keys_df.select(key_column),
                key_column,
                "left_semi",
                nulls_match=True,
            )
        )
        partial_count_dfs = [
            df.selectExpr("1L AS rows", f"bigint({key_column} IS NOT NULL) AS values"),
            duplicate_keys_df.filter(F.isnotnull(key_column)).selectExpr(
                "1 - count AS values"
            ),
            deduplicated_df.selectExpr("copies - 1 AS copies"),
        ]
        row_count, duplicate_count, distinct_count = (
            coalesce_zero(F.sum(metric)) for metric in ("rows", "copies", "values")
        )
        return union_all(partial_count_dfs).agg(
            F.lit(table_name).alias("table_name"),
            row_count.alias("row_count"),
            duplicate_count.alias("duplicate_rows"),
            F.lit(key_column).alias("key_column"),
            distinct_count.alias("distinct_values"),
            (row_count - distinct_count).alias("key_duplicates"),
        )

    return union_all(
        run_in_parallel(
            tables[next(iter(key_columns))].sparkSession, key_columns, profile_table
        ).values()
    )


def audit_relations(tables: Tables, relations: Sequence[Relation]) -> DataFrame:
    """Count the distinct child keys, parent keys and orphaned child keys of each relation.

    All relations share one shuffle, which builds a bitmask per value of the columns that contain it.
    """
    key_columns = {
        (table.name, rel.column)
        for rel in relations
        for table in (rel.child, rel.parent)
    }
    column_bits = {
        key_column: 1 << index for index, key_column in enumerate(sorted(key_columns))
    }
    struct_exprs = []
    for relation in relations:
        child, parent, column = (
            relation.child.name,
            relation.parent.name,
            relation.column,
        )
        child_bit = column_bits[child, column]
        parent_bit = column_bits[parent, column]
        struct_exprs.append(
            f"""struct(
                '{child}' AS from_table, '{column}' AS from_column,
                '{parent}' AS to_table, '{column}' AS to_column,
                count_if(seen & {child_bit} != 0) AS source_values,
                count_if(seen & {parent_bit} != 0) AS target_values,
                count_if(seen & {child_bit | parent_bit} = {child_bit}) AS orphan_values)"""
        )
    values_df = union_all(
        tables[table_name].selectExpr(f"string({column}) AS value", f"{bit}L AS seen")
        for (table_name, column), bit in column_bits.items()
    )
    bitmasks_df = (
        values_df.filter("value IS NOT NULL")
        .groupBy("value")
        .agg(F.bit_or("seen").alias("seen"))
    )
    return bitmasks_df.selectExpr(f"inline(array({', '.join(struct_exprs)}))")
