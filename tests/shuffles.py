"""Helpers for measuring shuffle writes on synthetic marketplace tables with automatic broadcast joins disabled."""

from marketyard.jobs.defaults import EXTRACT_TIME
from marketyard.model.tables import TABLES
from marketyard.operators.rows import with_audit_columns

NUM_ROWS = 4000


def make_non_broadcast_tables(spark):
    """Build tables in which every string ID column of row n holds the MD5 hex digest of n."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.shuffle.partitions", 2)

    def build_value_expr(name, data_type):
        if data_type == "string":
            return "md5(string(id))" if name.endswith("_id") else "'{}'"
        return "1" if data_type in ("int", "bigint") else "NULL"

    def build_table_df(table):
        columns = [
            f"CAST({build_value_expr(name, data_type)} AS {data_type}) AS {name}"
            for name, data_type in table.columns.items()
        ]
        return session.range(
            NUM_ROWS if len(columns) > 2 else 1, numPartitions=2
        ).selectExpr(*columns)

    return {
        name: with_audit_columns(build_table_df(table), EXTRACT_TIME)
        for name, table in TABLES.items()
    }


def measure_shuffle_write(df, unit):
    """Execute `df` and return its total shuffle write in `unit`, either 'Records' or 'Bytes'."""

    def sum_shuffle_writes(node):
        node_type = node.getClass().getSimpleName()
        if node_type == "AdaptiveSparkPlanExec":
            return sum_shuffle_writes(node.executedPlan())
        if node_type.endswith("QueryStageExec"):
            return sum_shuffle_writes(node.plan())
        written = (
            node.metrics().apply(f"shuffle{unit}Written").value()
            if node_type == "ShuffleExchangeExec"
            else 0
        )
        return written + sum(
            sum_shuffle_writes(node.children().apply(index))
            for index in range(node.children().size())
        )

    df.collect()
    return sum_shuffle_writes(df._jdf.queryExecution().executedPlan())
