"""Convert logged tool calls into training records: join to results, order, validate and serialize as canonical JSON.

Uses only Spark built-in functions. No step collects a whole conversation into one task, regardless of its size.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketyard.functions.json_text import parse_json
from marketyard.llm.corpus import text_digest, releasing_shuffles
from marketyard.llm.json_schema import UNCHECKED_SUFFIX, find_schema_violations
from marketyard.operators.joins import flag_existing_keys, skew_join
from marketyard.operators.ranking import add_row_numbers
from marketyard.operators.rows import union_all, with_computed_column
from marketyard.scratch import materialize

# Path lengths around a cycle double on every iteration; this cap prevents overflow.
_MAX_SORT_VALUE = 1 << 60


def link_tool_calls(
    calls_df: DataFrame, results_df: DataFrame, tools_df: DataFrame
) -> DataFrame:
    """Join tool calls to their results, returning one row per call and one per unmatched result.

    `calls_df` has `conv_id`, `turn`, `call_id`, `tool`, `arguments` (a JSON string) and `depends_on`, the IDs of the
    calls whose results it uses. `results_df` has `conv_id`, `turn`, `call_id` and `content`. `tools_df` has `tool` and
    `parameters`, a JSON Schema string. Call IDs are scoped to their conversation. Other columns are ignored.

    Returns `conv_id`, `position` (zero-based, in topological order), `call_id`, `tool`, `depth` (the length of the
    longest dependency chain leading to the call), `problems` (comma-separated, empty if valid), the schema `violations`
    and `canonical_json`. Canonical JSON has sorted keys, no whitespace, normalized escapes and no trailing zeros;
    arguments and content that are not valid JSON are serialized as strings.

    Exact duplicates are dropped. If different rows share an ID, the earliest is kept and the conflict is reported in
    `problems`. Rows with a null `call_id` never match, and rows with a null `conv_id` form one conversation. Calls in or
    downstream of a cycle have a null depth and sort last, as do unmatched results. If a tool has several schemas, the
    lexicographically smallest is used.
    """
    spark = calls_df.sparkSession
    deduped_calls_df = _deduplicate_by_link(
        calls_df, "call", ["turn", "tool", "arguments", "depends_on"]
    )
    deduped_results_df = _deduplicate_by_link(results_df, "result", ["turn", "content"])
    coalesced_cols = {
        name: F.coalesce(f"call.{name}", f"result.{name}")
        for name in ("conv_id", "call_id", "turn")
    }
    with releasing_shuffles(spark):
        linked_df = materialize(
            deduped_calls_df.join(
                deduped_results_df.hint("shuffle_hash"), "link", "full"
            )
        )
        linked_df = linked_df.withColumns(coalesced_cols | {"tool": F.col("call.tool")})
        order_df = _compute_call_order(linked_df)

    schemas_df = tools_df.groupBy("tool").agg(F.min("parameters").alias("parameters"))
    schemas_df = schemas_df.select(
        "tool", parse_json(spark, "parameters").alias("schema")
    )
    df = skew_join(linked_df.join(order_df, "link"), schemas_df, "tool")
    df = df.withColumns(
        {"arguments": F.col("call.arguments"), "content": F.col("result.content")}
    )
    df = with_computed_column(df, "parsed", parse_json(spark, "arguments"))
    df = with_computed_column(
        df, "findings", find_schema_violations(F.col("parsed"), F.col("schema"))
    )
    df = df.withColumn("violations", F.concat_ws("; ", "findings"))

    record = F.struct(
        F.coalesce("parsed", F.col("arguments").try_cast("variant")).alias("arguments"),
        F.sort_array(
            F.array_distinct(F.coalesce(F.array_compact("call.depends_on"), F.array()))
        ).alias("depends_on"),
        F.col("call_id").alias("id"),
        F.col("tool").alias("name"),
        F.coalesce(
            parse_json(spark, "content"), F.col("content").try_cast("variant")
        ).alias("result"),
    )
    canonical_json = F.to_json(record, {"ignoreNullFields": "false"}).alias(
        "canonical_json"
    )
    return df.select(
        "conv_id",
        "position",
        "call_id",
        "tool",
        "depth",
        _build_problems_column(),
        "violations",
        canonical_json,
    )


def compute_dependency_depths(nodes_df: DataFrame) -> DataFrame:
    """Return the `depth` of each `node` not in or downstream of a cycle. `needs` lists its dependencies in `nodes_df`.

    Uses pointer jumping. Each iteration drops edges to resolved nodes, and redirects an edge to a node with exactly one
    pending dependency to that dependency. Chains and diamonds therefore halve in length on every iteration, and the
    number of edges never grows.
    """
    pending_edges = F.expr(
        "transform(needs, target -> named_struct('target', target, 'steps', 1L))"
    )
    state = materialize(
        nodes_df.select(
            "node", F.lit(0).cast("long").alias("depth"), pending_edges.alias("waits")
        )
    )
    resolved_dfs = []
    while True:
        resolved_dfs.append(state.filter("size(waits) = 0").select("node", "depth"))
        if not all(
            state.selectExpr(
                "count_if(size(waits) = 0)", "count_if(size(waits) > 0)"
            ).first()
        ):
            return union_all(resolved_dfs).distinct()
        state = materialize(_contract(state))


def _contract(state: DataFrame) -> DataFrame:
    """Run one graph contraction iteration. A resolved node stays in the state while another node has an edge to it."""
    targets_df = state.toDF("target", "reached", "further")
    edges_df = skew_join(
        state.select("node", "depth", F.inline("waits")), targets_df, "target"
    )
    updates_df = edges_df.selectExpr(f"""inline(array(
            named_struct('node', node, 'target', NULL, 'steps', greatest(depth, least(steps + reached, {_MAX_SORT_VALUE}))),
            CASE size(further)
                WHEN 0 THEN named_struct('node', target, 'target', NULL, 'steps', reached)
                WHEN 1 THEN named_struct(
                    'node', node, 'target', further[0].target, 'steps', least(steps + further[0].steps, {_MAX_SORT_VALUE}))
                ELSE named_struct('node', node, 'target', target, 'steps', steps)
            END))""")
    longest_paths_df = updates_df.groupBy("node", "target").agg(
        F.max("steps").alias("steps")
    )
    return longest_paths_df.groupBy("node").agg(
        F.expr("max(steps) FILTER (WHERE target IS NULL) AS depth"),
        F.expr(
            "collect_list(struct(target, steps)) FILTER (WHERE target IS NOT NULL) AS waits"
        ),
    )


def _build_link_key(*parts: Column) -> Column:
    return text_digest(F.to_json(F.array(*(part.cast("string") for part in parts))))


def _deduplicate_by_link(rows: DataFrame, side: str, fields: list[str]) -> DataFrame:
    """Keep the earliest row per `link` join key as a struct column named by `side`, and flag conflicting duplicates."""
    row_struct = F.struct(
        F.isnull("turn").alias("undated"), *fields, "conv_id", "call_id"
    )
    id_key = _build_link_key(F.col("conv_id"), F.col("call_id"))
    content_key = _build_link_key(F.concat(F.lit(side), F.to_json(row_struct)))
    keyed_df = rows.select(
        F.when(F.isnotnull("call_id"), id_key).otherwise(content_key).alias("link"),
        row_struct.alias(side),
    )
    return keyed_df.groupBy("link").agg(
        F.min(side).alias(side),
        (F.min(F.xxhash64(side)) != F.max(F.xxhash64(side))).alias(
            f"conflicting_{side}s"
        ),
    )


def _compute_call_order(linked_df: DataFrame) -> DataFrame:
    """Return the `depth`, `position` within the conversation and `unknown_dependency` flag for each `link`."""
    calls_df = linked_df.filter("call IS NOT NULL")
    dependencies_df = calls_df.select(
        "link",
        "call.conv_id",
        F.explode_outer(F.array_compact("call.depends_on")).alias("needed"),
    )
    target_key = F.when(
        F.isnotnull("needed"), _build_link_key(F.col("conv_id"), F.col("needed"))
    )
    edges_df = dependencies_df.select("link", target_key.alias("target"))
    edges_df = flag_existing_keys(
        edges_df, calls_df.selectExpr("link AS target"), "target", "known"
    )
    nodes_df = materialize(
        edges_df.groupBy("link").agg(
            F.expr("collect_set(target) FILTER (WHERE known) AS needs"),
            F.expr("any(target IS NOT NULL AND NOT known) AS unknown_dependency"),
        )
    )
    depths_df = compute_dependency_depths(
        nodes_df.selectExpr("link AS node", "needs")
    ).toDF("link", "depth")
    sort_keys_df = linked_df.select("link", "conv_id", "turn", "call_id").join(
        depths_df, "link", "left"
    )
    sort_keys_df = sort_keys_df.join(nodes_df.drop("needs"), "link", "left")
    order_by = ["conv_id", *map(F.asc_nulls_last, ["depth", "turn", "call_id"]), "link"]
    numbered_df = add_row_numbers(sort_keys_df, order_by, "number", store=materialize)
    conv_offsets_df = numbered_df.groupBy("conv_id").agg(F.min("number").alias("first"))
    joined_df = skew_join(numbered_df, conv_offsets_df, "conv_id", nulls_match=True)
    return joined_df.selectExpr(
        "link", "depth", "unknown_dependency", "number - first AS position"
    )


def _build_problems_column() -> Column:
    conditions = {
        "missing_id": "call_id IS NULL",
        "missing_call": "call IS NULL",
        "missing_result": "result IS NULL",
        "conflicting_calls": "conflicting_calls",
        "conflicting_results": "conflicting_results",
        "result_before_call": "result.turn < call.turn",
        "unknown_dependency": "unknown_dependency",
        "cycle": "call IS NOT NULL AND depth IS NULL",
        "unknown_tool": "call IS NOT NULL AND schema IS NULL",
        "malformed_arguments": "call IS NOT NULL AND parsed IS NULL",
        "invalid_arguments": f"exists(findings, finding -> NOT endswith(finding, '{UNCHECKED_SUFFIX}'))",
        "unchecked_arguments": f"exists(findings, finding -> endswith(finding, '{UNCHECKED_SUFFIX}'))",
    }
    return F.concat_ws(
        ",",
        *(F.when(F.expr(condition), name) for name, condition in conditions.items()),
    ).alias("problems")
