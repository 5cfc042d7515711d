"""Connected components by randomized contraction (Bögeholz, Brand and Todor, 2020)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketyard.operators.joins import skew_join
from marketyard.scratch import materialize


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each `node` that has an edge (`a`, `b`) to another node with a representative node as its `component`.

    Each iteration assigns every node to the neighbour with the smallest hash and contracts the resulting
    groups. The graph shrinks geometrically, so a chain of n nodes takes about log n iterations, and no task
    ever holds an entire component or all neighbours of a high-degree node.
    """
    assignments = []
    edges_df = _normalize_edges(edges_df)
    while not edges_df.isEmpty():
        assignment_df = _assign_min_neighbour(edges_df, seed=len(assignments))
        assignments.append(assignment_df)
        for endpoint in ("a", "b"):
            edges_df = skew_join(
                edges_df, assignment_df.toDF(endpoint, f"group_{endpoint}"), endpoint
            )
        edges_df = _normalize_edges(edges_df.selectExpr("group_a AS a", "group_b AS b"))

    labels_df = assignments.pop() if assignments else edges_df.toDF("node", "component")
    for assignment_df in reversed(assignments):
        joined_df = skew_join(
            assignment_df, labels_df.toDF("component", "final"), "component"
        )
        labels_df = joined_df.selectExpr(
            "node", "coalesce(final, component) AS component"
        )
    return labels_df


def _normalize_edges(edges_df: DataFrame) -> DataFrame:
    return materialize(
        edges_df.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _assign_min_neighbour(edges_df: DataFrame, seed: int) -> DataFrame:
    def rank_by_hash(endpoint: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(seed), endpoint).alias("rank"),
            F.col(endpoint).alias("node"),
        )

    candidates_df = edges_df.select(
        F.explode(F.array("a", "b")).alias("node"),
        F.least(rank_by_hash("a"), rank_by_hash("b")).alias("choice"),
    )
    return candidates_df.groupBy("node").agg(F.min("choice")["node"].alias("component"))
