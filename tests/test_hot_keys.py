"""Test that the shared operators stay exact and balance tasks when one hot key holds a third of the rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketyard.operators.joins import skew_join
from marketyard.operators.keys import assign_surrogate_keys
from marketyard.operators.quantiles import compute_exact_quantiles
from marketyard.operators.ranking import get_latest_per_key, add_row_numbers
from marketyard.operators.rows import repeat_rows
from marketyard.sources.layouts import balanced
from tests.comparison import get_physical_plan, collect_sorted_rows

NUM_ROWS = 90_000


@pytest.fixture(scope="module")
def cluster(spark):
    """Return a session that simulates large inputs by disabling auto-broadcast and using tiny partitions."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 32)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "20k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    return session


@pytest.fixture
def skewed(cluster):
    return cluster.range(0, NUM_ROWS, numPartitions=8).selectExpr(
        "id", "string(IF(id % 3 = 0, 0, id % 5000)) AS key"
    )


def measure_max_task_share(df):
    partition_sizes = [
        size
        for _, size in df.groupBy(F.spark_partition_id())
        .agg(F.count_if(F.col("id") >= 0))
        .collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_skew_join_splits_hot_key_unlike_plain_join(skewed):
    counts_df = skewed.groupBy("key").count()
    assert measure_max_task_share(skewed.join(counts_df, "key")) > 1 / 3
    assert measure_max_task_share(skew_join(skewed, counts_df, "key", "inner")) < 0.1


def test_chained_skew_joins_are_split_before_distinct_count(skewed):
    counts_df = skewed.groupBy("key").count()
    min_ids_df = skewed.groupBy("key").agg(F.min("id").alias("first"))
    joined_df = skew_join(skew_join(skewed, counts_df, "key"), min_ids_df, "key")
    result_df = joined_df.agg(
        F.count_distinct("key"), F.max("id"), F.min("count"), F.min("first")
    )
    assert result_df.collect() == [(5000, NUM_ROWS - 1, 12, 0)]
    assert get_physical_plan(result_df).count("skew=true") == 2


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_plain_join(spark, how):
    left = spark.sql(
        "SELECT * FROM VALUES (1, 'a'), (1, 'a'), (2, 'b'), (NULL, 'c') AS t (key, x)"
    )
    right = spark.sql(
        "SELECT * FROM VALUES (1L, 'p'), (3L, 'q'), (NULL, 'r') AS t (key, y)"
    )
    assert collect_sorted_rows(
        skew_join(left, right, "key", how)
    ) == collect_sorted_rows(left.join(right, "key", how))


def test_row_numbers_follow_global_order_across_partitions(skewed):
    numbered_df = add_row_numbers(skewed, [F.desc("key"), "id"], "number")
    expected = skewed.toPandas().sort_values(["key", "id"], ascending=[False, True])
    result = numbered_df.toPandas()
    assert result["id"].tolist() == expected["id"].tolist()
    assert result["number"].tolist() == list(range(1, NUM_ROWS + 1))
    assert measure_max_task_share(numbered_df) < 0.1


def test_row_numbers_use_reliable_checkpoint(skewed):
    lineage = add_row_numbers(skewed, ["id"], "number").rdd.toDebugString().decode()
    assert "ReliableCheckpointRDD" in lineage and "Shuffled" not in lineage


def test_surrogate_keys_are_independent_of_partitioning_and_skip_ineligible_rows(
    skewed,
):
    df = skewed.withColumn("key", F.expr("IF(id % 3 = 0, 'contested', string(id))"))
    first_df, second_df = (
        assign_surrogate_keys(
            df.repartition(num_partitions),
            ["key"],
            "sk",
            after=10,
            eligible=F.col("key") != "contested",
        )
        for num_partitions in (3, 7)
    )
    assert first_df.exceptAll(second_df).isEmpty()
    assert first_df.agg(F.min("sk"), F.max("sk"), F.count_distinct("sk")).first() == (
        11,
        60_010,
        60_000,
    )
    # Each sort task wrote one file, so rows per file equals rows per task.
    rows_per_file = [
        count
        for (count,) in collect_sorted_rows(
            first_df.groupBy(F.input_file_name()).count(), "count"
        )
    ]
    assert max(rows_per_file) / sum(rows_per_file) < 0.1


def test_latest_per_key_ranks_nulls_lowest(spark):
    df = spark.sql(
        "SELECT * FROM VALUES (1, NULL, 9), (1, 0, 1), (1, 0, 2), (2, NULL, NULL) AS t (key, a, b)"
    )
    assert collect_sorted_rows(get_latest_per_key(df, ["key"], ["a", "b"])) == [
        (1, 0, 2),
        (2, None, None),
    ]


def test_repeat_rows_distributes_large_counts_across_tasks(cluster):
    df = cluster.sql(
        "SELECT * FROM VALUES (1, 30001L), (2, 1L), (3, 0L) AS t (id, times)"
    )
    repeated_df = repeat_rows(df, "times", chunk=100)
    assert collect_sorted_rows(repeated_df.groupBy("id").count()) == [
        (1, 30001),
        (2, 1),
    ]
    assert measure_max_task_share(repeated_df) < 0.1


def test_large_partition_is_written_by_multiple_tasks(skewed, tmp_path):
    df = skewed.withColumn("hot", F.col("key") == "0").where("hot OR id < 100")
    balanced(df, "hot").write.partitionBy("hot").parquet(str(tmp_path / "rows"))
    assert len(list(tmp_path.glob("rows/hot=true/*.parquet"))) >= 4
    assert len(list(tmp_path.glob("rows/hot=false/*.parquet"))) == 1


def test_exact_quantiles_match_numpy(cluster):
    rng = np.random.default_rng(1)
    groups = {
        "wide": rng.standard_cauchy(5001) * 1e6,
        "narrow": -23.5 + rng.integers(0, 500, 4000) * 1e-7,
        "mostly_one_value": np.where(
            rng.random(3000) < 0.6, 7.0, rng.random(3000) * 10
        ),
        "around_zero": np.array([-1e-9, -0.0, 0.0, 1e-9]),
        "pair": np.array([-1e18, 1e18]),
        None: np.array([3.0]),
    }
    rows = [(name, float(value)) for name, values in groups.items() for value in values]
    df = cluster.createDataFrame(
        [*rows, ("pair", None), ("no_values", None)], "name string, x double"
    )
    probabilities = {
        "least": 0.0,
        "lower": 0.25,
        "median": 0.5,
        "high": 0.99,
        "most": 1.0,
    }
    actual = {
        name: values
        for name, *values in compute_exact_quantiles(
            df, ["name"], "x", probabilities
        ).collect()
    }
    assert actual == {
        name: pytest.approx(
            list(np.quantile(values, list(probabilities.values()))), rel=1e-12, abs=0
        )
        for name, values in groups.items()
    }
