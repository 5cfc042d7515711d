import csv
from collections import Counter
from datetime import datetime
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from marketyard.errors import InputError
from marketyard.jobs import profiling
from marketyard.jobs.sql import get_expected_sql
from marketyard.model.tables import REVIEWS, SELLERS, TABLES
from marketyard.plans.wide import split_entities, build_wide_orders
from marketyard.sources.csv_files import read_csv_table
from marketyard.sources.extract import open_tables
from tests.comparison import assert_matches_sql, collect_sorted_rows
from tests.marketplaces import SMALL_DATASET


def read_non_null_values(data_dir, profile_row):
    table = pq.read_table(
        Path(data_dir, f"{profile_row.table_name}.parquet"),
        columns=[profile_row.column_name],
    )
    return table[0].drop_null().to_pylist()


@pytest.fixture(params=["odd_dir", "large_sample_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_counts_are_within_five_percent(spark, data_dir):
    estimates = profiling.approx_key_cardinality(spark, data_dir).collect()
    assert len(estimates) == 16
    for row in estimates:
        values = read_non_null_values(data_dir, row)
        assert row.distinct_estimate <= row.value_count == len(values)
        assert row.distinct_estimate == pytest.approx(len(set(values)), rel=0.05)


def test_approx_quartiles_are_within_one_percent_rank_error(spark, data_dir):
    estimates = profiling.approx_column_quartiles(spark, data_dir).collect()
    assert len(estimates) == 5
    for row in estimates:
        values = np.array(read_non_null_values(data_dir, row), dtype=float)
        assert row.value_count == len(values)
        if not len(values):
            assert row[3:] == (None,) * 5
            continue
        assert (row.min_value, row.max_value) == (values.min(), values.max())
        for quantile, estimate in ((0.25, row.q25), (0.5, row.q50), (0.75, row.q75)):
            assert (values < estimate).sum() <= (quantile + 0.01) * len(values) + 1
            assert (values <= estimate).sum() >= (quantile - 0.01) * len(values) - 1


def test_reports_all_hot_keys_and_no_infrequent_keys(spark, data_dir):
    hot_keys = profiling.approx_hot_keys(spark, data_dir).collect()
    for table_name, columns in profiling.SHUFFLE_KEYS.items():
        for column in columns:
            values = (
                pq.read_table(Path(data_dir, f"{table_name}.parquet"))[column]
                .drop_null()
                .to_pylist()
            )
            counts, total = Counter(map(str, values)), len(values)
            reported = {
                row.key_value: row
                for row in hot_keys
                if row[:2] == (table_name, column)
            }
            assert {
                value for value, count in counts.items() if count >= 0.01 * total
            } <= set(reported)
            for value, row in reported.items():
                assert row.value_count == total and counts[value] >= 0.0025 * total
                assert abs(row.estimated_rows - counts[value]) <= 0.0025 * total


def test_profiles_include_empty_tables(spark, empty_dir):
    def count_by_value(job, *columns):
        return Counter(collect_sorted_rows(job(spark, empty_dir), *columns))

    assert count_by_value(
        profiling.column_completeness, "null_count", "null_percent", "null_rank"
    ) == {(0, None, None): 55}
    assert count_by_value(
        profiling.describe_numeric_columns, "value_count", "mean_value", "q50"
    ) == {(0, None, None): 19}
    assert count_by_value(
        profiling.describe_text_columns, "unique_count", "top_value", "top_count"
    ) == {(0, None, None): 35}
    assert count_by_value(
        profiling.shard_key_concentration, "row_count", "null_share", "hhi"
    ) == {(0, None, None): 8}
    assert count_by_value(
        profiling.relationship_audit, "source_values", "orphan_values"
    ) == {(0, 0): 7}


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_csv_reader_resolves_columns_by_name_and_preserves_text(
    spark, tmp_path, line_end
):
    # Synthetic data with a byte order mark, reordered and extra columns, and edge-case values.
    lines = [
        '\ufeff"review_comment_message",review_id,extra,order_id,review_score,review_comment_title,'
        "review_creation_date,review_answer_timestamp",
        '"a, ""b""\nc\r\nd\re\\",r1,x,o1,05, t ,2018-11-04 00:30:00,2018-02-30',
        '#📦,r2,x,o2,five,"NA",,NULL',
    ]
    path = tmp_path / "reviews.csv"
    path.write_bytes(line_end.join(lines).encode())
    first_row_prefix = (
        "r1",
        "o1",
        5,
        " t ",
        'a, "b"\nc\r\nd\re\\',
        datetime(2018, 11, 4, 0, 30),
    )
    assert collect_sorted_rows(read_csv_table(spark, str(path), REVIEWS)) == [
        (*first_row_prefix, None, None, {"review_answer_timestamp": "2018-02-30"}),
        ("r2", "o2", None, None, "#📦", None, None, None, {"review_score": "five"}),
    ]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_csv_without_multiline_fields_is_splittable_and_keeps_malformed_records(
    spark, tmp_path, line_end
):
    # Synthetic data, including two records with the wrong number of fields.
    lines = [
        "\ufeffseller_id,seller_zip_code_prefix,seller_city,seller_state,note",
        "short,1",
        "long,1,a,SP,b,c",
    ]
    lines += [f's{i},{i},"a\rb, ""c""",SP,{"x" * 500}' for i in range(20_000)]
    path = tmp_path / "sellers.csv"
    path.write_bytes(line_end.join(lines).encode())
    sellers_df = read_csv_table(spark, str(path), SELLERS)
    assert sellers_df.select(F.spark_partition_id()).distinct().count() > 1
    assert sellers_df.filter(F.col("seller_city") == 'a\rb, "c"').count() == 20_000
    malformed_df = sellers_df.filter("malformed_record IS NOT NULL")
    assert collect_sorted_rows(malformed_df, "seller_id", "malformed_record") == [
        ("long", lines[2]),
        ("short", lines[1]),
    ]


def test_input_error_identifies_missing_file_or_column(spark, tmp_path):
    path = tmp_path / "sellers.csv"
    with pytest.raises(InputError, match="sellers.csv"):
        read_csv_table(spark, str(path), SELLERS)
    path.write_text("seller_id,seller_city,seller_state\n")
    with pytest.raises(InputError, match="seller_zip_code_prefix"):
        read_csv_table(spark, str(path), SELLERS)


def test_csv_profile_matches_parquet_profile(
    spark, small_dir, tmp_path, output_dir, reopen
):
    file_names = {"order_headers": "orders.csv"}
    for name, table in TABLES.items():
        with open(
            tmp_path / file_names.get(name, f"{name}.csv"),
            "w",
            newline="",
            encoding="utf-8-sig",
        ) as file:
            writer = csv.DictWriter(file, table.flat_columns)
            writer.writeheader()
            writer.writerows(
                dict(zip(table.flat_columns, row)) for row in SMALL_DATASET[name]
            )
    summary_df = profiling.explore_csv_files(
        spark, str(tmp_path), output_dir, file_names
    )
    assert dict(collect_sorted_rows(summary_df, "table_name", "row_count")) == {
        name: len(SMALL_DATASET[name]) for name in TABLES
    }
    assert collect_sorted_rows(reopen().read("key_profile")) == collect_sorted_rows(
        profiling.duplicate_and_key_profile(spark, small_dir)
    )
    assert collect_sorted_rows(reopen().read("orders_by_month")) == [
        (1, "2018-01", 1),
        (2, "2018-02", 3),
        (3, "2019-01", 1),
    ]


def test_large_order_code_path_produces_same_wide_rows(spark, odd_dir):
    wide_df = build_wide_orders(open_tables(spark, odd_dir), large_order=2)
    assert_matches_sql(
        wide_df.toArrow(), get_expected_sql("orders_wide_extract"), odd_dir
    )


def test_splitting_wide_view_recovers_rows_linked_to_orders(spark, small_dir):
    tables = open_tables(spark, small_dir)
    entities = split_entities(build_wide_orders(tables))
    for name in (
        "order_headers",
        "order_items",
        "order_payments",
        "order_reviews",
        "sellers",
    ):
        assert collect_sorted_rows(entities[name]) == collect_sorted_rows(
            tables[name], *TABLES[name].flat_columns
        )
    assert collect_sorted_rows(entities["customers"], "customer_id") == [
        ("c1",),
        ("c2",),
        ("c3",),
    ]
    assert ("untranslated", None) in collect_sorted_rows(
        entities["category_translation"]
    )
