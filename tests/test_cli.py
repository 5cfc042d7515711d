from datetime import date, datetime

import pytest

from marketyard import cli
from marketyard.jobs import operations
from tests.comparison import collect_sorted_rows


def parse(command_line):
    return cli.build_parser().parse_args(command_line.split())


def test_cli_options_match_job_parameters():
    pipeline_args = parse(
        "run_load_to_dashboard --input a --output b --run-time 2020-05-06T07:00 --strict"
    )
    assert pipeline_args.job is operations.run_load_to_dashboard
    assert (
        pipeline_args.data_dir,
        pipeline_args.output_dir,
        pipeline_args.run_time,
        pipeline_args.strict,
    ) == ("a", "b", datetime(2020, 5, 6, 7), True)
    scan_args = parse(
        "scan_hot_and_cold_orders --input a --as-of 2020-05-06 --hot-months 2"
    )
    assert (scan_args.as_of, scan_args.hot_months) == (date(2020, 5, 6), 2)
    filter_args = parse(
        'filter_products_by_specification --input a --pairs {"memory":64} --keys brand model'
    )
    assert (filter_args.pairs, filter_args.keys) == ({"memory": 64}, ["brand", "model"])


def test_runs_job_and_saves_result(spark, small_dir, tmp_path):
    cli.main(
        [
            "top_value_shares",
            "--input",
            small_dir,
            "--top",
            "1",
            "--save",
            str(tmp_path / "result"),
        ]
    )
    saved_df = spark.read.parquet(str(tmp_path / "result"))
    assert collect_sorted_rows(
        saved_df.filter("distribution = 'items_by_category'"), "group_value", "share"
    ) == [("informatica", 0.6)]


def test_missing_input_exits_with_error_message(spark, tmp_path, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main(["explore_csv_files", "--input", str(tmp_path)])
    assert exc_info.value.code == 1
    assert "category_translation.csv" in capsys.readouterr().err
