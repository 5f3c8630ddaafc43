import shlex
from pathlib import Path

import pytest

from tests.builders import NOON, ride, trip
from tests.support import create_data_dir
from tripline.cli import JOBS, build_parser, data_folder_jobs, main


@pytest.fixture
def raw(spark, tmp_path):
    messages = [("rides", 0, 0, NOON, None, ride())]
    return create_data_dir(
        tmp_path / "raw", yellow_trips=[trip()], ride_messages=messages
    )


def run_cli(command):
    return main(shlex.split(command))


def test_every_command_has_help(capsys):
    parser = build_parser()
    for job in (*JOBS, *data_folder_jobs()):
        with pytest.raises(SystemExit) as exc_info:
            parser.parse_args([job.__name__.replace("_", "-"), "--help"])
        assert exc_info.value.code == 0 and capsys.readouterr().out


def test_every_command_is_documented():
    jobs_doc = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text()
    job_names = [job.__name__ for job in (*JOBS, *data_folder_jobs())]
    assert [name for name in job_names if f"{name}`" not in jobs_doc] == []


def test_run_sql_saves_parameterized_query_result(spark, raw, tmp_path):
    sql = (
        "SELECT count(*) AS n FROM yellow_trips WHERE date(tpep_pickup_datetime) = :day"
    )
    options = f"--parameters day={NOON.date()} --save {tmp_path}/out"
    assert run_cli(f"run-sql --data-dir {raw} --sql '{sql}' {options}") == 0
    assert spark.read.parquet(f"{tmp_path}/out").collect() == [(1,)]


def test_report_can_be_saved_as_catalog_table(spark, raw):
    input_options = f"--green {raw}/green* --yellow {raw}/yellow*"
    assert (
        run_cli(
            f"write-location-revenue {input_options} --output location_revenue --as-table"
        )
        == 0
    )
    assert spark.table("location_revenue").first().revenue_monthly_total_amount == 12.5


def test_streaming_job_processes_available_data_and_exits(spark, raw, tmp_path):
    path_options = f"--source {raw}/ride_messages.parquet#rides --path {tmp_path}/out"
    assert (
        run_cli(
            f"keep-window-revenue {path_options} --checkpoint {tmp_path}/state --length 1min"
        )
        == 0
    )
    window = spark.read.parquet(f"{tmp_path}/out").first()
    assert (window.window_end - window.window_start).seconds == 60


def test_failed_data_quality_check_returns_exit_code_one(raw, tmp_path):
    assert run_cli(f"build-warehouse --raw {raw} --folder {tmp_path}/warehouse") == 1


def test_fact_merge_with_lookback_is_idempotent(spark, raw, tmp_path):
    for _ in range(2):
        assert (
            run_cli(
                f"merge-recent-trips --raw {raw} --path {tmp_path}/fact --lookback 14days"
            )
            == 0
        )
    assert spark.read.parquet(f"{tmp_path}/fact").count() == 1
