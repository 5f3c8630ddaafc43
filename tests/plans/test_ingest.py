import gzip
from datetime import date
from unittest.mock import Mock

import pytest

from tests.builders import HEADER, NOON, seconds_after_noon, trip, make_trip_csv_line
from tests.support import as_multiset, list_data_files, make_df, write_parquet
from tripline.operators.checks import ChecksFailed
from tripline.plans.ingest import audited, conformed, conversion, curated, maintenance
from tripline.schemas import (
    GREEN_TRIPS_SCHEMA,
    HIGH_VOLUME_TRIPS_SCHEMA,
    PAYMENT_TYPES_SCHEMA,
    YELLOW_TRIPS_SCHEMA,
)
from tripline.sources import files


@pytest.fixture
def landing(tmp_path):
    (tmp_path / "landing").mkdir()
    return tmp_path / "landing"


@pytest.fixture
def target(tmp_path):
    return str(tmp_path / "target")


@pytest.fixture
def zones_csv(tmp_path):
    path = tmp_path / "zones.csv"
    path.write_text(
        'LocationID,Borough,Zone,service_zone\n1,North,"Pier ""9"", East",\n'
    )
    return str(path)


def write_upload(path, *lines, header=HEADER):
    content = "\n".join([header, *lines]).encode()
    path.write_bytes(gzip.compress(content) if path.suffix == ".gz" else content)


def list_file_names(directory):
    return sorted(path.name for path in directory.iterdir())


def crash_before_archiving(monkeypatch, job):
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(files, "move", lambda *_: 1 / 0)
        job()


def test_audited_ingest_validates_each_file_and_supports_retry_and_rollback(
    spark, tmp_path, landing, target, monkeypatch
):
    # The invalid values are synthetic test data.
    null_passengers_line = make_trip_csv_line(passenger_count="")
    write_upload(
        landing / "strict.csv",
        make_trip_csv_line(passenger_count="2.0"),
        null_passengers_line,
    )
    write_upload(
        landing / "soft.csv",
        make_trip_csv_line(vendorid="x", passenger_count="3"),
        null_passengers_line,
    )
    write_upload(
        landing / "bad.csv",
        make_trip_csv_line(),
        make_trip_csv_line(tpep_pickup_datetime="soon"),
    )
    write_upload(landing / "empty.csv")
    output_dirs = [str(tmp_path / name) for name in ("audit", "archive", "errors")]

    def run_ingest():
        return audited.ingest_with_audit(spark, str(landing), target, *output_dirs)

    def read_loaded_rows():
        df = audited.lineage_table(spark, target).read()
        return as_multiset(df.select("source_file", "vendorid", "passenger_count"))

    crash_before_archiving(monkeypatch, run_ingest)
    audit_by_outcome = {row.outcome: row for row in run_ingest().collect()}
    assert run_ingest().isEmpty()
    strict_rows = [("strict.csv", 1, 2), ("strict.csv", 1, None)]
    assert read_loaded_rows() == as_multiset(
        [*strict_rows, ("soft.csv", None, 3), ("soft.csv", 1, 1)]
    )
    assert list_file_names(tmp_path / "errors") == ["bad.csv"]
    assert list_file_names(tmp_path / "archive") == [
        "empty.csv",
        "soft.csv",
        "strict.csv",
    ]

    for run_id in ("unknown", audit_by_outcome["soft"].ingestion_run_id):
        audited.roll_back_files(spark, target, run_id, ["soft.csv", "strict.csv"])
    assert read_loaded_rows() == as_multiset(strict_rows)


def test_corrupt_uploads_are_quarantined_in_one_pass_without_blocking_valid_files(
    spark, tmp_path, landing, target, monkeypatch
):
    write_upload(
        landing / "sound.csv.gz",
        *(make_trip_csv_line(vendorid=str(number)) for number in range(100)),
    )
    corrupt_files = [f"cut off {number}.csv.gz" for number in range(10)]
    for number, name in enumerate(corrupt_files, 1):
        (landing / name).write_bytes(
            (landing / "sound.csv.gz").read_bytes()[: -5 * number]
        )
    output_dirs = [str(tmp_path / name) for name in ("audit", "archive", "errors")]
    monkeypatch.setattr(audited, "judge_files", Mock(wraps=audited.judge_files))

    audit_df = audited.ingest_with_audit(spark, str(landing), target, *output_dirs)
    assert as_multiset(
        audit_df.select("source_file", "outcome", "rows_loaded")
    ) == as_multiset(
        [
            ("sound.csv.gz", "strict", 100),
            *((name, "unreadable", 0) for name in corrupt_files),
        ]
    )
    assert audited.judge_files.call_count == 1
    assert audited.lineage_table(spark, target).read().count() == 100
    assert list_file_names(tmp_path / "errors") == corrupt_files


def test_conversion_skips_completed_months_and_reprocesses_incomplete_ones(
    spark, tmp_path, landing, target
):
    write_upload(landing / "trips_2020-01.csv.gz", *[make_trip_csv_line()] * 8)
    write_upload(landing / "trips_2020-02.csv", make_trip_csv_line(), "", " ", "cut")
    write_upload(landing / "trips_2020-03.csv")
    partial_output_path = (
        tmp_path / "target" / "year=2020" / "month=02" / "part-0.parquet"
    )
    write_parquet(partial_output_path, YELLOW_TRIPS_SCHEMA, [trip()])

    conversion.convert_months(spark, str(landing), target, last=date(2020, 1, 1))
    january_files = list_data_files(f"{target}/year=2020/month=01")
    for converted, skipped in (
        (["2020-02"], ["2020-01"]),
        ([], ["2020-01", "2020-02"]),
    ):
        result = conversion.convert_months(spark, str(landing), target)
        assert result == conversion.ConversionResult(
            converted, skipped, ["trips_2020-03.csv"]
        )

    assert len(january_files) == 4 and january_files < list_data_files(target)
    monthly_counts_df = (
        conversion.converted_table(spark, target).read().groupBy("file_month").count()
    )
    assert as_multiset(monthly_counts_df) == as_multiset(
        [("2020-01", 8), ("2020-02", 4)]
    )


def test_curated_build_archives_last_and_is_idempotent(
    spark, tmp_path, landing, target, zones_csv, monkeypatch
):
    trips = [trip(), trip(), trip(fare_amount=3.0), trip(pulocationid=0)]
    write_parquet(landing / "a.parquet", YELLOW_TRIPS_SCHEMA, trips)
    archive_dir = tmp_path / "archive"

    def run_build():
        return curated.build_curated_trips(
            spark, str(landing), zones_csv, target, str(archive_dir)
        )

    crash_before_archiving(monkeypatch, run_build)
    for _ in range(2):
        assert run_build().select("pu_zone").collect() == [('Pier "9", East',)] * 2
        assert (list_file_names(landing), list_file_names(archive_dir)) == (
            [],
            ["a.parquet"],
        )
    anomalies_df = spark.read.parquet(f"{target}/anomalies")
    assert anomalies_df.select("anomaly").collect() == [("invalid_gps",)]


def test_conformed_ingest_reports_missing_and_unreadable_files(spark, landing, target):
    write_parquet(
        landing / "green_tripdata_2020-03.parquet", GREEN_TRIPS_SCHEMA, [trip()]
    )
    write_parquet(
        landing / "fhv_tripdata_2020-03.parquet", HIGH_VOLUME_TRIPS_SCHEMA, [trip()]
    )
    corrupt_path = landing / "fhv_tripdata_2020-04.parquet"
    corrupt_path.write_text("made up: not Parquet")

    date_range = date(2020, 3, 31), date(2020, 4, 1)
    skipped = conformed.ingest_conformed(
        spark, str(landing), target, ["green", "fhv"], *date_range
    )
    assert skipped == conformed.SkippedFiles(
        [("green", "2020-04")], [str(corrupt_path)]
    )
    trips_df = conformed.raw_trip_table(spark, target).read()
    assert as_multiset(
        trips_df.select("taxi_type", "pickup_datetime", "fare_amount")
    ) == as_multiset([("green", NOON, 10.0), ("fhv", NOON, None)])


def test_daily_payments_deduplicate_reingested_trips_and_abort_on_failed_check(
    spark, landing, target
):
    write_parquet(landing / "green.parquet", GREEN_TRIPS_SCHEMA, [trip()])
    service_dirs = {"green": str(landing)}
    date_range = (date(2020, 1, 1), date(2021, 1, 1))
    payment_types_df = make_df(spark, PAYMENT_TYPES_SCHEMA, [(1, "Card")])
    with pytest.raises(ChecksFailed, match="unique_payment_code"):
        conformed.build_daily_payments(
            service_dirs, payment_types_df.union(payment_types_df), target, *date_range
        )
    assert not files.exists(spark, f"{target}/daily_payments")
    report_df = conformed.build_daily_payments(
        service_dirs, payment_types_df, target, *date_range
    )
    assert report_df.collect() == [(NOON.date(), "green", "Card", 1, 10.0, 10.0)]
    write_parquet(landing / "sent again.parquet", GREEN_TRIPS_SCHEMA, [trip()])
    assert (
        conformed.build_daily_payments(
            service_dirs, payment_types_df, target, *date_range
        )
        .first()
        .trip_count
        == 1
    )
    assert conformed.raw_trip_table(spark, f"{target}/raw_trips").read().count() == 2


def test_daily_payments_prune_partitions_outside_date_range(spark, landing, target):
    pickup_times = [NOON.replace(month=month) for month in (2, 3, 4)]
    write_parquet(
        landing / "green.parquet", GREEN_TRIPS_SCHEMA, map(trip, [*pickup_times, None])
    )
    common_args = (
        {"green": str(landing)},
        make_df(spark, PAYMENT_TYPES_SCHEMA, [(1, "Card")]),
        target,
    )
    assert (
        conformed.build_daily_payments(
            *common_args, date(2020, 1, 1), date(2021, 1, 1)
        ).count()
        == 3
    )

    out_of_range_files = [
        path
        for path in list_data_files(f"{target}/raw_trips")
        if "2020-03" not in str(path)
    ]
    assert len(out_of_range_files) == 3
    for path in out_of_range_files:
        path.write_text("made up: reading this would fail")
    report_df = conformed.build_daily_payments(
        *common_args, NOON.date(), date(2020, 4, 1)
    )
    assert report_df.select("trip_date", "trip_count").collect() == [(NOON.date(), 1)]


def test_replace_time_range_creates_table_preserves_columns_and_is_idempotent(
    spark, target
):
    def replace_range(trips, start, end, drop_columns=()):
        batch_df = make_df(spark, YELLOW_TRIPS_SCHEMA, trips).drop(*drop_columns)
        maintenance.replace_time_range(
            batch_df, target, "tpep_pickup_datetime", start, end
        )

    replace_range(
        [trip(seconds_after_noon(seconds)) for seconds in range(4)],
        seconds_after_noon(0),
        seconds_after_noon(3),
    )
    for _ in range(2):
        replace_range(
            [trip(seconds_after_noon(1))],
            seconds_after_noon(1),
            seconds_after_noon(2),
            drop_columns=["vendorid"],
        )
    stored_df = spark.read.parquet(target).select("tpep_pickup_datetime", "vendorid")
    assert as_multiset(stored_df) == as_multiset(
        [
            (seconds_after_noon(0), 1),
            (seconds_after_noon(1), None),
            (seconds_after_noon(2), 1),
        ]
    )


def test_clustered_files_are_sorted_and_queries_prune_by_day(spark, target):
    trips = [trip(vendorid=vendor) for vendor in (2, None, 4, 1)] + [
        trip(seconds_after_noon(86_400))
    ]
    table = maintenance.cluster_by_dropoff_day(
        make_df(spark, YELLOW_TRIPS_SCHEMA, trips), target
    )
    (input_file,) = maintenance.summarize_vendor_activity(
        table, NOON.date(), NOON.date()
    ).inputFiles()
    assert [row.vendorid for row in spark.read.parquet(input_file).collect()] == [
        None,
        1,
        2,
        4,
    ]
