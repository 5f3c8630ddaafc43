import os
from datetime import date
from decimal import Decimal

import pytest

from tests.builders import HEADER, NOON, seconds_after_noon, trip, make_trip_csv_line
from tests.support import as_multiset, list_data_files, write_parquet
from tripline.plans.ingest import fingerprints
from tripline.schemas import YELLOW_TRIPS_SCHEMA
from tripline.session import get_shared_dir
from tripline.sources import files

TRIPS_BY_MONTH = {
    3: [
        trip(),
        trip(),
        trip(seconds_after_noon(1), minutes=None),
        trip(seconds_after_noon(2), dolocationid=23),
    ],
    # The first three trips have the same fingerprints as rows in March.
    4: [
        trip(tip_amount=5.0),
        trip(None, tpep_dropoff_datetime=seconds_after_noon(1)),
        trip(seconds_after_noon(2), pulocationid=12, dolocationid=3),
        trip(fare_amount=11.0),
    ],
}


def write_monthly_trips(directory, month, trips):
    write_parquet(
        directory / f"yellow_tripdata_2020-{month:02d}.parquet",
        YELLOW_TRIPS_SCHEMA,
        trips,
    )


@pytest.fixture
def places(tmp_path):
    """Write ``TRIPS_BY_MONTH`` and return the relative landing path and the tables directory."""
    for month, trips in TRIPS_BY_MONTH.items():
        write_monthly_trips(tmp_path / "landing", month, trips)
    return os.path.relpath(tmp_path / "landing"), str(tmp_path / "tables")


def run_backfill(spark, paths):
    date_range = date(2020, 3, 1), date(2020, 5, 1)
    return as_multiset(
        fingerprints.backfill_months(spark, *paths, ["yellow"], *date_range).drop(
            "service"
        )
    )


EXPECTED_RECONCILIATION = as_multiset(
    [
        ("2020-03", 4, 4, Decimal(50)),
        ("2020-04", 4, 1, Decimal("12.5")),
        ("2020-05", 0, 0, None),
    ]
)


def test_monthly_merges_match_backfill_and_rerun_writes_nothing(spark, places):
    for month in TRIPS_BY_MONTH:
        fingerprints.merge_month(spark, *places, "yellow", 2020, month)
    files_before = list_data_files(places[1])
    assert run_backfill(spark, places) == EXPECTED_RECONCILIATION
    assert list_data_files(places[1]) == files_before


def test_merge_cleans_up_staging_data(spark, places):
    entries_before = files.list_folder(spark, get_shared_dir(spark))
    run_backfill(spark, places)
    assert files.list_folder(spark, get_shared_dir(spark)) == entries_before
    assert [entry.name for entry in files.list_folder(spark, places[1])] == [
        "yellow_trips"
    ]


def test_retry_after_post_write_crash_creates_no_duplicates(spark, places, monkeypatch):
    monkeypatch.setattr(files, "touch", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        run_backfill(spark, places)
    monkeypatch.undo()
    assert run_backfill(spark, places) == EXPECTED_RECONCILIATION


def test_redelivered_file_inserts_only_new_rows(spark, tmp_path, places):
    fingerprints.merge_month(spark, *places, "yellow", 2020, 3)
    write_monthly_trips(
        tmp_path / "landing", 3, [*TRIPS_BY_MONTH[3], trip(seconds_after_noon(9))]
    )
    assert (
        fingerprints.merge_month(spark, *places, "yellow", 2020, 3).first().rows_stored
        == 5
    )


def test_external_csv_merges_into_daily_partitions_and_ignores_corrections(
    spark, tmp_path, places
):
    lines = [
        HEADER,
        make_trip_csv_line(fare_amount="11"),
        make_trip_csv_line(vendorid="2") + ",surplus",
    ]
    (tmp_path / "landing" / "yellow_tripdata_2020-05.csv").write_text("\n".join(lines))
    for month in (3, 5):
        fingerprints.merge_external_months(spark, *places, "yellow", 2020, month)
    table = fingerprints.daily_trip_table(spark, places[1], "yellow")
    csv_trips_df = table.read_partitions([NOON.date()]).filter("filename LIKE '%.csv'")
    assert csv_trips_df.select("vendorid", "fare_amount").collect() == [
        ("2", Decimal(10))
    ]
    assert any(
        catalog_table.tableType == "EXTERNAL"
        for catalog_table in spark.catalog.listTables()
    )
