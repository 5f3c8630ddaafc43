import pytest

from tests.builders import seconds_after_noon
from tests.support import as_multiset, make_df
from tripline.plans.stations.loads import load_properties, load_stations
from tripline.schemas import RAW_TABLE_SCHEMAS


def make_bike_points_df(spark, offset_seconds, **properties_by_station):
    rows = [
        {
            "station_id": station_id,
            "fetched_at": seconds_after_noon(offset_seconds),
            "additional_properties": properties,
        }
        for station_id, properties in properties_by_station.items()
    ]
    return make_df(spark, RAW_TABLE_SCHEMAS["bike_points"], rows * 2)


@pytest.mark.parametrize(
    ("mode", "others"), [("merge", [("a", seconds_after_noon(1))]), ("replace", [])]
)
def test_station_missing_from_batch_is_retained_only_in_merge_mode(
    spark, tmp_path, mode, others
):
    load_stations(make_bike_points_df(spark, 1, a=[], b=[]), str(tmp_path))
    stations_df = load_stations(
        make_bike_points_df(spark, 2, b=None), str(tmp_path), mode
    )
    assert as_multiset(stations_df.select("station_id", "fetched_at")) == as_multiset(
        [*others, ("b", seconds_after_noon(2))]
    )


def test_load_properties_replaces_rows_per_station_and_is_idempotent(spark, tmp_path):
    load_properties(
        make_bike_points_df(spark, 1, a=[("k", "1")] * 2, b=[("k", "1")]), str(tmp_path)
    )
    for _ in range(2):
        properties_df = load_properties(
            make_bike_points_df(spark, 2, a=[("k", "2")], b=[]), str(tmp_path)
        )
        assert as_multiset(
            properties_df.select("station_id", "prop_value")
        ) == as_multiset([("a", "2"), ("b", "1")])
