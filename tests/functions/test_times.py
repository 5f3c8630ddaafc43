from datetime import timedelta

from pyspark.sql import functions as F

from tests.awkward_rows import DST_OVERLAP_TIME, DST_GAP_TIME
from tests.support import at, evaluate_expression
from tripline.functions import times

EDGE_CASE_TIMESTAMPS = [
    DST_GAP_TIME,
    DST_OVERLAP_TIME,
    at("1969-12-31 23:59:59.999999"),
]


def test_timestamps_round_trip_regardless_of_session_time_zone(spark):
    round_trip = times.to_utc_ntz(
        F.timestamp_micros(times.epoch_micros(F.col("value")))
    )
    assert (
        evaluate_expression(spark, round_trip, "timestamp_ntz", EDGE_CASE_TIMESTAMPS)
        == EDGE_CASE_TIMESTAMPS
    )


def test_hour_start_and_window_start_round_down(spark):
    value = F.col("value")
    starts = F.array(
        times.hour_start(value), times.window_start(value, timedelta(hours=1))
    )
    expected = [
        [ts.replace(minute=0, second=0, microsecond=0)] * 2
        for ts in EDGE_CASE_TIMESTAMPS
    ]
    assert (
        evaluate_expression(spark, starts, "timestamp_ntz", EDGE_CASE_TIMESTAMPS)
        == expected
    )


def test_minutes_between_counts_boundaries_and_elapsed_counts_seconds(spark):
    endpoints = times.timestamp_literal(at("2020-01-01 00:00:59.9")), F.col("value")
    durations = F.struct(
        times.minutes_between(*endpoints),
        times.elapsed(*endpoints, timedelta(seconds=1)),
    )
    dropoffs = [at("2020-01-01 00:01:01"), at("2019-12-31 23:59:59"), None]
    assert evaluate_expression(spark, durations, "timestamp_ntz", dropoffs) == [
        (1, 2),
        (-1, -60),
        (None, None),
    ]
