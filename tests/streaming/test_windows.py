import json
from dataclasses import replace
from datetime import timedelta
from functools import partial

import pytest
from pyspark.sql import functions as F

from tests.builders import seconds_after_noon, ride
from tests.support import at, as_multiset, list_data_files, make_df
from tripline.plans.streams.matches import publish_matches
from tripline.plans.streams.sessions import keep_route_streaks
from tripline.plans.streams.windows import keep_window_revenue, send_closed_windows
from tripline.streaming.runs import await_queries
from tripline.streaming.sinks import AppendTable
from tripline.streaming.windows import aggregate_by_window

TEN_SECONDS = timedelta(seconds=10)


def test_late_records_update_only_open_windows(feed, target, run, crash_and_resume):
    feed.send(ride(16), ride(7), ride(4))
    crash_and_resume(
        lambda run_config: keep_window_revenue(
            feed.topic, target, run_config, TEN_SECONDS
        ).query
    )
    feed.send(ride(3), ride(12, total_amount=None), ride(30, PULocationID=None))
    windows_df = keep_window_revenue(
        feed.topic, target, run, TEN_SECONDS
    ).when_finished()
    assert as_multiset(windows_df.drop("window_end", "closed_by")) == as_multiset(
        [
            (seconds_after_noon(0), 1, 2, 20.0),
            (seconds_after_noon(10), 1, 2, 10.0),
            (seconds_after_noon(30), None, 1, 10.0),
        ]
    )


def test_closed_window_files_are_not_rewritten(feed, target, run):
    closed_files = set()
    for seconds in (0, 20, 40):
        feed.send(ride(seconds), ride(seconds + 20))
        windows_df = keep_window_revenue(
            feed.topic, target, run, TEN_SECONDS
        ).when_finished()
        assert closed_files < (
            closed_files := list_data_files(target)
            - list_data_files(f"{target}/closed_by=open")
        )
    assert as_multiset(
        windows_df.select("window_start", "num_trips", windows_df.closed_by == "open")
    ) == as_multiset(
        [
            (seconds_after_noon(0), 1, False),
            (seconds_after_noon(20), 2, False),
            (seconds_after_noon(40), 2, False),
            (seconds_after_noon(60), 1, True),
        ]
    )


def test_each_window_is_emitted_once_by_the_delivery_that_closes_it(feed, target, run):
    start_job = partial(send_closed_windows, feed.topic, target, run, TEN_SECONDS)
    feed.send(ride(7), ride(14.999))
    assert start_job(delivery=1).when_finished().collect() == []
    feed.send(ride(3), ride(15))
    assert start_job(delivery=2).when_finished().count() == 1
    emitted_files = list_data_files(target)
    feed.send(ride(9), ride(19, total_amount=None), ride(25))
    assert as_multiset(start_job(delivery=3).when_finished()) == as_multiset(
        [
            (seconds_after_noon(0), seconds_after_noon(10), 1, 2, 20.0, 2),
            (seconds_after_noon(10), seconds_after_noon(20), 1, 3, 20.0, 3),
        ]
    )
    assert emitted_files < list_data_files(target)


def test_replaying_closing_batch_emits_no_duplicates(feed, target, run, monkeypatch):
    start_job = partial(send_closed_windows, feed.topic, target, run)
    original_append = AppendTable.append

    def append_and_crash(table, df, label):
        original_append(table, df, label)
        if not table.read().isEmpty():
            raise OSError("simulated crash")

    feed.send(ride(0), ride(3605))
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="simulated crash"
    ):
        patch.setattr(AppendTable, "append", append_and_crash)
        start_job().when_finished()
    assert start_job().when_finished().select(
        "window_start", "num_trips"
    ).collect() == [(seconds_after_noon(0), 1)]


def test_watermarked_jobs_reject_batch_size_limit(feed, output, target, run):
    rate_limited_topic = replace(feed.topic, files_per_batch=1)
    for job in (keep_window_revenue, send_closed_windows, keep_route_streaks):
        with pytest.raises(ValueError, match="cannot limit its batches"):
            job(rate_limited_topic, target, run)
    with pytest.raises(ValueError, match="cannot limit its batches"):
        publish_matches(feed.topic, rate_limited_topic, output, run)


def test_pinned_value_persists_across_restarts(spark, run):
    assert [run.pinned(spark, "salts", value) for value in (3, 30)] == [3, 3]


def test_windows_of_any_length_align_to_unix_epoch(spark):
    events_df = make_df(spark, "time timestamp_ntz", [(at("1969-12-31 23:59"),)])
    windows_df = aggregate_by_window(
        events_df, "time", timedelta(minutes=11), [], [F.count("*").alias("events")]
    )
    assert windows_df.collect() == [(at("1969-12-31 23:49"), at("1970-01-01"), 1)]


def test_dropoff_pickup_join_keeps_state_across_restarts_until_it_expires(
    feed, second_feed, output, run, crash_and_resume
):
    def send_dropoff(seconds):
        value = {
            "VendorID": "2",
            "tpep_dropoff_datetime": str(seconds_after_noon(seconds)),
        }
        feed.send(json.dumps(value), key="75", at=seconds)

    def send_pickup(seconds):
        value = {
            "PULocationID": 75,
            "tpep_pickup_datetime": str(seconds_after_noon(seconds)),
        }
        second_feed.send(json.dumps(value), at=seconds)

    def start_query(run_config):
        return publish_matches(feed.topic, second_feed.topic, output, run_config)

    send_dropoff(0)
    await_queries(start_query(run))
    for seconds in (659, 660, 7200):
        send_pickup(seconds)
    send_dropoff(9000)
    crash_and_resume(start_query)
    send_pickup(1)
    await_queries(start_query(run))

    (record,) = output.read().collect()
    match = json.loads(record.msg_value)
    assert record.msg_key == "75"
    assert (match["vendor_id"], match["pickup_time"]) == (
        "2",
        str(seconds_after_noon(659)),
    )
