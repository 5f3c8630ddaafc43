import json
from dataclasses import replace

import pytest

from tests.builders import seconds_after_noon
from tests.support import as_multiset, list_data_files
from tripline.plans.streams import counts
from tripline.streaming.runs import await_queries


def test_emits_running_count_per_record_across_restarts(
    feed, output, run, crash_and_resume
):
    feed.send("ride", "ride", None, key="100")
    feed.send("ride", key="200")
    feed.send("ride")
    await_queries(counts.count_every_ride(feed.topic, output, run))
    feed.send("ride", key="100")
    crash_and_resume(
        lambda run_config: counts.count_every_ride(feed.topic, output, run_config)
    )
    updates = (
        output.read().orderBy("msg_offset").select("msg_key", "msg_value").collect()
    )
    assert updates == [("100", "1"), ("100", "2"), ("200", "1"), ("100", "3")]


def test_counts_accumulate_across_micro_batches(feed, output, run):
    for key in "aba":
        feed.send("ride", key=key)
    query = counts.count_every_ride(replace(feed.topic, files_per_batch=1), output, run)
    await_queries(query)
    assert query.lastProgress.batchId == 2
    assert [
        row.msg_value for row in output.read().orderBy("msg_offset").collect()
    ] == list("112")


@pytest.mark.parametrize("restart_after", [None, 15])
def test_grace_period_uses_per_partition_stream_time(
    feed, output, target, run, crash_and_resume, restart_after
):
    def start_job(run_config):
        return counts.keep_window_counts(feed.topic, output, target, run_config)

    for partition, seconds in [(0, 7), (0, 14.999), (0, 4), (0, 15), (0, 3), (1, 3)]:
        feed.send("ride", key="k", at=seconds, partition=partition)
        if seconds == restart_after:
            await_queries(start_job(run).query)
    crash_and_resume(lambda run_config: start_job(run_config).query)
    counts_df = start_job(run).when_finished().select("window_start", "records")
    assert as_multiset(counts_df) == as_multiset(
        [(seconds_after_noon(0), 3), (seconds_after_noon(10), 2)]
    )
    published_counts = [int(row.msg_value) for row in output.read().collect()]
    assert sorted(published_counts) == ([2, 2, 3] if restart_after else [2, 3])


def test_window_counts_rewrite_only_open_windows(feed, output, target, run):
    closed_files = set()
    for seconds in (0, 20):
        feed.send("ride", key="k", at=seconds)
        feed.send("ride", key="k", at=seconds + 20)
        counts_df = counts.keep_window_counts(
            feed.topic, output, target, run
        ).when_finished()
        assert closed_files < (
            closed_files := list_data_files(target)
            - list_data_files(f"{target}/closed_by=open")
        )
    expected = [
        (seconds_after_noon(0), 1),
        (seconds_after_noon(20), 2),
        (seconds_after_noon(40), 1),
    ]
    assert as_multiset(counts_df.select("window_start", "records")) == as_multiset(
        expected
    )


def test_running_counts_are_queryable_while_stream_is_active(spark, feed, run):
    card_payment = json.dumps({"VendorID": "2", "payment_type": "1"})
    feed.send(card_payment, json.dumps({"VendorID": "2", "payment_type": "3"}))
    await_queries(counts.count_vendors_and_payments(feed.topic, run, "live"))

    query = counts.count_vendors_and_payments(
        feed.topic, replace(run, every="1 second"), "live"
    )
    try:
        assert as_multiset(spark.table("live")) == as_multiset(
            [("vendor", "2", 2), ("payment_type", "1", 1)]
        )
        feed.send(card_payment)
        query.processAllAvailable()
        assert as_multiset(spark.table("live")) == as_multiset(
            [("vendor", "2", 3), ("payment_type", "1", 2)]
        )
    finally:
        query.stop()


def test_sliding_window_counts_resume_after_restart(spark, feed, output, run):
    for seconds in (0, 300):
        feed.send(f"1, {seconds_after_noon(seconds)}")
        await_queries(
            *counts.count_vendor_rides(feed.topic, output, run, view="per_vendor")
        )
    records = output.read().orderBy("msg_offset").collect()
    latest_counts = {
        record.headers["window_start"]: record.msg_value for record in records
    }
    assert latest_counts == {
        str(seconds_after_noon(-300)): "1",
        str(seconds_after_noon(0)): "2",
        str(seconds_after_noon(300)): "1",
    }
    assert spark.table("per_vendor").collect() == [(1, 2)]
