import json
from dataclasses import replace

import pytest

from tests.builders import seconds_after_noon
from tests.support import as_multiset, list_data_files
from tripline.plans.streams.sessions import keep_payment_sessions, keep_route_streaks

SESSION_COLUMNS = ("first_time", "last_time", "events")


def test_late_record_merges_two_open_sessions(feed, target, run, crash_and_resume):
    def start_job(run_config):
        return keep_payment_sessions(feed.topic, target, run_config)

    payment = json.dumps({"payment_type": "1"})
    feed.send(payment, at=0)
    feed.send(payment, at=120)
    assert start_job(run).when_finished().count() == 2
    feed.send(payment, at=60)
    crash_and_resume(lambda run_config: start_job(run_config).query)
    assert start_job(run).when_finished().select(*SESSION_COLUMNS).collect() == [
        (seconds_after_noon(0), seconds_after_noon(120), 3)
    ]


@pytest.mark.parametrize("files_per_batch, step", [(None, 1), (1, 1), (2, -1)])
def test_sessions_are_independent_of_batch_size_and_arrival_order(
    feed, target, run, files_per_batch, step
):
    midnight, next_year = 43_200, 365 * 86_400
    for seconds in [next_year, midnight - 50, 0, midnight + 70, midnight + 10, 60][
        ::step
    ]:
        feed.send(json.dumps({"payment_type": "1"}), at=seconds)
    topic = replace(feed.topic, files_per_batch=files_per_batch)
    assert as_multiset(
        keep_payment_sessions(topic, target, run)
        .when_finished()
        .select(*SESSION_COLUMNS)
    ) == as_multiset(
        [
            (seconds_after_noon(0), seconds_after_noon(60), 2),
            (seconds_after_noon(midnight - 50), seconds_after_noon(midnight + 70), 3),
            (seconds_after_noon(next_year), seconds_after_noon(next_year), 1),
        ]
    )


def test_batch_does_not_rewrite_sessions_from_other_days(feed, target, run):
    data_files = set()
    for day in (0, 2, 1):
        feed.send(json.dumps({"payment_type": "1"}), at=day * 86_400)
        keep_payment_sessions(feed.topic, target, run).when_finished()
        assert data_files < (data_files := list_data_files(target))


def test_closed_streaks_are_retained_and_trips_behind_watermark_are_dropped(
    feed, target, run
):
    def make_dropoff(seconds):
        dropoff_time = str(seconds_after_noon(seconds))
        return json.dumps(
            {
                "PULocationID": 1,
                "DOLocationID": 2,
                "lpep_dropoff_datetime": dropoff_time,
            }
        )

    for batch in ([0, 300, 1000], [400, 994, 995], [5000]):
        feed.send(*map(make_dropoff, batch))
        streaks_df = keep_route_streaks(feed.topic, target, run).when_finished()
    assert as_multiset(
        streaks_df.select(*SESSION_COLUMNS, streaks_df.closed_by == "open")
    ) == as_multiset(
        [
            (seconds_after_noon(0), seconds_after_noon(300), 2, False),
            (seconds_after_noon(995), seconds_after_noon(1000), 2, False),
            (seconds_after_noon(5000), seconds_after_noon(5000), 1, True),
        ]
    )
