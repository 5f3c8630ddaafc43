import random
from datetime import timedelta

import pytest

from tests.builders import seconds_after_noon
from tests.support import as_multiset, make_df
from tripline.operators import sessions

SESSION_GAP = timedelta(seconds=10)
SCHEMA = "key string, time timestamp_ntz"


def reference_sessionize(events):
    all_sessions, current_by_key = [], {}
    for key, time in sorted(events, key=lambda event: event[1]):
        if key not in current_by_key or time - current_by_key[key][2] > SESSION_GAP:
            current_by_key[key] = [key, time, time, 0]
            all_sessions.append(current_by_key[key])
        current_by_key[key][2:] = time, current_by_key[key][3] + 1
    return all_sessions


@pytest.fixture
def events(monkeypatch):
    monkeypatch.setattr(sessions, "GAPS_PER_BLOCK", 4)
    rng = random.Random(5)
    return [
        (rng.choice(["a", "a", "a", "b", None]), seconds_after_noon(rng.randrange(900)))
        for _ in range(300)
    ]


def test_sessions_span_blocks(spark, events):
    bursts_df = sessions.events_to_bursts(
        make_df(spark, SCHEMA, [*events, ("a", None)]), ["key"], "time"
    )
    assert as_multiset(
        sessions.merge_bursts(bursts_df, ["key"], SESSION_GAP)
    ) == as_multiset(reference_sessionize(events))


def test_existing_sessions_merge_with_new_events(spark, events):
    new_bursts_df = sessions.events_to_bursts(
        make_df(spark, SCHEMA, events[200:]), ["key"], "time"
    )
    existing_sessions_df = make_df(
        spark, new_bursts_df.schema, reference_sessionize(events[:200])
    )
    merged_df = sessions.merge_bursts(
        existing_sessions_df.union(new_bursts_df), ["key"], SESSION_GAP
    )
    assert as_multiset(merged_df) == as_multiset(reference_sessionize(events))
