"""Tests for reports with approximate or sampled results, and for selected physical plans."""

import random
from bisect import bisect_left, bisect_right

import pytest

from tests.builders import trip
from tests.operators.test_flows import exact_pagerank
from tests.support import as_multiset, create_data_dir, get_executed_plan
from tripline.plans.reports import demand, distributions, leaders


def test_approx_distinct_routes_is_within_tolerance_and_ignores_order_and_duplicates(
    spark, tmp_path
):
    rng = random.Random(1)
    routes_by_month = {
        month: [(rng.randrange(200), rng.randrange(200)) for _ in range(20_000)]
        for month in ("2020-01", "2020-02")
    }
    trips = [
        {"file_month": month, "pulocationid": pickup_id, "dolocationid": dropoff_id}
        for month, routes in routes_by_month.items()
        for pickup_id, dropoff_id in routes
    ]
    trips.append(trip(dolocationid=None))
    data_dir = create_data_dir(
        tmp_path, green_trips=trips, yellow_trips=trips[::-1] * 2
    )
    routes_by_month |= {
        None: routes_by_month["2020-01"] + routes_by_month["2020-02"],
        "2020-03": [],
    }

    rows = demand.approx_distinct_routes(spark, data_dir).collect()
    green_counts, yellow_counts = (
        {
            row.file_month: (row.trips, row.routes)
            for row in rows
            if row.source_name == service
        }
        for service in ("green", "yellow")
    )
    assert green_counts == {
        month: (len(routes), pytest.approx(len(set(routes)), rel=0.03))
        for month, routes in routes_by_month.items()
    }
    assert yellow_counts == {
        month: (2 * count, estimate)
        for month, (count, estimate) in green_counts.items()
    }


def test_approx_percentiles_are_observed_values_within_rank_tolerance(spark, tmp_path):
    rng = random.Random(2)
    totals_by_zone = {
        1: [round(rng.gauss(15, 20), 1) for _ in range(20_000)],
        None: [-3.0],
    }
    trips = [
        trip(pulocationid=zone_id, total_amount=total)
        for zone_id in totals_by_zone
        for total in totals_by_zone[zone_id]
    ]
    data_dir = create_data_dir(
        tmp_path, yellow_trips=[*trips, trip(pulocationid=2, total_amount=None)]
    )

    rows = distributions.approx_total_percentiles(spark, data_dir).collect()
    assert {row.pulocationid: row.trips for row in rows} == {1: 20_000, None: 1}
    for row in rows:
        sorted_totals = sorted(totals_by_zone[row.pulocationid])
        for name, fraction in distributions.PERCENTILES.items():
            assert row[name] in sorted_totals
            assert (
                bisect_right(sorted_totals, row[name]) >= (fraction - 0.005) * row.trips
            )
            assert (
                bisect_left(sorted_totals, row[name]) <= (fraction + 0.005) * row.trips
            )


@pytest.mark.parametrize("plausible", [3, 2500])
def test_distance_fare_sample_draws_valid_trips_without_replacement(
    spark, tmp_path, plausible
):
    invalid_trips = [
        trip(trip_distance=30.0),
        trip(fare_amount=0.0),
        trip(fare_amount=None),
    ]
    trips = invalid_trips + [trip(payment_type=number) for number in range(plausible)]
    data_dir = create_data_dir(tmp_path, yellow_trips=trips)
    sample = as_multiset(distributions.distance_fare_sample(spark, data_dir))
    assert sample.total() == min(plausible, 2000)
    assert sample <= as_multiset((2.0, 10.0, number) for number in range(plausible))


def test_zone_flow_counts_only_trips_between_known_zones(spark, tmp_path):
    routes = [(0, 1), (0, 1), (1, 1), (1, 2), (0, 9), (None, 1)]
    trips = [
        trip(pulocationid=pickup_id, dolocationid=dropoff_id)
        for pickup_id, dropoff_id in routes
    ]
    data_dir = create_data_dir(
        tmp_path, yellow_trips=trips, taxi_zones=[(n,) for n in range(4)]
    )
    rows = sorted(demand.zone_flow_rank(spark, data_dir).collect())
    assert [row[:3] for row in rows] == [(0, 2, 0), (1, 2, 3), (2, 0, 1), (3, 0, 0)]
    expected = exact_pagerank(4, [(*route, 1) for route in routes[:4]])
    assert [row.long_run_share for row in rows] == pytest.approx(expected, rel=1e-6)


def test_top_routes_uses_predicate_pushdown_and_column_pruning(spark, awkward_dir):
    plan = get_executed_plan(leaders.top_routes(spark, awkward_dir))
    assert "EqualTo(file_layout,fhvhv)" in plan
    assert "struct<file_layout:string,pulocationid:bigint,dolocationid:bigint>" in plan
