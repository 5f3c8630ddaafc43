import json
from datetime import date

import pandas as pd
import pytest

from tests.builders import NOON, seconds_after_noon, make_api_ride
from tests.support import as_multiset, make_df
from tripline.operators.user_code import UnreadableInputError
from tripline.plans.api.loading import load_generated, load_resources
from tripline.plans.api.products import reduce_products
from tripline.plans.api.rides import append_new_rides, load_rides, pull_rides
from tripline.plans.api.transit import CASUALTY_SCHEMA, casualties_on, load_forecasts
from tripline.schemas import API_PAGES_SCHEMA


def make_api_pages_df(spark, resource, *responses, load_id=1):
    numbered_bodies = enumerate(map(json.dumps, responses), 1)
    return make_df(
        spark,
        API_PAGES_SCHEMA,
        [(load_id, page_no, resource, NOON, body) for page_no, body in numbered_bodies],
    )


def test_incremental_load_appends_only_rides_newer_than_cursor(spark, tmp_path):
    for batch in ([0, 5, 5], [4, 5, 6], [4, 5, 6]):
        pages_df = make_api_pages_df(
            spark,
            "rides",
            [make_api_ride(str(seconds_after_noon(seconds))) for seconds in batch],
        )
        rides_df = append_new_rides(pages_df, str(tmp_path), date(2020, 1, 1))
    assert as_multiset(rides_df.select("trip_pickup_date_time")) == as_multiset(
        (seconds_after_noon(s),) for s in (0, 5, 5, 6)
    )


def test_unreadable_pages_are_quarantined_without_ending_pagination(spark, tmp_path):
    pages_df = make_api_pages_df(
        spark, "rides", {"error": 500}, [make_api_ride()], [make_api_ride()]
    )
    assert load_rides(pages_df, str(tmp_path), max_page=2).select(
        "page_no"
    ).collect() == [(2,)]
    assert spark.read.parquet(f"{tmp_path}/unreadable_pages").first().page_no == 1


def test_pull_rides_fetches_paginated_urls_until_empty_page(spark, tmp_path):
    for page_no, records in enumerate(
        [[make_api_ride()] * 2, [], [make_api_ride()]], 1
    ):
        (tmp_path / f"{page_no}.json").write_text(json.dumps(records))
    rides_df = pull_rides(
        spark, tmp_path.as_uri() + "/{page}.json", f"{tmp_path}/out", max_page=3
    )
    assert as_multiset(rides_df.select("page_no", "record_index")) == as_multiset(
        [(1, 0), (1, 1)]
    )


def test_load_resources_supports_append_and_replace_modes(spark, tmp_path):
    def load_record(record, load_id, mode):
        pages_df = make_api_pages_df(spark, "stops", [record], load_id=load_id)
        return as_multiset(load_resources(pages_df, str(tmp_path), mode))

    load_record({"lines": ["a", "b"]}, 1, "append")
    assert load_record({"lines": ["a"], "zone": 1}, 2, "append") == as_multiset(
        [("stops", None, 2), ("stops__lines", "stops", 3)]
    )
    assert load_record({"zone": 1}, 3, "replace") == as_multiset([("stops", None, 1)])
    assert spark.read.parquet(f"{tmp_path}/stops__lines").collect() == []
    with pytest.raises(ValueError, match="mode"):
        load_record({}, 4, "merge")


def test_reduce_products_preserves_types_and_explicit_nulls(spark, tmp_path):
    pages_df = make_api_pages_df(
        spark, "products", {"products": [{"id": 1, "title": None, "price": 2}]}
    )
    reduce_products(pages_df, str(tmp_path), keys=["id", "title", "brand"])
    written_record = json.loads(spark.read.text(str(tmp_path)).first().value)
    assert written_record == {"id": 1, "title": None, "brand": "N/A"}


def test_records_with_duplicate_json_keys_load_with_default_session_config(
    spark, tmp_path
):
    spark.conf.unset("spark.sql.variant.allowDuplicateKeys")
    body = '[{"x": 1, "x": 2, "Total_Amt": 3}, {"Total_Amt": 4, "Total_Amt": 5}]'
    rides_df = load_rides(
        make_df(spark, API_PAGES_SCHEMA, [(1, 1, "rides", NOON, body)]), str(tmp_path)
    )
    assert as_multiset(rides_df.select("total_amt")) == as_multiset([(3.0,), (5.0,)])


def test_selector_error_fails_job_and_leaves_table_unchanged(spark, tmp_path):
    pages_df = make_api_pages_df(
        spark, "air_quality", {"days": [{"forecastBand": "Low"}]}
    )
    load_forecasts(pages_df, str(tmp_path), lambda response: response.get("days"))
    with pytest.raises(Exception, match="AttributeError"):
        load_forecasts(pages_df, str(tmp_path), lambda response: response.gte("days"))
    assert spark.read.parquet(f"{tmp_path}/forecasts").first().forecast_band == "Low"


def test_load_generated_handles_records_batches_rejected_rows_and_errors(
    spark, tmp_path
):
    def generate_records(page):
        yield {"n": 0}
        if page["page_no"] == 2:
            raise UnreadableInputError("cut off")
        yield [{"n": 1}, {}]
        yield pd.DataFrame({"n": [3]})

    pages_df = make_api_pages_df(spark, "numbers", None, None)
    load_generated(pages_df, generate_records, "n int", str(tmp_path))
    with pytest.raises(Exception, match="KeyError"):
        load_generated(pages_df, lambda page: page["misspelt"], "n int", str(tmp_path))
    records_df = spark.read.parquet(f"{tmp_path}/records")
    assert as_multiset(records_df) == as_multiset(
        (1, 1, *entry) for entry in enumerate([0, 1, None, 3])
    )
    rejected_df = spark.read.parquet(f"{tmp_path}/unreadable_rows")
    assert rejected_df.select("page_no", "problem").collect() == [(2, "cut off")]


def test_casualty_rows_with_malformed_fields_are_retained(spark, tmp_path):
    # The malformed responses are synthetic test data.
    bodies = [
        '[7, {"id": "4", "date": "soon", "casualties": [{"age": 1, "age": 2.0}, 0, {"age": 1.5}]}]',
        '[{"casualties": [{"age": NaN}]}]',
        '{"casualties": [{}]}',
    ]
    pages_df = make_df(
        spark,
        API_PAGES_SCHEMA,
        [(1, page_no, "accidents", NOON, body) for page_no, body in enumerate(bodies)],
    )
    casualties_df = load_generated(
        pages_df, casualties_on, CASUALTY_SCHEMA, str(tmp_path), from_text=True
    )
    actual_df = casualties_df.select(
        "yield_index", "accident_id", "accident_time", "age"
    )
    assert as_multiset(actual_df) == as_multiset([(0, 4, None, 2), (1, 4, None, None)])
