import json

from pyspark.sql import functions as F

from tests.support import as_multiset, make_df
from tripline.operators.user_code import UnreadableInputError
from tripline.sources import pages


def test_pagination_stops_at_first_empty_page_or_max_page(spark):
    def fetch(load_id, page_no):
        body_overrides = {(1, 2): None, (1, 4): " [ ] ", (2, 2): '{"error": []}'}
        return body_overrides.get((load_id, page_no), "[{}]")

    fetched_df = pages.fetch_pages(spark.range(1, 3).toDF("load_id"), fetch, max_page=6)
    truncated_df = pages.truncate_at_first_empty_page(fetched_df, max_page=5)
    expected = [(1, 1), (1, 3), (2, 1), (2, 3), (2, 4), (2, 5)]
    assert as_multiset(
        pages.explode_page_records(truncated_df).select("load_id", "page_no")
    ) == as_multiset(expected)
    assert as_multiset(
        pages.unreadable_pages(truncated_df).drop("body")
    ) == as_multiset([(1, 2), (2, 2)])


def test_custom_generator_extracts_records(spark):
    def extract_days(response):
        if "weeks" not in response:
            raise UnreadableInputError("no weeks")
        for week in response["weeks"]:
            yield from week

    bodies = [json.dumps({"weeks": [[{"d": 1}], [{"d": 2}]]}), "{}", None]
    pages_df = make_df(spark, "page_no int, body string", enumerate(bodies, 1))
    records_df = pages.explode_page_records(pages_df, extract_days).select(
        "record_index", F.to_json("record")
    )
    assert as_multiset(records_df) == as_multiset([(0, '{"d":1}'), (1, '{"d":2}')])
    assert as_multiset(
        pages.unreadable_pages(pages_df, extract_days).select("page_no")
    ) == as_multiset([(2,), (3,)])


def test_response_files_are_read_as_pages(spark, tmp_path):
    for name in "ab":
        (tmp_path / f"{name}.json").write_text(
            json.dumps({"items": [{}, {}]}, indent=2)
        )
    records_df = pages.explode_page_records(
        pages.read_response_files(spark, f"{tmp_path}/*.json"), "items"
    )
    assert records_df.select(*pages.RECORD_KEY).distinct().count() == 4
