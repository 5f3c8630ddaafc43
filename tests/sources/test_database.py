from datetime import date

import pytest
from tests.support import at, as_multiset, make_df
from tripline.sources.database import Database, get_session_database

SCHEMA = "id bigint, note string, time timestamp_ntz, amount double"
ROWS = [
    (2**62, " é'\n", at("2020-03-08 02:30:00.000001"), 1e-300),
    (None, "", None, None),
] * 2


def test_replace_round_trips_and_supports_sql_queries(spark):
    database = get_session_database(spark)
    database.replace(spark.range(3), "round_trip")
    assert (
        database.replace(make_df(spark, SCHEMA, ROWS), "round_trip", batch_size=1) == 4
    )
    assert as_multiset(database.read("round_trip")) == as_multiset(ROWS)
    assert spark.read.jdbc(database.url, "round_trip").columns == [
        "id",
        "note",
        "time",
        "amount",
    ]
    sql = "SELECT count(*) FROM round_trip WHERE date(time) = :day"
    assert database.query(sql, ["round_trip"], day=date(2020, 3, 8)).collect() == [(2,)]


def test_replace_reloads_table_when_task_retry_duplicates_rows(spark, monkeypatch):
    database = get_session_database(spark)
    df = make_df(spark, SCHEMA, ROWS)

    def count_after_retry(self, table):
        monkeypatch.undo()
        self.append(df.limit(1), table)
        return self.count(table)

    monkeypatch.setattr(Database, "count", count_after_retry)
    assert database.replace(df, "retried") == 4
    assert as_multiset(database.read("retried")) == as_multiset(ROWS)


def test_task_failure_after_commit_does_not_duplicate_keys(spark, monkeypatch):
    database = get_session_database(spark)
    original_write = Database._write

    def write_twice(self, df, table, mode, batch_size):
        original_write(self, df, table, mode, batch_size)
        if not df.isEmpty():
            monkeypatch.undo()
            original_write(self, df, table, "append", batch_size)

    database.insert_new(spark.range(3), "keyed", ["id"])
    monkeypatch.setattr(Database, "_write", write_twice)
    database.insert_new(spark.range(2, 5).union(spark.range(4, 5)), "keyed", ["id"])
    assert as_multiset(database.read("keyed")) == as_multiset(spark.range(5))
    with pytest.raises(Exception, match="duplicate key"):
        database.append(spark.range(1), "keyed")
