import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from tests.support import at, as_multiset, list_data_files, make_df
from tripline.operators.shaping import SchemaMismatchError
from tripline.schemas import TEXT, TIME, layout
from tripline.sources.tables import (
    ParquetTable,
    append_evolving,
    store,
    write_split_tables,
)

SCHEMA = layout(time=TIME, note=TEXT)
JANUARY = at("2020-01-31 23:00")
FEBRUARY = at("2020-02-01 00:00")
EXISTING_ROWS = [(JANUARY, "old"), (FEBRUARY, "old"), (FEBRUARY, "old"), (None, "old")]


@pytest.fixture
def table(spark, tmp_path):
    table = ParquetTable.by_time(spark, str(tmp_path / "a table"), SCHEMA, "time")
    assert table.read().isEmpty()
    table.append(make_df(spark, SCHEMA, EXISTING_ROWS))
    return table


def test_merge_rewrites_only_affected_partitions_and_is_idempotent(spark, table):
    january_files = list_data_files(f"{table.path}/month=2020-01-01")
    batch = [(FEBRUARY, "new"), (None, "new"), (at("0999-01-01"), "new")]
    for _ in range(2):
        table.merge(make_df(spark, SCHEMA, batch), ["time"])
        assert as_multiset(table.read()) == as_multiset([(JANUARY, "old"), *batch])
    assert list_data_files(f"{table.path}/month=2020-01-01") == january_files


def test_merge_tolerates_task_retries(spark, table):
    @F.udf("string")
    def fail_first_attempt(note):
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")
        return note

    batch_df = make_df(spark, SCHEMA, [(FEBRUARY, "new")]).withColumn(
        "note", fail_first_attempt("note")
    )
    table.merge(batch_df, ["time"])
    assert as_multiset(table.read()) == as_multiset(
        [(JANUARY, "old"), (FEBRUARY, "new"), (None, "old")]
    )


def test_failed_partition_overwrite_leaves_table_unchanged(table):
    failing_df = table.read().withColumn(
        "note", F.raise_error("cannot go on").cast(TEXT)
    )
    with pytest.raises(Exception, match="cannot go on"):
        table.replace_partitions(failing_df)
    assert as_multiset(table.read()) == as_multiset(EXISTING_ROWS)


def test_delete_can_empty_partition_and_keeps_rows_where_predicate_is_null(table):
    assert table.newest("time") == FEBRUARY
    table.delete(F.month("time") == 2)
    assert as_multiset(table.read()) == as_multiset([(JANUARY, "old"), (None, "old")])
    assert table.newest("time") == JANUARY


def test_rejects_table_with_different_partitioning(spark, table):
    with pytest.raises(FileExistsError, match="not a table by day"):
        ParquetTable.by_time(spark, table.path, SCHEMA, "time", "day")


def test_store_refuses_to_overwrite_its_own_input(spark, table):
    with pytest.raises(FileExistsError, match="holds the input"):
        store(table.read(), table.path)
    assert as_multiset(table.read()) == as_multiset(EXISTING_ROWS)
    assert store(spark.range(2), table.path).count() == 2


def test_store_refuses_to_overwrite_non_table_path(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError, match="not a table"):
            store(spark.range(1), str(path))
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_write_split_tables_overwrites_tables_that_become_empty(spark, tmp_path):
    for kinds in ("ab", "b"):
        df = make_df(spark, "n int, kind string", enumerate(kinds))
        assert as_multiset(
            write_split_tables(df, str(tmp_path), "kind", "ab")
        ) == as_multiset(enumerate(kinds))
    assert spark.read.parquet(str(tmp_path / "kind=a")).collect() == []


def test_schema_evolution_allows_new_columns_but_rejects_type_changes(spark, tmp_path):
    append_evolving(make_df(spark, "a int", [(1,)]), str(tmp_path))
    evolved_df = append_evolving(
        make_df(spark, "b string, a int", [("x", 2)]), str(tmp_path)
    )
    assert as_multiset(evolved_df) == as_multiset([(1, None), (2, "x")])
    with pytest.raises(SchemaMismatchError):
        append_evolving(make_df(spark, "a double", [(1.5,)]), str(tmp_path))
