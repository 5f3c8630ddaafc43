"""Test that AQE splits skewed partitions when a join side is too large to broadcast.

Spark applies skew join optimization only to certain plan shapes, so a seemingly harmless change
can disable it.
"""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tests.support import get_executed_plan
from tripline.functions.times import from_epoch_millis
from tripline.operators import joins
from tripline.operators.merges import delete_insert, unseen_rows
from tripline.operators.ranking import with_percentile, with_ranks
from tripline.session import materialize, settings
from tripline.sources.tables import ParquetTable

# Scale Spark's thresholds down to the size of the test data.
SKEW_TEST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.shuffle.partitions": 32,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
}

OPERATIONS = {
    "lookup": lambda df: joins.enrich(df, df, "key", "id", {"found": "noise"}),
    "ranks": lambda df: with_ranks(df, "key"),
    "percentile": lambda df: with_percentile(df, ["key"], "id", 0.9, "p90"),
    "merge": lambda df: delete_insert(df, df.filter("key = 1"), ["key"]),
    "nearby": lambda df: joins.with_nearby_events(
        df, df, "key", "time", timedelta(hours=1)
    ),
}


@pytest.fixture
def rows(spark, monkeypatch):
    """Yield a skewed DataFrame in which a third of the rows share one key and timestamp."""
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    skewed_key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    columns = {
        "key": skewed_key,
        "time": from_epoch_millis(skewed_key),
        "noise": F.md5(F.hex("id")),
    }
    with settings(spark, SKEW_TEST_CONF):
        yield materialize(spark.range(0, 12_000, numPartitions=4).withColumns(columns))


@pytest.mark.parametrize("name", OPERATIONS)
def test_skewed_partition_is_split(rows, name):
    assert "skew=true" in get_executed_plan(OPERATIONS[name](rows))


def test_insert_only_merge_splits_partition_skewed_by_duplicates(rows):
    with unseen_rows(rows, rows.limit(0), "key", F.col("id") % 2 + 1) as new_rows_df:
        assert "skew=true" in get_executed_plan(new_rows_df)


def test_delete_by_key_splits_skewed_partition(spark, rows, tmp_path):
    table = ParquetTable.by_key(spark, str(tmp_path), rows.schema, "id", buckets=4)
    table.append(rows)
    delete_keys_df = rows.filter("id % 2 = 1 AND key > 0").select("key")
    assert "skew=true" in get_executed_plan(
        table.read_without(delete_keys_df, F.lit(True))
    )
