from types import SimpleNamespace

import pytest

from tripline.session import (
    materialize,
    run_concurrently,
    get_shared_dir,
    repartition_small_input,
)
from tripline.sources.database import get_session_database
from tripline.sources.files import IterationState, exists


def make_fake_cluster_session(conf):
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3))
    assert materialized_df.count() == 3
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in materialized_df.inputFiles()
    )


def test_iteration_state_deletes_previous_state(spark):
    state = IterationState()
    first_df = state.advance(spark.range(3))
    assert state.advance(first_df.filter("id > 0")).count() == 2
    assert not any(exists(spark, file) for file in first_df.inputFiles())


def test_cluster_requires_checkpoint_dir_and_database_url():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(make_fake_cluster_session({}))
    with pytest.raises(RuntimeError, match="spark.tripline.database.url"):
        get_session_database(
            make_fake_cluster_session({"spark.checkpoint.dir": "/mnt/shared"})
        )


@pytest.mark.parametrize(("rows", "tasks"), [(10, 1), (10**6, 4), (10**10, 1)])
def test_repartition_small_input_skips_tiny_and_large_inputs(spark, rows, tasks):
    assert (
        repartition_small_input(
            spark.range(0, rows, numPartitions=1)
        ).rdd.getNumPartitions()
        == tasks
    )


def test_run_concurrently_completes_other_actions_on_failure(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: results.append(spark.range(3).count())]
        )
    assert results == [3]
