"""Fixtures for producing test records to topics and forcing a micro-batch replay."""

from __future__ import annotations

import os
from collections import Counter
from pathlib import Path

import pytest

from tests.builders import seconds_after_noon
from tests.support import write_parquet
from tripline.schemas import MESSAGES_SCHEMA
from tripline.streaming.runs import StreamRun
from tripline.streaming.topics import FolderTopic


class TopicProducer:
    """Test producer for a ``FolderTopic``. Each ``send`` appends one file to the topic log."""

    def __init__(self, spark, folder: Path) -> None:
        self.folder = folder
        self.topic = FolderTopic(spark, str(folder), folder.name)
        self.offsets = Counter()

    def send(
        self,
        *values: str | None,
        key: str | None = None,
        at: float = 0,
        partition: int = 0,
    ):
        """Append one record per value, timestamped ``at`` seconds after noon."""
        records = [
            (self.topic.name, partition, offset, seconds_after_noon(at), key, value)
            for offset, value in enumerate(values, self.offsets[partition])
        ]
        self.offsets[partition] += len(values)
        total_sent = self.offsets.total()
        write_parquet(self.folder / f"{total_sent}.parquet", MESSAGES_SCHEMA, records)
        # Spark processes files in modification-time order, so set distinct mtimes to avoid ties.
        os.utime(self.folder / f"{total_sent}.parquet", (total_sent, total_sent))


class CrashingRun(StreamRun):
    """Run config that fails after processing a micro-batch, before Spark commits it."""

    def for_each_batch(self, stream, handler, mode="append"):
        def process_and_crash(batch_df, batch_id):
            handler(batch_df, batch_id)
            raise OSError("simulated crash")

        return super().for_each_batch(stream, process_and_crash, mode)


@pytest.fixture
def feed(spark, tmp_path):
    return TopicProducer(spark, tmp_path / "first")


@pytest.fixture
def second_feed(spark, tmp_path):
    return TopicProducer(spark, tmp_path / "second")


@pytest.fixture
def output(spark, tmp_path):
    return FolderTopic(spark, str(tmp_path / "output"), "output")


@pytest.fixture
def target(tmp_path):
    return str(tmp_path / "target")


@pytest.fixture
def run(tmp_path):
    return StreamRun(str(tmp_path / "checkpoint"), partitions=2)


@pytest.fixture
def crash_and_resume(run):
    """Return a helper that crashes and restarts a query, processing the pending batch twice.

    The helper takes a function that starts a query from a run config.
    """

    def run_with_replay(start_query):
        with pytest.raises(Exception, match="simulated crash"):
            start_query(CrashingRun(**vars(run))).awaitTermination()
        start_query(run).awaitTermination()

    return run_with_replay
