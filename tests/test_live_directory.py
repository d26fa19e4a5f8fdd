"""A directory kept from a stream is the same however the stream is cut."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from lakerefine.sources.attempts import ATTEMPT_SCHEMA
from lakerefine.streaming.live import LiveDirectory

SIZE = 2
START = dt.datetime(2026, 12, 2, 12, tzinfo=dt.timezone.utc)


def attempt(pull, page, number, ids, hours, status=200):
    """A made-up attempt; each record says where it is from."""
    body = None if ids is None else json.dumps([{"id": i, "name": f"{pull}/{page}/{number}"} for i in ids])
    return (pull, page, number, START + dt.timedelta(hours=hours), status, body)


def made_up_log():
    return [
        attempt(1, 1, 1, None, 0, None),
        attempt(1, 2, 1, ["c"], 1),
        attempt(2, 1, 1, ["a", "d"], 2),
        attempt(1, 1, 2, ["a", "b"], 3),
        attempt(1, 1, 3, ["late answer", "x"], 4),
        attempt(2, 2, 1, ["never", "whole"], 5, 500),
        attempt(3, 1, 1, ["b", "b"], 24),
        attempt(3, 2, 1, [], 25),
        attempt(3, 3, 1, ["behind the end"], 26),
        attempt(1, 2, 1, ["c"], 27),
    ]


WANT = {
    ("a", "1/1/2", "2026-12-02", "2026-12-02", False),
    ("b", "3/1/1", "2026-12-02", "2026-12-03", True),
    ("c", "1/2/1", "2026-12-02", "2026-12-02", False),
}


def state(spark, sink):
    rows = sink.listings(spark).select("id", "name", "first_day", "last_day", "listed").collect()
    return {tuple(r) for r in rows}, sorted(map(tuple, sink.incomplete_pulls(spark).collect()))


@pytest.mark.parametrize("per_batch", [1, 3, 10])
def test_batches_do_not_matter(spark, tmp_path, per_batch):
    sink, log = LiveDirectory(str(tmp_path / "live"), SIZE), made_up_log()
    for batch_id, start in enumerate(range(0, len(log), per_batch)):
        batch = spark.createDataFrame(log[start : start + per_batch], ATTEMPT_SCHEMA)
        sink(batch, batch_id)
        if batch_id % 3 == 1:
            sink(batch, batch_id)
    assert state(spark, sink) == (WANT, [(2, 2)])


def test_a_stopped_stream_goes_on(spark, tmp_path):
    """The sink fails after it stored a batch; a new one takes over."""
    log = made_up_log()
    for i in range(0, len(log), 4):
        spark.createDataFrame(log[i : i + 4], ATTEMPT_SCHEMA).coalesce(1).write.parquet(f"{tmp_path}/log/part={i:02d}")

    def run(sink):
        stream = spark.readStream.schema(ATTEMPT_SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{tmp_path}/log")
        stream.drop("part").writeStream.foreachBatch(sink).option("checkpointLocation", f"{tmp_path}/ck").trigger(availableNow=True).start().awaitTermination()

    def failing(batch, batch_id):
        LiveDirectory(str(tmp_path / "live"), SIZE)(batch, batch_id)
        if batch_id == 1:
            raise RuntimeError("made up for the test")

    with pytest.raises(Exception, match="made up"):
        run(failing)
    sink = LiveDirectory(str(tmp_path / "live"), SIZE)
    run(sink)
    assert state(spark, sink) == (WANT, [(2, 2)])
