"""Streaming jobs: per-batch counts, running totals, restarts and retried batches."""

from __future__ import annotations

import os
import time

import pytest

from weblens.streaming import jobs
from weblens.streaming.publish import batch_writer, read_batches

NOW = {"availableNow": True}


def _land_file(spark, landing: str, file_id: int, lines: list[str]) -> None:
    """One Parquet file per text file id, written with an increasing modification time."""
    df = spark.createDataFrame([(line,) for line in lines], "line string").coalesce(1)
    df.write.mode("overwrite").parquet(os.path.join(landing, f"file_id={file_id}"))
    time.sleep(1.1)


@pytest.mark.parametrize("start", [jobs.start_batch_word_count, jobs.start_word_preview])
def test_a_batch_of_one_partition_is_counted_without_a_shuffle(spark, scratch, monkeypatch, capsys, start):
    per_batch = []
    monkeypatch.setattr(jobs, "batch_writer", lambda path, transform, files: per_batch.append(transform))
    monkeypatch.setattr(jobs, "_start", lambda *args: None)
    start(None, "", "")
    _land_file(spark, scratch, 0, ["a b a"])
    batch = spark.read.parquet(scratch)
    for rows, shuffled in ((batch, False), (batch.unionByName(batch), True)):
        per_batch[0](rows).explain()
        assert ("Exchange" in capsys.readouterr().out) == shuffled
        assert sorted((r.word, r.cnt) for r in per_batch[0](rows).collect()) == [("a", 2 + 2 * shuffled), ("b", 1 + shuffled)]


def test_retried_batch_replaces_its_output(spark, scratch):
    out = os.path.join(scratch, "out")
    write = batch_writer(out)
    batch = spark.createDataFrame([("a", 1)], "word string, cnt bigint")
    write(batch, 4)
    write(batch, 4)
    assert read_batches(spark, out).count() == 1


def _track_line(url: str, guid: str, time_text: str) -> str:
    fields = [""] * 21
    fields[0], fields[1], fields[5], fields[17], fields[20] = "1", url, guid, time_text, "x"
    return "\t".join(fields)


def test_results_are_empty_before_the_first_batch(spark, scratch):
    out = os.path.join(scratch, "never-written")
    assert jobs.read_running_word_count(spark, out).count() == 0
    assert jobs.read_batch_word_count(spark, out).columns == ["file_id", "word", "cnt"]
    assert jobs.read_daily_traffic(spark, out).count() == 0


def test_compacted_snapshot_gives_the_same_latest_rows(spark, scratch):
    from weblens.streaming.publish import compact_latest, read_latest
    out = os.path.join(scratch, "out")
    write = batch_writer(out)
    schema = "word STRING, cnt BIGINT"
    write(spark.createDataFrame([("a", 2), ("b", 1)], schema), 0)
    write(spark.createDataFrame([("a", 3), ("c", 1)], schema), 1)
    assert compact_latest(spark, out, ["word"], ["cnt"], schema) == 1
    write(spark.createDataFrame([("c", 2)], schema), 2)
    expected = [("a", 3), ("b", 1), ("c", 2)]
    assert sorted(tuple(r) for r in read_latest(spark, out, ["word"], ["cnt"], schema).collect()) == expected
    assert compact_latest(spark, out, ["word"], ["cnt"], schema) == 2
    assert compact_latest(spark, out, ["word"], ["cnt"], schema) == 2
    assert sorted(tuple(r) for r in read_latest(spark, out, ["word"], ["cnt"], schema).collect()) == expected
    assert read_batches(spark, out, schema).count() == 5


def test_snapshot_without_marker_is_ignored(spark, scratch):
    from weblens.streaming.publish import SNAPSHOTS, read_latest
    out = os.path.join(scratch, "out")
    schema = "word STRING, cnt BIGINT"
    batch_writer(out)(spark.createDataFrame([("a", 1)], schema), 0)
    # Rows of a snapshot whose write never finished (made up for the test): no marker exists.
    spark.createDataFrame([("a", 99)], schema).write.parquet(os.path.join(out, SNAPSHOTS, "rows", "upto=0"))
    assert [tuple(r) for r in read_latest(spark, out, ["word"], ["cnt"], schema).collect()] == [("a", 1)]
