"""Jobs over the sf0.01 tables: reruns change nothing, streams equal batches, plans stay distributed."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from parley.plans import history, ingest, streams
from parley.session import run_dir
from parley.sources import tables
from parley.sources.tables import SchemaMismatch, read_frames, scan_table
from parley.streaming import ingest as stream_ingest_module


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_ingest_rerun_leaves_tables_unchanged(spark, sf001):
    out = run_dir(spark, "test-ingest")
    first = ingest.ingest_frames(spark, sf001, out).collect()
    second = ingest.ingest_frames(spark, sf001, out).collect()
    assert sorted(first) == sorted(second)
    frames = scan_table(spark, sf001, "frames")
    assert len(first) == frames.select("frame_id").distinct().count()


def test_stream_ingest_equals_batch_across_batches_and_restart(spark, sf001):
    log = run_dir(spark, "test-log")
    frames = scan_table(spark, sf001, "frames").withColumn("_i", F.monotonically_increasing_id())
    n = frames.count()
    for part in range(3):
        (frames.filter((F.col("_i") >= part * n // 3) & (F.col("_i") < (part + 1) * n // 3)).drop("_i")
         .coalesce(1).write.mode("append").parquet(os.path.join(log, "frames")))
    out = run_dir(spark, "test-stream")
    stream_ingest_module.run_ingest(spark, sf001, out, frames_root=log, max_files_per_trigger=1)
    stream_ingest_module.run_ingest(spark, sf001, out, frames_root=log, max_files_per_trigger=1)
    got = stream_ingest_module.ingested(spark, out)
    want = ingest.ingest_frames(spark, sf001)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_streamed_counts_equal_batch_counts(spark, sf001):
    out = run_dir(spark, "test-counts")
    streams.stream_rejections(spark, sf001, out)
    got = stream_ingest_module.rejection_counts(spark, out)
    want = (ingest.ingest_frames(spark, sf001).filter(~F.col("accepted"))
            .join(scan_table(spark, sf001, "frames").dropDuplicates(["frame_id"]), "frame_id")
            .groupBy(F.date_trunc("hour", "received_at").alias("hour"), "reason")
            .agg(F.count(F.lit(1)).cast("bigint").alias("frames")))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_history_plan_limits_before_the_shuffle(spark, sf001):
    plan = _plan(history.room_histories(spark, sf001))
    assert "WindowGroupLimit" in plan
    assert "CartesianProduct" not in plan and "BatchEvalPython" not in plan


def test_scan_refuses_other_schemas(spark, tmp_path):
    bad = tmp_path / "rooms"
    spark.createDataFrame([(1, "x")], "id INT, name STRING").write.parquet(str(bad))
    with pytest.raises(SchemaMismatch):
        scan_table(spark, str(tmp_path), "rooms")


def test_one_file_of_another_schema_is_refused(spark, sf0001, tmp_path):
    frames = scan_table(spark, sf0001, "frames").limit(20)
    path = str(tmp_path / "frames")
    frames.write.parquet(path)
    assert read_frames(spark, str(tmp_path)).count() == 20
    frames.drop("path").write.mode("append").parquet(path)
    for stream in (False, True):
        with pytest.raises(SchemaMismatch):
            read_frames(spark, str(tmp_path), stream=stream)


def test_only_new_files_are_checked(spark, sf0001, tmp_path, monkeypatch):
    looked = []
    columns = tables._columns
    monkeypatch.setattr(tables, "_columns", lambda schema: looked.append(schema) or columns(schema))
    rooms, path = scan_table(spark, sf0001, "rooms").coalesce(1), str(tmp_path / "rooms")
    rooms.write.parquet(path)
    reads = []
    for more in (False, False, True, False):
        if more:
            rooms.write.mode("append").parquet(path)
        looked.clear()
        scan_table(spark, str(tmp_path), "rooms")
        reads.append(len(looked) - 1)  # the declared schema is one of them
    assert reads == [1, 0, 1, 0]


def test_replayed_micro_batch_changes_nothing(spark, sf001):
    out = run_dir(spark, "test-replay")
    frames = scan_table(spark, sf001, "frames")
    first = frames.filter(F.col("frame_id") % 2 == 0)
    later = frames.filter(F.col("frame_id") % 3 == 0)
    process = stream_ingest_module.ingest_batch(spark, sf001, out)
    process(first, 0)
    once = sorted(stream_ingest_module.ingested(spark, out).collect())
    process(first, 0)
    assert sorted(stream_ingest_module.ingested(spark, out).collect()) == once
    process(later, 1)
    process(later, 1)
    stored = stream_ingest_module.ingested(spark, out)
    ids = [r["frame_id"] for r in stored.select("frame_id").collect()]
    assert len(ids) == len(set(ids))
    expected = frames.filter((F.col("frame_id") % 2 == 0) | (F.col("frame_id") % 3 == 0)).select("frame_id").distinct()
    assert sorted(ids) == sorted(r["frame_id"] for r in expected.collect())


def test_a_micro_batch_keeps_each_text_once(spark, sf0001, monkeypatch):
    frames, kept = scan_table(spark, sf0001, "frames"), []
    persist = type(frames).persist
    monkeypatch.setattr(type(frames), "persist", lambda df, *level: kept.append(df) or persist(df, *level))
    stream_ingest_module.ingest_batch(spark, sf0001, run_dir(spark, "test-kept"))(frames, 0)
    assert kept
    for df in kept:
        texts = [F.col(c).isNotNull().cast("int") for c in df.columns if c in ("payload", "content", "message", "message_json")]
        assert df.filter(sum(texts) > 1).isEmpty()
