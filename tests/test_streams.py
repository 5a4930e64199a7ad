"""Streams equal their batch counterparts, across restarts and replayed micro-batches."""

import glob
import os
from collections import Counter

from pyspark.sql import functions as F

from tallyhook.operators.ingest import clean_events
from tallyhook.operators.summary import merge_summary, summarize
from tallyhook.schemas import INCOMING_COLUMNS, SUMMARY_COLUMNS
from tallyhook.sources.sinks import latest_version
from tallyhook.sources.tables import read_table
from tallyhook.streaming import ingest_stream as ist
from tallyhook.streaming import summary_stream as sst


def rows(df, cols):
    return Counter(tuple(r) for r in df.select(*cols).collect())


def land(df, landing, parts, tag):
    """Drop ``df`` into ``landing`` as ``parts`` Parquet files split by id range."""
    key = "event_id" if "event_id" in df.columns else "request_id"
    bounds = df.agg(F.min(key), F.max(key)).first()
    lo, hi = bounds[0], bounds[1]
    step = (hi - lo) // parts + 1
    os.makedirs(landing, exist_ok=True)
    for i in range(parts):
        staging = f"{landing}-staging-{tag}{i}"
        chunk = df.filter((F.col(key) >= lo + i * step) & (F.col(key) < lo + (i + 1) * step))
        chunk.coalesce(1).write.parquet(staging)
        (part,) = glob.glob(f"{staging}/part-*.parquet")
        os.rename(part, f"{landing}/{tag}{i}.parquet")


def test_summary_stream_restart_and_replay(spark, sf0001, tmp_path):
    incoming = read_table(spark, sf0001, "incoming")
    stored = read_table(spark, sf0001, "summary")
    landing = tmp_path / "landing"
    land(incoming.filter(F.col("event_id") % 2 == 0), str(landing), 2, "a")
    summary_dir = str(tmp_path / "summary")
    ckpt = str(tmp_path / "ckpt")
    sst.seed_summary(spark, summary_dir, stored)
    sst.start_summary_stream(sst.read_event_stream(spark, str(landing), max_files=1), summary_dir,
                             ckpt).awaitTermination()
    land(incoming.filter(F.col("event_id") % 2 == 1), str(landing), 2, "b")
    sst.start_summary_stream(sst.read_event_stream(spark, str(landing), max_files=1), summary_dir,
                             ckpt).awaitTermination()
    got = sst.summary_state(spark, summary_dir)
    want = merge_summary(stored, summarize(incoming))
    assert rows(got, SUMMARY_COLUMNS) == rows(want, SUMMARY_COLUMNS)
    # A replayed micro-batch is recognised and not counted again.
    sst.add_batch_to_summary(incoming.limit(10), 0, summary_dir)
    again = sst.summary_state(spark, summary_dir)
    assert rows(again, SUMMARY_COLUMNS) == rows(want, SUMMARY_COLUMNS)


def test_micro_batches_write_only_their_buckets_until_folded(spark, sf0001, tmp_path):
    incoming, stored = (read_table(spark, sf0001, name) for name in ("incoming", "summary"))
    summary_dir = str(tmp_path / "summary")
    sst.seed_summary(spark, summary_dir, stored)
    seed = latest_version(spark, summary_dir)
    for batch in range(5):
        part = incoming.filter(F.col("event_id") % 5 == batch)
        sst.add_batch_to_summary(part, batch, summary_dir, fold_every=3)
        if batch < 2:
            assert latest_version(spark, summary_dir) == seed
            written = spark.read.parquet(f"{summary_dir}/batch={batch}/*")
            assert rows(written, SUMMARY_COLUMNS) == rows(summarize(part), SUMMARY_COLUMNS)
    folded = latest_version(spark, summary_dir)
    assert folded != seed
    for batch in (1, 4):  # replayed from before and after the fold
        sst.add_batch_to_summary(incoming, batch, summary_dir, fold_every=3)
    assert latest_version(spark, summary_dir) == folded
    assert rows(sst.summary_state(spark, summary_dir), SUMMARY_COLUMNS) == rows(merge_summary(stored, summarize(incoming)), SUMMARY_COLUMNS)


def test_cutover_and_live_view_equal_one_shot(spark, sf0001, tmp_path):
    incoming = read_table(spark, sf0001, "incoming")
    fixed = 5000000500
    summary_dir = str(tmp_path / "cut")
    sst.cutover_backfill(incoming, summary_dir, fixed)
    landing = tmp_path / "landing"
    land(incoming, str(landing), 3, "a")
    sst.start_summary_stream(sst.read_event_stream(spark, str(landing), after_id=fixed, max_files=1),
                             summary_dir, str(tmp_path / "ckpt")).awaitTermination()
    want = summarize(incoming)
    assert rows(sst.summary_state(spark, summary_dir), SUMMARY_COLUMNS) == rows(want, SUMMARY_COLUMNS)
    checkpoint = str(tmp_path / "vckpt")
    sst.start_live_view(sst.read_event_stream(spark, str(landing), max_files=1), checkpoint).awaitTermination()
    assert rows(sst.live_view(spark, checkpoint), SUMMARY_COLUMNS) == rows(want, SUMMARY_COLUMNS)


def test_ingest_stream_restart_and_replay(spark, sf0001, tmp_path):
    requests = read_table(spark, sf0001, "requests")
    landing = tmp_path / "landing"
    land(requests.filter(F.col("request_id") <= 30), str(landing), 2, "a")
    out = str(tmp_path / "out")
    ckpt = str(tmp_path / "ckpt")
    base = 1000
    ist.start_ingest_stream(ist.read_request_stream(spark, str(landing), max_files=1), out, ckpt,
                            base).awaitTermination()
    land(requests.filter(F.col("request_id") > 30), str(landing), 2, "b")
    ist.start_ingest_stream(ist.read_request_stream(spark, str(landing), max_files=1), out, ckpt,
                            base).awaitTermination()
    got = ist.stored_events(spark, out)
    batch = clean_events(requests).filter("disposition = 'accepted'")
    cols = [c for c in INCOMING_COLUMNS if c != "event_id"]
    want = batch.select("email", "category", "event_type", F.col("mailing_id_n").alias("mailing_id"),
                        F.col("job_id_n").alias("job_id"), F.col("queue_id_n").alias("queue_id"),
                        "instance", "install_class", "servername", "dt_created",
                        F.col("received_at").alias("dt_received"), F.col("is_test_b").alias("is_test"))
    assert rows(got, cols) == rows(want, cols)
    ids = [r.event_id for r in got.select("event_id").collect()]
    assert len(ids) == len(set(ids)) and min(ids) > base
    # Replaying micro-batch 0 rewrites it with the same content and ids.
    before = rows(got, INCOMING_COLUMNS)
    first = spark.read.parquet(f"{landing}/a0.parquet")
    ist.ingest_micro_batch(first, 0, out, base)
    assert rows(ist.stored_events(spark, out), INCOMING_COLUMNS) == before


def test_ingest_and_summary_replay_of_first_batch(spark, sf0001, tmp_path):
    from tallyhook.operators.summary import merge_summary, summarize

    requests = read_table(spark, sf0001, "requests")
    stored = read_table(spark, sf0001, "summary")
    out, summary_dir = str(tmp_path / "out"), str(tmp_path / "summary")
    sst.seed_summary(spark, summary_dir, stored)
    ist.ingest_micro_batch(requests, 0, out, 1000, summary_dir=summary_dir)
    once = rows(sst.summary_state(spark, summary_dir), SUMMARY_COLUMNS)
    ist.ingest_micro_batch(requests, 0, out, 1000, summary_dir=summary_dir)
    assert rows(sst.summary_state(spark, summary_dir), SUMMARY_COLUMNS) == once
    want = merge_summary(stored, summarize(ist.stored_events(spark, out)))
    assert once == rows(want, SUMMARY_COLUMNS)


def test_cutover_restart_neither_recounts_nor_skips(spark, sf0001, tmp_path):
    from tallyhook.plans.streams import run_cutover

    out = str(tmp_path / "cutover")
    first = rows(run_cutover(spark, sf0001, out), SUMMARY_COLUMNS)
    again = rows(run_cutover(spark, sf0001, out), SUMMARY_COLUMNS)
    assert first == again == rows(summarize(read_table(spark, sf0001, "incoming")), SUMMARY_COLUMNS)


def test_live_view_restart_resumes_state(spark, sf0001, tmp_path):
    incoming = read_table(spark, sf0001, "incoming")
    landing = tmp_path / "landing"
    ckpt = str(tmp_path / "ckpt")
    land(incoming.filter(F.col("event_id") % 3 != 0), str(landing), 2, "a")
    sst.start_live_view(sst.read_event_stream(spark, str(landing)), ckpt).awaitTermination()
    land(incoming.filter(F.col("event_id") % 3 == 0), str(landing), 2, "b")
    sst.start_live_view(sst.read_event_stream(spark, str(landing)), ckpt).awaitTermination()
    got = sst.live_view(spark, ckpt)
    assert rows(got, SUMMARY_COLUMNS) == rows(summarize(incoming), SUMMARY_COLUMNS)
