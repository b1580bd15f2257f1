"""Streams equal their batch twins, also across a restart from the checkpoint."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from telesight.operators.derived import lead_aging, rep_daily_calls
from telesight.operators.sessions import calling_sessions, day_sessions, joined
from telesight.sources.store import SnapshotStore
from telesight.sources.tables import CALL_FACTS, load_tables, read_table
from telesight.streaming import aging
from telesight.streaming import calls as SC
from telesight.streaming import ingest as SI
from telesight.plans import loads as L


def land(df, folder, order, chunks, start=1):
    """Write df as numbered single-file chunks in the given order."""
    numbered = df.withColumn("_chunk", F.ntile(chunks).over(Window.orderBy(*order)))
    for k in range(1, chunks + 1):
        numbered.filter(F.col("_chunk") == k).drop("_chunk").coalesce(1).write.parquet(
            os.path.join(folder, f"chunk-{start + k - 1:04d}")
        )


def rows(df, keys):
    return sorted(tuple(r) for r in df.select(*keys, *[c for c in df.columns if c not in keys]).collect())


def test_daily_call_stream_equals_batch_after_restart(spark, sf001):
    """The newest calls land first, so most others are weeks late."""
    run = tempfile.mkdtemp(prefix="stream-test-", dir=spark.conf.get("spark.checkpoint.dir"))
    calls = read_table(spark, sf001, "calls")
    middle = calls.select(F.percentile_approx(F.col("call_timestamp"), 0.5)).first()[0]
    landing, store = os.path.join(run, "land"), SnapshotStore(spark, os.path.join(run, "store"))
    for k, part in enumerate((F.col("call_timestamp") > middle, F.col("call_timestamp") <= middle)):
        calls.filter(part).write.parquet(os.path.join(landing, f"part-{k}"))
        q = SC.start_counts_stream(
            SC.call_stream(spark, landing, 1), rep_daily_calls, "call_date", store, "d", os.path.join(run, "ck")
        )
        q.awaitTermination()
    # A batch that is applied again changes nothing.
    SC.recount_days(store, "d", rep_daily_calls, "call_date", calls.filter(F.col("call_timestamp") > middle))
    keys = ["bd_id", "call_date"]
    assert rows(store.read("d"), keys) == rows(rep_daily_calls(load_tables(spark, sf001).unique_calls), keys)


def test_sessions_of_late_calls_are_joined(spark, sf001):
    """Every other call lands first, so that later ones join sessions."""
    run = tempfile.mkdtemp(prefix="stream-test-", dir=spark.conf.get("spark.checkpoint.dir"))
    calls, store = read_table(spark, sf001, "calls"), SnapshotStore(spark, os.path.join(run, "store"))
    for k in (0, 1):
        calls.filter(F.crc32(F.col("call_id").cast("binary")) % 2 == k).write.parquet(os.path.join(run, "land", f"part-{k}"))
        stream = SC.call_stream(spark, os.path.join(run, "land"))
        SC.start_counts_stream(stream, day_sessions, "session_start", store, "s", os.path.join(run, "ck")).awaitTermination()
    keys = ["bd_id", "session_start"]
    assert rows(joined(store.read("s")), keys) == rows(calling_sessions(load_tables(spark, sf001).unique_calls), keys)


def test_ageing_at_the_end_of_each_day(spark, sf001):
    """Equals the batch table over the calls read so far, late ones included."""
    run = tempfile.mkdtemp(prefix="stream-test-", dir=spark.conf.get("spark.checkpoint.dir"))
    t, store, land_in = load_tables(spark, sf001), SnapshotStore(spark, os.path.join(run, "store")), os.path.join(run, "land")
    day = dt.date(2026, 6, 9)
    assert rows(aging.close_day(store, t.leads, day), ["lead_id"]) == rows(lead_aging(t.leads, t.calls.limit(0), day), ["lead_id"])
    for k in range(3):
        t.calls.filter(F.crc32(F.col("call_id").cast("binary")) % 3 == k).write.parquet(os.path.join(land_in, f"part-{k}"))
        aging.start_contact_stream(SC.call_stream(spark, land_in), store, os.path.join(run, "ck")).awaitTermination()
        so_far = spark.read.schema(t.calls.schema).parquet(os.path.join(land_in, "*"))
        now = day + dt.timedelta(days=k)
        assert rows(aging.close_day(store, t.leads, now), ["lead_id"]) == rows(lead_aging(t.leads, so_far, now), ["lead_id"])
    aging.note_contacts(store, so_far)  # a batch that is applied again
    assert rows(aging.close_day(store, t.leads, now), ["lead_id"]) == rows(lead_aging(t.leads, so_far, now), ["lead_id"])


def test_zero_second_alert_stream_equals_batch(spark, sf001):
    run = tempfile.mkdtemp(prefix="stream-test-", dir=spark.conf.get("spark.checkpoint.dir"))
    landing = os.path.join(run, "land")
    land(read_table(spark, sf001, "calls"), landing, ["call_timestamp"], 2)
    store = SnapshotStore(spark, os.path.join(run, "store"))
    q = SC.start_counts_stream(
        SC.call_stream(spark, landing, 1), SC.rep_hourly_calls, "window_start", store, "h", os.path.join(run, "ck")
    )
    q.awaitTermination()
    calls = {r.call_id: r for r in read_table(spark, sf001, "calls").filter("bd_id is not null").collect()}
    want = {}
    for r in calls.values():
        n = want.setdefault((r.bd_id, r.call_timestamp.replace(minute=0, second=0, microsecond=0)), [0, 0])
        n[0] += 1
        n[1] += r.duration_seconds == 0
    assert rows(store.read("h"), ["bd_id", "window_start"]) == sorted((*k, *n) for k, n in want.items())


def test_crm_feed_stream_equals_one_batch_load(spark, sf001):
    run = tempfile.mkdtemp(prefix="stream-test-", dir=spark.conf.get("spark.checkpoint.dir"))
    feed = read_table(spark, sf001, "crm_feed")
    base = load_tables(spark, sf001)
    landing = os.path.join(run, "land")
    files = feed.select("landed_at", "file_name").distinct()
    files = files.withColumn("_chunk", F.ntile(3).over(Window.orderBy("landed_at", "file_name")))
    tagged = feed.join(files, ["landed_at", "file_name"])
    for k in (1, 2, 3):
        tagged.filter(F.col("_chunk") == k).drop("_chunk").coalesce(1).write.parquet(os.path.join(landing, f"c{k}"))
    streamed = SnapshotStore(spark, os.path.join(run, "streamed"))
    q = SI.start_feed_ingest(spark, landing, "crm", streamed, base, os.path.join(run, "ck"))
    q.awaitTermination()
    again = SI.start_feed_ingest(spark, landing, "crm", streamed, base, os.path.join(run, "ck"))
    again.awaitTermination()
    batch = SnapshotStore(spark, os.path.join(run, "batch"))
    L.load_crm(batch, base, feed)
    assert rows(streamed.read("leads"), ["lead_id"]) == rows(batch.read("leads"), ["lead_id"])
    assert rows(streamed.read("calls"), ["call_id"]) == rows(batch.read("calls"), ["call_id"])


def test_copy_of_the_call_log_has_only_the_columns_that_counts_use(spark, sf001):
    store = SnapshotStore(spark, tempfile.mkdtemp(prefix="log-", dir=spark.conf.get("spark.checkpoint.dir")))
    calls = load_tables(spark, sf001).calls
    SC.recount_days(store, "counts", rep_daily_calls, "call_date", calls)
    assert set(spark.read.parquet(os.path.join(store.root, "_calls", "counts")).columns) == {*CALL_FACTS, SC.DAY}
