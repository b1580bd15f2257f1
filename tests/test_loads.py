"""Laws of the loads: replaying a feed changes nothing, consecutive batches
equal one load, and the incremental cursor picks up exactly new files."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from telesight.plans import loads as L
from telesight.sources.store import SnapshotStore
from telesight.sources.tables import load_tables, read_table


def store(spark, name):
    return SnapshotStore(spark, tempfile.mkdtemp(prefix=f"{name}-", dir=spark.conf.get("spark.checkpoint.dir")))


def rows(df, key):
    return sorted(tuple(r) for r in df.orderBy(key).collect())


def test_crm_load_twice_and_in_two_batches_equals_one_load(spark, sf001):
    base = load_tables(spark, sf001)
    feed = read_table(spark, sf001, "crm_feed")
    once = store(spark, "once")
    L.load_crm(once, base, feed, as_of=None)
    twice = store(spark, "twice")
    L.load_crm(twice, base, feed, as_of=None)
    L.load_crm(twice, base, feed, as_of=None)
    cut = feed.agg(F.percentile_approx("landed_at", 0.5)).first()[0]
    split = store(spark, "split")
    L.load_crm(split, base, feed.filter(F.col("landed_at") < cut), as_of=None)
    L.load_crm(split, base, feed.filter(F.col("landed_at") >= cut), as_of=None)
    for name, key in (("leads", "lead_id"), ("calls", "call_id"), ("followups", "followup_id"), ("bds", "bd_id"),
                      ("team_leaders", "tl_id")):
        a = rows(once.read(name), key)
        assert a == rows(twice.read(name), key), name
        assert a == rows(split.read(name), key), name


def test_a_load_writes_only_the_days_and_months_it_touches(spark, sf001):
    """A call that moves to another day leaves its old one, and a day that loses its last call goes."""
    base = load_tables(spark, sf001)
    crm, txn = read_table(spark, sf001, "crm_feed"), read_table(spark, sf001, "txn_feed")
    s = store(spark, "touched")
    L.load_crm(s, base, crm, as_of=None)
    L.load_txn(s, base, txn, as_of=None)
    before, orders = s.current()["calls"], rows(s.read("sale_orders"), "order_id")
    calls = s.read("calls")
    expected = {r.call_id: r.call_timestamp for r in calls.select("call_id", "call_timestamp").collect()}
    batch = L.crm_batch(crm.limit(3)).calls
    moved = dt.datetime(2031, 1, 1, 9)
    batch = batch.withColumn("call_timestamp", F.lit(moved).cast("timestamp_ntz"))
    changed = {r.call_id for r in batch.select("call_id").collect()}
    days = {expected[c].date() for c in changed} | {moved.date()}

    t, parts = L.touched_parts(s, L.current_tables(s, base), "calls", "call_id", batch)
    assert set(parts["calls"]) == {f"call_day={day}" for day in days}
    L.publish_tables(s, {"calls": L.M.merge_calls(t.calls, batch)}, parts)
    after = s.current()["calls"]
    assert None in before and {p for p, path in after.items() if not path.startswith(before[None])} <= set(parts["calls"])
    found = {r.call_id: r.call_timestamp for r in s.read("calls").select("call_id", "call_timestamp").collect()}
    assert found == expected | {c: moved for c in changed} and s.read("calls").count() == len(expected)

    L.load_txn(s, base, txn.limit(2), as_of=None)
    months = [p for p in s.current()["sale_orders"].values() if p]
    assert len({os.path.dirname(p) for p in months}) == 2
    assert len(rows(s.read("sale_orders"), "order_id")) == len(orders)


def test_txn_load_is_idempotent(spark, sf001):
    base = load_tables(spark, sf001)
    feed = read_table(spark, sf001, "txn_feed")
    once = store(spark, "txn-once")
    L.load_txn(once, base, feed, as_of=None)
    twice = store(spark, "txn-twice")
    L.load_txn(twice, base, feed, as_of=None)
    L.load_txn(twice, base, feed, as_of=None)
    for name, key in (("sale_orders", "order_id"), ("collections", "collection_id"), ("leads", "lead_id"), ("bds", "bd_id")):
        assert rows(once.read(name), key) == rows(twice.read(name), key), name


def test_incremental_sync_second_run_changes_nothing(spark, sf001):
    base = load_tables(spark, sf001)
    feed = read_table(spark, sf001, "crm_feed")
    s = store(spark, "incr")
    L.incremental_crm_sync(s, base, feed, default_cursor=dt.datetime(2026, 5, 20), as_of=None)
    first = rows(s.read("leads"), "lead_id")
    L.incremental_crm_sync(s, base, feed, default_cursor=dt.datetime(2026, 5, 20), as_of=None)
    assert rows(s.read("leads"), "lead_id") == first
    cursor = s.read_log("cursor", L.CURSOR_SCHEMA).agg(F.max("cursor")).first()[0]
    assert cursor == feed.agg(F.max("landed_at")).first()[0]


def test_refresh_publishes_complete_tables(spark, sf001):
    s = store(spark, "refresh")
    counts = {r.table_name: r.row_count for r in L.refresh_derived(s, load_tables(spark, sf001)).collect()}
    assert counts["bd_daily_calls"] == s.read("bd_daily_calls").count() > 0
    assert counts["uncalled_leads"] == s.read("uncalled_leads").count() > 0
    assert os.path.isdir(os.path.join(s.root, "_catalog"))


def test_tables_are_laid_out_without_merging_them_twice(spark, sf001):
    """Ranges would need a sample of the merged rows, for which Spark merges once more."""
    written = {}

    class Kept:
        def publish(self, tables, *_):
            written.update(tables)

    L.publish_tables(Kept(), {"calls": load_tables(spark, sf001).calls})
    assert "RebalancePartitions" in written["calls"]._jdf.queryExecution().optimizedPlan().toString()
