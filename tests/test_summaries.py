"""Summaries whose rows are checked against plain Python over the same tables."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter, defaultdict

from telesight import jobs


def rows(df):
    return sorted(map(repr, df.collect()))


def test_weekly_reach_is_near_the_exact_counts(spark, sf001):
    calls = {r.call_id: r for r in jobs._tables(spark, sf001).calls.filter("bd_id is not null").collect()}
    leads, n = defaultdict(set), Counter()
    for r in calls.values():
        day = r.call_timestamp.date()
        key = (r.bd_id, day - dt.timedelta(days=day.weekday()))
        n[key] += 1
        leads[key] |= {r.lead_id} - {None}
    got = {(r[0], r[1]): r for r in jobs.rep_weekly_reach(spark, sf001).collect()}
    assert got.keys() == n.keys()
    assert all(r.total_calls == n[k] and abs(r.approx_unique_leads - len(leads[k])) <= 1 + 0.1 * len(leads[k]) for k, r in got.items())


def test_quarantine_lists_payloads_that_are_no_objects(spark, sf001):
    want = Counter()
    for feed in ("crm", "txn"):
        for r in spark.read.parquet(f"{sf001}/{feed}_feed.parquet").collect():
            try:
                reason = None if isinstance(json.loads(r.payload), dict) else "not_an_object"
            except ValueError:
                reason = "invalid_json"
            want[feed, r.file_name, reason] += 1
    got = {(r.feed, r.file_name, r.reason): r.rows for r in jobs.feed_quarantine(spark, sf001).collect()}
    named = ("invalid_json", "not_an_object")
    assert {k: v for k, v in got.items() if k[2] in named} == {k: v for k, v in want.items() if k[2] in named}


def test_quarantine_filters_stored_reasons(spark, sf001):
    """A filter above the parsing would be moved below it and parse each record many times."""
    plan = jobs.feed_quarantine(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert "parse_json" not in plan and "payload" not in plan


def test_best_rep_of_the_month_by_revenue(spark, sf001):
    t = jobs._tables(spark, sf001)
    active = {r.bd_id for r in t.bds.collect() if r.status == "Active"}
    revenue = Counter()
    for r in t.sale_orders.filter("status = 'Confirmed' and sale_date >= '2026-06-01' and sale_date < '2026-06-12'").collect():
        if r.bd_id in active:
            revenue[r.bd_id] += r.net_amount
    best = {r.category: r for r in jobs.daily_leaders(spark, sf001).collect()}["rep_revenue"]
    assert best.value == float(max(revenue.values())) and revenue[best.entity] == max(revenue.values())
