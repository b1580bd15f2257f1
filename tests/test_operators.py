"""Edge cases on small hand-built rows, and brute-force checks of the
operators that have no reference SQL."""

from __future__ import annotations

import datetime as dt
import json
import math
import os
from collections import defaultdict

from telesight.operators import identity as ID
from telesight.operators import intervals as IV
from telesight.operators import normalize as N
from telesight.operators import sketches as SK
from telesight.operators.derived import rep_daily_calls
from telesight.operators.sequence import dense_sequence
from telesight.plans.loads import txn_batch
from telesight.plans.insights import campaign_performance
from telesight.plans.reports import leakage_summary
from telesight.sources import feeds
from telesight.sources.settings import config_values, load_settings
from telesight.sources.tables import SCHEMAS, load_tables

T0 = dt.datetime(2026, 6, 10, 10, 0, 0)


def calls_df(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["calls"])


def call(cid, lead, bd, ts, dur):
    return (cid, lead, bd, ts, dur, None, None, 0, None)


def test_rep_daily_calls_duration_classes_and_repeats(spark):
    rows = [call("c1", "l1", "b1", T0, 0), call("c2", "l2", "b1", T0, 1), call("c3", "l1", "b1", T0, 30),
            call("c4", "l3", "b1", T0, 31), call("c4", "l3", "b1", T0, 31), call("c5", None, "b1", T0, None),
            call("c6", "l1", None, T0, 99)]
    out = rep_daily_calls(calls_df(spark, rows).dropDuplicates(["call_id"])).collect()
    assert len(out) == 1
    r = out[0]
    assert (r.total_calls, r.zero_sec_calls, r.connected_calls, r.talktime_seconds, r.unique_leads_called) == (5, 1, 1, 62, 3)


def test_rapid_dial_flags_fifth_and_sixth_of_six_calls(spark):
    rows = [call(f"c{i}", "l1", "b1", T0 + dt.timedelta(minutes=8 * i), 40) for i in range(6)]
    rows.append(call("other", "l2", "b1", T0, 40))
    out = sorted(r.call_id for r in IV.rapid_dial_bursts(calls_df(spark, rows), 5).collect())
    assert out == ["c4", "c5"]


def test_rapid_dial_matches_brute_force(spark, sf001):
    t = load_tables(spark, sf001)
    got = {(r.call_id, r.window_calls) for r in IV.rapid_dial_bursts(t.unique_calls, 3).collect()}
    rows = t.unique_calls.filter("bd_id is not null and lead_id is not null").select(
        "call_id", "bd_id", "lead_id", "call_timestamp").collect()
    groups = defaultdict(list)
    for r in rows:
        groups[(r.bd_id, r.lead_id)].append(r)
    want = set()
    for g in groups.values():
        for a in g:
            n = sum(1 for b in g if a.call_timestamp - dt.timedelta(seconds=3600) <= b.call_timestamp <= a.call_timestamp)
            if n >= 3:
                want.add((a.call_id, n))
    assert got == want


def test_match_followups_window_edges(spark):
    fu = spark.createDataFrame(
        [("f1", "l1", "b1", T0, None, None, "Pending"), ("f2", "l2", "b1", T0, None, None, "Pending"),
         ("f3", "l3", "b1", T0, None, None, "Pending"), ("f4", None, "b1", T0, None, None, "Pending")],
        SCHEMAS["followups"],
    )
    calls = calls_df(spark, [
        call("a", "l1", "b9", T0 + dt.timedelta(hours=4), 60),
        call("b", "l2", "b9", T0 + dt.timedelta(hours=4, seconds=1), 60),
        call("c", "l3", "b9", T0 - dt.timedelta(hours=1), 60),
        call("d", "l3", "b9", T0 + dt.timedelta(hours=1), 60),
        call("e", "l3", "b9", T0 + dt.timedelta(minutes=30), 10),
    ])
    as_of = dt.datetime(2026, 6, 10, 12, 0)
    out = {r.followup_id: r for r in IV.match_followups(fu, calls, as_of).collect()}
    assert out["f1"].matched_call_id == "a" and math.isclose(out["f1"].gap_hours, 4.0)
    assert out["f2"].matched_call_id is None and out["f2"].derived_status == "Pending"
    assert out["f3"].matched_call_id == "c" and math.isclose(out["f3"].gap_hours, -1.0)
    assert out["f4"].matched_call_id is None


def test_match_followups_keeps_repeated_rows(spark):
    row = ("f1", "l1", "b1", T0, None, None, "Pending")
    fu = spark.createDataFrame([row] * 3 + [("f2", None, "b1", T0, None, None, "Pending")] * 2, SCHEMAS["followups"])
    out = IV.match_followups(fu, calls_df(spark, [call("a", "l1", "b9", T0, 60)]), T0).collect()
    assert sorted((r.followup_id, r.matched_call_id) for r in out if r.lead_id) == [("f1", "a")] * 3
    assert len(out) == 5


def test_campaign_counts_leads_whose_order_has_no_amount(spark, sf001):
    t = load_tables(spark, sf001)
    row = {f: None for f in t.leads.columns} | {"lead_id": "l1", "campaign_id": "c1"}
    order = {f: None for f in t.sale_orders.columns} | {"order_id": "o1", "lead_id": "l1", "status": "On Hold"}
    campaign = {f: None for f in t.campaigns.columns} | {"campaign_id": "c1", "source": "Google"}
    made = lambda name, r: spark.createDataFrame([tuple(r.values())], SCHEMAS[name])
    t = t.with_tables(leads=made("leads", row), sale_orders=made("sale_orders", order), campaigns=made("campaigns", campaign))
    assert campaign_performance(t).first()["converted"] == 1


def test_fallback_rate_of_the_leakage_report_is_rounded(spark, sf001):
    t = load_tables(spark, sf001)
    row = leakage_summary(t.with_tables(sale_orders=t.sale_orders.limit(0))).first()
    assert row["real_cvr_used"] == 11.2


def test_match_followups_matches_brute_force(spark, sf001):
    t = load_tables(spark, sf001)
    as_of = dt.datetime(2026, 6, 11, 23, 59, 59)
    got = {r.followup_id: r.matched_call_id for r in IV.match_followups(t.followups, t.unique_calls, as_of).collect()}
    calls = t.unique_calls.filter("duration_seconds > 30 and lead_id is not null").collect()
    by_lead = defaultdict(list)
    for c in calls:
        by_lead[c.lead_id].append(c)
    for f in t.followups.collect():
        best = None
        for c in by_lead.get(f.lead_id, []):
            d = abs((c.call_timestamp - f.scheduled_date).total_seconds())
            if d <= 4 * 3600:
                k = (d, c.call_timestamp, c.call_id)
                best = k if best is None or k < best else best
        assert got[f.followup_id] == (best[2] if best else None), f.followup_id


def feed_rows(spark, payloads):
    rows = [("f.json", i, T0, p) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, SCHEMAS["crm_feed"])


def test_feed_empty_values_follow_json_types(spark):
    # Made-up CRM payloads for the test, covering each kind of empty value.
    payloads = [
        json.dumps({"Lead_id": 10, "Sale_Number": 0, "Chase": "0", "calls": 3.7, "Duration": 0.0, "stage": ""}),
        json.dumps({"Lead_id": " 11 ", "Sale_Number": "0", "Open_Closed": False, "assignOn": None, "Agent": True}),
        '{"Lead_id": "12", "Sale_Amount": 77900.0',
        "[1, 2]",
    ]
    read = feeds.read_crm_feed(feed_rows(spark, payloads))
    rows = {r.seq: r for r in read.rows.collect()}
    assert len(rows) == 2 and read.quarantine.count() == 2
    a, b = rows[1], rows[2]
    assert a.Lead_id == "10" and a.Sale_Number is None and a.Chase == "0" and a.calls == "3.7"
    assert a.Duration is None and a.stage is None
    assert b.Lead_id == " 11 " and b.Sale_Number == "0" and b.Open_Closed is None and b.assignOn is None
    assert b.Agent == "true"
    cls = {r.seq: r for r in N.classify_leads(read.rows).collect()}
    assert cls[1].status == "Open" and cls[2].status == "Converted" and cls[2].lead_id == "lead_11"


def test_txn_net_amount_keeps_zero_and_empty(spark):
    # Made-up payment payloads for the test.
    payloads = [
        json.dumps({"TxnId": 1, "Amount": "100", "netAmount": 0, "paidAmount": 0, "TxnOn": "2026-06-01 10:00:00"}),
        json.dumps({"TxnId": 2, "Amount": "100", "netAmount": "", "TxnOn": "2026-06-01 10:00:00"}),
        json.dumps({"TxnId": 3, "Amount": "100", "paidAmount": 40, "TxnOn": "2026-06-01T10:00:00Z", "status": "ON HOLD"}),
        json.dumps({"TxnId": 4, "Amount": "100", "TxnOn": "junk"}),
    ]
    rows = feeds.read_txn_feed(feed_rows(spark, payloads).withColumnRenamed("payload", "payload")).rows
    got = {r.seq: r for r in rows.collect()}
    assert got[1].netAmount == "0" and got[2].netAmount == ""
    sales = {r.order_id: r for r in N.txn_sales(rows).collect()}
    assert set(sales) == {"txn_1", "txn_3"}
    assert float(sales["txn_1"].net_amount) == 0.0 and float(sales["txn_1"].waiver_amount) == 100.0
    assert sales["txn_3"].payment_type == "Partial" and sales["txn_3"].status == "On Hold"
    coll = {r.order_id: r for r in N.txn_collections(rows).collect()}
    assert coll["txn_1"].status == "Paid" and coll["txn_3"].status == "Partial"


def test_exponents_and_oversized_amounts(spark):
    # Made-up payment payloads for the test.
    day = '"TxnOn": "2026-06-01 10:00:00"'
    payloads = [
        '{"TxnId": 1, "Amount": 1E3, "paidAmount": 1e-05, %s}' % day,
        '{"TxnId": 2, "Amount": "123456789012345", %s}' % day,
        '\n {"TxnId": 3, "Amount": "1", "netAmount": "none", %s}' % day,
        "{",
    ]
    feed = feed_rows(spark, payloads)
    first = feeds.read_txn_feed(feed).rows.filter("seq = 1").first()
    assert (first.Amount, first.paidAmount) == ("1000", "0.00001")
    batch = txn_batch(feed)
    assert [r.order_id for r in batch.sales.collect()] == ["txn_1"]
    reasons = {r.pos: r.reason for r in batch.quarantine.collect()}
    assert reasons == {1: "amount_too_large", 2: "non_numeric_amount", 3: "invalid_json"}


def test_leader_names_and_slugs(spark):
    # Made-up team names for the test.
    names = ["Team Druve Kazel (Select)", "  Team  Gil Fen ATL (AGM) ", "टीम", "Team (ASM)", "Alpha/Beta (asm)"]
    payloads = [json.dumps({"Lead_id": str(i), "team_name": n}) for i, n in enumerate(names)]
    read = feeds.read_crm_feed(feed_rows(spark, payloads))
    out = {r.tl_id: r.name for r in N.crm_team_leaders(read.rows).collect()}
    assert out["tl_druve_kazel"] == "Druve Kazel"
    assert out["tl_gil_fen"] == "Gil Fen"
    assert out["tl_"] == "टीम"
    assert out["tl_alpha_beta_asm"] == "Alpha/Beta (asm)"
    assert len(out) == 4


def test_dense_sequence_is_a_gapless_rank(spark):
    rows = [(dt.datetime(2026, 1, 1 + (i % 3)), f"file{i % 2}", i * 7) for i in range(20000)]
    df = spark.createDataFrame(rows, "landed_at timestamp_ntz, file_name string, pos int")
    got = dense_sequence(df, ["landed_at", "file_name"], "pos").collect()
    want = sorted(rows)
    assert sorted((r.seq, (r.landed_at, r.file_name, r.pos)) for r in got) == [(i + 1, w) for i, w in enumerate(want)]


def test_settings_last_line_wins_and_defaults(spark):
    sheet = spark.createDataFrame(
        [(2, " month_days ", " 31 "), (3, "month_days", "29"), (4, "", "x"), (5, "Revenue_Target_MTD", "1"),
         (6, "historical_collection_rate", "n/a")],
        "line_no int, key string, value string",
    )
    merged = {r.key: (r.value, r.line_no) for r in load_settings(sheet).collect()}
    assert merged["month_days"] == ("29", 3) and merged["current_date"] == ("2026-06-11", 0)
    assert "" not in merged and merged["Revenue_Target_MTD"] == ("1", 5)
    cfg = config_values(load_settings(sheet)).first()
    assert cfg.month_days == 29 and cfg.revenue_target_mtd == 28000000.0 and cfg.historical_collection_rate == 0.84


def test_identity_clusters_match_union_find(spark, sf01):
    leads = load_tables(spark, sf01).leads
    got = {r.lead_id: (r.cluster_id, r.cluster_size) for r in ID.contact_identity_clusters(leads).collect()}
    contacts = ID.normalize_contacts(leads).collect()
    parent = {c.lead_id: c.lead_id for c in contacts}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    owner = {}
    for c in contacts:
        for k in (("p", c.phone_digits), ("e", c.email_norm)):
            if k[1] is None:
                continue
            if k in owner:
                a, b = find(owner[k]), find(c.lead_id)
                if a != b:
                    parent[max(a, b)] = min(a, b)
            else:
                owner[k] = c.lead_id
    comps = defaultdict(list)
    for c in contacts:
        comps[find(c.lead_id)].append(c.lead_id)
    want = {m: (min(ms), len(ms)) for ms in comps.values() for m in ms}
    assert got == want
    assert any(size > 1 for _, size in want.values())


def test_approximations_stay_within_bounds(spark, sf01):
    t = load_tables(spark, sf01)
    exact = {(r.bd_id, r.call_date): r.unique_leads_called for r in rep_daily_calls(t.unique_calls).collect()}
    approx = {(r.bd_id, r.call_date): r.approx_unique_leads for r in SK.approx_leads_per_rep_day(t.unique_calls).collect()}
    assert set(exact) == set(approx)
    close = 0
    for k, e in exact.items():
        a = approx[k]
        if 1 <= e <= 5:
            assert a == e
        assert abs(a - e) <= 0.15 * e
        close += abs(a - e) <= 0.05 * e
    assert close >= 0.95 * len(exact)
    q = {r.bd_id: r for r in SK.approx_call_duration_quantiles(t.unique_calls).collect()}
    durs = defaultdict(list)
    for r in t.unique_calls.filter("duration_seconds > 30 and bd_id is not null").collect():
        durs[r.bd_id].append(r.duration_seconds)
    for bd, ds in durs.items():
        ds.sort()
        n = len(ds)
        assert q[bd].connected_calls == n
        for qq, v in ((0.5, q[bd].p50_sec), (0.9, q[bd].p90_sec)):
            target = math.ceil(qq * n)
            slack = max(1, math.floor(0.01 * n))
            ranks = [i + 1 for i, d in enumerate(ds) if d == v]
            assert ranks and min(abs(r - target) for r in ranks) <= slack


def test_odd_tables_run_through_reports(spark, data_dir):
    from telesight import jobs

    odd = os.path.join(data_dir, "odd")
    for name in ("rep_scorecard", "exec_summary", "team_scorecard", "lead_aging", "audit_constraints"):
        assert getattr(jobs, name)(spark, odd).count() >= 0
