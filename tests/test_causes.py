"""Calling sessions, causes of change, final conversion and shared credit
against plain Python on the smallest tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from telesight.operators.sessions import calling_sessions
from telesight.plans import causes
from telesight.sources.tables import load_tables

AS_OF = dt.date(2026, 6, 11)


@pytest.fixture(scope="module")
def tables(spark, sf001):
    return load_tables(spark, sf001)


@pytest.fixture(scope="module")
def rows(tables):
    calls = {c.call_id: c for c in tables.calls.collect()}
    return {"calls": list(calls.values()), **{n: getattr(tables, n).collect() for n in ("leads", "sale_orders", "bds")}}


@pytest.mark.parametrize("gap", [30, 600])
def test_sessions(tables, rows, gap):
    by_rep = defaultdict(list)
    for c in rows["calls"]:
        if c.bd_id:
            by_rep[c.bd_id].append((c.call_timestamp, max(c.duration_seconds or 0, 0), (c.duration_seconds or 0) > 30))
    expected = []
    for rep, calls in by_rep.items():
        session = None
        for start, seconds, connected in sorted(calls):
            end = start + dt.timedelta(seconds=seconds)
            if session is None or start > session[2] + dt.timedelta(minutes=gap):
                session = [rep, start, end, 0, 0, 0]
                expected.append(session)
            session[2] = max(session[2], end)
            session[3:] = session[3] + 1, session[4] + connected, session[5] + seconds
    found = calling_sessions(tables.unique_calls, gap).collect()
    assert sorted(map(tuple, found)) == sorted(map(tuple, expected))


def test_causes_of_change(tables, rows):
    period = lambda t, n=7: None if t is None else {0: 1, 1: 0}.get((AS_OF - t.date()).days // n)
    team = {b.bd_id: b.team_leader_id for b in rows["bds"]}
    reached = {
        "contact_rate": {(c.lead_id, period(c.call_timestamp)) for c in rows["calls"] if (c.duration_seconds or 0) > 30},
        "cvr": {(o.lead_id, period(o.sale_date)) for o in rows["sale_orders"] if o.status == "Confirmed"},
    }
    leads = [(r, period(r.assigned_date)) for r in rows["leads"] if period(r.assigned_date) is not None]
    found = causes.kpi_change_causes(tables).collect()
    sums, seen = defaultdict(float), set()
    for r in found:
        own = causes.GROUPINGS[r.grouping]
        group = [
            (lead.lead_id, p) for lead, p in leads
            if all({"source": lead.source, "bd_id": lead.assigned_bd_id, "team_leader_id": team.get(lead.assigned_bd_id)}[c] == r[c] for c in own)
        ]
        n = Counter(p for _, p in group)
        hits = Counter(p for x, p in group if (x, p) in reached[r.kpi])
        assert (r.leads_0, r.leads_1) == (n[0], n[1])
        rate = [hits[p] / n[p] if n[p] else hits[1 - p] / n[1 - p] for p in (0, 1)]
        assert np.allclose([r.rate_0, r.rate_1], rate)
        sums[r.kpi, r.grouping] += r.mix_effect + r.rate_effect
        seen.add((r.kpi, r.grouping, r.source, r.team_leader_id, r.bd_id))
    assert len(seen) == len(found)
    for (kpi, _), change in sums.items():
        rate = [np.mean([(x.lead_id, p) in reached[kpi] for x, p in leads if p == q]) for q in (0, 1)]
        assert math.isclose(change, rate[1] - rate[0], abs_tol=1e-12)
    assert len(sums) == 10
    assert causes.kpi_change_causes(tables, dt.date(2030, 1, 1)).count() == 0


@pytest.mark.parametrize("horizon", [90, 20])
def test_final_conversion(tables, rows, horizon):
    sold = defaultdict(list)
    for o in rows["sale_orders"]:
        if o.status == "Confirmed" and o.sale_date.date() <= AS_OF:
            sold[o.lead_id].append(o.sale_date.date())
    leads = []
    for r in rows["leads"]:
        if r.assigned_date and (since := r.assigned_date.date()) <= AS_OF:
            took = min((d - since).days for d in [*[d for d in sold[r.lead_id] if d >= since], dt.date.max])
            leads.append((since - dt.timedelta(since.weekday()), (AS_OF - since).days, took if took <= horizon else None))
    chance = []
    for k in range(horizon + 1):
        at_risk = sum(age >= k and (took is None or took >= k) for _, age, took in leads)
        chance.append(sum(took == k for *_, took in leads) / at_risk if at_risk else 0)
    expected = defaultdict(lambda: [0, 0, 0.0])
    for week, age, took in leads:
        own = expected[week]
        own[0] += 1
        own[1] += took is not None
        own[2] += 1 if took is not None else 1 - math.prod(1 - h for h in chance[age + 1 :])
    found = {r.cohort_week: r for r in causes.cohort_final_conversion(tables, AS_OF, horizon).collect()}
    assert set(found) == set(expected)
    for week, (n, converted, total) in expected.items():
        assert (found[week].leads, found[week].converted) == (n, converted)
        assert math.isclose(found[week].final_cvr, total / n, rel_tol=1e-9)
        if week + dt.timedelta(6 + horizon) < AS_OF:
            assert found[week].final_cvr == converted / n


def test_shared_credit(tables, rows):
    sold, money = {}, defaultdict(float)
    for o in rows["sale_orders"]:
        if o.status == "Confirmed" and o.lead_id:
            sold[o.lead_id] = min(o.sale_date, sold.get(o.lead_id, o.sale_date))
            money[o.lead_id] += float(o.net_amount)
    paths = defaultdict(list)
    for c in sorted(rows["calls"], key=lambda c: (c.call_timestamp, c.call_id)):
        if c.bd_id and c.lead_id and (c.duration_seconds or 0) > 30 and not (c.lead_id in sold and c.call_timestamp > sold[c.lead_id]):
            if paths[c.lead_id][-1:] != [c.bd_id]:
                paths[c.lead_id].append(c.bd_id)
    steps = Counter(s for lead, path in paths.items() for s in zip(["start", *path], [*path, lead in sold]))
    states = ["start", *sorted({r for p in paths.values() for r in p})]

    def chance(removed=None):
        m, win = np.eye(len(states)), np.zeros(len(states))
        for (a, b), n in steps.items():
            share = n / sum(k for (x, _), k in steps.items() if x == a)
            if a != removed:
                if b is True:
                    win[states.index(a)] += share
                elif b is not False:
                    m[states.index(a), states.index(b)] -= share
        return np.linalg.solve(m, win)[0]

    p = chance()
    effect = {r: 1 - chance(r) / p for r in states[1:]}
    total = sum(money[lead] for lead in paths)
    found = {r.bd_id: r for r in causes.shared_revenue_credit(tables).collect()}
    assert set(found) == set(effect)
    for rep, e in effect.items():
        assert found[rep].leads == sum(rep in path for path in paths.values())
        assert math.isclose(found[rep].effect, e, abs_tol=1e-9)
        assert math.isclose(found[rep].revenue, total * e / sum(effect.values()), rel_tol=1e-6, abs_tol=0.01)
    nothing = causes.shared_revenue_credit(tables.with_tables(sale_orders=tables.sale_orders.limit(0))).collect()
    assert nothing and all(r.effect == r.revenue == 0 for r in nothing)
    assert causes.shared_revenue_credit(tables.with_tables(calls=tables.calls.limit(0))).count() == 0
