"""Duplicate leads merged into one, and open leads moved between reps."""

from __future__ import annotations

import itertools
import tempfile
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from telesight.functions.exprs import is_open_status
from telesight.operators.identity import contact_identity_clusters, shared_contacts
from telesight.plans.insights import lead_allocation
from telesight.plans.leads import best_quotas, consolidate_duplicate_leads, dispatch_leads, reassign_leads
from telesight.sources.store import SnapshotStore
from telesight.sources.tables import load_tables


def test_duplicate_leads_become_one_and_lose_nothing(spark, sf001):
    t = load_tables(spark, sf001)
    store = SnapshotStore(spark, tempfile.mkdtemp(prefix="people-", dir=spark.conf.get("spark.checkpoint.dir")))
    people = {r.lead_id: r for r in consolidate_duplicate_leads(store, t).collect()}
    cluster = {r.lead_id: r.cluster_id for r in contact_identity_clusters(t.leads).collect()}
    assert {k: r.merged_leads for k, r in people.items()} == Counter(cluster.values())
    for table, key, got in ((t.calls, "call_id", "calls"), (t.followups, "followup_id", "followups"), (t.sale_orders, "order_id", "orders")):
        owned = Counter(cluster[lead] for lead, _ in set(map(tuple, table.select("lead_id", key).collect())) if lead in cluster)
        assert {k: r[got] for k, r in people.items() if r[got]} == owned
    names = {}
    for r in t.leads.collect():
        names.setdefault(cluster[r.lead_id], set()).add(r.name)
    assert all(r.name in names[k] and (r.name is not None or names[k] == {None}) for k, r in people.items())
    again = contact_identity_clusters(store.read("leads"))
    assert again.filter("cluster_size > 1").count() == 0 and store.read("calls").count() == t.unique_calls.count()


def test_reassigned_leads_match_the_allocation(spark, sf001):
    t = load_tables(spark, sf001)
    moves = {r.lead_id: r for r in reassign_leads(t).collect()}
    plan = {r.bd_id: r for r in lead_allocation(t).collect()}
    after = Counter()
    for r in t.leads.filter(is_open_status()).select("lead_id", "assigned_bd_id").collect():
        move = moves.get(r.lead_id)
        assert move is None or move.from_bd_id == r.assigned_bd_id != move.to_bd_id
        after[move.to_bd_id if move else r.assigned_bd_id] += 1
    assert moves and after == Counter({k: r.recommended for k, r in plan.items() if r.recommended})
    assert Counter(m.to_bd_id for m in moves.values()) == Counter(
        {k: r.recommended - r.current for k, r in plan.items() if r.recommended > r.current}
    )


def test_best_quotas_have_the_greatest_fit():
    rng = np.random.default_rng(4)
    for _ in range(150):
        sources, reps = rng.integers(1, 4), rng.integers(1, 4)
        fit = rng.integers(0, 6, (sources, reps)) / 5
        supply, room = rng.integers(0, 4, sources), rng.integers(0, 4, reps)
        quota = best_quotas(fit, supply, room)
        placed = min(supply.sum(), room.sum())
        assert quota.sum() == placed and (quota >= 0).all() and (quota.sum(axis=0) <= room).all() and (quota.sum(axis=1) <= supply).all()
        if supply.sum() <= room.sum():
            leads, places = np.repeat(np.arange(sources), supply), np.repeat(np.arange(reps), room)
            most = max(sum(fit[i, j] for i, j in zip(leads, chosen)) for chosen in set(itertools.permutations(places.tolist(), len(leads)))) if len(places) < 8 else None
            assert most is None or np.isclose((quota * fit).sum(), most)


def test_free_leads_get_reps_with_room(spark, sf001):
    t = load_tables(spark, sf001)
    plan = {r.bd_id: r for r in lead_allocation(t).collect()}
    free = {r.lead_id: r for r in t.leads.filter(is_open_status()).collect() if r.assigned_bd_id not in plan}
    found = dispatch_leads(t).collect()
    assert free and len(found) == len(free) and {r.lead_id for r in found} == set(free)
    for rep, n in Counter(r.bd_id for r in found).items():
        assert n <= plan[rep].recommended - plan[rep].current
    closed = t.leads.filter("status in ('Converted', 'Lost')").collect()
    share = sum(r.status == "Converted" for r in closed) / len(closed)
    for r in found[:20]:
        own = [c.status == "Converted" for c in closed if c.source == free[r.lead_id].source and c.assigned_bd_id == r.bd_id]
        assert np.isclose(r.fit, (sum(own) + 10 * share) / (len(own) + 10))


def test_contacts_of_one_lead_are_no_links(spark):
    edges = [("a", "p:1"), ("b", "p:1"), ("a", "e:a"), ("b", "e:b"), ("c", "p:3")]
    found = shared_contacts(spark.createDataFrame(edges, "lead_id string, key string")).collect()
    assert sorted(map(tuple, found)) == [("a", "p:1"), ("b", "p:1")]
