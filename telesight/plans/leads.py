"""Jobs that change who a lead is and whose it is: duplicate leads merged into
one, open leads moved between reps, and free ones given to reps who suit them."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telesight.functions.constants import CLOSED_STATUSES, DEFAULT_AS_OF
from telesight.functions.exprs import is_open_status, money
from telesight.operators.identity import contact_identity_clusters
from telesight.plans.insights import lead_allocation
from telesight.plans.loads import publish_tables
from telesight.sources.store import SnapshotStore, materialize
from telesight.sources.tables import Tables

PARTS = 256  # in which the leads of one rep are numbered
STEP = 10_000  # places made from one row at a time


def consolidate_duplicate_leads(store: SnapshotStore, t: Tables) -> DataFrame:
    """Merge the leads of each person into the one with the smallest id and
    move their calls, follow-ups and orders to it.

    A column of the merged lead has the value of the first lead, by id, that
    has one. Published are the four tables and ``lead_map``, from each old lead
    to the surviving one. Returned is a row per person with what it now holds.
    Records of unknown leads stay as they are.
    """
    clusters = contact_identity_clusters(t.leads).select("lead_id", F.col("cluster_id").alias("surviving_id"))
    lead_map = materialize(store.spark, clusters, "lead-map")
    filled = [F.min_by(c, F.when(F.col(c).isNotNull(), F.col("lead_id"))).alias(c) for c in t.leads.columns if c != "lead_id"]
    merged = t.leads.join(lead_map, "lead_id").groupBy("surviving_id").agg(*filled).withColumnRenamed("surviving_id", "lead_id")

    def moved(rows: DataFrame) -> DataFrame:
        owner = F.coalesce("surviving_id", "lead_id").alias("lead_id")
        return rows.join(lead_map, "lead_id", "left").select(*[owner if c == "lead_id" else c for c in rows.columns])

    publish_tables(store, {
        "leads": merged.select(*t.leads.columns), "calls": moved(t.whole_calls), "followups": moved(t.followups),
        "sale_orders": moved(t.sale_orders), "lead_map": lead_map,
    })
    revenue = F.sum(F.when(F.col("status") == "Confirmed", F.col("net_amount")))
    people = store.read("lead_map").groupBy(F.col("surviving_id").alias("lead_id")).agg(F.count(F.lit(1)).alias("merged_leads"))
    people = people.join(store.read("leads").select("lead_id", "name"), "lead_id")
    for name, held in {
        "calls": [F.count_distinct("call_id").alias("calls")],
        "followups": [F.count(F.lit(1)).alias("followups")],
        "sale_orders": [F.count(F.lit(1)).alias("orders"), money(revenue).alias("revenue")],
    }.items():
        people = people.join(store.read(name).groupBy("lead_id").agg(*held), "lead_id", "left")
    return people.fillna(0, ["calls", "followups", "orders", "revenue"])


def _before(n: str, *order: str, within: tuple[str, ...] = ()) -> F.Column:
    """Sum of ``n`` over the earlier rows."""
    earlier = Window.partitionBy(*within).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(n).over(earlier), F.lit(0))


def _places(takers: DataFrame, *columns: str) -> DataFrame:
    """One row (*columns, number) for each lead that a taker ``takes``, numbered
    from behind ``first``."""
    steps = takers.withColumn("at", F.explode(F.expr(f"sequence(0L, takes - 1, {STEP}L)")))
    return steps.select(*columns, F.explode(F.expr(f"sequence(first + at + 1, first + least(at + {STEP}, takes))")).alias("number"))


def reassign_leads(t: Tables, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Open leads to move (lead_id, from_bd_id, to_bd_id) so that every rep ends
    with the number that ``lead_allocation`` recommends. Leads without a rep, or
    with one who is not active, all move; no rep both gives and receives.

    The leads to move are numbered, and so are the free places of the reps who
    receive; equal numbers meet. Only tables with a row per rep are ordered as a
    whole.
    """
    plan = lead_allocation(t, as_of).select("bd_id", (F.col("current") - F.col("recommended")).alias("over"))
    plan = materialize(t.leads.sparkSession, plan, "allocation")

    # A missing rep is a key like any other inside a struct.
    leads = t.leads.filter(is_open_status()).select("lead_id", F.struct("assigned_bd_id").alias("rep"))
    leads = leads.withColumn("part", F.pmod(F.xxhash64("lead_id"), F.lit(PARTS)))
    parts = leads.groupBy("rep", "part").agg(F.count(F.lit(1)).alias("n"))
    reps = parts.groupBy("rep").agg(F.sum("n").alias("n")).join(plan, F.col("rep.assigned_bd_id") == F.col("bd_id"), "left")
    reps = reps.select("rep", F.when(F.col("bd_id").isNull(), F.col("n")).otherwise(F.greatest("over", F.lit(0))).alias("gives"))
    reps = reps.withColumn("first", _before("gives", "rep"))
    parts = parts.select("rep", "part", _before("n", "part", within=("rep",)).alias("skipped")).join(reps, "rep")
    rank = F.row_number().over(Window.partitionBy("rep", "part").orderBy("lead_id"))
    moving = leads.withColumn("rank", rank).join(parts, ["rep", "part"]).withColumn("rank", F.col("skipped") + F.col("rank"))
    moving = moving.filter("rank <= gives").select("lead_id", "rep.assigned_bd_id", (F.col("first") + F.col("rank")).alias("number"))

    takers = plan.filter("over < 0").select("bd_id", (-F.col("over")).alias("takes"))
    takers = takers.withColumn("first", _before("takes", "bd_id"))
    return moving.join(_places(takers, "bd_id"), "number").select(
        "lead_id", F.col("assigned_bd_id").alias("from_bd_id"), F.col("bd_id").alias("to_bd_id")
    )


def best_quotas(fit: np.ndarray, supply: np.ndarray, room: np.ndarray) -> np.ndarray:
    """How many leads of each source (row) each rep (column) should get, for the
    greatest sum of fit within the supplies and the reps' room.

    Leads of a source are placed in lots. Each lot takes the way that adds most:
    to a rep with room, or to one whose leads of another source move on in turn.
    """
    quota = np.zeros(fit.shape, np.int64)
    for source, left in enumerate(supply):
        while left > 0:
            free = room - quota.sum(axis=0)
            if free.max(initial=0) <= 0:
                return quota
            to = np.where(free > 0, fit, -np.inf).argmax(axis=1)
            gain, after = fit[np.arange(len(fit)), to], np.full(len(fit), -1)
            moved = np.where(quota[None] > 0, fit[:, None] - fit[None], -np.inf)  # source i takes the place of j
            via, swap = moved.argmax(axis=2), moved.max(axis=2)
            for _ in fit:
                total = swap + gain
                best = total.argmax(axis=1)
                better = total.max(axis=1) > gain + 1e-12
                if not better.any():
                    break
                gain, after = np.where(better, total.max(axis=1), gain), np.where(better, best, after)
            steps, at = [], source
            while after[at] >= 0:
                steps.append((at, after[at], via[at, after[at]]))
                at = after[at]
            lot = min([left, free[to[at]], *(quota[j, rep] for _, j, rep in steps)])
            for i, j, rep in steps:
                quota[i, rep] += lot
                quota[j, rep] -= lot
            quota[at, to[at]] += lot
            left -= lot
    return quota


def dispatch_leads(t: Tables, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Every open lead without an active rep (lead_id) with the rep who gets it
    (bd_id), so that reps get leads of the sources they do well with (fit), within
    the number that ``lead_allocation`` recommends.

    The fit of a rep is the share of its closed leads of that source that
    converted, drawn towards the share of all closed leads as if ten more had
    closed so. Leads of one source are alike, so only counts for each source and
    rep are weighed against each other; the leads themselves are numbered and meet
    the places in parallel.
    """
    spark = t.leads.sparkSession
    plan = lead_allocation(t, as_of).select("bd_id", F.greatest(F.col("recommended") - F.col("current"), F.lit(0)).alias("room"))
    plan = materialize(spark, plan, "allocation")
    free = t.leads.filter(is_open_status()).join(plan, F.col("assigned_bd_id") == F.col("bd_id"), "left_anti")
    free = free.select("lead_id", F.struct("source").alias("key"), F.pmod(F.xxhash64("lead_id"), F.lit(PARTS)).alias("part"))
    parts = free.groupBy("key", "part").agg(F.count(F.lit(1)).alias("n"))

    sources = parts.groupBy("key.source").agg(F.sum("n").alias("n")).collect()
    reps = plan.filter("room > 0").orderBy("bd_id").collect()
    closed = t.leads.filter(F.col("status").isin(*CLOSED_STATUSES)).groupBy("source", F.col("assigned_bd_id").alias("bd_id"))
    closed = closed.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("status") == "Converted").alias("c"))
    n, c = closed.agg(F.sum("n"), F.sum("c")).first()
    share = c / n if n else 0.0
    fit = np.full((len(sources), len(reps)), share)
    row, column = {r["source"]: i for i, r in enumerate(sources)}, {r["bd_id"]: i for i, r in enumerate(reps)}
    for r in closed.join(F.broadcast(plan.filter("room > 0")), "bd_id").collect():
        if r["source"] in row:
            fit[row[r["source"]], column[r["bd_id"]]] = (r["c"] + 10 * share) / (r["n"] + 10)
    quota = best_quotas(fit, np.array([r["n"] for r in sources], np.int64), np.array([r["room"] for r in reps], np.int64))

    rows = [(sources[i]["source"], reps[j]["bd_id"], float(fit[i, j]), int(quota[i, j])) for i, j in np.argwhere(quota).tolist()]
    takers = spark.createDataFrame(rows, "source string, bd_id string, fit double, takes long").withColumn("key", F.struct("source"))
    takers = takers.withColumn("first", _before("takes", "bd_id", within=("key",)))
    places = _places(takers, "key", "bd_id", "fit")
    rank = F.row_number().over(Window.partitionBy("key", "part").orderBy("lead_id"))
    skipped = parts.select("key", "part", _before("n", "part", within=("key",)).alias("skipped"))
    numbered = free.withColumn("rank", rank).join(skipped, ["key", "part"]).select("lead_id", "key", (F.col("skipped") + F.col("rank")).alias("number"))
    return numbered.join(places, ["key", "number"]).select("lead_id", "bd_id", "fit")
