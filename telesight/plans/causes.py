"""Why conversion changed, what young cohorts will reach, and who earned it."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telesight.functions.constants import DEFAULT_AS_OF
from telesight.functions.exprs import is_connected, lit_date, money, monday_of
from telesight.plans.reports import confirmed
from telesight.sources.tables import Tables

GROUPINGS = {"source": ["source"], "team": ["team_leader_id"], "rep": ["bd_id"], "source+team": ["source", "team_leader_id"], "source+rep": ["source", "bd_id"]}
GROUP = ["source", "team_leader_id", "bd_id"]


def kpi_change_causes(t: Tables, as_of: dt.date = DEFAULT_AS_OF, days: int = 7) -> DataFrame:
    """What each source, team and rep added to the change of contact rate and
    conversion between the last ``days`` days and as many before them.

    Leads belong to the period of their assignment. A group changes a rate
    because it got another share of the leads (``mix_effect``) or because its own
    rate moved (``rate_effect``); over a grouping both add up to the whole change.
    """

    def period(time: str) -> F.Column:  # 1 for the last days, 0 for those before, else null
        ago = F.datediff(lit_date(as_of), F.to_date(time))
        return F.when((ago >= 0) & (ago < days), 1).when((ago >= days) & (ago < 2 * days), 0)

    def reached(rows: DataFrame, time: str, name: str) -> DataFrame:
        rows = rows.select("lead_id", period(time).alias("period")).where("lead_id is not null and period is not null")
        return rows.distinct().withColumn(name, F.lit(1))

    leads = t.leads.select("lead_id", "source", F.col("assigned_bd_id").alias("bd_id"), period("assigned_date").alias("period")).where("period is not null")
    leads = leads.join(reached(t.unique_calls.where(is_connected()), "call_timestamp", "contact_rate"), ["lead_id", "period"], "left")
    leads = leads.join(reached(t.sale_orders.where(confirmed()), "sale_date", "cvr"), ["lead_id", "period"], "left")
    leads = leads.join(t.bds.select("bd_id", "team_leader_id"), "bd_id", "left")
    kpis = ("contact_rate", "cvr")
    counts = [F.count_if(F.col("period") == p).alias(f"leads_{p}") for p in (0, 1)]
    counts += [F.count_if((F.col("period") == p) & (F.col(k) == 1)).alias(f"{k}_{p}") for k in kpis for p in (0, 1)]
    base = leads.groupBy(*GROUP).agg(*counts)

    # Every group of every grouping from the finest counts, and the whole as one more.
    each = [F.struct(F.lit(name).alias("grouping"), *[(F.col(c) if c in own else F.lit(None).cast("string")).alias(c) for c in GROUP]) for name, own in GROUPINGS.items()]
    numbers = [f"{c}_{p}" for c in ("leads", *kpis) for p in (0, 1)]
    groups = base.select(F.explode(F.array(*each)).alias("g"), *numbers).groupBy("g").agg(*[F.sum(c).alias(c) for c in numbers])
    total = base.agg(*[F.sum(c).alias(f"all_{c}") for c in numbers])
    per_kpi = F.explode(F.array(*[
        F.struct(F.lit(k).alias("kpi"), *[F.col(f"{a}{k}_{p}").alias(f"{a}n_{p}") for a in ("", "all_") for p in (0, 1)]) for k in kpis
    ]))
    rows = groups.crossJoin(F.broadcast(total)).where("all_leads_0 > 0 and all_leads_1 > 0").select("g.*", "*", per_kpi.alias("k")).select("*", "k.*")  # one row of totals
    rate = {p: F.when(F.col(f"leads_{p}") > 0, F.col(f"n_{p}") / F.col(f"leads_{p}")) for p in (0, 1)}
    rows = rows.withColumns({"rate_0": F.coalesce(rate[0], rate[1]), "rate_1": F.coalesce(rate[1], rate[0])})
    s0, s1 = (F.col(f"leads_{p}") / F.col(f"all_leads_{p}") for p in (0, 1))
    whole = F.col("all_n_0") / F.col("all_leads_0") + F.col("all_n_1") / F.col("all_leads_1")
    return rows.select(
        "kpi", "grouping", *GROUP, "leads_0", "leads_1", "rate_0", "rate_1",
        ((s1 - s0) * (F.col("rate_0") + F.col("rate_1") - whole) / 2).alias("mix_effect"), ((F.col("rate_1") - F.col("rate_0")) * (s0 + s1) / 2).alias("rate_effect"),
    )


def cohort_final_conversion(t: Tables, as_of: dt.date = DEFAULT_AS_OF, horizon: int = 90) -> DataFrame:
    """Weekly assignment cohorts with the conversion to expect ``horizon`` days
    after assignment.

    Leads that have not had that time yet are open, not lost: from all leads
    comes the chance to convert on each day for those still unconverted, and
    every open lead adds what the days ahead of it promise.
    """
    leads = t.leads.select("lead_id", F.to_date("assigned_date").alias("since")).where(F.col("since") <= lit_date(as_of))
    orders = t.sale_orders.where(confirmed()).select("lead_id", F.to_date("sale_date").alias("sold")).where(F.col("sold") <= lit_date(as_of))
    first = leads.join(orders, "lead_id").where("sold >= since").groupBy("lead_id").agg(F.min("sold").alias("sold"))
    took = F.datediff("sold", "since")
    leads = leads.join(first, "lead_id", "left").select(
        monday_of("since").alias("cohort_week"), F.datediff(lit_date(as_of), "since").alias("age"), F.when(took <= horizon, took).alias("took")
    )
    counts = leads.groupBy("cohort_week", "age", "took").agg(F.count(F.lit(1)).alias("n"))

    # One row for each day after assignment; running over them needs no more than ``horizon`` rows.
    last = F.least(F.coalesce("took", "age"), F.lit(horizon)).alias("day")
    seen = counts.groupBy(last).agg(F.sum("n").alias("n"), F.coalesce(F.sum(F.when(F.col("took").isNotNull(), F.col("n"))), F.lit(0)).alias("converting"))
    days = t.leads.sparkSession.range(horizon + 1).select(F.col("id").cast("int").alias("day")).join(seen, "day", "left").fillna(0)
    back = Window.orderBy(F.col("day").desc())
    days = days.withColumn("at_risk", F.sum("n").over(back.rowsBetween(Window.unboundedPreceding, 0)))
    stays = F.when(F.col("at_risk") > 0, 1 - F.col("converting") / F.col("at_risk")).otherwise(1.0)
    later = 1 - F.coalesce(F.product(stays).over(back.rowsBetween(Window.unboundedPreceding, -1)), F.lit(1.0))
    ahead = days.select(F.col("day").alias("age"), later.alias("later"))

    open_leads = F.when(F.col("took").isNull(), F.col("n") * F.coalesce("later", F.lit(0.0))).otherwise(0.0)
    converted = F.coalesce(F.sum(F.when(F.col("took").isNotNull(), F.col("n"))), F.lit(0))
    return counts.join(ahead, "age", "left").groupBy("cohort_week").agg(
        F.sum("n").alias("leads"), converted.alias("converted"), ((converted + F.sum(open_leads)) / F.sum("n")).alias("final_cvr")
    )


START, WON, LOST = "start", "won", "lost"
CELLS = 4_000_000  # numbers held at a time when chances without a rep are computed


def rep_paths(t: Tables) -> DataFrame:
    """Rows (lead_id, won, step, bd_id, before, last): the reps who spoke with each
    lead, in order, until its first confirmed order. ``before`` is null at first."""
    sales = t.sale_orders.where(confirmed() & F.col("lead_id").isNotNull()).groupBy("lead_id").agg(F.min("sale_date").alias("sold"))
    calls = t.unique_calls.where(is_connected() & F.col("bd_id").isNotNull() & F.col("lead_id").isNotNull())
    calls = calls.join(sales, "lead_id", "left").where("sold is null or call_timestamp <= sold")
    order = Window.partitionBy("lead_id").orderBy("call_timestamp", "call_id")
    calls = calls.withColumns({"before": F.lag("bd_id").over(order), "after": F.lead("bd_id").over(order)})
    # A rep's calls in a row are one step: it begins where another rep called
    # before, and the path ends with the last call.
    return calls.select("lead_id", F.col("sold").isNotNull().alias("won"), "bd_id", "before", F.col("after").isNull().alias("last"))


def shared_revenue_credit(t: Tables) -> DataFrame:
    """Confirmed revenue of all leads that reps spoke with, shared among the reps
    by how much less often a lead would be won if everyone who reached the rep were lost.

    The order in which reps follow each other makes a random walk from a common
    start to won or lost. Its table of steps has a row for each two reps that
    follow each other, so it is small, while the chances without each rep are
    computed by many tasks.
    """
    spark = t.leads.sparkSession
    paths = rep_paths(t)
    moves = paths.where("before is null or before <> bd_id").groupBy(F.col("before").alias("a"), F.col("bd_id").alias("b")).agg(F.count(F.lit(1)).alias("n"))
    ends = paths.where("last").groupBy(F.col("bd_id").alias("a"), "won").agg(F.count(F.lit(1)).alias("n")).toPandas()
    moves = moves.toPandas()
    reps = sorted(set(moves["b"]))
    place = {rep: i for i, rep in enumerate([*reps, None])}  # the start comes last
    a, b = (np.array([place[None if pd.isna(x) else x] for x in moves[c]], int) for c in "ab")
    total = np.bincount(a, moves["n"], len(place)) + np.bincount([place[x] for x in ends["a"]], ends["n"], len(place)) if reps else np.ones(1)
    won = ends[ends["won"].astype(bool)]
    win = np.bincount(np.array([place[x] for x in won["a"]], int), won["n"], len(place)) / total
    order = np.argsort(a, kind="stable")
    a, b, chance = a[order], b[order], (moves["n"].to_numpy() / total[a])[order]
    first = np.flatnonzero(np.append(True, a[1:] != a[:-1])[: len(a)])

    def won_without(removed: np.ndarray) -> np.ndarray:
        """The chance to win from the start if reaching each of these reps loses."""
        kept = np.ones((len(place), len(removed)))
        kept[removed, np.arange(len(removed))] = removed < 0
        x = win[:, None] * kept
        while True:
            y = np.repeat(win[:, None], len(removed), axis=1)
            y[a[first]] += np.add.reduceat(chance[:, None] * x[b], first)
            y *= kept
            if np.abs(y - x).max() < 1e-15:
                return y[-1]
            x = y

    p = won_without(np.array([-1]))[0] if reps else 0.0
    step = max(1, CELLS // max(1, len(a)))

    def effects(batches):
        for batch in batches:
            for at in range(0, len(batch), step):
                part = batch.iloc[at : at + step]
                yield part.assign(effect=1 - won_without(part["place"].to_numpy()) / p if p else 0.0)[["bd_id", "effect"]]

    numbered = spark.createDataFrame([(rep, place[rep]) for rep in reps], "bd_id string, place long")
    effect = numbered.repartition(spark.sparkContext.defaultParallelism).mapInPandas(effects, "bd_id string, effect double")
    leads = paths.groupBy("bd_id").agg(F.count_distinct("lead_id").alias("leads"))
    revenue = t.sale_orders.where(confirmed()).join(paths.select("lead_id").distinct(), "lead_id", "left_semi").agg(F.coalesce(money(F.sum("net_amount")), F.lit(0.0)).alias("all"))
    shared = leads.join(effect, "bd_id").crossJoin(F.broadcast(revenue))  # one row
    share = F.col("effect") / F.sum("effect").over(Window.partitionBy())
    return shared.select("bd_id", "leads", "effect", (F.when(F.lit(float(p)) > 0, share * F.col("all")).otherwise(0.0)).alias("revenue"))
