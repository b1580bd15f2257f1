"""Analyses beyond the fixed dashboard reports: scoping, lifecycles,
cohorts, trends, attribution, discipline, anomalies, alerts and coaching.

Like the reports, each analysis aggregates every fact to its own grain
before joining, and windows are partitioned by a key (rep, source, KPI) or
run over small per-entity aggregates, never over a raw fact table as a
whole.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telesight.functions.constants import DEFAULT_AS_OF, TICKET
from telesight.functions.exprs import (
    count_if,
    is_connected,
    is_open_status,
    is_zero_second,
    js_int,
    lit_date,
    money,
    monday_of,
    pct,
    ratio,
    ratio_or_null,
    temperature_risk_value,
)
from telesight.operators.facts import (
    lead_call_facts,
    lead_sale_facts,
    rep_call_facts,
    rep_lead_facts,
    rep_sales_facts,
    with_contacted_flag,
)
from telesight.operators.intervals import micros, rapid_dial_bursts
from telesight.plans.reports import (
    confirmed,
    forecast_components,
    one_row,
    rep_activity,
    rep_scorecard,
    rep_score_columns,
    source_roi,
    top_n_ranked,
    weighted_forecast,
)
from telesight.sources.settings import Config
from telesight.sources.tables import Tables

HOUR_US = 3_600_000_000.0


def _ts(d: dt.date) -> F.Column:
    return F.lit(dt.datetime.combine(d, dt.time())).cast("timestamp_ntz")


def _between_days(c: str, start: dt.date, end: dt.date) -> F.Column:
    """The timestamp column falls on a date in [start, end]."""
    return (F.col(c) >= _ts(start)) & (F.col(c) < _ts(end + dt.timedelta(days=1)))


def _union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


# ---------------------------------------------------------------------------
# Scoping


def period_start(as_of: dt.date, period: str) -> dt.date:
    """First day of a reporting period ending on as_of (inclusive)."""
    if period == "mtd":
        return as_of.replace(day=1)
    if period == "qtd":
        return as_of.replace(month=3 * ((as_of.month - 1) // 3) + 1, day=1)
    if period == "7d":
        return as_of - dt.timedelta(days=6)
    if period == "30d":
        return as_of - dt.timedelta(days=29)
    raise ValueError(f"unknown period {period!r}")


def scope_tables(
    t: Tables,
    as_of: dt.date = DEFAULT_AS_OF,
    period: str = "mtd",
    bd_id: str | None = None,
    source: str | None = None,
    tl_id: str | None = None,
) -> Tables:
    """The fact tables cut to a period and optionally a rep, source or team.

    Each fact is cut on its own date; rep and team filters follow the fact's
    rep (receivables through their order), source filters its lead.
    """
    start = period_start(as_of, period)
    rep_keys = t.bds.select("bd_id", "team_leader_id")

    def cut_rep(df: DataFrame, col: str) -> DataFrame:
        if bd_id is not None:
            df = df.filter(F.col(col) == bd_id)
        if tl_id is not None:
            team = rep_keys.filter(F.col("team_leader_id") == tl_id).select(F.col("bd_id").alias(col))
            df = df.join(team, col, "left_semi")
        return df

    def cut_source(df: DataFrame) -> DataFrame:
        if source is None:
            return df
        return df.join(t.leads.filter(F.col("source") == source).select("lead_id"), "lead_id", "left_semi")

    leads = cut_rep(t.leads.filter(_between_days("assigned_date", start, as_of)), "assigned_bd_id")
    if source is not None:
        leads = leads.filter(F.col("source") == source)
    calls = cut_source(cut_rep(t.whole_calls.filter(_between_days("call_timestamp", start, as_of)), "bd_id"))
    orders = cut_source(cut_rep(t.sale_orders.filter(_between_days("sale_date", start, as_of)), "bd_id"))
    fus = cut_source(cut_rep(t.followups.filter(_between_days("scheduled_date", start, as_of)), "bd_id"))
    order_keys = cut_source(cut_rep(t.sale_orders.select("order_id", "bd_id", "lead_id"), "bd_id"))
    coll = t.collections.filter((F.col("due_date") >= lit_date(start)) & (F.col("due_date") <= lit_date(as_of)))
    if bd_id is not None or tl_id is not None or source is not None:
        coll = coll.join(order_keys.select("order_id"), "order_id", "left_semi")
    return t.with_tables(
        leads=leads, calls=calls, sale_orders=orders, followups=fus, collections=coll, calls_are_unique=True
    )


def scope_counts(scoped: Tables) -> DataFrame:
    """Rows kept per fact table after scoping."""
    frames = [
        getattr(scoped, n).agg(F.count(F.lit(1)).cast("bigint").alias("rows_kept")).select(
            F.lit(n).alias("table_name"), "rows_kept"
        )
        for n in ("leads", "calls", "sale_orders", "followups", "collections")
    ]
    return _union_all(frames)


# ---------------------------------------------------------------------------
# Lead and rep-day views


def lead_lifecycle(t: Tables) -> DataFrame:
    """Per lead: first and last call, number of calls, first confirmed sale
    and the exact confirmed amount."""
    calls = lead_call_facts(t.unique_calls)
    sales = lead_sale_facts(t.sale_orders)
    return (
        t.leads.select("lead_id")
        .join(calls, "lead_id", "left")
        .join(sales, "lead_id", "left")
        .select(
            "lead_id",
            "first_call",
            F.col("last_call"),
            F.coalesce(F.col("n_calls"), F.lit(0)).cast("bigint").alias("call_count"),
            F.col("first_sale").alias("sale_date"),
            money("confirmed_net").alias("amount"),
        )
    )


def rep_daily_summary(t: Tables) -> DataFrame:
    """Per rep and day: calls, connected calls and talk hours, counting only
    calls to leads that exist."""
    calls = t.unique_calls.filter(F.col("bd_id").isNotNull()).join(t.leads.select("lead_id"), "lead_id", "left_semi")
    return calls.groupBy("bd_id", F.to_date("call_timestamp").alias("call_date")).agg(
        F.count(F.lit(1)).alias("calls"),
        count_if(is_connected()).alias("connected_calls"),
        (F.coalesce(F.sum("duration_seconds"), F.lit(0)) / F.lit(3600.0)).alias("talk_hours"),
    )


def campaign_performance(t: Tables) -> DataFrame:
    """Per campaign: spend, leads, cost per lead, conversion and revenue,
    each campaign's spend and leads counted once."""
    orders = t.sale_orders.filter(F.col("lead_id").isNotNull()).groupBy("lead_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("net_amount").alias("net")
    )
    per_campaign = (
        t.leads.filter(F.col("campaign_id").isNotNull())
        .select("lead_id", "campaign_id")
        .join(orders, "lead_id", "left")
        .groupBy("campaign_id")
        .agg(
            F.count(F.lit(1)).alias("leads"),
            count_if(F.col("orders") > 0).alias("converted"),
            F.coalesce(F.sum("net"), F.lit(0)).alias("revenue"),
        )
    )
    c = t.campaigns.select("campaign_id", "source", "spend").join(per_campaign, "campaign_id", "left")
    leads = F.coalesce(F.col("leads"), F.lit(0))
    spend = F.col("spend").cast("double")
    return c.select(
        "campaign_id",
        "source",
        spend.alias("spend"),
        leads.cast("bigint").alias("leads"),
        F.coalesce(F.col("converted"), F.lit(0)).cast("bigint").alias("converted"),
        F.when(leads > 0, spend / leads).alias("cost_per_lead"),
        F.when(leads > 0, pct(F.col("converted"), leads)).alias("cvr_pct"),
        money(F.coalesce(F.col("revenue"), F.lit(0))).alias("revenue"),
    )


def daily_manipulation(t: Tables, min_burst_calls: int = 5) -> DataFrame:
    """Per rep and day with calls: six faked-activity signals with fixed
    weights (20, 15, 15, 10, 10, 10) and their total."""
    calls = t.unique_calls.filter(F.col("bd_id").isNotNull())
    day = F.to_date("call_timestamp").alias("call_date")
    daily = calls.groupBy("bd_id", day).agg(
        F.count(F.lit(1)).alias("n"),
        count_if(is_zero_second()).alias("zero"),
        count_if(is_connected()).alias("conn"),
        F.coalesce(F.sum("duration_seconds"), F.lit(0)).alias("talk"),
        count_if(F.hour("call_timestamp") == 23).alias("late"),
    )
    bursts = (
        rapid_dial_bursts(t.unique_calls, min_burst_calls)
        .select("bd_id", F.to_date("call_timestamp").alias("call_date"))
        .distinct()
        .withColumn("burst", F.lit(True))
    )
    ghosts = (
        t.followups.filter(F.col("bd_id").isNotNull())
        .groupBy("bd_id", F.to_date("scheduled_date").alias("call_date"))
        .agg(count_if(F.col("status") == "Missed").alias("missed"))
    )
    a = rep_lead_facts(t.leads).join(rep_sales_facts(t.sale_orders), "bd_id", "full").select("bd_id", "sales", "assigned")
    d = (
        daily.join(bursts, ["bd_id", "call_date"], "left")
        .join(ghosts, ["bd_id", "call_date"], "left")
        .join(a, "bd_id", "left")
        .fillna(0, subset=["missed", "sales", "assigned"])
    )
    conn, talk = F.col("conn"), F.col("talk")
    signals = {
        "zero_sec": F.when(F.col("zero") * 10 > F.col("n"), 20),
        "rapid_dial": F.when(F.coalesce(F.col("burst"), F.lit(False)), 15),
        "ghost_followup": F.when(F.col("missed") > 3, 15),
        "after_hours": F.when(F.col("late") > 2, 10),
        "short_calls": F.when((conn > 0) & (talk < conn * 30), 10),
        "inflated_cvr": F.when(
            (F.col("assigned") > 0) & (F.col("sales") * 10 > F.col("assigned")) & (conn > 0) & (talk < conn * 120), 10
        ),
    }
    cols = {k: v.otherwise(0).cast("int") for k, v in signals.items()}
    total = reduce(lambda x, y: x + y, cols.values())
    return d.select("bd_id", "call_date", *[v.alias(k) for k, v in cols.items()], total.cast("int").alias("score"))


def open_followups(t: Tables, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Pending and missed follow-ups with calendar days overdue and the
    value at risk by lead temperature."""
    f = t.followups.filter(F.col("status").isin("Pending", "Missed"))
    f = f.join(t.leads.select("lead_id", "temperature"), "lead_id", "left").join(
        t.bds.select("bd_id", F.col("name").alias("bd_name")), "bd_id", "left"
    )
    return f.select(
        "followup_id",
        "lead_id",
        "bd_id",
        "bd_name",
        "status",
        "scheduled_date",
        F.datediff(lit_date(as_of), F.to_date("scheduled_date")).cast("int").alias("days_overdue"),
        "temperature",
        temperature_risk_value("temperature").alias("revenue_at_risk"),
    )


def rep_productivity(t: Tables) -> DataFrame:
    """Per rep and day: working span, productive talk hours, their ratio,
    calls per working hour, and the share of active reps who called that day."""
    calls = t.unique_calls.filter(F.col("bd_id").isNotNull())
    d = calls.groupBy("bd_id", F.to_date("call_timestamp").alias("call_date")).agg(
        F.count(F.lit(1)).alias("calls"),
        ((micros(F.max("call_timestamp")) - micros(F.min("call_timestamp"))) / F.lit(HOUR_US)).alias("working_hours"),
        (F.coalesce(F.sum(F.when(is_connected(), F.col("duration_seconds"))), F.lit(0)) / F.lit(3600.0)).alias(
            "productive_hours"
        ),
    )
    active = t.bds.agg(count_if(F.col("status") == "Active").alias("active_reps"))
    per_day = d.groupBy("call_date").agg(F.count(F.lit(1)).alias("reps_calling"))
    w = F.col("working_hours")
    return (
        d.join(per_day, "call_date")
        .crossJoin(active)
        .select(
            "bd_id",
            "call_date",
            F.col("calls").cast("bigint"),
            w.cast("double").alias("working_hours"),
            F.col("productive_hours").cast("double"),
            F.when(w != 0, F.col("productive_hours") / w).alias("utilisation"),
            F.when(w != 0, F.col("calls") / w).alias("calls_per_hour"),
            ratio_or_null(F.col("reps_calling"), F.col("active_reps")).alias("active_share"),
        )
    )


def hourly_heatmap(t: Tables, first_hour: int = 8, last_hour: int = 18) -> DataFrame:
    """Connected calls per rep and hour of day over working hours."""
    calls = t.unique_calls.filter(is_connected() & F.col("bd_id").isNotNull())
    h = F.hour("call_timestamp")
    return calls.groupBy("bd_id").agg(
        *[count_if(h == i).alias(f"h{i:02d}") for i in range(first_hour, last_hour + 1)]
    )


# ---------------------------------------------------------------------------
# Cohorts and trends


def cohort_conversion(t: Tables, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Weekly assignment cohorts (Monday weeks): size, contact rate and
    cumulative conversion after one to four weeks, null until every lead of
    the cohort has had that many full weeks."""
    leads = with_contacted_flag(
        t.leads.filter(F.col("assigned_date").isNotNull()).select("lead_id", "assigned_date"), t.unique_calls
    ).join(lead_sale_facts(t.sale_orders).select("lead_id", "first_sale"), "lead_id", "left")
    leads = leads.withColumn("cohort_week", monday_of(F.to_date("assigned_date")))
    aggs = [F.count(F.lit(1)).alias("size"), count_if(F.col("contacted")).alias("contacted")]
    for k in range(1, 5):
        within = F.col("first_sale") <= F.timestamp_add("DAY", F.lit(7 * k), F.col("assigned_date"))
        aggs.append(count_if(F.col("first_sale").isNotNull() & within).alias(f"w{k}"))
    g = leads.groupBy("cohort_week").agg(*aggs)
    reached = [F.date_add("cohort_week", 7 * k + 6) <= lit_date(as_of) for k in range(1, 5)]
    elapsed = reduce(lambda a, b: a + b, [F.when(r, 1).otherwise(0) for r in reached])
    return g.select(
        "cohort_week",
        F.col("size").cast("bigint"),
        pct(F.col("contacted"), F.col("size")).alias("contacted_pct"),
        *[F.when(reached[k - 1], pct(F.col(f"w{k}"), F.col("size"))).alias(f"cvr_wk{k}") for k in range(1, 5)],
        elapsed.cast("int").alias("weeks_elapsed"),
        F.when(elapsed == 0, "New").when(elapsed == 1, "Early").when(elapsed < 4, "Open").otherwise("Closed").alias(
            "stage"
        ),
    )


def source_trend(t: Tables, as_of: dt.date = DEFAULT_AS_OF, weeks: int = 13, drop: float = 0.20) -> DataFrame:
    """Weekly conversion per lead source over the last ``weeks`` Monday
    weeks, flagging falls of more than ``drop`` against the previous week."""
    this_monday = as_of - dt.timedelta(days=as_of.weekday())
    first = this_monday - dt.timedelta(days=7 * (weeks - 1))
    buyers = (
        t.sale_orders.filter(confirmed() & F.col("lead_id").isNotNull())
        .select("lead_id")
        .distinct()
        .withColumn("bought", F.lit(True))
    )
    leads = t.leads.filter(_between_days("assigned_date", first, this_monday + dt.timedelta(days=6)))
    g = (
        leads.select("lead_id", "source", monday_of(F.to_date("assigned_date")).alias("week_start"))
        .join(buyers, "lead_id", "left")
        .groupBy("source", "week_start")
        .agg(F.count(F.lit(1)).alias("leads"), count_if(F.col("bought")).alias("converted"))
        .withColumn("cvr", F.col("converted") / F.col("leads"))
    )
    w = Window.partitionBy("source").orderBy("week_start")
    prev_week = F.lag("week_start").over(w)
    prev = F.when(prev_week == F.date_sub("week_start", 7), F.lag("cvr").over(w))
    g = g.withColumn("prev_cvr", prev)
    flag = (F.col("prev_cvr") > 0) & ((F.col("prev_cvr") - F.col("cvr")) / F.col("prev_cvr") > drop)
    return g.select(
        "source",
        "week_start",
        F.col("leads").cast("bigint"),
        F.col("converted").cast("bigint"),
        F.col("cvr").cast("double"),
        F.col("prev_cvr").cast("double"),
        F.coalesce(flag, F.lit(False)).alias("drop_flag"),
    )


# ---------------------------------------------------------------------------
# Revenue


def revenue_attribution(t: Tables) -> DataFrame:
    """Revenue per rep, team and source, with share of all confirmed net and
    revenue per lead, per contacted lead and per talk hour.

    Orders and calls are aggregated once to (rep, lead) grain; each fact row
    is then expanded into its three group keys (rep, the rep's team, the
    lead's source) and a single grouped aggregate over the tagged union
    computes every level at once.
    """
    rev = (
        t.sale_orders.filter(confirmed())
        .groupBy("bd_id", "lead_id")
        .agg(F.sum("net_amount").cast("decimal(38,2)").alias("revenue"))
    )
    talk = t.unique_calls.groupBy("bd_id", "lead_id").agg(
        F.sum(F.coalesce(F.col("duration_seconds"), F.lit(0))).cast("bigint").alias("talk")
    )
    team_of = t.bds.select("bd_id", "team_leader_id")
    source_of = t.leads.select("lead_id", "source")
    zero_rev = F.lit(0).cast("decimal(38,2)")

    def keyed(df: DataFrame, rep_col: str) -> DataFrame:
        """Adds the team of ``rep_col`` and the source of lead_id."""
        with_team = df.join(team_of.withColumnRenamed("bd_id", rep_col), rep_col, "left")
        return with_team if "source" in df.columns else with_team.join(source_of, "lead_id", "left")

    facts = _union_all([
        keyed(rev, "bd_id").select(
            F.col("bd_id").alias("rep"), "team_leader_id", "source", "revenue",
            F.lit(0).alias("n"), F.lit(0).alias("k"), F.lit(0).cast("bigint").alias("talk"),
        ),
        keyed(talk, "bd_id").select(
            F.col("bd_id").alias("rep"), "team_leader_id", "source", zero_rev.alias("revenue"),
            F.lit(0).alias("n"), F.lit(0).alias("k"), "talk",
        ),
        keyed(
            with_contacted_flag(t.leads.select("lead_id", "assigned_bd_id", "source"), t.unique_calls),
            "assigned_bd_id",
        ).select(
            F.col("assigned_bd_id").alias("rep"), "team_leader_id", "source", zero_rev.alias("revenue"),
            F.lit(1).alias("n"), F.when(F.col("contacted"), 1).otherwise(0).alias("k"),
            F.lit(0).cast("bigint").alias("talk"),
        ),
    ])
    levels = F.explode(F.array(
        F.struct(F.lit("rep").alias("level"), F.col("rep").alias("g")),
        F.struct(F.lit("team").alias("level"), F.col("team_leader_id").alias("g")),
        F.struct(F.lit("source").alias("level"), F.col("source").alias("g")),
    ))
    g = (
        facts.select(levels.alias("x"), "revenue", "n", "k", "talk")
        .groupBy(F.col("x.level").alias("level"), F.col("x.g").alias("g"))
        .agg(F.sum("revenue").alias("revenue"), F.sum("n").alias("leads"), F.sum("k").alias("contacted"),
             F.sum("talk").alias("talk"))
    )
    total = rev.agg(F.sum("revenue").alias("total"))
    r = money(F.coalesce(F.col("revenue"), zero_rev))
    hours = F.col("talk") / F.lit(3600.0)
    return g.crossJoin(total).select(
        "level",
        F.col("g").alias("group_id"),
        r.alias("revenue"),
        ratio(r, money("total")).alias("share"),
        F.col("leads").cast("bigint"),
        F.col("contacted").cast("bigint"),
        hours.cast("double").alias("talk_hours"),
        ratio_or_null(r, F.col("leads")).alias("revenue_per_lead"),
        ratio_or_null(r, F.col("contacted")).alias("revenue_per_contacted"),
        ratio_or_null(r, hours).alias("revenue_per_talk_hour"),
    )


def revenue_quality(t: Tables, waiver_limit: float = 0.05, gap_limit: float = 0.15) -> DataFrame:
    """Gross, waivers, refunds and net, with alerts for heavy waivers and a
    wide gross-to-net gap."""
    a = t.sale_orders.agg(
        F.coalesce(F.sum("gross_amount"), F.lit(0)).alias("gross"),
        F.coalesce(F.sum("waiver_amount"), F.lit(0)).alias("waivers"),
        F.coalesce(F.sum(F.when(F.col("status") == "Refunded", F.col("net_amount"))), F.lit(0)).alias("refunds"),
    )
    net = F.col("gross") - F.col("waivers") - F.col("refunds")
    gap = ratio(F.col("gross") - net, F.col("gross"))
    return a.select(
        money("gross").alias("gross"),
        money("waivers").alias("waivers"),
        money("refunds").alias("refunds"),
        money(net).alias("net"),
        gap.alias("gap"),
        (F.col("waivers") > F.col("gross") * waiver_limit).alias("waiver_alert"),
        (gap > gap_limit).alias("gap_alert"),
    )


# ---------------------------------------------------------------------------
# Discipline and KPIs


def crm_discipline(t: Tables, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Per rep: share of calls logged in the CRM, mean logging delay, and
    assigned leads without a CRM update for a week."""
    lag = (micros("crm_log_time") - micros("call_timestamp")) / F.lit(HOUR_US)
    logged = F.col("crm_logged") == 1
    calls = t.unique_calls_with("crm_logged", "crm_log_time").filter(F.col("bd_id").isNotNull()).groupBy("bd_id").agg(
        F.count(F.lit(1)).alias("n"),
        count_if(logged).alias("logged"),
        F.avg(F.when(logged & F.col("crm_log_time").isNotNull(), lag)).alias("mean_lag"),
    )
    cutoff = _ts(as_of - dt.timedelta(days=7))
    stale = (
        t.leads.filter(F.col("last_crm_update").isNull() | (F.col("last_crm_update") < cutoff))
        .groupBy(F.col("assigned_bd_id").alias("bd_id"))
        .agg(F.count(F.lit(1)).alias("stale"))
    )
    d = t.bds.select("bd_id").join(calls, "bd_id", "left").join(stale, "bd_id", "left")
    share = ratio(F.coalesce(F.col("logged"), F.lit(0)), F.col("n"))
    return d.select(
        "bd_id",
        pct(F.coalesce(F.col("logged"), F.lit(0)), F.col("n")).alias("logged_pct"),
        (share >= 0.80).alias("meets_log_target"),
        F.col("mean_lag").cast("double").alias("mean_lag_hours"),
        (F.col("mean_lag") < 2).alias("meets_lag_target"),
        F.coalesce(F.col("stale"), F.lit(0)).cast("bigint").alias("stale_notes"),
    )


KPI_NAMES = ("leads", "contacts", "sales", "revenue", "collections", "followups_done")


def daily_kpis(t: Tables, start: dt.date, end: dt.date) -> DataFrame:
    """(kpi, day, value) for days in [start, end] that have activity."""
    calls = t.unique_calls.filter(is_connected() & F.col("lead_id").isNotNull())
    parts = [
        t.leads.groupBy(F.to_date("assigned_date").alias("day")).agg(F.count(F.lit(1)).cast("double").alias("value"))
        .withColumn("kpi", F.lit("leads")),
        calls.groupBy(F.to_date("call_timestamp").alias("day")).agg(F.count_distinct("lead_id").cast("double").alias("value"))
        .withColumn("kpi", F.lit("contacts")),
        t.sale_orders.filter(confirmed()).groupBy(F.to_date("sale_date").alias("day")).agg(
            F.count(F.lit(1)).cast("double").alias("value")
        ).withColumn("kpi", F.lit("sales")),
        t.sale_orders.filter(confirmed()).groupBy(F.to_date("sale_date").alias("day")).agg(
            money(F.sum("net_amount")).alias("value")
        ).withColumn("kpi", F.lit("revenue")),
        t.collections.groupBy(F.col("payment_date").alias("day")).agg(
            money(F.sum("amount_collected")).alias("value")
        ).withColumn("kpi", F.lit("collections")),
        t.followups.filter(F.col("status") == "Done").groupBy(F.to_date("scheduled_date").alias("day")).agg(
            F.count(F.lit(1)).cast("double").alias("value")
        ).withColumn("kpi", F.lit("followups_done")),
    ]
    return _union_all([p.select("kpi", "day", "value") for p in parts]).filter(
        (F.col("day") >= lit_date(start)) & (F.col("day") <= lit_date(end))
    )


def kpi_series(t: Tables, as_of: dt.date = DEFAULT_AS_OF, first_day: dt.date = dt.date(2025, 12, 1)) -> DataFrame:
    """Daily and month-to-date values of six KPIs for every day from
    ``first_day`` to as_of, with the change on the previous month's
    month-to-date at the same day number."""
    spine_start = (first_day.replace(day=1) - dt.timedelta(days=1)).replace(day=1)
    spark = t.leads.sparkSession
    days = spark.range(1).select(
        F.explode(F.sequence(lit_date(spine_start), lit_date(as_of))).alias("day")
    ).select("day", F.explode(F.array(*[F.lit(k) for k in KPI_NAMES])).alias("kpi"))
    vals = daily_kpis(t, spine_start, as_of)
    s = days.join(vals, ["kpi", "day"], "left").withColumn("value", F.coalesce(F.col("value"), F.lit(0.0)))
    w = Window.partitionBy("kpi", F.trunc("day", "month")).orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    s = s.withColumn("mtd", F.sum("value").over(w))
    prev = s.select("kpi", F.col("day").alias("prev_day"), F.col("mtd").alias("prev_month_mtd"))
    out = s.withColumn("prev_day", F.add_months("day", -1)).join(prev, ["kpi", "prev_day"], "left")
    p = F.coalesce(F.col("prev_month_mtd"), F.lit(0.0))
    return out.filter(F.col("day") >= lit_date(first_day)).select(
        "kpi",
        "day",
        "value",
        "mtd",
        p.alias("prev_month_mtd"),
        F.when(p != 0, (F.col("mtd") - p) / p).alias("mtd_change"),
    )


def kpi_anomalies(t: Tables, as_of: dt.date = DEFAULT_AS_OF, limit: float = 0.15, n: int = 10) -> DataFrame:
    """Per-source daily contact and conversion rates whose value on as_of
    deviates more than ``limit`` from the 7- and 30-day baselines, ranked by
    (baseline - actual) x ticket x leads assigned on as_of."""
    start = as_of - dt.timedelta(days=30)
    buyers = (
        t.sale_orders.filter(confirmed() & F.col("lead_id").isNotNull()).select("lead_id").distinct()
        .withColumn("bought", F.lit(True))
    )
    leads = with_contacted_flag(
        t.leads.filter(_between_days("assigned_date", start, as_of)).select("lead_id", "source", "assigned_date"),
        t.unique_calls,
    ).join(buyers, "lead_id", "left")
    daily = leads.groupBy("source", F.to_date("assigned_date").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), count_if(F.col("contacted")).alias("c"), count_if(F.col("bought")).alias("b")
    )
    rates = daily.select(
        "source", "day", "n",
        F.explode(F.array(
            F.struct(F.lit("contact_rate").alias("kpi"), (F.col("c") / F.col("n")).alias("rate")),
            F.struct(F.lit("cvr").alias("kpi"), (F.col("b") / F.col("n")).alias("rate")),
        )).alias("r"),
    ).select("source", "day", "n", "r.kpi", "r.rate")
    d = F.datediff(lit_date(as_of), F.col("day"))
    per = rates.groupBy("source", "kpi").agg(
        F.max(F.when(d == 0, F.col("rate"))).alias("actual"),
        F.max(F.when(d == 0, F.col("n"))).alias("today_leads"),
        F.avg(F.when((d >= 1) & (d <= 7), F.col("rate"))).alias("base7"),
        F.avg(F.when((d >= 1) & (d <= 30), F.col("rate"))).alias("base30"),
    ).filter(F.col("actual").isNotNull())
    cand = per.select(
        "source", "kpi", "actual", "today_leads",
        F.explode(F.array(
            F.struct(F.lit("base7").alias("baseline_name"), F.col("base7").alias("baseline")),
            F.struct(F.lit("base30").alias("baseline_name"), F.col("base30").alias("baseline")),
        )).alias("b"),
    ).select("source", "kpi", "actual", "today_leads", "b.baseline_name", "b.baseline")
    cand = cand.filter(
        (F.col("baseline") > 0) & (F.abs(F.col("actual") - F.col("baseline")) / F.col("baseline") > limit)
    ).withColumn(
        "impact", (F.col("baseline") - F.col("actual")) * F.lit(float(TICKET)) * F.col("today_leads")
    )
    ranked = top_n_ranked(
        cand, [F.col("impact").desc(), F.col("source").asc_nulls_first(), F.col("kpi"), F.col("baseline_name")], n
    )
    return ranked.select(
        "rank", "source", "kpi", "baseline_name", F.col("actual").cast("double"),
        F.col("baseline").cast("double"), F.col("impact").cast("double"),
    )


# ---------------------------------------------------------------------------
# Alerts, allocation and coaching


def _rep_uncontacted(t: Tables) -> DataFrame:
    """Per assigned rep: assigned leads and those without any connected call."""
    leads = with_contacted_flag(t.leads.select("lead_id", "assigned_bd_id"), t.unique_calls)
    return leads.groupBy(F.col("assigned_bd_id").alias("bd_id")).agg(
        F.count(F.lit(1)).alias("assigned"), count_if(~F.col("contacted")).alias("uncontacted")
    )


def threshold_alerts(t: Tables, cfg: Config, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Prioritised alerts where rep, source or company metrics cross fixed
    thresholds. ``value`` is the tested metric (shares as ratios)."""
    active = t.bds.filter(F.col("status") == "Active").select("bd_id")
    act = rep_score_columns(rep_activity(t, as_of).filter(F.col("status") == "Active"))
    score = act.select("bd_id", F.col("manip").cast("double").alias("v"))
    unc = _rep_uncontacted(t).join(active, "bd_id").select(
        "bd_id", ratio(F.col("uncontacted"), F.col("assigned")).alias("v")
    )
    chase = act.select("bd_id", F.col("chase").alias("v"))
    gap = act.select("bd_id", F.col("fu_mean_gap").alias("v"))
    this_month = as_of.replace(day=1)
    last_month = (this_month - dt.timedelta(days=1)).replace(day=1)

    def cpl(start: dt.date, end: dt.date, name: str) -> DataFrame:
        c = t.campaigns.filter((F.col("start_date") >= lit_date(start)) & (F.col("start_date") < lit_date(end)))
        return c.groupBy("source").agg(
            ratio_or_null(F.sum("spend"), F.sum("leads_generated")).alias(name)
        )

    rise = cpl(this_month, (this_month + dt.timedelta(days=32)).replace(day=1), "cur").join(
        cpl(last_month, this_month, "prev"), "source"
    ).select(F.col("source").alias("entity"), ((F.col("cur") - F.col("prev")) / F.col("prev")).alias("v")).filter(
        F.col("prev") > 0
    )
    fc = forecast_components(t, cfg, as_of)
    under = fc.select(F.lit("company").alias("entity"), ratio(F.col("target") - F.col("forecast"), F.col("target")).alias("v"))
    coll = t.collections.agg(
        ratio(F.coalesce(F.sum("amount_collected"), F.lit(0)), F.sum("amount_due")).alias("v")
    ).select(F.lit("company").alias("entity"), "v")

    def rule(df: DataFrame, prio: str, name: str, thr: float, above: bool, entity: str = "bd_id") -> DataFrame:
        cond = F.col("v") > thr if above else F.col("v") < thr
        return df.filter(cond).select(
            F.lit(prio).alias("priority"), F.lit(name).alias("rule"), F.col(entity).alias("entity"),
            F.col("v").cast("double").alias("value"), F.lit(thr).alias("threshold"),
        )

    return _union_all([
        rule(score, "P0", "manipulation", 80.0, True),
        rule(unc, "P0", "uncontacted", 0.25, True),
        rule(chase, "P1", "chase", 0.65, False),
        rule(gap, "P1", "gap", 48.0, True),
        rule(rise, "P1", "cpl_rise", 0.30, True, "entity"),
        rule(under, "P2", "forecast", 0.25, True, "entity"),
        rule(coll, "P2", "collections", 0.90, False, "entity"),
    ])


def reallocation_triggers(t: Tables, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Reps, teams and sources that should lose or gain leads."""
    active = t.bds.filter(F.col("status") == "Active").select("bd_id", "team_leader_id")
    unc = _rep_uncontacted(t).join(active, "bd_id").withColumn("share", ratio(F.col("uncontacted"), F.col("assigned")))
    rep_unc = unc.filter(F.col("share") > 0.35).select(
        F.lit("rep_uncontacted").alias("rule"), F.col("bd_id").alias("entity"), F.col("share").alias("value")
    )
    recent = (
        t.sale_orders.filter(confirmed() & _between_days("sale_date", as_of - dt.timedelta(days=6), as_of))
        .select("bd_id").distinct().withColumn("sold", F.lit(True))
    )
    calls = rep_call_facts(t.unique_calls).select("bd_id", ratio(F.col("connected_calls"), F.col("total_calls")).alias("rate"))
    stalled = (
        active.join(recent, "bd_id", "left").join(calls, "bd_id", "left")
        .withColumn("rate", F.coalesce(F.col("rate"), F.lit(0.0)))
        .filter(F.col("sold").isNull() & (F.col("rate") < 0.40))
        .select(F.lit("rep_stalled").alias("rule"), F.col("bd_id").alias("entity"), F.col("rate").alias("value"))
    )
    teams = (
        unc.filter(F.col("team_leader_id").isNotNull() & (F.col("share") > 0.30))
        .groupBy("team_leader_id").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 3)
        .select(F.lit("team_overloaded").alias("rule"), F.col("team_leader_id").alias("entity"),
                F.col("n").cast("double").alias("value"))
    )
    day_end = dt.datetime.combine(as_of, dt.time(23, 59, 59))
    waiting = (
        with_contacted_flag(t.leads.select("lead_id", "source", "assigned_date"), t.unique_calls)
        .filter(~F.col("contacted") & (F.col("assigned_date") < F.lit(day_end - dt.timedelta(hours=48)).cast("timestamp_ntz")))
        .groupBy("source").agg(F.count(F.lit(1)).alias("n"))
        .select(F.lit("source_waiting").alias("rule"), F.col("source").alias("entity"), F.col("n").cast("double").alias("value"))
    )
    return _union_all([rep_unc, stalled, teams, waiting])


def lead_allocation(t: Tables, as_of: dt.date = DEFAULT_AS_OF, pool: int | None = None) -> DataFrame:
    """Current and recommended open leads per rep, proportional to the rep
    score; frozen or zero-score reps get none. Leftover leads go one each to
    the largest fractional shares (ties to the smaller bd_id)."""
    card = rep_scorecard(t, as_of).select("bd_id", "bd_score", "status")
    current = (
        t.leads.filter(is_open_status()).groupBy(F.col("assigned_bd_id").alias("bd_id"))
        .agg(F.count(F.lit(1)).alias("current"))
    )
    pool_col = (
        F.lit(pool).cast("bigint") if pool is not None
        else F.lit(None).cast("bigint")
    )
    open_total = t.leads.agg(count_if(is_open_status()).alias("open_total"))
    c = card.join(current, "bd_id", "left").crossJoin(open_total).withColumn(
        "pool", F.coalesce(pool_col, F.col("open_total"))
    )
    eligible = (F.col("status") != "⚠ Freeze") & (F.col("bd_score") > 0)
    everyone = Window.partitionBy(F.lit(0))
    c = c.withColumn("w", F.when(eligible, F.col("bd_score")).otherwise(0.0))
    c = c.withColumn("total_w", F.sum("w").over(everyone))
    share = F.when(F.col("total_w") > 0, F.col("pool") * F.col("w") / F.col("total_w")).otherwise(0.0)
    c = c.withColumn("share", share).withColumn("base", F.floor("share").cast("bigint"))
    c = c.withColumn("leftover", F.col("pool") - F.sum("base").over(everyone))
    order = Window.partitionBy(F.lit(0)).orderBy((F.col("share") - F.col("base")).desc(), F.col("bd_id"))
    c = c.withColumn("pos", F.row_number().over(order))
    extra = F.when(eligible & (F.col("total_w") > 0) & (F.col("pos") <= F.col("leftover")), 1).otherwise(0)
    return c.select(
        "bd_id", "bd_score", F.coalesce(F.col("current"), F.lit(0)).cast("bigint").alias("current"),
        (F.col("base") + extra).cast("bigint").alias("recommended"),
    )


def _window_cvr(t: Tables, start: dt.date, end: dt.date, name: str) -> DataFrame:
    orders = t.sale_orders.filter(confirmed() & _between_days("sale_date", start, end)).groupBy("bd_id").agg(
        F.count(F.lit(1)).alias("o")
    )
    reached = t.unique_calls.filter(is_connected() & _between_days("call_timestamp", start, end)).groupBy("bd_id").agg(
        F.count_distinct("lead_id").alias("r")
    )
    return orders.join(reached, "bd_id", "full").select(
        "bd_id", ratio(F.coalesce(F.col("o"), F.lit(0)), F.col("r")).alias(name)
    )


def coaching_benchmarks(t: Tables, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Each active rep's call length and real conversion against its team's
    mean and the top quartile, with a falling-conversion flag (last four
    weeks against the four before)."""
    a = rep_activity(t, as_of).filter(F.col("status") == "Active")
    a = a.select(
        "bd_id",
        "team_leader_id",
        ratio_or_null(F.col("connected_seconds"), F.col("connected_calls")).alias("avg_call_sec"),
        ratio(F.col("sales"), F.col("contacted")).alias("real_cvr"),
    )
    team = Window.partitionBy("team_leader_id")
    everyone = Window.partitionBy(F.lit(0))
    ranked = Window.partitionBy(F.lit(0)).orderBy(F.col("real_cvr").desc(), F.col("bd_id"))
    a = (
        a.withColumn("team_avg_call_sec", F.avg("avg_call_sec").over(team))
        .withColumn("team_avg_cvr", F.avg("real_cvr").over(team))
        .withColumn("_n", F.count(F.lit(1)).over(everyone))
        .withColumn("_pos", F.row_number().over(ranked))
    )
    a = a.withColumn(
        "top_quartile_cvr", F.avg(F.when(F.col("_pos") <= F.ceil(F.col("_n") / 4), F.col("real_cvr"))).over(everyone)
    )
    recent = _window_cvr(t, as_of - dt.timedelta(days=27), as_of, "recent")
    prior = _window_cvr(t, as_of - dt.timedelta(days=55), as_of - dt.timedelta(days=28), "prior")
    a = a.join(recent, "bd_id", "left").join(prior, "bd_id", "left")
    falling = (F.col("prior") > 0) & (F.coalesce(F.col("recent"), F.lit(0.0)) < F.col("prior") * 0.8)
    return a.select(
        "bd_id", F.col("avg_call_sec").cast("double"), F.col("team_avg_call_sec").cast("double"),
        F.col("real_cvr").cast("double"), F.col("team_avg_cvr").cast("double"),
        F.col("top_quartile_cvr").cast("double"), F.coalesce(falling, F.lit(False)).alias("cvr_falling"),
    )


RUBRIC = (
    ("opening", 0.10), ("discovery", 0.20), ("pitch", 0.20), ("objections", 0.25), ("closing", 0.15),
    ("crm_accuracy", 0.10),
)


def call_quality(t: Tables, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Per rep: weighted call-review score, its four-week trend and the
    weakest rubric dimension."""
    calls = t.unique_calls.filter(F.col("bd_id").isNotNull()).select("call_id", "bd_id", "call_timestamp")
    s = t.call_scores.join(calls, "call_id")
    weighted = reduce(lambda x, y: x + y, [F.col(d) * w for d, w in RUBRIC])
    s = s.withColumn("weighted", weighted)
    recent = _between_days("call_timestamp", as_of - dt.timedelta(days=27), as_of)
    prior = _between_days("call_timestamp", as_of - dt.timedelta(days=55), as_of - dt.timedelta(days=28))
    g = s.groupBy("bd_id").agg(
        F.count(F.lit(1)).alias("reviewed"),
        F.avg("weighted").alias("mean_score"),
        F.avg(F.when(recent, F.col("weighted"))).alias("recent_mean"),
        F.avg(F.when(prior, F.col("weighted"))).alias("prior_mean"),
        *[F.avg(d).alias(f"m_{d}") for d, _ in RUBRIC],
    )
    dims = F.array(*[F.struct(F.col(f"m_{d}").alias("m"), F.lit(i).alias("i"), F.lit(d).alias("d")) for i, (d, _) in enumerate(RUBRIC)])
    weakest = F.array_min(F.filter(dims, lambda x: x["m"].isNotNull()))["d"]
    return g.select(
        "bd_id", F.col("reviewed").cast("bigint"), F.col("mean_score").cast("double"),
        F.col("recent_mean").cast("double"), F.col("prior_mean").cast("double"),
        (F.col("recent_mean") - F.col("prior_mean")).cast("double").alias("trend"),
        weakest.alias("weakest_dimension"),
    )


SCENARIOS = (("cvr_rising", 0.05), ("cvr_falling", -0.05), ("manipulation", -0.10), ("base", 0.0))


def forecast_scenarios(t: Tables, cfg: Config, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The month-end forecast under four conversion scenarios."""
    c = forecast_components(t, cfg, as_of).drop("adjustment", "forecast")
    sc = F.explode(F.array(*[F.struct(F.lit(n).alias("scenario"), F.lit(a).alias("adjustment")) for n, a in SCENARIOS]))
    rows = c.select("*", sc.alias("s")).select("*", "s.scenario", "s.adjustment")
    fc = weighted_forecast(F.col("adjustment"))
    return rows.select(
        "scenario", F.col("adjustment").cast("double"), js_int(fc).alias("forecast_eom"),
        js_int(F.col("target") - fc).alias("gap_to_target"),
    )


def daily_leaders(t: Tables, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Leaders of the reporting month to date: best rep by confirmed
    revenue, best rep by real conversion, best team by conversion, and the best
    cohort of the last four weeks by contact rate. The best source is the one
    with the highest return on all its spend so far, which has no dates."""
    start = as_of.replace(day=1)
    m = t.with_tables(
        sale_orders=t.sale_orders.filter(_between_days("sale_date", start, as_of)),
        calls=t.unique_calls.filter(_between_days("call_timestamp", start, as_of)),
        calls_are_unique=True,
    )
    a = rep_activity(m, as_of).filter(F.col("status") == "Active")
    rep_rev = a.select(F.lit("rep_revenue").alias("category"), F.col("bd_id").alias("entity"), money("revenue").alias("value"))
    rep_cvr = a.select(F.lit("rep_real_cvr").alias("category"), F.col("bd_id").alias("entity"),
                       ratio(F.col("sales"), F.col("contacted")).alias("value"))
    team = a.filter(F.col("team_leader_id").isNotNull()).groupBy("team_leader_id").agg(
        F.sum("sales").alias("s"), F.sum("contacted").alias("c")
    ).select(F.lit("team_real_cvr").alias("category"), F.col("team_leader_id").alias("entity"),
             ratio(F.col("s"), F.col("c")).alias("value"))
    roi = source_roi(t).filter(F.col("roi_pct").isNotNull()).select(
        F.lit("source_roi").alias("category"), F.col("source").alias("entity"), F.col("roi_pct").cast("double").alias("value")
    )
    cohorts = cohort_conversion(t, as_of).filter(F.col("cohort_week") >= lit_date(as_of - dt.timedelta(days=27))).select(
        F.lit("new_cohort").alias("category"), F.col("cohort_week").cast("string").alias("entity"),
        F.col("contacted_pct").alias("value"),
    )
    allc = _union_all([rep_rev, rep_cvr, team, roi, cohorts])
    w = Window.partitionBy("category").orderBy(F.col("value").desc(), F.col("entity"))
    return allc.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") == 1).select(
        "category", "entity", F.col("value").cast("double")
    )


__all__ = [
    "call_quality", "campaign_performance", "coaching_benchmarks", "cohort_conversion", "crm_discipline",
    "daily_leaders", "daily_manipulation", "forecast_scenarios", "hourly_heatmap", "kpi_anomalies",
    "kpi_series", "lead_allocation", "lead_lifecycle", "open_followups", "reallocation_triggers",
    "rep_daily_summary", "rep_productivity", "revenue_attribution", "revenue_quality", "scope_counts",
    "scope_tables", "source_trend", "threshold_alerts", "rep_score_columns", "one_row",
]
