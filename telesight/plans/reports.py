"""The dashboard reports, each one lazy Spark plan over the stored tables.

Every report aggregates each fact table to its own grain first (per rep, per
lead, or one row), then joins those small aggregates. The number of Spark
jobs per report is fixed: it does not grow with reps or rows. One-row
reports combine one-row global aggregates, so their joins pair single rows.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telesight.functions.constants import (
    AGE_BUCKETS,
    DEFAULT_AS_OF,
    FORECAST_FALLBACK_CVR,
    LEAKAGE_FALLBACK_CVR,
    TICKET,
)
from telesight.functions.exprs import (
    count_if,
    is_connected,
    is_open_status,
    is_zero_second,
    js_int,
    lit_date,
    money,
    pct,
    ratio,
    round_half_away,
    round_ratio,
    temperature_risk_value,
)
from telesight.operators.derived import aged_open_leads, lead_aging, rep_daily_calls
from telesight.operators.facts import (
    connected_leads,
    lead_call_facts,
    month_bounds,
    rep_call_facts,
    rep_followup_facts,
    rep_lead_facts,
    rep_sales_facts,
    with_contacted_flag,
)
from telesight.sources.settings import Config
from telesight.sources.tables import Tables


def confirmed() -> F.Column:
    return F.col("status") == "Confirmed"


def one_row(*frames: DataFrame) -> DataFrame:
    """Put side by side several global aggregates of exactly one row each."""
    return reduce(lambda a, b: a.crossJoin(b), frames)


def top_n_ranked(df: DataFrame, order: list, n: int) -> DataFrame:
    """The first n rows in the given order, numbered 1..n.

    ``limit`` after ``orderBy`` plans a distributed top-k; the rank window
    then runs over at most n rows.
    """
    top = df.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def _ts(d: dt.date) -> F.Column:
    return F.lit(dt.datetime.combine(d, dt.time())).cast("timestamp_ntz")


def _in_month(c: str, as_of: dt.date) -> F.Column:
    start, nxt = month_bounds(as_of)
    return (F.col(c) >= _ts(start)) & (F.col(c) < _ts(nxt))


def _active_reps(t: Tables) -> DataFrame:
    return t.bds.filter(F.col("status") == "Active")


# ---------------------------------------------------------------------------
# Executive view


def exec_summary(t: Tables, cfg: Config, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Revenue against target, conversion, lead coverage and revenue at risk.

    No date filter: the totals cover all orders and leads.
    """
    orders = t.sale_orders.agg(
        F.coalesce(F.sum("gross_amount"), F.lit(0)).alias("gross"),
        F.coalesce(F.sum("waiver_amount"), F.lit(0)).alias("waivers"),
        F.coalesce(F.sum(F.when(confirmed(), F.col("net_amount"))), F.lit(0)).alias("net"),
        F.coalesce(F.sum(F.when(F.col("status") == "Refunded", F.col("net_amount"))), F.lit(0)).alias("refunds"),
        count_if(confirmed()).alias("sales"),
    )
    leads = with_contacted_flag(t.leads.select("lead_id"), t.unique_calls).agg(
        F.count(F.lit(1)).alias("assigned"), count_if(F.col("contacted")).alias("contacted")
    )
    stale = aged_open_leads(t.leads, as_of).agg(count_if(F.col("age_bucket") == "15+d").alias("stale"))
    target = F.lit(cfg.revenue_target_mtd)
    net = money("net")
    return one_row(orders, leads, stale).select(
        money("gross").alias("gross"),
        money("waivers").alias("waivers"),
        net.alias("net"),
        money("refunds").alias("refunds"),
        target.alias("target"),
        pct(net, target).alias("pct_of_target"),
        (target - net).alias("gap_to_target"),
        F.col("sales").alias("total_mtd"),
        pct(F.col("sales"), F.col("assigned")).alias("overall_cvr_pct"),
        pct(F.col("sales"), F.col("contacted")).alias("real_cvr_pct"),
        js_int(ratio(net, F.col("sales"))).alias("avg_ticket"),
        F.col("assigned"),
        F.col("contacted"),
        (F.col("assigned") - F.col("contacted")).alias("uncontacted"),
        pct(F.col("assigned") - F.col("contacted"), F.col("assigned")).alias("uncontacted_pct"),
        F.col("stale").alias("stale_15d_plus"),
        js_int(
            (F.col("assigned") - F.col("contacted")) * ratio(F.col("sales"), F.col("contacted")) * F.lit(float(TICKET))
        ).alias("revenue_at_risk"),
        lit_date(as_of).alias("as_of"),
    )


def daily_confirmed_revenue(t: Tables) -> DataFrame:
    """Exact net revenue of confirmed orders per sale day."""
    return (
        t.sale_orders.filter(confirmed())
        .groupBy(F.to_date("sale_date").alias("day"))
        .agg(F.sum("net_amount").alias("revenue"))
    )


def revenue_trend(t: Tables, cfg: Config, n: int = 7) -> DataFrame:
    """The n latest days with confirmed sales, oldest first, beside a flat
    daily target of revenue_target / 30."""
    days = daily_confirmed_revenue(t).orderBy(F.col("day").desc()).limit(n)
    return days.select(
        "day",
        money("revenue").alias("revenue"),
        (F.lit(cfg.revenue_target_mtd) / F.lit(30.0)).alias("daily_target"),
    ).orderBy("day")


# ---------------------------------------------------------------------------
# Per-rep scorecards


def rep_activity(t: Tables, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Every rep in bds with its raw activity counts, each fact aggregated
    by rep on its own before the joins."""
    calls = rep_call_facts(t.unique_calls).filter(F.col("bd_id").isNotNull())
    sales = rep_sales_facts(t.sale_orders).filter(F.col("bd_id").isNotNull())
    fus = rep_followup_facts(t.followups).filter(F.col("bd_id").isNotNull())
    assigned = rep_lead_facts(t.leads).filter(F.col("bd_id").isNotNull())
    monthly = monthly_conversion_counts(t, as_of)
    out = t.bds.select("bd_id", "name", "team_leader_id", "status")
    for f in (calls, sales, fus, assigned, monthly):
        out = out.join(f, "bd_id", "left")
    zero_cols = [
        "total_calls", "connected_calls", "zero_sec_calls", "talktime_seconds", "connected_seconds",
        "late_calls", "contacted", "sales", "fu_total", "fu_done", "fu_missed", "assigned",
        "monthly_leads", "monthly_converted",
    ]
    return out.fillna(0, subset=zero_cols).withColumn("revenue", F.coalesce(F.col("revenue"), F.lit(0)))


def monthly_conversion_counts(t: Tables, as_of: dt.date) -> DataFrame:
    """Per assigned rep: leads assigned in as_of's month, and those of them
    with a confirmed order dated in the same month (sold by anyone)."""
    month_leads = t.leads.filter(_in_month("assigned_date", as_of)).select(
        "lead_id", F.col("assigned_bd_id").alias("bd_id")
    )
    buyers = (
        t.sale_orders.filter(confirmed() & _in_month("sale_date", as_of) & F.col("lead_id").isNotNull())
        .select("lead_id")
        .distinct()
        .withColumn("bought", F.lit(True))
    )
    return (
        month_leads.join(buyers, "lead_id", "left")
        .groupBy("bd_id")
        .agg(
            F.count_distinct("lead_id").alias("monthly_leads"),
            F.count_distinct(F.when(F.col("bought"), F.col("lead_id"))).alias("monthly_converted"),
        )
    )


def rep_monthly_conversion(t: Tables, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Per active rep: leads assigned this month and how many bought this month."""
    m = monthly_conversion_counts(t, as_of)
    return (
        _active_reps(t)
        .select("bd_id")
        .join(m, "bd_id", "left")
        .fillna(0, subset=["monthly_leads", "monthly_converted"])
        .select(
            "bd_id",
            F.col("monthly_leads").cast("bigint"),
            F.col("monthly_converted").cast("bigint"),
            pct(F.col("monthly_converted"), F.col("monthly_leads")).alias("monthly_cvr_pct"),
        )
    )


def scorecard_manipulation(a: DataFrame) -> F.Column:
    """The scorecard's manipulation score from raw rep counts (capped at 100).

    Thresholds compare exact integers, so a share of exactly 10% is not
    over 10%.
    """
    total, zero = F.col("total_calls"), F.col("zero_sec_calls")
    conn, talk = F.col("connected_calls"), F.col("talktime_seconds")
    score = (
        F.when(zero * 10 > total, 20).otherwise(0)
        + F.when((total > 0) & (talk < F.greatest(F.lit(1), conn) * 30), 10).otherwise(0)
        + F.when(F.col("late_calls") > 2, 10).otherwise(0)
        + F.when(F.col("fu_total") - F.col("fu_done") > 3, 15).otherwise(0)
        + F.when((F.col("assigned") > 0) & (F.col("sales") * 10 > F.col("assigned")) & (conn > 0) & (talk < conn * 120), 10).otherwise(0)
        + F.when(zero * 10 > total * 6, 23).otherwise(0)
    )
    return F.least(F.lit(100), score).cast("int")


def rep_score_columns(a: DataFrame) -> DataFrame:
    """Adds penetration, chase, rolling CVR, manipulation, bd_score and status."""
    a = a.withColumns(
        {
            "penetration": ratio(F.col("contacted"), F.col("assigned")),
            "chase": ratio(F.col("fu_done"), F.col("fu_total")),
            "rolling_cvr": ratio(F.col("sales"), F.col("assigned")),
            "manip": scorecard_manipulation(a),
        }
    )
    score = (
        F.col("rolling_cvr") * 0.4
        + F.col("chase") * 0.25
        + F.col("penetration") * 0.2
        + (F.lit(1.0) - F.col("manip") / F.lit(100.0)) * 0.15
    )
    status = (
        F.when(F.col("manip") > 80, "⚠ Freeze")
        .when((F.col("manip") > 60) | (F.col("score_raw") < 0.4), "Reduce")
        .when(F.col("score_raw") > 0.75, "Star")
        .when(F.col("score_raw") < 0.65, "Watch")
        .otherwise("On track")
    )
    return a.withColumn("score_raw", score).withColumn("rep_status", status)


def rep_scorecard(t: Tables, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Per active rep: coverage, conversion, chase, revenue, manipulation
    score, weighted score and status."""
    return scorecard_rows(rep_activity(t, as_of).filter(F.col("status") == "Active"), t.team_leaders)


def scorecard_rows(activity: DataFrame, team_leaders: DataFrame, *more: str) -> DataFrame:
    """The scorecard of each row of activity counts, behind the columns ``more``."""
    a = rep_score_columns(activity)
    tl = team_leaders.select(F.col("tl_id").alias("team_leader_id"), F.col("name").alias("tl_name"))
    a = a.join(tl, "team_leader_id", "left")
    return a.select(
        *more,
        "bd_id",
        "name",
        F.coalesce(F.col("tl_name"), F.lit("—")).alias("tl"),
        F.col("assigned").cast("bigint"),
        F.col("contacted").cast("bigint"),
        pct(F.col("contacted"), F.col("assigned")).alias("penetration_pct"),
        F.col("connected_calls").cast("bigint"),
        round_ratio(F.col("talktime_seconds"), F.lit(3600), 1).alias("talktime_hours"),
        pct(F.col("fu_done"), F.col("fu_total")).alias("chase_pct"),
        F.col("sales").cast("bigint"),
        F.col("monthly_leads").cast("bigint"),
        F.col("monthly_converted").cast("bigint"),
        pct(F.col("monthly_converted"), F.col("monthly_leads")).alias("monthly_cvr_pct"),
        pct(F.col("sales"), F.col("assigned")).alias("rolling_cvr_pct"),
        money("revenue").alias("revenue"),
        F.col("manip").alias("manipulation_score"),
        round_half_away(F.col("score_raw"), 2).alias("bd_score"),
        F.col("rep_status").alias("status"),
        F.col("zero_sec_calls").cast("bigint"),
        F.col("total_calls").cast("bigint"),
    )


def manipulation_scores(t: Tables) -> DataFrame:
    """Per active rep: rule-based score for faked call activity, its
    signals in a fixed order and a status, highest score first."""
    a = rep_activity(t).filter(F.col("status") == "Active")
    total, zero = F.col("total_calls"), F.col("zero_sec_calls")
    conn, talk = F.col("connected_calls"), F.col("talktime_seconds")
    fired = [
        (zero * 10 > total, 20, F.format_string("zero-sec +20 (%d%%)", round_ratio(zero, total, 0, 100).cast("bigint"))),
        (F.col("late_calls") > 2, 10, F.format_string("after-hrs +10 (%d)", F.col("late_calls"))),
        (F.col("fu_missed") > 3, 15, F.format_string("ghost-FU +15 (%d)", F.col("fu_missed"))),
        ((conn > 0) & (talk < conn * 30), 10, F.lit("avg-dur +10")),
        (zero * 10 > total * 6, 33, F.lit("rapid-dial +15, CVR-inflate +10, extra +8")),
    ]
    raw = reduce(lambda acc, f: acc + F.when(f[0], f[1]).otherwise(0), fired, F.lit(0))
    signals = F.filter(F.array(*[F.when(c, txt) for c, _, txt in fired]), lambda x: x.isNotNull())
    status = (
        F.when(F.col("raw") > 80, "Auto-escalate")
        .when(F.col("raw") > 60, "Flagged")
        .when(F.col("raw") > 20, "Watch")
        .otherwise("Clean")
    )
    return (
        a.withColumn("raw", raw)
        .select(
            "bd_id",
            "name",
            F.least(F.lit(100), F.col("raw")).cast("int").alias("score"),
            pct(zero, total).alias("zero_sec_pct"),
            js_int(ratio(talk, conn)).alias("avg_duration_sec"),
            signals.alias("signals"),
            status.alias("status"),
        )
        .orderBy(F.col("score").desc(), "bd_id")
    )


def team_scorecard(t: Tables) -> DataFrame:
    """Per team leader: team size, leads, coverage, conversion, revenue,
    chase and a coaching score; reps with no known leader form one
    'Unassigned' group, listed last."""
    a = rep_activity(t).filter(F.col("status") == "Active")
    tl = t.team_leaders.select(F.col("tl_id"), F.col("name").alias("tl_name"))
    a = a.join(tl, a["team_leader_id"] == tl["tl_id"], "left").select(
        a["*"], F.col("tl_id"), F.coalesce(F.col("tl_name"), F.lit("Unassigned")).alias("tl_name")
    )
    g = a.groupBy("tl_id", "tl_name").agg(
        F.count(F.lit(1)).alias("bd_count"),
        F.sum("assigned").alias("leads"),
        F.sum("contacted").alias("contacted"),
        F.sum("sales").alias("sales"),
        F.sum("revenue").alias("revenue"),
        F.sum("fu_done").alias("fu_done"),
        F.sum("fu_total").alias("fu_total"),
        F.sum("zero_sec_calls").alias("zero"),
        F.sum("total_calls").alias("calls"),
    )
    pen = ratio(F.col("contacted"), F.col("leads"))
    chase = ratio(F.col("fu_done"), F.col("fu_total"))
    real = ratio(F.col("sales"), F.col("contacted"))
    zero_pct = ratio(F.col("zero"), F.col("calls")) * 100
    raw = pen * 40 + chase * 30 + F.least(real * 100, F.lit(20.0)) * 1.5 - zero_pct * 0.5
    coaching = js_int(F.greatest(F.lit(0.0), F.least(F.lit(100.0), raw))).cast("int")
    order = [F.col("tl_id").isNull(), F.col("revenue").desc(), F.col("tl_id")]
    return g.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
        "tl_id",
        "tl_name",
        F.col("bd_count").cast("bigint"),
        F.col("leads").cast("bigint"),
        pct(F.col("contacted"), F.col("leads")).alias("penetration_pct"),
        pct(F.col("sales"), F.col("leads")).alias("team_cvr_pct"),
        pct(F.col("sales"), F.col("contacted")).alias("real_cvr_pct"),
        money("revenue").alias("revenue"),
        pct(F.col("fu_done"), F.col("fu_total")).alias("chase_pct"),
        coaching.alias("coaching_score"),
    )


def top_reps(t: Tables, n: int = 5) -> DataFrame:
    """The active reps with the most confirmed revenue, ranked."""
    sales = rep_sales_facts(t.sale_orders)
    reps = (
        _active_reps(t)
        .select("bd_id", "name")
        .join(sales, "bd_id", "left")
        .select(
            "bd_id",
            "name",
            money(F.coalesce(F.col("revenue"), F.lit(0))).alias("revenue"),
            F.coalesce(F.col("sales"), F.lit(0)).cast("bigint").alias("sales"),
        )
    )
    return top_n_ranked(reps, [F.col("revenue").desc(), F.col("bd_id")], n).select(
        "rank", "bd_id", "name", "revenue", "sales"
    )


def zero_second_flags(t: Tables, threshold_pct: float = 30.0) -> DataFrame:
    """Rep names whose zero-second share of calls exceeds the threshold.

    Counts are per rep first, then summed per name (namesakes merge).
    """
    per_rep = rep_call_facts(t.unique_calls).filter(F.col("bd_id").isNotNull())
    by_name = (
        t.bds.select("bd_id", "name")
        .join(per_rep, "bd_id", "inner")
        .groupBy("name")
        .agg(F.sum("zero_sec_calls").alias("zero"), F.sum("total_calls").alias("calls"))
    )
    zero_pct = F.col("zero").cast("double") / F.col("calls").cast("double") * 100
    return by_name.filter(F.col("calls") > 0).select("name", zero_pct.alias("zero_pct")).filter(
        F.col("zero_pct") > threshold_pct
    )


# ---------------------------------------------------------------------------
# Marketing sources


def source_roi(t: Tables) -> DataFrame:
    """Per distinct (source, spend) of campaigns: lead cost, conversion,
    acquisition cost, return on spend and a budget recommendation.

    Campaigns sharing a source and spend count each matching lead once per
    campaign; orders are not multiplied.
    """
    camp = t.campaigns.groupBy("source", "spend").agg(F.count(F.lit(1)).alias("k"))
    leads = with_contacted_flag(t.leads.select("lead_id", "source"), t.unique_calls)
    by_source = leads.groupBy("source").agg(
        F.count(F.lit(1)).alias("n_leads"), count_if(F.col("contacted")).alias("n_contacted")
    )
    sales = (
        t.sale_orders.filter(confirmed())
        .select("lead_id", "net_amount")
        .join(t.leads.select("lead_id", "source"), "lead_id")
        .groupBy("source")
        .agg(F.count(F.lit(1)).alias("sales"), F.sum("net_amount").alias("revenue"))
    )
    j = camp.join(by_source, "source", "left").join(sales, "source", "left")
    spend = F.col("spend").cast("double")
    spend0 = F.coalesce(spend, F.lit(0.0))
    leads_n = F.coalesce(F.col("n_leads"), F.lit(0)) * F.col("k")
    contacted_n = F.coalesce(F.col("n_contacted"), F.lit(0)) * F.col("k")
    sales_n = F.coalesce(F.col("sales"), F.lit(0))
    revenue = money(F.coalesce(F.col("revenue"), F.lit(0)))
    roi = F.when(spend != 0, (revenue - spend) / spend * 100)
    return j.select(
        "source",
        spend.alias("spend"),
        leads_n.cast("bigint").alias("leads"),
        js_int(ratio(spend0, leads_n)).alias("cpl"),
        pct(sales_n, leads_n).alias("cvr_pct"),
        pct(sales_n, contacted_n).alias("real_cvr_pct"),
        revenue.alias("revenue"),
        js_int(ratio(spend0, sales_n)).alias("cac"),
        js_int(roi).alias("roi_pct"),
        F.when(roi.isNull() | (roi > 400), "Increase").when(roi < 50, "Cut").otherwise("Maintain").alias(
            "recommendation"
        ),
    )


# ---------------------------------------------------------------------------
# Follow-ups


def _hot_lead_flags(t: Tables) -> DataFrame:
    return t.leads.filter(F.col("temperature") == "Hot").select("lead_id", F.lit(True).alias("hot"))


def _hot_missed(fus: DataFrame) -> F.Column:
    return (F.col("status") == "Missed") & (F.col("gap_hours") > 24) & F.coalesce(F.col("hot"), F.lit(False))


def followup_kpis(t: Tables, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Due and done today, missed, mean lateness, chase compliance and
    missed follow-ups on hot leads."""
    f = t.followups.join(_hot_lead_flags(t), "lead_id", "left")
    on_day = F.to_date("scheduled_date") == lit_date(as_of)
    agg = f.agg(
        count_if(on_day).alias("due_today"),
        count_if(on_day & (F.col("status") == "Done")).alias("done_today"),
        count_if(F.col("status") == "Missed").alias("overdue"),
        F.avg(F.col("gap_hours").cast("double")).alias("mean_gap"),
        count_if(F.col("status") == "Done").alias("done"),
        F.count(F.lit(1)).alias("total"),
        count_if(_hot_missed(f)).alias("hot_leads_missed"),
    )
    return agg.select(
        "due_today",
        "done_today",
        "overdue",
        F.coalesce(round_ratio(F.col("mean_gap"), F.lit(24), 1), F.lit(0.0)).alias("avg_fu_gap_days"),
        pct(F.col("done"), F.col("total")).alias("chase_compliance_pct"),
        "hot_leads_missed",
    )


def overdue_followups(t: Tables, n: int = 20) -> DataFrame:
    """The longest-missed follow-ups with a known rep and lead."""
    f = (
        t.followups.filter(F.col("status") == "Missed")
        .join(t.bds.select("bd_id", F.col("name").alias("bd")), "bd_id")
        .join(t.leads.select("lead_id", "temperature"), "lead_id")
    )
    ranked = top_n_ranked(f, [F.col("gap_hours").desc_nulls_first(), F.col("followup_id")], n)
    return ranked.select(
        "rank",
        "followup_id",
        "lead_id",
        "bd",
        "scheduled_date",
        F.coalesce(round_ratio(F.col("gap_hours"), F.lit(24), 1), F.lit(0.0)).alias("days_overdue"),
        "temperature",
        temperature_risk_value("temperature").alias("revenue_at_risk"),
    )


# ---------------------------------------------------------------------------
# Leakage


def leakage_summary(t: Tables, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Count and price five kinds of neglected lead at the realised
    conversion rate (0.112 when it is zero). Groups overlap; the total adds
    the five rounded prices anyway."""
    calls = t.unique_calls
    facts = lead_call_facts(calls)
    leads = t.leads.join(facts, "lead_id", "left").fillna(0, subset=["n_calls", "n_connected"])
    days = F.datediff(lit_date(as_of), F.to_date("last_call_date"))
    lead_counts = leads.agg(
        count_if((F.col("status") == "Lost") & (F.col("n_calls") == 1)).alias("single_touch_lost"),
        count_if(is_open_status() & (F.col("n_connected") == 1) & (days > 2)).alias("ghosted"),
    )
    aging = aged_open_leads(t.leads, as_of).agg(
        count_if(F.col("last_call_date").isNull()).alias("uncontacted_24h"),
        count_if((F.col("age_bucket") == "15+d") & F.col("last_call_date").isNotNull()).alias("stale_15d"),
    )
    sales = t.sale_orders.agg(count_if(confirmed()).alias("orders"))
    reached = calls.filter(is_connected()).agg(F.count_distinct("lead_id").alias("reached"))
    fus = t.followups.join(_hot_lead_flags(t), "lead_id", "left")
    hot = fus.agg(count_if(_hot_missed(fus)).alias("expired_hot"))
    base = one_row(aging, lead_counts, hot, sales, reached)
    cvr_raw = F.col("orders").cast("double") / F.greatest(F.lit(1), F.col("reached")).cast("double")
    base = base.withColumn("cvr_raw", cvr_raw)
    base = base.withColumn("cvr", F.when(F.col("cvr_raw") == 0, F.lit(LEAKAGE_FALLBACK_CVR)).otherwise(cvr_raw))

    def price(c: str) -> F.Column:
        return js_int(F.col(c) * F.col("cvr") * F.lit(float(TICKET)))

    names = [
        ("uncontacted_24h", "uncontacted_value"),
        ("single_touch_lost", "single_touch_value"),
        ("stale_15d", "stale_value"),
        ("ghosted", "ghosted_value"),
        ("expired_hot", "expired_hot_value"),
    ]
    total = reduce(lambda a, b: a + b, [price(c) for c, _ in names])
    return base.select(
        *[F.col(c).cast("bigint") for c, _ in names],
        *[price(c).alias(v) for c, v in names],
        total.alias("total_leakage"),
        F.when(F.col("cvr_raw") == 0, F.lit(round(LEAKAGE_FALLBACK_CVR * 100, 2)))
        .otherwise(round_ratio(F.col("orders"), F.greatest(F.lit(1), F.col("reached")), 2, 100))
        .alias("real_cvr_used"),
        F.lit(TICKET).cast("bigint").alias("avg_ticket"),
    )


def leakage_by_rep(t: Tables, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Per active rep: never-called and stale open leads, with an action."""
    aging = (
        aged_open_leads(t.leads, as_of)
        .groupBy(F.col("assigned_bd_id").alias("bd_id"))
        .agg(
            count_if(F.col("last_call_date").isNull()).alias("uncontacted"),
            count_if((F.col("age_bucket") == "15+d") & F.col("last_call_date").isNotNull()).alias("stale"),
        )
    )
    total = F.col("uncontacted") + F.col("stale")
    return (
        _active_reps(t)
        .select("bd_id", F.col("name").alias("bd"))
        .join(aging, "bd_id", "left")
        .fillna(0, subset=["uncontacted", "stale"])
        .select(
            "bd_id",
            "bd",
            F.col("uncontacted").cast("bigint"),
            F.col("stale").cast("bigint"),
            total.cast("bigint").alias("total"),
            F.when(total > 70, "Reduce leads").when(total > 30, "Monitor").otherwise("Add leads").alias("action"),
        )
        .orderBy(F.col("total").desc(), "bd_id")
    )


# ---------------------------------------------------------------------------
# Forecast


def forecast_components(t: Tables, cfg: Config, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """One row with the unweighted forecast inputs: run rate, rolling CVR,
    pipeline, receivables due, booked revenue and the manipulation flag."""
    remaining = cfg.month_days - as_of.day
    since = _ts(as_of - dt.timedelta(days=30))
    trend = revenue_trend(t, cfg).agg(F.coalesce(F.avg("revenue"), F.lit(0.0)).alias("avg_daily"))
    orders = t.sale_orders.agg(
        count_if(confirmed() & (F.col("sale_date") >= since)).alias("recent_sales"),
        F.coalesce(F.sum(F.when(confirmed(), F.col("net_amount"))), F.lit(0)).alias("revenue"),
    )
    leads = t.leads.agg(
        count_if(F.col("assigned_date") >= since).alias("recent_leads"),
        count_if(is_open_status()).alias("open_leads"),
    )
    coll = t.collections.agg(
        F.coalesce(
            F.sum(F.when(F.col("status").isin("Overdue", "Partial"), F.col("amount_due") - F.col("amount_collected"))),
            F.lit(0),
        ).alias("emi_due")
    )
    flagged = (
        t.unique_calls.groupBy("bd_id")
        .agg(count_if(is_zero_second()).alias("z"), F.count(F.lit(1)).alias("n"))
        .agg(count_if(F.col("z") * 10 > F.col("n") * 6).alias("flagged_groups"))
    )
    return forecast_terms(one_row(trend, orders, leads, coll, flagged).withColumn("remaining_days", F.lit(remaining)), cfg)


def forecast_terms(inputs: DataFrame, cfg: Config) -> DataFrame:
    """The terms of the forecast beside its inputs: days remaining, mean daily
    revenue, recent sales and leads, open leads, receivables and flagged reps."""
    cvr_raw = F.col("recent_sales").cast("double") / F.greatest(F.lit(1), F.col("recent_leads")).cast("double")
    return inputs.withColumns(
        {
            "remaining_days": F.col("remaining_days").cast("int"),
            "run_rate": F.col("avg_daily") * F.col("remaining_days").cast("double"),
            "rolling_cvr": F.when(cvr_raw == 0, F.lit(FORECAST_FALLBACK_CVR)).otherwise(cvr_raw),
            "emi_due": money("emi_due"),
            "collection_rate": F.lit(cfg.historical_collection_rate),
            "target": F.lit(cfg.revenue_target_mtd),
            "manipulated": F.col("flagged_groups") > 0,
        }
    ).withColumns(
        {
            "pipeline": F.col("open_leads") * F.col("rolling_cvr") * F.lit(float(TICKET)),
            "adjustment": F.when(F.col("manipulated"), F.lit(-0.10)).otherwise(F.lit(0.0)),
        }
    ).withColumn("forecast", weighted_forecast(F.col("adjustment")))


def weighted_forecast(adjustment: F.Column) -> F.Column:
    """0.3 run rate + 0.4 pipeline + 0.2 receivables x collection rate, adjusted."""
    base = F.col("run_rate") * 0.30 + F.col("pipeline") * 0.40 + F.col("emi_due") * F.col("collection_rate") * 0.20
    return base * (F.lit(1.0) + adjustment)


def revenue_forecast(t: Tables, cfg: Config, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Month-end revenue forecast from run rate, pipeline and receivables."""
    c = forecast_components(t, cfg, as_of)
    remaining = F.col("remaining_days")
    return c.select(
        "remaining_days",
        js_int(F.col("run_rate")).alias("run_rate"),
        "rolling_cvr",
        js_int(F.col("pipeline")).alias("pipeline"),
        js_int(F.col("emi_due")).alias("emi_due"),
        "collection_rate",
        "adjustment",
        F.when(F.col("manipulated"), "Manipulation detected").otherwise("CVR stable").alias("adjustment_label"),
        js_int(F.col("forecast")).alias("forecast_eom"),
        js_int(F.col("target")).alias("target"),
        js_int(F.col("revenue")).alias("collected_so_far"),
        js_int(F.col("target") - F.col("forecast")).alias("gap_to_target"),
        F.when(remaining == 0, F.lit(0).cast("bigint"))
        .otherwise(js_int((F.col("target") - F.col("revenue")) / remaining))
        .alias("required_daily"),
        F.lit("High").alias("confidence"),
    )


# ---------------------------------------------------------------------------
# Receivables


def collection_kpis(t: Tables, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Amounts due and collected, collection rate, aged balances, default rate."""
    age = F.datediff(lit_date(as_of), F.col("due_date"))
    bal = F.col("amount_due") - F.col("amount_collected")
    st = F.col("status")
    agg = t.collections.agg(
        F.coalesce(F.sum("amount_due"), F.lit(0)).alias("due"),
        F.coalesce(F.sum("amount_collected"), F.lit(0)).alias("collected"),
        F.coalesce(F.sum(F.when((st == "Overdue") & (age > 7), bal)), F.lit(0)).alias("o7"),
        F.coalesce(F.sum(F.when(st.isin("Overdue", "Defaulted") & (age > 30), bal)), F.lit(0)).alias("o30"),
        count_if(st == "Defaulted").alias("defaulted"),
        F.count(F.lit(1)).alias("rows"),
    )
    return agg.select(
        money("due").alias("total_fees_due"),
        money("collected").alias("total_collected"),
        pct(F.col("collected"), F.col("due")).alias("collection_rate_pct"),
        money("o7").alias("overdue_7days"),
        money("o30").alias("overdue_30days"),
        pct(F.col("defaulted"), F.col("rows")).alias("emi_default_rate_pct"),
    )


def overdue_collections(t: Tables, as_of: dt.date = DEFAULT_AS_OF, n: int = 10) -> DataFrame:
    """The oldest unpaid receivables with the selling rep and balance."""
    c = (
        t.collections.filter(F.col("status").isin("Overdue", "Defaulted", "Partial"))
        .join(t.sale_orders.select("order_id", "bd_id"), "order_id")
        .join(t.bds.select("bd_id", F.col("name").alias("bd_name")), "bd_id")
        .withColumn("days_overdue", F.datediff(lit_date(as_of), F.col("due_date")).cast("int"))
    )
    ranked = top_n_ranked(c, [F.col("days_overdue").desc(), F.col("collection_id")], n)
    return ranked.select(
        "rank",
        "collection_id",
        "bd_id",
        "bd_name",
        money("amount_due").alias("amount_due"),
        money("amount_collected").alias("amount_collected"),
        money(F.col("amount_due") - F.col("amount_collected")).alias("balance"),
        "due_date",
        "status",
        "days_overdue",
    )


# ---------------------------------------------------------------------------
# Funnel and daily calls


def conversion_funnel(t: Tables) -> DataFrame:
    """Five lead stages with counts and step conversion rates."""
    st = F.col("status")
    leads = t.leads.agg(
        F.count(F.lit(1)).alias("c1"),
        count_if(st.isin("Interested", "Proposal", "Converted")).alias("c3"),
        count_if(st.isin("Proposal", "Converted")).alias("c4"),
        count_if(st == "Converted").alias("c5"),
    )
    reached = t.unique_calls.filter(is_connected()).agg(F.count_distinct("lead_id").alias("c2"))
    labels = ["Leads Assigned", "Contacted", "Interested", "Proposal", "Converted"]
    stages = F.array(
        *[
            F.struct(F.lit(i + 1).alias("stage"), F.lit(lbl).alias("label"), F.col(f"c{i + 1}").alias("count"),
                     (F.col(f"c{i}") if i else F.col("c1")).alias("prev"))
            for i, lbl in enumerate(labels)
        ]
    )
    rows = one_row(leads, reached).select(F.inline(stages))
    return rows.select(
        F.col("stage").cast("int"),
        "label",
        F.col("count").cast("bigint"),
        F.when(F.col("stage") == 1, F.lit(100.0)).otherwise(pct(F.col("count"), F.col("prev"))).alias("of_previous"),
    )


def daily_call_report(
    t: Tables, as_of: dt.date = DEFAULT_AS_OF, days: int = 14, bd_id: str | None = None,
    bd_daily_calls: DataFrame | None = None,
) -> DataFrame:
    """Recent rep-day call rows with rep names, talk minutes and a flag for
    days more than half zero-second. Uses the stored rep-day table when given."""
    start = as_of - dt.timedelta(days=days)
    calls = t.unique_calls.filter(F.col("call_timestamp") >= _ts(start))
    if bd_id is not None:
        calls = calls.filter(F.col("bd_id") == bd_id)
    daily = bd_daily_calls if bd_daily_calls is not None else rep_daily_calls(calls)
    daily = daily.filter(F.col("call_date") >= lit_date(start))
    if bd_id is not None:
        daily = daily.filter(F.col("bd_id") == bd_id)
    return daily.join(t.bds.select("bd_id", F.col("name").alias("bd_name")), "bd_id").select(
        "bd_id",
        "bd_name",
        "call_date",
        "total_calls",
        "connected_calls",
        "zero_sec_calls",
        "talktime_seconds",
        js_int(F.col("talktime_seconds") / F.lit(60.0)).alias("talktime_minutes"),
        "unique_leads_called",
        (F.col("zero_sec_calls") > F.col("total_calls") / 2).alias("zero_heavy"),
    )


def daily_call_series(
    t: Tables, as_of: dt.date = DEFAULT_AS_OF, days: int = 14, bd_id: str | None = None
) -> DataFrame:
    """The daily call report as one zero-filled series per rep on the shared
    axis of dates present in the report. The axis is at most days+1 dates
    plus any later dates, so pairing reps with it stays small."""
    rep = daily_call_report(t, as_of, days, bd_id)
    axis = rep.select("call_date").distinct()
    reps = rep.select("bd_id", "bd_name").distinct()
    grid = reps.crossJoin(axis)
    cols = ["total_calls", "connected_calls", "zero_sec_calls"]
    return grid.join(rep.select("bd_id", "call_date", *cols), ["bd_id", "call_date"], "left").select(
        "bd_id", "bd_name", "call_date", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in cols]
    )


# ---------------------------------------------------------------------------
# Lead ageing


def aging_buckets(t: Tables, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Open-lead counts for all five call-age buckets, empty ones included."""
    counts = aged_open_leads(t.leads, as_of).agg(
        *[count_if(F.col("age_bucket") == b).alias(f"n{i}") for i, (b, _) in enumerate(AGE_BUCKETS)],
        *[
            count_if((F.col("age_bucket") == b) & F.col("last_call_date").isNull()).alias(f"v{i}")
            for i, (b, _) in enumerate(AGE_BUCKETS)
        ],
    )
    rows = F.array(
        *[
            F.struct(F.lit(i + 1).alias("position"), F.lit(b).alias("bucket"), F.col(f"n{i}").alias("count"),
                     F.col(f"v{i}").alias("never_called"))
            for i, (b, _) in enumerate(AGE_BUCKETS)
        ]
    )
    return counts.select(F.inline(rows)).select(
        F.col("position").cast("int"), "bucket", F.col("count").cast("bigint"), F.col("never_called").cast("bigint")
    )


def aging_by_rep(t: Tables, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Open-lead counts per rep name and call-age bucket (namesakes merge)."""
    per_rep = (
        aged_open_leads(t.leads, as_of)
        .groupBy(F.col("assigned_bd_id").alias("bd_id"), "age_bucket")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        per_rep.join(t.bds.select("bd_id", F.col("name").alias("bd_name")), "bd_id")
        .groupBy("bd_name", "age_bucket")
        .agg(F.sum("n").cast("bigint").alias("n"))
    )


def aging_detail(
    t: Tables,
    as_of: dt.date = DEFAULT_AS_OF,
    bucket: str | None = None,
    bd_id: str | None = None,
    daywise: bool = False,
    n: int = 200,
) -> DataFrame:
    """Drill-down of open leads for a bucket and/or a rep, optionally with
    the day map decoded into 15 dated flags (newest first)."""
    aging = lead_aging(t.leads, t.unique_calls, as_of)
    if bucket is None and bd_id is None:
        aging = aging.limit(0)
    if bucket is not None:
        aging = aging.filter(F.col("age_bucket") == bucket)
    if bd_id is not None:
        aging = aging.filter(F.col("assigned_bd_id") == bd_id)
    rows = aging.join(t.leads.select("lead_id", F.col("name").alias("lead_name")), "lead_id").join(
        t.bds.select(F.col("bd_id").alias("assigned_bd_id"), F.col("name").alias("bd_name")), "assigned_bd_id"
    )
    top = rows.orderBy("lead_id").limit(n)
    pairs = F.transform(
        F.sequence(F.lit(0), F.lit(14)),
        lambda i: F.struct(
            F.date_sub(lit_date(as_of), i).alias("date"),
            (F.substring(F.col("daywise_flags"), i + 1, 1) == "1").alias("uncalled"),
        ),
    )
    empty = F.lit(None).cast("array<struct<date:date,uncalled:boolean>>")
    return top.select(
        "lead_id",
        "lead_name",
        "bd_name",
        "last_call_date",
        "days_since_last_call",
        "age_bucket",
        "daywise_flags",
        (pairs if daywise else empty).alias("daywise"),
    )


# ---------------------------------------------------------------------------
# Briefing


def kpi_snapshot(t: Tables, cfg: Config) -> DataFrame:
    """One-row briefing: revenue, target, lead coverage, overdue follow-ups."""
    orders = t.sale_orders.agg(
        F.coalesce(F.sum("gross_amount"), F.lit(0)).alias("gross"),
        F.coalesce(F.sum(F.when(confirmed(), F.col("net_amount"))), F.lit(0)).alias("net"),
        count_if(confirmed()).alias("sales"),
    )
    leads = with_contacted_flag(t.leads.select("lead_id"), t.unique_calls).agg(
        F.count(F.lit(1)).alias("assigned"), count_if(F.col("contacted")).alias("contacted")
    )
    fus = t.followups.agg(count_if(F.col("status") == "Missed").alias("missed"))
    target = F.lit(cfg.revenue_target_mtd)
    return one_row(orders, leads, fus).select(
        money("gross").alias("gross_revenue"),
        money("net").alias("net_revenue"),
        F.col("sales").alias("sales_count"),
        target.alias("target"),
        pct(money("net"), target).alias("pct_of_target"),
        F.col("assigned").alias("leads_assigned"),
        F.col("contacted").alias("leads_contacted"),
        (F.col("assigned") - F.col("contacted")).alias("uncontacted"),
        F.col("missed").alias("overdue_followups"),
    )


__all__ = [
    "aging_buckets", "aging_by_rep", "aging_detail", "collection_kpis", "conversion_funnel",
    "daily_call_report", "daily_call_series", "exec_summary", "followup_kpis", "kpi_snapshot",
    "leakage_by_rep", "leakage_summary", "manipulation_scores", "overdue_collections",
    "overdue_followups", "rep_monthly_conversion", "rep_scorecard", "revenue_forecast",
    "revenue_trend", "source_roi", "team_scorecard", "top_reps", "zero_second_flags",
    "connected_leads", "is_zero_second",
]
