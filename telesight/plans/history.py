"""Reports for every day of a period, from daily snapshots.

Each gives for a day what the report of that day would have shown, and no
later row changes it. Calls, records and orders are summed to changes per day
before anything is spread over days, so the period costs as many rows as it has
days for a rep or a sale date, not for a lead.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telesight.functions.constants import DEFAULT_AS_OF
from telesight.functions.exprs import is_connected, is_open_status, is_zero_second, js_int, lit_date, money, ratio_or_null
from telesight.operators.versions import changes, days_between, held_within, levels, standing, with_validity
from telesight.plans.reports import confirmed, forecast_terms, scorecard_rows
from telesight.sources.settings import Config
from telesight.sources.tables import Tables

FROM_DAY = dt.date(2026, 5, 1)


def _calls_until(calls: DataFrame, last: dt.date) -> DataFrame:
    """One row per call up to a day, with its ``day``."""
    calls = calls.select("call_id", "bd_id", "lead_id", "call_timestamp", "duration_seconds").distinct()
    return calls.withColumn("day", F.to_date("call_timestamp")).where(F.col("day") <= lit_date(last))


def _in_own_month(spans: DataFrame, date: str) -> DataFrame:
    """Spans cut to the month that holds ``date``, as ``month``."""
    month = F.trunc(date, "month")
    return held_within(spans.where(F.col(date).isNotNull()).withColumn("month", month), month, F.add_months(month, 1))


def monthly_buyers(leads: DataFrame, orders: DataFrame) -> DataFrame:
    """Changes in each rep's number of leads that were assigned in a month and
    have a confirmed order dated in it, from spans of both.

    Per lead and month, one pass over the days on which its rep or its orders
    change tells from when to when it counts, and for whom.
    """
    key = {"lead_id": F.col("lead_id"), "month": F.col("month")}
    leads = _in_own_month(leads, "assigned_date")
    orders = _in_own_month(orders.where(confirmed() & F.col("lead_id").isNotNull()), "sale_date")
    held = changes(leads, key | {"bd_id": F.col("assigned_bd_id")}, {"held": F.lit(1)})
    both = held.unionByName(changes(orders, key, {"orders": F.lit(1)}), allowMissingColumns=True)
    # A day on which one rep's span ends and another's begins belongs to the latter.
    rep = F.max_by(F.struct(F.when(F.col("held") > 0, F.col("bd_id")).alias("bd_id")), "held")
    days = both.groupBy("lead_id", "month", "day").agg(rep.alias("rep"), F.coalesce(F.sum("orders"), F.lit(0)).alias("orders"))
    upto = Window.partitionBy("lead_id", "month").orderBy("day")
    spans = days.select(
        F.last("rep", ignorenulls=True).over(upto)["bd_id"].alias("bd_id"), F.sum("orders").over(upto).alias("orders"),
        F.col("day").alias("valid_from"), F.lead("day").over(upto).alias("valid_to"),
    )
    return changes(spans.where("orders > 0 and bd_id is not null"), {"bd_id": F.col("bd_id")}, {"monthly_converted": F.lit(1)})


def rep_scorecard_history(
    t: Tables, lead_snapshots: DataFrame, order_snapshots: DataFrame, followup_snapshots: DataFrame,
    from_day: dt.date = FROM_DAY, to_day: dt.date = DEFAULT_AS_OF,
) -> DataFrame:
    """The scorecard of every active rep as it stood on each day of a period."""
    leads = with_validity(lead_snapshots, "lead_id")
    orders = with_validity(order_snapshots, "order_id")
    calls = _calls_until(t.calls, to_day).where("bd_id is not null")
    contacts = calls.where(is_connected() & F.col("lead_id").isNotNull()).groupBy("bd_id", "lead_id").agg(F.min("day").alias("day"))
    holder, seller = {"bd_id": F.col("assigned_bd_id")}, {"bd_id": F.col("bd_id")}
    parts = [
        calls.select(
            "bd_id", "day", F.lit(1).alias("total_calls"), is_connected().cast("int").alias("connected_calls"), is_zero_second().cast("int").alias("zero_sec_calls"),
            F.col("duration_seconds").alias("talktime_seconds"), (F.hour("call_timestamp") == 23).cast("int").alias("late_calls"),
        ),
        contacts.select("bd_id", "day", F.lit(1).alias("contacted")),
        changes(leads, holder, {"assigned": F.lit(1)}),
        changes(_in_own_month(leads, "assigned_date"), holder, {"monthly_leads": F.lit(1)}),
        monthly_buyers(leads, orders),
        changes(orders.where(confirmed()), seller, {"sales": F.lit(1), "revenue": F.col("net_amount")}),
        changes(with_validity(followup_snapshots, "followup_id"), seller, {"fu_total": F.lit(1), "fu_done": (F.col("status") == "Done").cast("int")}),
    ]
    measures = [c for p in parts for c in p.columns if c not in ("bd_id", "day")]
    reps = t.bds.where("status = 'Active'").select("bd_id", "name", "team_leader_id")
    days = reps.crossJoin(F.broadcast(days_between(reps.sparkSession, from_day, to_day)))  # the rows of the result
    parts = [p.where((F.col("day") <= lit_date(to_day)) & F.col("bd_id").isNotNull()) for p in parts]
    return scorecard_rows(levels(parts, days, ["bd_id"], measures, from_day), t.team_leaders, "day")


def _last_sale_days(orders: DataFrame, from_day: dt.date, as_of: dt.date, n: int = 7) -> DataFrame:
    """Per day: mean revenue of the ``n`` latest sale dates with confirmed orders,
    and the orders of the last 30 days, both as the orders stood that day."""
    sold = changes(orders.where(confirmed()), {"sold_on": F.to_date("sale_date")}, {"orders": F.lit(1), "revenue": F.col("net_amount")})
    sold = sold.where(F.col("day") <= lit_date(as_of)).groupBy("sold_on", F.greatest("day", lit_date(from_day)).alias("day"))
    sold = sold.agg(F.sum("orders").alias("orders"), F.sum("revenue").alias("revenue"))
    upto = Window.partitionBy("sold_on").orderBy("day")
    until = F.coalesce(F.date_sub(F.lead("day").over(upto), 1), lit_date(as_of))
    sold = sold.select("sold_on", "day", until.alias("until"), *[F.sum(c).over(upto).alias(c) for c in ("orders", "revenue")])
    sold = sold.where("orders > 0").withColumn("day", F.explode(F.sequence("day", "until")))
    place = F.row_number().over(Window.partitionBy("day").orderBy(F.col("sold_on").desc()))
    return sold.withColumn("place", place).groupBy("day").agg(
        F.avg(F.when(F.col("place") <= n, money("revenue"))).alias("avg_daily"),
        F.sum(F.when(F.col("sold_on") >= F.date_sub("day", 30), F.col("orders"))).alias("recent_sales"),
    )


def forecast_backtest(
    t: Tables, cfg: Config, lead_snapshots: DataFrame, order_snapshots: DataFrame, collection_snapshots: DataFrame,
    from_day: dt.date = FROM_DAY, as_of: dt.date = DEFAULT_AS_OF,
) -> DataFrame:
    """The month-end forecast of every day of a period, beside the revenue that
    its month has brought by ``as_of`` (null until the month is over)."""
    leads = with_validity(lead_snapshots, "lead_id")
    orders = with_validity(order_snapshots, "order_id")
    unpaid = F.when(F.col("status").isin("Overdue", "Partial"), F.col("amount_due") - F.col("amount_collected"))

    # A rep counts as manipulating from one of its calling days to the next.
    calls = _calls_until(t.calls, as_of).groupBy("bd_id", F.greatest("day", lit_date(from_day)).alias("day"))
    calls = calls.agg(F.count_if(is_zero_second()).alias("z"), F.count(F.lit(1)).alias("n"))
    upto = Window.partitionBy("bd_id").orderBy("day")
    flagged = calls.select(
        (F.sum("z").over(upto) * 10 > F.sum("n").over(upto) * 6).alias("flagged"), F.col("day").alias("valid_from"), F.lead("day").over(upto).alias("valid_to")
    )
    parts = [
        changes(leads.where(is_open_status()), {}, {"open_leads": F.lit(1)}),
        changes(leads.where("assigned_date is not null").withColumn("valid_to", F.least("valid_to", F.date_add(F.to_date("assigned_date"), 31))), {}, {"recent_leads": F.lit(1)}),
        changes(with_validity(collection_snapshots, "collection_id"), {}, {"emi_due": unpaid}),
        changes(flagged.where("flagged"), {}, {"flagged_groups": F.lit(1)}),
    ]
    days = days_between(t.leads.sparkSession, from_day, as_of)
    parts = [p.where(F.col("day") <= lit_date(as_of)) for p in parts]
    rows = levels(parts, days, [], ["open_leads", "recent_leads", "emi_due", "flagged_groups"], from_day)
    rows = rows.join(_last_sale_days(orders, from_day, as_of), "day", "left").fillna(0, ["avg_daily", "recent_sales"])
    rows = rows.withColumn("remaining_days", F.day(F.last_day("day")) - F.day("day"))

    final = standing(orders.where(confirmed()), as_of).groupBy(F.trunc("sale_date", "month").alias("month")).agg(money(F.sum("net_amount")).alias("revenue"))
    over = F.last_day("day") <= lit_date(as_of)
    rows = forecast_terms(rows, cfg).withColumn("month", F.trunc("day", "month")).join(final, "month", "left")
    rows = rows.select("day", js_int(F.col("forecast")).alias("forecast_eom"), F.when(over, F.coalesce("revenue", F.lit(0.0))).alias("actual"))
    return rows.withColumn("error", ratio_or_null(F.col("forecast_eom") - F.col("actual"), F.col("actual")))
