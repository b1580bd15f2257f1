"""Shared per-rep and per-lead aggregates.

Reports never join one fact table to another row by row (joining calls to
orders would multiply revenue). Each fact is aggregated to the grain of the
report first, with map-side partial aggregation, and only those small
aggregates are joined. A rep that places a third of all calls therefore
costs one partial row per task, not a hot shuffle partition.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telesight.functions.exprs import count_if, is_connected, is_zero_second


def rep_call_facts(unique_calls: DataFrame) -> DataFrame:
    """Per calls.bd_id (null kept as its own group): call counts, talk time,
    calls in hour 23, and distinct leads the rep connected with."""
    c = unique_calls
    return c.groupBy("bd_id").agg(
        F.count(F.lit(1)).alias("total_calls"),
        count_if(is_connected()).alias("connected_calls"),
        count_if(is_zero_second()).alias("zero_sec_calls"),
        F.coalesce(F.sum("duration_seconds"), F.lit(0)).cast("bigint").alias("talktime_seconds"),
        F.coalesce(F.sum(F.when(is_connected(), F.col("duration_seconds"))), F.lit(0))
        .cast("bigint")
        .alias("connected_seconds"),
        count_if(F.hour("call_timestamp") == 23).alias("late_calls"),
        F.count_distinct(F.when(is_connected(), F.col("lead_id"))).alias("contacted"),
    )


def rep_sales_facts(sale_orders: DataFrame) -> DataFrame:
    """Per selling rep: confirmed orders and their exact net sum."""
    return (
        sale_orders.filter(F.col("status") == "Confirmed")
        .groupBy("bd_id")
        .agg(F.count(F.lit(1)).alias("sales"), F.sum("net_amount").alias("revenue"))
    )


def rep_followup_facts(followups: DataFrame) -> DataFrame:
    """Per follow-up rep: all, Done and Missed follow-ups, and gap statistics."""
    return followups.groupBy("bd_id").agg(
        F.count(F.lit(1)).alias("fu_total"),
        count_if(F.col("status") == "Done").alias("fu_done"),
        count_if(F.col("status") == "Missed").alias("fu_missed"),
        F.avg(F.col("gap_hours").cast("double")).alias("fu_mean_gap"),
    )


def rep_lead_facts(leads: DataFrame) -> DataFrame:
    """Per assigned rep: number of assigned leads."""
    return (
        leads.groupBy(F.col("assigned_bd_id").alias("bd_id"))
        .agg(F.count(F.lit(1)).alias("assigned"))
    )


def connected_leads(unique_calls: DataFrame) -> DataFrame:
    """Distinct lead ids with at least one connected call (any rep)."""
    return unique_calls.filter(is_connected() & F.col("lead_id").isNotNull()).select("lead_id").distinct()


def with_contacted_flag(leads: DataFrame, unique_calls: DataFrame, name: str = "contacted") -> DataFrame:
    """Leads plus a boolean: does the lead have a connected call."""
    flags = connected_leads(unique_calls).withColumn(name, F.lit(True))
    return leads.join(flags, "lead_id", "left").withColumn(name, F.coalesce(F.col(name), F.lit(False)))


def lead_call_facts(unique_calls: DataFrame) -> DataFrame:
    """Per lead: calls, connected calls, first and last call time."""
    return (
        unique_calls.filter(F.col("lead_id").isNotNull())
        .groupBy("lead_id")
        .agg(
            F.count(F.lit(1)).alias("n_calls"),
            count_if(is_connected()).alias("n_connected"),
            F.min("call_timestamp").alias("first_call"),
            F.max("call_timestamp").alias("last_call"),
        )
    )


def lead_sale_facts(sale_orders: DataFrame) -> DataFrame:
    """Per lead: confirmed orders, earliest confirmed sale and their exact net sum."""
    return (
        sale_orders.filter((F.col("status") == "Confirmed") & F.col("lead_id").isNotNull())
        .groupBy("lead_id")
        .agg(
            F.count(F.lit(1)).alias("confirmed_orders"),
            F.min("sale_date").alias("first_sale"),
            F.sum("net_amount").alias("confirmed_net"),
        )
    )


def month_bounds(as_of: dt.date) -> tuple[dt.date, dt.date]:
    """First day of as_of's month and of the next month."""
    start = as_of.replace(day=1)
    nxt = (start + dt.timedelta(days=32)).replace(day=1)
    return start, nxt
