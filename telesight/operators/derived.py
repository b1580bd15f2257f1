"""The two derived tables: rep-day call counts and open-lead ageing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telesight.functions.constants import AGE_BUCKETS, DAYWISE_DAYS
from telesight.functions.exprs import count_if, is_connected, is_open_status, is_zero_second, lit_date


def rep_daily_calls(unique_calls: DataFrame) -> DataFrame:
    """Per rep and calendar day: total, connected and zero-second calls, talk
    seconds of all calls (null as 0) and distinct leads called.

    Calls without a rep are left out: they cannot key a rep-day row.
    """
    return (
        unique_calls.filter(F.col("bd_id").isNotNull())
        .groupBy("bd_id", F.to_date("call_timestamp").alias("call_date"))
        .agg(
            F.count(F.lit(1)).alias("total_calls"),
            count_if(is_connected()).alias("connected_calls"),
            count_if(is_zero_second()).alias("zero_sec_calls"),
            F.coalesce(F.sum("duration_seconds"), F.lit(0)).cast("bigint").alias("talktime_seconds"),
            F.count_distinct("lead_id").alias("unique_leads_called"),
        )
    )


def age_bucket(days: F.Column) -> F.Column:
    """Bucket label for days since the last call; never called is the oldest."""
    expr = None
    for label, upper in AGE_BUCKETS:
        if upper is None:
            expr = expr.otherwise(F.lit(label))
        else:
            cond = days.isNotNull() & (days <= upper)
            expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def aged_open_leads(leads: DataFrame, as_of: dt.date) -> DataFrame:
    """Open leads with days since their CRM last-call date and the age bucket.

    Needs only the leads table; ``lead_aging`` adds the day map from calls.
    """
    days = F.datediff(lit_date(as_of), F.to_date("last_call_date"))
    return (
        leads.filter(is_open_status())
        .select("lead_id", "assigned_bd_id", "last_call_date")
        .withColumn("days_since_last_call", days.cast("int"))
        .withColumn("age_bucket", age_bucket(F.col("days_since_last_call")))
    )


def connected_day_mask(unique_calls: DataFrame, as_of: dt.date) -> DataFrame:
    """Per lead: bit i set when a connected call fell on as_of - i (i < 15).

    Calls are cut to the 15 days before the shuffle (pushed to the scan), and
    the mask is a bitwise OR, which aggregates partially on the map side.
    """
    start = as_of - dt.timedelta(days=DAYWISE_DAYS - 1)
    end = as_of + dt.timedelta(days=1)
    return day_mask(
        unique_calls.filter(
            (F.col("call_timestamp") >= F.lit(dt.datetime.combine(start, dt.time())).cast("timestamp_ntz"))
            & (F.col("call_timestamp") < F.lit(dt.datetime.combine(end, dt.time())).cast("timestamp_ntz"))
            & is_connected()
            & F.col("lead_id").isNotNull()
        ).select("lead_id", F.to_date("call_timestamp").alias("day")),
        as_of,
    )


def day_mask(contacts: DataFrame, as_of: dt.date) -> DataFrame:
    """Per lead: the days (lead_id, day) of the last 15 as bits, 0 for as_of."""
    offset = F.datediff(lit_date(as_of), "day")
    bit = F.call_function("shiftleft", F.lit(1), offset.cast("int"))
    return contacts.groupBy("lead_id").agg(F.bit_or(bit).alias("mask"))


def flags_from_mask(mask: F.Column) -> F.Column:
    """15 characters, '0' where the mask bit is set (contacted), else '1'."""
    m = F.coalesce(mask, F.lit(0))
    chars = F.transform(
        F.sequence(F.lit(0), F.lit(DAYWISE_DAYS - 1)),
        lambda i: F.when(F.call_function("shiftright", m, i).bitwiseAND(F.lit(1)) == 1, F.lit("0")).otherwise(F.lit("1")),
    )
    return F.array_join(chars, "")


def lead_aging(leads: DataFrame, unique_calls: DataFrame, as_of: dt.date) -> DataFrame:
    """Per open lead: days since its last call, its age bucket and a 15-day
    map of days without a connected call (character 0 is as_of)."""
    return aging_rows(leads, connected_day_mask(unique_calls, as_of), as_of)


def aging_rows(leads: DataFrame, mask: DataFrame, as_of: dt.date) -> DataFrame:
    """The ageing table from leads and the day masks of their contacts."""
    return (
        aged_open_leads(leads, as_of)
        .join(mask, "lead_id", "left")
        .select(
            "lead_id",
            "assigned_bd_id",
            "last_call_date",
            "days_since_last_call",
            "age_bucket",
            flags_from_mask(F.col("mask")).alias("daywise_flags"),
        )
    )
