"""Time-range operators over the call log, without pair joins.

Both operators look a bounded time span around each event. Rows are keyed
by (entity, time bucket) where a bucket is as wide as the span, and each
call is also copied into the neighbouring buckets it can affect as context.
Every window partition then holds a few hours of one entity's activity, so
an entity with a third of all calls is split across many tasks, and no pair
of rows is ever materialised: counts and nearest matches come from sorted
window frames.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telesight.functions.exprs import is_connected

_EPOCH = dt.datetime(1970, 1, 1)
HOUR_US = 3_600_000_000


def micros(ts: str | F.Column) -> F.Column:
    """Microseconds since 1970 of a zone-less timestamp (independent of the session zone)."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_diff("MICROSECOND", F.lit(_EPOCH).cast("timestamp_ntz"), c)


def rapid_dial_bursts(unique_calls: DataFrame, min_calls: int = 5, span_seconds: int = 3600) -> DataFrame:
    """Calls where one rep dialled the same lead at least ``min_calls`` times
    in the trailing ``span_seconds`` (the call itself and ties included).

    A call's trailing span lies in its own bucket or the one before, so each
    call is counted in its own bucket and copied as context into the next.
    """
    span = span_seconds * 1_000_000
    c = unique_calls.filter(F.col("bd_id").isNotNull() & F.col("lead_id").isNotNull()).select(
        "call_id", "bd_id", "lead_id", "call_timestamp", micros("call_timestamp").alias("_t")
    )
    c = c.withColumn("_b", F.floor(F.col("_t") / F.lit(span)).cast("bigint"))
    own = c.withColumn("_target", F.lit(True))
    ctx = c.withColumn("_b", F.col("_b") + 1).withColumn("_target", F.lit(False))
    w = Window.partitionBy("bd_id", "lead_id", "_b").orderBy("_t").rangeBetween(-span, 0)
    counted = own.unionByName(ctx).withColumn("window_calls", F.count(F.lit(1)).over(w))
    return counted.filter(F.col("_target") & (F.col("window_calls") >= min_calls)).select(
        "call_id", "bd_id", "lead_id", "call_timestamp", F.col("window_calls").cast("bigint")
    )


def match_followups(
    followups: DataFrame,
    unique_calls: DataFrame,
    as_of_ts: dt.datetime,
    span_hours: int = 4,
) -> DataFrame:
    """Each follow-up matched to the nearest connected call to its lead
    within ``span_hours`` (the earlier on equal distance, then the smaller
    call id), with the signed gap in hours and a derived status: Done when
    matched, Missed once the span after the schedule has passed, else Pending.
    """
    span = span_hours * HOUR_US
    bucket = lambda t: F.floor(t / F.lit(span)).cast("bigint")
    near_buckets = lambda b: F.explode(F.array(b - 1, b, b + 1)).alias("_b")
    fu = followups.select("followup_id", "lead_id", "scheduled_date")
    at = micros("scheduled_date")
    f = fu.filter(F.col("lead_id").isNotNull()).select("*", at.alias("_t"), F.lit(1).alias("_kind"), bucket(at).alias("_b"))
    calls = unique_calls.filter(is_connected() & F.col("lead_id").isNotNull()).select(
        "lead_id", "call_id", "call_timestamp", micros("call_timestamp").alias("_t"), F.lit(0).alias("_kind")
    )
    # Only calls to a lead around the time of its follow-ups are copied to the
    # buckets before and after their own.
    asked = f.select("lead_id", near_buckets(F.col("_b"))).distinct()
    cb = calls.withColumn("_b", bucket(F.col("_t"))).join(asked, ["lead_id", "_b"], "left_semi")
    cb = cb.withColumnRenamed("_b", "_own").select("*", near_buckets(F.col("_own"))).drop("_own")
    rows = f.unionByName(cb, allowMissingColumns=True)
    call = F.when(F.col("_kind") == 0, F.struct(F.col("_t").alias("t"), "call_id", "call_timestamp"))
    keys = ["lead_id", "_b"]
    before = (
        Window.partitionBy(*keys)
        .orderBy("_t", "_kind", F.col("call_id").desc())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    after = (
        Window.partitionBy(*keys)
        .orderBy("_t", "_kind", F.col("call_id").asc())
        .rowsBetween(Window.currentRow, Window.unboundedFollowing)
    )
    near = (
        rows.withColumn("_prev", F.last(call, ignorenulls=True).over(before))
        .withColumn("_next", F.first(call, ignorenulls=True).over(after))
        .filter(F.col("_kind") == 1)
    )
    d_prev = F.col("_t") - F.col("_prev.t")
    d_next = F.col("_next.t") - F.col("_t")
    prev_ok = F.col("_prev").isNotNull() & (d_prev <= span)
    next_ok = F.col("_next").isNotNull() & (d_next <= span)
    pick = F.when(prev_ok & (~next_ok | (d_prev <= d_next)), F.col("_prev")).when(next_ok, F.col("_next"))
    out = near.select(*fu.columns, pick.alias("_m")).unionByName(fu.filter("lead_id is null"), allowMissingColumns=True)
    gap = (F.col("_m.t") - micros("scheduled_date")) / F.lit(float(HOUR_US))
    deadline = F.timestamp_add("HOUR", F.lit(span_hours), F.col("scheduled_date"))
    status = (
        F.when(F.col("_m").isNotNull(), "Done")
        .when(deadline < F.lit(as_of_ts).cast("timestamp_ntz"), "Missed")
        .otherwise("Pending")
    )
    return out.select(
        "followup_id",
        "lead_id",
        "scheduled_date",
        F.col("_m.call_id").alias("matched_call_id"),
        F.col("_m.call_timestamp").alias("matched_call_time"),
        gap.cast("double").alias("gap_hours"),
        status.alias("derived_status"),
    )
