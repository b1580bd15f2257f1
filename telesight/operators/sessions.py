"""Calling sessions: calls of a rep without a long break between them.

Calls are joined in steps, first those of an hour, then the sessions found there
over a day, then over all days. A later step only meets sessions, so a dialler
that places a tenth of all calls is spread over as many tasks as hours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telesight.functions.exprs import count_if, is_connected

GAP_MINUTES = 30
_SUMS = ["calls", "connected_calls", "call_seconds"]


def joined(sessions: DataFrame, gap_minutes: int = GAP_MINUTES, unit: str | None = None) -> DataFrame:
    """Sessions put together where one starts at most the gap after the latest
    end before it, among those of a rep that start in the same ``unit`` of time."""
    # The time comes first, as Spark sorts numbers much faster than texts that begin alike.
    keys = ["_unit", "bd_id"] if unit else ["bd_id"]
    rows = sessions.withColumn("_unit", F.date_trunc(unit, "session_start")) if unit else sessions
    order = Window.partitionBy(*keys).orderBy("session_start")
    ended = F.max("session_end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    new = F.col("session_start") > F.col("_ended") + F.expr(f"interval {int(gap_minutes)} minutes")
    rows = rows.withColumn("_ended", ended).withColumn("_number", F.count_if(new).over(order.rowsBetween(Window.unboundedPreceding, 0)))
    found = rows.groupBy(*keys, "_number").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"), *[F.sum(c).alias(c) for c in _SUMS],
    )
    return found.select("bd_id", "session_start", "session_end", *_SUMS)


def day_sessions(unique_calls: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """The sessions that the calls of each day make on their own."""
    seconds = F.greatest(F.coalesce("duration_seconds", F.lit(0)), F.lit(0))
    calls = unique_calls.filter(F.col("bd_id").isNotNull()).groupBy("bd_id", F.col("call_timestamp").alias("session_start")).agg(
        F.timestamp_add("SECOND", F.max(seconds), F.col("call_timestamp")).alias("session_end"), F.count(F.lit(1)).alias("calls"),
        count_if(is_connected()).alias("connected_calls"), F.sum(seconds).cast("bigint").alias("call_seconds"),
    )
    return joined(joined(calls, gap_minutes, "hour"), gap_minutes, "day")


def calling_sessions(unique_calls: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """Each rep's sessions with start, end, calls and seconds on the phone. A call
    lasts its duration, null or negative ones none, and sessions may pass midnight."""
    return joined(day_sessions(unique_calls, gap_minutes), gap_minutes)
