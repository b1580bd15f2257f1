"""Approximate aggregates for dashboards at scale.

Distinct counts use mergeable HLL sketches (exact for small groups, where
the sketch still holds the individual hashes); quantiles use Spark's
percentile approximation, which returns actual values of the group with a
bounded rank error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telesight.functions.exprs import is_connected

# log2 of the sketch size: relative standard error about 1.6%.
HLL_LG_K = 12
# Rank accuracy of the quantile summaries: rank error at most n / 10000.
QUANTILE_ACCURACY = 10000


def rep_day_lead_sketches(unique_calls: DataFrame) -> DataFrame:
    """Per rep and day: exact call count and a sketch of the distinct leads.

    Sketches merge, so weekly or monthly distinct counts can be rolled up
    from these rows without rescanning calls.
    """
    return (
        unique_calls.filter(F.col("bd_id").isNotNull())
        .groupBy("bd_id", F.to_date("call_timestamp").alias("call_date"))
        .agg(
            F.count(F.lit(1)).alias("total_calls"),
            F.hll_sketch_agg("lead_id", HLL_LG_K).alias("lead_sketch"),
        )
    )


def approx_leads_per_rep_day(unique_calls: DataFrame) -> DataFrame:
    s = rep_day_lead_sketches(unique_calls)
    return s.select(
        "bd_id",
        "call_date",
        "total_calls",
        F.hll_sketch_estimate("lead_sketch").cast("bigint").alias("approx_unique_leads"),
    )


def approx_call_duration_quantiles(unique_calls: DataFrame) -> DataFrame:
    """Per rep: connected calls and approximate median and 90th percentile
    of their length in seconds."""
    q = F.percentile_approx("duration_seconds", [0.5, 0.9], QUANTILE_ACCURACY)
    return (
        unique_calls.filter(is_connected() & F.col("bd_id").isNotNull())
        .groupBy("bd_id")
        .agg(F.count(F.lit(1)).alias("connected_calls"), q.alias("q"))
        .select(
            "bd_id",
            F.col("connected_calls").cast("bigint"),
            F.col("q")[0].cast("int").alias("p50_sec"),
            F.col("q")[1].cast("int").alias("p90_sec"),
        )
    )


def rep_weekly_reach(unique_calls: DataFrame) -> DataFrame:
    """Per rep and Monday week: calls and approximate distinct leads, rolled
    up by merging the rep-day sketches rather than rescanning calls."""
    days = rep_day_lead_sketches(unique_calls)
    week = F.date_sub("call_date", (F.dayofweek("call_date") + 5) % 7)
    return (
        days.groupBy("bd_id", week.alias("week_start"))
        .agg(F.sum("total_calls").alias("total_calls"), F.hll_union_agg("lead_sketch").alias("s"))
        .select(
            "bd_id", "week_start", F.col("total_calls").cast("bigint"),
            F.hll_sketch_estimate("s").cast("bigint").alias("approx_unique_leads"),
        )
    )
