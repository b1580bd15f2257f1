"""Constraint audit of the stored tables, and the full dashboard snapshot.

Parquet enforces no keys, required columns, references or lengths, so the
audit reports their violations instead: one aggregate pass per table for
keys, nulls and lengths, and one anti join per reference.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telesight.functions.constants import DEFAULT_AS_OF
from telesight.functions.exprs import count_if
from telesight.plans import insights as X
from telesight.plans import reports as R
from telesight.sources.exports import REQUIRED
from telesight.sources.settings import Config
from telesight.sources.store import SnapshotStore, materialize
from telesight.sources.tables import Tables

AUDITED = ("team_leaders", "bds", "campaigns", "leads", "calls", "sale_orders", "followups", "collections")

# References: (table, column, parent table, parent key).
REFERENCES = [
    ("leads", "assigned_bd_id", "bds", "bd_id"),
    ("calls", "bd_id", "bds", "bd_id"),
    ("sale_orders", "bd_id", "bds", "bd_id"),
    ("followups", "bd_id", "bds", "bd_id"),
    ("calls", "lead_id", "leads", "lead_id"),
    ("sale_orders", "lead_id", "leads", "lead_id"),
    ("followups", "lead_id", "leads", "lead_id"),
    ("leads", "campaign_id", "campaigns", "campaign_id"),
    ("collections", "order_id", "sale_orders", "order_id"),
]

# Declared text lengths in characters, per table and column.
MAX_LENGTHS = {
    "team_leaders": {"tl_id": 50, "name": 100},
    "bds": {"bd_id": 50, "name": 100, "team_leader_id": 50, "team_id": 50, "status": 20},
    "campaigns": {"campaign_id": 50, "name": 100, "source": 50},
    "leads": {
        "lead_id": 50, "phone_normalized": 15, "crm_id": 50, "email": 100, "name": 100, "source": 50,
        "campaign_id": 50, "state": 50, "category": 50, "assigned_bd_id": 50, "status": 20, "temperature": 10,
    },
    "calls": {"call_id": 50, "lead_id": 50, "bd_id": 50, "outcome": 50},
    "sale_orders": {
        "order_id": 50, "lead_id": 50, "bd_id": 50, "course_id": 50, "payment_type": 20, "status": 20,
    },
    "followups": {"followup_id": 50, "lead_id": 50, "bd_id": 50, "status": 20},
    "collections": {"collection_id": 50, "order_id": 50, "status": 20},
}


def _table_checks(name: str, df: DataFrame) -> DataFrame:
    """Key, null and length violations of one table in one aggregate pass."""
    key = df.columns[0]
    checks = [("duplicate_key", key, F.count(F.lit(1)) - F.count_distinct(key))]
    checks += [("not_null", c, count_if(F.col(c).isNull())) for c in REQUIRED.get(name, [])]
    checks += [("too_long", c, count_if(F.length(c) > n)) for c, n in MAX_LENGTHS.get(name, {}).items()]
    agg = df.agg(*[v.cast("bigint").alias(f"v{i}") for i, (_, _, v) in enumerate(checks)])
    rows = F.array(
        *[
            F.struct(F.lit(rule).alias("rule"), F.lit(col).alias("column_name"), F.col(f"v{i}").alias("violations"))
            for i, (rule, col, _) in enumerate(checks)
        ]
    )
    return agg.select(F.lit(name).alias("table_name"), F.inline(rows))


def _orphans(t: Tables, table: str, col: str, parent: str, key: str) -> DataFrame:
    child = getattr(t, table).filter(F.col(col).isNotNull()).select(F.col(col).alias("_k"))
    keys = getattr(t, parent).select(F.col(key).alias("_k")).distinct()
    return child.join(keys, "_k", "left_anti").agg(F.count(F.lit(1)).cast("bigint").alias("violations")).select(
        F.lit(table).alias("table_name"), F.lit("orphan").alias("rule"), F.lit(col).alias("column_name"), "violations"
    )


def audit_constraints(t: Tables) -> DataFrame:
    """Violations per table, rule and column (only those above zero).
    Repeated rows each count."""
    frames = [_table_checks(n, getattr(t, n)) for n in AUDITED]
    frames += [_orphans(t, *r) for r in REFERENCES]
    out = reduce(lambda a, b: a.unionByName(b), frames)
    return out.filter(F.col("violations") > 0)


def dashboard_reports(t: Tables, cfg: Config, as_of: dt.date = DEFAULT_AS_OF) -> dict[str, DataFrame]:
    """Every dashboard report for a reporting date, by name."""
    return {
        "exec_summary": R.exec_summary(t, cfg, as_of),
        "revenue_trend": R.revenue_trend(t, cfg),
        "rep_scorecard": R.rep_scorecard(t, as_of),
        "source_roi": R.source_roi(t),
        "followup_kpis": R.followup_kpis(t, as_of),
        "overdue_followups": R.overdue_followups(t),
        "leakage_summary": R.leakage_summary(t, as_of),
        "leakage_by_rep": R.leakage_by_rep(t, as_of),
        "revenue_forecast": R.revenue_forecast(t, cfg, as_of),
        "manipulation_scores": R.manipulation_scores(t),
        "collection_kpis": R.collection_kpis(t, as_of),
        "overdue_collections": R.overdue_collections(t, as_of),
        "conversion_funnel": R.conversion_funnel(t),
        "daily_call_report": R.daily_call_report(t, as_of),
        "daily_call_series": R.daily_call_series(t, as_of),
        "aging_buckets": R.aging_buckets(t, as_of),
        "aging_by_rep": R.aging_by_rep(t, as_of),
        "team_scorecard": R.team_scorecard(t),
        "kpi_snapshot": R.kpi_snapshot(t, cfg),
        "top_reps": R.top_reps(t),
        "zero_second_flags": R.zero_second_flags(t),
        "threshold_alerts": X.threshold_alerts(t, cfg, as_of),
        "forecast_scenarios": X.forecast_scenarios(t, cfg, as_of),
    }


def dashboard_snapshot(store: SnapshotStore, t: Tables, cfg: Config, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Compute every report, publish each as its own table in one snapshot,
    and return (report, row_count) read from the stored tables."""
    calls = materialize(store.spark, t.whole_calls, "calls")  # which nearly every report reads
    reports = dashboard_reports(t.with_tables(calls=calls, calls_are_unique=True), cfg, as_of)
    store.publish(reports)
    spark = store.spark
    counts = [(n, store.read(n).count()) for n in reports]
    return spark.createDataFrame(counts, "report string, row_count bigint").withColumn(
        "as_of", F.lit(as_of).cast("date")
    )
