"""Entry points: one function per job, taking (spark, root).

``root`` is the folder holding the stored tables as ``<name>.parquet``.
Each function loads what it needs, runs the job with its default
parameters and returns the result DataFrame without collecting it.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telesight.functions.constants import DEFAULT_AS_OF, DEFAULT_INGEST_TS
from telesight.operators import merge as M
from telesight.operators import normalize as N
from telesight.operators.derived import lead_aging as derive_lead_aging
from telesight.operators.derived import rep_daily_calls as derive_rep_daily_calls
from telesight.operators import identity as ID
from telesight.operators import intervals as IV
from telesight.operators import sessions as SE
from telesight.operators import similar as SI
from telesight.operators import sketches as SK
from telesight.plans import audit as A
from telesight.plans import causes as C
from telesight.plans import history as H
from telesight.plans import insights as X
from telesight.plans import leads as PL
from telesight.plans import propensity as P
from telesight.plans import loads as L
from telesight.plans import reports as R
from telesight.plans import reviews as V
from telesight.session import prepare
from telesight.sources import feeds
from telesight.sources import settings as S
from telesight.sources.settings import read_config
from telesight.sources.store import SnapshotStore, materialize, new_run_folder
from telesight.sources.tables import Tables, load_tables, read_table


def _tables(spark: SparkSession, root: str) -> Tables:
    prepare(spark)
    return load_tables(spark, root)


def _with_config(spark: SparkSession, root: str):
    t = _tables(spark, root)
    return t, read_config(t.settings_sheet)


# Reports ---------------------------------------------------------------------


def exec_summary(spark: SparkSession, root: str) -> DataFrame:
    t, cfg = _with_config(spark, root)
    return R.exec_summary(t, cfg)


def revenue_trend(spark: SparkSession, root: str) -> DataFrame:
    t, cfg = _with_config(spark, root)
    return R.revenue_trend(t, cfg)


def rep_scorecard(spark: SparkSession, root: str) -> DataFrame:
    return R.rep_scorecard(_tables(spark, root))


def rep_monthly_conversion(spark: SparkSession, root: str) -> DataFrame:
    return R.rep_monthly_conversion(_tables(spark, root))


def source_roi(spark: SparkSession, root: str) -> DataFrame:
    return R.source_roi(_tables(spark, root))


def followup_kpis(spark: SparkSession, root: str) -> DataFrame:
    return R.followup_kpis(_tables(spark, root))


def overdue_followups(spark: SparkSession, root: str) -> DataFrame:
    return R.overdue_followups(_tables(spark, root))


def leakage_summary(spark: SparkSession, root: str) -> DataFrame:
    return R.leakage_summary(_tables(spark, root))


def leakage_by_rep(spark: SparkSession, root: str) -> DataFrame:
    return R.leakage_by_rep(_tables(spark, root))


def revenue_forecast(spark: SparkSession, root: str) -> DataFrame:
    t, cfg = _with_config(spark, root)
    return R.revenue_forecast(t, cfg)


def manipulation_scores(spark: SparkSession, root: str) -> DataFrame:
    return R.manipulation_scores(_tables(spark, root))


def collection_kpis(spark: SparkSession, root: str) -> DataFrame:
    return R.collection_kpis(_tables(spark, root))


def overdue_collections(spark: SparkSession, root: str) -> DataFrame:
    return R.overdue_collections(_tables(spark, root))


def conversion_funnel(spark: SparkSession, root: str) -> DataFrame:
    return R.conversion_funnel(_tables(spark, root))


def daily_call_report(spark: SparkSession, root: str) -> DataFrame:
    return R.daily_call_report(_tables(spark, root))


def daily_call_series(spark: SparkSession, root: str) -> DataFrame:
    return R.daily_call_series(_tables(spark, root))


def aging_buckets(spark: SparkSession, root: str) -> DataFrame:
    return R.aging_buckets(_tables(spark, root))


def aging_by_rep(spark: SparkSession, root: str) -> DataFrame:
    return R.aging_by_rep(_tables(spark, root))


def aging_detail(spark: SparkSession, root: str) -> DataFrame:
    """Default drill-down: the oldest bucket, with the dated day map."""
    return R.aging_detail(_tables(spark, root), bucket="15+d", daywise=True)


def team_scorecard(spark: SparkSession, root: str) -> DataFrame:
    return R.team_scorecard(_tables(spark, root))


def kpi_snapshot(spark: SparkSession, root: str) -> DataFrame:
    t, cfg = _with_config(spark, root)
    return R.kpi_snapshot(t, cfg)


def top_reps(spark: SparkSession, root: str) -> DataFrame:
    return R.top_reps(_tables(spark, root))


def zero_second_flags(spark: SparkSession, root: str) -> DataFrame:
    return R.zero_second_flags(_tables(spark, root))


# Settings ----------------------------------------------------------------------


def _store(spark: SparkSession, purpose: str) -> SnapshotStore:
    """A fresh store for one run, under the session's checkpoint folder."""
    return SnapshotStore(spark, new_run_folder(spark, purpose))


def load_settings(spark: SparkSession, root: str) -> DataFrame:
    """Merge the settings sheet into the seeded settings and store them."""
    t = _tables(spark, root)
    store = _store(spark, "settings")
    store.publish({"settings": S.load_settings(t.settings_sheet)})
    return store.read("settings")


def config_values(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return S.config_values(S.load_settings(t.settings_sheet))


# Derived tables ------------------------------------------------------------------


def rep_daily_calls(spark: SparkSession, root: str) -> DataFrame:
    return derive_rep_daily_calls(_tables(spark, root).unique_calls)


def lead_aging(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return derive_lead_aging(t.leads, t.unique_calls, DEFAULT_AS_OF)


def refresh_derived_tables(spark: SparkSession, root: str) -> DataFrame:
    return L.refresh_derived(_store(spark, "refresh"), _tables(spark, root), DEFAULT_AS_OF)


# Feeds -------------------------------------------------------------------------


def _crm_rows(spark: SparkSession, root: str) -> DataFrame:
    """Parsed CRM rows, stored once so later steps scan typed columns."""
    prepare(spark)
    parsed = N.with_parsed_dates(feeds.parse_crm_feed(read_table(spark, root, "crm_feed")), N.CRM_DATE_FIELDS)
    return materialize(spark, feeds.read_feed(materialize(spark, parsed, "crm-parsed")).rows, "crm-rows")


def _txn_rows(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    parsed = N.with_parsed_dates(feeds.parse_txn_feed(read_table(spark, root, "txn_feed")), N.TXN_DATE_FIELDS)
    return materialize(spark, feeds.read_feed(materialize(spark, parsed, "txn-parsed")).rows, "txn-rows")


def _feed_columns(df: DataFrame) -> DataFrame:
    return df.select(*[c for c in df.columns if not c.startswith("_ts_") and c != "landed_at"])


def read_crm_feed(spark: SparkSession, root: str) -> DataFrame:
    return _feed_columns(_crm_rows(spark, root))


def read_txn_feed(spark: SparkSession, root: str) -> DataFrame:
    return _feed_columns(_txn_rows(spark, root))


def crm_team_leaders(spark: SparkSession, root: str) -> DataFrame:
    return N.crm_team_leaders(_crm_rows(spark, root))


def crm_reps(spark: SparkSession, root: str) -> DataFrame:
    return N.crm_reps(_crm_rows(spark, root), DEFAULT_INGEST_TS)


def classify_leads(spark: SparkSession, root: str) -> DataFrame:
    return N.classify_leads(_crm_rows(spark, root))


def _crm_lead_rows(spark: SparkSession, root: str) -> DataFrame:
    """CRM rows whose lead dates parse (others are set aside)."""
    rows = _crm_rows(spark, root)
    return rows.filter(N.used_date_ok("Assign_Date", "assignOn") & N.used_date_ok("assignOn"))


def crm_leads(spark: SparkSession, root: str) -> DataFrame:
    return N.crm_leads(_crm_lead_rows(spark, root), DEFAULT_INGEST_TS)


def crm_calls(spark: SparkSession, root: str) -> DataFrame:
    return N.crm_calls(_crm_rows(spark, root), DEFAULT_INGEST_TS)


def crm_followups(spark: SparkSession, root: str) -> DataFrame:
    return N.crm_followups(_crm_rows(spark, root), DEFAULT_INGEST_TS)


def txn_sales(spark: SparkSession, root: str) -> DataFrame:
    return N.txn_sales(_txn_rows(spark, root), DEFAULT_INGEST_TS)


def txn_sales_by_method(spark: SparkSession, root: str) -> DataFrame:
    return N.txn_sales_by_method(_txn_rows(spark, root), DEFAULT_INGEST_TS)


def txn_collections(spark: SparkSession, root: str) -> DataFrame:
    return N.txn_collections(_txn_rows(spark, root), DEFAULT_INGEST_TS)


# Merges ------------------------------------------------------------------------


def _publish_one(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    store = _store(spark, f"merge-{name}")
    L.publish_tables(store, {name: df})
    return store.read(name)


def merge_team_leaders(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    merged = M.merge_team_leaders(t.team_leaders, N.crm_team_leaders(_crm_rows(spark, root)))
    return _publish_one(spark, "team_leaders", merged)


def merge_reps(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    merged = M.merge_reps(t.bds, N.crm_reps(_crm_rows(spark, root), DEFAULT_INGEST_TS))
    return _publish_one(spark, "bds", merged)


def merge_leads(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    batch = N.crm_leads(_crm_lead_rows(spark, root), DEFAULT_INGEST_TS)
    return _publish_one(spark, "leads", M.merge_leads(t.leads, batch))


def merge_calls(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    batch = N.crm_calls(_crm_rows(spark, root), DEFAULT_INGEST_TS)
    return _publish_one(spark, "calls", M.merge_calls(t.calls, batch))


def merge_followups(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    batch = N.crm_followups(_crm_rows(spark, root), DEFAULT_INGEST_TS)
    return _publish_one(spark, "followups", M.merge_followups(t.followups, batch))


def txn_reps(spark: SparkSession, root: str) -> DataFrame:
    """New placeholder reps; the rep table with them appended is stored."""
    t = _tables(spark, root)
    new = N.txn_reps(_txn_rows(spark, root), t.bds, DEFAULT_INGEST_TS)
    stored = _publish_one(spark, "bds", t.bds.unionByName(new))
    return stored.join(t.bds.select("bd_id"), "bd_id", "left_anti")


def txn_leads(spark: SparkSession, root: str) -> DataFrame:
    """New placeholder leads; the lead table with them appended is stored."""
    t = _tables(spark, root)
    new = N.txn_leads(_txn_rows(spark, root), t.leads, DEFAULT_INGEST_TS)
    stored = _publish_one(spark, "leads", t.leads.unionByName(new))
    return stored.join(t.leads.select("lead_id"), "lead_id", "left_anti")


def merge_sales(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    batch = N.txn_sales(_txn_rows(spark, root), DEFAULT_INGEST_TS)
    return _publish_one(spark, "sale_orders", M.merge_sales(t.sale_orders, batch))


def merge_collections(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    batch = N.txn_collections(_txn_rows(spark, root), DEFAULT_INGEST_TS)
    return _publish_one(spark, "collections", M.merge_collections(t.collections, batch))


def merge_canonical_leads(spark: SparkSession, root: str) -> DataFrame:
    """The older lead-shaped load, replayed with the stored leads as its feed."""
    t = _tables(spark, root)
    feed = t.leads.withColumn("seq", F.lit(0).cast("bigint"))
    batch = M.canonical_lead_batch(feed, F.lit(DEFAULT_INGEST_TS).cast("timestamp_ntz"))
    return _publish_one(spark, "leads", M.merge_canonical_leads(t.leads, batch))


# Loads -------------------------------------------------------------------------


def ingest_crm_feed(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    store = _store(spark, "ingest-crm")
    L.load_crm(store, t, read_table(spark, root, "crm_feed"), DEFAULT_INGEST_TS, DEFAULT_AS_OF)
    return store.read("leads")


def ingest_txn_feed(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    store = _store(spark, "ingest-txn")
    L.load_txn(store, t, read_table(spark, root, "txn_feed"), DEFAULT_INGEST_TS, DEFAULT_AS_OF)
    return store.read("sale_orders")


def sync_and_refresh(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    store = _store(spark, "sync")
    return L.sync_and_refresh(
        store, t, read_table(spark, root, "crm_feed"), read_table(spark, root, "txn_feed"),
        DEFAULT_INGEST_TS, DEFAULT_AS_OF,
    )


def incremental_crm_sync(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    store = _store(spark, "incremental-crm")
    L.incremental_crm_sync(store, t, read_table(spark, root, "crm_feed"))
    return store.read("leads") if store.has("leads") else t.leads


def ingest_stats(spark: SparkSession, root: str) -> DataFrame:
    """Run-log rows of a CRM and a payment load onto the given tables,
    appended to the run log and read back from it."""
    t = _tables(spark, root)
    store = _store(spark, "ingest-stats")
    rows = L.ingest_stats(
        t, read_table(spark, root, "crm_feed"), read_table(spark, root, "txn_feed"), stage=store.stage
    )
    store.append_log("run_log", rows)
    return store.read_log("run_log", L.RUN_LOG_SCHEMA)


# Analyses ----------------------------------------------------------------------


def scope_tables(spark: SparkSession, root: str) -> DataFrame:
    """Rows kept per fact table for the month to date."""
    return X.scope_counts(X.scope_tables(_tables(spark, root)))


def lead_lifecycle(spark: SparkSession, root: str) -> DataFrame:
    return X.lead_lifecycle(_tables(spark, root))


def rep_daily_summary(spark: SparkSession, root: str) -> DataFrame:
    return X.rep_daily_summary(_tables(spark, root))


def campaign_performance(spark: SparkSession, root: str) -> DataFrame:
    return X.campaign_performance(_tables(spark, root))


def rapid_dial_bursts(spark: SparkSession, root: str) -> DataFrame:
    return IV.rapid_dial_bursts(_tables(spark, root).unique_calls)


def daily_manipulation(spark: SparkSession, root: str) -> DataFrame:
    return X.daily_manipulation(_tables(spark, root))


def match_followups(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    end_of_day = _dt.datetime.combine(DEFAULT_AS_OF, _dt.time(23, 59, 59))
    return IV.match_followups(t.followups, t.unique_calls, end_of_day)


def open_followups(spark: SparkSession, root: str) -> DataFrame:
    return X.open_followups(_tables(spark, root))


def rep_productivity(spark: SparkSession, root: str) -> DataFrame:
    return X.rep_productivity(_tables(spark, root))


def hourly_heatmap(spark: SparkSession, root: str) -> DataFrame:
    return X.hourly_heatmap(_tables(spark, root))


def cohort_conversion(spark: SparkSession, root: str) -> DataFrame:
    return X.cohort_conversion(_tables(spark, root))


def source_trend(spark: SparkSession, root: str) -> DataFrame:
    return X.source_trend(_tables(spark, root))


def revenue_attribution(spark: SparkSession, root: str) -> DataFrame:
    return X.revenue_attribution(_tables(spark, root))


def revenue_quality(spark: SparkSession, root: str) -> DataFrame:
    return X.revenue_quality(_tables(spark, root))


def crm_discipline(spark: SparkSession, root: str) -> DataFrame:
    return X.crm_discipline(_tables(spark, root))


def kpi_series(spark: SparkSession, root: str) -> DataFrame:
    return X.kpi_series(_tables(spark, root))


def kpi_anomalies(spark: SparkSession, root: str) -> DataFrame:
    return X.kpi_anomalies(_tables(spark, root))


def threshold_alerts(spark: SparkSession, root: str) -> DataFrame:
    t, cfg = _with_config(spark, root)
    return X.threshold_alerts(t, cfg)


def daily_leaders(spark: SparkSession, root: str) -> DataFrame:
    return X.daily_leaders(_tables(spark, root))


def reallocation_triggers(spark: SparkSession, root: str) -> DataFrame:
    return X.reallocation_triggers(_tables(spark, root))


def lead_allocation(spark: SparkSession, root: str) -> DataFrame:
    return X.lead_allocation(_tables(spark, root))


def coaching_benchmarks(spark: SparkSession, root: str) -> DataFrame:
    return X.coaching_benchmarks(_tables(spark, root))


def call_quality(spark: SparkSession, root: str) -> DataFrame:
    return X.call_quality(_tables(spark, root))


def forecast_scenarios(spark: SparkSession, root: str) -> DataFrame:
    t, cfg = _with_config(spark, root)
    return X.forecast_scenarios(t, cfg)


def normalize_contacts(spark: SparkSession, root: str) -> DataFrame:
    return ID.normalize_contacts(_tables(spark, root).leads)


def contact_identity_clusters(spark: SparkSession, root: str) -> DataFrame:
    return ID.contact_identity_clusters(_tables(spark, root).leads)


def approx_leads_per_rep_day(spark: SparkSession, root: str) -> DataFrame:
    return SK.approx_leads_per_rep_day(_tables(spark, root).unique_calls)


def approx_call_duration_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return SK.approx_call_duration_quantiles(_tables(spark, root).unique_calls)


def dedupe_call_log(spark: SparkSession, root: str) -> DataFrame:
    """One row per call, stored as a calls snapshot partitioned by call day."""
    t = _tables(spark, root)
    return _publish_one(spark, "calls", t.whole_calls)


def audit_constraints(spark: SparkSession, root: str) -> DataFrame:
    return A.audit_constraints(_tables(spark, root))


def dashboard_snapshot(spark: SparkSession, root: str) -> DataFrame:
    t, cfg = _with_config(spark, root)
    return A.dashboard_snapshot(_store(spark, "dashboard"), t, cfg)


def lead_conversion_propensity(spark: SparkSession, root: str) -> DataFrame:
    return P.lead_conversion_propensity(_tables(spark, root))


def rep_weekly_reach(spark: SparkSession, root: str) -> DataFrame:
    return SK.rep_weekly_reach(_tables(spark, root).unique_calls)


def feed_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Feed rows set aside by a CRM and a payment load, per feed, file and reason."""
    rows = L.quarantined_rows(read_table(spark, root, "crm_feed"), read_table(spark, root, "txn_feed"))
    return rows.groupBy("feed", "file_name", "reason").agg(F.count(F.lit(1)).alias("rows"), F.min("pos").alias("first_pos"))


def collection_roll_rates(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return V.collection_roll_rates(read_table(spark, root, "collection_snapshots"))


def source_cohort_roi(spark: SparkSession, root: str) -> DataFrame:
    return V.source_cohort_roi(_tables(spark, root))


def reconcile_crm_sales(spark: SparkSession, root: str) -> DataFrame:
    return V.reconcile_crm_sales(_crm_rows(spark, root), read_table(spark, root, "sale_orders"))


def consolidate_duplicate_leads(spark: SparkSession, root: str) -> DataFrame:
    return PL.consolidate_duplicate_leads(_store(spark, "people"), _tables(spark, root))


def reassign_leads(spark: SparkSession, root: str) -> DataFrame:
    return PL.reassign_leads(_tables(spark, root))


def dispatch_leads(spark: SparkSession, root: str) -> DataFrame:
    return PL.dispatch_leads(_tables(spark, root))


def misspelt_duplicate_leads(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return SI.misspelt_duplicates(read_table(spark, root, "leads"))


# Reports over past days -----------------------------------------------------------


def rep_scorecard_history(spark: SparkSession, root: str) -> DataFrame:
    snapshots = [read_table(spark, root, f"{n}_snapshots") for n in ("lead", "order", "followup")]
    return H.rep_scorecard_history(_tables(spark, root), *snapshots)


def forecast_backtest(spark: SparkSession, root: str) -> DataFrame:
    t, cfg = _with_config(spark, root)
    snapshots = [read_table(spark, root, f"{n}_snapshots") for n in ("lead", "order", "collection")]
    return H.forecast_backtest(t, cfg, *snapshots)


# Causes and credit ------------------------------------------------------------------


def kpi_change_causes(spark: SparkSession, root: str) -> DataFrame:
    return C.kpi_change_causes(_tables(spark, root))


def cohort_final_conversion(spark: SparkSession, root: str) -> DataFrame:
    return C.cohort_final_conversion(_tables(spark, root))


def shared_revenue_credit(spark: SparkSession, root: str) -> DataFrame:
    return C.shared_revenue_credit(_tables(spark, root))


def calling_sessions(spark: SparkSession, root: str) -> DataFrame:
    return SE.calling_sessions(_tables(spark, root).unique_calls)
