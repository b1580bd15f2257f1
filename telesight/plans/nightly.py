"""The nightly run: landed export files and the settings sheet into a store,
and the reports of the day from that store."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telesight.functions.constants import DEFAULT_AS_OF, DEFAULT_INGEST_TS
from telesight.plans import reports as R
from telesight.plans.loads import current_tables, load_crm, load_txn, refresh_derived
from telesight.sources.documents import read_documents
from telesight.sources.settings import load_settings, read_settings_csv, stored_config
from telesight.sources.store import SnapshotStore
from telesight.sources.tables import Tables

REJECTED_SCHEMA = "file_name string, reason string, feed string"


def nightly_run(
    store: SnapshotStore, base: Tables, crm_path: str, txn_path: str, settings_path: str,
    ingest_ts: dt.datetime = DEFAULT_INGEST_TS, as_of: dt.date = DEFAULT_AS_OF,
) -> DataFrame:
    """Load settings, CRM documents and payment documents onto the store's
    tables, refresh the derived tables, and publish the executive summary, the
    rep scorecard and the daily call report, all read from the store. Returns
    the stored scorecard.

    Documents and records that cannot be used are logged with their reason; a
    settings file without the header ``key,value`` changes no setting. A second
    run over the same files changes nothing.
    """
    spark = store.spark
    stored = store.stage("settings", store.read("settings")) if store.has("settings") else None
    store.publish({"settings": load_settings(read_settings_csv(spark, settings_path), stored)})
    for feed, path, load in (("crm", crm_path, load_crm), ("txn", txn_path, load_txn)):
        documents = read_documents(spark, path)
        store.append_log("rejected_documents", documents.set_aside.withColumn("feed", F.lit(feed)))
        load(store, base, store.stage(f"{feed}-documents", documents.rows), ingest_ts, as_of=None)
    t = current_tables(store, base)
    refresh_derived(store, t, as_of)
    store.publish({
        "exec_summary": R.exec_summary(t, stored_config(store.read("settings")), as_of),
        "rep_scorecard": R.rep_scorecard(t, as_of),
        "daily_call_report": R.daily_call_report(t, as_of, bd_daily_calls=store.read("bd_daily_calls")),
    })
    return store.read("rep_scorecard")
