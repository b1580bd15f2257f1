"""Load jobs: landed feeds merged into stored tables, then derived tables.

A load is a handful of lazy plans (parse, normalise, one merge per table)
followed by one publish: every merged table is written as a new snapshot
version and only then made current, so a failed load leaves the last good
snapshot in place. Of calls and orders, which grow without end, only the days
and months that a feed touches are merged and written. The merged tables are read back from their snapshot,
which also cuts the lineage before the derived-table refresh.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telesight.functions.constants import DEFAULT_AS_OF, DEFAULT_INGEST_TS
from telesight.functions.exprs import lit_ts
from telesight.operators import merge as M
from telesight.operators import normalize as N
from telesight.operators.derived import lead_aging, rep_daily_calls
from telesight.sources.feeds import parse_crm_feed, parse_txn_feed, set_aside
from telesight.sources.store import SnapshotStore, materialize, part_name
from telesight.sources.tables import Tables

STORED = ("team_leaders", "bds", "leads", "calls", "sale_orders", "followups", "collections")
PARTITIONS = {
    "calls": ["call_day"],
    "sale_orders": ["sale_month"],
}
RUN_LOG_SCHEMA = (
    "feed string, rows_received bigint, rows_quarantined bigint, leads_upserted bigint, "
    "calls_upserted bigint, followups_upserted bigint, reps_created bigint, leads_created bigint, "
    "sync_time timestamp_ntz"
)


def current_tables(store: SnapshotStore, base: Tables) -> Tables:
    """The base tables with every table the store has published swapped in."""
    published = store.current()
    changes = {n: store.read(n) for n in STORED if n in published}
    t = base.with_tables(**changes)
    return t.with_tables(calls_are_unique=True) if "calls" in changes else t


def _with_partition_columns(name: str, df: DataFrame) -> DataFrame:
    if name == "calls":
        return df.withColumn("call_day", F.to_date("call_timestamp"))
    if name == "sale_orders":
        return df.withColumn("sale_month", F.date_format("sale_date", "yyyy-MM"))
    return df


def touched_parts(store: SnapshotStore, t: Tables, name: str, key: str, batch: DataFrame) -> tuple[Tables, dict[str, list[str]]]:
    """``t`` with only those partitions of a stored table that merging ``batch``
    can change, and their names: the ones that its keys are stored in and the
    ones that its own rows belong to. A table not yet stored is returned whole,
    without names.

    The names, one for each day or month touched, pass through the driver."""
    if not store.has(name):
        return t, {}
    (column,) = PARTITIONS[name]
    stored = _with_partition_columns(name, getattr(t, name)).join(batch.select(key), key, "left_semi")
    values = stored.select(column).union(_with_partition_columns(name, batch).select(column)).distinct().collect()
    parts = [part_name(column, r[0]) for r in values]
    return t.with_tables(**{name: store.read(name, parts)}), {name: parts}


def publish_tables(store: SnapshotStore, tables: dict[str, DataFrame], parts: dict[str, list[str]] | None = None) -> None:
    """Publish tables in their stored layout; of those in ``parts``, the named partitions.

    The rows of a partition are brought together, so that it has few files, and a
    very large one is split. Unlike ranges, this needs no sample of the rows, for
    which Spark would merge the tables twice."""
    laid_out = {}
    for n, df in tables.items():
        df = _with_partition_columns(n, df)
        if n in PARTITIONS:
            df = df.hint("rebalance", *map(F.col, PARTITIONS[n]))
        laid_out[n] = df
    store.publish(laid_out, {n: PARTITIONS[n] for n in tables if n in PARTITIONS}, parts)


# ---------------------------------------------------------------------------
# CRM feed


def _in_arrival_order(rows: DataFrame) -> DataFrame:
    """The rows without a reason to set them aside. Merges need only their
    order, so ``seq`` is what orders them and no row is counted."""
    return rows.where("reason is null").withColumn("seq", F.struct("landed_at", "file_name", "pos"))


@dataclass(frozen=True)
class CrmBatch:
    """A parsed CRM feed: valid rows, rows set aside, and its normalised tables."""

    rows: DataFrame
    quarantine: DataFrame
    leaders: DataFrame
    reps: DataFrame
    leads: DataFrame
    calls: DataFrame
    followups: DataFrame


def crm_rows(feed: DataFrame) -> DataFrame:
    """All rows of a CRM feed, parsed, with the reason to set them aside, if any."""
    rows = N.with_parsed_dates(parse_crm_feed(feed), N.CRM_DATE_FIELDS)
    return rows.withColumn("reason", F.coalesce("reason", F.when(~N.crm_dates_ok(), "unparseable_date")))


def crm_batch(
    feed: DataFrame,
    ingest_ts: dt.datetime = DEFAULT_INGEST_TS,
    stage: Callable[[str, DataFrame], DataFrame] | None = None,
) -> CrmBatch:
    """Parse, check and normalise a CRM feed.

    With ``stage``, all rows are parsed and stored once, with the reason of
    those set aside, and every table below is derived from that stored copy;
    without it everything stays lazy.
    """
    rows = crm_rows(feed)
    if stage is not None:
        rows = stage("crm_rows", rows)
    valid = _in_arrival_order(rows)
    return CrmBatch(
        rows=valid,
        quarantine=set_aside(rows),
        leaders=N.crm_team_leaders(valid),
        reps=N.crm_reps(valid, ingest_ts),
        leads=N.crm_leads(valid, ingest_ts),
        calls=N.crm_calls(valid, ingest_ts),
        followups=N.crm_followups(valid, ingest_ts),
    )


def merged_crm_tables(t: Tables, b: CrmBatch) -> dict[str, DataFrame]:
    """The five stored tables a CRM batch changes, merged (lazy)."""
    return {
        "team_leaders": M.merge_team_leaders(t.team_leaders, b.leaders),
        "bds": M.merge_reps(t.bds, b.reps),
        "leads": M.merge_leads(t.leads, b.leads),
        "calls": M.upsert(t.calls, b.calls, "call_id", M.CALL_UPDATES, stored_has_copies=not t.calls_are_unique),
        "followups": M.merge_followups(t.followups, b.followups),
    }


def crm_stats(feed: DataFrame, t: Tables, b: CrmBatch, ingest_ts: dt.datetime) -> DataFrame:
    """One run-log row for a CRM load onto the tables ``t``."""
    received = feed.agg(F.count(F.lit(1)).alias("rows_received"))
    quarantined = b.quarantine.agg(F.count(F.lit(1)).alias("rows_quarantined"))
    counts = [
        b.leads.agg(F.count(F.lit(1)).alias("leads_upserted")),
        b.calls.agg(F.count(F.lit(1)).alias("calls_upserted")),
        b.followups.agg(F.count(F.lit(1)).alias("followups_upserted")),
        b.reps.join(t.bds.select("bd_id"), "bd_id", "left_anti").agg(F.count(F.lit(1)).alias("reps_created")),
        b.leads.select("lead_id")
        .distinct()
        .join(t.leads.select("lead_id"), "lead_id", "left_anti")
        .agg(F.count(F.lit(1)).alias("leads_created")),
    ]
    row = received.crossJoin(quarantined)
    for c in counts:
        row = row.crossJoin(c)
    return row.select(F.lit("crm").alias("feed"), "*", lit_ts(ingest_ts).alias("sync_time"))


# ---------------------------------------------------------------------------
# Payment feed


@dataclass(frozen=True)
class TxnBatch:
    rows: DataFrame
    quarantine: DataFrame
    sales: DataFrame
    collections: DataFrame


def txn_rows(feed: DataFrame) -> DataFrame:
    """All rows of a payment feed, parsed, with the reason to set them aside, if any."""
    rows = N.with_parsed_dates(parse_txn_feed(feed), N.TXN_DATE_FIELDS)
    reason = F.coalesce(
        "reason",
        F.when(~N.txn_amount_ok(), "non_numeric_amount")
        .when(~N.txn_amounts_fit(), "amount_too_large")
        .when(~N.txn_dates_ok(), "unparseable_date"),
    )
    return rows.withColumn("reason", reason)


def txn_batch(
    feed: DataFrame,
    ingest_ts: dt.datetime = DEFAULT_INGEST_TS,
    stage: Callable[[str, DataFrame], DataFrame] | None = None,
) -> TxnBatch:
    """Parse, check and normalise a payment feed (stored once with ``stage``)."""
    rows = txn_rows(feed)
    if stage is not None:
        rows = stage("txn_rows", rows)
    valid = _in_arrival_order(rows)
    return TxnBatch(
        rows=valid,
        quarantine=set_aside(rows),
        sales=N.txn_sales(valid, ingest_ts),
        collections=N.txn_collections(valid, ingest_ts),
    )


def merged_txn_tables(t: Tables, b: TxnBatch, ingest_ts: dt.datetime) -> dict[str, DataFrame]:
    """The four stored tables a payment batch changes, merged (lazy)."""
    new_reps = N.txn_reps(b.rows, t.bds, ingest_ts)
    new_leads = N.txn_leads(b.rows, t.leads, ingest_ts)
    return {
        "bds": t.bds.unionByName(new_reps),
        "leads": t.leads.unionByName(new_leads),
        "sale_orders": M.merge_sales(t.sale_orders, b.sales),
        "collections": M.merge_collections(t.collections, b.collections),
    }


def txn_stats(feed: DataFrame, t: Tables, b: TxnBatch, ingest_ts: dt.datetime) -> DataFrame:
    received = feed.agg(F.count(F.lit(1)).alias("rows_received"))
    quarantined = b.quarantine.agg(F.count(F.lit(1)).alias("rows_quarantined"))
    counts = [
        b.sales.agg(F.count(F.lit(1)).alias("leads_upserted")),
        N.txn_reps(b.rows, t.bds, ingest_ts).agg(F.count(F.lit(1)).alias("reps_created")),
        N.txn_leads(b.rows, t.leads, ingest_ts).agg(F.count(F.lit(1)).alias("leads_created")),
    ]
    row = received.crossJoin(quarantined)
    for c in counts:
        row = row.crossJoin(c)
    return row.select(
        F.lit("txn").alias("feed"),
        "rows_received",
        "rows_quarantined",
        "leads_upserted",
        F.lit(0).cast("bigint").alias("calls_upserted"),
        F.lit(0).cast("bigint").alias("followups_upserted"),
        "reps_created",
        "leads_created",
        lit_ts(ingest_ts).alias("sync_time"),
    )


def quarantined_rows(crm_feed: DataFrame, txn_feed: DataFrame) -> DataFrame:
    """The rows that a CRM and a payment load set aside, by feed.

    The reasons are stored before they are filtered: Spark would otherwise
    move the filter below the parsing and parse a record again for each field
    that a reason looks at."""
    found = []
    for name, rows in (("crm", crm_rows(crm_feed)), ("txn", txn_rows(txn_feed))):
        reasons = materialize(rows.sparkSession, rows.select("file_name", "pos", "landed_at", "reason"), f"{name}-reasons")
        found.append(set_aside(reasons).withColumn("feed", F.lit(name)))
    return found[0].unionByName(found[1])


# ---------------------------------------------------------------------------
# Jobs that write


def refresh_derived(store: SnapshotStore, t: Tables, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Rebuild and publish the rep-day call table and the open-lead ageing
    table; returns their row counts (read from the written snapshots)."""
    uc = t.unique_calls
    store.publish({"bd_daily_calls": rep_daily_calls(uc), "uncalled_leads": lead_aging(t.leads, uc, as_of)})
    spark = store.spark
    counts = [(n, store.read(n).count()) for n in ("bd_daily_calls", "uncalled_leads")]
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def _log_load(store: SnapshotStore, feed: str, quarantine: DataFrame, stats: DataFrame, load_id: str | None) -> None:
    """Record a load once its tables are published: ``stats`` still describe
    the tables before it, whose versions never change."""
    store.append_log("quarantine", quarantine.withColumn("feed", F.lit(feed)), load_id)
    store.append_log("run_log", stats, load_id)


def load_crm(
    store: SnapshotStore,
    base: Tables,
    feed: DataFrame,
    ingest_ts: dt.datetime = DEFAULT_INGEST_TS,
    as_of: dt.date | None = DEFAULT_AS_OF,
    load_id: str | None = None,
) -> Tables:
    """Merge a CRM feed into the store's current tables and publish them;
    then refresh the derived tables unless ``as_of`` is None. A load repeated
    with the same ``load_id`` is logged once."""
    t = current_tables(store, base)
    b = crm_batch(feed, ingest_ts, store.stage)
    touched, parts = touched_parts(store, t, "calls", "call_id", b.calls)
    publish_tables(store, merged_crm_tables(touched, b), parts)
    _log_load(store, "crm", b.quarantine, crm_stats(feed, t, b, ingest_ts), load_id)
    t2 = current_tables(store, base)
    if as_of is not None:
        refresh_derived(store, t2, as_of)
    return t2


def load_txn(
    store: SnapshotStore,
    base: Tables,
    feed: DataFrame,
    ingest_ts: dt.datetime = DEFAULT_INGEST_TS,
    as_of: dt.date | None = DEFAULT_AS_OF,
    load_id: str | None = None,
) -> Tables:
    """Merge a payment feed into the store's current tables and publish them."""
    t = current_tables(store, base)
    b = txn_batch(feed, ingest_ts, store.stage)
    touched, parts = touched_parts(store, t, "sale_orders", "order_id", b.sales)
    publish_tables(store, merged_txn_tables(touched, b, ingest_ts), parts)
    _log_load(store, "txn", b.quarantine, txn_stats(feed, t, b, ingest_ts), load_id)
    t2 = current_tables(store, base)
    if as_of is not None:
        refresh_derived(store, t2, as_of)
    return t2


def sync_and_refresh(
    store: SnapshotStore,
    base: Tables,
    crm_feed: DataFrame,
    txn_feed: DataFrame,
    ingest_ts: dt.datetime = DEFAULT_INGEST_TS,
    as_of: dt.date = DEFAULT_AS_OF,
) -> DataFrame:
    """The scheduled cycle: CRM load, payment load, one derived refresh;
    returns the number of distinct keys in each stored table afterwards."""
    load_crm(store, base, crm_feed, ingest_ts, as_of=None)
    t = load_txn(store, base, txn_feed, ingest_ts, as_of=None)
    refresh_derived(store, t, as_of)
    keys = {
        "team_leaders": ["tl_id"], "bds": ["bd_id"], "leads": ["lead_id"], "calls": ["call_id"],
        "sale_orders": ["order_id"], "followups": ["followup_id"], "collections": ["collection_id"],
        "bd_daily_calls": ["bd_id", "call_date"], "uncalled_leads": ["lead_id"],
    }
    frames = []
    for name, cols in keys.items():
        df = store.read(name) if store.has(name) else getattr(t, name)
        frames.append(df.select(*cols).distinct().agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


CURSOR_SCHEMA = "cursor timestamp_ntz, loaded_at timestamp_ntz"


def incremental_crm_sync(
    store: SnapshotStore,
    base: Tables,
    feed: DataFrame,
    default_cursor: dt.datetime = dt.datetime(2026, 5, 20),
    ingest_ts: dt.datetime = DEFAULT_INGEST_TS,
    as_of: dt.date = DEFAULT_AS_OF,
) -> Tables:
    """Load only CRM rows landed at or after the stored cursor, then advance
    the cursor to the latest landing time loaded. The cursor is stored only
    after the snapshot is published, so a failed run reloads from the old one."""
    cursors = store.read_log("cursor", CURSOR_SCHEMA).agg(F.max("cursor").alias("c")).first()
    cursor = cursors["c"] if cursors["c"] is not None else default_cursor
    batch = feed.filter(F.col("landed_at") >= lit_ts(cursor))
    newest = batch.agg(F.max("landed_at").alias("m")).first()["m"]
    if newest is None:
        return current_tables(store, base)
    t = load_crm(store, base, batch, ingest_ts, as_of)
    store.append_log(
        "cursor",
        store.spark.createDataFrame([(newest, ingest_ts)], CURSOR_SCHEMA),
    )
    return t


def ingest_stats(
    t: Tables,
    crm_feed: DataFrame,
    txn_feed: DataFrame,
    ingest_ts: dt.datetime = DEFAULT_INGEST_TS,
    stage: Callable[[str, DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Run-log rows for a CRM load and a payment load, each onto ``t``."""
    return crm_stats(crm_feed, t, crm_batch(crm_feed, ingest_ts, stage), ingest_ts).unionByName(
        txn_stats(txn_feed, t, txn_batch(txn_feed, ingest_ts, stage), ingest_ts)
    )
