"""Keyed merges of feed batches into stored tables.

A feed applies its rows one at a time, so within a batch the columns that
are only set on insert come from the first row of a key and the columns
that are updated come from the last row; a later null overwrites. Here a
batch is first reduced to one row per key (``min_by`` / ``max_by`` on the
arrival number, which aggregate partially on the map side, so a key that
recurs a million times costs no more than one that appears once), then:

    stored rows  LEFT JOIN  batch     -> stored keys, updated where present
    batch        LEFT ANTI  stored    -> new keys, inserted

Both joins let adaptive execution broadcast the batch side when its
measured size is small; otherwise they shuffle on the key. Merging the same
batch twice gives the same table, and two consecutive batches merged one
after the other equal one merge of both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_and_last(batch: DataFrame, key: str, insert_cols: list[str], update_cols: list[str], seq: str = "seq") -> DataFrame:
    """One row per key: insert-only columns from its lowest seq, updatable
    columns from its highest seq."""
    aggs = [F.max_by(F.struct(*update_cols), seq).alias("_last")]
    if insert_cols:
        aggs.append(F.min_by(F.struct(*insert_cols), seq).alias("_first"))
    g = batch.groupBy(key).agg(*aggs)
    cols = [F.col(key)]
    cols += [F.col(f"_first.{c}").alias(c) for c in insert_cols]
    cols += [F.col(f"_last.{c}").alias(c) for c in update_cols]
    return g.select(*cols)


def upsert(
    target: DataFrame,
    batch: DataFrame,
    key: str,
    update_cols: list[str],
    seq: str = "seq",
    stored_has_copies: bool = False,
) -> DataFrame:
    """Insert new keys, update ``update_cols`` of stored keys; the result
    keeps the target's column order and has one row per key.

    With ``stored_has_copies`` (an at-least-once log such as calls), stored
    rows repeating a key are copies and count once.
    """
    cols = target.columns
    insert_cols = [c for c in cols if c != key and c not in update_cols]
    b = first_and_last(batch, key, insert_cols, update_cols, seq)
    stored = target.dropDuplicates([key]) if stored_has_copies else target
    upd = b.select(key, *[F.col(c).alias(f"_u_{c}") for c in update_cols], F.lit(True).alias("_hit"))
    kept = stored.join(upd, key, "left").select(
        *[
            F.when(F.col("_hit"), F.col(f"_u_{c}")).otherwise(F.col(c)).alias(c) if c in update_cols else F.col(c)
            for c in cols
        ]
    )
    new = b.join(stored.select(key), key, "left_anti").select(*cols)
    return kept.unionByName(new)


def insert_missing(target: DataFrame, batch: DataFrame, key: str, seq: str = "seq") -> DataFrame:
    """Insert keys not yet stored, from their first batch row; stored rows
    never change."""
    cols = target.columns
    g = batch.groupBy(key).agg(F.min_by(F.struct(*[c for c in cols if c != key]), seq).alias("_f"))
    first = g.select(key, *[F.col(f"_f.{c}").alias(c) for c in cols if c != key])
    new = first.join(target.select(key), key, "left_anti")
    return target.unionByName(new.select(*cols))


def merge_reps(stored: DataFrame, batch_reps: DataFrame) -> DataFrame:
    """Add new reps; fill a missing leader on stored reps from the batch.

    ``batch_reps`` holds one row per bd_id (as ``crm_reps`` gives), whose
    team_leader_id is the first non-null leader in arrival order. A stored
    leader is never replaced, and nothing else of a stored rep changes.
    """
    cols = stored.columns
    lead = batch_reps.select("bd_id", F.col("team_leader_id").alias("_tl"))
    kept = stored.join(lead, "bd_id", "left").select(
        *[F.coalesce(F.col(c), F.col("_tl")).alias(c) if c == "team_leader_id" else F.col(c) for c in cols]
    )
    new = batch_reps.join(stored.select("bd_id"), "bd_id", "left_anti").select(*cols)
    return kept.unionByName(new)


# Columns a CRM or payment batch may change on a stored row, per table.
LEAD_UPDATES = ["status", "temperature", "assigned_bd_id", "last_call_date", "last_crm_update", "category", "state"]
CALL_UPDATES = ["duration_seconds", "outcome", "call_timestamp", "crm_log_time"]
FOLLOWUP_UPDATES = ["scheduled_date", "status", "actual_followup_date", "gap_hours"]
SALE_UPDATES = ["gross_amount", "waiver_amount", "net_amount", "status", "payment_type"]
COLLECTION_UPDATES = ["amount_collected", "status", "payment_date"]
CANONICAL_LEAD_UPDATES = ["status", "temperature", "last_call_date", "last_crm_update"]


def merge_leads(stored: DataFrame, batch: DataFrame) -> DataFrame:
    return upsert(stored, batch, "lead_id", LEAD_UPDATES)


def merge_calls(stored: DataFrame, batch: DataFrame) -> DataFrame:
    return upsert(stored, batch, "call_id", CALL_UPDATES, stored_has_copies=True)


def merge_followups(stored: DataFrame, batch: DataFrame) -> DataFrame:
    return upsert(stored, batch, "followup_id", FOLLOWUP_UPDATES)


def merge_sales(stored: DataFrame, batch: DataFrame) -> DataFrame:
    return upsert(stored, batch, "order_id", SALE_UPDATES)


def merge_collections(stored: DataFrame, batch: DataFrame) -> DataFrame:
    return upsert(stored, batch, "collection_id", COLLECTION_UPDATES)


def merge_team_leaders(stored: DataFrame, batch_leaders: DataFrame) -> DataFrame:
    """Insert leaders not yet stored; existing names never change."""
    new = batch_leaders.select("tl_id", "name").join(stored.select("tl_id"), "tl_id", "left_anti")
    return stored.select("tl_id", "name").unionByName(new)


def canonical_lead_batch(feed: DataFrame, ingest_ts_col: F.Column) -> DataFrame:
    """An already lead-shaped feed as a merge batch: null status becomes
    Open, null temperature Cold, and a missing created_at the ingest time."""
    return feed.withColumns(
        {
            "status": F.coalesce(F.col("status"), F.lit("Open")),
            "temperature": F.coalesce(F.col("temperature"), F.lit("Cold")),
            "created_at": F.coalesce(F.col("created_at"), ingest_ts_col),
        }
    )


def merge_canonical_leads(stored: DataFrame, batch: DataFrame) -> DataFrame:
    return upsert(stored, batch, "lead_id", CANONICAL_LEAD_UPDATES)
