"""Stored tables: declared schemas and a typed loader.

Every table is read with its declared schema (no inference), so a missing
column comes back as null and a type change fails loudly at the scan.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, fields, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, I, D, TS, DT = T.StringType(), T.IntegerType(), T.DoubleType(), T.TimestampNTZType(), T.DateType()
MONEY = T.DecimalType(12, 2)
HOURS = T.DecimalType(6, 1)


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


SCHEMAS: dict[str, T.StructType] = {
    "team_leaders": _schema(("tl_id", S), ("name", S)),
    "bds": _schema(
        ("bd_id", S), ("name", S), ("team_leader_id", S), ("team_id", S), ("join_date", DT),
        ("status", S), ("monthly_target_revenue", MONEY), ("monthly_target_sales", I),
    ),
    "campaigns": _schema(
        ("campaign_id", S), ("name", S), ("source", S), ("spend", MONEY), ("start_date", DT),
        ("end_date", DT), ("leads_generated", I),
    ),
    "settings_sheet": _schema(("line_no", I), ("key", S), ("value", S)),
    "leads": _schema(
        ("lead_id", S), ("phone_normalized", S), ("crm_id", S), ("email", S), ("name", S),
        ("source", S), ("campaign_id", S), ("state", S), ("category", S), ("assigned_bd_id", S),
        ("assigned_date", TS), ("status", S), ("temperature", S), ("last_call_date", TS),
        ("last_crm_update", TS), ("created_at", TS),
    ),
    "calls": _schema(
        ("call_id", S), ("lead_id", S), ("bd_id", S), ("call_timestamp", TS), ("duration_seconds", I),
        ("outcome", S), ("recording_url", S), ("crm_logged", I), ("crm_log_time", TS),
    ),
    "sale_orders": _schema(
        ("order_id", S), ("lead_id", S), ("bd_id", S), ("course_id", S), ("gross_amount", MONEY),
        ("waiver_amount", MONEY), ("net_amount", MONEY), ("sale_date", TS), ("payment_type", S),
        ("status", S),
    ),
    "collections": _schema(
        ("collection_id", S), ("order_id", S), ("amount_due", MONEY), ("amount_collected", MONEY),
        ("due_date", DT), ("payment_date", DT), ("status", S),
    ),
    "followups": _schema(
        ("followup_id", S), ("lead_id", S), ("bd_id", S), ("scheduled_date", TS),
        ("actual_followup_date", TS), ("gap_hours", HOURS), ("status", S),
    ),
    "call_scores": _schema(
        ("call_id", S), ("opening", D), ("discovery", D), ("pitch", D), ("objections", D),
        ("closing", D), ("crm_accuracy", D), ("scored_at", TS),
    ),
    "lead_snapshots": _schema(("snapshot_date", DT), ("lead_id", S), ("assigned_bd_id", S), ("assigned_date", TS), ("status", S)),
    "order_snapshots": _schema(
        ("snapshot_date", DT), ("order_id", S), ("lead_id", S), ("bd_id", S), ("net_amount", MONEY), ("sale_date", TS), ("status", S),
    ),
    "followup_snapshots": _schema(("snapshot_date", DT), ("followup_id", S), ("bd_id", S), ("status", S)),
    "collection_snapshots": _schema(
        ("snapshot_date", DT), ("collection_id", S), ("amount_due", MONEY), ("amount_collected", MONEY), ("due_date", DT), ("status", S),
    ),
    "crm_feed": _schema(("file_name", S), ("pos", I), ("landed_at", TS), ("payload", S)),
    "txn_feed": _schema(("file_name", S), ("pos", I), ("landed_at", TS), ("payload", S)),
    # Derived tables.
    "bd_daily_calls": _schema(
        ("bd_id", S), ("call_date", DT), ("total_calls", T.LongType()), ("connected_calls", T.LongType()),
        ("zero_sec_calls", T.LongType()), ("talktime_seconds", T.LongType()),
        ("unique_leads_called", T.LongType()),
    ),
    "uncalled_leads": _schema(
        ("lead_id", S), ("assigned_bd_id", S), ("last_call_date", TS), ("days_since_last_call", I),
        ("age_bucket", S), ("daywise_flags", S),
    ),
    "settings": _schema(("key", S), ("value", S), ("line_no", I)),
}

CALL_FACTS = ("call_id", "lead_id", "bd_id", "call_timestamp", "duration_seconds")

CORE_TABLES = (
    "team_leaders", "bds", "campaigns", "settings_sheet", "leads", "calls", "sale_orders",
    "collections", "followups", "call_scores",
)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema; an absent table is an error."""
    return spark.read.schema(SCHEMAS[name]).parquet(os.path.join(root, f"{name}.parquet"))


@dataclass(frozen=True)
class Tables:
    """The bundle of stored tables a report reads.

    ``calls`` is the raw, at-least-once call log; ``unique_calls`` has one
    row per call_id with the columns that counts use, ``whole_calls`` all columns.
    """

    team_leaders: DataFrame
    bds: DataFrame
    campaigns: DataFrame
    settings_sheet: DataFrame
    leads: DataFrame
    calls: DataFrame
    sale_orders: DataFrame
    collections: DataFrame
    followups: DataFrame
    call_scores: DataFrame
    calls_are_unique: bool = False

    @property
    def unique_calls(self) -> DataFrame:
        return self.unique_calls_with()

    @property
    def whole_calls(self) -> DataFrame:
        return self.unique_calls_with(*self.calls.columns)

    def unique_calls_with(self, *more: str) -> DataFrame:
        """One row per call, with the columns that counts use and ``more``."""
        if self.calls_are_unique:
            return self.calls
        # Repeated calls are exact copies. Unlike a choice of one row per id, distinct lets
        # Spark push later filters down to the scan, and it hashes rather than sorts. It
        # shuffles every column it is given, such as long recording links.
        return self.calls.select(*[c for c in self.calls.columns if c in (*CALL_FACTS, *more)]).distinct()

    def with_tables(self, **changes) -> "Tables":
        return replace(self, **changes)

    def names(self) -> list[str]:
        return [f.name for f in fields(self) if f.name != "calls_are_unique"]


def load_tables(spark: SparkSession, root: str) -> Tables:
    """Typed scan of every stored table under ``root`` (``<name>.parquet`` each)."""
    return Tables(**{n: read_table(spark, root, n) for n in CORE_TABLES})
