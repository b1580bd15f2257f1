"""Landed CRM and payment feeds: parsing records into typed string rows.

A feed row holds one JSON object as text. Fields are read through Spark's
VARIANT type, which keeps the JSON type of each value, so the feed's own
notion of an empty value survives: a missing field, JSON null, the empty
string, the number 0 and ``false`` are all empty, while the string "0" is
not. Numbers become their shortest decimal text (77900.0 -> "77900").
Rows whose payload is not a JSON object are set aside with a reason.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telesight.operators.sequence import dense_sequence

CRM_FIELDS = (
    "Lead_id", "Emp_id", "assign_BD", "Agent", "employeeEmail", "team_name", "sources", "source_tag",
    "stage", "Open_Closed", "currentStatus", "lastCallStatus", "Sale_Number", "Sale_Amount",
    "lead_Mobile", "lead_email", "lead_name", "State", "Lead_Category", "Assign_Date", "assignOn",
    "assign_expOn", "calls", "Chase", "callDurationAmeyo", "Duration", "CallDuration",
)

TXN_FIELDS = (
    "TxnId", "sid", "mobile", "email", "Student", "source", "signUpDate", "AgentEmpId", "Agent", "Team",
    "goalId", "product", "Amount", "netAmount", "paidAmount", "refund", "status", "emiId", "TxnOn",
    "date", "paymentMethod", "paymentMode",
)

# Fields whose value is kept even when it is 0 or the empty string.
TXN_RAW_FIELDS = ("netAmount",)

QUARANTINE_SCHEMA = "file_name string, pos int, landed_at timestamp_ntz, reason string"


@dataclass(frozen=True)
class FeedRead:
    """Parsed feed rows (one per valid record, numbered by arrival) and the
    rows set aside, with file, position and reason."""

    rows: DataFrame
    quarantine: DataFrame


def _value(x: F.Column, kind: F.Column, text: F.Column, keep_raw: bool) -> F.Column:
    """Text of one JSON value given the value, its JSON type name and its plain text."""
    # A number written with an exponent, such as 1E-5, becomes plain decimals.
    plain = F.regexp_replace(text.try_cast("decimal(38,18)").cast("string"), r"\.?0+$", "")
    if keep_raw:
        return F.when(kind == "DOUBLE", F.coalesce(plain, text)).when(kind != "VOID", text)
    nested = kind.startswith("OBJECT") | kind.startswith("ARRAY")
    return (
        F.when(kind == "STRING", F.when(text != "", text))
        .when(kind == "BOOLEAN", F.when(text == "true", text))
        .when(kind == "VOID", F.lit(None).cast("string"))
        .when(nested, F.to_json(x))
        .when(F.try_variant_get(x, "$", "double") != 0, F.when(kind == "DOUBLE", F.coalesce(plain, text)).otherwise(text))
    )


def spread_for_parsing(feed: DataFrame) -> DataFrame:
    """Parsing JSON is CPU-bound: a feed read as fewer input splits than the
    cluster has cores (one small landed file) is spread over all cores first."""
    cores = feed.sparkSession.sparkContext.defaultParallelism
    if feed.rdd.getNumPartitions() >= cores:
        return feed
    return feed.repartition(cores)


def parse_feed(feed: DataFrame, fields: tuple[str, ...], raw_fields: tuple[str, ...] = ()) -> DataFrame:
    """Every row of a landed feed (file_name, pos, landed_at, payload) with one
    string column per field and a ``reason``, null unless the payload is no
    JSON object.

    The payload is parsed once. Values are converted as elements of one array,
    so that the code for one field serves all of them.
    """
    v = F.try_parse_json("payload")
    is_object = F.col("payload").rlike(r"^[ \t\n\r]*\{")
    keys = ["file_name", "pos", "landed_at"]
    parsed = spread_for_parsing(feed).select(*keys, "payload", v.alias("_v"))
    reason = F.when(F.col("_v").isNull(), "invalid_json").when(~is_object, "not_an_object")
    parsed = parsed.select(*keys, reason.alias("reason"), F.when(is_object, F.col("_v")).alias("_v"))

    def values(names: list[str], keep_raw: bool) -> F.Column:
        found = F.array(*[F.variant_get("_v", f"$['{f}']", "variant") for f in names])
        typed = F.transform(found, lambda x: F.struct(x.alias("x"), F.schema_of_variant(x).alias("kind"), F.variant_get(x, "$", "string").alias("text")))
        return F.transform(typed, lambda t: F.when(t["x"].isNotNull(), _value(t["x"], t["kind"], t["text"], keep_raw)))

    names = {True: [f for f in fields if f in raw_fields], False: [f for f in fields if f not in raw_fields]}
    found = parsed.select(*keys, "reason", *[values(own, raw).alias(f"_{raw}") for raw, own in names.items() if own])
    return found.select(*keys, "reason", *[F.col(f"_{f in raw_fields}")[names[f in raw_fields].index(f)].alias(f) for f in fields])


def set_aside(parsed: DataFrame) -> DataFrame:
    """File, position, landing time and reason of the rows that have a reason."""
    return parsed.where("reason is not null").select("file_name", "pos", "landed_at", "reason")


def read_feed(parsed: DataFrame) -> FeedRead:
    """Split parsed feed rows into valid ones, numbered by (landed_at,
    file_name, pos), and those set aside. The rows are read several times, so
    large feeds are best stored once after ``parse_feed``."""
    good = parsed.where("reason is null").drop("reason")
    numbered = dense_sequence(good, ["landed_at", "file_name"], "pos")
    return FeedRead(numbered.select("seq", *good.columns), set_aside(parsed))


def parse_crm_feed(feed: DataFrame) -> DataFrame:
    return parse_feed(feed, CRM_FIELDS)


def parse_txn_feed(feed: DataFrame) -> DataFrame:
    return parse_feed(feed, TXN_FIELDS, TXN_RAW_FIELDS)


def read_crm_feed(feed: DataFrame) -> FeedRead:
    return read_feed(parse_crm_feed(feed))


def read_txn_feed(feed: DataFrame) -> FeedRead:
    return read_feed(parse_txn_feed(feed))
