"""Feed normalisation: parsed feed rows to rows of the stored tables.

Inputs are the string rows of ``read_crm_feed`` / ``read_txn_feed``, where
empty values are already null, so the feed's "a or b" fallbacks are plain
``coalesce``. Each function is one projection (plus a first-row pick per
key where the feed names the same entity many times).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telesight.functions.constants import (
    DEFAULT_INGEST_TS,
    ID_LEN,
    NAME_LEN,
    STAGE_HOT,
    STAGE_INTERESTED,
    STAGE_WARM,
    STATUS_HOT,
)
from telesight.functions.exprs import cut, int_prefix, js_int, lit_ts, num_prefix, strip

MONEY = "decimal(12,2)"


CRM_DATE_FIELDS = ("Assign_Date", "assignOn", "assign_expOn")
TXN_DATE_FIELDS = ("signUpDate", "TxnOn", "date")


def parse_ts_text(c: str | F.Column) -> F.Column:
    """Feed date text as written ('YYYY-MM-DD HH:MM:SS', ISO, a trailing Z
    ignored) to a zone-less timestamp; null when it does not parse."""
    s = F.regexp_replace(strip(c), "Z$", "")
    return s.try_cast("timestamp_ntz")


def with_parsed_dates(rows: DataFrame, names: tuple[str, ...]) -> DataFrame:
    """Adds ``_ts_<field>``: each date field parsed once, for every later use."""
    missing = {f"_ts_{n}": parse_ts_text(n) for n in names if f"_ts_{n}" not in rows.columns}
    return rows.withColumns(missing) if missing else rows


def parse_ts(name: str) -> F.Column:
    """The parsed value of a date field (see ``with_parsed_dates``)."""
    return F.col(f"_ts_{name}")


def used_date_ok(*names: str) -> F.Column:
    """True when the first non-null of the fields parses (or all are null)."""
    expr = F.lit(True)
    for n in reversed(names):
        expr = F.when(F.col(n).isNotNull(), parse_ts(n).isNotNull()).otherwise(expr)
    return expr


def ts_chain(*names: str, default: dt.datetime | None = None) -> F.Column:
    """The first non-null of the date fields, parsed; the default when all
    are null. A present field that does not parse gives null (such rows are
    set aside before loading)."""
    picked = None
    for n in names:
        c = parse_ts(n)
        picked = F.when(F.col(n).isNotNull(), c) if picked is None else picked.when(F.col(n).isNotNull(), c)
    return picked.otherwise(lit_ts(default)) if default is not None else picked


# ---------------------------------------------------------------------------
# CRM feed


def crm_keyed(rows: DataFrame) -> DataFrame:
    """CRM rows with a lead: adds ``_lead_id`` and the rep's ``_bd_id`` (or
    null). The names differ from the feed's ``Lead_id`` in more than case,
    since Spark resolves column names case-insensitively by default."""
    emp = F.coalesce(F.col("Emp_id"), F.col("assign_BD"))
    rows = with_parsed_dates(rows, CRM_DATE_FIELDS)
    return rows.filter(F.col("Lead_id").isNotNull()).withColumns(
        {
            "_lead_id": F.concat(F.lit("lead_"), strip("Lead_id")),
            "_bd_id": F.when(emp.isNotNull(), F.concat(F.lit("bd_"), strip(emp))),
        }
    )


def crm_dates_ok() -> F.Column:
    """Every date field the CRM mapping uses parses (needs ``with_parsed_dates``)."""
    return (
        used_date_ok("Assign_Date", "assignOn")
        & used_date_ok("assignOn")
        & (used_date_ok("assign_expOn", "assignOn", "Assign_Date") | F.coalesce("Emp_id", "assign_BD").isNull())
    )


def leader_id_and_name(team_name: str | F.Column) -> tuple[F.Column, F.Column]:
    """Leader id slug and display name from a free-text team name."""
    cleaned = strip(
        F.regexp_replace(
            F.regexp_replace(strip(team_name), r"(?U)^Team\s+", ""),
            r"(?U)\s*(ATL\s*)?\((Select|AGM|ASM)\)\s*$",
            "",
        )
    )
    slug = F.regexp_replace(F.regexp_replace(F.lower(cleaned), "[^a-z0-9]+", "_"), "^_|_$", "")
    tl_id = F.when(cleaned != "", cut(F.concat(F.lit("tl_"), slug), ID_LEN))
    name = F.when(cleaned != "", cut(cleaned, NAME_LEN))
    return tl_id, name


def crm_team_leaders(rows: DataFrame) -> DataFrame:
    """One leader per distinct id derived from team names, named from its
    first row in arrival order."""
    tl_id, name = leader_id_and_name("team_name")
    return (
        rows.filter(F.col("Lead_id").isNotNull() & F.col("team_name").isNotNull())
        .select("seq", tl_id.alias("tl_id"), name.alias("name"))
        .filter(F.col("tl_id").isNotNull())
        .groupBy("tl_id")
        .agg(F.min_by(F.struct("name", "seq"), "seq").alias("f"))
        .select("tl_id", F.col("f.name").alias("name"), F.col("f.seq").alias("first_seq"))
    )


def crm_reps(rows: DataFrame, ingest_ts: dt.datetime = DEFAULT_INGEST_TS) -> DataFrame:
    """One rep per employee id named on CRM rows: display name, team and the
    first leader seen in arrival order."""
    tl_id, _ = leader_id_and_name("team_name")
    k = crm_keyed(rows).filter(F.col("_bd_id").isNotNull())
    k = k.select(
        "seq",
        F.col("_bd_id").alias("bd_id"),
        cut(F.coalesce(F.col("Agent"), F.col("employeeEmail"), F.col("_bd_id")), NAME_LEN).alias("name"),
        F.when(F.col("team_name").isNotNull(), cut(F.concat(F.lit("team_"), F.col("team_name")), ID_LEN)).alias(
            "team_id"
        ),
        F.when(F.col("team_name").isNotNull(), tl_id).alias("tl"),
    )
    per_rep = k.groupBy("bd_id").agg(
        F.min_by(F.struct("name", "team_id"), "seq").alias("f"),
        F.min_by("tl", F.when(F.col("tl").isNotNull(), F.col("seq"))).alias("team_leader_id"),
    )
    return per_rep.select(
        "bd_id",
        F.col("f.name").alias("name"),
        "team_leader_id",
        F.col("f.team_id").alias("team_id"),
        F.lit(ingest_ts.date()).alias("join_date"),
        F.lit("Active").alias("status"),
        F.lit(0).cast(MONEY).alias("monthly_target_revenue"),
        F.lit(0).cast("int").alias("monthly_target_sales"),
    )


def classify_columns() -> tuple[F.Column, F.Column]:
    """Pipeline status and temperature from stage and status texts."""
    stage = F.coalesce(F.col("stage"), F.lit(""))
    cur = F.coalesce(F.col("currentStatus"), F.lit(""))
    status = (
        F.when(F.col("Sale_Number").isNotNull(), "Converted")
        .when(strip(F.coalesce(F.col("Open_Closed"), F.lit(""))) == "Closed", "Lost")
        .when(stage.rlike(f"(?i){STAGE_INTERESTED}") | (F.lower(cur) == "interested"), "Interested")
        .when(F.col("Sale_Amount").isNotNull(), "Proposal")
        .otherwise("Open")
    )
    temperature = (
        F.when(stage.rlike(f"(?i){STAGE_HOT}") | cur.rlike(f"(?i){STATUS_HOT}"), "Hot")
        .when(stage.rlike(f"(?i){STAGE_WARM}"), "Warm")
        .otherwise("Cold")
    )
    return status, temperature


def classify_leads(rows: DataFrame) -> DataFrame:
    status, temperature = classify_columns()
    return crm_keyed(rows).select(
        "seq", F.col("_lead_id").alias("lead_id"), status.alias("status"), temperature.alias("temperature")
    )


def first_listed_source() -> F.Column:
    """First element of the JSON list in ``sources`` when it is a string,
    else the source tag, else 'Unknown'."""
    arr = F.try_parse_json("sources")
    first = F.try_variant_get(arr, "$[0]", "variant")
    first_is_text = F.schema_of_variant(arr).startswith("ARRAY") & (F.schema_of_variant(first) == "STRING")
    listed = F.variant_get(first, "$", "string")
    fallback = cut(F.coalesce(F.col("source_tag"), F.lit("Unknown")), ID_LEN)
    return F.when(first_is_text, F.when(listed != "", cut(listed, ID_LEN))).otherwise(fallback)


def crm_leads(rows: DataFrame, ingest_ts: dt.datetime = DEFAULT_INGEST_TS) -> DataFrame:
    """Lead rows from CRM records, one per record, in arrival order."""
    status, temperature = classify_columns()
    assigned = ts_chain("Assign_Date", "assignOn", default=ingest_ts)
    return crm_keyed(rows).select(
        "seq",
        F.col("_lead_id").alias("lead_id"),
        cut("lead_Mobile", 15).alias("phone_normalized"),
        cut("Lead_id", ID_LEN).alias("crm_id"),
        cut("lead_email", NAME_LEN).alias("email"),
        cut("lead_name", NAME_LEN).alias("name"),
        first_listed_source().alias("source"),
        F.lit(None).cast("string").alias("campaign_id"),
        cut("State", ID_LEN).alias("state"),
        cut(F.coalesce(F.col("Lead_Category"), F.lit("Fresh")), ID_LEN).alias("category"),
        F.col("_bd_id").alias("assigned_bd_id"),
        assigned.alias("assigned_date"),
        status.alias("status"),
        temperature.alias("temperature"),
        parse_ts("assignOn").alias("last_call_date"),
        ts_chain("assignOn", default=ingest_ts).alias("last_crm_update"),
        assigned.alias("created_at"),
    )


def crm_calls(rows: DataFrame, ingest_ts: dt.datetime = DEFAULT_INGEST_TS) -> DataFrame:
    """One synthetic call per called CRM record, holding the lead's total
    talk time (the feed gives hours). A record whose call time does not parse
    gives none."""

    def nz(c: str) -> F.Column:
        v = num_prefix(c)
        return F.when(v != 0, v)

    hours = F.coalesce(nz("callDurationAmeyo"), nz("Duration"), nz("CallDuration"), F.lit(0.0))
    k = crm_keyed(rows).filter(F.col("_bd_id").isNotNull() & (F.coalesce(int_prefix("calls"), F.lit(0)) > 0))
    return k.select(
        "seq",
        F.concat(F.lit("call_"), strip("Lead_id"), F.lit("_agg")).alias("call_id"),
        F.col("_lead_id").alias("lead_id"),
        F.col("_bd_id").alias("bd_id"),
        ts_chain("assignOn", "Assign_Date", default=ingest_ts).alias("call_timestamp"),
        js_int(hours * 3600).cast("int").alias("duration_seconds"),
        cut(F.coalesce(F.col("lastCallStatus"), F.col("currentStatus"), F.lit("Unknown")), ID_LEN).alias("outcome"),
        F.lit(None).cast("string").alias("recording_url"),
        F.lit(1).cast("int").alias("crm_logged"),
        ts_chain("assignOn", default=ingest_ts).alias("crm_log_time"),
    ).filter(F.col("call_timestamp").isNotNull())


def crm_followups(rows: DataFrame, ingest_ts: dt.datetime = DEFAULT_INGEST_TS) -> DataFrame:
    """One follow-up per CRM record with a rep; pending while an open lead
    still needs chasing."""
    status, _ = classify_columns()
    pending = ~status.isin("Converted", "Lost") & (F.coalesce(int_prefix("Chase"), F.lit(0)) > 0)
    fu_status = F.when(pending, "Pending").otherwise("Done")
    k = crm_keyed(rows).filter(F.col("_bd_id").isNotNull())
    return k.select(
        "seq",
        F.concat(F.lit("fu_"), strip("Lead_id")).alias("followup_id"),
        F.col("_lead_id").alias("lead_id"),
        F.col("_bd_id").alias("bd_id"),
        ts_chain("assign_expOn", "assignOn", "Assign_Date", default=ingest_ts).alias("scheduled_date"),
        F.when(fu_status == "Done", parse_ts("assignOn")).alias("actual_followup_date"),
        F.lit(None).cast("decimal(6,1)").alias("gap_hours"),
        fu_status.alias("status"),
    )


# ---------------------------------------------------------------------------
# Payment feed


def txn_keyed(rows: DataFrame) -> DataFrame:
    """Adds bd_id, lead_id and order_id of each transaction row."""
    rows = with_parsed_dates(rows, TXN_DATE_FIELDS)
    return rows.withColumns(
        {
            "bd_id": F.when(F.col("AgentEmpId").isNotNull(), F.concat(F.lit("bd_"), strip("AgentEmpId"))),
            "lead_id": F.when(F.col("sid").isNotNull(), F.concat(F.lit("lead_"), strip("sid"))).when(
                F.col("mobile").isNotNull(), F.concat(F.lit("lead_m"), F.col("mobile"))
            ),
            "order_id": F.when(F.col("TxnId").isNotNull(), F.concat(F.lit("txn_"), F.col("TxnId"))),
        }
    )


def txn_amount_ok() -> F.Column:
    """netAmount is absent or starts with a number."""
    return F.col("netAmount").isNull() | num_prefix("netAmount").isNotNull()


def txn_amounts_fit() -> F.Column:
    """No amount has more digits than the stored tables hold."""
    a = _txn_amounts()
    fits = [F.coalesce(x, F.lit(0.0)).try_cast(MONEY).isNotNull() for x in (*a.values(), a["gross"] - a["net"])]
    return fits[0] & fits[1] & fits[2] & fits[3]


def txn_dates_ok() -> F.Column:
    return used_date_ok("TxnOn", "date")


def txn_reps(rows: DataFrame, stored_bds: DataFrame, ingest_ts: dt.datetime = DEFAULT_INGEST_TS) -> DataFrame:
    """Placeholder reps for agents on transactions who are not stored yet."""
    k = txn_keyed(rows).filter(F.col("bd_id").isNotNull())
    first = k.groupBy("bd_id").agg(
        F.min_by(
            F.struct(
                F.coalesce(F.col("Agent"), F.col("bd_id")).alias("name"),
                F.when(F.col("Team").isNotNull(), F.concat(F.lit("team_"), F.col("Team"))).alias("team_id"),
            ),
            "seq",
        ).alias("f")
    )
    return first.join(stored_bds.select("bd_id"), "bd_id", "left_anti").select(
        "bd_id",
        F.col("f.name").alias("name"),
        F.lit(None).cast("string").alias("team_leader_id"),
        F.col("f.team_id").alias("team_id"),
        F.lit(ingest_ts.date()).alias("join_date"),
        F.lit("Active").alias("status"),
        F.lit(0).cast(MONEY).alias("monthly_target_revenue"),
        F.lit(0).cast("int").alias("monthly_target_sales"),
    )


def txn_leads(rows: DataFrame, stored_leads: DataFrame, ingest_ts: dt.datetime = DEFAULT_INGEST_TS) -> DataFrame:
    """Placeholder converted leads for students not stored yet."""
    k = txn_keyed(rows).filter(F.col("lead_id").isNotNull())
    signed = ts_chain("signUpDate", "TxnOn", default=ingest_ts)
    first = k.groupBy("lead_id").agg(
        F.min_by(
            F.struct(
                F.col("mobile").alias("phone_normalized"),
                F.coalesce(F.col("sid"), F.lit("")).alias("crm_id"),
                F.col("email").alias("email"),
                F.col("Student").alias("name"),
                F.coalesce(F.col("source"), F.lit("Unknown")).alias("source"),
                F.col("bd_id").alias("assigned_bd_id"),
                signed.alias("assigned_date"),
                parse_ts("TxnOn").alias("txn_on"),
            ),
            "seq",
        ).alias("f")
    )
    return first.join(stored_leads.select("lead_id"), "lead_id", "left_anti").select(
        "lead_id",
        F.col("f.phone_normalized").alias("phone_normalized"),
        F.col("f.crm_id").alias("crm_id"),
        F.col("f.email").alias("email"),
        F.col("f.name").alias("name"),
        F.col("f.source").alias("source"),
        F.lit(None).cast("string").alias("campaign_id"),
        F.lit(None).cast("string").alias("state"),
        F.lit("Fresh").alias("category"),
        F.col("f.assigned_bd_id").alias("assigned_bd_id"),
        F.col("f.assigned_date").alias("assigned_date"),
        F.lit("Converted").alias("status"),
        F.lit("Warm").alias("temperature"),
        F.col("f.txn_on").alias("last_call_date"),
        F.col("f.txn_on").alias("last_crm_update"),
        F.col("f.assigned_date").alias("created_at"),
    )


def _txn_amounts() -> dict[str, F.Column]:
    gross = F.coalesce(num_prefix("Amount"), F.lit(0.0))
    net = F.when(F.col("netAmount").isNotNull(), num_prefix("netAmount")).otherwise(gross)
    return {"gross": gross, "net": net, "paid": F.coalesce(num_prefix("paidAmount"), F.lit(0.0))}


def txn_order_status() -> F.Column:
    st = F.coalesce(F.col("status"), F.lit(""))
    return (
        F.when((F.coalesce(num_prefix("refund"), F.lit(0.0)) > 0) | st.rlike("(?i)refund"), "Refunded")
        .when(st.rlike("(?i)hold|pending"), "On Hold")
        .otherwise("Confirmed")
    )


def txn_valid(rows: DataFrame) -> DataFrame:
    """Transaction rows with an order id, a numeric netAmount, amounts that fit
    the stored tables and dates that parse."""
    return txn_keyed(rows).filter(F.col("order_id").isNotNull() & txn_amount_ok() & txn_amounts_fit() & txn_dates_ok())


def _txn_sales(rows: DataFrame, payment_type: F.Column, ingest_ts: dt.datetime) -> DataFrame:
    a = _txn_amounts()
    return txn_valid(rows).select(
        "seq",
        "order_id",
        "lead_id",
        "bd_id",
        F.coalesce(F.col("goalId"), F.col("product")).alias("course_id"),
        a["gross"].try_cast(MONEY).alias("gross_amount"),
        F.greatest(F.lit(0.0), a["gross"] - a["net"]).try_cast(MONEY).alias("waiver_amount"),
        a["net"].try_cast(MONEY).alias("net_amount"),
        ts_chain("TxnOn", "date", default=ingest_ts).alias("sale_date"),
        payment_type.alias("payment_type"),
        txn_order_status().alias("status"),
    )


def txn_sales(rows: DataFrame, ingest_ts: dt.datetime = DEFAULT_INGEST_TS) -> DataFrame:
    """Orders from transactions; payment type from the instalment id and the
    amount paid."""
    a = _txn_amounts()
    ptype = (
        F.when(F.coalesce(strip("emiId"), F.lit("")) != "", "EMI")
        .when((a["paid"] > 0) & (a["paid"] < a["net"]), "Partial")
        .otherwise("Full")
    )
    return _txn_sales(rows, ptype, ingest_ts)


def txn_sales_by_method(rows: DataFrame, ingest_ts: dt.datetime = DEFAULT_INGEST_TS) -> DataFrame:
    """Orders from transactions; payment type read from the method text."""
    m = F.lower(F.coalesce(F.col("paymentMethod"), F.col("paymentMode"), F.lit("")))
    ptype = F.when(m.contains("emi"), "EMI").when(m.contains("partial"), "Partial").otherwise("Full")
    return _txn_sales(rows, ptype, ingest_ts)


def txn_collections(rows: DataFrame, ingest_ts: dt.datetime = DEFAULT_INGEST_TS) -> DataFrame:
    """One receivable per order: Paid, Partial or Overdue."""
    a = _txn_amounts()
    due_text = F.coalesce(F.col("TxnOn"), F.col("date"))
    due = F.coalesce(F.substring(due_text, 1, 10).try_cast("date"), F.lit(ingest_ts.date()))
    net, paid = a["net"].try_cast(MONEY), a["paid"].try_cast(MONEY)
    status = F.when(paid >= net, "Paid").when(paid > 0, "Partial").otherwise("Overdue")
    return txn_valid(rows).select(
        "seq",
        F.concat(F.lit("coll_"), F.col("order_id")).alias("collection_id"),
        "order_id",
        net.alias("amount_due"),
        paid.alias("amount_collected"),
        due.alias("due_date"),
        F.when(status == "Paid", due).alias("payment_date"),
        status.alias("status"),
    )
