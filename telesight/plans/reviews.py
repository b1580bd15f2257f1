"""Reviews that follow money over time and across systems: how receivables age,
what a month's leads returned, and where the CRM and the orders disagree."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telesight.functions.constants import DEFAULT_AS_OF
from telesight.functions.exprs import lit_date, money, num_prefix, round_ratio, strip
from telesight.sources.tables import Tables

HORIZONS = (30, 60, 90)  # days after assignment


def _month(c: str) -> F.Column:
    return F.trunc(F.col(c).cast("date"), "month")


def collection_roll_rates(snapshots: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """How unpaid receivables moved between ageing buckets from one Sunday to the next.

    A snapshot row holds until the receivable's next one. Rows become one per
    receivable and Sunday, which stay with their receivable, so the Sunday
    before is the previous row.
    """
    own = Window.partitionBy("collection_id")
    rows = snapshots.select("collection_id", "snapshot_date", "due_date", "status").where(F.col("snapshot_date") <= lit_date(as_of))
    after = F.lead("snapshot_date").over(own.orderBy("snapshot_date"))
    rows = rows.distinct().withColumn("last", F.coalesce(F.date_sub(after, 1), lit_date(as_of)))
    sunday = F.date_add("snapshot_date", (8 - F.dayofweek("snapshot_date")) % 7)
    sundays = F.when(sunday <= F.col("last"), F.sequence(sunday, F.greatest(sunday, "last"), F.expr("interval 7 days")))
    days = rows.withColumn("week_end", F.explode(sundays))

    late = F.datediff("week_end", "due_date")
    bucket = (
        F.when(F.col("status") == "Paid", "paid")
        .when(F.col("status") == "Defaulted", "defaulted")
        .when(late <= 0, "current")
        .when(late <= 7, "1-7")
        .when(late <= 30, "8-30")
        .otherwise("30+")
    )
    days = days.select("collection_id", "week_end", bucket.alias("to_bucket"))
    moves = days.withColumn("from_bucket", F.lag("to_bucket").over(own.orderBy("week_end"))).where("from_bucket <> 'paid'")
    counts = moves.groupBy("week_end", "from_bucket", "to_bucket").agg(F.count(F.lit(1)).alias("receivables"))
    total = F.sum("receivables").over(Window.partitionBy("week_end", "from_bucket"))
    return counts.withColumn("share", F.col("receivables") / total)


def source_cohort_roi(t: Tables, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Per source and month of assignment: leads, the spend of campaigns that
    started then, and what the leads' orders brought within 30, 60 and 90 days.

    Figures stay null until every lead of the month has had that many days.
    """
    leads = t.leads.where("assigned_date is not null").select("lead_id", "source", "assigned_date", _month("assigned_date").alias("month"))
    orders = t.sale_orders.where("status = 'Confirmed'").select("lead_id", "sale_date", "net_amount")
    sold = leads.join(orders, "lead_id").where("sale_date >= assigned_date")
    within = [
        F.when(F.col("sale_date") <= F.col("assigned_date") + F.expr(f"interval {n} days"), F.col("net_amount")).alias(f"r{n}")
        for n in HORIZONS
    ]
    spend = t.campaigns.where("start_date is not null").select("source", _month("start_date").alias("month"), "spend")
    # One tagged union, so that null sources group like any other and one shuffle serves all three.
    parts = leads.select("source", "month", F.lit(1).alias("leads"))
    parts = parts.unionByName(spend, allowMissingColumns=True)
    parts = parts.unionByName(sold.select("source", "month", *within), allowMissingColumns=True)
    sums = [F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("leads", "spend", *(f"r{n}" for n in HORIZONS))]
    cohorts = parts.groupBy("source", "month").agg(*sums)

    def complete(n: int, value: F.Column) -> F.Column:
        return F.when(F.date_add(F.last_day("month"), n) <= lit_date(as_of), value)

    def roi(n: int) -> F.Column:
        returned = round_ratio(F.col(f"r{n}"), F.col("spend"), 0, 100).cast("bigint")
        return complete(n, F.when(F.col("spend") != 0, returned - 100)).alias(f"roi_{n}_pct")

    return cohorts.select(
        "source", "month", F.col("leads").cast("bigint").alias("leads"), money("spend").alias("spend"),
        *[complete(n, money(f"r{n}")).alias(f"revenue_{n}") for n in HORIZONS],
        *[roi(n) for n in HORIZONS],
    )


def reconcile_crm_sales(rows: DataFrame, sale_orders: DataFrame) -> DataFrame:
    """Leads on which the latest CRM record and the confirmed orders disagree.

    ``rows`` are parsed CRM feed rows. A record is sold if it has a sale number.
    """
    amount = "decimal(22,2)"
    crm = rows.where(F.col("Lead_id").isNotNull()).select(
        F.concat(F.lit("lead_"), strip("Lead_id")).alias("lead"), "seq",
        F.struct(F.col("Sale_Number").isNotNull().alias("sold"), num_prefix("Sale_Amount", amount).alias("amount")).alias("record"),
    )
    crm = crm.groupBy("lead").agg(F.max_by("record", "seq").alias("record"))
    orders = sale_orders.where("status = 'Confirmed' and lead_id is not null").groupBy("lead_id")
    orders = orders.agg(F.sum("net_amount").cast(amount).alias("order_amount"))
    both = crm.join(orders, F.col("lead") == F.col("lead_id"), "left").select(
        F.col("lead").alias("lead_id"), F.col("record.sold").alias("crm_sold"), F.col("record.amount").alias("crm_amount"), "order_amount"
    )
    ordered = F.col("order_amount").isNotNull()
    finding = (
        F.when(F.col("crm_sold") & ~ordered, "no order")
        .when(~F.col("crm_sold") & ordered, "not marked sold")
        .when(F.col("crm_sold") & (F.col("crm_amount") != F.col("order_amount")), "amount differs")
    )
    found = both.withColumn("finding", finding).where("finding is not null")
    return found.select("lead_id", "finding", "crm_sold", "crm_amount", "order_amount")
