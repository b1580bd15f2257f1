"""Reviews across systems, and the plan that reports over recent calls rest on."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from telesight.plans.reports import daily_call_report
from telesight.plans.reviews import reconcile_crm_sales
from telesight.sources.tables import load_tables


def test_crm_and_orders_that_disagree(spark):
    # Made-up CRM records and orders.
    rows = [
        (1, "1", "77", "10"), (2, " 1 ", "0", "99.995 Rs"), (3, "2", None, None), (4, "3", "5", "12"), (5, "4", "5", None),
        (6, "5", "6", "1"), (7, None, "7", "1"), (8, "6", None, "3"),
    ]
    crm = spark.createDataFrame(rows, "seq long, Lead_id string, Sale_Number string, Sale_Amount string")
    orders = [
        ("lead_1", 60, "Confirmed"), ("lead_1", 40, "Confirmed"), ("lead_2", 5, "Confirmed"), ("lead_3", 11, "Confirmed"),
        ("lead_4", 9, "Confirmed"), ("lead_5", 1, "Refunded"), ("lead_9", 1, "Confirmed"), (None, 1, "Confirmed"),
    ]
    orders = spark.createDataFrame([(i, Decimal(a), s) for i, a, s in orders], "lead_id string, net_amount decimal(12,2), status string")
    found = {r.lead_id: (r.finding, r.crm_amount, r.order_amount) for r in reconcile_crm_sales(crm, orders).collect()}
    assert found == {"lead_2": ("not marked sold", None, 5), "lead_3": ("amount differs", 12, 11), "lead_5": ("no order", 1, None)}


def test_period_of_a_call_report_reaches_the_scan(spark, sf001):
    plan = daily_call_report(load_tables(spark, sf001), dt.date(2026, 6, 11))._jdf.queryExecution().toString()
    assert "GreaterThanOrEqual(call_timestamp" in plan
    assert "SortAggregate" not in plan
