"""Rounded percentages, and the manipulation score of reps without leads."""

from __future__ import annotations

from pyspark.sql import functions as F

from telesight.functions.exprs import pct
from telesight.plans.reports import scorecard_manipulation


def test_percentages_round_half_away_from_zero(spark):
    cases = [(115, 400, 28.8), (1000, 2000001, 0.0), (1, 2000, 0.1), (-1, 2000, -0.1), (1, 3, 33.3), (5, 0, 0.0), (5, None, 0.0)]
    rows = spark.createDataFrame([(n, d) for n, d, _ in cases], "n long, d long")
    assert [r[0] for r in rows.select(pct(F.col("n"), F.col("d"))).collect()] == [x for *_, x in cases]


def test_sales_without_assigned_leads_are_no_inflated_conversion(spark):
    columns = "total_calls zero_sec_calls connected_calls talktime_seconds late_calls fu_total fu_done sales assigned"
    rows = spark.createDataFrame([(10, 0, 10, 600, 0, 0, 0, 3, a) for a in (0, 5)], columns.replace(" ", " int, ") + " int")
    assert [r[0] for r in rows.select(scorecard_manipulation(rows)).collect()] == [0, 10]
