"""Reports over past days against the same reports on the tables of each day."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from telesight.operators.versions import standing, with_validity
from telesight.plans import history, reports
from telesight.sources.settings import Config, read_config
from telesight.sources.tables import load_tables, read_table
from tests.compare import assert_same

DAYS = [dt.date(2026, 5, 1), dt.date(2026, 5, 31), dt.date(2026, 6, 1), dt.date(2026, 6, 11)]


@pytest.fixture(scope="module")
def tables(spark, sf001):
    t = load_tables(spark, sf001)
    snapshots = {n: read_table(spark, sf001, f"{n}_snapshots") for n in ("lead", "order", "followup", "collection")}
    # Repeated rows, as an export may hold them.
    return t, {n: s.unionByName(s.limit(200)) for n, s in snapshots.items()}


def on_day(t, snapshots, day):
    stood = lambda name: standing(with_validity(snapshots[name], f"{name}_id"), day)
    return t.with_tables(
        leads=stood("lead"), sale_orders=stood("order"), followups=stood("followup").withColumn("gap_hours", F.lit(0)),
        collections=stood("collection"), calls=t.calls.where(F.to_date("call_timestamp") <= F.lit(day)),
    )


def test_scorecards_of_past_days(tables):
    t, s = tables
    found = history.rep_scorecard_history(t, s["lead"], s["order"], s["followup"]).toPandas()
    assert len(found) == t.bds.where("status = 'Active'").count() * 42
    for day in DAYS:
        expected = reports.rep_scorecard(on_day(t, s, day), day).toPandas()
        assert_same(found[found["day"] == day].drop(columns="day"), expected)
    # A day does not depend on the period asked for.
    part = history.rep_scorecard_history(t, s["lead"], s["order"], s["followup"], DAYS[1], DAYS[1]).toPandas()
    assert_same(part, found[found["day"] == DAYS[1]])


def test_forecasts_of_past_days(tables):
    t, s = tables
    cfg = read_config(t.settings_sheet)
    found = history.forecast_backtest(t, cfg, s["lead"], s["order"], s["collection"]).toPandas()
    assert len(found) == 42
    final = on_day(t, s, DAYS[-1]).sale_orders.where("status = 'Confirmed' and month(sale_date) = 5").agg(F.sum("net_amount").cast("double")).first()[0]
    for day in DAYS:
        month_days = 31 if day.month == 5 else 30
        own = Config(cfg.revenue_target_mtd, month_days, cfg.historical_collection_rate)
        row = found[found["day"] == day].iloc[0]
        assert row["forecast_eom"] == reports.revenue_forecast(on_day(t, s, day), own, day).first()["forecast_eom"]
        assert row["actual"] == final if day.month == 5 else row.isna()["actual"]
    # What becomes known later changes no earlier forecast.
    until = lambda df: df.where(F.col("snapshot_date") <= F.lit(DAYS[1]))
    early = t.with_tables(calls=t.calls.where(F.to_date("call_timestamp") <= F.lit(DAYS[1])))
    known = history.forecast_backtest(early, cfg, until(s["lead"]), until(s["order"]), until(s["collection"])).toPandas()
    same = found["day"] <= DAYS[1]
    assert known[same]["forecast_eom"].tolist() == found[same]["forecast_eom"].tolist()


def test_lead_that_changes_hands_and_orders(spark):
    """Made-up days of one lead: it moves from a to b, and two orders overlap."""
    day = lambda n: dt.date(2026, 5, n)
    assigned = dt.datetime(2026, 5, 2)
    leads = [(day(2), "l", "a", assigned, "Open"), (day(6), "l", "b", assigned, "Open"), (day(9), "l", None, assigned, "Open"), (day(12), "l", "a", assigned, "Open")]
    sold = dt.datetime(2026, 5, 4)
    orders = [(day(4), "x", "l", "a", 5, sold, "Confirmed"), (day(5), "y", "l", "a", 5, sold, "Confirmed"), (day(7), "x", "l", "a", 5, sold, "Refunded"),
              (day(8), "y", "l", "a", 5, sold, "On Hold"), (day(10), "y", "l", "a", 5, sold, "Confirmed")]
    spans = lambda rows, schema, key: history.with_validity(spark.createDataFrame(rows, schema), key)
    changed = history.monthly_buyers(
        spans(leads, "snapshot_date date, lead_id string, assigned_bd_id string, assigned_date timestamp_ntz, status string", "lead_id"),
        spans(orders, "snapshot_date date, order_id string, lead_id string, bd_id string, net_amount int, sale_date timestamp_ntz, status string", "order_id"),
    )
    level = {}
    for r in changed.groupBy("bd_id", "day").agg(F.sum("monthly_converted").alias("n")).collect():
        level[r["bd_id"], r["day"]] = r["n"]
    nonzero = {k: n for k, n in level.items() if n}
    june = dt.date(2026, 6, 1)
    assert nonzero == {("a", day(4)): 1, ("a", day(6)): -1, ("b", day(6)): 1, ("b", day(8)): -1, ("a", day(12)): 1, ("a", june): -1}
