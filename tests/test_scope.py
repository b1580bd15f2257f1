"""Scoping by period, rep, team and source keeps the rows a plain SQL cut keeps."""

from __future__ import annotations

import datetime as dt

import pytest

from telesight.plans.insights import scope_counts, scope_tables
from telesight.sources.tables import load_tables
from tests.compare import duck

SQL = """
WITH rep_ok AS (SELECT bd_id FROM bds WHERE ({rep}) AND ({team})),
rep_cut AS (SELECT {any_rep} AS on_),
lead_ok AS (SELECT lead_id FROM leads WHERE {src}),
o AS (SELECT * FROM sale_orders WHERE ((SELECT NOT on_ FROM rep_cut) OR bd_id IN (SELECT bd_id FROM rep_ok)) AND ({lead_filter}))
SELECT 'leads' AS table_name, count(*) AS rows_kept FROM leads
  WHERE CAST(assigned_date AS DATE) BETWEEN DATE '{start}' AND DATE '2026-06-11'
    AND ((SELECT NOT on_ FROM rep_cut) OR assigned_bd_id IN (SELECT bd_id FROM rep_ok)) AND ({src})
UNION ALL SELECT 'calls', count(DISTINCT call_id) FROM calls
  WHERE CAST(call_timestamp AS DATE) BETWEEN DATE '{start}' AND DATE '2026-06-11'
    AND ((SELECT NOT on_ FROM rep_cut) OR bd_id IN (SELECT bd_id FROM rep_ok)) AND ({lead_filter})
UNION ALL SELECT 'sale_orders', count(*) FROM o WHERE CAST(sale_date AS DATE) BETWEEN DATE '{start}' AND DATE '2026-06-11'
UNION ALL SELECT 'followups', count(*) FROM followups
  WHERE CAST(scheduled_date AS DATE) BETWEEN DATE '{start}' AND DATE '2026-06-11'
    AND ((SELECT NOT on_ FROM rep_cut) OR bd_id IN (SELECT bd_id FROM rep_ok)) AND ({lead_filter})
UNION ALL SELECT 'collections', count(*) FROM collections
  WHERE due_date BETWEEN DATE '{start}' AND DATE '2026-06-11' AND order_id IN (SELECT order_id FROM o WHERE order_id IS NOT NULL)
"""


@pytest.mark.parametrize(
    "bd_id,tl_id,source",
    [("bd_E1009", None, None), (None, "tl_jador_leneskfen", None), (None, None, "Facebook"), ("bd_E1009", None, "Google")],
)
def test_scope_filters(spark, sf01, bd_id, tl_id, source):
    t = load_tables(spark, sf01)
    got = {r.table_name: r.rows_kept for r in scope_counts(scope_tables(t, dt.date(2026, 6, 11), "30d", bd_id, source, tl_id)).collect()}
    sql = SQL.format(
        start="2026-05-13",
        rep=f"bd_id = '{bd_id}'" if bd_id else "true",
        team=f"team_leader_id = '{tl_id}'" if tl_id else "true",
        src=f"source = '{source}'" if source else "true",
        lead_filter=f"lead_id IN (SELECT lead_id FROM lead_ok)" if source else "true",
        any_rep="true" if (bd_id or tl_id) else "false",
    )
    want = dict(duck(sf01, sql).itertuples(index=False, name=None))
    assert got == want
