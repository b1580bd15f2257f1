"""Laws of the keyed merges: first-row inserts, last-row updates, a later
null overwrites, idempotence, and independence of batch splits."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

from telesight.operators import merge as M
from telesight.sources.tables import SCHEMAS


def with_seq(schema: T.StructType) -> T.StructType:
    return T.StructType([*schema.fields, T.StructField("seq", T.LongType())])

T0 = dt.datetime(2026, 6, 1, 9, 0)


def lead(lead_id, name, state, status="Open", seq=None):
    row = (lead_id, None, None, None, name, "Facebook", None, state, "Fresh", "bd_E1", T0, status, "Cold", None, T0, T0)
    return row if seq is None else (*row, seq)


def leads_df(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["leads"])


def batch_df(spark, rows):
    return spark.createDataFrame(rows, with_seq(SCHEMAS["leads"]))


def as_dict(df, key="lead_id"):
    return {r[key]: r.asDict() for r in df.collect()}


def test_first_row_inserts_last_row_updates_and_null_overwrites(spark):
    stored = leads_df(spark, [lead("lead_1", "Old", "X", "Open")])
    batch = batch_df(spark, [lead("lead_2", "A", "X", seq=1), lead("lead_2", "B", None, "Lost", seq=2),
                             lead("lead_1", "Changed", "Y", "Interested", seq=3)])
    out = as_dict(M.merge_leads(stored, batch))
    assert out["lead_2"]["name"] == "A" and out["lead_2"]["state"] is None and out["lead_2"]["status"] == "Lost"
    assert out["lead_1"]["name"] == "Old" and out["lead_1"]["state"] == "Y" and out["lead_1"]["status"] == "Interested"


def test_merge_is_idempotent_and_split_independent(spark):
    stored = leads_df(spark, [lead("lead_1", "Old", "X"), lead("lead_9", "Keep", "Z")])
    rows = [lead(f"lead_{i % 3}", f"n{i}", f"s{i}", "Open" if i % 2 else "Lost", seq=i) for i in range(1, 9)]
    whole = M.merge_leads(stored, batch_df(spark, rows))
    twice = M.merge_leads(whole, batch_df(spark, rows))
    split = M.merge_leads(M.merge_leads(stored, batch_df(spark, rows[:4])), batch_df(spark, rows[4:]))
    assert as_dict(whole) == as_dict(twice) == as_dict(split)
    assert as_dict(whole)["lead_9"]["name"] == "Keep"


def test_merge_matches_row_by_row_model(spark):
    """A dictionary applied one row at a time is the model of the merge."""
    stored_rows = [lead("lead_1", "S1", "X"), lead("lead_2", "S2", "Y")]
    batch_rows = [lead(f"lead_{i % 4}", f"n{i}", None if i % 3 == 0 else f"s{i}", ["Open", "Lost", None][i % 3], seq=i)
                  for i in range(1, 12)]
    model = {r[0]: list(r) for r in stored_rows}
    cols = SCHEMAS["leads"].fieldNames()
    upd = [cols.index(c) for c in M.LEAD_UPDATES]
    for r in sorted(batch_rows, key=lambda r: r[-1]):
        r = list(r[:-1])
        if r[0] in model:
            for i in upd:
                model[r[0]][i] = r[i]
        else:
            model[r[0]] = r
    got = as_dict(M.merge_leads(leads_df(spark, stored_rows), batch_df(spark, batch_rows)))
    assert set(got) == set(model)
    for k, v in model.items():
        assert [got[k][c] for c in cols] == v


def test_call_merge_keeps_one_row_per_repeated_stored_call(spark):
    calls = SCHEMAS["calls"]
    c = ("call_1", "lead_1", "bd_1", T0, 10, "Busy", None, 0, None)
    stored = spark.createDataFrame([c, c], calls)
    batch = spark.createDataFrame([("call_1", "lead_x", "bd_x", T0, 99, "Connected", None, 1, T0, 1)],
                                  with_seq(calls))
    out = M.merge_calls(stored, batch).collect()
    assert len(out) == 1
    assert out[0]["duration_seconds"] == 99 and out[0]["bd_id"] == "bd_1" and out[0]["lead_id"] == "lead_1"


def test_merge_reps_fills_missing_leader_only(spark):
    bds = SCHEMAS["bds"]
    stored = spark.createDataFrame(
        [("bd_1", "One", None, None, None, "Active", None, None), ("bd_2", "Two", "tl_a", None, None, "Active", None, None)],
        bds,
    )
    batch = spark.createDataFrame(
        [("bd_1", "X", "tl_b", "team_x", None, "Active", None, 0), ("bd_2", "Y", "tl_c", None, None, "Active", None, 0),
         ("bd_3", "Three", None, None, None, "Active", None, 0)], bds,
    )
    once = as_dict(M.merge_reps(stored, batch), "bd_id")
    assert once["bd_1"]["team_leader_id"] == "tl_b" and once["bd_1"]["name"] == "One"
    assert once["bd_2"]["team_leader_id"] == "tl_a"
    assert "bd_3" in once
    twice = as_dict(M.merge_reps(M.merge_reps(stored, batch), batch), "bd_id")
    assert once == twice


def test_insert_missing_never_changes_stored_rows(spark):
    stored = spark.createDataFrame([("tl_a", "Alpha")], "tl_id string, name string")
    batch = spark.createDataFrame([("tl_a", "Other", 1), ("tl_b", "Beta", 2), ("tl_b", "Later", 3)],
                                  "tl_id string, name string, seq bigint")
    out = {r["tl_id"]: r["name"] for r in M.insert_missing(stored, batch, "tl_id").collect()}
    assert out == {"tl_a": "Alpha", "tl_b": "Beta"}
