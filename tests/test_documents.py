"""Export documents read in parts, with made-up records."""

from __future__ import annotations

import datetime as dt
import json
import random

import pytest

from telesight.plans.nightly import REJECTED_SCHEMA, nightly_run
from telesight.sources.documents import outline, read_documents
from telesight.sources.store import SnapshotStore
from telesight.sources.tables import load_tables

SHAPES = {
    "list": lambda rows: rows,
    "rows": lambda rows: {"total": {"n": [1, "}"]}, "rows": rows, "later": {"rows": [{"x": {}}], "y": '"'}},
    "leads": lambda rows: {"leads": rows},
    "query": lambda rows: {"query_result": {"data": {"columns": [{"name": "rows"}, {"n": [{}]}], "rows": rows}, "id": {"a": {}}}},
}


def records(n):
    rng = random.Random(n)
    text = lambda: "".join(rng.choices('ab{}[]",:\\ é\n', k=rng.randrange(25)))
    return [{"Lead_id": str(i), text(): text(), "nested": {"list": [{}, {text(): [text()]}]}} for i in range(n)]


@pytest.mark.parametrize("part_bytes", [700, 1 << 27])
def test_parts_give_the_records_of_whole_documents(spark, tmp_path, part_bytes):
    for name, shape in SHAPES.items():
        for n in (0, 1, 70):
            (tmp_path / f"20260504T10000{n % 7}-{name}-{n}.json").write_text(json.dumps(shape(records(n)), indent=n % 2 or None, ensure_ascii=False) + "\n" * (n % 2))
    (tmp_path / "cut-1.json").write_text(json.dumps({"rows": records(50)})[:-1])
    (tmp_path / "cut-2.json").write_text(json.dumps(records(50))[:-40])
    (tmp_path / "other.json").write_text('{"data": [{"a": 1}]}')
    spark.conf.set("spark.sql.files.maxPartitionBytes", part_bytes)
    try:
        found = read_documents(spark, str(tmp_path))
        rows = found.rows.collect()
        aside = {(r["file_name"].rsplit("/")[-1], r["reason"]) for r in found.set_aside.collect()}
        if part_bytes == 700:
            whole = spark.read.option("lineSep", "}").text(str(tmp_path / "20260504T100000-list-70.json"))
            assert whole.rdd.getNumPartitions() > 4
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert aside == {("cut-1.json", "invalid_json"), ("cut-2.json", "invalid_json"), ("other.json", "no_record_list")}
    for name in SHAPES:
        for n in (0, 1, 70):
            own = sorted((r["pos"], r["payload"], r["landed_at"]) for r in rows if f"-{name}-{n}.json" in r["file_name"])
            assert [json.loads(payload) for _, payload, _ in own] == records(n), (name, n)
            assert [pos for pos, *_ in own] == list(range(n))
            assert {at for *_, at in own} <= {dt.datetime(2026, 5, 4, 10, 0, n % 7)}


def test_rows_are_used_without_reading_documents_again(spark, tmp_path):
    document = tmp_path / "20260504T100000.json"
    document.write_text(json.dumps([{"Lead_id": "1"}]))
    found = read_documents(spark, str(tmp_path))
    document.write_text(json.dumps([{"Lead_id": "2"}]))
    assert [json.loads(r["payload"]) for r in found.rows.collect()] == [{"Lead_id": "1"}]


@pytest.mark.parametrize("text, inside, rest, ends_inside", [
    (r'{"a\\": "b\"}", "c', False, "{: , ", True),
    (r'd\\", [1', True, ", [1", False),
    (r'\"{", "e": {', False, '\\, : {', False),
])
def test_outline_leaves_out_strings(text, inside, rest, ends_inside):
    assert outline(text, inside) == (rest, ends_inside)


def test_nightly_run_twice(spark, sf001, tmp_path):
    """A made-up lead of a new rep, a record without JSON and a document cut short."""
    crm, txn = tmp_path / "crm", tmp_path / "txn"
    crm.mkdir(), txn.mkdir()
    lead = {"Lead_id": "990001", "Emp_id": "E99999", "Agent": "New Rep", "stage": "Open", "assignOn": "2026-06-10 10:00:00", "Assign_Date": "2026-06-10 10:00:00"}
    (crm / "20260610T100000.json").write_text(json.dumps({"rows": [lead]})[:-2] + ", nonsense {}]}")
    (crm / "20260611T100000.json").write_text('{"rows": [{"Lead_id": "990002"}')
    (txn / "20260611T100000.json").write_text("[]")
    good, bad = tmp_path / "settings.csv", tmp_path / "other.csv"
    good.write_text("Key,Value\nrevenue_target_mtd,5000000\n")
    bad.write_text("name,amount\nrevenue_target_mtd,7\n")
    store, t = SnapshotStore(spark, str(tmp_path / "store")), load_tables(spark, sf001)
    state = lambda: {n: sorted(map(str, store.read(n).collect())) for n in ("leads", "bds", "rep_scorecard", "exec_summary", "bd_daily_calls", "daily_call_report")}

    scores = nightly_run(store, t, str(crm), str(txn), str(good))
    assert "bd_E99999" in {r["bd_id"] for r in scores.collect()}
    assert store.read("exec_summary").first()["target"] == 5_000_000
    rejected = store.read_log("rejected_documents", REJECTED_SCHEMA).collect()
    assert [(r["file_name"].rsplit("/")[-1], r["feed"]) for r in rejected] == [("20260611T100000.json", "crm")]
    assert store.read_log("quarantine", "file_name string, reason string").first()["reason"] == "invalid_json"
    first = state()
    nightly_run(store, t, str(crm), str(txn), str(bad))
    assert state() == first
