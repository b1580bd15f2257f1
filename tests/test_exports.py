"""Tables restored from exports that lack columns."""

from __future__ import annotations

import pytest

from telesight.sources.exports import restore_tables, with_defaults
from telesight.sources.store import SnapshotStore
from telesight.sources.tables import SCHEMAS


def test_absent_columns_get_their_defaults(spark, tmp_path):
    # A made-up export with its columns in another order.
    export = spark.createDataFrame([("Ann", "b1"), (None, "b2"), (None, "b2")], "name string, bd_id string")
    store = SnapshotStore(spark, str(tmp_path))
    report = {r.column_name: r for r in restore_tables(store, {"bds": export}).collect()}
    assert store.read("bds").schema == SCHEMAS["bds"]
    assert sorted((r.bd_id, r.name, r.status, r.team_id) for r in store.read("bds").fillna("-").collect()) == [
        ("b1", "Ann", "Active", "-"), ("b2", "-", "Active", "-"), ("b2", "-", "Active", "-")
    ]
    assert tuple(report["name"])[2:] == (3, 2, False, None)
    assert tuple(report["status"])[2:] == (3, 0, True, "Active")
    assert tuple(report["team_id"])[2:] == (3, 3, True, None)


def test_an_export_without_a_required_column_is_refused(spark):
    with pytest.raises(ValueError, match="lacks name"):
        with_defaults("bds", spark.createDataFrame([("b1",)], "bd_id string"))
