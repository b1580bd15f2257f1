"""The snapshot store under a folder named by a URI."""

from __future__ import annotations

import pytest

from telesight.sources.store import SnapshotStore
from telesight.sources.tables import read_table


def test_first_use_of_a_store_named_by_a_uri(spark, tmp_path):
    store = SnapshotStore(spark, f"file://{tmp_path}/store")
    assert store.current() == {} and store.read_log("runs", "n long").count() == 0
    store.publish({"numbers": spark.range(5)})
    store.append_log("runs", spark.range(2).toDF("n"))
    assert store.read("numbers").count() == 5 and store.read_log("runs", "n long").count() == 2


def test_absent_table_is_an_error(spark, tmp_path):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        read_table(spark, str(tmp_path), "leads")


def test_only_named_partitions_are_replaced(spark, tmp_path):
    store = SnapshotStore(spark, str(tmp_path / "store"))
    numbers = spark.range(30).selectExpr("id", "nullif(id % 3, 2) part")
    store.publish({"numbers": numbers}, {"numbers": ["part"]})
    named = ["part=0", "part=__HIVE_DEFAULT_PARTITION__", "part=7"]
    assert store.read("numbers", named).count() == 20
    fresh = spark.createDataFrame([(100, 0), (101, 7)], "id long, part long")
    store.publish({"numbers": fresh}, {"numbers": ["part"]}, {"numbers": named})
    assert sorted(r.id for r in store.read("numbers").collect()) == [*range(1, 30, 3), 100, 101]
    assert [r.id for r in store.read("numbers", ["part=7"]).collect()] == [101]
    store.publish({"numbers": numbers})
    assert store.read("numbers").count() == 30
