"""Every job that has reference SQL returns the same rows as that SQL."""

from __future__ import annotations

import pytest

from telesight import jobs
from telesight.plans.oracles import oracle_queries
from tests.compare import assert_same, duck

ORACLES = oracle_queries()


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_matches_reference_sql(spark, sf01, name):
    result = getattr(jobs, name)(spark, sf01).toPandas()
    expected = duck(sf01, ORACLES[name])
    assert_same(result, expected)
