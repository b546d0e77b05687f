"""Every batch job equals its reference SQL run in DuckDB on the same tables."""

from __future__ import annotations

import pytest

from nimbus.plans import batch
from nimbus.plans.reference_sql import REFERENCE_SQL
from tests.compare import assert_same_rows, duckdb_rows

NAMES = sorted(REFERENCE_SQL)


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql_sf001(spark, sf001, name):
    _check(spark, sf001, name)


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql_odd(spark, odd, name):
    _check(spark, odd, name)


def _check(spark, data_dir, name):
    df = getattr(batch, name)(spark, data_dir)
    cols, ref = duckdb_rows(data_dir, REFERENCE_SQL[name])
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols]
    assert_same_rows(df.collect(), ref, df.columns)
