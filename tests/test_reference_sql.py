"""Each query with reference SQL equals that SQL run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from paylanes.plans import batch, jobs, streams
from paylanes.sql import reference_sql
from tests.compare import assert_same, duck


@pytest.mark.parametrize("name", sorted(reference_sql.QUERIES))
def test_query_matches_reference_sql(spark, sf001, name):
    expected = duck(sf001).execute(reference_sql.QUERIES[name]).df()
    module = next(m for m in (batch, jobs, streams) if hasattr(m, name))
    assert_same(getattr(module, name)(spark, sf001), expected)
