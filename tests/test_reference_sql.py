"""Every job that has reference SQL returns the same rows as that SQL on DuckDB."""

from __future__ import annotations

import pytest

from pvlake.plans import analytics, faults, incremental, loading, performance, quality, revenue
from pvlake.plans.sql import reference_sql
from pvlake.streaming import jobs as streaming
from tests.compare import duckdb_rows, same_rows

MODULES = [performance, faults, loading, quality, revenue, analytics, incremental, streaming]


def job(name):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn):
            return fn
    raise LookupError(name)


@pytest.mark.parametrize("name", sorted(reference_sql()))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, name, scale):
    from tests.conftest import data_root
    data_dir = f"{data_root()}/{scale}"
    got = job(name)(spark, data_dir).toPandas()
    want = duckdb_rows(data_dir, reference_sql()[name])
    problem = same_rows(got, want)
    assert problem is None, problem
