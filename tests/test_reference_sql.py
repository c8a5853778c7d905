"""Each series query against its DuckDB reference statement, at sf0.01 and on odd rows."""

import os

import pytest

from demandseries.plans import reference_sql, series_queries
from tests.compare import assert_same

NAMES = sorted(reference_sql.load_all())


@pytest.mark.parametrize("name", NAMES)
def test_query_matches_reference_sql(spark, sf001, name):
    df = getattr(series_queries, name)(spark, sf001)
    n = assert_same(df, reference_sql.load_all()[name], sf001)
    assert n > 0


@pytest.fixture(scope="module")
def odd_dir(data_root):
    return os.path.join(data_root, "odd")


@pytest.mark.parametrize("name", NAMES)
def test_query_matches_reference_sql_on_odd_rows(spark, odd_dir, name):
    """Same comparison over the small tables with NULLs, repeats and repeated keys."""
    df = getattr(series_queries, name)(spark, odd_dir)
    assert_same(df, reference_sql.load_all()[name], odd_dir)
