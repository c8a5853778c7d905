"""Line reports against their DuckDB reference statements, at sf0.01 and on odd rows."""

import os

import pytest

from demandseries.plans import line_queries, line_reference_sql
from tests.compare import assert_same

NAMES = sorted(line_reference_sql.load_all())


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_line_report_matches_reference_sql(spark, data_root, name, folder):
    data_dir = os.path.join(data_root, folder)
    df = getattr(line_queries, name)(spark, data_dir)
    assert_same(df, line_reference_sql.load_all()[name], data_dir)
