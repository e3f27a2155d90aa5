"""Every read-only query against its DuckDB reference SQL, at sf0.01 and on the odd tables."""

from __future__ import annotations

import pytest

from conftest import data_dir
from keycell.plans import reference_sql, reports
from oracle import compare, duck_connection

CASES = sorted(reference_sql.ALL)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", CASES)
def test_query_matches_reference_sql(spark, name, folder):
    d = data_dir(folder)
    con = duck_connection(d)
    result = getattr(reports, name)(spark, d)
    assert compare(result, con, reference_sql.ALL[name]) is None
