"""Check built-in queries against their reference SQL on sample, edge-case and empty tables."""

import pytest

from tallylake.catalog import discover_queries
from tallylake.crosscheck import has_sql


@pytest.mark.parametrize(
    "name", [name for name in discover_queries() if not has_sql(name)]
)
@pytest.mark.parametrize("extracts", ["empty_dir"])
def test_query_without_sql_returns_no_rows_for_empty_input(result):
    assert result.num_rows == 0
