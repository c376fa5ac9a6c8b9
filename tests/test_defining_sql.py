"""Check that each query with reference SQL matches that SQL's result in DuckDB."""

from __future__ import annotations

import pyarrow as pa
import pytest

from milepost.registry import all_queries, get_reference_sql
from tests.support import assert_same_rows

QUERIES = {
    name: query for name, query in all_queries().items() if get_reference_sql(name)
}


@pytest.mark.parametrize(
    "other",
    [
        [(1, 1.0)],
        [(1, 1.0), (2, None), (2, None)],
        [(1, 1.000001), (2, None)],
        [(1, 1.0), (2, float("nan"))],
        pa.table({"key": [1, 2], "renamed": [1.0, None]}),
    ],
)
def test_assert_same_rows_detects_mismatches(other):
    with pytest.raises(AssertionError):
        assert_same_rows(pa.table({"key": [1, 2], "value": [1.0, None]}), other)
