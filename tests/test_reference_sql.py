"""Every query that has reference SQL returns the same rows as DuckDB does.

Runs over the table set with nulls, repeated rows and repeated keys, where
the edge cases live.
"""

from __future__ import annotations

import pytest

from critiq.plans import (
    discovery_queries,
    file_queries,
    insight_queries,
    operator_queries,
    review_queries,
    stream_queries,
    transaction_queries,
)
from tests.compare import assert_same_bag, duck_rows

MODULES = (
    discovery_queries, review_queries, insight_queries, transaction_queries, file_queries, operator_queries, stream_queries,
)


def _pairs():
    found = []
    for mod in MODULES:
        for attr in dir(mod):
            if not attr.endswith("_SQL") or attr.startswith("_"):
                continue
            base = attr[: -len("_SQL")].lower()
            fn = getattr(mod, base, None) or getattr(mod, base + "_query", None)
            if callable(fn) and fn.__module__ == mod.__name__ and isinstance(getattr(mod, attr), str):
                found.append(pytest.param(fn, getattr(mod, attr), id=f"{mod.__name__.rsplit('.', 1)[1]}.{base}"))
    return found


@pytest.mark.parametrize("query, sql", _pairs())
def test_matches_reference_sql(spark, odd_dir, query, sql):
    columns, rows = duck_rows(odd_dir, sql)
    assert_same_bag(query(spark, odd_dir), rows, columns=columns)
