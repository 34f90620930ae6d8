"""Check SQL-expressible queries against their reference SQL on tables with edge-case rows."""

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from creditloom import queries
from creditloom.queries import sql

FORBIDDEN_PLAN_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


def test_every_query_has_a_docstring():
    assert all(query.__doc__ for query in queries.discover_queries().values())
