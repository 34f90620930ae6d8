import pytest

from creditloom.llm import queries, sql
from tests.comparison import assert_same_rows, run_sql


@pytest.mark.parametrize("name", sql.names())
def test_query_matches_reference_sql(spark, sample_dir, name):
    expected = run_sql(sql.statement(name), sample_dir)
    assert expected.num_rows >= 200
    assert_same_rows(getattr(queries, name)(spark, sample_dir), expected)
