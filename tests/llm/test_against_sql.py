import pytest

from forecourt.llm import queries, queries_sql
from tests.compare import assert_tables_equal, run_sql


@pytest.mark.parametrize("name", ["jaccard_join", "url_filter"])
def test_query_matches_reference_sql(spark, small_dir, name):
    expected = run_sql(getattr(queries_sql, name.upper()), small_dir)
    assert_tables_equal(getattr(queries, name)(spark, small_dir), expected)
