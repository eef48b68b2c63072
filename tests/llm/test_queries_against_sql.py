"""Compare the exact corpus queries with their brute-force reference SQL."""

import pytest

from reeltally.llm import queries, queries_sql
from tests.support import assert_matches_sql

EXACT_REFERENCE_SQL = {
    queries.near_duplicates: queries_sql.NEAR_DUPLICATE_GROUPS_SQL,
    queries.repeated_passages: queries_sql.REMOVE_REPEATED_PASSAGES_SQL,
    queries.url_verdicts: queries_sql.URL_VERDICTS_SQL,
    queries.exact_duplicates: queries_sql.EXACT_DUPLICATE_GROUPS_SQL,
    queries.benchmark_contamination: queries_sql.BENCHMARK_HITS_SQL,
}


@pytest.mark.parametrize("query", EXACT_REFERENCE_SQL)
def test_query_matches_reference_sql(spark, sample_dir, query):
    assert_matches_sql(query(spark, sample_dir), sample_dir, EXACT_REFERENCE_SQL[query])
