"""Tests that compare query results with independent reference SQL run in DuckDB."""

import pytest
from pyspark.sql.functions import ifnull, lit

from reeltally.queries import (
    batches,
    batches_sql,
    lookups,
    lookups_sql,
    marts,
    marts_sql,
    runs,
    streams,
    streams_sql,
)
from tests.support import assert_matches_sql, index_by_key

JSON_REFERENCE_SQL = {
    lookups.redact_response_payloads: lookups_sql.REDACTED_PAYLOADS,
    batches.load_attempt_files: batches_sql.FILE_ATTEMPTS,
    batches.export_attempt_files: batches_sql.EXPORTED_ATTEMPTS,
    streams.stream_attempt_log: streams_sql.LOG_WITH_FILES,
}

DISTRIBUTOR_KEY_REFERENCE_SQL = {
    marts.dim_distributor: marts_sql.DISTRIBUTOR_NAMES,
    marts.fact_daily_revenue: marts_sql.REVENUE_FACTS,
    marts.report_movie_revenue: marts_sql.REVENUE_REPORT,
}


@pytest.mark.parametrize("query", JSON_REFERENCE_SQL)
def test_result_matches_sql_ignoring_payload_formatting(spark, data_dir, query):
    assert_matches_sql(
        query(spark, data_dir), data_dir, JSON_REFERENCE_SQL[query], as_json=["payload"]
    )


@pytest.mark.parametrize("query", DISTRIBUTOR_KEY_REFERENCE_SQL)
def test_result_matches_sql_ignoring_distributor_key(spark, data_dir, query):
    sql = DISTRIBUTOR_KEY_REFERENCE_SQL[query]
    assert_matches_sql(
        query(spark, data_dir), data_dir, sql, without=["distributor_key"]
    )


def test_revenue_report_matches_sql_with_large_table_plan(spark, odd_dir, as_if_large):
    report_df = marts.report_movie_revenue(spark, odd_dir)
    assert_matches_sql(
        report_df, odd_dir, marts_sql.REVENUE_REPORT, without=["distributor_key"]
    )


def test_distributor_keys_and_cleaned_names_correspond_one_to_one(spark, odd_dir):
    pairs_df = (
        marts.fact_daily_revenue(spark, odd_dir)
        .join(marts.silver_revenue(spark, odd_dir), "revenue_id")
        .select("distributor", "distributor_key", ifnull("distributor", lit("Unknown")))
        .toDF("distributor", "key", "name")
        .distinct()
    )
    names_by_key = index_by_key(
        marts.dim_distributor(spark, odd_dir), "distributor_key", "distributor_name"
    )
    assert None not in names_by_key
    assert index_by_key(pairs_df, "key", "name") == names_by_key
    assert len(index_by_key(pairs_df, "distributor")) == len(names_by_key)
