"""Tests for materialized marts, dashboard parameters and report query plans."""

from datetime import date

import pytest

from reeltally.analytics.audits import declared_rules
from reeltally.operators.quality import reconcile_layers
from reeltally.plans.marts import REPORTS, build_marts
from reeltally.queries import audits, identity, lookups, marts, marts_sql
from reeltally.sources import tables
from reeltally.sources.warehouse import Warehouse, Write
from tests.make import revenue
from tests.support import (
    CREDENTIAL,
    assert_matches_sql,
    column,
    make_dataframe,
    collect_rows,
)

DATE_RANGE = {"start": date(2020, 1, 2), "end": date(2021, 1, 1)}


@pytest.fixture(scope="module")
def built_dir(spark, odd_dir, tmp_path_factory):
    """Return a warehouse directory with marts built from the edge-case rows, but no raw tables."""
    marts_dir = str(tmp_path_factory.mktemp("marts"))
    build_marts(Warehouse(spark, marts_dir, Warehouse(spark, odd_dir)))
    return marts_dir


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_report_from_marts_matches_reference_sql_on_raw_tables(
    spark, built_dir, odd_dir
):
    marts.report_movie_revenue(spark, built_dir)
    report_df = spark.sql("SELECT * FROM report_movie_revenue")
    assert_matches_sql(
        report_df, odd_dir, marts_sql.REVENUE_REPORT, without=["distributor_key"]
    )


def test_rebuild_removes_stale_data(spark, warehouse_of):
    rows = [
        revenue(1, "2020-01-01", "Kept"),
        revenue(2, "2020-02-01", "Gone", distributor="Old"),
    ]
    warehouse = warehouse_of({tables.BRONZE_REVENUE: rows})
    build_marts(warehouse)
    filtered_df = warehouse.read(tables.BRONZE_REVENUE).filter("id = '1'")
    warehouse.publish("shrink", Write(tables.BRONZE_REVENUE, filtered_df))

    rebuilt_marts = build_marts(warehouse)

    assert column(rebuilt_marts[tables.DIM_DISTRIBUTOR], "distributor_name") == ["Acme"]
    assert len(warehouse.folders(tables.FACT_DAILY_REVENUE)) == 1
    assert [spark.table(name).count() for name in REPORTS] == [1, 1, 1]


def test_reconciliation_computes_metrics_independently_per_layer(spark):
    bronze_df = make_dataframe(
        spark, "id string, revenue int", [("a", 1), ("b", 2), ("c", 4)]
    )
    silver_df = make_dataframe(
        spark,
        "revenue_id string, source_movie_id long, revenue int",
        [("a", 1, 1), ("b", 2, 2)],
    )
    fact_df = make_dataframe(
        spark,
        "revenue_id string, movie_key long, distributor_key long, revenue int",
        [("a", 1, 7, 1)] * 3 + [("a ", 2, 8, 2), (" ", None, None, 4), (" ", 1, 7, 0)],
    )
    movies_df = make_dataframe(
        spark, "movie_key long", [(1,), (1,), (None,), (None,), (9,)]
    )
    distributors_df = make_dataframe(
        spark, "distributor_key long", [(7,), (7,), (7,), (None,)]
    )

    (summary,) = collect_rows(
        reconcile_layers(bronze_df, silver_df, fact_df, movies_df, distributors_df)
    )

    assert summary == summary | {
        "silver_minus_bronze_rows": -1,
        "silver_minus_bronze_revenue": -4,
        "gold_minus_silver_revenue": 6,
        "gold_missing_revenue_id_count": 2,
        "gold_duplicate_revenue_id_count": 2,
        "missing_movie_dimension_key_count": 2,
        "duplicate_movie_key_count": 1,
        "duplicate_distributor_key_count": 2,
        "fact_rows_without_movie_dimension": 2,
        "fact_rows_without_distributor_dimension": 2,
        "revenue_without_movie_dimension": 6,
        "omdb_match_rate": 0.5,
    }


def test_counts_constraint_violations(spark):
    rows = [revenue(1, "2020-01-01", "Copy")] * 3 + [revenue(2, "2020-01-01", None)]
    table = tables.BRONZE_REVENUE
    assert declared_rules(make_dataframe(spark, table.ddl, rows), table).first() == (
        table.name,
        4,
        1,
        2,
    )


@pytest.mark.parametrize(
    "query",
    [
        marts.report_movie_revenue,
        marts.report_data_quality_summary,
        lookups.lookup_due_movies,
        lookups.remaining_request_budget,
        audits.match_rate_history,
        identity.similar_title_candidates,
    ],
)
def test_query_plans_contain_no_cross_joins_python_udfs_or_credentials(
    spark, odd_dir, plan_of, query
):
    plan = plan_of(query(spark, odd_dir))
    for forbidden in ("CartesianProduct", "NestedLoopJoin", "Python", CREDENTIAL):
        assert forbidden not in plan
