"""End-to-end tests for the daily job."""

import json
from collections import defaultdict
from datetime import timedelta

import pytest

from reeltally.plans import daily
from reeltally.queries import runs
from reeltally.queries.snapshot import load_recorded_service
from reeltally.settings import DEFAULT_LIMITS, Limits
from reeltally.sources import tables
from tests.make import CSV_HEADER, make_movie_key, movie, make_response, revenue, upload
from tests.step_by_step import ReferencePipeline
from tests.support import (
    CREDENTIAL,
    NOW,
    assert_same_rows,
    index_by_key,
    reopen_warehouse,
    collect_rows,
    write_tables,
)


def run_reference_pipeline(folder, fresh=False):
    return (
        ReferencePipeline(folder, fresh)
        .ingest_files("run_1")
        .enrich("run_1", DEFAULT_LIMITS)
    )


def group_records_by_movie(pipeline):
    groups = defaultdict(list)
    for row in sorted(
        pipeline.revenue.values(), key=lambda r: (r["revenue_date"], r["id"])
    ):
        groups[row["source_movie_id"]].append(row)
    return groups


def assert_run_reports(spark, data_dir, expected, status="partial", error=None):
    metadata = expected.metadata()
    assert_same_rows(
        runs.daily_run(spark, data_dir),
        [
            {
                "movie_key": key,
                "movie_title": (
                    "Unknown movie [missing ID]" if key is None else rows[0]["title"]
                ),
                "imdb_id": None,
                **metadata.get(key, {}),
                **expected.takings(rows),
                "fetch_status": expected.queue.get(key, {}).get("status"),
                "attempt_count": expected.queue.get(key, {}).get("attempt_count"),
                "run_status": status,
                "run_error": error,
            }
            for key, rows in group_records_by_movie(expected).items()
        ],
    )


def test_daily_run_matches_reference(spark, data_dir):
    assert_run_reports(spark, data_dir, run_reference_pipeline(data_dir))


def test_daily_run_matches_reference_with_large_table_plans(
    spark, odd_dir, as_if_large
):
    assert_run_reports(spark, odd_dir, run_reference_pipeline(odd_dir))


def test_key_collision_fails_run_and_keeps_only_merged_revenue(spark, tmp_path):
    rows_by_table = {
        tables.BRONZE_REVENUE: [revenue(1, "2020-01-01", "Alpha", source_movie_id=5)],
        tables.MOVIE_CONTROL: [
            movie("Usurper", key=make_movie_key("Alpha")),
            movie("Old", key=5),
        ],
        tables.REVENUE_FILES: [
            upload("new.csv", CSV_HEADER + "2,2020-01-02,Beta,7,1,Acme\n")
        ],
    }
    folder = write_tables(tmp_path, rows_by_table)
    error = "Movie ID hash collision: different source identities share the same ID"
    assert_run_reports(
        spark, folder, ReferencePipeline(folder).ingest_files("run_1"), "failed", error
    )


def test_next_day_run_resets_budget_and_does_not_rewrite_unchanged_partitions(
    warehouse_of,
):
    first = upload(
        "one.csv",
        CSV_HEADER + "1,2020-01-01,Alpha,1,1,Acme\n2,2020-02-01,Alpha,2,1,Acme",
    )
    second = upload("two.csv", CSV_HEADER + "2,2020-02-01,Alpha,9,1,Acme", minute=-5)
    warehouse, limits = warehouse_of({tables.REVENUE_FILES: [first]}), Limits(
        daily_budget=2
    )
    daily.run_steps(warehouse, load_recorded_service(warehouse), "monday", NOW, limits)
    january_partition = next(
        name for name in warehouse.folders(tables.BRONZE_REVENUE) if "-01-01" in name
    )

    new_inputs = {
        tables.REVENUE_FILES: [second],
        tables.LOOKUP_RESPONSES: [make_response("Alpha")],
    }
    write_tables(warehouse.base.folder.root, new_inputs)
    warehouse, tomorrow = reopen_warehouse(warehouse), NOW + timedelta(days=1)
    daily.run_steps(
        warehouse, load_recorded_service(warehouse), "tuesday", tomorrow, limits
    )

    run_ids = index_by_key(warehouse.read(tables.BRONZE_REVENUE), "id", "run_id")
    assert run_ids == {"1": "monday", "2": "tuesday"}
    assert january_partition in warehouse.folders(tables.BRONZE_REVENUE)
    run_statuses = index_by_key(warehouse.read(tables.INGEST_RUNS), "run_id", "status")
    assert run_statuses == {"monday": "partial", "tuesday": "succeeded"}


def test_first_run_bootstraps_from_empty_state(spark, sample_dir):
    expected = run_reference_pipeline(sample_dir, fresh=True)
    result_df = runs.first_run_bootstrap(spark, sample_dir)
    assert_same_rows(
        result_df,
        [
            {name: expected.queue[key][name] for name in result_df.columns[:-2]}
            | expected.takings(rows)
            for key, rows in group_records_by_movie(expected).items()
        ],
    )


def test_failure_is_audited_and_retry_creates_all_tables(warehouse_of, monkeypatch):
    def raise_disk_full(*_):
        raise OSError(f"the disk is full of {CREDENTIAL}")

    warehouse = warehouse_of({})
    service = load_recorded_service(warehouse)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="disk"):
        patch.setattr(daily, "build_marts", raise_disk_full)
        daily.run_steps(warehouse, service, "run", NOW)
    (failed_run,) = collect_rows(warehouse.read(tables.INGEST_RUNS))
    error = {"type": "OSError", "message": "the disk is full of [REDACTED]"}
    assert (failed_run["status"], json.loads(failed_run["last_error"])) == (
        "failed",
        error,
    )

    warehouse = reopen_warehouse(warehouse)
    retry_at = NOW.replace(hour=13)
    daily.run_steps(warehouse, service, "run", retry_at)

    expected_run = failed_run | {
        "status": "succeeded",
        "last_error": None,
        "finished_at": retry_at,
    }
    assert collect_rows(warehouse.read(tables.INGEST_RUNS)) == [expected_run]
    assert warehouse.read(tables.FETCH_BATCHES).count() == 1
    assert all(map(warehouse.has, [*daily.STATE_TABLES, tables.FACT_DAILY_REVENUE]))
    (summary,) = collect_rows(warehouse.spark.table("report_data_quality_summary"))
    assert summary.pop("omdb_match_rate") is None
    assert set(summary.values()) == {0}
