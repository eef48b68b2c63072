"""Streaming tests with incremental, out-of-order input and simulated crashes between runs."""

import random
from datetime import timedelta
from pathlib import Path

import pytest

from reeltally.queries import marts_sql, streams, streams_sql
from reeltally.queries.batches import with_imdb_id
from reeltally.sources import tables
from reeltally.sources.tables import (
    ATTEMPT_FILES,
    ATTEMPT_LOG,
    FETCH_BATCHES,
    REVENUE_DELIVERIES,
)
from reeltally.sources.warehouse import Write
from reeltally.streaming import attempts, deliveries, monitors
from reeltally.streaming.runner import stream_table, stream_text_files
from tests import odd_rows
from tests.make import batch, line, make_logged_attempt
from tests.step_by_step import ReferencePipeline
from tests.support import (
    NOW,
    assert_matches_sql,
    assert_same_rows,
    index_by_key,
    column,
    make_dataframe,
    reopen_warehouse,
    write_tables,
)


def run_stream_with_replays(warehouse, start, input_batches):
    """Write each input batch and restart the stream to process it.

    Between runs, delete the latest checkpoint commit file to simulate a crash, so that Spark
    replays the last micro-batch.
    """
    for input_batch in input_batches:
        for commit_file in sorted(
            Path(warehouse.folder.root).glob("_streams/*/commits/[0-9]")
        )[-1:]:
            for file in commit_file.parent.glob(f"*{commit_file.name}*"):
                file.unlink()
        write_tables(warehouse.base.folder.root, input_batch)
        warehouse = reopen_warehouse(warehouse)
        start(warehouse).awaitTermination()
    return warehouse


def make_table_stream_starter(start, table):
    return lambda warehouse: start(warehouse, stream_table(warehouse.base, table))


def make_out_of_order_log_batches():
    rows = random.Random(4).sample(
        odd_rows.LOGGED_ATTEMPTS, len(odd_rows.LOGGED_ATTEMPTS)
    )
    return [{ATTEMPT_LOG: rows[offset::3]} for offset in range(3)]


@pytest.fixture
def feed_deliveries(warehouse_of):
    def run(start):
        sorted_rows = sorted(
            odd_rows.DELIVERIES, key=lambda row: (row["delivered_at"], row["run_id"])
        )
        input_batches = [
            {REVENUE_DELIVERIES: rows}
            for rows in (sorted_rows[:3], sorted_rows[3:5], sorted_rows[5:])
        ]
        warehouse = warehouse_of(odd_rows.ROWS_BY_TABLE | {REVENUE_DELIVERIES: []})
        return run_stream_with_replays(
            warehouse,
            make_table_stream_starter(start, REVENUE_DELIVERIES),
            input_batches,
        )

    return run


def test_deliveries_in_one_micro_batch_are_upserted_sequentially(spark, sample_dir):
    expected = ReferencePipeline(sample_dir).merge_deliveries(register_each=True)
    assert_same_rows(
        streams.stream_revenue_upsert(spark, sample_dir), expected.revenue.values()
    )


def test_deliveries_in_one_micro_batch_register_movies_sequentially(spark, sample_dir):
    expected = ReferencePipeline(sample_dir).merge_deliveries(register_each=True)
    result_df = streams.stream_movie_registration(spark, sample_dir)
    assert_same_rows(
        result_df,
        [
            {name: movie.get(name) for name in result_df.columns}
            | {"registered_by": expected.registered_by.get(key)}
            for key, movie in expected.queue.items()
        ],
    )


def test_streaming_csv_ingest_matches_batch_ingest(spark, warehouse_of, odd_dir):
    def start(warehouse):
        uploads_df = stream_table(warehouse.base, tables.REVENUE_FILES)
        return deliveries.start_file_ingest(warehouse, uploads_df, "run_1")

    expected = ReferencePipeline(odd_dir).ingest_files("run_1").revenue.values()
    assert_same_rows(streams.stream_revenue_files(spark, odd_dir), expected)

    input_batches = [
        {tables.REVENUE_FILES: rows}
        for rows in (odd_rows.REVENUE_FILE_ROWS[:3], odd_rows.REVENUE_FILE_ROWS[3:])
    ]
    restarted = run_stream_with_replays(
        warehouse_of({tables.BRONZE_REVENUE: odd_rows.REVENUE}), start, input_batches
    )
    assert_same_rows(restarted.read(tables.BRONZE_REVENUE), expected)


def test_revenue_ingest_survives_restarts(feed_deliveries, odd_dir):
    warehouse = feed_deliveries(deliveries.start_revenue_ingest)
    expected = ReferencePipeline(odd_dir).merge_deliveries(register_each=True)
    assert_same_rows(warehouse.read(tables.BRONZE_REVENUE), expected.revenue.values())
    assert_same_rows(warehouse.read(tables.MOVIE_CONTROL), expected.queue.values())
    rejected_df = warehouse.read(tables.DELIVERY_LOG).filter("error IS NOT NULL")
    assert sorted(column(rejected_df, "run_id")) == ["empty", "invalid", "repeats"]


def test_daily_totals_survive_restarts(feed_deliveries, odd_dir):
    totals_df = feed_deliveries(deliveries.start_daily_totals).read(
        deliveries.DAILY_TOTALS
    )
    assert_matches_sql(totals_df, odd_dir, streams_sql.DAILY_TOTALS)


def test_batch_files_are_logged_once_and_corrupt_files_are_reported(
    warehouse_of, odd_dir
):
    files = sorted(
        odd_rows.BATCH_FILES, key=lambda row: (row["saved_at"], row["file_uri"])
    )
    warehouse = run_stream_with_replays(
        warehouse_of({ATTEMPT_LOG: odd_rows.LOGGED_ATTEMPTS}),
        make_table_stream_starter(attempts.start_attempt_log, ATTEMPT_FILES),
        [{ATTEMPT_FILES: files[:3]}, {ATTEMPT_FILES: files[3:]}],
    )
    log_df = with_imdb_id(warehouse.read(ATTEMPT_LOG))
    assert_matches_sql(log_df, odd_dir, streams_sql.LOG_WITH_FILES, as_json=["payload"])
    unreadable_df = warehouse.read(tables.UNREADABLE_ATTEMPT_FILES)
    assert index_by_key(unreadable_df, "file_uri", "first_bad_line") == {
        "saved /damaged.ndjson": 3
    }


def test_batch_files_can_be_streamed_from_a_folder(spark, warehouse_of, tmp_path):
    (tmp_path / "one.ndjson").write_text(
        f"{line('a', 'one', 1)}\n{line('b', 'one', 2)}\n"
    )
    warehouse = warehouse_of({})
    files_df = stream_text_files(spark, str(tmp_path), ATTEMPT_FILES)
    attempts.start_attempt_log(warehouse, files_df).awaitTermination()
    assert index_by_key(
        warehouse.read(ATTEMPT_LOG), "attempt_id", "source_movie_id"
    ) == {"a": 1, "b": 2}


@pytest.mark.parametrize(
    ("start", "table", "sql"),
    [
        (
            attempts.start_latest_metadata,
            attempts.LATEST_METADATA,
            marts_sql.CURRENT_METADATA,
        ),
        (
            monitors.start_request_usage,
            monitors.REQUEST_USAGE,
            streams_sql.REQUEST_USAGE,
        ),
        (
            monitors.start_outage_watch,
            monitors.SERVICE_OUTAGES,
            streams_sql.SERVICE_OUTAGES,
        ),
    ],
    ids=["metadata", "usage", "outages"],
)
def test_log_streams_handle_out_of_order_input_and_restarts(
    warehouse_of, odd_dir, start, table, sql
):
    warehouse = run_stream_with_replays(
        warehouse_of({}),
        make_table_stream_starter(start, ATTEMPT_LOG),
        make_out_of_order_log_batches(),
    )
    assert not warehouse.read(table).isEmpty()
    ordering_columns = ["requested_at", "loaded_at", "attempt_id"]
    assert_matches_sql(warehouse.read(table), odd_dir, sql, without=ordering_columns)


@pytest.mark.parametrize("claims_first", [True, False])
def test_overdue_alerts_do_not_depend_on_stream_arrival_order(
    warehouse_of, odd_dir, claims_first
):
    def start(warehouse):
        input_dfs = (
            stream_table(warehouse.base, table)
            for table in (FETCH_BATCHES, ATTEMPT_LOG)
        )
        return monitors.start_overdue_monitor(warehouse, *input_dfs, clock=lambda: NOW)

    input_batches = [
        {FETCH_BATCHES: odd_rows.LEDGER},
        {ATTEMPT_LOG: odd_rows.LOGGED_ATTEMPTS},
    ]
    warehouse = run_stream_with_replays(
        warehouse_of({}), start, input_batches if claims_first else input_batches[::-1]
    )
    alerts_df = warehouse.read(monitors.OVERDUE_BATCHES)
    assert_matches_sql(alerts_df, odd_dir, streams_sql.OVERDUE_BATCHES)

    monitors.raise_overdue_alerts(warehouse, NOW + timedelta(minutes=1))
    updated_alerts_df = warehouse.read(monitors.OVERDUE_BATCHES)
    assert column(updated_alerts_df.subtract(alerts_df), "batch_id") == ["to_ask"]


def test_rewritten_table_streams_each_row_exactly_once(warehouse_of):
    source = warehouse_of({ATTEMPT_LOG: [make_logged_attempt("a", "batch", 1)]})
    sink = warehouse_of({})
    for _ in range(2):
        source.publish("rewrite", Write(ATTEMPT_LOG, source.read(ATTEMPT_LOG)))
        monitors.start_request_usage(
            sink, stream_table(source, ATTEMPT_LOG)
        ).awaitTermination()
    assert column(sink.read(monitors.REQUEST_USAGE), "requests") == [1]


def test_stream_skips_uncommitted_writes_and_keeps_no_per_row_state(
    spark, warehouse_of
):
    def build_append(*attempt_ids):
        attempts_df = make_dataframe(
            spark,
            ATTEMPT_LOG.ddl,
            [make_logged_attempt(attempt_id, "batch", 1) for attempt_id in attempt_ids],
        )
        return source.appending(ATTEMPT_LOG, attempts_df)

    source, sink = warehouse_of({}), warehouse_of({})
    source.publish("log", build_append(*map(str, range(50))))
    source.draft(build_append("abandoned"))
    query = monitors.start_request_usage(sink, stream_table(source, ATTEMPT_LOG))
    query.awaitTermination()
    assert column(sink.read(monitors.REQUEST_USAGE), "requests") == [50]
    assert [
        state["numRowsTotal"] for state in query.lastProgress["stateOperators"]
    ] == [1]


def test_updates_to_a_published_row_propagate_to_the_stream(spark, warehouse_of):
    source, sink = warehouse_of({}), warehouse_of({})
    for reserved_counts in ([10], [8, 6]):
        for reserved in reserved_counts:
            ledger_df = make_dataframe(
                spark, FETCH_BATCHES.ddl, [batch("slow", "creating", reserved=reserved)]
            )
            source.publish("claim", Write(FETCH_BATCHES, ledger_df))
        input_dfs = (
            stream_table(source, table) for table in (FETCH_BATCHES, ATTEMPT_LOG)
        )
        monitors.start_overdue_monitor(
            sink, *input_dfs, clock=lambda: NOW
        ).awaitTermination()
        assert column(sink.read(monitors.OVERDUE_BATCHES), "reserved_requests") == [
            reserved
        ]


def test_concurrent_streams_can_share_a_warehouse(warehouse_of, odd_dir):
    warehouse = warehouse_of({})
    active_queries = [
        start(
            warehouse,
            stream_table(warehouse.base, ATTEMPT_LOG),
            every="100 milliseconds",
        )
        for start in (monitors.start_request_usage, monitors.start_outage_watch)
    ]
    try:
        for input_batch in make_out_of_order_log_batches():
            write_tables(warehouse.base.folder.root, input_batch)
            for query in active_queries:
                query.processAllAvailable()
    finally:
        for query in active_queries:
            query.stop()
    read_published = reopen_warehouse(warehouse).read
    assert_matches_sql(
        read_published(monitors.REQUEST_USAGE), odd_dir, streams_sql.REQUEST_USAGE
    )
    assert_matches_sql(
        read_published(monitors.SERVICE_OUTAGES), odd_dir, streams_sql.SERVICE_OUTAGES
    )
