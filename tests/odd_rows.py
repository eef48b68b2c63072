"""A small test dataset covering all tables, in which nearly every row is an edge case.

All data is synthetic, including the credential and the corrupted text.
"""

import json
from datetime import date, timedelta

from reeltally.sources import tables
from tests.make import (
    CSV_HEADER,
    NOT_FOUND_PAYLOAD,
    parse_utc,
    batch,
    make_batch_file,
    make_delivery,
    make_movie_payload,
    held,
    make_movie_key,
    line,
    make_logged_attempt,
    movie,
    record,
    make_response,
    revenue,
    make_staged_attempt,
    upload,
)
from tests.support import CREDENTIAL, NOW

SPECIAL_CHARS_TITLE = 'Béta, "II" \\ 灯台\n🎬\x1b'
LONG_TITLE = "The Very Long Evening of the Lighthouse Keeper"
ALPHA = make_movie_key("Alpha", "2020-01-01", "N/A")
FADING_MOVIE_KEY = make_movie_key("Fading", "2022-12-26")
LOWEST, HIGHEST = -(2**63), 2**63 - 1

REVENUE = [
    # Ids sort as strings, so "10" precedes "9" and determines this title's movie key.
    revenue(9, "2020-01-01", "Alpha", "100.5", source_movie_id=ALPHA),
    revenue(
        10,
        "2020-01-01",
        "Alpha",
        source_movie_id=ALPHA,
        theaters=None,
        distributor="N/A",
    ),
    revenue(
        11,
        "2020-01-02",
        "Alpha",
        "0",
        source_movie_id=ALPHA,
        theaters=0,
        distributor=" Acme",
    ),
    revenue(
        12,
        "2020-06-30",
        "Alpha",
        "0.000000001",
        source_movie_id=ALPHA,
        distributor="Zed",
    ),
    revenue(
        13,
        "2020-12-28",
        "Alpha",
        source_movie_id=ALPHA,
        updated_at=parse_utc("2024-01-30"),
    ),
    revenue(14, "2021-01-03", "Alpha", "7", source_movie_id=1, distributor="\xa0N/A\t"),
    revenue(
        15,
        "2020-01-02",
        "alpha",
        "-5",
        source_movie_id=2,
        theaters=-1,
        distributor="n/a",
    ),
    revenue(
        16, "2020-01-09", " ALPHA　", "-5", source_movie_id=2, distributor="Unknown"
    ),
    revenue(
        17,
        "2021-01-01",
        SPECIAL_CHARS_TITLE,
        "50",
        theaters=None,
        distributor=None,
        run_id=None,
    ),
    revenue(18, "2021-01-01", "Tie", "50", source_movie_id=LOWEST, distributor=""),
    revenue(
        19, "2021-01-01", "Tie 2", "50", source_movie_id=HIGHEST, distributor="Unknown"
    ),
    revenue(
        20,
        "2021-02-01",
        LONG_TITLE,
        "-1",
        source_movie_id=3,
        loaded_at=parse_utc("2024-01-30 09:00"),
    ),
    revenue(
        21,
        "2021-03-01",
        LONG_TITLE + "s",
        "12345678901234567890.123456789",
        source_movie_id=3,
    ),
    revenue(22, "2024-12-01", "", source_movie_id=4, loaded_at=parse_utc("2024-01-13")),
    revenue(" ", "1500-03-01", "ab", source_movie_id=5),
    revenue("", "2023-03-01", "AB", source_movie_id=5, theaters=None),
    revenue(
        23, "2023-01-02", "Fading", "90000.000000001", source_movie_id=FADING_MOVIE_KEY
    ),
    *(
        revenue(
            100 + days_since_release,
            str(date(2022, 12, 26) + timedelta(days=days_since_release)),
            "Fading",
            str(9000 - 100 * days_since_release),
            source_movie_id=FADING_MOVIE_KEY,
            theaters=None if days_since_release == 9 else 90 - days_since_release,
        )
        for days_since_release in (0, 1, 2, 3, 5, 6, 7, 8, 9, 13, 28, 55, 56)
    ),
]

REVENUE_FILE_ROWS = [
    upload(
        "a.csv",
        CSV_HEADER + '30,2019-12-31,Alpha,1e2,,""\n9,2020-01-01,Alpha,100.50, 10,Acme',
        1,
    ),
    upload(
        "b.csv", '﻿"odd header\r\n\r\n31,2021-1-5,"New,\r\n""One""",-0,+3,\\\r\n\r\n', 1
    ),
    upload(
        "c.csv",
        CSV_HEADER + "30,2019-12-30,Alpha,5,1,Late\n22,2024-01-12,Swapped,100,10,\n",
        2,
    ),
    upload("empty.csv", ""),
    upload("header.csv", CSV_HEADER),
    upload(
        "cut.csv", CSV_HEADER + '32,2020-01-01,Fine,1,1,Acme\n33,2020-01-01,Cut,1,1,"Ac'
    ),
    upload("short.csv", CSV_HEADER + "34,2020-01-01,Short,1,1\n"),
    upload("invalid.csv", CSV_HEADER + "35,2020-02-30,Never,1,1,Acme\n"),
    upload("twice.csv", CSV_HEADER + "36,2020-01-01,Twice,1,1,Acme\n" * 2),
]

DELIVERIES = [
    make_delivery(run_id, minute)
    for run_id, minute in {
        "tie_b": 1,
        "tie_a": 1,
        "back": 3,
        "empty": 0,
        "invalid": 2,
        "repeats": 2,
        "old_run": 9,
    }.items()
]

REVENUE_STAGING_ROWS = [
    record("tie_a", "9", "2020-1-1", "Alpha", " 10050e-2 ", "\t10"),
    record("tie_a", "40", "2019-12-31", "Alpha", "0.0000000005", " ", None),
    record("tie_a", "15", "2020-01-02", "alpha", "6", "-1", "n/a"),
    record("tie_a", "11", "2020-01-02", "Alpha", "0", "0", "Acme"),
    record("tie_b", "40", "2019-11-30", "Alpha", "-0.0000000005", None, ""),
    record("tie_b", "22", "2024-01-12", "Swapped"),
    record("back", "15", "2020-01-02", "alpha", "-5", "-1", "n/a"),
    record("back", "40", "2020-03-01", "Moved"),
    record("invalid", "41", "2020-01-01", "Good"),
    record("invalid", "41", "2021", "Bad twin", "1,000", "12.0"),
    record("invalid", None, None, None, None, None, None),
    record("invalid", None, "0000-01-01", "\xa0", "NaN", "1e3"),
    record("invalid", " ", " 2020-01-01", "Huge", "1e29", "9223372036854775808"),
    record("invalid", " ", "2020-01-01\n", "Digits", "١٢", "١٢"),
    record("repeats", "42", "2020-01-01", "Copy"),
    record("repeats", "42", "2020-01-01", "Copy"),
    record("repeats", "43", "2020-01-01", "Conflict", distributor=None),
    record("repeats", "43", "2020-01-01", "Conflict", distributor=""),
    record("repeats", "40", "2019-11-30", "Alpha", "3"),
    record("old_run", "13", "2020-12-28", "Alpha"),
    record("unlisted", "44", "2020-01-01", "Ghost"),
]

QUEUE = [
    movie("Alpha", distributor="N/A", estimated_release_year=1999),
    movie(
        "Fading",
        "2022-12-26",
        status="succeeded",
        attempt_count=2,
        matched_imdb_id="zz1",
    ),
    movie("Alpha", key=1, status="succeeded", matched_imdb_id="zz1", attempt_count=1),
    movie(
        " ALPHA　",
        key=2,
        status="needs_review",
        last_attempt_id="doubt",
        attempt_count=1,
    ),
    movie(
        "Gone",
        key=3,
        status="needs_review",
        last_attempt_id="lost",
        matched_imdb_id="N/A",
    ),
    movie(
        "No status", key=4, status=None, matched_imdb_id="N/A", active_batch_id="done"
    ),
    movie(
        "Once found",
        key=5,
        status="retry_pending",
        last_success_at=parse_utc("2024-01-01"),
    ),
    movie(
        "Due now",
        key=LOWEST,
        status="retry_pending",
        next_retry_at=NOW,
        matched_imdb_id=" ",
    ),
    movie(
        "Not yet",
        key=6,
        next_retry_at=NOW + timedelta(microseconds=1),
        matched_imdb_id=" ",
    ),
    movie("Last year", key=LOWEST + 1),
    movie("Nowhere", key=LOWEST + 2),
    movie("Series", key=LOWEST + 3),
    movie("Unrecorded", key=LOWEST + 4),
    movie("Limited", key=HIGHEST - 1),
    movie("Last year", key=HIGHEST),
    *(
        held("Passing", key, "passes", matched_imdb_id="zz2")
        for key in (10, 11, 12, 13, 14)
    ),
    held("Second", 15, "passes_too"),
    held("Finals", 16, "two_finals"),
    held("Idle", 17, "no_rows"),
    held("Last year", -20, "to_ask"),
    held("Echo", 21, "to_ask"),
    held("Due now", 22, "to_ask"),
    held("Due now", -23, "to_ask", last_success_at=parse_utc("2024-01-01")),
    held("Due now", 24, "nameless"),
    held("Saved", 25, "saved"),
    held("Orphan", 26, "not_in_ledger"),
]

RESPONSES = [
    make_response("Due now"),
    make_response("Due now"),
    make_response(
        "Alpha",
        2019,
        text=make_movie_payload(
            "Alpha!", 2019, Year=2019, Poster=f"x?key={CREDENTIAL}"
        ),
    ),
    make_response(
        "Last year",
        text='{\n "Response": "False",\n "Error": "\\u00a0MOVIE NOT FOUND! "\n}',
    ),
    make_response("Last year", 2019),
    make_response("Nowhere", text=NOT_FOUND_PAYLOAD),
    make_response("Nowhere", 2019, text=NOT_FOUND_PAYLOAD),
    make_response("Series", text=make_movie_payload("Series", Type="series")),
    make_response("Series", 2019),
    make_response(
        "Limited",
        text='{"Response": "False", "Error": "Request LIMIT for this API key"}',
    ),
    make_response(
        "Echo",
        text=json.dumps({"Error": f"Bad API key {CREDENTIAL}", CREDENTIAL: [None]}),
    ),
    make_response(
        "Escaped",
        text='{"Error": "\\u0064emo-key-0000 é", "Poster": ["DEMO-KEY-0000"]}',
    ),
    make_response("No id", text=make_movie_payload("No id", imdbID="")),
    make_response("Nested id", text=make_movie_payload("Nested id", imdbID={})),
    make_response("Boolean", text=make_movie_payload("Boolean", Response=True)),
    make_response("Not there", status=404, text=NOT_FOUND_PAYLOAD),
    make_response("Busy", status=429, text=None),
    make_response("Forbidden", status=403, text=f"<html>{CREDENTIAL}</html>"),
    make_response("Down", status=500, text=""),
    make_response("Dropped", status=None),
    make_response("Array", text=f"[{NOT_FOUND_PAYLOAD}]"),
    make_response("Cut", text=NOT_FOUND_PAYLOAD[:-1]),
    make_response("Trailing", text=NOT_FOUND_PAYLOAD + " and more"),
    make_response("Null error", text='{"Error": null}'),
]


def _make_failed_attempt(
    attempt_number, offset_seconds, outcome="retry_pending", **overrides
):
    requested_at = parse_utc("2024-01-09 23:58") + timedelta(seconds=offset_seconds)
    fields = {
        "requested_at": requested_at,
        "loaded_at": parse_utc("2024-01-12"),
    } | overrides
    return make_logged_attempt(
        f"failure{attempt_number}", "late", FADING_MOVIE_KEY, outcome, **fields
    )


LOGGED_ATTEMPTS = [
    make_logged_attempt(
        "first",
        "done",
        FADING_MOVIE_KEY,
        payload=make_movie_payload("Fading", Genre="Drama, Comedy ,,Drama"),
    ),
    make_logged_attempt(
        "same",
        "done",
        FADING_MOVIE_KEY,
        payload=make_movie_payload("Fading", Genre="Drama, Comedy ,,Drama"),
    ),
    make_logged_attempt(
        "tie",
        "done",
        FADING_MOVIE_KEY,
        payload=make_movie_payload("N/A", Genre=" ,Unknown,War", imdbRating=6.5),
    ),
    make_logged_attempt(
        "undated",
        "done",
        FADING_MOVIE_KEY,
        requested_at=None,
        payload=make_movie_payload("Undated"),
    ),
    make_logged_attempt(
        "old key",
        "done",
        1,
        payload=make_movie_payload("", Genre="N/A", Year="2019–2020", imdbVotes=12),
    ),
    make_logged_attempt(
        "nested",
        "done",
        4,
        payload=make_movie_payload(None, Genre=["Drama"], Country={}, imdbRating="7,1"),
    ),
    make_logged_attempt(
        "not json",
        "done",
        5,
        payload="<html>",
        requested_title=None,
        requested_year=2018,
    ),
    make_logged_attempt(
        "empty", "done", 99, payload="{}", loaded_at=parse_utc("2024-01-07")
    ),
    make_logged_attempt("not final", "done", 3, is_final=False),
    make_logged_attempt("null final", "done", 3, is_final=None),
    make_logged_attempt(
        "doubt",
        "unknown",
        2,
        "needs_review",
        payload=make_movie_payload("[A]", Year=2021, Type="Movie"),
    ),
    make_logged_attempt(
        "no outcome", "two_finals", 2, None, run_id="unknown_run", payload="[1]"
    ),
    _make_failed_attempt(1, 0),
    _make_failed_attempt(2, 0, "quota_exceeded"),
    _make_failed_attempt(3, 299.999999),
    _make_failed_attempt(4, 599.999999),
    _make_failed_attempt(5, 700, "configuration_error"),
    _make_failed_attempt(6, 100, run_id="other_run"),
]

STAGED_ATTEMPTS = [
    make_staged_attempt("s1", "passes", 10, "not_found", is_final=None),
    make_staged_attempt(
        "s2",
        "passes",
        10,
        requested_title=SPECIAL_CHARS_TITLE,
        payload='{\n"imdbID": "é", "n": 7.0}',
    ),
    make_staged_attempt(
        "s3", "passes", 11, "quota_exceeded", http_status=429, payload="[1]"
    ),
    make_staged_attempt(
        "first", "passes", 12, "retry_pending", requested_at=None, error_message="Down"
    ),
    make_staged_attempt("s4", "passes", 13, None, requested_year=None),
    make_staged_attempt("s4", "passes_too", 15, payload="not json"),
    make_staged_attempt(
        "s5", "two_finals", 16, payload=make_movie_payload("Escaped é", imdbRating=7.0)
    ),
    make_staged_attempt(
        "s6",
        "two_finals",
        16,
        payload=make_movie_payload(SPECIAL_CHARS_TITLE, Plot=None),
    ),
    make_staged_attempt("s7", "unassigned", LOWEST),
    make_staged_attempt("s8", "repeated", 16),
    make_staged_attempt("s8", "repeated", 16),
    make_staged_attempt("s9", "done", HIGHEST, staged_batch_id="foreign"),
    *(
        make_staged_attempt("s10", batch_id, 1)
        for batch_id in ("", "007", "7", "a/b=c%20 *", "É", "é")
    ),
]

BATCH_FILES = [
    make_batch_file(
        "saved",
        "",
        line("f1", "saved", 25, "quota_exceeded", extra=1) + "\r",
        "\xa0",
        "",
    ),
    make_batch_file("copy", line("f1", "saved", 26), line("first", "x", 1), minute=-1),
    make_batch_file(
        "twins",
        line("f2", "twins", LOWEST),
        line("f2", "twins", HIGHEST, payload="text"),
    ),
    make_batch_file(
        "other",
        line(
            "f3",
            "else",
            1,
            payload={"imdbID": 7},
            requested_at="2024-01-05T06:00:00+02:00",
        ),
    ),
    make_batch_file("blank"),
    make_batch_file(
        "done",
        '{"attempt_id": "f4", "batch_id": "", "run_id": "", "source_movie_id": 0}',
    ),
    make_batch_file(
        "damaged",
        line("f5", "damaged", 1),
        "",
        line(None, "damaged", 1),
        line("f6", "damaged", 2**63),
        line("f7", "damaged", 1.0),
        line("f8", "damaged", "1"),
        line(8, "damaged", None),
        line("f9", "damaged", 1, is_final="true"),
        line("f10", "damaged", 1, requested_at="no clock"),
        line("f11", "damaged", 1, requested_title=["x"]),
        line("f12", "damaged", 1)[:40],
        "[1, 2]",
    ),
]

LEDGER = [
    batch("done", "loaded", 10, loaded_at=parse_utc("2024-01-05 04:30")),
    batch("late", "loaded", 5, created_at=parse_utc("2024-01-09 23:57")),
    batch("nothing", "loaded", 0, 0),
    batch(
        "today",
        "loaded",
        880,
        900,
        run_id="other_run",
        created_at=NOW - timedelta(hours=1),
    ),
    batch("passes", "loading", 5, last_error="Old trouble", error_stage="load"),
    batch("passes_too", "loading", 1, file_uri=None),
    batch("no_rows", "loading", 0),
    batch(
        "lost_rows", "loading", 3, file_uri="saved /twins.ndjson", stop_requested=True
    ),
    batch("two_finals", "loading", 2),
    batch("unassigned", "loading", 1),
    batch("repeated", "loading", 2),
    batch("foreign", "loading", 1),
    batch("to_ask", "creating", 0, 3, created_at=NOW - timedelta(minutes=59)),
    batch("nameless", "creating", file_uri=None),
    batch("no_movies", "creating"),
    batch("saved", "creating"),
    *(
        batch(batch_id, "ready", 1)
        for batch_id in ("twins", "other", "blank", "damaged", "no_file")
    ),
    batch("strange", "Loaded", 1),
]

RUNS = [
    {"run_id": "old_run", "status": "running", "started_at": parse_utc("2024-01-05")},
    {
        "run_id": "idle_run",
        "status": "failed",
        "started_at": parse_utc("2024-01-06"),
        "finished_at": parse_utc("2024-01-06 00:00:01.000001"),
        "last_error": "{}",
    },
]

ROWS_BY_TABLE = {
    tables.BRONZE_REVENUE: REVENUE,
    tables.REVENUE_FILES: REVENUE_FILE_ROWS,
    tables.REVENUE_DELIVERIES: DELIVERIES,
    tables.REVENUE_STAGING: REVENUE_STAGING_ROWS,
    tables.MOVIE_CONTROL: QUEUE,
    tables.LOOKUP_RESPONSES: RESPONSES,
    tables.ATTEMPT_LOG: LOGGED_ATTEMPTS,
    tables.STAGED_ATTEMPTS: STAGED_ATTEMPTS,
    tables.ATTEMPT_FILES: BATCH_FILES,
    tables.FETCH_BATCHES: LEDGER,
    tables.INGEST_RUNS: RUNS,
}
