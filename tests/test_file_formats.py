"""Tests for revenue CSV parsing and the JSON Lines archive. Malformed inputs are synthetic."""

import json
import random
from pathlib import Path
from urllib.parse import unquote

import pytest

from reeltally.plans import ingest
from reeltally.queries.ingest import load_revenue_csv
from reeltally.sources import inbox, revenue_csv, tables
from reeltally.sources.attempt_lines import parse_lines
from reeltally.sources.batch_archive import BatchArchive
from reeltally.sources.revenue_csv import parse_csv_texts, read_csv_files
from tests import odd_rows
from tests.make import CSV_HEADER, make_staged_attempt, upload
from tests.step_by_step import parse_csv
from tests.support import (
    assert_same_rows,
    index_by_key,
    column,
    make_dataframe,
    collect_rows,
    stored,
)


def expected_records(uploads):
    return [
        {"file_uri": file["file_uri"]} | record
        for file in uploads
        for record in parse_csv(file["file_text"]) or []
    ]


def generate_random_csv(rng):
    def random_field():
        text = "".join(rng.choices('a1 ,"\\\n\ré#', k=rng.randrange(4)))
        if set(text) & set(',"\n\r') or rng.random() < 0.2:
            return '"' + text.replace('"', '""') + '"'
        return text

    def random_record():
        fields = [random_field() for _ in range(rng.choices([5, 6, 7], [1, 30, 1])[0])]
        return ",".join(fields) + rng.choice(["\n", "\r\n", "\n\n", "\n\r\n"])

    text = CSV_HEADER + "".join(random_record() for _ in range(rng.randrange(5)))
    return text[: len(text) - rng.choice([0, 0, 0, 3, 7])].removesuffix("\r")


def test_csv_distinguishes_null_from_quoted_empty_and_preserves_whitespace(spark):
    text = CSV_HEADER + ',"", a ,"b,\r\n""c""",\\,\rd\r\n'
    parsed = parse_csv_texts(
        make_dataframe(spark, tables.REVENUE_FILES.ddl, [upload("f", text)])
    )
    assert parsed.records.collect() == [
        ("f", None, "", " a ", 'b,\r\n"c"', "\\", "\rd")
    ]


@pytest.mark.parametrize("on_disk", [False, True])
def test_random_csv_files_match_reference_parser(spark, tmp_path, on_disk):
    rng = random.Random(7)
    uploads = [
        upload(f"file:{tmp_path}/{n}.csv", generate_random_csv(rng)) for n in range(400)
    ]
    if on_disk:
        for file in uploads:
            Path(file["file_uri"].removeprefix("file:")).write_bytes(
                file["file_text"].encode()
            )
        parsed = read_csv_files(spark, str(tmp_path))
    else:
        parsed = parse_csv_texts(
            make_dataframe(spark, tables.REVENUE_FILES.ddl, uploads)
        )

    readable = {
        file["file_uri"]: parse_csv(file["file_text"]) is not None for file in uploads
    }
    assert set(readable.values()) == {True, False}
    assert index_by_key(parsed.files, "file_uri", "readable") == readable
    assert_same_rows(parsed.records, expected_records(uploads))


def test_long_field_is_not_truncated(spark):
    title = 'a"\n,' * 200_000
    text = CSV_HEADER + '1,2020-01-01,"' + title.replace('"', '""') + '",1,1,Acme'
    parsed = parse_csv_texts(
        make_dataframe(spark, tables.REVENUE_FILES.ddl, [upload("f", text)])
    )
    assert column(parsed.records, "title") == [title]


def test_uploads_are_staged(spark, data_dir):
    expected = expected_records(stored(data_dir, tables.REVENUE_FILES))
    assert_same_rows(load_revenue_csv(spark, data_dir), expected)


def test_reload_overwrites_staging_and_reports_unreadable_files(warehouse_of, odd_dir):
    warehouse = warehouse_of(odd_dir)
    counts = [
        ingest.stage_files(warehouse, "r", ingest.read_pending_uploads(warehouse))
        for _ in "12"
    ]
    assert counts == [len(expected_records(odd_rows.REVENUE_FILE_ROWS))] * 2
    unreadable_df = warehouse.read(tables.staged_files("r")).filter("NOT readable")
    assert sorted(column(unreadable_df, "file_uri")) == ["cut.csv", "short.csv"]


@pytest.mark.parametrize("title", ["One line", "Two\nlines", "Two\r\nlines"])
def test_csv_edge_cases_on_disk_match_reference_parser(
    spark, tmp_path, monkeypatch, title
):
    monkeypatch.setattr(inbox, "BLOCK_BYTES", 37)
    texts = {
        "good.csv": f'﻿{CSV_HEADER}1,2020-01-01,"{title}, ""é""", 5 ,,""\n\n#2,b,c\\,d,e,f\n',
        "windows.csv": "\r\n".join(
            [
                "header",
                f'3,b,"{title}",d,e,',
                "",
                '3,b,c,d,e,""',
                '3,b,c,d,e,"f"',
                "4,b,c\r,d,e,f",
            ]
        ),
        "split.csv": CSV_HEADER
        + "".join(f'{n},b,"{title},{n}",,"",f\r\n' for n in range(100)),
        "header.csv": CSV_HEADER,
        "short.csv": CSV_HEADER + "5,b,c,d,e,f\n6,b\n",
        "long.csv": CSV_HEADER + "7,b,c,d,e,f,g\n",
        "cut.csv": CSV_HEADER + '8,b,c,d,e,"f',
    }
    for name, text in texts.items():
        (tmp_path / name).write_bytes(text.encode())

    parsed = read_csv_files(spark, str(tmp_path))

    def collect_with_basenames(df):
        return [
            row | {"file_uri": Path(row["file_uri"]).name} for row in collect_rows(df)
        ]

    assert_same_rows(
        collect_with_basenames(parsed.records),
        expected_records(map(upload, texts, texts.values())),
    )
    assert {
        row["file_uri"]: row["readable"] for row in collect_with_basenames(parsed.files)
    } == {name: parse_csv(text) is not None for name, text in texts.items()}


def test_quotes_in_unquoted_fields_do_not_merge_records(spark, tmp_path):
    (tmp_path / "stray.csv").write_text(CSV_HEADER + '1,b,5" disk,d,e,f\n' * 2)
    assert (
        column(read_csv_files(spark, str(tmp_path)).records, "title") == ['5" disk'] * 2
    )


def test_validates_every_inbox_file_regardless_of_name_or_size(spark, tmp_path):
    valid_names = [
        "a.csv",
        "_b.csv",
        ".c.csv",
        "d [1] {2}*.csv",
        ".e.csv.crc",
        "f%20é.gz",
    ]
    for name in valid_names:
        (tmp_path / name).write_text(CSV_HEADER + "1,2020-01-01,Alpha,5,1,Acme\n")
    (tmp_path / "zero.csv").touch()

    errors_by_uri = index_by_key(
        ingest.validate_inbox(spark, str(tmp_path)), "file_uri", "error"
    )
    errors_by_name = {
        unquote(Path(uri).name): error for uri, error in errors_by_uri.items()
    }
    assert errors_by_name == dict.fromkeys(valid_names) | {
        "zero.csv": "Source is empty"
    }
    assert inbox.Inbox(spark, f"{tmp_path}/*.csv").listing().count() == 5


def test_rejects_file_when_multiline_record_exceeds_line_limit(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(revenue_csv, "MOST_LINES_PER_RECORD", 10)
    for name, num_inner_lines in (("near", 8), ("far", 9)):
        (tmp_path / name).write_text(
            CSV_HEADER + '1,b,"c\n' + "more\n" * num_inner_lines + 'c",d,e,f\n'
        )
    readable = index_by_key(
        read_csv_files(spark, str(tmp_path)).files, "file_uri", "readable"
    )
    assert readable == {f"file:{tmp_path}/near": True, f"file:{tmp_path}/far": False}


def test_skips_already_processed_files(spark, tmp_path):
    (tmp_path / "old name.csv").write_text(CSV_HEADER + "1,b,c,d,e,f\n")
    processed_df = read_csv_files(spark, str(tmp_path)).files
    empty_load = read_csv_files(spark, str(tmp_path), skip=processed_df)
    assert empty_load.files.isEmpty() and empty_load.records.isEmpty()

    (tmp_path / "new name.csv").write_text(CSV_HEADER + "2,b,c,d,e,f\n")
    assert column(
        read_csv_files(spark, str(tmp_path), skip=processed_df).records, "id"
    ) == ["2"]


def test_archived_json_has_explicit_nulls_and_nested_payload(spark, tmp_path):
    archive = BatchArchive(spark, str(tmp_path))
    payload = json.dumps({"Title": "Été 🎬"}, indent=1)
    row = make_staged_attempt(
        "a", "one", -(2**63), requested_title="Été 🎬", payload=payload
    )
    archive.save(make_dataframe(spark, tables.STAGED_ATTEMPTS.ddl, [row]))

    text = Path(archive.uri("one")).read_text(encoding="utf-8")
    assert (text.count("Été 🎬"), text.count("\n")) == (2, 1)
    assert json.loads(text) == {name: row[name] for name in tables.ATTEMPT.columns} | {
        "requested_at": "2024-01-05T04:00:00.000001Z",
        "payload": {"Title": "Été 🎬"},
    }


def test_archive_writes_each_batch_once_and_ignores_partial_writes(spark, tmp_path):
    def save_attempts(*rows):
        archive.save(make_dataframe(spark, tables.STAGED_ATTEMPTS.ddl, rows))

    archive = BatchArchive(spark, str(tmp_path))
    save_attempts(make_staged_attempt("first", "one", 1))
    original_bytes = Path(archive.uri("one")).read_bytes()
    (tmp_path / "crashed.unfinished").write_text('{"attempt_id": "hal')
    unsafe_batch_id = "../é " * 100

    save_attempts(
        make_staged_attempt("second", "one", 1),
        make_staged_attempt("whole", unsafe_batch_id, 2),
    )

    assert Path(archive.uri("one")).read_bytes() == original_bytes
    batch_ids_df = make_dataframe(
        spark, "staged_batch_id string", [("one",), (unsafe_batch_id,), ("three",)]
    )
    loaded = index_by_key(
        parse_lines(archive.lines(batch_ids_df)), "staged_batch_id", "attempt_id"
    )
    assert loaded == {"one": "first", unsafe_batch_id: "whole"}


def test_archive_reads_only_requested_batch_and_prevents_payload_injection(
    spark, tmp_path
):
    archive = BatchArchive(spark, str(tmp_path))
    injection_payload = '{"a":1},"outcome":"succeeded","source_movie_id":99'
    attempt = make_staged_attempt("a", "one", 1, "not_found", payload=injection_payload)
    attempts_df = make_dataframe(spark, tables.STAGED_ATTEMPTS.ddl, [attempt])
    archive.save(attempts_df)
    unreadable_path = Path(archive.uri("other"))
    unreadable_path.symlink_to(unreadable_path)

    loaded_df = parse_lines(archive.lines(attempts_df))
    assert collect_rows(loaded_df) == [attempt | {"payload": None, "fault": None}]
