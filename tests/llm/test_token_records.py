"""Binary token records, against the tokenizer applied to one whole text at a time."""

import io
import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from tokenizers import Tokenizer

from reeltally.llm import token_records
from reeltally.llm.queries import WORD_TOKENIZER, read_table
from reeltally.llm.queries import token_records as token_record_summary
from reeltally.llm.token_records import (
    CorruptRecordError,
    Encoding,
    frame_record,
    read_token_records,
    scan_records,
    write_token_records,
)
from tests.llm.corpora import (
    documents,
    make_edge_case_documents,
    generate_text,
    tokenizer_path,
)
from tests.support import index_by_key, column, collect_rows

WORD_ENCODING = Encoding.load(tokenizer_path(WORD_TOKENIZER), end_id=2, by_word=True)
WIDE_ID_BPE_ENCODING = Encoding.load(tokenizer_path("byte_bpe_50k.json"), end_id=70_000)


def encode_all(texts, encoding):
    tokenizer = Tokenizer.from_str(encoding.definition)
    encoded = (tokenizer.encode(text or "", add_special_tokens=False) for text in texts)
    return [(*tokens.ids, encoding.end_id) for tokens in encoded]


@pytest.mark.parametrize(
    "encoding", [WORD_ENCODING, WIDE_ID_BPE_ENCODING], ids=["by word", "whole"]
)
def test_edge_case_rows_round_trip_through_files_and_index(
    spark, tmp_path, monkeypatch, encoding
):
    monkeypatch.setattr(token_records, "_TEXT_BYTES_AT_ONCE", 500)
    monkeypatch.setattr(token_records, "_REMEMBERED_BYTES", 3000)
    rows = [*make_edge_case_documents(), (12, "e ́ it 's ΟΔΟΣ a\x1cb\x85c d")]
    rows += [(n, generate_text(n, 40)) for n in range(100, 200)] + [
        (200, "the mark\x01 itself \x01")
    ]
    path = tmp_path / "token records"
    write_token_records(documents(spark, rows), str(path), encoding)

    files = sorted(path.glob("*.records"))
    scanned = [
        (doc_id, tuple(ids.tolist()))
        for file in files
        for doc_id, ids in scan_records(io.BytesIO(file.read_bytes()))
    ]
    doc_ids, texts = zip(*rows, strict=True)
    assert len(files) > 1
    assert Counter(scanned) == Counter(
        zip(doc_ids, encode_all(texts, encoding), strict=True)
    )
    assert [n for n, _ in scanned] == [None] * 3 + sorted(
        n for n in doc_ids if n is not None
    )

    token_offsets = accumulate((len(ids) for _, ids in scanned), initial=0)
    assert collect_rows(read_token_records(spark, str(path))) == [
        {"doc_id": doc_id, "start": offset, "ids": np.array(ids, "<u4").tobytes()}
        for (doc_id, ids), offset in zip(scanned, token_offsets, strict=False)
    ]


def test_index_supports_reproducible_shuffled_reads(spark, tmp_path):
    path = str(tmp_path / "out")
    docs = documents(spark, [(n, generate_text(n, 5)) for n in range(100)])
    write_token_records(docs, path, WORD_ENCODING)
    order, same_seed_order, other_seed_order = (
        column(read_token_records(spark, path, seed), "doc_id") for seed in (1, 1, 2)
    )
    assert order == same_seed_order != other_seed_order
    assert sorted(order) == list(range(100)) != order
    with pytest.raises(FileExistsError):
        write_token_records(docs, path, WORD_ENCODING)


def test_detects_bit_flips_and_truncation():
    record = frame_record(7, np.array([5, 6, 2], "<u2"))
    for offset in range(len(record)):
        flipped = record[:offset] + bytes([record[offset] ^ 16]) + record[offset + 1 :]
        for corrupted in (flipped, record[: offset or 1]):
            with pytest.raises(CorruptRecordError):
                list(scan_records(io.BytesIO(corrupted)))


def test_empty_input_writes_no_records(spark, tmp_path):
    write_token_records(documents(spark, []), str(tmp_path / "out"), WORD_ENCODING)
    assert collect_rows(read_token_records(spark, str(tmp_path / "out"))) == []


def test_sample_corpus_summary_has_expected_offsets_lengths_and_checksums(
    spark, sample_dir
):
    texts = index_by_key(
        read_table(spark, sample_dir, "documents").orderBy("doc_id"), "doc_id", "text"
    )
    encoded = encode_all(texts.values(), WORD_ENCODING)
    token_offsets = accumulate(map(len, encoded), initial=0)
    assert sorted(token_record_summary(spark, sample_dir).collect()) == [
        (doc_id, offset, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        for doc_id, ids, offset in zip(texts, encoded, token_offsets, strict=False)
    ]
