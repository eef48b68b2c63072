"""Tests for SentencePiece subword sampling."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as some
from sentencepiece import SentencePieceProcessor

from reeltally.llm.arrays import mix64
from reeltally.llm.pieces import (
    Vocabulary,
    decode_pieces,
    encode_pieces,
    detokenize,
    sample_piece_ids,
)
from reeltally.llm.queries import PIECE_MODEL, read_table, sampled_pieces
from tests.llm.corpora import (
    count_rows_by,
    documents,
    make_edge_case_documents,
    generate_text,
    tokenizer_path,
)
from tests.support import index_by_key, collect_rows


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load(tokenizer_path(PIECE_MODEL))


def sample(texts, vocabulary, alpha=0.5):
    keys = mix64(np.arange(len(texts), dtype=np.uint64))
    return sample_piece_ids(pa.array(texts, pa.binary()), keys, vocabulary, alpha)


def enumerate_segmentations(text, piece_to_id):
    if not text:
        yield ()
    for end in range(1, len(text) + 1):
        if text[:end] in piece_to_id:
            yield from (
                (piece_to_id[text[:end]], *rest)
                for rest in enumerate_segmentations(text[end:], piece_to_id)
            )


@pytest.mark.parametrize("alpha", [0, 0.2, 1])
def test_sampled_segmentations_match_exact_distribution(vocabulary, alpha):
    piece_to_id = {
        piece: n for n, piece in enumerate(vocabulary.surfaces.to_pylist()) if n > 258
    }
    weights = {
        path: math.exp(alpha * sum(vocabulary.log_probabilities[list(path)]))
        for path in enumerate_segmentations(" thé on".encode(), piece_to_id)
    }
    num_samples = 100_000
    observed = Counter(
        map(
            tuple,
            sample(["thé on".encode()] * num_samples, vocabulary, alpha).to_pylist(),
        )
    )
    assert observed.keys() <= weights.keys()
    for path, weight in weights.items():
        expected = num_samples * weight / sum(weights.values())
        assert abs(observed[path] - expected) < 5 * math.sqrt(expected) + 3


@settings(deadline=None, database=None)
@given(
    some.lists(some.none() | some.text().map(str.encode) | some.binary(), min_size=1)
)
def test_arbitrary_bytes_round_trip(vocabulary, texts):
    assert detokenize(sample(texts, vocabulary), vocabulary).to_pylist() == texts


def test_edge_case_documents_round_trip(spark, vocabulary):
    docs = documents(spark, make_edge_case_documents())
    encoded = encode_pieces(docs, vocabulary)
    assert count_rows_by(encoded, "lossless") == {
        (True,): len(make_edge_case_documents())
    }
    assert count_rows_by(
        decode_pieces(encoded, vocabulary), "doc_id", "text"
    ) == Counter(make_edge_case_documents())
    assert (
        collect_rows(
            decode_pieces(encode_pieces(docs.limit(0), vocabulary), vocabulary)
        )
        == []
    )


def test_sampling_depends_on_id_and_seed_but_not_partitioning(spark, vocabulary):
    rows = [(n, generate_text(n % 5, 200)) for n in range(20)]

    def encode_rows(rows, num_partitions, seed):
        encoded = encode_pieces(
            documents(spark, rows, num_partitions), vocabulary, seed=seed
        )
        return index_by_key(encoded, "doc_id", "piece_ids")

    baseline = encode_rows(rows, 1, seed=0)
    assert encode_rows(rows[::-1], 7, seed=0) == baseline
    assert baseline[0] != baseline[5]
    assert encode_rows(rows, 1, seed=1)[0] != baseline[0]


def test_sentencepiece_library_decodes_sample_corpus(spark, sample_dir):
    processor = SentencePieceProcessor(model_file=tokenizer_path(PIECE_MODEL))
    piece_ids = index_by_key(sampled_pieces(spark, sample_dir), "doc_id", "piece_ids")
    texts = index_by_key(read_table(spark, sample_dir, "documents"), "doc_id", "text")
    assert {doc_id: processor.decode(ids) for doc_id, ids in piece_ids.items()} == texts
