"""Tests for tokenizing and hashing batches of text."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as some

from reeltally.llm.arrays import Words, iter_chunk_slices, segment_unique, hash_shingles
from tests.llm.corpora import words_of

TEXTS_STRATEGY = some.lists(
    some.none() | some.text("ab é\x00\n\x1c ", max_size=40), min_size=1
)
hypothesis_settings = settings(deadline=None, database=None)


@hypothesis_settings
@given(TEXTS_STRATEGY)
def test_words_are_split_on_ascii_whitespace_and_hashed_by_content(texts):
    words = Words.of(pa.array(["sliced off", *texts], pa.string())[1:])
    expected = [word for text in texts for word in words_of(text)]
    joined = words.joined(np.ones(len(expected), bool)).cast(pa.string())
    assert joined.to_pylist() == [" ".join(words_of(text)) for text in texts]
    hashes = words.hashes().tolist()
    assert (
        len(set(zip(expected, hashes, strict=True)))
        == len(set(expected))
        == len(set(hashes))
    )


@hypothesis_settings
@given(TEXTS_STRATEGY, some.integers(1, 5))
def test_distinct_shingle_counts_match_distinct_ngram_counts(texts, width):
    words = Words.of(pa.array(texts, pa.string()))
    _, offsets = segment_unique(*hash_shingles(words.hashes(), words.offsets, width))
    assert np.diff(offsets).tolist() == [
        len(
            {
                tuple(tokens[n : n + width])
                for n in range(max(len(tokens) - width + 1, bool(tokens)))
            }
        )
        for tokens in map(words_of, texts)
    ]


@hypothesis_settings
@given(TEXTS_STRATEGY, some.integers(1, 50))
def test_chunks_cover_every_text_once(texts, chunk_size):
    slices = list(iter_chunk_slices(pa.array(texts, pa.string()), chunk_size))
    assert (slices[0].start, slices[-1].stop) == (0, len(texts))
    assert all(previous.stop == current.start for previous, current in pairwise(slices))
