"""Compare repeated passage removal with a brute-force index of all word n-grams."""

import math
import random
from collections import Counter

import pytest

from reeltally.llm.substrings import remove_repeated_passages, repeated_window_counts
from tests.llm.corpora import (
    count_rows_by,
    documents,
    make_edge_case_documents,
    generate_text,
    words_of,
)
from tests.support import index_by_key, collect_rows


def get_word_ngrams(text, length):
    words = words_of(text)
    return [tuple(words[n : n + length]) for n in range(len(words) - length + 1)]


def compute_expected_repeated_passages(rows, length):
    min_rank_by_ngram, results = {}, Counter()
    ranked = [
        (math.inf if doc_id is None else doc_id, doc_id, text) for doc_id, text in rows
    ]
    for rank, _, text in ranked:
        for ngram in get_word_ngrams(text, length):
            min_rank_by_ngram[ngram] = min(rank, min_rank_by_ngram.get(ngram, rank))
    for rank, doc_id, text in ranked:
        starts = [
            n
            for n, ngram in enumerate(get_word_ngrams(text, length))
            if min_rank_by_ngram[ngram] < rank
        ]
        removed_positions = {start + n for start in starts for n in range(length)}
        retained_words = [
            word for n, word in enumerate(words_of(text)) if n not in removed_positions
        ]
        results[
            doc_id,
            len(words_of(text)),
            len(removed_positions),
            " ".join(retained_words),
        ] += 1
    return results


def make_repeated_passage_corpus():
    """Generate texts whose small vocabulary and shared passages cause near matches at every window length."""
    rng = random.Random(1)
    passages = [
        generate_text(length, length)
        for length in (4, 7, 8, 12, 13, 14, 16, 49, 50, 70)
    ]
    return [
        (n, " ".join(rng.choices([*"ab" * 40, *passages], k=rng.randrange(40))))
        for n in range(100, 250)
    ]


@pytest.mark.parametrize(("window", "first_length"), [(13, 4), (50, 1), (8, 4), (1, 4)])
def test_removes_exactly_the_words_in_repeated_windows(
    spark, as_if_large, window, first_length
):
    rows = make_repeated_passage_corpus() + make_edge_case_documents()
    result = remove_repeated_passages(
        documents(spark, rows), window, first_length, 30_000
    )
    assert count_rows_by(
        result, "doc_id", "n_words", "n_removed", "kept_text"
    ) == compute_expected_repeated_passages(rows, window)


def test_spans_are_merged_and_windows_respect_document_boundaries(spark):
    rows = [(1, "a b c d"), (2, "e f"), (3, "a b c d x d e f b c d")]
    result = remove_repeated_passages(documents(spark, rows), window=3)
    spans = index_by_key(result, "doc_id", "removed_spans")
    assert spans == {1: [], 2: [], 3: [{"start": 0, "end": 4}, {"start": 8, "end": 11}]}


def test_all_window_lengths_share_one_file_scan(spark, sample_dir):
    result = remove_repeated_passages(
        spark.read.parquet(f"{sample_dir}/documents.parquet"), 13
    )
    result.collect()
    plan = (
        result._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("Initial Plan")[0]
    )
    assert plan.count("FileScan") == 1


def test_window_length_doubles_until_no_window_repeats(spark):
    passage = generate_text("shared", 20)
    rows = [(1, f"first {passage} end"), (2, f"second {passage}"), (3, None)]
    assert repeated_window_counts(documents(spark, rows)) == {4: 34, 8: 26, 16: 10}


def test_empty_input_returns_empty_results(spark):
    assert collect_rows(remove_repeated_passages(documents(spark, []))) == []
    assert repeated_window_counts(documents(spark, [])) == {}
