"""Tests for near-duplicate grouping, checked against a brute-force pairwise comparison."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from reeltally.llm import hyperminhash
from reeltally.llm.arrays import counts_to_offsets
from reeltally.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tests.llm.corpora import (
    ascii_lower,
    count_rows_by,
    documents,
    make_edge_case_documents,
    generate_text,
    words_of,
)
from tests.support import collect_rows

RESULT_COLUMNS = ("doc_id", "n_shingles", "component_id", "kept")


def compute_expected_near_duplicates(rows, config):
    def build_shingles(words):
        count = max(len(words) - config.width + 1, bool(words))
        return {tuple(words[n : n + config.width]) for n in range(count)}

    shingle_sets = [
        (doc_id, build_shingles(words_of(ascii_lower(text)))) for doc_id, text in rows
    ]
    components = {doc_id: doc_id for doc_id, _ in rows}
    for (left_id, left), (right_id, right) in combinations(shingle_sets, 2):
        meets_threshold = len(left & right) >= Fraction(str(config.threshold)) * len(
            left | right
        )
        if left and meets_threshold and None not in (left_id, right_id):
            low, high = sorted((components[left_id], components[right_id]))
            components = {
                doc_id: low if label == high else label
                for doc_id, label in components.items()
            }
    return Counter(
        (doc_id, len(shingles), components[doc_id], components[doc_id] == doc_id)
        for doc_id, shingles in shingle_sets
    )


def apply_random_edits(text, num_edits, seed):
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.random()}"
    return " ".join(words)


def make_near_duplicate_corpus():
    """Build a large near-duplicate cluster, an edit chain, shared boilerplate and unrelated texts."""
    texts = [
        apply_random_edits(generate_text("crowd", 120), n % 6, n) for n in range(150)
    ]
    texts.append(generate_text("chain", 120))
    for n in range(30):
        texts.append(apply_random_edits(texts[-1], 2, n))
    texts += [
        f"{generate_text('footer', 80)} {generate_text(n, 2 + n % 20)}"
        for n in range(80)
    ]
    texts += [generate_text(n % 30, n % 4) for n in range(60)]
    random.Random(0).shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(3, 0.85, block_load=5000), SimilarityConfig()]
)
def test_groups_match_brute_force_regardless_of_block_size(
    spark, as_if_large, similarity
):
    rows = make_near_duplicate_corpus() + [
        (n and n + 1000, text) for n, text in make_edge_case_documents()
    ]
    result = near_duplicate_groups(documents(spark, rows), similarity)
    assert count_rows_by(result, *RESULT_COLUMNS) == compute_expected_near_duplicates(
        rows, similarity
    )


def test_similarity_threshold_is_an_inclusive_lower_bound(spark):
    rows = []
    for pair in range(200):
        words = [f"w{pair}x{n}" for n in range(102)]
        rows += [
            (2 * pair, " ".join(words)),
            (2 * pair + 1, " ".join(words[: 87 - pair % 2])),
        ]
    result = near_duplicate_groups(documents(spark, rows), SimilarityConfig(3, 0.85))
    assert count_rows_by(result.filter("NOT kept"), "doc_id") == {
        (n,): 1 for n in range(1, 400, 4)
    }


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    docs = documents(spark, make_edge_case_documents())
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    expected = {row: 1 for row in make_edge_case_documents() if row[0] not in (5, 6)}
    assert count_rows_by(deduplicated, "doc_id", "text") == expected


def test_empty_input_produces_no_groups(spark):
    assert collect_rows(near_duplicate_groups(documents(spark, []))) == []


@pytest.mark.parametrize(
    ("size", "similarity"), [(30, 0.5), (3000, 0), (3000, 0.5), (3000, 0.875)]
)
def test_corrected_jaccard_estimates_are_unbiased(size, similarity):
    rng = np.random.default_rng(0)
    offset = round(size * (1 - similarity) / (1 + similarity))
    sizes, estimates = np.array([size, size]), []
    for _ in range(2000):
        hashes = rng.integers(0, 2**64, size + offset, np.uint64)
        members = np.concatenate([np.sort(hashes[:size]), np.sort(hashes[offset:])])
        registers = hyperminhash.build_sketches(members, counts_to_offsets(sizes))
        probs = hyperminhash.leading_zero_probabilities(sizes)
        estimates.append(
            hyperminhash.estimate_similarity(registers, probs, 0, np.array([1]))[0]
        )
    assert abs(np.mean(estimates) - similarity) < 4 * np.std(estimates) / np.sqrt(2000)
