"""Tests for benchmark overlap detection, checked against a brute-force n-gram lookup."""

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import array_join

from reeltally.llm.decontamination import benchmark_overlap, drop_contaminated
from tests.llm.corpora import (
    ascii_lower,
    count_rows_by,
    documents,
    make_edge_case_documents,
    generate_text,
)
from tests.support import index_by_key, make_dataframe, collect_rows

ITEMS_DDL = "item_id bigint, text string"


def split(text):
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))


def compute_expected_contamination(rows, items, window):
    ngram_index, results = defaultdict(set), Counter()
    for item_id, text in items:
        words = split(text)
        for start in range(max(len(words) - window + 1, bool(words))):
            ngram_index[words[start : start + window]].add(item_id)
    for doc_id, text in rows:
        words = split(text)
        hit_positions = set()
        item_ids = set()
        for length in range(1, window + 1):
            for start in range(len(words) - length + 1):
                if words[start : start + length] in ngram_index:
                    hit_positions.update(range(start, start + length))
                    item_ids.update(ngram_index[words[start : start + length]] - {None})
        results[
            doc_id, len(words), len(hit_positions), ",".join(sorted(map(str, item_ids)))
        ] += 1
    return results


@pytest.mark.parametrize(
    ("shingle", "broadcast_bytes"), [(3, "10m"), (3, "-1"), (1, "-1")]
)
def test_overlap_matches_brute_force_for_all_item_lengths(
    spark, set_conf, shingle, broadcast_bytes
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", broadcast_bytes)
    rng = random.Random(5)

    def make_random_text(num_words):
        return "".join(rng.choices(["a ", "A,", "é-", "É_", "a\n", "é. "], k=num_words))

    items = [(n, make_random_text(n)) for n in range(6, 30)]
    items += [
        (100, "Zwölf Wörter"),
        (101, "12, 34"),
        (102, None),
        (103, "?!"),
        items[0],
    ]
    items += [
        (None, generate_text("one", 12)),
        (9, generate_text("story", 25)),
        (104, "again " * 12),
    ]
    rows = make_edge_case_documents() + [
        (n, make_random_text(n % 90)) for n in range(100, 400)
    ]
    rows += [(400 + n, text) for n, (_, text) in enumerate(items)]

    result = benchmark_overlap(
        documents(spark, rows), make_dataframe(spark, ITEMS_DDL, items), 10, shingle
    )
    actual = count_rows_by(
        result, "doc_id", "n_words", "n_hit", array_join("item_ids", ",")
    )
    assert actual == compute_expected_contamination(rows, items, 10)


def test_overlapping_spans_are_merged_and_reordered_words_do_not_match(spark):
    docs = documents(spark, [(1, "a b c d x b c d"), (2, "c b a d c b"), (3, "a b")])
    result = benchmark_overlap(
        docs, make_dataframe(spark, ITEMS_DDL, [(1, "a b c d")]), window=3, shingle=1
    )
    spans = index_by_key(result, "doc_id", "hit_spans")
    assert spans == {1: [{"start": 0, "end": 4}, {"start": 5, "end": 8}], 2: [], 3: []}


def test_keeps_clean_row_with_same_id_as_contaminated_row(spark):
    docs = documents(spark, make_edge_case_documents())
    clean_docs = drop_contaminated(
        docs, make_dataframe(spark, ITEMS_DDL, [(1, generate_text("one", 10))])
    )
    assert clean_docs.columns == docs.columns
    expected = {
        row: 1
        for row in make_edge_case_documents()
        if row != (7, generate_text("one", 30))
    }
    assert count_rows_by(clean_docs, "doc_id", "text") == expected


def test_empty_inputs_produce_no_hits(spark):
    docs = documents(spark, [(1, "a b")])
    items = make_dataframe(spark, ITEMS_DDL, [(1, "a")])
    assert index_by_key(benchmark_overlap(docs, items.limit(0)), "doc_id", "n_hit") == {
        1: 0
    }
    assert collect_rows(benchmark_overlap(docs.limit(0), items)) == []
