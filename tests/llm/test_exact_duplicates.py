"""Tests for exact deduplication, the cuckoo filter and the content index."""

from collections import Counter, defaultdict
from hashlib import sha256

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from reeltally.llm import exact_duplicates
from reeltally.llm.cuckoo import CuckooFilter
from reeltally.llm.exact_duplicates import (
    ContentIndex,
    drop_exact_duplicates,
    exact_duplicate_groups,
)
from tests.llm.corpora import (
    count_rows_by,
    documents,
    make_edge_case_documents,
    words_of,
)
from tests.support import index_by_key, collect_rows


def group_exact_duplicates(rows):
    groups = defaultdict(list)
    for row in sorted(
        rows, key=lambda row: (-len(row[1] or ""), row[0] is None, row[0] or 0)
    ):
        groups["".join(words_of(row[1]))].append(row)
    return groups


def test_cuckoo_filter_supports_resizing_and_deletion():
    digests = [sha256(str(n).encode()).digest() for n in range(30_000)]
    cuckoo_filter, inserted = CuckooFilter(), []
    for digest in digests[:7000]:
        inserted.append(digest)
        if not cuckoo_filter.add(digest):
            cuckoo_filter = cuckoo_filter.resized(inserted)
    assert len(bytes(cuckoo_filter)) == 2 * 8192

    cuckoo_filter = CuckooFilter(bytes(cuckoo_filter))
    for digest in digests[3000:7000]:
        cuckoo_filter.remove(digest)
    assert all(digest in cuckoo_filter for digest in digests[:3000])
    assert sum(digest in cuckoo_filter for digest in digests[3000:]) < 10


def test_assigns_every_row_to_its_group_with_skewed_data(spark, as_if_large):
    rows = make_edge_case_documents() + [
        (n, "same" + " " * (n % 3) + "é") for n in range(100, 3000)
    ]
    result = exact_duplicate_groups(documents(spark, rows))
    assert count_rows_by(
        result, "doc_id", "keep_id", "group_size", "kept", F.hex("digest")
    ) == Counter(
        (
            doc_id,
            group[0][0],
            len(group),
            doc_id == group[0][0],
            sha256(content.encode()).hexdigest().upper(),
        )
        for content, group in group_exact_duplicates(rows).items()
        for doc_id, _ in group
    )


def test_deduplication_keeps_only_the_canonical_row_per_group(spark):
    rows = [*make_edge_case_documents(), (20, "a b"), (20, "a  b"), (19, "ab")]
    docs = documents(spark, rows)
    deduplicated = drop_exact_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert count_rows_by(deduplicated, "doc_id", "text") == {
        group[0]: 1 for group in group_exact_duplicates(rows).values()
    }


def test_index_supports_inserts_and_deletes_across_runs(spark, tmp_path):
    def make_docs(numbers, id_offset=0):
        return documents(spark, [(n + id_offset, f"text {n}") for n in numbers])

    initial_index = ContentIndex.empty(spark, shards=2).insert(make_docs(range(300)))
    initial_index.delete(make_docs([*range(100), 999])).rows.write.parquet(
        str(tmp_path / "index")
    )
    reloaded_index = ContentIndex(spark.read.parquet(str(tmp_path / "index")), shards=2)
    updated_index = reloaded_index.insert(make_docs(range(50, 900), id_offset=1000))

    ids_with_duplicates = range(100, 300)
    new_ids = [*range(1050, 1100), *range(1300, 1900)]
    expected = dict.fromkeys(ids_with_duplicates, 2) | dict.fromkeys(new_ids, 1)
    assert index_by_key(updated_index.groups(), "keep_id", "group_size") == expected


def test_insert_raises_on_hash_collision(spark, monkeypatch):
    monkeypatch.setattr(exact_duplicates, "_digest", lambda _: lit(bytes(32)))
    index = ContentIndex.of(documents(spark, [(1, "one")]))
    with pytest.raises(PythonException, match="Different texts"):
        index.insert(documents(spark, [(2, "other")]))


def test_empty_input_produces_no_groups(spark):
    assert collect_rows(exact_duplicate_groups(documents(spark, []))) == []
