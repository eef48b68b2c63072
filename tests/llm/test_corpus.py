"""Tests for filtering documents by key without shuffling the retained text."""

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from reeltally.llm import corpus
from tests.llm.corpora import (
    count_rows_by,
    documents,
    make_edge_case_documents,
    generate_text,
)

pytestmark = pytest.mark.usefixtures("as_if_large")


def drop_matching_rows(docs, condition):
    keys_to_drop = docs.filter(condition).select(corpus.row_key().alias("key"))
    return corpus.drop_rows(docs, corpus.row_key(), keys_to_drop)


@pytest.mark.parametrize(
    "sifted_ids", [corpus.SIFTED_IDS, 0], ids=["sifted", "shuffled"]
)
def test_drop_rows_removes_matching_keys_and_deduplicates(
    spark, monkeypatch, sifted_ids
):
    monkeypatch.setattr(corpus, "SIFTED_IDS", sifted_ids)
    docs = documents(spark, make_edge_case_documents())
    texts_to_drop = [generate_text("one", 30), generate_text("nameless", 30)]
    filtered = drop_matching_rows(docs, col("text").isin(texts_to_drop))
    assert filtered.columns == docs.columns
    expected = {
        row: 1 for row in make_edge_case_documents() if row[1] not in texts_to_drop
    }
    assert count_rows_by(filtered, "doc_id", "text") == expected


def test_retained_rows_with_unique_ids_are_not_shuffled(spark):
    docs = spark.range(3000, numPartitions=3).selectExpr(
        "if(id % 3 = 0, 0, id) AS doc_id"
    )
    filtered = drop_matching_rows(
        docs.withColumn("text", lit("text")), "doc_id % 3 = 1"
    )
    row_counts = count_rows_by(filtered, "doc_id", spark_partition_id())
    assert row_counts.total() == 1001
    assert all(
        partition_id == doc_id // 1000 for doc_id, partition_id in row_counts if doc_id
    )
