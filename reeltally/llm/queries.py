"""Queries that run each operator on a directory of Parquet tables and summarise each document.

The directory contains ``documents`` (doc_id, text, lang), ``labels`` (doc_id, quality),
``benchmark`` (item_id, text) and ``pages`` (page_id, url). Tokenizer files are loaded from
``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    length,
    lit,
    lower,
    sha2,
    to_json,
)

from reeltally.llm.decontamination import benchmark_overlap
from reeltally.llm.exact_duplicates import exact_duplicate_groups
from reeltally.llm.language import identify_languages, train_language_model
from reeltally.llm.near_duplicates import SimilarityConfig, near_duplicate_groups
from reeltally.llm.pieces import Vocabulary, encode_pieces
from reeltally.llm.quality import (
    document_statistics,
    score_quality,
    train_quality_model,
)
from reeltally.llm.sharding import write_shards
from reeltally.llm.substrings import remove_repeated_passages
from reeltally.llm.token_records import (
    Encoding,
    read_token_records,
    write_token_records,
)
from reeltally.llm.url_rules import ALLOW, BLOCK, apply_url_rules, create_rule_table
from reeltally.session import configure, materialize, create_scratch_folder

PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"

URL_RULES = (
    (BLOCK, "net", "/"),
    (ALLOW, "example.net", "/en/"),
    (BLOCK, "example.com", "/de/"),
    (ALLOW, "org", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return configure(spark).read.parquet(f"{data_dir}/{name}.parquet")


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and language mixture. Training excludes the holdout set."""
    docs = read_table(spark, data_dir, "documents")
    model = train_language_model(docs.filter(~_is_held_out()))
    return identify_languages(docs, model).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "lang_pred",
        "score",
        to_json("mixture").alias("mixture"),
    )


def sampled_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Sample piece ids for each document and report whether they decode to the original text."""
    vocabulary = Vocabulary.load(get_tokenizer_path(PIECE_MODEL, tokenizer_dir))
    return encode_pieces(
        read_table(spark, data_dir, "documents"), vocabulary
    ).selectExpr(
        "doc_id",
        "bigint(coalesce(array_size(piece_ids), 0)) AS n_pieces",
        "lossless",
        "piece_ids",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents linked by a Jaccard similarity of at least 0.85 on three-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    return near_duplicate_groups(docs, SimilarityConfig(width=3, threshold=0.85))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing 13-word spans that occur in an earlier document."""
    return remove_repeated_passages(
        read_table(spark, data_dir, "documents"), window=13
    ).select(
        "doc_id", "n_words", "n_removed", sha2("kept_text", 256).alias("kept_sha256")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of high quality. Training excludes holdout labels."""
    docs = read_table(spark, data_dir, "documents")
    statistics = materialize(document_statistics(docs), "statistics")
    labels = read_table(spark, data_dir, "labels").filter(~_is_held_out())
    return score_quality(statistics, train_quality_model(statistics, labels)).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply ``URL_RULES`` to each page. Pages that match no rule are allowed."""
    return apply_url_rules(
        read_table(spark, data_dir, "pages"), create_rule_table(spark, URL_RULES)
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring whitespace, and identify the document to keep per group."""
    return exact_duplicate_groups(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        lower(F.hex("digest")).alias("text_sha256"),
    )


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents as eight shuffled shards and return their shard and slot assignments."""
    docs = read_table(spark, data_dir, "documents")
    text = coalesce("text", lit("")).cast("binary")
    return write_shards(
        docs, create_scratch_folder(spark, "shards").root, shards=8
    ).select(
        "doc_id",
        (length(text).cast("bigint") + 1).alias("size"),
        crc32(text).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def token_records(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the documents as binary token records, and list what reading them back gives."""
    encoding = Encoding.load(
        get_tokenizer_path(WORD_TOKENIZER, tokenizer_dir), end_id=2, by_word=True
    )
    path = create_scratch_folder(spark, "token-records").root
    write_token_records(read_table(spark, data_dir, "documents"), path, encoding)
    return read_token_records(spark, path).selectExpr(
        "doc_id", "start", "length(ids) DIV 4 AS n_tokens", "crc32(ids) AS ids_crc32"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word count and overlap with benchmark items on ten-word spans."""
    docs, items = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return benchmark_overlap(docs, items, window=10).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def _is_held_out() -> Column:
    """Flag a deterministic third of the ids as the holdout set. Null ids are never held out."""
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
