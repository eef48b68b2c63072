"""Near-duplicate detection using HyperMinHash sketches of word shingles.

1. Sketch every document and pick one representative for each distinct shingle set.
2. Bucket the sketches by LSH band. Buckets with the same minimum document id are merged into that
   document's neighbourhood, so matching on many bands does not multiply the work.
3. Split each neighbourhood into blocks of bounded size and shuffle the texts, which are smaller
   than their shingle sets. Within a block, estimate similarity from the registers and then verify
   it on the full sets. Each task emits only a spanning forest.
4. Compare across blocks in neighbourhoods that have more than one. Pairs already in the largest
   component are skipped, so a large cluster of near-duplicates takes linear work.
"""

from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    explode,
    explode_outer,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from reeltally.llm.arrays import (
    Words,
    iter_chunk_slices,
    counts_to_offsets,
    concat_ranges,
    segment_unique,
    hash_shingles,
    unpack_binary,
)
from reeltally.llm.corpus import drop_rows, id_and_text, leaves_only_its_result, row_key
from reeltally.llm.hyperminhash import (
    BUCKETS,
    band_keys,
    estimate_similarity,
    registers_per_band,
    build_sketches,
    leading_zero_probabilities,
)
from reeltally.operators.components import connected_components
from reeltally.operators.keyed import split_by_bloom_filter, join_skewed
from reeltally.session import materialize

# A pair is pruned only if its estimate is this many standard errors below the threshold.
_MARGIN_STD_ERRORS = 5.5

# Fixed per-document overhead added to a block's load, measured in shingles.
_DOCUMENT_OVERHEAD = 512


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for matching documents whose ``width``-word shingles meet a Jaccard ``threshold``.

    ``miss_rate`` bounds the probability that a pair exactly at the threshold shares no LSH band;
    that probability drops sharply above the threshold. ``block_load``, in shingles, bounds
    per-task memory and does not affect the result.
    """

    width: int = 5
    threshold: float = 0.8
    miss_rate: float = 1e-5
    block_load: int = 1 << 18

    def __post_init__(self):
        if self.width < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "Shingles need a word, and the threshold must be in (0, 1]"
            )

    def is_reached(self, intersection, union):
        """Check whether ``intersection / union`` meets the threshold, using integer arithmetic."""
        ratio = Fraction(self.threshold).limit_denominator(10**6)
        return intersection * ratio.denominator >= union * ratio.numerator


@leaves_only_its_result
def near_duplicate_groups(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` per row.

    Text is split on ASCII whitespace with A-Z lowercased, and shingles are compared by 64-bit hash.
    A text shorter than the shingle width forms a single shingle. ``component_id`` is the smallest
    id in the connected component, and that document is kept.

    Texts that are null or have no words never match. Rows with a null id never match either, and
    are kept with a null component. Rows with the same id share their edges and component.
    """
    docs = id_and_text(docs)
    sketches = materialize(_build_document_sketches(docs, config), "sketches")
    unique_sets = materialize(
        sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")
        .groupBy("digest", "n_shingles", "registers")
        .agg(F.min("doc_id").alias("doc_id"), count("*").alias("row_count")),
        "classes",
    )
    duplicate_sets = unique_sets.filter("row_count > 1")
    representatives = duplicate_sets.selectExpr("digest", "doc_id AS b")
    exact_edges = join_skewed(
        sketches.selectExpr("digest", "doc_id AS a"),
        representatives,
        ["digest"],
        ["a"],
        "inner",
        duplicate_sets,
    )
    components = _find_linked_components(
        docs,
        _find_candidate_neighbours(unique_sets, config),
        exact_edges["a", "b"],
        config,
    )
    return sketches.join(components, "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        coalesce("component_id", "doc_id").alias("component_id"),
        coalesce(col("component_id") == col("doc_id"), lit(True)).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows kept by ``near_duplicate_groups``, deduplicated but otherwise unchanged."""
    drop_ids = near_duplicate_groups(docs, config).filter("NOT kept").select("doc_id")
    keys = id_and_text(docs).select("doc_id", row_key().alias("key")).distinct()
    return drop_rows(
        docs, row_key(), join_skewed(keys, drop_ids, ["doc_id"], ["key"], "left_semi")
    )


def _shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as a flat array with per-text offsets."""
    words = Words.of(pc.ascii_lower(texts))
    return segment_unique(*hash_shingles(words.hashes(), words.offsets, width))


def _build_document_sketches(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Compute each document's ``n_shingles``, ``registers`` and full shingle set ``digest``."""

    def sketch_batches(batches):
        for batch in batches:
            for chunk in iter_chunk_slices(batch["text"]):
                hashes, offsets = _shingle_sets(batch["text"][chunk], config.width)
                sets = (hashes[start:end] for start, end in pairwise(offsets.tolist()))
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][chunk],
                        "n_shingles": np.diff(offsets),
                        "registers": [
                            row.tobytes() for row in build_sketches(hashes, offsets)
                        ],
                        "digest": list(map(xxhash.xxh3_128_digest, sets)),
                    }
                )

    schema = "doc_id long, n_shingles long, registers binary, digest binary"
    return docs.mapInArrow(sketch_batches, schema)


def _find_candidate_neighbours(
    sketches: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the distinct (``leader``, ``doc_id``) pairs for documents that share an LSH bucket.

    ``leader`` is the bucket's smallest id, ``load`` is the document's shingle count plus overhead,
    and ``blocks`` is the number of blocks its neighbourhood needs.
    """
    band_width = registers_per_band(config.threshold, config.miss_rate)

    @arrow_udf("array<long>")
    def compute_buckets(registers: pa.Array) -> pa.Array:
        keys = band_keys(
            unpack_binary(registers)[0].view(np.uint16).reshape(-1, BUCKETS), band_width
        )
        return pa.ListArray.from_arrays(
            np.arange(len(keys) + 1) * keys.shape[1], keys.reshape(-1)
        )

    members = sketches.select(
        "doc_id",
        (col("n_shingles") + _DOCUMENT_OVERHEAD).alias("load"),
        explode_outer(compute_buckets("registers")).alias("bucket"),
    )
    shared_buckets = materialize(
        members.groupBy("bucket")
        .agg(F.min("doc_id").alias("leader"), count("*").alias("row_count"))
        .filter("row_count > 1"),
        "buckets",
    )
    members, _ = split_by_bloom_filter(members, shared_buckets, "bucket")
    with_leader = join_skewed(
        members,
        shared_buckets.drop("row_count"),
        ["bucket"],
        ["doc_id"],
        "inner",
        shared_buckets,
    )
    neighbours = materialize(
        with_leader.select("leader", "doc_id", "load").distinct(), "neighbours"
    )
    n_blocks = _block_count(F.sum("load"), config).alias("blocks")
    return materialize(_with_group_totals(neighbours, "leader", n_blocks), "neighbours")


def _find_linked_components(
    docs: DataFrame,
    neighbours: DataFrame,
    known_edges: DataFrame,
    config: SimilarityConfig,
) -> DataFrame:
    """Assign a ``component_id`` to each ``doc_id`` in ``known_edges`` or matching a neighbour."""
    assignments = neighbours.withColumn("block", _assign_block("blocks")).selectExpr(
        "doc_id",
        "leader",
        "block",
        "block AS low",
        "block AS high",
        "doc_id AS component",
    )
    texts, _ = split_by_bloom_filter(docs, neighbours, "doc_id")
    components = connected_components(
        known_edges.unionByName(_find_component_edges(assignments, texts, config))
    )

    multi_block = neighbours.filter("blocks > 1").drop("blocks")
    if not multi_block.isEmpty():
        texts = split_by_bloom_filter(docs, multi_block, "doc_id")[0].join(
            multi_block, "doc_id", "left_semi"
        )
        texts = materialize(texts, "crowded-texts")
        labelled = (
            multi_block.join(
                _find_isolated_documents(texts, config), "doc_id", "left_anti"
            )
            .join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
            .withColumn("component", coalesce("component", "doc_id"))
        )
        assignments = _assign_block_pairs(materialize(labelled, "crowded"), config)
        cross_block_edges = materialize(
            _find_component_edges(assignments, texts, config), "bridges"
        )
        if not cross_block_edges.isEmpty():
            components = connected_components(cross_block_edges.union(components))

    with_ids = _with_group_totals(
        components, "component", F.min("node").alias("component_id")
    )
    return with_ids.selectExpr("node AS doc_id", "component_id")


def _find_isolated_documents(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Find documents with too many unshared shingles to match any other document.

    Shared boilerplate puts them in one neighbourhood, where they would otherwise all be compared.
    """

    @arrow_udf("array<long>")
    def compute_shingles(texts: pa.Array) -> pa.Array:
        sets = (
            _shingle_sets(texts[chunk], config.width)
            for chunk in iter_chunk_slices(texts)
        )
        return pa.concat_arrays(
            [
                pa.ListArray.from_arrays(offsets, hashes.view(np.int64))
                for hashes, offsets in sets
            ]
        )

    size = col("size")
    return (
        texts.select("doc_id", compute_shingles("text").alias("hashes"))
        .selectExpr(
            "doc_id", "bigint(size(hashes)) AS size", "explode_outer(hashes) AS shingle"
        )
        .groupBy("shingle")
        .agg(
            F.min("doc_id").alias("doc_id"),
            F.min(size).alias("size"),
            count("*").alias("uses"),
        )
        .filter("uses = 1")
        .groupBy("doc_id", size)
        .agg(count("*").alias("own"))
        .filter(~config.is_reached(size - col("own"), size))
        .join(
            texts.groupBy("doc_id").count().filter("count > 1"), "doc_id", "left_anti"
        )
    )


def _assign_block_pairs(members: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Assign block pairs so that each non-core document is compared with its whole neighbourhood.

    The core is the neighbourhood's largest component by load.
    """
    component_sizes = members.groupBy("leader", "component").agg(
        F.sum("load").alias("load"), count("*").alias("row_count")
    )
    block_plans = materialize(
        component_sizes.groupBy("leader")
        .agg(
            F.max(struct("load", "component"))["component"].alias("core"),
            _block_count(F.max("load"), config).alias("core_blocks"),
            _block_count(F.sum("load") - F.max("load"), config).alias("stray_blocks"),
            F.sum("row_count").alias("row_count"),
        )
        .filter("stray_blocks > 0"),
        "plans",
    )
    in_core = col("component") == col("core")
    non_core_blocks = col("stray_blocks")
    block = when(in_core, non_core_blocks + _assign_block("core_blocks")).otherwise(
        _assign_block(non_core_blocks)
    )
    n_pairs = when(in_core, non_core_blocks).otherwise(
        non_core_blocks + col("core_blocks")
    )
    return (
        join_skewed(members, block_plans, ["leader"], ["doc_id"], "inner", block_plans)
        .withColumn("block", block)
        .withColumn("partner", explode(sequence(lit(0), n_pairs - 1)))
        .withColumns(
            {"low": least("block", "partner"), "high": greatest("block", "partner")}
        )
        .select("doc_id", "leader", "block", "low", "high", "component")
    )


def _find_component_edges(
    assignments: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return edges (``a``, ``b``) between components in each block pair (``low``, ``high``)."""

    def find_edges(block_pair: pa.Table) -> pa.Table:
        return _find_spanning_edges(block_pair, config)

    block_pairs = assignments.join(texts, "doc_id").groupBy("leader", "low", "high")
    return block_pairs.applyInArrow(find_edges, "a long, b long")


def _find_spanning_edges(block_pair: pa.Table, config: SimilarityConfig) -> pa.Table:
    """Compare the low block's documents with the high block's and return spanning forest edges.

    Pairs that are already in the same component are skipped.
    """
    hashes, offsets = _shingle_sets(block_pair["text"].combine_chunks(), config.width)
    sizes = np.diff(offsets)
    old_labels = block_pair["component"].to_numpy()
    registers = build_sketches(hashes, offsets)
    zero_probs = leading_zero_probabilities(sizes)
    labels = old_labels.copy()
    blocks = block_pair["block"].to_numpy()
    threshold = config.threshold
    pending = blocks == block_pair["high"][0].as_py()

    for query in np.flatnonzero((blocks == block_pair["low"][0].as_py()) & (sizes > 0)):
        pending[query] = False
        min_sizes = np.minimum(sizes, sizes[query])
        max_sizes = np.maximum(sizes, sizes[query])
        passes_size_filter = config.is_reached(min_sizes, max_sizes)
        candidates = np.flatnonzero(
            pending & passes_size_filter & (labels != labels[query])
        )
        if not len(candidates):
            continue
        estimates, n_occupied = estimate_similarity(
            registers, zero_probs, query, candidates
        )
        std_errors = np.sqrt(threshold * (1 - threshold) / n_occupied) + 1 / BUCKETS
        candidates = candidates[
            estimates >= threshold - _MARGIN_STD_ERRORS * std_errors
        ]

        query_hashes = hashes[offsets[query] : offsets[query + 1]]
        candidate_hashes = hashes[concat_ranges(offsets[candidates], sizes[candidates])]
        in_query = (
            query_hashes.take(
                np.searchsorted(query_hashes, candidate_hashes), mode="clip"
            )
            == candidate_hashes
        )
        overlap = np.diff(
            counts_to_offsets(in_query)[counts_to_offsets(sizes[candidates])]
        )
        matches = candidates[
            config.is_reached(overlap, sizes[query] + sizes[candidates] - overlap)
        ]
        merged_labels = labels[np.append(matches, query)]
        labels[np.isin(labels, merged_labels)] = merged_labels.min()

    changed_labels, first_idx = np.unique(
        old_labels[old_labels != labels], return_index=True
    )
    return pa.table({"a": changed_labels, "b": labels[old_labels != labels][first_idx]})


def _with_group_totals(df: DataFrame, key: str, agg_expr: Column) -> DataFrame:
    """Add a per-key aggregate to each row, using a skew-aware join to handle large groups."""
    totals = materialize(
        df.groupBy(key).agg(agg_expr, count("*").alias("row_count")), "totals"
    )
    return join_skewed(df, totals.drop("row_count"), [key], df.columns, "inner", totals)


def _block_count(load: Column, config: SimilarityConfig) -> Column:
    return ceil(load / config.block_load)


def _assign_block(n_blocks: Column | str) -> Column:
    return pmod(xxhash64("leader", "doc_id"), n_blocks)
