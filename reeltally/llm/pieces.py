"""SentencePiece encoding with sampled segmentations, and lossless decoding.

The possible segmentations of a text form a lattice. Forward filtering sums the weights of all
paths to each position, and backward sampling then picks one path in exact proportion to its
weight (Kudo, "Subword Regularization", ACL 2018). Each random value depends only on the seed, row
id and position in the text, so sampling is deterministic across tasks and runs.
"""

from dataclasses import dataclass
from itertools import count, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, lit, xxhash64
from sentencepiece import SentencePieceProcessor

from reeltally.llm.arrays import (
    CHUNK_BYTES,
    GOLDEN_RATIO_64,
    iter_chunk_slices,
    mix64,
    counts_to_offsets,
    pack_binary,
    concat_ranges,
    unpack_binary,
)
from reeltally.llm.corpus import id_and_text, share

# SentencePiece's marker for a space within a piece.
_SPACE_MARK = "▁"

# Low enough that a byte fallback piece is sampled only when no other piece matches.
_BYTE_LOG_WEIGHT = -1000.0

_RANDOM_BITS = 32


@dataclass(frozen=True)
class Vocabulary:
    """A SentencePiece model's pieces as bytes, with their log probabilities and a lookup trie.

    ``steps[i]`` is the transition into trie node ``i + 1``, encoded as ``256 * parent + byte``.
    ``joinable[256 * a + b]`` is true if any piece contains byte ``a`` followed by byte ``b``.
    """

    surfaces: pa.Array
    log_probabilities: np.ndarray
    byte_ids: np.ndarray
    steps: pd.Index
    piece_at_node: np.ndarray
    joinable: np.ndarray
    prefix: bytes

    @classmethod
    def load(cls, model_file: str) -> "Vocabulary":
        """Load a unigram or BPE model with byte fallback. Its normalisation is not applied.

        BPE models store ranks instead of probabilities, so these are estimated with Zipf's law.
        """
        model = SentencePieceProcessor(model_file=model_file)
        surfaces = [b""] * len(model)
        byte_ids = np.full(256, -1)
        normal_ids = []
        for piece_id in range(len(model)):
            piece = model.id_to_piece(piece_id)
            if model.is_byte(piece_id):
                surfaces[piece_id] = bytes.fromhex(piece[3:5])
                byte_ids[surfaces[piece_id][0]] = piece_id
            elif not (model.is_control(piece_id) or model.is_unknown(piece_id)):
                surfaces[piece_id] = piece.replace(_SPACE_MARK, " ").encode()
                normal_ids.append(piece_id)
        if (byte_ids < 0).any():
            raise ValueError(
                "A model without byte fallback cannot encode every text losslessly"
            )

        scores = np.array([model.get_score(piece_id) for piece_id in range(len(model))])
        if (scores == np.round(scores)).all():
            zipf = 1 / np.arange(10, len(normal_ids) + 10)
            scores[normal_ids] = np.log(zipf / zipf.sum())

        transitions = {}
        piece_at_node = [-1]
        joinable = np.zeros(256 * 256, bool)
        for piece_id in normal_ids:
            node = 0
            for byte in surfaces[piece_id]:
                node = transitions.setdefault(256 * node + byte, len(transitions) + 1)
            piece_at_node += [-1] * (len(transitions) + 1 - len(piece_at_node))
            piece_at_node[node] = piece_id
            joinable[[256 * a + b for a, b in pairwise(surfaces[piece_id])]] = True
        adds_prefix_space = model.encode("a", out_type=str)[0].startswith(_SPACE_MARK)
        return cls(
            pa.array(surfaces, pa.large_binary()),
            scores,
            byte_ids,
            pd.Index(list(transitions)),
            np.array(piece_at_node),
            joinable,
            b" " if adds_prefix_space else b"",
        )


def encode_pieces(
    docs: DataFrame, vocabulary: Vocabulary, alpha: float = 0.5, seed: int = 0
) -> DataFrame:
    """Return ``doc_id``, sampled ``piece_ids`` and a ``lossless`` round-trip flag for each row.

    Segmentations are sampled in proportion to their probability raised to ``alpha``: 0 samples
    uniformly, and large values approach the most likely one. Change ``seed`` for each training epoch.

    Null text yields null ids, and empty text yields an empty list. Rows with the same id, including
    null, share a random stream, so duplicate rows get identical results.
    """
    shared_vocab = share(docs.sparkSession, vocabulary)

    def encode(batches):
        for batch in batches:
            for chunk in iter_chunk_slices(batch["text"], 2 * CHUNK_BYTES):
                texts = batch["text"][chunk]
                keys = batch["key"][chunk].to_numpy().view(np.uint64)
                ids = sample_piece_ids(texts, keys, shared_vocab.value, alpha)
                lossless = pc.equal(
                    detokenize(ids, shared_vocab.value), texts
                ).fill_null(True)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][chunk],
                        "piece_ids": ids,
                        "lossless": lossless,
                    }
                )

    key = xxhash64(lit(seed), "doc_id").alias("key")
    return (
        id_and_text(docs)
        .select("doc_id", col("text").cast("binary"), key)
        .mapInArrow(encode, "doc_id long, piece_ids array<int>, lossless boolean")
    )


def decode_pieces(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``doc_id`` and the ``text`` decoded from ``piece_ids``. Control pieces emit no text."""
    shared_vocab = share(encoded_df.sparkSession, vocabulary)

    @arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        return detokenize(ids, shared_vocab.value)

    return encoded_df.select("doc_id", decode("piece_ids").cast("string").alias("text"))


def sample_piece_ids(
    texts: pa.Array, keys: np.ndarray, vocabulary: Vocabulary, alpha: float
) -> pa.Array:
    """Sample a list of piece ids for each binary text, using its key as the random seed.

    No piece spans a non-joinable byte pair, so the lattice splits there into independent segments,
    mostly words. Forward filtering runs once per distinct segment, and sampling once per occurrence.
    """
    prefixed = pc.binary_replace_slice(texts, 0, 0, vocabulary.prefix)
    data, text_offsets = unpack_binary(
        pc.if_else(pc.equal(pc.binary_length(texts), 0), texts, prefixed)
    )
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = ~vocabulary.joinable[
        data[:-1].astype(np.uint16) << 8 | data[1:]
    ]
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    segments = pack_binary(data, boundaries)
    end_positions = boundaries[1:] - 1
    stream_seeds = np.repeat(
        keys - text_offsets[:-1].view(np.uint64) * GOLDEN_RATIO_64,
        np.diff(np.searchsorted(boundaries, text_offsets)),
    )

    piece_ending_at = np.full(len(data), -1, np.int32)
    for chunk in iter_chunk_slices(segments, 3 * CHUNK_BYTES):
        dict_encoded = segments[chunk].dictionary_encode()
        lattice = _Lattice.filter_forward(dict_encoded.dictionary, vocabulary, alpha)
        lattice.sample_backward(
            dict_encoded.indices.to_numpy(),
            end_positions[chunk],
            stream_seeds[chunk],
            piece_ending_at,
        )
    piece_ends = np.flatnonzero(piece_ending_at >= 0)
    list_offsets = np.searchsorted(piece_ends, text_offsets).astype(np.int32)
    return pa.ListArray.from_arrays(
        list_offsets, piece_ending_at[piece_ends], mask=texts.is_null()
    )


def detokenize(ids: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    """Decode each list of piece ids to binary text."""
    data, piece_offsets = unpack_binary(vocabulary.surfaces.take(ids.flatten()))
    joined = pack_binary(
        data,
        piece_offsets[counts_to_offsets(ids.value_lengths().fill_null(0).to_numpy())],
    )
    stripped = pc.binary_replace_slice(joined, 0, len(vocabulary.prefix), b"")
    texts = pc.if_else(pc.starts_with(joined, vocabulary.prefix), stripped, joined)
    return pc.if_else(ids.is_valid(), texts, None)


@dataclass(frozen=True)
class _Lattice:
    """A segmentation lattice with a node after each byte and an edge for each piece ending there.

    A node's incoming edges are stored contiguously from ``first_edge``, longest piece first.
    ``threshold`` holds their cumulative probabilities, scaled to the range of the random values.
    Edges from the start of a segment have ``source`` -1.
    """

    last_node: np.ndarray
    first_edge: np.ndarray
    piece: np.ndarray
    size: np.ndarray
    source: np.ndarray
    threshold: np.ndarray

    @classmethod
    def filter_forward(cls, segments: pa.Array, vocabulary: Vocabulary, alpha: float):
        data, segment_offsets = unpack_binary(segments)
        depth = concat_ranges(0, np.diff(segment_offsets))
        matches = list(_find_piece_matches(data, depth, vocabulary))

        # Order edges by node depth so that each depth takes one vectorised operation.
        nodes = np.argsort(depth.astype(np.min_scalar_type(depth.max())), kind="stable")
        in_degree = np.bincount(np.concatenate([ends for _, ends, _ in matches]))[nodes]
        edge_offsets = counts_to_offsets(in_degree)
        first_edge = np.empty_like(nodes)
        first_edge[nodes] = edge_offsets[:-1]
        piece, size, source = np.empty((3, edge_offsets[-1]), np.int32)
        next_edge = first_edge.copy()
        for length, ends, piece_ids in reversed(matches):
            edges = next_edge[ends]
            piece[edges], size[edges] = piece_ids, length
            source[edges] = np.where(depth[ends] < length, -1, ends - length)
            next_edge[ends] = edges + 1

        log_weights = alpha * vocabulary.log_probabilities
        log_weights[vocabulary.byte_ids] = _BYTE_LOG_WEIGHT
        edge_scores = log_weights[piece]
        forward_scores = np.zeros(len(data) + 1)
        for start, stop in pairwise(counts_to_offsets(np.bincount(depth)).tolist()):
            level = slice(edge_offsets[start], edge_offsets[stop])
            edge_scores[level] += forward_scores[source[level]]
            forward_scores[nodes[start:stop]] = np.logaddexp.reduceat(
                edge_scores[level], edge_offsets[start:stop] - level.start
            )

        # Integer sums are exact, so thresholds do not depend on the rest of the batch.
        scaled_probs = (
            np.exp(edge_scores - np.repeat(forward_scores[nodes], in_degree))
            * 2**_RANDOM_BITS
        )
        prefix_sums = counts_to_offsets(np.rint(scaled_probs).astype(np.int64))
        threshold = prefix_sums[1:] - np.repeat(
            prefix_sums[edge_offsets[:-1]], in_degree
        )
        threshold[edge_offsets[1:] - 1] = 2**_RANDOM_BITS
        return cls(
            segment_offsets[1:] - 1,
            first_edge,
            piece,
            size,
            source,
            threshold.view(np.uint64),
        )

    def sample_backward(
        self,
        segment_ids: np.ndarray,
        positions: np.ndarray,
        stream_seeds: np.ndarray,
        out: np.ndarray,
    ) -> None:
        """Sample paths backward from the segment ends at ``positions``, writing piece ids to ``out``."""
        nodes = self.last_node[segment_ids]
        while len(nodes):
            random_values = mix64(
                stream_seeds + positions.view(np.uint64) * GOLDEN_RATIO_64
            ) >> np.uint64(64 - _RANDOM_BITS)
            edges = self.first_edge[nodes]
            pending = np.flatnonzero(random_values >= self.threshold[edges])
            while len(pending):
                edges[pending] += 1
                pending = pending[
                    random_values[pending] >= self.threshold[edges[pending]]
                ]
            out[positions] = self.piece[edges]
            nodes = self.source[edges]
            active = np.flatnonzero(nodes >= 0)
            nodes = nodes[active]
            stream_seeds = stream_seeds[active]
            positions = positions[active] - self.size[edges[active]]


def _find_piece_matches(data: np.ndarray, depth: np.ndarray, vocabulary: Vocabulary):
    """Yield each match length with its end positions and piece ids. Unmatched bytes use byte fallback."""
    has_next_byte = np.append(depth[1:] > 0, False)
    positions = np.arange(len(data))
    nodes = np.zeros(len(data), np.int64)
    for length in count(1):
        nodes = vocabulary.steps.get_indexer(256 * nodes + data[positions]) + 1
        piece_ids = vocabulary.piece_at_node[nodes]
        if length == 1:
            piece_ids = np.where(piece_ids < 0, vocabulary.byte_ids[data], piece_ids)
        matched = np.flatnonzero(piece_ids >= 0)
        yield length, positions[matched], piece_ids[matched]
        active = np.flatnonzero((nodes > 0) & has_next_byte[positions])
        if not len(active):
            return
        positions = positions[active] + 1
        nodes = nodes[active]
