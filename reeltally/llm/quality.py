"""A quality classifier: kernel ridge regression on document statistics, with calibration.

Random Fourier features approximate a Gaussian kernel (Rahimi and Recht, "Random Features for
Large-Scale Kernel Machines", NIPS 2007), reducing training to one fixed-size linear system. Each
partition computes a partial sum of that system, and isotonic regression then maps raw scores to
observed positive rates.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    coalesce,
    col,
    count,
    greatest,
    lit,
    stddev_pop,
)

from reeltally.llm.arrays import (
    Words,
    iter_chunk_slices,
    segment_unique,
    segment_sums,
    hash_shingles,
)
from reeltally.llm.corpus import id_and_text
from reeltally.session import materialize, temporary_scratch

# Byte classes whose proportions are used as statistics. Unlisted ASCII bytes count as symbols.
_BYTE_CLASSES = {
    "symbols": b"",
    "lower_case": b"abcdefghijklmnopqrstuvwxyz",
    "upper_case": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digits": b"0123456789",
    "punctuation": b".,;:'\"()-",
    "exclamations": b"!?",
    "spaces": b" \t\v\f\r",
    "line_breaks": b"\n",
    "beyond_ascii": bytes(range(128, 256)),
}
_REPEAT_WIDTHS = (1, 2, 5, 10)

STATISTICS = (
    *(f"root_share_of_{byte_class}" for byte_class in _BYTE_CLASSES),
    *(f"share_of_repeated_{width}_grams" for width in _REPEAT_WIDTHS),
    "share_of_short_words",
    "log_words",
    "log_mean_word_length",
    "log_word_length_spread",
)

_EXAMPLES_PER_TASK = 10_000
_MAX_TASKS = 1024
_ROWS_PER_MATMUL = 2048
_CALIBRATION_STEPS = 1000


@dataclass(frozen=True)
class FourierFeatures:
    """A feature map whose dot products approximate a Gaussian kernel, plus an intercept term."""

    centre: np.ndarray
    frequencies: np.ndarray

    @classmethod
    def draw(cls, centre: np.ndarray, scales: np.ndarray, n_features: int, seed: int):
        """Sample random frequencies for the kernel ``exp(-|(x - y) / scales|^2 / 2)``."""
        normal_samples = np.random.default_rng(seed).standard_normal(
            (len(centre), n_features // 2)
        )
        return cls(centre, normal_samples / scales[:, None])

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        angles = (statistics - self.centre) @ self.frequencies
        features = np.hstack([np.cos(angles), np.sin(angles)]) / np.sqrt(
            angles.shape[1]
        )
        return np.hstack([features, np.ones((len(features), 1))])


@dataclass(frozen=True)
class QualityModel:
    """Ridge ``weights`` over ``features``, with calibrated ``rates`` at ascending ``raw_scores``."""

    features: FourierFeatures
    weights: np.ndarray
    raw_scores: np.ndarray
    rates: np.ndarray


def document_statistics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and full-text ``statistics`` for each row. Null text is treated as empty."""

    def compute_batch_statistics(batches):
        for batch in batches:
            for chunk in iter_chunk_slices(batch["text"]):
                matrix = _compute_statistics(batch["text"][chunk])
                offsets = np.arange(len(matrix) + 1) * len(STATISTICS)
                statistics = pa.ListArray.from_arrays(offsets, matrix.reshape(-1))
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"][chunk], "statistics": statistics}
                )

    return id_and_text(docs).mapInArrow(
        compute_batch_statistics, "doc_id long, statistics array<double>"
    )


@temporary_scratch()
def train_quality_model(
    statistics: DataFrame,
    labels: DataFrame,
    features: int = 512,
    bandwidth: float = 1.0,
    l2_penalty: float = 0.1,
    seed: int = 0,
) -> QualityModel:
    """Fit on every row of ``document_statistics`` whose ``doc_id`` has a ``quality`` of 0 or 1.

    ``bandwidth`` is the kernel's width in units of the typical distance from the mean document.
    Null ids and labels are ignored, and multiple labels for one id are averaged. If all labels are
    equal, the model always predicts that label; with no labels, it always predicts 0.5.
    """
    targets = labels.groupBy("doc_id").agg(avg("quality").alias("target")).dropna()
    examples = materialize(
        statistics.join(targets, "doc_id").drop("doc_id"), "examples"
    )
    columns = [col("statistics")[i] for i in range(len(STATISTICS))]
    n_examples, means, stddevs = examples.agg(
        count("*"),
        array(*(coalesce(avg(column), lit(0.0)) for column in columns)),
        array(*(greatest(stddev_pop(column), lit(0.05)) for column in columns)),
    ).first()
    scales = np.array(stddevs) * bandwidth * np.sqrt(len(STATISTICS))
    feature_map = FourierFeatures.draw(np.array(means), scales, features, seed)
    n_weights = 2 * (features // 2) + 1
    if not n_examples:
        return QualityModel(
            feature_map, np.zeros(n_weights), np.zeros(1), np.full(1, 0.5)
        )

    examples = examples.repartition(
        min(n_examples // _EXAMPLES_PER_TASK + 1, _MAX_TASKS)
    )
    system = _normal_equations(examples, feature_map, n_weights)
    # Avoid ``inv``: OpenBLAS's threaded LU can deadlock in a process that has forked the JVM.
    gram_inverse = np.linalg.pinv(
        system[:, :-1] + l2_penalty * np.eye(n_weights), hermitian=True
    )
    weights = gram_inverse @ system[:, -1]
    return QualityModel(
        feature_map, weights, *_calibrate(examples, feature_map, weights, gram_inverse)
    )


def score_quality(statistics: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id`` and ``score``, the probability of label 1, per ``document_statistics`` row.

    All texts are scored, including empty ones. Null and duplicate ids are preserved.
    """

    @arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        raw_scores = [
            features @ model.weights
            for _, features in _iter_feature_batches(column, model.features)
        ]
        return pa.array(
            np.interp(np.concatenate(raw_scores), model.raw_scores, model.rates)
        )

    return statistics.select("doc_id", score("statistics").alias("score"))


def fit_isotonic_regression(
    scores: np.ndarray, positives: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run pool adjacent violators (PAVA) and return each pool's mean score and positive rate."""
    pools = []
    for pool in np.column_stack([scores * counts, positives, counts]):
        while pools and pools[-1][1] / pools[-1][2] >= pool[1] / pool[2]:
            pool = pool + pools.pop()
        pools.append(pool)
    score_sums, positives, counts = np.array(pools).T
    return score_sums / counts, np.clip(positives / counts, 0, 1)


def _compute_statistics(texts: pa.Array) -> np.ndarray:
    byte_to_class = np.zeros(256, np.uint8)
    for class_id, class_bytes in enumerate(_BYTE_CLASSES.values()):
        byte_to_class[list(class_bytes)] = class_id
    words = Words.of(texts)
    byte_lengths = pc.binary_length(texts).fill_null(0).to_numpy()
    bin_indices = (
        np.repeat(np.arange(len(texts)) * len(_BYTE_CLASSES), byte_lengths)
        + byte_to_class[words.data]
    )
    class_counts = np.bincount(
        bin_indices, minlength=len(texts) * len(_BYTE_CLASSES)
    ).reshape(len(texts), -1)

    hashes, repetition_ratios = words.hashes(), []
    for width in _REPEAT_WIDTHS:
        ngrams, offsets = hash_shingles(hashes, words.offsets, width)
        distinct_counts = np.diff(segment_unique(ngrams, offsets)[1])
        repetition_ratios.append(
            (np.diff(offsets) - distinct_counts) / np.maximum(np.diff(offsets), 1)
        )

    def average_over_words(values: np.ndarray) -> np.ndarray:
        return segment_sums(values, words.offsets) / np.maximum(words.counts, 1)

    word_lengths = words.ends - words.starts
    mean_length = average_over_words(word_lengths)
    return np.column_stack(
        [
            np.sqrt(class_counts / np.maximum(byte_lengths, 1)[:, None]),
            *repetition_ratios,
            average_over_words(word_lengths <= 3),
            np.log1p(words.counts),
            np.log1p(mean_length),
            np.log1p(
                np.sqrt(
                    np.maximum(average_over_words(word_lengths**2) - mean_length**2, 0)
                )
            ),
        ]
    )


def _iter_feature_batches(
    column: pa.Array, feature_map: FourierFeatures
) -> Iterator[tuple[slice, np.ndarray]]:
    statistics = column.flatten().to_numpy().reshape(len(column), len(STATISTICS))
    for start in range(0, len(column), _ROWS_PER_MATMUL):
        rows = slice(start, start + _ROWS_PER_MATMUL)
        yield rows, feature_map(statistics[rows])


def _normal_equations(
    examples: DataFrame, feature_map: FourierFeatures, n_weights: int
) -> np.ndarray:
    """Compute the augmented matrix ``[X'X | X'y]``, summing per-partition results by matrix row."""

    def compute_partial_sums(batches):
        system = np.zeros((n_weights, n_weights + 1))
        for batch in batches:
            for rows, features in _iter_feature_batches(
                batch["statistics"], feature_map
            ):
                system += features.T @ np.column_stack(
                    [features, batch["target"][rows]]
                )
        yield pa.record_batch({"row": np.arange(n_weights), "values": list(system)})

    def merge_partial_sums(partial_sums: pa.Table) -> pa.Table:
        values = (
            pc.list_flatten(partial_sums["values"])
            .to_numpy()
            .reshape(len(partial_sums), -1)
        )
        return pa.table(
            {"row": partial_sums["row"][:1], "values": [values.sum(axis=0)]}
        )

    schema = "row long, values array<double>"
    totals = (
        examples.mapInArrow(compute_partial_sums, schema)
        .groupBy("row")
        .applyInArrow(merge_partial_sums, schema)
    )
    return np.array(totals.toArrow().sort_by("row")["values"].to_pylist())


def _calibrate(
    examples: DataFrame,
    feature_map: FourierFeatures,
    weights: np.ndarray,
    gram_inverse: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit an isotonic calibration curve to the ridge model's leave-one-out scores.

    Scores are first rounded to a fixed grid, so the driver only collects a bounded histogram.
    """

    @arrow_udf("double")
    def score_leave_one_out(column: pa.Array, targets: pa.Array) -> pa.Array:
        scores = np.empty(len(column))
        for rows, features in _iter_feature_batches(column, feature_map):
            leverage = ((features @ gram_inverse) * features).sum(axis=1)
            self_contribution = leverage * targets[rows].to_numpy()
            scores[rows] = (features @ weights - self_contribution) / (1 - leverage)
        return pa.array(
            np.round(np.clip(scores, -1, 2) * _CALIBRATION_STEPS) / _CALIBRATION_STEPS
        )

    histogram = (
        examples.select(
            score_leave_one_out("statistics", "target").alias("score"), "target"
        )
        .groupBy("score")
        .agg(F.sum("target"), count("*"))
    )
    return fit_isotonic_regression(*np.array(sorted(histogram.collect())).T)
