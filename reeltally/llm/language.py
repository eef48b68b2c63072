"""Language identification that models each document as a mixture of languages.

Each word is drawn from one language, whose character n-gram frequencies give its likelihood.
Expectation-maximisation (EM) estimates each document's mixture weights, and a language is added to
the mixture only if it improves the likelihood by more than a penalty. Based on Lui, Lau and
Baldwin, "Automatic Detection and Language Identification of Multilingual Documents" (TACL 2014).
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col

from reeltally.llm.arrays import CHUNK_BYTES, iter_chunk_slices, counts_to_offsets
from reeltally.llm.corpus import id_and_text, share, sanitized_text
from reeltally.session import configure

UNDETERMINED = "und"

# N-grams of one to four characters are hashed into a table per order: 1 MB for each language.
_NGRAM_ORDERS = 4
_BUCKET_BITS = 16
_BUCKETS = 1 << _BUCKET_BITS
_HASH_FACTOR = np.uint32(0x9E3779B1)

_UNSEEN_MASS = 0.01
_MIN_LOG_RATIO = -14.0
_TOLERANCE = 1e-3

_PREDICTION_SCHEMA = "lang string, score double, mixture map<string, double>"


@dataclass(frozen=True)
class LanguageModel:
    """Language log priors and n-gram log probabilities indexed by language, order and bucket."""

    languages: list[str]
    log_priors: np.ndarray
    log_frequencies: np.ndarray


def train_language_model(docs: DataFrame, max_languages: int = 200) -> LanguageModel:
    """Train an n-gram model on the full ``text`` of each row, skipping rows with a null ``lang``.

    The model is broadcast to every executor, so more than ``max_languages`` labels is an error.
    """
    configure(docs.sparkSession)
    labelled = docs.filter(col("lang").isNotNull())
    labelled = labelled.select(col("lang").cast("string"), sanitized_text())
    doc_counts = dict(labelled.groupBy("lang").count().take(max_languages + 1))
    if len(doc_counts) > max_languages:
        raise ValueError(f"The labels name more than {max_languages} languages")
    languages = sorted(doc_counts)

    ngram_counts = (
        labelled.mapInArrow(
            lambda batches: _count_ngrams(batches, languages), "cell long, count long"
        )
        .groupBy("cell")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    counts = np.zeros((len(languages), _NGRAM_ORDERS, _BUCKETS), np.float32)
    counts.put(ngram_counts["cell"].to_numpy(), ngram_counts["count"].to_numpy())
    counts *= (1 - _UNSEEN_MASS) / np.maximum(counts.sum(axis=2, keepdims=True), 1)
    priors = np.array(
        [doc_counts[language] / sum(doc_counts.values()) for language in languages]
    )
    return LanguageModel(
        languages, np.log(priors), np.log(counts + _UNSEEN_MASS / _BUCKETS)
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, penalty: float = 2.0
) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score`` and the language ``mixture`` per row.

    ``lang_pred`` is the language with the largest proportion of words, and ``score`` is that
    proportion. For monolingual text, the score is the language's posterior probability. Each
    additional language must improve the log likelihood by ``penalty`` times the log word count.

    Texts that are null or contain no letters get ``und``, score 0 and an empty mixture, as do all
    texts if the model has no languages. Ties are broken by language name. Predictions depend only
    on the text, so null and duplicate ids are preserved.
    """
    prediction = _language_prediction_column(docs.sparkSession, model, penalty).alias(
        "verdict"
    )
    return (
        id_and_text(docs)
        .select("doc_id", prediction)
        .selectExpr(
            "doc_id", "verdict.lang AS lang_pred", "verdict.score", "verdict.mixture"
        )
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5, penalty: float = 2.0
) -> DataFrame:
    """Return the rows whose ``identify_languages`` score exceeds ``min_score``, unchanged.

    The default keeps documents that are more than half in one language and drops ``und`` rows.
    """
    return docs.filter(
        _language_prediction_column(docs.sparkSession, model, penalty)["score"]
        > min_score
    )


def _language_prediction_column(
    spark: SparkSession, model: LanguageModel, penalty: float
) -> Column:
    broadcast_model = share(configure(spark), model)
    chunk_bytes = 8 * CHUNK_BYTES // max(16, len(model.languages))

    @arrow_udf(_PREDICTION_SCHEMA)
    def predict_language(texts: pa.Array) -> pa.Array:
        predictions = [
            _predict_languages(texts[chunk], broadcast_model.value, penalty)
            for chunk in iter_chunk_slices(texts, chunk_bytes)
        ]
        return pa.concat_arrays(predictions)

    return predict_language(sanitized_text())


def _extract_letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return lowercase letter code points, with a 0 after each word, and each text's word count."""
    lowered = [(text or "").lower() + " " for text in texts.to_pylist()]
    code_points = np.frombuffer("".join(lowered).encode("utf-32-le"), "<u4")
    is_letter = np.char.isalpha(code_points.view("<U1"))
    is_word_end = ~is_letter & np.roll(is_letter, 1)
    offsets = counts_to_offsets(np.array([len(text) for text in lowered]))
    word_counts = np.diff(np.searchsorted(np.flatnonzero(is_word_end), offsets))
    return (code_points * is_letter)[is_letter | is_word_end], word_counts


def _hash_ngrams(letters: np.ndarray) -> Iterator[np.ndarray]:
    """For each order, yield the hash bucket of the within-word n-gram ending at each position."""
    hashes = np.zeros_like(letters)
    for _ in range(_NGRAM_ORDERS):
        hashes = (np.roll(hashes * (letters != 0), 1) + letters) * _HASH_FACTOR
        yield (hashes >> (32 - _BUCKET_BITS)).astype(np.intp)


def _count_ngrams(batches: Iterator[pa.RecordBatch], languages: list[str]):
    """Yield one partition's n-gram counts, keyed by flat index (``cell``) into the model table."""
    counts = defaultdict(lambda: np.zeros((_NGRAM_ORDERS, _BUCKETS), np.int64))
    for batch in batches:
        for language in pc.unique(batch["lang"]).to_pylist():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for chunk in iter_chunk_slices(texts):
                letters, _ = _extract_letters(texts[chunk])
                for order, buckets in enumerate(_hash_ngrams(letters)):
                    counts[language][order] += np.bincount(buckets, minlength=_BUCKETS)
    for language, table in counts.items():
        nonzero_idx = np.flatnonzero(table)
        cells = languages.index(language) * table.size + nonzero_idx
        yield pa.record_batch({"cell": cells, "count": table.take(nonzero_idx)})


def _predict_languages(
    texts: pa.Array, model: LanguageModel, penalty: float
) -> pa.StructArray:
    letters, word_counts = _extract_letters(texts)
    labels = pa.array([*model.languages, UNDETERMINED])
    weights = np.zeros((len(texts), len(labels)))
    scores = np.zeros(len(texts))
    if model.languages and len(letters):
        has_words = word_counts > 0
        mixtures, scores[has_words] = infer_mixtures(
            _word_log_likelihoods(letters, model),
            word_counts[has_words],
            model.log_priors,
            penalty,
        )
        weights[has_words, :-1] = mixtures.T
    present = weights > 0
    top_idx = np.where(
        present.any(axis=1), weights.argmax(axis=1), len(model.languages)
    )
    mixture = pa.MapArray.from_arrays(
        counts_to_offsets(present.sum(axis=1)),
        labels.take(np.nonzero(present)[1]),
        weights[present],
    )
    return pa.StructArray.from_arrays(
        [labels.take(top_idx), pa.array(scores), mixture], ["lang", "score", "mixture"]
    )


def _word_log_likelihoods(letters: np.ndarray, model: LanguageModel) -> np.ndarray:
    """Return log likelihoods indexed by language and word.

    The n-gram orders cover the same letters, so their log likelihoods are averaged.
    """
    starts = np.flatnonzero(np.roll(letters, 1) == 0)
    ngrams = list(_hash_ngrams(letters))
    by_language = (
        sum(table.take(buckets) for table, buckets in zip(tables, ngrams, strict=True))
        for tables in model.log_frequencies
    )
    return (
        np.stack([np.add.reduceat(values, starts) for values in by_language])
        / _NGRAM_ORDERS
    )


def infer_mixtures(
    log_likelihoods: np.ndarray,
    word_counts: np.ndarray,
    log_priors: np.ndarray,
    penalty: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Infer each document's mixture weights and score from log likelihoods by language and word.

    The candidates are the best single language and the top k languages of the full mixture, for
    k >= 2. The full mixture's likelihood is an upper bound, which allows early stopping.
    """
    log_ratios = np.maximum(
        log_likelihoods - log_likelihoods.max(axis=0), _MIN_LOG_RATIO
    )
    likelihoods = np.exp(log_ratios)
    mono_loglik = np.add.reduceat(
        log_ratios, counts_to_offsets(word_counts)[:-1], axis=1, dtype=np.float64
    )
    posterior = mono_loglik + log_priors[:, None]
    posterior = np.exp(posterior - np.logaddexp.reduce(posterior, axis=0))
    weights = np.eye(len(mono_loglik))[:, posterior.argmax(axis=0)]
    scores = posterior.max(axis=0)
    best_loglik = mono_loglik.max(axis=0)

    full_weights, upper_bound = _run_em(
        likelihoods, word_counts, np.ones(mono_loglik.shape, bool)
    )
    rank = np.argsort(np.argsort(-full_weights, axis=0, kind="stable"), axis=0)
    for k in range(2, len(mono_loglik) + 1):
        total_penalty = (k - 1) * penalty * np.log1p(word_counts)
        can_improve = upper_bound - total_penalty > best_loglik
        if not can_improve.any():
            break
        top_k_weights, top_k_loglik = _run_em(
            likelihoods[:, np.repeat(can_improve, word_counts)],
            word_counts[can_improve],
            rank[:, can_improve] < k,
        )
        penalised = top_k_loglik - total_penalty[can_improve]
        is_better = penalised > best_loglik[can_improve]
        improved = np.flatnonzero(can_improve)[is_better]
        weights[:, improved], best_loglik[improved] = (
            top_k_weights[:, is_better],
            penalised[is_better],
        )
        scores[improved] = top_k_weights[:, is_better].max(axis=0)
    return weights, np.minimum(scores, 1)


def _run_em(
    likelihoods: np.ndarray, word_counts: np.ndarray, language_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run EM over the languages in ``language_mask`` and return the weights and log likelihoods.

    Convergence is checked per document, so results do not depend on the rest of the batch.
    """
    weights = (language_mask / language_mask.sum(axis=0)).astype(np.float32)
    active = np.arange(len(word_counts))
    active_likelihoods = likelihoods
    while len(active):
        sizes = word_counts[active]
        responsibilities = active_likelihoods * np.repeat(
            weights[:, active], sizes, axis=1
        )
        responsibilities /= responsibilities.sum(axis=0)
        updated = (
            np.add.reduceat(responsibilities, counts_to_offsets(sizes)[:-1], axis=1)
            / sizes
        )
        unconverged = np.abs(updated - weights[:, active]).max(axis=0) > _TOLERANCE
        weights[:, active] = updated
        if not unconverged.all():
            active = active[unconverged]
            active_likelihoods = active_likelihoods.compress(
                np.repeat(unconverged, sizes), axis=1
            )
    word_loglik = np.log(
        (likelihoods * np.repeat(weights, word_counts, axis=1)).sum(axis=0)
    )
    return weights, np.add.reduceat(
        word_loglik, counts_to_offsets(word_counts)[:-1], dtype=np.float64
    )
