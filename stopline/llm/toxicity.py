"""Toxicity scoring with multiple-instance learning (Maron and Lozano-Pérez 1998; Viola, Platt and Zhang 2006).

A logistic model scores each sentence from its words and their stems. The document score is the noisy-OR of its
sentence scores: ``1 - prod(1 - sentence score)``. Training needs only document-level labels, and the sentence scores
locate the toxic content within a document.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stopline.llm.batches import (
    Columns,
    to_list_array,
    map_slices,
    map_texts,
    sanitized_text,
)
from stopline.llm.tables import stage, text_or_empty
from stopline.llm.words import (
    find_sorted,
    hash_spans,
    mix64,
    tokenize_alphanumeric,
    run_starts,
)
from stopline.sources.storage import StageScope

_SENTENCE_PATTERN = re.compile(r"[^\s.!?。！？][^\n.!?。！？]*[.!?。！？]*")
_STEM_BYTES = (4, 5)
# A feature's G statistic must reach this multiple of log(sample size), as spurious correlations grow with the sample.
_MIN_G_STATISTIC = 3.5
_START_BIAS = -13.0
_START_LEAK = -5.0
_CAUTION = 8.0
_STEP_SIZE, _DAMPING = 0.1, 0.3
_OFFENDING_SPANS_TYPE = "array<struct<start: long, end: long, score: double>>"


@dataclass(frozen=True)
class TrainingConfig:
    """Settings for training on a seeded sample of at most ``max_documents`` labelled texts and ``max_bytes`` in total.

    Texts are never truncated. At most ``max_features`` words and stems are selected, by association with the label.
    """

    max_documents: int = 30_000
    max_bytes: int = 96 << 20
    max_features: int = 2_000
    steps: int = 300
    seed: int = 0


class ToxicityModel(NamedTuple):
    """Logistic model: a sentence's logit is ``bias`` plus the ``weights`` of its features. ``features`` is sorted."""

    features: np.ndarray
    weights: np.ndarray
    bias: float


class _SentenceFeatures(NamedTuple):
    """The sentences of a batch of texts and their hashed features.

    ``owners`` and ``spans`` hold each sentence's text index and span in code points. ``features`` and ``holders``
    hold each feature occurrence's hash and sentence index.
    """

    owners: np.ndarray
    spans: np.ndarray
    features: np.ndarray
    holders: np.ndarray

    def matches(self, vocab: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (sentence index, vocabulary index) pairs for features in the sorted ``vocab``."""
        prefilter = np.zeros(1 << 16, bool)
        prefilter[vocab.astype(np.uint16)] = True
        candidates = np.flatnonzero(prefilter[self.features.astype(np.uint16)])
        indices = find_sorted(vocab, self.features[candidates])
        return np.divmod(
            np.unique((self.holders[candidates] * len(vocab) + indices)[indices >= 0]),
            max(len(vocab), 1),
        )


def train_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Fit a model to ``labels`` (``doc_id``, ``toxic`` as 0 or 1).

    Rows with a null id or label are ignored. Duplicate texts count once, as toxic if any copy is labelled toxic.
    Without toxic examples, the model predicts nothing as toxic.
    """
    with StageScope():
        sample = stage(_sample_training_docs(docs, labels, config))
        features = _select_features(sample, config.max_features)

        def featurize(texts: pa.Array) -> Columns:
            sentences = _extract_sentence_features(texts)
            sentence_idx, feature_idx = sentences.matches(features)
            doc_idx = sentences.owners[sentence_idx]
            counts = np.bincount(sentences.owners, minlength=len(texts))
            local_idx = sentence_idx - (np.cumsum(counts) - counts)[doc_idx]
            return (
                counts,
                to_list_array(local_idx, doc_idx, len(texts)),
                to_list_array(feature_idx, doc_idx, len(texts)),
            )

        bags = map_texts(
            sample, featurize, "n_sentences long, holders array<int>, places array<int>"
        ).drop("text")
        return _fit(features, bags.toArrow().sort_by("lot"), config)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Add ``score``, ``predicted`` (1 if the score is at least ``threshold``) and the ``offending`` sentences.

    Offending sentences have a ``start`` and ``end`` in code points and a ``score``. They include every sentence that
    reaches the threshold, and always the top-scoring sentence of a document that does. A null or empty text has no
    sentences and scores 0. Scores depend only on the text, so duplicate rows get identical results.
    Other columns are preserved unless an output column has the same name. Empty input returns an empty DataFrame.
    """

    def score_batch(texts: pa.Array) -> Columns:
        sentences = _extract_sentence_features(texts)
        sentence_idx, feature_idx = sentences.matches(model.features)
        doc_idx = sentences.owners
        hazards = np.logaddexp(
            0,
            model.bias
            + np.bincount(sentence_idx, model.weights[feature_idx], len(doc_idx)),
        )
        sentence_scores = -np.expm1(-hazards)
        scores = np.abs(np.expm1(-np.bincount(doc_idx, hazards, len(texts))))
        max_scores = np.zeros(len(texts))
        np.maximum.at(max_scores, doc_idx, sentence_scores)
        flagged = np.flatnonzero(
            (scores[doc_idx] >= threshold)
            & (sentence_scores >= np.minimum(max_scores, threshold)[doc_idx])
        )
        offending = pa.StructArray.from_arrays(
            [*sentences.spans[flagged].T, sentence_scores[flagged]],
            ["start", "end", "score"],
        )
        return (
            scores,
            (scores >= threshold).astype(np.int32),
            to_list_array(offending, doc_idx[flagged], len(texts)),
        )

    return map_texts(
        docs,
        score_batch,
        f"score double, predicted int, offending {_OFFENDING_SPANS_TYPE}",
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the documents that score below ``threshold``, preserving the input schema."""
    scored = score_toxicity(
        docs.select("text", F.struct("*").alias("row")), model, threshold
    )
    return scored.filter("predicted = 0").select("row.*")


def _extract_sentence_features(texts: pa.Array) -> _SentenceFeatures:
    matches_per_text = [
        list(_SENTENCE_PATTERN.finditer(text)) for text in texts.to_pylist()
    ]
    matches = [match for text_matches in matches_per_text for match in text_matches]
    words = tokenize_alphanumeric(
        pa.array([match[0] for match in matches], pa.string())
    )
    features = [words.keys()]
    sentence_idx = [words.owners()]
    for size in _STEM_BYTES:
        long_word_idx = np.flatnonzero(words.lengths > size)
        features.append(
            mix64(
                hash_spans(
                    words.data,
                    words.starts[long_word_idx],
                    np.full(len(long_word_idx), size),
                )
            )
        )
        sentence_idx.append(sentence_idx[0][long_word_idx])
    return _SentenceFeatures(
        np.repeat(
            np.arange(len(texts)),
            [len(text_matches) for text_matches in matches_per_text],
        ),
        np.fromiter(
            (offset for match in matches for offset in match.span()), np.int64
        ).reshape(-1, 2),
        np.concatenate(features),
        np.concatenate(sentence_idx),
    )


def _sample_training_docs(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig
) -> DataFrame:
    """Return a ``(lot, text, toxic)`` sample, selected on ids and lengths so that only sampled texts are shuffled."""
    doc_labels = (
        labels.groupBy("doc_id")
        .agg(F.max(F.col("toxic").cast("int")).alias("toxic"))
        .dropna()
    )
    hashed = docs.select(
        "doc_id", F.xxhash64(F.lit(config.seed), text_or_empty()).alias("lot"), "text"
    )
    labelled = hashed.select(
        "doc_id", "lot", F.octet_length("text").alias("size")
    ).join(doc_labels, "doc_id")
    distinct = labelled.groupBy("lot").agg(
        *(F.max(name).alias(name) for name in ("doc_id", "size", "toxic"))
    )
    candidates = (
        distinct.filter(F.col("size").between(1, config.max_bytes))
        .orderBy("lot")
        .limit(config.max_documents)
    )
    within_budget = F.sum("size").over(Window.orderBy("lot")) <= config.max_bytes
    sampled = (
        candidates.withColumn("fits", within_budget)
        .filter("fits")
        .select("doc_id", "lot", "toxic")
    )
    texts = hashed.join(F.broadcast(stage(sampled)), ["doc_id", "lot"])
    return texts.select("lot", sanitized_text().alias("text"), "toxic").distinct()


def _select_features(sample: DataFrame, limit: int) -> np.ndarray:
    """Select up to ``limit`` features that are overrepresented in toxic documents, using the G-test."""

    def count_documents(batch: pa.RecordBatch) -> Columns:
        sentences = _extract_sentence_features(batch["text"])
        doc_idx = sentences.owners[sentences.holders]
        order = np.argsort(sentences.features, kind="stable")
        features = sentences.features[order]
        doc_idx = doc_idx[order]
        unique_idx = run_starts(features + doc_idx.astype(np.uint64))
        features = features[unique_idx]
        labels = batch["toxic"].to_numpy()[doc_idx[unique_idx]]
        starts = run_starts(features)
        return (
            features[starts].view(np.int64),
            np.add.reduceat(labels, starts),
            np.diff(starts, append=len(features)),
        )

    n_docs, n_toxic = sample.agg(F.count("*"), F.count_if(F.col("toxic") == 1)).first()
    if n_toxic in (0, n_docs):
        return np.zeros(0, np.uint64)
    partial_counts = map_slices(
        sample, count_documents, "feature long, toxic long, seen long"
    )
    counts = partial_counts.groupBy("feature").agg(
        F.sum("toxic").alias("toxic"), F.sum("seen").alias("seen")
    )
    toxic_freq = F.col("toxic")
    doc_freq = F.col("seen")
    base_rate = n_toxic / n_docs
    cells = [
        (toxic_freq, doc_freq * base_rate),
        (doc_freq - toxic_freq, doc_freq * (1 - base_rate)),
        (n_toxic - toxic_freq, (n_docs - doc_freq) * base_rate),
        (
            n_docs - n_toxic - doc_freq + toxic_freq,
            (n_docs - doc_freq) * (1 - base_rate),
        ),
    ]
    g_stat = 2 * sum(
        F.when(observed > 0, observed * F.log(observed / expected)).otherwise(0)
        for observed, expected in cells
    )
    significant = counts.filter(
        (toxic_freq > 1)
        & (toxic_freq > doc_freq * base_rate)
        & (g_stat >= _MIN_G_STATISTIC * math.log(n_docs))
    )
    top_features = (
        significant.orderBy(g_stat.desc(), "feature")
        .limit(limit)
        .select("feature")
        .toArrow()
    )
    return np.sort(top_features["feature"].to_numpy().view(np.uint64))


def _fit(features: np.ndarray, bags: pa.Table, config: TrainingConfig) -> ToxicityModel:
    """Maximise the noisy-OR likelihood of the labels with Adam. Weights are non-negative, so no word lowers a score.

    During training, a *leak* term can also make a document toxic. It absorbs label noise, which would otherwise
    raise the score of every non-toxic sentence and cause false positives on very long texts.
    """
    sizes = bags["n_sentences"].to_numpy()
    is_toxic = bags["toxic"].to_numpy() == 1
    sentence_idx, feature_idx = (
        bags[name].combine_chunks() for name in ("holders", "places")
    )
    doc_idx = sentence_idx.value_parent_indices().to_numpy()
    global_idx = (np.cumsum(sizes) - sizes)[doc_idx] + sentence_idx.flatten().to_numpy()
    _, first_idx, sentence_idx = np.unique(
        global_idx, return_index=True, return_inverse=True
    )
    feature_idx = feature_idx.flatten().to_numpy()
    # Sentences without features all score the same, so collapse them into one weighted instance per document.
    bag_idx = np.concatenate([doc_idx[first_idx], np.arange(len(sizes))])
    counts = np.concatenate(
        [
            np.ones(len(first_idx)),
            sizes - np.bincount(doc_idx[first_idx], minlength=len(sizes)),
        ]
    )

    # Initialize each weight from a conservative estimate of how often the feature alone makes a document toxic.
    pair_features, pair_docs = np.divmod(
        np.unique(feature_idx.astype(np.int64) * len(sizes) + doc_idx),
        max(len(sizes), 1),
    )
    positives, negatives = (
        np.bincount(pair_features, mask[pair_docs], len(features))
        for mask in (is_toxic, ~is_toxic)
    )
    log_odds = np.log((positives + 1) / (negatives + 1) ** 2 / _CAUTION)
    params = np.concatenate(
        [np.maximum(log_odds - _START_BIAS, 0), [_START_BIAS, _START_LEAK]]
    )
    moment1 = np.zeros_like(params)
    moment2 = np.zeros_like(params)
    for step in range(1, config.steps + 1):
        weights = params[:-2]
        bias = params[-2]
        leak = np.exp(params[-1])
        logits = bias + np.bincount(sentence_idx, weights[feature_idx], len(bag_idx))
        hazards = np.logaddexp(0, logits)
        bag_hazards = np.minimum(
            leak + np.bincount(bag_idx, counts * hazards, len(sizes)), 50
        )
        bag_grad = np.where(is_toxic, -1 / np.expm1(bag_hazards), 1)
        logit_grad = bag_grad[bag_idx] * counts * np.exp(logits - hazards)
        gradient = np.append(
            np.bincount(feature_idx, logit_grad[sentence_idx], len(features)),
            [logit_grad.sum(), leak * bag_grad.sum()],
        )
        moment1 = 0.9 * moment1 + 0.1 * gradient
        moment2 = 0.99 * moment2 + 0.01 * gradient**2
        params -= (
            _STEP_SIZE
            * moment1
            / (1 - 0.9**step)
            / (np.sqrt(moment2 / (1 - 0.99**step)) + _DAMPING)
        )
        params[:-2] = np.maximum(params[:-2], 0)
    nonzero = params[:-2] > 0
    return ToxicityModel(features[nonzero], params[:-2][nonzero], float(params[-2]))
