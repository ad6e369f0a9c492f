"""Toxicity classification based on compression distance.

Each window of a text is compressed with two Zstandard dictionaries, one trained on toxic text and
one on non-toxic text. A window is flagged if the toxic dictionary saves at least a threshold number
of bytes. Logistic regression maps the bytes saved in flagged windows and the total window count to
a probability, so insults carry the same weight whether clustered or spread out. The dictionaries
are trained on a bounded sample; the threshold and regression are fitted on all labelled documents.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    log1p,
    posexplode,
    transform,
)

from vaultloom.llm.batches import map_text_with_factory
from vaultloom.llm.dictionaries import (
    MATCH_BYTES,
    make_compressed_length_fn,
    normalize_text,
    train_dictionary_pair,
)
from vaultloom.llm.id_joins import join_by_id
from vaultloom.llm.sampling import sample_per_class
from vaultloom.operators.keys import prepare_lookup
from vaultloom.session import materialize

WINDOW_BYTES = 192
THRESHOLDS = (1, 2, 3, 4, 5, 6, 8)
SAMPLE_PER_CLASS = 10_000
DICTIONARY_BYTES = 1 << 16

_RIDGE_PENALTY = 0.1
_NEWTON_STEPS = 50


@dataclass(frozen=True)
class ToxicityModel:
    """Two compression dictionaries, a per-window threshold in bytes, and logistic coefficients."""

    toxic: bytes
    ordinary: bytes
    threshold: int
    coefficients: tuple[float, ...]

    def score(self, text: Column | str) -> Column:
        """Return the probability that a whole text is toxic, or 0 if it is null or has no words."""
        return map_text_with_factory(partial(_make_scorer, self), "double", text)


def train(
    docs: DataFrame,
    labels: DataFrame,
    sample_size: int = SAMPLE_PER_CLASS,
    dictionary_bytes: int = DICTIONARY_BYTES,
) -> ToxicityModel:
    """Train on the rows of `docs` (`doc_id`, `text`) that have `labels` (`doc_id`, `toxic`).

    Each dictionary is trained on at most `sample_size` documents. Null labels and ids are ignored,
    and an id with conflicting labels counts as toxic. With no toxic examples, every score is below
    0.5.
    """
    doc_labels = materialize(
        labels.dropna(subset=["doc_id", "toxic"])
        .groupBy("doc_id")
        .agg(bool_or(col("toxic").cast("boolean")).alias("label"))
    )
    texts = docs.select("doc_id", "text")
    sample = texts.join(
        prepare_lookup(sample_per_class(doc_labels, "label", sample_size)), "doc_id"
    )
    toxic, ordinary = train_dictionary_pair(sample, dictionary_bytes)

    # Rounding the log features leaves a few thousand bins per threshold, regardless of row count.
    features = map_text_with_factory(
        partial(_make_feature_extractor, toxic, ordinary), "array<bigint>", "text"
    )
    log_features = transform("totals", lambda total: F.round(log1p(total), 1))
    bin_counts = (
        join_by_id(texts, doc_labels, doc_labels.count(), "inner")
        .select("label", features.alias("totals"))
        .select(
            "label",
            log_features[0].alias("windows"),
            posexplode(F.slice(log_features, 2, len(THRESHOLDS))),
        )
        .groupBy("pos", "windows", col("col").alias("saved"))
        .agg(count_if("label"), count("*"))
    )
    histogram = np.array(sorted(bin_counts.collect()), float).reshape(-1, 5)
    _, threshold, coefficients = min(
        (loss, threshold, coefficients)
        for index, threshold in enumerate(THRESHOLDS)
        for loss, coefficients in [
            _fit_logistic_regression(*histogram[histogram[:, 0] == index, 1:].T)
        ]
    )
    return ToxicityModel(toxic, ordinary, threshold, coefficients)


def classify(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id`, `score` and `predicted` (1 if `score` >= 0.5) for each row of `docs`."""
    scored = docs.select("doc_id", model.score("text").alias("score"))
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Drop the rows of `docs` that `classify` predicts to be toxic, preserving all columns."""
    return docs.where(model.score("text") < 0.5)


def _make_feature_extractor(
    toxic: bytes, ordinary: bytes
) -> Callable[[bytes], list[int]]:
    """Build a function returning a text's window count, then its bytes saved at each threshold."""
    toxic_length = make_compressed_length_fn(toxic)
    ordinary_length = make_compressed_length_fn(ordinary)

    def extract_features(text: bytes) -> list[int]:
        normalized = normalize_text(text)
        starts = range(0, len(normalized), WINDOW_BYTES - MATCH_BYTES + 1)
        windows = (normalized[start : start + WINDOW_BYTES] for start in starts)
        savings = list(
            filter(None, (ordinary_length(w) - toxic_length(w) for w in windows))
        )
        return [
            len(starts),
            *(sum(s for s in savings if s >= threshold) for threshold in THRESHOLDS),
        ]

    return extract_features


def _make_scorer(model: ToxicityModel) -> Callable[[bytes], float]:
    extract_features = _make_feature_extractor(model.toxic, model.ordinary)

    def score(text: bytes) -> float:
        n_windows, *bytes_saved = extract_features(text)
        features = (
            1,
            np.log1p(n_windows),
            np.log1p(bytes_saved[THRESHOLDS.index(model.threshold)]),
        )
        return (
            float(_sigmoid(np.dot(features, model.coefficients))) if n_windows else 0.0
        )

    return score


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _fit_logistic_regression(
    log_windows: np.ndarray,
    log_savings: np.ndarray,
    toxic: np.ndarray,
    total: np.ndarray,
) -> tuple[float, tuple[float, ...]]:
    """Fit binned counts plus one empty non-toxic text, and return the log loss and coefficients."""
    features = np.vstack(
        [np.column_stack([np.ones(len(total)), log_windows, log_savings]), [1, 0, 0]]
    )
    toxic = np.append(toxic, 0)
    total = np.append(total, 1)
    weights = np.zeros(3)
    for _ in range(_NEWTON_STEPS):
        probs = _sigmoid(features @ weights)
        hessian = features.T * (
            total * probs * (1 - probs)
        ) @ features + _RIDGE_PENALTY * np.eye(3)
        gradient = features.T @ (toxic - total * probs) - _RIDGE_PENALTY * weights
        weights += np.linalg.solve(hessian, gradient)
    logits = features @ weights
    return float(total @ np.logaddexp(0, logits) - toxic @ logits), tuple(
        weights.tolist()
    )
