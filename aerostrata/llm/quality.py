"""A text quality classifier trained with positive-unlabelled (PU) learning, which needs no negative examples.

Web text is a mixture of positive (good) and negative (bad) examples; the positive fraction is the class
prior. The negative-class risk is therefore the loss on web text minus the prior times the loss on trusted
positives. This estimator is unbiased, but overfitting can push it below zero, so it is constrained to be
non-negative (Kiryo et al., 2017).
"""

from __future__ import annotations

from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit, xxhash64

from aerostrata.llm.adam import Adam
from aerostrata.llm.model_files import read_model, write_model
from aerostrata.llm.tables import is_sampled, materialize
from aerostrata.llm.text_features import VOCABULARY_BUCKETS, extract_text_features
from aerostrata.llm.texts import apply_text_udf
from aerostrata.session import run_in_parallel

SAMPLE_DOCUMENTS = 10_000

_TRAINING_STEPS = 400
_BATCH_SIZE = 1024
_LEARNING_RATE = 0.05
_WEIGHT_DECAY = 0.0005

# The probability that the confidence bound on the prior does not hold.
_BOUND_FAILURE_PROBABILITY = 0.01

# Shrink the estimated prior slightly: it is an upper bound, and too high a prior causes false positives.
_PRIOR_CAUTION = 0.965

# Vocabulary buckets are numerous and noisy, so they are scaled down to regularise them more strongly.
_VOCABULARY_SCALE = 0.05


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def minimise_risk(
    positive: np.ndarray, unlabelled: np.ndarray, prior: float, seed: int = 0
) -> np.ndarray:
    """Fit linear weights that minimise the non-negative PU risk under the sigmoid loss.

    The last feature is the bias term. The others get L2 regularisation, which is stronger for small samples.
    """
    rng = np.random.default_rng(seed)
    weights = np.zeros(positive.shape[1], np.float32)
    decay = np.append(np.full(len(weights) - 1, _WEIGHT_DECAY + 0.2 / len(positive)), 0)
    optimiser = Adam([weights], _LEARNING_RATE, _TRAINING_STEPS)

    def compute_loss_and_gradient(features: np.ndarray) -> tuple[float, np.ndarray]:
        """Return a mini-batch's mean score, which is its loss when labelled negative, and the gradient."""
        batch = (
            features
            if len(features) <= _BATCH_SIZE
            else features[rng.integers(len(features), size=_BATCH_SIZE)]
        )
        scores = _sigmoid(batch @ weights)
        return scores.mean(), (scores * (1 - scores)) @ batch / len(batch)

    for _ in range(_TRAINING_STEPS):
        (pos_loss, pos_grad), (unl_loss, unl_grad) = compute_loss_and_gradient(
            positive
        ), compute_loss_and_gradient(unlabelled)
        neg_risk = unl_loss - prior * pos_loss
        neg_grad = unl_grad - prior * pos_grad
        # A risk below zero can only come from overfitting, so correct it with a gradient ascent step.
        grad = neg_grad - prior * pos_grad if neg_risk >= 0 else -neg_grad
        optimiser.step([grad + decay * weights])
    return weights


def estimate_prior(
    positive: np.ndarray, unlabelled: np.ndarray, seed: int = 0
) -> float:
    """Estimate the fraction of positives in the unlabelled rows by best-bin estimation (Garg et al., 2021).

    A preliminary model scores held-out rows. Above some threshold nearly all rows are positive, so the
    ratio of the unlabelled tail fraction to the positive tail fraction equals the prior. The threshold is
    chosen to minimise the upper confidence bound on that ratio.
    """
    if min(len(positive), len(unlabelled)) < 2:
        return 0.5
    estimates = []
    for fold in (0, 1):
        weights = minimise_risk(positive[fold::2], unlabelled[fold::2], 0.5, seed)
        pos_logits, unl_logits = (
            np.sort(features[1 - fold :: 2] @ weights)
            for features in (positive, unlabelled)
        )
        pos_tail, unl_tail = (
            1 - np.searchsorted(logits, pos_logits) / len(logits)
            for logits in (pos_logits, unl_logits)
        )
        error_bound = np.sqrt(np.log(4 / _BOUND_FAILURE_PROBABILITY) / 2) * (
            len(pos_logits) ** -0.5 + len(unl_logits) ** -0.5
        )
        best_index = np.argmin((unl_tail + error_bound) / pos_tail)
        estimates.append(unl_tail[best_index] / pos_tail[best_index])
    return float(np.clip(np.mean(estimates), 0.01, 0.99))


def _standardise(
    features: np.ndarray, centre: np.ndarray, scale: np.ndarray
) -> np.ndarray:
    return np.hstack(
        [(features - centre) * scale, np.ones((len(features), 1), np.float32)]
    )


@dataclass(frozen=True)
class QualityModel:
    """A linear model over standardised text features, with the class ``prior`` used to fit it."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    prior: float

    def scores(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is high quality."""
        features = _standardise(extract_text_features(texts), self.centre, self.scale)
        return pa.array(
            _sigmoid((features * self.weights).sum(axis=1, dtype=np.float64))
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new file."""
        write_model(spark, path, "quality", **asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> QualityModel:
        """Load a saved model. Its scores are identical to the original's."""
        fields = read_model(spark, path, "quality")
        return cls(
            *(
                np.array(fields[name], np.float32)
                for name in ("centre", "scale", "weights")
            ),
            fields["prior"],
        )


def _sample_features(docs: DataFrame, limit: int, seed: int) -> np.ndarray:
    """Collect features for a hash-based sample of at most ``limit`` distinct texts. Texts stay on the executors."""

    def serialise_features(texts: pa.Array) -> pa.Array:
        return pa.array(
            [row.tobytes() for row in extract_text_features(texts)], pa.binary()
        )

    hashed = docs.select("text", xxhash64("text", lit(seed)).alias("lot"))
    sampled = hashed.filter(is_sampled(col("lot"), limit / max(docs.count(), 1)))
    features = sampled.select(
        "lot", apply_text_udf(serialise_features, "binary", "text").alias("features")
    ).distinct()
    rows = features.orderBy("lot").limit(limit).toArrow()["features"].to_pylist()
    return np.frombuffer(b"".join(rows), np.float32).reshape(
        -1, extract_text_features(pa.array([""])).size
    )


def trusted_sample(
    docs: DataFrame,
    trusted: DataFrame,
    key: str = "doc_id",
    sample_documents: int = SAMPLE_DOCUMENTS,
) -> DataFrame:
    """Filter ``docs`` to at most ``sample_documents`` keys hash-sampled from ``trusted``. No text is shuffled."""
    keys = trusted.select(key).distinct()
    key_hash = xxhash64(key)
    sampled_keys = (
        keys.filter(is_sampled(key_hash, 2 * sample_documents / max(keys.count(), 1)))
        .orderBy(key_hash)
        .limit(sample_documents)
    )
    return docs.join(broadcast(materialize(sampled_keys, "trusted")), key, "left_semi")


def train_quality_model(
    positives: DataFrame,
    unlabelled: DataFrame,
    prior: float | None = None,
    sample_documents: int = SAMPLE_DOCUMENTS,
    seed: int = 0,
) -> QualityModel:
    """Fit a model to the ``text`` of at most ``sample_documents`` rows each from ``positives`` and ``unlabelled``.

    The class ``prior`` is estimated if not provided. Texts are deduplicated, and null is treated as an empty
    string. If either input is empty, the returned model scores every text 0.5.
    """
    pos_features, unl_features = run_in_parallel(
        positives.sparkSession,
        lambda: _sample_features(positives, sample_documents, seed),
        lambda: _sample_features(unlabelled, sample_documents, seed + 1),
    )
    if not len(pos_features) or not len(unl_features):
        zeros = np.zeros(pos_features.shape[1], np.float32)
        return QualityModel(zeros, zeros, np.append(zeros, 0), 0.5)
    centre = unl_features.mean(axis=0)
    scale = 1 / (unl_features.std(axis=0) + 0.02)
    scale[-VOCABULARY_BUCKETS:] *= _VOCABULARY_SCALE
    pos_features = _standardise(pos_features, centre, scale)
    unl_features = _standardise(unl_features, centre, scale)
    prior = (
        _PRIOR_CAUTION * estimate_prior(pos_features, unl_features, seed)
        if prior is None
        else prior
    )
    return QualityModel(
        centre, scale, minimise_risk(pos_features, unl_features, prior, seed), prior
    )


def score_quality(
    docs: DataFrame, model: QualityModel, text: str = "text"
) -> DataFrame:
    """Add a quality ``score`` from 0 to 1, computed on the full text without a shuffle. Higher is better.

    Null is scored as an empty string. Rows are scored independently, so duplicates get the same score and
    empty input returns no rows. Other columns are preserved, but an existing ``score`` is overwritten.
    """
    return docs.withColumn("score", apply_text_udf(model.scores, "double", text))
