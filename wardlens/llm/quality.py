"""Ranks documents by quality with a Bradley-Terry model, and applies a quantile cutoff.

A document's strength is a linear function of its features, and the probability that one document
is preferred to another is the sigmoid of their difference in strength. Each feature is expanded
into a piecewise linear basis, so that both low and high values can be penalised.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.llm.text_features import FEATURES, extract_text_features
from wardlens.llm.training import collect_labelled_sample, sigmoid
from wardlens.llm.workers import byte_lengths, slices, make_text_udf
from wardlens.sources.scratch import materialize

KNOT_QUANTILES = (
    0,
    0.01,
    0.02,
    0.035,
    0.05,
    0.1,
    0.3,
    0.7,
    0.9,
    0.95,
    0.965,
    0.98,
    0.99,
    1,
)
RIDGE_PENALTY = 1e-4

# Strengths are clipped and rounded, so their exact histogram has a bounded size.
MAX_STRENGTH = 64
STRENGTH_DECIMALS = 3


@dataclass(frozen=True)
class QualityModel:
    """The ``knots`` of each feature's piecewise linear basis, and the fitted basis ``weights``.

    ``slope`` and ``intercept`` calibrate a strength to the log-odds of being a preferred document.
    """

    knots: np.ndarray
    weights: np.ndarray
    slope: float = 0.0
    intercept: float = 0.0

    def strengths(self, texts: pa.Array) -> np.ndarray:
        """Return the Bradley-Terry strength of each text."""
        strengths = (
            _piecewise_linear_basis(extract_text_features(texts), self.knots)
            * self.weights
        ).sum(axis=1)
        return strengths.clip(-MAX_STRENGTH, MAX_STRENGTH).round(STRENGTH_DECIMALS)


def train_quality_model(
    docs_df: DataFrame,
    labels_df: DataFrame,
    max_examples: int = 8_000,
    max_bytes: int = 32 << 20,
) -> QualityModel:
    """Train a model to rank documents with ``label`` 1 above those with ``label`` 0.

    Training uses a sample of at most ``max_examples`` untruncated texts and ``max_bytes`` in total.
    If the sample lacks either label there are no preference pairs, and all texts will tie.
    """
    texts, labels = collect_labelled_sample(docs_df, labels_df, max_examples, max_bytes)
    return fit(texts, *sample_preference_pairs(labels))


def sample_preference_pairs(
    labels: np.ndarray, num_pairs: int = 16_000, seed: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Return winner and loser indices for random pairs, using each class's examples evenly."""
    rng = np.random.default_rng(seed)
    class_indices = [np.flatnonzero(labels == label) for label in (1, 0)]
    num_pairs = num_pairs if all(map(len, class_indices)) else 0
    winners, losers = (
        rng.permutation(np.resize(indices, num_pairs)) for indices in class_indices
    )
    return winners, losers


def fit(texts: pa.Array, winners: np.ndarray, losers: np.ndarray) -> QualityModel:
    """Minimise the logistic loss of the feature differences between winners and losers."""
    if not len(winners):
        knots = np.zeros((len(FEATURES), len(KNOT_QUANTILES)))
        return QualityModel(knots, np.zeros(knots[:, 1:].size))
    features = np.vstack(
        [
            extract_text_features(texts[batch_slice])
            for batch_slice in slices(byte_lengths(texts))
        ]
    )
    knots = np.quantile(features, KNOT_QUANTILES, axis=0).T
    basis = _piecewise_linear_basis(features, knots)
    weights = _fit_logistic_regression(basis[winners] - basis[losers])

    class_indices = [np.unique(winners), np.unique(losers)]
    signs = np.repeat([1.0, -1.0], [len(indices) for indices in class_indices])
    strengths = basis[np.concatenate(class_indices)] @ weights
    slope, intercept = _fit_logistic_regression(
        np.column_stack([signs * strengths, signs])
    ).tolist()
    return QualityModel(knots, weights, slope, intercept)


def score_quality(
    docs_df: DataFrame,
    model: QualityModel,
    drop_share: float | None = None,
    threshold: float = 0.3,
) -> DataFrame:
    """Return ``doc_id``, ``strength``, a ``score`` from 0 to 1, and ``predicted`` for each row.

    The cutoff is the exact ``drop_share`` quantile of all strengths. By default, ``drop_share`` is
    the model's expected fraction of low-quality documents in this corpus. The score increases with
    strength and crosses ``threshold`` at the cutoff, where ``predicted`` changes from 0 to 1.

    Documents tied at the cutoff are all kept. A null text is scored as an empty string, and
    duplicate rows and null ids are scored normally. Other columns are dropped. Empty input returns
    no rows. A task needs memory for about thirty times the size of its longest text.
    """
    strength_udf = make_text_udf(
        docs_df.sparkSession, lambda texts: pa.array(model.strengths(texts)), "double"
    )
    strengths_df = materialize(
        docs_df.select("doc_id", strength_udf("text").alias("strength"))
    )
    histogram = strengths_df.groupBy("strength").count().toArrow().sort_by("strength")
    strengths, counts = (column.to_numpy() for column in histogram.columns)
    if drop_share is None:
        drop_count = counts @ sigmoid(-model.slope * strengths - model.intercept)
    else:
        drop_count = drop_share * counts.sum()
    retained_strengths = strengths[np.cumsum(counts) > round(drop_count)]
    cutoff = (
        float(retained_strengths.min(initial=MAX_STRENGTH + 1))
        - 0.5 / 10**STRENGTH_DECIMALS
    )
    return strengths_df.withColumn(
        "score", _strength_to_score(cutoff, threshold)
    ).withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def _strength_to_score(cutoff: float, threshold: float) -> Column:
    odds = threshold / (1 - threshold) * F.exp(F.col("strength") - cutoff)
    return odds / (1 + odds)


def _piecewise_linear_basis(features: np.ndarray, knots: np.ndarray) -> np.ndarray:
    """Encode each feature as its relative position in each knot interval, clipped to [0, 1]."""
    scaled = (features[:, :, None] - knots[:, :-1]) / np.diff(knots).clip(1e-9)
    return scaled.clip(0, 1).reshape(len(features), knots[:, 1:].size)


def _fit_logistic_regression(signed_features: np.ndarray) -> np.ndarray:
    """Fit L2-regularised logistic regression by Newton's method, treating every row as positive."""

    def loss(weights: np.ndarray) -> float:
        return (
            np.logaddexp(0, -(signed_features @ weights)).mean()
            + RIDGE_PENALTY / 2 * weights @ weights
        )

    weights = np.zeros(signed_features.shape[1])
    for _ in range(50):
        error_probs = sigmoid(-(signed_features @ weights))
        gradient = RIDGE_PENALTY * weights - error_probs @ signed_features / len(
            signed_features
        )
        hessian_factor = (
            signed_features
            * np.sqrt(error_probs * (1 - error_probs) / len(signed_features))[:, None]
        )
        step = np.linalg.solve(
            hessian_factor.T @ hessian_factor + RIDGE_PENALTY * np.eye(len(weights)),
            gradient,
        )
        if step @ gradient < 1e-8:
            break
        while loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
    return weights
