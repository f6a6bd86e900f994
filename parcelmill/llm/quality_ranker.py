"""Score document quality with a Bradley-Terry model and filter at a quantile threshold.

A document's strength is a linear function of its text features. The probability that one document
is preferred to another is the logistic function of their strength difference, so the weights are
fitted with logistic loss on the feature differences of preference pairs. The model only ranks
documents; the classification threshold is a quantile of the strengths across the whole corpus.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    exp,
    explode,
    floor,
    greatest,
    least,
    lit,
    xxhash64,
)

from parcelmill.llm.batches import map_texts, text_bytes
from parcelmill.llm.columns import pack, unpack
from parcelmill.llm.sampling import bounded_sample
from parcelmill.llm.scratch import store
from parcelmill.llm.text_features import FEATURES, text_features
from parcelmill.sources.workspace import short_lived_stashes

# Quantiles come from a histogram of all strengths with at most 2 * 64 * 100 + 1 bins.
_BINS_PER_UNIT = 64
_MAX_ABS_STRENGTH = 100.0
_RIDGE_PENALTY = 1e-3
_MAX_NEWTON_STEPS = 200


@dataclass(frozen=True)
class QualityRanker:
    """Fitted quality model. `threshold` is the `reject_share` quantile of training strengths."""

    weights: tuple[float, ...]
    threshold: float
    reject_share: float

    def score(self, docs: DataFrame) -> DataFrame:
        """Add the `score` and `predicted` columns.

        `score` is the probability of being preferred to a document at the threshold. `predicted`
        is 1 if the score is at least 0.5, else 0. Scores depend only on the full text, so equal
        texts tie; null is treated as empty. Duplicate rows are preserved, empty input gives empty
        output, and existing columns with the same names are overwritten.
        """
        # The generator blocks predicate pushdown, which would recompute the features.
        featurized = pack(
            docs, explode(array(_extract_features(docs))).alias("features")
        )
        score = 1 / (1 + exp(self.threshold - _strength_score(self.weights)))
        return unpack(
            featurized, {"score": score, "predicted": (score >= 0.5).cast("int")}
        )

    def keep(self, docs: DataFrame) -> DataFrame:
        """Return the rows predicted to be high quality, with their columns unchanged."""
        return unpack(self.score(pack(docs, "text")).filter(col("predicted") == 1), {})


def train_on_labels(
    docs: DataFrame,
    labels: DataFrame,
    *,
    reject_share: float | None = None,
    max_labelled: int = 20_000,
    n_pairs: int = 50_000,
    seed: int = 0,
) -> QualityRanker:
    """Train a ranker on `n_pairs` pairs of a positive and a negative document (`quality` 1 and 0).

    Fitting uses at most `max_labelled` labelled rows; the quantile covers all documents. If
    `reject_share` is omitted, the quantile that best matches the labels is used. Labels with a null
    or unknown id or an invalid value are ignored, and duplicates count once. If no pair can be
    formed, every document scores 0.5 and is kept.
    """
    valid_labels = (
        labels.filter(col("quality").isin(0, 1)).select("doc_id", "quality").distinct()
    )
    with short_lived_stashes(docs.sparkSession):
        corpus = _materialize_features(docs)
        sample_key = xxhash64(lit(seed), "doc_id", "quality", "features")
        sample = bounded_sample(
            corpus.join(valid_labels, "doc_id"), max_labelled, sample_key
        ).toArrow()
        features = _to_feature_matrix(sample["features"])
        is_positive = sample["quality"].to_numpy() == 1
        positives = features[is_positive]
        negatives = features[~is_positive]

        rng = np.random.default_rng(seed)
        n_samples = n_pairs if len(positives) and len(negatives) else 0
        weights = fit_bradley_terry(
            rng.choice(positives, n_samples) - rng.choice(negatives, n_samples)
        )
        quantiles = _Quantiles(corpus, weights)
        if reject_share is None:
            reject_share = quantiles.best_share(positives, negatives)
        return quantiles.ranker(reject_share)


def train_on_preferences(
    docs: DataFrame,
    preferences: DataFrame,
    reject_share: float,
    *,
    max_pairs: int = 50_000,
    seed: int = 0,
) -> QualityRanker:
    """Train a ranker on at most `max_pairs` (`winner`, `loser`) pairs of document ids.

    Duplicate pairs count each time they occur. Pairs with a null or unknown id are ignored.
    """
    sample_key = xxhash64(lit(seed), "winner", "loser")
    with short_lived_stashes(docs.sparkSession):
        corpus = _materialize_features(docs)
        features_by_id = corpus.groupBy("doc_id").agg(
            F.min("features").alias("features")
        )
        pairs = bounded_sample(
            preferences.select("winner", "loser"), max_pairs, sample_key
        )
        for side in ("winner", "loser"):
            pairs = pairs.join(features_by_id.toDF(side, f"{side}_features"), side)
        sample = pairs.orderBy(sample_key).toArrow()
        differences = _to_feature_matrix(
            sample["winner_features"]
        ) - _to_feature_matrix(sample["loser_features"])
        return _Quantiles(corpus, fit_bradley_terry(differences)).ranker(reject_share)


def fit_bradley_terry(differences: np.ndarray) -> np.ndarray:
    """Minimise ridge-penalised logistic loss on winner-minus-loser rows using Newton's method."""
    n_pairs, n_features = differences.shape
    weights = np.zeros(n_features)
    if not n_pairs:
        return weights
    # Floor the scale so a feature that barely varies in training cannot dominate at inference.
    scale = np.maximum(np.sqrt(np.mean(differences**2, axis=0)), 0.05)
    scaled = differences / scale

    def compute_loss(candidate: np.ndarray) -> float:
        return (
            np.logaddexp(0, -scaled @ candidate).mean()
            + _RIDGE_PENALTY * candidate @ candidate / 2
        )

    for _ in range(_MAX_NEWTON_STEPS):
        error_prob = np.exp(-np.logaddexp(0, scaled @ weights))
        gradient = _RIDGE_PENALTY * weights - scaled.T @ error_prob / n_pairs
        hessian = (scaled.T * (error_prob * (1 - error_prob))) @ scaled / n_pairs
        step = np.linalg.solve(hessian + _RIDGE_PENALTY * np.eye(n_features), gradient)
        if gradient @ step < 1e-12:
            return weights / scale
        while compute_loss(weights - step) > compute_loss(weights):
            step /= 2
        weights -= step
    raise ArithmeticError(f"The ranking did not converge in {_MAX_NEWTON_STEPS} steps.")


def _extract_features(docs: DataFrame) -> Column:
    return map_texts(
        docs.sparkSession, text_bytes("text"), text_features, pa.list_(pa.float64())
    )


def _materialize_features(docs: DataFrame) -> DataFrame:
    return store(
        docs.select("doc_id", _extract_features(docs).alias("features")), "features"
    )


def _to_feature_matrix(features: pa.ChunkedArray) -> np.ndarray:
    return features.combine_chunks().flatten().to_numpy().reshape(-1, len(FEATURES))


def _strength_score(weights: np.ndarray | tuple[float, ...]) -> Column:
    total = sum(
        col("features")[index] * float(weight) for index, weight in enumerate(weights)
    )
    return greatest(least(total, lit(_MAX_ABS_STRENGTH)), lit(-_MAX_ABS_STRENGTH))


class _Quantiles:
    """Candidate strength thresholds for a corpus, with the fraction of documents below each."""

    def __init__(self, corpus: DataFrame, weights: np.ndarray):
        histogram = (
            corpus.groupBy(floor(_strength_score(weights) * _BINS_PER_UNIT))
            .count()
            .collect()
        )
        bin_indices, counts = np.array(sorted(histogram) or [(0, 1)]).T
        self._weights = weights
        self._gaps = np.r_[0, np.diff(bin_indices) - 1]
        self._cuts = (bin_indices - self._gaps / 2) / _BINS_PER_UNIT
        self._shares = (counts.cumsum() - counts) / counts.sum()

    def best_share(self, positives: np.ndarray, negatives: np.ndarray) -> float:
        """Return the reject share that misclassifies the fewest rows; widest margin breaks ties."""
        n_below = [
            np.sort(rows @ self._weights).searchsorted(self._cuts)
            for rows in (positives, negatives)
        ]
        return self._shares[np.lexsort((-self._gaps, n_below[0] - n_below[1]))[0]]

    def ranker(self, reject_share: float) -> QualityRanker:
        """Build a ranker with the highest threshold that rejects at most `reject_share`.

        Documents tied at that quantile are kept.
        """
        if not 0 <= reject_share <= 1:
            raise ValueError("The share to reject must lie between 0 and 1.")
        index = self._shares.searchsorted(reject_share, "right") - 1
        weights = tuple(self._weights.tolist())
        return QualityRanker(
            weights, float(self._cuts[index]), float(self._shares[index])
        )
