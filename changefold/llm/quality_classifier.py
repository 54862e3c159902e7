"""A document quality classifier trained with positive-unlabelled (PU) learning, which needs no negative examples.

Given trusted documents P and a corpus U in which a fraction ``prior`` is positive (high quality), the risk is

    prior * loss(P as positive) + max(0, loss(U as negative) - prior * loss(P as negative))

The second term is an unbiased estimate of the loss on negative documents, clamped at zero so that the model cannot
overfit to noise (Kiryo et al., 2017). With logistic loss and a linear model, the risk is the maximum of two convex
functions, and Newton's method minimises it in a few passes, each over the full dataset.
The class prior is estimated during the same passes, using best bin estimation (Garg et al., 2021).
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from changefold.functions.columns import listed
from changefold.llm.batches import limit_batch_bytes
from changefold.llm.corpus import Batches, map_texts, select_texts
from changefold.llm.text_features import FEATURES, extract_text_features
from changefold.operators.relational import aggregate
from changefold.operators.skew import lookup_join
from changefold.scratch import stage, staged

_TEXT_BYTES_PER_BATCH = 4 << 20
_NUM_WEIGHTS = len(FEATURES) + 1
# Bin edges for the logit histograms used to estimate the class prior.
_BIN_EDGES = np.linspace(-12, 12, 241)
_INITIAL_PRIOR = 0.5
# Lower bound on the standard deviation used for scaling, to avoid amplifying noise in rare features.
_MIN_FEATURE_SCALE = 0.01


class QualityModel(NamedTuple):
    """A logistic model: an intercept, one weight for each of ``FEATURES``, and the class prior it was fitted with."""

    weights: tuple[float, ...]
    prior: float


class _Loss(NamedTuple):
    """A mean loss with its gradient and Hessian with respect to the weights."""

    value: float
    gradient: np.ndarray
    curvature: np.ndarray


class _PassStats(NamedTuple):
    """Losses and logit histograms from one pass over the documents with fixed weights."""

    trusted_as_good: _Loss
    trusted_as_bad: _Loss
    all_as_bad: _Loss
    trusted_bins: np.ndarray
    all_bins: np.ndarray


def build_quality_examples(
    docs: DataFrame, trusted_ids: DataFrame | None = None
) -> DataFrame:
    """Scan the texts once and materialize a compact table of ``doc_id``, features and a ``trusted`` flag.

    ``trusted_ids`` holds the ``doc_id`` of known high-quality documents; duplicate, null and unknown ids are ignored.
    Each row of ``docs`` yields one example, unlabelled if its id is null. Empty texts have all-zero features.
    """

    def featurize_batches(batches: Batches) -> Batches:
        for batch in limit_batch_bytes(batches, _TEXT_BYTES_PER_BATCH):
            yield pa.record_batch(
                [batch["doc_id"], *extract_text_features(batch["text"]).T],
                names=["doc_id", *FEATURES],
            )

    examples = map_texts(
        select_texts(docs),
        featurize_batches,
        listed(["doc_id bigint", *(f"{name} float" for name in FEATURES)]),
    )
    if trusted_ids is None:
        return stage(examples.selectExpr("*", "false AS trusted"))
    with staged(
        trusted_ids.selectExpr(
            "CAST(doc_id AS BIGINT) AS doc_id", "true AS trusted"
        ).distinct()
    ) as labels:
        return stage(
            lookup_join(examples, labels, ["doc_id"], "left", spread_by=()).fillna(
                {"trusted": False}
            )
        )


def fit_quality_model(
    examples: DataFrame,
    *,
    prior: float | None = None,
    penalty: float = 1e-3,
    max_passes: int = 25,
) -> QualityModel:
    """Fit a logistic model by minimising the non-negative PU risk with L2 regularisation.

    The L2 term is ``penalty`` times half the sum of squared weights on the standardised features. ``prior`` is the
    fraction of high-quality documents, estimated if not given. The trusted documents should be a representative
    sample of those. If there are no trusted documents, training is skipped and every text scores 0.5.
    """
    feature_stats = aggregate(
        examples,
        [],
        *(
            f"{agg_func}({name})"
            for agg_func in ("avg", "stddev_pop")
            for name in FEATURES
        ),
    )
    means, stddevs = np.nan_to_num(np.array(feature_stats.first(), float)).reshape(
        2, -1
    )
    # Converts weights on standardised features to weights on raw features.
    scaling_matrix = np.diag([1.0, *(1 / np.maximum(stddevs, _MIN_FEATURE_SCALE))])
    scaling_matrix[0, 1:] = -means * scaling_matrix.diagonal()[1:]

    weights = np.zeros(_NUM_WEIGHTS)
    stats = _compute_pass_stats(examples, weights, scaling_matrix)
    current_prior = _INITIAL_PRIOR if prior is None else prior
    step_size = 1.0
    for _ in range(max_passes if stats.trusted_bins.any() else 0):
        step, predicted_decrease = _newton_step(stats, weights, current_prior, penalty)
        if predicted_decrease * step_size < 1e-4:
            break
        trial_weights = weights + step_size * step
        trial_stats = _compute_pass_stats(examples, trial_weights, scaling_matrix)
        if _non_negative_risk(
            trial_stats, trial_weights, current_prior, penalty
        ) >= _non_negative_risk(stats, weights, current_prior, penalty):
            step_size /= 2
            continue
        weights = trial_weights
        stats = trial_stats
        step_size = min(2 * step_size, 1.0)
        if prior is None:
            current_prior = estimate_prior(stats.trusted_bins, stats.all_bins)
    # Round to remove floating-point differences caused by the order in which partial sums were added.
    return QualityModel(
        tuple(np.round(scaling_matrix @ weights, 6).tolist()), current_prior
    )


def score_quality(examples: DataFrame, model: QualityModel) -> DataFrame:
    """Return each example's ``doc_id`` and ``score``, the probability that it is high quality given only its text."""
    terms = (
        f"{weight!r}D * {name}"
        for weight, name in zip(model.weights, ("1", *FEATURES), strict=True)
    )
    return examples.selectExpr(
        "doc_id", f"1 / (1 + exp(-({' + '.join(terms)}))) AS score"
    )


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float
) -> DataFrame:
    """Return the rows of ``docs`` that score at least ``threshold``, preserving duplicates.

    Scores are recomputed within each partition, which is cheaper than shuffling the texts to join stored scores.
    """

    def filter_batches(batches: Batches) -> Batches:
        intercept, *weights = model.weights
        for batch in limit_batch_bytes(batches, _TEXT_BYTES_PER_BATCH):
            logits = intercept + extract_text_features(
                batch["text"].fill_null("")
            ) @ np.array(weights)
            yield batch.filter(np.exp(-np.logaddexp(0, -logits)) >= threshold)

    return map_texts(docs, filter_batches, docs.schema)


def estimate_prior(trusted_bins: np.ndarray, all_bins: np.ndarray) -> float:
    """Estimate the class prior from histograms of trusted and all documents, with bins in ascending score order.

    Above a threshold that no negative document reaches, the fraction of all documents equals the prior times the
    fraction of trusted documents. Uses the threshold that minimises the upper confidence bound on this ratio.
    """
    trusted_tail, all_tail = (
        np.cumsum(bins[::-1]) / bins.sum() for bins in (trusted_bins, all_bins)
    )
    error_margin = sum(
        np.sqrt(np.log(4 / 0.1) / (2 * bins.sum())) for bins in (trusted_bins, all_bins)
    )
    has_trusted = trusted_tail > 0
    best_bin = np.argmin(
        (all_tail[has_trusted] + error_margin) / trusted_tail[has_trusted]
    )
    return float(
        min(all_tail[has_trusted][best_bin] / trusted_tail[has_trusted][best_bin], 1.0)
    )


def _compute_pass_stats(
    examples: DataFrame, weights: np.ndarray, scaling_matrix: np.ndarray
) -> _PassStats:
    """Sum losses per partition and aggregate them in Spark, collecting only a fixed number of values to the driver."""

    def sum_partition(batches: Batches) -> Batches:
        totals = _loss_sums(np.zeros((0, _NUM_WEIGHTS)), np.zeros(0, bool), weights)
        for batch in batches:
            features = (
                np.column_stack(
                    [
                        np.ones(len(batch)),
                        *(batch[name].to_numpy() for name in FEATURES),
                    ]
                )
                @ scaling_matrix
            )
            totals += _loss_sums(
                features, batch["trusted"].to_numpy(zero_copy_only=False), weights
            )
        yield pa.record_batch({"place": np.arange(len(totals)), "value": totals})

    partial_sums = examples.select("trusted", *FEATURES).mapInArrow(
        sum_partition, "place bigint, value double"
    )
    totals = _loss_sums(np.zeros((0, _NUM_WEIGHTS)), np.zeros(0, bool), weights)
    for index, value in aggregate(partial_sums, ["place"], "sum(value)").collect():
        totals[index] = value
    n_bins = len(_BIN_EDGES) + 1
    trusted_bins, all_bins, losses = np.split(totals, [n_bins, 2 * n_bins])
    counts = np.maximum([trusted_bins.sum(), trusted_bins.sum(), all_bins.sum()], 1)
    means = losses.reshape(3, -1) / counts[:, None]
    loss_terms = (
        _Loss(
            mean[0],
            mean[1 : _NUM_WEIGHTS + 1],
            mean[_NUM_WEIGHTS + 1 :].reshape(_NUM_WEIGHTS, _NUM_WEIGHTS),
        )
        for mean in means
    )
    return _PassStats(*loss_terms, trusted_bins, all_bins)


def _loss_sums(
    features: np.ndarray, is_trusted: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return the sums for ``_PassStats`` as a flat vector: both histograms followed by the three losses."""
    parts = [
        np.bincount(
            np.searchsorted(_BIN_EDGES, group @ weights), minlength=len(_BIN_EDGES) + 1
        )
        for group in (features[is_trusted], features)
    ]
    for signed_features in (-features[is_trusted], features[is_trusted], features):
        losses = np.logaddexp(0, signed_features @ weights)
        sigmoids = -np.expm1(-losses)
        parts += [
            [losses.sum()],
            sigmoids @ signed_features,
            (
                (signed_features.T * (sigmoids * (1 - sigmoids))) @ signed_features
            ).ravel(),
        ]
    return np.concatenate(parts)


def _combine_losses(
    stats: _PassStats,
    weights: np.ndarray,
    prior: float,
    penalty: float,
    neg_weight: float,
) -> _Loss:
    """Return the regularised positive-class loss plus ``neg_weight`` times the estimated negative-class loss."""
    ridge = _Loss(weights @ weights / 2, weights, np.eye(_NUM_WEIGHTS))
    components = zip(
        stats.trusted_as_good,
        stats.trusted_as_bad,
        stats.all_as_bad,
        ridge,
        strict=True,
    )
    combined = (
        prior * trusted_pos
        + neg_weight * (all_neg - prior * trusted_neg)
        + penalty * l2
        for trusted_pos, trusted_neg, all_neg, l2 in components
    )
    return _Loss(*combined)


def _non_negative_risk(
    stats: _PassStats, weights: np.ndarray, prior: float, penalty: float
) -> float:
    return max(
        _combine_losses(stats, weights, prior, penalty, neg_weight).value
        for neg_weight in (0, 1)
    )


def _newton_step(
    stats: _PassStats, weights: np.ndarray, prior: float, penalty: float
) -> tuple[np.ndarray, float]:
    """Return the step that minimises the risk's quadratic approximation, and the predicted decrease in risk.

    By the minimax theorem, the minimum of the maximum of two convex functions equals the largest minimum among
    their convex combinations.
    """
    candidates = []
    for neg_weight in np.linspace(0, 1, 201):
        loss = _combine_losses(stats, weights, prior, penalty, neg_weight)
        step = -np.linalg.solve(loss.curvature, loss.gradient)
        candidates.append((loss.value + loss.gradient @ step / 2, step))
    predicted_risk, step = max(candidates, key=lambda candidate: candidate[0])
    return step, _non_negative_risk(stats, weights, prior, penalty) - predicted_risk
