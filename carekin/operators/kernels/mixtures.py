"""The variational E-step of latent Dirichlet allocation, vectorized over hundreds of patients.

``weights`` has one row per feature and one column per topic. Each patient's topic mixture
(``gamma``) is iterated from ``start`` until it converges, and the next patient then takes over its
slot in the batch.
"""

import numpy as np
import pyarrow as pa
from numpy.polynomial import Chebyshev, Polynomial

from carekin.operators.kernels.overlap import rebatch_sets
from carekin.operators.kernels.products import to_list_array
from carekin.operators.kernels.ragged import ranges, run_slices

COUNT_SCHEMA = "stripe INT, part INT, counts BINARY"
MIXTURE_SCHEMA = "person_id BIGINT, weights ARRAY<DOUBLE>"
# A mixture has converged when its mean absolute change per topic is at most this value.
TOLERANCE = 1e-3
_EPSILON = 1e-100
_ENTRIES_PER_BATCH = 1 << 20
_INFERENCE_BATCH_CELLS = 1 << 17
_GROUP_CELLS = 1 << 22
_STRIPE_CELLS = 1 << 16


def _digamma_factor(inverse_squares):
    """Compute exp(digamma(y + 1/2)) / y as a function of 1 / y^2.

    Slow: uses the recurrence to shift y to where the asymptotic series is accurate.
    """
    y = inverse_squares**-0.5
    shifted = y + 200
    correction = sum(1 / (y + n + 0.5) for n in range(200))
    return (
        (shifted + 1 / (24 * shifted) - 37 / (5760 * shifted**3))
        * np.exp(-correction)
        / y
    )


_FACTOR = (
    Chebyshev.interpolate(_digamma_factor, 4, [0, 5.5**-2])
    .convert(kind=Polynomial)
    .coef
)


def exp_digamma(x):
    """Compute exp(digamma(x)) to twelve digits, combining six recurrence steps in one fraction."""
    u, y = x * (x + 5), x + 5.5
    correction = (
        (x + 2.5) * _evaluate_polynomial(u, (-48, -40, -6)) / (u * (u + 4) * (u + 6))
    )
    return np.exp(correction) * y * _evaluate_polynomial(1 / (y * y), _FACTOR)


def expected_counts(batches, weights, prior, starts):
    """Yield the expected feature-topic counts for one ``part`` of the patients, in stripes.

    A patient with duplicate rows is counted once per row.
    """
    counts = np.zeros((weights.shape[1], len(weights) + 1))
    part = None
    padded_weights = _pad_weights(weights)
    for batch in rebatch_sets(batches, _ENTRIES_PER_BATCH):
        ids = batch["person_id"].to_numpy()
        part = batch["part"][0].as_py()
        _, first_idx, row_counts = np.unique(ids, return_index=True, return_counts=True)
        for rows, terms in _bucket_by_length(
            batch["features"].take(first_idx), weights
        ):
            topic_weights = exp_digamma(
                _infer_mixtures(padded_weights, terms, prior, starts[part])
            )
            ratios = row_counts[rows, None] / _likelihoods(
                padded_weights.take(terms, 0), topic_weights
            )
            for topic_counts, topic_weight in zip(counts, topic_weights.T):
                np.add.at(
                    topic_counts,
                    terms.ravel(),
                    (ratios * topic_weight[:, None]).ravel(),
                )
    if part is not None:
        counts = (counts.T[:-1] * weights).ravel()
        for stripe, offset in enumerate(range(0, len(counts), _STRIPE_CELLS)):
            yield _to_stripe_batch(
                stripe, part, counts[offset : offset + _STRIPE_CELLS]
            )


def add_stripes(stripes):
    """Sum one stripe's partial counts in ``part`` order, so that the result is deterministic."""
    total = sum(
        np.frombuffer(part.as_buffer()) for part in stripes.sort_by("part")["counts"]
    )
    return pa.table(_to_stripe_batch(stripes["stripe"][0].as_py(), 0, total))


def mixes(batches, weights, prior, start):
    """Yield each patient's normalized topic distribution."""
    padded_weights = _pad_weights(weights)
    for batch in rebatch_sets(batches, _ENTRIES_PER_BATCH):
        ids = batch["person_id"].to_numpy()
        for rows, terms in _bucket_by_length(batch["features"], weights):
            gamma = _infer_mixtures(padded_weights, terms, prior, start)
            distributions = to_list_array(gamma / gamma.sum(axis=1, keepdims=True))
            yield pa.record_batch({"person_id": ids[rows], "weights": distributions})


def _pad_weights(weights):
    return np.pad(np.ascontiguousarray(weights), [(0, 1), (0, 0)])


def _bucket_by_length(feature_lists, weights):
    """Yield buckets of similar-length rows, with feature indices padded with ``len(weights)``."""
    feature_lists = feature_lists.combine_chunks()
    features = feature_lists.flatten().to_numpy()
    lengths = feature_lists.value_lengths().to_numpy()
    ends = np.cumsum(lengths)
    order = np.argsort(lengths, kind="stable")
    cumulative_cells = np.cumsum(lengths[order]) * weights.shape[1]
    for bucket in run_slices(
        np.ceil(3 * np.log2(lengths[order])) + cumulative_cells // _GROUP_CELLS
    ):
        rows = order[bucket]
        mask = np.arange(lengths[rows[-1]]) < lengths[rows, None]
        terms = np.full(mask.shape, len(weights))
        terms[mask] = features[ranges(ends[rows], lengths[rows])]
        yield rows, terms


def _infer_mixtures(weights, terms, prior, start):
    result = np.empty((len(terms), len(start)))
    mean_weights = np.full(len(start), 1 / len(start))
    num_started = min(
        _INFERENCE_BATCH_CELLS // (terms.shape[1] * len(start)) + 1, len(terms)
    )
    active_rows, term_weights, gamma = (
        np.arange(num_started),
        weights.take(terms[:num_started], 0),
        np.tile(start, (num_started, 1)),
    )
    while len(active_rows):
        topic_weights = exp_digamma(gamma)
        prev_gamma = gamma
        gamma = (
            topic_weights
            * (1 / _likelihoods(term_weights, topic_weights)[:, None] @ term_weights)[
                :, 0
            ]
            + prior
        )
        if not len(
            converged := np.flatnonzero(
                ~(np.abs(gamma - prev_gamma) @ mean_weights > TOLERANCE)
            )
        ):
            continue
        result[active_rows[converged]] = gamma[converged]
        reused_slots, idle_slots = (
            converged[: len(terms) - num_started],
            converged[len(terms) - num_started :],
        )
        next_rows = np.arange(num_started, num_started + len(reused_slots))
        num_started = num_started + len(reused_slots)
        active_rows[reused_slots], gamma[reused_slots] = next_rows, start
        term_weights[reused_slots] = weights.take(terms[next_rows], 0)
        if len(idle_slots):
            active_rows, term_weights, gamma = (
                np.delete(values, idle_slots, 0)
                for values in (active_rows, term_weights, gamma)
            )
    return result


def _likelihoods(term_weights, topic_weights):
    return (term_weights @ topic_weights[:, :, None])[:, :, 0] + _EPSILON


def _evaluate_polynomial(x, coefficients):
    """Evaluate by Horner's rule with in-place updates. The constant coefficient comes first."""
    value = x * coefficients[-1]
    for coefficient in coefficients[-2:0:-1]:
        value += coefficient
        value *= x
    value += coefficients[0]
    return value


def _to_stripe_batch(stripe, part, counts):
    columns = np.int32([stripe]), np.int32([part]), [counts.tobytes()]
    return pa.record_batch([*columns], ["stripe", "part", "counts"])
