"""A linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001) with two tags, out and in.

A tag sequence's score is the sum of the emissions of its tagged tokens, plus `coupling` for each adjacent
tagged pair. With two tags, this and features for a text's first and last token can express any transition
matrix. Texts are batched into one flat token array, delimited by `offsets`.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from latewatch.llm.fitting import minimize, compact_feature_indices

_MAX_LOGIT = 60


@dataclass(frozen=True)
class Posterior:
    """Per-token tag probabilities, the expected number of adjacent tagged pairs, and log Z over all texts."""

    marginals: np.ndarray
    expected_pairs: float
    log_partition: float


def forward_backward(
    emissions: np.ndarray, coupling: float, offsets: np.ndarray
) -> Posterior:
    """Compute exact marginals with the forward-backward algorithm, working in odds of being tagged."""
    emission_odds = np.exp(np.clip(emissions, -_MAX_LOGIT, _MAX_LOGIT))
    # Transition factor between each token and the previous one; a factor of 1 breaks the chain between texts.
    transitions = np.full(
        len(emission_odds) + 1, math.exp(np.clip(coupling, -_MAX_LOGIT, _MAX_LOGIT))
    )
    transitions[offsets] = 1
    forward = _solve_odds_recurrence(emission_odds, transitions[:-1])
    backward = _solve_odds_recurrence(emission_odds[::-1], transitions[:0:-1])[::-1]
    odds = forward * backward / emission_odds
    pair_weights = forward[:-1] * backward[1:] * transitions[1:-1]
    pair_marginals = np.append(
        0, pair_weights / (1 + forward[:-1] + backward[1:] + pair_weights)
    )
    pair_marginals[offsets[offsets < len(emission_odds)]] = 0
    return Posterior(odds / (1 + odds), pair_marginals.sum(), np.log1p(forward).sum())


def _solve_odds_recurrence(
    emission_odds: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Solve odds[t] = emission_odds[t] * (1 + transitions[t] * odds[t - 1]) / (1 + odds[t - 1]) with a chunked scan.

    To avoid a Python iteration per token, the tokens are split into chunks and processed in two passes, each
    vectorised across chunks. The first accumulates each chunk's 2 x 2 transfer matrix, and those matrices give
    the initial odds of every chunk. The second computes the odds within the chunks.
    """
    chunk_size = math.isqrt(len(emission_odds)) // 4 + 1
    padding = (0, -len(emission_odds) % chunk_size)
    step_odds, step_transitions = (
        np.pad(values, padding, constant_values=1).reshape(-1, chunk_size).T.copy()
        for values in (emission_odds, transitions)
    )
    untagged, tagged = np.eye(2)[:, :, None].repeat(step_odds.shape[1], axis=2)
    for step in range(chunk_size):
        untagged, tagged = untagged + tagged, step_odds[step] * (
            untagged + step_transitions[step] * tagged
        )
        scale = 1 / (untagged[0] + untagged[1])
        untagged = untagged * scale
        tagged = tagged * scale
    initial_odds = [0.0]
    for out_to_out, in_to_out, out_to_in, in_to_in in np.concatenate(
        [untagged, tagged]
    ).T.tolist():
        initial_odds.append(
            (out_to_in + in_to_in * initial_odds[-1])
            / (out_to_out + in_to_out * initial_odds[-1])
        )
    odds = np.array(initial_odds[:-1])
    for step in range(chunk_size):
        step_odds[step] = odds = (
            step_odds[step] * (1 + step_transitions[step] * odds) / (1 + odds)
        )
    return step_odds.T.ravel()[: len(emission_odds)]


def fit_crf(
    features: np.ndarray,
    tags: np.ndarray,
    offsets: np.ndarray,
    n_features: int,
    l2_penalty: float,
) -> tuple[np.ndarray, float]:
    """Return the weights and coupling that maximise the L2-regularised likelihood.

    `features` has one column of feature indices per token.
    """
    active_features, features = compact_feature_indices(features)
    tagged_pairs = np.append(False, tags[:-1] & tags[1:])
    tagged_pairs[offsets[offsets < len(tags)]] = False
    observed_counts = np.append(
        np.bincount(features[:, tags].ravel(), minlength=len(active_features)),
        tagged_pairs.sum(),
    )
    # Feature frequencies span six orders of magnitude, so rescale each weight to precondition the optimiser.
    scale = 1 / np.sqrt(1 + observed_counts)

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params * scale
        posterior = forward_backward(
            sum(weights[indices] for indices in features), weights[-1], offsets
        )
        expected_counts = sum(
            np.bincount(indices, posterior.marginals, len(active_features))
            for indices in features
        )
        loss = (
            posterior.log_partition
            - observed_counts @ weights
            + l2_penalty * (weights @ weights) / 2
        )
        return (
            loss,
            (
                np.append(expected_counts, posterior.expected_pairs)
                - observed_counts
                + l2_penalty * weights
            )
            * scale,
        )

    weights = (
        minimize(objective, np.zeros(len(active_features) + 1), tolerance=1e-4) * scale
    )
    return np.bincount(active_features, weights[:-1], n_features), float(weights[-1])
