"""A linear-chain conditional random field for BIO (begin, inside, outside) tagging (Lafferty et al., 2001).

Sequences implicitly start and end in the outside state. Scores are relative to the outside tag, which has no weights.
"""

from dataclasses import dataclass

import numpy as np

from wardlab.llm.blocks import concat_ranges, find_true_runs

OUTSIDE, BEGIN, INSIDE = TAGS = range(3)

CHUNK_TOKENS = 16

# Score for the invalid OUTSIDE -> INSIDE transition, which would start a span without a BEGIN tag.
_FORBIDDEN_SCORE = -30.0


def viterbi(scores: np.ndarray, transitions: np.ndarray) -> list[int]:
    """Return the tag sequence that maximizes the sum of emission `scores` and `transitions[previous, next]`."""
    best_scores = transitions[OUTSIDE]
    backpointers = []
    for emission in scores:
        path_scores = (best_scores + emission)[:, None] + transitions
        backpointers.append(path_scores.argmax(axis=0))
        best_scores = path_scores.max(axis=0)
    tags = [OUTSIDE]
    for backpointer in reversed(backpointers):
        tags.append(backpointer[tags[-1]])
    return tags[:0:-1]


def _add_outside_scores(scores: np.ndarray) -> np.ndarray:
    return np.insert(scores, OUTSIDE, 0, axis=1)


@dataclass(frozen=True)
class LinearChainCRF:
    """A CRF tagger whose `weights` hold a begin score and an inside score for each feature."""

    weights: np.ndarray
    transitions: np.ndarray

    def scores(self, features: list[np.ndarray]) -> np.ndarray:
        """Compute emission scores. `features` has one array per feature template, with one feature id per token."""
        return sum(self.weights.take(feature_ids, axis=0) for feature_ids in features)

    def tag(self, features: list[np.ndarray], is_token: np.ndarray) -> np.ndarray:
        """Predict the best tags for concatenated sequences, separated by positions where `is_token` is false.

        The best path leaves the outside tag only for spans that improve its score. Tokens that are not in any span
        with a positive upper bound on that gain are therefore outside, and Viterbi only needs to run on the rest.
        """
        scores = self.scores(features)
        rel_transitions = self.transitions - self.transitions[OUTSIDE, OUTSIDE]
        max_incoming = rel_transitions.max(axis=0)
        gains = np.maximum(
            scores[:, 0] + max_incoming[BEGIN], scores[:, 1] + max_incoming[INSIDE]
        )
        prefix_sums = np.append(0, np.cumsum(np.where(is_token, gains, -np.abs(gains))))
        max_span_gain = np.maximum.accumulate(prefix_sums[:0:-1])[
            ::-1
        ] - np.minimum.accumulate(prefix_sums[:-1])
        tags = np.full(len(scores), OUTSIDE, np.int8)
        for start, end in zip(
            *find_true_runs(
                is_token & (max_span_gain + rel_transitions[1:, OUTSIDE].max() >= 0)
            )
        ):
            tags[start:end] = viterbi(
                _add_outside_scores(scores[start:end]), self.transitions
            )
        return tags


def _forward_backward(
    scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run forward-backward over all sequences and return per-token tag marginals and expected transition counts."""
    steps = concat_ranges(1, lengths)
    sequence_ids = np.repeat(np.arange(len(lengths)), lengths)
    factors = np.zeros((lengths.max() + 2, len(lengths), len(TAGS)))
    factors[..., OUTSIDE] = 1
    factors[steps, sequence_ids] = np.exp(scores - scores.max(axis=1, keepdims=True))
    exp_transitions = np.exp(transitions)
    forward = factors.copy()
    for step in range(1, len(factors)):
        forward[step] *= forward[step - 1] @ exp_transitions
        forward[step] /= forward[step].sum(axis=1, keepdims=True)
    marginals = forward.copy()
    expected_counts = np.zeros_like(exp_transitions)
    for step in range(len(factors) - 1, 0, -1):
        ratio = marginals[step] / (forward[step - 1] @ exp_transitions)
        marginals[step - 1] *= ratio @ exp_transitions.T
        expected_counts += exp_transitions * (
            forward[step - 1].T * (step <= lengths + 1) @ ratio
        )
    return marginals[steps, sequence_ids], expected_counts


def fit_crf(
    features: list[np.ndarray],
    is_token: np.ndarray,
    tags: np.ndarray,
    n_features: int,
    n_steps: int = 60,
    learning_rate: float = 0.5,
    l2_penalty: float = 0.3,
) -> LinearChainCRF:
    """Maximize the L2-regularized log-likelihood of `tags` with AdaGrad. The input layout matches `LinearChainCRF.tag`.

    Long sequences are split into chunks that are processed as a batch. Splits only fall between two outside tokens.
    """
    is_outside = is_token & (tags == OUTSIDE)
    is_start = is_token & ~np.append(False, is_token[:-1])
    is_start[CHUNK_TOKENS::CHUNK_TOKENS] |= (is_outside[1:] & is_outside[:-1])[
        CHUNK_TOKENS - 1 :: CHUNK_TOKENS
    ]
    lengths = np.diff(np.flatnonzero(is_start[is_token]), append=is_token.sum())
    active_features, indices = np.unique(
        np.stack(features)[:, is_token], return_inverse=True
    )
    one_hot_tags = np.eye(len(TAGS))[tags[is_token]]
    padded_tags = np.pad(tags * is_token, 1)
    is_transition = np.append(is_token, False) | np.append(False, is_token)
    observed_counts = np.zeros((len(TAGS), len(TAGS)))
    np.add.at(
        observed_counts,
        (padded_tags[:-1][is_transition], padded_tags[1:][is_transition]),
        1,
    )

    crf = LinearChainCRF(
        np.zeros((len(active_features), 2)), np.zeros_like(observed_counts)
    )
    crf.transitions[OUTSIDE, INSIDE] = _FORBIDDEN_SCORE
    squared_grad_sums = np.ones_like(crf.weights), np.ones_like(observed_counts)
    for _ in range(n_steps):
        marginals, expected_counts = _forward_backward(
            _add_outside_scores(crf.scores(indices)), lengths, crf.transitions
        )
        errors = np.tile((one_hot_tags - marginals)[:, 1:].T, len(features))
        weight_gradient = np.stack(
            [np.bincount(indices.ravel(), error) for error in errors], axis=1
        )
        gradients = weight_gradient, observed_counts - expected_counts
        for params, gradient, squared_sum in zip(
            (crf.weights, crf.transitions), gradients, squared_grad_sums
        ):
            gradient -= l2_penalty * params
            squared_sum += gradient**2
            params += learning_rate * gradient / np.sqrt(squared_sum)
    weights = np.zeros((n_features, 2), np.float32)
    weights[active_features] = crf.weights
    return LinearChainCRF(weights, crf.transitions)
