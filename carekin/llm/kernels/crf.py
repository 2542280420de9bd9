"""A linear-chain conditional random field with binary labels (Lafferty et al., ICML 2001)."""

from itertools import pairwise

import numpy as np

from carekin.llm.kernels.adam import Adam


class Crf:
    """A binary linear-chain CRF.

    The emission score is ``features @ weights`` for label 1 and zero for label 0.
    ``transitions[a, b]`` is the score of label ``b`` following label ``a``.
    """

    def __init__(self, weights, transitions):
        self.weights = np.asarray(weights)
        self.transitions = np.asarray(transitions)

    def viterbi(self, features, bounds):
        """Decode the most likely labels of each sequence in ``bounds``. Ties go to label 1."""
        scores = (features @ self.weights).tolist()
        (trans_00, trans_01), (trans_10, trans_11) = self.transitions.tolist()
        labels = np.zeros(len(scores), bool)
        for start, end in pairwise(bounds.tolist()):
            if start == end:
                continue
            best_0 = 0.0
            best_1 = scores[start]
            backpointers = []
            for score in scores[start + 1 : end]:
                to_0 = best_0 + trans_00, best_1 + trans_10
                to_1 = best_0 + trans_01, best_1 + trans_11
                backpointers.append((to_0[1] >= to_0[0], to_1[1] >= to_1[0]))
                best_0, best_1 = max(to_0), max(to_1) + score
            path = [best_1 >= best_0]
            for backpointer in reversed(backpointers):
                path.append(backpointer[path[-1]])
            labels[start:end] = path[::-1]
        return labels

    def marginals(self, features):
        """Run forward-backward over ``features[position, sequence]``, returning the probability
        of label 1 at each position and the expected count of each transition."""
        odds = np.exp(features @ self.weights)
        emissions = np.stack([np.ones_like(odds), odds], axis=1)
        potentials = np.exp(self.transitions)
        forward = _normalise(emissions)
        backward = _normalise(emissions)
        for t in range(1, len(emissions)):
            forward[t] = _normalise(emissions[t] * (potentials.T @ forward[t - 1]))
            backward[-t - 1] = _normalise(
                emissions[-t - 1] * (potentials @ backward[-t])
            )
        pair_marginals = (
            forward[:-1, :, None] * potentials[:, :, None] * backward[1:, None]
        )
        pair_marginals /= pair_marginals.sum((1, 2), keepdims=True)
        return _normalise(forward * backward / emissions)[:, 1], pair_marginals.sum(
            (0, 3)
        )

    def fitted(self, features, labels, seq_len, penalty, steps=200):
        """Fit a new model by maximum likelihood, with L2 regularisation towards this model.

        Rows are split into sequences of ``seq_len``; any remainder forms one shorter sequence.
        """
        full_rows, remainder = np.split(
            np.arange(len(labels)), [len(labels) - len(labels) % seq_len]
        )
        batches = [
            rows
            for rows in (full_rows.reshape(-1, seq_len).T, remainder[:, None])
            if rows.size
        ]
        batches = [
            (np.ascontiguousarray(features[rows]), labels[rows]) for rows in batches
        ]
        prior = np.concatenate([self.weights, self.transitions.ravel()])
        optimiser = Adam(prior.copy(), rate=0.1)
        model = Crf(optimiser.weights[:-4], optimiser.weights[-4:].reshape(2, 2))
        for _ in range(steps):
            gradient = sum(model._gradient(*batch) for batch in batches)
            optimiser.step(gradient + penalty * (optimiser.weights - prior))
        return model

    def _gradient(self, features, labels):
        probs, expected_counts = self.marginals(features)
        observed_counts = np.bincount(
            (2 * labels[:-1] + labels[1:]).ravel(), minlength=4
        )
        return np.concatenate(
            [
                np.tensordot(probs - labels, features, 2),
                expected_counts.ravel() - observed_counts,
            ]
        )


def _normalise(values):
    return values / values.sum(-2, keepdims=True)
