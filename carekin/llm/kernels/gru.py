"""A GRU language model (Cho et al., 2014) that predicts a text's next vocabulary id, or unit.

It uses a class-factored softmax: one over ``side`` classes, then one over the ``side`` units in the
class. Texts are batched into parallel streams (lanes) and processed one window of time steps at a
time. The hidden state carries over between windows and is reset only after the ``END`` unit.
"""

import math
from itertools import pairwise

import numpy as np

from carekin.llm.kernels.adam import Adam
from carekin.llm.kernels.arrays import distinct

SIDE = 64
UNIT = np.uint16
HIDDEN = 16
END = 0
WINDOW = 16
MAX_LANES = 512
# Number of optimiser updates, one per window, for each training shard.
UPDATES = 128
# Weight deltas are quantised to multiples of this, so their sum is independent of order.
CHANGE_UNIT = 2.0**-16
# Rows per softmax chunk, sized so that their logits fit in the CPU cache.
_STRIPE = 512
# Base-2 logits up to this magnitude can be exponentiated without subtracting the maximum.
_SAFE_LOGIT = 80


class Gru:
    """A GRU whose parameters (see ``_parameter_shapes``) are views of a flat ``weights`` array."""

    def __init__(self, weights, side):
        self.weights = weights
        self.side = side
        shapes = _parameter_shapes(side).values()
        parts = zip(np.split(weights, np.cumsum(list(map(math.prod, shapes)))), shapes)
        self.inputs, self.recurrent, self.outputs, self.biases = (
            p.reshape(s) for p, s in parts
        )

    def __reduce__(self):
        return type(self), (self.weights, self.side)

    @classmethod
    def untrained(cls, frequencies, seed=0):
        """Initialise a network that predicts the unigram distribution given by ``frequencies``.

        The number of units must be a perfect square.
        """
        side = math.isqrt(len(frequencies))
        size = sum(map(math.prod, _parameter_shapes(side).values()))
        network = cls(
            np.random.default_rng(seed).normal(0, 0.2, size).astype(np.float32), side
        )
        by_class = frequencies.reshape(side, side, 1)
        network.outputs[:] = 0
        network.biases[:] = np.log(np.concatenate([by_class, by_class.sum(1)[None]]))
        # Bias the update gate so that half of the hidden state retains document-level context.
        network.inputs[0, :, ::2] += 2.5
        return network

    def changes(self, batches, rate, shard_units):
        """Train on each ``shard`` and sum the quantised weight deltas, weighted by shard length.

        The last element of the result is the total length.
        """
        total = np.zeros(len(self.weights) + 1, np.int64)
        for units in _shards(batches, 2 * shard_units):
            optimiser = Adam(self.weights.copy(), rate)
            lanes = math.ceil(len(units) / (WINDOW * UPDATES))
            for gradient in Gru(optimiser.weights, self.side).gradients(units, lanes):
                optimiser.step(gradient)
            delta = np.rint((optimiser.weights - self.weights) / CHANGE_UNIT).astype(
                np.int64
            )
            total += len(units) * np.append(delta, 1)
        return total

    def log_likelihoods(self, units, bounds):
        """Return the natural log-likelihood of each text. Lanes start only at text boundaries."""
        lane_bounds = distinct(
            bounds[np.searchsorted(bounds, np.linspace(0, len(units), MAX_LANES + 1))]
        )
        unit_log_probs = np.zeros(len(units), self.weights.dtype)
        for positions, mask, states, _ in self._run(units, lane_bounds, learning=False):
            rows, log_probs, _ = self._predict(states, units[positions], mask)
            unit_log_probs[positions.take(rows)] = log_probs
        return np.add.reduceat(unit_log_probs, bounds[:-1], dtype=np.float64)

    def gradients(self, units, lanes):
        """Yield the gradient of each window's mean loss, by truncated backpropagation in time."""
        lane_bounds = np.linspace(0, len(units), lanes + 1).astype(np.int64)
        for positions, mask, states, tape in self._run(
            units, lane_bounds, learning=True
        ):
            gradient = Gru(np.zeros_like(self.weights), self.side)
            grad_states = np.zeros_like(states)
            rows, _, grad_rows = self._predict(states, units[positions], mask, gradient)
            grad_states.reshape(-1, HIDDEN)[rows] = grad_rows
            self._propagate_back(units[positions - 1], tape, grad_states, gradient)
            gradient.weights /= len(rows)
            yield gradient.weights

    def _run(self, units, lane_bounds, learning):
        """Run the forward pass, yielding ``(positions, mask, states, tape)`` for each window.

        ``positions`` indexes ``units``, and ``mask`` is false for padding. Gate activations are
        recorded on the tape only in training. In inference, windows grow as lanes finish.
        """
        longest_first = np.argsort(-np.diff(lane_bounds), kind="stable")
        starts = lane_bounds[longest_first]
        lengths = np.diff(lane_bounds)[longest_first]
        state = np.zeros((len(starts), HIDDEN), self.weights.dtype)
        offset = 0
        while lanes := np.count_nonzero(lengths > offset):
            window = WINDOW if learning else WINDOW * max(MAX_LANES // lanes, 1)
            steps = np.arange(offset, min(offset + window, lengths[0]))
            positions = np.minimum(starts[:lanes] + steps[:, None], len(units) - 1)
            states = np.empty((*positions.shape, HIDDEN), state.dtype)
            tape = []
            for step, input_ids in enumerate(units[positions - 1]):
                prev_state = state[:lanes]
                prev_state[input_ids == END] = 0
                state, gates = self._step(prev_state, input_ids)
                states[step] = state
                if learning:
                    tape.append((prev_state, *gates))
            yield positions, steps[:, None] < lengths[:lanes], states, tape
            offset += len(steps)

    def _step(self, before, input_ids):
        """Return the next hidden state and its gates, computed in place to stay in CPU cache."""
        input_proj = self.inputs.take(input_ids, axis=1)
        hidden_proj = before @ self.recurrent
        gates, candidate = input_proj[:2], input_proj[2]
        gates += hidden_proj[:2]
        _sigmoid(gates)
        update, reset = gates
        candidate += np.multiply(reset, hidden_proj[2], out=hidden_proj[1])
        state = np.subtract(
            before, np.tanh(candidate, out=candidate), out=hidden_proj[0]
        )
        state *= update
        state += candidate
        return state, (update, reset, candidate, hidden_proj[2])

    def _predict(self, states, targets, mask, gradient=None):
        """Return a window's non-padding rows, sorted by class, and their target log-probabilities.

        The third result is the loss gradient for their states, or None if ``gradient`` is omitted.
        """
        rows = np.flatnonzero(mask)
        rows = rows[
            np.argsort(
                (targets.take(rows) // self.side).astype(np.uint8), kind="stable"
            )
        ]
        classes = targets.take(rows) // self.side
        index_in_class = targets.take(rows) - classes * self.side
        states = states.reshape(-1, HIDDEN).take(rows, 0)
        states = np.column_stack([states, np.ones(len(rows), states.dtype)])
        class_spans = enumerate(
            pairwise(np.searchsorted(classes, np.arange(self.side + 1)).tolist())
        )
        unit_groups = [
            (layer, chunk)
            for layer, span in class_spans
            for chunk in _stripe_slices(*span)
        ]
        class_groups = [(self.side, chunk) for chunk in _stripe_slices(0, len(rows))]
        grad_states = np.zeros((len(rows), HIDDEN), states.dtype) if gradient else None
        # Use base-2 logits because exp2 is cheaper than exp.
        affine = np.concatenate(
            [self.outputs.mT, self.biases.mT], axis=1
        ).copy() / math.log(2)
        class_log_probs = self._softmax(
            affine, class_groups, states, classes, gradient, grad_states
        )
        unit_log_probs = self._softmax(
            affine, unit_groups, states, index_in_class, gradient, grad_states
        )
        return rows, class_log_probs + unit_log_probs, grad_states

    def _softmax(self, affine, groups, states, targets, gradient, grad_states):
        """Return the log-softmax of each target, accumulating gradients if ``gradient`` is given.

        ``groups`` holds ``(output layer, row slice)`` pairs. Each state ends in a 1 for the bias.
        """
        logits, normalisers = np.empty((2, len(states)), states.dtype)
        ones = np.ones(self.side, states.dtype)
        row_offsets = np.arange(_STRIPE) * self.side
        # Hidden states lie in [-1, 1], which bounds the logits.
        needs_shift = (np.ones_like(states[0]) @ np.abs(affine)).max() > _SAFE_LOGIT
        grad_affine = np.zeros_like(affine) if gradient else None
        for layer, rows in groups:
            scores = states[rows] @ affine[layer]
            if needs_shift:
                scores -= scores.max(axis=1, keepdims=True)
            target_idx = row_offsets[: len(scores)] + targets[rows]
            logits[rows] = scores.take(target_idx)
            normalisers[rows] = normaliser = np.exp2(scores, out=scores) @ ones
            if gradient:
                scores *= np.reciprocal(normaliser)[:, None]
                scores.ravel()[target_idx] -= 1
                grad_affine[layer] += states[rows].T @ scores
                grad_states[rows] += scores @ self.outputs[layer]
        if gradient:
            gradient.outputs += grad_affine[:, :-1].mT
            gradient.biases += grad_affine[:, -1:].mT
        return logits * math.log(2) - np.log(normalisers)

    def _propagate_back(self, input_ids, tape, grad_states, gradient):
        grad_inputs = np.empty((3, *grad_states.shape), grad_states.dtype)
        grad_carry = 0
        recurrent_t = self.recurrent.mT.copy()
        for step, (prev_state, update, reset, candidate, hidden_proj) in reversed(
            list(enumerate(tape))
        ):
            grad_update, grad_reset, grad_hidden_proj = grad_gates = grad_inputs[
                :, step
            ]
            grad_candidate = grad_states[step] + grad_carry
            grad_carry = grad_candidate * update
            grad_candidate -= grad_carry
            grad_pre_tanh = grad_candidate * (1 - candidate * candidate)
            np.multiply(
                grad_candidate * update, prev_state - candidate, out=grad_update
            )
            np.multiply(grad_pre_tanh, reset, out=grad_hidden_proj)
            np.multiply(grad_hidden_proj * hidden_proj, 1 - reset, out=grad_reset)
            gradient.recurrent += prev_state.T @ grad_gates
            for grad_via_gate in grad_gates @ recurrent_t:
                grad_carry += grad_via_gate
            grad_carry[input_ids[step] == END] = 0
            # The input's contribution to the candidate state bypasses the reset gate.
            grad_inputs[2, step] = grad_pre_tanh
        flat_idx = (
            input_ids.reshape(-1, 1).astype(np.intp) * HIDDEN + np.arange(HIDDEN)
        ).ravel()
        for grad_embedding, grad_input in zip(gradient.inputs, grad_inputs):
            grad_embedding[:] = np.bincount(
                flat_idx, grad_input.ravel(), grad_embedding.size
            ).reshape(grad_embedding.shape)


def _sigmoid(values):
    """Apply the sigmoid in place, using ``tanh`` to avoid overflow."""
    values *= 0.5
    np.tanh(values, out=values)
    values *= 0.5
    values += 0.5


def _stripe_slices(start, end):
    return [
        slice(offset, min(offset + _STRIPE, end))
        for offset in range(start, end, _STRIPE)
    ]


def _parameter_shapes(side):
    """Return the shape of each parameter. The last output layer predicts the class."""
    return {
        "inputs": (3, side * side, HIDDEN),
        "recurrent": (3, HIDDEN, HIDDEN),
        "outputs": (side + 1, side, HIDDEN),
        "biases": (side + 1, side, 1),
    }


def _shards(batches, limit):
    """Yield each shard's units, splitting shards that are oversized because of duplicate rows."""
    current_shard, units = None, bytearray()
    for batch in batches:
        for shard, encoded_text in zip(
            batch["shard"].to_pylist(), batch["units"].to_pylist()
        ):
            if units and (
                shard != current_shard or len(units) >= limit * UNIT().itemsize
            ):
                yield np.frombuffer(units, UNIT)
                units = bytearray()
            current_shard = shard
            units += encoded_text
    if units:
        yield np.frombuffer(units, UNIT)
