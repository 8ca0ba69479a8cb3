"""A small bidirectional RNN for batched sequence labelling.

Sequences are passed as one concatenated array plus bounds. They are packed by time step, longest
first, so each step takes a few matrix operations and needs no padding.

In each step, ``input_proj`` and ``hidden_proj`` are the per-gate projections of the input and the
previous hidden state. A ``d_`` prefix denotes a gradient of the loss.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from order_insights.llm import ragged

Examples = tuple[np.ndarray, np.ndarray, np.ndarray]


class GatedUnit:
    """A gated recurrent unit (GRU; Cho et al., 2014). Its only state is the hidden state."""

    gates, state_parts = 3, 1

    @staticmethod
    def step(
        input_proj: np.ndarray, hidden_proj: np.ndarray, state: np.ndarray
    ) -> np.ndarray:
        """Return the next state, overwriting ``input_proj`` with the gate activations."""
        input_proj[:2] += hidden_proj[:2]
        reset, update = _sigmoid(input_proj[:2])
        candidate = input_proj[2]
        candidate += reset * hidden_proj[2]
        np.tanh(candidate, out=candidate)
        state = state - candidate
        state *= update
        state += candidate
        return state

    @staticmethod
    def step_back(
        gates, hidden_proj, prev_state, state, d_state
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Backpropagate ``d_state`` to the input and hidden projections and the previous state."""
        reset, update, candidate = gates
        d_candidate = d_state[0] * (1 - update) * (1 - candidate**2)
        d_reset = d_candidate * hidden_proj[2] * reset * (1 - reset)
        d_update = d_state[0] * (prev_state[0] - candidate) * update * (1 - update)
        d_input_proj = np.array([d_reset, d_update, d_candidate])
        return (
            d_input_proj,
            np.array([d_reset, d_update, d_candidate * reset]),
            d_state * update,
        )


class MemoryUnit:
    """An LSTM cell with a forget gate. Its state holds the hidden state and the cell state."""

    gates, state_parts = 4, 2

    @staticmethod
    def step(
        input_proj: np.ndarray, hidden_proj: np.ndarray, state: np.ndarray
    ) -> np.ndarray:
        """Return the next state, overwriting ``input_proj`` with the gate activations."""
        input_proj += hidden_proj
        in_gate, forget_gate, out_gate = _sigmoid(input_proj[:3])
        cell = forget_gate * state[1] + in_gate * np.tanh(
            input_proj[3], out=input_proj[3]
        )
        return np.array([out_gate * np.tanh(cell), cell])

    @staticmethod
    def step_back(
        gates, hidden_proj, prev_state, state, d_state
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Backpropagate ``d_state`` to the input and hidden projections and the previous state."""
        in_gate, forget_gate, out_gate, candidate = gates
        tanh_cell = np.tanh(state[1])
        d_cell = d_state[1] + d_state[0] * out_gate * (1 - tanh_cell**2)
        d_gates = np.array(
            [
                d_cell * candidate,
                d_cell * prev_state[1],
                d_state[0] * tanh_cell,
                d_cell * in_gate,
            ]
        )
        d_gates[:3] *= gates[:3] * (1 - gates[:3])
        d_gates[3] *= 1 - candidate**2
        return d_gates, d_gates, np.array([np.zeros_like(d_cell), d_cell * forget_gate])


class Tagger:
    """A single-layer bidirectional RNN with a softmax over both outputs at every position.

    Each input is either a vector of ``n_inputs`` features or a token id below ``n_inputs``.
    """

    def __init__(
        self, unit: type, n_inputs: int, hidden: int, n_labels: int, seed: int
    ) -> None:
        def init_weights(*shape: int) -> np.ndarray:
            return (rng.uniform(-1, 1, shape) / np.sqrt(hidden)).astype(np.float32)

        rng = np.random.default_rng(seed)
        self.unit = unit
        # Zero-initialise the input weights so that inputs unseen in training have no effect.
        self.entry = np.zeros((2, unit.gates, n_inputs, hidden), np.float32)
        self.feedback = init_weights(2, unit.gates, hidden, hidden)
        self.readout = init_weights(2, hidden, n_labels)

    @property
    def weights(self) -> list[np.ndarray]:
        """The trainable input, recurrent and output weights."""
        return [self.entry, self.feedback, self.readout]

    def probabilities(self, inputs: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the probability of each label (rows) at each position (columns)."""
        return _softmax(self._run(inputs, bounds, 0) + self._run(inputs, bounds, 1))

    def gradients(
        self, inputs: np.ndarray, bounds: np.ndarray, labels: np.ndarray
    ) -> list:
        """Return mean cross-entropy gradients for ``weights``, by backpropagation through time."""
        tapes: tuple[list, list] = [], []
        d_logits = _softmax(
            sum(self._run(inputs, bounds, i, tapes[i]) for i in (0, 1))
        ).T
        d_logits[np.arange(len(labels)), labels] -= 1
        d_logits /= len(labels)
        if inputs.ndim == 1:
            inputs = np.eye(self.entry.shape[2], dtype=self.entry.dtype)[inputs]
        direction_grads = [
            self._run_back(inputs, bounds, i, tapes[i], d_logits) for i in (0, 1)
        ]
        return [np.array(grads) for grads in zip(*direction_grads)]

    def fit(self, next_batch: Callable[[], Examples], steps: int, rate: float) -> None:
        """Train on ``steps`` (inputs, bounds, labels) batches with Adam and learning rate decay."""
        moments = [
            np.zeros((2, *weight.shape), weight.dtype) for weight in self.weights
        ]
        for step in range(1, steps + 1):
            gradients = self.gradients(*next_batch())
            grad_norm = np.sqrt(
                sum(np.square(gradient).sum() for gradient in gradients)
            )
            learning_rate = rate * min(1, 2 * (1 - (step - 1) / steps))
            for weight, gradient, (mean, mean_square) in zip(
                self.weights, gradients, moments
            ):
                gradient /= max(1, grad_norm)
                mean += 0.1 * (gradient - mean)
                mean_square += 0.01 * (gradient**2 - mean_square)
                rms = np.sqrt(mean_square / (1 - 0.99**step)) + 1e-8
                weight -= learning_rate * mean / (1 - 0.9**step) / rms

    def _run(
        self,
        inputs: np.ndarray,
        bounds: np.ndarray,
        direction: int,
        tape: list | None = None,
    ) -> np.ndarray:
        """Run one direction's forward pass and return its contribution to the logits."""
        packed_index, step_bounds = _schedule_time_steps(bounds, direction)
        packed_inputs = np.empty_like(inputs)
        packed_inputs[packed_index] = inputs
        w_input, w_hidden, w_output = (weight[direction] for weight in self.weights)
        logits = np.empty((len(inputs), w_output.shape[1]), w_output.dtype)
        state = np.zeros(
            (self.unit.state_parts, len(bounds) - 1, len(w_output)), w_output.dtype
        )
        for start, end in zip(step_bounds, step_bounds[1:]):
            x_t = packed_inputs[start:end]
            prev_state = state[:, : end - start]
            input_proj = w_input.take(x_t, axis=1) if x_t.ndim == 1 else x_t @ w_input
            hidden_proj = prev_state[0] @ w_hidden
            state = self.unit.step(input_proj, hidden_proj, prev_state)
            np.matmul(state[0], w_output, out=logits[start:end])
            if tape is not None:
                tape.append((input_proj, hidden_proj, prev_state, state))
        return logits.take(packed_index, axis=0)

    def _run_back(
        self,
        inputs: np.ndarray,
        bounds: np.ndarray,
        direction: int,
        tape: list,
        d_logits: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        packed_index, step_bounds = _schedule_time_steps(bounds, direction)
        d_logits = d_logits[np.argsort(packed_index)]
        d_output = d_logits @ self.readout[direction].T
        w_hidden_transposed = self.feedback[direction].transpose(0, 2, 1).copy()
        d_input_proj, d_hidden_proj = np.empty(
            (2, self.unit.gates, *d_output.shape), d_output.dtype
        )
        d_state = np.zeros_like(tape[0][3])
        for start, end, cache in reversed(
            list(zip(step_bounds, step_bounds[1:], tape))
        ):
            d_active = d_state[:, : end - start]
            d_active[0] += d_output[start:end]
            d_input_proj[:, start:end], d_step_proj, d_active[:] = self.unit.step_back(
                *cache, d_active
            )
            d_hidden_proj[:, start:end] = d_step_proj
            d_active[0] += (d_step_proj @ w_hidden_transposed).sum(axis=0)
        h_prev, h_next = (np.concatenate([step[i][0] for step in tape]) for i in (2, 3))
        return (
            inputs.T @ d_input_proj.take(packed_index, axis=1),
            h_prev.T @ d_hidden_proj,
            h_next.T @ d_logits,
        )


def _schedule_time_steps(
    bounds: np.ndarray, direction: int
) -> tuple[np.ndarray, list[int]]:
    """Return each position's index in time-major order, and the bounds of the time steps."""
    lengths = np.diff(bounds)
    rank = np.argsort(np.argsort(-lengths, kind="stable"))
    step = (
        -ragged.concat_ranges(1 - lengths, lengths)
        if direction
        else ragged.concat_ranges(0, lengths)
    )
    batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    step_bounds = ragged.lengths_to_bounds(batch_sizes)
    return step_bounds[step] + np.repeat(rank, lengths), step_bounds.tolist()


def _sigmoid(values: np.ndarray) -> np.ndarray:
    """Apply the logistic function in place, using tanh to avoid overflow."""
    values *= 0.5
    np.tanh(values, out=values)
    values *= 0.5
    values += 0.5
    return values


def _softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits of shape (positions, labels) to probabilities of shape (labels, positions)."""
    probs = np.ascontiguousarray(logits.T)
    probs -= probs.max(axis=0)
    np.exp(probs, out=probs)
    probs /= probs.sum(axis=0)
    return probs
