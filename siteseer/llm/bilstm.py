"""A bidirectional LSTM for binary sequence labelling that outputs one logit per element."""

from __future__ import annotations

from itertools import pairwise
from typing import NamedTuple

import numpy as np

from siteseer.llm.arrays import lengths_to_offsets, segment_ids, concat_ranges


class _PackedSequenceLayout(NamedTuple):
    """Time-major element order, longest sequence first, for batching variable-length sequences without padding."""

    rows: np.ndarray
    steps: list[tuple[int, int]]

    @classmethod
    def of(cls, offsets: np.ndarray) -> _PackedSequenceLayout:
        lengths = np.diff(offsets)
        seq_ids = segment_ids(offsets)
        timesteps = concat_ranges(0, lengths)
        forward = np.lexsort((seq_ids, -lengths[seq_ids], timesteps))
        backward = (offsets[seq_ids + 1] - 1 - timesteps)[forward]
        return cls(
            np.stack([forward, backward]),
            list(pairwise(lengths_to_offsets(np.bincount(timesteps)).tolist())),
        )


class BiLstm(NamedTuple):
    """A dense layer, one LSTM per direction, and a linear output layer over all three.

    The first axis of the LSTM weights is the direction. The gate order is input, forget, output, candidate. A constant
    input feature provides the remaining biases.
    """

    embedding: np.ndarray
    from_input: np.ndarray
    from_state: np.ndarray
    gate_bias: np.ndarray
    read_state: np.ndarray
    read_input: np.ndarray

    @classmethod
    def initial(
        cls, input_size: int, hidden_size: int, rng: np.random.Generator
    ) -> BiLstm:
        def sample(*shape: int, scale: float = hidden_size**-0.5) -> np.ndarray:
            return rng.normal(0, scale, shape).astype(np.float32)

        bias = np.zeros((2, 1, 4 * hidden_size), np.float32)
        bias[..., hidden_size : 2 * hidden_size] = 1
        lstm_weights = (
            sample(2, hidden_size, 4 * hidden_size),
            sample(2, hidden_size, 4 * hidden_size) / 2,
        )
        return cls(
            sample(input_size, hidden_size, scale=0.03),
            *lstm_weights,
            bias,
            sample(2, hidden_size),
            sample(hidden_size),
        )

    def embed(self, inputs: np.ndarray) -> np.ndarray:
        return np.tanh(inputs @ self.embedding)

    def log_odds(self, embedded: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        layout = _PackedSequenceLayout.of(offsets)
        return self._read_out(embedded, self._recur(embedded, layout)[0], layout)

    def gradients(
        self, inputs: np.ndarray, offsets: np.ndarray, labels: np.ndarray
    ) -> BiLstm:
        """Compute the gradient of the mean cross-entropy loss by backpropagation through time."""
        layout = _PackedSequenceLayout.of(offsets)
        embedded = self.embed(inputs)
        states, cells, gates = self._recur(embedded, layout)
        probs = (1 + np.tanh(self._read_out(embedded, states, layout) / 2)) / 2
        d_logits = ((probs - labels) / len(labels)).astype(inputs.dtype)

        prev_states = np.zeros_like(states)
        prev_cells = np.zeros_like(cells)
        for (prev_start, _), (start, end) in pairwise(layout.steps):
            prev_states[:, start:end] = states[:, prev_start : prev_start + end - start]
            prev_cells[:, start:end] = cells[:, prev_start : prev_start + end - start]
        input_gate, forget_gate, output_gate, candidate = np.split(gates, 4, axis=2)
        tanh_cells = np.tanh(cells)
        d_state_d_cell = output_gate * (1 - tanh_cells**2)
        gate_pairs = (
            (input_gate, candidate),
            (forget_gate, prev_cells),
            (output_gate, tanh_cells),
        )
        d_gates = np.concatenate(
            [
                *(g * (1 - g) * x for g, x in gate_pairs),
                input_gate * (1 - candidate**2),
            ],
            2,
        )
        d_states = d_logits[layout.rows][..., None] * self.read_state[:, None]
        d_state_next, d_cell_next = (
            np.zeros_like(states[:, : layout.steps[0][1]]) for _ in range(2)
        )
        for start, end in reversed(layout.steps):
            step = slice(start, end)
            active = slice(end - start)
            d_state = d_states[:, step] + d_state_next[:, active]
            d_cell = d_cell_next[:, active] + d_state * d_state_d_cell[:, step]
            d_gates[:, step] *= np.concatenate(
                [d_cell, d_cell, d_state, d_cell], axis=2
            )
            d_state_next[:, active] = d_gates[:, step] @ self.from_state.mT
            d_cell_next[:, active] = d_cell * forget_gate[:, step]

        d_embedded = d_logits[:, None] * self.read_input
        for rows, direction_grad in zip(
            layout.rows, d_gates @ self.from_input.mT, strict=True
        ):
            d_embedded[rows] += direction_grad
        return BiLstm(
            inputs.T @ (d_embedded * (1 - embedded**2)),
            embedded[layout.rows].mT @ d_gates,
            prev_states.mT @ d_gates,
            d_gates.sum(axis=1, keepdims=True),
            (d_logits[layout.rows][..., None] * states).sum(axis=1),
            d_logits @ embedded,
        )

    def _recur(
        self, embedded: np.ndarray, layout: _PackedSequenceLayout
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        dim = embedded.shape[1]
        gates = embedded[layout.rows] @ self.from_input
        gates += self.gate_bias
        states, cells = (
            np.empty((2, len(embedded), dim), embedded.dtype) for _ in range(2)
        )
        state = cell = np.zeros_like(
            states[:, : layout.steps[0][1] if layout.steps else 0]
        )
        for start, end in layout.steps:
            gates_t = gates[:, start:end]
            gates_t += state[:, : end - start] @ self.from_state
            gates_t[..., :-dim] = (1 + np.tanh(gates_t[..., :-dim] / 2)) / 2
            gates_t[..., -dim:] = np.tanh(gates_t[..., -dim:])
            cell = (
                gates_t[..., dim : 2 * dim] * cell[:, : end - start]
                + gates_t[..., :dim] * gates_t[..., -dim:]
            )
            state = gates_t[..., 2 * dim : -dim] * np.tanh(cell)
            states[:, start:end], cells[:, start:end] = state, cell
        return states, cells, gates

    def _read_out(
        self, embedded: np.ndarray, states: np.ndarray, layout: _PackedSequenceLayout
    ) -> np.ndarray:
        logits = embedded @ self.read_input
        for rows, direction_states, weights in zip(
            layout.rows, states, self.read_state, strict=True
        ):
            logits[rows] += direction_states @ weights
        return logits
