"""A small bidirectional LSTM in NumPy that outputs one logit per sequence element.

Sequences are concatenated into one matrix and processed as a batch, without padding or truncation.
"""

import numpy as np

from tallyboard.llm.ragged import iter_timesteps


class BidirectionalLstm:
    """A tanh embedding layer, forward and backward LSTMs, and an output layer over all three.

    Each LSTM weight matrix maps [input, previous hidden state, bias] to the input, forget and
    output gates and the candidate cell state, in that order.
    """

    def __init__(
        self, features: int, size: int, rng: np.random.Generator, dtype=np.float32
    ):
        def init_weights(fan_in: int, fan_out: int) -> np.ndarray:
            return (rng.normal(size=(fan_in, fan_out)) / np.sqrt(fan_in)).astype(dtype)

        self.size = size
        self.weights = [
            init_weights(features + 1, size),
            init_weights(2 * size + 1, 4 * size),
            init_weights(2 * size + 1, 4 * size),
            init_weights(3 * size + 1, 1),
        ]
        for lstm_weights in self.weights[1:3]:
            lstm_weights[-1, size : 2 * size] = 1

    def logits(self, inputs: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return self._forward(inputs, offsets, None, None)[1]

    def gradients(
        self, inputs: np.ndarray, offsets: np.ndarray, labels: np.ndarray
    ) -> list[np.ndarray]:
        """Backpropagate the summed cross-entropy loss and return a gradient per weight matrix."""
        tapes = [], []
        context, logits = self._forward(inputs, offsets, *tapes)
        d_logits = (_sigmoid(logits) - labels)[:, None]
        d_embedded, *d_outputs = np.hsplit(d_logits @ self.weights[3][:-1].T, 3)
        lstm_grads = [
            self._unwind(lstm_weights, tape, d_output, d_embedded)
            for lstm_weights, tape, d_output in zip(self.weights[1:3], tapes, d_outputs)
        ]
        embedding_grad = _concat_with_bias(inputs).T @ (
            d_embedded * (1 - context[:, : self.size] ** 2)
        )
        return [embedding_grad, *lstm_grads, context.T @ d_logits]

    def _forward(self, inputs, offsets, forward_tape, backward_tape):
        w_embedding, w_forward, w_backward, w_output = self.weights
        embedded = np.tanh(inputs @ w_embedding[:-1] + w_embedding[-1])
        context = _concat_with_bias(
            embedded,
            self._read(w_forward, embedded, iter_timesteps(offsets), forward_tape),
            self._read(
                w_backward,
                embedded,
                iter_timesteps(offsets, backwards=True),
                backward_tape,
            ),
        )
        return context, (context @ w_output)[:, 0]

    def _read(
        self, weights: np.ndarray, inputs: np.ndarray, timesteps, tape: list | None
    ) -> np.ndarray:
        """Run one LSTM direction, recording activations for `_unwind` on `tape` if provided."""
        size, outputs = self.size, np.zeros_like(inputs)
        hidden = cell = np.zeros_like(inputs)
        for rows in timesteps:
            concat = _concat_with_bias(inputs[rows], hidden[: len(rows)])
            prev_cell = cell[: len(rows)]
            preact = concat @ weights
            gates = _sigmoid(preact[:, :-size])
            candidate = np.tanh(preact[:, -size:])
            cell = gates[:, :size] * candidate + gates[:, size:-size] * prev_cell
            tanh_cell = np.tanh(cell)
            outputs[rows] = hidden = gates[:, -size:] * tanh_cell
            if tape is not None:
                tape.append((rows, concat, gates, candidate, prev_cell, tanh_cell))
        return outputs

    def _unwind(
        self,
        weights: np.ndarray,
        tape: list,
        d_outputs: np.ndarray,
        d_inputs: np.ndarray,
    ) -> np.ndarray:
        """Backpropagate through time for one LSTM direction and return its weight gradient.

        The input gradient is accumulated into `d_inputs` in place.
        """
        size = self.size
        d_weights = np.zeros_like(weights)
        d_hidden_next, d_cell_next = np.zeros((2, *d_outputs.shape), weights.dtype)
        for rows, concat, gates, candidate, prev_cell, tanh_cell in reversed(tape):
            d_hidden = d_outputs[rows] + d_hidden_next[: len(rows)]
            d_cell = (
                d_hidden * gates[:, -size:] * (1 - tanh_cell**2)
                + d_cell_next[: len(rows)]
            )
            d_gates = np.hstack(
                [d_cell * candidate, d_cell * prev_cell, d_hidden * tanh_cell]
            )
            d_candidate = d_cell * gates[:, :size] * (1 - candidate**2)
            d_preact = np.hstack([d_gates * gates * (1 - gates), d_candidate])
            d_weights += concat.T @ d_preact
            d_concat = d_preact @ weights.T
            d_inputs[rows] += d_concat[:, :size]
            d_hidden_next[: len(rows)] = d_concat[:, size:-1]
            d_cell_next[: len(rows)] = d_cell * gates[:, size:-size]
        return d_weights


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def _concat_with_bias(*matrices: np.ndarray) -> np.ndarray:
    return np.concatenate(
        [*matrices, np.ones((len(matrices[0]), 1), matrices[0].dtype)], axis=1
    )
