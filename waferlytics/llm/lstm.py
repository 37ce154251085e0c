"""A NumPy bidirectional LSTM that predicts a probability for each item in a sequence.

A dense layer embeds each item, forward and backward LSTMs process the embeddings, and a logistic
output layer classifies each item from its embedding and both hidden states. Sequences are packed
into one matrix; timestep t processes item t of every sequence that is long enough, so no padding
or truncation is needed.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np

from waferlytics.session import register_pickle_by_value

register_pickle_by_value(__name__)

_DIRECTIONS = np.arange(2)[:, None]


class BiLstm:
    """Bidirectional LSTM with the forward and backward weights stacked on the first axis."""

    def __init__(self, input_size: int, width: int, rng: np.random.Generator):
        def init_weights(*shape: int, fan_in: int = width) -> np.ndarray:
            return rng.normal(0, fan_in**-0.5, shape).astype(np.float32)

        # Gate order: input, forget, output, candidate. The forget bias starts at 1 so that cells
        # retain their state early in training.
        gate_bias = np.zeros((2, 1, 4 * width), np.float32)
        gate_bias[..., width : 2 * width] = 1
        self.width = width
        self.weights = {
            "embed": init_weights(input_size, width, fan_in=input_size),
            "embed_bias": np.zeros(width, np.float32),
            "feed": init_weights(2, width, 4 * width),
            "recur": init_weights(2, width, 4 * width),
            "gate_bias": gate_bias,
            "judge": init_weights(3 * width),
            "judge_bias": np.zeros(1, np.float32),
        }

    def probabilities(
        self, chunks: Iterable[np.ndarray], lengths: Sequence[int]
    ) -> np.ndarray:
        """Return one probability per item. Chunks need not align with sequence boundaries."""
        if not sum(lengths):
            return np.zeros(0)
        embedded = np.concatenate([self._embed(chunk) for chunk in chunks])
        return self._judge(np.hstack((embedded, *self._read(embedded, lengths))))

    def gradients(
        self, vectors: np.ndarray, lengths: Sequence[int], labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute the gradients of the mean cross-entropy loss by backpropagation through time."""
        weights = self.weights
        width = self.width
        cache = []
        embedded = self._embed(vectors)
        features = np.hstack((embedded, *self._read(embedded, lengths, cache)))
        d_logits = (self._judge(features) - labels) / len(labels)
        d_embedded, *d_directions = np.split(
            np.outer(d_logits, weights["judge"]), 3, axis=1
        )
        d_outputs = np.stack(d_directions)

        d_gates = np.zeros((2, len(labels), 4 * width), embedded.dtype)
        prev_hidden_states = np.zeros_like(d_outputs)
        dh_next, dc_next = np.zeros((2, 2, len(lengths), width), embedded.dtype)
        for (
            rows,
            h_prev,
            c_prev,
            (in_gate, forget_gate, out_gate, candidate),
            tanh_c,
        ) in cache[::-1]:
            num_active = rows.shape[1]
            dh = dh_next[:, :num_active] + d_outputs[_DIRECTIONS, rows]
            dc = dc_next[:, :num_active] + dh * out_gate * (1 - tanh_c**2)
            d_step_gates = np.concatenate(
                (
                    dc * candidate * in_gate * (1 - in_gate),
                    dc * c_prev * forget_gate * (1 - forget_gate),
                    dh * tanh_c * out_gate * (1 - out_gate),
                    dc * in_gate * (1 - candidate**2),
                ),
                axis=2,
            )
            d_gates[_DIRECTIONS, rows], prev_hidden_states[_DIRECTIONS, rows] = (
                d_step_gates,
                h_prev,
            )
            dh_next[:, :num_active], dc_next[:, :num_active] = (
                d_step_gates @ weights["recur"].mT,
                dc * forget_gate,
            )
        d_pre_relu = (d_embedded + (d_gates @ weights["feed"].mT).sum(axis=0)) * (
            embedded > 0
        )
        return {
            "embed": vectors.T @ d_pre_relu,
            "embed_bias": d_pre_relu.sum(axis=0),
            "feed": embedded.T @ d_gates,
            "recur": prev_hidden_states.mT @ d_gates,
            "gate_bias": d_gates.sum(axis=1, keepdims=True),
            "judge": features.T @ d_logits,
            "judge_bias": d_logits.sum(keepdims=True),
        }

    def train(self, batches: Iterable[tuple], steps: int, learning_rate: float) -> None:
        """Train on ``(vectors, lengths, labels)`` batches using Adam with learning rate decay."""
        moment1 = {name: np.zeros_like(value) for name, value in self.weights.items()}
        moment2 = {name: np.zeros_like(value) for name, value in self.weights.items()}
        for step, batch in zip(range(1, steps + 1), batches):
            step_size = learning_rate * min(1, 2 * (1 - step / (steps + 1)))
            step_size *= (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
            for name, gradient in self.gradients(*batch).items():
                moment1[name] += 0.1 * (gradient - moment1[name])
                moment2[name] += 0.01 * (gradient**2 - moment2[name])
                self.weights[name] -= (
                    step_size * moment1[name] / (np.sqrt(moment2[name]) + 1e-8)
                )

    def _embed(self, vectors: np.ndarray) -> np.ndarray:
        return np.maximum(
            vectors @ self.weights["embed"] + self.weights["embed_bias"], 0
        )

    def _judge(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid(features @ self.weights["judge"] + self.weights["judge_bias"])

    def _read(
        self, embedded: np.ndarray, lengths: Sequence[int], cache: list | None = None
    ) -> np.ndarray:
        """Return the hidden states per direction and item.

        If ``cache`` is given, the activations needed for backpropagation are appended to it.
        """
        weights, width = self.weights, self.width
        outputs = np.zeros((2, len(embedded), width), embedded.dtype)
        h = c = np.zeros((2, len(lengths), width), embedded.dtype)
        for rows in _iter_timestep_indices(np.asarray(lengths)):
            h_prev = h[:, : rows.shape[1]]
            c_prev = c[:, : rows.shape[1]]
            gate_logits = embedded[rows] @ weights["feed"] + h_prev @ weights["recur"]
            gate_logits += weights["gate_bias"]
            in_gate, forget_gate, out_gate = np.split(
                _sigmoid(gate_logits[..., : 3 * width]), 3, axis=2
            )
            candidate = np.tanh(gate_logits[..., 3 * width :])
            c = forget_gate * c_prev + in_gate * candidate
            tanh_c = np.tanh(c)
            outputs[_DIRECTIONS, rows] = h = out_gate * tanh_c
            if cache is not None:
                gates = (in_gate, forget_gate, out_gate, candidate)
                cache.append((rows, h_prev, c_prev, gates, tanh_c))
        return outputs


def _iter_timestep_indices(lengths: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the forward and backward row indices for each timestep, longest sequences first."""
    order = np.argsort(-lengths, kind="stable")
    ends = np.cumsum(lengths)[order]
    lengths = lengths[order]
    start_rows = np.stack((ends - lengths, ends - 1))
    for step, num_active in enumerate(
        np.searchsorted(-lengths, -np.arange(lengths[0]))
    ):
        yield start_rows[:, :num_active] + [[step], [-step]]


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
