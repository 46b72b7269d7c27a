"""A small bidirectional GRU in NumPy for per-byte classification of fixed-width windows.

Gates and candidate states use the softsign activation, x / (1 + |x|), which is much cheaper than
tanh. Arrays use the axis order [step, gate, direction, window, unit], omitting unused axes.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

WINDOW_BYTES = 96

# 0xFF never occurs in valid UTF-8, so it can safely pad the last window of a text.
PADDING = 0xFF

_BYTES, _GATES, _DIRECTIONS = 256, 3, 2
_BATCH_WINDOWS = 48
_LEARNING_RATE = 0.03
_MOMENTUM = 0.9
_VARIANCE_DECAY = 0.99


def split_into_windows(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Split texts into padded byte windows and return them with each window's source text index."""
    window_counts = [-(-len(text) // WINDOW_BYTES) for text in texts]
    padded = [
        t.ljust(n * WINDOW_BYTES, bytes([PADDING]))
        for t, n in zip(texts, window_counts)
    ]
    windows = np.frombuffer(b"".join(padded), np.uint8).reshape(-1, WINDOW_BYTES)
    return windows, np.repeat(np.arange(len(texts)), window_counts)


@dataclass(frozen=True)
class ByteGru:
    """Byte-level GRU weights. `inputs` holds the byte embeddings for each gate and direction."""

    inputs: np.ndarray
    recurrent: np.ndarray
    outputs: np.ndarray
    bias: np.ndarray

    @classmethod
    def untrained(
        cls, n_classes: int, hidden_size: int, rng: np.random.Generator
    ) -> ByteGru:
        def init_weights(scale: float, *shape: int) -> np.ndarray:
            return rng.normal(0, scale, shape).astype(np.float32)

        inputs = init_weights(0.1, _GATES, _DIRECTIONS * _BYTES, hidden_size)
        # Bias the update gate toward the previous state so that gradients flow across many steps.
        inputs[0] += 3
        # Saturate the update gate on padding so that padding never changes the hidden state.
        inputs[0, PADDING::_BYTES] = 1e30
        recurrent = init_weights(
            0.3 / hidden_size**0.5, _GATES, _DIRECTIONS, hidden_size, hidden_size
        )
        return cls(
            inputs,
            recurrent,
            init_weights(0.3, _DIRECTIONS, n_classes, hidden_size),
            init_weights(0, n_classes, 1),
        )

    @classmethod
    def fit(
        cls,
        windows: np.ndarray,
        labels: np.ndarray,
        hidden_size: int,
        steps: int,
        seed: int = 0,
    ) -> ByteGru:
        """Train with Adam on random mini-batches, using each window's label for all its bytes."""
        rng = np.random.default_rng(seed)
        model = cls.untrained(labels.max() + 1, hidden_size, rng)
        means = [np.zeros_like(weights) for weights in model.weights]
        variances = [np.zeros_like(weights) for weights in model.weights]
        for step in range(1, steps + 1):
            batch = rng.integers(len(windows), size=_BATCH_WINDOWS)
            gradients = model.gradients(windows[batch], labels[batch])
            norm = max(
                1.0, sum(float((gradient**2).sum()) for gradient in gradients) ** 0.5
            )
            bias_correction = (1 - _VARIANCE_DECAY**step) ** 0.5 / (1 - _MOMENTUM**step)
            step_size = (
                _LEARNING_RATE
                * min(1.0, 2 * (1 - step / (steps + 1)))
                * bias_correction
            )
            param_states = zip(model.weights, gradients, means, variances, strict=True)
            for weights, gradient, mean, variance in param_states:
                mean += (1 - _MOMENTUM) * (gradient / norm - mean)
                variance += (1 - _VARIANCE_DECAY) * ((gradient / norm) ** 2 - variance)
                weights -= step_size * mean / (np.sqrt(variance) + 1e-6)
        return model

    @property
    def weights(self) -> list[np.ndarray]:
        return [self.inputs, self.recurrent, self.outputs, self.bias]

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return per-byte class probabilities as [step, class, window], with zeros for padding."""
        states = np.stack([state for state, *_ in self._steps(_input_indices(windows))])
        return self._softmax(states) * _non_padding_mask(windows)

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Compute gradients of the mean per-byte cross-entropy by backpropagation through time."""
        input_ids = _input_indices(windows)
        mask = _non_padding_mask(windows)
        states, gates, candidates, candidate_proj = map(
            np.stack, zip(*self._steps(input_ids))
        )
        prev_states = np.concatenate([np.zeros_like(states[:1]), states[:-1]])

        grad_logits = self._softmax(states)
        grad_logits[:, labels, np.arange(len(labels))] -= 1
        grad_logits *= mask / mask.sum()
        grad_scores = np.stack([grad_logits, grad_logits[::-1]], axis=1)
        grad_from_outputs = grad_scores.swapaxes(2, 3) @ self.outputs

        # Precompute the state's derivatives with respect to each gate's pre-activation, so the
        # loop only has to apply the chain rule across time steps.
        update, reset = gates[:, 0], gates[:, 1]
        gate_derivs = (1 - np.abs(2 * gates - 1)) ** 2 / 2
        d_candidate = (1 - update) * (1 - np.abs(candidates)) ** 2
        d_update = (prev_states - candidates) * gate_derivs[:, 0]
        d_reset = d_candidate * candidate_proj * gate_derivs[:, 1]
        grad_input_proj = np.stack([d_update, d_reset, d_candidate], axis=1)
        grad_hidden_proj = np.stack([d_update, d_reset, d_candidate * reset], axis=1)
        recurrent_transposed = np.ascontiguousarray(self.recurrent.swapaxes(2, 3))
        grad_from_next = 0
        for step in reversed(range(len(input_ids))):
            grad_state = grad_from_outputs[step] + grad_from_next
            grad_input_proj[step] *= grad_state
            grad_hidden_proj[step] *= grad_state
            grad_from_next = grad_state * update[step] + (
                grad_hidden_proj[step] @ recurrent_transposed
            ).sum(0)

        grad_inputs = np.zeros_like(self.inputs)
        for gate, unit in np.ndindex(_GATES, grad_inputs.shape[2]):
            unit_grads = grad_input_proj[:, gate, :, :, unit].ravel()
            grad_inputs[gate, :, unit] = np.bincount(
                input_ids.ravel(), unit_grads, grad_inputs.shape[1]
            )
        grad_recurrent = (prev_states.swapaxes(2, 3)[:, None] @ grad_hidden_proj).sum(0)
        return [
            grad_inputs,
            grad_recurrent,
            (grad_scores @ states).sum(0),
            grad_logits.sum((0, 2))[:, None],
        ]

    def _steps(self, input_ids: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield each step's state, gates, candidate and pre-reset recurrent projection."""
        state = np.zeros(
            (*input_ids.shape[1:], self.inputs.shape[2]), self.inputs.dtype
        )
        for step_ids in input_ids:
            input_proj = self.inputs.take(step_ids, axis=1)
            hidden_proj = state @ self.recurrent
            gates, candidate = input_proj[:2], input_proj[2]
            gates += hidden_proj[:2]
            _softsign(gates)
            gates *= 0.5
            gates += 0.5
            candidate += gates[1] * hidden_proj[2]
            _softsign(candidate)
            state = state - candidate
            state *= gates[0]
            state += candidate
            yield state, gates, candidate, hidden_proj[2]

    def _softmax(self, states: np.ndarray) -> np.ndarray:
        scores = self.outputs @ states.swapaxes(2, 3)
        logits = scores[:, 0] + scores[::-1, 1] + self.bias
        exp_logits = np.exp(logits - logits.max(1, keepdims=True))
        return exp_logits / exp_logits.sum(1, keepdims=True)


def _input_indices(windows: np.ndarray) -> np.ndarray:
    """Return the embedding indices into `inputs` for both directions at each time step."""
    forward_ids = windows.T.astype(np.intp)
    return np.ascontiguousarray(
        np.stack([forward_ids, forward_ids[::-1] + _BYTES], axis=1)
    )


def _non_padding_mask(windows: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(windows.T != PADDING)[:, None]


def _softsign(values: np.ndarray) -> None:
    scale = np.abs(values)
    scale += 1
    values /= scale
