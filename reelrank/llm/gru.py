"""A bidirectional gated recurrent unit (GRU) network for per-byte labelling (Cho et al., 2014).

Input symbols have shape ``(time, batch)``. Each step is vectorised over both directions and the
whole batch, and each gate's values are contiguous in memory.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

PADDING = 256

_SYMBOLS = PADDING + 1
_UPDATE, _RESET, _CANDIDATE = range(3)
_CLOSED_GATE_LOGIT = -1e4

# Typical decay rates for Adam's first and second moment estimates (beta1 and beta2).
_MOMENTUM, _SQUARES = 0.9, 0.99
_GRADIENT_CLIP = 1.0


class Network(NamedTuple):
    """The weights of a bidirectional GRU classifier.

    Attributes:
        inputs: ``(gate, direction and symbol, hidden)``; each symbol's embedding for each gate.
        recurrent: ``(gate, direction, hidden, hidden)``.
        outputs: ``(direction, class, hidden)``.
        bias: ``(class, 1)``.
    """

    inputs: np.ndarray
    recurrent: np.ndarray
    outputs: np.ndarray
    bias: np.ndarray

    @classmethod
    def untrained(cls, hidden: int, classes: int, rng: np.random.Generator) -> Network:
        def init(scale: float, *shape: int) -> np.ndarray:
            return rng.normal(0, scale, shape).astype(np.float32)

        inputs = init(0.1, 3, 2 * _SYMBOLS, hidden)
        inputs[_UPDATE] -= 0.5
        # Padding closes the update gate, so it leaves the state unchanged and gets no gradient.
        inputs[_UPDATE, PADDING::_SYMBOLS] = _CLOSED_GATE_LOGIT
        recurrent = init(0.5 / hidden**0.5, 3, 2, hidden, hidden)
        return cls(
            inputs,
            recurrent,
            init(hidden**-0.5, 2, classes, hidden),
            init(0, classes, 1),
        )

    def probabilities(self, symbols: np.ndarray) -> np.ndarray:
        """Return the class probabilities at each position, with shape ``(time, class, batch)``."""
        return self._classify(self._run(_bidirectional_indices(symbols)))

    def gradients(
        self, symbols: np.ndarray, labels: np.ndarray
    ) -> tuple[float, Network]:
        """Compute the mean cross-entropy loss and its gradients by backpropagation through time.

        Each sequence's label applies to all of its non-padding positions.
        """
        indices = _bidirectional_indices(symbols)
        cache = []
        states = self._run(indices, cache)
        d_logits = self._classify(states)
        weights = ((symbols != PADDING) / np.count_nonzero(symbols != PADDING)).astype(
            d_logits.dtype
        )
        batch_idx = np.arange(len(labels))
        loss = -np.sum(weights * np.log(d_logits[:, labels, batch_idx] + 1e-30))
        d_logits[:, labels, batch_idx] -= 1
        d_logits *= weights[:, None]

        d_direction_logits = np.stack([d_logits, d_logits[::-1]], axis=1)
        d_states = d_direction_logits.mT @ self.outputs
        d_x = np.empty((3, *states.shape), states.dtype)
        d_recurrent = np.zeros_like(self.recurrent)
        d_next = 0
        for step in reversed(range(len(indices))):
            prev_state, update, reset, candidate, hidden_proj = cache[step]
            d_hidden = d_next + d_states[step]
            d_gates = d_x[:, step]
            d_gates[_CANDIDATE] = d_hidden * update * (1 - candidate * candidate)
            d_gates[_UPDATE] = (
                d_hidden * (candidate - prev_state) * 2 * update * (1 - update)
            )
            d_gates[_RESET] = (
                d_gates[_CANDIDATE] * hidden_proj * 2 * reset * (1 - reset)
            )
            d_hidden_proj = d_gates.copy()
            d_hidden_proj[_CANDIDATE] *= reset
            d_recurrent += prev_state.mT @ d_hidden_proj
            d_next = d_hidden * (1 - update) + (d_hidden_proj @ self.recurrent.mT).sum(
                axis=0
            )

        order = np.argsort(indices, axis=None)
        used_rows, starts = np.unique(indices.ravel()[order], return_index=True)
        d_in = np.zeros_like(self.inputs)
        d_in[:, used_rows] = np.add.reduceat(
            d_x.reshape(3, indices.size, -1)[:, order], starts, 1
        )
        d_out = (d_direction_logits @ states).sum(axis=0)
        return float(loss), Network(
            d_in, d_recurrent, d_out, d_logits.sum(axis=(0, 2))[:, None]
        )

    def _run(self, indices: np.ndarray, cache: list | None = None) -> np.ndarray:
        """Run the forward pass and return hidden states ``(step, direction, batch, hidden)``.

        If ``cache`` is given, each step's activations are appended to it for backpropagation.
        """
        states = np.empty((*indices.shape, self.inputs.shape[-1]), self.inputs.dtype)
        prev_state = np.zeros_like(states[0])
        for step_indices, state in zip(indices, states):
            gates = self.inputs.take(step_indices, axis=1)
            hidden_proj = prev_state @ self.recurrent
            # Compute the sigmoid via tanh, which takes a single fast pass.
            sigmoid_gates = gates[:_CANDIDATE]
            sigmoid_gates += hidden_proj[:_CANDIDATE]
            np.tanh(sigmoid_gates, out=sigmoid_gates)
            sigmoid_gates += 1
            sigmoid_gates *= 0.5
            update, reset, candidate = gates
            candidate += np.multiply(reset, hidden_proj[_CANDIDATE], out=state)
            np.tanh(candidate, out=candidate)
            np.subtract(candidate, prev_state, out=state)
            state *= update
            state += prev_state
            if cache is not None:
                cache.append(
                    (prev_state, update, reset, candidate, hidden_proj[_CANDIDATE])
                )
            prev_state = state
        return states

    def _classify(self, states: np.ndarray) -> np.ndarray:
        direction_logits = self.outputs @ states.mT
        scores = direction_logits[:, 0] + direction_logits[::-1, 1] + self.bias
        scores -= scores.max(axis=1, keepdims=True)
        np.exp(scores, out=scores)
        scores /= scores.sum(axis=1, keepdims=True)
        return scores


def train(
    network: Network,
    next_batch: Callable[[], tuple[np.ndarray, np.ndarray]],
    steps: int,
    learning_rate: float,
) -> None:
    """Train the network in place using Adam with gradient clipping and learning rate decay."""
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    for step in range(1, steps + 1):
        _, gradients = network.gradients(*next_batch())
        norm = sum(float(np.vdot(gradient, gradient)) for gradient in gradients) ** 0.5
        clip_scale = _GRADIENT_CLIP / max(norm, _GRADIENT_CLIP)
        bias_correction = (1 - _SQUARES**step) ** 0.5 / (1 - _MOMENTUM**step)
        step_size = (
            learning_rate * bias_correction * min(1, 2 * (1 - (step - 1) / steps))
        )
        for weights, gradient, m, v in zip(
            network, gradients, first_moments, second_moments
        ):
            m += (1 - _MOMENTUM) * (clip_scale * gradient - m)
            v += (1 - _SQUARES) * ((clip_scale * gradient) ** 2 - v)
            weights -= step_size * m / (np.sqrt(v) + 1e-8)


def _bidirectional_indices(symbols: np.ndarray) -> np.ndarray:
    """Return row indices into ``Network.inputs``, with shape ``(step, direction, batch)``."""
    symbols = symbols.astype(np.intp)
    return np.stack([symbols, symbols[::-1] + _SYMBOLS], axis=1)
