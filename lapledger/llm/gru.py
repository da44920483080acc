"""NumPy implementation of a bidirectional GRU with attention pooling, including backpropagation.

Inputs have shape (sequence length, features, batch size), which keeps every gate contiguous in memory. The
two directions run as one batch, with the backward direction reading the time steps in reverse.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from lapledger.llm.boosting import sigmoid

Weights = dict[str, np.ndarray]


def init_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    """Initialize the weights. Rows of ``input``, ``state`` and ``gate_bias`` are ordered reset, update, candidate."""
    weights = {
        "input": rng.normal(0, input_size**-0.5, (2, 3 * hidden_size, input_size)),
        "state": rng.normal(
            0, 0.5 * hidden_size**-0.5, (2, 3 * hidden_size, hidden_size)
        ),
        "gate_bias": np.zeros((2, 3 * hidden_size, 1)),
        "attention": np.zeros(2 * hidden_size),
        "output": rng.normal(0, 0.01, 2 * hidden_size),
        "bias": np.zeros(1),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


def _get_bidirectional_inputs(inputs: np.ndarray, step: int) -> np.ndarray:
    return inputs[[step, -1 - step]]


class ForwardPass:
    """One forward pass. ``logits`` has one value per sequence; steps where ``mask`` is false get zero attention."""

    def __init__(
        self,
        weights: Weights,
        inputs: np.ndarray,
        mask: np.ndarray,
        for_training: bool = False,
    ) -> None:
        self._weights = weights
        self._inputs = inputs
        self._tape = []
        seq_len, _, batch_size = inputs.shape
        hidden_size = weights["state"].shape[2]
        state = np.zeros((2, hidden_size, batch_size), inputs.dtype)
        self._states = np.empty((seq_len, 2 * hidden_size, batch_size), inputs.dtype)
        for step in range(seq_len):
            input_proj = (
                weights["input"] @ _get_bidirectional_inputs(inputs, step)
                + weights["gate_bias"]
            )
            state_proj = weights["state"] @ state
            gates = sigmoid(
                input_proj[:, : 2 * hidden_size] + state_proj[:, : 2 * hidden_size]
            )
            reset = gates[:, :hidden_size]
            update = gates[:, hidden_size:]
            recurrent_term = state_proj[:, 2 * hidden_size :]
            candidate = np.tanh(
                input_proj[:, 2 * hidden_size :] + reset * recurrent_term
            )
            if for_training:
                self._tape.append((state, reset, update, recurrent_term, candidate))
            state = candidate + update * (state - candidate)
            self._states[step, :hidden_size], self._states[-1 - step, hidden_size:] = (
                state
            )

        attn_scores = np.where(mask, weights["attention"] @ self._states, -np.inf)
        self._attention = np.exp(attn_scores - attn_scores.max(axis=0))
        self._attention /= self._attention.sum(axis=0)
        self._pooled = np.einsum("tb,thb->hb", self._attention, self._states)
        self.logits = weights["output"] @ self._pooled + weights["bias"]

    def gradients(self, d_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        """Backpropagate through time and return the loss gradients with respect to the weights and the inputs."""
        weights = self._weights
        hidden_size = self._weights["state"].shape[2]
        grads = {name: np.zeros_like(values) for name, values in weights.items()}
        grads["bias"] += d_logits.sum()
        grads["output"] += self._pooled @ d_logits
        d_pooled = weights["output"][:, None] * d_logits
        d_attn_scores = self._attention * np.einsum(
            "hb,thb->tb", d_pooled, self._states - self._pooled
        )
        grads["attention"] += np.einsum("tb,thb->h", d_attn_scores, self._states)
        d_states = (
            self._attention[:, None] * d_pooled
            + d_attn_scores[:, None] * weights["attention"][:, None]
        )

        d_inputs, d_state = np.zeros_like(self._inputs), 0
        for step, (prev_state, reset, update, recurrent_term, candidate) in reversed(
            list(enumerate(self._tape))
        ):
            d_state = d_state + np.stack(
                [d_states[step, :hidden_size], d_states[-1 - step, hidden_size:]]
            )
            d_candidate = d_state * (1 - update) * (1 - candidate**2)
            d_reset = d_candidate * recurrent_term * reset * (1 - reset)
            d_update = d_state * (prev_state - candidate) * update * (1 - update)
            d_input_proj = np.concatenate([d_reset, d_update, d_candidate], axis=1)
            d_state_proj = np.concatenate(
                [d_reset, d_update, d_candidate * reset], axis=1
            )
            grads["input"] += (
                d_input_proj @ _get_bidirectional_inputs(self._inputs, step).mT
            )
            grads["state"] += d_state_proj @ prev_state.mT
            grads["gate_bias"] += d_input_proj.sum(axis=2, keepdims=True)
            d_forward, d_backward = weights["input"].mT @ d_input_proj
            d_inputs[step] += d_forward
            d_inputs[-1 - step] += d_backward
            d_state = d_state * update + weights["state"].mT @ d_state_proj
        return grads, d_inputs


@dataclass
class Adam:
    """Adam optimizer (Kingma and Ba, 2015) that updates a single parameter array in place."""

    values: np.ndarray
    mean: np.ndarray | float = 0.0
    square: np.ndarray | float = 0.0
    steps: int = 0

    def step(self, gradient: np.ndarray, learning_rate: float) -> None:
        self.steps += 1
        self.mean = 0.9 * self.mean + 0.1 * gradient
        self.square = 0.99 * self.square + 0.01 * gradient**2
        scale = np.sqrt(self.square / (1 - 0.99**self.steps)) + 1e-6
        self.values -= learning_rate * self.mean / (1 - 0.9**self.steps) / scale
