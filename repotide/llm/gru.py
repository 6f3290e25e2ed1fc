"""Forward and backward passes of a bidirectional GRU with attention pooling that outputs one logit per window.

Inputs have shape ``(steps, features, windows)``. The window axis is last so that each gate is a contiguous NumPy block.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

Weights = dict[str, np.ndarray]

_DIRECTIONS = {"forward": slice(None), "backward": slice(None, None, -1)}


def init_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    """Initialise weights to small random values and biases to zero."""
    shapes = {
        "attention": (hidden_size, 2 * hidden_size),
        "query": (hidden_size,),
        "output": (2 * hidden_size,),
    }
    bias_shapes = {"attention_bias": (hidden_size, 1), "output_bias": (1,)}
    for direction in _DIRECTIONS:
        shapes |= {
            f"{direction}_input": (3 * hidden_size, input_size),
            f"{direction}_state": (3 * hidden_size, hidden_size),
        }
        bias_shapes[f"{direction}_bias"] = (3 * hidden_size, 1)
    weights = {
        name: rng.standard_normal(shape, np.float32) / shape[-1] ** 0.5
        for name, shape in shapes.items()
    }
    return weights | {
        name: np.zeros(shape, np.float32) for name, shape in bias_shapes.items()
    }


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 * np.tanh(0.5 * values) + 0.5


def compute_logits(
    weights: Weights, inputs: np.ndarray, attention_mask: np.ndarray
) -> np.ndarray:
    """Return one logit per window. ``attention_mask`` is true for words and false for padding."""
    states = [
        _gru_forward(weights, direction, inputs[order])[order]
        for direction, order in _DIRECTIONS.items()
    ]
    return _attention_pool(weights, np.concatenate(states, axis=1), attention_mask)[0]


def compute_gradients(
    weights: Weights,
    inputs: np.ndarray,
    attention_mask: np.ndarray,
    labels: np.ndarray,
    noise: float,
) -> tuple[Weights, np.ndarray]:
    """Return the gradients of the mean log loss with respect to the weights and inputs.

    The loss assumes a window is labelled 1 with probability ``noise`` regardless of its content, so that the model does
    not memorise noisy labels.
    """
    caches = {direction: [] for direction in _DIRECTIONS}
    directional_states = [
        _gru_forward(weights, direction, inputs[order], caches[direction].append)[order]
        for direction, order in _DIRECTIONS.items()
    ]
    states = np.concatenate(directional_states, axis=1)
    logits, keys, attention, step_logits = _attention_pool(
        weights, states, attention_mask
    )

    probs = sigmoid(logits)
    posterior = (1 - noise) * probs / (noise + (1 - noise) * probs)
    grad_logits = np.where(labels, posterior * (probs - 1), probs) / len(labels)
    grad_step_logits = attention * grad_logits
    grad_scores = grad_step_logits * (
        step_logits - (attention * step_logits).sum(axis=0)
    )
    grad_keys = grad_scores[:, None] * weights["query"][:, None] * (1 - keys**2)
    grad_states = (
        grad_step_logits[:, None] * weights["output"][:, None]
        + weights["attention"].T @ grad_keys
    )
    gradients = {
        "output": np.einsum("tb,thb->h", grad_step_logits, states),
        "output_bias": grad_logits.sum(keepdims=True),
        "query": np.einsum("tb,thb->h", grad_scores, keys),
        "attention": _outer_sum(grad_keys, states),
        "attention_bias": grad_keys.sum(axis=(0, 2))[:, None],
    }
    grad_inputs = np.zeros(inputs.shape, inputs.dtype)
    for (direction, order), grad_hidden in zip(
        _DIRECTIONS.items(), np.split(grad_states, 2, axis=1)
    ):
        grad_gates, gradients[f"{direction}_state"] = _gru_backward(
            weights[f"{direction}_state"], caches[direction], grad_hidden[order]
        )
        gradients[f"{direction}_input"] = _outer_sum(grad_gates, inputs[order])
        gradients[f"{direction}_bias"] = grad_gates.sum(axis=(0, 2))[:, None]
        grad_inputs += (weights[f"{direction}_input"].T @ grad_gates)[order]
    return gradients, grad_inputs


class Adam:
    """Adam optimiser (Kingma and Ba, 2015). Updates weights in place."""

    def __init__(self, weights: Weights):
        self._weights = weights
        self._means = {name: np.zeros_like(value) for name, value in weights.items()}
        self._squares = {name: np.zeros_like(value) for name, value in weights.items()}
        self._steps = 0

    def step(self, gradients: Weights, learning_rate: float) -> None:
        """Apply one optimisation step using the given gradients."""
        self._steps += 1
        learning_rate *= (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for name, gradient in gradients.items():
            self._means[name] += 0.1 * (gradient - self._means[name])
            self._squares[name] += 0.01 * (gradient**2 - self._squares[name])
            self._weights[name] -= (
                learning_rate
                * self._means[name]
                / (np.sqrt(self._squares[name]) + 1e-8)
            )


def _gru_forward(
    weights: Weights,
    direction: str,
    inputs: np.ndarray,
    save_activations: Callable[[tuple], None] | None = None,
) -> np.ndarray:
    """Return each step's hidden state, passing the values :func:`_gru_backward` needs to ``save_activations``."""
    input_weights, recurrent_weights, bias = (
        weights[f"{direction}_{part}"] for part in ("input", "state", "bias")
    )
    hidden_size = recurrent_weights.shape[1]
    states = np.zeros((len(inputs) + 1, hidden_size, inputs.shape[2]), inputs.dtype)
    for step, features in enumerate(inputs):
        state = states[step]
        input_proj = input_weights @ features + bias
        state_proj = recurrent_weights @ state
        gates = sigmoid(input_proj[: 2 * hidden_size] + state_proj[: 2 * hidden_size])
        update = gates[:hidden_size]
        reset = gates[hidden_size:]
        recurrent_term = state_proj[2 * hidden_size :]
        candidate = np.tanh(input_proj[2 * hidden_size :] + reset * recurrent_term)
        states[step + 1] = state + update * (candidate - state)
        if save_activations:
            save_activations((state, update, reset, recurrent_term, candidate))
    return states[1:]


def _gru_backward(
    recurrent_weights: np.ndarray, cache: list[tuple], grad_states: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Backpropagate through time, returning gradients for each step's gate inputs and for the recurrent weights."""
    grad_input_proj = []
    grad_weights = np.zeros_like(recurrent_weights)
    grad_next = 0
    for (state, update, reset, recurrent_term, candidate), grad_output in zip(
        reversed(cache), grad_states[::-1]
    ):
        grad_hidden = grad_output + grad_next
        grad_candidate = grad_hidden * update * (1 - candidate**2)
        grad_gates = grad_hidden * (candidate - state) * update * (
            1 - update
        ), grad_candidate * recurrent_term * reset * (1 - reset)
        grad_state_proj = np.concatenate((*grad_gates, grad_candidate * reset))
        grad_input_proj.append(np.concatenate((*grad_gates, grad_candidate)))
        grad_weights += grad_state_proj @ state.T
        grad_next = grad_hidden * (1 - update) + recurrent_weights.T @ grad_state_proj
    return np.stack(grad_input_proj[::-1]), grad_weights


def _attention_pool(
    weights: Weights, states: np.ndarray, attention_mask: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the pooled logits, attention keys, attention weights and per-step logits."""
    keys = np.tanh(weights["attention"] @ states + weights["attention_bias"])
    scores = np.where(attention_mask, weights["query"] @ keys, -1e9)
    attention = np.exp(scores - scores.max(axis=0))
    attention /= attention.sum(axis=0)
    step_logits = weights["output"] @ states
    return (
        (attention * step_logits).sum(axis=0) + weights["output_bias"],
        keys,
        attention,
        step_logits,
    )


def _outer_sum(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.tensordot(left, right, axes=((0, 2), (0, 2)))
