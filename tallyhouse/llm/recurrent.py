"""NumPy implementation of a bidirectional GRU with attention pooling, including backpropagation and an optimiser.

A network is a dict of parameter arrays. Inputs have shape (steps, features, windows). With the batch axis (windows)
last, each gate is a contiguous block and each time step is two matrix multiplications over thousands of windows.
"""

import numpy as np

Network = dict[str, np.ndarray]
_DIRECTIONS = {"forward": slice(None), "backward": slice(None, None, -1)}


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def init_network(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Network:
    """Initialise random weights for ``hidden_size`` units per direction. Gate order is update, reset, candidate."""
    shapes = {
        "attention": (hidden_size, 2 * hidden_size),
        "query": (1, hidden_size),
        "output": (1, 2 * hidden_size),
        "output_bias": (1, 1),
    }
    for direction in _DIRECTIONS:
        for name, width in (("input", input_size), ("state", hidden_size), ("bias", 1)):
            shapes[f"{direction}_{name}"] = (3 * hidden_size, width)
    return {
        name: (
            np.zeros(shape)
            if name.endswith("bias")
            else rng.normal(0, shape[1] ** -0.5, shape)
        )
        for name, shape in shapes.items()
    }


def _run_gru_direction(
    network: Network,
    direction: str,
    inputs: np.ndarray,
    states: np.ndarray,
    cache: list | None,
) -> None:
    """Run one GRU direction, filling ``states`` in place. Save activations for backpropagation in ``cache``, if given."""
    state = np.zeros_like(states[0])
    hidden_size = len(state)
    for step, features in enumerate(inputs):
        input_proj = (
            network[f"{direction}_input"] @ features + network[f"{direction}_bias"]
        )
        state_proj = network[f"{direction}_state"] @ state
        gates = sigmoid(input_proj[:-hidden_size] + state_proj[:-hidden_size])
        update = gates[:hidden_size]
        reset = gates[hidden_size:]
        candidate = np.tanh(
            input_proj[-hidden_size:] + reset * state_proj[-hidden_size:]
        )
        if cache is not None:
            cache.append((state, update, reset, candidate, state_proj[-hidden_size:]))
        state = states[step] = state + update * (candidate - state)


def _forward_pass(
    network: Network, inputs: np.ndarray, caches: dict[str, list]
) -> tuple[np.ndarray, ...]:
    """Return the hidden states of both directions, the attention keys and weights, the pooled state, and the logits."""
    n_steps, _, n_windows = inputs.shape
    states = np.empty((n_steps, network["output"].shape[1], n_windows), inputs.dtype)
    for (direction, order), direction_states in zip(
        _DIRECTIONS.items(), np.split(states, 2, axis=1)
    ):
        _run_gru_direction(
            network,
            direction,
            inputs[order],
            direction_states[order],
            caches.get(direction),
        )
    keys = np.tanh(network["attention"] @ states)
    attention_scores = network["query"] @ keys
    attention_weights = np.exp(attention_scores - attention_scores.max(axis=0))
    attention_weights /= attention_weights.sum(axis=0)
    pooled = np.einsum("sw,sfw->fw", attention_weights[:, 0], states)
    return (
        states,
        keys,
        attention_weights,
        pooled,
        (network["output"] @ pooled + network["output_bias"])[0],
    )


def logits(network: Network, inputs: np.ndarray) -> np.ndarray:
    """Return the log odds of label 1 for each window."""
    return _forward_pass(network, inputs, {})[-1]


def gradients(
    network: Network, inputs: np.ndarray, labels: np.ndarray, sample_weights: np.ndarray
) -> tuple[Network, np.ndarray]:
    """Return the gradients of the weighted sum of log losses with respect to the network parameters and the inputs."""
    caches = {direction: [] for direction in _DIRECTIONS}
    states, keys, attention_weights, pooled, log_odds = _forward_pass(
        network, inputs, caches
    )
    grad_logits = (sample_weights * (sigmoid(log_odds) - labels))[None]
    grad_pooled = network["output"].T @ grad_logits
    grad_scores = attention_weights * ((states - pooled) * grad_pooled).sum(
        axis=1, keepdims=True
    )
    grad_keys = (network["query"].T @ grad_scores) * (1 - keys**2)
    grad_states = attention_weights * grad_pooled + network["attention"].T @ grad_keys
    grads = {
        "output_bias": grad_logits.sum(keepdims=True),
        "output": grad_logits @ pooled.T,
        "query": _weight_gradient(grad_scores, keys),
        "attention": _weight_gradient(grad_keys, states),
    }
    grad_inputs = np.zeros(inputs.shape, inputs.dtype)
    for (direction, order), grad_direction_states in zip(
        _DIRECTIONS.items(), np.split(grad_states, 2, axis=1)
    ):
        grad_input_proj, grad_state_proj = _backprop_through_time(
            network[f"{direction}_state"],
            caches[direction],
            grad_direction_states[order],
        )
        grads[f"{direction}_bias"] = grad_input_proj.sum(axis=(0, 2))[:, None]
        grads[f"{direction}_input"] = _weight_gradient(grad_input_proj, inputs[order])
        grads[f"{direction}_state"] = _weight_gradient(
            grad_state_proj, np.stack([step[0] for step in caches[direction]])
        )
        grad_inputs[order] += network[f"{direction}_input"].T @ grad_input_proj
    return grads, grad_inputs


def _weight_gradient(grad_outputs: np.ndarray, inputs: np.ndarray) -> np.ndarray:
    return np.tensordot(grad_outputs, inputs, axes=([0, 2], [0, 2]))


def _backprop_through_time(
    state_weights: np.ndarray, cache: list, grad_states: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradients with respect to the input and previous-state projections at each time step."""
    grad_input_proj = []
    grad_state_proj = []
    grad_from_next = 0
    for (prev_state, update, reset, candidate, state_proj), grad_output in zip(
        reversed(cache), grad_states[::-1]
    ):
        grad_state = grad_output + grad_from_next
        grad_update = grad_state * (candidate - prev_state) * update * (1 - update)
        grad_candidate = grad_state * update * (1 - candidate**2)
        grad_reset = grad_candidate * state_proj * reset * (1 - reset)
        grad_input_proj.append(
            np.concatenate([grad_update, grad_reset, grad_candidate])
        )
        grad_state_proj.append(
            np.concatenate([grad_update, grad_reset, grad_candidate * reset])
        )
        grad_from_next = (
            grad_state * (1 - update) + state_weights.T @ grad_state_proj[-1]
        )
    return np.stack(grad_input_proj[::-1]), np.stack(grad_state_proj[::-1])


class Adam:
    """Adam (Kingma and Ba, 2015), with one step size per parameter array so that rarely used rows get small updates."""

    def __init__(self, network: Network):
        self._network, self._steps = network, 0
        self._means = dict.fromkeys(network, 0.0)
        self._squares = dict.fromkeys(network, 0.0)

    def step(self, grads: Network, learning_rate: float) -> None:
        """Apply one optimisation step, updating the network's weights in place."""
        self._steps += 1
        for name, gradient in grads.items():
            self._means[name] = 0.9 * self._means[name] + 0.1 * gradient
            self._squares[name] = 0.999 * self._squares[name] + 0.001 * float(
                np.mean(gradient**2)
            )
            scale = (self._squares[name] / (1 - 0.999**self._steps)) ** 0.5 + 1e-8
            self._network[name] -= (
                learning_rate / (1 - 0.9**self._steps) / scale * self._means[name]
            )
