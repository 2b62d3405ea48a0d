"""Batched forward and backward passes for a bidirectional GRU with attention pooling.

Arrays have shape (step, direction, unit, window), so each time step takes only a few matrix
multiplications across both directions and all windows.
"""

from dataclasses import dataclass, field

import numpy as np

Weights = dict[str, np.ndarray]


def initial_weights(inputs: int, hidden_size: int, rng: np.random.Generator) -> Weights:
    """Initialise random weights, biased so a high first feature raises attention and the logit.

    Each direction stacks its update gate, reset gate and candidate weights. `heads` projects the
    hidden states of both directions: row 0 gives a word's attention score, row 1 its logit.
    """

    def scaled_normal(*shape: int) -> np.ndarray:
        return (rng.standard_normal(shape) / np.sqrt(shape[-1])).astype(np.float32)

    input_weights = scaled_normal(2, 3 * hidden_size, inputs)
    input_weights[:, :, 0] = 3 * np.abs(input_weights[:, :, 0])
    return {
        "input": input_weights,
        "recurrent": scaled_normal(2, 3 * hidden_size, hidden_size) / 2,
        "bias": np.zeros((2, 3 * hidden_size, 1), np.float32),
        "heads": np.abs(scaled_normal(2, 2 * hidden_size)),
        "offset": np.zeros(1, np.float32),
    }


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * values) + 0.5


class ForwardPass:
    """Forward pass over `inputs` of shape (step, window, feature), producing one logit per window.

    Attention is limited to steps where `mask` is true. Each window needs at least one such step.
    """

    def __init__(
        self,
        weights: Weights,
        inputs: np.ndarray,
        mask: np.ndarray,
        training: bool = False,
    ):
        self._weights, self._steps = weights, []
        n_steps, n_windows, _ = inputs.shape
        units = weights["recurrent"].shape[-1]
        inputs = inputs.transpose(0, 2, 1)
        self._inputs = np.ascontiguousarray(np.stack([inputs, inputs[::-1]], axis=1))
        self._states = np.zeros((n_steps + 1, 2, units, n_windows), inputs.dtype)
        for step in range(n_steps):
            state = self._states[step]
            x_proj = weights["input"] @ self._inputs[step]
            x_proj += weights["bias"]
            h_proj = weights["recurrent"] @ state
            gates = sigmoid(x_proj[:, :-units] + h_proj[:, :-units])
            update = gates[:, :units]
            reset = gates[:, units:]
            h_proj = h_proj[:, -units:]
            candidate = np.tanh(x_proj[:, -units:] + reset * h_proj)
            np.add(state, update * (candidate - state), out=self._states[step + 1])
            if training:
                self._steps.append((update, reset, h_proj, candidate))

        self._both = np.concatenate(
            [self._states[1:, 0], self._states[:0:-1, 1]], axis=1
        )
        scores, self._votes = (weights["heads"] @ self._both).transpose(1, 0, 2)
        scores = np.where(mask, scores, -np.inf)
        attention = np.exp(scores - scores.max(axis=0))
        self._attention = attention / attention.sum(axis=0)
        self._pooled = (self._attention * self._votes).sum(axis=0)
        self.logits = self._pooled + weights["offset"]

    def gradients(self, d_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        """Backpropagate through time and return the weight and input gradients."""
        weights = self._weights
        d_word_logits = self._attention * d_logits
        d_heads = np.stack(
            [d_word_logits * (self._votes - self._pooled), d_word_logits], axis=1
        )
        d_forward, d_backward = np.split(weights["heads"].T @ d_heads, 2, axis=1)
        d_states = np.stack([d_forward, d_backward[::-1]], axis=1)

        d_x_projs, d_h_projs, d_recurrent = [], [], 0
        for step, (update, reset, h_proj, candidate) in reversed(
            list(enumerate(self._steps))
        ):
            d_state = d_states[step] + d_recurrent
            d_candidate = d_state * update * (1 - candidate**2)
            d_update = (
                d_state * (candidate - self._states[step]) * update * (1 - update)
            )
            d_reset = d_candidate * h_proj * reset * (1 - reset)
            d_x_projs.append(np.concatenate([d_update, d_reset, d_candidate], axis=1))
            d_h_projs.append(
                np.concatenate([d_update, d_reset, d_candidate * reset], axis=1)
            )
            d_recurrent = (
                d_state * (1 - update) + weights["recurrent"].mT @ d_h_projs[-1]
            )

        d_x_projs = np.stack(d_x_projs[::-1])
        d_h_projs = np.stack(d_h_projs[::-1])
        d_inputs = weights["input"].mT @ d_x_projs
        d_weights = {
            "input": (d_x_projs @ self._inputs.mT).sum(axis=0),
            "recurrent": (d_h_projs @ self._states[:-1].mT).sum(axis=0),
            "bias": d_x_projs.sum(axis=(0, 3))[..., None],
            "heads": (d_heads @ self._both.mT).sum(axis=0),
            "offset": d_logits.sum(keepdims=True),
        }
        return d_weights, (d_inputs[:, 0] + d_inputs[::-1, 1]).mT


@dataclass
class Adam:
    """Adam optimiser with the default decay rates (Kingma and Ba, 2015)."""

    weights: Weights
    steps: int = 0
    moments: dict[str, tuple[np.ndarray, np.ndarray]] = field(default_factory=dict)

    def step(self, gradients: Weights, learning_rate: float) -> None:
        self.steps += 1
        learning_rate *= (1 - 0.999**self.steps) ** 0.5 / (1 - 0.9**self.steps)
        for name, gradient in gradients.items():
            mean, mean_sq = self.moments.get(name, (0, 0))
            mean = 0.9 * mean + 0.1 * gradient
            mean_sq = 0.999 * mean_sq + 0.001 * gradient**2
            self.moments[name] = mean, mean_sq
            self.weights[name] -= learning_rate * mean / (np.sqrt(mean_sq) + 1e-8)
