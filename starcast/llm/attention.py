"""A small gated-attention network for multiple instance learning (Ilse, Tomczak and Welling, ICML 2018).

    h = tanh(x W + b)                                   the encoding of each instance
    a = softmax over the bag of (tanh(h V) * sigmoid(h U)) w
    score = sigmoid((sum of a h) c + d)

Only bags are labelled. The network learns which instances determine a bag's label.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from starcast.llm.tasks import sigmoid


class _ForwardPass(NamedTuple):
    encoded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


class AttentionNetwork(NamedTuple):
    """The network parameters W, b, V, U, w, c and d, in that order."""

    encoder: np.ndarray
    encoder_bias: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    focus: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(
        cls, n_features: int, hidden_dim: int = 32, seed: int = 0
    ) -> "AttentionNetwork":
        """Return a randomly initialised network that scores every bag as 0.5."""
        rng = np.random.default_rng(seed)

        def init_weights(*shape: int) -> np.ndarray:
            return rng.normal(0, shape[0] ** -0.5, shape)

        attention = (
            init_weights(hidden_dim, hidden_dim // 2),
            init_weights(hidden_dim, hidden_dim // 2),
            init_weights(hidden_dim // 2),
        )
        return cls(
            init_weights(n_features, hidden_dim),
            np.zeros(hidden_dim),
            *attention,
            np.zeros(hidden_dim),
            np.zeros(1)
        )

    def forward(self, instances: np.ndarray, bag_sizes: Sequence[int]) -> _ForwardPass:
        """Run the forward pass on bags of the given sizes, whose instances are concatenated in order."""
        offsets = np.cumsum(bag_sizes) - bag_sizes
        encoded = np.tanh(instances @ self.encoder + self.encoder_bias)
        content = np.tanh(encoded @ self.content)
        gate = sigmoid(encoded @ self.gate)
        logits = (content * gate) @ self.focus
        attention = np.exp(
            logits - np.maximum.reduceat(logits, offsets).repeat(bag_sizes)
        )
        attention /= np.add.reduceat(attention, offsets).repeat(bag_sizes)
        pooled = np.add.reduceat(attention[:, None] * encoded, offsets)
        return _ForwardPass(
            encoded,
            content,
            gate,
            attention,
            pooled,
            sigmoid(pooled @ self.output + self.output_bias),
        )

    def gradient(
        self, bags: Sequence[np.ndarray], labels: np.ndarray
    ) -> "AttentionNetwork":
        """Compute the gradient of the mean cross-entropy loss over the bags."""
        instances = np.concatenate(bags)
        bag_sizes = [len(bag) for bag in bags]
        encoded, content, gate, attention, pooled, scores = self.forward(
            instances, bag_sizes
        )
        error = (scores - labels) / len(bags)
        weighted_error = attention * error.repeat(bag_sizes)
        d_logits = weighted_error * (
            encoded @ self.output - (pooled @ self.output).repeat(bag_sizes)
        )
        d_product = np.outer(d_logits, self.focus)
        d_content = d_product * gate * (1 - content**2)
        d_gate = d_product * content * gate * (1 - gate)
        d_encoded = (
            np.outer(weighted_error, self.output)
            + d_content @ self.content.T
            + d_gate @ self.gate.T
        )
        d_preactivation = d_encoded * (1 - encoded**2)
        return AttentionNetwork(
            encoder=instances.T @ d_preactivation,
            encoder_bias=d_preactivation.sum(axis=0),
            content=encoded.T @ d_content,
            gate=encoded.T @ d_gate,
            focus=(content * gate).T @ d_logits,
            output=pooled.T @ error,
            output_bias=error.sum(keepdims=True),
        )

    def trained(
        self,
        bags: Sequence[np.ndarray],
        labels: np.ndarray,
        n_steps: int,
        batch_size: int = 32,
        learning_rate: float = 0.01,
        weight_decay: float = 1e-4,
        seed: int = 0,
    ) -> "AttentionNetwork":
        """Return a copy trained with Adam on random mini-batches, decaying the learning rate linearly to zero."""
        network = AttentionNetwork(*(param.copy() for param in self))
        rng = np.random.default_rng(seed)
        first_moments, second_moments = (
            [np.zeros_like(param) for param in self] for _ in range(2)
        )
        for step in range(1, n_steps + 1):
            batch_indices = rng.integers(len(bags), size=batch_size)
            grads = network.gradient(
                [bags[i] for i in batch_indices], labels[batch_indices]
            )
            step_size = (
                learning_rate
                * (1 - step / n_steps)
                * np.sqrt(1 - 0.999**step)
                / (1 - 0.9**step)
            )
            for param, grad, first_moment, second_moment in zip(
                network, grads, first_moments, second_moments
            ):
                grad = grad + weight_decay * param
                first_moment += 0.1 * (grad - first_moment)
                second_moment += 0.001 * (grad**2 - second_moment)
                param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
        return network
