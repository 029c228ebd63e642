"""Multiple-instance learning with gated attention (Ilse, Tomczak and Welling, 2018).

Labels apply to bags, not instances. Each instance is embedded and assigned a gated attention weight, and
the bag is classified from the weighted mean of its embeddings.
"""

from typing import NamedTuple

import numpy as np

from barlake.llm.batches import concat_ranges
from barlake.llm.training import sigmoid

_EMBEDDING_SIZE = 24
_GATE_SIZE = 12
_BATCH_SIZE = 128
_LEARNING_RATE = 0.02
_WEIGHT_DECAY = 5e-4


class Bags(NamedTuple):
    """A ragged batch of bags. `instances` has one row per instance, grouped by bag; `sizes` must be positive."""

    instances: np.ndarray
    sizes: np.ndarray

    def take(self, indices: np.ndarray) -> "Bags":
        sizes = self.sizes[indices]
        return Bags(
            self.instances[
                np.repeat(self.starts()[indices], sizes) + concat_ranges(sizes)
            ],
            sizes,
        )

    def starts(self) -> np.ndarray:
        return np.cumsum(self.sizes) - self.sizes

    def spread(self, bag_values: np.ndarray) -> np.ndarray:
        return np.repeat(bag_values, self.sizes, axis=0)


class Activations(NamedTuple):
    """Forward pass outputs. `pooled` and `score` have one row per bag; the others have one row per instance."""

    embedding: np.ndarray
    signal: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    score: np.ndarray


class AttentionNetwork(NamedTuple):
    """Weights for the embedding layer, the tanh and sigmoid gating branches, the attention layer and the classifier."""

    embedding: np.ndarray
    embedding_bias: np.ndarray
    signal: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def apply(self, bags: Bags) -> Activations:
        embedding = np.tanh(bags.instances @ self.embedding + self.embedding_bias)
        signal = np.tanh(embedding @ self.signal)
        gate = sigmoid(embedding @ self.gate)
        attn_logits = (signal * gate) @ self.attention
        starts = bags.starts()
        exp_logits = np.exp(
            attn_logits - bags.spread(np.maximum.reduceat(attn_logits, starts))
        )
        attention = exp_logits / bags.spread(np.add.reduceat(exp_logits, starts))
        pooled = np.add.reduceat(attention[:, None] * embedding, starts)
        return Activations(
            embedding,
            signal,
            gate,
            attention,
            pooled,
            sigmoid(pooled @ self.output + self.output_bias),
        )

    def gradient(self, bags: Bags, labels: np.ndarray) -> "AttentionNetwork":
        """Compute the gradient of the mean cross-entropy loss with respect to each weight."""
        embedding, signal, gate, attention, pooled, score = self.apply(bags)
        grad_output = (score - labels) / len(labels)
        grad_pooled = bags.spread(np.outer(grad_output, self.output))
        grad_attn_logits = attention * np.sum(
            grad_pooled * (embedding - bags.spread(pooled)), axis=1
        )
        grad_gated = np.outer(grad_attn_logits, self.attention)
        grad_signal = grad_gated * gate * (1 - signal**2)
        grad_gate = grad_gated * signal * gate * (1 - gate)
        grad_embedding = (
            attention[:, None] * grad_pooled
            + grad_signal @ self.signal.T
            + grad_gate @ self.gate.T
        )
        grad_embedding *= 1 - embedding**2
        return AttentionNetwork(
            embedding=bags.instances.T @ grad_embedding,
            embedding_bias=grad_embedding.sum(axis=0),
            signal=embedding.T @ grad_signal,
            gate=embedding.T @ grad_gate,
            attention=(signal * gate).T @ grad_attn_logits,
            output=pooled.T @ grad_output,
            output_bias=grad_output.sum(keepdims=True),
        )


def fit_network(
    bags: Bags, labels: np.ndarray, num_steps: int, seed: int
) -> AttentionNetwork:
    """Train the network with Adam. If either class is missing, it always predicts the smoothed positive rate."""
    rng = np.random.default_rng(seed)
    num_positives = labels.sum()
    network = AttentionNetwork(
        embedding=rng.normal(0, 0.1, (bags.instances.shape[1], _EMBEDDING_SIZE)),
        embedding_bias=np.zeros(_EMBEDDING_SIZE),
        signal=rng.normal(0, 0.3, (_EMBEDDING_SIZE, _GATE_SIZE)),
        gate=rng.normal(0, 0.3, (_EMBEDDING_SIZE, _GATE_SIZE)),
        attention=rng.normal(0, 0.3, _GATE_SIZE),
        output=np.zeros(_EMBEDDING_SIZE),
        output_bias=np.log([(num_positives + 1) / (len(labels) - num_positives + 1)]),
    )
    if not 0 < num_positives < len(labels):
        return network

    moments = [np.zeros((2, *weights.shape)) for weights in network]
    for step in range(1, num_steps + 1):
        batch_indices = rng.integers(len(labels), size=_BATCH_SIZE)
        step_size = (
            _LEARNING_RATE
            * (1 - (step - 1) / num_steps)
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        for weights, grad, moment in zip(
            network,
            network.gradient(bags.take(batch_indices), labels[batch_indices]),
            moments,
        ):
            grad += _WEIGHT_DECAY * weights
            moment[0] += 0.1 * (grad - moment[0])
            moment[1] += 0.001 * (grad**2 - moment[1])
            weights -= step_size * moment[0] / (np.sqrt(moment[1]) + 1e-8)
    return network
