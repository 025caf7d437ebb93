"""Gated attention pooling for multiple-instance learning (Ilse, Tomczak and Welling, 2018)."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from parcelwise.llm.arrays import RaggedArray
from parcelwise.llm.training import minimize, sigmoid


class Activations(NamedTuple):
    """Forward pass outputs. ``pooled`` and ``logits`` have one row per bag; the rest have one per instance."""

    encoded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    logits: np.ndarray


class GatedAttention(NamedTuple):
    """A network that encodes a bag's instances and classifies their attention-weighted mean."""

    encoder: np.ndarray
    encoder_bias: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    relevance: np.ndarray
    classifier: np.ndarray
    classifier_bias: np.ndarray

    @classmethod
    def initial(
        cls, features: int, hidden: int = 16, attention: int = 8, seed: int = 0
    ) -> GatedAttention:
        """Initialize a network with small, seeded random weights."""
        rng = np.random.default_rng(seed)

        def init_weights(*shape: int) -> np.ndarray:
            return rng.normal(0, 0.5 / np.sqrt(shape[0]), shape)

        encoder = init_weights(features, hidden)
        content = init_weights(hidden, attention)
        gate = init_weights(hidden, attention)
        return cls(
            encoder,
            np.zeros(hidden),
            content,
            gate,
            init_weights(attention),
            np.zeros(hidden),
            np.zeros(1),
        )

    def trained(
        self, bags: RaggedArray, labels: np.ndarray, l2_penalty: float, steps: int
    ) -> GatedAttention:
        """Return a new network with all weights fitted to the bag labels."""

        def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
            loss, gradient = self.from_vector(params).loss_and_gradient(bags, labels)
            return (
                loss + l2_penalty / 2 * params @ params,
                gradient.to_vector() + l2_penalty * params,
            )

        return self.from_vector(minimize(objective, self.to_vector(), steps))

    def forward(self, bags: RaggedArray) -> Activations:
        """Run the forward pass. Every bag must have at least one instance."""
        starts, sizes = bags.offsets[:-1], bags.lengths
        encoded = np.tanh(bags.values @ self.encoder + self.encoder_bias)
        content = np.tanh(encoded @ self.content)
        gate = sigmoid(encoded @ self.gate)
        scores = (content * gate) @ self.relevance
        attention = np.exp(
            scores - np.repeat(np.maximum.reduceat(scores, starts), sizes)
        )
        attention /= np.repeat(np.add.reduceat(attention, starts), sizes)
        pooled = np.add.reduceat(attention[:, None] * encoded, starts)
        return Activations(
            encoded,
            content,
            gate,
            attention,
            pooled,
            pooled @ self.classifier + self.classifier_bias,
        )

    def loss_and_gradient(
        self, bags: RaggedArray, labels: np.ndarray
    ) -> tuple[float, GatedAttention]:
        """Compute the mean log loss and its gradient with respect to each weight."""
        encoded, content, gate, attention, pooled, logits = self.forward(bags)
        d_logits = (sigmoid(logits) - labels) / len(labels)
        weighted_grad = np.repeat(d_logits, bags.lengths) * attention
        d_scores = weighted_grad * (
            encoded @ self.classifier
            - np.repeat(pooled @ self.classifier, bags.lengths)
        )
        d_gated = np.outer(d_scores, self.relevance)
        d_content = d_gated * gate * (1 - content**2)
        d_gate = d_gated * content * gate * (1 - gate)
        d_encoded = (
            np.outer(weighted_grad, self.classifier)
            + d_content @ self.content.T
            + d_gate @ self.gate.T
        )
        d_preactivation = d_encoded * (1 - encoded**2)
        gradient = GatedAttention(
            encoder=bags.values.T @ d_preactivation,
            encoder_bias=d_preactivation.sum(axis=0),
            content=encoded.T @ d_content,
            gate=encoded.T @ d_gate,
            relevance=d_scores @ (content * gate),
            classifier=d_logits @ pooled,
            classifier_bias=d_logits.sum(keepdims=True),
        )
        return float(np.mean(np.logaddexp(0, logits) - labels * logits)), gradient

    def to_vector(self) -> np.ndarray:
        """Flatten all weights into a single vector."""
        return np.concatenate([weights.ravel() for weights in self])

    def from_vector(self, vector: np.ndarray) -> GatedAttention:
        """Build a network of the same shape from weights flattened by ``to_vector``."""
        parts = np.split(vector, np.cumsum([weights.size for weights in self]))
        return GatedAttention(
            *(part.reshape(weights.shape) for part, weights in zip(parts, self))
        )
