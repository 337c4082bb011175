"""A skip-chain conditional random field (CRF) with loopy belief propagation inference.

Adjacent tokens are connected by a label transition matrix. Distant mentions of the same entity are
connected by skip edges with one shared agreement weight, so evidence at one mention propagates to
the others. See Sutton and McCallum, "Collective Segmentation and Labeling of Distant Entities"
(2004).

Arrays are indexed by (label, token), and each batch of documents forms a single graph.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Messages propagate one edge per iteration. Loopy belief propagation may not converge, so the
#: count is fixed, which also keeps a document's result independent of the others in its batch.
NUM_ITERATIONS = 6

#: Minimum cost of a transition from or to any label other than the background label 0. This ensures
#: that only features can support an entity label; repetition of a word alone never does.
_MIN_TRANSITION_COST = 0.05


@dataclass(frozen=True)
class Graph:
    """Token graph for a batch of documents. The tokens of document ``i`` start at ``offsets[i]``.

    ``features`` holds feature ids indexed by (template, token), with 0 for no feature. ``skips``
    holds the two endpoints of each skip edge.
    """

    features: np.ndarray
    offsets: np.ndarray
    skips: np.ndarray

    @property
    def has_next(self) -> np.ndarray:
        """For each token except the last, whether the next token is in the same document."""
        same_document = np.ones(self.features.shape[1] + 1, bool)
        same_document[self.offsets] = False
        return same_document[1:-1]


@dataclass(frozen=True)
class Beliefs:
    """Label beliefs computed by belief propagation.

    ``tokens`` holds the marginals of each token. ``forward`` and ``backward`` exclude the message
    from the right and from the left, respectively. ``skip_ends`` covers the first and then the
    second endpoints of the skip edges, each excluding the message along that edge.
    """

    tokens: np.ndarray
    forward: np.ndarray
    backward: np.ndarray
    skip_ends: np.ndarray


@dataclass(frozen=True)
class SkipChainCrf:
    """Log potentials: emission (label, feature), transition (label, next label), skip agreement."""

    emission: np.ndarray
    transition: np.ndarray
    agreement: np.ndarray

    @classmethod
    def fit(
        cls,
        graph: Graph,
        labels: np.ndarray,
        shape: tuple[int, int],
        epochs: int = 60,
        learning_rate: float = 0.8,
        l2_penalty: float = 0.005,
    ) -> SkipChainCrf:
        """Maximise the L2-penalised likelihood with Adam. ``shape`` is (labels, features)."""
        weights = [
            np.zeros(size, np.float32) for size in (shape, (shape[0], shape[0]), 1)
        ]
        first_moments, second_moments = (
            [np.zeros(w.shape) for w in weights] for _ in range(2)
        )
        model = cls(*weights)
        for epoch in range(1, epochs + 1):
            gradients = model.likelihood_gradient(graph, labels)
            for weight, gradient, m, v in zip(
                weights, gradients, first_moments, second_moments
            ):
                gradient = gradient - l2_penalty * weight
                m += 0.2 * (gradient - m)
                v += 0.1 * (gradient**2 - v)
                scale = np.sqrt(v / (1 - 0.9**epoch)) + l2_penalty
                weight += (
                    learning_rate * (1 - epoch / epochs) * m / (1 - 0.8**epoch) / scale
                )
            np.minimum(model.transition, -_MIN_TRANSITION_COST, out=model.transition)
            model.transition[0, 0] = 0
        return model

    def beliefs(self, graph: Graph, num_iterations: int = NUM_ITERATIONS) -> Beliefs:
        """Run sum-product message passing on all edges in parallel for ``num_iterations``."""
        scores = sum(
            self.emission.take(feature_ids, axis=1) for feature_ids in graph.features
        )
        unary = _softmax(scores)
        pairwise = np.exp(self.transition)
        agreement_bonus = np.expm1(self.agreement)
        doc_ends = np.flatnonzero(~graph.has_next)
        skip_tokens, senders = np.unique(graph.skips.ravel(), return_inverse=True)
        from_left = np.ones_like(unary)
        from_right = np.ones_like(unary)
        # The latest message that each skip edge endpoint received from the opposite endpoint.
        skip_messages = np.ones((len(unary), len(senders)), np.float32)

        def compute_skip_beliefs() -> np.ndarray:
            beliefs = (
                unary[:, skip_tokens]
                * from_left[:, skip_tokens]
                * from_right[:, skip_tokens]
            )
            return _normalize(beliefs[:, senders] / skip_messages)

        for _ in range(num_iterations):
            from_left[:, 1:] = _normalize(pairwise.T @ (unary * from_left))[:, :-1]
            from_right[:, :-1] = _normalize(pairwise @ (unary * from_right))[:, 1:]
            from_left[:, doc_ends + 1] = from_right[:, doc_ends] = 1
            skip_messages = np.roll(
                1 + agreement_bonus * compute_skip_beliefs(), len(senders) // 2, axis=1
            )
            skip_scores = [
                np.bincount(senders, row, len(skip_tokens))
                for row in np.log(skip_messages)
            ]
            unary[:, skip_tokens] = _softmax(scores[:, skip_tokens] + skip_scores)
        forward = unary * from_left
        backward = unary * from_right
        return Beliefs(
            _normalize(forward * from_right), forward, backward, compute_skip_beliefs()
        )

    def likelihood_gradient(self, graph: Graph, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradient for each weight array: observed counts minus expected counts."""
        beliefs, (num_labels, num_features) = self.beliefs(graph), self.emission.shape
        one_hot = (labels == np.arange(num_labels)[:, None]).astype(np.float32)
        feature_ids = graph.features.ravel()
        residuals = np.tile(one_hot - beliefs.tokens, len(graph.features))
        emission_grad = np.array(
            [np.bincount(feature_ids, row, num_features) for row in residuals]
        )
        emission_grad[:, 0] = 0

        pairwise = np.exp(self.transition)
        left_idx = np.flatnonzero(graph.has_next)
        forward = beliefs.forward[:, left_idx]
        backward = beliefs.backward[:, left_idx + 1]
        expected = pairwise * (
            forward / (forward * (pairwise @ backward)).sum(axis=0) @ backward.T
        )
        transition_grad = one_hot[:, left_idx] @ one_hot[:, left_idx + 1].T - expected

        agree_prior = np.multiply(*np.hsplit(beliefs.skip_ends, 2)).sum(axis=0)
        agree_prob = (
            agree_prior
            * np.exp(self.agreement)
            / (1 + agree_prior * np.expm1(self.agreement))
        )
        return [
            emission_grad,
            transition_grad,
            np.equal(*labels[graph.skips]).sum() - agree_prob.sum(),
        ]


def _normalize(weights: np.ndarray) -> np.ndarray:
    weights /= weights.sum(axis=0)
    return weights


def _softmax(scores: np.ndarray) -> np.ndarray:
    # Clip from below so that products of these values avoid the slow float32 denormal range.
    return np.exp(np.maximum(scores - scores.max(axis=0), -40))
