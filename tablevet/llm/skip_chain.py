"""Skip-chain conditional random field over tokens, with inference by loopy belief propagation.

Edge potentials reward two nodes for sharing a label, regardless of which label it is. Evidence
therefore propagates between occurrences of a token, but repetition alone favours no label.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from tablevet.llm.ascent import maximise

# Use a fixed iteration count so a document's labels do not depend on the rest of its batch.
_NUM_SWEEPS = 10
# Sentinel for a missing feature. Like a feature unseen in training, it adds nothing to the score.
ABSENT_FEATURE = -1


class Graph(NamedTuple):
    """A template-by-node matrix of feature keys, plus the endpoints and type of each edge."""

    features: np.ndarray
    left: np.ndarray
    right: np.ndarray
    kind: np.ndarray


class SkipChainCrf(NamedTuple):
    """Model parameters: sorted feature ``keys``, and log potentials per (label, key) and edge type."""

    keys: np.ndarray
    node_weights: np.ndarray
    edge_weights: np.ndarray

    def marginals(self, graph: Graph) -> np.ndarray:
        """Return the marginal probabilities as a label-by-node matrix."""
        key_idx = np.searchsorted(self.keys, graph.features, "right") - 1
        scores = _compute_node_scores(
            self.node_weights, key_idx * (self.keys[key_idx] == graph.features)
        )
        return propagate_beliefs(scores, self.edge_weights, graph)[0]


def _compute_node_scores(node_weights: np.ndarray, key_idx: np.ndarray) -> np.ndarray:
    """Compute each label's score at each node. Index 0 is reserved for absent features."""
    return np.array(
        [weights[key_idx].sum(axis=0, where=key_idx > 0) for weights in node_weights]
    )


def _softmax(scores: np.ndarray) -> np.ndarray:
    exp_scores = np.exp(scores - scores.max(axis=0))
    return exp_scores / exp_scores.sum(axis=0)


def propagate_beliefs(
    scores: np.ndarray,
    edge_weights: np.ndarray,
    graph: Graph,
    num_sweeps: int = _NUM_SWEEPS,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the node marginals and, per edge, the probability that its endpoints share a label.

    Each sweep passes sum-product messages in both directions along every edge. Beliefs are exact on
    a tree no deeper than ``num_sweeps``, and approximate on graphs with cycles.
    """
    num_edges = len(graph.kind)
    source = np.append(graph.left, graph.right)
    target = np.append(graph.right, graph.left)
    potentials = np.exp(edge_weights)[graph.kind]
    beliefs = scores
    cavity = _softmax(scores.take(source, axis=1))
    for _ in range(num_sweeps):
        messages = np.log1p(np.tile(potentials - 1, 2) * cavity)
        beliefs = scores + [
            np.bincount(target, row, scores.shape[1]) for row in messages
        ]
        # The message to a neighbour excludes the message received from that neighbour.
        cavity = _softmax(
            beliefs.take(source, axis=1) - np.roll(messages, num_edges, axis=1)
        )
    agreement = (cavity[:, :num_edges] * cavity[:, num_edges:]).sum(axis=0)
    return _softmax(beliefs), agreement * potentials / (
        1 + agreement * (potentials - 1)
    )


def fit_crf(
    graph: Graph,
    true_labels: np.ndarray,
    num_labels: int,
    num_edge_types: int,
    l2_penalty: float = 0.03,
    num_steps: int = 80,
) -> SkipChainCrf:
    """Fit a CRF by maximising the L2-regularised conditional log-likelihood of ``true_labels``."""
    keys = np.union1d(ABSENT_FEATURE, graph.features)
    key_idx = np.searchsorted(keys, graph.features)
    one_hot_labels = np.eye(num_labels)[:, true_labels]
    observed_agreement = true_labels[graph.left] == true_labels[graph.right]

    def unpack_weights(parameters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return (
            parameters[num_edge_types:].reshape(num_labels, -1),
            parameters[:num_edge_types],
        )

    def compute_gradient(parameters: np.ndarray) -> np.ndarray:
        node_weights, edge_weights = unpack_weights(parameters)
        beliefs, expected_agreement = propagate_beliefs(
            _compute_node_scores(node_weights, key_idx), edge_weights, graph
        )
        node_gradient = [
            np.bincount(key_idx.ravel(), (residual * (key_idx > 0)).ravel(), len(keys))
            for residual in one_hot_labels - beliefs
        ]
        edge_gradient = np.bincount(
            graph.kind, observed_agreement - expected_agreement, num_edge_types
        )
        return np.append(edge_gradient, node_gradient) - l2_penalty * parameters

    initial_parameters = np.zeros(num_edge_types + num_labels * len(keys))
    return SkipChainCrf(
        keys,
        *unpack_weights(
            maximise(compute_gradient, initial_parameters, num_steps, rate=0.5)
        ),
    )
