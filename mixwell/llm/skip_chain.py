"""A NumPy implementation of a skip-chain conditional random field (Sutton and McCallum, 2004).

*Chain* edges connect adjacent tokens and *skip* edges connect similar, distant tokens. Together
they form cycles, so marginals are approximated with loopy belief propagation.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd

# Each kind of edge has its own potentials. A tight chain edge has no space between its tokens.
EDGE_KINDS = CHAIN, SKIP, TIGHT_CHAIN = range(3)
UNLABELLED = -1
NO_FEATURE = 0

# The iteration count is fixed so that a text's labels do not depend on other texts in its batch.
SWEEPS = 6

_PLAIN_MARGIN = 0.03


class Edges(NamedTuple):
    """Node-disjoint edges of one kind, whose messages can be updated in parallel."""

    kind: int
    sources: np.ndarray
    targets: np.ndarray


class Graph(NamedTuple):
    """Feature hashes by template and node, each node's ``known`` label or ``UNLABELLED``, and edges.

    The first ``n_plain`` templates are label-neutral: they describe a node but indicate no label.
    """

    features: np.ndarray
    known: np.ndarray
    edges: list[Edges]
    n_plain: int = 0


def chain_edges(sources: np.ndarray, kind: int = CHAIN) -> list[Edges]:
    """Connect each source node to the node that follows it."""
    parity_groups = (sources[sources % 2 == parity] for parity in (0, 1))
    return [Edges(kind, nodes, nodes + 1) for nodes in parity_groups]


def skip_edges(groups: np.ndarray, nodes: np.ndarray) -> list[Edges]:
    """Connect each group's nodes as a binary tree, which gives short paths with few edges."""
    order = np.argsort(groups, kind="stable")
    groups, nodes = groups[order], nodes[order]
    group_starts = np.searchsorted(groups, groups)
    rank = np.arange(len(nodes)) - group_starts
    depth = np.frexp(rank + 1)[1]
    batch_ids = np.where(rank > 0, 2 * (depth % 2) + rank % 2, -1)
    child_batches = (np.flatnonzero(batch_ids == batch_id) for batch_id in range(4))
    return [
        Edges(SKIP, nodes[group_starts[batch] + (rank[batch] - 1) // 2], nodes[batch])
        for batch in child_batches
    ]


@dataclass(frozen=True)
class SkipChainCrf:
    """CRF weights by label and feature (with a final zero column), and by edge kind and labels."""

    features: pd.Index
    node_weights: np.ndarray
    edge_weights: np.ndarray

    @classmethod
    def fit(
        cls,
        graph: Graph,
        labels: np.ndarray,
        n_labels: int,
        steps: int = 60,
        l2: float = 0.01,
    ) -> "SkipChainCrf":
        """Maximize the likelihood with Adam, using expectations from belief propagation.

        The last label is the background class. Edge and label-neutral feature weights are clipped
        to never favour another label, so edges propagate labels that node features support, but
        repetition alone never produces one.
        """
        hashes, counts = np.unique(graph.features, return_counts=True)
        features = pd.Index(hashes[(counts > 2) & (hashes != NO_FEATURE)])
        neutral_columns = np.flatnonzero(
            features.isin(graph.features[: graph.n_plain].ravel())
        )
        node_weights = np.zeros((n_labels, len(features) + 1))
        crf = cls(
            features, node_weights, np.zeros((len(EDGE_KINDS), n_labels, n_labels))
        )
        columns = crf._columns(graph)
        params = (crf.node_weights, crf.edge_weights)
        moments = [np.zeros((2, *param.shape)) for param in params]
        for step in range(1, steps + 1):
            gradients = crf._gradients(graph, columns, labels)
            for param, gradient, (first_moment, second_moment) in zip(
                params, gradients, moments
            ):
                gradient -= l2 * param
                first_moment += 0.3 * (gradient - first_moment)
                second_moment += 0.1 * (gradient**2 - second_moment)
                learning_rate = 0.5 * min(1, 3 * (1 - step / (steps + 1)))
                param += learning_rate * first_moment / (np.sqrt(second_moment) + 0.01)
            np.minimum(
                crf.edge_weights, crf.edge_weights[:, -1:, -1:], out=crf.edge_weights
            )
            upper_bound = node_weights[-1, neutral_columns] - _PLAIN_MARGIN
            node_weights[:-1, neutral_columns] = np.minimum(
                node_weights[:-1, neutral_columns], upper_bound
            )
        return crf

    def marginals(self, graph: Graph) -> np.ndarray:
        """Return the marginal probability of each label at each node."""
        return self._propagate(graph, self._columns(graph))[0]

    def anchored(self, graph: Graph, min_confidence: float) -> Graph:
        """Clamp non-background labels that reach ``min_confidence`` on node features alone.

        This stops many mentions that lack context from outweighing the one that identifies a value.
        """
        unary_probs = self.marginals(graph._replace(edges=[]))[:-1]
        is_confident = unary_probs.max(axis=0) >= min_confidence
        return graph._replace(
            known=np.where(is_confident, unary_probs.argmax(axis=0), graph.known)
        )

    def _columns(self, graph: Graph) -> np.ndarray:
        indices = self.features.get_indexer(graph.features.ravel()) % (
            len(self.features) + 1
        )
        return indices.reshape(graph.features.shape)

    def _propagate(self, graph: Graph, columns: np.ndarray) -> tuple[np.ndarray, list]:
        """Return the node beliefs and, for each edge set, the messages to its sources and targets."""
        scores = sum(self.node_weights.take(template, axis=1) for template in columns)
        beliefs = _normalise(np.exp(scores - scores.max(axis=0)))
        clamped = np.flatnonzero(graph.known != UNLABELLED)
        beliefs[:, clamped] = np.eye(len(beliefs))[:, graph.known[clamped]]
        potentials = np.exp(self.edge_weights)
        messages = [
            np.ones((2, len(beliefs), len(edges.sources))) for edges in graph.edges
        ]
        for _ in range(SWEEPS):
            for (kind, sources, targets), (to_source, to_target) in zip(
                graph.edges, messages
            ):
                source = beliefs.take(sources, axis=1) / to_source
                target = beliefs.take(targets, axis=1) / to_target
                to_source[:] = _normalise(potentials[kind] @ target)
                to_target[:] = _normalise(potentials[kind].T @ source)
                beliefs[:, sources] = _normalise(source * to_source)
                beliefs[:, targets] = _normalise(target * to_target)
        return beliefs, messages

    def _gradients(
        self, graph: Graph, columns: np.ndarray, labels: np.ndarray
    ) -> list[np.ndarray]:
        beliefs, messages = self._propagate(graph, columns)
        one_hot = np.eye(len(beliefs))[:, labels]
        errors = np.tile(one_hot - beliefs, len(columns))
        n_columns = self.node_weights.shape[1]
        node_grad = np.array(
            [
                np.bincount(columns.ravel(), label_errors, n_columns)
                for label_errors in errors
            ]
        )
        node_grad[:, -1] = 0
        edge_grad = np.zeros_like(self.edge_weights)
        for (kind, sources, targets), (to_source, to_target) in zip(
            graph.edges, messages
        ):
            potential = np.exp(self.edge_weights[kind])
            source = beliefs[:, sources] / to_source
            target = beliefs[:, targets] / to_target
            source /= (source * (potential @ target)).sum(axis=0)
            observed = one_hot[:, sources] @ one_hot[:, targets].T
            edge_grad[kind] += observed - potential * (source @ target.T)
        edge_grad[SKIP] = (edge_grad[SKIP] + edge_grad[SKIP].T) / 2
        return [node_grad, edge_grad]


def _normalise(values: np.ndarray) -> np.ndarray:
    return values / values.sum(axis=0)
