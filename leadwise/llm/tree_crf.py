"""A conditional random field on trees, with exact inference by sum-product message passing.

Each node is boilerplate, a wrapper (an ancestor of the article), or content. The log-potential of a
(parent state, child state) pair is a sum of weights over the child's features. Evidence propagates
in both directions: paragraphs help identify their container as the article, and the container helps
classify a one-word paragraph as content.
"""

from collections.abc import Sequence

import numpy as np

from leadwise.llm.arrays import find_runs, group_offsets

BOILERPLATE, WRAPPER, CONTENT = STATES = range(3)


class TreeBatch:
    """Trees concatenated into flat arrays, so inference is vectorised over each depth level."""

    def __init__(self, parents: Sequence[Sequence[int]], features: Sequence[Sequence]):
        sizes = np.fromiter(map(len, parents), np.int64)
        local_parents = np.concatenate(parents)
        self.parents = local_parents + np.repeat(group_offsets(sizes), sizes)
        self.features = np.concatenate(features).reshape(len(local_parents), -1)
        depths = []
        for parent, is_root in zip(
            self.parents.tolist(), (local_parents < 0).tolist(), strict=True
        ):
            depths.append(0 if is_root else depths[parent] + 1)
        depth_order = np.argsort(depths, kind="stable")
        self.roots, *self.levels = np.split(
            depth_order, find_runs(np.sort(depths))[0][1:]
        )

    def edge_marginals(self, weights: np.ndarray) -> np.ndarray:
        """Return the marginal probability of each (parent state, node state) pair per node.

        Roots are treated as children of a wrapper. `weights` is indexed by feature, feature value,
        parent state and node state.
        """
        log_potentials = sum(
            table[values]
            for table, values in zip(weights, self.features.T, strict=True)
        )
        child_messages = np.zeros((len(self.parents), len(STATES)))
        conditionals = np.empty_like(log_potentials)
        for nodes in [*reversed(self.levels), self.roots]:
            scores = log_potentials[nodes] + child_messages[nodes, None, :]
            upward_messages = np.logaddexp.reduce(scores, axis=2)
            conditionals[nodes] = np.exp(scores - upward_messages[:, :, None])
            if nodes is not self.roots:
                np.add.at(child_messages, self.parents[nodes], upward_messages)

        marginals = np.zeros_like(log_potentials)
        marginals[self.roots, WRAPPER] = conditionals[self.roots, WRAPPER]
        for nodes in self.levels:
            parent_marginals = marginals[self.parents[nodes]].sum(axis=1)
            marginals[nodes] = parent_marginals[:, :, None] * conditionals[nodes]
        return marginals

    def content_marginals(self, weights: np.ndarray) -> np.ndarray:
        return self.edge_marginals(weights)[:, :, CONTENT].sum(axis=1)

    def gradient(self, weights: np.ndarray, states: np.ndarray) -> np.ndarray:
        """Return the negative log-likelihood gradient for `states`: expected minus observed counts."""
        parent_states = states[self.parents]
        parent_states[self.roots] = WRAPPER
        residuals = self.edge_marginals(weights)
        residuals[np.arange(len(states)), parent_states, states] -= 1
        grad = np.zeros_like(weights)
        for table, values in zip(grad, self.features.T, strict=True):
            np.add.at(table, values, residuals)
        return grad


def derive_node_states(parents: Sequence[int], is_content: Sequence[bool]) -> list[int]:
    """Derive node states from the content leaves, whose lowest common ancestor is the article."""
    content_counts = list(map(int, is_content))
    for node in range(len(parents) - 1, 0, -1):
        content_counts[parents[node]] += content_counts[node]
    states = [CONTENT if count else BOILERPLATE for count in content_counts]
    for node in range(1, len(parents)):
        if content_counts[node] == content_counts[0] > 0 and not is_content[node]:
            states[parents[node]] = WRAPPER
    return states


def fit_weights(
    batches: Sequence[tuple[TreeBatch, np.ndarray]],
    feature_shape: tuple[int, int],
    epochs: int,
    l2_penalty: float = 0.02,
) -> np.ndarray:
    """Maximise the L2-regularised log-likelihood of (trees, states) batches with AdaGrad."""
    weights = np.zeros((*feature_shape, len(STATES), len(STATES)))
    squared_grad_sum = np.ones_like(weights)
    for _ in range(epochs):
        for tree_batch, states in batches:
            grad = tree_batch.gradient(weights, states) + l2_penalty * weights
            squared_grad_sum += grad**2
            weights -= grad / np.sqrt(squared_grad_sum)
    return weights
