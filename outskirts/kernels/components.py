"""Connected components of the edges within a set of grid regions."""

import numpy as np


def connected_component_roots(n_nodes: int, edges: np.ndarray) -> np.ndarray:
    """Return the lowest node id in each node's component, given one node pair per edge row."""
    parent = np.arange(n_nodes)
    while len(edges := edges[edges[:, 0] != edges[:, 1]]):
        np.minimum.at(parent, edges.max(axis=1), edges.min(axis=1))
        while (parent != parent[parent]).any():
            parent = parent[parent]
        edges = parent[edges]
    return parent
