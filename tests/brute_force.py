"""Brute-force reference implementations of calculations that cannot be expressed in SQL."""

from collections.abc import Hashable, Iterable, Sequence
from itertools import combinations

import pandas as pd


def kruskal(
    edges: Iterable[Sequence[Hashable]],
) -> tuple[list[int], dict[Hashable, frozenset]]:
    """Return the indices of the spanning forest's edges, chosen in input order, and each node's component."""
    edge_indices, components = [], {}
    for i, (a, b, *_) in enumerate(edges):
        component_a, component_b = (
            components.get(node, frozenset([node])) for node in (a, b)
        )
        if component_a != component_b:
            edge_indices.append(i)
            components.update(
                dict.fromkeys(component_a | component_b, component_a | component_b)
            )
    return edge_indices, components


def find_correlated_pairs(
    returns: pd.DataFrame, min_corr: float = -2.0
) -> dict[tuple[str, str], tuple[int, float]]:
    """Return the shared date count and correlation of each column pair with a defined correlation >= ``min_corr``."""
    not_null = returns.notna().astype(float)
    shared_counts = (not_null.T @ not_null).to_dict()
    correlations = returns.corr(min_periods=60).to_dict()
    return {
        (a, b): (int(shared_counts[a][b]), correlations[a][b])
        for a, b in combinations(sorted(returns.columns), 2)
        if correlations[a][b] >= min_corr
    }
