"""Brute-force reference implementations of the graph and basket operators."""

from collections import Counter, defaultdict
from itertools import permutations


def count_shared_baskets(basket_items) -> Counter:
    """Count basket co-occurrences for each ordered pair of items, given (basket, item) rows."""
    baskets = defaultdict(set)
    for basket, item in basket_items:
        if basket is not None and item is not None:
            baskets[basket].add(item)
    return Counter(
        pair for items in baskets.values() for pair in permutations(items, 2)
    )


def pagerank(
    edge_weights: Counter, iterations: int = 20, damping: float = 0.85
) -> dict:
    out_weights = Counter()
    for (node, _), weight in edge_weights.items():
        out_weights[node] += weight
    scores = {node: 1 / len(out_weights) for node in out_weights}
    for _ in range(iterations):
        contributions = Counter()
        for (src, dst), weight in edge_weights.items():
            contributions[dst] += scores[src] * weight / out_weights[src]
        scores = {
            node: (1 - damping) / len(out_weights) + damping * contributions[node]
            for node in out_weights
        }
    return scores


def find_connected_components(edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {}
    for left, right in edges:
        merged = components.get(left, {left}) | components.get(right, {right})
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
