"""Brute-force reference implementations of the graph and market basket algorithms."""

from collections import Counter, defaultdict
from itertools import permutations


def components(edges) -> dict:
    """Map each node in ``edges`` to the smallest node in its connected component."""
    component_by_node = {}
    for src, dst in edges:
        merged = component_by_node.get(src, {src}) | component_by_node.get(dst, {dst})
        component_by_node.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in component_by_node.items()}


def is_one_edit_apart(left: str, right: str) -> bool:
    shorter, longer = sorted((left, right), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer)) <= 1
    return len(longer) - len(shorter) == 1 and any(
        longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer))
    )


def partners(baskets) -> dict:
    cooccurring_items = defaultdict(set)
    for basket in baskets:
        for item in basket:
            cooccurring_items[item] |= basket
    return {item: len(neighbours) - 1 for item, neighbours in cooccurring_items.items()}


def pagerank(baskets, iterations: int) -> dict:
    edge_weights = Counter(
        pair for basket in baskets for pair in permutations(basket, 2)
    )
    out_weights = Counter()
    for (item, _), weight in edge_weights.items():
        out_weights[item] += weight
    items = set().union(*baskets)
    scores = dict.fromkeys(items, 1 / len(items))
    for _ in range(iterations):
        contributions = dict.fromkeys(
            items,
            sum(scores[item] for item in items if not out_weights[item]) / len(items),
        )
        for (item, neighbour), weight in edge_weights.items():
            contributions[neighbour] += scores[item] * weight / out_weights[item]
        scores = {
            item: 0.15 / len(items) + 0.85 * contribution
            for item, contribution in contributions.items()
        }
    return scores
