"""Brute-force reference implementation of connected components."""

from collections.abc import Iterable


def brute_force_components(
    nodes: Iterable[int], edges: list[tuple[int, int]]
) -> dict[int, int]:
    component_ids = {node: node for node in nodes}
    while any(component_ids[a] != component_ids[b] for a, b in edges):
        for a, b in edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids
