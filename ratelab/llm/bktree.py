"""A BK-tree over 64-bit fingerprints, searched by many fingerprints at once."""

from __future__ import annotations

import numpy as np


def build(prints: np.ndarray) -> list[tuple[int, dict[int, int]]]:
    """Nodes ``(position in prints, {distance: child node})``; node 0 is the root.

    A child and all below it are at exactly that Hamming distance from the node.
    """
    nodes: list[tuple[int, dict[int, int]]] = []
    waiting = [(np.arange(len(prints)), -1, 0)]
    while waiting:
        members, parent, edge = waiting.pop()
        if parent >= 0:
            nodes[parent][1][edge] = len(nodes)
        nodes.append((int(members[0]), {}))
        rest = members[1:]
        distances = np.bitwise_count(prints[rest] ^ prints[members[0]])
        waiting += [(rest[distances == d], len(nodes) - 1, int(d)) for d in np.unique(distances)]
    return nodes


def group_within(prints: np.ndarray, radius: int) -> np.ndarray:
    """For each of the distinct ``prints`` the least print that links of ``radius`` bits lead to.

    All prints descend the tree together. At each node a print is compared once, and goes on
    only along edges whose distance differs from its own by ``radius`` at most.
    """
    nodes = build(prints)
    groups = np.arange(len(prints))
    waiting = [(0, groups.copy())]
    while waiting:
        node, asking = waiting.pop()
        position, children = nodes[node]
        distances = np.bitwise_count(prints[asking] ^ prints[position]).astype(np.int16)
        linked = np.unique(groups[asking[distances <= radius]])
        if len(linked) > 1 or (len(linked) and linked[0] != groups[position]):
            linked = np.union1d(linked, groups[position])
            groups[np.isin(groups, linked)] = linked[0]
        for edge, child in children.items():
            near = asking[np.abs(distances - edge) <= radius]
            if len(near):
                waiting.append((child, near))
    least = np.full(len(prints), np.iinfo(prints.dtype).max, dtype=prints.dtype)
    np.minimum.at(least, groups, prints)
    return least[groups]
