"""In-memory reference implementation of connected components."""


def reference_connected_components(edges):
    """Map each node in `edges` to the smallest node in its component, using union-find."""
    parents = {}

    def find(node):
        while parents.setdefault(node, node) != node:
            node = parents[node]
        return node

    for a, b in edges:
        min_root, max_root = sorted((find(a), find(b)))
        parents[max_root] = min_root
    return {node: find(node) for node in parents}
