"""A compressed radix trie that finds the canonical document for each distinct byte string."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_NODE_BYTES = 300


class DocumentRef(NamedTuple):
    """A representative of ``copies`` identical documents. The smallest reference is canonical."""

    rank: int
    doc_id: int
    copies: int


class Terminal(NamedTuple):
    content: bytes
    owner: DocumentRef
    claims: list[DocumentRef]


class _Node:
    __slots__ = ("children", "claims", "edge", "owner", "size", "spilled")

    def __init__(self, edge: bytes):
        self.edge = edge
        self.children: dict[int, _Node] = {}
        self.claims: list[DocumentRef] = []
        self.owner: DocumentRef | None = None
        self.size = 0
        self.spilled = False


class PatriciaTrie:
    """A trie that compares full strings, so distinct strings never share a terminal."""

    def __init__(self):
        self._root = _Node(b"")

    @property
    def size(self) -> int:
        """Approximate memory usage of the stored strings, in bytes."""
        return self._root.size

    def insert(self, content: bytes, doc_ref: DocumentRef) -> bool:
        """Insert a document reference under ``content``.

        Returns False if the subtree was spilled, in which case the caller must spill this entry too.
        """
        node, depth, path = self._root, 0, [self._root]
        while depth < len(content):
            child = node.children.get(content[depth])
            if child is None:
                child = _Node(content[depth:])
            elif child.spilled:
                return False
            elif not content.startswith(child.edge, depth):
                child = _split_node(
                    child, _common_prefix_length(child.edge, content[depth:])
                )
            node.children[content[depth]] = child
            node, depth = child, depth + len(child.edge)
            path.append(node)
        if node.owner is None:
            for ancestor in path:
                ancestor.size += len(node.edge) + _NODE_BYTES
        node.owner = min(doc_ref, node.owner or doc_ref)
        node.claims.append(doc_ref)
        return True

    def spill(self) -> list[Terminal]:
        """Evict a large subtree and reject further inserts into it. At least one string is kept."""
        path = [self._root]
        while path[-1].children and 2 * path[-1].size > self.size:
            largest_child = max(
                path[-1].children.values(), key=lambda child: child.size
            )
            if not largest_child.size:
                break
            path.append(largest_child)
        *ancestors, subtree = path
        if subtree.size == self.size:
            return []
        marker = ancestors[-1].children[subtree.edge[0]] = _Node(subtree.edge[:1])
        marker.spilled = True
        for ancestor in ancestors:
            ancestor.size -= subtree.size
        return list(
            _iter_terminals(subtree, b"".join(ancestor.edge for ancestor in ancestors))
        )

    def terminals(self) -> Iterator[Terminal]:
        return _iter_terminals(self._root, b"")


def _split_node(node: _Node, length: int) -> _Node:
    """Move the first ``length`` bytes of the node's edge to a new parent and return the parent."""
    parent = _Node(node.edge[:length])
    node.edge = node.edge[length:]
    parent.children[node.edge[0]] = node
    parent.size = node.size
    return parent


def _common_prefix_length(left: bytes, right: bytes) -> int:
    length = min(len(left), len(right))
    differs = np.frombuffer(left, np.uint8, length) != np.frombuffer(
        right, np.uint8, length
    )
    first_mismatch = int(differs.argmax())
    return first_mismatch if differs[first_mismatch] else length


def _iter_terminals(root: _Node, prefix: bytes) -> Iterator[Terminal]:
    stack = [(root, prefix)]
    while stack:
        node, prefix = stack.pop()
        content = prefix + node.edge
        if node.owner is not None:
            yield Terminal(content, node.owner, node.claims)
        stack.extend((child, content) for child in node.children.values())
