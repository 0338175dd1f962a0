"""A Patricia trie of byte strings that tracks the minimum id per key and supports spilling subtrees."""

from collections.abc import Iterator

# (key, minimum id or None if there is none, row count)
Entry = tuple[bytes, int | None, int]

# Approximate Python memory overhead per node, excluding its label bytes.
_NODE_BYTES = 250


class _Node:
    """Trie node with incoming edge `label`. It is terminal if `copies` is nonzero, and spilled if `children` is None."""

    __slots__ = ("children", "copies", "label", "owner")

    def __init__(self, label: bytes, children: dict[int, "_Node"] | None):
        self.label = label
        self.children = children
        self.owner: int | None = None
        self.copies = 0


class DedupTrie:
    """Trie for exact deduplication. Keys are compared byte by byte, so only equal keys share a terminal node."""

    def __init__(self):
        self._root = _Node(b"", {})
        self.n_bytes = 0

    def insert(self, key: bytes, doc_id: int | None, count: int) -> bool:
        """Add `count` occurrences of `key`. Returns False and stores nothing if the key falls in a spilled subtree."""
        node, depth = self._root, 0
        while depth < len(key):
            child = node.children.get(key[depth])
            if child is None:
                child = _Node(key[depth:], {})
                self.n_bytes += len(child.label) + _NODE_BYTES
            elif child.children is None:
                return False
            elif not key.startswith(child.label, depth):
                child = self._split(
                    child, _common_prefix_length(child.label, key[depth:])
                )
            node.children[key[depth]] = child
            node, depth = child, depth + len(child.label)
        node.copies += count
        if doc_id is not None and (node.owner is None or doc_id < node.owner):
            node.owner = doc_id
        return True

    def entries(self) -> Iterator[Entry]:
        """Iterate over the entries currently in the trie."""
        return _iter_entries(b"", self._root)

    def spill(self, target_bytes: int) -> Iterator[Entry]:
        """Evict subtrees and yield their entries, retaining about `target_bytes` and at least one key."""
        self.n_bytes, has_retained_key = 0, False
        stack = [(b"", self._root)]
        while stack:
            prefix, node = stack.pop()
            if has_retained_key and self.n_bytes >= target_bytes:
                yield from _iter_entries(prefix, node)
                node.label, node.children, node.copies = node.label[:1], None, 0
            elif node.children is not None:
                self.n_bytes += len(node.label) + _NODE_BYTES
                has_retained_key |= node.copies > 0
                path = prefix + node.label
                stack += [(path, child) for child in node.children.values()]

    def _split(self, node: _Node, prefix_length: int) -> _Node:
        """Split the incoming edge of `node` after `prefix_length` bytes and return the new parent node."""
        parent = _Node(node.label[:prefix_length], {node.label[prefix_length]: node})
        node.label = node.label[prefix_length:]
        self.n_bytes += _NODE_BYTES
        return parent


def _iter_entries(prefix: bytes, root: _Node) -> Iterator[Entry]:
    stack = [(prefix, root)]
    while stack:
        prefix, node = stack.pop()
        path = prefix + node.label
        if node.copies:
            yield path, node.owner, node.copies
        stack += [(path, child) for child in (node.children or {}).values()]


def _common_prefix_length(first: bytes, second: bytes) -> int:
    low, high = 0, min(len(first), len(second))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (
            (middle, high)
            if first[low:middle] == second[low:middle]
            else (low, middle - 1)
        )
    return low
