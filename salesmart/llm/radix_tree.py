"""An adaptive radix tree: byte keys share their common beginnings, and a node's layout grows with its children."""

from __future__ import annotations

from collections.abc import Iterator

#: Most children of a node that lists their bytes, and of one that holds an index of them; beyond, all 256 have a place.
LISTED, INDEXED = 16, 48
ABSENT = 255


def shared_length(a: bytes, b: bytes) -> int:
    """How many bytes ``a`` and ``b`` have in common from their beginnings."""
    low, high = 0, min(len(a), len(b))
    if a[:high] == b[:high]:
        return high
    while high - low > 1:
        middle = (low + high) // 2
        low, high = (middle, high) if a[low:middle] == b[low:middle] else (low, middle)
    return low


class Node:
    """``path`` holds the bytes that all keys below share here; ``value`` belongs to the key that ends after them."""

    __slots__ = ("path", "value", "_bytes", "_children")

    def __init__(self, path: bytes, value: object = None):
        self.path, self.value = path, value
        self._bytes, self._children = bytearray(), []

    def child(self, byte: int) -> Node | None:
        if len(self._children) == 256:
            return self._children[byte]
        at = self._place(byte)
        return None if at is None else self._children[at]

    def children(self) -> Iterator[Node]:
        return (c for c in self._children if c is not None)

    def put(self, byte: int, node: Node) -> None:
        """Set the child for ``byte``; a full layout is replaced by the next larger one."""
        if len(self._children) == 256:
            self._children[byte] = node
            return
        at = self._place(byte)
        if at is not None:
            self._children[at] = node
            return
        count = len(self._children)
        if count == LISTED:
            index = bytearray([ABSENT]) * 256
            for place, known in enumerate(self._bytes):
                index[known] = place
            self._bytes = index
        elif count == INDEXED:
            every = [None if at == ABSENT else self._children[at] for at in self._bytes]
            every[byte] = node
            self._bytes, self._children = bytearray(), every
            return
        if count < LISTED:
            self._bytes.append(byte)
        else:
            self._bytes[byte] = count
        self._children.append(node)

    def _place(self, byte: int) -> int | None:
        if len(self._bytes) == 256:
            at = self._bytes[byte]
            return None if at == ABSENT else at
        at = self._bytes.find(byte)
        return None if at < 0 else at


class RadixTree:
    """Maps byte keys, some of which may begin others, to values other than None."""

    def __init__(self) -> None:
        self.root = Node(b"")

    def insert(self, key: bytes, value: object) -> None:
        node, above, at = self.root, None, 0
        while True:
            if not key.startswith(node.path, at):
                same = shared_length(node.path, key[at:at + len(node.path)])
                upper = Node(node.path[:same])
                upper.put(node.path[same], node)
                node.path = node.path[same + 1:]
                above.put(key[at - 1], upper)
                node = upper
            at += len(node.path)
            if at == len(key):
                node.value = value
                return
            below = node.child(key[at])
            if below is None:
                node.put(key[at], Node(key[at + 1:], value))
                return
            node, above, at = below, node, at + 1

    def walk(self) -> Iterator[tuple[Node, int, int]]:
        """Every node with the place of the one above in this order (-1: none) and the length of the keys up to its end."""
        waiting, place = [(self.root, -1, 0)], 0
        while waiting:
            node, above, start = waiting.pop()
            end = start + len(node.path)
            yield node, above, end
            waiting.extend((c, place, end + 1) for c in node.children())
            place += 1
