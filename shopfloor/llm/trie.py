"""A double-array trie over byte strings (Aoe, 1989)."""

from collections.abc import Mapping
from itertools import groupby

ROOT = 0
NOT_FOUND = -1
ALPHABET_SIZE = 256


class DoubleArrayTrie:
    """A trie in which byte ``b`` transitions from ``node`` to ``child = base[node] + b`` if ``check[child] == node``.

    ``value`` holds the value of the key that ends at each node, or ``NOT_FOUND``. The arrays are padded to allow a
    transition on any byte from any node, so traversal needs no bounds checks.
    """

    def __init__(self, keys: Mapping[bytes, int]):
        self.base = [0]
        self.check = [NOT_FOUND]
        self.value = [NOT_FOUND]
        self._taken = bytearray([1])
        self._search_from: dict[int, int] = {}
        self._grow(2 * ALPHABET_SIZE)
        stack = [(ROOT, 0, sorted(keys))]
        while stack:
            node, depth, subtree_keys = stack.pop()
            if subtree_keys and len(subtree_keys[0]) == depth:
                self.value[node] = keys[subtree_keys.pop(0)]
            children = {
                byte: list(group)
                for byte, group in groupby(subtree_keys, lambda key: key[depth])
            }
            if children:
                self._attach(node, list(children))
                stack += [
                    (self.base[node] + byte, depth + 1, group)
                    for byte, group in children.items()
                ]

    def prefixes(self, text: bytes, start: int) -> list[tuple[int, int]]:
        """Return the end offset and value of every key that is a prefix of ``text[start:]``, shortest first."""
        base = self.base
        check = self.check
        value = self.value
        matches, node = [], ROOT
        for position in range(start, len(text)):
            child = base[node] + text[position]
            if check[child] != node:
                break
            node = child
            if value[node] != NOT_FOUND:
                matches.append((position + 1, value[node]))
        return matches

    def _attach(self, node: int, labels: list[int]) -> None:
        """Allocate slots for a node's children, resuming the search from the last slot found for this child count."""
        slot = self._search_from.get(len(labels), ALPHABET_SIZE)
        while True:
            slot = self._taken.index(0, slot)
            self._grow(slot + 2 * ALPHABET_SIZE)
            base = slot - labels[0]
            if not any(self._taken[base + label] for label in labels):
                break
            slot += 1
        self._search_from[len(labels)] = slot
        self.base[node] = base
        for label in labels:
            self._taken[base + label], self.check[base + label] = 1, node

    def _grow(self, size: int) -> None:
        if (extra_slots := size - len(self._taken)) > 0:
            self._taken += bytes(extra_slots)
            self.base += [0] * extra_slots
            self.check += [NOT_FOUND] * extra_slots
            self.value += [NOT_FOUND] * extra_slots
