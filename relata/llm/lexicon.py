"""A word lexicon as a minimal acyclic transducer in one memory-mapped file.

Words share prefixes and suffixes in the automaton.  Its transitions carry
numbers that add up to a word's place in sorted order, and that place points
at the word's token ids.
"""

from __future__ import annotations

import mmap
from collections.abc import Mapping

import numpy as np

_ROOT = 0
_SPREAD = 2654435769  # multiplicative hashing of 32-bit keys


def compile_lexicon(entries: Mapping[bytes, list[int]]) -> bytes:
    """Compile words and their ids into the bytes of a lexicon file.

    Nodes are made minimal as sorted words are added: once no later word can
    pass through a node, an equal finished node replaces it.
    """
    words = sorted(w for w in entries if w)
    finished: dict[tuple, int] = {}
    nodes: list[tuple[bool, tuple[tuple[int, int], ...]]] = []
    open_path: list[tuple[bool, list[tuple[int, int]]]] = [(False, [])]
    last = b""

    def close(depth: int) -> None:
        while len(open_path) > depth + 1:
            final, out = open_path.pop()
            node = final, tuple(out)
            if node not in finished:
                finished[node] = len(nodes) + 1
                nodes.append(node)
            open_path[-1][1].append((last[len(open_path) - 1], finished[node]))

    for word in words:
        shared = next((i for i, (a, b) in enumerate(zip(last, word)) if a != b), min(len(last), len(word)))
        close(shared)
        last = word
        open_path.extend((False, []) for _ in range(len(word) - shared))
        open_path[-1] = True, open_path[-1][1]
    close(0)
    nodes.insert(_ROOT, (False, tuple(open_path[0][1])))
    return _pack(nodes, [entries[w] for w in words])


def _pack(nodes: list, ids: list[list[int]]) -> bytes:
    """Lay all transitions out in one open-addressed table, keyed by node and byte."""
    below = [0] * len(nodes)
    for at in [*range(1, len(nodes)), _ROOT]:  # targets always come first
        final, out = nodes[at]
        below[at] = final + sum(below[to] for _, to in out)
    bits = max(4, (2 * sum(len(out) for _, out in nodes)).bit_length())
    keys, target, weight = (np.full(1 << bits, fill, np.int32) for fill in (-1, 0, 0))
    for at, (final, out) in enumerate(nodes):
        before = int(final)
        for byte, to in out:
            key = at << 8 | byte
            slot = (key * _SPREAD & 0xFFFFFFFF) >> 32 - bits
            while keys[slot] >= 0:
                slot = slot + 1 & (1 << bits) - 1
            keys[slot], target[slot], weight[slot] = key, to, before
            before += below[to]
    final = np.array([f for f, _ in nodes], np.int32)
    starts = np.cumsum([0, *map(len, ids)], dtype=np.int32)
    flat = np.array([i for own in ids for i in own], np.int32)
    parts = [final, keys, target, weight, starts, flat]
    return b"".join(p.tobytes() for p in [np.array([bits, *map(len, parts)], np.int32), *parts])


class Lexicon:
    """Looks words up in a lexicon file without reading it into memory."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            self._map = mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)
        whole = memoryview(self._map).cast("i")
        self._bits, *sizes = whole[:7]
        parts, at = [], 7
        for size in sizes:
            parts.append(whole[at:at + size])
            at += size
        self._final, self._keys, self._target, self._weight, self._starts, ids = parts
        self._ids = ids.cast("B")

    def get(self, word: bytes) -> bytes | None:
        """The word's ids as packed 32-bit integers, or None if it is unknown."""
        node, place = _ROOT, 0
        keys, shift, last = self._keys, 32 - self._bits, len(self._keys) - 1
        for byte in word:
            key = node << 8 | byte
            slot = (key * _SPREAD & 0xFFFFFFFF) >> shift
            while (found := keys[slot]) != key:
                if found < 0:
                    return None
                slot = slot + 1 & last
            place += self._weight[slot]
            node = self._target[slot]
        if not self._final[node]:
            return None
        return bytes(self._ids[4 * self._starts[place]:4 * self._starts[place + 1]])
