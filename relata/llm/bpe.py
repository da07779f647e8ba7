"""Exact byte-pair encoding of single words from a public vocabulary file.

A vocabulary file is the JSON form the ``tokenizers`` library reads: the
pieces with their ids, and the merges in order of rank.
"""

from __future__ import annotations

import heapq
import json
from itertools import chain

_SHORT = 48
_NEVER = 1 << 60


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level pieces.

    Printable Latin-1 characters stand for themselves; the other bytes take
    the characters from U+0100 on, in order.
    """
    own = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b) if b in own else chr(next(spare)) for b in range(256)]


class Merger:
    """Merges the bytes of one word into pieces, by ascending merge rank."""

    def __init__(self, vocabulary: str):
        data = json.loads(vocabulary)
        model = data["model"]
        ids, end = model["vocab"], model.get("end_of_word_suffix") or ""
        self.special = {t["content"]: t["id"] for t in data["added_tokens"]}
        self.pieces = {i: piece for piece, i in chain(ids.items(), self.special.items())}
        self.inner = [ids[c] for c in byte_letters()]
        self.last = [ids[c + end] for c in byte_letters()]
        self.ranks = {(ids[a], ids[b]): rank for rank, (a, b) in enumerate(model["merges"])}
        self.merged = [ids[a + b] for a, b in model["merges"]]

    def encode(self, word: bytes) -> list[int]:
        """The piece ids of one pre-token."""
        if not word:
            return []
        ids = [self.inner[b] for b in word]
        ids[-1] = self.last[word[-1]]
        return self._short(ids) if len(ids) <= _SHORT else self._long(ids)

    def _short(self, ids: list[int]) -> list[int]:
        """Merge in place; the cost grows with the square of a short length."""
        rank_of, merged = self.ranks.get, self.merged
        ranks = [rank_of(pair, _NEVER) for pair in zip(ids, ids[1:])]
        while ranks and (best := min(ranks)) < _NEVER:
            at = ranks.index(best)
            ids[at:at + 2] = [merged[best]]
            del ranks[at]
            if at:
                ranks[at - 1] = rank_of((ids[at - 1], ids[at]), _NEVER)
            if at < len(ranks):
                ranks[at] = rank_of((ids[at], ids[at + 1]), _NEVER)
        return ids

    def _long(self, ids: list[int]) -> list[int]:
        """Merge over a linked list with a heap of pairs, for words of any length."""
        after = [*range(1, len(ids)), -1]
        before = list(range(-1, len(ids) - 1))
        heap: list[tuple[int, int, int, int]] = []

        def offer(at: int) -> None:
            if at >= 0 and after[at] >= 0:
                pair = ids[at], ids[after[at]]
                if (rank := self.ranks.get(pair)) is not None:
                    heapq.heappush(heap, (rank, at, *pair))

        for at in range(len(ids) - 1):
            offer(at)
        while heap:
            rank, at, left, right = heapq.heappop(heap)
            follower = after[at]
            if ids[at] != left or follower < 0 or ids[follower] != right:
                continue  # one of the two was merged meanwhile
            ids[at], ids[follower] = self.merged[rank], -1
            after[at] = after[follower]
            if after[at] >= 0:
                before[after[at]] = at
            offer(before[at])
            offer(at)
        return [i for i in ids if i >= 0]
