"""Token counts without token ids.

The pieces of each distinct pre-token are counted once per worker; a text's
count is the sum over its pre-token frequencies.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from relata.llm.bpe import Merger
from relata.llm.worker import worker_state

_CACHE_WORDS = 400_000

# How byte-level vocabularies cut a text before merging: contractions, then
# runs of letters, digits or other signs with one leading space, then spaces.
_PRETOKENS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


class _Pieces(dict):
    """Number of pieces of each distinct pre-token met so far."""

    def __init__(self, vocabulary: str):
        self.merges = Merger(vocabulary)
        special = sorted(self.merges.special, key=len, reverse=True)
        self.special = regex.compile("|".join(map(regex.escape, special)) or r"(?!)")
        self.marks = tuple(special)

    def __missing__(self, pretoken: str) -> int:
        if len(self) >= _CACHE_WORDS:
            self.clear()
        self[pretoken] = n = len(self.merges.encode(pretoken.encode()))
        return n

    def count(self, text: str) -> int:
        """Tokens of one text; each special string inside it is one token."""
        parts, n = [text], 0
        if any(mark in text for mark in self.marks):
            parts = self.special.split(text)
            n = len(parts) - 1
        for part in parts:
            n += sum(times * self[pretoken] for pretoken, times in Counter(_PRETOKENS.findall(part)).items())
        return n


def token_count(text: Column, vocabulary_path: str) -> Column:
    """The number of tokens of each whole text, as ``bigint``.

    ``vocabulary_path`` names a byte-level BPE vocabulary in JSON form; it is
    read once on the driver.  No begin, end or other tokens are added.  NULL
    and empty texts have 0 tokens.
    """
    vocabulary = Path(vocabulary_path).read_text(encoding="utf-8")

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pieces = worker_state(_Pieces, vocabulary)
        for texts in batches:
            yield pa.array([pieces.count(t.as_py() or "") for t in texts], pa.int64())
    return F.arrow_udf(run, "bigint")(text)
