"""Language identification by cross-parsing entropy.

A text is cut into the longest phrases that occur in labelled text of a
language.  The better the language fits, the longer the phrases and the fewer
of them; the language that needs the fewest, after allowing for how much
labelled text each one had, wins.

The labelled text of each language is kept as a suffix automaton over its
distinct words.  Phrases end at word borders, so each distinct word is parsed
once per worker and a document's phrases are summed over its words.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from relata.llm.worker import worker_state
from relata.session import shared_dir

UNKNOWN = "und"
_FIELD = 40  # bits of each language's phrase count inside one packed integer
_CACHE_WORDS = 100_000

# ASCII bytes other than letters end a word; bytes of longer UTF-8 sequences stay.
_SPACES = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))


@dataclass(frozen=True)
class LanguageModel:
    """Per language: the automaton's transitions and the bits one phrase costs."""

    digest: str
    langs: tuple[str, ...] = field(compare=False)
    steps: tuple[tuple[np.ndarray, np.ndarray], ...] = field(compare=False)
    phrase_bits: tuple[float, ...] = field(compare=False)


def letters(text: str) -> list[bytes]:
    """The lower-cased words of a text, as UTF-8; digits and ASCII signs are dropped."""
    return text.lower().encode().translate(_SPACES).split()


def suffix_automaton(words: list[bytes]) -> dict[int, int]:
    """Transitions of an automaton that accepts every substring of ``words``.

    A key is ``state << 8 | byte``, a value the next ``state << 8``.  State 0
    is the start.  Each word keeps the spaces around it, so its beginning and
    end count as context.
    """
    moves: list[dict[int, int]] = [{}]
    link, length = [-1], [0]

    def clone(state: int, source: int, byte: int) -> int:
        new = len(moves)
        moves.append(dict(moves[source]))
        length.append(length[state] + 1)
        link.append(link[source])
        link[source] = new
        while state >= 0 and moves[state].get(byte) == source:
            moves[state][byte] = new
            state = link[state]
        return new

    for word in words:
        last = 0
        for byte in b" %b " % word:
            known = moves[last].get(byte)
            if known is not None:
                last = known if length[known] == length[last] + 1 else clone(last, known, byte)
                continue
            new, state = len(moves), last
            moves.append({})
            length.append(length[last] + 1)
            link.append(0)
            while state >= 0 and byte not in moves[state]:
                moves[state][byte] = new
                state = link[state]
            if state >= 0:
                known = moves[state][byte]
                link[new] = known if length[known] == length[state] + 1 else clone(state, known, byte)
            last = new
    return {state << 8 | byte: to << 8 for state, out in enumerate(moves) for byte, to in out.items()}


def phrases(word: bytes, steps: dict[int, int]) -> int:
    """How many longest matches it takes to cover one word and its spaces."""
    state = n = 0
    for byte in b" %b " % word:
        to = steps.get(state | byte)
        if to is None:
            n += state > 0  # the open phrase ends here
            to = steps.get(byte, 0)
            n += to == 0  # a byte that no labelled word has is a phrase of its own
        state = to
    return n + (state > 0)


def train(labelled: DataFrame, text_col: str, lang_col: str, texts_per_language: int = 60) -> LanguageModel:
    """Learn every language in ``lang_col`` from a bounded, fixed sample of whole texts.

    About ``texts_per_language`` distinct texts of each language, chosen by
    the hash of their text, are gathered.  Copies of a text take one place,
    however many there are.  Rows without a language or without text teach
    nothing.
    """
    shared_dir(labelled.sparkSession)
    named = labelled.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")) \
        .where("lang is not null and text is not null").withColumn("pick", F.xxhash64("text"))
    picks = named.select("lang", "pick").distinct().checkpoint()
    shares = picks.groupBy("lang").agg((texts_per_language / F.count("*")).alias("share"))
    chosen = picks.join(F.broadcast(shares), "lang").where(F.pmod("pick", F.lit(1 << 31)) < F.col("share") * (1 << 31))
    picked = named.join(F.broadcast(chosen.drop("share")), ["lang", "pick"]) \
        .groupBy("lang", "pick").agg(F.min("text").alias("text"))
    words: dict[str, set[bytes]] = {}
    for row in picked.select("lang", "text").collect():
        words.setdefault(row["lang"], set()).update(letters(row["text"]))
    words = {lang: own for lang, own in words.items() if own}
    langs, steps, bits = sorted(words), [], []
    for lang in langs:
        moves = suffix_automaton(sorted(words[lang]))
        steps.append((np.fromiter(moves.keys(), np.int64), np.fromiter(moves.values(), np.int64)))
        bits.append(math.log2(2 + sum(map(len, words[lang]))))
    digest = sha256("\n".join(langs).encode())
    for keys, values in steps:
        digest.update(keys)
        digest.update(values)
    return LanguageModel(digest.hexdigest(), tuple(langs), tuple(steps), tuple(bits))


class _Parser(dict):
    """Phrase counts of the words seen lately, one packed integer for all languages.

    When the table is full it becomes the older one, from which words still in
    use are taken over, so common words are not parsed again.
    """

    def __init__(self, model: LanguageModel):
        self.automata = [dict(zip(keys.tolist(), values.tolist())) for keys, values in model.steps]
        self.bits = np.array(model.phrase_bits)
        self.older: dict[bytes, int] = {}

    def __missing__(self, word: bytes) -> int:
        if len(self) >= _CACHE_WORDS:
            self.older = dict(self)
            self.clear()
        packed = self.older.get(word)
        if packed is None:
            packed = sum(phrases(word, steps) << at * _FIELD for at, steps in enumerate(self.automata))
        self[word] = packed
        return packed

    def costs(self, text: str) -> np.ndarray | None:
        """The code length in bits per language, or None without a letter."""
        words = letters(text)
        if not words or not any(map(str.isalpha, text)):
            return None
        total = sum(map(self.__getitem__, words))
        counts = [total >> at * _FIELD & (1 << _FIELD) - 1 for at in range(len(self.automata))]
        return np.array(counts) * self.bits


def identify(text: Column, model: LanguageModel) -> Column:
    """The language of each whole text, as ``struct<lang: string, score: double>``.

    ``lang`` is ``und`` with score 0 for a NULL text, a text without letters,
    or if no language was learned.  ``score`` is the share of the winner when
    languages are weighed by how well they compress the text (per word of
    the text, so it does not saturate for long ones); ties go to the language
    first by name.
    """
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        parser = worker_state(_Parser, model)
        for texts in batches:
            langs, scores = [], []
            for t in texts:
                bits = parser.costs(t.as_py() or "") if model.langs else None
                if bits is None:
                    langs.append(UNKNOWN)
                    scores.append(0.0)
                    continue
                best = int(bits.argmin())
                langs.append(model.langs[best])
                scores.append(float(1 / np.exp2(16 * (1 - bits / bits[best])).sum()))
            yield pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64())],
                                             ["lang", "score"])

    return F.arrow_udf(run, "struct<lang:string,score:double>")(text)
