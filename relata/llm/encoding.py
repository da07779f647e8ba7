"""Encode documents to token ids and back with a word-end BPE vocabulary.

The corpus's frequent words are encoded once and compiled into a lexicon
(:mod:`relata.llm.lexicon`) that every worker memory-maps.  Other words are
normalised, cut and merged exactly as the vocabulary prescribes.
"""

from __future__ import annotations

import unicodedata
from array import array
from collections.abc import Iterator
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from relata.llm.bpe import Merger
from relata.llm.lexicon import Lexicon, compile_lexicon
from relata.llm.worker import worker_state
from relata.session import job_dir, shared_dir

_CACHE_PARTS = 100_000
_PRETOKENS = regex.compile(r"\p{L}+|\p{N}|'(?:s|t|re|ve|m|ll|d)|[^\s\p{L}\p{N}]+")


def pretokens(text: str) -> list[str]:
    """Cut a text into contractions, runs of letters, single digits and runs of other signs.

    The text is put in NFC and lower-cased character by character first, so a
    final sigma is not special.
    """
    plain = text if text.isascii() else unicodedata.normalize("NFC", text).replace("Σ", "σ")
    return _PRETOKENS.findall(plain.lower())


def build_lexicon(docs: DataFrame, text_col: str, vocabulary_path: str, words: int = 50_000) -> str:
    """Compile the most frequent runs of letters of all texts, at most ``words``; return the file's name.

    Words are taken by levels of like frequency, each level whole or not at
    all, so the driver never receives more than it keeps.  The file is written
    to the shared folder and handed to every executor, also to ones that start
    later.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    merges = Merger(Path(vocabulary_path).read_text(encoding="utf-8"))
    counts = (docs.select(F.explode(F.split(F.lower(text_col), r"\P{L}+")).alias("word"))
              .groupBy("word").count().where("count > 1 and word != ''")
              .select("word", F.floor(16 * F.log2("count")).alias("level")).checkpoint())
    taken, lowest = 0, None
    for level in sorted(counts.groupBy("level").count().collect(), reverse=True):
        taken += level["count"]
        if taken > words:
            break
        lowest = level["level"]
    frequent = [] if lowest is None else [r["word"] for r in counts.where(F.col("level") >= lowest).select("word").collect()]
    data = compile_lexicon({w.encode(): merges.encode(w.encode()) for w in frequent if pretokens(w) == [w]})
    name = f"lexicon-{sha256(data).hexdigest()[:24]}.bin"
    path = f"{job_dir(spark, 'lexicon')}/{name}"
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    out = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(target)
    out.write(data)
    out.close()
    if name not in {Path(str(p)).name for p in spark.sparkContext.listFiles}:
        spark.sparkContext.addFile(path)
    return name


class _Encoder(dict):
    """Packed ids of each pre-token met lately.

    A full table becomes the older one of two, where pre-tokens that come
    again are found, so frequent ones are never merged anew.
    """

    def __init__(self, vocabulary: str, lexicon: str):
        self.merges = Merger(vocabulary)
        self.lexicon = Lexicon(SparkFiles.get(lexicon))
        self.older: dict[str, bytes] = {}
        special = self.merges.special
        self.marks = regex.compile("(" + "|".join(map(regex.escape, special)) + ")") if special else None

    def __missing__(self, part: str) -> bytes:
        if len(self) >= _CACHE_PARTS:
            self.older = dict(self)
            self.clear()
        ids = self.older.get(part)
        if ids is None:
            word = part.encode()
            ids = self.lexicon.get(word)
            if ids is None:
                ids = array("i", self.merges.encode(word)).tobytes()
        self[part] = ids
        return ids

    def encode(self, text: str) -> bytes:
        if self.marks is None or not any(mark in text for mark in self.merges.special):
            return b"".join(map(self.__getitem__, pretokens(text)))
        return b"".join(
            np.int32(self.merges.special[part]).tobytes() if at % 2 else
            b"".join(map(self.__getitem__, pretokens(part)))
            for at, part in enumerate(self.marks.split(text)))


def encode(text: Column, vocabulary_path: str, lexicon: str) -> Column:
    """The token ids of each whole text, as ``array<int>``.

    ``lexicon`` is the name :func:`build_lexicon` returned.  No tokens are
    added; special strings inside a text become their own ids.  NULL, empty
    and blank texts have no ids.
    """
    vocabulary = Path(vocabulary_path).read_text(encoding="utf-8")

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = worker_state(_Encoder, vocabulary, lexicon)
        for texts in batches:
            packed, ends = bytearray(), np.zeros(len(texts) + 1, np.int32)
            for place, t in enumerate(texts, 1):
                packed += encoder.encode(t.as_py() or "")
                ends[place] = len(packed) // 4
            yield pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(packed, np.int32)))
    return F.arrow_udf(run, "array<int>")(text)


def decode(ids: Column, vocabulary_path: str) -> Column:
    """The text of each list of ids: its pieces joined by single spaces.

    The vocabulary defines no other decoder, so word-end marks stay visible.
    NULL and empty lists give the empty text; ids outside the vocabulary are
    left out.
    """
    found = Merger(Path(vocabulary_path).read_text(encoding="utf-8")).pieces
    # One constant array; pieces hold no line breaks, and a missing id has an empty line.
    pieces = F.split(F.lit("\n".join(found.get(i, "") for i in range(max(found) + 1))), "\n")
    return F.coalesce(F.array_join(F.transform(ids, lambda i: F.nullif(F.get(pieces, i), F.lit(""))), " "), F.lit(""))
