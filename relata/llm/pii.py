"""Find and mask personal data: e-mail and IP addresses, card and phone numbers.

Fixed patterns find the well-formed cases.  A conditional random field over
word shapes, trained from a small labelled table, adds cases the patterns
miss, such as card numbers with a mistyped digit or ``jane@example dot com``.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from relata.llm import crf
from relata.llm.crf import ChainModel
from relata.llm.worker import release_state

KINDS = ("email", "ip", "card", "phone")
_AT_ONCE = 1000  # texts decoded together; more would only take more memory
_WINDOW = 3  # words of context read on either side of a word with a digit or @
_LONGEST = 200  # words the field labels at once; longer runs are labelled in parts
_OVERLAP = 12  # words read on either side of a part, more than any address or number has

_LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_MARKS = re.compile(r"[0-9@]")
_WORDS = re.compile(r"\S+")

# Made-up examples for training; no value belongs to anyone.
# A tag names the kind of the words it encloses.
LABELLED = """
call me on <phone>+1 (212) 555-0147</phone> after six
my number is <phone>+44 20 7946 0958</phone> thanks
tel. <phone>+49 30 901820</phone> or <phone>+49 30 901821</phone>
phone <phone>(415) 555-0123</phone> between nine and five
the office answers <phone>+33 1 99 00 12 34</phone> every day
reach her at <phone>+1 (017) 555-7713</phone> on weekdays
lorem <phone>+1 (974) 555-3436</phone> ipsum dolor
dolor sit <phone>+34 912 345 678</phone> amet
fax <phone>555-0188</phone> for orders
ring <phone>020 7946 0321</phone> tonight
write to <email>jane.doe@example.com</email> today
send it to <email>info@mail.example.org</email> please
ipsum <email>und.34@mail7.example.com</email> dolor sit
amet. <email>sales77@shop.example.net</email> lorem
contact: <email>r.roe@example.co.uk</email> or the desk
my address is <email>jane@example dot com</email> for now
mail <email>support@example</email> with questions
card <card>4111 1111 1111 1111</card> expires soon
paid with <card>5500005555555559</card> yesterday
the number <card>2353820953013749</card> was read out
lorem ipsum <card>9807915762804490</card> dolor
sit <card>4550997810720808</card> amet <card>0759539412582376</card> elit
charge <card>3782-822463-10005</card> for the room
visa <card>4012-8888-8888-1881</card> on file
en de <card>7536784127813050</card> <card>4845168114407329</card> la mente
the <card>5927243074273351</card> of and
from host <ip>192.168.10.24</ip> at noon
login by <ip>97.51.17.173</ip> failed
lorem <ip>129.38.82.176</ip> ipsum
blocked <ip>10.0.0.7</ip> and <ip>10.0.0.8</ip> today
server <ip>203.0.113.9:8080</ip> answered
version 2.0 was released in 2004
licensed under the Apache License, Version 2.0.
see section 4.1.2 of the manual
the GNU General Public License, version 3.
released under CC BY-NC 4.0.
on 12.05.2019 we met 14 people
between 1999 and 2003 prices rose 12.5 percent
it cost $1,250.00 in total
chapter 7 has 120 pages
call it 42 or 43 if you like
at 10:30 on 2021-06-01 the train left
order 48213 shipped with 3 items
room 204 on floor 2
the population was 1200300 in 1950
ISBN 978-3-16-148410-0 is out of print
follow @example for news
token = "4f1d2a7781c94be0" was revoked
build 20240115 passed 381 tests
over 1000000 visitors came in 2018
scores were 3 - 2 and 4 - 1
""".strip().splitlines()


def _luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    odd = sum(map(int, digits[-1::-2]))
    return (odd + sum(2 * int(d) - 9 * (d > "4") for d in digits[-2::-2])) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int, str]]:
    """Leftmost addresses without overlap; each stretch before an ``@`` is read once."""
    free, at = 0, text.find("@")
    while at >= 0:
        before = text[free:at]
        start = free + len(before.rstrip(_LOCAL_PART))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end(), "email"
        free = domain.end() if domain else at + 1
        at = text.find("@", free)


def base_spans(text: str) -> list[tuple[int, int, str]]:
    """``(start, end, kind)`` of the well-formed cases, by start and kind."""
    found = []
    if "@" in text:
        found += _emails(text)
    if "." in text:
        found += [(*m.span(), "ip") for m in _IP.finditer(text)
                  if all(len(part) < 4 and int(part or 0) <= 255
                         for part in (p.lstrip("0") for p in m[0].split(".")))]
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and _luhn(digits):
            found.append((*m.span(), "card"))
    if "+" in text:
        found += [(*m.span(), "phone") for m in _PHONE.finditer(text) if 9 <= sum(map(str.isdigit, m[0])) <= 15]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


@lru_cache(maxsize=100_000)
def _short_shape(word: str) -> str:
    short = re.sub(r"[^\W\d_]+", "a", word)
    return re.sub(r"\d+", lambda m: f"9{min(len(m[0]), 5)}", short)[:24]


def _shape(word: str) -> str:
    """Letters as one ``a``, digit runs as ``9`` with their length up to 5, other signs as they are; 24 signs at most."""
    return _short_shape(word) if len(word) <= 80 else _short_shape.__wrapped__(word)  # long words are not worth keeping


def features(words: list[str]) -> list[list[str]]:
    """The features of each word: its own shape, digit count and its neighbours' shapes."""
    shapes = ["^", *map(_shape, words), "$"]
    plain = ["^", *(w.lower().strip(".,:;()") for w in words), "$"]
    return [[f"s{shapes[i]}", f"p{shapes[i - 1]}", f"n{shapes[i + 1]}", f"w{plain[i - 1]}",
             f"d{min(20, sum(map(str.isdigit, words[i - 1])))}", f"@{'@' in words[i - 1]}",
             f".{min(4, words[i - 1].strip('.').count('.'))}", "bias"] for i in range(1, len(words) + 1)]


def train(lines: list[str] | None = None) -> ChainModel:
    """Train the field from tagged lines (by default :data:`LABELLED`)."""
    sequences, truth = [], []
    for line in lines or LABELLED:
        words, labels = [], []
        for kind, inside, outside in re.findall(r"<(\w+)>(.*?)</\w+>|([^<]+)", line):
            own = (inside or outside).split()
            words += own
            labels += [f"{'I' if i else 'B'}-{kind}" if kind else "O" for i in range(len(own))]
        sequences.append(features(words))
        truth.append(labels)
    return crf.train(sequences, truth)


def _runs(text: str) -> list[list[re.Match]]:
    """Runs of words that have a digit or @ or stand close to such a word."""
    words = list(_WORDS.finditer(text))
    marked = np.array([bool(_MARKS.search(w[0])) for w in words])
    near = np.convolve(marked, np.ones(2 * _WINDOW + 1), "same")[:len(words)] > 0 if len(words) > 2 * _WINDOW \
        else np.full(len(words), marked.any())
    edges = np.flatnonzero(np.diff(np.concatenate([[0], near, [0]])))
    return [words[a:b] for a, b in zip(edges[::2], edges[1::2])]


def _labels(runs: list[list[re.Match]], model: ChainModel) -> list[list[str]]:
    """The label of every word.  Parts of a long run are read with the words around them, so no span is cut."""
    parts = [(i, at) for i, words in enumerate(runs) for at in range(0, len(words), _LONGEST)]
    parts.sort(key=lambda part: len(runs[part[0]]) - part[1])  # like lengths share a batch
    found = {}
    for first in range(0, len(parts), 256):
        batch = parts[first:first + 256]
        read = [runs[i][max(0, at - _OVERLAP):at + _LONGEST + _OVERLAP] for i, at in batch]
        for (i, at), labels in zip(batch, model.decode([features([w[0] for w in words]) for words in read])):
            before = min(at, _OVERLAP)
            found[i, at] = labels[before:before + _LONGEST]
    return [[x for at in range(0, len(words), _LONGEST) for x in found[i, at]] for i, words in enumerate(runs)]


def _labelled_spans(words: list[re.Match], labels: list[str]) -> list[tuple[int, int, str]]:
    """The labelled spans of a run, without the signs around them."""
    spans: list[tuple[int, int, str]] = []
    last = -1  # the latest labelled word
    for i, (word, label) in enumerate(zip(words, labels)):
        if label == "O":
            continue
        core, kind = word[0].strip("\"'.,;:!?*#%$&|<>=[]{}"), label[2:]
        start = word.start() + word[0].find(core)
        if core and label[0] == "I" and spans and spans[-1][2] == kind and last == i - 1:
            spans[-1] = spans[-1][0], start + len(core), kind
        elif core:
            spans.append((start, start + len(core), kind))
        last = i
    return spans


def _plausible(text: str, kind: str) -> bool:
    """Whether a labelled span has as much in it as its kind needs."""
    digits = sum(map(str.isdigit, text))
    return {"email": "@" in text, "ip": text.count(".") >= 3 and digits >= 4,
            "card": 12 <= digits <= 19, "phone": 7 <= digits <= 15}[kind]


def find_spans(texts: list[str], model: ChainModel) -> list[tuple[list, list]]:
    """``(base spans, spans the model adds)`` of each text.

    An added span never overlaps a base span.
    """
    base = [base_spans(t) if _MARKS.search(t) else [] for t in texts]
    runs, owner = [], []
    for i, t in enumerate(texts):
        if _MARKS.search(t):
            own = _runs(t)
            runs += own
            owner += [i] * len(own)
    added: list[list] = [[] for _ in texts]
    for i, words, labels in zip(owner, runs, _labels(runs, model)):
        added[i] += _labelled_spans(words, labels)
    results = []
    for t, own, more in zip(texts, base, added):
        taken = np.zeros(len(own), np.int64), np.zeros(len(own), np.int64)
        if own:
            taken = np.array([s[0] for s in own]), np.maximum.accumulate([s[1] for s in own])
        kept = []
        for start, end, kind in sorted(more):
            before = int(np.searchsorted(taken[0], end)) - 1
            if (before < 0 or taken[1][before] <= start) and _plausible(t[start:end], kind):
                kept.append((start, end, kind))
        results.append((own, kept))
    return results


_SPANS = "array<struct<start:int,end:int,kind:string>>"


def find(text: Column, model: ChainModel) -> Column:
    """Personal data in each whole text, as ``struct<base, added>`` of span lists.

    Spans are ``(start, end, kind)`` in code points, the end exclusive,
    sorted by start.  NULL and empty texts have none.
    """
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())]))

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        release_state()
        for texts in batches:
            found = [spans for first in range(0, len(texts), _AT_ONCE)
                     for spans in find_spans([t or "" for t in texts[first:first + _AT_ONCE].to_pylist()], model)]
            columns = [pa.array([[dict(zip(("start", "end", "kind"), s)) for s in row[side]] for row in found], kind)
                       for side in (0, 1)]
            yield pa.StructArray.from_arrays(columns, ["base", "added"])
    return F.arrow_udf(run, f"struct<base:{_SPANS},added:{_SPANS}>")(text)


def mask(text: Column, model: ChainModel) -> Column:
    """Each text with its personal data replaced by ``[email]``, ``[ip]``, ``[card]`` or ``[phone]``.

    Where spans overlap, the first by start is replaced whole and the rest of
    the others with it.  NULL stays NULL.
    """
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        release_state()
        for texts in batches:
            masked = []
            for first in range(0, len(texts), _AT_ONCE):
                plain = texts[first:first + _AT_ONCE].to_pylist()
                for t, (base, added) in zip(plain, find_spans([t or "" for t in plain], model)):
                    parts, at = [], 0
                    for start, end, kind in sorted(base + added):
                        if start >= at:
                            parts += [t[at:start], f"[{kind}]"]
                        at = max(at, end)
                    masked.append(t if t is None else "".join([*parts, t[at:]]))
            yield pa.array(masked, pa.string())
    return F.arrow_udf(run, "string")(text)
