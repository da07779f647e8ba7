"""Repair of conversations whose turns are missing, repeated, cut short or out of role.

A sound conversation is empty, or an optional system turn followed by pairs of
a user and an assistant turn.  Turns can be kept (``K``), given another role
(``R``), deleted (``D``) or inserted without text (``I``).  The cheapest edits
are found by dynamic programming over the turns; among equally cheap ones,
that with the smallest letters wins.

Defined results: a NULL role or text counts as empty; turns without a number
come first; turns with equal numbers are ordered by role and text.  A blank
turn and a turn whose role and text occurred before are always deleted.
"""

from __future__ import annotations

import hashlib
import pickle
from collections.abc import Iterator
from functools import lru_cache
from tempfile import SpooledTemporaryFile

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DELETE, RENAME, INSERT, CUT_SHORT = 4, 3, 3, 3  # what each edit costs, and leaving a turn cut short
_NEVER = 1 << 20
_SPACES = " \t\n\r\x0b\x0c"
_BLOCK = 4096  # turns ranked at once
_IN_MEMORY = 1 << 24  # bytes of a conversation's text held before they go to a scratch file

# What may come next: nothing, a system turn, the first user turn, an assistant turn, another user turn.
_NOTHING, _SYSTEM, _FIRST, _ANSWER, _NEXT = range(5)
_AFTER = {_FIRST: _ANSWER, _ANSWER: _NEXT, _NEXT: _ANSWER}
_ROLES = {_FIRST: "user", _ANSWER: "assistant", _NEXT: "user"}
_DROPPED = "-"  # the kind of a turn that has to go


@lru_cache(maxsize=10_000)
def _step(later: tuple[int, ...], kind: str) -> tuple[tuple[int, ...], int, tuple[tuple[str, int, bool], ...]]:
    """The costs before a turn from those after it.

    ``kind`` is the initial of the turn's role, in upper case if the turn is
    cut short; empty at the end.  Costs are given less their minimum, which
    is returned beside them, so few different ones occur.  The third result
    holds each state's cheapest edit (letter, next state, whether it uses up the
    turn); of equally cheap ones the smallest letter.  No two edits of a state
    share a letter.
    """
    edits: list[list[tuple[int, str, int, bool]]] = [[] for _ in later]
    for state, own in enumerate(edits):
        if not kind:
            own.append((0 if state in (_NOTHING, _NEXT) else _NEVER, "", state, True))
            continue
        own.append((later[state] + DELETE, "D", state, True))
        extra = CUT_SHORT * kind.isupper()
        if state == _SYSTEM and kind in "sS":
            own.append((later[_FIRST] + extra, "K", _FIRST, True))
        if state in _AFTER and kind != _DROPPED:
            to = _AFTER[state]
            if kind.lower() == _ROLES[state][0]:
                own.append((later[to] + extra, "K", to, True))
            own.append((later[to] + RENAME + extra, "R", to, True))
    for state in (_ANSWER, _FIRST, _NEXT):  # an insertion leads on to the same turn
        to = _AFTER[state]
        edits[state].append((min(edits[to])[0] + INSERT, "I", to, False))
    best = [min(own) for own in edits]
    base = min(b[0] for b in best)
    return tuple(min(b[0] - base, _NEVER) for b in best), base, tuple(b[1:] for b in best)


def _least_paths(moves: list[tuple[tuple[str, int, bool], ...]], starts: list[int]) -> tuple[int, list[int]]:
    """The start with the smallest letters, and the nodes on its way through one block of turns.

    Node ``5 * turn + state`` points to where its cheapest edit leads.
    Pointers are doubled, and nodes are ranked by their next 1, 2, 4, ...
    letters, until every way has left the block.
    """
    tables: dict[tuple, int] = {}
    used = np.array([tables.setdefault(m, len(tables)) for m in moves])
    letters = np.array([[ord(e[0] or "\0") for e in m] for m in tables])[used].ravel()
    steps = np.array([[5 * e[2] + e[1] - s for s, e in enumerate(m)] for m in tables])[used].ravel()
    n = len(letters)
    jump = np.concatenate([np.arange(n) + steps, np.arange(n, n + 5)])
    rank = np.concatenate([letters, np.zeros(5, np.int64)])
    jumps = [jump]
    while (jump[starts] < n).any():
        rank = np.unique(rank * (rank.max() + 1) + rank[jump], return_inverse=True)[1]
        jump = jump[jump]
        jumps.append(jump)
    start = min(starts, key=lambda s: rank[s])
    path = np.array([start])
    for jump in jumps:
        path = np.concatenate([path, jump[path]])
    return start, path[:int(np.searchsorted(path, n)) + 1].tolist()


@lru_cache(maxsize=20_000)
def cheapest_edits(kinds: str) -> tuple[int, str]:
    """``(cost, letters)`` of the best repair of turns of these kinds.

    A kind is ``s``, ``u``, ``a`` or ``x`` (any other role), in upper case if
    the turn is cut short, or ``-`` if it has to be deleted.
    """
    costs, total, moves = _step((0,) * 5, "")
    moves_of = [moves]
    for kind in reversed(kinds):
        costs, more, moves = _step(costs, kind)
        total += more
        moves_of.append(moves)
    moves_of.reverse()
    states = [s for s in (_NOTHING, _SYSTEM, _FIRST) if costs[s] == min(costs[:3])]
    total += min(costs[:3])
    # Ways of equal letters so far go on side by side; they part in a later block or meet in one state.
    audit: list[str] = []
    for at in range(0, len(moves_of), _BLOCK):
        block = moves_of[at:at + _BLOCK]
        ways = {}
        while states:
            start, path = _least_paths(block, states)
            letters = "".join(block[node // 5][node % 5][0] for node in path[:-1])
            if ways and letters != next(iter(ways.values())):
                break
            ways[path[-1] - 5 * len(block)] = letters
            states.remove(start)
        audit.append(next(iter(ways.values())))
        states = list(ways)
    return total, "".join(audit)


def _kind(role: str, text: str, repeated: bool) -> tuple[str, str]:
    """The fault of a turn (or none) and its kind for :func:`cheapest_edits`."""
    said = text.rstrip(_SPACES)
    if not said:
        return "blank", _DROPPED
    if repeated:
        return "duplicate", _DROPPED
    kind = role[:1] if role[:1] in ("s", "u", "a") else "x"
    return ("", kind) if said[-1] in ".!?" else ("truncated", kind.upper())


class _Conversation:
    """The turns of one conversation in order, with their texts outside memory if there are many."""

    def __init__(self, key: int | None):
        self.key, self.kinds, self.last_role, self.last_turn = key, [], None, None
        self.counts = dict.fromkeys(("gaps", "blank", "duplicate", "truncated", "illegal"), 0)
        self.spool = SpooledTemporaryFile(_IN_MEMORY)

    def add(self, turn: int | None, role: str, text: str, repeated: bool) -> None:
        fault, kind = _kind(role, text, repeated)
        self.kinds.append(kind)
        if fault:
            self.counts[fault] += 1
        if self.last_role is not None and self.last_role[:1] + role[:1] not in ("su", "ua", "au"):
            self.counts["illegal"] += 1
        self.last_role = role
        if None not in (turn, self.last_turn):
            self.counts["gaps"] += max(0, turn - self.last_turn - 1)
        self.last_turn = turn
        pickle.dump((turn, role, text), self.spool)

    def edits(self) -> tuple[int, str]:
        return cheapest_edits("".join(self.kinds))

    def repaired(self) -> Iterator[tuple[str, int | None, str, str]]:
        """``(letter, turn, role, text)`` after each edit, deleted turns included."""
        self.spool.seek(0)
        state = None
        for letter in self.edits()[1]:
            turn, role, text = (None, "", "") if letter == "I" else pickle.load(self.spool)
            if letter != "D":
                if letter == "K":
                    state = _SYSTEM if role[:1] == "s" else _ANSWER if role[:1] == "a" else _FIRST
                else:
                    state = _ANSWER if state == _FIRST else _FIRST
                    role = _ROLES[state]
            yield letter, turn, role, text


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[_Conversation]:
    current = None
    for batch in batches:
        for key, turn, role, text, copy in zip(*(column.to_pylist() for column in batch.columns)):
            if current is None or key != current.key:
                if current is not None:
                    yield current
                current = _Conversation(key)
            current.add(turn, role, text, copy > 1)
    if current is not None:
        yield current


def _in_order(turns: DataFrame, id_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """All turns, those of a conversation together and in order, numbered among their copies."""
    plain = turns.select(F.col(id_col).cast("long").alias("id"), F.col(turn_col).cast("long").alias("turn"),
                         F.coalesce(role_col, F.lit("")).alias("role"), F.coalesce(text_col, F.lit("")).alias("text"))
    copies = Window.partitionBy("id", "role", "text").orderBy("turn")
    return (plain.repartition("id").withColumn("copy", F.row_number().over(copies))
            .sortWithinPartitions("id", "turn", "role", "text", "copy"))


def repair(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
           text_col: str = "text") -> DataFrame:
    """Every turn after its edit: ``(id_col, place, edit, turn, role, text)``.

    ``place`` counts a conversation's edits from 0.  Deleted turns stay in,
    with ``edit`` ``D``; inserted ones have no turn number and no text.
    A task reads one conversation at a time and keeps a few bytes of each
    turn; long conversations' texts wait in a scratch file.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for talk in _conversations(batches):
            rows = []
            for place, edited in enumerate(talk.repaired()):
                rows.append((talk.key, place, *edited))
                if len(rows) == _BLOCK:
                    yield _batch(rows, kinds)
                    rows = []
            if rows:
                yield _batch(rows, kinds)

    kinds = {id_col: pa.int64(), "place": pa.int64(), "edit": pa.string(), "turn": pa.int64(), "role": pa.string(),
             "text": pa.string()}
    return _in_order(turns, id_col, turn_col, role_col, text_col).mapInArrow(
        run, f"`{id_col}` long, place long, edit string, turn long, role string, text string")


def report(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
           text_col: str = "text") -> DataFrame:
    """Per conversation its faults, the cost and letters of its repair, and a digest of the repaired text.

    ``gaps`` counts missing turn numbers, ``illegal`` neighbours whose roles do
    not follow each other.  ``digest`` is the SHA-256 of the ``role:text``
    lines that :func:`repair` leaves.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for talk in _conversations(batches):
            digest, between = hashlib.sha256(), b""
            for letter, _, role, text in talk.repaired():
                if letter != "D":
                    digest.update(between + f"{role}:{text}".encode())
                    between = b"\n"
            rows.append((talk.key, *talk.counts.values(), *talk.edits(), digest.hexdigest()))
            if len(rows) == _BLOCK:
                yield _batch(rows, kinds)
                rows = []
        if rows:
            yield _batch(rows, kinds)

    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    kinds = {id_col: pa.int64(), **dict.fromkeys(counts, pa.int64()), "audit": pa.string(), "digest": pa.string()}
    return _in_order(turns, id_col, turn_col, role_col, text_col).mapInArrow(
        run, f"`{id_col}` long, {' long, '.join(counts)} long, audit string, digest string")


def _batch(rows: list[tuple], kinds: dict[str, pa.DataType]) -> pa.RecordBatch:
    return pa.record_batch([pa.array(column, kind) for column, kind in zip(zip(*rows), kinds.values())], list(kinds))
