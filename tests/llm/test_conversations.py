"""Conversation repair against a search through all edits; all turns are made up for the tests."""

import hashlib
import heapq
import random

import pytest

from relata.llm import conversations

NEXT = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}


def plain_edits(kinds):
    """The cheapest edits, by trying all of them in order of cost and letters."""
    waiting, seen = [(0, "", 0, "")], set()
    while True:
        cost, audit, at, last = heapq.heappop(waiting)
        if at == len(kinds) and last in ("", "a"):
            return cost, audit
        if (at, last) in seen:
            continue
        seen.add((at, last))
        moves = [(3, "I", at, role) for role in "ua"]
        if at < len(kinds):
            moves.append((4, "D", at + 1, None))
            if kinds[at] != "-":
                cut = 3 * kinds[at].isupper()
                moves += [(cut, "K", at + 1, kinds[at].lower()), *((3 + cut, "R", at + 1, role) for role in "ua")]
        for more, letter, to, role in moves:
            state = last if role is None else NEXT.get((last, role))
            if state is not None:
                heapq.heappush(waiting, (cost + more, audit + letter, to, state))


@pytest.mark.parametrize("block", [4096, 3, 1])
def test_edits_match_a_search_through_all(monkeypatch, block):
    monkeypatch.setattr(conversations, "_BLOCK", block)
    conversations.cheapest_edits.cache_clear()
    rng = random.Random(block)
    for _ in range(2000):
        kinds = "".join(rng.choice("suaxSUAX-") for _ in range(rng.randrange(12)))
        assert conversations.cheapest_edits(kinds) == plain_edits(kinds)
    conversations.cheapest_edits.cache_clear()


TURNS = [
    (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hi!"),
    (2, 1, "user", "And"), (2, 4, "assistant", "Yes."), (2, 4, "assistant", "Yes."), (2, None, "user", None),
    (3, 0, "assistant", "Welcome."),
    (4, 0, None, "\t\n "), (4, None, None, None),
    (None, 7, "user", "Who?"), (None, 8, "assistant", "Me.")]


def test_turns_are_repaired(spark):
    df = spark.createDataFrame([(*t, "x", 0) for t in TURNS], "conv_id long, turn long, role string, text string, place string, copy int")
    rows = sorted(conversations.repair(df).collect(), key=lambda r: (r["conv_id"] or 0, r["place"]))
    talks = {}
    for r in rows:
        talks.setdefault(r["conv_id"], []).append((r["edit"], r["turn"], r["role"], r["text"]))
    assert talks == {
        1: [("K", 0, "system", "Be kind."), ("K", 1, "user", "Hello?"), ("K", 2, "assistant", "Hi!")],
        2: [("D", None, "user", ""), ("K", 1, "user", "And"), ("K", 4, "assistant", "Yes."), ("D", 4, "assistant", "Yes.")],
        3: [("I", None, "user", ""), ("K", 0, "assistant", "Welcome.")],
        4: [("D", None, "", ""), ("D", 0, "", "\t\n ")],
        None: [("K", 7, "user", "Who?"), ("K", 8, "assistant", "Me.")]}
    reports = {r["conv_id"]: r for r in conversations.report(df).collect()}
    r = reports[2]
    assert (r["gaps"], r["blank"], r["duplicate"], r["truncated"], r["illegal"], r["cost"], r["audit"]) == (2, 1, 1, 1, 2, 11, "DKKD")
    for key, talk in talks.items():
        kept = "\n".join(f"{role}:{text}" for edit, _, role, text in talk if edit != "D")
        assert reports[key]["digest"] == hashlib.sha256(kept.encode()).hexdigest()
        assert reports[key]["audit"] == "".join(t[0] for t in talk)


def test_long_conversations_keep_their_texts_outside_memory(spark, monkeypatch):
    n = 9000
    df = spark.range(n).selectExpr("1L conv_id", "id turn", "if(id % 2 = 0, 'user', 'assistant') role",
                                   "concat(id, repeat(' word', 500), '.') text")
    r, = conversations.report(df).collect()
    text = "\n".join(f"{('user', 'assistant')[i % 2]}:{i}{' word' * 500}." for i in range(n))
    assert r["audit"] == "K" * n and r["cost"] == 0 and r["digest"] == hashlib.sha256(text.encode()).hexdigest()


def test_no_turns(spark):
    df = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert conversations.repair(df).collect() == conversations.report(df).collect() == []
