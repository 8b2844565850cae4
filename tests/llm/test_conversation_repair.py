"""Conversation repair against a search over all edits. All messages are made up for these tests."""

from __future__ import annotations

import hashlib
import heapq
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skymesh.llm import conversation_repair as repair

MESSAGE = "conv_id long, turn long, role string, text string, kept string"


def cheapest(messages: list[tuple[str, str | None]]) -> tuple[int, str, list[tuple[str, int | None]]]:
    """Best-first search over (cost, audit): roles and faults in, cost, audit and resulting (role letter, message) out."""
    queue = [(0, "", 0, "", ())]
    seen = set()
    while True:
        cost, audit, at, tail, out = heapq.heappop(queue)
        if at == len(messages) and tail in ("", "a"):
            return cost, audit, list(out)
        if (at, tail) in seen:
            continue
        seen.add((at, tail))
        fits = "a" if tail == "u" else "u"
        heapq.heappush(queue, (cost + 5, audit + "I", at, fits, (*out, (fits, None))))
        if at < len(messages):
            role, fault = messages[at]
            heapq.heappush(queue, (cost + 2, audit + "D", at + 1, tail, out))
            if fault in (None, "truncated"):
                extra = 5 if fault else 0
                heapq.heappush(queue, (cost + 1 + extra, audit + "R", at + 1, fits, (*out, (fits, at))))
                if role == fits or (role == "s" and tail == ""):
                    heapq.heappush(queue, (cost + extra, audit + "K", at + 1, role, (*out, ("k", at))))


def expected(rows: list[tuple]) -> tuple:
    """The report's row for one conversation's (turn, role, text)."""
    rows = sorted(((t, r or "", x or "") for t, r, x in rows), key=lambda m: (m[0] is not None, m[0] or 0, m[1].encode(), m[2].encode()))
    seen, faults = set(), []
    for _, role, text in rows:
        bare = text.strip(" \t\n\x0b\f\r")
        faults.append("blank" if not bare else "duplicate" if (role, text) in seen else None if bare[-1] in ".!?" else "truncated")
        seen.add((role, text))
    turns = {t for t, _, _ in rows if t is not None}
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    initials = [r[:1] for _, r, _ in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    cost, audit, out = cheapest([(i if i in ("s", "u", "a") else "o", f) for i, f in zip(initials, faults)])
    name = {"u": "user", "a": "assistant"}
    text = "\n".join(f"{rows[at][1] if role == 'k' else name[role]}:{'' if at is None else rows[at][2]}" for role, at in out)
    return (gaps, *map(faults.count, ("blank", "duplicate", "truncated")), illegal, cost, audit, hashlib.sha256(text.encode()).hexdigest())


@settings(deadline=None, max_examples=300)
@given(st.text("suaoSUAO1234", min_size=1, max_size=14), st.integers(1, 14))
def test_parts_chain_to_the_cheapest_edits(symbols, cut):
    faults = [(s.translate(repair.TO_ROLE), "truncated" if s in repair.SHORT else "blank" if s in repair.FAULTY else None) for s in symbols]
    cost, audit, _ = cheapest(faults)
    head, tail = symbols[:cut], symbols[cut:]
    after = repair._before(repair.part_table(tail), repair.ENDING) if tail else None
    path, spent, place = repair.repair(head, after)
    rest, more, _ = repair.repair(tail, None, place) if tail else ("", 0, 0)
    assert ((path + rest).translate(str.maketrans("JS", "IR")), spent + more) == (audit, cost)


@pytest.mark.parametrize("part_bits", [12, 2])
def test_reports_equal_a_search_over_all_edits(spark, scratch, monkeypatch, part_bits):
    monkeypatch.setattr(repair, "PART_BITS", part_bits)
    rng = random.Random(part_bits)
    rows = []
    for conversation in [None, *range(60)]:
        for turn in range(rng.choice([1, 2, 5, 9, 40])):
            role = rng.choice(["user", "assistant", "user", "assistant", "system", "tool", "", None])
            text = rng.choice(["Yes.", "No!\n", "Why?", "a", " \t", "", None, "Ünd. so", f"{turn}.", f"{turn * 7}!", f"{turn}?"])
            rows += [(conversation, rng.choice([turn, turn, turn, turn + 3, None]), role, text, "user's")] * rng.choice([1, 1, 1, 2])
    rng.shuffle(rows)
    found = {r[0]: tuple(r[1:]) for r in repair.repair_report(spark.createDataFrame(rows, MESSAGE), scratch).collect()}
    assert found == {c: expected([r[1:4] for r in rows if r[0] == c]) for c in {r[0] for r in rows}}


def test_no_messages(spark, scratch):
    assert repair.repair_report(spark.createDataFrame([], MESSAGE), scratch).collect() == []
