"""Repairs against a search of all edits. All chat turns are made up for the test."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

import pytest

from streamstar.llm import conversation_repair
from streamstar.llm.conversation_repair import conversation_digests, repair_conversations

SCHEMA = "conv_id bigint, turn bigint, role string, text string, part string"


def cheapest(rows):
    """Least cost, then first edits, by trying every list of edits in that order."""
    todo = [(0, "", 0, ())]
    while todo:
        cost, edits, at, roles = heapq.heappop(todo)
        shape = "".join(r[0][:1] for r in roles)
        if at == len(rows) and re.fullmatch("(s?(ua)+)?", shape):
            return cost, edits, roles
        options = [("I", 2, at, (role, "")) for role in ("user", "assistant")] if cost < 3 * len(rows) else []
        if at < len(rows):
            role, text, fault = rows[at]
            options.append(("D", 3, at + 1, None))
            if fault not in ("blank", "duplicate"):
                extra = fault == "truncated"
                options.append(("K", extra, at + 1, (role, text)))
                options += [("R", 2 + extra, at + 1, (other, text)) for other in ("user", "assistant")]
        for edit, price, after, message in options:
            new = roles if message is None else (*roles, message)
            if re.fullmatch("s?(ua)*u?", "".join(r[0][:1] for r in new)):
                heapq.heappush(todo, (cost + price, edits + edit, after, new))


def expected(messages):
    rows = sorted(((t, r or " ", " " if x is None else x) if r else (t, " ", " " if x is None else x) for t, r, x in messages),
                  key=lambda m: (m[0] is not None, m[0] or 0, m[1], hashlib.sha256(m[2].encode()).digest()))
    faults, seen = [], set()
    for _, role, text in rows:
        end = text.rstrip(" \t\n\x0b\x0c\r")
        faults.append("blank" if not end else "duplicate" if (role, text) in seen else "" if end[-1] in ".!?" else "truncated")
        seen.add((role, text))
    turns = {t for t, _, _ in rows if t is not None}
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    cost, edits, roles = cheapest([(r, x, f) for (_, r, x), f in zip(rows, faults)])
    return (max(turns) - min(turns) + 1 - len(turns) if turns else 0, *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
            illegal, cost, edits, hashlib.sha256("\n".join(f"{r}:{x}" for r, x in roles).encode()).hexdigest())


@pytest.mark.parametrize("part_messages", [512, 2])
def test_repairs_equal_a_search_of_all_edits(spark, monkeypatch, part_messages):
    monkeypatch.setattr(conversation_repair, "PART_MESSAGES", part_messages)
    monkeypatch.setattr(conversation_repair, "MAX_RULES", 40)
    rng = random.Random(8)
    conversations = {}
    for i in range(250):
        messages, role = [], rng.choice(["system", "user"])
        for turn in range(rng.randrange(1, 7)):
            text = rng.choice(["Yes.", "No!", "Why?", "so then", "", " \n", f"Text {turn}.", "語.", None, "end. "])
            messages.append((turn if rng.random() < .9 else None, role, text))
            role = rng.choice(["user", "assistant"] * 4 + ["system", "tool", "", None]) if rng.random() < .3 else \
                "assistant" if role == "user" else "user"
            if rng.random() < .2:
                messages.append(messages[-1])
        conversations[i if i else None] = messages
    rows = [(c, *m, "x") for c, messages in conversations.items() for m in messages]
    rng.shuffle(rows)
    found = conversation_digests(repair_conversations(spark.createDataFrame(rows, SCHEMA).repartition(3))).collect()
    got = {r.conv_id: tuple(r)[1:] for r in found}
    assert len(found) == len(conversations)
    assert got == {c: expected(messages) for c, messages in conversations.items()}


def test_one_long_conversation_is_spread_over_parts(spark):
    n = 30_000
    rows = spark.range(n).selectExpr("7L AS conv_id", "id AS turn", "IF(id % 2 = 0, 'user', 'assistant') AS role",
                                     "IF(id % 3000 = 5, 'same words.', concat('Turn ', id, '.')) AS text")
    repaired = repair_conversations(rows).cache()
    assert repaired.count() > n // 1000 and repaired.selectExpr("max(size(messages))").first()[0] <= 520
    row = conversation_digests(repaired).first()
    # The same words at turns 5, 3005, ... stay once; each deleted answer also needs a new one.
    assert (row.gaps, row.duplicate, row.cost) == (0, 9, 9 * 5) and row.edits.count("I") == 9
    assert len(row.edits) == n + 9


def test_no_messages_give_no_rows(spark):
    assert conversation_digests(repair_conversations(spark.createDataFrame([], SCHEMA))).count() == 0
