"""Audits of conversations against a search over all edits, and their repair."""

from __future__ import annotations

import hashlib
import heapq
import random

from retailspark.llm import turn_repair as TR

SCHEMA = "conv_id long, turn int, role string, text string, audit string"


def _search(turns: tuple) -> tuple[int, str]:
    """The cheapest edits, first by initials, by trying every edit at every turn."""
    queue, done = [(0, "", 0, "")], set()
    while queue:
        cost, audit, i, last = heapq.heappop(queue)
        if i == len(turns) and last in ("", "a"):
            return cost, audit
        if (i, last) in done:
            continue
        done.add((i, last))
        wanted = "a" if last == "u" else "u"
        heapq.heappush(queue, (cost + 2, audit + "I", i, wanted))
        if i < len(turns):
            role, must_go, truncated = turns[i]
            heapq.heappush(queue, (cost + 3, audit + "D", i + 1, last))
            if not must_go:
                if role == "s" and last == "":
                    heapq.heappush(queue, (cost + truncated, audit + "K", i + 1, "s"))
                if role == wanted:
                    heapq.heappush(queue, (cost + truncated, audit + "K", i + 1, role))
                else:
                    heapq.heappush(queue, (cost + truncated + 2, audit + "R", i + 1, wanted))


def _random_turns(rng: random.Random, n: int) -> tuple:
    return tuple((rng.choice("uuuaaasx"), rng.random() < 0.2, rng.random() < 0.2) for _ in range(n))


def test_cheapest_edits_match_a_search():
    rng = random.Random(5)
    for n in [*range(9)] * 60 + [40, 70, 97, 130]:
        turns = _random_turns(rng, n)
        assert TR.cheapest_edits(turns) == _search(turns), turns


def test_long_conversations_end_and_keep_a_late_system_turn():
    turns = (("u", True, False),) * 500 + (("s", False, False),) + (("u", False, False), ("a", False, False)) * 1000
    assert TR.cheapest_edits(turns) == (1500, "D" * 500 + "K" * 2001)


# Made-up conversations: sound, damaged in each way, odd and empty ones.
TURNS = [
    (1, 0, "user", "Hello there.", "x"),
    (1, 1, "assistant", "Hello!", "x"),
    (2, 0, "system", "Be brief.", "x"),
    (2, 1, "user", " \t", "x"),
    (2, 3, "user", "What now?", "x"),
    (2, 3, "user", "What now?", "x"),
    (2, 6, "assistant", "It ends in the mid", "x"),
    (3, None, None, None, "x"),
    (None, 2, "assistant", "Alone.", "x"),
    (4, 1, "user", "caf\u00e9. \n", "x"),
    (5, 1, "user", "A no-break space is no white space.\u00a0", "x"),
]


def test_audits_and_repairs(spark):
    turns = spark.createDataFrame(TURNS, SCHEMA)
    audits = TR.audit_conversations(turns)
    found = {r.conv_id: tuple(r)[1:] for r in audits.collect()}
    assert found == {
        1: (0, 0, 0, 0, 0, 0, "KK"),
        2: (3, 1, 1, 1, 2, 7, "KDKDK"),
        3: (0, 1, 0, 0, 0, 3, "D"),
        None: (0, 0, 0, 0, 0, 2, "IK"),
        4: (0, 0, 0, 0, 0, 2, "KI"),
        5: (0, 0, 0, 1, 0, 3, "D"),
    }
    repaired = TR.repair_conversations(turns, audits)
    by_conversation: dict = {}
    for r in sorted(repaired.collect(), key=lambda r: r.position):
        by_conversation.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    assert by_conversation == {
        1: ["user:Hello there.", "assistant:Hello!"],
        2: ["system:Be brief.", "user:What now?", "assistant:It ends in the mid"],
        None: ["user:", "assistant:Alone."],
        4: ["user:caf\u00e9. \n", "assistant:"],
    }
    digests = {r.conv_id: r.repaired_sha256 for r in TR.repaired_digests(repaired).collect()}
    assert digests == {k: hashlib.sha256("\n".join(v).encode()).hexdigest() for k, v in by_conversation.items()}


def test_no_conversations(spark):
    turns = spark.createDataFrame([], SCHEMA)
    audits = TR.audit_conversations(turns)
    assert audits.count() == 0
    assert TR.repaired_digests(TR.repair_conversations(turns, audits)).count() == 0
