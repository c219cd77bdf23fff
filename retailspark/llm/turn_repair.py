"""Repair of conversations whose turns are blank, repeated or out of turn.

A sound conversation is empty, or pairs of a user and an assistant turn after at
most one system turn.  The cheapest edits that get there come from aligning the
turns with each target of that form: a Wagner-Fischer table per target length,
cut to the band that the best cost so far leaves open.  Long conversations are
aligned in stretches from their end; all that a stretch needs to know of what
follows is the cheapest way on from each state of the form.

The alignment sees three facts per turn.  Texts only pass by when the edits are
applied, one turn at a time.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailspark.llm.batches import record_batch, sorted_runs

SPACE = "\x20\x09\x0a\x0b\x0c\x0d"
ROLES = {"u": "user", "a": "assistant"}
REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
STRETCH = 32
# Where a conversation can stand: nothing yet, a system turn only, a whole pair, half a pair.
_START, _SYSTEM, _PAIR, _HALF = range(4)
_MAX = 1 << 60


def _align(turns: tuple, target: str, limit: int) -> tuple[int, str] | None:
    """The cheapest edits from ``turns`` to the roles of ``target`` and their cost,
    or None beyond ``limit``.  Of equally cheap edits, the first by their initials.

    A turn is ``(initial of its role, must go, is truncated)``.
    """
    n, m = len(turns), len(target)

    def open_cells(i: int) -> range:
        # Before the cell with as many roles to make as turns left lie more inserts, after it more deletes.
        even = m - (n - i)
        return range(max(0, even - limit // INSERT), min(m, even + limit // DELETE) + 1)

    if limit < 0 or 0 not in open_cells(0):
        return None
    # left[i][j]: the cost of making target[j:] from turns[i:].
    left: list[dict] = [{} for _ in range(n + 1)]
    left[n] = {j: INSERT * (m - j) for j in open_cells(n) if "s" not in target[j:]}
    for i in range(n - 1, -1, -1):
        role, must_go, truncated = turns[i]
        below, row = left[i + 1], left[i]
        for j in reversed(open_cells(i)):
            cost = below.get(j, _MAX) + DELETE
            if j < m:
                wanted = target[j]
                if wanted != "s":
                    cost = min(cost, row.get(j + 1, _MAX) + INSERT)
                if not must_go and (role == wanted or wanted != "s"):
                    cost = min(cost, below.get(j + 1, _MAX) + truncated + (0 if role == wanted else REROLE))
            row[j] = cost
    total = left[0].get(0, _MAX)
    if total > limit:
        return None
    edits, i, j = [], 0, 0
    while i < n or j < m:
        here = left[i][j]
        if i < n and left[i + 1].get(j, _MAX) + DELETE == here:
            edits.append("D")
            i += 1
        elif j < m and target[j] != "s" and left[i].get(j + 1, _MAX) + INSERT == here:
            edits.append("I")
            j += 1
        else:
            edits.append("K" if turns[i][0] == target[j] else "R")
            i, j = i + 1, j + 1
    return total, "".join(edits)


def _targets(state: int, length: int) -> Iterator[tuple[str, int]]:
    """The roles that ``length`` turns can have from a state on, and where they lead."""
    pairs = "au" if state == _HALF else "ua"

    def ending(roles: str) -> int:
        return _HALF if roles[-1] == "u" else _PAIR

    if not length:
        yield "", state
        return
    roles = (pairs * (length // 2 + 1))[:length]
    yield roles, ending(roles)
    if state == _START:
        after = roles[: length - 1]
        yield "s" + after, ending(after) if after else _SYSTEM


def _stretch(turns: tuple, state: int, rest: tuple) -> tuple[int, str]:
    """The cheapest edits of a stretch that starts in ``state`` and of all that
    follows it, given those of the rest from each state."""
    best = (_MAX, "")
    # Lengths near the number of turns come first, so that the best cost soon bars the others.
    for length in sorted(range(2 * len(turns) + 4), key=lambda k: abs(k - len(turns))):
        for target, end in _targets(state, length):
            found = _align(turns, target, best[0] - rest[end][0])
            if found:
                best = min(best, (found[0] + rest[end][0], found[1] + rest[end][1]))
    return best


@lru_cache(20_000)
def _short_edits(turns: tuple) -> tuple[int, str]:
    return _edits(turns)


_END = ((0, ""), (INSERT * 2, "II"), (0, ""), (INSERT, "I"))


def _edits(turns: tuple) -> tuple[int, str]:
    rest = _END
    for at in range((len(turns) - 1) // STRETCH * STRETCH, 0, -STRETCH):
        part = turns[at : at + STRETCH]
        rest = tuple(_stretch(part, state, rest) for state in range(4))
    return _stretch(turns[:STRETCH], _START, rest)


def cheapest_edits(turns: tuple) -> tuple[int, str]:
    """The cost of the cheapest repair and the initials of its edits in order:
    Keep, Rerole, Delete and Insert.  Of equally cheap repairs, the first by
    its initials in ASCII.  A turn is ``(role's initial, must go, truncated)``."""
    return _short_edits(turns) if len(turns) <= STRETCH else _edits(turns)


def _turns(conversations: DataFrame) -> DataFrame:
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    return conversations.select("conv_id", "turn", role.alias("role"), text.alias("text")).withColumn(
        # The role's length keeps its end apart from the start of the text.
        "digest", F.unhex(F.md5(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text")))
    )


def _audits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    out: list[tuple] = []

    def batch() -> pa.RecordBatch:
        ids, *facts = zip(*out)
        out.clear()
        names = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")
        return record_batch(conv_id=pa.array(ids, kind), **dict(zip(names, map(pa.array, facts))))

    for (conv_id,), rows in sorted_runs(batches, 1):
        kind = rows.schema.field("conv_id").type
        turn = rows["turn"].drop_null().to_numpy()
        gaps = int(turn.max()) - int(turn.min()) + 1 - len(np.unique(turn)) if len(turn) else 0
        blank = rows["blank"].to_numpy()
        first = np.zeros(len(blank), bool)
        first[np.unique(rows["digest"].to_numpy().astype("S16"), return_index=True)[1]] = True
        repeated = ~blank & ~first
        truncated = rows["cut_off"].to_numpy() & ~blank & first
        roles = rows["initial"].to_pylist()
        cost, audit = cheapest_edits(tuple(zip(roles, (blank | repeated).tolist(), truncated.tolist())))
        illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))
        out.append((conv_id, gaps, int(blank.sum()), int(repeated.sum()), int(truncated.sum()), illegal, cost, audit))
        if len(out) == 5000:
            yield batch()
    if out:
        yield batch()


def audit_conversations(conversations: DataFrame) -> DataFrame:
    """``(conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit)`` for
    every conversation of ``(conv_id, turn, role, text)``.

    Turns go by number, NULL first, ties by role and text.  ``gaps`` counts the
    missing numbers between the first and the last.  A turn is blank, else a
    duplicate if role and text came before, else truncated if its text doesn't
    end in ``.``, ``!`` or ``?``.  ``illegal`` counts neighbours whose roles may
    not follow each other.  ``audit`` lists the cheapest edits, which cost 2 to
    change a role or insert an empty turn and 3 to delete one; blank turns and
    duplicates have to go, and a truncated turn that stays costs 1.

    NULL roles and texts count as empty; a NULL ``conv_id`` is a conversation of
    its own; other columns are ignored; no rows give no rows.
    """
    end = F.expr(f"trim(TRAILING '{SPACE}' FROM text)")
    facts = _turns(conversations).select(
        "conv_id",
        "turn",
        "role",
        "digest",
        F.substring("role", 1, 1).alias("initial"),
        (end == "").alias("blank"),
        (~F.right(end, F.lit(1)).isin(".", "!", "?")).alias("cut_off"),
    )
    placed = facts.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "digest")
    conv_id = conversations.schema["conv_id"].dataType.simpleString()
    return placed.mapInArrow(
        _audits,
        f"conv_id {conv_id}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string",
    )


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The turns that the edits leave.  Each conversation starts with a row that
    holds its audit; the others are its turns in order."""
    conv_id, edits, at, position, last = None, "", 0, 0, ""
    out: list[tuple] = []

    def place(role: str, text: str) -> None:
        nonlocal position, last
        out.append((conv_id, position, role, text))
        position, last = position + 1, role[:1]

    def inserts() -> None:
        nonlocal at
        while edits[at : at + 1] == "I":
            place(ROLES["a" if last == "u" else "u"], "")
            at += 1

    for batch in batches:
        for this_id, audit, role, text in zip(*(batch.column(i).to_pylist() for i in range(4))):
            if audit is not None:
                conv_id, edits, at, position, last = this_id, audit, 0, 0, ""
            else:
                edit, at = edits[at], at + 1
                if edit != "D":
                    place(role if edit == "K" else ROLES["a" if last == "u" else "u"], text)
            inserts()
        if out:
            ids, positions, roles, texts = zip(*out)
            out.clear()
            yield record_batch(
                conv_id=pa.array(ids, batch.schema.field(0).type),
                position=pa.array(positions, pa.int64()),
                role=pa.array(roles, pa.string()),
                text=pa.array(texts, pa.string()),
            )


def repair_conversations(conversations: DataFrame, audits: DataFrame) -> DataFrame:
    """``(conv_id, position, role, text)``: the turns of each conversation after
    the edits that ``audit_conversations`` found for it, counted from 0.

    A conversation's turns are in sequence within one partition.  Conversations
    of which no turn is left have no rows.
    """
    turns = _turns(conversations).select("conv_id", F.lit(None).cast("string").alias("audit"), "role", "text", "turn", "digest")
    heads = audits.select("conv_id", "audit")
    rows = heads.unionByName(turns, allowMissingColumns=True)
    # The audit comes first, then the turns in the order in which they were aligned.
    order = ("conv_id", F.col("audit").isNull(), "turn", "role", "digest")
    placed = rows.repartition("conv_id").sortWithinPartitions(*order).select("conv_id", "audit", "role", "text")
    conv_id = conversations.schema["conv_id"].dataType.simpleString()
    return placed.mapInArrow(_repaired, f"conv_id {conv_id}, position long, role string, text string")


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    conversation = None
    for batch in batches:
        kind = batch.column(0).type
        ids, digests = [], []
        for conv_id, _, role, text in zip(*(c.to_pylist() for c in batch.columns)):
            if conversation == (conv_id,):
                digest.update(b"\n")
            else:
                if conversation:
                    ids.append(conversation[0])
                    digests.append(digest.hexdigest())
                conversation, digest = (conv_id,), hashlib.sha256()
            digest.update(f"{role}:{text}".encode())
        yield record_batch(conv_id=pa.array(ids, kind), repaired_sha256=pa.array(digests, pa.string()))
    if conversation:
        yield record_batch(conv_id=pa.array(conversation, kind), repaired_sha256=pa.array([digest.hexdigest()]))


def repaired_digests(repaired: DataFrame) -> DataFrame:
    """``(conv_id, repaired_sha256)`` straight from ``repair_conversations``: the
    digest of each conversation's turns, written ``role:text``, one per line."""
    conv_id = repaired.schema["conv_id"].dataType.simpleString()
    return repaired.mapInArrow(_hashed, f"conv_id {conv_id}, repaired_sha256 string")
