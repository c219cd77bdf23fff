"""Chat formatting whose output reads back as exactly the turns that went in.

A turn is rendered as ``### role: text </turn>`` and a line end.  Every
rendered turn is parsed again with the grammar below; if the turn found is not
the one given, because its text holds control strings, the text is escaped and
its role marked with ``*``.

    conversation = { "### " role ["*"] ": " text " </turn>\\n" }

Neither ``###`` nor ``</turn>`` can stand in a text that the parser accepts.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailspark.llm.batches import record_batch

# A conversation longer than this is returned in several parts, cut between turns.
PART_CHARS = 1 << 22
_TURN = re.compile(r"### ([^:*#<\s]*)(\*?): ((?:[^#<]|#(?!##)|<(?!/turn>))*) </turn>\n")


def escape(text: str) -> str:
    """A form of ``text`` without control strings; ``unescape`` undoes it."""
    return re.sub(r"#(?=##)|<(?=/turn>)", r"\g<0>\\", text.replace("\\", "\\\\"))


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def parse(formatted: str) -> list[tuple[str, str]]:
    """The ``(role, text)`` turns of a formatted conversation."""
    turns, at = [], 0
    while at < len(formatted):
        found = _TURN.match(formatted, at)
        if not found:
            raise ValueError(f"no turn at character {at}")
        role, escaped, text = found.groups()
        turns.append((unquote(role), unescape(text) if escaped else text))
        at = found.end()
    return turns


def render(role: str, text: str) -> tuple[str, int, int]:
    """A formatted turn, and where its text starts and ends in it."""
    name = quote(role, safe="")
    for mark, body in (("", text), ("*", escape(text))):
        formatted = f"### {name}{mark}: {body} </turn>\n"
        try:
            if parse(formatted) == [(role, text)]:
                start = len(name) + len(mark) + 6
                return formatted, start, start + len(body)
        except ValueError:
            continue
    raise AssertionError("an escaped turn reads back as itself")


def _format(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    part = TaskContext.get().partitionId() << 32
    conversation, pieces, spans, size = None, [], [], 0

    def out():
        return record_batch(
            conv_id=pa.array([conversation[0]], kind),
            part=pa.array([part], pa.int64()),
            formatted=pa.array(["".join(pieces)], pa.string()),
            loss=pa.array([spans], pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
        )

    for batch in batches:
        kind = batch.column(0).type
        for conv, role, text in zip(*(c.to_pylist() for c in batch.columns)):
            if conversation != (conv,) or size >= PART_CHARS:
                if pieces:
                    yield out()
                conversation, pieces, spans, size, part = (conv,), [], [], 0, part + 1
            formatted, start, end = render(role or "", text or "")
            if role == "assistant":
                spans.append({"start": size + start, "end": size + end})
            pieces.append(formatted)
            size += len(formatted)
    if pieces:
        yield out()


def format_conversations(turns: DataFrame) -> DataFrame:
    """``(conv_id, part, formatted, loss)`` from rows of ``(conv_id, turn, role, text)``.

    ``loss`` lists the character spans of ``formatted`` that training counts:
    the texts of assistant turns.  Most conversations are one row; very long
    ones are several, in the order of ``part``, each made of whole turns.

    NULL roles and texts count as empty, NULL turns come first, rows with a
    NULL ``conv_id`` are one conversation, and rows with the same turn number,
    repeated rows included, all stay, in order of role and text.
    """
    keys = ["conv_id", "turn", "role", "text"]
    ordered = turns.select(*keys).repartitionByRange(*keys).sortWithinPartitions(*keys)
    kind = turns.schema["conv_id"].dataType.simpleString()
    return ordered.select("conv_id", "role", "text").mapInArrow(
        _format, f"conv_id {kind}, part long, formatted string, loss array<struct<start: long, end: long>>"
    )


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def out():
        return record_batch(
            conv_id=pa.array([conversation[0]], kind),
            n_turns=pa.array([turns], pa.int64()),
            turns_sha256=pa.array([whole.hexdigest()]),
            loss_chars=pa.array([loss_chars], pa.int64()),
            loss_sha256=pa.array([loss.hexdigest()]),
            formatted_chars=pa.array([chars], pa.int64()),
        )

    conversation = None
    for batch in batches:
        kind = batch.column(0).type
        for conv, _, formatted, spans in zip(*(c.to_pylist() for c in batch.columns)):
            if conversation != (conv,):
                if conversation:
                    yield out()
                conversation, turns, chars, loss_chars = (conv,), 0, 0, 0
                whole, loss = hashlib.sha256(), hashlib.sha256()
            for role, text in parse(formatted):
                whole.update(f"{role}\n{text}\n".encode())
                turns += 1
            for span in spans:
                text = formatted[span["start"] : span["end"]]
                text = unescape(text) if formatted[span["start"] - 3] == "*" else text
                loss.update(text.encode())
                loss_chars += len(text)
            chars += len(formatted)
    if conversation:
        yield out()


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """One row per conversation, read back from ``format_conversations`` output:
    ``conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars``.

    ``turns_sha256`` covers role, line end, text, line end of each turn, and
    ``loss_sha256`` the text under the loss spans, both unescaped.  Tasks hold
    one part at a time, however long a conversation is.
    """
    kind = formatted.schema["conv_id"].dataType.simpleString()
    ordered = formatted.select("conv_id", "part", "formatted", "loss").repartition("conv_id")
    return ordered.sortWithinPartitions("conv_id", "part").mapInArrow(
        _digest,
        f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long",
    )
