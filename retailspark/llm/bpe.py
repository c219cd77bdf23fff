"""Byte-pair encoding and decoding of texts of any length.

Byte-pair merging never crosses white space for the vocabularies served here,
so a text is the concatenation of its words, and each distinct word is encoded
once.  Long texts are cut into leaves that Spark tasks encode in parallel.  A
long stretch without white space is cut as well, in the middle of what would
merge: the leaves' tokens are then joined pairwise, as a tree.  At each join a
window of tokens around it is encoded again and grown until its first and last
token are those that both sides had there; the tokens beyond stay as they are.

Why that is exact: a token sequence is the encoding of its text if and only if
each two neighbours are the encoding of theirs, and the agreement keeps every
pair outside the window as it was.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.models import BPE

from retailspark.llm.batches import record_batch, sorted_runs

# Texts up to this length are encoded whole; longer ones in leaves of about this length.
LEAF_CHARS = 1 << 16
# Words met lately are remembered in two lots of this size; the older one goes at once.
_REMEMBERED_WORDS = 75_000
_TEXTS_AT_ONCE = 128
_TEXT, _PIECES, _INNER, _END = range(4)


class Encoder:
    """Encodes with one tokenizer definition (the JSON text of its file)."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        whole = self._ids("ab 12\n<c> ")
        if not whole or whole != self._ids("ab") + self._ids("12") + self._ids("<c>") or self._ids(" "):
            raise ValueError("the tokenizer must drop white space and never merge across it")
        self.definition = definition
        self.forget()
        self.specials = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self._inner: BPE | None = None

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """The ids of each UTF-8 text as little-endian unsigned 32-bit integers."""
        words = [text.split() for text in texts]
        if len(self.known) > _REMEMBERED_WORDS:
            self.known, self.older = {}, self.known
        known, older, new = self.known, self.older, []
        for word in set().union(*words):
            if word not in known:
                if (ids := older.get(word)) is None:
                    new.append(word)
                else:
                    known[word] = ids
        found = self.tokenizer.encode_batch_fast([w.decode() for w in new], add_special_tokens=False)
        known.update((w, np.array(e.ids, "<u4").tobytes()) for w, e in zip(new, found))
        return [b"".join(map(known.__getitem__, w)) for w in words]

    def forget(self) -> None:
        """Drop the remembered words."""
        self.known: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}

    def piece(self, piece: str, ends: bool = True) -> list[int]:
        """Ids of a piece in the model's alphabet, or of a part that does not end one."""
        if ends:
            return [t.id for t in self.tokenizer.model.tokenize(piece)]
        if self._inner is None:
            model = json.loads(self.definition)["model"]
            merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
            self._inner = BPE(vocab=model["vocab"], merges=merges)
        return [t.id for t in self._inner.tokenize(piece)]

    def leaves(self, text: str, size: int) -> Iterator[tuple[int, str]]:
        """``(kind, part)`` of a long text, in order, each about ``size`` characters."""
        start = 0
        while start < len(text):
            stop = min(start + size, len(text))
            if stop < len(text) and (after := _space.search(text, stop)) is not None:
                stop = after.start()
            elif stop < len(text):
                stop = len(text)
            if stop - start <= 2 * size:
                yield _TEXT, text[start:stop]
            else:
                # The stretch from the last white space on has no other within reach.
                cut = max(text.rfind(c, start, start + size) for c in " \t\n\r\v\f")
                cut = max(cut, start)
                yield _TEXT, text[start:cut]
                yield from self._unsplit(text[cut:stop].strip(" \t\n\r\v\f"), size)
            start = stop

    def _unsplit(self, text: str, size: int) -> Iterator[tuple[int, str]]:
        special = re.compile("(" + "|".join(map(re.escape, self.specials)) + ")" if self.specials else "(?!)()")
        for part in special.split(text):
            if part in self.specials:
                yield _TEXT, part
                continue
            normal = self.tokenizer.normalizer.normalize_str(part) if self.tokenizer.normalizer else part
            short, held = [], 0
            for piece, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(normal):
                if len(piece) <= size:
                    short.append(piece)
                    held += len(piece)
                if held > size or len(piece) > size and short:
                    yield _PIECES, " ".join(short)  # the model's alphabet has no space
                    short, held = [], 0
                if len(piece) > size:
                    yield from ((_INNER, piece[i : i + size]) for i in range(0, len(piece) - size, size))
                    yield _END, piece[(len(piece) - 1) // size * size :]
            if short:
                yield _PIECES, " ".join(short)

    def leaf(self, kind: int, part: str) -> bytes:
        if kind == _TEXT:
            return self.encode([part.encode()])[0]
        ids = [i for p in part.split(" ") for i in self.piece(p)] if kind == _PIECES else self.piece(part, kind == _END)
        return np.array(ids, "<u4").tobytes()

    def join(self, left: list[int], right: list[int], ends: bool) -> list[int]:
        """The encoding of two neighbouring parts of a piece from theirs."""
        token, suffix = self.tokenizer.id_to_token, self.tokenizer.model.end_of_word_suffix or ""
        width = 1
        while True:
            a, b = left[-width:], right[:width]
            at_end = ends and width >= len(right)
            window = "".join(map(token, a + b))
            window = self.piece(window.removesuffix(suffix) if at_end else window, at_end)
            same_left = width >= len(left) or window[0] == a[0]
            same_right = width >= len(right) or window[-1] == b[-1]
            if same_left and same_right:
                return left[: len(left) - len(a)] + window + right[len(b) :]
            width *= 2

    def join_all(self, parts: list[list[int]]) -> list[int]:
        """The encoding of a piece from those of its consecutive parts."""
        while len(parts) > 1:
            pairs = [parts[i : i + 2] for i in range(0, len(parts), 2)]
            parts = [self.join(*p, ends=i == len(pairs) - 1) if len(p) == 2 else p[0] for i, p in enumerate(pairs)]
        return parts[0]


_space = re.compile(r"[ \t\n\r\v\f]")
_encoders: dict[str, Encoder] = {}


def encoder(definition: str) -> Encoder:
    """The worker's encoder, kept from one task to the next."""
    if definition not in _encoders:
        # Spark runs a task per core; threads of their own would only take memory.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        _encoders.clear()
        _encoders[definition] = Encoder(definition)
    return _encoders[definition]


def _tasks(definition: Callable[[], str], leaf_chars: int):
    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _TEXTS_AT_ONCE):
                part = batch.slice(start, _TEXTS_AT_ONCE)
                ids = encoder(definition()).encode([t.encode() if t else b"" for t in part.column(1).to_pylist()])
                yield record_batch(id=part.column(0), token_ids=pa.array(ids, pa.binary()))
        # Workers live on after a task; other jobs need their memory.
        for used in _encoders.values():
            used.forget()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, text in enumerate(batch.column(2).to_pylist()):
                kinds, parts = zip(*encoder(definition()).leaves(text, leaf_chars))
                n = len(parts)
                yield record_batch(
                    row=pa.array([batch.column(0)[i].as_py()] * n, pa.int64()),
                    leaf=pa.array(range(n), pa.int64()),
                    id=pa.array([batch.column(1)[i].as_py()] * n, batch.column(1).type),
                    kind=pa.array(kinds, pa.int32()),
                    part=pa.array(parts, pa.string()),
                )

    def leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = map(encoder(definition()).leaf, batch.column(3).to_pylist(), batch.column(4).to_pylist())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:4], pa.array(list(ids), pa.binary())], names=["row", "leaf", "id", "kind", "token_ids"]
            )

    def tree(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, doc in sorted_runs(batches, 1):
            out, parts = [], []
            for kind, ids in zip(doc.column("kind").to_pylist(), doc.column("token_ids").to_pylist()):
                if kind in (_INNER, _END):
                    parts.append(np.frombuffer(ids, "<u4").tolist())
                if kind == _END:
                    ids = np.array(encoder(definition()).join_all(parts), "<u4").tobytes()
                    parts = []
                if kind != _INNER:
                    out.append(ids)
            yield record_batch(id=doc.column("id").combine_chunks()[:1], token_ids=pa.array([b"".join(out)], pa.binary()))

    return whole, cut, leaves, tree


def encode_texts(
    docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text", leaf_chars: int = LEAF_CHARS
) -> DataFrame:
    """``(id_col, n_tokens, token_ids)`` for every row of ``docs``.

    ``token_ids`` holds the ids as little-endian unsigned 32-bit integers, the
    form training shards store.  No special tokens are added; their strings in
    a text become their ids.  NULL and empty texts have no tokens.  Repeated
    rows give repeated results, and other columns are ignored.
    """
    sent = docs.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_text())
    whole, cut, leaves, tree = _tasks(lambda: sent.value, leaf_chars)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    result = f"id {id_type}, token_ids binary"
    is_long = F.coalesce(F.length("text"), F.lit(0)) > leaf_chars
    short = texts.where(~is_long).mapInArrow(whole, result)
    long_ = (
        texts.where(is_long)
        .select(F.monotonically_increasing_id().alias("row"), "id", "text")
        .mapInArrow(cut, f"row long, leaf long, id {id_type}, kind int, part string")
        .repartition("row", "leaf")
        .mapInArrow(leaves, f"row long, leaf long, id {id_type}, kind int, token_ids binary")
        .repartition("row")
        .sortWithinPartitions("row", "leaf")
        .mapInArrow(tree, result)
    )
    return short.unionByName(long_).select(
        F.col("id").alias(id_col), (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"), "token_ids"
    )


def decode_ids(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """``encoded`` with the text of its ``token_ids`` as ``decoded``; a column
    of that name is replaced.  NULL ids decode to the empty text."""
    sent = encoded.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_text())
    kept = encoded.drop("decoded")
    at = kept.columns.index("token_ids")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = Tokenizer.from_str(sent.value)
        for batch in batches:
            for start in range(0, batch.num_rows, _TEXTS_AT_ONCE):
                part = batch.slice(start, _TEXTS_AT_ONCE)
                ids = [np.frombuffer(x or b"", "<u4").tolist() for x in part.column(at).to_pylist()]
                texts = [tokenizer.decode(x, skip_special_tokens=False) for x in ids]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], names=[*part.schema.names, "decoded"])

    schema = kept.withColumn("decoded", F.lit("")).schema
    return kept.mapInArrow(decode, schema)
