"""Removal of long passages that occur more than once in a corpus.

Every byte covered by a string of ``LENGTH`` bytes that also starts elsewhere
goes.  Each such window is assigned to the least hash of ``GRAM`` bytes inside
it, its anchor.  Equal windows have equal anchors, so only texts around equal
anchors need to be compared.  The windows of one anchor are neighbours and make
a piece of text; pieces that occur twice as a whole are found by counting.  The
other pieces of a repeated anchor meet in one task, which builds their suffix
array and reads repeated windows off the common prefixes of neighbours.  Where
an anchor has too many pieces for that, they are cut in halves, by distance from
the anchor, and only those that share what all windows of the half contain stay
together.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailspark.llm.batches import record_batch, sorted_runs
from retailspark.llm.suffixes import shares_prefix, suffix_array
from retailspark.llm.words import mix
from retailspark.session import ensure_checkpoint_dir

LENGTH, GRAM = 400, 50
# Up to this number, pieces are sorted together in one task.  Larger groups are cut first.
SORTED_PIECES = 200
_SORTED_BYTES = 1 << 18
_BASE = 0x9E3779B97F4A7C15
_CHUNK = 1 << 20


def _powers(base: int) -> np.ndarray:
    out = np.full(_CHUNK + LENGTH + 1, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWERS, _INVERSE = _powers(_BASE), _powers(pow(_BASE, -1, 1 << 64))
_BYTES = mix(np.arange(1, 257, dtype=np.uint64))


def _prefix_hashes(data: np.ndarray) -> np.ndarray:
    return np.append(np.uint64(0), np.cumsum(_BYTES[data] * _POWERS[: len(data)]))


def _hashes(prefix: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the strings from ``start`` to ``end``, wherever they stand."""
    return mix((prefix[end] - prefix[start]) * _INVERSE[start])


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The position of the first least value in each window of ``width``."""
    at, covered = np.arange(len(values)), 1
    while covered < width:
        shift = min(covered, width - covered)
        later, sooner = at[shift:], at[:-shift]
        at = np.where(values[later] < values[sooner], later, sooner)
        covered += shift
    return at


def pieces(data: np.ndarray) -> tuple[np.ndarray, ...]:
    """Anchor hash, piece hash, first window, number of windows and distance from
    the first window to the anchor, for each piece."""
    found = []
    for at in range(0, len(data) - LENGTH + 1, _CHUNK):
        part = data[at : at + _CHUNK + LENGTH - 1]
        prefix = _prefix_hashes(part)
        start = np.arange(len(part) - GRAM + 1)
        grams = _hashes(prefix, start, start + GRAM)
        anchor = _least(grams, LENGTH - GRAM + 1)
        first = np.flatnonzero(np.append(True, np.diff(anchor) != 0))
        last = np.append(first[1:], len(anchor)) - 1
        found.append((grams[anchor[first]], _hashes(prefix, first, last + LENGTH), first + at, last - first + 1, anchor[first] - first))
    if not found:
        return (np.empty(0, np.uint64),) * 2 + (np.empty(0, np.int64),) * 3
    return tuple(map(np.concatenate, zip(*found)))


def _bytes(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, 256):
            part = batch.slice(start, 256)
            rows, sizes = [], []
            for text in part.column(1).to_pylist():
                rows.append(pieces(_bytes(text)))
                sizes.append(len(rows[-1][0]))
            anchor, piece, first, windows, lead = map(np.concatenate, zip(*rows))
            yield record_batch(
                key=part.column(0).take(pa.array(np.repeat(np.arange(part.num_rows), sizes))),
                anchor=pa.array(anchor.view(np.int64)),
                piece=pa.array(piece.view(np.int64)),
                first=pa.array(first),
                windows=pa.array(windows),
                lead=pa.array(lead),
            )


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for key, text, wanted in zip(*(c.to_pylist() for c in batch.columns)):
            data = _bytes(text).tobytes()
            yield record_batch(
                anchor=pa.array([w["anchor"] for w in wanted], pa.int64()),
                key=pa.array([key] * len(wanted), pa.int64()),
                first=pa.array([w["first"] for w in wanted], pa.int64()),
                lead=pa.array([w["lead"] for w in wanted], pa.int64()),
                many=pa.array([w["many"] for w in wanted], pa.bool_()),
                repeated=pa.array([w["repeated"] for w in wanted], pa.bool_()),
                part=pa.array([data[w["first"] : w["first"] + w["windows"] + LENGTH - 1] for w in wanted], pa.binary()),
            )


def _runs(keys: np.ndarray, starts: np.ndarray) -> pa.RecordBatch:
    """Covered stretches from window starts, sorted by text and position."""
    new = np.append(True, (np.diff(starts) != 1) | (np.diff(keys) != 0)) if len(starts) else np.empty(0, bool)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(starts))[: len(first)] - 1
    return record_batch(key=pa.array(keys[first]), start=pa.array(starts[first]), end=pa.array(starts[last] + LENGTH))


def repeated_windows(parts: list[bytes]) -> list[np.ndarray]:
    """For each part, the offsets of its windows that also occur elsewhere in the parts."""
    data = np.frombuffer(b"".join(parts), np.uint8)
    sizes = np.array([len(p) for p in parts])
    begins = np.cumsum(sizes) - sizes
    whole = np.zeros(len(data), bool)
    for begin, size in zip(begins, sizes):
        whole[begin : begin + size - LENGTH + 1] = True
    order = suffix_array(data, LENGTH)
    order = order[whole[order]]
    found = np.sort(order[shares_prefix(data, order, LENGTH)])
    return [found[slice(*np.searchsorted(found, [b, b + s]))] - b for b, s in zip(begins, sizes)]


def _sort_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def result() -> pa.RecordBatch:
        hits = repeated_windows([p for _, _, p in held])
        keys = np.repeat(np.array([k for k, _, _ in held], np.int64), [len(h) for h in hits])
        starts = np.concatenate([h + first for h, (_, first, _) in zip(hits, held)]).astype(np.int64)
        return _runs(keys, starts)

    held, size = [], 0
    for _, group in sorted_runs(batches, 1):
        held += zip(*(group.column(c).to_pylist() for c in ("key", "first", "part")))
        size += sum(map(len, group.column("part").to_pylist()))
        if size >= _SORTED_BYTES:
            yield result()
            held, size = [], 0
    if held:
        yield result()


def halves(part: bytes, lead: int, width: int) -> Iterator[tuple[int, int, int, int]]:
    """Cut a piece where the distance of its windows from the anchor passes a multiple of ``width``.

    Yields the first and last window of each cut, a hash of its text, and one of
    the place and text that all windows at these distances have in common.
    """
    prefix = _prefix_hashes(np.frombuffer(part, np.uint8))
    last = len(part) - LENGTH
    at = 0
    while at <= last:
        near = (lead - at) // width * width
        end = min(last, lead - near)
        far = min(near + width - 1, LENGTH - GRAM)
        bounds = np.array([at, lead - near]), np.array([end + LENGTH, lead - far + LENGTH])
        text, common = _hashes(prefix, *bounds)
        yield at, end, int(text.view(np.int64)), int(mix(common + np.uint64(near)).view(np.int64))
        at = end + 1


def _halved(width: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for anchor, key, first, lead, repeated, part in zip(*(c.to_pylist() for c in batch.columns)):
                for at, end, piece, common in halves(part, lead, width):
                    rows.append((anchor, common, piece, key, first + at, end - at + 1, lead - at, repeated, part[at : end + LENGTH]))
            yield pa.RecordBatch.from_pylist([dict(zip(_HALVES.names, r)) for r in rows], _HALVES)

    return cut


_HALVES = pa.schema(
    [(c, pa.int64()) for c in ("anchor", "common", "piece", "key", "first", "windows", "lead")]
    + [("known", pa.bool_()), ("part", pa.binary())]
)


def _compare(rows: DataFrame, *columns: str) -> tuple[DataFrame, DataFrame]:
    """Spans of the pieces that occur at two places, and what counting leaves open:
    one example of each piece of every anchor with others that occur once."""
    place = F.xxhash64("key", "first")
    kinds = rows.groupBy("anchor", "piece").agg(
        (F.min(place) != F.max(place)).alias("found"), F.max("known").alias("known"), F.min(F.struct(*columns)).alias("example")
    )
    kinds = kinds.withColumn("repeated", F.col("found") | F.col("known"))
    anchors = kinds.groupBy("anchor").agg(F.count("piece").alias("kinds"), F.count(F.when(~F.col("repeated"), 1)).alias("single"))
    unclear = anchors.where("kinds > 1 and single > 0").select("anchor", (F.col("kinds") > SORTED_PIECES).alias("many"))
    spans = rows.join(kinds.where("found").select("anchor", "piece"), ["anchor", "piece"]).select(
        "key", F.col("first").alias("start"), (F.col("first") + F.col("windows") + LENGTH - 1).alias("end")
    )
    return spans, kinds.join(unclear, "anchor").select("anchor", "example.*", "many", "repeated")


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for text, copied, covers in zip(*(c.to_pylist() for c in batch.columns[1:])):
            data = _bytes(text)
            covers = [(0, len(data))] if copied and len(data) >= LENGTH else [(c["start"], c["end"]) for c in covers or ()]
            depth = np.zeros(len(data) + 1, np.int64)
            for start, end in covers:
                depth[start] += 1
                depth[end] -= 1
            gone = np.cumsum(depth)[:-1] > 0
            spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
            kept = data[~gone].tobytes()
            out.append((len(data), int(gone.sum()), spans, kept, hashlib.sha256(kept).hexdigest()))
        sizes, removed, spans, kept, digests = zip(*out) if out else ((),) * 5
        yield record_batch(
            id=batch.column(0),
            n_bytes=pa.array(sizes, pa.int64()),
            n_removed=pa.array(removed, pa.int64()),
            n_spans=pa.array(spans, pa.int64()),
            kept=pa.array(kept, pa.binary()),
            kept_sha256=pa.array(digests, pa.string()),
        )


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, n_bytes, n_removed, n_spans, kept, kept_sha256)`` for every row of ``docs``.

    ``kept`` holds the bytes that stay of the UTF-8 text, ``n_spans`` counts the
    runs removed.  Matches never reach across documents but may overlap, and a
    text can match itself.  All copies of a passage go, not all but one.  NULL
    texts count as empty, repeated rows are documents of their own and so match
    each other, and other columns are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    text = F.coalesce(F.col(text_col), F.lit(""))
    texts = docs.select(F.col(id_col).alias("id"), text.alias("text"), F.xxhash64(text).alias("key"))
    id_type = texts.schema["id"].dataType.simpleString()
    owners = texts.groupBy("key").agg(F.min("id").alias("owner"), F.count("key").alias("copies"))

    sketched = texts.where(F.octet_length("text") >= LENGTH).select("key", "text").mapInArrow(
        _sketch, "key long, anchor long, piece long, first long, windows long, lead long"
    )
    counted, examples = _compare(sketched.withColumn("known", F.lit(False)).checkpoint(), "key", "first", "windows", "lead")

    wanted = examples.groupBy("key").agg(
        F.collect_list(F.struct("anchor", "first", "windows", "lead", "many", "repeated")).alias("wanted")
    )
    wanted = wanted.join(owners, "key").select(F.col("key").alias("own_key"), "owner", "wanted")
    parts = (
        texts.join(wanted, (F.col("key") == F.col("own_key")) & F.col("id").eqNullSafe(F.col("owner")))
        .select("key", "text", "wanted")
        .mapInArrow(_cut, "anchor long, key long, first long, lead long, many boolean, repeated boolean, part binary")
        .checkpoint()
    )
    few = parts.where("not many")
    width = 256
    while width and not parts.where("many").isEmpty():
        cut = parts.where("many").select("anchor", "key", "first", "lead", "repeated", "part").mapInArrow(
            _halved(width),
            "anchor long, common long, piece long, key long, first long, windows long, lead long, known boolean, part binary",
        )
        cut = cut.withColumn("anchor", F.xxhash64("anchor", "common")).checkpoint()
        spans, parts = _compare(cut, "key", "first", "lead", "part")
        parts = parts.checkpoint()
        counted, few = counted.unionByName(spans), few.unionByName(parts.where("not many"))
        width //= 2

    ordered = few.select("anchor", "key", "first", "part").repartition("anchor").sortWithinPartitions("anchor", "key", "first")
    compared = ordered.mapInArrow(_sort_pieces, "key long, start long, end long")
    covers = counted.unionByName(compared).groupBy("key").agg(F.collect_set(F.struct("start", "end")).alias("covers"))
    by_text = owners.where("copies > 1").select("key", F.lit(True).alias("copied")).join(covers, "key", "full")
    return (
        texts.join(by_text, "key", "left")
        .select("id", "text", "copied", "covers")
        .mapInArrow(
            _remove, f"id {id_type}, n_bytes long, n_removed long, n_spans long, kept binary, kept_sha256 string"
        )
        .withColumnRenamed("id", id_col)
    )
