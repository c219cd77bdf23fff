"""How the word use of each source differs from the other sources of its language.

Every task folds whole documents into stripes, one per language and term, that
hold the number of documents with the term and its count per source.  A task
sends its stripes on when they reach a size, so its memory does not grow with
the input, and stripes of one term are merged by key.  Merged stripes hold all
that a divergence needs from their term, so each task turns its own into partial
sums and short lists of the most overused terms.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailspark.llm.batches import record_batch
from retailspark.session import ensure_checkpoint_dir

MIN_DOCS = 30
TOP_TERMS = 50
SCALE_STEPS, STEP = 3, 1000  # shares are in units of 1 / 1000**3
PRIOR = 5
# Counts that a task holds before it sends its stripes on.
MAX_CELLS = 300_000
# A cell is one integer: its documents above this many bits, its count below.
_COUNT_BITS = 40
_ONE_DOC = 1 << _COUNT_BITS
# So many documents at most go into a cell, which keeps it within 64 bits.
MAX_DOCS = 1 << 20
# Parts into which the terms of a language are dealt.
PARTS = 64
# Numbers in one block of terms x sources.
_BLOCK = 1_000_000
# Letters stay (A-Z as a-z), and so does every byte of a non-ASCII character.
_LETTERS = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256)).lower()


def terms(text: str | None) -> list[bytes]:
    """The terms of a text in UTF-8: runs of letters and non-ASCII characters."""
    return text.encode("utf-8", "surrogatepass").translate(_LETTERS).split() if text else []


def _stripes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stripes of whole documents, given as ``(lang, source, text)``, one row per
    language, term and source.  The empty term stands for the source itself."""
    stripes: defaultdict = defaultdict(dict)  # language -> term -> source -> documents and count
    cells = docs = 0

    def flushed() -> Iterator[pa.RecordBatch]:
        for lang, by_term in stripes.items():
            items = iter(by_term.items())
            while part := list(islice(items, 50_000)):
                both = np.fromiter((n for _, stripe in part for n in stripe.values()), np.int64)
                yield record_batch(
                    lang=pa.repeat(lang, len(both)),
                    term=pa.array([term for term, stripe in part for _ in stripe], pa.binary()).cast(pa.string()),
                    source=pa.array([source for _, stripe in part for source in stripe], pa.string()),
                    docs=pa.array(both >> _COUNT_BITS),
                    n=pa.array(both & _ONE_DOC - 1),
                )
        stripes.clear()

    for batch in batches:
        for lang, source, text in zip(*(batch.column(i).to_pylist() for i in range(3))):
            by_term = stripes[lang]
            counts = Counter(terms(text))
            counts[b""] = 0
            for term, n in counts.items():
                stripe = by_term.get(term)
                if stripe is None:
                    by_term[term] = {source: _ONE_DOC + n}
                    cells += 1
                elif source in stripe:
                    stripe[source] += _ONE_DOC + n
                else:
                    stripe[source] = _ONE_DOC + n
                    cells += 1
            docs += 1
            if cells >= MAX_CELLS or docs >= MAX_DOCS:
                yield from flushed()
                cells = docs = 0
    yield from flushed()


def shares(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """``1 + floor(10**9 * counts / totals)``, exact for totals up to 9 * 10**15."""
    share, rest = np.zeros_like(counts), counts
    for _ in range(SCALE_STEPS):
        digits, rest = np.divmod(rest * STEP, totals)
        share = share * STEP + digits
    return share + 1


def source_stripes(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """``(lang, term, docs, sources)`` for every term of ``docs``; ``sources``
    holds ``(source, n)`` for each source that uses it.  The row of the empty
    term lists all sources of a language."""
    read = docs.select(*(F.coalesce(F.col(c), F.lit("")) for c in (lang_col, source_col, text_col)))
    rows = read.mapInArrow(_stripes, "lang string, term string, source string, docs long, n long")
    merged = rows.groupBy("lang", "term", "source").agg(F.sum("docs").alias("docs"), F.sum("n").alias("n"))
    return merged.groupBy("lang", "term").agg(
        F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "n")).alias("sources")
    )


def source_divergences(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    source_col: str = "source",
    min_docs: int = MIN_DOCS,
    top_terms: int = TOP_TERMS,
) -> DataFrame:
    """``(lang, source, part, item, value, rank)`` for every source of every language.

    A language keeps the terms that ``min_docs`` of its documents hold.  A
    source's share of a term is its count plus 5, over all its counts so
    smoothed, in billionths rounded down, plus 1.  ``part`` is ``pair`` for the
    sum of share differences from another source (``item``) of the language,
    and ``term`` for a term that the source uses more than the language does,
    with the difference; only the first ``top_terms`` of those are returned.
    Ranks go by falling value, ties by ``item``.

    NULL in any of the three columns counts as empty, and an empty language or
    source is one of its own.  A source without terms is compared all the same;
    without kept terms every pair has the value 0.  Repeated rows count each;
    other columns are ignored; no rows give no rows.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    named = F.col("term") == ""
    # Rare terms, nearly all of them, end here.
    kept = source_stripes(docs, text_col, lang_col, source_col).where(named | (F.col("docs") >= min_docs)).checkpoint()
    used = kept.where(~named).select("lang", F.inline("sources")).groupBy("lang", "source").agg(F.sum("n").alias("n"))
    vocabulary = kept.where(~named).groupBy("lang").agg(F.count(F.lit(1)).alias("v"))
    groups = (
        kept.where(named)
        .select("lang", F.explode("sources.source").alias("source"))
        .join(used, ["lang", "source"], "left")
        .groupBy("lang")
        .agg(F.sort_array(F.collect_list(F.struct("source", F.coalesce("n", F.lit(0)).alias("n")))).alias("totals"))
        .join(vocabulary, "lang", "left")
        .select("lang", "totals", F.coalesce("v", F.lit(0)).alias("v"))
    )

    def diverge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict = {}
        best: dict = {}
        known: dict = {}
        for batch in batches:
            by_lang: dict = {}
            for i, (lang, term, stripe) in enumerate(zip(*(batch.column(c).to_pylist() for c in range(3)))):
                if lang not in known:
                    totals, v = (batch.column(c)[i].as_py() for c in (3, 4))
                    names = [t["source"] for t in totals]
                    counts = np.array([t["n"] for t in totals], np.int64)
                    known[lang] = names, {s: i for i, s in enumerate(names)}, np.append(counts, counts.sum()) + PRIOR * v
                by_lang.setdefault(lang, []).append((term, stripe))
            for lang, rows in by_lang.items():
                names, place, totals = known[lang]
                s = len(names)
                pair_sums = sums.setdefault(lang, np.zeros((s, s), np.int64))
                step = max(_BLOCK // (s + 1), 1)
                for at in range(0, len(rows), step):
                    block = rows[at : at + step]
                    counts = np.zeros((len(block), s + 1), np.int64)
                    for i, (_, stripe) in enumerate(block):
                        for cell in stripe:
                            counts[i, place[cell["source"]]] = cell["n"]
                    counts[:, s] = counts[:, :s].sum(axis=1)
                    p = shares(counts + PRIOR, totals)
                    for a in range(s):
                        pair_sums[a] += np.abs(p[:, :s] - p[:, a : a + 1]).sum(axis=0)
                        over = np.where(counts[:, a] > 0, p[:, a] - p[:, s], 0)
                        top = best.setdefault((lang, names[a]), [])
                        top += [(-int(over[i]), block[i][0]) for i in np.flatnonzero(over > 0)]
                        # Code points sort as their UTF-8 bytes do.
                        best[lang, names[a]] = sorted(top)[:top_terms]
        pairs = [
            (lang, a, "pair", b, int(sums[lang][i, j]))
            for lang, (names, _, _) in known.items()
            for i, a in enumerate(names)
            for j, b in enumerate(names)
            if i != j
        ]
        over_used = [(lang, source, "term", term, -value) for (lang, source), top in best.items() for value, term in top]
        rows = pairs + over_used
        for at in range(0, len(rows), 50_000):
            part = list(zip(*rows[at : at + 50_000]))
            yield record_batch(
                **{n: pa.array(part[i]) for i, n in enumerate(("lang", "source", "part", "item"))}, value=pa.array(part[4], pa.int64())
            )

    found = (
        kept.where(~named)
        .withColumn("part", F.pmod(F.hash("term"), F.lit(PARTS)))
        .join(groups.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1)))), ["lang", "part"])
        .select("lang", "term", "sources", "totals", "v")
        .mapInArrow(diverge, "lang string, source string, part string, item string, value long")
    )
    # Languages that keep no term have pairs all the same.
    names = groups.where("v = 0").select("lang", F.col("totals.source").alias("names"))
    silent = (
        names.select("lang", "names", F.explode("names").alias("source"))
        .select("lang", "source", F.explode("names").alias("item"))
        .where("source != item")
        .select("lang", "source", F.lit("pair").alias("part"), "item", F.lit(0).cast("long").alias("value"))
    )
    summed = found.unionByName(silent).groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.col("value").desc(), "item")
    return summed.withColumn("rank", F.row_number().over(order)).where((F.col("part") == "pair") | (F.col("rank") <= top_terms))
