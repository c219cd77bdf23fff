"""Secrets in texts: known credential forms, and strings that look random.

Known forms are found by pattern.  Other tokens are judged by two character
Markov models, one of random strings and one of ordinary identifiers: the sum
over a token's neighbouring characters of log P(next | random) - log P(next |
ordinary).  Both models are counts of character pairs in labelled samples, so
training is one grouped count, and the finished table has 96 x 96 numbers
whatever the size of the samples.  Everything runs on built-in functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGN = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
# Runs of too few characters never count, so these two ask for enough at once.
ACCESS = "AKIA[A-Z0-9]{16,}"
HEX = "[0-9a-f]{24,}"
TOKEN = "(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}+"
# Words, camel-case names and numbers, alone or joined by signs.  A piece that mixes
# digits with letters, or is as long as a token, may be a key and is not among them.
# The groups never give a match back: doing so takes a stack frame for each one.
_PIECE = "(?:[A-Z]{1,15}+(?![a-z])|[A-Z]?[a-z]{1,15}+(?:[A-Z][a-z]{2,15}+)*+|[0-9]{1,15}+)"
PLAIN = f"(?<![A-Za-z0-9+/_-])(?=[A-Za-z0-9+/_-]{{8}}){_PIECE}(?:[+/_-]++{_PIECE})*+(?![A-Za-z0-9+/_-])"
KINDS = ("assign", "access", "hex", "random")
MASK = "[SECRET]"
# A token is random when its log-likelihood ratio reaches both, in nats.
MIN_SCORE, MIN_SCORE_PER_CHAR = 12.0, 0.6
_CODES = 96
_PRIOR = 5.0
_BLOCK = 256


def _running_sum(numbers: Column) -> Column:
    """Running sums of an array, block by block so that long arrays stay cheap."""

    def sums(values: Column, first: Column) -> Column:
        return F.aggregate(
            values, F.array(first), lambda done, x: F.array_append(done, F.element_at(done, -1) + x)
        )

    starts = F.sequence(F.lit(1), F.greatest(F.size(numbers), F.lit(1)), F.lit(_BLOCK))
    blocks = F.transform(starts, lambda at: F.slice(numbers, at, _BLOCK))
    totals = F.transform(blocks, lambda b: F.aggregate(b, F.lit(0).cast("long"), lambda s, x: s + x))
    offsets = sums(totals, F.lit(0).cast("long"))
    running = F.zip_with(blocks, F.slice(offsets, 1, F.size(blocks)), lambda b, first: F.slice(sums(b, first), 2, _BLOCK))
    return F.flatten(running)


def _has(text: Column, pattern: str) -> Column:
    # Most texts lack both signs of an assignment, which is quick to see.
    return text.rlike("[:=]") & text.rlike(pattern) if pattern is ASSIGN else text.rlike(pattern)


def _pieces(text: Column, pattern: str) -> tuple[Column, Column]:
    """The texts between the matches of a pattern, one more than matches, and the matches."""
    return F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))


def _spans(text: Column, pattern: str, kind: str, counts) -> Column:
    """``(start, rank, end, kind)`` of the matches for which ``counts`` holds, in code points."""
    between, found = _pieces(text, pattern)
    ends = _running_sum(
        F.zip_with(F.slice(between, 1, F.size(found)), found, lambda g, m: (F.length(g) + F.length(m)).cast("long"))
    )
    spans = F.zip_with(
        found,
        ends,
        lambda m, end: F.struct(
            (end - F.length(m)).alias("start"), F.lit(KINDS.index(kind)).alias("rank"), end.alias("end"), F.lit(kind).alias("kind"), m.alias("text")
        ),
    )
    kept = F.transform(
        F.filter(spans, lambda s: counts(s["text"])),
        lambda s: F.struct(s["start"].alias("start"), s["rank"].alias("rank"), s["end"].alias("end"), s["kind"].alias("kind")),
    )
    none = F.array().cast("array<struct<start: bigint, rank: int, end: bigint, kind: string>>")
    return F.when(_has(text, pattern), kept).otherwise(none)


def _long_value(match: Column) -> Column:
    return F.length(F.regexp_extract(match, ASSIGN, 2)) >= 6


def _always(match: Column) -> Column:
    return F.lit(True)


def _pair_codes(token: Column) -> Column:
    """A number for each two neighbouring characters of an ASCII token."""
    codes = F.transform(F.split(token, ""), lambda c: F.ascii(c) - 32)
    n = F.length(token) - 1
    return F.zip_with(F.slice(codes, 1, n), F.slice(codes, 2, n), lambda a, b: a * _CODES + b)


def labelled_tokens(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Training samples ``(token, is_random)`` from texts: long tokens in the
    secret part of a known credential form are random, and plain words and names
    elsewhere are ordinary.  Other tokens may be bare secrets, so they are no
    samples of either."""
    text = F.col(text_col)
    known, rest = [], text
    for pattern, group in ((ASSIGN, 2), (ACCESS, 0), (HEX, 0)):
        there = _has(text, pattern)
        found = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
        known.append(F.when(there, found).otherwise(F.array().cast("array<string>")))
        rest = F.when(there, F.regexp_replace(rest, pattern, " ")).otherwise(rest)
    secret = F.flatten(F.transform(F.concat(*known), lambda k: F.regexp_extract_all(k, F.lit(TOKEN), F.lit(0))))

    def labelled(tokens: Column, is_random: bool) -> Column:
        return F.transform(tokens, lambda t: F.struct(t.alias("token"), F.lit(is_random).alias("is_random")))

    plain = F.regexp_extract_all("rest", F.lit(PLAIN), F.lit(0))
    parts = docs.select(secret.alias("secret"), rest.alias("rest"))
    return parts.select(F.inline(F.concat(labelled(F.col("secret"), True), labelled(plain, False))))


def fit_markov(samples: DataFrame) -> list[float]:
    """The log-likelihood ratio of each character pair, from ``(token, is_random)``
    samples.  Without samples of both labels every ratio is 0."""
    counts = (
        samples.where("token is not null and is_random is not null")
        .select("is_random", F.explode(_pair_codes(F.col("token"))).alias("pair"))
        .groupBy("is_random", "pair")
        .count()
        .collect()  # at most 2 x 96 x 96 rows
    )
    if len({row["is_random"] for row in counts}) < 2:
        return [0.0] * _CODES**2
    pairs = {True: [0] * _CODES**2, False: [0] * _CODES**2}
    for row in counts:
        pairs[row["is_random"]][row["pair"]] = row["count"]

    def logs(seen: list[int]) -> list[float]:
        # Rare pairs lean on how common the second character is anywhere.
        total = sum(seen) + _CODES / 2
        second = [(sum(seen[b::_CODES]) + 0.5) / total for b in range(_CODES)]
        first = [sum(seen[a : a + _CODES]) for a in range(0, _CODES**2, _CODES)]
        return [
            math.log((n + _PRIOR * second[p % _CODES]) / (first[p // _CODES] + _PRIOR)) for p, n in enumerate(seen)
        ]

    return [round(r - o, 3) for r, o in zip(logs(pairs[True]), logs(pairs[False]))]


def _looks_random(ratios: list[float]):
    table = F.from_json(F.lit(str(ratios)), "array<double>")

    def decide(token: Column) -> Column:
        terms = F.transform(_pair_codes(token), lambda pair: F.element_at(table, pair + 1))
        score = F.aggregate(terms, F.lit(0.0), lambda s, x: s + x)
        return score >= F.greatest(F.lit(MIN_SCORE), MIN_SCORE_PER_CHAR * F.length(token))

    return decide


def find_secrets(docs: DataFrame, ratios: list[float], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, known, random)`` for every row of ``docs``: arrays of spans
    ``(start, rank, end, kind)`` in code points, end exclusive.

    ``known`` holds assignments of passwords and the like, access key ids and
    long hexadecimal strings, by start and then kind; matches of different
    kinds may overlap.  ``random`` holds the tokens that the Markov models of
    ``fit_markov`` call random and no known span overlaps.  NULL and empty
    texts have no spans; repeated rows give repeated results; other columns
    are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    decide = _looks_random(ratios)
    random_docs = F.exists(F.regexp_extract_all(text, F.lit(TOKEN), F.lit(0)), decide)
    known = F.sort_array(
        F.concat(
            _spans(text, ASSIGN, "assign", _long_value), _spans(text, ACCESS, "access", _always), _spans(text, HEX, "hex", _always)
        )
    )
    none = F.array().cast("array<struct<start: bigint, rank: int, end: bigint, kind: string>>")
    found = docs.select(
        F.col(id_col), known.alias("known"), F.when(random_docs, _spans(text, TOKEN, "random", decide)).otherwise(none).alias("random")
    )
    return found.withColumn(
        "random",
        F.filter(
            "random", lambda r: ~F.exists("known", lambda k: (k["start"] < r["end"]) & (r["start"] < k["end"]))
        ),
    )


def redact_secrets(docs: DataFrame, ratios: list[float], text_col: str = "text") -> DataFrame:
    """``docs`` with every secret in the text replaced by ``[SECRET]``; all
    rows and columns stay, and texts without secrets are unchanged."""

    def masked(text: Column, pattern: str, counts) -> Column:
        between, found = _pieces(text, pattern)
        hidden = F.concat(F.transform(found, lambda m: F.when(counts(m), MASK).otherwise(m)), F.array(F.lit("")))
        return F.when(_has(text, pattern), F.array_join(F.zip_with(between, hidden, lambda b, h: F.concat(b, h)), "")).otherwise(text)

    out = docs
    for pattern, counts in ((ASSIGN, _long_value), (ACCESS, _always), (HEX, _always), (TOKEN, _looks_random(ratios))):
        out = out.withColumn(text_col, masked(F.col(text_col), pattern, counts))
    return out
