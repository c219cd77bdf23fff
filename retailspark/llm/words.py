"""Words of a text as 64-bit codes, and hashing of such codes, with numpy.

A word is a run of characters other than ASCII white space; the letters A-Z
count as a-z.  Every function here works on one text or on flat arrays, inside
Spark tasks.
"""

from __future__ import annotations

import numpy as np
import xxhash

_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers (the splitmix64 finalizer)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def draw(x: np.ndarray, n: int) -> np.ndarray:
    """The ``n``-th pseudo-random number of each element."""
    return mix(x + np.uint64((n + 1) * int(_STEP) & 0xFFFFFFFFFFFFFFFF))


def split_words(text: str | None) -> list[bytes]:
    """The lower-cased words of a text, as UTF-8."""
    # bytes.split() and bytes.lower() know ASCII only, which is what is wanted.
    return text.encode("utf-8", "surrogatepass").lower().split() if text else []


def codes(words: list[bytes]) -> np.ndarray:
    """A 64-bit code for each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def runs_of(word_codes: np.ndarray, length: int) -> np.ndarray:
    """A code for each run of ``length`` consecutive words, in text order."""
    n = len(word_codes) - length + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for i in range(length):
        out = out * _STEP + word_codes[i : i + n]
    return mix(out)


def shingles(text: str | None, length: int) -> np.ndarray:
    """The sorted distinct ``length``-word shingles of a text.

    A text with fewer words has its whole sequence as the only shingle; one
    without words has none.
    """
    found = codes(split_words(text))
    return np.unique(runs_of(found, min(length, len(found)))) if len(found) else found
