"""Hashes of the words of a batch of texts, computed with numpy.

A word is a run of bytes that are not separators.  Its hash is a polynomial
over its UTF-8 bytes modulo 2**64, taken from one running sum over the
text, then mixed.  The cost is a few nanoseconds a byte, without a Python
object per word.  Equal words have equal hashes in every process.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa

#: White space: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = bytes([0x20, *range(0x09, 0x0E)])
#: White space and ASCII punctuation.
SPACES_AND_PUNCTUATION = bytes(b for b in range(128) if not chr(b).isalnum())

BASE = 0x9E3779B97F4A7C15
CHUNK = 1 << 17


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit moves every output bit."""
    h = h ^ (h >> np.uint64(32))
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    return h


@lru_cache(maxsize=4)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of BASE and of its inverse modulo 2**64."""
    out = []
    for base in (BASE, pow(BASE, -1, 1 << 64)):
        powers = np.full(n, base, np.uint64)
        powers[0] = 1
        out.append(np.multiply.accumulate(powers))
    return out[0], out[1]


@lru_cache(maxsize=8)
def _tables(separators: bytes, fold: bool) -> tuple[np.ndarray, np.ndarray]:
    """Per byte: its value in the polynomial (with ``fold``, A-Z as a-z), and whether it is in a word."""
    folded = np.arange(256, dtype=np.uint64)
    if fold:
        folded[65:91] += np.uint64(32)
    in_word = np.ones(256, bool)
    in_word[list(separators)] = False
    return mix(folded + np.uint64(1)), in_word


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and the text offsets; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if data is None or len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[at[0]:at[-1]], at - at[0]


def word_hashes(texts: pa.Array, separators: bytes = SPACES,
                prefixes: tuple[int, ...] = (), fold: bool = True) -> tuple[np.ndarray, ...]:
    """Hashes of all words, the word offsets of the texts, then one array a prefix length.

    ``offsets[i]:offsets[i + 1]`` are the words of text ``i``.  With ``fold``,
    words that differ in the case of A-Z have the same hash.  A prefix array
    holds the hash of each word's first so many bytes (the whole word where it
    is shorter).  Work proceeds in pieces of about ``CHUNK`` bytes cut between
    words, so temporary memory does not depend on the length of a text.
    """
    data, at = utf8(texts)
    value, in_word = _tables(separators, fold)
    inside = in_word[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    edges = at[1:-1][at[1:-1] < len(data)]
    first[edges] |= inside[edges]
    starts = np.flatnonzero(first)
    last = inside
    last[:-1] &= ~inside[1:] | first[1:]
    ends = np.flatnonzero(last) + 1
    found = [np.empty(len(starts), np.uint64) for _ in (0, *prefixes)]
    i = 0
    while i < len(starts):
        lo = starts[i]
        j = max(i + 1, int(np.searchsorted(ends, lo + CHUNK, "right")))
        hi = ends[j - 1]
        up, down = _powers(max(CHUNK, 1 << int(hi - lo).bit_length()))
        total = np.zeros(hi - lo + 1, np.uint64)
        np.cumsum(value[data[lo:hi]] * up[:hi - lo], out=total[1:])
        a, b = starts[i:j] - lo, ends[i:j] - lo
        for out, size in zip(found, (None, *prefixes)):
            end = b if size is None else np.minimum(b, a + size)
            out[i:j] = mix((total[end] - total[a]) * down[a] + (end - a).astype(np.uint64))
        i = j
    return found[0], np.searchsorted(starts, at), *found[1:]


def ngram_hashes(words: np.ndarray, offsets: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``n`` words within a text, and their text offsets."""
    count = np.maximum(np.diff(offsets) - (n - 1), 0)
    out = np.concatenate([[0], np.cumsum(count)])
    if len(words) < n:
        return np.zeros(0, np.uint64), out
    combined = np.zeros(len(words) - n + 1, np.uint64)
    for k in range(n):
        combined = combined * np.uint64(BASE) + words[k:len(words) - n + 1 + k]
    starts = np.repeat(offsets[:-1] - out[:-1], count) + np.arange(out[-1])
    return mix(combined[starts]), out
