"""Removing passages that repeat across documents, by level-wise doubling.

A passage of so many words can only repeat if a part of it does.  The first
level looks at short windows of words; windows repeated at one length alone
are extended to about twice that length, until the wanted length is reached or
no candidates survive.  A longer window is represented by the short window in
it whose hash is smallest: equal windows have equal representatives, so these
are all that a level has to count.

Tasks count the windows of the texts they read, a shuffle by hash range merges
them, and the repeated ones are stored as sorted arrays, one file a range.  The
next level looks its windows up there.  A window in very many documents is one
entry a batch, and texts are read again rather than shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.llm.hash_files import HashFiles, files_for, unpack
from candlewick.llm.rows import slices
from candlewick.llm.words import SPACES, ngram_hashes, word_hashes
from candlewick.session import materialize, new_work_dir, ship_package

#: Words in a passage, and in the longest window that a first level starts from.
PASSAGE_WORDS, FIRST_WORDS = 13, 8
#: Bytes of text whose windows go to one file.
FILE_BYTES = 32 << 20
#: Stands for a missing key: such documents come after all others.
NO_KEY = np.iinfo(np.int64).max


class Level(NamedTuple):
    """The windows of so many words that repeat."""

    words: int
    table: HashFiles


def window_lengths(words: int) -> list[int]:
    """The lengths that lead up to ``words``, each about twice the one before."""
    lengths = [words]
    while lengths[0] > FIRST_WORDS:
        lengths.insert(0, -(-lengths[0] // 2))
    return lengths


def smallest_in_reach(values: np.ndarray, at: np.ndarray, reach: int) -> tuple[np.ndarray, np.ndarray]:
    """For each run of ``reach`` values of a text its smallest value, and the offsets of these; ``at`` holds those of ``values``."""
    count = np.maximum(np.diff(at) - (reach - 1), 0)
    out = np.concatenate([[0], np.cumsum(count)])
    starts = np.repeat(at[:-1] - out[:-1], count) + np.arange(out[-1])
    least = values[starts]
    for k in range(1, reach):
        np.minimum(least, values[starts + k], out=least)
    return least, out


def _runs(values: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Where runs of equal values start; a text starts a new one."""
    new = np.ones(len(values), bool)
    new[1:] = values[1:] != values[:-1]
    new[at[:-1][at[:-1] < len(values)]] = True
    return np.flatnonzero(new)


def windows_that_may_repeat(texts: pa.Array, length: int, below: Level | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all windows of ``length`` words, which of them may repeat by the level below, and the texts' offsets."""
    words, offsets = word_hashes(texts, SPACES, fold=False)
    hashes, at = ngram_hashes(words, offsets, length)
    if below is None or not len(hashes):
        return hashes, np.ones(len(hashes), bool), at
    shorter, short_at = ngram_hashes(words, offsets, below.words)
    least, _ = smallest_in_reach(shorter, short_at, length - below.words + 1)
    first = _runs(least, at)
    found = below.table.look_up(least[first])["found"]
    return hashes, np.repeat(found, np.diff(np.append(first, len(least)))), at


def _combined(hashes: np.ndarray, keys: np.ndarray, several: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct hashes, sorted, with their smallest key and whether documents of other keys have them too."""
    order = np.argsort(hashes, kind="stable")
    hashes, keys, several = hashes[order], keys[order], several[order]
    first = np.flatnonzero(np.diff(hashes, prepend=~hashes[:1]))
    if not len(first):
        return hashes, keys, several
    least = np.minimum.reduceat(keys, first)
    return hashes[first], least, np.logical_or.reduceat(several, first) | (np.maximum.reduceat(keys, first) > least)


def _keys(column: pa.Array) -> np.ndarray:
    return column.fill_null(NO_KEY).to_numpy(zero_copy_only=False)


def count_level(docs: DataFrame, table: HashFiles, length: int, longer: int | None, below: Level | None) -> Level | None:
    """Store the windows of ``length`` words that documents of several keys have; returns None if there are none.

    Where a longer length follows, only windows that represent one of that length are counted.
    """

    def found_in(batch: pa.RecordBatch) -> pa.RecordBatch:
        hashes, may, at = windows_that_may_repeat(batch.column(1), length, below)
        if longer is not None:
            # A longer window with a part that cannot repeat cannot repeat either.
            may, _ = smallest_in_reach(may, at, longer - length + 1)
            hashes, at = smallest_in_reach(hashes, at, longer - length + 1)
        chosen = np.flatnonzero(may)
        if longer is not None:
            # Neighbours mostly share their representative, so count it once a run.
            runs = _runs(np.where(may, hashes, ~np.uint64(0)), at)
            chosen = runs[may[runs]]
        keys = np.repeat(_keys(batch.column(0)), np.diff(at))[chosen]
        hashes, keys, several = _combined(hashes[chosen], keys, np.zeros(len(keys), bool))
        return table.pack(hashes, least=keys, several=several)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            yield from map(found_in, slices(whole, 1, FILE_BYTES))

    def merge(key: tuple, part: pa.Table) -> pa.Table:
        hashes, least, several = _combined(*(unpack(part, c, kind) for c, kind in (("keys", np.uint64), ("least", np.int64), ("several", np.bool_))))
        table.write(key[0].as_py(), hashes[several], **({} if longer else {"first": least[several]}))
        return pa.table({"repeated": [int(several.sum())]})

    found = materialize(docs.mapInArrow(count, "file long, keys binary, least binary, several binary")
                        .groupBy("file").applyInArrow(merge, "repeated long"), "repeated-windows")
    return Level(length, table) if found.agg(F.sum("repeated")).first()[0] else None


def removed_words(keys: np.ndarray, texts: pa.Array, repeated: Level, below: Level | None) -> list[np.ndarray]:
    """Per text, which of its words are in a window that a document with a smaller key has too; empty where no window fits."""
    hashes, may, at = windows_that_may_repeat(texts, repeated.words, below)
    chosen = np.flatnonzero(may)
    found = repeated.table.look_up(hashes[chosen], first=np.int64)
    own = np.repeat(keys, np.diff(at))[chosen]
    starts = chosen[found["found"] & (found["first"] < own)]
    out, edges = [], np.searchsorted(starts, at)
    for i, (a, b) in enumerate(zip(at[:-1], at[1:])):
        change = np.zeros(b - a + repeated.words if b > a else 1, np.int32)
        inside = starts[edges[i]:edges[i + 1]] - a
        change[inside] += 1
        change[inside + repeated.words] -= 1
        out.append(np.cumsum(change)[:-1] > 0)
    return out


def remove_repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = PASSAGE_WORDS,
                             passages: str = "passages") -> DataFrame:
    """Add the struct ``passages``: what is left of each text without passages that an earlier document has.

    A passage is a run of ``words`` words, which white space separates and
    which are compared as they are.  It is removed from every document but
    those with the smallest key that have it.  What counts is the input, not
    what is left of other documents.  The struct holds ``n_words``,
    ``n_removed``, ``removed`` (runs of removed words: ``first_word, words``)
    and ``kept``, the other words joined by single spaces.

    Null and empty texts have no words.  Rows that share a key count as one
    document, so they leave each other's passages alone; rows with a null key
    count as one that comes last.  Keys are whole numbers.  A column already
    named ``passages`` is replaced; all others stay.
    """
    spark = docs.sparkSession
    ship_package(spark)
    folder = new_work_dir(spark, "passages")
    rows = docs.select(F.col(key).cast("long"), F.col(text))
    files = files_for(docs.agg(F.sum(F.octet_length(text))).first()[0] or 0, FILE_BYTES)
    lengths = window_lengths(words)
    below, repeated = None, None
    for length, longer in zip(lengths, [*lengths[1:], None]):
        below, repeated = repeated, count_level(rows, HashFiles(folder, f"windows{length}", files), length, longer, repeated)
        if repeated is None:
            break

    @F.arrow_udf("struct<n_words: long, n_removed: long, removed: array<struct<first_word: int, words: int>>, kept: string>")
    def cleaned(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for whole in batches:
            parts = [_cleaned(batch, repeated, below) for batch in slices(pa.record_batch(list(whole), ["key", "text"]), 1, FILE_BYTES)]
            yield pa.concat_arrays(parts) if parts else _struct([], [], [], [])

    return docs.withColumn(passages, cleaned(F.col(key).cast("long"), F.col(text)))


def _struct(n_words: list[int], n_removed: list[int], removed: list, kept: list[str]) -> pa.Array:
    run = pa.struct([("first_word", pa.int32()), ("words", pa.int32())])
    return pa.StructArray.from_arrays([pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(removed, pa.list_(run)),
                                       pa.array(kept, pa.string())], ["n_words", "n_removed", "removed", "kept"])


def _cleaned(batch: pa.RecordBatch, repeated: Level | None, below: Level | None) -> pa.Array:
    masks = [np.zeros(0, bool)] * batch.num_rows if repeated is None else removed_words(_keys(batch.column(0)), batch.column(1), repeated, below)
    counts, removed, runs, kept = [], [], [], []
    for text, mask in zip(batch.column(1), masks):
        # Bytes split at exactly the ASCII white space that separates words here.
        words = (text.as_py() or "").encode().split()
        counts.append(len(words))
        removed.append(int(mask.sum()))
        edges = np.flatnonzero(np.diff(mask, prepend=False, append=False)).tolist() if removed[-1] else []
        runs.append([{"first_word": a, "words": b - a} for a, b in zip(edges[::2], edges[1::2])])
        kept.append(b" ".join(compress(words, (~mask).tolist()) if removed[-1] else words).decode())
    return _struct(counts, removed, runs, kept)
