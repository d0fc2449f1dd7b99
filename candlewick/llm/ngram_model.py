"""Language model scores from interpolated modified Kneser-Ney word n-grams.

Counting runs over the whole training corpus.  Tasks count the hashes of
their longest n-grams, and a shuffle by hash range merges them into sorted
arrays, one file a range, in the shared folder.  One more pass for each
shorter length derives continuation counts and each context's discount mass
from the files of the length above.  To score texts, workers map the files
into memory and search them, so no worker holds the model and no text moves.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.llm.hash_files import HashFiles, files_for, sums, unpack
from candlewick.llm.rows import slices
from candlewick.llm.words import SPACES, mix, word_hashes
from candlewick.session import materialize, new_work_dir, ship_package

#: Stand for the beginning of a text (a context only) and its end (a token).
BEGIN, END = np.uint64(0x5851F42D4C957F2D), np.uint64(0x14057B7EF767814F)
#: Words in the longest n-gram.
ORDER = 3
#: Bytes of training text whose n-grams go to one file, and n-grams a task counts at a time.
FILE_BYTES, GRAMS_AT_ONCE = 16 << 20, 4_000_000
#: What is counted for shorter n-grams: occurrences, distinct words before, total of counts after it as context,
#: discount mass after it.  Parts of whole numbers add up exactly up to some millions, and to seven digits beyond.
SHORTER_COLUMNS = {"count": np.uint32, "before": np.float32, "context": np.float32, "mass": np.float32}


class Model(NamedTuple):
    """Where the arrays are, in how many files, and what scoring needs besides; one entry of ``discounts`` a length, from single words up."""

    folder: str
    files: int
    discounts: tuple[tuple[float, float, float], ...]
    tokens: int
    vocabulary: int
    pairs: int
    lower_mass: float


def grams_table(folder: str, files: int, length: int) -> HashFiles:
    """Where n-grams of ``length`` words are; single words keep their whole hashes, because their number has to be exact."""
    return HashFiles(folder, f"grams{length}", files, short=length > 1)


def tokens_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per token of all texts: the token, the one before it, and the texts' offsets."""
    words, offsets = word_hashes(texts, SPACES)
    ends = offsets[1:] + np.arange(len(offsets) - 1)
    token = np.full(len(words) + len(ends), END)
    inside = np.ones(len(token), bool)
    inside[ends] = False
    token[inside] = words
    at = np.concatenate([[0], ends + 1])
    before = np.empty_like(token)
    before[1:] = token[:-1]
    before[at[:-1]] = BEGIN
    return token, before, at


def pair_of(before: np.ndarray, token: np.ndarray) -> np.ndarray:
    return mix(before * np.uint64(0x9E3779B97F4A7C15) + token)


def grams_of(texts: pa.Array, order: int) -> tuple[list[np.ndarray], list[np.ndarray], np.ndarray]:
    """Per length from 1 to ``order`` and token: the n-gram that ends there; per length from 2 its context; and the texts' offsets."""
    token, context, at = tokens_of(texts)
    grams, contexts, start = [token], [], np.array([BEGIN])
    for _ in range(1, order):
        contexts.append(context)
        grams.append(pair_of(context, token))
        start = pair_of(start, np.array([BEGIN]))
        context = np.empty_like(token)
        context[1:] = grams[-1][:-1]
        context[at[:-1]] = start
    return grams, contexts, at


def discounts_from(counts: list[int]) -> tuple[float, float, float]:
    """Discounts for counts of one, two and more, from how many entries have counts 1 to 4."""
    one, two, three, four = counts
    if not all(counts):
        return 0.5, 1.0, 1.5
    y = one / (one + 2 * two)
    found = (1 - 2 * y * two / one, 2 - 3 * y * three / two, 3 - 4 * y * four / three)
    return found if all(0 <= d <= i for i, d in enumerate(found, 1)) else (0.5, 1.0, 1.5)


def discount(counts: np.ndarray, by: tuple[float, float, float]) -> np.ndarray:
    return np.array([0.0, *by])[np.minimum(counts, 3)]


def fit(docs: DataFrame, text: str = "text", order: int = ORDER) -> Model:
    """Count a model of n-grams of up to ``order`` words (two or more) over all texts of ``docs``; null counts as empty.

    Words are separated by white space and A-Z count as a-z; each text ends
    with an end token.  The model's size follows the number of distinct
    n-grams; the files lie in a new folder under the shared folder.
    """
    if order < 2:
        raise ValueError("order must be 2 or more")
    spark = docs.sparkSession
    ship_package(spark)
    folder = new_work_dir(spark, "ngram-model")
    docs = docs.select(text)
    volume = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    files = files_for(volume, FILE_BYTES)
    table = grams_table(folder, files, order)

    def count_longest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in (part for whole in batches for part in slices(whole, 0)):
            held.append(grams_of(batch.column(0), order)[0][-1])
            size += len(held[-1])
            if size >= GRAMS_AT_ONCE:
                yield counted(held)
                held, size = [], 0
        if held:
            yield counted(held)

    def counted(held: list[np.ndarray]) -> pa.RecordBatch:
        keys, n = np.unique(np.concatenate(held), return_counts=True)
        return table.pack(keys, n=n.astype(np.uint32))

    def merge_longest(key: tuple, part: pa.Table) -> pa.Table:
        keys, n = sums(unpack(part, "keys", table.kind), unpack(part, "n", np.uint32).astype(np.int64))
        table.write(key[0].as_py(), keys, count=n.astype(np.uint64))
        seen = np.bincount(np.minimum(n, 5), minlength=6)
        return pa.table({f"n{i}": [seen[i]] for i in range(1, 5)})

    counts = materialize(docs.mapInArrow(count_longest, "file long, keys binary, n binary").groupBy("file")
                         .applyInArrow(merge_longest, "n1 long, n2 long, n3 long, n4 long"), "gram-files")
    discounts = [discounts_from(list(counts.agg(*(F.coalesce(F.sum(c), F.lit(0)) for c in counts.columns)).first()))]
    for length in range(order - 1, 0, -1):
        tokens, vocabulary, pairs, *seen = _count_shorter(docs, folder, files, length, order, discounts[0])
        discounts.insert(0, discounts_from(seen))
    lower = discounts[0]
    held_back = lower[0] * seen[0] + lower[1] * seen[1] + lower[2] * (vocabulary - seen[0] - seen[1])
    return Model(folder, files, tuple(discounts), tokens, vocabulary, pairs, held_back)


def _count_shorter(docs: DataFrame, folder: str, files: int, length: int, order: int, above: tuple[float, float, float]) -> tuple[int, ...]:
    """Write the files of n-grams of ``length`` words from those one word longer, whose discounts are ``above``.

    Returns tokens, distinct n-grams, the total of their distinct words before, and how many have 1 to 4 of these.
    """

    table = grams_table(folder, files, length)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Each occurrence of a longer n-gram adds one part of its count, so a whole n-gram adds one.
        for batch in (part for whole in batches for part in slices(whole, 0)):
            grams, contexts, at = grams_of(batch.column(0), length + 1)
            n, weight = _counts(folder, files, length + 1, order, grams[length])
            ahead = 1 / n
            if length > 1:
                # Nothing stands before the beginning of a text, so n-grams that reach it keep their plain count.
                place = np.arange(len(n)) - np.repeat(at[:-1], np.diff(at))
                ahead = np.where(place < length - 1, 1.0, ahead)
            # The contexts are n-grams of the same length, mostly the same ones, so both go under one key.
            none = np.zeros(len(n))
            keys, *found = sums(
                np.concatenate([grams[length - 1], contexts[length - 1]]), np.concatenate([none + 1, none]),
                np.concatenate([ahead, none]), np.concatenate([none, weight / n]), np.concatenate([none, discount(weight, above) / n]))
            yield table.pack(keys, **{c: x.astype(kind) for (c, kind), x in zip(SHORTER_COLUMNS.items(), found)})

    def merge(key: tuple, part: pa.Table) -> pa.Table:
        keys, *found = sums(unpack(part, "keys", table.kind), *(unpack(part, c, kind).astype(np.float64) for c, kind in SHORTER_COLUMNS.items()))
        count, before, context = (np.rint(x).astype(np.uint64) for x in found[:3])
        table.write(key[0].as_py(), keys, count=count, before=before, context=context, mass=found[3].astype(np.float32))
        seen = np.bincount(np.minimum(before, 5).astype(np.int64), minlength=6)
        return pa.table({"tokens": [int(count.sum())], "grams": [np.count_nonzero(count)], "before": [int(before.sum())],
                         **{f"n{i}": [seen[i]] for i in range(1, 5)}})

    found = materialize(docs.mapInArrow(count, "file long, keys binary, count binary, before binary, context binary, mass binary").groupBy("file")
                        .applyInArrow(merge, "tokens long, grams long, before long, n1 long, n2 long, n3 long, n4 long"), "gram-files")
    return tuple(found.agg(*(F.coalesce(F.sum(c), F.lit(0)) for c in found.columns)).first())


def _counts(folder: str, files: int, length: int, order: int, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Occurrences of n-grams of ``length`` words, and the counts that their probabilities rest on."""
    if length == order:
        n = grams_table(folder, files, length).look_up(grams, count=np.int64)["count"]
        return n, n
    found = grams_table(folder, files, length).look_up(grams, count=np.int64, before=np.int64)
    return found["count"], found["before"]


def token_scores(model: Model, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Probability of each token after the words before it, its training count, and the texts' offsets."""
    order = len(model.discounts)
    grams, contexts, at = grams_of(texts, order)
    count, before = _counts(model.folder, model.files, 1, order, grams[0])
    unseen = 1 / (model.vocabulary + 1)
    if model.pairs:
        probability = (before - discount(before, model.discounts[0]) + model.lower_mass * unseen) / model.pairs
    else:
        probability = np.full(len(before), unseen)
    for length in range(2, order + 1):
        _, n = _counts(model.folder, model.files, length, order, grams[length - 1])
        stored = grams_table(model.folder, model.files, length - 1).look_up(contexts[length - 2], context=np.int64, mass=np.float64)
        known = stored["context"] > 0
        probability[known] = ((n - discount(n, model.discounts[length - 1]) + stored["mass"] * probability)[known]) / stored["context"][known]
    return probability, count, at


def score_texts(docs: DataFrame, model: Model, text: str = "text", scores: str = "scores") -> DataFrame:
    """Add the struct ``scores`` for each whole text.

    ``n_tokens`` with the end token, ``n_known`` of them seen in training,
    ``score`` the log10 probability under the model, and ``base_score`` that of
    single tokens with add-one smoothing.  Perplexity is
    ``10 ** (-score / n_tokens)``.  Null counts as empty: the end token alone.
    """
    ship_package(docs.sparkSession)

    @F.arrow_udf("struct<n_tokens: long, n_known: long, base_score: double, score: double>")
    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for whole in batches:
            parts = [np.zeros((4, 0))]
            for batch in slices(pa.record_batch([whole], ["text"]), 0):
                probability, count, at = token_scores(model, batch.column(0))
                base = np.log10((count + 1) / (model.tokens + model.vocabulary + 1))
                parts.append(np.stack([np.diff(at), *(np.add.reduceat(x, at[:-1]) for x in (count > 0, base, np.log10(probability)))]
                                      if len(at) > 1 else np.zeros((4, 0))))
            n, known, base, score = np.concatenate(parts, axis=1)
            yield pa.StructArray.from_arrays([pa.array(n.astype(np.int64)), pa.array(known.astype(np.int64)), pa.array(base), pa.array(score)],
                                             ["n_tokens", "n_known", "base_score", "score"])

    return docs.withColumn(scores, scored(F.col(text)))
