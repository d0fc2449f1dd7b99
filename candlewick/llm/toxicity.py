"""Toxicity of documents by a chain of linear classifiers.

The categories are predicted one after the other.  Each model sees which
telling words and word beginnings a text holds, and the probabilities of the
categories before its own.  While fitting, those probabilities come from
models that did not see the document (out-of-fold), so later models learn how
far to trust them.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.llm.labelled import MAX_LABELLED, labelled_sample
from candlewick.llm.rows import slices
from candlewick.llm.words import SPACES_AND_PUNCTUATION, word_hashes
from candlewick.session import ship_package

#: Bytes of a word's beginning that count as features beside the whole word.
PREFIXES = (4, 5)
#: Bytes of text that a worker handles at a time; the hashes of its words and their order take about thirty times as much.
SLICE = 1 << 18
#: Features a category, folds, and the weight of the penalty on large coefficients.
FEATURES, FOLDS, PENALTY = 128, 4, 0.1


class Link(NamedTuple):
    """One category's model: its coefficients for the features, then for the earlier categories."""

    category: str
    intercept: float
    weights: np.ndarray


class Chain(NamedTuple):
    features: np.ndarray
    links: list[Link]


def text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words and word beginnings, with the row each belongs to."""
    words, offsets, *starts = word_hashes(texts, SPACES_AND_PUNCTUATION, PREFIXES)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    kinds = [h ^ np.uint64(i << 60) for i, h in enumerate([words, *starts])]
    return np.concatenate(kinds), np.tile(row, len(kinds))


def presence(texts: pa.Array, features: np.ndarray) -> np.ndarray:
    """A row a text and a column a feature (sorted hashes): 1 where the text has it."""
    out = np.zeros((len(texts), len(features)), np.float32)
    if not len(features):
        return out
    hashes, row = text_features(texts)
    low = np.zeros(1 << 16, bool)
    low[features & np.uint64(0xFFFF)] = True
    near = np.flatnonzero(low[hashes & np.uint64(0xFFFF)])
    at = np.minimum(np.searchsorted(features, hashes[near]), len(features) - 1)
    same = features[at] == hashes[near]
    out[row[near[same]], at[same]] = 1
    return out


def _fit(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Coefficients (intercept first) of a logistic regression with a ridge penalty, by Newton's method."""
    x = np.column_stack([np.ones(len(x)), x]).astype(np.float32)
    penalty = np.full(x.shape[1], PENALTY)
    penalty[0] = 1e-3
    w = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        spread = (x * (p * (1 - p))[:, None].astype(np.float32)).T @ x
        step = np.linalg.solve(spread + np.diag(penalty), x.T @ (y - p) - penalty * w)
        w += step
        if np.abs(step).max() < 1e-2:
            break
    return w


def _probability(w: np.ndarray, x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(w[0] + x @ w[1:], -30, 30)))


def telling_features(sample: DataFrame, categories: list[str], text: str, count: int) -> np.ndarray:
    """For each category the features most associated with it (log-likelihood ratio), as sorted hashes."""

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, 0, SLICE)):
            hashes, row = text_features(batch.column(0))
            order = np.lexsort((row, hashes))
            hashes, row = hashes[order], row[order]
            changed = np.diff(hashes, prepend=~hashes[:1]) != 0
            once = changed | (np.diff(row, prepend=-1) != 0)
            row, names = row[once], hashes[changed]
            first = np.flatnonzero(changed[once])
            columns = [np.diff(np.append(first, len(row)))]
            for label in batch.columns[1:]:
                columns.append(np.add.reduceat(label.to_numpy(zero_copy_only=False)[row], first) if len(first) else first)
            yield pa.record_batch([names.view(np.int64), *(c.astype(np.int64) for c in columns)], ["feature", "n", *categories])

    schema = ", ".join(f"`{c}` long" for c in ["feature", "n", *categories])
    counted = (sample.select(text, *categories).mapInArrow(tally, schema)
               .groupBy("feature").agg(*(F.sum(f"`{c}`").alias(c) for c in ["n", *categories])).where("n >= 3"))
    totals = sample.agg(F.count(F.lit(1)), *(F.sum(f"`{c}`") for c in categories)).first()
    found = set()
    for category, positive in zip(categories, totals[1:]):
        if not positive or positive == totals[0]:
            continue
        a, n = F.col(f"`{category}`").cast("double"), F.col("n").cast("double")
        part = lambda seen, expected: F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0)
        gain = part(a, n * (positive / totals[0])) + part(n - a, n * (1 - positive / totals[0]))
        found |= {r[0] for r in counted.orderBy(F.desc(gain), "feature").select("feature").limit(count).collect()}
    return np.sort(np.array(sorted(found), np.int64).view(np.uint64))


def fit_chain(docs: DataFrame, labels: DataFrame, categories: list[str], key: str = "doc_id", text: str = "text",
              limit: int = MAX_LABELLED) -> Chain:
    """Fit the chain on at most ``limit`` labelled documents.

    ``labels`` holds ``key`` and a 0/1 column a category, in the order of the
    chain.  A category without both kinds of example gets its base rate.
    """
    ship_package(docs.sparkSession)
    sample = labelled_sample(docs, labels, categories, key, text, limit)
    features = telling_features(sample, categories, text, FEATURES)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, 0, SLICE)):
            packed = np.packbits(presence(batch.column(0), features).astype(bool), axis=1)
            yield pa.record_batch([pa.array([r.tobytes() for r in packed], pa.binary()), *batch.columns[1:]],
                                  ["bits", "lot", *categories])

    schema = ", ".join(["bits binary", "lot long", *(f"`{c}` long" for c in categories)])
    table = (sample.select(text, F.xxhash64(F.lit(1), key).alias("lot"), *(F.col(f"`{c}`").cast("long") for c in categories))
             .mapInArrow(rows, schema).toArrow().sort_by("lot"))
    bits = np.frombuffer(b"".join(table["bits"].to_pylist()), np.uint8).reshape(table.num_rows, -(-len(features) // 8))
    x = np.unpackbits(bits, axis=1)[:, :len(features)].astype(np.float64) if len(features) else np.zeros((table.num_rows, 0))
    fold = table["lot"].to_numpy() % FOLDS
    links = []
    for category in categories:
        y = table[category].to_numpy().astype(np.float64)
        apart = np.full(len(y), y.mean() if len(y) else 0.0)
        for k in range(FOLDS):
            if len(np.unique(y[fold != k])) == 2:
                apart[fold == k] = _probability(_fit(x[fold != k], y[fold != k]), x[fold == k])
        w = _fit(x, y) if len(np.unique(y)) == 2 else np.array([30.0 if len(y) and y[0] else -30.0, *np.zeros(x.shape[1])])
        links.append(Link(category, float(w[0]), w[1:]))
        x = np.column_stack([x, apart])
    return Chain(features, links)


def chain_scores(texts: pa.Array, chain: Chain) -> pa.StructArray:
    """The probability of each category for each text."""
    parts = [np.zeros((0, len(chain.links)))]
    for batch in slices(pa.record_batch([texts], ["text"]), 0, SLICE):
        x = presence(batch.column(0), chain.features)
        for link in chain.links:
            x = np.column_stack([x, _probability(np.append(link.intercept, link.weights), x)])
        parts.append(x[:, len(chain.features):].astype(np.float64))
    return pa.StructArray.from_arrays([pa.array(c) for c in np.concatenate(parts).T], [link.category for link in chain.links])


def score_toxicity(docs: DataFrame, chain: Chain, text: str = "text", scores: str = "toxicity") -> DataFrame:
    """Add the column ``scores``: a struct with the probability of each category for the whole text.

    Null and empty texts are scored as texts without words.
    """
    ship_package(docs.sparkSession)
    names = [link.category for link in chain.links]

    @F.arrow_udf(f"struct<{', '.join(f'`{n}`: double' for n in names)}>")
    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield chain_scores(texts, chain)

    return docs.withColumn(scores, scored(F.col(text)))
