"""Near-duplicate documents by consistent weighted sampling.

A text is the weighted set of its runs of five words; the weight is the
number of occurrences times a damped inverse document frequency.  Improved
consistent weighted sampling draws from each set so that two sets draw the
same sample with a probability equal to their weighted Jaccard similarity.
Samples are joined into bands.  Documents that share a band are compared with
leaders of that band, first by four bits of every sample and then, unless
these rule a link out, by their exact weighted similarity; links form classes.
That joins most copies.  Where a band still holds several classes, its
documents meet once more at their rarest runs of words.  Two texts can only be
similar if they share one of these, so texts that have a template or a long
passage in common, and nothing else, are never paired.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, reduce
from hashlib import blake2b
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.llm.rows import slices
from candlewick.llm.words import SPACES_AND_PUNCTUATION, mix, ngram_hashes, word_hashes
from candlewick.session import materialize, ship_package, store_by_key

SHINGLE_WORDS, SIMILARITY = 5, 0.8
#: A pair at the similarity bound shares a band with probability 1 - (1 - 0.8**4)**12 = 0.998.
BANDS, BAND_SAMPLES = 12, 4
#: Bands whose members meet their leaders in the first round and in the second: few bands join most copies,
#: which then need no comparison in the others.
LED_BANDS = (3, BANDS)
#: Samples in which two documents may differ and still have their texts compared.  Of pairs at the
#: similarity bound, under 1 in 1,000 differ in more of the 48 samples.
MOST_DIFFERENT = 19
#: Documents that one block of pairs takes from each side, so that a frequent run of words is spread over many tasks.
BLOCK = 256
#: Parts into which the pairs of one document are dealt at most.
LOTS = 1024
#: Classes for document frequencies; a fixed number, so the table that workers get has a fixed size.
FREQUENCY_BUCKETS = 1 << 20
#: A run of words that is rare weighs this much more than one that every document has.  The copies of a
#: large group make their own words frequent, so a wide range would tear such groups apart.
RARE_BONUS, RARE_SHARE = 0.1, 1e-4
#: Shingles that one sampling step handles together.
STEP = 1 << 15
#: Bytes of text that a worker handles at a time; its arrays take about twenty times as much.
SLICE = 1 << 18


def shingle_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per text its distinct shingles (sorted hashes) and how often each occurs, with the texts' offsets.

    Words are compared without case (A-Z), white space and ASCII punctuation.
    """
    words, offsets = word_hashes(texts, SPACES_AND_PUNCTUATION)
    hashes, at = ngram_hashes(words, offsets, SHINGLE_WORDS)
    row = np.repeat(np.arange(len(at) - 1, dtype=np.uint64), np.diff(at))
    keys = np.sort((row << np.uint64(44)) | (hashes >> np.uint64(20)))
    first = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
    count = np.diff(np.append(first, len(keys)))
    keys = keys[first]
    edges = np.searchsorted(keys, np.arange(len(at), dtype=np.uint64) << np.uint64(44))
    return keys & np.uint64((1 << 44) - 1), count, edges


class Rarity(NamedTuple):
    """Per bucket of shingles: how many documents have one of them, and the damped inverse of that share."""

    documents: np.ndarray
    weights: np.ndarray

    def weigh(self, shingles: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return counts * self.weights[_bucket(shingles)]


def _bucket(shingles: np.ndarray) -> np.ndarray:
    return (shingles & np.uint64(FREQUENCY_BUCKETS - 1)).astype(np.int64)


def rarity(docs: DataFrame, text: str) -> Rarity:
    """How rare each bucket of shingles is, counted over all documents."""
    parts = 64

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(FREQUENCY_BUCKETS, np.int64)
        for batch in (part for whole in batches for part in slices(whole, 0, SLICE)):
            total += np.bincount(_bucket(shingle_counts(batch.column(0))[0]), minlength=FREQUENCY_BUCKETS)
        yield pa.record_batch({"part": np.arange(parts), "counts": pa.array([x.tobytes() for x in np.split(total, parts)], pa.binary())})

    def add(table: pa.Table) -> pa.Table:
        total = np.zeros(FREQUENCY_BUCKETS // parts, np.int64)
        for counts in table["counts"]:
            total += np.frombuffer(counts.as_py(), np.int64)
        return pa.table({"part": table["part"][:1], "counts": pa.array([total.tobytes()], pa.binary())})

    found = (docs.select(text).mapInArrow(tally, "part long, counts binary").groupBy("part")
             .applyInArrow(add, "part long, counts binary").toArrow().sort_by("part"))
    counts = np.frombuffer(b"".join(found["counts"].to_pylist()), np.int64) if len(found) else np.zeros(FREQUENCY_BUCKETS, np.int64)
    share = np.maximum(counts, 1) / max(1, docs.count())
    return Rarity(counts.astype(np.float32), (1 + RARE_BONUS * np.clip(np.log(share) / np.log(RARE_SHARE), 0, 1)).astype(np.float32))


@lru_cache(maxsize=1)
def _draws() -> tuple[np.ndarray, ...]:
    """Tables that turn 16 uniform bits into draws: r and log c of Gamma(2, 1), and exp-free helpers."""
    x = np.linspace(0, 30, 200_001)
    gamma = np.interp((np.arange(1 << 16) + 0.5) / (1 << 16), 1 - (1 + x) * np.exp(-x), x)
    return gamma.astype(np.float32), (1 / gamma).astype(np.float32), np.log(gamma).astype(np.float32)


def weighted_samples(shingles: np.ndarray, weights: np.ndarray, edges: np.ndarray, count: int, skip: int = 0) -> np.ndarray:
    """``count`` consistent weighted samples of each set, after the first ``skip``, as 64-bit values; a row a set.

    For shingle s with weight w: t = floor(ln w / r + b), and the sample is the
    (s, t) with the smallest ln a = ln c - r (t - b) - r, where r, c and b are drawn from s.
    """
    r_of, inverse_of, c_of = _draws()
    out = np.full((len(edges) - 1, count), np.uint64(0xFFFFFFFFFFFFFFFF))
    filled = np.flatnonzero(np.diff(edges))
    log_weight = np.log(weights).astype(np.float32)
    mixed = mix(shingles + np.uint64(1))
    seeds = mix(np.arange(skip + 1, skip + count + 1, dtype=np.uint64)) | np.uint64(1)
    low = np.uint64(0xFFFF)
    for start in range(0, len(shingles), STEP):
        part = slice(start, min(start + STEP, len(shingles)))
        rows = filled[np.searchsorted(edges[filled + 1], part.start, "right"):np.searchsorted(edges[filled], part.stop, "left")]
        first = np.maximum(edges[rows], part.start) - part.start
        for k in range(count):
            x = mixed[part] * seeds[k]
            x ^= x >> np.uint64(29)
            at = (x & low).astype(np.int64)
            b = ((x >> np.uint64(16)) & low).astype(np.float32) * np.float32(1 / 65536)
            t = np.floor(log_weight[part] * inverse_of[at] + b)
            a = c_of[(x >> np.uint64(48)).astype(np.int64)] - r_of[at] * (t - b + np.float32(1))
            bits = a.view(np.uint32)
            bits = np.where(bits >> 31, ~bits, bits | np.uint32(1 << 31)).astype(np.uint64) << np.uint64(32)
            bits |= (x >> np.uint64(16)) & np.uint64(0xFFFFFFFF) ^ (t.astype(np.int64).astype(np.uint64) & low)
            out[rows, k] = np.minimum(out[rows, k], np.minimum.reduceat(bits, first))
    return out


def _bits(samples: np.ndarray) -> list[np.ndarray]:
    """Four bits of each sample: for 64 samples a number with the first bit of each, one with the second, and so on."""
    low = np.zeros((len(samples), -(-samples.shape[1] // 64) * 64), np.uint8)
    low[:, :samples.shape[1]] = mix(samples) & np.uint64(15)
    planes = [np.packbits(low >> k & 1, axis=1).reshape(len(low), -1, 1, 8) for k in range(4)]
    return list(np.concatenate(planes, axis=2).reshape(len(low), -1).view(np.int64))


def sketch(docs: DataFrame, weights: Broadcast, text: str) -> DataFrame:
    """Add ``same`` (equal for texts with the same words in the same order), ``bands`` and ``bits``.

    ``bits`` holds four bits of each sample.

    Texts without words are the same only if their bytes are.  Texts with
    fewer than five words have no bands: they are near-duplicates only of texts with the same words.
    """

    @F.arrow_udf("struct<same: binary, bands: array<long>, bits: array<long>>")
    def sketched(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for whole in batches:
            same, bands, bits = [], [], []
            for batch in slices(pa.record_batch([whole], ["text"]), 0, SLICE):
                texts = batch.column(0)
                words, offsets = word_hashes(texts, SPACES_AND_PUNCTUATION)
                for i, (a, b) in enumerate(zip(offsets[:-1], offsets[1:])):
                    content = words[a:b].tobytes() if b > a else b"-" + (texts[i].as_py() or "").encode()
                    same.append(blake2b(content, digest_size=16).digest())
                shingles, n, edges = shingle_counts(texts)
                samples = weighted_samples(shingles, weights.value.weigh(shingles, n), edges, BANDS * BAND_SAMPLES)
                joined = np.zeros((len(samples), BANDS), np.uint64)
                for k in range(BAND_SAMPLES):
                    joined = mix(joined * np.uint64(31) + samples[:, k::BAND_SAMPLES] + np.uint64(1))
                bits += _bits(samples)
                bands += [row if b > a else None for row, a, b in zip(joined.view(np.int64), edges[:-1], edges[1:])]
            numbers = pa.list_(pa.int64())
            yield pa.StructArray.from_arrays([pa.array(same, pa.binary()), pa.array(bands, numbers), pa.array(bits, numbers)],
                                             ["same", "bands", "bits"])

    return docs.withColumn("sketch", sketched(F.col(text))).select("row", "doc_id", "sketch.*")


def rarest_shingles(docs: DataFrame, weights: Broadcast, text: str, at_least: float) -> DataFrame:
    """Replace the text by ``rare``: a row for each of its rarest shingles, just over ``1 - at_least`` of its weight.

    Of two texts that are similar ``at_least``, less weight than that is not
    shared, and both see shingles in the same order; so the first that they
    share is in both lists.  ``rest`` is the weight from a shingle on, ``whole`` that of the text.
    """

    @F.arrow_udf("array<struct<value: long, rest: double, whole: double>>")
    def chosen(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for whole in batches:
            ends, values, rest, total = [0], [np.zeros(0, np.int64)], [np.zeros(0)], [np.zeros(0)]
            for batch in slices(pa.record_batch([whole], ["text"]), 0, SLICE):
                shingles, n, edges = shingle_counts(batch.column(0))
                weight, documents = weights.value.weigh(shingles, n), weights.value.documents[_bucket(shingles)]
                for a, b in zip(edges[:-1], edges[1:]):
                    order = np.lexsort((shingles[a:b], documents[a:b]))
                    before = np.cumsum(np.append(0.0, weight[a:b][order]))
                    # A little more than needed, so that rounding loses nothing.
                    kept = np.searchsorted(before[:-1], (1 - at_least) * 1.0001 * before[-1], "right")
                    ends.append(ends[-1] + kept)
                    values.append(shingles[a:b][order[:kept]].astype(np.int64))
                    rest.append(before[-1] - before[:kept])
                    total.append(np.full(kept, before[-1]))
            found = pa.StructArray.from_arrays([pa.array(np.concatenate(x)) for x in (values, rest, total)], ["value", "rest", "whole"])
            yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), found)

    return docs.withColumn("rare", chosen(F.col(text))).select("row", F.inline("rare"))


def different_samples(a: str, b: str) -> Column:
    """In how many of their samples two columns of bits differ."""
    return F.bit_count(reduce(Column.bitwiseOR, (F.col(a)[k].bitwiseXOR(F.col(b)[k]) for k in range(4))))


def similarity(pairs: DataFrame, weights: Broadcast, a: str, b: str, name: str = "similarity") -> DataFrame:
    """Add the weighted Jaccard similarity of two text columns."""

    @F.arrow_udf("double")
    def compared(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for left, right in batches:
            out = []
            for batch in slices(pa.record_batch([left, right], ["a", "b"]), 0, SLICE):
                (x, n, at), (y, m, to) = (shingle_counts(c) for c in batch.columns)
                u, v = weights.value.weigh(x, n), weights.value.weigh(y, m)
                for i in range(batch.num_rows):
                    p, q = slice(at[i], at[i + 1]), slice(to[i], to[i + 1])
                    _, j, k = np.intersect1d(x[p], y[q], assume_unique=True, return_indices=True)
                    shared = np.minimum(u[p][j], v[q][k]).sum()
                    out.append(float(shared / max(u[p].sum() + v[q].sum() - shared, 1e-9)))
            yield pa.array(out, pa.float64())

    return pairs.withColumn(name, compared(F.col(a), F.col(b)))


def connected_classes(links: DataFrame) -> DataFrame:
    """The smallest node that each node of ``a, b`` links reaches: ``node, root`` (roots left out).

    Alternates two steps that keep connectivity: every larger neighbour of a
    node moves to its smallest neighbour, then the smaller ones do.  Both
    reduce neighbours to a minimum before joining, so a node with many links
    is no burden.  Ends when all nodes hang on their root.
    """
    edges = materialize(links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct(), "links")
    while not _hang_on_roots(edges):
        both = edges.unionByName(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.min("root").alias("m")).select("node", F.least("m", "node").alias("m"))
        large = both.where("root > node").join(least, "node").select(F.col("root").alias("node"), F.col("m").alias("root"))
        large = large.where("node <> root").distinct()
        lowest = large.groupBy("node").agg(F.min("root").alias("m"))
        small = (large.join(lowest, "node").select(F.col("root").alias("node"), F.col("m").alias("root"))
                 .unionByName(lowest.select("node", F.col("m").alias("root"))).where("node <> root").distinct())
        edges = materialize(small, "links")
    return edges


def _hang_on_roots(edges: DataFrame) -> bool:
    """Whether every node has one root and no root has a root of its own."""
    ends = edges.select("node", F.lit(1).alias("up")).unionByName(edges.select(F.col("root").alias("node"), F.lit(0).alias("up")))
    wrong = ends.groupBy("node").agg(F.sum("up").alias("up"), F.min("up").alias("least")).where("up > 1 or up = 1 and least = 0")
    return wrong.count() == 0


def pairs_with_leaders(split: DataFrame) -> DataFrame:
    """Each member of a band with the band's leader, if that is of another class: ``a, b``.

    The original of many edited copies meets most of them, so documents in full bands lead.
    """
    chosen = (split.groupBy("band", "value").agg(F.min(F.struct(-F.col("met"), "row", "root", "bits")).alias("l"))
              .select("band", "value", F.col("l.row").alias("leader"), F.col("l.root").alias("leader_root"), F.col("l.bits").alias("leader_bits")))
    return (split.join(chosen, ["band", "value"]).where("root <> leader_root")
            .where(different_samples("bits", "leader_bits") <= MOST_DIFFERENT)
            .select(F.least("row", "leader").alias("a"), F.greatest("row", "leader").alias("b")).distinct())


def pairs_between_classes(places: DataFrame, at_least: float) -> DataFrame:
    """All pairs ``a, b`` of different classes that share a rare shingle and may be similar ``at_least``.

    What comes before the first shingle that two texts share is not shared, so
    the weight from there on bounds their similarity.  Documents with a common
    template and parts of their own fall below that bound, whatever they share.
    One of a pair is outside the shingle's largest class, so pairs within that
    class are never formed.  Blocks of both sides spread the pairs of a frequent shingle over tasks.
    """
    sizes = (places.groupBy("value", "root").agg(F.count(F.lit(1)).alias("n")).groupBy("value")
             .agg(F.max(F.struct("n", "root")).alias("largest"), F.sum("n").alias("n"))
             .select("value", F.col("largest.root").alias("largest"), F.ceil(F.col("n") / BLOCK).alias("lots"),
                     F.ceil((F.col("n") - F.col("largest.n")) / BLOCK).alias("other_lots")).where("other_lots > 0"))
    placed = places.join(sizes, "value")
    lot = lambda lots: F.pmod(F.xxhash64("row"), F.col(lots))
    each = lambda lots: F.explode(F.sequence(F.lit(0).cast("long"), F.col(lots) - 1))
    about = ["row", "root", "bits", "rest", "whole"]
    others = placed.where("root <> largest").select("value", *about, lot("other_lots").alias("i"), each("lots").alias("j"))
    everyone = placed.select("value", *(F.col(c).alias(f"to_{c}") for c in about), (F.col("root") == F.col("largest")).alias("in_largest"),
                             each("other_lots").alias("i"), lot("lots").alias("j"))
    shared = F.least("rest", "to_rest")
    return (others.join(everyone, ["value", "i", "j"]).where("root <> to_root and (in_largest or row < to_row)")
            .where(shared >= (F.col("whole") + F.col("to_whole") - shared) * (at_least - 1e-6))
            .where(different_samples("bits", "to_bits") <= MOST_DIFFERENT)
            .select(F.least("row", "to_row").alias("a"), F.greatest("row", "to_row").alias("b")).distinct())


def with_texts(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Add both texts of each pair as ``text_a`` and ``text_b``.

    A document may be ``a`` in very many pairs.  These are dealt into lots, and
    each lot gets the text once, so that no task has to take them all.
    """
    dealt = pairs.withColumn("lot", F.pmod(F.xxhash64("b"), F.lit(LOTS)))
    side = lambda name: texts.select(F.col("row").alias(name), F.col("text").alias(f"text_{name}"))
    shared = dealt.select("a", "lot").distinct().join(side("a"), "a")
    return dealt.join(side("b"), "b").join(shared, ["a", "lot"])


def find_near_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", at_least: float = SIMILARITY) -> DataFrame:
    """The class of near-duplicates that each document belongs to.

    Returns, per row: ``doc_id``, ``class_id`` (smallest key in the class, null
    if it has none), ``class_size`` and ``kept`` (true for one row a class, one
    with the smallest key).  Two texts are linked when their weighted similarity
    is ``at_least``, and classes are what links connect.  A null text counts as
    empty.  Keys are numbers; each row is a document of its own, also where keys are null or repeated.
    """
    rows = docs.select(F.col(key).cast("long").alias("doc_id"), F.coalesce(text, F.lit("")).alias("text"))
    return _classes(store_by_key(rows.withColumn("row", F.monotonically_increasing_id()), "row", "rows"), at_least).drop("row")


def _classes(docs: DataFrame, at_least: float) -> DataFrame:
    """What ``find_near_copies`` returns, with ``row``, for rows ``row, doc_id, text`` that are stored by ``row``."""
    spark = docs.sparkSession
    ship_package(spark)
    weights = spark.sparkContext.broadcast(rarity(docs, "text"))
    sketches = materialize(sketch(docs, weights, "text"), "sketches")
    # Of texts with the same words, one stands for all from here on.
    first = materialize(sketches.groupBy("same").agg(F.min(F.struct("row", "bands", "bits")).alias("first"))
                        .select("same", F.col("first.row").alias("row"), "first.bands", "first.bits"), "first-of-same")
    bands = first.select("row", "bits", F.posexplode("bands").alias("band", "value"))
    shared = bands.groupBy("band", "value").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    members = (bands.join(shared, ["band", "value"]).groupBy("row")
               .agg(F.first("bits").alias("bits"), F.sum("n").alias("met"), F.collect_list(F.struct("band", "value")).alias("places"))
               .select("row", "bits", "met", F.inline("places")))
    members = materialize(members, "band-members")
    texts = docs.select("row", "text")
    classes = spark.range(0).select(F.col("id").alias("node"), F.col("id").alias("root"))
    compared = None
    for led in (*LED_BANDS, None):
        standing = members.where(F.col("band") < (led or BANDS)).join(classes.withColumnRenamed("node", "row"), "row", "left").withColumn("root", F.coalesce("root", "row"))
        mixed = standing.groupBy("band", "value").agg(F.min("root").alias("a"), F.max("root").alias("b")).where("a <> b")
        split = standing.join(mixed.select("band", "value"), ["band", "value"])
        if led:
            pairs = pairs_with_leaders(split)
        else:
            left = materialize(split.select("row", "root", "bits").distinct(), "left-over")
            # Stored first, so that only these texts are read for shingles and not all of them before the join.
            rest = materialize(texts.join(left.select("row"), "row", "left_semi"), "left-over-texts")
            rare = rarest_shingles(rest, weights, "text", at_least)
            pairs = pairs_between_classes(left.join(materialize(rare, "rarest-shingles"), "row"), at_least)
        if compared is not None:
            pairs = pairs.join(compared, ["a", "b"], "left_anti")
        pairs = materialize(pairs, "pairs")
        found = similarity(with_texts(pairs, texts), weights, "text_a", "text_b").where(F.col("similarity") >= at_least)
        found = materialize(found.select("a", "b"), "similar")
        classes = connected_classes(classes.select(F.col("node").alias("a"), F.col("root").alias("b")).unionByName(found))
        compared = pairs if compared is None else compared.unionByName(pairs)

    rooted = (first.select("same", "row").join(classes.withColumnRenamed("node", "row"), "row", "left")
              .select("same", F.coalesce("root", "row").alias("root")))
    placed = sketches.select("row", "doc_id", "same").join(rooted, "same").select("row", "doc_id", "root")
    # Stored, so that the join below is one that Spark can split where a class is large.
    sizes = materialize(placed.groupBy("root").agg(F.count(F.lit(1)).alias("class_size"), F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("least"))
                        .select("root", "class_size", F.col("least.doc_id").alias("class_id"), F.col("least.row").alias("least")), "classes")
    return placed.join(sizes, "root").select("row", "doc_id", "class_id", "class_size", (F.col("row") == F.col("least")).alias("kept"))


def drop_near_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one document of each class of near-duplicates: one with the smallest key."""
    stored = store_by_key(docs.withColumn("_row", F.monotonically_increasing_id()), "_row", "rows")
    rows = stored.select(F.col("_row").alias("row"), F.col(key).cast("long").alias("doc_id"), F.coalesce(text, F.lit("")).alias("text"))
    kept = _classes(rows, SIMILARITY).where("kept").select(F.col("row").alias("_row"))
    return stored.join(kept, "_row", "left_semi").drop("_row")
