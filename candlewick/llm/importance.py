"""Choosing documents that read like a target set, by importance resampling.

Two generative models, bags of hashed n-grams, are counted: one over the
target documents, one over the whole raw corpus.  A document's weight is the
log ratio of its probability under both.  Adding Gumbel noise to the weights
and taking the highest values samples without replacement in proportion to
the ratios.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.llm.rows import slices
from candlewick.llm.words import mix, utf8
from candlewick.session import materialize, ship_package

#: Number of hashed n-gram classes, and the bytes in an n-gram.
BUCKETS, NGRAM = 1 << 16, 4


def ngram_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of each run of ``NGRAM`` bytes within a text, and the texts' offsets.

    Bytes rather than words: they also tell shouting, markup and symbols apart.
    """
    data, at = utf8(texts)
    count = np.maximum(np.diff(at) - (NGRAM - 1), 0)
    offsets = np.concatenate([[0], np.cumsum(count)])
    if len(data) < NGRAM:
        return np.zeros(0, np.int64), offsets
    runs = sum(data[k:len(data) - NGRAM + 1 + k].astype(np.uint64) << np.uint64(8 * k) for k in range(NGRAM))
    inside = np.repeat(at[:-1] - offsets[:-1], count) + np.arange(offsets[-1])
    return (mix(runs[inside]) >> np.uint64(48)).astype(np.int64), offsets


def ngram_counts(docs: DataFrame, text: str) -> np.ndarray:
    """How often each bucket occurs in all texts; the counts have a fixed size."""

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in (part for whole in batches for part in slices(whole, 0)):
            total += np.bincount(ngram_buckets(batch.column(0))[0], minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.record_batch({"bucket": used, "n": total[used]})

    found = docs.select(text).mapInArrow(tally, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(BUCKETS, np.int64)
    out[found["bucket"].to_numpy()] = found["n"].to_numpy()
    return out


def importance_weights(docs: DataFrame, target: DataFrame, text: str = "text", weight: str = "log_weight") -> DataFrame:
    """Add the column ``weight``: log probability of the text under the target model less that under the raw one."""
    ship_package(docs.sparkSession)
    wanted, raw = ngram_counts(target, text) + 1.0, ngram_counts(docs, text) + 1.0
    ratio = (np.log(wanted / wanted.sum()) - np.log(raw / raw.sum())).astype(np.float64)

    @F.arrow_udf("double")
    def weighed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for whole in batches:
            parts = [np.zeros(0)]
            for batch in slices(pa.record_batch([whole], ["text"]), 0):
                buckets, offsets = ngram_buckets(batch.column(0))
                sums = np.concatenate([[0.0], np.cumsum(ratio[buckets])])
                parts.append(sums[offsets[1:]] - sums[offsets[:-1]])
            yield pa.array(np.concatenate(parts))

    return docs.withColumn(weight, weighed(F.col(text)))


def gumbel_top_k(weighted: DataFrame, share: float, key: str = "doc_id", weight: str = "log_weight", seed: int = 0) -> DataFrame:
    """Add ``gumbel_key`` and ``selected``: the given share of rows with the highest weight plus Gumbel noise.

    The noise follows from key and seed, so reruns agree.  The boundary value
    is bracketed by approximate quantiles, then only rows inside the bracket
    are ranked; ties go to the smaller key.
    """
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), key), 11) + 0.5) / float(1 << 53)
    keyed = materialize(weighted.withColumn("gumbel_key", F.col(weight) - F.log(-F.log(uniform))), "weighted")
    total = keyed.count()
    k = round(total * share)
    if not 0 < k < total:
        return keyed.withColumn("selected", F.lit(k > 0))
    at = 1 - k / total
    low, high = keyed.agg(F.percentile_approx("gumbel_key", [max(0.0, at - 1e-3), min(1.0, at + 1e-3)], 10_000)).first()[0]
    above = keyed.where(F.col("gumbel_key") > high).count()
    inside = keyed.where(F.col("gumbel_key").between(low, high))
    last = (inside.withColumn("place", F.row_number().over(Window.orderBy(F.desc("gumbel_key"), key)))
            .where(F.col("place") == k - above).select("gumbel_key", key).first())
    if last is None:
        raise RuntimeError("the quantile bracket missed the boundary")
    return keyed.withColumn("selected", (F.col("gumbel_key") > last[0]) | ((F.col("gumbel_key") == last[0]) & (F.col(key) <= last[1])))
