"""Exact search for the highest inner products among integer vectors.

Vectors are sparse rows of integer weights: zero components carry no term.
Stored vectors are dealt to tasks and stay there, in blocks with a posting
array a term (component); the queries, which are far fewer, are read from
shared files by every task, a few hundred at a time.  A query visits its terms one after the other and adds weight
times postings into a dense array of scores over the block, so every pair is
scored exactly.  Each task then gives its highest scores, and the merge of
all tasks keeps the best of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.dataset as ds
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.llm.rows import open_folder
from candlewick.session import new_work_dir, ship_package

#: Stored vectors scored together, queries read at a time, and queries scored together.
BLOCK_ROWS, BLOCK_QUERIES, STEP = 16_384, 512, 64
#: Stored vectors that a task holds while it reads all queries once.
HELD_ROWS = 65_536


def accumulate(queries: np.ndarray, postings: np.ndarray) -> np.ndarray:
    """Scores of all queries against one block, term after term.

    ``postings[t]`` are the block's weights of term ``t``.  Sums stay exact: in
    32-bit floats while no sum can reach 2**24, else in 64-bit integers.
    """
    bound = float(np.abs(queries).max(initial=0)) * float(np.abs(postings).max(initial=0)) * len(postings)
    kind = np.float32 if bound < 1 << 24 else np.int64
    weights, block = queries.astype(kind), postings.astype(kind)
    scores = np.zeros((len(queries), postings.shape[1]), kind)
    part = np.empty(postings.shape[1], kind)
    for row, out in zip(weights, scores):
        for term in np.flatnonzero(row):
            np.multiply(block[term], row[term], out=part)
            out += part
    return scores


def best(scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores; of equal ones, those that come first."""
    if len(scores) <= k:
        return np.arange(len(scores))
    least = np.partition(scores, len(scores) - k)[len(scores) - k]
    above = np.flatnonzero(scores > least)
    return np.concatenate([above, np.flatnonzero(scores == least)[:k - len(above)]])


def integer_vectors(table: DataFrame, key: str, vector: str, scale: int) -> DataFrame:
    """``id, weights``: components times ``scale``, rounded down; only vectors of finite numbers."""
    values = F.transform(F.col(vector), lambda x: x.cast("double"))
    finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (table.select(F.col(key).cast("long").alias("id"), values.alias("v")).where(F.col("v").isNotNull() & finite)
            .select("id", F.transform("v", lambda x: F.floor(x * scale).cast("long")).alias("weights")))


def matrix(rows: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Ids in ascending order and their weights, short vectors filled up with zeros."""
    ids, lists = (pa.concat_arrays(c.chunks) if isinstance(c, pa.ChunkedArray) else c for c in rows.select(["id", "weights"]).columns)
    sizes = np.asarray(lists.value_lengths())
    out = np.zeros((len(ids), max(sizes, default=0)), np.int64)
    out[np.arange(out.shape[1]) < sizes[:, None]] = lists.flatten().to_numpy()
    order = np.argsort(ids.to_numpy(), kind="stable")
    return ids.to_numpy()[order], out[order]


def score_queries(folder: str, stored: pa.Table, k: int) -> Iterator[pa.RecordBatch]:
    """For every query in the folder's files, the ``k`` best of some stored vectors."""
    blocks = [(ids, np.ascontiguousarray(weights.T))
              for ids, weights in (matrix(stored.slice(i, BLOCK_ROWS)) for i in range(0, stored.num_rows, BLOCK_ROWS))]
    store, path = open_folder(folder)
    queries = ds.dataset(path, format="parquet", filesystem=store)
    for batch in queries.to_batches(batch_size=BLOCK_QUERIES, batch_readahead=1, fragment_readahead=1, use_threads=False):
        query_ids, query_weights = matrix(batch)
        found = []
        for i in range(0, len(query_ids), STEP):
            some = query_ids[i:i + STEP]
            near = [[] for _ in some]
            for ids, postings in blocks:
                terms = min(len(postings), query_weights.shape[1])
                scores = accumulate(query_weights[i:i + STEP, :terms], postings[:terms])
                own = np.searchsorted(ids, some, "right") - np.searchsorted(ids, some)
                for query, row, skip, out in zip(some, scores, own, near):
                    at = best(row, k + skip)
                    at = at[ids[at] != query]
                    out.append((ids[at], row[at].astype(np.int64)))
            for query, out in zip(some, near):
                ids, scores = (np.concatenate(c) for c in zip(*out))
                at = np.lexsort((ids, -scores))[:k]
                found.append((np.full(len(at), query), ids[at], scores[at]))
        if found:
            yield pa.record_batch([pa.array(np.concatenate(c)) for c in zip(*found)], ["query_id", "vec_id", "score"])


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` stored vectors with the highest inner product for each query.

    Both tables hold ``id`` and ``weights`` (array of long).  Returns
    ``query_id, rank, vec_id, score``; ties go to the smaller id, and a vector
    is never its own result.  Vectors of different length are compared over
    the components both have.  An empty side gives an empty result.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    asked = new_work_dir(spark, "queries")
    queries.select("id", "weights").write.mode("overwrite").parquet(asked)
    parts = max(spark.sparkContext.defaultParallelism, -(-vectors.count() // HELD_ROWS))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = [], 0
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_ROWS):
                held.append(batch.slice(start, BLOCK_ROWS))
                rows += held[-1].num_rows
                if rows >= HELD_ROWS:
                    yield from score_queries(asked, pa.Table.from_batches(held), k)
                    held, rows = [], 0
        if rows:
            yield from score_queries(asked, pa.Table.from_batches(held), k)

    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (vectors.select("id", "weights").repartition(parts, "id").mapInArrow(score, "query_id long, vec_id long, score long")
            .withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
