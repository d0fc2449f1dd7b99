"""Clusters around centroids, with bounds that spare most distances.

Each round assigns integer vectors to their nearest centroid and moves every
centroid to the mean of its vectors.  A vector keeps its distance to each
centroid as last measured, and the round of that.  Since then the centroid has
moved; the kept history of centroids gives the norm of its total displacement,
which is at most the sum of its steps and mostly far less.  The old distance
less that norm is a lower bound on the distance now.  Only where this bound
does not rule a centroid out is the distance measured again, exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.session import materialize, ship_package

#: Components beyond this lie too far apart for 64-bit sums of squares.
LARGEST = 1 << 27
#: Relative error allowed for in bounds, far above that of 64-bit floats.
SLACK = 1e-9


class Clusters(NamedTuple):
    """``members``: each vector with its ``cluster`` and squared ``distance``.  ``centroids``: a row of components each."""

    members: DataFrame
    centroids: list[list[int]]


def squared_distances(rows: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distance between each row and one centroid, or the centroid beside it."""
    apart = rows - centroids
    return np.einsum("ij,ij->i", apart, apart)


def nearest(rows: np.ndarray, cluster: np.ndarray, measured: np.ndarray, measured_in: np.ndarray,
            history: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """The nearest centroid of each row and the squared distance to it; of equally near ones the first.

    ``history`` holds the centroids of every round so far, ``measured`` the
    distances as last measured and ``measured_in`` their rounds; both are
    brought up to date.  Also returns how many distances were measured.
    """
    now, latest, every = len(history) - 1, history[-1], np.arange(len(rows))
    moved = np.sqrt(((history - latest) ** 2).sum(axis=2, dtype=np.float64))
    at_least = measured * (1 - SLACK) - moved[measured_in, np.arange(len(latest))] * (1 + SLACK)
    own = squared_distances(rows, latest[cluster])
    open_ = at_least <= np.sqrt(own)[:, None] * (1 + SLACK)
    open_[every, cluster] = False
    exact = np.full(measured.shape, np.iinfo(np.int64).max)
    exact[every, cluster] = own
    for i, centroid in enumerate(latest):
        failed = np.flatnonzero(open_[:, i])
        exact[failed, i] = squared_distances(rows[failed], centroid)
    open_[every, cluster] = True
    measured[open_] = np.sqrt(exact[open_])
    measured_in[open_] = now
    found = exact.argmin(axis=1)
    return found, exact[every, found], int(open_.sum())


def hashed_start(vectors: DataFrame, count: int, seed: int = 1) -> np.ndarray:
    """The components of ``count`` vectors whose ids, hashed with the seed, come first; rows with a null id come last."""
    lot = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")).cast("binary"), 256)
    rows = vectors.orderBy(F.asc_nulls_last(lot), "weights").limit(count).select("weights").collect()
    return np.array([r.weights for r in rows], np.int64)


def cluster(vectors: DataFrame, start: np.ndarray, rounds: int = 3) -> Clusters:
    """Assign ``id, weights`` (arrays of whole numbers, all as long as those of ``start``) to centroids.

    Each of the ``rounds`` assigns all vectors and moves the centroids to the
    means of their vectors, rounded down; one without vectors stays.  Then the
    vectors are assigned once more.  Repeated rows count each; without vectors
    the result is empty.  Components have to be within ``LARGEST``.
    """
    ship_package(vectors.sparkSession)
    state = vectors.select("id", F.col("weights").cast("array<int>").alias("weights"))
    history = np.array(start, np.int64)[None]
    if not history.size:
        return Clusters(state.select("id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), [])
    state = materialize(_assigned(state, history), "assigned")
    for _ in range(rounds):
        history = np.append(history, [_means(state, history[-1])], axis=0)
        state = materialize(_assigned(state, history), "assigned")
    return Clusters(state.select("id", "cluster", "distance"), history[-1].tolist())


def _assigned(state: DataFrame, history: np.ndarray) -> DataFrame:
    """The vectors with their nearest centroid and what the next round needs to know."""
    count, parts = history.shape[1:]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column(1).flatten().to_numpy().astype(np.int64).reshape(-1, parts)
            if batch.num_columns == 2:
                # Nothing is measured yet, so no bound rules a centroid out.
                cluster, measured = np.zeros(len(rows), np.int64), np.zeros((len(rows), count))
                measured_in = np.zeros((len(rows), count), np.int64)
            else:
                cluster = batch.column(2).to_numpy()
                measured, measured_in = (batch.column(i).flatten().to_numpy().reshape(-1, count).copy() for i in (4, 5))
            found, distance, n = nearest(rows, cluster, measured, measured_in, history)
            lists = lambda x, kind: pa.ListArray.from_arrays(np.arange(0, x.size + 1, count, dtype=np.int32), pa.array(x.ravel(), kind))
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(found, pa.int32()), pa.array(distance), lists(measured, pa.float64()),
                                   lists(measured_in, pa.int32())], ["id", "weights", "cluster", "distance", "measured", "measured_in"])

    return state.mapInArrow(assign, "id long, weights array<int>, cluster int, distance long, measured array<double>, measured_in array<int>")


def _means(state: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The mean of each cluster's vectors, component by component, rounded down."""
    sums = [F.sum(F.col("weights")[i].cast("long")).alias(f"s{i}") for i in range(centroids.shape[1])]
    means = centroids.copy()
    for r in state.groupBy("cluster").agg(F.count(F.lit(1)).alias("n"), *sums).collect():
        means[r.cluster] = [total // r.n for total in r[2:]]
    return means


def cluster_report(clusters: Clusters) -> DataFrame:
    """Each vector with its cluster, the distances summed over the cluster and over all, and a digest of the centroid.

    The digest is that of the components as decimal numbers joined by commas.
    """
    members = clusters.members
    # One row a centroid, so both the collected sums and the broadcast table are as small as the centroids.
    sums = {r.cluster: r.inertia for r in members.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digests = [sha256(",".join(map(str, c)).encode()).hexdigest() for c in clusters.centroids]
    totals = members.sparkSession.createDataFrame([(i, sums.get(i, 0), sum(sums.values()), d) for i, d in enumerate(digests)],
                                                  "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return members.join(F.broadcast(totals), "cluster").select("id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
