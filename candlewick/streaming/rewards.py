"""Episode reward totals maintained over a stream of training step logs.

Keyed state per run (``applyInPandasWithState``): the next expected step,
the open episode's number, step count and running total, and a buffer of
steps that arrived ahead of a gap.  Steps below the next expected one are
replays and are dropped.  An episode is emitted once every step up to its
``done`` step has arrived, so arrival order and replays never change a
total.  State and progress live in the checkpoint, and the file sink's
commit log makes output exactly-once across restarts.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from candlewick.session import ship_package

TOTALS = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("episode", T.LongType()),
    T.StructField("steps", T.LongType()),
    T.StructField("total_reward", T.DoubleType()),
])

STATE = T.StructType([
    T.StructField("next_step", T.LongType()),
    T.StructField("episode", T.LongType()),
    T.StructField("ep_steps", T.LongType()),
    T.StructField("ep_total", T.DoubleType()),
    T.StructField("pending_steps", T.ArrayType(T.LongType())),
    T.StructField("pending_rewards", T.ArrayType(T.DoubleType())),
    T.StructField("pending_dones", T.ArrayType(T.BooleanType())),
])


def _advance(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    run_id = int(key[0])
    if state.exists:
        (next_step, episode, ep_steps, ep_total, p_steps, p_rewards, p_dones) = state.get
        pending = {int(s): (float(r), bool(d)) for s, r, d in zip(p_steps, p_rewards, p_dones)}
    else:
        next_step, episode, ep_steps, ep_total, pending = 1, 1, 0, 0.0, {}
    for pdf in batches:
        for s, r, d in zip(pdf["step"].to_numpy(), pdf["reward"].to_numpy(), pdf["done"].to_numpy()):
            s = int(s)
            if s >= next_step and s not in pending:
                pending[s] = (float(r), bool(d))
    out = []
    while next_step in pending:
        r, d = pending.pop(next_step)
        ep_steps += 1
        ep_total += r
        if d:
            out.append((run_id, episode, ep_steps, ep_total))
            episode, ep_steps, ep_total = episode + 1, 0, 0.0
        next_step += 1
    keys = sorted(pending)
    state.update((next_step, episode, ep_steps, ep_total, keys,
                  [pending[k][0] for k in keys], [pending[k][1] for k in keys]))
    yield pd.DataFrame(out, columns=TOTALS.fieldNames())


def episode_totals_stream(log: DataFrame) -> DataFrame:
    """Streaming episode totals, emitted once per completed episode."""
    ship_package(log.sparkSession)
    steps = log.select("run_id", "step", "reward", "done")
    return steps.groupBy("run_id").applyInPandasWithState(
        _advance, TOTALS, STATE, "append", GroupStateTimeout.NoTimeout)


def start(log: DataFrame, output: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Run the totals stream into a Parquet table (exactly-once file sink)."""
    writer = (episode_totals_stream(log).writeStream.format("parquet").outputMode("append")
              .option("path", output).option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_totals(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.schema(TOTALS).parquet(output)
