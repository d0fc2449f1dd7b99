"""Episode totals from per-step training reward logs.

A step's episode is 1 + the number of ``done`` steps before it in its run.
That is a running count over the whole run, which a single window would
compute in one task per run.  Runs can be very long, so the count is a
two-level scan instead:

1. steps are cut into fixed-size buckets; per ``(run, bucket)`` the number
   of done steps is aggregated (tiny table);
2. a window over those bucket counts gives each bucket's offset;
3. within a bucket a bounded window counts done steps before each step.

Both windows hold at most one bucket or one run's bucket list, so no task
ever receives a whole run.  Totals are then a ``groupBy(run, episode)`` with
map-side combining.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKET = 4096
BLOCK_EPISODES = 5


def unique_steps(log: DataFrame) -> DataFrame:
    """One row per ``(run_id, step)``; replays after a restart count once."""
    return log.groupBy("run_id", "step").agg(F.max("reward").alias("reward"),
                                              F.bool_or("done").alias("done"))


def episode_steps(steps: DataFrame, bucket: int = BUCKET) -> DataFrame:
    """Steps with their episode number and whether that episode completed."""
    steps = steps.withColumn("_b", F.floor((F.col("step") - 1) / F.lit(bucket)))
    done = F.col("done").cast("int")
    per_bucket = steps.groupBy("run_id", "_b").agg(F.sum(done).alias("_nd"))
    run_w = Window.partitionBy("run_id").orderBy("_b")
    offsets = per_bucket.select(
        "run_id", "_b",
        F.coalesce(F.sum("_nd").over(run_w.rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_off"),
        F.sum("_nd").over(Window.partitionBy("run_id")).alias("_total"))
    in_bucket = (Window.partitionBy("run_id", "_b").orderBy("step")
                 .rowsBetween(Window.unboundedPreceding, -1))
    steps = steps.withColumn("_before", F.coalesce(F.sum(done).over(in_bucket), F.lit(0)))
    out = steps.join(offsets, ["run_id", "_b"])
    episode = (F.lit(1) + F.col("_off") + F.col("_before")).cast("bigint")
    return out.select("run_id", "step", "reward", "done", episode.alias("episode"),
                      (episode <= F.col("_total")).alias("complete"))


def episode_totals(log: DataFrame, bucket: int = BUCKET) -> DataFrame:
    """Per run and completed episode: number of steps and total reward."""
    steps = episode_steps(unique_steps(log), bucket).where(F.col("complete"))
    return steps.groupBy("run_id", "episode").agg(
        F.count(F.lit(1)).alias("steps"), F.sum("reward").alias("total_reward"))


def block_means(totals: DataFrame, k: int = BLOCK_EPISODES) -> DataFrame:
    """Mean episode total of each complete block of ``k`` consecutive episodes."""
    blocks = totals.withColumn("block", (F.floor((F.col("episode") - 1) / F.lit(k)) + 1).cast("bigint"))
    out = blocks.groupBy("run_id", "block").agg(F.count(F.lit(1)).alias("_n"),
                                                F.avg("total_reward").alias("mean_total"))
    return out.where(F.col("_n") == k).select(
        "run_id", "block", (F.col("block") * k).alias("last_episode"), "mean_total")
