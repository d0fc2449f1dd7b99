"""Exact deduplication of documents with keyed streaming state.

Fingerprints of the texts flow as a stream into state keyed by digest.  The
state lives on disk (RocksDB) with its checkpoints in the shared folder and
never expires: a text seen years ago still counts.  For each digest it
retains the smallest document identifier, where that text is stored, and how
many rows share it.  Digests with more than one row are hits, and for those
the full texts are compared.  Everything runs as DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.llm.rows import with_locator
from candlewick.session import materialize, new_work_dir

#: State on disk; without preallocation a store takes only the space of its keys, however many partitions there are,
#: and all stores of an executor share one bounded piece of memory.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "256",
}


def one_space(text: Column) -> Column:
    """The text with each run of white space as one space; null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+", " ")


def digest_of(text: Column) -> Column:
    return F.unhex(F.sha2(text.cast("binary"), 256))


def update_state(spark: SparkSession, fingerprints: DataFrame, work: str) -> DataFrame:
    """Feed a stream of ``digest, doc_id, locator`` into the keyed state under ``work``.

    Handles everything that has arrived, then stops; a later call with the
    same folder goes on from there.  Returns the state of each digest:
    ``digest, keeper, copies``.
    """
    log = f"{work}/state"

    def save(changed: DataFrame, batch: int) -> None:
        changed.write.mode("overwrite").parquet(f"{log}/batch={batch}")

    retained = fingerprints.groupBy("digest").agg(
        F.min(F.struct("doc_id", "locator")).alias("keeper"), F.count(F.lit(1)).alias("copies"))
    before = {name: spark.conf.get(name, None) for name in STATE_SETTINGS}
    for name, value in STATE_SETTINGS.items():
        spark.conf.set(name, value)
    try:
        (retained.writeStream.outputMode("update").option("checkpointLocation", f"{work}/checkpoint")
         .trigger(availableNow=True).foreachBatch(save).start().awaitTermination())
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
    states = spark.read.parquet(log)
    if states.agg(F.max("batch")).first()[0] == 0:
        return states.drop("batch")
    return (states.groupBy("digest").agg(F.max_by(F.struct("keeper", "copies"), "batch").alias("s"))
            .select("digest", "s.*"))


def find_copies(docs: DataFrame, key: str = "doc_id", text: str = "text",
                digest: Callable[[Column], Column] = digest_of) -> DataFrame:
    """Which rows of ``docs`` repeat the text of another row.

    Returns, per row: ``doc_id`` (the value of ``key``), ``keep_id`` (the
    smallest key with that text), ``group_size``, ``kept`` (true for one row a
    text), ``digest`` and ``locator``.  Texts are equal when they are so with
    each run of white space as one space; null counts as empty.  Rows that
    repeat a key and a text are copies too, and one of them is kept.  An
    empty table gives an empty result.
    """
    spark = docs.sparkSession
    located = with_locator(docs.select(F.col(key).alias("doc_id"), F.col(text).alias("text")))
    located = located.select("doc_id", one_space(F.col("text")).alias("text"), F.col("_locator").alias("locator"))
    work = new_work_dir(spark, "exact-dedup")
    path = f"{work}/fingerprints"
    located.select(digest(F.col("text")).alias("digest"), "doc_id", "locator").write.parquet(path)
    prints = spark.read.parquet(path)
    if prints.isEmpty():
        state = prints.select("digest", F.struct("doc_id", "locator").alias("keeper"), F.lit(1).cast("long").alias("copies"))
    else:
        state = update_state(spark, spark.readStream.schema(prints.schema).parquet(path), work)

    # Hits: the digest is shared, so the texts themselves must be the same.
    members = prints.join(state.where("copies > 1").select("digest"), "digest").select("digest", "locator")
    texts = located.select("locator", "text").join(members, "locator")
    differing = materialize(texts.groupBy("digest").agg(F.min("text").alias("a"), F.max("text").alias("b"))
                            .where("a <> b").select("digest"), "digest-collisions")
    keyed = prints.join(state, "digest", "left")
    if not differing.isEmpty():
        clashing = texts.join(differing, "digest").join(prints.select("locator", "doc_id"), "locator")
        apart = materialize(clashing.groupBy("digest", "text").agg(
            F.min(F.struct("doc_id", "locator")).alias("keeper"), F.count(F.lit(1)).alias("copies")), "texts-apart")
        again = clashing.join(apart, ["digest", "text"]).select("digest", "doc_id", "locator", "keeper", "copies")
        keyed = keyed.join(differing, "digest", "left_anti").unionByName(again)
    return keyed.select(
        "doc_id", F.col("keeper.doc_id").alias("keep_id"), F.col("copies").alias("group_size"),
        (F.struct("doc_id", "locator") == F.col("keeper")).alias("kept"), "digest", "locator")


def drop_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row a text: of equal texts, the row with the smallest key stays."""
    located = with_locator(docs)
    kept = find_copies(located.drop("_locator"), key, text).where("kept").select(F.col("locator").alias("_locator"))
    return located.join(kept, "_locator", "left_semi").drop("_locator")
