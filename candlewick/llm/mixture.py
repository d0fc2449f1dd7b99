"""Mixing document sources to target weights with an even schedule.

Each source gets a target of words from its weight.  Its documents are
shuffled and cut into blocks of equal word count.  The schedule decides which
source fills each slot of the mix: the points of a van der Corput sequence,
which spread evenly at every length, are mapped through the cumulative
weights, and the slots that a source receives are ranked to take its blocks
in order.  Any stretch of the mix therefore holds the sources close to their
weights.  All steps are DataFrame functions, and no step handles a source or
its slots in one task.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.llm.rows import with_locator
from candlewick.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
#: Slots, grid cells or documents that one ranking step handles together.
GROUP = 4096


class Mix(NamedTuple):
    """``documents``: a row each with its source's size and target.  ``pieces``: what fills the slots."""

    documents: DataFrame
    pieces: DataFrame


def source_targets(sizes: DataFrame, weights: tuple[float, ...], volume: float, most: float) -> DataFrame:
    """Add ``place`` and ``target`` to a table of ``source, source_size``.

    Sources in code-point order, null last, take the weights in turn and share
    ``volume`` times all words.  No target exceeds ``most`` times its source;
    what is cut off goes to the others by weight.  Sorted by how early they
    fill up, the full sources come first; the common level of the others is
    the largest that any split into full and open sources gives.
    """
    everything = Window.partitionBy()
    placed = (sizes.withColumn("place", F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))))
              .withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))),
                                                 ((F.col("place") - 1) % len(weights) + 1).cast("int")))
              .withColumn("limit", F.col("source_size") * F.lit(float(most))))
    order = Window.orderBy(F.col("limit") / F.col("weight"), "place")
    full = F.coalesce(F.sum("limit").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    still_open = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    level = (F.sum("source_size").over(everything) * F.lit(float(volume)) - full) / still_open
    return (placed.withColumn("level", level)
            .withColumn("target", F.least("limit", F.col("weight") * F.max("level").over(everything)))
            .select("source", "source_size", "docs", "place", "target", "limit"))


def _reversed_bits(cell: Column, bits: Column) -> Column:
    return F.conv(F.rpad(F.reverse(F.bin(cell)), bits, F.lit("0")), 2, 10).cast("long")


def _ranked(rows: DataFrame, keys: list[str], group: str, order: list, amount: Column, name: str) -> DataFrame:
    """Add the running sum of ``amount`` before each row in its ``keys``, ordered by group, then ``order``.

    Groups are summed first and offsets taken over the sums, so a frequent key is spread over its groups.
    """
    by = [*keys, group]
    offsets = (rows.groupBy(*by).agg(F.sum(amount).alias("_sum"))
               .withColumn("_before", F.sum("_sum").over(Window.partitionBy(*keys).orderBy(group)) - F.col("_sum"))
               .select(*by, "_before"))
    inside = F.sum(amount).over(Window.partitionBy(*by).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0))
    return (rows.withColumn(name, inside - amount).join(offsets, by)
            .withColumn(name, F.col(name) + F.col("_before")).drop("_before"))


def schedule(sources: DataFrame) -> DataFrame:
    """Which slot of the mix each block of each source fills: ``place, turn, slot``.

    ``sources`` has ``place`` and ``blocks``, how many blocks a source puts in.
    A power of two of slots, at least as many as blocks, is divided into runs
    of grid cells by the cumulative weights.  Slot ``i`` belongs to the cell
    that is ``i`` with its bits reversed: the van der Corput point of ``i``.
    Every source gets at least as many slots as it has blocks and uses the first.
    """
    order = Window.orderBy("place")
    total, before = F.sum("blocks").over(Window.partitionBy()), F.sum("blocks").over(order) - F.col("blocks")
    edges = (sources.where("blocks > 0").select("place", "blocks", total.alias("total"), before.alias("before"))
             .withColumn("bits", F.length(F.bin(F.col("total") - 1)))
             .withColumn("cells", F.expr("shiftleft(1L, bits)")))
    edge = "(cast({0} as decimal(19, 0)) * cast(cells as decimal(19, 0)) + total - 1) div total"
    runs = edges.select("place", "blocks", "bits", F.expr(edge.format("before")).alias("low"),
                        F.expr(edge.format("before + blocks")).alias("high"))
    parts = (runs.withColumn("part", F.explode(F.expr(f"sequence(low div {GROUP}, (high - 1) div {GROUP})")))
             .repartition("place", "part"))
    cells = parts.withColumn("cell", F.explode(F.expr(
        f"sequence(greatest(low, part * {GROUP}), least(high, (part + 1) * {GROUP}) - 1)")))
    slots = cells.select("place", "blocks", _reversed_bits(F.col("cell"), F.col("bits")).alias("slot"))
    slots = slots.withColumn("stretch", F.expr(f"slot div {GROUP}"))
    return (_ranked(slots, ["place"], "stretch", ["slot"], F.lit(1), "turn")
            .where("turn < blocks").select("place", "turn", "slot"))


def mix(docs: DataFrame, key: str = "doc_id", source: str = "source", text: str = "text",
        weights: tuple[float, ...] = (3.0, 1.0, 2.0), volume: float = 1.5, most: int = 2,
        block_words: int = 4096, seed: int = 0) -> Mix:
    """Choose what a mix of ``docs`` takes from each document, and in which order.

    ``pieces`` has a row for each run of words of a document in a slot:
    ``locator, doc_id, epoch, slot, first_word, words``.  A source is used up
    to ``most`` times (``epoch``); the last piece of a source ends where its
    target is met.  The same rows and seed give the same mix.  Null and empty
    texts have no words and are never taken; a null source is a source of its own.
    """
    located = with_locator(docs.select(F.col(key).alias("doc_id"), F.col(source).alias("source"), F.col(text).alias("text")))
    sized = materialize(located.select(
        "doc_id", "source", F.col("_locator").alias("locator"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(F.lit(seed), "doc_id").alias("lot")), "sized")
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("docs"))
    quota = F.least(F.round("target"), "limit").cast("long")
    sources = materialize(source_targets(sizes, weights, volume, most)
                          .withColumn("quota", quota)
                          .withColumn("blocks", F.ceil(F.col("quota") / block_words)), "sources")
    documents = (sized.withColumnRenamed("source", "_source")
                 .join(sources, F.col("_source").eqNullSafe(F.col("source"))).drop("_source"))
    lots = (documents.where("size > 0")
            .withColumn("lots", F.expr(f"pmod(lot, (docs + {GROUP} - 1) div {GROUP})")))
    placed = _ranked(lots, ["place"], "lots", ["lot", "doc_id", "size", "locator"], F.col("size"), "start")
    used = (placed.withColumn("epoch", F.explode(F.sequence(F.lit(0), F.lit(most - 1))))
            .withColumn("start", F.col("start") + F.col("epoch") * F.col("source_size"))
            .where("start < quota")
            .withColumn("stop", F.least(F.col("start") + F.col("size"), "quota"))
            .withColumn("turn", F.explode(F.expr(f"sequence(start div {block_words}, (stop - 1) div {block_words})"))))
    first = F.greatest("start", F.col("turn") * block_words)
    pieces = (used.join(schedule(sources), ["place", "turn"])
              .select("locator", "doc_id", "size", "epoch", "slot", (first - F.col("start")).alias("first_word"),
                      (F.least("stop", (F.col("turn") + 1) * block_words) - first).alias("words")))
    return Mix(documents.select("locator", "doc_id", "size", "source_size", "target"), pieces)


def words_taken(mixed: Mix) -> DataFrame:
    """Per document: its size, its source's size and target, and the words that the mix takes of it."""
    taken = mixed.pieces.groupBy("locator").agg(F.sum("words").alias("taken"))
    return (mixed.documents.join(taken, "locator", "left")
            .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken")))


def mixed_documents(docs: DataFrame, key: str = "doc_id", source: str = "source", text: str = "text",
                    **options) -> DataFrame:
    """``docs`` as the mix takes them, in the order of its slots, with the same columns.

    A document taken twice is there twice.  Texts stay whole: the document in
    which its source's target is met is taken if at least half of it is still
    wanted.  Documents not taken are left out.
    """
    located = with_locator(docs)
    pieces = mix(located.drop("_locator"), key, source, text, **options).pieces
    copies = (pieces.groupBy(F.col("locator").alias("_locator"), F.col("epoch").alias("_epoch"))
              .agg(F.min("slot").alias("_slot"), F.sum("words").alias("_words"), F.max("size").alias("_size")).where("2 * _words >= _size"))
    return located.join(copies, "_locator").orderBy("_slot", "_epoch", "_locator").select(*docs.columns)
