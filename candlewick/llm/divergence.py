"""How differently the sources of each language use words.

Every source has a distribution over the terms of its language.  The
divergence between two sources is a sum over all terms, so the work has three
dimensions: source, other source, term.  Both kinds of axes are cut into
blocks.  A task owns one cell of the cube, two blocks of sources and one block
of terms, and gets the slices of the distributions that it needs; a slice is
repeated once for each block of other sources.  Adding the cells up along the
term axis gives the divergence of each pair.  No task sees all terms or all
sources, however many there are.

Shares are whole numbers in billionths, and all sums are exact.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.session import materialize, ship_package

#: Documents that must have a term, and terms listed for each source.
LEAST_DOCUMENTS, LISTED_TERMS = 3, 200
#: Sources and terms in a block of the cube.
SOURCE_BLOCK, TERM_BLOCK = 16, 32_768
#: Distinct terms that a task counts before it passes them on, and bytes of a text it splits at a time.
HELD_TERMS, PIECE = 300_000, 1 << 20
#: Turns A-Z into a-z and every other ASCII character that is not a letter into a space.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def _terms(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a text, piece by piece."""
    letters, start = text.translate(LETTERS), 0
    while start < len(letters):
        end = len(letters) if len(letters) - start <= PIECE else letters.find(b" ", start + PIECE)
        end = len(letters) if end < 0 else end
        yield letters[start:end].split()
        start = end


def term_counts(docs: DataFrame) -> DataFrame:
    """Per ``lang, source, term``: its occurrences ``n`` and the documents ``docs`` that have it.

    ``docs`` has ``lang, source, text``.  Terms are runs of letters, where
    every character outside ASCII counts as a letter; A-Z count as a-z.
    """

    def rows(held: dict) -> pa.RecordBatch:
        found = [(*group, term.decode(), n, docs[term]) for group, (counts, docs) in held.items() for term, n in counts.items()]
        columns = zip(*found) if found else [[]] * 5
        return pa.record_batch([pa.array(c, kind) for c, kind in zip(columns, (pa.string(),) * 3 + (pa.int64(),) * 2)],
                               ["lang", "source", "term", "n", "docs"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple[str, str], tuple[Counter, Counter]] = {}
        size = 0
        for batch in batches:
            for lang, source, text in zip(*batch.columns):
                counts, docs = held.setdefault((lang.as_py(), source.as_py()), (Counter(), Counter()))
                before, seen = len(counts), set()
                for terms in _terms((text.as_py() or "").encode()):
                    counts.update(terms)
                    seen.update(terms)
                docs.update(seen)
                size += len(counts) - before
                if size >= HELD_TERMS:
                    yield rows(held)
                    held, size = {}, 0
        yield rows(held)

    return (docs.select("lang", "source", "text").mapInArrow(count, "lang string, source string, term string, n long, docs long")
            .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))


def share(count: str, total: str, terms: str) -> Column:
    """A term's smoothed share in billionths, one at least."""
    return F.expr(f"1 + (cast({count} + 1 as decimal(20, 0)) * 1000000000) div ({total} + {terms})")


def pair_values(shares: DataFrame, sources: DataFrame) -> DataFrame:
    """The divergence of every source from each other one of its language: ``lang, source, item, value``.

    ``sources`` has ``lang, source, terms, unseen`` (terms of the language,
    and the share of one that the source lacks), ``shares`` has
    ``lang, source, term, p`` for terms that a source has.
    """
    sized = sources.groupBy("lang").agg(F.ceil(F.count(F.lit(1)) / SOURCE_BLOCK).alias("blocks"),
                                        F.greatest(F.lit(1), F.ceil(F.max("terms") / TERM_BLOCK)).alias("parts"))
    roster = sources.join(sized, "lang").withColumn("block", F.expr("pmod(xxhash64(source), blocks)"))
    # A source is in all its cells, also where it has none of their terms.
    present = roster.select("lang", "source", "block", "blocks", F.explode(F.expr("sequence(0L, parts - 1)")).alias("part"),
                            F.lit(None).cast("string").alias("term"), F.col("unseen").alias("p"))
    slices = (shares.join(roster.select("lang", "source", "block", "blocks", "parts"), ["lang", "source"])
              .select("lang", "source", "block", "blocks", F.expr("pmod(xxhash64(term), parts)").alias("part"), "term", "p"))
    cells = (present.unionByName(slices).withColumn("other", F.explode(F.expr("sequence(0L, blocks - 1)")))
             .select("lang", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "part", "block", "source", "term", "p"))

    def cell(key: tuple, rows: pa.Table) -> pa.Table:
        lang, low, high = (k.as_py() for k in key[:3])
        source, term = (rows[c].combine_chunks().dictionary_encode() for c in ("source", "term"))
        at, p = source.indices.to_numpy(), rows["p"].to_numpy()
        listed = term.indices.is_null().to_numpy(zero_copy_only=False)
        block, unseen = np.zeros(len(source.dictionary), np.int64), np.zeros(len(source.dictionary), np.int64)
        block[at], unseen[at[listed]] = rows["block"].to_numpy(), p[listed]
        matrix = np.repeat(unseen[:, None], len(term.dictionary), axis=1)
        matrix[at[~listed], term.indices.drop_null().to_numpy()] = p[~listed]
        names, out = source.dictionary.to_pylist(), []
        for i in range(len(names)):
            for j in np.flatnonzero(block == (high if block[i] == low else low)).tolist():
                if i != j:
                    apart = matrix[i] - matrix[j]
                    out.append((lang, names[i], names[j], int((apart * apart // matrix[j]).sum()), len(term.dictionary)))
        return pa.table([pa.array(c, kind) for c, kind in zip(zip(*out) if out else [[]] * 5, (pa.string(),) * 3 + (pa.int64(),) * 2)],
                        ["lang", "source", "item", "value", "seen"])

    summed = (cells.groupBy("lang", "low", "high", "part").applyInArrow(cell, "lang string, source string, item string, value long, seen long")
              .groupBy("lang", "source", "item").agg(F.sum("value").alias("value"), F.sum("seen").alias("seen")))
    other = sources.select("lang", F.col("source").alias("item"), F.col("unseen").alias("other_unseen"))
    # Terms that no source of a cell has differ by the shares of unseen terms alone.
    rest = "value + (terms - seen) * ((unseen - other_unseen) * (unseen - other_unseen) div other_unseen)"
    return summed.join(sources, ["lang", "source"]).join(other, ["lang", "item"]).select("lang", "source", "item", F.expr(rest).alias("value"))


def source_divergence(docs: DataFrame, lang: str = "lang", source: str = "source", text: str = "text") -> DataFrame:
    """Compare the term distributions of all sources within each language.

    Returns ``lang, source, part, item, value, rank``.  Part ``pair`` lists the
    other sources, the most different first.  Part ``term`` lists terms that a
    source uses more than its language does, at most ``LISTED_TERMS``.  Each
    language keeps the terms that ``LEAST_DOCUMENTS`` of its documents have.

    With p the source's share of a term and q the other's (for terms, the
    language's), a value is the sum of (p - q) ** 2 / q, each rounded down.
    Null counts as an empty text, language or source.  A source without terms
    has equal shares of all; a language without kept terms gives pairs of value 0.
    """
    spark = docs.sparkSession
    ship_package(spark)
    rows = docs.select(*(F.coalesce(F.col(c), F.lit("")).alias(n) for c, n in ((lang, "lang"), (source, "source"), (text, "text"))))
    counts = materialize(term_counts(rows), "term-counts")
    kept = (counts.groupBy("lang", "term").agg(F.sum("n").alias("total"), F.sum("docs").alias("docs"))
            .where(F.col("docs") >= LEAST_DOCUMENTS).drop("docs"))
    languages = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("total").alias("lang_words"))
    known = materialize(counts.select("lang", "source", "term", "n").join(kept, ["lang", "term"]), "kept-terms")
    words = known.groupBy("lang", "source").agg(F.sum("n").alias("words"))
    sources = (rows.select("lang", "source").distinct().join(words, ["lang", "source"], "left").join(languages, "lang", "left")
               .na.fill(0, ["words", "terms", "lang_words"]))
    # Without any term there is nothing to share; the value is not used then.
    sources = materialize(sources.withColumn("unseen", F.when(F.col("terms") > 0, share("0L", "words", "terms")).otherwise(F.lit(1))), "sources")
    shares = (known.join(sources, ["lang", "source"])
              .select("lang", "source", "term", share("n", "words", "terms").alias("p"), share("total", "lang_words", "terms").alias("q")))
    shares = materialize(shares, "shares")

    def ranked(found: DataFrame, part: str) -> DataFrame:
        order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
        return found.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))

    terms = shares.where("p > q").select("lang", "source", F.col("term").alias("item"), F.expr("(p - q) * (p - q) div q").alias("value"))
    return (ranked(pair_values(shares.drop("q"), sources), "pair")
            .unionByName(ranked(terms, "term").where(F.col("rank") <= LISTED_TERMS)))
