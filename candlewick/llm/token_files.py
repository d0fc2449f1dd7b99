"""Token counts of documents in flat token files that carry no index.

A token file is a plain run of little-endian integers, one document after
the other, each closed by an end-of-document id.  Where a document ends is
known only from the data, so counting scans for that id.  Files are cut into
blocks of equal size that tasks search at the same time; a document that
crosses block edges is put together afterwards from the positions of the
last separator before and the first one in each block (a prefix scan over
one small row a block).
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candlewick.llm.bpe import word_table
from candlewick.llm.rows import open_folder
from candlewick.session import materialize, ship_package

#: Tokens that one scan step reads at a time.
BLOCK_TOKENS = 4_000_000


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_token: str = "<|endoftext|>",
                      key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode all texts into token files under ``folder``, one file a task.

    Returns the list of written files and the documents in each, in order:
    ``path, n_tokens, width, end_id, position, doc_id``.  Files of a task that
    was lost and run again are named anew and only the finished run's files
    are listed.  Null texts count as empty; an end token spelled out in a text
    is encoded as ordinary text, so the end id occurs only between documents.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(tokenizer, encoding="utf-8") as f:
        definition = f.read()
    parsed = json.loads(definition)
    size = max([*parsed["model"]["vocab"].values(), *(t["id"] for t in parsed["added_tokens"])]) + 1
    end_id = next(t["id"] for t in parsed["added_tokens"] if t["content"] == end_token)
    width = 2 if size <= 1 << 16 else 4
    shared = spark.sparkContext.broadcast(definition)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = word_table(shared.value, False)
        store, base = open_folder(folder)
        store.create_dir(base, recursive=True)
        name, written, out = f"{uuid.uuid4().hex}.tokens", 0, None
        for batch in batches:
            out = out or store.open_output_stream(f"{base}/{name}")
            for value in batch.column(1):
                ids = np.frombuffer(table.encode(value.as_py() or ""), np.int32)
                out.write(np.append(ids, end_id).astype(f"<u{width}").tobytes())
            n = batch.num_rows
            yield pa.record_batch({"path": [f"{folder.rstrip('/')}/{name}"] * n,
                                   "position": np.arange(written, written + n), "key": batch.column(0)})
            written += n
        if out:
            out.close()

    kind = docs.schema[key].dataType.simpleString()
    listed = materialize(docs.select(key, text).mapInArrow(write, f"path string, position long, key {kind}"), "token-files")
    return listed.select("path", "position", F.col("key").alias(key), F.lit(end_id).alias("end_id"), F.lit(width).alias("width"))


def scan_token_files(spark: SparkSession, files: DataFrame, end_id: int, width: int,
                     block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """Count the tokens of every document in token files: ``path, position, n_tokens``.

    ``files`` holds a ``path`` a row.  ``position`` numbers the documents of a
    file from 0; the end id is not counted.  Tokens after a file's last end id
    form one more document; an empty file has none.
    """
    ship_package(spark)
    numbers = np.dtype(f"<u{width}")

    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                store, at = open_folder(path)
                total = store.get_file_info(at).size // width
                begin = np.arange(0, total, block_tokens)
                yield pa.record_batch({"path": [path] * len(begin), "begin": begin,
                                       "size": np.minimum(block_tokens, total - begin)})

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, begin, size in zip(*(c.to_pylist() for c in batch.columns)):
                store, at = open_folder(path)
                with store.open_input_file(at) as f:
                    block = np.frombuffer(f.read_at(size * width, begin * width), numbers)
                ends = np.flatnonzero(block == end_id) + begin
                yield pa.record_batch({
                    "path": [path], "begin": [begin], "stop": [begin + size], "n": [len(ends)],
                    "first": pa.array([ends[0] if len(ends) else None], pa.int64()),
                    "last": pa.array([ends[-1] if len(ends) else None], pa.int64()),
                    "inner": pa.array([np.diff(ends) - 1], pa.list_(pa.int64()))})

    blocks = (files.select("path").distinct().mapInArrow(sizes, "path string, begin long, size long")
              .repartition("path", "begin"))
    found = materialize(blocks.mapInArrow(
        search, "path string, begin long, stop long, n long, first long, last long, inner array<long>"), "token-blocks")
    before = Window.partitionBy("path").orderBy("begin").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("path")
    stitched = found.select(
        "path", "n", "first", "last", "inner", "stop",
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"),
        F.coalesce(F.max("last").over(before), F.lit(-1)).alias("previous"),
        F.max("stop").over(whole).alias("length"))
    crossing = F.array(F.col("first") - F.col("previous") - 1)
    closed = (stitched.where("n > 0")
              .select("path", "earlier", F.posexplode(F.concat(crossing, "inner")).alias("i", "n_tokens"))
              .select("path", (F.col("earlier") + F.col("i")).alias("position"), "n_tokens"))
    final = F.coalesce("last", "previous")
    rest = (stitched.where((F.col("stop") == F.col("length")) & (final < F.col("length") - 1))
            .select("path", (F.col("earlier") + F.col("n")).alias("position"),
                    (F.col("length") - final - 1).alias("n_tokens")))
    return closed.unionByName(rest)


def token_counts(docs: DataFrame, folder: str, tokenizer: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Write all documents as token files, then count each one's tokens by scanning: ``key, n_tokens``."""
    spark = docs.sparkSession
    listed = write_token_files(docs, folder, tokenizer, key=key, text=text)
    sample = listed.select("end_id", "width").first()
    if sample is None:
        return listed.select(key, F.lit(0).cast("long").alias("n_tokens"))
    counted = scan_token_files(spark, listed, sample["end_id"], sample["width"])
    return listed.join(counted, ["path", "position"]).select(key, "n_tokens")
