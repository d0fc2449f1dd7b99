"""Helpers that several corpus operations share."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.session import materialize

#: Bytes of text and rows that a worker handles at a time; short texts would otherwise come in great numbers.
SLICE_BYTES, SLICE_ROWS = 4 << 20, 2048


def with_locator(docs: DataFrame) -> DataFrame:
    """Rows with ``_locator``: the file and row number that hold them.

    Rows that do not come straight from files are first written as a table.
    """
    try:
        meta = docs.metadataColumn("_metadata")
        return docs.withColumn("_locator", F.struct(meta["file_path"].alias("file"), meta["row_index"].alias("row")))
    except AnalysisException:
        stored = materialize(docs, "documents")
        meta = stored.metadataColumn("_metadata")
        return stored.withColumn("_locator", F.struct(meta["file_path"].alias("file"), meta["row_index"].alias("row")))


def slices(batch: pa.RecordBatch, text: int, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of at most ``SLICE_ROWS`` rows with about ``limit`` bytes of text, one row at least."""
    sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
    start, held = 0, 0
    for i, size in enumerate(sizes.tolist()):
        if i > start and (held + size > limit or i - start == SLICE_ROWS):
            yield batch.slice(start, i - start)
            start, held = i, 0
        held += size
    if start < batch.num_rows:
        yield batch.slice(start)


def open_folder(path: str) -> tuple[fs.FileSystem, str]:
    """The filesystem of a URI or local path, and the path within it."""
    return fs.FileSystem.from_uri(path) if ":/" in path else (fs.LocalFileSystem(), path)
