"""Byte-pair encoding of text columns through a table of distinct words.

A byte-pair tokenizer splits a text into words and encodes each word on its
own, so a word needs encoding once, however often it occurs.  Each task keeps
a table from distinct word to ids, encodes only words the table lacks, and
joins the ids back by position.  Decoding joins ids with a table of pieces.

The table is kept per task, not as one table for the cluster: joining every
word occurrence with a distributed table would shuffle several times the
text, while most words of a text are found in a table of bounded size.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.session import ship_package

#: How byte-level tokenizers split text into words, in terms of Python's classes.
WORD = re.compile(r"'(?:[stmd]|re|ve|ll)| ?[^\W\d_]+| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+")
#: Distinct words that a task's table holds before it starts anew.
TABLE_WORDS = 300_000


def _byte_of_char() -> dict[str, int]:
    """The visible character that stands for each byte in byte-level vocabularies."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class WordTable:
    """Encodes and decodes texts with a byte-level BPE tokenizer, word by word."""

    def __init__(self, definition: str, special: bool = True):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task a core
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.tokenizer.encode_special_tokens = not special
        added = {t["content"]: t["id"] for t in json.loads(definition)["added_tokens"]} if special else {}
        self.special = added
        self.at_special = re.compile("(" + "|".join(map(re.escape, sorted(added, key=len, reverse=True))) + ")") if added else None
        self.ids: dict[str, bytes] = {}
        self.same_class: dict[str, bool] = {}

    def _splits_alike(self, char: str) -> bool:
        """Whether WORD treats a character as the tokenizer does; their Unicode versions differ."""
        if char not in self.same_class:
            probe = f"a{char}1{char}!{char} "
            theirs = [span for _, span in self.tokenizer.pre_tokenizer.pre_tokenize_str(probe)]
            self.same_class[char] = theirs == [m.span() for m in WORD.finditer(probe)]
        return self.same_class[char]

    def words(self, text: str) -> list[str]:
        if all(map(self._splits_alike, set(text))):
            return WORD.findall(text)
        return [text[a:b] for _, (a, b) in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian 32-bit integers."""
        if self.at_special and self.at_special.search(text):
            parts = self.at_special.split(text)
            return b"".join(np.int32(self.special[p]).tobytes() if i % 2 else self._encode(p)
                            for i, p in enumerate(parts))
        return self._encode(text)

    def _encode(self, text: str) -> bytes:
        words = self.words(text)
        try:
            return b"".join(map(self.ids.__getitem__, words))
        except KeyError:
            pass
        if len(self.ids) > TABLE_WORDS:
            self.ids.clear()
        new = [word for word in set(words) if word not in self.ids]
        for word, found in zip(new, self.tokenizer.encode_batch_fast(new, add_special_tokens=False)):
            self.ids[word] = np.array(found.ids, np.int32).tobytes()
        return b"".join(map(self.ids.__getitem__, words))


class Pieces:
    """The bytes of every id of a byte-level vocabulary."""

    def __init__(self, definition: str):
        parsed = json.loads(definition)
        byte = _byte_of_char()
        self.of = {i: bytes(byte[c] for c in piece) if all(c in byte for c in piece) else piece.encode()
                   for piece, i in parsed["model"]["vocab"].items()}
        self.of |= {t["id"]: t["content"].encode() for t in parsed["added_tokens"]}

    def decode(self, ids: np.ndarray) -> str:
        try:
            found = b"".join(map(self.of.__getitem__, ids.tolist()))
        except KeyError:
            found = b"".join(self.of.get(i, b"") for i in ids.tolist())
        return found.decode("utf-8", "replace")


@lru_cache(maxsize=2)
def word_table(definition: str, special: bool = True) -> WordTable:
    """One table a worker process, kept from task to task."""
    return WordTable(definition, special)


@lru_cache(maxsize=2)
def _pieces(definition: str) -> Pieces:
    return Pieces(definition)


def _list_array(parts: list[bytes]) -> pa.Array:
    ends = np.cumsum([0, *(len(p) // 4 for p in parts)])
    if ends[-1] > np.iinfo(np.int32).max:
        raise OverflowError("one batch holds over 2**31 token ids; lower spark.sql.execution.arrow.maxRecordsPerBatch")
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(parts), np.int32)))


def encode(docs: DataFrame, tokenizer: str, text: str = "text", ids: str = "ids",
           special: bool = True) -> DataFrame:
    """Add the column ``ids``: the token ids of the whole ``text`` of every row.

    ``tokenizer`` is the path of a byte-level BPE definition (JSON), read
    here and sent to the executors.  The ids equal those of the tokenizers
    library without added special tokens; with ``special``, special tokens
    spelled out in a text become their id, else they are ordinary text.  A
    null or empty text gives an empty array.  A column already named ``ids``
    is replaced; all others stay.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(tokenizer, encoding="utf-8") as f:
        definition = spark.sparkContext.broadcast(f.read())

    @F.arrow_udf("array<int>")
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = word_table(definition.value, special)
        for batch in batches:
            yield _list_array([table.encode(t.as_py() or "") for t in batch])

    return docs.withColumn(ids, encoded(F.col(text)))


def decode(tokens: DataFrame, tokenizer: str, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """Add the column ``text``: the text that the token ids of every row stand for.

    Special tokens are spelled out, ids outside the vocabulary and null ids
    add nothing, bytes that are not UTF-8 become the replacement character.
    A null array gives an empty text.  A column already named ``text`` is replaced.
    """
    spark = tokens.sparkSession
    ship_package(spark)
    with open(tokenizer, encoding="utf-8") as f:
        definition = spark.sparkContext.broadcast(f.read())

    @F.arrow_udf("string")
    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pieces = _pieces(definition.value)
        for batch in batches:
            rows = (batch[i].values for i in range(len(batch)))
            yield pa.array([pieces.decode(r.drop_null().to_numpy(zero_copy_only=False)) if r is not None else ""
                            for r in rows], pa.string())

    return tokens.withColumn(text, decoded(F.col(ids)))


def token_digests(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: number of tokens, digest of the ids, digest of the text decoded from them."""
    ids = encode(docs.select(key, text), tokenizer, text).select(key, "ids")
    both = decode(ids, tokenizer)
    return both.select(
        key, F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")).cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
