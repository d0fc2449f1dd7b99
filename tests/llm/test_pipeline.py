"""The corpus pipeline from documents to tokens, with texts made up for this test, insults included."""

from __future__ import annotations

import os
import random
from collections import Counter

import pytest

import corpus_pipeline

CHANCE = random.Random(23)
VOCABULARY = ["".join(CHANCE.choices("abcdefghijklmnop", k=CHANCE.randint(2, 7))) for _ in range(2000)]
INSULTS = ["zzidiot", "zzmoron", "zzscum"]


def text(words: int) -> str:
    return " ".join(CHANCE.choices(VOCABULARY, k=words))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    """400 clean and 100 toxic documents, most of them labelled, then copies and odd rows."""
    rows = [(i, text(60) + (f" you {CHANCE.choice(INSULTS)}" * 3 if i % 5 == 0 else ""), "en", f"s{i % 3}") for i in range(500)]
    first = rows[1][1]
    rows += [(1000, first.replace(" ", "\n", 1), "en", "s1"), (1001, first + " end", "en", "s2"), (1002, None, None, None), (1003, "", "en", "s0"),
             (None, text(80), "en", "s0"), (1004, text(40_000), "en", "s2"), (1005, "naïve 東京 <|endoftext|> ½", "fr", None)] + rows[2:4]
    path = str(tmp_path_factory.mktemp("corpus"))
    documents = spark.createDataFrame([(*r, len(r[1] or "")) for r in rows], "doc_id long, text string, lang string, source string, n_chars long")
    documents.write.parquet(f"{path}/documents.parquet")
    labels = [(i, int(i % 7 > 0), int(i % 5 == 0)) for i in range(400)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def test_each_stage_does_its_part(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, kept = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder)
        if name != "encoding":
            assert docs.columns == columns
            # Each stage reads what the one before wrote.
            docs.write.parquet(f"{folder}/{name}")
            docs = spark.read.parquet(f"{folder}/{name}")
            kept[name] = Counter(r.doc_id for r in docs.select("doc_id").collect())
    toxic = set(range(0, 500, 5))
    assert len(toxic & set(kept["toxicity"])) <= 2 and len(set(range(500)) - toxic - set(kept["toxicity"])) <= 4
    assert {None, 1002, 1003, 1004, 1005} <= set(kept["toxicity"])
    exact = kept["exact dedup"]
    assert max(exact.values()) == 1 and not {1000, 1003} & set(exact) and {None, 1, 1001, 1002, 1004} <= set(exact)
    assert set(exact) - set(kept["near dedup"]) == {1001}
    mixed = kept["source mix"]
    assert set(mixed) <= set(kept["near dedup"]) and max(mixed.values()) <= 2 and 1002 not in mixed
    tokens = docs.collect()
    assert Counter(r.doc_id for r in tokens) == mixed
    assert all(r.restored and r.n_tokens == len(r.ids) > 0 for r in tokens)


def test_an_empty_corpus_gives_no_tokens(spark, folder, tmp_path):
    for name in ("documents", "labels"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
