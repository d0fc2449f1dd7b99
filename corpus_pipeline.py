"""From raw documents to training tokens in five stages.

Toxic documents go, then exact copies, then near copies; what is left is
mixed to the target weights of its sources and encoded.  Each stage reads the
Parquet table that the stage before it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.llm import bpe, exact_dedup, jobs, mixture, near_dedup, toxicity
from candlewick.session import materialize
from candlewick.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier chain, fitted on the folder's labels, does not find toxic."""
    labels = jobs.toxicity_labels(read_table(spark, sf_dir, "labels"))
    chain = toxicity.fit_chain(docs, labels, jobs.CATEGORIES)
    scored = toxicity.score_toxicity(docs, chain, scores="_toxicity")
    return scored.where(F.col("_toxicity.toxic") <= jobs.TOXIC).select(*docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near-duplicates."""
    return near_dedup.drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix takes them, in the order of the mix."""
    return mixture.mixed_documents(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, and whether decoding them gives its text back."""
    path = jobs.tokenizer_path()
    decoded = bpe.decode(bpe.encode(docs.select("doc_id", "lang", "source", "text"), path), path)
    return decoded.select("doc_id", "lang", "source", "ids", F.size("ids").cast("long").alias("n_tokens"),
                          (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("restored"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("source mix", mix_sources),
    ("encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents and return the encoded corpus."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
