"""The corpus operations applied to the whole tables of a data folder.

Each function takes a session and a folder with ``documents``, ``labels``,
``pages`` and ``embeddings`` as Parquet datasets, and returns one DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.llm import (bpe, clustering, divergence, exact_dedup, importance, labelled, main_text, mixture, near_dedup,
                            ngram_model, passages, token_files, top_k, toxicity)
from candlewick.session import new_work_dir
from candlewick.sources.tables import read_table

#: Order in which the classifier chain predicts; texts of low quality are easier to tell and inform the second.
CATEGORIES = ["low_quality", "toxic"]
#: Probability above which a document counts as toxic.
TOXIC = 0.5


def tokenizer_path() -> str:
    """The byte-level BPE definition in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: which document keeps its text, how many share it, and the text's digest."""
    found = exact_dedup.find_copies(read_table(spark, folder, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: number of BPE tokens and digests of the ids and of the text decoded from them."""
    return bpe.token_digests(read_table(spark, folder, "documents"), tokenizer_path())


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its tokens, counted by scanning flat token files of the corpus."""
    return token_files.token_counts(read_table(spark, folder, "documents"), new_work_dir(spark, "tokens"), tokenizer_path())


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Per web page: the main text and its length in characters."""
    found = main_text.extract_main_text(read_table(spark, folder, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def text_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its log probability under a word model trained without the held-out seventh."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    docs = docs.withColumn("held_out", F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2)
    model = ngram_model.fit(docs.where(~F.col("held_out")))
    return ngram_model.score_texts(docs, model).select(
        "doc_id", "held_out", "scores.n_tokens", "scores.n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
        "scores.base_score", "scores.score")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """For each vector whose id is divisible by 20: the 20 others with the highest inner product."""
    vectors = top_k.integer_vectors(read_table(spark, folder, "embeddings"), "vec_id", "embedding", 64)
    return top_k.top_k(vectors, vectors.where("id % 20 = 0"), 20)


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its class of near-duplicates and whether it is the one that stays."""
    return near_dedup.find_near_copies(read_table(spark, folder, "documents"))


def quality_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how much it reads like good documents, and whether the resampled corpus takes it.

    The sample has the share of good documents that the labels show.
    """
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    good = labelled.labelled_sample(docs, labels.where("quality = 1"), ["quality"])
    weighted = importance.importance_weights(docs.select("doc_id", "text"), good).drop("text")
    share = labels.agg(F.avg("quality")).first()[0]
    return importance.gumbel_top_k(weighted, 1.0 if share is None else share)


def toxicity_labels(labels: DataFrame) -> DataFrame:
    return labels.select("doc_id", (1 - F.col("quality")).alias("low_quality"), "toxic")


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: whether it is toxic, and the probability of each category."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    chain = toxicity.fit_chain(docs, toxicity_labels(read_table(spark, folder, "labels")), CATEGORIES)
    return toxicity.score_toxicity(docs, chain).select(
        "doc_id", (F.col("toxicity.toxic") > TOXIC).alias("toxic"), F.col("toxicity.toxic").alias("toxic_probability"),
        F.col("toxicity.low_quality").alias("low_quality_probability"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its source's target and the words that the mix takes of it."""
    return mixture.words_taken(mixture.mix(read_table(spark, folder, "documents")))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Per vector of 64 finite components: its cluster among 16, its distance, and figures of the cluster."""
    vectors = top_k.integer_vectors(read_table(spark, folder, "embeddings"), "vec_id", "embedding", 64)
    vectors = vectors.where((F.size("weights") == 64) & F.forall("weights", lambda x: F.abs(x) <= clustering.LARGEST))
    found = clustering.cluster(vectors, clustering.hashed_start(vectors, 16))
    return clustering.cluster_report(found).withColumnRenamed("id", "vec_id")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how many of its words are in passages that an earlier document has, and a digest of the others."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return passages.remove_repeated_passages(docs).select(
        "doc_id", "passages.n_words", "passages.n_removed", F.sha2(F.col("passages.kept").cast("binary"), 256).alias("kept_sha256"))


def source_differences(spark: SparkSession, folder: str) -> DataFrame:
    """Per source of each language: the other sources by how differently they use words, and its most typical terms."""
    return divergence.source_divergence(read_table(spark, folder, "documents"))
