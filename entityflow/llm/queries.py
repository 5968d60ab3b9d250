"""The corpus operators over a folder of stored tables, with the settings meant for production."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from entityflow.context import small_batches
from entityflow.llm import bpe, chat, divergence, inner_products, jaccard, language, leaks, licences, neighbours, perplexity, quality, whitening, wordpieces


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _fold(folds: int, fold: int) -> Column:
    """Whether a document is in one of ``folds`` parts by the checksum of its id; one without an id is in part 0."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")), F.lit(0)) % folds == fold


def _vocabulary(name: str) -> str:
    return bpe.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], name))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents hold a benchmark item, where, and with how many edits?"""
    return leaks.leaked_documents(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding."""
    vectors = _table(spark, tables_dir, "embeddings")
    return neighbours.nearest_vectors(vectors, vectors.filter(F.col("vec_id") % 50 == 0))


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely is each document under a language model of the corpus? One part in seven is not learned from."""
    return perplexity.score_documents(_table(spark, tables_dir, "documents"), _fold(7, 2))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 85% of their four-word shingles, directly or by way of others."""
    return jaccard.link_near_duplicates(_table(spark, tables_dir, "documents"), size=4, percent=85)


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which licence notices does each document carry?"""
    return licences.find_licences(_table(spark, tables_dir, "documents"))


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of all documents under a byte-level BPE vocabulary, with digests of the ids and of the decoded text."""
    small_batches(spark)
    return bpe.token_digests(_table(spark, tables_dir, "documents"), _vocabulary("byte_bpe_50k.json"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document. One part in five is not learned from."""
    docs = _table(spark, tables_dir, "documents").withColumn("held_out", _fold(5, 0))
    model = language.train(docs.filter("not held_out"))
    return language.predict_language(docs, model, keep=["doc_id", "held_out"])


def word_piece_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words and word pieces does each document have?"""
    return wordpieces.count_pieces(_table(spark, tables_dir, "documents"), _vocabulary("word_bpe_49k.json"), keep=["doc_id"])


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learned from labels. One part in three is not learned from."""
    docs = _table(spark, tables_dir, "documents").withColumn("held_out", _fold(3, 1))
    model = quality.train(docs.filter("not held_out"), _table(spark, tables_dir, "labels"))
    return quality.score_quality(docs, model, keep=["doc_id", "held_out"]).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def chat_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every logged conversation that no longer one continues, as one marked-up training text."""
    return chat.render_chats(_table(spark, tables_dir, "conversations"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The eight main components of every embedding, made uncorrelated and of unit variance."""
    whitened = whitening.whiten(_table(spark, tables_dir, "embeddings"))
    return whitened.withColumn("deviation", F.col("deviation").try_cast("long"))


def largest_embedding_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five vectors with the largest inner product for every fiftieth embedding, exactly."""
    vectors = _table(spark, tables_dir, "embeddings")
    return inner_products.largest_products(vectors, vectors.filter(F.col("vec_id") % 50 == 0))


def source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How does each source differ from the others of its language, and which terms set it apart?"""
    return divergence.source_divergence(_table(spark, tables_dir, "documents"))
