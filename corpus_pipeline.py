"""From raw documents to token ids: drop poor, letterless, repeated and leaked texts, then encode the rest.

Each stage takes the documents that the one before kept and returns a DataFrame, which is stored and
read again in between. All but the last return the columns of ``docs``, whatever those are called. A
null text counts as an empty one. Rows that repeat a document are near duplicates of it, so one stays;
of equally good copies it is the one with the smallest id. An empty table stays empty.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from entityflow.context import small_batches
from entityflow.llm import bpe, jaccard, language, leaks, quality
from entityflow.llm.tables import stored


def _unused(docs: DataFrame, name: str) -> str:
    """``name``, or a longer one if ``docs`` has a column of that name."""
    while name.lower() in (c.lower() for c in docs.columns):
        name = f"_{name}"
    return name


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier, trained on all labels, takes for good ones."""
    small_batches(spark)
    score = _unused(docs, "_score")
    model = quality.train(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return quality.score_quality(docs.withColumn(score, F.lit(None)), model, score=score).filter(F.col(score) >= 0.5).drop(score)


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with letters. Each counts as the named language that fits it best, so texts in other languages stay.

    Where no document names a language, all texts with letters stay.
    """
    small_batches(spark)
    name, score = _unused(docs, "_lang"), _unused(docs, "_score")
    model = language.train(docs)
    known = F.col(name) != language.UNDETERMINED if model.languages else F.col("text").rlike(r"\p{L}")
    return language.predict_language(docs, model, prediction=name, score=score).filter(known).drop(name, score)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id."""
    small_batches(spark)
    return jaccard.drop_near_duplicates(docs)


def drop_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    small_batches(spark)
    found = _unused(docs, "_leaks")
    marked = leaks.mark_leaks(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"), leaks=found)
    return marked.filter(F.size(found) == 0).drop(found)


def to_token_ids(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """``doc_id, n_tokens, ids`` of every document."""
    small_batches(spark)
    vocabulary = bpe.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return bpe.encode(docs, vocabulary, keep=["doc_id"]).select("doc_id", F.size("ids").alias("n_tokens"), "ids")


STAGES = [
    ("quality", keep_good),
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_each),
    ("benchmark leaks", drop_leaks),
    ("token ids", to_token_ids),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
