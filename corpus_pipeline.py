"""From raw documents to training tokens, in stages that each write their table.

Every stage takes the documents that the one before it kept. ``run`` writes what
a stage returns to the cluster's shared scratch folder and reads it back, so a
lost executor repeats work of its own stage only.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from surveyforge.llm import bpe, decontamination, jobs, lines, near_duplicates, toxicity
from surveyforge.llm.tables import written


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the classifier, learned from the labelled ones, does not find toxic."""
    return toxicity.without_toxic(docs, toxicity.learn_toxicity(jobs.labelled_documents(spark, data_dir)))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the lines that repeat an earlier line of the corpus; those that keep no text are gone."""
    return lines.without_repeated_lines(docs).where(F.col("text").rlike(r"[^\s\p{Z}]"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.without_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    return decontamination.without_contaminated(docs, jobs.table(spark, data_dir, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, and the text that they decode to."""
    vocab = bpe.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return bpe.decode(bpe.encode(docs.select("doc_id", "text"), vocab), vocab).select(
        "doc_id", "token_ids", F.col("decoded").cast("string").alias("text"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages in turn over the documents of a folder of tables."""
    docs = jobs.table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, data_dir))
    return docs
