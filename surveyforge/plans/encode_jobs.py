"""Encoding jobs: vocabulary checks, token ids, padded examples, batches and length summaries.

Each job takes ``(spark, data_dir)``. Jobs that tokenize first check the
vocabulary and stop with :class:`InvalidVocabulary` when a rule fails. Jobs
over the prepared corpus read the corpus table that ``prepare_corpus`` writes,
so its numbering is computed once and not re-run by later stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import text as tx
from ..functions import tokens as tk
from ..operators import encode
from ..session import scratch_path
from ..sources import tables
from . import prepare_jobs

MAX_LENGTH = 64
QUANTILES = (0.25, 0.5, 0.75, 0.9, 0.99)
PAD_COLUMNS = ["split", "row_index", "input_ids", "attention_mask", "token_type_ids"]


def vocabulary(spark: SparkSession, data_dir: str) -> encode.Vocabulary:
    """The checked, broadcast vocabulary of the folder."""
    return encode.Vocabulary(tables.read_vocab(spark, data_dir))


def validate_vocab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pass or fail and the number of offending rows for each vocabulary rule."""
    return encode.validate_vocab(tables.read_vocab(spark, data_dir))


def tokenize_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of every composed original answer text."""
    vocab = vocabulary(spark, data_dir)
    texts = prepare_jobs.compose_text(spark, data_dir).where(F.col("text").isNotNull())
    return encode.tokenize(texts, vocab).select("phase", "row_pos", "input_ids", "n_tokens")


def tokenized_corpus(spark: SparkSession, data_dir: str, vocab: encode.Vocabulary | None = None,
                     id_mode: str = "last") -> DataFrame:
    """Prepared corpus rows with text, with unpadded ids and their length."""
    vocab = vocab or vocabulary(spark, data_dir)
    corpus = prepare_jobs.build_corpus(spark, data_dir, id_mode=id_mode).where(F.col("text").isNotNull())
    return encode.tokenize(corpus, vocab)


def tokenized_lengths(spark: SparkSession, data_dir: str, vocab: encode.Vocabulary | None = None) -> DataFrame:
    """As tokenized_corpus, but without numbering and writing the corpus: reports need no order."""
    corpus = prepare_jobs.build_corpus(spark, data_dir, with_row_index=False).where(F.col("text").isNotNull())
    return encode.tokenize(corpus, vocab or vocabulary(spark, data_dir))


def tokenized_table(spark: SparkSession, data_dir: str, vocab: encode.Vocabulary,
                    output: str | None = None) -> DataFrame:
    """Write the keys, unpadded ids and lengths of the tokenized corpus once and return the written table.

    Padding reads its input twice (per-split widths, then rows); reading a
    written table keeps the tokenizer to one run.
    """
    rows = tokenized_corpus(spark, data_dir, vocab).select("split", "row_index", "input_ids", "n_tokens")
    target = output or scratch_path(spark, "tokenized")
    rows.write.mode("errorifexists").partitionBy("split").parquet(target)
    return spark.read.parquet(target).select(*rows.columns)


def pad_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corpus ids right-padded to the longest sequence of each split."""
    vocab = vocabulary(spark, data_dir)
    table = tokenized_table(spark, data_dir, vocab)
    return encode.pad_per_group(table, vocab.pad_id, length="n_tokens").select(*PAD_COLUMNS)


def truncate_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """As pad_sequences with sequences first cut to 64 ids, keeping the end marker."""
    vocab = vocabulary(spark, data_dir)
    cut = encode.truncate(tokenized_table(spark, data_dir, vocab), vocab, MAX_LENGTH)
    return encode.pad_per_group(cut, vocab.pad_id, length="n_tokens").select(*PAD_COLUMNS)


def padding_waste(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per split, the share of the padded grid that is padding."""
    lengths = tokenized_lengths(spark, data_dir).select("split", "n_tokens")
    per = lengths.groupBy("split").agg(F.count(F.lit(1)).alias("n_rows"), F.max("n_tokens").alias("width"),
                                       F.sum("n_tokens").alias("_used"))
    n_pad = F.col("n_rows") * F.col("width") - F.col("_used")
    return per.select("split", "n_rows", F.col("width").cast("int"), n_pad.cast("long").alias("n_pad"),
                      (n_pad / (F.col("n_rows") * F.col("width"))).alias("pad_share"))


def token_length_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per split, the spread of unpadded sequence lengths and how many exceed 64."""
    n = F.col("n_tokens")
    return tokenized_lengths(spark, data_dir).groupBy("split").agg(
        F.count(F.lit(1)).alias("n_rows"), F.min(n).alias("min_len"), F.max(n).alias("max_len"),
        F.avg(n).alias("mean_len"), F.sum((n > MAX_LENGTH).cast("long")).alias("n_over_64"))


def token_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per split, approximate quartiles and upper percentiles of sequence length."""
    qs = list(QUANTILES)
    per = tokenized_lengths(spark, data_dir).groupBy("split").agg(
        F.percentile_approx("n_tokens", qs, 10_000).alias("_v"))
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("_v").alias("value_len"))
    return (per.select("split", F.explode(pairs).alias("p"))
            .select("split", F.col("p.q").alias("q"), F.col("p.value_len").cast("int").alias("value_len")))


def unknown_token_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per split, the share of word pieces outside the vocabulary."""
    vocab = vocabulary(spark, data_dir)
    rows = tokenized_lengths(spark, data_dir, vocab)
    unk = F.size(F.filter("input_ids", lambda x: x == F.lit(vocab.unk_id)))
    per = rows.groupBy("split").agg(F.sum(F.col("n_tokens") - 2).alias("n_tokens"),
                                    F.sum(unk).cast("long").alias("n_unknown"))
    return per.select("split", F.col("n_tokens").cast("long"), "n_unknown",
                      (F.col("n_unknown") / F.col("n_tokens")).alias("unknown_share"))


def oov_words(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The most frequent words of the composed texts that become an unknown token.

    Words are counted first (partial aggregation shrinks them to the distinct
    words), so each distinct word is cut once; the top-k is the report itself.
    """
    vocab = vocabulary(spark, data_dir)
    texts = prepare_jobs.compose_text(spark, data_dir).where(F.col("text").isNotNull())
    counts = (texts.select(F.explode(tk.split_words(F.col("text"))).alias("word"))
              .groupBy("word").agg(F.count(F.lit(1)).alias("n")))
    # Pinned: otherwise the filter, which reads only the grouping column, is
    # pushed below the aggregation and every word occurrence is cut.
    unknown = counts.where(vocab.pieces(F.array(F.col("word")), pinned=True) == F.array(F.lit(vocab.unk_id)))
    top = unknown.orderBy(F.desc("n"), "word").limit(k)
    w = Window.orderBy(F.desc("n"), "word")
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "word", "n")


EXAMPLE_COLUMNS = ["phase", "variant", "row_pos", "split", "row_index", "input_ids", "token_type_ids",
                   "attention_mask", "label"]


STORED_EXAMPLE_COLUMNS = ["phase", "variant", "row_pos", "split", "row_index", "input_ids", "n_tokens", "label"]


def build_examples_plan(spark: SparkSession, data_dir: str, axis: str = "ie") -> DataFrame:
    """Labelled, tokenized corpus rows with unpadded ids and their length."""
    vocab = vocabulary(spark, data_dir)
    rows = tokenized_corpus(spark, data_dir, vocab).withColumn("label", tx.axis_label(F.col("mbti"), axis))
    return rows.where(F.col("label").isNotNull()).select(*STORED_EXAMPLE_COLUMNS)


def build_examples(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Model-ready examples for the introvert/extravert label, written as a table.

    The table stores each example's ids unpadded with their length; the
    returned examples are padded to the longest sequence of their split as
    they are read, the widths coming from the small length column.
    """
    vocab = vocabulary(spark, data_dir)
    target = output or scratch_path(spark, "examples")
    build_examples_plan(spark, data_dir).write.mode("errorifexists").partitionBy("split").parquet(target)
    stored = spark.read.parquet(target).select(*STORED_EXAMPLE_COLUMNS)
    return encode.pad_per_group(stored, vocab.pad_id, length="n_tokens").select(*EXAMPLE_COLUMNS)


def assign_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per epoch and split, a seeded shuffle of the examples cut into batches of 32."""
    corpus = prepare_jobs.build_corpus(spark, data_dir)
    keys = corpus.where(F.col("text").isNotNull() & tx.axis_label(F.col("mbti"), "ie").isNotNull())
    # Numbering reads the keys twice; the corpus is prepared once.
    return encode.assign_batches(prepare_jobs.write_corpus(keys.select("split", "row_index"), scratch_path(spark, "keys")))
