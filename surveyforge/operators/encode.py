"""Model-ready encoding: vocabulary checks, token ids, truncation, padding and batching.

Scale notes:

* The vocabulary is a model artifact of bounded size. It is collected once,
  after a size check, and shipped to executors as a broadcast variable.
* Token ids are computed in one narrow stage (no shuffle); only the padded
  width needs a per-split maximum, a one-row-per-split aggregate that is
  broadcast back.
* Ids are stored unpadded, with the width of their split, and padded last
  (when read), since one long text widens the padded arrays of its whole
  split; the padded grid is never written or read in column batches.
* Batches come from a seeded hash order numbered in blocks of the hash, so no task holds a whole epoch and split.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import tokens as tk
from .ordinal import rank_within_groups
from .partitioning import spread

# Largest vocabulary shipped to executors; a WordPiece vocabulary is tens of
# thousands of entries, so anything beyond this is not a vocabulary.
MAX_VOCAB_ROWS = 1_000_000


class InvalidVocabulary(ValueError):
    """The vocabulary fails a check that tokenizing relies on."""


def validate_vocab(vocab: DataFrame) -> DataFrame:
    """One row per rule (special_ids, dense_ids, unique_tokens) with ``passed`` and ``n_bad``."""
    spark = vocab.sparkSession
    specials = spark.createDataFrame([(t, i) for i, t in enumerate(tk.SPECIAL_TOKENS)],
                                     "s_token string, s_id bigint")
    found = specials.join(vocab, (specials["s_token"] == vocab["token"]) & (specials["s_id"] == vocab["token_id"]),
                          "left")
    special_bad = found.agg(F.sum(F.col("token_id").isNull().cast("long")).alias("n_bad"))
    n = vocab.agg(F.count(F.lit(1))).scalar()
    per_id = vocab.groupBy("token_id").agg(F.count(F.lit(1)).alias("k"))
    in_range = (F.col("token_id") >= 0) & (F.col("token_id") < n)
    dense_bad = per_id.agg(F.coalesce(F.sum(F.when(in_range, F.col("k") - 1).otherwise(F.col("k"))),
                                      F.lit(0)).alias("n_bad"))
    unique_bad = (vocab.groupBy("token").agg(F.count(F.lit(1)).alias("k"))
                  .agg(F.coalesce(F.sum(F.col("k") - 1), F.lit(0)).alias("n_bad")))
    rules = (special_bad.select(F.lit("special_ids").alias("rule"), "n_bad")
             .unionByName(dense_bad.select(F.lit("dense_ids").alias("rule"), "n_bad"))
             .unionByName(unique_bad.select(F.lit("unique_tokens").alias("rule"), "n_bad")))
    return rules.select("rule", (F.col("n_bad") == 0).alias("passed"), F.col("n_bad").cast("long"))


class Vocabulary:
    """A checked vocabulary broadcast to executors, with the ids of its special tokens."""

    def __init__(self, vocab: DataFrame):
        failed = [r for r in validate_vocab(vocab).collect() if not r["passed"]]
        if failed:
            raise InvalidVocabulary(", ".join(f"{r['rule']}: {r['n_bad']} bad" for r in failed))
        rows = vocab.select("token", "token_id").limit(MAX_VOCAB_ROWS + 1).collect()
        if len(rows) > MAX_VOCAB_ROWS:
            raise InvalidVocabulary(f"more than {MAX_VOCAB_ROWS} tokens")
        mapping = {r["token"]: int(r["token_id"]) for r in rows}
        self.ids = {t: mapping[t] for t in tk.SPECIAL_TOKENS}
        self.broadcast = vocab.sparkSession.sparkContext.broadcast(mapping)

    @property
    def pad_id(self) -> int:
        return self.ids[tk.PAD]

    @property
    def unk_id(self) -> int:
        return self.ids[tk.UNK]

    def pieces(self, words, pinned: bool = False):
        """Column of piece ids (no markers) for a column of word arrays.

        ``pinned`` keeps the optimizer from moving the call, for example a
        filter on it below the aggregation that made its input distinct.
        """
        udf = tk.wordpiece_udf(self.broadcast, self.unk_id)
        return (udf.asNondeterministic() if pinned else udf)(words)


def tokenize(df: DataFrame, vocab: Vocabulary, text_col: str = "text", out: str = "input_ids") -> DataFrame:
    """Add ``out`` = [CLS] + piece ids + [SEP] (no truncation, no padding) and ``n_tokens``.

    Cutting words is the costly part, so the rows are first spread over every
    core when they arrive in fewer partitions.
    """
    df = spread(df)
    ids = F.concat(F.array(F.lit(vocab.ids[tk.CLS])), vocab.pieces(tk.split_words(F.col(text_col))),
                   F.array(F.lit(vocab.ids[tk.SEP])))
    return df.withColumn(out, ids).withColumn("n_tokens", F.size(out).cast("int"))


def truncate(df: DataFrame, vocab: Vocabulary, max_length: int, col: str = "input_ids") -> DataFrame:
    """Cut sequences longer than ``max_length`` to their first ``max_length - 1`` ids and [SEP]."""
    ids = F.col(col)
    cut = F.when(F.size(ids) > max_length,
                 F.concat(F.slice(ids, 1, max_length - 1), F.array(F.lit(vocab.ids[tk.SEP])))).otherwise(ids)
    return df.withColumn(col, cut).withColumn("n_tokens", F.size(col).cast("int"))


def with_group_width(df: DataFrame, by: Sequence[str] = ("split",), col: str = "input_ids",
                     out: str = "width", length: str | None = None) -> DataFrame:
    """Add ``out``: the longest ``col`` of the row's group (a one-row-per-group aggregate, broadcast).

    ``length`` names a column that already holds each row's length, so the
    widths read that small column instead of the arrays.
    """
    by = list(by)
    n = F.col(length) if length else F.size(col)
    widths = df.groupBy(*by).agg(F.max(n).cast("int").alias(out))
    # One row per group (a split): a bounded broadcast.
    return df.join(F.broadcast(widths), by, "inner")


def pad_to_width(df: DataFrame, pad_id: int, col: str = "input_ids", width: str = "width") -> DataFrame:
    """Right-pad ``col`` to ``width`` ids; add attention mask and all-zero segment ids; drop ``width``."""
    n = F.size(col)
    pad = F.col(width) - n
    return (df
            .withColumn("attention_mask", F.concat(F.array_repeat(F.lit(1), n), F.array_repeat(F.lit(0), pad)))
            .withColumn(col, F.concat(F.col(col), F.array_repeat(F.lit(pad_id), pad)))
            .withColumn("token_type_ids", F.array_repeat(F.lit(0), F.col(width)))
            .drop(width))


def pad_per_group(df: DataFrame, pad_id: int, by: Sequence[str] = ("split",), col: str = "input_ids",
                  length: str | None = None) -> DataFrame:
    """Right-pad ``col`` to the longest sequence of each group; add attention mask and segment ids.

    ``df`` is read twice (widths, then rows), so pass a written table rather
    than a plan that computes the ids.
    """
    return pad_to_width(with_group_width(df, by, col, "_width", length), pad_id, col, "_width")


# A group's shuffled rows are numbered in 2 ** SHUFFLE_BITS blocks.
SHUFFLE_BITS = 14


def assign_batches(df: DataFrame, key: str = "row_index", by: Sequence[str] = ("split",),
                   batch_size: int = 32, epochs: int = 4, seed: int = 42) -> DataFrame:
    """One row per epoch and example with its ``batch_id``: a fresh seeded shuffle per epoch and group.

    The order within an epoch and group is a 64-bit hash of (seed, epoch,
    group, key), so it differs between epochs and repeats on every run with
    the same seed. Consecutive runs of ``batch_size`` rows in that order form
    the batches; the last one holds the rest.
    """
    by = list(by)
    rows = df.select(*by, key).withColumn("epoch", F.explode(F.sequence(F.lit(1), F.lit(epochs))))
    rows = rows.withColumn("_shuffle", F.xxhash64(F.lit(seed), F.col("epoch"), *[F.col(c) for c in by], F.col(key)))
    # The hash is uniform, so its leading bits cut each group into equal blocks.
    numbered = rank_within_groups(rows, ["epoch", *by], ["_shuffle", key],
                                  [F.shiftright("_shuffle", 64 - SHUFFLE_BITS)], "_pos")
    return numbered.select(F.col("epoch").cast("int").alias("epoch"), *by, key,
                           F.floor(F.col("_pos") / batch_size).cast("long").alias("batch_id"))
