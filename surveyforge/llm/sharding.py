"""Shards of near-equal bytes, tokens and rows, by vector bin packing.

Equal texts belong together, so a group of them is packed as one piece with a
vector of bytes, tokens and rows. Groups of more than ``1 / PIECES`` of any of
these are packed one by one, and the many small ones in PIECES buckets by their
text's hash. So the packing on Spark's driver handles at most ``4 * PIECES``
vectors and the parts of split groups, however many documents there are. A
group too large for one shard is split evenly by document id, into parts that fill
half a shard at most, so that there is room to level what the group has little of.

The largest pieces are placed first, each in the shard whose free capacity points
most in the piece's direction: where their dot product is highest.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from pyspark.sql.types import IntegerType, LongType, StructType

from surveyforge.llm.tables import written

PIECES = 4096
#: Rows of a shard that one task numbers.
RUN_ROWS = 10_000
#: Fixed bytes that a row takes besides its text.
ROW_BYTES = 8
#: Weight of bytes, tokens and rows when they cannot all be level; bytes decide how long a shard takes to read.
WEIGHTS = np.array([32.0, 1.0, 1.0])


def pack(vectors: np.ndarray, shards: int) -> np.ndarray:
    """Shard of each row of ``vectors``, near-equal in every column. Ties go to the lower shard."""
    shares = vectors / np.maximum(vectors.sum(axis=0), 1)
    placed = np.zeros(len(vectors), np.int64)
    free = np.full((shards, vectors.shape[1]), 1 / shards)
    for piece in np.argsort(-shares @ WEIGHTS, kind="stable"):
        placed[piece] = np.argmax(free @ (shares[piece] * WEIGHTS))
        free[placed[piece]] -= shares[piece]
    return placed


def assign_shards(docs: DataFrame, shards: int) -> DataFrame:
    """``docs`` with ``shard`` (from 0) and ``slot`` (its place there, from 0 without gaps).

    Every row gets a place, also without text or doc_id or if it is repeated. A
    null text takes no bytes and no tokens. Columns of ``docs`` that are named
    ``shard`` or ``slot`` are replaced.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        F.struct(*[F.col(c) for c in docs.columns if c not in ("shard", "slot")]).alias("doc"), "doc_id",
        F.md5(text.cast("binary")).alias("group"), (F.octet_length(text) + ROW_BYTES).cast("long").alias("bytes"),
        F.regexp_count(text, F.lit(r"\S+")).cast("long").alias("tokens"))
    facts = written(rows.drop("doc"))
    sums = [F.sum("bytes").alias("bytes"), F.sum("tokens").alias("tokens"), F.count("*").alias("rows")]
    total = facts.agg(*sums).first()
    if not total["rows"]:
        return rows.select("doc.*", F.lit(0).alias("shard"), F.lit(0).cast("long").alias("slot"))

    # A short text may be few bytes and yet a large part of all rows.
    share = F.greatest(*[F.col(c) / F.lit(max(total[c], 1)) for c in ("bytes", "tokens", "rows")])
    heavy = written(facts.groupBy("group").agg(*sums).where(share * PIECES > 1)
                    .select("group", F.when(share * shards > 1, F.ceil(share * shards * 2)).otherwise(1).cast("int").alias("parts")))
    sizes = in_pieces(facts, heavy).groupBy("piece").agg(*sums).toArrow()
    shard = pack(np.stack([sizes[c].to_numpy().astype(float) for c in ("bytes", "tokens", "rows")], axis=1), shards)
    plan = docs.sparkSession.createDataFrame(
        list(zip(sizes["piece"].to_pylist(), shard.tolist())), "piece string, shard int")

    # A shard is numbered in runs of bounded size, so that no task sorts a whole shard.
    run = F.pmod(F.xxhash64("doc_id", "group"), F.lit(total["rows"] // (shards * RUN_ROWS) + 1)).cast("int")
    before = (in_pieces(facts, heavy).join(F.broadcast(plan), "piece").groupBy("shard", run.alias("run")).count()
              .selectExpr("shard", "run", "sum(count) over (partition by shard order by run) - count as before"))
    place = F.row_number().over(Window.partitionBy("shard", "run").orderBy("doc_id", "group"))
    return (in_pieces(rows, heavy).join(F.broadcast(plan), "piece")
            .select("doc", "doc_id", "group", "shard", run.alias("run"))
            .withColumn("place", place).join(before, ["shard", "run"])
            .select("doc.*", "shard", (F.col("before") + F.col("place") - 1).alias("slot")))


def in_pieces(rows: DataFrame, heavy: DataFrame) -> DataFrame:
    """``rows`` with the piece that each belongs to: its large group, a part of one, or a bucket of small ones."""
    part = F.concat("group", F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("string"))
    bucket = F.pmod(F.xxhash64("group"), F.lit(PIECES)).cast("string")
    # At most 3 * PIECES groups can each hold more than a PIECES-th of all bytes, tokens or rows.
    return rows.join(F.broadcast(heavy), "group", "left").withColumn("piece", F.coalesce(part, bucket)).drop("parts")


def write_shards(docs: DataFrame, shards: int, path: str) -> None:
    """Write ``docs`` as a Parquet table with a folder for each shard, rows in slot order within a file."""
    assign_shards(docs, shards).write.partitionBy("shard").parquet(path)


def read_shards(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The table written to ``path`` from documents of ``schema``, with their ``shard`` and ``slot``."""
    kept = StructType([f for f in schema if f.name not in ("shard", "slot")])
    return spark.read.schema(kept.add("slot", LongType()).add("shard", IntegerType())).parquet(path)
