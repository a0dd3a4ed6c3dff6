"""Partition counts for CPU-bound per-row steps.

Tokenizing and fitting run one task per partition and spend their time on
each row, not on reading. A table stored as a few large files, or a plan fed
by one small scan, arrives in fewer partitions than the cluster has cores, and
the step then runs on a handful of them. A large input already has many
partitions and passes through unchanged, with no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def spread(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """``df`` in at least one partition per core of the cluster.

    With ``keys`` the rows are hash-partitioned on them (keys unique per row,
    so no key is hot); without, they are dealt round-robin, which Spark makes
    repeatable on a retried task by sorting each input partition first.

    Counting partitions plans the query, and adaptive execution runs the
    broadcast and shuffle stages below it to do so. Pass a plan that is
    narrow over its scan (a written table, lookups joined by broadcast), as
    the jobs here do; a plan ending in a shuffle already has the shuffle's
    partition count and needs no spreading. Streams pass through unchanged.
    """
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores, *keys) if keys else df.repartition(cores)
