"""Distributed positions and running sums without a single-task window.

``Window.orderBy`` with no partition sends every row to one task, and a window
partitioned by a hot key (one respondent with a tenth of all rows, or a whole
split) is little better. The helpers here split each ordered group into
order-preserving blocks, total the blocks (a small table), turn the totals into
offsets with a running sum over that small table, and finish with a window
inside each block, so no task holds a whole hot group.

* ``rank_within_groups`` and ``preceding_totals``: the caller names block columns
  that are a monotone function of the order (for example ``row_pos div 65536``).
* ``running_sums``: for orders without such a function. Spark range-partitions the
  rows, and the partitions are the blocks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_within_groups(df: DataFrame, by: Sequence[str], order: Sequence[str],
                       block: Sequence[Column], out: str) -> DataFrame:
    """Add ``out``: 0-based position of each row within its ``by`` group, ordered by ``order``.

    ``block`` must be non-decreasing in ``order`` inside a group; each (group, block)
    is ranked on its own, so a block must be small enough for one task. Rows tied
    on ``order`` get adjacent positions in an arbitrary order. Rows with a null
    group key or block are dropped.

    The offsets join on the plain (group, block) columns after the window inside
    each block, so the rows are shuffled and sorted once: the join reuses both.
    """
    blk = [f"_blk{i}" for i in range(len(block))]
    keys = [*by, *blk]
    tagged = df.select("*", *[b.alias(n) for b, n in zip(block, blk)]).dropna(subset=keys)
    counts = tagged.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*by).orderBy(*blk).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    inside = Window.partitionBy(*keys).orderBy(*order)
    return (tagged.withColumn(out, F.row_number().over(inside) - 1).join(offsets, keys)
            .withColumn(out, (F.col(out) + F.col("_off")).cast("long")).drop(*blk, "_off"))


def preceding_totals(df: DataFrame, by: Sequence[str], order: Sequence[str], block: Sequence[Column],
                     weights: Sequence[str]) -> DataFrame:
    """Replace each of the ``weights`` columns by its sum over the earlier rows of the ``by`` group.

    ``order`` must be unique within a group, and ``block`` non-decreasing in it,
    as for :func:`rank_within_groups`. One row per block is totalled in order.
    """
    blk = [f"_blk{i}" for i in range(len(block))]
    keys = [*by, *blk]
    tagged = df.select("*", *[b.alias(n) for b, n in zip(block, blk)])
    earlier = Window.partitionBy(*by).orderBy(*blk).rowsBetween(Window.unboundedPreceding, -1)
    inside = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (tagged.groupBy(*keys).agg(*[F.sum(w).alias(f"_all_{w}") for w in weights])
               .select(*keys, *[F.coalesce(F.sum(f"_all_{w}").over(earlier), F.lit(0)).alias(f"_off_{w}") for w in weights]))
    total = {w: F.col(f"_off_{w}") + F.coalesce(F.sum(w).over(inside), F.lit(0)) for w in weights}
    return tagged.join(offsets, keys).select(*[total[c].alias(c) if c in total else c for c in df.columns])


def running_sums(df: DataFrame, by: Sequence[str], order: Sequence[str], weights: dict[str, str]) -> DataFrame:
    """Add, for each of ``weights``, its sum over earlier rows of the same ``by`` group, under the name it maps to.

    The rows are range-partitioned by the whole ``(by, order)`` key, so one huge
    group is spread over many tasks. ``order`` must be unique within a group. The
    partitions are fixed by a checkpoint, which also spares the plan above a second run.
    """
    ranged = (df.select("*", *[F.col(w).alias(out) for w, out in weights.items()])
              .repartitionByRange(*by, *order).withColumn("_range", F.spark_partition_id()).checkpoint(eager=True))
    return preceding_totals(ranged, by, order, [F.col("_range")], list(weights.values())).drop("_range")
