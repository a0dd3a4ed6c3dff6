"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from surveyforge.llm.tables import written


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest node reachable from every node of the edges ``a, b``: ``node, component``.

    Each pass gives a node the smallest label among its neighbours and then that
    label's own label, so a chain of n nodes takes about log n passes. A pass
    writes one row per node; the loop ends when no label changes.
    """
    both = written(edges.select("a", "b").union(edges.select("b", "a")).where("a != b").distinct()
                   .toDF("node", "other"))
    labels = written(both.groupBy("node").agg(F.min("other").alias("least"))
                     .select("node", F.least("node", "least").alias("component")))
    while True:
        seen = (both.join(labels.toDF("other", "seen"), "other")
                .groupBy("node").agg(F.min("seen").alias("seen")))
        lower = labels.join(seen, "node").select("node", "component", F.least("component", "seen").alias("low"))
        hops = labels.toDF("low", "next")
        moved = written(lower.join(hops, "low")
                        .select("node", F.col("next").alias("label"), (F.col("next") < F.col("component")).alias("changed")))
        labels = moved.select("node", F.col("label").alias("component"))
        if moved.where("changed").isEmpty():
            return labels
