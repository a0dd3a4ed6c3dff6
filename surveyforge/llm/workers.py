"""Arrow functions that build their worker once in a task, from a model broadcast to the executors."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, SparkSession, functions as F


def arrow_worker(spark: SparkSession, make: Callable, model, returns: str) -> Callable[..., Column]:
    """A column function: ``make(model)`` gives each task the function that turns one batch into its result."""
    shared = spark.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        work = make(shared.value)
        for batch in batches:
            yield work(batch)

    return F.arrow_udf(run, returns, F.ArrowUDFType.SCALAR_ITER)


def bounded_share(df, keys: list[str], rows: int, total: int):
    """About ``rows`` of the ``total`` rows of ``df``, chosen evenly by a hash of ``keys``; all if there are fewer."""
    return hashed_share(df, keys, min(1.0, rows / max(total, 1)))


def hashed_share(df, keys: list[str], share: float | Column):
    """The ``share`` of the rows of ``df``, one number or a column of them, chosen evenly by a hash of ``keys``."""
    return df.where(F.pmod(F.xxhash64(*[F.col(k).cast("string") for k in keys]), F.lit(1_000_003)) < share * 1_000_003)
