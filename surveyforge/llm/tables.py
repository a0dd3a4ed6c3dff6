"""Intermediate tables in the cluster's shared scratch folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from surveyforge.session import scratch_path


def written(df: DataFrame) -> DataFrame:
    """``df`` as a Parquet table written once, so that lost executors cost no recomputation."""
    path = scratch_path(df.sparkSession, "step")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
