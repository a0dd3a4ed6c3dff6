"""Binary labels from four-letter personality codes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import AXES, axis_label


def encode_axis_label(df: DataFrame, axis: str = "ie", col: str = "mbti", out: str = "label") -> DataFrame:
    """Add ``out``: 0/1 label of one axis (``ie``, ``sn``, ``tf`` or ``jp``) of the code in ``col``."""
    return df.withColumn(out, axis_label(F.col(col), axis))


def encode_all_axes(df: DataFrame, col: str = "mbti") -> DataFrame:
    """Add one 0/1 column per axis, named ``ie``, ``sn``, ``tf`` and ``jp``."""
    return df.select("*", *[axis_label(F.col(col), a).alias(a) for a in AXES])
