"""Column expressions over two-class logits: prediction, cross-entropy and validity."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def z0(logits: Column) -> Column:
    return F.get(logits, 0)


def z1(logits: Column) -> Column:
    return F.get(logits, 1)


def has_no_nan(logits: Column) -> Column:
    """True when no element of the logits is NaN."""
    return ~F.exists(logits, lambda x: F.isnan(x))


def prediction(logits: Column) -> Column:
    """Index of the larger logit; a tie gives class 0."""
    return (z1(logits) > z0(logits)).cast("int")


def row_loss(logits: Column, label: Column) -> Column:
    """Softmax cross-entropy log(exp(z0) + exp(z1)) - z[label], without overflow."""
    a, b = z0(logits), z1(logits)
    log_sum = F.greatest(a, b) + F.log1p(F.exp(-F.abs(a - b)))
    return log_sum - F.when(label == 1, b).otherwise(a)
