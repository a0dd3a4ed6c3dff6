"""Evaluation of two-class scores: loss, accuracy, exact and approximate ROC AUC.

Every function takes a table with ``label`` (0/1) and ``logits`` (class 0,
class 1) and groups it by caller-named columns, so the metrics do not depend
on how the scores were produced.

Scale notes:

* Loss, accuracy and confusion counts are plain aggregates with map-side
  partial aggregation.
* Exact AUC first collapses rows to one row per (group, score) with positive
  and negative counts, then needs, for each score, the number of negatives
  with a smaller score: a running sum over range partitions
  (:func:`running_sums`), so neither a hot group nor a hot mini-batch lands in one task.
* Approximate AUC reduces each group to a fixed number of quantiles per class
  (a mergeable sketch) and computes the AUC on that bounded summary.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import scores as sc
from .ordinal import running_sums

EPOCH_SPLIT = ["epoch", "split"]
BATCH = ["epoch", "split", "batch_id"]


def usable(df: DataFrame, logits: str = "logits") -> DataFrame:
    """Rows whose logits hold no NaN."""
    return df.where(sc.has_no_nan(F.col(logits)))


def with_row_metrics(df: DataFrame, logits: str = "logits", label: str = "label") -> DataFrame:
    """Add ``prediction``, ``correct`` and ``row_loss`` to every row."""
    z = F.col(logits)
    return (df.withColumn("prediction", sc.prediction(z))
            .withColumn("correct", (F.col("prediction") == F.col(label)))
            .withColumn("row_loss", sc.row_loss(z, F.col(label))))


def score_column(kind: str, logits: str = "logits") -> Column:
    """Ranking score: ``'logit'`` is the class-1 logit, ``'margin'`` is z1 - z0."""
    z = F.col(logits)
    if kind == "logit":
        return sc.z1(z)
    if kind == "margin":
        return sc.z1(z) - sc.z0(z)
    raise ValueError(f"score must be 'logit' or 'margin', not {kind!r}")


def exact_auc(df: DataFrame, by: Sequence[str], score: Column, label: str = "label",
              small_groups: bool = False) -> DataFrame:
    """Exact ROC AUC per ``by`` group, ties counted as one half.

    Returns ``by`` columns, ``n_pos``, ``n_neg`` and ``auc`` (null when a group
    lacks either class). Set ``small_groups=True`` when each group is small, as a mini-batch is: one window
    per group then replaces the bucketed running sum.
    """
    by = list(by)
    per_score = (df.select(*by, score.alias("_score"), F.col(label).alias("_label"))
                 .groupBy(*by, "_score")
                 .agg(F.sum((F.col("_label") == 1).cast("long")).alias("_pos"),
                      F.sum((F.col("_label") == 0).cast("long")).alias("_neg")))
    if small_groups:
        below = Window.partitionBy(*by).orderBy("_score").rowsBetween(Window.unboundedPreceding, -1)
        ranked = per_score.withColumn("_neg_below", F.coalesce(F.sum("_neg").over(below), F.lit(0)))
    else:
        ranked = running_sums(per_score, by, ["_score"], {"_neg": "_neg_below"})
    return auc_from_counts(ranked, by)


def auc_from_counts(ranked: DataFrame, by: Sequence[str]) -> DataFrame:
    """AUC per group from rows of (score, _pos, _neg, _neg_below)."""
    n_pos = F.sum("_pos")
    n_neg = F.sum("_neg")
    wins = F.sum(F.col("_pos") * (F.col("_neg_below") + F.col("_neg") / 2.0))
    return ranked.groupBy(*by).agg(
        n_pos.alias("n_pos"), n_neg.alias("n_neg"),
        F.when((n_pos > 0) & (n_neg > 0), wins / (n_pos.cast("double") * n_neg)).alias("auc"))


def accuracy_and_loss(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Per group: ``n_rows``, share of correct predictions and mean cross-entropy."""
    rows = with_row_metrics(usable(df))
    return rows.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg(F.col("correct").cast("double")).alias("accuracy"),
        F.avg("row_loss").alias("loss"))


def roc_auc(df: DataFrame, by: Sequence[str], score: str = "logit") -> DataFrame:
    """Exact AUC per group ranking by the class-1 logit or by the margin."""
    return exact_auc(usable(df), by, score_column(score))


def finite_scores(df: DataFrame, logits: str = "logits", label: str = "label") -> DataFrame:
    """Rows with exactly two finite logits and a label of 0 or 1."""
    z = F.col(logits)
    finite = F.forall(z, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return df.where((F.size(z) == 2) & finite & F.col(label).isin(0, 1))


def balanced_accuracy(predicted: Column, label: Column) -> Column:
    """Aggregate: the mean of the shares of class 1 predicted 1 and of class 0 predicted 0; null without either class."""
    hit = (predicted == label).cast("double")
    return (F.avg(F.when(label == 1, hit)) + F.avg(F.when(label == 0, hit))) / 2


def best_thresholds(df: DataFrame, by: Sequence[str], score: Column, label: str = "label") -> DataFrame:
    """Per ``by`` group, the score that is the best threshold: class 1 is predicted above it.

    Every score of the group is a candidate, and the highest balanced accuracy wins;
    exact ties go to the smallest. One sweep over running counts of both classes
    gives the accuracy of all candidates. Groups that lack a class are left out.
    """
    by = list(by)
    is_one = F.col(label).cast("long")
    per_score = (df.select(*by, score.alias("_score"), is_one.alias("_one"))
                 .groupBy(*by, "_score").agg(F.sum("_one").alias("_pos"), F.sum(1 - F.col("_one")).alias("_neg")))
    swept = running_sums(per_score, by, ["_score"], {"_pos": "_pos_below", "_neg": "_neg_below"})
    totals = swept.groupBy(*by).agg(F.sum("_pos").alias("_all_pos"), F.sum("_neg").alias("_all_neg"))
    exact = {c: F.col(c).cast("decimal(19,0)") for c in ("_pos", "_neg", "_pos_below", "_neg_below", "_all_pos", "_all_neg")}
    # Balanced accuracy times twice both class sizes: a whole number, so ties are exact.
    value = ((exact["_all_pos"] - exact["_pos_below"] - exact["_pos"]) * exact["_all_neg"]
             + (exact["_neg_below"] + exact["_neg"]) * exact["_all_pos"])
    return (swept.join(totals.where((F.col("_all_pos") > 0) & (F.col("_all_neg") > 0)), by)
            .groupBy(*by).agg(F.min_by("_score", F.struct(-value, F.col("_score"))).alias("threshold")))


def confusion_counts(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """True and false positives and negatives per group."""
    rows = with_row_metrics(usable(df))
    p, y = F.col("prediction"), F.col("label")

    def count(cond: Column) -> Column:
        return F.sum(cond.cast("long"))

    return rows.groupBy(*by).agg(
        count((p == 1) & (y == 1)).alias("tp"), count((p == 1) & (y == 0)).alias("fp"),
        count((p == 0) & (y == 0)).alias("tn"), count((p == 0) & (y == 1)).alias("fn"))


def batch_metrics(df: DataFrame, by: Sequence[str] = BATCH) -> DataFrame:
    """Loss, accuracy and exact AUC of every mini-batch."""
    rows = usable(df)
    acc = accuracy_and_loss(rows, by)
    auc = exact_auc(rows, by, score_column("logit"), small_groups=True).select(*by, "auc")
    return acc.join(auc, list(by), "inner").select(*by, "n_rows", "loss", "accuracy", "auc")


def mean_of_batches(batches: DataFrame, by: Sequence[str] = EPOCH_SPLIT) -> DataFrame:
    """Unweighted means of batch loss, accuracy and AUC (null AUCs skipped), with counts."""
    return batches.groupBy(*by).agg(
        F.avg("loss").alias("loss"), F.avg("accuracy").alias("accuracy"), F.avg("auc").alias("auc"),
        F.count(F.lit(1)).alias("n_batches"), F.count("auc").alias("n_auc_batches"))


def epoch_metrics(df: DataFrame, average: str = "batch") -> DataFrame:
    """Per epoch and split: means of batch metrics, or metrics over all rows at once."""
    if average == "batch":
        return mean_of_batches(batch_metrics(df))
    if average == "pooled":
        acc = accuracy_and_loss(df, EPOCH_SPLIT)
        auc = roc_auc(df, EPOCH_SPLIT).select(*EPOCH_SPLIT, "auc")
        n_batches = usable(df).groupBy(*EPOCH_SPLIT).agg(F.count_distinct("batch_id").alias("n_batches"))
        return (acc.join(auc, EPOCH_SPLIT).join(n_batches, EPOCH_SPLIT)
                .select(*EPOCH_SPLIT, "loss", "accuracy", "auc", "n_batches"))
    raise ValueError(f"average must be 'batch' or 'pooled', not {average!r}")


def single_class_batches(df: DataFrame, by: Sequence[str] = BATCH) -> DataFrame:
    """Mini-batches whose usable rows all carry one label."""
    return (usable(df).groupBy(*by)
            .agg(F.count(F.lit(1)).alias("n_rows"), F.min("label").alias("label"),
                 F.max("label").alias("_hi"))
            .where(F.col("label") == F.col("_hi")).drop("_hi"))


def metric_deltas(history: DataFrame, by: Sequence[str] = ("split",), order: str = "epoch",
                  metrics: Sequence[str] = ("loss", "accuracy", "auc")) -> DataFrame:
    """Add ``d_<metric>``: change from the previous ``order`` value within ``by``.

    ``history`` has one row per (epoch, split): a handful of rows per split.
    """
    w = Window.partitionBy(*by).orderBy(order)
    return history.select("*", *[(F.col(m) - F.lag(m).over(w)).alias(f"d_{m}") for m in metrics])


def best_epoch(history: DataFrame, split: str = "test", metric: str = "auc") -> DataFrame:
    """The epoch with the largest ``metric`` on ``split``; ties go to the earliest epoch."""
    rows = history.where((F.col("split") == split) & F.col(metric).isNotNull())
    best = rows.agg(F.min_by(F.struct("epoch", "loss", "accuracy", "auc"),
                             F.struct((-F.col(metric)).alias("k"), F.col("epoch"))).alias("b"))
    return best.where(F.col("b").isNotNull()).select("b.epoch", "b.loss", "b.accuracy", "b.auc")


# Quantile levels per class in the approximate AUC summary; the AUC error of
# the summary is about one over this number.
APPROX_LEVELS = 1000
APPROX_ACCURACY = 20000


def approx_auc(df: DataFrame, by: Sequence[str], score: Column, label: str = "label",
               levels: int = APPROX_LEVELS, accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """ROC AUC per group from a fixed-size summary: ``levels`` quantiles of each class.

    Each group is reduced (with map-side partial aggregation) to two quantile
    sketches, one per class. Every quantile stands for an equal share of its
    class, and the exact tie-aware AUC of that weighted summary differs from
    the exact AUC by about ``2 / levels`` plus the sketches' rank error
    (``1 / accuracy``). ``n_pos`` and ``n_neg`` are exact.
    """
    by = list(by)
    fracs = [(i + 0.5) / levels for i in range(levels)]
    s, y = score, F.col(label)
    summary = df.groupBy(*by).agg(
        F.sum((y == 1).cast("long")).alias("n_pos"),
        F.sum((y == 0).cast("long")).alias("n_neg"),
        F.percentile_approx(F.when(y == 1, s), fracs, accuracy).alias("_qp"),
        F.percentile_approx(F.when(y == 0, s), fracs, accuracy).alias("_qn"))
    points = summary.select(
        *by, F.explode(F.concat(
            F.transform(F.coalesce("_qp", F.array().cast("array<double>")),
                        lambda v: F.struct(v.alias("_score"), F.lit(1).alias("_y"))),
            F.transform(F.coalesce("_qn", F.array().cast("array<double>")),
                        lambda v: F.struct(v.alias("_score"), F.lit(0).alias("_y"))))).alias("_p"))
    points = points.select(*by, "_p._score", "_p._y")
    per_score = points.groupBy(*by, "_score").agg(
        F.sum((F.col("_y") == 1).cast("long")).alias("_pos"),
        F.sum((F.col("_y") == 0).cast("long")).alias("_neg"))
    # At most 2 * levels rows per group: a window per group is bounded.
    w = Window.partitionBy(*by).orderBy("_score").rowsBetween(Window.unboundedPreceding, -1)
    ranked = per_score.withColumn("_neg_below", F.coalesce(F.sum("_neg").over(w), F.lit(0)))
    approx = auc_from_counts(ranked, by).select(*by, F.col("auc"))
    return (summary.select(*by, "n_pos", "n_neg").join(approx, by, "left")
            .select(*by, "n_pos", "n_neg",
                    F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0), F.col("auc")).alias("auc")))


def validate_scores(df: DataFrame, logits: str = "logits", label: str = "label") -> DataFrame:
    """Add ``reason``: why a score row is unusable, or null when it is fine."""
    z = F.col(logits)
    reason = (F.when(F.coalesce(F.size(z), F.lit(-1)) != 2, F.lit("logits_size"))
              .when(F.exists(z, lambda v: F.isnan(v)), F.lit("logits_nan"))
              .when(~F.coalesce(F.col(label).isin(0, 1), F.lit(False)), F.lit("label_invalid")))
    return df.withColumn("reason", reason)
