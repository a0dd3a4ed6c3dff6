"""Evaluation jobs over the per-row classifier scores table.

Each job takes ``(spark, data_dir)`` and reads ``batch_scores`` with its
declared schema: one row per scored example per epoch and split of a run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import scores as sc
from ..operators import metrics, prepare, quality
from ..session import scratch_path
from ..sources import tables

EPOCH_SPLIT = metrics.EPOCH_SPLIT


def accuracy_and_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pooled accuracy and mean cross-entropy per epoch and split."""
    return metrics.accuracy_and_loss(tables.read_scores(spark, data_dir), EPOCH_SPLIT)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact AUC per epoch and split, ranking by the class-1 logit."""
    return metrics.roc_auc(tables.read_scores(spark, data_dir), EPOCH_SPLIT, score="logit")


def roc_auc_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact AUC per epoch and split, ranking by the logit margin (the class-1 probability)."""
    return metrics.roc_auc(tables.read_scores(spark, data_dir), EPOCH_SPLIT, score="margin")


def roc_auc_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUC per epoch and split from a fixed-size quantile summary of each class's scores."""
    rows = metrics.usable(tables.read_scores(spark, data_dir))
    return metrics.approx_auc(rows, EPOCH_SPLIT, metrics.score_column("logit"))


def batch_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loss, accuracy and AUC of every mini-batch."""
    return metrics.batch_metrics(tables.read_scores(spark, data_dir))


def epoch_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per epoch and split, unweighted means of the batch metrics."""
    return metrics.epoch_metrics(tables.read_scores(spark, data_dir), average="batch")


def epoch_metrics_pooled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per epoch and split, metrics over all rows at once."""
    return metrics.epoch_metrics(tables.read_scores(spark, data_dir), average="pooled")


def epoch_metric_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per split, the change of each epoch metric from the previous epoch."""
    history = epoch_metrics(spark, data_dir).select(*EPOCH_SPLIT, "loss", "accuracy", "auc")
    return metrics.metric_deltas(history)


def best_epoch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The epoch with the highest test AUC, with its metrics."""
    return metrics.best_epoch(epoch_metrics(spark, data_dir))


def argmax_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted class of every score row (null when a logit is NaN)."""
    s = tables.read_scores(spark, data_dir)
    ok = sc.has_no_nan(F.col("logits"))
    pred = F.when(ok, sc.prediction(F.col("logits")))
    return s.select("batch_id", "epoch", "split", "row_pos", "variant", "label",
                    pred.alias("prediction"), (pred == F.col("label")).alias("correct"))


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """True and false positives and negatives per epoch and split."""
    return metrics.confusion_counts(tables.read_scores(spark, data_dir), EPOCH_SPLIT)


def single_class_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mini-batches holding one class only, whose AUC is undefined."""
    return metrics.single_class_batches(tables.read_scores(spark, data_dir))


def metrics_by_variant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, loss and AUC for originals and paraphrases separately."""
    s = tables.read_scores(spark, data_dir)
    by = [*EPOCH_SPLIT, "variant"]
    acc = metrics.accuracy_and_loss(s, by)
    auc = metrics.roc_auc(s, by).select(*by, "auc")
    return acc.join(auc, by).select(*by, "n_rows", "accuracy", "loss", "auc")


def validate_scores(spark: SparkSession, data_dir: str, quarantine: str | None = None) -> DataFrame:
    """Every score row with the reason it is unusable; rows with a reason are written to quarantine."""
    checked = metrics.validate_scores(tables.read_scores(spark, data_dir))
    target = quarantine or scratch_path(spark, "scores-quarantine")
    checked.where(F.col("reason").isNotNull()).write.mode("errorifexists").parquet(target)
    return checked


def question_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per epoch, split and question number: pooled loss, accuracy and exact AUC of the scores.

    Scores are matched to their answer row by ``row_pos``; rows whose answer
    has no question number are left out. Shows which questions the
    classifier reads well. Both inputs are fact tables, so the join is left to
    the planner; each score row matches one answer position.
    """
    s = tables.read_scores(spark, data_dir)
    questions = (tables.read_answers(spark, data_dir).where(F.col("q_number").isNotNull())
                 .groupBy("row_pos").agg(F.min("q_number").alias("q_number")))
    scored = s.join(questions, "row_pos", "inner")
    by = [*EPOCH_SPLIT, "q_number"]
    acc = metrics.accuracy_and_loss(scored, by)
    auc = metrics.roc_auc(scored, by).select(*by, "auc")
    return acc.join(auc, by).select(*by, "n_rows", "accuracy", "loss", "auc")


def paraphrase_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per epoch: how often an answer and its paraphrase get the same predicted class.

    The two variants of an answer belong to different (re-keyed) respondents,
    so they may sit in different splits; they are paired by answer position
    within an epoch. Each variant's prediction is class 1 when its mean logit
    margin (z1 - z0) over its usable score rows is positive. One aggregation
    per (epoch, row_pos) pairs the variants, with no self-join.
    """
    u = metrics.usable(tables.read_scores(spark, data_dir))
    margin = sc.z1(F.col("logits")) - sc.z0(F.col("logits"))
    per = u.groupBy("epoch", "row_pos").agg(
        F.avg(F.when(F.col("variant") == 0, margin)).alias("m0"),
        F.avg(F.when(F.col("variant") == 1, margin)).alias("m1"))
    pairs = per.where(F.col("m0").isNotNull() & F.col("m1").isNotNull())
    agree = ((F.col("m0") > 0) == (F.col("m1") > 0))
    return pairs.groupBy("epoch").agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.sum(agree.cast("long")).alias("n_agree"),
        F.avg(agree.cast("double")).alias("agree_share"))


def respondent_vote_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per epoch and split: how often a respondent's majority vote of answer predictions is right.

    Scores are matched to their answer row by ``row_pos`` to find the
    respondent (phase, user_id); rows without a respondent are left out. A
    respondent's predicted class is 1 when at least half of their usable
    score rows predict 1, and their true class is 1 when at least half of
    their labels are 1. The per-respondent sums are partial aggregates, so a
    respondent with a tenth of all rows is summed map-side.
    """
    s = metrics.usable(tables.read_scores(spark, data_dir))
    who = (tables.read_answers(spark, data_dir).where(F.col("user_id").isNotNull())
           .groupBy("row_pos").agg(F.min("phase").alias("phase"), F.min("user_id").alias("user_id")))
    rows = s.join(who, "row_pos", "inner").select(
        *EPOCH_SPLIT, "phase", "user_id", "label", sc.prediction(F.col("logits")).alias("pred"))
    per = rows.groupBy(*EPOCH_SPLIT, "phase", "user_id").agg(F.avg("label").alias("l"), F.avg("pred").alias("p"))
    right = (F.col("p") >= 0.5) == (F.col("l") >= 0.5)
    return per.groupBy(*EPOCH_SPLIT).agg(
        F.count(F.lit(1)).alias("n_respondents"),
        F.sum(right.cast("long")).alias("n_correct"),
        F.avg(right.cast("double")).alias("accuracy"))


def tune_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per epoch, the margin threshold with the best balanced accuracy on train rows, and what it gives on test rows.

    ``test_default`` is the balanced accuracy on test of the plain larger-logit
    rule. Test rows have no part in the choice.
    """
    rows = metrics.finite_scores(tables.read_scores(spark, data_dir)).select(
        "epoch", "split", "label", metrics.score_column("margin").alias("margin"))
    chosen = metrics.best_thresholds(rows.where(F.col("split") == "train"), ["epoch"], F.col("margin"))
    above, label = (F.col("margin") > F.col("threshold")).cast("int"), F.col("label")

    def on(split: str, predicted) -> Column:
        return metrics.balanced_accuracy(F.when(F.col("split") == split, predicted), F.when(F.col("split") == split, label))

    # One threshold an epoch.
    return rows.join(F.broadcast(chosen), "epoch", "left").groupBy("epoch").agg(
        F.first("threshold").alias("threshold"), on("train", above).alias("train_balanced"), on("test", above).alias("test_balanced"),
        on("test", (F.col("margin") > 0).cast("int")).alias("test_default"))


def test_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per epoch, accuracy and AUC of test rows whose answer was also trained on in some wording, and of the others.

    A test row is marked by a join with the distinct answers of the train rows, so no pairs are made.
    """
    scores = tables.read_scores(spark, data_dir)
    trained = scores.where(F.col("split") == "train").select("epoch", "row_pos").distinct().withColumn("_trained", F.lit(True))
    rows = (metrics.finite_scores(scores.where(F.col("split") == "test")).join(trained, ["epoch", "row_pos"], "left")
            .withColumn("seen", F.col("_trained").isNotNull()))
    by = ["epoch", "seen"]
    auc = metrics.exact_auc(rows, by, metrics.score_column("logit")).select(*by, "auc")
    return metrics.accuracy_and_loss(rows, by).join(auc, by).select(*by, "n_rows", "accuracy", "auc")


def persistent_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answers that every epoch gets wrong, two epochs or more, with their text and code, to review them for wrong labels.

    Errors are found from the scores alone; only their few answers are looked up.
    An example without an answer row stays, with nulls.
    """
    rows = metrics.with_row_metrics(metrics.finite_scores(tables.read_scores(spark, data_dir)))
    wrong = (rows.groupBy("row_pos", "variant")
             .agg(F.count_distinct("epoch").alias("n_epochs"), F.avg(F.abs(metrics.score_column("margin"))).alias("mean_margin"),
                  F.max("correct").alias("_ever_right"))
             .where((F.col("n_epochs") >= 2) & ~F.col("_ever_right")))
    answers = quality.dedupe(tables.read_answers(spark, data_dir), ("row_pos",)).select(
        "row_pos", "phase", "user_id", "q_number", "mbti", "short_answer", "answer", "paraphrased_answer")
    found = wrong.join(answers, "row_pos", "left").withColumn(
        "answer", F.when(F.col("variant") == 1, F.col("paraphrased_answer")).otherwise(F.col("answer")))
    composed = prepare.compose_text(prepare.attach_question(found, tables.read_questions(spark, data_dir)))
    return composed.select("row_pos", "variant", "phase", "user_id", "q_number", "mbti", "text", "n_epochs", "mean_margin")
