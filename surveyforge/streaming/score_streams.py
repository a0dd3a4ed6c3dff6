"""Streaming evaluation: per-epoch metrics updated as scored mini-batches arrive.

Score rows may arrive in any order, and a mini-batch may be spread over many
micro-batches. The stream keeps, per (epoch, split, batch_id, class-1 logit),
the counts of positive and negative rows, the summed loss and the number of
correct predictions. These are exact, mergeable, and bounded by the distinct
scores of a mini-batch, so the state never holds the score rows themselves.
Batch loss, accuracy and AUC, and their per-epoch means, follow from the
current counts by the same computation as the batch evaluation jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from .. import schemas
from ..operators import metrics
from ..operators.ordinal import running_sums
from . import sinks

BATCH = metrics.BATCH


def read_score_stream(spark: SparkSession, landing: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Arriving score files as a stream with the declared scores schema."""
    return (spark.readStream.schema(schemas.SCORES)
            .option("maxFilesPerTrigger", max_files_per_trigger)
            .parquet(landing))


def start_epoch_metrics(stream: DataFrame, output: str, checkpoint: str,
                        trigger: dict | None = None) -> StreamingQuery:
    """Maintain per-(mini-batch, score) counts of usable score rows; updates go to one folder per batch."""
    rows = metrics.with_row_metrics(metrics.usable(stream))
    per_score = rows.groupBy(*BATCH, metrics.score_column("logit").alias("_score")).agg(
        F.sum((F.col("label") == 1).cast("long")).alias("_pos"),
        F.sum((F.col("label") == 0).cast("long")).alias("_neg"),
        F.count(F.lit(1)).alias("_n"),
        F.sum("row_loss").alias("_loss"),
        F.sum(F.col("correct").cast("long")).alias("_correct"))
    writer = per_score.writeStream.outputMode("update").foreachBatch(sinks.to_batch_folder(output))
    return sinks.start(writer, checkpoint, trigger)


def batch_metrics_from_counts(counts: DataFrame) -> DataFrame:
    """Loss, accuracy and exact AUC per mini-batch from per-score counts."""
    acc = counts.groupBy(*BATCH).agg((F.sum("_loss") / F.sum("_n")).alias("loss"),
                                     (F.sum("_correct") / F.sum("_n")).alias("accuracy"))
    ranked = running_sums(counts.select(*BATCH, "_score", "_pos", "_neg"), BATCH, ["_score"], {"_neg": "_neg_below"})
    auc = metrics.auc_from_counts(ranked, BATCH).select(*BATCH, "auc")
    return acc.join(auc, BATCH, "inner")


def read_epoch_metrics(spark: SparkSession, output: str) -> DataFrame:
    """Current per-epoch, per-split means over mini-batches of loss, accuracy and AUC."""
    updates = sinks.read_batches(spark, output)
    if updates is None:
        return spark.createDataFrame([], schemas.HISTORY)
    counts = sinks.latest_per_key(updates, [*BATCH, "_score"])
    return metrics.mean_of_batches(batch_metrics_from_counts(counts)).select(*schemas.HISTORY.fieldNames())
