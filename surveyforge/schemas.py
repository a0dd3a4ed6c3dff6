"""Declared schemas of the survey tables and of the tables the jobs write."""

from __future__ import annotations

from pyspark.sql import types as T

ANSWERS = T.StructType([
    T.StructField("row_pos", T.LongType()),
    T.StructField("phase", T.IntegerType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("q_number", T.LongType()),
    T.StructField("short_answer", T.StringType()),
    T.StructField("answer", T.StringType()),
    T.StructField("paraphrased_answer", T.StringType()),
    T.StructField("mbti", T.StringType()),
    T.StructField("submitted_at", T.TimestampType()),
    T.StructField("loaded_at", T.TimestampType()),
])

QUESTIONS = T.StructType([
    T.StructField("row_pos", T.LongType()),
    T.StructField("question", T.StringType()),
    T.StructField("sheet", T.StringType()),
])

VOCAB = T.StructType([
    T.StructField("token_id", T.LongType()),
    T.StructField("token", T.StringType()),
])

SCORES = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("epoch", T.IntegerType()),
    T.StructField("split", T.StringType()),
    T.StructField("row_pos", T.LongType()),
    T.StructField("variant", T.IntegerType()),
    T.StructField("label", T.IntegerType()),
    T.StructField("logits", T.ArrayType(T.DoubleType())),
])

CORPUS_COLUMNS = ["phase", "variant", "row_pos", "user_id", "q_number", "short_answer",
                  "answer", "mbti", "text", "split", "row_index"]

HISTORY = T.StructType([
    T.StructField("epoch", T.IntegerType()),
    T.StructField("split", T.StringType()),
    T.StructField("loss", T.DoubleType()),
    T.StructField("accuracy", T.DoubleType()),
    T.StructField("auc", T.DoubleType()),
    T.StructField("n_batches", T.LongType()),
    T.StructField("n_auc_batches", T.LongType()),
])
