"""Preparation jobs over a folder of survey tables.

Each job takes ``(spark, data_dir)``, reads the tables it needs with their
declared schemas and returns a DataFrame. Jobs that the data team runs as
pipelines also write their output (``output`` argument, or a fresh folder
under the shared checkpoint folder) and return the written table, which cuts
the lineage for whatever reads it next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..operators import labels, prepare
from ..session import scratch_path
from ..sources import tables, workbooks


def select_variant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer rows with the supplied paraphrase as the answer text."""
    return prepare.select_variant(tables.read_answers(spark, data_dir), keep="paraphrase")


def offset_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paraphrase ids re-keyed by the id of each phase's last row."""
    answers = tables.read_answers(spark, data_dir).select("phase", "row_pos", "user_id")
    return prepare.offset_ids(answers, mode="last").select("phase", "row_pos", "user_id", "new_user_id")


def offset_ids_safe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paraphrase ids re-keyed past the phase's id range, so no copy merges with an original."""
    answers = tables.read_answers(spark, data_dir).select("phase", "row_pos", "user_id")
    return prepare.offset_ids(answers, mode="safe").select("phase", "row_pos", "user_id", "new_user_id")


def augment_with_paraphrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Originals plus re-keyed paraphrase copies: two rows per answer row."""
    return prepare.augment_with_paraphrases(tables.read_answers(spark, data_dir), mode="last")


def id_collision_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Respondent ids shared by originals and re-keyed paraphrases after the last-row offset."""
    aug = augment_with_paraphrases(spark, data_dir).where(F.col("user_id").isNotNull())
    per = (aug.groupBy("phase", "user_id")
           .agg(F.sum((F.col("variant") == 0).cast("long")).alias("n_original"),
                F.sum((F.col("variant") == 1).cast("long")).alias("n_paraphrase")))
    return per.where((F.col("n_original") > 0) & (F.col("n_paraphrase") > 0))


def split_question(spark: SparkSession, data_dir: str) -> DataFrame:
    """Short question and descriptive prompt of every question."""
    return prepare.split_question(tables.read_questions(spark, data_dir))


def index_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """1-based question numbers from sheet position."""
    return prepare.index_questions(tables.read_questions(spark, data_dir))


def attach_question(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every answer row with the short question it answers (null when unmatched)."""
    answers = tables.read_answers(spark, data_dir).select("phase", "row_pos", "q_number")
    return prepare.attach_question(answers, tables.read_questions(spark, data_dir))


def compose_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model input text of every original answer row."""
    answers = tables.read_answers(spark, data_dir).select(
        "phase", "row_pos", "q_number", "short_answer", "answer")
    with_q = prepare.attach_question(answers, tables.read_questions(spark, data_dir))
    return prepare.compose_text(with_q).select("phase", "row_pos", "text")


def split_per_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phase-1 rows split per respondent: the first 40 by position train, the rest test."""
    answers = tables.read_answers(spark, data_dir).select("phase", "row_pos", "user_id")
    phase1 = answers.where(F.col("phase") == 1)
    return prepare.split_per_group(phase1).select("row_pos", "user_id", "split")


def append_train_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phase 1 split per respondent, plus all of phase 2 as train."""
    answers = tables.read_answers(spark, data_dir).select("phase", "row_pos", "user_id")
    split1 = prepare.split_per_group(answers.where(F.col("phase") == 1))
    both = prepare.append_train_only(split1, answers.where(F.col("phase") == 2))
    return both.select("phase", "row_pos", "user_id", "split")


def order_by_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per phase, respondents' rows made contiguous in order of first appearance."""
    answers = tables.read_answers(spark, data_dir).select("phase", "row_pos", "user_id")
    return prepare.order_by_first_seen(answers).select("phase", "row_index", "row_pos", "user_id")


def build_corpus(spark: SparkSession, data_dir: str, id_mode: str = "last",
                 with_row_index: bool = True) -> DataFrame:
    """The corpus plan (not written); without row numbers it stays fully lazy."""
    return prepare.prepare_corpus(tables.read_answers(spark, data_dir),
                                  tables.read_questions(spark, data_dir), id_mode=id_mode,
                                  with_row_index=with_row_index)


def write_corpus(corpus: DataFrame, output: str) -> DataFrame:
    """Write the corpus with one folder per split and return the written table."""
    corpus.write.mode("errorifexists").partitionBy("split").parquet(output)
    spark = corpus.sparkSession
    return spark.read.parquet(output).select(*corpus.columns)


def prepare_corpus(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """The whole preparation, written as the corpus table (one folder per split)."""
    return write_corpus(build_corpus(spark, data_dir), output or scratch_path(spark, "corpus"))


def corpus_from_workbooks(answer_files: DataFrame, question_files: DataFrame, output: str | None = None) -> DataFrame:
    """The whole preparation from workbooks: ``path, content`` of those with answers and of those with questions.

    Their headers are the columns of the two tables. Row order is the ``row_pos``
    column, so it does not matter how rows are spread over workbooks. The sheets are
    parsed once, into tables that the preparation reads.
    """
    spark = answer_files.sparkSession
    parsed = []
    for files, schema in ((answer_files, schemas.ANSWERS), (question_files, schemas.QUESTIONS)):
        path = scratch_path(spark, "sheets")
        workbooks.read_table(files, schema).write.parquet(path)
        parsed.append(spark.read.schema(schema).parquet(path))
    return write_corpus(prepare.prepare_corpus(*parsed), output or scratch_path(spark, "corpus"))


def prepare_corpus_safe_ids(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """As prepare_corpus, with paraphrases re-keyed past each phase's id range."""
    return write_corpus(build_corpus(spark, data_dir, id_mode="safe"),
                        output or scratch_path(spark, "corpus-safe"))


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared examples per split and introvert/extravert label."""
    corpus = build_corpus(spark, data_dir, with_row_index=False).select("split", "mbti")
    return (labels.encode_axis_label(corpus, "ie")
            .groupBy("split", "label").agg(F.count(F.lit(1)).alias("n_rows")))


def encode_axis_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Introvert/extravert label of every answer row."""
    answers = tables.read_answers(spark, data_dir).select("phase", "row_pos", "mbti")
    return labels.encode_axis_label(answers, "ie")


def encode_all_axes(spark: SparkSession, data_dir: str) -> DataFrame:
    """All four axis labels of every answer row."""
    answers = tables.read_answers(spark, data_dir).select("phase", "row_pos", "mbti")
    return labels.encode_all_axes(answers)


def label_balance_by_axis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class balance of each personality axis in train and test."""
    corpus = labels.encode_all_axes(build_corpus(spark, data_dir, with_row_index=False).select("split", "mbti"))
    stacked = corpus.select("split", F.explode(F.array(*[
        F.struct(F.lit(a).alias("axis"), F.col(a).alias("v")) for a in ("ie", "sn", "tf", "jp")
    ])).alias("a")).select("split", "a.axis", "a.v")
    return stacked.groupBy("split", "axis").agg(
        F.sum((F.col("v") == 0).cast("long")).alias("n_zero"),
        F.sum((F.col("v") == 1).cast("long")).alias("n_one"),
        F.sum(F.col("v").isNull().cast("long")).alias("n_null"))


def label_share_by_question(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per question and split, the share of extravert labels."""
    corpus = labels.encode_axis_label(build_corpus(spark, data_dir, with_row_index=False).select("q_number", "split", "mbti"))
    return (corpus.where(F.col("label").isNotNull())
            .groupBy("q_number", "split")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.avg("label").alias("share_one")))


def respondent_split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per re-keyed respondent, rows sent to train and to test."""
    corpus = build_corpus(spark, data_dir, with_row_index=False).select("phase", "user_id", "variant", "split")
    return corpus.groupBy("phase", "user_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum((F.col("split") == "train").cast("long")).alias("n_train"),
        F.sum((F.col("split") == "test").cast("long")).alias("n_test"),
        F.count_distinct("variant").cast("int").alias("n_variants"))
