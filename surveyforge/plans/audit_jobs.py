"""Audits of the raw answer and question tables, and the ingestion of answer loads.

Each job takes ``(spark, data_dir)`` and reads the tables with their declared
schemas. The ingestion and merge jobs also write tables: to the folder given
as ``output``/``target``, or to a fresh folder under the shared checkpoint
folder.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import quality
from ..session import scratch_path
from ..sources import tables


def dedupe_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """One copy of every answer row that was loaded more than once."""
    return quality.dedupe(tables.read_answers(spark, data_dir))


def mbti_code_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every personality-code spelling with row and respondent counts and its validity."""
    return quality.mbti_code_audit(tables.read_answers(spark, data_dir).select("phase", "user_id", "mbti"))


def respondent_label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Respondents whose rows carry more than one personality code."""
    return quality.respondent_label_conflicts(
        tables.read_answers(spark, data_dir).select("phase", "user_id", "mbti"))


def repaired_answers(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write the answers table with repaired codes in ``mbti`` and return all its rows with what was repaired.

    The written table has ``code`` and ``action`` beside the columns of answers;
    ``original_mbti`` keeps the code as it was given.
    """
    repaired = quality.repair_codes(tables.read_answers(spark, data_dir))
    target = output or scratch_path(spark, "answers-repaired")
    (repaired.withColumn("original_mbti", F.col("mbti")).withColumn("mbti", F.col("code"))
     .write.mode("errorifexists").parquet(target))
    return spark.read.parquet(target)


def repair_codes(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Per answer row, the given and the repaired personality code and how it was repaired."""
    return repaired_answers(spark, data_dir, output).select(
        "phase", "row_pos", "user_id", F.col("original_mbti").alias("mbti"), "code", "action")


def words_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every word, how many introverts and extraverts use it in their answers."""
    return quality.words_by_class(repaired_answers(spark, data_dir))


def question_sheet_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Question-mark count, padding and status of every question."""
    return quality.question_sheet_audit(tables.read_questions(spark, data_dir))


def respondent_size_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many respondents have each number of answer rows."""
    return quality.respondent_size_histogram(tables.read_answers(spark, data_dir).select("phase", "user_id"))


def question_answer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answers, respondents and missing texts per phase and question number."""
    return quality.question_answer_counts(
        tables.read_answers(spark, data_dir).select("phase", "q_number", "user_id", "answer"))


def respondent_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per respondent, questions of the sheet answered and unanswered, rows off the sheet, blank answers."""
    n_sheet = tables.read_questions(spark, data_dir).count()
    return quality.respondent_completeness(
        tables.read_answers(spark, data_dir).select("phase", "user_id", "q_number", "answer"), n_sheet)


def answer_length_by_question(spark: SparkSession, data_dir: str) -> DataFrame:
    """Character length of free-text answers per question."""
    return quality.answer_length_by_question(
        tables.read_answers(spark, data_dir).select("phase", "row_pos", "q_number", "answer"))


def paraphrase_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word-set Jaccard overlap between each answer and its supplied paraphrase."""
    return quality.paraphrase_overlap(
        tables.read_answers(spark, data_dir).select("phase", "row_pos", "answer", "paraphrased_answer"))


def shared_answer_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer texts given word for word by several respondents."""
    return quality.shared_answer_texts(
        tables.read_answers(spark, data_dir).select("phase", "row_pos", "user_id", "answer"))


def late_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per workbook file, answers that reached the table more than a day after entry."""
    return quality.late_loads(tables.read_answers(spark, data_dir).select(
        "phase", "row_pos", "source_file", "submitted_at", "loaded_at"))


def top_respondents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 respondents with the most answer rows."""
    return quality.top_respondents(tables.read_answers(spark, data_dir).select("phase", "row_pos", "user_id"))


def approx_daily_respondents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and estimated distinct respondents per phase and UTC day of entry."""
    return quality.approx_daily_respondents(
        tables.read_answers(spark, data_dir).select("phase", "user_id", "submitted_at"))


def checked_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every answer row with the first ingestion rule it fails (lazy, not written)."""
    return quality.ingest_reason(tables.read_answers(spark, data_dir), tables.read_questions(spark, data_dir))


def ingest_answers(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Validate every answer row and write clean and quarantined rows in one pass.

    The output folder holds ``outcome=clean`` (rows with no reason) and
    ``outcome=quarantine`` (rows with their reason). Returns all written rows
    with their reason.
    """
    checked = checked_answers(spark, data_dir)
    target = output or scratch_path(spark, "answers-ingested")
    outcome = F.when(F.col("reason").isNull(), F.lit("clean")).otherwise(F.lit("quarantine"))
    checked.withColumn("outcome", outcome).write.mode("errorifexists").partitionBy("outcome").parquet(target)
    return spark.read.parquet(target).select(*checked.columns)


def validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer rows per phase and validation outcome."""
    checked = checked_answers(spark, data_dir)
    return (checked.groupBy("phase", F.coalesce("reason", F.lit("valid")).alias("reason"))
            .agg(F.count(F.lit(1)).alias("n_rows")))


def _current_version(spark: SparkSession, target: str) -> tuple[DataFrame | None, int]:
    try:
        stored = spark.read.parquet(target)
    except AnalysisException:
        return None, 0
    latest = stored.agg(F.max("version")).collect()[0][0]
    if latest is None:
        return None, 0
    return stored.where(F.col("version") == latest).drop("version"), int(latest)


def merge_loads(incoming: DataFrame, target: str) -> DataFrame:
    """Upsert ``incoming`` into the versioned table at ``target``; the latest load of a key wins.

    Each merge that changes something writes the whole current table as the
    next ``version=N`` folder, so readers of the previous version are never
    disturbed and a failed merge leaves the previous version current. A merge
    that changes nothing (a repeat run) writes nothing.
    """
    spark = incoming.sparkSession
    current, version = _current_version(spark, target)
    latest_in = quality.latest_per_key(incoming)
    if current is not None:
        merged = quality.latest_per_key(current.select(*incoming.columns).unionByName(latest_in))
        changed = merged.exceptAll(current.select(*incoming.columns)).limit(1).count()
        if changed == 0:
            return current.select(*incoming.columns)
    else:
        merged = latest_in
    (merged.withColumn("version", F.lit(version + 1))
     .write.mode("append").partitionBy("version").parquet(target))
    return (spark.read.parquet(target).where(F.col("version") == version + 1)
            .drop("version").select(*incoming.columns))


def merge_answer_loads(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Upsert every answer load into one current table keyed by (phase, row_pos)."""
    return merge_loads(tables.read_answers(spark, data_dir), target or scratch_path(spark, "answers-current"))
