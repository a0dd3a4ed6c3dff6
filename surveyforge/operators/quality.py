"""Validation rules and audits of the raw survey tables.

The audits are grouped counts: each is one aggregation (with map-side partial
aggregation) whose grouping key is either fine-grained (respondent, row) or
small (code spelling, question, file). Distinct counts are planned by Spark as
a two-level aggregation, so a hot group never gathers its rows in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import text as tx

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND

# Order in which the ingestion rules are checked; a row reports the first it fails.
INGEST_RULES = ("user_id_null", "q_number_invalid", "short_answer_null", "answer_null", "mbti_invalid")

# A word is a maximal run of Unicode letters and digits.
WORD_PATTERN = r"[\p{L}\p{N}]+"


def dedupe(df: DataFrame, key: tuple[str, ...] = ("phase", "row_pos")) -> DataFrame:
    """One row per ``key``: the tables promise that rows equal on it are copies.

    Deduplicating on the key hashes two numbers instead of every column,
    including answers of many thousand characters.
    """
    return df.dropDuplicates(list(key))


def utc_day(ts: Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / MICROS_PER_DAY).cast("int"))


def ingest_reason(answers: DataFrame, questions: DataFrame) -> DataFrame:
    """Add ``reason``: the first ingestion rule a row fails, or null.

    The question numbers that exist come from the small question sheet; the
    planner broadcasts that lookup by size.
    """
    known = questions.select((F.col("row_pos") + 1).alias("_qn"), F.lit(True).alias("_known")).distinct()
    joined = answers.join(known, answers["q_number"] == known["_qn"], "left")
    reason = (F.when(F.col("user_id").isNull(), F.lit("user_id_null"))
              .when(F.col("_known").isNull(), F.lit("q_number_invalid"))
              .when(F.col("short_answer").isNull(), F.lit("short_answer_null"))
              .when(F.col("answer").isNull(), F.lit("answer_null"))
              .when(F.coalesce(F.length("mbti"), F.lit(0)) < 4, F.lit("mbti_invalid")))
    return joined.select(*answers.columns, reason.alias("reason"))


def code_status(mbti: Column) -> Column:
    """'valid', 'fixable' (trim, upper-case and cut to four letters gives a code) or 'invalid'."""
    return (F.when(tx.is_valid_code(mbti), F.lit("valid"))
            .when(tx.is_valid_code(tx.fixed_code(mbti)), F.lit("fixable"))
            .otherwise(F.lit("invalid")))


def mbti_code_audit(answers: DataFrame) -> DataFrame:
    respondent = F.when(F.col("user_id").isNotNull(), F.struct("phase", "user_id"))
    return (answers.groupBy("mbti")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct(respondent).alias("n_respondents"))
            .withColumn("status", code_status(F.col("mbti"))))


def main_codes(answers: DataFrame) -> DataFrame:
    """``phase, user_id, main_code``: each respondent's most frequent clean code, null if several tie or none is clean."""
    clean = tx.fixed_code(F.col("mbti"))
    counts = (answers.where(F.col("user_id").isNotNull() & tx.is_valid_code(clean))
              .groupBy("phase", "user_id", clean.alias("code")).agg(F.count(F.lit(1)).alias("n")))
    # A respondent has at most 16 codes.
    top = F.filter("codes", lambda c: c["n"] == F.array_max(F.transform("codes", lambda d: d["n"])))
    return (counts.groupBy("phase", "user_id").agg(F.collect_list(F.struct("n", "code")).alias("codes"))
            .select("phase", "user_id", F.when(F.size(top) == 1, F.get(top, 0)["code"]).alias("main_code")))


# A respondent's rows meet their main code in this many parts, so one who gave a tenth of all answers does not fill a task.
CODE_PARTS = 8


def repair_codes(answers: DataFrame) -> DataFrame:
    """Each answer row once with ``code``, its repaired personality code, and ``action``, what was done.

    A code that is valid after trimming, upper-casing and cutting to four letters is
    ``kept`` or ``respelled``. Otherwise the respondent's main code is ``filled`` in; without
    one the code stays ``missing``.
    """
    rows = dedupe(answers)
    own = F.when(tx.is_valid_code(tx.fixed_code(F.col("mbti"))), tx.fixed_code(F.col("mbti")))
    action = (F.when(own.eqNullSafe(F.col("mbti")) & own.isNotNull(), "kept").when(own.isNotNull(), "respelled")
              .when(F.col("main_code").isNotNull(), "filled").otherwise("missing"))
    codes = main_codes(rows).withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(CODE_PARTS - 1))))
    parted = rows.withColumn("_part", F.pmod(F.xxhash64("row_pos"), F.lit(CODE_PARTS)).cast("int"))
    return (parted.join(codes, ["phase", "user_id", "_part"], "left")
            .select(*answers.columns, F.coalesce(own, F.col("main_code")).alias("code"), action.alias("action")))


def words_by_class(answers: DataFrame) -> DataFrame:
    """For every word of ``answer``, how many introverts and extraverts use it, from rows with a repaired ``code``.

    A respondent counts once for each word and class. ``ratio`` compares the smoothed
    shares of both classes that use the word; above 1, introverts use it more. Words are
    first reduced to distinct ones per respondent, then counted with partial sums, so
    neither a busy respondent nor a common word gathers in one task.
    """
    known = answers.where(F.col("user_id").isNotNull() & F.col("code").isNotNull() & F.col("answer").isNotNull())
    rows = known.select("phase", "user_id", F.col("code").startswith("I").alias("introvert"), "answer")
    people = rows.select("phase", "user_id", "introvert").distinct()
    introverts, extraverts = people.agg(F.count_if("introvert"), F.count_if(~F.col("introvert"))).first()
    words = F.array_distinct(F.regexp_extract_all(F.lower("answer"), F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0)))
    used = rows.select("phase", "user_id", "introvert", F.explode(words).alias("word")).distinct()
    counts = used.groupBy("word").agg(F.count_if("introvert").alias("n_introverts"), F.count_if(~F.col("introvert")).alias("n_extraverts"))
    return counts.withColumn("ratio", ((F.col("n_introverts") + 1) / F.lit(introverts + 2.0))
                             / ((F.col("n_extraverts") + 1) / F.lit(extraverts + 2.0)))


def respondent_label_conflicts(answers: DataFrame) -> DataFrame:
    return (answers.where(F.col("user_id").isNotNull())
            .groupBy("phase", "user_id")
            .agg(F.count_distinct("mbti").alias("n_codes"), F.count(F.lit(1)).alias("n_rows"),
                 F.sum(F.col("mbti").isNull().cast("long")).alias("n_null_codes"))
            .where(F.col("n_codes") >= 2))


def question_sheet_audit(questions: DataFrame) -> DataFrame:
    q = F.col("question")
    n_marks = (F.length(q) - F.length(F.replace(q, F.lit("?"), F.lit("")))).cast("int")
    status = (F.when(n_marks == 0, F.lit("no_mark"))
              .when(F.instr(q, "?") == F.length(q), F.lit("short_only"))
              .otherwise(F.lit("ok")))
    return questions.select("row_pos", (F.col("row_pos") + 1).alias("q_number"), n_marks.alias("n_marks"),
                            (q != tx.trimmed(q)).alias("padded"), status.alias("status"))


def respondent_size_histogram(answers: DataFrame, n_train: int = 40) -> DataFrame:
    sizes = (answers.where(F.col("user_id").isNotNull())
             .groupBy("phase", "user_id").agg(F.count(F.lit(1)).alias("n_rows")))
    return (sizes.groupBy("phase", "n_rows").agg(F.count(F.lit(1)).alias("n_respondents"))
            .withColumn("no_test", F.col("n_rows") <= n_train))


def respondent_completeness(answers: DataFrame, n_sheet: int) -> DataFrame:
    """Per respondent, how much of a sheet of ``n_sheet`` questions they answered.

    One row per (phase, user_id) with a non-null id: ``n_rows`` (repeats
    included), ``n_questions`` (distinct sheet questions with an answer that is not
    blank), ``n_unanswered`` (all other sheet questions), ``n_out_of_range``
    (rows whose number is null or outside the sheet, which match no question)
    and ``n_missing_answer`` (rows whose answer is null or blank). The distinct count
    is combined map-side, so a respondent with a third of all rows holds at
    most ``n_sheet`` numbers per task before the shuffle.
    """
    on_sheet = F.col("q_number").between(1, n_sheet)
    answered = F.coalesce(tx.trimmed(F.col("answer")) != "", F.lit(False))
    per = (answers.where(F.col("user_id").isNotNull())
           .groupBy("phase", "user_id")
           .agg(F.count(F.lit(1)).alias("n_rows"),
                F.count_distinct(F.when(on_sheet & answered, F.col("q_number"))).alias("n_questions"),
                F.sum(F.when(on_sheet, 0).otherwise(1)).cast("long").alias("n_out_of_range"),
                F.sum((~answered).cast("long")).alias("n_missing_answer")))
    return per.select("phase", "user_id", "n_rows", "n_questions",
                      (F.lit(n_sheet).cast("long") - F.col("n_questions")).alias("n_unanswered"),
                      "n_out_of_range", "n_missing_answer")


def question_answer_counts(answers: DataFrame) -> DataFrame:
    return answers.groupBy("phase", "q_number").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("user_id").alias("n_respondents"),
        F.sum(F.col("answer").isNull().cast("long")).alias("n_missing_answer"))


def answer_length_by_question(answers: DataFrame) -> DataFrame:
    rows = dedupe(answers).where(F.col("answer").isNotNull() & F.col("q_number").isNotNull())
    n = F.length("answer")
    return rows.groupBy("q_number").agg(F.count(F.lit(1)).alias("n_rows"), F.avg(n).alias("mean_chars"),
                                        F.max(n).cast("int").alias("max_chars"))


def words(text: Column) -> Column:
    """Distinct lower-cased words of a text."""
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(WORD_PATTERN), 0))


def paraphrase_overlap(answers: DataFrame) -> DataFrame:
    a, p = F.col("answer"), F.col("paraphrased_answer")
    rows = dedupe(answers).where(a.isNotNull() & p.isNotNull() & (a != "") & (p != ""))
    wa, wp = words(a), words(p)
    union = F.size(F.array_union(wa, wp))
    jaccard = F.when(union > 0, F.size(F.array_intersect(wa, wp)) / union)
    return rows.select("phase", "row_pos", jaccard.alias("jaccard"), (p == a).alias("identical"))


def shared_answer_texts(answers: DataFrame) -> DataFrame:
    rows = dedupe(answers).where(F.col("answer").isNotNull() & F.col("user_id").isNotNull())
    return (rows.groupBy("answer")
            .agg(F.count_distinct(F.struct("phase", "user_id")).alias("n_respondents"),
                 F.count(F.lit(1)).alias("n_rows"))
            .where(F.col("n_respondents") >= 2))


def late_loads(answers: DataFrame, late_after_s: int = 86_400) -> DataFrame:
    delay = F.unix_micros("loaded_at") - F.unix_micros("submitted_at")
    return dedupe(answers).groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum((delay > late_after_s * MICROS_PER_SECOND).cast("long")).alias("n_late"),
        F.max(F.floor(delay / MICROS_PER_SECOND)).cast("long").alias("max_delay_s"))


def top_respondents(answers: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` respondents with the most rows; the limit is the report itself.

    ``orderBy(...).limit(k)`` plans as a per-partition top-k merged on one
    task, so only ``k`` rows per partition move.
    """
    sizes = (dedupe(answers).where(F.col("user_id").isNotNull())
             .groupBy("phase", "user_id").agg(F.count(F.lit(1)).alias("n_rows")))
    top = sizes.orderBy(F.desc("n_rows"), "phase", "user_id").limit(k)
    w = Window.orderBy(F.desc("n_rows"), "phase", "user_id")
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "phase", "user_id", "n_rows")


def approx_daily_respondents(answers: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Rows and HyperLogLog++ distinct respondents per phase and UTC day of entry."""
    return (answers.where(F.col("user_id").isNotNull())
            .groupBy("phase", utc_day(F.col("submitted_at")).alias("day"))
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.approx_count_distinct("user_id", rsd).alias("n_respondents_est")))


def latest_per_key(df: DataFrame, key: tuple[str, ...] = ("phase", "row_pos"),
                   version: str = "loaded_at") -> DataFrame:
    """One row per ``key``: the one with the greatest ``version``.

    Ties are broken by the whole row, so the result does not depend on input
    order. One aggregation with partial aggregation; no sort of the whole table.
    """
    others = [c for c in df.columns if c not in key]
    best = F.max_by(F.struct(*others), F.struct(F.col(version), *[F.col(c) for c in others if c != version]))
    return (df.groupBy(*key).agg(best.alias("_row"))
            .select(*key, *[F.col(f"_row.{c}").alias(c) for c in others])
            .select(*df.columns))
