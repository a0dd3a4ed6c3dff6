"""Approximate counts against exact ones, and the load merge's repeat and order behaviour."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from surveyforge.operators import quality
from surveyforge.plans import audit_jobs
from surveyforge.sources import tables


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_daily_respondents_close_to_exact(spark, data_root, scale):
    data_dir = os.path.join(data_root, scale)
    answers = tables.read_answers(spark, data_dir).where(F.col("user_id").isNotNull())
    exact = {(r["phase"], r["day"]): (r["n"], r["u"]) for r in answers.groupBy(
        "phase", quality.utc_day(F.col("submitted_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("user_id").alias("u")).collect()}
    got = {(r["phase"], r["day"]): r for r in audit_jobs.approx_daily_respondents(spark, data_dir).collect()}
    assert got.keys() == exact.keys()
    close = 0
    for key, (n, u) in exact.items():
        assert got[key]["n_rows"] == n
        close += abs(got[key]["n_respondents_est"] - u) <= 0.05 * u
    assert close >= 0.95 * len(exact)


def test_utc_day_ignores_session_time_zone(spark):
    df = spark.createDataFrame([("2026-03-02 23:30:00",)], "s string").select(
        F.to_timestamp("s").alias("ts"))
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Seoul")
        day = df.select(quality.utc_day(F.col("ts")).cast("string")).collect()[0][0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert day == "2026-03-02"


def test_merge_is_repeatable_and_order_free(spark, data_root):
    answers = tables.read_answers(spark, os.path.join(data_root, "odd"))
    target = tempfile.mkdtemp(prefix="merge-", dir=tempfile.gettempdir())
    first = audit_jobs.merge_loads(answers.where(F.col("phase") == 2), os.path.join(target, "t"))
    second = audit_jobs.merge_loads(answers.where(F.col("phase") == 1), os.path.join(target, "t"))
    once = audit_jobs.merge_loads(answers, os.path.join(target, "u"))
    assert first.count() == answers.where(F.col("phase") == 2).select("row_pos").distinct().count()
    assert second.exceptAll(once).count() == 0 and once.exceptAll(second).count() == 0
    again = audit_jobs.merge_loads(answers, os.path.join(target, "u"))
    versions = spark.read.parquet(os.path.join(target, "u")).select("version").distinct().count()
    assert versions == 1 and again.exceptAll(once).count() == 0


def test_newer_load_replaces_older(spark):
    schema = "row_pos bigint, phase int, answer string, loaded_at timestamp"
    old = spark.createDataFrame([(1, 1, "old", None)], schema).withColumn(
        "loaded_at", F.to_timestamp(F.lit("2026-03-02 00:00:00")))
    new = old.withColumn("answer", F.lit("new")).withColumn(
        "loaded_at", F.to_timestamp(F.lit("2026-03-05 00:00:00")))
    target = os.path.join(tempfile.mkdtemp(prefix="merge-", dir=tempfile.gettempdir()), "t")
    audit_jobs.merge_loads(new, target)
    got = audit_jobs.merge_loads(old, target).collect()
    assert [r["answer"] for r in got] == ["new"]


def test_respondent_completeness_counts_sheet_questions_and_odd_rows(spark):
    from surveyforge.operators import quality

    rows = [
        (1, 7, 1, "a"), (1, 7, 1, "a"), (1, 7, 2, None), (1, 7, 0, "x"), (1, 7, 4, "y"), (1, 7, None, "z"),
        (1, None, 1, "no id"), (2, 7, 3, "other phase"),
    ] + [(1, 9, q % 3 + 1, "hot") for q in range(300)]
    df = spark.createDataFrame(rows, "phase int, user_id bigint, q_number bigint, answer string")
    got = {(r.phase, r.user_id): tuple(r)[2:] for r in quality.respondent_completeness(df, 3).collect()}
    # n_rows, n_questions, n_unanswered, n_out_of_range, n_missing_answer
    assert got == {
        (1, 7): (6, 1, 2, 3, 1),
        (2, 7): (1, 1, 2, 0, 0),
        (1, 9): (300, 3, 0, 0, 0),
    }


def test_codes_and_questions_are_trimmed_of_any_white_space(spark):
    codes = spark.createDataFrame([("INTJ",), ("INTJ\n",), ("\tINTJ",), ("\u3000intj-A",), ("INT",), (None,)], "mbti string")
    assert [r[0] for r in codes.select(quality.code_status(F.col("mbti"))).collect()] == [
        "valid", "fixable", "fixable", "fixable", "invalid", "invalid"]
    sheet = spark.createDataFrame([(0, "a?"), (1, "\u3000a?"), (2, "a? \n")], "row_pos bigint, question string")
    assert [r.padded for r in quality.question_sheet_audit(sheet).orderBy("row_pos").collect()] == [False, True, True]


def test_auc_of_billions_of_pairs_does_not_overflow(spark):
    from surveyforge.operators import metrics

    n = 4_000_000_000
    counts = spark.createDataFrame([(1, n, 0, n), (1, 0, n, 0)], "epoch int, _pos bigint, _neg bigint, _neg_below bigint")
    assert metrics.auc_from_counts(counts, ["epoch"]).first().auc == 1.0


def test_one_respondents_codes_are_repaired_in_several_tasks(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    answers = session.range(400).selectExpr("1 as phase", "id as row_pos", "7L as user_id", "if(id % 4 = 0, null, 'INTJ') as mbti")
    rows = quality.repair_codes(answers).withColumn("task", F.spark_partition_id()).collect()
    assert len(rows) == 400 and {r.code for r in rows} == {"INTJ"}
    assert {(r.mbti, r.action) for r in rows} == {(None, "filled"), ("INTJ", "kept")}
    assert len({r.task for r in rows}) > 1
