"""Preparation operators on small hand-built tables, partition independence and plan shape."""

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from surveyforge import schemas
from surveyforge.operators import labels, metrics, ordinal, prepare
from surveyforge.plans import prepare_jobs


def answers(spark, rows):
    """Made-up answer rows: (phase, row_pos, user_id, q_number, short_answer, answer, paraphrase, mbti)."""
    full = [(rp, ph, "phase1/wave_01.xlsx", uid, q, sa, a, pa, code, None, None)
            for ph, rp, uid, q, sa, a, pa, code in rows]
    return spark.createDataFrame(full, schemas.ANSWERS)


def ids_rows(spark, ids):
    return answers(spark, [(1, i, uid, 1, "Yes", "a", "b", "ENFP") for i, uid in enumerate(ids)])


@pytest.mark.parametrize("ids,copies", [
    ([1, 1, 2, 2], [3, 3, 4, 4]),
    ([0, 1, 2], [2, 3, 4]),
    ([3, 1, 2], [5, 3, 4]),
    ([1, None], [None, None]),
])
def test_last_row_offset(spark, ids, copies):
    got = prepare.offset_ids(ids_rows(spark, ids)).orderBy("row_pos").collect()
    assert [r.new_user_id for r in got] == copies


def test_safe_offset_never_collides(spark):
    got = prepare.offset_ids(ids_rows(spark, [0, 1, 2]), mode="safe").collect()
    assert sorted(r.new_user_id for r in got) == [3, 4, 5]


def test_augmentation_doubles_rows_and_swaps_the_answer(spark):
    df = answers(spark, [(1, 0, 5, 1, "Yes", "orig", "para", "ENFP"), (1, 1, 5, 1, "No", "o2", None, "ENFP")])
    got = {(r.variant, r.row_pos): (r.user_id, r.answer) for r in prepare.augment_with_paraphrases(df).collect()}
    assert got == {(0, 0): (5, "orig"), (0, 1): (5, "o2"), (1, 0): (10, "para"), (1, 1): (10, None)}


@pytest.mark.parametrize("question,short,descriptive", [
    ("Tea? Say why.", "Tea?", " Say why."),
    ("A? B? C", "A?", " B"),
    ("Only?", "Only?", ""),
    ("None", "None?", None),
])
def test_question_parts(spark, question, short, descriptive):
    q = spark.createDataFrame([(0, question, "s")], schemas.QUESTIONS)
    r = prepare.split_question(q).collect()[0]
    assert (r.q_number, r.short_question, r.descriptive_question) == (1, short, descriptive)


def test_compose_text_and_unmatched_questions(spark):
    q = spark.createDataFrame([(0, "Tea? Say why.", "s")], schemas.QUESTIONS)
    df = answers(spark, [(1, 0, 1, 1, "Yes", "warmth", "", "ENFP"), (1, 1, 1, 0, "Yes", "x", "", "ENFP"),
                         (1, 2, 1, 5, "Yes", "x", "", "ENFP"), (1, 3, 1, 1, None, "x", "", "ENFP")])
    got = {r.row_pos: r.text for r in prepare.compose_text(prepare.attach_question(df, q)).collect()}
    assert got == {0: "Tea? Yes, warmth", 1: None, 2: None, 3: None}
    with pytest.raises(Exception, match="no question for q_number"):
        prepare.attach_question(df, q, on_error="raise").collect()


@pytest.mark.parametrize("phase,n,n_train,n_test", [(1, 39, 39, 0), (1, 40, 40, 0), (1, 41, 40, 1), (2, 60, 60, 0)])
def test_first_forty_rows_train(spark, phase, n, n_train, n_test):
    df = answers(spark, [(phase, i, 9, i % 60 + 1, "Yes", "a", "b", "ENFP") for i in range(n)])
    one = prepare.split_per_group(df.where("phase = 1"))
    split = prepare.append_train_only(one, df.where("phase = 2")).groupBy("split").count().collect()
    assert {r.split: r["count"] for r in split} == {k: v for k, v in (("train", n_train), ("test", n_test)) if v}


def test_split_is_by_position_not_question(spark):
    df = answers(spark, [(1, i, 9, 48 - i, "Yes", "a", "b", "ENFP") for i in range(48)])
    test_q = sorted(r.q_number for r in prepare.split_per_group(df).where("split = 'test'").collect())
    assert test_q == list(range(1, 9))


def test_null_respondent_is_dropped(spark):
    df = answers(spark, [(1, 0, None, 1, "Yes", "a", "b", "ENFP"), (2, 1, None, 1, "Yes", "a", "b", "ENFP")])
    one = prepare.split_per_group(df.where("phase = 1"))
    assert prepare.append_train_only(one, df.where("phase = 2")).count() == 0


def test_first_seen_order(spark):
    df = answers(spark, [(1, i, uid, 1, "Yes", "a", "b", "ENFP") for i, uid in enumerate([7, 3, 7, 5, 3])])
    got = prepare.order_by_first_seen(df).orderBy("row_index").collect()
    assert [r.row_pos for r in got] == [0, 2, 1, 4, 3]
    assert [r.row_index for r in got] == [0, 1, 2, 3, 4]


@pytest.mark.parametrize("code,want", [
    ("ISTJ", (0, 0, 0, 0)), ("ENFP", (1, 1, 1, 1)), ("INTP", (0, 1, 0, 1)), ("istj", (1, 1, 1, 1)),
    ("ISTJ-A", (0, 0, 0, 0)), ("IS", (None,) * 4), (None, (None,) * 4),
])
def test_axis_labels(spark, code, want):
    df = spark.createDataFrame([(code,)], "mbti string")
    r = labels.encode_all_axes(df).collect()[0]
    assert (r.ie, r.sn, r.tf, r.jp) == want


def test_unknown_axis_raises(spark):
    with pytest.raises(ValueError):
        labels.encode_axis_label(spark.createDataFrame([("ISTJ",)], "mbti string"), "xy")


def golden_scores(spark):
    rows = [(0, 0, [2.0, 1.0]), (0, 1, [0.0, 1.0]), (0, 0, [4.0, 3.0]), (0, 1, [1.0, 2.0]),
            (1, 0, [0.0, 0.0]), (1, 1, [5.0, 4.0])]
    return spark.createDataFrame([(b, 1, "test", i, 0, y, z) for i, (b, y, z) in enumerate(rows)], schemas.SCORES)


def test_golden_metrics(spark):
    s = golden_scores(spark)
    batches = {r.batch_id: r for r in metrics.batch_metrics(s).collect()}
    assert batches[0].accuracy == 1.0 and batches[1].accuracy == 0.5
    assert math.isclose(batches[0].loss, 0.313262, abs_tol=1e-6)
    assert math.isclose(batches[1].loss, 1.003204, abs_tol=1e-6)
    assert (batches[0].auc, batches[1].auc) == (0.375, 1.0)
    mean = metrics.epoch_metrics(s).collect()[0]
    assert (mean.accuracy, mean.auc, mean.n_batches, mean.n_auc_batches) == (0.75, 0.6875, 2, 2)
    assert math.isclose(mean.loss, 0.658233, abs_tol=1e-6)
    pooled = metrics.epoch_metrics(s, average="pooled").collect()[0]
    assert math.isclose(pooled.accuracy, 5 / 6) and math.isclose(pooled.auc, 0.722222, abs_tol=1e-6)
    assert math.isclose(pooled.loss, 0.543243, abs_tol=1e-6)
    margin = metrics.exact_auc(s, ["epoch"], metrics.score_column("margin")).collect()[0]
    assert math.isclose(margin.auc, 0.777778, abs_tol=1e-6)


def test_large_logits_do_not_overflow(spark):
    s = spark.createDataFrame([(0, 1, "test", 0, 0, 1, [1000.0, -1000.0])], schemas.SCORES)
    assert metrics.accuracy_and_loss(s, ["epoch"]).collect()[0].loss == 2000.0


def test_ranks_in_a_skewed_group_equal_a_sort(spark):
    # One group holds most rows; positions must be 0..n-1 in key order whatever the blocks.
    df = spark.range(3000).select(F.when(F.col("id") % 10 == 0, F.col("id") % 3).otherwise(F.lit(9)).alias("g"),
                                  ((F.col("id") * 7919) % 3001).alias("k"))
    got = ordinal.rank_within_groups(df, ["g"], ["k"], [F.floor(F.col("k") / 190)], "pos").collect()
    by = {}
    for r in got:
        by.setdefault(r.g, []).append((r.pos, r.k))
    for rows in by.values():
        rows.sort()
        assert [p for p, _ in rows] == list(range(len(rows)))
        assert [k for _, k in rows] == sorted(k for _, k in rows)


def test_totals_and_running_sums_equal_a_plain_loop(spark):
    df = spark.range(2000).select((F.col("id") % 3).alias("g"), ((F.col("id") * 7919) % 2003).alias("k"), (F.col("id") % 7).alias("w"))
    want, total = {}, {}
    for r in sorted(df.collect(), key=lambda r: r.k):
        want[r.k] = total.get(r.g, 0)
        total[r.g] = want[r.k] + r.w
    blocks = ordinal.preceding_totals(df, ["g"], ["k"], [F.floor(F.col("k") / 150)], ["w"])
    assert {r.k: r.w for r in blocks.collect()} == want
    assert {r.k: r.s for r in ordinal.running_sums(df, ["g"], ["k"], {"w": "s"}).collect()} == want


def test_rows_are_numbered_across_many_blocks(spark, monkeypatch):
    # Small blocks, so that respondents and their rows lie in several of them.
    monkeypatch.setattr(prepare, "RANK_BLOCK", 8)
    monkeypatch.setattr(prepare, "GROUP_BLOCK", 16)
    df = spark.range(600).select((F.col("id") % 2).cast("int").alias("phase"), (F.col("id") * 7 % 31).alias("user_id"),
                                 F.col("id").alias("row_pos"))
    rows = df.collect()
    first = {}
    for r in sorted(rows, key=lambda r: r.row_pos):
        first.setdefault((r.phase, r.user_id), r.row_pos)
    for phase in (0, 1):
        want = sorted((first[phase, r.user_id], r.row_pos) for r in rows if r.phase == phase)
        got = prepare.order_by_first_seen(df.where(F.col("phase") == phase)).orderBy("row_index").collect()
        assert [(r.row_index, r.row_pos) for r in got] == [(i, pos) for i, (_, pos) in enumerate(want)]


def test_corpus_does_not_depend_on_partitioning(spark, data_root):
    data_dir = f"{data_root}/odd"
    from surveyforge.sources import tables

    a = tables.read_answers(spark, data_dir)
    q = tables.read_questions(spark, data_dir)
    one = prepare.prepare_corpus(a.repartition(1), q).collect()
    many = prepare.prepare_corpus(a.repartition(7, "answer"), q).collect()
    key = lambda r: (r.split, r.row_index)
    assert sorted(one, key=key) == sorted(many, key=key)


def test_preparation_plan_has_no_python_and_no_single_partition_window(spark, data_root):
    plan = prepare_jobs.build_corpus(spark, f"{data_root}/odd")._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "EvalPython" not in plan
    assert "SinglePartition" not in plan


@settings(max_examples=6, deadline=None)
@given(st.lists(st.tuples(st.sampled_from([1, 2]), st.one_of(st.none(), st.sampled_from([1, 1, 1, 2, 3]))),
                min_size=1, max_size=120),
       st.integers(1, 5))
def test_split_matches_a_brute_force(spark, rows, n_train):
    # Made-up rows with one hot respondent (id 1), null ids and two phases, in shuffled positions.
    spec = [(ph, (i * 37) % 1009, uid, 1, "Yes", "a", "p", "ENFP") for i, (ph, uid) in enumerate(rows)]
    df = answers(spark, spec)
    one = prepare.split_per_group(df.where("phase = 1"), n_train=n_train)
    got = {r.row_pos: r.split for r in prepare.append_train_only(one, df.where("phase = 2")).collect()}
    want = {}
    for uid in {u for ph, u in rows if u is not None}:
        pos = sorted(rp for ph, rp, u, *_ in spec if u == uid and ph == 1)
        want.update({p: "train" if k < n_train else "test" for k, p in enumerate(pos)})
    want.update({rp: "train" for ph, rp, u, *_ in spec if ph == 2 and u is not None})
    assert got == want
    augmented = prepare.augment_with_paraphrases(df)
    assert augmented.count() == 2 * len(rows)
    assert augmented.where("variant = 1").count() == len(rows)


def test_answers_are_sorted_once_and_texts_composed_last(spark):
    answers = spark.createDataFrame([(1, 1, 7, 1, "yes", "made up", "made up too", "INFP")],
                                    "row_pos long, phase int, user_id long, q_number long, short_answer string, "
                                    "answer string, paraphrased_answer string, mbti string")
    questions = spark.createDataFrame([(0, "Made up?")], "row_pos long, question string")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plans = [df._jdf.queryExecution().executedPlan().toString() for df in (
            prepare.split_per_group(answers), prepare.order_by_first_seen(answers), prepare.prepare_corpus(answers, questions))]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    for plan in plans:
        joined, ranked = plan.split("SortMergeJoin", 1)
        assert "row_number" not in joined and "Sort [" not in ranked.split("row_number")[0]
    assert " AS text" in plans[-1].split("SortMergeJoin")[0]
