"""Metrics on small made-up score tables, checked against brute-force pair counts."""

import itertools
import math
import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from surveyforge.operators import metrics
from surveyforge.plans import metric_jobs
from surveyforge.sources import tables
from surveyforge import schemas


def brute_auc(rows):
    pos = [s for s, y in rows if y == 1]
    neg = [s for s, y in rows if y == 0]
    if not pos or not neg:
        return None
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p, n in itertools.product(pos, neg))
    return wins / (len(pos) * len(neg))


def score_rows(spark, rows):
    data = [(i // 4, 1, "test", i, 0, y, [0.0, s]) for i, (s, y) in enumerate(rows)]
    return spark.createDataFrame(data, schemas.SCORES)


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.sampled_from([-1.0, 0.0, 0.5, 0.5, 2.0, 3.25]), st.integers(0, 1)),
                min_size=1, max_size=30))
def test_exact_auc_equals_pair_count(spark, rows):
    df = score_rows(spark, rows)
    got = metrics.roc_auc(df, ["epoch", "split"]).collect()[0]["auc"]
    want = brute_auc(rows)
    if want is None:
        assert got is None
    else:
        assert math.isclose(got, want, abs_tol=1e-12)


def test_auc_of_one_class_batch_is_null(spark):
    df = score_rows(spark, [(0.1, 1), (0.2, 1), (0.3, 1), (0.4, 1), (0.5, 0), (0.6, 1)])
    got = {r["batch_id"]: r["auc"] for r in metrics.batch_metrics(df).collect()}
    assert got[0] is None
    assert got[1] == 1.0


def test_nan_rows_are_left_out(spark):
    data = [(0, 1, "test", 0, 0, 1, [0.0, float("nan")]), (0, 1, "test", 1, 0, 1, [0.0, 1.0]),
            (0, 1, "test", 2, 0, 0, [0.0, -1.0])]
    df = spark.createDataFrame(data, schemas.SCORES)
    row = metrics.accuracy_and_loss(df, ["epoch", "split"]).collect()[0]
    assert row["n_rows"] == 2 and row["accuracy"] == 1.0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_auc_close_to_exact(spark, data_root, scale):
    data_dir = os.path.join(data_root, scale)
    exact = {(r["epoch"], r["split"]): r for r in metric_jobs.roc_auc(spark, data_dir).collect()}
    approx = {(r["epoch"], r["split"]): r for r in metric_jobs.roc_auc_approx(spark, data_dir).collect()}
    assert exact.keys() == approx.keys()
    for key, e in exact.items():
        a = approx[key]
        assert (a["n_pos"], a["n_neg"]) == (e["n_pos"], e["n_neg"])
        assert (a["auc"] is None) == (e["auc"] is None)
        if e["auc"] is not None:
            assert abs(a["auc"] - e["auc"]) <= 0.01


def test_question_metrics_count_the_rows_of_answered_questions(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    answers = tables.read_answers(spark, data_dir).where("q_number is not null").select("row_pos").distinct()
    want = metrics.usable(tables.read_scores(spark, data_dir)).join(answers, "row_pos").count()
    rows = metric_jobs.question_metrics(spark, data_dir).collect()
    assert want and sum(r["n_rows"] for r in rows) == want
    assert all(r["auc"] is None or 0 <= r["auc"] <= 1 for r in rows)


def test_approx_auc_on_skewed_scores(spark):
    # Made-up scores: most negatives share one value and positives are rare.
    rows = [(0.0, 0)] * 300 + [(x / 10, 0) for x in range(50)] + [(x / 7, 1) for x in range(12)]
    df = score_rows(spark, rows)
    got = metrics.approx_auc(df, ["epoch", "split"], metrics.score_column("logit")).collect()[0]["auc"]
    assert abs(got - brute_auc(rows)) <= 0.01


def test_best_epoch_ties_go_to_earliest(spark):
    hist = spark.createDataFrame(
        [(1, "test", 0.5, 0.8, 0.7), (2, "test", 0.4, 0.8, 0.9), (3, "test", 0.3, 0.9, 0.9),
         (4, "train", 0.1, 0.99, 0.99), (5, "test", 0.2, 0.9, None)],
        "epoch int, split string, loss double, accuracy double, auc double")
    assert [tuple(r) for r in metrics.best_epoch(hist).collect()] == [(2, 0.4, 0.8, 0.9)]
