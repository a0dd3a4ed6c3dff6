"""Stream operators on small made-up arrivals, checked against a brute force over all rows."""

import datetime as dt

from pyspark.sql import functions as F

from surveyforge import schemas
from surveyforge.streaming import score_streams as sco
from surveyforge.operators import metrics


def answer_rows(spec):
    """Made-up answer rows: (phase, row_pos, user_id, loaded hour)."""
    base = dt.datetime(2026, 3, 2)
    return [(rp, ph, "phase1/wave_01.xlsx", uid, 1, "Yes", "ok", "", "ENTP",
             base + dt.timedelta(hours=h), base + dt.timedelta(hours=h)) for ph, rp, uid, h in spec]


def land(spark, rows, folder):
    spark.createDataFrame(rows, schemas.ANSWERS).coalesce(1).write.parquet(folder)


def test_epoch_metric_stream_equals_the_batch_metrics(spark, tmp_path):
    # Made-up scores spread over three arriving files, with ties, a one-class batch and a NaN logit.
    rows = []
    for i in range(90):
        label = int(i % 3 != 0) if i < 80 else 1
        z1 = float("nan") if i == 7 else float((i * 7) % 5)
        rows.append((i // 10, 1 + i % 2, "train" if i % 4 else "test", i, 0, label, [1.0, z1]))
    df = spark.createDataFrame(rows, schemas.SCORES)
    landing = tmp_path / "landing"
    for k in range(3):
        df.where(F.col("row_pos") % 3 == k).coalesce(1).write.parquet(str(landing / f"part-{k}"))
    stream = sco.read_score_stream(spark, str(landing / "part-*" / "*.parquet"))
    sco.start_epoch_metrics(stream, str(tmp_path / "out"), str(tmp_path / "ck")).awaitTermination()
    got = {(r.epoch, r.split): r for r in sco.read_epoch_metrics(spark, str(tmp_path / "out")).collect()}
    want = {(r.epoch, r.split): r for r in metrics.epoch_metrics(df).collect()}
    assert got.keys() == want.keys()
    for k, w in want.items():
        g = got[k]
        assert (g.n_batches, g.n_auc_batches) == (w.n_batches, w.n_auc_batches)
        for c in ("loss", "accuracy", "auc"):
            assert (g[c] is None and w[c] is None) or abs(g[c] - w[c]) < 1e-9
