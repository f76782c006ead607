"""Training history of the toxicity classifier and the queue of suspicious questions."""

import os

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from quarry.operators.epochs import fit_by_epoch
from quarry.plans import streams, text_models
from quarry.streaming import jobs
from tests.conftest import data_root
from tests.test_streams import _chunks


def test_training_history(spark):
    rows = [r.asDict() for r in text_models.toxicity_training_history(spark, f"{data_root()}/sf0.1").orderBy("epoch").collect()]
    questions = spark.read.parquet(f"{data_root()}/sf0.1/questions.parquet").dropDuplicates(["qid"])
    n = questions.count()
    n_val = int(np.ceil(0.34 * (n - np.ceil(0.2 * n))))
    assert [r["epoch"] for r in rows] == [1, 2, 3] and {(r["n_train"], r["n_val"]) for r in rows} == {(n - int(np.ceil(0.2 * n)) - n_val, n_val)}
    assert rows[2]["loss"] < rows[0]["loss"] and sum(r["best"] for r in rows) == 1
    best = min(rows, key=lambda r: r["val_loss"])
    share = questions.agg(F.avg("target")).first()[0]
    assert best["best"] and best["val_loss"] < -share * np.log(share) - (1 - share) * np.log(1 - share)


def test_passes_without_validation_rows_or_words(spark, tmp_path):
    rows = [(str(k), "train", float(k % 2), [1 + k % 2] if k > 3 else [], [0.0, float(k % 2)]) for k in range(200)]
    df = spark.createDataFrame(rows, "qid string, split string, label double, ids array<int>, vector array<double>")
    got = fit_by_epoch(df, "qid", 5, 2, f"{tmp_path}/run", epochs=4).orderBy("epoch").collect()
    assert got[3]["loss"] < got[0]["loss"] < np.log(2) and got[3]["acc"] == 1.0
    assert all(r["val_loss"] is None and r["n_val"] == 0 and not r["best"] for r in got)


def queue(spark, source, out, run, stop_at=None):
    """Runs the queue over files one at a time; it fails while scoring the batch ``stop_at``."""
    seen = []

    def score(questions):
        seen.append(1)
        if len(seen) == stop_at:
            raise RuntimeError("stopped")
        return text_models.score_questions(questions, run)

    return jobs.moderation_queue_stream(spark, source, "questions-*.parquet", out, score, max_files=1)


def test_queue_equals_batch_scores_also_after_a_stop(spark, sf001, tmp_path):
    run = text_models.saved_toxicity_model(spark, sf001)
    texts = {r["qid"]: r["question_text"] for r in spark.read.parquet(f"{sf001}/questions.parquet").collect()}
    want = {(r["qid"], texts[r["qid"]], r["score"]) for r in text_models.score_batch(spark, sf001).collect() if r["score"] > 0.3}
    source, out = _chunks(sf001, "questions", 3, "md5(qid)"), f"{tmp_path}/out"
    with pytest.raises(StreamingQueryException):
        queue(spark, source, out, run, stop_at=2)
    got = queue(spark, source, out, run)
    assert sorted(map(tuple, got.collect())) == sorted(want, key=lambda r: r[0]) and want
    # A stop after the last batch was queued but before it was marked as done runs that batch again.
    for name in ("2", ".2.crc"):
        os.remove(f"{out}/checkpoint/commits/{name}")
    assert sorted(map(tuple, queue(spark, source, out, run).collect())) == sorted(want, key=lambda r: r[0])
    assert {tuple(r) for r in streams.moderation_stream(spark, sf001).collect()} == want
