import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.operators import metrics as m
from quarry.plans import text_models as tm
from tests.conftest import data_root


def test_toxicity_job_and_batch_scoring(spark):
    data_dir = f"{data_root()}/sf0.1"
    test = tm.toxicity_job(spark, data_dir)
    g = test.withColumn("model_id", F.lit("t")).withColumnRenamed("target", "label")
    auc = m.roc_auc(g).first().auc
    f1 = m.f1_score(g).first().f1
    rows = g.collect()
    pos = sum(r.label for r in rows)
    all_ones_f1 = 2 * pos / (2 * pos + (len(rows) - pos))
    assert auc > 0.6 and f1 > all_ones_f1
    batch = {r.qid: r.score for r in tm.score_batch(spark, data_dir).collect()}
    again = {r.qid: r.score for r in tm.score_batch(spark, data_dir).collect()}
    assert batch == again
    for r in rows:
        assert batch[r.qid] == pytest.approx(r.score, abs=1e-9)


def test_word2vec_vocabulary(spark, sf001):
    vecs = tm.fit_word2vec(spark, sf001).collect()
    assert vecs and all(len(r.vector) == 20 for r in vecs)
    assert len({r.word for r in vecs}) == len(vecs)


def test_star_rating_beats_majority(spark):
    data_dir = f"{data_root()}/sf0.1"
    out = tm.star_rating_job(spark, data_dir)
    rows = out.collect()
    acc = np.mean([r.label == r.prediction for r in rows])
    train = tm._training_reviews(spark, data_dir).filter("split = 'train' AND review_text IS NOT NULL "
                                                          "AND review_stars IS NOT NULL").dropDuplicates(["review_id"])
    top = train.groupBy("label").count().orderBy(F.desc("count")).first()["count"] / train.count()
    assert acc > top


def test_ngram_pooling_matches_direct_loop():
    rng = np.random.default_rng(1)
    emb = rng.standard_normal((2, 10, 4)).astype(np.float32)
    flt = tm.ngram_filters(widths=(1, 3), n_filters=5, dim=4, seed=3)
    got = tm.pool_ngrams(emb, flt)
    want = []
    for b in range(2):
        feats = []
        for w in (1, 3):
            k, bias = flt[w]
            resp = [max(0.0, float(np.sum(emb[b, p:p + w] * k.transpose(2, 0, 1)[f]) + bias[f]))
                    for f in range(5) for p in range(10 - w + 1)]
            feats += [max(resp[f * (10 - w + 1):(f + 1) * (10 - w + 1)]) for f in range(5)]
        want.append(feats)
    assert np.allclose(got, np.array(want), atol=1e-5)


def test_ngram_features_job(spark, sf001):
    rows = tm.ngram_pool_features(spark, sf001).collect()
    qids = {r.qid for r in spark.read.parquet(f"{sf001}/questions.parquet").select("qid").distinct().collect()}
    assert {r.qid for r in rows} == qids and len(rows) == len(qids)
    assert all(len(r.features) == 4 * 128 and min(r.features) >= 0.0 for r in rows)


def test_word_vectors_separate_sentiment(spark):
    data_dir = f"{data_root()}/sf0.1"
    vecs = {r.word: np.asarray(r.vector) for r in tm.fit_word2vec(spark, data_dir).collect()}
    rows = tm._filtered(tm._training_reviews(spark, data_dir).filter("split = 'train' AND review_stars IS NOT NULL"))
    per_word = (rows.select("review_stars", F.explode(F.array_distinct("filtered")).alias("word"))
                .groupBy("word").agg(F.avg("review_stars").alias("s"), F.count(F.lit(1)).alias("n"))
                .filter("n >= 20").collect())
    scored = sorted((r.s, r.word) for r in per_word if r.word in vecs and r.word != "")
    low, high = [w for _, w in scored[:15]], [w for _, w in scored[-15:]]

    def cos(a, b):
        return float(vecs[a] @ vecs[b] / (np.linalg.norm(vecs[a]) * np.linalg.norm(vecs[b])))

    def mean(pairs):
        return np.mean([cos(a, b) for a, b in pairs])

    within = mean([(a, b) for g in (low, high) for i, a in enumerate(g) for b in g[i + 1:]])
    across = mean([(a, b) for a in low for b in high])
    assert within > across


def test_word_vectors_hold_up_with_more_training_tasks(spark):
    rows = tm._training_reviews(spark, f"{data_root()}/sf0.1").filter("review_text IS NOT NULL AND review_stars IS NOT NULL")
    data = tm._filtered(rows).select("filtered", "label", "split").cache()
    train, test = data.filter("split = 'train'"), data.filter("split = 'test'")
    assert tm.word2vec_tasks(train) == 4
    scored = tm.Pipeline(stages=[tm.word2vec(partitions=16), tm.rating_model()]).fit(train).transform(test)
    assert scored.agg(F.avg((F.col("label") == F.col("prediction")).cast("double"))).first()[0] > 0.8
