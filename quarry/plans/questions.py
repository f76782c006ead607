"""Labelled questions and their model scores: ingest, splits and evaluation reports.

A "scored row" is one distinct (qid, model_id) prediction with a real score,
labelled with the target of its question; rows of questions that are not in
the question table drop out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators import metrics as m
from quarry.operators.splits import exact_split as _exact_split
from quarry.session import job_dir
from quarry.sources.tables import read_table


def distinct_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per qid (rows sharing a qid are copies of one question)."""
    return read_table(spark, data_dir, "questions").dropDuplicates(["qid"])


def scored_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (qid, model_id) predictions with a non-NaN score, labelled by question target.

    Predictions are hash-partitioned by qid once, which serves both their
    de-duplication and the join with the questions.
    """
    preds = (read_table(spark, data_dir, "predictions").filter(m.valid_score())
             .repartition("qid").dropDuplicates(["qid", "model_id"]))
    labels = distinct_questions(spark, data_dir).select("qid", F.col("target").alias("label"))
    return preds.join(labels, "qid")


def ingest_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load labelled questions into a typed table; rows with a target other than 0 or 1 go to quarantine.

    Text is kept byte for byte.  Copies of a question collapse to one row per
    qid, then valid and quarantined rows are written in one job partitioned
    by ``status`` (quarantined rows carry a ``reason``); returns the valid ones.
    """
    out = f"{job_dir(spark, 'questions')}/questions"
    good = F.coalesce(F.col("target").isin(0, 1), F.lit(False))
    (read_table(spark, data_dir, "questions").dropDuplicates(["qid"])
     .withColumn("reason", F.when(~good, F.lit("target not 0 or 1")))
     .withColumn("status", F.when(good, "valid").otherwise("quarantine"))
     .write.partitionBy("status").parquet(out))
    return spark.read.parquet(out).filter(F.col("status") == "valid").select("qid", "question_text", "target")


def exact_split(spark: SparkSession, data_dir: str, test: float = 0.2, val: float = 0.0,
                seed: int = 2018) -> DataFrame:
    """Seeded, unstratified split of distinct qids with exact sizes."""
    items = read_table(spark, data_dir, "questions").select("qid").distinct()
    return _exact_split(items, "qid", test, val, seed)


def question_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class counts and rounded percentage shares of the toxicity label over distinct qids."""
    return m.class_balance(distinct_questions(spark, data_dir).select("target"), "target")


def apply_threshold(spark: SparkSession, data_dir: str, cutoff: float = 0.5) -> DataFrame:
    """Each real score as a 0/1 prediction: 1 only when strictly above the cutoff."""
    preds = (read_table(spark, data_dir, "predictions").filter(m.valid_score())
             .dropDuplicates(["qid", "model_id"]))
    return preds.select("qid", "model_id", "score", m.predicted(F.col("score"), cutoff).alias("predicted"))


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receiver operating curve per model at every distinct score."""
    return m.roc_curve(scored_rows(spark, data_dir))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area under the ROC curve per model, ties counting half."""
    return m.roc_auc(scored_rows(spark, data_dir))


def f1_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positive-class F1 per model at cutoff 0.5."""
    return m.f1_score(scored_rows(spark, data_dir))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class precision, recall, F1 and support with summary rows, per model at cutoff 0.5."""
    return m.classification_report(scored_rows(spark, data_dir))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts, precision and recall per model at cutoffs 0.5 and 0.3."""
    return m.threshold_sweep(scored_rows(spark, data_dir))


def log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean clipped binary cross-entropy per model."""
    return m.log_loss(scored_rows(spark, data_dir))


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of correct 0/1 predictions per model at cutoff 0.5."""
    return m.accuracy(scored_rows(spark, data_dir))


def worst_predictions(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Per model, the k scored questions whose score lies farthest from their label (ties by qid).

    A top-k report: each model's list is a bounded window rank over the
    scored rows, which Spark computes per model with a top-k filter.
    """
    scored = scored_rows(spark, data_dir).withColumn("error", F.abs(F.col("score") - F.col("label")))
    w = Window.partitionBy("model_id").orderBy(F.col("error").desc(), F.col("qid"))
    return (scored.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("model_id", F.col("rank").cast("int"), "qid", "label", "score", "error"))


# --- the same results in SQL -------------------------------------------------------

# DuckDB can mis-evaluate isnan() in a WHERE clause over Parquet scans, so real
# scores are tested through their text form.
_REAL_SCORE = "CAST(score AS VARCHAR) NOT IN ('nan', '-nan')"

SCORED_SQL = f"""
SELECT p.qid, p.model_id, p.score, q.target AS label
FROM (SELECT DISTINCT qid, model_id, score FROM predictions WHERE {_REAL_SCORE}) p
JOIN (SELECT DISTINCT qid, target FROM questions) q USING (qid)
"""

INGEST_QUESTIONS_SQL = "SELECT DISTINCT qid, question_text, target FROM questions WHERE target IN (0, 1)"

EXACT_SPLIT_SQL = """
WITH items AS (SELECT DISTINCT qid FROM questions),
r AS (SELECT qid, row_number() OVER (ORDER BY ('0x' || substr(md5('2018:' || qid), 1, 8))::BIGINT, qid) - 1 AS rk,
             count(*) OVER () AS n FROM items)
SELECT qid, CASE WHEN rk < ceil(0.2::DOUBLE * n) THEN 'test'
                 WHEN rk < ceil(0.2::DOUBLE * n) + ceil(0.0::DOUBLE * (n - ceil(0.2::DOUBLE * n))) THEN 'val'
                 ELSE 'train' END AS split
FROM r
"""

QUESTION_CLASS_BALANCE_SQL = """
WITH c AS (SELECT target, count(*) AS count FROM (SELECT DISTINCT qid, target FROM questions) GROUP BY target)
SELECT target, count, sum(count) OVER () AS total,
       ((200 * count + sum(count) OVER ()) // (2 * sum(count) OVER ()))::DOUBLE AS pct
FROM c
"""

APPLY_THRESHOLD_SQL = f"""
SELECT DISTINCT qid, model_id, score, CASE WHEN score > 0.5 THEN 1 ELSE 0 END AS predicted
FROM predictions WHERE {_REAL_SCORE}
"""

ROC_CURVE_SQL = f"""
WITH s AS ({SCORED_SQL}),
st AS (SELECT model_id, score, count(*) FILTER (WHERE label = 1) AS pos,
              count(*) FILTER (WHERE label = 0) AS neg FROM s GROUP BY model_id, score),
tot AS (SELECT model_id, sum(pos) AS P, sum(neg) AS N FROM st GROUP BY model_id),
c AS (SELECT model_id, score,
             sum(pos) OVER (PARTITION BY model_id ORDER BY score DESC) AS tp,
             sum(neg) OVER (PARTITION BY model_id ORDER BY score DESC) AS fp FROM st)
SELECT c.model_id, c.score AS threshold, c.tp::BIGINT AS tp, c.fp::BIGINT AS fp,
       CASE WHEN P > 0 THEN c.tp / P END AS tpr, CASE WHEN N > 0 THEN c.fp / N END AS fpr
FROM c JOIN tot USING (model_id)
UNION ALL
SELECT model_id, NULL, 0, 0, 0.0, 0.0 FROM tot
"""

ROC_AUC_SQL = f"""
WITH s AS ({SCORED_SQL}),
pos AS (SELECT model_id, score FROM s WHERE label = 1),
neg AS (SELECT model_id, score FROM s WHERE label = 0),
pairs AS (SELECT p.model_id, sum(CASE WHEN p.score > n.score THEN 1.0 WHEN p.score = n.score THEN 0.5 ELSE 0 END) AS w
          FROM pos p JOIN neg n USING (model_id) GROUP BY p.model_id),
cnt AS (SELECT model_id, count(*) FILTER (WHERE label = 1) AS n_pos,
               count(*) FILTER (WHERE label = 0) AS n_neg FROM s GROUP BY model_id)
SELECT model_id, CASE WHEN n_pos > 0 AND n_neg > 0 THEN w / (n_pos * n_neg) END AS auc, n_pos, n_neg
FROM cnt LEFT JOIN pairs USING (model_id)
"""

_CONFUSION = f"""
SELECT model_id,
  count(*) FILTER (WHERE score > {{c}} AND label = 1) AS tp,
  count(*) FILTER (WHERE score > {{c}} AND label <> 1) AS fp,
  count(*) FILTER (WHERE score <= {{c}} AND label <> 1) AS tn,
  count(*) FILTER (WHERE score <= {{c}} AND label = 1) AS fn
FROM ({SCORED_SQL}) GROUP BY model_id
"""

F1_SCORE_SQL = f"""
SELECT model_id, tp, fp, fn, CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2.0 * tp / (2 * tp + fp + fn) END AS f1
FROM ({_CONFUSION.format(c=0.5)})
"""

THRESHOLD_SWEEP_SQL = " UNION ALL ".join(f"""
SELECT model_id, {c}::DOUBLE AS cutoff, tp, fp, tn, fn,
  CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
  CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall
FROM ({_CONFUSION.format(c=c)})""" for c in (0.5, 0.3))

CLASSIFICATION_REPORT_SQL = f"""
WITH c AS ({_CONFUSION.format(c=0.5)}),
k AS (SELECT model_id, tp + fp + tn + fn AS n,
  CASE WHEN tn + fn = 0 THEN 0.0 ELSE tn / (tn + fn) END AS p0, CASE WHEN tn + fp = 0 THEN 0.0 ELSE tn / (tn + fp) END AS r0,
  CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS p1, CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS r1,
  tn + fp AS s0, tp + fn AS s1, tp + tn AS correct FROM c),
f AS (SELECT *, CASE WHEN p0 + r0 = 0 THEN 0.0 ELSE 2 * p0 * r0 / (p0 + r0) END AS f0,
                CASE WHEN p1 + r1 = 0 THEN 0.0 ELSE 2 * p1 * r1 / (p1 + r1) END AS f1 FROM k)
SELECT model_id, '0' AS row_label, p0 AS precision, r0 AS recall, f0 AS f1, s0 AS support FROM f
UNION ALL SELECT model_id, '1', p1, r1, f1, s1 FROM f
UNION ALL SELECT model_id, 'accuracy', NULL, NULL, CASE WHEN n = 0 THEN 0.0 ELSE correct / n END, n FROM f
UNION ALL SELECT model_id, 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n FROM f
UNION ALL SELECT model_id, 'weighted avg', (p1 * s1 + p0 * s0) / n, (r1 * s1 + r0 * s0) / n, (f1 * s1 + f0 * s0) / n, n FROM f
"""

LOG_LOSS_SQL = f"""
SELECT model_id, avg(-(label * ln(least(greatest(score, 1e-7), 1 - 1e-7))
                     + (1 - label) * ln(1 - least(greatest(score, 1e-7), 1 - 1e-7)))) AS log_loss,
       count(*) AS n
FROM ({SCORED_SQL}) GROUP BY model_id
"""

ACCURACY_SQL = f"""
SELECT model_id, avg(CASE WHEN (CASE WHEN score > 0.5 THEN 1 ELSE 0 END) = label THEN 1.0 ELSE 0.0 END) AS accuracy,
       count(*) AS n
FROM ({SCORED_SQL}) GROUP BY model_id
"""

WORST_PREDICTIONS_SQL = f"""
SELECT model_id, rank::INTEGER AS rank, qid, label, score, error FROM (
  SELECT model_id, qid, label, score, abs(score - label) AS error,
         row_number() OVER (PARTITION BY model_id ORDER BY abs(score - label) DESC, qid) AS rank
  FROM ({SCORED_SQL}))
WHERE rank <= 20
"""

