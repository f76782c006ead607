"""Text quality by positive-unlabelled learning.

Trusted good texts are the only labelled class; everything else is a mixture of
good and bad.  With the share of good texts (the class prior) known, the risk of
calling a bad text good can be estimated from the mixture minus the good part.
That estimate is kept from going below zero (Kiryo et al., 2017), so the model
can't profit from overfitting the trusted texts.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.features import FEATURE_BITS, Adam, Sample, byte_trigrams, collect_features, draw, linear_scores
from quarry.llm.language import in_fold
from quarry.sources.tables import table_path


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


def fit_positive_unlabelled(sample: Sample, prior: float, steps: int = 250, rate: float = 0.05,
                            shrink: float = 1e-5) -> tuple[np.ndarray, float]:
    """Weights and offset of least non-negative risk; label 1 marks trusted positives, 0 unlabelled rows.

    Without positives or unlabelled rows every text scores the prior.
    """
    good, mixed = sample.labels == 1, sample.labels == 0
    weights = np.zeros(1 << FEATURE_BITS)
    offset = float(np.log(prior / (1 - prior))) if 0 < prior < 1 else 0.0
    if not good.any() or not mixed.any():
        return weights, offset
    adam = Adam(len(weights) + 1, rate)
    for _ in range(steps):
        linear = sample.scores(weights) + offset
        chance, loss = sigmoid(linear), np.logaddexp(0, linear)
        slope = np.zeros(len(linear))
        bad_risk = loss[mixed].mean() - prior * loss[good].mean()
        if bad_risk >= 0:
            slope[good] = -prior / good.sum()
            slope[mixed] = chance[mixed] / mixed.sum()
        else:  # step back from the overfit part
            slope[good] = prior * chance[good] / good.sum()
            slope[mixed] = -chance[mixed] / mixed.sum()
        step = adam.step(np.append(sample.pull(slope) + shrink * weights, slope.sum()))
        weights -= step[:-1]
        offset -= step[-1]
    return weights, offset


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                label_col: str = "quality", rows: int = 4000) -> tuple[np.ndarray, float]:
    """A model from about ``rows`` trusted texts and ``rows`` unlabelled ones, chosen by a hash of their id.

    The class prior is the share of label 1 among all labelled rows.
    """
    marks = labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("mark")).where("mark IS NOT NULL")
    prior = marks.agg(F.avg("mark")).first()[0]
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("id IS NOT NULL")
    trusted = texts.join(draw(marks.where("mark = 1"), "id", rows, "trusted").select("id").distinct(), "id", "left_semi")
    sample = (trusted.select(F.lit(1).alias("label"), "text")
              .unionByName(draw(texts, "id", rows, "mixed").select(F.lit(0).alias("label"), "text")))
    return fit_positive_unlabelled(collect_features(sample, byte_trigrams), prior if prior is not None else 0.5)


def score_quality(docs: DataFrame, model: tuple[np.ndarray, float], id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """Per input row: its id, ``score`` (chance that the text is good) and ``predicted`` (1 from one half up).

    A null text counts as empty.  Repeated rows and null ids stay as they are;
    other columns are left out.
    """
    weights, offset = model
    linear = linear_scores(docs, weights, byte_trigrams, id_col, text_col)
    score = 1 / (1 + F.exp(-(F.col("linear") + F.lit(offset))))
    return linear.select(id_col, score.alias("score"), (score >= 0.5).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from the labels of two thirds of the documents."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    held_out = in_fold("doc_id", 3, 1)
    model = fit_quality(docs.where(~held_out), labels.where(~held_out))
    return score_quality(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")
