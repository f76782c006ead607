"""Severity of toxic language by cumulative-link ordinal regression.

One set of word weights gives every text a position on a line; ordered
thresholds cut the line into severity grades.  The chance of at least grade k is
the logistic of the position minus threshold k, and the expected severity is the
sum of those chances.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.features import FEATURE_BITS, Adam, Sample, collect_features, draw, linear_scores, word_beginnings
from quarry.llm.language import in_fold
from quarry.llm.quality import sigmoid
from quarry.sources.tables import table_path


def telling(sample: Sample, least: float = 3.0) -> Sample:
    """Keeps the features whose share of rows differs clearly between grade 0 and the rest.

    ``least`` is the difference in standard errors.
    """
    toxic = sample.labels > 0
    with_it = np.bincount(sample.feature, toxic[sample.row], 1 << FEATURE_BITS)
    without = np.bincount(sample.feature, ~toxic[sample.row], 1 << FEATURE_BITS)
    n, m = max(toxic.sum(), 1), max((~toxic).sum(), 1)
    share = (with_it + without) / (n + m)
    error = np.sqrt(share * (1 - share) * (1 / n + 1 / m)) + 1e-9
    keep = (np.abs(with_it / n - without / m) / error >= least)[sample.feature]
    return Sample(sample.labels, sample.row[keep], sample.feature[keep], sample.value[keep])


@dataclass
class SeverityModel:
    weights: np.ndarray
    thresholds: np.ndarray  # rising; one fewer than grades


def fit_ordinal(sample: Sample, grades: int, steps: int = 300, rate: float = 0.05, shrink: float = 1e-4) -> SeverityModel:
    """Weights and thresholds of greatest likelihood, with a penalty on the squared weights.

    ``sample.labels`` are grades from 0.  Without rows, no text is severe.
    """
    labels = sample.labels
    weights, gaps = np.zeros(1 << FEATURE_BITS), np.zeros(grades - 1)
    if not len(labels):
        return SeverityModel(weights, np.arange(grades - 1) + 10.0)
    shares = np.array([(labels >= k).mean() for k in range(1, grades)])
    first = np.log((1 - shares + 1e-3) / (shares + 1e-3))
    gaps[0], gaps[1:] = first[0], np.log(np.maximum(np.diff(first), 0.1))
    adam = Adam(len(weights) + len(gaps), rate)
    for _ in range(steps):
        thresholds = np.cumsum(np.append(gaps[:1], np.exp(gaps[1:])))
        position = sample.scores(weights)
        # P(grade) is a difference of two logistics; its slope is simple for each side.
        above = sigmoid(position[:, None] - np.append(np.append(-np.inf, thresholds), np.inf)[None, :])
        upper, lower = above[np.arange(len(labels)), labels], above[np.arange(len(labels)), labels + 1]
        rise, fall = upper * (1 - upper), lower * (1 - lower)
        chance = np.maximum(upper - lower, 1e-9)
        slope = -(rise - fall) / chance / len(labels)
        pull = np.zeros(grades + 1)
        np.add.at(pull, labels, rise / chance / len(labels))
        np.add.at(pull, labels + 1, -fall / chance / len(labels))
        pull = pull[1:-1][::-1].cumsum()[::-1]  # a gap moves every later threshold
        pull[1:] *= np.exp(gaps[1:])
        step = adam.step(np.concatenate([sample.pull(slope) + shrink * weights, pull]))
        weights -= step[:-len(gaps)]
        gaps -= step[-len(gaps):]
    return SeverityModel(weights, np.cumsum(np.append(gaps[:1], np.exp(gaps[1:]))))


def grade_by_extent(sample: Sample, grades: int = 3) -> Sample:
    """Turns labels that say only whether a text is toxic into grades by how much of it is.

    A first fit finds the words that mark toxic texts; the toxic texts are then
    parted evenly by how many of those words they hold for their length.
    """
    marking = np.maximum(fit_ordinal(sample, 2).weights, 0)
    extent = sample.scores(marking) / np.maximum(np.bincount(sample.row, sample.value, len(sample.labels)), 1)
    toxic = sample.labels > 0
    if not toxic.any():
        return sample
    edges = np.quantile(extent[toxic], np.arange(1, grades - 1) / (grades - 1))
    return Sample(np.where(toxic, 1 + np.searchsorted(edges, extent), 0), sample.row, sample.feature, sample.value)


def fit_severity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 label_col: str = "toxic", grades: int | None = None, rows: int = 6000) -> SeverityModel:
    """A model from about ``rows`` labelled texts, chosen by a hash of their id.

    Labels are grades from 0 to ``grades - 1``; without ``grades`` they say only
    whether a text is toxic, and three grades are made by extent.
    """
    marks = labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("label")).where("id IS NOT NULL AND label IS NOT NULL")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    sample = collect_features(texts.join(draw(marks, "id", rows, "severity"), "id"), word_beginnings)
    sample = telling(sample)
    return fit_ordinal(sample, grades) if grades else fit_ordinal(grade_by_extent(sample), 3)


def score_severity(docs: DataFrame, model: SeverityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per input row: its id, ``severity`` (expected grade), ``grade`` (likeliest by thresholds) and ``toxic``.

    ``toxic`` holds where a grade above 0 is likelier than not.  A null text
    counts as empty.  Repeated rows and null ids stay as they are; other columns
    are left out.
    """
    linear = linear_scores(docs, model.weights, word_beginnings, id_col, text_col)
    chances = [1 / (1 + F.exp(F.lit(float(t)) - F.col("linear"))) for t in model.thresholds]
    return linear.select(id_col, sum(chances).alias("severity"), sum((c >= 0.5).cast("int") for c in chances).alias("grade"),
                         (chances[0] >= 0.5).alias("toxic"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxic severity of every document, learned from the labels of two thirds of the documents."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    held_out = in_fold("doc_id", 3, 1)
    model = fit_severity(docs.where(~held_out), labels.where(~held_out))
    return score_severity(docs, model).select("doc_id", held_out.alias("held_out"), "severity", "grade", "toxic")
