"""Logistic regression in passes over all rows, with loss and accuracy measured after each pass.

In a pass every task starts from the same weights and takes small steps over its own
rows; the changes are then averaged.  Only one number per feature reaches the
driver, however many rows there are.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from quarry.operators import metrics as m

_ROWS_PER_TASK = 20_000
_ROWS_PER_STEP = 32


@dataclass
class LinearModel:
    """``weights`` of the word ids, the vector's values and the intercept, in this order.

    ``slopes`` adds up the squared slopes of each; steps shrink with it (Duchi et al., 2011).
    """

    weights: np.ndarray
    slopes: np.ndarray

    def save(self, spark, path: str) -> None:
        spark.createDataFrame(pa.table({"feature": np.arange(len(self.weights)), "weight": self.weights})).write.parquet(path)


def new_model(n_ids: int, width: int, share: float) -> LinearModel:
    """Knows nothing but the ``share`` of rows with label 1."""
    share = min(max(share, 1e-6), 1 - 1e-6)
    weights = np.zeros(n_ids + width + 1)
    weights[-1] = math.log(share / (1 - share))
    return LinearModel(weights, np.full(len(weights), 0.1))


def _features(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word ids of all rows, where each row's begin, and the vectors as a matrix."""
    ids, vector = batch.column("ids"), batch.column("vector")
    starts = np.append(0, np.cumsum(ids.value_lengths().to_numpy(zero_copy_only=False)))
    return ids.flatten().to_numpy(zero_copy_only=False), starts, vector.flatten().to_numpy(zero_copy_only=False).reshape(len(vector), -1)


def _probability(weights: np.ndarray, ids: np.ndarray, row: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    dense = len(weights) - vectors.shape[1] - 1
    score = np.bincount(row, weights[ids], len(vectors)) + vectors @ weights[dense:-1] + weights[-1]
    return 1 / (1 + np.exp(-np.clip(score, -30, 30)))


def score_rows(rows: DataFrame, model: LinearModel, keep: list[str]) -> DataFrame:
    """The columns ``keep`` and ``score``, the probability of label 1."""
    shared = rows.sparkSession.sparkContext.broadcast(model.weights)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, starts, vectors = _features(batch)
            row = np.repeat(np.arange(len(vectors)), np.diff(starts))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), pa.array(_probability(shared.value, ids, row, vectors))], names=[*keep, "score"])

    return rows.select(*keep, "ids", "vector").mapInArrow(run, rows.select(*keep).schema.add("score", "double"))


def one_pass(rows: DataFrame, model: LinearModel, key: str, epoch: int, rate: float) -> LinearModel:
    """The model after every row has been used once; the order depends on ``key`` and ``epoch`` alone."""
    shared = rows.sparkSession.sparkContext.broadcast(model)
    tasks = 1 + rows.count() // _ROWS_PER_TASK

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, slopes, n = shared.value.weights.copy(), shared.value.slopes.copy(), 0
        for batch in batches:
            ids, starts, vectors = _features(batch)
            label = batch.column("label").to_numpy(zero_copy_only=False)
            dense = len(weights) - vectors.shape[1] - 1
            for first in range(0, len(label), _ROWS_PER_STEP):
                stop = min(first + _ROWS_PER_STEP, len(label))
                own, part = ids[starts[first]:starts[stop]], vectors[first:stop]
                row = np.repeat(np.arange(stop - first), np.diff(starts[first:stop + 1]))
                miss = _probability(weights, own, row, part) - label[first:stop]
                words, place = np.unique(own, return_inverse=True)
                at = np.concatenate([words, np.arange(dense, len(weights))])
                slope = np.concatenate([np.bincount(place, miss[row], len(words)), miss @ part, [miss.sum()]]) / (stop - first)
                slopes[at] += slope * slope
                weights[at] -= rate * slope / np.sqrt(slopes[at])
            n += len(label)
        used = np.flatnonzero(slopes != shared.value.slopes)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array((weights - shared.value.weights)[used] * n), pa.array((slopes - shared.value.slopes)[used] * n),
                                          pa.array(np.full(len(used), n))], names=["feature", "weight", "slope", "n"])

    dealt = rows.select(key, "ids", "vector", "label").repartition(tasks, key).sortWithinPartitions(F.xxhash64(F.col(key), F.lit(epoch)), key)
    # A feature is averaged over the tasks that met it, so rare words learn as fast as common ones.
    found = (dealt.mapInArrow(run, "feature long, weight double, slope double, n long").groupBy("feature")
             .agg((F.sum("weight") / F.sum("n")).alias("weight"), (F.sum("slope") / F.sum("n")).alias("slope")).toArrow())
    after = LinearModel(model.weights.copy(), model.slopes.copy())
    at = found["feature"].to_numpy()
    after.weights[at] += found["weight"].to_numpy()
    after.slopes[at] += found["slope"].to_numpy()
    return after


def fit_by_epoch(rows: DataFrame, key: str, n_ids: int, width: int, folder: str, epochs: int = 3, rate: float = 0.05) -> DataFrame:
    """Trains on rows whose ``split`` is 'train' and measures those and the 'val' rows after each pass.

    ``rows`` has ``ids`` below ``n_ids``, a ``vector`` of ``width`` values and a 0/1 ``label``.  Each new
    lowest validation loss saves the model to ``folder/model/epoch-<n>``.  One row per
    epoch comes back, also stored in ``folder/history``.
    """
    spark = rows.sparkSession
    train = rows.where("split = 'train'")
    model = new_model(n_ids, width, float(train.agg(F.avg("label")).first()[0] or 0.0))
    history: list[dict] = []
    for epoch in range(1, epochs + 1):
        model = one_pass(train, model, key, epoch, rate)
        scored = score_rows(rows.where("split IN ('train', 'val')"), model, ["split", "label"])
        found = {r["split"]: r for r in m.log_loss(scored, by="split").join(m.accuracy(scored, by="split").drop("n"), "split").collect()}
        none = Row(log_loss=None, accuracy=None, n=0)
        one, two = (found.get(side, none) for side in ("train", "val"))
        losses = [h["val_loss"] for h in history if h["val_loss"] is not None]
        if two["log_loss"] is not None and two["log_loss"] < min(losses, default=math.inf):
            model.save(spark, f"{folder}/model/epoch-{epoch}")
            history = [h | {"best": False} for h in history]
            best = True
        else:
            best = False
        history.append({"epoch": epoch, "loss": one["log_loss"], "val_loss": two["log_loss"], "acc": one["accuracy"], "val_acc": two["accuracy"],
                        "n_train": one["n"], "n_val": two["n"], "best": best})
    schema = "epoch int, loss double, val_loss double, acc double, val_acc double, n_train long, n_val long, best boolean"
    spark.createDataFrame(history, schema).coalesce(1).write.parquet(f"{folder}/history")
    return spark.read.schema(schema).parquet(f"{folder}/history")
