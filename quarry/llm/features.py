"""Sparse features of whole texts, for classifiers that are fitted on a bounded sample and score everything."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.words import NOT_ALNUM, blocks, hash_words, mix, text_buffer

# Rows, features and values of a block of texts, sorted by row; the arrays are parallel.
Extractor = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]
FEATURE_BITS = 18


def _tally(row: np.ndarray, feature: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """How often each feature occurs in each row."""
    keys = np.sort((row.astype(np.uint32) << np.uint32(FEATURE_BITS)) | feature.astype(np.uint32))
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, int)
    keys, counts = keys[first], np.diff(np.append(first, len(keys)))
    return (keys >> np.uint32(FEATURE_BITS)).astype(np.int64), (keys & np.uint32((1 << FEATURE_BITS) - 1)).astype(np.int64), counts


def byte_trigrams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Root of the share of each run of three bytes, and one feature for length and variety together."""
    part, lengths = data[offsets[0]:offsets[-1]], np.diff(offsets)
    row = np.repeat(np.arange(len(lengths)), lengths)
    code = part.astype(np.uint64)
    for back in (1, 2):
        code[back:] |= part[:-back].astype(np.uint64) << np.uint64(8 * back)
    # The first two bytes of a text would look into the one before it.
    at = np.arange(len(part)) - np.repeat(offsets[:-1] - offsets[0], lengths)
    code[at < 2] = 0
    low = 1 << FEATURE_BITS - 1
    owner, feature, counts = _tally(row, mix(code) >> np.uint64(65 - FEATURE_BITS))
    values = np.sqrt(counts / np.maximum(lengths, 1)[owner])
    size = np.log2(lengths + 1).astype(int)
    variety = (8 * np.log2(np.bincount(owner, minlength=len(lengths)) + 1) / np.log2(lengths + 2)).astype(int)
    rows = np.concatenate([owner, np.arange(len(lengths))])
    order = np.argsort(rows, kind="stable")
    return (rows[order], np.concatenate([feature, low + 16 * size + variety])[order],
            np.concatenate([values, np.full(len(lengths), 0.5)])[order])


def word_beginnings(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Log count of each word and of each beginning of six and seven bytes, case folded."""
    words, _, _, firsts, heads = hash_words(data, offsets, NOT_ALNUM, heads=(6, 7))
    row = np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))
    kinds = np.concatenate([words, *(mix(h + np.uint64(k + 1)) for k, h in enumerate(heads))])
    owner, feature, counts = _tally(np.tile(row, 1 + len(heads)), kinds >> np.uint64(64 - FEATURE_BITS))
    return owner, feature, np.log1p(counts)


@dataclass
class Sample:
    """Feature rows of a bounded sample; ``row`` indexes ``labels``."""

    labels: np.ndarray
    row: np.ndarray
    feature: np.ndarray
    value: np.ndarray

    def scores(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, self.value * weights[self.feature], len(self.labels))

    def pull(self, slopes: np.ndarray) -> np.ndarray:
        """Sum over rows of each row's features times its slope."""
        return np.bincount(self.feature, self.value * slopes[self.row], 1 << FEATURE_BITS)


def draw(docs: DataFrame, id_col: str, rows: int, seed: str) -> DataFrame:
    """About ``rows`` rows, chosen by a hash of their id; all if there are no more."""
    total = docs.count()
    u = F.pmod(F.xxhash64(F.col(id_col), F.lit(seed)), F.lit(1 << 30)) / F.lit(float(1 << 30))
    return docs.where(u < min(1.0, rows / max(total, 1)))


def collect_features(sample: DataFrame, extract: Extractor) -> Sample:
    """Features of a bounded sample with the columns ``label`` and ``text``, computed where the rows are."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_buffer(batch.column(1))
            for first, stop in blocks(offsets):
                row, feature, value = extract(data, offsets[first:stop + 1])
                edges = np.searchsorted(row, np.arange(1, stop - first))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[first:stop],
                     pa.array([x.tobytes() for x in np.split(feature.astype(np.int32), edges)], pa.binary()),
                     pa.array([x.tobytes() for x in np.split(value.astype(np.float32), edges)], pa.binary())],
                    names=["label", "feature", "value"])

    table = (sample.select(F.col("label").cast("int").alias("label"), "text")
             .mapInArrow(run, "label int, feature binary, value binary").toArrow())
    features = table["feature"].to_pylist()
    sizes = np.array([len(x) // 4 for x in features], int)
    return Sample(table["label"].to_numpy(), np.repeat(np.arange(len(sizes)), sizes),
                  np.frombuffer(b"".join(features), np.int32), np.frombuffer(b"".join(table["value"].to_pylist()), np.float32))


def linear_scores(docs: DataFrame, weights: np.ndarray, extract: Extractor, id_col: str, text_col: str,
                  score_col: str = "linear") -> DataFrame:
    """Weighted sum of every whole text's features, one row per input row."""
    shared = docs.sparkSession.sparkContext.broadcast(weights.astype(np.float32))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = shared.value
        for batch in batches:
            data, offsets = text_buffer(batch.column(1))
            out = np.zeros(len(offsets) - 1)
            for first, stop in blocks(offsets):
                row, feature, value = extract(data, offsets[first:stop + 1])
                out[first:stop] = np.bincount(row, value * weights[feature], stop - first)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(out)], names=[id_col, score_col])

    return docs.select(docs[id_col], docs[text_col]).mapInArrow(
        run, docs.select(docs[id_col]).schema.add(score_col, "double"))


class Adam:
    """Gradient steps scaled by running moments (Kingma and Ba, 2015)."""

    def __init__(self, size: int, rate: float):
        self.rate, self.first, self.second, self.steps = rate, np.zeros(size), np.zeros(size), 0

    def step(self, slope: np.ndarray) -> np.ndarray:
        self.steps += 1
        self.first += 0.1 * (slope - self.first)
        self.second += 0.001 * (slope * slope - self.second)
        return self.rate * (self.first / (1 - 0.9 ** self.steps)) / (np.sqrt(self.second / (1 - 0.999 ** self.steps)) + 1e-8)
