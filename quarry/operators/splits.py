"""Repeatable train/validation/test splits keyed by a hash of (seed, id)."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.hashing import keyed_hash, keyed_unit
from quarry.operators.ordering import rank_by_uniform_key


def split_sizes(n: int, test: float, val: float) -> tuple[int, int]:
    """Test and validation sizes: ceil(test * n), then ceil(val * rest), in doubles."""
    n_test = math.ceil(float(test) * n)
    n_val = math.ceil(float(val) * (n - n_test))
    return n_test, n_val


def exact_split(items: DataFrame, key: str, test: float = 0.2, val: float = 0.0,
                seed: int = 2018, split_col: str = "split") -> DataFrame:
    """Unstratified split with exact sizes over the distinct values of ``key``.

    Items are ordered by (keyed hash, key); the first ceil(test * n) are
    'test', the next ceil(val * (n - n_test)) 'val', the rest 'train'.  The
    order comes from hash-range buckets ranked in parallel, so no step
    gathers all items in one task, and the result does not depend on how the
    input is partitioned.  ``items`` must hold one row per key.
    """
    ranked, n = rank_by_uniform_key(items, keyed_hash(seed, F.col(key)), [key], rank_col="_rank")
    n_test, n_val = split_sizes(n, test, val)
    split = (F.when(F.col("_rank") < n_test, "test")
             .when(F.col("_rank") < n_test + n_val, "val").otherwise("train"))
    return ranked.withColumn(split_col, split).drop("_rank")


def random_split(df: DataFrame, key: str, weights=(0.8, 0.2), seed: int = 42,
                 names=("train", "test"), split_col: str = "split") -> DataFrame:
    """Independent per-key assignment against cumulative weights; sizes are approximate.

    A row's side depends only on (seed, key), so repeated rows of one key
    share it and no shuffle is needed.
    """
    total = float(sum(weights))
    u = keyed_unit(seed, F.col(key))
    bounds, acc = [], 0.0
    for w in weights[:-1]:
        acc += w / total
        bounds.append(acc)
    expr = F.lit(names[-1])
    for bound, name in reversed(list(zip(bounds, names))):
        expr = F.when(u < bound, name).otherwise(expr)
    return df.withColumn(split_col, expr)
