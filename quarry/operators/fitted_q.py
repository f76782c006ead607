"""Tabular fitted Q iteration over logged transitions, with restartable rounds.

Round k + 1 sets, for every seen (state, action),
    Q(s, a) = mean over its transitions of r + (1 - done) * gamma * max_a' Q_k(s', a'),
the max taken over actions seen at s' (0 when s' has none).  States are long
arrays, so each is numbered once and the rounds join and group by its number.
Transitions are first collapsed to (state, action, next state, done) with reward
sums and counts, so each round is one join against the per-state values and one
grouped aggregate.  Every round is written below the run folder and read
back, which keeps the plan from growing and lets a stopped job resume from
its last finished round.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark import StorageLevel
from pyspark.sql import functions as F

from quarry.sources.storage import finished_attempts


def finished(spark: SparkSession, folder: str) -> str | None:
    """A completed attempt below ``folder``, if any."""
    done = finished_attempts(spark, folder)
    return done[0] if done else None


def _write_once(df: DataFrame, folder: str) -> str:
    """Write ``df`` to a new attempt folder below ``folder`` and return its path."""
    path = f"{folder}/attempt-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return path


def number_states(transitions: DataFrame, states: DataFrame) -> DataFrame:
    """Transitions collapsed to ``s``, ``action``, ``next_s`` and ``done``, with reward sum and count.

    ``next_s`` is NULL for a state in which no action was seen.
    """
    grouped = (transitions.groupBy("state", "action", "next_state", "done")
               .agg(F.sum("reward").alias("r_sum"), F.count(F.lit(1)).alias("n")))
    known = states.select(F.col("state").alias("known"), "s")
    following = states.select(F.col("state").alias("next_state"), F.col("s").alias("next_s"))
    return (grouped.join(known, F.col("state").eqNullSafe(F.col("known"))).join(following, "next_state", "left")
            .select("s", "action", "next_s", "done", "r_sum", "n"))


def next_round(moves: DataFrame, q: DataFrame, gamma: float) -> DataFrame:
    """Q of each seen ``s`` and ``action`` after one more round.

    The values are joined by a shuffle, so they don't pass through the driver in every round.
    """
    values = q.groupBy(F.col("s").alias("key")).agg(F.max("q").alias("v")).hint("shuffle_hash")
    # Moves that lead nowhere get keys of their own, or one task would have them all.
    key = F.coalesce("next_s", -1 - F.col("s"))
    future = F.when(F.col("done"), F.lit(0.0)).otherwise(F.lit(gamma) * F.coalesce(F.col("v"), F.lit(0.0)))
    return (moves.join(values, key == F.col("key"), "left").groupBy("s", "action")
            .agg(((F.sum("r_sum") + F.sum(future * F.col("n"))) / F.sum("n")).alias("q"), F.sum("n").alias("n")))


def fitted_q(transitions: DataFrame, run_dir: str, gamma: float = 0.95, rounds: int = 20) -> DataFrame:
    """Q after ``rounds`` rounds: one row per seen (state, action) with q and transition count n.

    Writes ``states``, ``transitions``, ``round=k`` and ``metrics/round=k`` (mean squared
    change of Q and mean over states of max Q) below ``run_dir``.
    """
    spark = transitions.sparkSession
    spath = finished(spark, f"{run_dir}/states") or _write_once(
        transitions.select("state").distinct().withColumn("s", F.monotonically_increasing_id()), f"{run_dir}/states")
    states = spark.read.parquet(spath)
    # Tables that hold state numbers are kept apart by the numbering they use.
    numbering = posixpath.basename(spath.rstrip("/"))
    tpath = finished(spark, f"{run_dir}/transitions/{numbering}") or _write_once(
        number_states(transitions, states), f"{run_dir}/transitions/{numbering}")
    # Partitioned by state once and kept on executors for all rounds.  Lost
    # partitions are read again from the stored table.
    moves = spark.read.parquet(tpath).repartition("s").persist(StorageLevel.MEMORY_AND_DISK)

    start, q = 0, moves.groupBy("s", "action").agg(F.lit(0.0).alias("q"), F.sum("n").alias("n"))
    for k in range(rounds, 0, -1):
        qpath = finished(spark, f"{run_dir}/round={k}/{numbering}")
        if qpath:
            start, q = k, spark.read.parquet(qpath)
            break

    for k in range(start, rounds):
        new_q = spark.read.parquet(_write_once(next_round(moves, q, gamma), f"{run_dir}/round={k + 1}/{numbering}"))
        per_state = (new_q.alias("a").join(q.alias("b").hint("shuffle_hash"), ["s", "action"])
                     .groupBy("s")
                     .agg(F.max("a.q").alias("_m"), F.sum((F.col("a.q") - F.col("b.q")) ** 2).alias("_sq"),
                          F.count(F.lit(1)).alias("_n")))
        change, max_q = per_state.agg(F.sum("_sq") / F.sum("_n"), F.avg("_m")).first()
        metrics = spark.createDataFrame([(k + 1, change, max_q)],
                                        "round int, mean_sq_change double, mean_max_q double")
        _write_once(metrics, f"{run_dir}/metrics/round={k + 1}")
        q = new_q
    moves.unpersist()
    return q.join(states, "s").select("state", "action", "q", "n")
