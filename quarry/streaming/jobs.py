"""Incremental versions of jobs whose inputs keep arriving as new files.

Each stream reads Parquet files from a folder, keeps its progress and state
in a checkpoint folder, and writes results through ``foreachBatch`` into
per-batch output folders, so a stopped stream restarted on the same
checkpoint resumes after the last committed batch and counts no row twice.
The ``availableNow`` trigger processes everything present and stops, which
suits scheduled runs; a continuously running deployment uses a
processing-time trigger instead.

Duplicate rows are removed with exact streaming de-duplication on the
row's key.  Late rows must still be counted, so no watermark drops state:
on a cluster, enable the RocksDB state store
(``spark.sql.streaming.stateStore.providerClass``) to keep that state on
local disk rather than executor memory.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from quarry.operators import listings as ls
from quarry.sources.storage import finished_attempts, is_folder
from quarry.sources.tables import SCHEMAS

EPISODE_SCORE_SCHEMA = T.StructType([
    T.StructField("episode_id", T.LongType()), T.StructField("policy", T.StringType()),
    T.StructField("score", T.LongType()), T.StructField("moves", T.IntegerType()),
    T.StructField("complete", T.BooleanType())])


def read_stream(spark: SparkSession, source_dir: str, pattern: str, table: str,
                max_files: int | None = None) -> DataFrame:
    """Stream of the files in ``source_dir`` that match ``pattern``, or of those in the folder of that name."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if "*" not in pattern and is_folder(spark, f"{source_dir}/{pattern}"):
        return reader.parquet(f"{source_dir}/{pattern}")
    return reader.option("pathGlobFilter", pattern).parquet(source_dir)


def _run(stream_writer, checkpoint: str) -> None:
    query = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def _attempt(folder: str, batch_id: int) -> str:
    """A new folder for a batch; one that a stop left behind stays unused."""
    return f"{folder}/batch-{batch_id:012d}-{uuid.uuid4().hex}"


def _batches(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """All published batches; of one that was published twice, because a stop came before its commit, one copy."""
    done = list({path.rsplit("-", 1)[0]: path for path in finished_attempts(spark, folder)}.values())
    if not done:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*done)


REVIEW_COUNT_SCHEMA = T.StructType([
    T.StructField("business_id", T.StringType()), T.StructField("n_reviews", T.LongType()),
    T.StructField("mean_stars", T.DoubleType()), T.StructField("last_date", T.StringType())])


def _latest_versions(spark: SparkSession, folder: str, schema: T.StructType, key: str) -> DataFrame:
    """The newest published version of every key across the per-batch update folders."""
    updates = _batches(spark, folder, T.StructType(schema.fields + [T.StructField("batch", T.LongType())]))
    rest = [f for f in schema.fieldNames() if f != key]
    latest = updates.groupBy(key).agg(F.max_by(F.struct(*rest), "batch").alias("_r"))
    return latest.select(key, "_r.*")


def review_counts_stream(spark: SparkSession, source_dir: str, pattern: str, out_dir: str,
                         max_files: int | None = None) -> DataFrame:
    """Per business: distinct reviews, their mean stars and the latest date, kept current.

    Each batch publishes only the businesses it changed (update mode); the
    result is every business's newest version.
    """
    reviews = read_stream(spark, source_dir, pattern, "review", max_files)
    counts = (reviews.dropDuplicates(["review_id"]).groupBy("business_id")
              .agg(F.count(F.lit(1)).alias("n_reviews"), F.avg("stars").alias("mean_stars"),
                   F.max("date").alias("last_date")))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch", F.lit(batch_id).cast("long")).write.parquet(_attempt(f"{out_dir}/updates", batch_id))

    _run(counts.writeStream.outputMode("update").foreachBatch(publish), f"{out_dir}/checkpoint")
    return _latest_versions(spark, f"{out_dir}/updates", REVIEW_COUNT_SCHEMA, "business_id")


def _episode_update(key, frames, state):
    """Merge an episode's new steps into its state and emit its current score.

    The state holds the episode's distinct steps; an episode is capped by the
    game's move limit, so the state stays small.
    """
    steps = json.loads(state.get[0]) if state.exists else {}
    for pdf in frames:
        for row in pdf.itertuples(index=False):
            steps[str(int(row.t))] = [row.policy, [int(v) for v in row.player],
                                      [[int(v) for v in p] for p in row.monsters],
                                      [[int(v) for v in p] for p in row.diamonds], bool(row.end_game)]
    state.update((json.dumps(steps),))
    order = sorted(steps, key=int)
    total, prev_diamonds = 0, None
    for t in order:
        policy, player, monsters, diamonds, _ = steps[t]
        if prev_diamonds is not None:
            total += (10 if player in prev_diamonds else 0) + (0 if player in monsters else 1)
        prev_diamonds = diamonds
    last = order[-1]
    yield pd.DataFrame([{"episode_id": int(key[0]), "policy": steps[last][0], "score": total,
                         "moves": int(last), "complete": any(s[4] for s in steps.values())}])


def episode_scores_stream(spark: SparkSession, source_dir: str, pattern: str, out_dir: str,
                          max_files: int | None = None) -> DataFrame:
    """Episode scores kept current as observation logs arrive, late and repeated rows included.

    Each batch publishes the changed episodes' current scores (update mode);
    the result is every episode's newest version.
    """
    obs = read_stream(spark, source_dir, pattern, "observations", max_files).select(
        "episode_id", "t", "policy", "player", "monsters", "diamonds", "end_game")
    scores = obs.groupBy("episode_id").applyInPandasWithState(
        _episode_update, EPISODE_SCORE_SCHEMA, T.StructType([T.StructField("steps", T.StringType())]),
        "Update", GroupStateTimeout.NoTimeout)

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch", F.lit(batch_id).cast("long")).write.parquet(_attempt(f"{out_dir}/updates", batch_id))

    _run(scores.writeStream.outputMode("update").foreachBatch(publish), f"{out_dir}/checkpoint")
    return _latest_versions(spark, f"{out_dir}/updates", EPISODE_SCORE_SCHEMA, "episode_id")


def listing_stream(spark: SparkSession, source_dir: str, pattern: str, out_dir: str,
                   max_files: int | None = None) -> DataFrame:
    """The distinct listing set kept current as fetched pages arrive; new listings are appended."""
    pages = read_stream(spark, source_dir, pattern, "listing_pages", max_files)
    listings = ls.extract_listings(ls.extract_cards(pages)).select(*ls.LISTING_FIELDS).dropDuplicates()

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.parquet(_attempt(f"{out_dir}/listings", batch_id))

    _run(listings.writeStream.outputMode("append").foreachBatch(publish), f"{out_dir}/checkpoint")
    schema = T.StructType([T.StructField("Address", T.StringType()), T.StructField("Building", T.StringType()),
                           T.StructField("Price", T.LongType()), T.StructField("Beds", T.StringType()),
                           T.StructField("Bathrooms", T.DoubleType()), T.StructField("Sqrft", T.IntegerType()),
                           T.StructField("href", T.StringType())])
    return _batches(spark, f"{out_dir}/listings", schema)


MODERATION_SCHEMA = T.StructType([T.StructField("qid", T.StringType()), T.StructField("question_text", T.StringType()),
                                  T.StructField("score", T.DoubleType())])


def moderation_queue_stream(spark: SparkSession, source_dir: str, pattern: str, out_dir: str, score: Callable[[DataFrame], DataFrame],
                            cutoff: float = 0.3, max_files: int | None = None) -> DataFrame:
    """Questions above ``cutoff``, each queued once with its text and score, as they arrive.

    ``score`` turns rows of ``qid`` and ``question_text`` into ``qid`` and ``score``.  New
    questions of a batch are stored first, since scoring reads them more than once.
    """
    questions = read_stream(spark, source_dir, pattern, "questions", max_files).select("qid", "question_text").dropDuplicates(["qid"])

    def publish(batch: DataFrame, batch_id: int) -> None:
        arrived = _attempt(f"{out_dir}/arrived", batch_id)
        batch.write.parquet(arrived)
        rows = spark.read.parquet(arrived)
        suspicious = score(rows).where(F.col("score") > cutoff).select("qid", "score")
        rows.join(suspicious, "qid").write.parquet(_attempt(f"{out_dir}/queue", batch_id))

    _run(questions.writeStream.outputMode("append").foreachBatch(publish), f"{out_dir}/checkpoint")
    return _batches(spark, f"{out_dir}/queue", MODERATION_SCHEMA)
