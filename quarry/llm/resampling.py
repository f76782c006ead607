"""Draws the documents that look most like a target text collection.

Words and runs of words are hashed into a fixed number of buckets.  A bucket's
gain is the log ratio of its share in the target to its share in the corpus, a
document's weight is the sum of its gains, and the draw takes the highest
weights after adding Gumbel noise, which samples without replacement in
proportion to the exponential of the weights (Xie et al., 2023).
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.terms import split_terms, text_blocks
from quarry.operators.ordering import global_row_number
from quarry.session import job_dir
from quarry.sources.tables import table_path

# Everything but ASCII letters, digits and non-ASCII characters.
BREAKS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def hashed_features(texts: pa.Array, longest: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket and row of every run of 1 to ``longest`` words, and the number of words of each row.

    The words are numbered by a dictionary.  A longer run is a shorter one with the
    number of the next word, so each distinct pair of numbers is hashed once.
    """
    terms, row = split_terms(texts, BREAKS)
    coded = terms.dictionary_encode()
    word = coded.indices.to_numpy().astype(np.int64)
    spelled = coded.dictionary.cast(pa.binary()).to_pylist()
    crc = np.array([zlib.crc32(s) for s in spelled], np.int64)
    run, at = word, np.arange(len(word))
    found, rows = [crc[run] % buckets], [row]
    for size in range(2, longest + 1):
        on = at + size - 1 < len(word)
        on[on] = row[at[on]] == row[at[on] + size - 1]
        at = at[on]
        pairs, run = np.unique(run[on] * len(spelled) + word[at + size - 1], return_inverse=True)
        crc = np.array([zlib.crc32(b" " + spelled[p % len(spelled)], int(crc[p // len(spelled)])) for p in pairs.tolist()], np.int64)
        found.append(crc[run] % buckets)
        rows.append(row[at])
    return np.concatenate(found), np.concatenate(rows), np.bincount(row, minlength=len(texts))


def bucket_counts(texts: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """How many features of all texts fall in each bucket; only these ``buckets`` numbers reach the driver."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, block in text_blocks(batch.column(0)):
                total += np.bincount(hashed_features(block, longest, buckets)[0], minlength=buckets)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], names=["bucket", "n"])

    found = texts.mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(buckets, np.int64)
    counts[found["bucket"].to_numpy()] = found["n"].to_numpy()
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target to that in the corpus, one added to each count."""
    size, all_corpus, all_target = len(corpus), int(corpus.sum()), int(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1) * (all_corpus + size) / ((s + 1) * (all_target + size))))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def weigh(docs: DataFrame, gains: np.ndarray, longest: int, id_col: str, text_col: str) -> DataFrame:
    """Per row: its id, ``n_words``, ``n_features`` and ``weight``, the sum of its features' gains."""
    shared = docs.sparkSession.sparkContext.broadcast(gains)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gains = shared.value
        for batch in batches:
            for first, block in text_blocks(batch.column(1)):
                bucket, row, words = hashed_features(block, longest, len(gains))
                order = np.argsort(row, kind="stable")
                ends = np.searchsorted(row[order], np.arange(len(block) + 1))
                sums = np.append(0, np.cumsum(gains[bucket[order]]))[ends]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(block)), pa.array(words), pa.array(np.diff(ends)), pa.array(np.diff(sums))],
                    names=["id", "n_words", "n_features", "weight"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, rows.select("id").schema.add("n_words", "long").add("n_features", "long").add("weight", "long"))


def gumbel_noise(key: Column) -> Column:
    """Thousandths of a Gumbel draw, rounded down, that depends on ``key`` alone."""
    h = F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((h + 0.5) / 4294967296.0)))


def resample(docs: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text", target_col: str = "text",
             longest: int = 2, buckets: int = 10000, percent: int = 10, least_words: int = 20, seed: int = 2024) -> DataFrame:
    """One row per input row: its id, ``n_features``, ``weight``, ``score``, ``rank`` and ``n_words``.

    Features are all runs of 1 to ``longest`` words, repeats counted; only A-Z are folded.
    Of the rows with at least ``least_words`` words, ``percent`` of a hundred are drawn,
    rounded down: those of highest ``score``, ties to the smaller id.  ``rank`` is their
    place from 1, and null for all others.  Null and empty texts have weight 0.  The
    noise depends on ``seed`` and id, so repeated rows get equal scores and
    neighbouring ranks; a null id counts as an empty one and comes first among ties.
    An empty target makes no word likelier than another by itself.  Other columns
    are left out.
    """
    corpus = bucket_counts(docs.select(text_col), longest, buckets)
    gains = bucket_gains(corpus, bucket_counts(target.select(target_col), longest, buckets))
    job_dir(docs.sparkSession, "resampling")  # makes sure that there is a checkpoint folder
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit("")))
    scored = (weigh(docs, gains, longest, id_col, text_col)
              .withColumn("score", F.col("weight") + gumbel_noise(key))
              .withColumn("short", F.col("n_words") < least_words).withColumn("minus", -F.col("score")).checkpoint())
    drawn = scored.where("NOT short").count() * percent // 100
    ranked = global_row_number(scored, ["short", "minus", "id", "n_features"], "place")
    return ranked.select(F.col("id").alias(id_col), "n_features", "weight", "score",
                         F.when(F.col("place") < drawn, F.col("place") + 1).alias("rank"), "n_words")


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draws a tenth of the documents, those that look like the benchmark texts most likely, by their words."""
    return resample(spark.read.parquet(table_path(data_dir, "documents")), spark.read.parquet(table_path(data_dir, "benchmark")), longest=1)


# crc32(text) must be registered as a function that gives the unsigned checksum of the text's UTF-8 bytes.
BENCHMARK_LIKE_DOCUMENTS_SQL = r"""
WITH w AS (
  SELECT 'd' AS side, doc_id, text FROM documents UNION ALL SELECT 't', item_id, text FROM benchmark
), lists AS (
  SELECT side, doc_id, regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words FROM w
), word AS (SELECT side, doc_id, unnest(words) AS word FROM lists),
bucket AS (SELECT word, crc32(word) % 10000 AS bucket FROM (SELECT DISTINCT word FROM word)),
counts AS (
  SELECT bucket, count(*) FILTER (side = 'd') AS s, count(*) FILTER (side = 't') AS t FROM word JOIN bucket USING (word) GROUP BY bucket
), gains AS (
  SELECT bucket, floor(1000 * ln((t + 1.0::DOUBLE) * (sum(s) OVER () + 10000) / ((s + 1.0::DOUBLE) * (sum(t) OVER () + 10000))))::BIGINT AS gain FROM counts
), weights AS (
  SELECT doc_id, sum(gain)::BIGINT AS weight FROM word JOIN bucket USING (word) JOIN gains USING (bucket) WHERE side = 'd' GROUP BY doc_id
), scored AS (
  SELECT lists.doc_id, len(words) AS n_features, coalesce(weight, 0) AS weight, coalesce(weight, 0)
    + floor(-1000 * ln(-ln((('0x' || substr(sha256('2024:' || lists.doc_id), 1, 8))::BIGINT + 0.5::DOUBLE) / 4294967296)))::BIGINT AS score
  FROM lists LEFT JOIN weights ON weights.doc_id = lists.doc_id WHERE side = 'd'
), places AS (
  SELECT *, row_number() OVER (PARTITION BY n_features >= 20 ORDER BY score DESC, doc_id) AS place,
    count(*) OVER (PARTITION BY n_features >= 20) AS able FROM scored
)
SELECT doc_id, n_features, weight, score, CASE WHEN n_features >= 20 AND place <= 10 * able // 100 THEN place END AS rank FROM places
"""
