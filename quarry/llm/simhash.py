"""Groups of texts with nearly equal SimHash fingerprints.

Two fingerprints of 64 bits that differ in at most three bits have one half that
differs in at most one.  So each half is indexed once per bit, with that bit
blotted out, and equal entries give all candidates.  The most frequent
fingerprint of an entry is compared with the others first, which connects most
groups of copies; only fingerprints that are not connected yet are paired with
each other, and for those a quarter of the other half must agree in the same way.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.components import connected_components
from quarry.llm.terms import text_blocks
from quarry.session import job_dir
from quarry.sources.tables import table_path

MOST_BITS = 3  # the index finds every pair up to this distance
_SEED = 42
_AT_ONCE = 1 << 15  # shingles whose bits are unpacked together


def fingerprint(text: bytes, size: int) -> int:
    """The bits set in over half of the hashes of all runs of ``size`` words, as a signed number.

    A-Z are folded and words end at white space.  Fewer words are one run, none give 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[k:] for k in range(size)))) if len(words) >= size else [b" ".join(words)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), ">u8")
    ones = np.zeros(64, np.int64)
    for first in range(0, len(hashes), _AT_ONCE):
        bits = np.unpackbits(hashes[first:first + _AT_ONCE].view(np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(">i8")[0])


def fingerprints(texts: DataFrame, size: int) -> DataFrame:
    """``id`` and fingerprint ``mark`` of each row of ``id`` and ``text``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, block in text_blocks(batch.column(1)):
                marks = [fingerprint(t or b"", size) for t in block.cast(pa.binary()).to_pylist()]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(block)), pa.array(marks, pa.int64())], names=["id", "mark"])

    return texts.select("id", "text").mapInArrow(run, texts.select("id").schema.add("mark", "long"))


def _blotted(mark: Column, low: int, width: int, name: str) -> Column:
    """One row for each bit of the ``width`` bits from ``low`` on: their value without that bit, and which bit it is."""
    part = F.shiftrightunsigned(mark, low).bitwiseAND(F.lit((1 << width) - 1))
    entries = [F.lit((low + bit) << 32).bitwiseOR(part.bitwiseAND(F.lit(~(1 << bit)))) for bit in range(width)]
    return F.array(*entries).alias(name)


def _near(a: str, b: str) -> Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b))) <= MOST_BITS


def similar_fingerprints(nodes: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest fingerprint it is connected with, for all connected ones but the roots.

    ``nodes`` has each fingerprint once, as ``mark``, and how many texts have it, as ``copies``.
    """
    index = nodes.select("mark", "copies", F.explode(F.concat(_blotted(F.col("mark"), 0, 32, "low"), _blotted(F.col("mark"), 32, 32, "high"))).alias("entry"))
    heads = (index.groupBy("entry").agg(F.max_by("mark", "copies").alias("head"), F.count(F.lit(1)).alias("n"))
             .where("n > 1").drop("n"))
    shared = index.drop("copies").join(heads, "entry").checkpoint()
    first = shared.where(_near("mark", "head") & (F.col("mark") != F.col("head"))).select(F.col("mark").alias("a"), F.col("head").alias("b"))
    groups = connected_components(first)

    # What is left: entries shared by different groups.  Their other half differs in at
    # most three bits, so one of its quarters differs in at most one.
    rooted = shared.select("entry", F.col("mark").alias("node")).join(groups, "node", "left").withColumn("root", F.coalesce("root", "node"))
    mixed = rooted.groupBy("entry").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high").select("entry")
    other = [F.concat(_blotted(F.col("node"), low, 16, "a"), _blotted(F.col("node"), low + 16, 16, "b")) for low in (0, 32)]
    finer = rooted.join(mixed, "entry").select(
        "entry", "node", "root", F.explode(F.when(F.col("entry") < F.lit(32 << 32), other[1]).otherwise(other[0])).alias("quarter")).checkpoint()
    one, two = (finer.select("entry", "quarter", F.col("node").alias(k), F.col("root").alias(f"root_{k}")) for k in "ab")
    rest = one.join(two, ["entry", "quarter"]).where(_near("a", "b") & F.expr("a < b AND root_a <> root_b")).select("a", "b")
    return connected_components(groups.select(F.col("node").alias("a"), F.col("root").alias("b")).unionByName(rest))


def simhash_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 5) -> DataFrame:
    """One row per input row: its id, ``fingerprint`` in 16 hex digits and ``component_id``.

    Texts are linked if their fingerprints over runs of ``size`` words differ in at most
    ``MOST_BITS`` bits, and ``component_id`` is the smallest id reachable over links.
    Null texts and those without words have the fingerprint 0 and are linked like
    all others.  Repeated rows are copies of each other.  Null ids are passed over when
    the smallest is sought.  Other columns are left out.
    """
    job_dir(docs.sparkSession, "simhash")  # makes sure that there is a checkpoint folder
    marked = fingerprints(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), size).checkpoint()
    nodes = marked.groupBy("mark").agg(F.min("id").alias("least"), F.count(F.lit(1)).alias("copies")).checkpoint()
    groups = similar_fingerprints(nodes)
    rooted = nodes.join(groups.withColumnRenamed("node", "mark"), "mark", "left").select("mark", "least", F.coalesce("root", "mark").alias("root"))
    named = rooted.drop("least").join(rooted.groupBy("root").agg(F.min("least").alias("component_id")), "root").drop("root")
    return marked.join(named, "mark").select(F.col("id").alias(id_col), F.lower(F.lpad(F.hex("mark"), 16, "0")).alias("fingerprint"), "component_id")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose fingerprints over three-word runs are nearly equal."""
    return simhash_groups(spark.read.parquet(table_path(data_dir, "documents")), size=3)
