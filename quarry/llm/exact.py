"""Exact duplicates by naming blocks.

Every text is cut into blocks of fixed size.  Blocks that occur more than once
are sorted within partitions, and their place there is their name; a text with any other
block has no copy.  Names of neighbouring blocks are then paired and named in
the same way until each text has one name.  Names stand for contents, never for
hashes of them, so two texts share a name only if they are equal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.tables import table_path

BLOCK_BYTES = 4096
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def one_blank(text: Column) -> Column:
    """Every run of white space as one blank; a null text as an empty one."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, " ")


def name_repeated(parts: DataFrame, keys: list[str]) -> DataFrame:
    """Adds ``name``: a number for the row's ``keys`` if they occur more than once, or else null.

    Equal keys are counted before they are moved, so a key that many rows share is one row here.
    Each partition sorts its own keys; a name is made of the partition and the place in it.
    """
    repeated = parts.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    names = repeated.sortWithinPartitions(*keys).withColumn("name", F.monotonically_increasing_id()).checkpoint()
    return parts.join(names, keys, "left")


def exact_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per input row: its id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are compared after ``one_blank``.  Of equal texts the row with the
    smallest id stays (a null id only if all are null); of repeated rows with
    that id, one stays.  Other columns are left out.
    """
    data = F.encode(F.col("text"), "UTF-8")
    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), one_blank(F.col(text_col)).alias("text"))
    size = F.greatest(F.lit(1), F.ceil(F.octet_length("text") / F.lit(block_bytes))).cast("int")
    blocks = (texts.select("row", "id", F.sha2("text", 256).alias("digest"), size.alias("size"), data.alias("data"))
              .select("row", "id", "digest", "size", "data", F.explode(F.sequence(F.lit(0), F.col("size") - 1)).alias("place"))
              .select("row", "size", "place", F.when(F.col("place") == 0, F.struct("id", "digest")).alias("text"),
                      F.substring("data", F.col("place") * block_bytes + 1, F.lit(block_bytes)).alias("block")))
    named = name_repeated(blocks, ["block"]).drop("block").checkpoint()
    rows = named.where("text IS NOT NULL").select("row", "text.id", "text.digest")
    parts = named.where("name IS NOT NULL").select("row", "size", "place", "name")
    whole = []
    for level in range(32):  # a text has less than 2^32 blocks
        whole.append(parts.where("size = 1").select("row", F.lit(level).alias("level"), "name"))
        pairs = (parts.where("size > 1").groupBy("row", "size", F.floor(F.col("place") / 2).alias("pair"))
                 .agg(F.max(F.when(F.col("place") % 2 == 0, F.col("name"))).alias("left"),
                      F.max(F.when(F.col("place") % 2 == 1, F.col("name"))).alias("right"))
                 # A last block without a neighbour is paired with nothing, marked by -1.
                 .withColumn("right", F.when(F.col("pair") * 2 + 1 == F.col("size"), F.lit(-1)).otherwise(F.col("right")))
                 .where("left IS NOT NULL AND right IS NOT NULL")
                 .select("row", F.ceil(F.col("size") / 2).cast("int").alias("size"), F.col("pair").alias("place"), "left", "right"))
        pairs = pairs.checkpoint()
        if pairs.isEmpty():
            break
        parts = name_repeated(pairs, ["left", "right"]).where("name IS NOT NULL").drop("left", "right").checkpoint()
    names = whole[0]
    for more in whole[1:]:
        names = names.unionByName(more)
    members = rows.join(names, "row")
    first = members.groupBy("level", "name").agg(
        F.min(F.struct(F.col("id").isNull(), "id", "row")).alias("first"), F.count(F.lit(1)).alias("group_size"))
    found = members.select("row", "level", "name").join(first, ["level", "name"]).select("row", "first", "group_size")
    alone = F.col("first").isNull()
    return (rows.join(found, "row", "left")
            .select(F.col("id").alias(id_col), F.when(alone, F.col("id")).otherwise(F.col("first.id")).alias("keep_id"),
                    F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
                    (alone | (F.col("first.row") == F.col("row"))).alias("kept"), F.col("digest").alias("text_sha256")))


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are exact copies of others, white space aside, and which of each group stays."""
    return exact_groups(spark.read.parquet(table_path(data_dir, "documents")))


DOCUMENT_COPIES_SQL = r"""
WITH t AS (
  SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text FROM documents
)
SELECT doc_id, min(doc_id) OVER (PARTITION BY text) AS keep_id, count(*) OVER (PARTITION BY text) AS group_size,
  doc_id = min(doc_id) OVER (PARTITION BY text) AS kept, sha256(text) AS text_sha256
FROM t
"""
