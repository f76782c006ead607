"""A sieve for joins with large rows: finds rows that can't have a partner before they are shuffled.

The partners' keys are hashed onto a bitmap of fixed size, which every task gets.
A row whose bit isn't set has no partner.  A set bit proves nothing, so the join
itself still has to follow; with very many partners the sieve just holds back less.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.session import checkpoint_root

PART_BITS = 1 << 15  # what one bitmap of Spark's holds
PARTS = 1 << 11  # 8 MB in all


def _part_and_bit(keys: list[Column]) -> tuple[Column, Column]:
    spot = F.pmod(F.xxhash64(*keys), F.lit(PART_BITS * PARTS))
    return F.floor(spot / PART_BITS).cast("int"), spot % PART_BITS


def with_possible(rows: DataFrame, keys: list[Column], partners: DataFrame, partner_keys: list[Column]) -> DataFrame:
    """Adds ``possible``: false only if no row of ``partners`` has equal keys of the same types."""
    part, bit = _part_and_bit(partner_keys)
    bitmap = partners.groupBy(part.alias("sieve_part")).agg(F.bitmap_construct_agg(bit).alias("sieve_bits"))
    part, bit = _part_and_bit(keys)
    byte = F.conv(F.hex(F.substring("sieve_bits", (F.floor(bit / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    hit = byte.bitwiseAND(F.pow(F.lit(2), bit % 8).cast("int")) > 0
    return (rows.join(F.broadcast(bitmap), part == F.col("sieve_part"), "left")
            .withColumn("possible", F.coalesce(hit, F.lit(False))).drop("sieve_part", "sieve_bits"))


def without(rows: DataFrame, gone: DataFrame, key: str) -> DataFrame:
    """Rows whose ``key`` isn't among ``gone``; only those that may be are shuffled.

    ``rows`` is read twice, so it should be stored, with the same keys each time.
    """
    checkpoint_root(rows.sparkSession)  # makes sure that there is a checkpoint folder
    gone = gone.select(key).distinct().checkpoint()
    marked = with_possible(rows, [F.col(key)], gone, [F.col(key)])
    doubtful = marked.where("possible").join(gone.hint("shuffle_hash"), key, "left_anti")
    return marked.where("NOT possible").unionByName(doubtful).drop("possible")
