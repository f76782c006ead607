"""Global ranks and running totals without a single-partition sort.

A window with ``orderBy`` and no ``partitionBy`` moves every row into one
task.  These helpers split the order into buckets instead: rows are ranked
inside each bucket by an ordinary partitioned window, and each bucket's
offset comes from a small table of bucket totals (one row per bucket, whose
size is a parameter, never the data).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import job_dir


def bucket_offsets(counts: DataFrame, group_cols: list[str], bucket_col: str,
                   count_col: str, offset_col: str = "_offset") -> DataFrame:
    """Exclusive running sum of ``count_col`` over buckets, per group.

    ``counts`` has one row per (group, bucket); it is small because the
    number of buckets is fixed by the caller.
    """
    w = (Window.partitionBy(*group_cols) if group_cols else Window.partitionBy(F.lit(0)))
    w = w.orderBy(bucket_col).rowsBetween(Window.unboundedPreceding, -1)
    return counts.withColumn(offset_col, F.coalesce(F.sum(count_col).over(w), F.lit(0)))


def rank_by_uniform_key(df: DataFrame, key: Column, tiebreak: list[str], n_buckets: int | None = None,
                        rank_col: str = "rank", key_max: float = 4294967296.0) -> tuple[DataFrame, int]:
    """0-based position of each row ordered by (key, *tiebreak), and the row count.

    ``key`` is a numeric column spread evenly over [0, key_max) (for example a
    keyed hash), so equal-width buckets of the key hold about equally many
    rows.  One pass counts the rows per bucket (a table of ``n_buckets``
    rows, by default the shuffle partition count); the offsets are summed on
    the driver and joined back as a broadcast, and rows are ranked inside
    their bucket by an ordinary partitioned window.
    """
    spark = df.sparkSession
    n_buckets = n_buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tmp = df.withColumn("_key", key).withColumn(
        "_bucket", F.least(F.lit(n_buckets - 1),
                           F.floor(F.col("_key") * F.lit(n_buckets / key_max)).cast("int")))
    sizes = sorted((r["_bucket"], r["_n"]) for r in
                   tmp.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n")).collect())
    offsets, total = [], 0
    for bucket, n in sizes:
        offsets.append((bucket, total))
        total += n
    table = F.broadcast(spark.createDataFrame(offsets or [(0, 0)], "_bucket int, _offset long"))
    w = Window.partitionBy("_bucket").orderBy("_key", *tiebreak)
    ranked = (tmp.join(table, "_bucket")
              .withColumn(rank_col, F.col("_offset") + F.row_number().over(w) - 1)
              .drop("_key", "_bucket", "_offset"))
    return ranked, total


def ordered_parts(df: DataFrame, order: list[str | Column], num_partitions: int | None = None) -> DataFrame:
    """Adds ``_pid``: the number of a range of the total order ``order``; ranges hold about equally many rows.

    The result is checkpointed to the shared folder, so that rows keep their range even if executors are lost.
    """
    n = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    job_dir(df.sparkSession, "ranking")  # ensures the checkpoint folder is configured
    return (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
            .withColumn("_pid", F.spark_partition_id()).checkpoint(eager=True))


def global_row_number(df: DataFrame, order_cols: list[str], rank_col: str = "seq",
                      num_partitions: int | None = None) -> DataFrame:
    """0-based position of every row in the total order ``order_cols``.

    The rows are range-partitioned on the order columns (Spark samples the
    composite key, so a hot leading value is split by the later columns),
    sorted inside each partition and checkpointed to the shared checkpoint
    folder, so counts and positions are taken from the same stable data even
    if executors are lost.  Each partition's offset is the sum of the sizes of
    the partitions before it (a table of one row per partition).  Pass only
    the key columns and join the result back: the checkpoint then stays narrow.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    job_dir(spark, "ranking")  # ensures the checkpoint folder is configured
    ranked = (df.repartitionByRange(n, *order_cols)
              .sortWithinPartitions(*order_cols)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_local", F.monotonically_increasing_id()
                          - F.col("_pid").cast("long") * F.lit(1 << 33))
              .checkpoint(eager=True))
    sizes = ranked.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = F.broadcast(bucket_offsets(sizes, [], "_pid", "_n").select("_pid", "_offset"))
    return (ranked.join(offsets, "_pid")
            .withColumn(rank_col, (F.col("_offset") + F.col("_local")).cast("long"))
            .drop("_pid", "_local", "_offset"))
