"""Archives with a member for each record, and replicas whose records moved."""

import gzip

from pyspark.sql import functions as F

from quarry.llm import archive


def test_members_are_read_one_after_another():
    records = [f"record {n} ".encode() * (n % 7 * 900 + 1) for n in range(300)]
    zipped = b"".join(map(gzip.compress, records))
    assert archive._unzipped(zipped) == b"".join(records)
    assert archive._unzipped(zipped[:-3]).startswith(b"".join(records[:-1]))
    assert archive._unzipped(b"plain") == b"plain" and archive._unzipped(b"") == b""


def test_a_change_of_length_is_one_change(spark, tmp_path):
    pages = spark.range(400).select(F.concat(F.lit("http://a/"), "id").alias("url"), F.repeat(F.lit("<p>x</p>"), F.col("id").cast("int") + 1).alias("html"))
    # Made-up damage: one page grew, so all later records moved.
    grown = pages.withColumn("html", F.when(F.col("url").endswith("/50"), F.concat("html", F.lit("more"))).otherwise(F.col("html")))
    for name, table in (("one", pages), ("two", grown)):
        archive.write_archive(table.coalesce(1), f"{tmp_path}/{name}", "2020-01-01T00:00:00Z")
    one, two = (archive.read_records(spark, f"{tmp_path}/{name}") for name in ("one", "two"))
    assert [(r["uri"], r["status"]) for r in archive.compare_replicas(one, two).collect()] == [("http://a/50", "changed")]
    assert archive.compare_replicas(one, one.unionByName(one.limit(0))).count() == 0
    assert {r["status"] for r in archive.compare_replicas(one.limit(0), two).collect()} == {"extra"}
