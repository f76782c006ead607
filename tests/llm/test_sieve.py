"""The sieve never holds back a row with a partner, and holds back most others."""

from pyspark.sql import functions as F

from quarry.llm.sieve import with_possible, without


def test_only_rows_without_partner_are_held_back(spark):
    rows = spark.range(-3000, 3000).withColumn("name", F.concat(F.lit("n"), "id"))
    partners = rows.where("id % 3 = 0").select(F.col("id").alias("other"), F.col("name").alias("other_name"))
    got = with_possible(rows, [F.col("id"), F.col("name")], partners, [F.col("other"), F.col("other_name")]).collect()
    assert len(got) == 6000
    assert all(r["possible"] for r in got if r["id"] % 3 == 0)
    assert sum(r["possible"] for r in got) < 2050


def test_without_partners_no_row_is_possible(spark):
    rows = spark.createDataFrame([(None,), (1,)], "id long")
    assert [r["possible"] for r in with_possible(rows, [F.col("id")], rows.limit(0), [F.col("id")]).collect()] == [False, False]


def test_rows_that_stay_are_not_shuffled(spark):
    rows = spark.range(0, 6000, numPartitions=3).withColumn("id", F.when(F.col("id") != 17, F.col("id")))
    gone = spark.range(0, 6000, 3).union(spark.range(0, 6000, 3))
    got = [r["id"] for r in without(rows, gone, "id").collect()]
    want = [None if k == 17 else k for k in range(6000) if k % 3]
    assert sorted(got, key=str) == sorted(want, key=str)
    in_place = [k for k in got[:3900] if k is not None]
    assert in_place == sorted(in_place)
