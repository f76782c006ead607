"""Plan checks: jobs that Spark's built-in operators can express carry no Python stage,
and filters and column pruning reach the Parquet scans."""

import re

import pytest
from pyspark.sql import functions as F

from quarry.operators import metrics, text
from quarry.operators.ordering import ordered_parts
from quarry.plans import episodes, restaurants
from tests.conftest import data_root


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scans_are_pruned_and_filtered(spark):
    plan = _plan(restaurants.income_vs_restaurants(spark, f"{data_root()}/sf0.01"))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    business = next(s for s in scans if "categories" in s)
    assert "StringContains(categories,Restaurants)" in business
    income = next(s for s in scans if "Median" in s)
    schema = re.search(r"ReadSchema: struct<([^>]*)>", income).group(1)
    assert set(f.split(":")[0] for f in schema.split(",")) == {"State_Name", "City", "Median"}


def test_episode_pipeline_shuffles_once(spark):
    plan = _plan(episodes.score_steps(spark, f"{data_root()}/sf0.01"))
    assert len(re.findall(r"Exchange hashpartitioning", plan)) == 1


def test_crowded_scores_are_spread_over_ranges(spark):
    scores = spark.range(4000).select(F.lit("m").alias("model_id"), (F.col("id") / 1e9).alias("score"), (F.col("id") % 2).alias("label"))
    parts = ordered_parts(scores, [F.col("model_id"), F.col("score").desc()])
    sizes = [r["count"] for r in parts.groupBy("_pid").count().collect()]
    assert len(sizes) == 8 and max(sizes) < 1000
    tops = parts.groupBy("_pid").agg(F.max("score").alias("top")).orderBy("_pid").collect()
    assert [r.top for r in tops] == sorted((r.top for r in tops), reverse=True)
    assert metrics.roc_auc(scores).first().auc == pytest.approx(0.50025, abs=1e-9)


def test_vocabulary_looks_up_places_only_for_tied_words(spark):
    rows = [("q2", ["c", "often", "b"]), ("q1", ["often", "d", "often"]), ("q3", ["rare", "b", "c", "d", "often"])]
    tokens = spark.createDataFrame(rows, "qid string, tokens array<string>")
    vocabulary = text.fit_vocabulary(tokens, ["qid"], num_words=4)
    assert [(r.word, r.id) for r in vocabulary.orderBy("id").collect()] == [("often", 1), ("d", 2), ("c", 3)]
    plan = _plan(vocabulary)
    assert plan.index("LeftSemi") < plan.index("posexplode")
