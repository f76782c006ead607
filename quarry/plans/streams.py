"""Streaming jobs over a data folder: each keeps its checkpoint in a folder keyed by the input folder,
so calling it again resumes where the last run stopped instead of starting over."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from quarry.plans.episodes import EPISODE_SCORES_SQL
from quarry.plans.text_models import saved_toxicity_model, score_questions
from quarry.session import job_dir
from quarry.streaming import jobs


def _state_dir(spark: SparkSession, name: str, data_dir: str) -> str:
    return job_dir(spark, name, hashlib.sha1(data_dir.encode()).hexdigest()[:16])


def review_stream_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-business distinct review count, mean stars and last date from the review stream."""
    return jobs.review_counts_stream(spark, data_dir, "review.parquet",
                                     _state_dir(spark, "review_stream", data_dir))


def episode_stream_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Episode scores kept current from the observation stream."""
    return jobs.episode_scores_stream(spark, data_dir, "observations.parquet",
                                      _state_dir(spark, "episode_stream", data_dir))


def listing_page_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct listing set kept current from the stream of fetched pages."""
    return jobs.listing_stream(spark, data_dir, "listing_pages.parquet",
                               _state_dir(spark, "listing_stream", data_dir))


def moderation_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Questions that the newest saved toxicity model scores above 0.3, queued for a human moderator.

    A newer model starts a queue of its own, so all scores in a queue come from one model.
    """
    run = saved_toxicity_model(spark, data_dir)
    return jobs.moderation_queue_stream(spark, data_dir, "questions.parquet", _state_dir(spark, "moderation_stream", f"{data_dir} {run}"),
                                        lambda questions: score_questions(questions, run))


# --- the same results in SQL -------------------------------------------------------

REVIEW_STREAM_COUNTS_SQL = """
SELECT business_id, count(*) AS n_reviews, avg(stars) AS mean_stars, max(date) AS last_date
FROM (SELECT DISTINCT ON (review_id) * FROM review) GROUP BY business_id
"""

EPISODE_STREAM_SCORES_SQL = EPISODE_SCORES_SQL
