"""Cases that once gave wrong results."""

import os
import tempfile

from pyspark.sql import functions as F
from quarry.operators.listings import extract_listings
from quarry.operators.text import parse_word_vectors
from quarry.plans import history, streams


def _folder() -> str:
    return tempfile.mkdtemp(prefix="quarry-faults-")


def test_streams_read_tables_stored_as_folders(spark, sf001):
    folder = _folder()
    reviews = spark.read.parquet(f"{sf001}/review.parquet")
    reviews.repartition(3).write.parquet(f"{folder}/review.parquet")
    got = streams.review_stream_counts(spark, folder).agg(F.sum("n_reviews")).first()[0]
    assert got == reviews.select("review_id").distinct().count()


def test_a_card_is_read_once(spark):
    card = ("<div><span class='zsg-photo-card-price'><b title='a>b'>$250K</b></span><span class='zsg-photo-card-info'>2 bd 1.5 ba 1,200 sqft</span>"
            "<span class='zsg-photo-card-address'><!-- > -->12 Main St</span></div>")
    cards = spark.createDataFrame([("https://a.example/p", "t", 0, card), ("https://a.example/p", "t", 1, "<div></div>")],
                                  "url string, fetched_at string, pos int, card_html string")
    listings = extract_listings(cards)
    assert [tuple(r[3:9]) for r in listings.collect()] == [("12 Main St", "NA", 250000, "2", 1.5, 1200)]
    plan = listings._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1


def test_word_vectors_take_only_decimal_numbers(spark):
    lines = ["a 1.5 -2e3", "b 1.5f 2", "c 0x1p3 2", "d 1 2\t", "e 1e39 2", "f nan 2"]
    rows = spark.createDataFrame(list(enumerate(lines)), "line_no long, line string")
    assert [r["word"] for r in parse_word_vectors(rows, dim=2).where("accepted").collect()] == ["a"]


def test_log_without_success_marker_is_read(spark, sf001):
    log = f"{_folder()}/log"
    first = history.append_training_log(spark, sf001, log).count()
    os.rename(f"{log}/_SUCCESS", f"{log}/_stopped")  # as if the job had stopped just before
    history.append_training_log(spark, sf001, log)
    assert history.read_log(spark, log).count() == first
