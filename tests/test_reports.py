"""Rating and price history, source files and resumed training."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quarry.operators.listings import price_history
from quarry.plans.source_files import load_source_files


def test_price_history(spark):
    # made-up sightings: a cut, two prices at one time, a repeated row, missing values
    day = [dt.datetime(2020, 1, d) for d in range(1, 5)]
    rows = [("a", 300, day[0]), ("a", 300, day[0]), ("a", 280, day[2]), ("a", 290, day[2]), ("a", 310, day[1]),
            ("b", 5, day[3]), (None, 5, day[3]), ("c", None, day[0])]
    got = price_history(spark.createDataFrame(rows, "href string, Price long, fetched_at timestamp")).orderBy("href")
    assert [tuple(r)[3:] for r in got.collect()] == [(300, 280, -20, 4), (5, 5, 0, 1)]


def test_source_files(spark, tmp_path):
    # made-up file: leading zeros, an empty field, quotes, a comma and a line break inside quotes
    (tmp_path / "questions.csv").write_text('qid,question_text,target\n007,"a ""b"", c\nd ",1\n8,,0\n8,"",0\n')
    (tmp_path / "review.json").write_text('{"review_id": "1", "stars": 4.0, "text": ""}\n{"review_id": "2", "stars": "NaN"}\n')
    report = load_source_files(spark, {"questions": f"{tmp_path}/questions.csv", "review": f"{tmp_path}/review.json"})
    got = {(r.table_name, r.column_name): tuple(r)[2:] for r in report.collect()}
    assert got["questions", "qid"] == ("csv", 3, 0, 2, 5)
    assert got["questions", "question_text"] == ("csv", 3, 2, 1, 11)
    assert got["questions", "target"] == ("csv", 3, 0, 2, None)
    assert got["review", "text"] == ("json", 2, 1, 1, 0)
    assert got["review", "stars"] == ("json", 2, 0, 2, None)
    assert got["review", "date"] == ("json", 2, 2, 0, 0)
