import tempfile

import duckdb
import pytest
from quarry.plans import streams as sp
from quarry.streaming import jobs
from tests.compare import assert_frames_match, duck, sql_rows
from tests.conftest import data_root


def _chunks(src: str, table: str, n: int, order: str) -> str:
    """Copy a table into n Parquet files in log order, so a stream sees it arrive in pieces."""
    out = tempfile.mkdtemp(prefix="stream-src-")
    con = duckdb.connect()
    rows = con.execute(f"SELECT count(*) FROM '{src}/{table}.parquet'").fetchone()[0]
    size = max(1, -(-rows // n))
    for i in range(n):
        con.execute(f"COPY (SELECT * FROM '{src}/{table}.parquet' ORDER BY {order} LIMIT {size} OFFSET {i * size}) "
                    f"TO '{out}/{table}-{i:03d}.parquet' (FORMAT parquet)")
    return out


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_review_counts_match_sql(spark, which):
    data_dir = f"{data_root()}/{which}"
    assert_frames_match(sp.review_stream_counts(spark, data_dir), sql_rows(duck(data_dir), sp.REVIEW_STREAM_COUNTS_SQL))


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_episode_stream_matches_batch(spark, which):
    data_dir = f"{data_root()}/{which}"
    assert_frames_match(sp.episode_stream_scores(spark, data_dir), sql_rows(duck(data_dir), sp.EPISODE_STREAM_SCORES_SQL))


def test_streams_in_pieces_and_restart(spark, sf001):
    src = _chunks(sf001, "review", 4, "date DESC")
    out = tempfile.mkdtemp(prefix="stream-out-")
    first = jobs.review_counts_stream(spark, src, "review-*.parquet", out, max_files=1)
    expected = sql_rows(duck(sf001), sp.REVIEW_STREAM_COUNTS_SQL)
    assert_frames_match(first, expected)
    again = jobs.review_counts_stream(spark, src, "review-*.parquet", out, max_files=1)
    assert_frames_match(again, expected)

    src = _chunks(sf001, "observations", 3, "logged_at DESC")
    out = tempfile.mkdtemp(prefix="stream-out-")
    scores = jobs.episode_scores_stream(spark, src, "observations-*.parquet", out, max_files=1)
    assert_frames_match(scores, sql_rows(duck(sf001), sp.EPISODE_STREAM_SCORES_SQL))
