"""Resampling against features, gains and draws worked out one by one, over rows made up here."""

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest

from quarry.llm import resampling
from tests.compare import assert_frames_match, duck, sql_rows
from tests.llm.test_operators import prose


def features(text, longest):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return words, [" ".join(words[k:k + n]) for n in range(1, longest + 1) for k in range(len(words) - n + 1)]


def expected(docs, target, longest, buckets, percent, least_words):
    def count(texts):
        return Counter(zlib.crc32(f.encode()) % buckets for t in texts for f in features(t, longest)[1])
    s, t = count(x for _, x in docs), count(target)
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets)))) for b in range(buckets)]
    rows = []
    for i, text in docs:
        words, found = features(text, longest)
        weight = sum(gain[zlib.crc32(f.encode()) % buckets] for f in found)
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        rows.append([i, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None, len(words)])
    able = sorted((r for r in rows if r[5] >= least_words), key=lambda r: (-r[3], r[0]))
    for place, row in enumerate(able[:percent * len(able) // 100]):
        row[4] = place + 1
    return sorted(map(tuple, rows))


@pytest.mark.parametrize("longest", [1, 3])
def test_draw_matches_brute_force(spark, longest):
    docs = [(k, prose(k % 25, 10 + k)) for k in range(60)] + [(100, None), (101, ""), (102, " -- "), (103, "É É9\x00b C"), (104, prose(3, 30000))]
    target = [prose(3, 50), None, "É b"]
    df = spark.createDataFrame([(i, t, 1, 2) for i, t in docs], "doc_id long, text string, weight int, id int")
    got = resampling.resample(df, spark.createDataFrame([(t,) for t in target], "text string"), longest=longest, buckets=50, percent=30)
    assert sorted(map(tuple, got.collect())) == expected(docs, target, longest, 50, 30, 20)


def test_repeated_rows_missing_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, prose(1, 30)), (1, prose(1, 30)), (None, prose(2, 30))], "doc_id long, text string")
    got = resampling.resample(docs, docs.limit(0), percent=100).collect()
    assert sorted(r["rank"] for r in got) == [1, 2, 3]
    assert len({r["score"] for r in got if r["doc_id"] == 1}) == 1
    assert resampling.resample(docs.limit(0), docs).count() == 0


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_benchmark_like_documents_match_sql(spark, data, request):
    folder = request.getfixturevalue(data)
    con = duck(folder)
    con.create_function("crc32", lambda s: zlib.crc32(s.encode()), ["VARCHAR"], "BIGINT")
    got = resampling.benchmark_like_documents(spark, folder).drop("n_words")
    assert_frames_match(got, sql_rows(con, resampling.BENCHMARK_LIKE_DOCUMENTS_SQL))
