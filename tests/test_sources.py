import json
import os
import tempfile

from quarry.operators import listings as ls
from quarry.operators import relational as rel
from quarry.sources import files


def test_csv_round_trip_keeps_quotes_commas_and_newlines(spark):
    # made-up question rows with awkward text
    rows = [("a1", 'He said "no", then left', 0), ("b2", "two\nlines, here", 1), ("c3", None, 0)]
    df = spark.createDataFrame(rows, "qid string, question_text string, target int")
    path = tempfile.mkdtemp(prefix="csv-") + "/q"
    files.write_csv(df, path)
    back = files.read_csv(spark, path, df.schema, multiline=True)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)
    strings = files.read_csv_strings(spark, path, multiline=True)
    assert dict(strings.dtypes)["target"] == "string"


def test_episode_documents_in_both_forms(spark):
    steps = spark.createDataFrame(
        [(7, 1, "random", 5, [0, 0], [[1, 1]], [[2, 2]], [[3, 3]], False),
         (7, 0, "random", 2, [0, 1], [[1, 1]], [[2, 2]], [[3, 3]], False)],
        "episode_id long, t int, policy string, action int, player array<int>, monsters array<array<int>>, "
        "diamonds array<array<int>>, walls array<array<int>>, end_game boolean")
    path = tempfile.mkdtemp(prefix="ep-") + "/logs"
    files.write_episode_logs(steps, path)
    back = files.read_episode_logs(spark, path)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, steps.collect()))
    whole = tempfile.mkdtemp(prefix="ep-")
    docs = [json.loads(line) for name in os.listdir(path) if name.endswith(".json")
            for line in open(os.path.join(path, name))]
    with open(os.path.join(whole, "all.json"), "w") as fh:
        json.dump(docs, fh)
    again = files.read_episode_logs(spark, whole, whole_files=True)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, steps.collect()))


def test_union_preview_and_urls(spark):
    a = spark.createDataFrame([(1, "x")], "k int, v string")
    b = spark.createDataFrame([(2,)], "k int")
    empty = spark.createDataFrame([], "")
    u = rel.union_batches(a, empty, b)
    assert sorted(map(tuple, u.collect()), key=str) == [(1, "x"), (2, None)]
    assert [r.k for r in rel.preview(u, 1, ["k"]).collect()] == [1]
    areas = spark.createDataFrame([(n,) for n in ["Lincoln Park", "Loop", "Hyde Park", "Uptown", "Pilsen", "Bridgeport"]],
                                  "name string")
    urls = ls.page_urls(areas, "http://h.example/homes/for_sale/").collect()
    assert len(urls) == 18
    assert "http://h.example/homes/for_sale/Lincoln-Park-Chicago-IL/9_p/" in {r.url for r in urls}
