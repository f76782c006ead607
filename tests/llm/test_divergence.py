"""Comparison of sources against SQL, over the given tables and rows made up here."""

import pytest

from quarry.llm import divergence
from tests.compare import assert_frames_match, duck, sql_rows


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_divergence_matches_sql(spark, data, request):
    folder = request.getfixturevalue(data)
    assert_frames_match(divergence.document_source_divergence(spark, folder), sql_rows(duck(folder), divergence.SOURCE_DIVERGENCE_SQL))


@pytest.mark.parametrize("terms_at_once", [3, 1000])
def test_odd_rows_and_split_vocabularies(spark, tmp_path, terms_at_once):
    texts = ["Hut hut baum", "baum-HUT Éclair éclair", "hut baum Éclair 9", None, "", "12 -", "Éclair zug zug " * 900]
    rows = [(t, lang, source, 1, "x") for lang in ("de", "fr", None) for source in ("a", None, "c") for t in texts[: 7 if source else 4]]
    rows += [("only one", "xx", "a", 1, "x"), (None, "yy", "a", 1, "x"), ("nothing", "yy", "b", 1, "x")] + rows[:3]
    docs = spark.createDataFrame(rows, "text string, lang string, source string, n int, terms string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    want = sql_rows(duck(str(tmp_path)), divergence.SOURCE_DIVERGENCE_SQL)
    assert_frames_match(divergence.source_divergence(docs, terms_at_once=terms_at_once), want)


def test_empty_table(spark):
    assert divergence.source_divergence(spark.createDataFrame([], "text string, lang string, source string")).count() == 0


def test_neighbouring_documents_share_rows(spark):
    docs = spark.createDataFrame([("de", "a", "hut Baum hut"), ("de", "a", "hut"), ("de", "b", "hut zug"), ("de", "a", "hut")] * 50,
                                 "lang string, source string, text string").coalesce(1)
    rows = [(r["source"], sorted(r["terms"])) for r in divergence.terms_by_part(docs, [("de", 1)], 3).collect()]
    assert sorted(rows, key=str) == sorted([
        ("a", ["baum"] * 50 + ["hut"] * 200), ("b", ["hut"] * 50 + ["zug"] * 50), *[(None, ["baum", "hut", "zug"])] * 3], key=str)


def test_repeated_terms_are_stored_once_for_each_power_of_two(spark):
    docs = spark.createDataFrame([("de", "a", "hut Baum hut"), ("de", "a", "hut"), ("de", "b", "hut zug"), ("de", "a", "hut")] * 50,
                                 "lang string, source string, text string").coalesce(1)
    rows = divergence.terms_by_part(docs, [("de", 1)], 3, fold=True).where("source IS NOT NULL").collect()
    assert sum(len(r["terms"]) for r in rows) == 3 + 3 + 3 + 3  # 50 and 200 have three bits each
    found = {}
    for r in rows:
        for term in r["terms"]:
            found[r["source"], term] = found.get((r["source"], term), 0) + r["times"]
    assert found == {("a", "baum"): 50, ("a", "hut"): 200, ("b", "hut"): 50, ("b", "zug"): 50}
