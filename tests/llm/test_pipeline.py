"""The whole way from documents to token ids, over small tables made up here."""

import corpus_pipeline
from tests.llm.test_operators import prose


def run(spark, folder, rows, items=()):
    """Ids of the documents that are left, in order; None comes last."""
    spark.createDataFrame([(i, t, lang, "x", len(t or "")) for i, t, lang in rows],
                          "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(list(items), "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return sorted((r["doc_id"] for r in corpus_pipeline.run(spark, str(folder)).collect()), key=lambda i: (i is None, i))


def test_one_of_repeated_rows_and_rows_without_id_stays(spark, tmp_path):
    twice, nameless, mixed, item = prose(1, 40), prose(2, 40), prose(3, 40), prose(4, 30)
    rows = [(1, twice), (1, twice), (None, nameless), (None, nameless), (None, mixed), (5, mixed), (None, "so " + item), (7, prose(5, 40)), (7, prose(6, 40)),
            (8, prose(7, 300)), (9, " ".join("other" if k in (90, 200) else w for k, w in enumerate(prose(7, 300).split())))]
    assert run(spark, tmp_path, [(i, t, "en") for i, t in rows], [(1, item)]) == [1, 5, 7, 7, 8, None]


def test_later_stages_compare_what_is_left_of_cut_texts(spark, tmp_path):
    one, two, own = prose(1, 300), prose(2, 300), prose(3, 40)
    quotes = [" ".join(text.split()[100:200]) for text in (one, two)]
    rows = [(1, one, "en"), (2, two, "en"), (3, f"{quotes[0]} {own}", "en"), (4, f"{quotes[1]} {own}", "en")]
    assert run(spark, tmp_path, rows, [(1, prose(9, 30))]) == [1, 2, 3]


def test_texts_stay_when_no_row_has_a_language(spark):
    docs = spark.createDataFrame([(1, prose(1, 40), None), (2, "日本語", None), (3, " 12 - 7", None), (4, "", None), (5, None, None)],
                                 "doc_id long, text string, lang string")
    assert [(r["doc_id"], r["lang"]) for r in corpus_pipeline.known_language(spark, docs, "").collect()] == [(1, None), (2, None)]


def test_columns_with_the_names_of_the_stages_own(spark):
    docs = spark.createDataFrame([(1, prose(1, 60), "en", 5, "a", 9, "b"), (2, prose(1, 60), "en", 5, "a", 9, "b")],
                                 "doc_id long, text string, lang string, row_id int, whole string, lines_removed int, row string")
    known = corpus_pipeline.known_language(spark, docs, "")
    assert known.columns == ["doc_id", "text", "lang", "row", "row_id"] and {r["row"] for r in known.collect()} == {"b"}
    cut = corpus_pipeline.new_lines(spark, docs.withColumn("n_chars", corpus_pipeline.F.lit(0)), "")
    assert [(r["doc_id"], r["whole"], r["row"]) for r in cut.collect()] == [(1, None, "b")]
