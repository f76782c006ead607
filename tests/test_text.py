import pytest
from pyspark.ml.feature import StopWordsRemover

from quarry.functions.text import ENGLISH_STOP_WORDS
from quarry.operators import text as tx
from quarry.plans import question_text as qt


def test_stop_word_list_is_sparks(spark):
    assert list(ENGLISH_STOP_WORDS) == StopWordsRemover.loadDefaultStopWords("english")


def test_tokenizers(spark):
    df = spark.createDataFrame([(1, " A  b, c  "), (2, ""), (3, "  ")], "id int, text string")
    got = {r.id: r.tokens for r in tx.whitespace_tokens(df, "text").collect()}
    assert got == {1: ["", "a", "", "b,", "c"], 2: [""], 3: []}
    q = spark.createDataFrame([("1", "Don't stop-now!"), ("2", None)], "qid string, question_text string")
    got = {r.qid: r.tokens for r in qt.tokenize_questions(q).collect()}
    assert got == {"1": ["don't", "stop", "now"], "2": ["na"]}


def test_vocabulary_and_padding(spark):
    df = spark.createDataFrame([("q1", ["b", "a", "a", "c"])], "qid string, tokens array<string>")
    vocab = {r.word: r.id for r in tx.fit_vocabulary(df, ["qid"], "tokens", num_words=3).collect()}
    assert vocab == {"a": 1, "b": 2}
    seqs = spark.createDataFrame([("x", ["a", "b", "zz"]), ("y", ["zz"]), ("z", [])],
                                 "qid string, tokens array<string>")
    voc = spark.createDataFrame([("a", 1), ("b", 2)], "word string, id int")
    got = {r.qid: (r.ids, r.n_known) for r in tx.encode_sequences(seqs, voc, "qid", maxlen=3).collect()}
    assert got == {"x": ([0, 1, 2], 2), "y": ([0, 0, 0], 0), "z": ([0, 0, 0], 0)}


def test_document_vector_halves_known_word(spark):
    vecs = spark.createDataFrame([("good", [2.0, 4.0])], "word string, vector array<float>")
    toks = spark.createDataFrame([("r1", ["good", "zzz"]), ("r2", [])], "review_id string, filtered array<string>")
    got = {r.review_id: (r.vector, r.n_known) for r in tx.document_vectors(toks, vecs, "review_id", dim=2).collect()}
    assert got == {"r1": ([1.0, 2.0], 1), "r2": ([0.0, 0.0], 0)}


def test_word_vectors_are_sent_as_stored(spark, monkeypatch):
    """Every Python worker holds a copy of the table, so it isn't sent in a wider type."""
    sent, broadcast = [], type(spark.sparkContext).broadcast
    monkeypatch.setattr(type(spark.sparkContext), "broadcast", lambda self, value: sent.append(value) or broadcast(self, value))
    vectors = spark.createDataFrame([("a", [0.1, 2.0]), ("b", [3.0, 4.0])], "word string, vector array<float>")
    rows = spark.createDataFrame([(k, ["a", "b", "c", "a"]) for k in range(3000)], "k int, filtered array<string>")
    found = tx.document_vectors(rows, vectors, "k", dim=2).select("vector", "n_known").distinct().collect()
    assert [matrix.itemsize for _, matrix in sent] == [4]
    assert len(found) == 1 and found[0]["n_known"] == 3 and found[0]["vector"] == pytest.approx([0.8, 2.0], abs=1e-7)


def test_embedding_matrix_uses_pretrained_and_draws(spark, sf001):
    m = qt.embedding_matrix(spark, sf001).collect()
    vectors = {r.word: r.vector for r in qt.word_vectors(spark, sf001).collect()}
    assert m and min(r.id for r in m) == 0
    for r in m:
        assert len(r.vector) == 300
        if r.pretrained:
            assert r.vector == pytest.approx(vectors[r.word])
        else:
            assert r.word not in vectors
    again = {r.id: r.vector for r in qt.embedding_matrix(spark, sf001).collect()}
    assert all(again[r.id] == r.vector for r in m)


def test_document_vector_paths_agree(spark, sf001):
    reviews = spark.read.parquet(f"{sf001}/review.parquet").select("review_id", "text").filter("text IS NOT NULL") \
        .dropDuplicates(["review_id"])
    toks = tx.remove_stop_words(tx.whitespace_tokens(reviews, "text"), "tokens", "filtered").select("review_id", "filtered")
    vecs = qt.word_vectors(spark, sf001)
    a = {r.review_id: r for r in tx._document_vectors_broadcast(toks, vecs, "review_id", "filtered", 300).collect()}
    b = {r.review_id: r for r in tx._document_vectors_join(toks, vecs, "review_id", "filtered", 300).collect()}
    assert a.keys() == b.keys()
    for k, r in a.items():
        assert (r.n_tokens, r.n_known) == (b[k].n_tokens, b[k].n_known)
        assert r.vector == pytest.approx(b[k].vector, abs=1e-9)
