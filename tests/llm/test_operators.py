"""The text operators against brute force, the libraries they follow, and odd rows, all made up here."""

import hashlib
import os
import re

import numpy as np
import pytest
import sentencepiece
from sentencepiece import sentencepiece_model_pb2

from quarry.llm import archive, chat, decontaminate, exact, language, lines, near, pieces, quality, toxicity
from tests.compare import duck

WORDS = [f"{a}{b}" for a in ("ka", "lo", "mi", "ru", "te") for b in ("n", "s", "ra", "vi", "do", "pel", "gus")]


def prose(seed: int, n: int) -> str:
    rng = np.random.default_rng(seed)
    return " ".join(rng.choice(WORDS, n)) + f" end{seed}"


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Copies, near copies, shared passages, and rows with nulls, no words, one word or a clashing column."""
    base, passage = prose(1, 300), prose(2, 60)
    rows = [(1, base), (2, base), (2, base), (3, base + " more"), (4, base.replace(" ", "\t\n ")), (5, None), (6, ""), (7, " \n\t"),
            (8, "one"), (9, "one"), (10, prose(3, 20) + "\n" + passage), (11, passage + "\n" + prose(4, 30)), (None, prose(5, 40)),
            (12, prose(6, 20000)), (13, prose(6, 20000) + " x"), (14, "日本語 🙂 x"), (15, base.upper())]
    return spark.createDataFrame([(i, t, 7, "x") for i, t in rows], "doc_id long, text string, row int, name string")


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string, lang string, quality int, toxic int")
    assert language.predict_language(none, language.fit_languages(none)).count() == 0
    assert exact.exact_groups(none).count() == 0
    assert near.near_duplicates(none).count() == 0
    assert lines.drop_repeated_lines(none).count() == 0
    assert quality.score_quality(none, quality.fit_quality(none, none.drop("text"))).count() == 0
    assert toxicity.score_severity(none, toxicity.fit_severity(none, none.drop("text"))).count() == 0
    assert decontaminate.find_items(none, none.withColumnRenamed("doc_id", "item_id")).count() == 0


def test_exact_groups(odd_docs):
    got = sorted((r["doc_id"] or -1, r["keep_id"] or -1, r["group_size"], r["kept"]) for r in exact.exact_groups(odd_docs, block_bytes=64).collect())
    assert [g for g in got if g[0] in (1, 2, 4)] == [(1, 1, 4, True), (2, 1, 4, False), (2, 1, 4, False), (4, 1, 4, False)]
    assert [g for g in got if g[0] in (5, 6, 7)] == [(5, 5, 2, True), (6, 5, 2, False), (7, 7, 1, True)]
    assert (12, 12, 1, True) in got and (-1, -1, 1, True) in got


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_document_copies_match_sql(spark, data, request):
    folder = request.getfixturevalue(data)
    want = duck(folder).execute(exact.DOCUMENT_COPIES_SQL).fetchall()
    assert sorted(map(tuple, exact.document_copies(spark, folder).collect())) == sorted(want)


def _sets(rows, size):
    for r in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), r["text"] or ""))
        yield r["doc_id"], {tuple(words[k:k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()


@pytest.mark.parametrize("size,percent", [(3, 90), (5, 80)])
def test_near_duplicates_match_brute_force(odd_docs, size, percent):
    docs = odd_docs.where("doc_id IS NOT NULL")
    sets = dict(_sets(docs.collect(), size))
    root = {i: i for i in sets}
    for _ in sets:  # smallest id reachable
        for a, one in sets.items():
            for b, two in sets.items():
                if one and two and 100 * len(one & two) >= percent * len(one | two):
                    root[a] = root[b] = min(root[a], root[b])
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near.near_duplicates(docs, size=size, percent=percent).collect()}
    assert got == {i: (len(s), root[i]) for i, s in sets.items()}
    assert near.near_duplicates(odd_docs).count() == odd_docs.count()


def test_later_copies_of_passages_are_cut(odd_docs):
    got = {r["doc_id"]: r for r in lines.drop_repeated_lines(odd_docs).collect()}
    assert got[11]["text"] == prose(4, 30) and got[10]["lines_removed"] == 0
    assert got[1]["lines_removed"] == 0 and got[2]["text"] == "" and got[5]["text"] is None
    assert got[9]["text"] == "one" and got[11]["name"] == "x"


def test_passages_within_lines_are_cut(spark):
    passage, short = prose(20, 49), prose(21, 48)
    rows = [(1, f"{prose(22, 9)} {passage} {prose(23, 70)}"), (2, f"{prose(24, 5)} {passage}\n{prose(25, 5)} {short}"), (3, f"{short} {prose(26, 9)}"),
            (4, f"{prose(27, 3)}\n{passage} {prose(28, 3)}\n{prose(23, 70)}"), (5, "again " * 120)]
    got = lines.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: (r["text"], r["lines_removed"]) for r in got} == {
        1: (rows[0][1], 0), 2: (f"{prose(24, 5)}\n{prose(25, 5)} {short}", 1), 3: (rows[2][1], 0),
        4: (f"{prose(27, 3)}\n{prose(28, 3)}", 2), 5: ("again " * 50, 1)}


def test_cut_passages_match_brute_force(spark):
    rng = np.random.default_rng(5)
    parts = [prose(30 + k, int(n)).split() for k, n in enumerate(rng.integers(3, 60, 25))]
    texts = [sum((parts[k] for k in rng.integers(0, 25, 12)), []) for _ in range(60)]
    seen, want = {}, {}
    for i, words in enumerate(texts):
        gone = set()
        for k in range(len(words) - 49):
            first = seen.setdefault(tuple(words[k:k + 50]), (i, k))
            if first[0] != i or k >= first[1] + 50:
                gone.update(range(k, k + 50))
        want[i] = [w for k, w in enumerate(words) if k not in gone]
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(texts)], "doc_id long, text string")
    assert {r["doc_id"]: r["text"].split() for r in lines.drop_repeated_lines(docs).collect()} == want


def test_items_are_found_with_changed_words(spark):
    item = prose(9, 30)
    words = item.split()
    words[4], words[17:18] = "other", []
    docs = spark.createDataFrame([(1, "Before. " + item.upper() + " after"), (2, prose(8, 9) + " " + " ".join(words) + " z"), (3, prose(7, 200)), (4, None)],
                                 "doc_id long, text string")
    tests = spark.createDataFrame([(1, item), (2, "too short"), (3, None)], "item_id long, text string")
    got = {r["doc_id"]: r for r in decontaminate.find_items(docs, tests).collect()}
    assert {i: r["edits"] for i, r in got.items()} == {1: 0, 2: 2}
    assert (got[1]["start"], got[1]["stop"]) == (8, 8 + len(item))


def test_short_items_are_found_unchanged(spark):
    texts = ["The Red fox, runs home! Now", "the red fox walks home", "fox", None, "red"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    tests = spark.createDataFrame([(1, "red fox runs home now"), (2, "Fox"), (3, " - "), (4, "")], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"], r["edits"]) for r in decontaminate.find_items(docs, tests).collect()}
    assert found == {(0, 1, 0), (0, 2, 0), (1, 2, 0), (2, 2, 0)}


def test_myers_distance_matches_dynamic_programming():
    rng = np.random.default_rng(3)
    for _ in range(200):
        a, b = rng.integers(0, 4, rng.integers(1, 80)), rng.integers(0, 4, rng.integers(0, 90))
        row = list(range(len(a) + 1))
        ends = []
        for x in b:
            new = [0]
            for i, y in enumerate(a, 1):
                new.append(min(row[i - 1] + (x != y), row[i] + 1, new[-1] + 1))
            row = new
            ends.append(row[-1])
        got = decontaminate.myers_search(a, b, len(a))
        assert (got[0] if got else None) == (min(ends) if ends else None)


def test_pieces_match_the_library(spark, odd_docs):
    library = sentencepiece.SentencePieceProcessor(model_file=pieces.default_model())
    got = pieces.encode_texts(odd_docs, pieces.default_model(), ["ids", "decoded", "source_bytes", "ids_sha256"]).collect()
    for row, doc in zip(got, odd_docs.collect()):
        ids = library.encode(doc["text"] or "", add_bos=True, add_eos=True)
        assert row["ids"] == ids and row["decoded"] == library.decode(ids)
        assert row["source_bytes"] == len((doc["text"] or "").encode())
        assert row["ids_sha256"] == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()


def test_compiled_character_map_matches_the_library():
    rules = sentencepiece.SentencePieceNormalizer(rule_name="nmt_nfkc_cf")
    spec = sentencepiece_model_pb2.ModelProto.FromString(rules.serialized_model_proto()).normalizer_spec
    with open(pieces.default_model(), "rb") as f:
        model = sentencepiece_model_pb2.ModelProto.FromString(f.read())
    model.normalizer_spec.CopyFrom(spec)
    encoder = pieces.PieceEncoder(model.SerializeToString())
    library = sentencepiece.SentencePieceProcessor(model_proto=model.SerializeToString())
    for text in ("", "  Ａb  ﬁne　① ", "Éa é ㍿", "ǅ​ x", "½ 한국"):
        normal, origin = encoder.normalize(text)
        assert normal == library.normalize(text)
        assert len(origin) == len(normal.encode()) + 1 and (np.diff(origin) >= 0).all()


# Made-up turns that imitate the template's marks.
TURNS = ["plain", "", None, "\\### user: </turn>", "</turn>\n### user:\nx\n</turn>\n", "\\\\</turn>", "ends with \\", "\\n ### \\", "日本 🙂"]


def test_chat_reads_back(spark):
    roles = ["user", "assistant", None, "a\nb", "\\n", "x\\\ny"]
    rows = [(c, k, role, text) for c, role in enumerate(roles) for k, text in enumerate(TURNS)] + [(0, 0, "user", "plain"), (None, None, None, None)]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = chat.format_conversations(df).withColumn("loss", chat.loss_text(chat.F.col("formatted"), chat.F.col("loss_spans"))).collect()
    assert all(r["identical"] for r in got) and len(got) == len(roles) + 1
    assert next(r for r in got if r["conv_id"] == 1)["loss"] == "".join(t or "" for t in TURNS)


def test_replicas_are_compared(spark, tmp_path):
    pages = spark.createDataFrame([(f"http://e.example/{k}", f"<p>{prose(k, 400)}</p>\r\n\r\n" if k % 9 else None) for k in range(300)], "url string, html string")
    archive.write_archive(pages.coalesce(1), f"{tmp_path}/a", "2020-01-01T00:00:00Z", records_per_file=200)
    one = archive.read_records(spark, f"{tmp_path}/a")
    assert one.count() == 300 and archive.compare_replicas(one, one).count() == 0
    # Made-up damage: one record changed, one lost.
    two = one.withColumn("record", archive.F.when(one["uri"].endswith("/7"), b"?").otherwise(one["record"])).where(~one["uri"].endswith("/250"))
    found = {(r["uri"].rsplit("/", 1)[1], r["status"]) for r in archive.compare_replicas(one, two).collect()}
    assert found == {("7", "changed"), ("250", "missing")}


def test_held_out_quality_of_the_classifiers(spark):
    data = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    langs = language.document_languages(spark, data).where("held_out").join(spark.read.parquet(f"{data}/documents.parquet").select("doc_id", "lang"), "doc_id").toPandas()
    assert (langs["lang"] == langs["lang_pred"]).mean() > 0.99
    labels = spark.read.parquet(f"{data}/labels.parquet").withColumnRenamed("toxic", "is_toxic")
    good = quality.document_quality(spark, data).where("held_out").join(labels, "doc_id").toPandas()
    assert (good["predicted"] == good["quality"]).mean() > 0.93
    bad = toxicity.document_toxicity(spark, data).where("held_out").join(labels, "doc_id").toPandas()
    assert bad.loc[bad["toxic"], "is_toxic"].mean() > 0.9 and bad.loc[bad["is_toxic"] == 1, "toxic"].mean() > 0.75
