"""Property checks on random inputs: split sizes, padding, ROC and AUC, legal moves, dedupe, UTM."""

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quarry.functions import grid
from quarry.functions.text import pad_left
from quarry.operators import metrics as m
from quarry.operators.splits import exact_split, split_sizes

SLOW = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


@SLOW
@given(n=st.integers(1, 400), test=st.sampled_from([0.0, 0.1, 0.2, 0.5]), val=st.sampled_from([0.0, 0.34]),
       parts=st.integers(1, 7))
def test_exact_split_sizes_and_partitioning(spark, n, test, val, parts):
    items = spark.range(n).select(F.concat(F.lit("k"), F.col("id").cast("string")).alias("k"))
    a = {r.k: r.split for r in exact_split(items, "k", test, val, seed=5).collect()}
    b = {r.k: r.split for r in exact_split(items.repartition(parts), "k", test, val, seed=5).collect()}
    n_test, n_val = split_sizes(n, test, val)
    assert a == b and len(a) == n
    assert sum(v == "test" for v in a.values()) == n_test
    assert sum(v == "val" for v in a.values()) == n_val


@SLOW
@given(lists=st.lists(st.lists(st.integers(1, 50), max_size=130), min_size=1, max_size=20),
       maxlen=st.sampled_from([1, 5, 100]))
def test_padding_is_exact(spark, lists, maxlen):
    df = spark.createDataFrame([(i, x) for i, x in enumerate(lists)], "i int, ids array<int>")
    got = {r.i: r.p for r in df.select("i", pad_left(F.col("ids"), maxlen).alias("p")).collect()}
    for i, x in enumerate(lists):
        want = ([0] * max(0, maxlen - len(x)) + x)[-maxlen:]
        assert got[i] == want


@SLOW
@given(rows=st.lists(st.tuples(st.integers(0, 1), st.integers(0, 20)), min_size=2, max_size=80))
def test_roc_monotone_and_auc_is_pairwise(spark, rows):
    df = spark.createDataFrame([("m", y, s / 20.0) for y, s in rows], "model_id string, label int, score double")
    curve = sorted(((r.threshold is not None, -(r.threshold or 0.0)), r.fpr, r.tpr) for r in m.roc_curve(df).collect())
    pts = [(f, t) for _, f, t in curve]
    assert all(a[0] <= b[0] and a[1] <= b[1] for a, b in zip(pts, pts[1:]) if None not in a + b)
    pos = [s for y, s in rows if y == 1]
    neg = [s for y, s in rows if y == 0]
    auc = m.roc_auc(df).first().auc
    if pos and neg:
        want = sum(1.0 if p > q else 0.5 if p == q else 0.0 for p in pos for q in neg) / (len(pos) * len(neg))
        assert math.isclose(auc, want, abs_tol=1e-12)
    else:
        assert auc is None


@SLOW
@given(player=st.tuples(st.integers(0, 9), st.integers(0, 9)),
       walls=st.lists(st.tuples(st.integers(0, 9), st.integers(0, 9)), max_size=12))
def test_legal_actions_match_brute_force(spark, player, walls):
    df = spark.createDataFrame([(list(player), [list(w) for w in walls])], "player array<int>, walls array<array<int>>")
    got = df.select(grid.legal_actions(F.col("player"), F.col("walls")).alias("l")).first().l
    want = []
    for a in range(1, 10):
        x, y = player[0] + 1 - (a - 1) // 3, player[1] + (a - 1) % 3 - 1
        if 0 <= x < 10 and 0 <= y < 10 and (x, y) not in set(walls):
            want.append(a)
    assert got == want


@SLOW
@given(rows=st.lists(st.tuples(st.sampled_from(["a", "b", None]), st.sampled_from([1, 2, None])), max_size=30))
def test_dedupe_is_idempotent(spark, rows):
    from quarry.operators.listings import LISTING_FIELDS, dedupe_listings
    data = [(a, "House", p, "2", 1.0, 100, None) for a, p in rows]
    df = spark.createDataFrame(data, "Address string, Building string, Price long, Beds string, Bathrooms double, "
                                     "Sqrft int, href string") if data else None
    if df is None:
        return
    once = sorted(map(tuple, dedupe_listings(df).collect()), key=str)
    twice = sorted(map(tuple, dedupe_listings(dedupe_listings(df)).collect()), key=str)
    assert once == twice == sorted(set(map(tuple, df.select(*LISTING_FIELDS).collect())), key=str)
