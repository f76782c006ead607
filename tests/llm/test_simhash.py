"""SimHash groups against fingerprints and links worked out one by one, over rows made up here."""

import random

import pytest
import xxhash

from quarry.llm import simhash
from tests.llm.test_operators import prose


def plain_fingerprint(text, size):
    words = (text or "").encode().lower().split()
    runs = [b" ".join(words[k:k + size]) for k in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def smallest_reachable(marks):
    """Smallest id reachable over links of at most three bits; ids and marks in parallel lists of pairs."""
    root = {i: i for i, _ in marks}
    changed = True
    while changed:
        changed = False
        for i, a in marks:
            for j, b in marks:
                if (a ^ b).bit_count() <= 3 and root[j] < root[i]:
                    root[i], changed = root[j], True
    return root


@pytest.mark.parametrize("size", [3, 5])
def test_groups_match_brute_force(spark, size):
    base = prose(1, 3000).split()
    rows = [(1, None), (2, ""), (3, " \n\t"), (4, "one"), (5, "ONE"), (6, "日本語 🙂 É"), (7, "a b c"), (8, "a\tb\n c"), (9, prose(2, 40000))]
    for k in range(60):  # copies with ever more changed words
        rows.append((10 + k, " ".join("other" if at % 997 < k // 4 else w for at, w in enumerate(base))))
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, mark string, root int")
    marks = [(i, plain_fingerprint(t, size)) for i, t in rows]
    root = smallest_reachable(marks)
    got = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in simhash.simhash_groups(docs, size=size).collect()}
    assert got == {i: (f"{m:016x}", root[i]) for i, m in marks}


def test_every_pair_of_similar_fingerprints_is_connected(spark):
    rng = random.Random(7)
    marks = {0}
    for _ in range(40):  # clouds around centres that share a half with each other
        centre = rng.choice(sorted(marks)) & 0xFFFFFFFF | rng.getrandbits(32) << 32
        marks |= {centre ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 5))) for _ in range(12)}
    root = smallest_reachable([(m - (m >> 63 << 64), m) for m in marks])
    nodes = spark.createDataFrame([(m, rng.randint(1, 9)) for m in root], "mark long, copies long")
    spark.sparkContext.setCheckpointDir(spark.conf.get("spark.checkpoint.dir"))
    got = {r["node"]: r["root"] for r in simhash.similar_fingerprints(nodes).collect()}
    assert got == {m: r for m, r in root.items() if m != r}


def test_repeated_rows_missing_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(5, "same words here"), (5, "same words here"), (None, "same words here"), (None, "quite other words")],
                                 "key long, body string")
    got = [(r["key"], r["component_id"]) for r in simhash.simhash_groups(docs, "key", "body").collect()]
    assert sorted(got, key=str) == sorted([(5, 5), (5, 5), (None, 5), (None, None)], key=str)
    assert simhash.simhash_groups(docs.limit(0), "key", "body").count() == 0
