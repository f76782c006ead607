"""Groups of near-duplicate texts: an exact join on the Jaccard similarity of word shingles.

Each text is the set of its hashed shingles.  Shingles are put in one global
order, rare ones first, and a text is found by a prefix of its shingles.  The more
candidates a prefix is expected to bring, the longer it is made, and the more
shingles must two prefixes share before their sets are compared.

Equal sets are one node.  For each shingle, the most typical node that has it is compared
with the others; most groups of copies are connected by that.  Only pairs that are
not connected yet are looked at again, so no group is expanded into all its pairs.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.components import connected_components
from quarry.llm.sieve import with_possible, without
from quarry.llm.words import blocks, hash_shingles, hash_words, mix, text_buffer, with_columns
from quarry.session import job_dir
from quarry.sources.tables import table_path

_COUNT_BITS = 21  # counters of shingle frequency
_PIECES = 64  # in which the counters are added up
_PICK_BITS = 23  # bits of the filter that picks texts for comparison
_MOST_SHARED = 5
_SHINGLE_BYTES = 5  # of each hash, when two sets are compared
_SALT = np.uint64(0x5851F42D4C957F2D)


def _shingles(column: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """First row, all shingles and the place of each row's first one, block by block."""
    data, offsets = text_buffer(column)
    for low, high in blocks(offsets):
        words, _, _, firsts = hash_words(data, offsets[low:high + 1])
        found, row = hash_shingles(words, firsts, size)
        yield low, found, np.searchsorted(row, np.arange(high - low + 1))


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])] if len(values) else values


def _key(shingles: np.ndarray) -> tuple[int, int]:
    """128 bits that name a set."""
    return int(mix(shingles).sum().view(np.int64)), int(mix(shingles ^ _SALT).sum().view(np.int64))


def shingle_frequencies(texts: DataFrame, size: int) -> np.ndarray:
    """How often the shingles of each counter occur over all texts.

    Every task counts all its shingles in a table of fixed size.  The tables are
    added up piece by piece, first in groups of tasks, so no task gets them all.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << _COUNT_BITS, np.uint32)
        for batch in batches:
            for _, found, _ in _shingles(batch.column(0), size):
                np.add.at(counts, (found >> np.uint64(64 - _COUNT_BITS)).astype(np.int64), np.uint32(1))
        pieces = counts.reshape(_PIECES, -1)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(_PIECES)), pa.array([_packed(p) for p in pieces], pa.binary())],
                                         names=["piece", "counts"])

    def add(table: pa.Table) -> pa.Table:
        total = np.zeros((1 << _COUNT_BITS) // _PIECES, np.uint64)
        for counts in table["counts"]:
            total += _unpacked(counts.as_py())
        return pa.table({"piece": table["piece"][:1], "counts": pa.array([_packed(total)], pa.binary())})

    schema = "piece long, counts binary"
    found = texts.select("text").mapInArrow(run, schema).withColumn("tasks", F.floor(F.spark_partition_id() / 64))
    found = found.groupBy("piece", "tasks").applyInArrow(add, schema).groupBy("piece").applyInArrow(add, schema).toArrow()
    out = np.zeros((_PIECES, (1 << _COUNT_BITS) // _PIECES), np.float32)
    for piece, counts in zip(found["piece"].to_pylist(), found["counts"].to_pylist()):
        out[piece] = _unpacked(counts)
    return out.ravel()


def _packed(counts: np.ndarray) -> bytes:
    return zlib.compress(counts.astype(np.uint64).tobytes(), 1)


def _unpacked(counts: bytes) -> np.ndarray:
    return np.frombuffer(zlib.decompress(counts), np.uint64)


def _prefix(shingles: np.ndarray, frequency: np.ndarray, usual: float, percent: int) -> tuple[np.ndarray, float]:
    """First shingles of a set, so many that every similar set's prefix shares some of them, and how common they are.

    One shingle is the least to share; the frequency of the prefix, against the ``usual`` one,
    asks for more.
    """
    often = frequency[shingles >> np.uint64(64 - _COUNT_BITS)]
    order = np.argsort(often, kind="stable")
    overlap = -(-percent * len(shingles) // 100)
    base = len(shingles) - overlap
    shared = 1 + int(np.log2(1 + often[order[:base + 1]].mean() / usual))
    shared = min(shared, _MOST_SHARED, overlap)
    order = order[:base + shared]
    return shingles[order], float(np.log1p(often[order]).mean())


def describe_sets(texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Per text: ``id``, size ``n`` and key ``k1``, ``k2`` of its set, the set's prefix and how ``typical`` it is.

    Of copies with changes, the least changed have the most common prefix.
    """
    shared = texts.sparkSession.sparkContext.broadcast(shingle_frequencies(texts, size))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequency = shared.value
        usual = max(float(frequency.mean()), 1.0)
        for batch in batches:
            for low, found, edges in _shingles(batch.column(1), size):
                n, keys, prefix, typical = [], [], [], []
                for a, b in zip(edges, edges[1:]):
                    own = _distinct(found[a:b])
                    n.append(len(own))
                    keys.append(_key(own))
                    first, common = _prefix(own, frequency, usual, percent) if len(own) else (own, 0.0)
                    prefix.append(first)
                    typical.append(common)
                stops = np.concatenate([[0], np.cumsum([len(p) for p in prefix])])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[low:low + len(n)], pa.array(n, pa.int64()), pa.array([k[0] for k in keys], pa.int64()),
                     pa.array([k[1] for k in keys], pa.int64()),
                     pa.ListArray.from_arrays(pa.array(stops.astype(np.int32)), pa.array(np.concatenate(prefix).view(np.int64))),
                     pa.array(typical, pa.float64())],
                    names=["id", "n", "k1", "k2", "prefix", "typical"])

    return texts.select("id", "text").mapInArrow(run, with_columns(
        texts.select("id").schema, "n long, k1 long, k2 long, prefix array<long>, typical double"))


def _picked(ids: DataFrame) -> np.ndarray:
    """A filter of fixed size that lets pass at least the texts with these ids."""
    place = F.pmod(F.xxhash64("id"), F.lit(1 << _PICK_BITS))
    rows = (ids.select(place.alias("p")).groupBy(F.floor(F.col("p") / 64).alias("word"))
            .agg(F.bit_or(F.expr("shiftleft(1L, cast(p % 64 AS INT))")).alias("bits")).toArrow())
    words = np.zeros(1 << _PICK_BITS - 6, np.int64)
    words[rows["word"].to_numpy()] = rows["bits"].to_numpy()
    return words


def _read(stored: bytes) -> np.ndarray:
    out = np.zeros((len(stored) // _SHINGLE_BYTES, 8), np.uint8)
    out[:, :_SHINGLE_BYTES] = np.frombuffer(stored, np.uint8).reshape(-1, _SHINGLE_BYTES)
    return out.view(np.uint64)[:, 0]


def promising(pairs: DataFrame, percent: int) -> DataFrame:
    """Node pairs ``a``, ``b`` whose sets can be similar, given their sizes and the ``shared`` shingles of their prefixes.

    The set whose prefix ends first shares nothing else than ``shared`` and what
    comes after its prefix.
    """
    overlap = F.ceil((F.col("n_a") + F.col("n_b")) * percent / (100 + percent))
    return pairs.where(F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * percent).where(
        F.col("shared") >= overlap - F.greatest(F.col("n_a") - F.col("p_a"), F.col("n_b") - F.col("p_b"))).select("a", "b")


def similar_pairs(near: DataFrame, nodes: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Those of the node pairs ``a``, ``b`` whose sets are similar, compared in full."""
    wanted = near.select(F.explode(F.array("a", "b")).alias("node")).distinct().join(nodes, "node").select("node", "id", "k1", "k2").checkpoint()
    shared = texts.sparkSession.sparkContext.broadcast(_picked(wanted))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        picked = shared.value.view(np.uint64)
        for batch in batches:
            place = batch.column(0).to_numpy() % (1 << _PICK_BITS)
            chosen = np.flatnonzero(picked[place >> 6] >> (place & 63).astype(np.uint64) & np.uint64(1))
            for low, found, edges in _shingles(batch.column(1).take(pa.array(chosen)), size):
                own = [_distinct(found[a:b]) for a, b in zip(edges, edges[1:])]
                keys = [_key(s) for s in own]
                yield pa.RecordBatch.from_arrays([pa.array([k[0] for k in keys], pa.int64()), pa.array([k[1] for k in keys], pa.int64()),
                                                  pa.array([s.view(np.uint8).reshape(-1, 8)[:, :_SHINGLE_BYTES].tobytes() for s in own], pa.binary())], names=["k1", "k2", "shingles"])

    full = (texts.select(F.xxhash64("id").alias("mark"), "text").mapInArrow(sets, "k1 long, k2 long, shingles binary")
            .join(wanted.select("node", "k1", "k2"), ["k1", "k2"])
            .groupBy("k1", "k2").agg(F.first("node").alias("node"), F.first("shingles").alias("shingles")).select("node", "shingles").checkpoint())
    both = (near.join(full.select(F.col("node").alias("a"), F.col("shingles").alias("of_a")), "a")
            .join(full.select(F.col("node").alias("b"), F.col("shingles").alias("of_b")), "b"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = np.zeros(batch.num_rows, bool)
            for k, (one, two) in enumerate(zip(batch.column(2), batch.column(3))):
                one, two = (_read(x.as_py()) for x in (one, two))
                every = len(_distinct(np.concatenate([one, two])))
                keep[k] = 100 * (len(one) + len(two) - every) >= percent * every
            yield pa.RecordBatch.from_arrays([batch.column(k).filter(pa.array(keep)) for k in range(2)], names=["a", "b"])

    return both.select("a", "b", "of_a", "of_b").mapInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 5, percent: int = 80) -> DataFrame:
    """One row per input row: its id, ``n_shingles`` and ``component_id``.

    A text's set holds its distinct runs of ``size`` words (A-Z folded, words end at
    white space), or all its words as one run if it has fewer.  Texts are linked
    if their sets' Jaccard similarity is at least ``percent`` / 100, and
    ``component_id`` is the smallest id reachable over links.  A null text or one
    without words is linked with nothing and keeps its own id.  Repeated rows are
    copies of each other.  Null ids are passed over when the smallest is sought.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    job_dir(docs.sparkSession, "near")  # makes sure that there is a checkpoint folder
    # The row numbers are stored with the rows, so they stay as they are from here on.
    sets = describe_sets(texts, size, percent).withColumn("row", F.monotonically_increasing_id()).checkpoint()
    known, keys = sets.where("n > 0"), ["k1", "k2"]
    nodes = known.groupBy(*keys).agg(F.min("row").alias("node"), F.min("id").alias("least"))
    detail = (known.select(F.col("row").alias("node"), "id", *keys)
              .join(nodes.select("node"), "node", "left_semi").checkpoint())
    copies = known.select("row", *keys).join(nodes, keys).where("row <> node")

    def worthwhile(pairs: DataFrame) -> DataFrame:
        both = pairs = pairs.checkpoint()
        for k in "ab":  # only prefixes that a pair needs are shuffled
            used = with_possible(known, [F.col("row")], pairs, [F.col(k)]).where("possible")
            both = both.join(used.select(F.col("row").alias(k), F.col("n").alias(f"n_{k}"), F.size("prefix").alias(f"p_{k}"), F.col("prefix").alias(f"prefix_{k}")), k)
        return promising(both.withColumn("shared", F.size(F.array_intersect("prefix_a", "prefix_b"))), percent).checkpoint()

    own = without(known, copies, "row").select(
        F.col("row").alias("node"), F.col("n").cast("int").alias("n"), F.col("typical").cast("float").alias("typical"), "prefix")
    # One pass over all prefixes finds each shingle's most typical node and drops those that only one has.
    same = Window.partitionBy("shingle")
    # All that two sets share comes from the first shared shingle on, so enough must be left there.
    def enough(left_a: str, left_b: str, n_a: str, n_b: str) -> Column:
        return F.least(left_a, left_b) * (100 + percent) >= (F.col(n_a) + F.col(n_b)) * percent

    lists = (own.select(F.posexplode("prefix").alias("place", "shingle"), "node", "n", "typical")
             .withColumn("left", F.col("n") - F.col("place"))
             .withColumn("nodes", F.count(F.lit(1)).over(same)).withColumn("top", F.max_by(F.struct("node", "n", "left"), "typical").over(same))
             .where("nodes > 1").withColumn("head", F.when(enough("left", "top.left", "n", "top.n"), F.col("top.node")))
             .select("shingle", "node", "n", "left", "head").checkpoint())
    first = worthwhile(lists.where("node <> head").select(F.least("head", "node").alias("a"), F.greatest("head", "node").alias("b")).distinct())
    groups = connected_components(similar_pairs(first, detail, texts, size, percent))

    # What is left: pairs of different groups.
    lists = lists.join(groups, "node", "left").withColumn("root", F.coalesce("root", "node"))
    mixed = lists.groupBy("shingle").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high").select("shingle")
    lists = lists.join(mixed, "shingle").select("shingle", "node", "root", "n", "left").checkpoint()
    one, two = (lists.select("shingle", *(F.col(c).alias(f"{c}_{k}") for c in ("node", "root", "n", "left"))) for k in "ab")
    rest = (one.join(two, "shingle").where("node_a < node_b AND root_a <> root_b")
            .where(enough("left_a", "left_b", "n_a", "n_b"))
            .select(F.col("node_a").alias("a"), F.col("node_b").alias("b")).distinct())
    rest = worthwhile(rest.join(first, ["a", "b"], "left_anti"))
    more = similar_pairs(rest, detail, texts, size, percent)
    groups = connected_components(groups.select(F.col("node").alias("a"), F.col("root").alias("b")).unionByName(more))

    rooted = nodes.join(groups, "node", "left").select(*keys, "least", F.coalesce("root", "node").alias("root"))
    named = rooted.drop("least").join(rooted.groupBy("root").agg(F.min("least").alias("component_id")), "root").drop("root")
    return (sets.select("id", "n", F.when(F.col("n") > 0, F.col("k1")).alias("k1"), "k2").join(named, keys, "left")
            .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id")))


def document_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return near_duplicates(spark.read.parquet(table_path(data_dir, "documents")), size=3, percent=90)
