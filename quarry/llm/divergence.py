"""Tells how differently the sources of each language use words.

Every language gets its own vocabulary and exact sparse count vectors of its
documents, a few neighbouring ones of a source at a time.  The vectors are summed by source, and the sums are compared term by term:
each source with every other, and with the language as a whole.  Shares are whole
billionths, so all results are exact.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.terms import BLOCK_BYTES
from quarry.llm.words import LOWER, blocks, hash_words, text_buffer
from quarry.session import job_dir
from quarry.sources.tables import table_path

# Everything but ASCII letters and the bytes of non-ASCII characters.
_NOT_LETTER = np.ones(256, bool)
for _low, _high in ((65, 91), (97, 123), (128, 256)):
    _NOT_LETTER[_low:_high] = False
_STORED = ["part", "source", "times", "terms"]
_JOINED_BYTES = 1 << 23  # of text whose documents share count vectors
_MOST_TERMS = (1 << 31) - 1
_TERMS_AT_ONCE = 1_000_000
_BLOCK_BITS = 10  # so many bits of a term's place are left out in naming the block it is compared in


def _distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values in order and how often each occurs; sorting is much faster here than ``np.unique``."""
    values = np.sort(values)
    starts = np.flatnonzero(np.append(True, values[1:] != values[:-1])) if len(values) else np.zeros(0, np.int64)
    return values[starts], np.diff(np.append(starts, len(values)))


def vocabulary_parts(docs: DataFrame, terms_at_once: int) -> list[tuple[str, int]]:
    """Each language and in how many parts its terms are counted, so that a part's vocabulary has a bounded size."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            coded = batch.column(0).dictionary_encode()
            lang = coded.indices.to_numpy()
            data, offsets = text_buffer(batch.column(1))
            found = [[np.zeros(0, np.uint64)] for _ in coded.dictionary]
            for low, high in blocks(offsets, BLOCK_BYTES):
                terms, _, _, firsts = hash_words(data, offsets[low:high + 1], _NOT_LETTER)
                of = np.repeat(lang[low:high], np.diff(firsts))
                for k in np.unique(lang[low:high]):
                    found[k].append(_distinct(terms[of == k])[0])
            for k, own in enumerate(found):
                term, _ = _distinct(np.concatenate(own))
                yield pa.RecordBatch.from_arrays([coded.dictionary.take(pa.array(np.full(len(term), k))), pa.array(term.view(np.int64))], names=["lang", "term"])
            yield pa.RecordBatch.from_arrays([coded.dictionary, pa.nulls(len(coded.dictionary), pa.int64())], names=["lang", "term"])

    terms = docs.select("lang", "text").mapInArrow(run, "lang string, term long")
    sizes = terms.groupBy("lang").agg(F.approx_count_distinct("term").alias("n")).collect()
    return sorted((r["lang"], 1 + r["n"] // terms_at_once) for r in sizes)


def letter_terms(data: np.ndarray, offsets: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """All terms of the texts ``data[offsets[i]:offsets[i + 1]]`` in order, A-Z lower-cased, and the text of each."""
    part, starts = data[offsets[0]:offsets[-1]], offsets - offsets[0]
    inside = ~_NOT_LETTER[part]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    heads = starts[:-1][starts[:-1] < len(part)]
    begins[heads] = inside[heads]  # no term goes on into the next text
    letters = LOWER[part[inside]]
    first = np.append(np.flatnonzero(begins[inside]), len(letters)).astype(np.int64)
    terms = pa.LargeStringArray.from_buffers(len(first) - 1, pa.py_buffer(first), pa.py_buffer(letters))
    return terms.cast(pa.string()), np.repeat(np.arange(len(starts) - 1), np.diff(np.searchsorted(np.flatnonzero(begins), starts)))


def _lists(terms: pa.Array, group: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """The terms of each ``group`` as a list, and where each list has its first term."""
    group = group.astype(np.min_scalar_type(group.max(initial=0)))  # short numbers are sorted faster
    order = np.argsort(group, kind="stable")
    starts = np.flatnonzero(np.append(True, group[order][1:] != group[order][:-1])) if len(order) else order
    return order[starts], pa.ListArray.from_arrays(pa.array(np.append(starts, len(order)), pa.int32()), terms.take(pa.array(order)))


def terms_by_part(docs: DataFrame, parts: list[tuple[str, int]], least_docs: int, fold: bool = False) -> DataFrame:
    """The terms of neighbouring documents, by ``part`` of their language's vocabulary.

    Rows with a ``source`` hold all terms of its documents, repeats included.  With ``fold``, a row has a
    term only once and stands for ``times`` such rows, a power of two: of a term that occurs five times there is one
    in a row for four and one in a row for one.  Rows without a source tell
    how many documents have a term: each term is in as many rows as documents, up to ``least_docs``.
    """
    stops = np.cumsum([n for _, n in parts]).tolist()
    where = {lang: (stop - n, n) for (lang, n), stop in zip(parts, stops)}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first_part, n_parts = np.array([where[lang] for lang in batch.column(0).to_pylist()], np.int64).reshape(-1, 2).T
            sources = batch.column(1).dictionary_encode()
            source = sources.indices.to_numpy()
            data, offsets = text_buffer(batch.column(2))
            for low, high in blocks(offsets, _JOINED_BYTES):
                terms, row = letter_terms(data, offsets[low:high + 1])
                row += low
                coded = terms.dictionary_encode()
                names, code = coded.dictionary, coded.indices.to_numpy().astype(np.int64)
                spread = np.array([zlib.crc32(t) for t in names.cast(pa.binary()).to_pylist()], np.int64) if (n_parts > 1).any() else np.zeros(len(names), np.int64)
                size = max(len(names), 1)
                part = first_part[row] + spread[code] % n_parts[row]
                found, n = _distinct((part * len(sources.dictionary) + source[row]) * size + code)
                for times in (1 << np.arange(int(n.max(initial=0)).bit_length())).tolist() if fold else [1]:
                    group, own = np.divmod(found[n & times > 0] if fold else np.repeat(found, n), size)
                    at, lists = _lists(names.take(pa.array(own)), group)
                    part, of = np.divmod(group[at], max(len(sources.dictionary), 1))
                    yield pa.RecordBatch.from_arrays([pa.array(part), sources.dictionary.take(pa.array(of)), pa.array(np.full(len(at), times)), lists], names=_STORED)
                # Each document's distinct terms, then in how many documents of the block each is.
                row, code = np.divmod(_distinct(row * size + code)[0], size)
                found, n = _distinct((first_part[row] + spread[code] % n_parts[row]) * size + code)
                n = np.minimum(n, least_docs)
                part, code = np.divmod(np.repeat(found, n), size)
                nth = np.arange(len(code)) - np.repeat(np.cumsum(n) - n, n)
                at, lists = _lists(names.take(pa.array(code)), part * least_docs + nth)
                yield pa.RecordBatch.from_arrays([pa.array(part[at]), pa.nulls(len(at), pa.string()), pa.array(np.ones(len(at), np.int64)), lists], names=_STORED)

    return docs.select("lang", "source", "text").mapInArrow(run, "part long, source string, times long, terms array<string>")


def count_terms(rows: DataFrame, least_docs: int) -> DataFrame:
    """``source``, ``place`` of the term in the vocabulary, ``term`` and ``n``, how often the source's documents have it.

    ``rows`` come from ``terms_by_part``.  The vocabulary holds all terms that at least ``least_docs`` documents have.
    """
    spark = rows.sparkSession
    # An empty vocabulary can't be fitted.  The empty term, which no text has, prevents that.
    filler = spark.range(least_docs).select(F.array(F.lit("")).alias("terms"))
    model = (CountVectorizer(inputCol="terms", outputCol="vector", minDF=least_docs, vocabSize=_MOST_TERMS)
             .fit(rows.where("source IS NULL").select("terms").unionByName(filler)))
    names = pa.array(model.vocabulary, pa.string())
    vocabulary = pa.table({"place": pa.array(np.arange(len(names), dtype=np.int32)), "term": names})
    vector = F.unwrap_udt("vector")
    sums = (model.transform(rows.where("source IS NOT NULL")).select("source", "times", F.explode(F.arrays_zip(vector["indices"].alias("place"), vector["values"].alias("n"))).alias("entry"))
            .groupBy("source", F.col("entry.place").alias("place")).agg(F.sum(F.col("entry.n") * F.col("times")).cast("long").alias("n")))
    return sums.join(spark.createDataFrame(vocabulary), "place")


def _share(n: str, total: str, terms: str) -> Column:
    """Billionths that ``n`` of ``total`` occurrences make up, with one added to the count of each of ``terms`` terms."""
    return F.expr(f"1 + CAST(1000000000 AS DECIMAL(10, 0)) * CAST({n} + 1 AS DECIMAL(20, 0)) div CAST({total} + {terms} AS DECIMAL(20, 0))")


def _gap(p: str, q: str) -> str:
    return f"(({p} - {q}) * ({p} - {q}) div {q})"


def _joint_gaps(table: pa.Table) -> pa.Table:
    """Per pair of groups that share terms: by how much those change the gaps, against terms that only one of them has."""
    order = np.argsort(table["key"].to_numpy(), kind="stable")
    key, group, p, rare = (table[c].to_numpy()[order] for c in ("key", "g", "p", "rare"))

    def gap(p: np.ndarray, q: np.ndarray) -> np.ndarray:
        return (p - q) * (p - q) // q

    found = [np.zeros((3, 0), np.int64)]
    for step in range(1, len(key)):  # rows of one term are neighbours
        left = np.flatnonzero(key[step:] == key[:-step])
        if not len(left):
            break
        for i, j in ((left, left + step), (left + step, left)):
            value = gap(p[i], p[j]) - gap(p[i], rare[j]) - gap(rare[i], p[j]) + gap(rare[i], rare[j])
            found.append(_summed(np.stack([group[i], group[j], value])))
    a, b, value = _summed(np.concatenate(found, axis=1))
    return pa.table({"a": a, "b": b, "value": value})


def _summed(rows: np.ndarray) -> np.ndarray:
    """Sums the third row over equal pairs of the first two."""
    rows = rows[:, np.lexsort(rows[1::-1])]
    starts = np.flatnonzero(np.append(True, (rows[:2, 1:] != rows[:2, :-1]).any(axis=0))) if rows.shape[1] else []
    return np.stack([rows[0, starts], rows[1, starts], np.add.reduceat(rows[2], starts)]) if len(starts) else rows


def _compare_sources(shares: DataFrame, groups: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``item`` (another source) and ``value``, the sum of their gaps over all terms.

    ``rare`` is a source's share of any term it doesn't have.  Summing starts from the gap
    between two such shares for every term.  Terms that only one of both has are corrected by
    how many of them have which share; only terms that both have are compared one by one.
    """
    one, two = (groups.select("lang", "terms", F.col("g").alias(k), F.col("source").alias(f"source_{k}"), F.col("rare").alias(f"rare_{k}")) for k in "ab")
    pairs = one.join(two.drop("terms"), "lang").where("a <> b")
    unseen = _gap("rare_a", "rare_b")
    alike = shares.groupBy("g", "p").agg(F.count(F.lit(1)).alias("k")).checkpoint()
    start = pairs.selectExpr("a", "b", f"coalesce(terms * {unseen}, 0) AS value")
    mine = pairs.join(alike.withColumnRenamed("g", "a"), "a").selectExpr("a", "b", f"k * ({_gap('p', 'rare_b')} - {unseen}) AS value")
    other = pairs.join(alike.withColumnRenamed("g", "b"), "b").selectExpr("a", "b", f"k * ({_gap('rare_a', 'p')} - {unseen}) AS value")
    both = (shares.select("key", "g", "p", "rare").groupBy(F.shiftright("key", _BLOCK_BITS).alias("block"))
            .applyInArrow(_joint_gaps, "a long, b long, value long"))
    total = start.unionByName(mine).unionByName(other).unionByName(both).groupBy("a", "b").agg(F.sum("value").alias("value"))
    return total.join(pairs, ["a", "b"]).select("lang", F.col("source_a").alias("source"), F.col("source_b").alias("item"), "value")


def source_divergence(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source",
                      least_docs: int = 3, top: int = 200, terms_at_once: int = _TERMS_AT_ONCE) -> DataFrame:
    """Two reports in one table: ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank`` from 1.

    ``pair`` rows compare each source with every other one of its language, the most
    different first.  ``term`` rows list the ``top`` terms that a source uses more than its
    language does.  Terms are runs of letters (A-Z folded) that at least ``least_docs``
    documents of the language have.  The gap of a term is ``(p - q)^2 / q``, rounded down, for
    shares p and q in billionths.

    Null values of the three columns count as empty, and repeated rows count each time.  A
    source without terms is compared like any other, and a language without terms
    has gaps of 0.  The driver holds the vocabulary of one part of one language at a
    time, about ``terms_at_once`` terms.
    """
    spark = docs.sparkSession
    folder = job_dir(spark, "divergence")
    docs = docs.select(*(F.coalesce(F.col(c), F.lit("")).alias(k) for k, c in (("lang", lang_col), ("source", source_col), ("text", text_col))))
    parts = vocabulary_parts(docs, terms_at_once)
    terms_by_part(docs, parts, least_docs, fold=True).write.partitionBy("part").parquet(f"{folder}/terms")
    schema = "source string, times long, terms array<string>"
    stored = spark.read.schema(f"{schema}, part long").parquet(f"{folder}/terms")
    counts = spark.createDataFrame([], "source string, place int, n long, term string, key long, lang string")
    for part, lang in enumerate(lang for lang, n in parts for _ in range(n)):
        found = count_terms(stored.where(F.col("part") == part).drop("part"), least_docs)
        found = found.withColumn("key", F.lit(part << 32) + F.col("place")).withColumn("lang", F.lit(lang))
        found.write.parquet(f"{folder}/counts/{part}")
    if parts:
        counts = spark.read.schema(counts.schema).parquet(*(f"{folder}/counts/{part}" for part in range(sum(n for _, n in parts))))

    whole = counts.groupBy("lang", "key").agg(F.sum("n").alias("n_lang"))
    langs = whole.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("n_lang").alias("total_lang"))
    groups = (docs.select("lang", "source").distinct().join(langs, "lang", "left")
              .join(counts.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left")
              .fillna(0, ["total"]).withColumn("rare", _share("0", "total", "terms")).withColumn("g", F.monotonically_increasing_id()).checkpoint())
    shares = (counts.join(groups, ["lang", "source"])
              .select("g", "lang", "source", "key", "term", "n", "total_lang", "terms", "rare", _share("n", "total", "terms").alias("p")).checkpoint())

    usual = (shares.withColumn("n_lang", F.sum("n").over(Window.partitionBy("key")))
             .withColumn("q", _share("n_lang", "total_lang", "terms")).where("p > q"))
    best = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    terms = (usual.selectExpr("lang", "source", "'term' AS part", "term AS item", f"{_gap('p', 'q')} AS value")
             .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top))
    pairs = (_compare_sources(shares, groups).selectExpr("lang", "source", "'pair' AS part", "item", "value")
             .withColumn("rank", F.row_number().over(best)))
    return pairs.unionByName(terms)


def document_source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which sources of documents use words unlike others of their language, and which words set each apart."""
    return source_divergence(spark.read.parquet(table_path(data_dir, "documents")))


SOURCE_DIVERGENCE_SQL = r"""
WITH d AS (
  SELECT row_number() OVER () AS id, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
    regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
      '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') AS terms
  FROM documents
), t AS (SELECT id, lang, source, unnest(terms) AS term FROM d),
kept AS (SELECT lang, term, count(*)::HUGEINT AS n FROM t GROUP BY ALL HAVING count(DISTINCT id) >= 3),
size AS (SELECT lang, count(*)::HUGEINT AS v, sum(n)::HUGEINT AS total FROM kept GROUP BY lang),
g AS (SELECT DISTINCT lang, source FROM d),
c AS (
  SELECT g.lang, g.source, k.term, count(t.id)::HUGEINT AS n
  FROM g JOIN kept k ON k.lang = g.lang LEFT JOIN t ON t.lang = g.lang AND t.source = g.source AND t.term = k.term
  GROUP BY ALL
), p AS (
  SELECT c.lang, c.source, c.term, c.n, 1 + (1000000000 * (c.n + 1)) // (sum(c.n) OVER (PARTITION BY c.lang, c.source)::HUGEINT + size.v) AS p
  FROM c JOIN size ON size.lang = c.lang
), pair AS (
  SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(s.value, 0)::BIGINT AS value
  FROM g a JOIN g b ON a.lang = b.lang AND a.source <> b.source
  LEFT JOIN (SELECT x.lang, x.source, y.source AS other, sum(((x.p - y.p) * (x.p - y.p)) // y.p) AS value
             FROM p x JOIN p y ON x.lang = y.lang AND x.term = y.term AND x.source <> y.source GROUP BY ALL) s
  ON s.lang = a.lang AND s.source = a.source AND s.other = b.source
), q AS (
  SELECT kept.lang, kept.term, 1 + (1000000000 * (kept.n + 1)) // (size.total + size.v) AS q FROM kept JOIN size ON size.lang = kept.lang
), term AS (
  SELECT p.lang, p.source, 'term' AS part, p.term AS item, (((p.p - q.q) * (p.p - q.q)) // q.q)::BIGINT AS value
  FROM p JOIN q ON q.lang = p.lang AND q.term = p.term WHERE p.n > 0 AND p.p > q.q
), every AS (SELECT * FROM pair UNION ALL SELECT * FROM term)
SELECT lang, source, part, item, value, row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INT AS rank
FROM every QUALIFY part = 'pair' OR rank <= 200
"""
