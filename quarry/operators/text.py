"""Text preparation: tokenizing, vocabularies, id sequences, word vectors and embeddings."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import StopWordsRemover, Tokenizer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import arrow_udf

from quarry.functions.batches import few_at_once
from quarry.functions.text import pad_left
from quarry.operators.nearest import top_matches
from quarry.operators.ordering import global_row_number
from quarry.session import BROADCAST_LIMIT_BYTES, job_dir



def whitespace_tokens(df: DataFrame, col: str, out: str = "tokens") -> DataFrame:
    """Lower-case and cut at every single white-space character (Spark ML ``Tokenizer``).

    Empty pieces from leading or repeated white space stay; trailing ones go.
    Rows with NULL text are dropped first, since the tokenizer rejects them.
    """
    return Tokenizer(inputCol=col, outputCol=out).transform(df.filter(F.col(col).isNotNull()))


def remove_stop_words(df: DataFrame, col: str, out: str = "filtered") -> DataFrame:
    """Drop Spark's default English stop words, ignoring case; order and repeats stay."""
    remover = StopWordsRemover(inputCol=col, outputCol=out, caseSensitive=False,
                               stopWords=StopWordsRemover.loadDefaultStopWords("english"))
    return remover.transform(df)


def fit_vocabulary(tokens: DataFrame, order_cols: list[str], col: str = "tokens",
                   num_words: int = 50000) -> DataFrame:
    """Word ids from 1 by descending count; ties go to the earlier first occurrence.

    First occurrence is the smallest (order_cols..., token position).  Only
    ids below ``num_words`` are kept.  Words are counted first, and the counts
    stored.  First occurrences are then looked up only for words that share
    their count with another one and can still get an id; very frequent words
    seldom do.  The final numbering runs over at most ``num_words - 1`` rows.
    """
    job_dir(tokens.sparkSession, "vocabulary")  # ensures the checkpoint folder is configured
    counts = tokens.select(F.explode(col).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("count")).checkpoint()
    least = counts.orderBy(F.col("count").desc()).limit(num_words - 1).agg(F.min("count")).first()[0] or 0
    able = counts.where(F.col("count") >= least)
    shared = able.groupBy("count").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("count")
    tied = able.join(shared, "count", "left_semi").select("word")
    places = tokens.select(*order_cols, F.posexplode(col).alias("_pos", "word")).join(tied, "word", "left_semi")
    first = places.groupBy("word").agg(F.min(F.struct(*order_cols, "_pos")).alias("_first"))
    top = able.join(first, "word", "left").orderBy(F.col("count").desc(), F.col("_first").asc()).limit(num_words - 1)
    w = Window.orderBy(F.col("count").desc(), F.col("_first").asc())
    return top.select("word", F.row_number().over(w).cast("int").alias("id"), "count")


def encode_ids(tokens: DataFrame, vocab: DataFrame, key: str, col: str = "tokens") -> DataFrame:
    """Map each row's tokens to vocabulary ids in order, dropping unknown words.

    ``tokens`` holds one row per key.  The vocabulary is capped in size, so it
    is broadcast.  The exploded rows of one key stay in one partition, so the
    grouped re-assembly combines them map-side and shuffles one row per key;
    a row with no known token keeps an empty list.
    Columns: key, ids (array<int>).
    """
    exploded = tokens.select(key, F.posexplode_outer(col).alias("_pos", "word"))
    known = exploded.join(F.broadcast(vocab.select("word", "id")), "word", "left")
    hit = F.when(F.col("id").isNotNull(), F.struct("_pos", "id"))
    return (known.groupBy(key)
            .agg(F.array_sort(F.collect_list(hit)).alias("_p"))
            .select(key, F.transform("_p", lambda s: s["id"]).cast("array<int>").alias("ids")))


def encode_sequences(tokens: DataFrame, vocab: DataFrame, key: str, col: str = "tokens",
                     maxlen: int = 100) -> DataFrame:
    """Exactly ``maxlen`` ids per key: left-padded with 0, keeping the last ``maxlen``."""
    enc = encode_ids(tokens, vocab, key, col)
    return enc.select(key, pad_left(F.col("ids"), maxlen).alias("ids"),
                      F.size("ids").cast("int").alias("n_known"))


# A decimal number, with an exponent or without.
DECIMAL = r"\A[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"


def parse_word_vectors(lines: DataFrame, dim: int = 300) -> DataFrame:
    """Parse ``word v1 ... vdim`` lines split at single spaces.

    A line is accepted when it has exactly ``dim`` values after the word and
    each is a decimal number that a float can hold.  Columns: line_no, line, word, vector
    (array<float>, NULL when rejected), accepted.
    """
    pieces = F.split(F.col("line"), " ", -1)
    values = F.slice(pieces, 2, F.greatest(F.size(pieces) - 1, F.lit(1)))
    nums = F.transform(values, lambda v: F.when(v.rlike(DECIMAL), v.try_cast("double").cast("float")))
    finite = F.forall(nums, lambda x: x.isNotNull() & (F.abs(x) < F.lit(math.inf)))
    ok = (F.size(pieces) == dim + 1) & finite
    return lines.select("line_no", "line", F.element_at(pieces, 1).alias("word"),
                        F.when(ok, nums).alias("vector"),
                        ok.alias("accepted"))


def latest_word_vectors(parsed: DataFrame) -> DataFrame:
    """One accepted vector per word: the line with the largest line_no wins."""
    best = F.max_by(F.struct("vector", "line_no"), "line_no")
    return (parsed.filter("accepted").groupBy("word").agg(best.alias("_b"))
            .select("word", "_b.vector", "_b.line_no"))


def embedding_stats(vectors: DataFrame) -> DataFrame:
    """Mean and population deviation over all components of all vectors, with width and count."""
    comps = vectors.select(F.size("vector").alias("_dim"), F.posexplode("vector").alias("_j", "_v"))
    return comps.agg(F.avg(F.col("_v").cast("double")).alias("emb_mean"),
                     F.stddev_pop(F.col("_v").cast("double")).alias("emb_std"),
                     F.max("_dim").cast("int").alias("dim"),
                     F.count_if(F.col("_j") == 0).alias("n_words"))


def normal_draws(seed: int, key: Column, dim: int, mean: Column, std: Column) -> Column:
    """``dim`` normal draws (Box-Muller) repeatable from (seed, key, position)."""
    def unit(j, stream):
        h = F.xxhash64(F.lit(seed), F.lit(stream), key, j)
        return (F.pmod(h, F.lit(1 << 52)).cast("double") + F.lit(0.5)) / F.lit(float(1 << 52))

    def draw(j):
        z = F.sqrt(F.lit(-2.0) * F.log(unit(j, 1))) * F.cos(F.lit(2 * math.pi) * unit(j, 2))
        return (mean + std * z).cast("float")

    return F.transform(F.sequence(F.lit(0), F.lit(dim - 1)), draw)


def embedding_matrix(vocab: DataFrame, vectors: DataFrame, stats: DataFrame,
                     max_features: int = 50000, seed: int = 2018) -> DataFrame:
    """One row per id 0..min(max_features - 1, vocabulary size).

    The pretrained vector where the id's word has one, else normal draws with
    the pretrained mean and deviation.  Row 0 (padding) has no word and is
    always drawn.  The result is bounded by ``max_features`` rows.
    """
    summary = stats.first()
    ids = (vocab.filter(F.col("id") < max_features).select("id", "word")
           .unionByName(vocab.sparkSession.range(1).select(F.lit(0).cast("int").alias("id"),
                                                           F.lit(None).cast("string").alias("word"))))
    joined = ids.join(vectors.select("word", F.col("vector").alias("_pre")), "word", "left")
    drawn = normal_draws(seed, F.col("id"), int(summary["dim"]),
                         F.lit(float(summary["emb_mean"])), F.lit(float(summary["emb_std"])))
    return joined.select("id", "word", F.col("_pre").isNotNull().alias("pretrained"),
                         F.coalesce(F.col("_pre"), drawn).alias("vector"))


def embed_positions(seqs: DataFrame, matrix: DataFrame, key: str) -> DataFrame:
    """One row per (key, position) with its id and that id's matrix row.

    The matrix is capped by the vocabulary size, so it is broadcast; this also
    keeps the padding id, which fills most positions, from becoming one huge
    shuffle partition.
    """
    exploded = seqs.select(key, F.posexplode("ids").alias("pos", "token_id"))
    return (exploded.join(F.broadcast(matrix.select(F.col("id").alias("token_id"), "vector")), "token_id")
            .select(key, F.col("pos").cast("int").alias("pos"), F.col("token_id").cast("int"), "vector"))


def document_vectors(tokens: DataFrame, vectors: DataFrame, key: str, col: str = "filtered",
                     dim: int = 300, keep: tuple[str, ...] = ()) -> DataFrame:
    """Sum of the known word vectors of each row divided by its number of tokens.

    Unknown tokens count in the divisor; rows with no known token get zeros.
    When the vector table fits the broadcast budget (its row count is checked
    first) it is shipped to executors once and token lists are
    summed with NumPy, so no token row is ever shuffled.  A larger
    table falls back to exploding the tokens, joining the vectors and summing
    them per row with Spark ML's ``Summarizer``.
    Columns: key, those in ``keep``, vector (array<double>), n_tokens, n_known.
    """
    n_vectors = vectors.count()
    if n_vectors * (dim * 8 + 64) <= BROADCAST_LIMIT_BYTES:
        return _document_vectors_broadcast(tokens, vectors, key, col, dim, keep)
    return _document_vectors_join(tokens, vectors, key, col, dim, keep)


def _document_vectors_broadcast(tokens: DataFrame, vectors: DataFrame, key: str, col: str,
                                dim: int, keep: tuple[str, ...] = ()) -> DataFrame:
    arrow = vectors.select("word", "vector").toArrow()
    words = arrow.column("word").to_pylist()
    flat = arrow.column("vector").combine_chunks().flatten().to_numpy(zero_copy_only=False)
    matrix = flat.reshape(len(words), dim) if words else np.zeros((0, dim))
    shipped = tokens.sparkSession.sparkContext.broadcast(({w: i for i, w in enumerate(words)}, matrix))
    schema = T.StructType([T.StructField("vector", T.ArrayType(T.DoubleType())),
                           T.StructField("n_known", T.IntegerType())])

    @arrow_udf(schema)
    def embed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        index, mat = shipped.value
        for lists, in few_at_once(batches, 1024):
            found, known = np.zeros((len(lists), dim)), np.zeros(len(lists), np.int32)
            for row, toks in enumerate(lists.to_pylist()):
                hits = [index[t] for t in toks if t in index]
                known[row] = len(hits)
                if hits:
                    found[row] = mat[hits].astype(np.float64).sum(axis=0) / len(toks)
            vector = pa.ListArray.from_arrays(pa.array(np.arange(len(lists) + 1) * dim, pa.int32()), found.reshape(-1))
            yield pa.StructArray.from_arrays([vector, pa.array(known)], names=schema.names)

    return (tokens.select(key, *keep, F.size(col).cast("int").alias("n_tokens"), embed(F.col(col)).alias("_e"))
            .select(key, *keep, "_e.vector", "n_tokens", "_e.n_known"))


def _document_vectors_join(tokens: DataFrame, vectors: DataFrame, key: str, col: str, dim: int,
                           keep: tuple[str, ...] = ()) -> DataFrame:
    vec = vectors.select("word", array_to_vector("vector").alias("_v"))
    known = tokens.select(key, F.explode(col).alias("word")).join(vec, "word")
    sums = known.groupBy(key).agg(Summarizer.sum(F.col("_v")).alias("_sum"),
                                  F.count(F.lit(1)).cast("int").alias("n_known"))
    zeros = F.array_repeat(F.lit(0.0), dim)
    out = tokens.select(key, *keep, F.size(col).cast("int").alias("n_tokens")).join(sums, key, "left")
    mean = F.transform(vector_to_array("_sum"), lambda x: x / F.col("n_tokens"))
    return out.select(key, *keep, F.when(F.col("_sum").isNull(), zeros).otherwise(mean).alias("vector"),
                      "n_tokens", F.coalesce("n_known", F.lit(0)).cast("int").alias("n_known"))


def nearest_words(vectors: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` other words of highest cosine similarity for each word: ``word``, ``rank``, ``neighbour``, ``similarity``, ``vector``.

    A vector of zeros has similarity 0 to every word.  Equal ones come in the order of the words.
    """
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    unit = F.transform("vector", lambda x: F.coalesce(F.try_divide(x, F.col("length")), F.lit(0.0)))
    words = vectors.join(global_row_number(vectors.select("word"), ["word"], "item"), "word").withColumn("length", length)
    units = words.select("item", unit.alias("vector"))
    found = top_matches(units.select(F.col("item").alias("query"), "vector", F.array("item").alias("skip")), units, k)
    names = words.select("item", F.col("word").alias("neighbour"))
    return (found.join(names, "item").join(words.select(F.col("item").alias("query"), "word", "vector"), "query")
            .select("word", "rank", "neighbour", F.greatest(F.lit(-1.0), F.least(F.lit(1.0), "score")).alias("similarity"), "vector"))
