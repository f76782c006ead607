"""Language identification by prediction by partial matching.

For each language a context tree counts which byte follows which up to three
bytes.  A text's score under a language is the exact length of its code with
those frozen counts: a byte is coded in the longest context known; if it never
followed there, an escape is coded and the next shorter context is tried
without the bytes that the longer one has ruled out (escape method C).  The
language with the shortest code wins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.words import blocks, text_buffer
from quarry.sources.tables import table_path

ORDER = 3  # bytes of the longest context
UNDETERMINED = "und"
_LETTER = r"\p{L}"


def _windows(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """For each byte the big-endian code of itself and the three before it; zeros stand before a text."""
    code = data.astype(np.uint32)
    position = np.arange(len(data)) - np.repeat(starts[:-1], np.diff(starts))
    for back in range(1, ORDER + 1):
        previous = np.zeros(len(data), np.uint32)
        previous[back:] = data[:-back] if back < len(data) else 0
        previous[position < back] = 0
        code |= previous << np.uint32(8 * back)
    return code


def count_windows(docs: DataFrame, lang_col: str, text_col: str) -> DataFrame:
    """How often each window of four bytes occurs in the texts of each language."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_buffer(batch.column(1))
            langs = np.array(batch.column(0).to_pylist(), object)
            for first, stop in blocks(offsets):
                at = offsets[first:stop + 1]
                code = _windows(data[at[0]:at[-1]], at - at[0])
                owner = np.repeat(langs[first:stop], np.diff(at))
                for lang in dict.fromkeys(langs[first:stop]):
                    codes, counts = np.unique(code[owner == lang], return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang] * len(codes), pa.string()), pa.array(codes.astype(np.int64)), pa.array(counts)],
                        names=["lang", "code", "n"])

    return (docs.select(lang_col, text_col).mapInArrow(run, "lang string, code long, n long")
            .groupBy("lang", "code").agg(F.sum("n").alias("n")))


class ContextTrees:
    """The context trees of all languages over one shared set of contexts."""

    def __init__(self, langs: list[str], lang: np.ndarray, code: np.ndarray, n: np.ndarray):
        """``lang[i]`` indexes ``langs``; its texts hold the window ``code[i]`` ``n[i]`` times."""
        self.langs = langs
        width = len(langs)
        # Bytes get small numbers; bytes never seen share 0.
        seen = np.unique(code & 255)
        self.symbol = np.zeros(256, np.int64)
        self.symbol[seen] = np.arange(1, len(seen) + 1)
        self.symbol[0] = 0
        self.size = len(seen) + 1
        self.unseen = np.zeros(width)
        # counts[d][g, l]: occurrences of gram g of d bytes in language l. Grams are numbered by sorted code.
        self.codes, self.counts, total, kinds = [], [], [], []
        for length in range(1, ORDER + 2):
            keys, gram = np.unique(code & (1 << 8 * length) - 1, return_inverse=True)
            count = np.zeros((len(keys), width))
            np.add.at(count, (gram, lang), n)
            self.codes.append(keys)
            self.counts.append(count)
        # For contexts of each length: all that followed, and how many different bytes did.
        for length in range(ORDER + 1):
            context, into = np.unique(self.codes[length] >> 8, return_inverse=True)
            sums, distinct = np.zeros((2, len(context), width))
            np.add.at(sums, into, self.counts[length])
            np.add.at(distinct, into, self.counts[length] > 0)
            total.append((context, sums))
            kinds.append(distinct)
        self._contexts, self._sums, self._kinds = [t[0] for t in total], [t[1] for t in total], kinds
        self._left = [None]
        for length in range(1, ORDER + 1):
            # What a context leaves to the next shorter one: followers of that one it hasn't seen itself.
            context = self._contexts[length]
            shorter = np.searchsorted(self._contexts[length - 1], context & (1 << 8 * (length - 1)) - 1)
            into = np.searchsorted(context, self.codes[length] >> 8)
            below = np.searchsorted(self.codes[length - 1], self.codes[length] & (1 << 8 * length) - 1)
            taken = np.zeros((len(context), width))
            np.add.at(taken, into, np.where(self.counts[length] > 0, self.counts[length - 1][below], 0))
            self._left.append((self._sums[length - 1][shorter] - taken, self._kinds[length - 1][shorter] - kinds[length]))
        self.known = self.code_lengths(self.codes[ORDER]).astype(np.float32)
        self._index()

    def _index(self) -> None:
        """Tables that lead from three symbols, then a fourth, to a window's number; 0 is none."""
        size, windows = self.size, self.codes[ORDER]
        symbols = [self.symbol[windows >> 8 * k & 255] for k in range(ORDER, -1, -1)]
        heads = (symbols[0] * size + symbols[1]) * size + symbols[2]
        unique, node = np.unique(heads, return_inverse=True)
        self.head = np.zeros(size ** 3, np.int32)
        self.head[unique] = np.arange(1, len(unique) + 1)
        self.tail = np.zeros((len(unique) + 1) * size, np.int32)
        self.tail[(node + 1) * size + symbols[3]] = np.arange(1, len(windows) + 1)
        self.rows = np.concatenate([np.zeros((1, len(self.langs)), np.float32), self.known])

    def code_lengths(self, windows: np.ndarray) -> np.ndarray:
        """Bits that each language needs for the last byte of each window, given the bytes before it."""
        windows = windows.astype(np.int64)
        bits = np.zeros((len(windows), len(self.langs)))
        open_ = np.ones(bits.shape, bool)
        longer = np.zeros(bits.shape, bool)  # a longer context was known and has been left by an escape
        followers = kinds = np.zeros(bits.shape)
        for length in range(ORDER, -1, -1):
            context = windows >> 8 & (1 << 8 * length) - 1
            at = np.minimum(np.searchsorted(self._contexts[length], context), len(self._contexts[length]) - 1)
            there = (self._contexts[length][at] == context)[:, None] & (self._sums[length][at] > 0)
            followers = np.where(longer, followers, self._sums[length][at])
            kinds = np.where(longer, kinds, self._kinds[length][at])
            gram = windows & (1 << 8 * (length + 1)) - 1
            g = np.minimum(np.searchsorted(self.codes[length], gram), len(self.codes[length]) - 1)
            count = np.where((self.codes[length][g] == gram)[:, None], self.counts[length][g], 0)
            whole = np.maximum(followers + kinds, 1)
            hit = open_ & there & (count > 0)
            bits += np.where(hit, np.log2(whole / np.maximum(count, 1)), 0)
            bits += np.where(open_ & there & ~hit & (kinds > 0), np.log2(whole / np.maximum(kinds, 1)), 0)
            open_ &= ~hit
            if length:
                left = self._left[length]
                followers, kinds = np.where(there, left[0][at], 0), np.where(there, left[1][at], 0)
                longer = there
        never = 256 - (self.counts[0] > 0).sum(0)
        return bits + np.where(open_, np.log2(np.maximum(never, 1)), 0)

    def score(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Code length in bits of each text under each language."""
        part = data[offsets[0]:offsets[-1]]
        starts = offsets - offsets[0]
        out = np.zeros((len(offsets) - 1, len(self.langs)))
        if not len(part):
            return out
        symbol = self.symbol[part]
        before = [symbol]
        for back in range(1, ORDER + 1):
            previous = np.zeros(len(part), np.int64)
            previous[back:] = symbol[:-back] if back < len(part) else 0
            for k in range(back):  # nothing stands before a text
                previous[(starts[:-1] + k)[starts[:-1] + k < starts[1:]]] = 0
            before.append(previous)
        node = self.head[(before[3] * self.size + before[2]) * self.size + before[1]]
        row = self.tail[node * np.int64(self.size) + symbol]
        row[symbol == 0] = 0
        bits = self.rows[row]
        missing = np.flatnonzero(row == 0)
        if len(missing):
            code, inverse = np.unique(_windows(part, starts)[missing], return_inverse=True)
            bits[missing] = self.code_lengths(code)[inverse]
        filled = np.flatnonzero(np.diff(starts))
        out[filled] = np.add.reduceat(bits, starts[filled], axis=0, dtype=np.float64)
        return out


def fit_languages(docs: DataFrame, lang_col: str = "lang", id_col: str = "doc_id", text_col: str = "text",
                  texts_per_language: int = 400) -> ContextTrees | None:
    """Context trees from about ``texts_per_language`` whole texts of each language.

    The texts are chosen by a hash of their id, from rows with a text and a
    language; rarer languages use all they have.  Only counts of four-byte
    windows reach the driver.  None if there is nothing to learn from.
    """
    usable = docs.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).where("lang IS NOT NULL")
    sizes = {r["lang"]: r["n"] for r in usable.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not sizes:
        return None
    shares = F.create_map(*(F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, texts_per_language / n))))
    draw = F.pmod(F.xxhash64("id", F.lit("languages")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    found = count_windows(usable.where((draw < shares[F.col("lang")]) & F.col("text").isNotNull()), "lang", "text").toArrow()
    if not found.num_rows:
        return None
    names = found["lang"].combine_chunks().dictionary_encode()
    langs = sorted(names.dictionary.to_pylist())
    place = np.array([langs.index(x) for x in names.dictionary.to_pylist()])
    return ContextTrees(langs, place[names.indices.to_numpy()], found["code"].to_numpy(), found["n"].to_numpy())


def predict_language(docs: DataFrame, trees: ContextTrees | None, id_col: str = "doc_id", text_col: str = "text",
                     keep_text: bool = False) -> DataFrame:
    """Per input row: its id, ``lang_pred``, ``score`` and ``bits_per_byte``.

    ``score`` is the language's probability among the learned ones, given code
    lengths and equal priors.  A text that is null or has no letter is ``und``
    with score 0, as is everything when nothing was learned.  Repeated rows and
    null ids stay as they are; other columns are left out, and so is the text unless
    ``keep_text`` asks for it.
    """
    shared = docs.sparkSession.sparkContext.broadcast(trees)
    kept = [id_col, text_col] if keep_text else [id_col]
    schema = (docs.select(*(docs[c] for c in kept)).schema.add("lang_pred", "string").add("score", "double").add("bits_per_byte", "double"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = shared.value
        for batch in batches:
            column = batch.column(1)
            letters = pc.fill_null(pc.match_substring_regex(column, _LETTER), False).to_numpy(zero_copy_only=False)
            best, score, rate = np.zeros(len(column), int), np.zeros(len(column)), np.zeros(len(column))
            if trees is None:
                letters = np.zeros(len(column), bool)
            else:
                data, offsets = text_buffer(column)
                bits = np.concatenate([trees.score(data, offsets[a:b + 1]) for a, b in blocks(offsets)] or [np.zeros((0, 1))])
                best = bits.argmin(1)
                least = bits.min(1)
                score = 1 / np.exp2(np.maximum(least[:, None] - bits, -1000)).sum(1)
                rate = least / np.maximum(np.diff(offsets), 1)
            names = np.array([*(trees.langs if trees else []), UNDETERMINED], object)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(k) for k in range(len(kept))), pa.array(names[np.where(letters, best, -1)], pa.string()),
                 pa.array(np.where(letters, score, 0.0)), pa.array(np.where(letters, rate, 0.0))],
                names=[*kept, "lang_pred", "score", "bits_per_byte"])

    return docs.select(docs[id_col], docs[text_col]).mapInArrow(run, schema)


def in_fold(id_col: str, folds: int, fold: int) -> Column:
    """Whether a row falls in one of ``folds`` parts, by the CRC-32 of its id as text."""
    return F.pmod(F.crc32(F.col(id_col).cast("string").cast("binary")), F.lit(folds)) == fold


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from the labelled three quarters of the documents."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    trees = fit_languages(docs.where(~in_fold("doc_id", 4, 2)))
    found = predict_language(docs, trees)
    return found.select("doc_id", in_fold("doc_id", 4, 2).alias("held_out"), "lang_pred", "score", "bits_per_byte")
