"""Finds benchmark items in documents, also where some words were changed.

An item of ``m`` words may differ in ``k`` of them (one in five).  Cut into ``k + 1``
pieces, at least one piece must occur unchanged wherever the item does, so only
places with an unchanged piece are looked at.  There, Myers' bit-parallel
algorithm finds the least number of words to insert, delete or replace.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.words import NOT_ALNUM, blocks, hash_words, prefix_hashes, run_hashes, text_buffer, with_columns
from quarry.sources.tables import table_path

_FILTER_BITS = 20


def myers_search(item: np.ndarray, words: np.ndarray, most: int) -> tuple[int, int] | None:
    """Least edits between ``item`` and any stretch of ``words``, and where that stretch ends; None beyond ``most``.

    Bit i of the masks tells how the edit count changes from the first i to the first i + 1 words of the item.
    """
    m = len(item)
    places: dict[int, int] = {}
    for i, word in enumerate(item.tolist()):
        places[word] = places.get(word, 0) | 1 << i
    full, last = (1 << m) - 1, 1 << m - 1
    more, less, edits, best = full, 0, m, None
    for end, word in enumerate(words.tolist(), 1):
        same = places.get(word, 0)
        diagonal = (((same & more) + more) ^ more) | same | less
        up, down = less | ~(diagonal | more) & full, more & diagonal
        edits += bool(up & last) - bool(down & last)
        up, down = up << 1 & full, down << 1 & full
        more, less = down | ~(diagonal | up) & full, up & diagonal
        if edits <= most and (best is None or edits < best[0]):
            best = edits, end
    return best


class Items:
    """A block of benchmark items with their pieces, ready for search."""

    def __init__(self, ids: list, texts: pa.Array, tolerance: float, least_words: int):
        data, offsets = text_buffer(texts)
        words, _, _, firsts = hash_words(data, offsets, NOT_ALNUM)
        self.ids, self.words = ids, [words[a:b] for a, b in zip(firsts, firsts[1:])]
        self.most = [int(len(w) * tolerance) if len(w) >= least_words else 0 for w in self.words]
        found: dict[int, list[tuple[int, int, int]]] = {}
        for n, (item, most) in enumerate(zip(self.words, self.most)):
            if not len(item):
                continue
            edges = np.linspace(0, len(item), most + 2).astype(int)
            for piece, key in zip(edges, run_hashes(prefix_hashes(item), edges[:-1], edges[1:]).tolist()):
                found.setdefault(int(edges[1:][edges[:-1] == piece][0] - piece), []).append((key, n, int(piece)))
        self.pieces = {}
        for length, rows in found.items():
            rows.sort()
            keys = np.array([r[0] for r in rows], np.uint64)
            maybe = np.zeros(1 << _FILTER_BITS, bool)
            maybe[keys >> np.uint64(64 - _FILTER_BITS)] = True
            self.pieces[length] = keys, np.array([r[1:] for r in rows]), maybe

    def search(self, words: np.ndarray, firsts: np.ndarray) -> dict[tuple[int, int], tuple[int, int, int]]:
        """For each text and item that match: fewest edits, first and end word of the text's stretch."""
        prefix, places = prefix_hashes(words), set()
        ends = firsts[1:]
        for length, (keys, owners, maybe) in self.pieces.items():
            first = np.arange(max(len(words) - length + 1, 0))
            run = run_hashes(prefix, first, first + length)
            hit = np.flatnonzero(maybe[run >> np.uint64(64 - _FILTER_BITS)])
            low, high = np.searchsorted(keys, run[hit], "left"), np.searchsorted(keys, run[hit], "right")
            for at, a, b in zip(hit[high > low].tolist(), low[high > low], high[high > low]):
                text = int(np.searchsorted(firsts, at, "right")) - 1
                if at + length <= ends[text]:
                    places.update((text, int(item), at - int(offset)) for item, offset in owners[a:b])
        best: dict[tuple[int, int], tuple[int, int, int]] = {}
        for text, item, start in sorted(places):
            most, size = self.most[item], len(self.words[item])
            low, high = max(start - most, int(firsts[text])), min(start + size + most, int(ends[text]))
            known = best.get((text, item))
            if known and (known[0] == 0 or known[1] <= low and high <= known[2]):
                continue
            found = myers_search(self.words[item], words[low:high], most)
            if found and (known is None or found[0] < known[0]):
                # Searching backwards from the end finds the start.
                back = myers_search(self.words[item][::-1], words[low:low + found[1]][::-1], most)
                best[text, item] = found[0], low + found[1] - (back[1] if back else size), low + found[1]
        return best


def find_items(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_col: str = "item_id", item_text_col: str = "text", tolerance: float = 0.2, least_words: int = 6,
               items_at_once: int = 20_000) -> DataFrame:
    """One row per document row and item found in it: both ids, ``edits``, ``start`` and ``stop`` (bytes of the text).

    Words are runs of letters and digits, with A-Z folded.  Of several places the
    one with fewest edits counts, the first of equals.  Items of fewer than
    ``least_words`` words are found only where no word is changed.  Null texts and texts
    without words are found nowhere.
    Items are searched in blocks of about ``items_at_once``, each against all
    documents.  Repeated rows and null ids are matched like any other.
    """
    tests = items.select(F.col(item_col).alias("item"), F.col(item_text_col).alias("text")).where("text IS NOT NULL")
    passes = max(1, -(-tests.count() // items_at_once))
    kind = with_columns(docs.select(docs[id_col]).schema.add(item_col, tests.schema["item"].dataType),
                        "edits int, start long, stop long")
    out = None
    for k in range(passes):
        block = tests.where(F.pmod(F.xxhash64("item", "text"), F.lit(passes)) == k).toArrow()
        found = _search_block(docs.select(docs[id_col], docs[text_col]), block, kind, tolerance, least_words)
        out = found if out is None else out.unionByName(found)
    return out


def _search_block(docs: DataFrame, block: pa.Table, kind, tolerance: float, least_words: int) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(
        Items(block["item"].to_pylist(), block["text"].combine_chunks(), tolerance, least_words))
    item_type = block.schema.field("item").type
    names = kind.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = shared.value
        for batch in batches:
            data, offsets = text_buffer(batch.column(1))
            for low, high in blocks(offsets):
                at = offsets[low:high + 1]
                words, first, last, firsts = hash_words(data, at, NOT_ALNUM)
                found = items.search(words, firsts)
                if found:
                    text = np.array([t for t, _ in found])
                    start, stop = (np.array([f[k] for f in found.values()]) for k in (1, 2))
                    shift = (at[:-1] - at[0])[text]
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array(text + low)), pa.array([items.ids[i] for _, i in found], item_type),
                         pa.array([f[0] for f in found.values()], pa.int32()),
                         pa.array(first[start] - shift), pa.array(last[stop - 1] - shift)], names=names)

    return docs.mapInArrow(run, kind)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item, its place and the words changed."""
    return find_items(spark.read.parquet(table_path(data_dir, "documents")), spark.read.parquet(table_path(data_dir, "benchmark")))
