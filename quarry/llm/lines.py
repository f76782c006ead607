"""Cuts passages that occurred before, wherever in a line they begin or end.

A passage counts if it has at least ``least_words`` words, so it is enough to
compare all windows of that many words.  Each window is named after the short run
of words in it with the smallest hash, its anchor.  Equal windows have equal
anchors, and neighbouring windows mostly share theirs, so a text has few anchors.
Windows in a row with one anchor make a stretch.  A stretch that occurred before
is cut as a whole; single windows are compared only where an anchor has several
stretches.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.sieve import with_possible
from quarry.llm.words import SPACE, blocks, hash_words, prefix_hashes, run_hashes, text_buffer, with_columns
from quarry.session import job_dir
from quarry.sources.tables import table_path

_WORD = re.compile(r"[^ \t\n\v\f\r]+")
# A value for each byte, so that words are told apart by case too.
_VALUES = np.random.Generator(np.random.PCG64(7)).integers(1, 1 << 63, 256, dtype=np.uint64)


def _first_smallest(values: np.ndarray, width: int) -> np.ndarray:
    """For each run of ``width`` values, the place of its smallest one, the first of equals."""
    place, size = np.arange(len(values)), 1
    while size < width:
        step = min(size, width - size)
        one, two = place[:-step], place[step:]
        place = np.where(values[two] < values[one], two, one)
        size += step
    return place


def read_stretches(texts: DataFrame, least_words: int) -> DataFrame:
    """Stretches of each text: ``doc``, ``place`` of the first word, number of ``windows``, hashes of ``anchor`` and ``stretch``."""
    short = max(1, least_words // 3)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_buffer(batch.column(1))
            for low, high in blocks(offsets):
                words, _, _, firsts = hash_words(data, offsets[low:high + 1], SPACE, _VALUES)
                if len(words) < least_words:
                    continue
                prefix = prefix_hashes(words)
                start = np.arange(len(words) - short + 1)
                runs = run_hashes(prefix, start, start + short)
                anchor = _first_smallest(runs, least_words - short + 1)
                text = np.repeat(np.arange(high - low), np.diff(firsts))[:len(anchor)]
                inside = np.flatnonzero(np.arange(len(anchor)) + least_words <= firsts[1:][text])
                if not len(inside):
                    continue
                edge = np.flatnonzero(np.diff(anchor[inside], prepend=-1))
                first, count = inside[edge], np.diff(edge, append=len(inside))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(text[first] + low)), pa.array((first - firsts[text[first]]).astype(np.int32)),
                     pa.array(count.astype(np.int32)), pa.array(runs[anchor[first]].view(np.int64)),
                     pa.array(run_hashes(prefix, first, first + count - 1 + least_words).view(np.int64))],
                    names=["doc", "place", "windows", "anchor", "stretch"])

    return texts.select("doc", "text").mapInArrow(run, with_columns(
        texts.select("doc").schema, "place int, windows int, anchor long, stretch long"))


def read_windows(texts: DataFrame, least_words: int) -> DataFrame:
    """Hash ``window`` of each window of the stretches listed in the column ``wanted``, with its ``doc``, ``place`` and ``anchor``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_buffer(batch.column(1))
            for low, high in blocks(offsets):
                words, _, _, firsts = hash_words(data, offsets[low:high + 1], SPACE, _VALUES)
                wanted = batch.column(2)[low:high]
                stretches = wanted.flatten()
                place, windows, anchor = (stretches.field(k).to_numpy() for k in range(3))
                text = np.repeat(np.repeat(np.arange(high - low), wanted.value_lengths().to_numpy()), windows)
                place = np.repeat(place - np.cumsum(windows) + windows, windows) + np.arange(windows.sum())
                first = firsts[text] + place
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(text + low)), pa.array(place.astype(np.int32)), pa.array(np.repeat(anchor, windows)),
                     pa.array(run_hashes(prefix_hashes(words), first, first + least_words).view(np.int64))],
                    names=["doc", "place", "anchor", "window"])

    return texts.select("doc", "text", "wanted").mapInArrow(run, with_columns(
        texts.select("doc").schema, "place int, anchor long, window long"))


def _stored(parts: DataFrame, path: str) -> DataFrame:
    """The same rows read back from Parquet, where they take a fraction of a checkpoint's space."""
    parts.write.parquet(path)
    return parts.sparkSession.read.parquet(path)


def _with_first(parts: DataFrame, keys: list[str], least_words: int) -> tuple[DataFrame, Column]:
    """Adds the ``first`` place of equal parts, and tells which parts are later ones that don't overlap it."""
    first = parts.groupBy(*keys).agg(F.min(F.struct("doc", "place")).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    later = F.col("first").isNotNull() & (
        ~F.col("first.doc").eqNullSafe(F.col("doc")) | (F.col("place") >= F.col("first.place") + least_words))
    return parts.join(first.checkpoint(), keys, "left"), later


def repeated_runs(texts: DataFrame, least_words: int) -> DataFrame:
    """Runs of words that occurred before: ``doc``, ``place`` of the first word and number of ``words``.

    ``texts`` has one row per document, with the columns ``doc`` (which also orders them) and ``text``.
    """
    folder = job_dir(texts.sparkSession, "lines")
    stretches = _stored(read_stretches(texts, least_words), f"{folder}/all")
    known = stretches.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("anchor").checkpoint()
    stretches, later = _with_first(_stored(stretches.join(known, "anchor", "left_semi"), f"{folder}/known"), ["anchor", "stretch"], least_words)
    stretches = _stored(stretches.withColumn("later", later).drop("first", "stretch"), f"{folder}/compared")
    # Whatever a later stretch holds is also in the first one like it, so only the others are compared window by window.
    rest = stretches.where("NOT later")
    several = rest.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("anchor").checkpoint()
    wanted = _stored(rest.join(several, "anchor", "left_semi").groupBy("doc")
                     .agg(F.collect_set(F.struct("place", "windows", "anchor")).alias("wanted")), f"{folder}/wanted")
    key = [F.col("doc.id"), F.col("doc.mark")]
    texts = with_possible(texts, key, wanted, key).where("possible")
    windows = _stored(read_windows(texts.join(wanted.hint("shuffle_hash"), "doc"), least_words), f"{folder}/windows")
    windows, again = _with_first(windows, ["anchor", "window"], least_words)
    return (stretches.where("later").select("doc", "place", (F.col("windows") - 1 + least_words).alias("words"))
            .unionByName(windows.where(again).select("doc", "place", F.lit(least_words).alias("words"))))


def _cut(texts: pa.Array, runs: list[list[dict] | None]) -> Iterator[tuple[str | None, int]]:
    """Each text without the words of its runs, and how many lines lost words."""
    for text, gone in zip(texts, runs):
        text = text.as_py()
        if not gone:
            yield text, 0
            continue
        first, last = np.array([m.span() for m in _WORD.finditer(text)]).T
        drop = np.zeros(len(first) + 1, int)
        for run in gone:
            drop[run["place"]] += 1
            drop[run["place"] + run["words"]] -= 1
        drop = np.cumsum(drop[:-1]) > 0
        breaks = np.array([m.start() for m in re.finditer("\n", text)], int)
        edges = np.flatnonzero(np.diff(drop, prepend=False, append=False))
        out, at = [], 0
        for a, b in zip(edges[::2], edges[1::2]):
            # Of the white space around the run one side stays, the one with a line break if there is any.
            start, stop = first[a], first[b] if b < len(first) else last[-1]
            if a and (b == len(first) or "\n" not in text[last[a - 1]:first[a]] and "\n" in text[last[b - 1]:first[b]]):
                start, stop = last[a - 1], last[b - 1]
            out.append(text[at:start])
            at = stop
        yield "".join(out) + text[at:], len(np.unique(np.searchsorted(breaks, first[drop])))


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_words: int = 50,
                        whole_col: str | None = None) -> DataFrame:
    """All columns of ``docs``, with repeated passages cut from the text, and ``lines_removed``, the lines that lost words.

    A passage is a run of at least ``least_words`` words, in one line or over
    several; words end at white space, which isn't compared.  Of equal passages
    the first in the order of ids (nulls first) and words stays.  Rows that repeat
    both id and text are one document and are cut alike.  A null text stays null.  ``whole_col`` names a further column
    for the uncut text of rows that were cut; it is null in the others.  An input column
    with the name of one of these is replaced.
    """
    docs = docs.drop(*({"lines_removed", whole_col} - {None, id_col, text_col}))
    doc = F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("mark"))
    texts = docs.where(F.col(text_col).isNotNull()).select(doc.alias("doc"), F.col(text_col).alias("text"))
    runs = repeated_runs(texts, least_words).distinct()
    gone = runs.groupBy("doc").agg(F.collect_list(F.struct("place", "words")).alias("gone")).select(
        F.col("doc.id").alias("gone_id"), F.col("doc.mark").alias("gone_mark"), "gone")
    gone = _stored(gone, f"{job_dir(docs.sparkSession, 'lines')}/gone")
    kept = docs.drop(text_col)
    rows = docs.select(F.struct(*kept.columns).alias("row"), F.col(text_col).alias("text"), F.col(id_col).alias("id"), F.xxhash64(text_col).alias("mark"))
    rows = with_possible(rows, [F.col("id"), F.col("mark")], gone, [F.col("gone_id"), F.col("gone_mark")])
    joined = rows.where("possible").join(gone.hint("shuffle_hash"), F.col("id").eqNullSafe(F.col("gone_id")) & (F.col("mark") == F.col("gone_mark")), "left")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = list(_cut(batch.column(1), batch.column(2).to_pylist()))
            removed = pa.array([d[1] for d in done], pa.int32())
            whole = pc.if_else(pc.greater(removed, 0), batch.column(1), pa.scalar(None, batch.column(1).type))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([d[0] for d in done], pa.string()), removed, whole],
                                             names=["row", "text", "lines_removed", "whole"])

    cut = joined.select("row", "text", "gone")
    done = cut.mapInArrow(run, with_columns(cut.select("row", "text").schema, "lines_removed int, whole string"))
    done = done.unionByName(rows.where("NOT possible").select(
        "row", "text", F.lit(0).alias("lines_removed"), F.lit(None).cast("string").alias("whole")))
    more = [F.col("whole").alias(whole_col)] if whole_col else []
    return done.select(*(F.col("text").alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns), "lines_removed", *more)


def document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages of 50 words or more that occurred before."""
    return drop_repeated_lines(spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text"))
