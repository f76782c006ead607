"""Web archives (WARC files): writing pages, reading records, and comparing replicas.

A replica is checked with hash trees.  The leaves are record hashes; ranges of
64 KiB of a file are hashed from the records that begin there, in order, and
sixteen neighbouring nodes make one of the next level, up to one root for each
file.  Two replicas are compared from the roots down, and only below nodes that
differ, so intact files cost one comparison each.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.session import job_dir

RANGE_BYTES = 1 << 16
FAN_OUT = 16
PIECE_BYTES = 1 << 14
_END = b"\r\n\r\n"
_LENGTH = re.compile(rb"\r\nContent-Length: *(\d+)", re.I)
_FIELD = {name: re.compile(rb"\r\n" + name.encode() + rb": *([^\r\n]*)", re.I) for name in ("WARC-Record-ID", "WARC-Target-URI")}


def warc_record(url: Column, html: Column, date: str) -> Column:
    """A resource record of the page, without the two line breaks that end it.  Nulls count as empty."""
    url = F.regexp_replace(F.coalesce(url, F.lit("")), r"[\r\n]", "")
    html = F.coalesce(html, F.lit(""))
    digest = F.md5(F.concat_ws("\n", url, html))
    uuid = F.concat_ws("-", *(F.substring(digest, a, n) for a, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))))
    return F.concat(F.lit("WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:uuid:"), uuid, F.lit(">\r\nWARC-Target-URI: "), url,
                    F.lit(f"\r\nWARC-Date: {date}\r\nContent-Type: text/html\r\nContent-Length: "),
                    F.octet_length(html).cast("string"), F.lit("\r\n\r\n"), html)


def write_archive(pages: DataFrame, path: str, date: str, url_col: str = "url", html_col: str = "html",
                  records_per_file: int = 2000) -> None:
    """Writes pages as gzipped WARC files of at most ``records_per_file`` records below a new folder."""
    (pages.select(warc_record(F.col(url_col), F.col(html_col), date).alias("value"))
     .write.option("lineSep", _END.decode()).option("maxRecordsPerFile", records_per_file).text(path, compression="gzip"))


def _unzipped(data: bytes) -> bytes:
    """The content of a gzipped file, as far as it can be read; other files as they are."""
    out, at = [], 0
    while data.startswith(b"\x1f\x8b", at):  # a file may hold one member for each record
        member = zlib.decompressobj(31)
        try:
            while at < len(data) and not member.eof:
                out.append(member.decompress(data[at:at + PIECE_BYTES]))
                at += PIECE_BYTES
        except zlib.error:
            break
        at = min(at, len(data)) - len(member.unused_data)
    return b"".join(out) or data


def _split(data: bytes) -> Iterator[tuple[int, int]]:
    """Begin and end of each record; where a damaged header hides the length, up to the next record."""
    at = 0
    while at < len(data):
        head = data.find(_END, at)
        length = _LENGTH.search(data, at, head) if head >= 0 else None
        end = head + 4 + int(length[1]) if length and data.startswith(b"WARC/", at) else -1
        if end < 0 or data[end:end + 4] != _END:
            following = data.find(_END + b"WARC/", at)
            end = following if following >= 0 else max(at + 1, len(data) - 4 * data.endswith(_END))
        yield at, end
        at = end + 4


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the WARC files in a folder: ``file``, ``offset``, ``record_id``, ``uri`` and its bytes as ``record``.

    ``offset`` counts unzipped bytes.  ``file`` is the file's name without the mark that Spark gives each write, so
    that copies written from the same rows can be paired.
    """
    files = spark.read.format("binaryFile").load(path).select(
        F.regexp_replace(F.substring_index("path", "/", -1), "-[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}", "").alias("file"), "content")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column(0), batch.column(1)):
                data = _unzipped(content.as_py())
                places = list(_split(data))
                heads = [data[a:max(data.find(_END, a, b), a)] for a, b in places]
                fields = [[m[1].decode("utf-8", "replace") if (m := field.search(h)) else None for h in heads] for field in _FIELD.values()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name.as_py()] * len(places), pa.string()), pa.array([a for a, _ in places], pa.int64()),
                     *(pa.array(f, pa.string()) for f in fields), pa.array([data[a:b] for a, b in places], pa.binary())],
                    names=["file", "offset", "record_id", "uri", "record"])

    return files.mapInArrow(run, "file string, offset long, record_id string, uri string, record binary")


def _children_hash(*order: str) -> Column:
    """One hash of a node's children in order; a node has few of them, whatever the file's size."""
    return F.sha2(F.array_join(F.transform(F.sort_array(F.collect_list(F.struct(*order))),
                                           lambda c: F.concat_ws(":", *(c[name].cast("string") for name in order))), ","), 256)


def hash_tree(records: DataFrame) -> list[DataFrame]:
    """Levels of ``file``, ``node`` and ``hash``: ranges of each file first, one root for each file last.

    ``records`` has ``file``, ``offset`` and the record's ``digest``.
    """
    level = (records.groupBy("file", F.floor(F.col("offset") / RANGE_BYTES).alias("node"))
             .agg(_children_hash("offset", "digest").alias("hash")).checkpoint())
    levels, nodes = [level], level.agg(F.max("node")).first()[0] or 0
    while nodes > 0:
        level = (level.select("file", F.floor(F.col("node") / FAN_OUT).alias("above"), "node", "hash")
                 .groupBy("file", F.col("above").alias("node")).agg(_children_hash("node", "hash").alias("hash")))
        level = level.checkpoint()
        levels.append(level)
        nodes //= FAN_OUT
    return levels


def _differing(left: DataFrame, right: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Rows of either side, by ``keys``, whose ``value`` the other side lacks or has otherwise."""
    both = left.withColumnRenamed(value, "ours").join(right.withColumnRenamed(value, "theirs"), keys, "full_outer")
    return both.where(~F.col("ours").eqNullSafe(F.col("theirs")))


def _changes(left: DataFrame, right: DataFrame) -> DataFrame:
    """What is left of two lists of records without those that both have, wherever in the file they stand."""
    def repeat(*keys: str) -> Column:
        return F.row_number().over(Window.partitionBy(*keys, "side").orderBy("offset"))

    def sides(*keys: str) -> Column:
        return F.count(F.lit(1)).over(Window.partitionBy(*keys))

    both = left.withColumn("side", F.lit("ours")).unionByName(right.withColumn("side", F.lit("theirs")))
    same = ["file", "record_id", "digest"]
    rest = both.withColumn("nth", repeat(*same)).withColumn("sides", sides(*same, "nth")).where("sides = 1")
    rest = (rest.withColumn("nth", repeat("file", "record_id"))
            .withColumn("named", F.col("record_id").isNotNull() & (sides("file", "record_id", "nth") == 2)))
    # A changed record is known by its id, or else by its place.
    pair = F.when(F.col("named"), F.struct("record_id", "nth", F.lit(None).cast("long").alias("offset"))).otherwise(
        F.struct(F.lit(None).cast("string").alias("record_id"), F.lit(None).cast("int").alias("nth"), "offset"))
    return rest.groupBy("file", pair.alias("pair")).agg(
        *(F.max(F.when(F.col("side") == side, F.struct("offset", "record_id", "uri"))).alias(side) for side in ("ours", "theirs")))


def compare_replicas(left: DataFrame, right: DataFrame) -> DataFrame:
    """Records that differ between two replicas, as read by ``read_records``.

    Returns ``file``, ``offset``, ``record_id`` and ``uri`` (as the left replica has
    them, or else the right one) and ``status``: ``changed``, ``missing`` (on the
    right) or ``extra`` (only on the right).  Equal or empty replicas give no rows, and
    neither do intact records that only moved.  Of records repeated within a file,
    each is paired with one.  Records without a readable id are known by their content and place.
    """
    job_dir(left.sparkSession, "archive")  # makes sure that there is a checkpoint folder
    leaves = [r.select("file", "offset", "record_id", "uri", F.sha2("record", 256).alias("digest")).checkpoint() for r in (left, right)]
    trees = [hash_tree(x) for x in leaves]
    top = max(map(len, trees))
    found = None
    for depth in reversed(range(top)):
        # A replica whose tree is lower is compared by its root's own level and below.
        here = [tree[depth] if depth < len(tree) else tree[-1].limit(0) for tree in trees]
        if found is not None:
            here = [x.join(found, (x["file"] == found["above_file"]) & (F.floor(x["node"] / FAN_OUT) == found["above"]), "left_semi") for x in here]
        differ = _differing(*here, ["file", "node"], "hash")
        found = differ.select(F.col("file").alias("above_file"), F.col("node").alias("above")).checkpoint()
    ranges = found.select(F.col("above_file").alias("in_file"), F.col("above").alias("in_range"))
    inside = [x.join(ranges, (x["file"] == ranges["in_file"]) & (F.floor(x["offset"] / RANGE_BYTES) == ranges["in_range"]), "left_semi")
              for x in leaves]
    return (_changes(*inside)
            .select("file", F.coalesce("ours.offset", "theirs.offset").alias("offset"), F.coalesce("ours.record_id", "theirs.record_id").alias("record_id"),
                    F.coalesce("ours.uri", "theirs.uri").alias("uri"),
                    F.when(F.col("theirs").isNull(), "missing").when(F.col("ours").isNull(), "extra").otherwise("changed").alias("status")))
