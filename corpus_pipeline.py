"""From raw documents to token ids for training, in five stages.

Each stage takes ``(spark, docs, data_dir)``, works on all rows that the one
before has kept, and is stored as Parquet before the next begins, so a lost
executor or a stopped run costs one stage at most.  The first stage numbers the
rows in ``row_id``, and later ones drop rows by that number, since ids can be
missing or repeated.  Input columns named ``row_id``, ``whole`` or ``lines_removed`` are
left out, because the stages use these names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.decontaminate import find_items
from quarry.llm.language import UNDETERMINED, fit_languages, predict_language
from quarry.llm.lines import drop_repeated_lines
from quarry.llm.near import near_duplicates
from quarry.llm.pieces import default_model, encode_texts
from quarry.llm.sieve import without
from quarry.session import job_dir
from quarry.sources.tables import table_path


def _texts() -> Column:
    """One row per form of a document: its text and, if that was cut, the uncut text too."""
    return F.explode(F.when(F.col("whole").isNull(), F.array("text")).otherwise(F.array("text", "whole"))).alias("text")


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops texts in which no learned language can be told, and fills in missing languages.

    If there was no language to learn, only texts without a letter are dropped.
    """
    docs = docs.drop("row_id", "whole", "lines_removed")
    trees = fit_languages(docs)
    if trees is None:
        return docs.where(F.col("text").rlike(r"\p{L}")).withColumn("row_id", F.monotonically_increasing_id())
    # The other columns travel as one value, so no name can clash and each text is sent once.
    rows = docs.select(F.struct(*(F.col(c) for c in docs.columns if c != "text")).alias("row"), "text")
    found = predict_language(rows, trees, id_col="row", keep_text=True).where(F.col("lang_pred") != UNDETERMINED)
    known = {"text": F.col("text"), "lang": F.coalesce("row.lang", "lang_pred")}
    kept = found.select(*(known.get(c, F.col("row")[c]).alias(c) for c in docs.columns))
    return kept.withColumn("row_id", F.monotonically_increasing_id())


def new_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cuts passages of 50 words or more that occurred before, and drops documents of which nothing is left.

    Later stages compare what is left.  ``whole`` keeps the uncut text of cut documents, which
    they compare as well: what is left of a near-duplicate or of a benchmark item can be too little to tell it by.
    """
    docs = docs.drop("whole", "lines_removed")
    cut = drop_repeated_lines(docs, whole_col="whole")
    cut = cut.where((F.col("lines_removed") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    return cut.withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns, "whole")


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one row of each group of near-duplicates: the first of those with the smallest id.

    Documents that shared little are duplicates too if the same is left of them once
    passages from elsewhere are cut.
    """
    keyed = docs.select(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_id").alias("key"), _texts())
    keyed = keyed.select(F.struct("key.*", F.xxhash64("text").alias("form")).alias("key"), "text")
    groups = near_duplicates(keyed, id_col="key", size=5, percent=80)
    return without(docs, groups.where("component_id.row_id <> key.row_id").select("key.row_id"), "row_id")


def without_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that hold a benchmark item of six words or more; shorter ones occur in clean documents by chance."""
    items = spark.read.parquet(table_path(data_dir, "benchmark")).where(F.regexp_count("text", F.lit(r"[0-9A-Za-z\P{ASCII}]+")) >= 6)
    return without(docs.drop("whole"), find_items(docs.select("row_id", _texts()), items, id_col="row_id"), "row_id")


def token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document, with begin and end marks."""
    return encode_texts(docs, default_model(), ["n_tokens", "ids"])


STAGES = [
    ("language", known_language),
    ("lines", new_lines),
    ("near_duplicates", one_of_each_group),
    ("decontamination", without_benchmarks),
    ("tokens", token_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the documents and returns the last one's result."""
    folder = job_dir(spark, "corpus")
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
