"""Text-file sources and sinks: CSV, JSON lines and episode-log documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# CSV with a header; quoted fields may hold separators, quotes (doubled) and, with multiLine, newlines.
CSV_READ = {"header": "true", "quote": '"', "escape": '"'}


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None,
             multiline: bool = False) -> DataFrame:
    """CSV with a header.  With no schema the types are inferred (one extra pass over the data)."""
    reader = spark.read.options(**CSV_READ).option("multiLine", str(multiline).lower())
    return reader.schema(schema).csv(path) if schema is not None else reader.option("inferSchema", "true").csv(path)


def read_csv_strings(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """CSV with every column as a string, so ids keep leading zeros."""
    return spark.read.options(**CSV_READ).option("multiLine", str(multiline).lower()).csv(path)


def write_csv(df: DataFrame, path: str, sep: str = ",") -> None:
    """Comma-separated text with a header and no index column; inner quotes are doubled."""
    df.write.options(**CSV_READ).option("sep", sep).csv(path)


def read_json_lines(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """One JSON object per line (business, check-in, review, tip and user dumps)."""
    reader = spark.read
    return reader.schema(schema).json(path) if schema is not None else reader.json(path)


OBSERVATION = T.StructType([
    T.StructField("t", T.IntegerType()), T.StructField("action", T.IntegerType()),
    T.StructField("player", T.ArrayType(T.IntegerType())),
    T.StructField("monsters", T.ArrayType(T.ArrayType(T.IntegerType()))),
    T.StructField("diamonds", T.ArrayType(T.ArrayType(T.IntegerType()))),
    T.StructField("walls", T.ArrayType(T.ArrayType(T.IntegerType()))),
    T.StructField("end_game", T.BooleanType())])
EPISODE_DOC = T.StructType([
    T.StructField("episode_id", T.LongType()), T.StructField("policy", T.StringType()),
    T.StructField("observations", T.ArrayType(OBSERVATION))])


def write_episode_logs(steps: DataFrame, path: str) -> None:
    """One JSON line per episode: its id, policy and observations sorted by step.

    ``steps`` has one row per (episode_id, t); an episode is capped by the
    game's move limit, so each document is bounded.
    """
    cols = [f.name for f in OBSERVATION.fields]
    (steps.groupBy("episode_id")
     .agg(F.max_by("policy", "t").alias("policy"), F.array_sort(F.collect_list(F.struct(*cols))).alias("observations"))
     .write.json(path))


def read_episode_logs(spark: SparkSession, path: str, whole_files: bool = False) -> DataFrame:
    """Episode documents back to one row per (episode_id, t).

    Reads the one-line-per-episode form, or with ``whole_files`` files that
    each hold a JSON array of such documents.
    """
    if whole_files:
        docs = (spark.read.text(path, wholetext=True)
                .select(F.explode(F.from_json("value", T.ArrayType(EPISODE_DOC))).alias("d")).select("d.*"))
    else:
        docs = spark.read.schema(EPISODE_DOC).json(path)
    return (docs.select("episode_id", "policy", F.explode("observations").alias("o"))
            .select("episode_id", "o.t", "policy", "o.action", "o.player", "o.monsters", "o.diamonds",
                    "o.walls", "o.end_game"))
