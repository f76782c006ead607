"""Declared schemas of the raw input tables and a reader that applies them.

Reading with a declared schema (rather than inferring one) keeps types stable
across files and scales, and lets Parquet prune columns and push filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _I, _L, _D, _F, _B, _TS, _BIN = (
    T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(), T.FloatType(),
    T.BooleanType(), T.TimestampType(), T.BinaryType())


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


_POINT = T.ArrayType(_I)
_POINTS = T.ArrayType(T.ArrayType(_I))

SCHEMAS: dict[str, T.StructType] = {
    "income": _schema(
        ("id", _L), ("State_Code", _I), ("State_Name", _S), ("State_ab", _S), ("County", _S),
        ("City", _S), ("Place", _S), ("Type", _S), ("Zip_Code", _I), ("Area_Code", _I),
        ("ALand", _L), ("AWater", _L), ("Lat", _D), ("Lon", _D), ("Mean", _L), ("Median", _L),
        ("Stdev", _D), ("sum_w", _D)),
    "business": _schema(
        ("business_id", _S), ("name", _S), ("address", _S), ("city", _S), ("state", _S),
        ("postal_code", _S), ("latitude", _D), ("longitude", _D), ("stars", _D),
        ("is_open", _I), ("categories", _S)),
    "review": _schema(
        ("review_id", _S), ("user_id", _S), ("business_id", _S), ("stars", _D),
        ("useful", _I), ("funny", _I), ("cool", _I), ("text", _S), ("date", _S)),
    "questions": _schema(("qid", _S), ("question_text", _S), ("target", _I)),
    "predictions": _schema(("qid", _S), ("model_id", _S), ("score", _D)),
    "word_vector_lines": _schema(("line_no", _L), ("line", _S)),
    "listing_pages": _schema(("url", _S), ("fetched_at", _TS), ("http_status", _I), ("html", _S)),
    "gazetteer": _schema(("input_string", _S), ("latitude", _D), ("longitude", _D)),
    "image_labels": _schema(("id", _S), ("label", _S)),
    "image_files": _schema(("path", _S), ("modificationTime", _TS), ("length", _L),
                           ("content", _BIN)),
    "observations": _schema(
        ("episode_id", _L), ("t", _I), ("policy", _S), ("action", _I), ("player", _POINT),
        ("monsters", _POINTS), ("diamonds", _POINTS), ("walls", _POINTS), ("end_game", _B),
        ("q_online", T.ArrayType(_F)), ("q_target", T.ArrayType(_F)), ("logged_at", _TS)),
    "train_history": _schema(
        ("run_id", _S), ("epoch", _I), ("loss", _D), ("val_loss", _D), ("acc", _D),
        ("val_acc", _D), ("logged_at", _TS)),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
