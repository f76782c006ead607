"""Loads the original source files, CSV and JSON lines, into typed tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators.relational import column_profile
from quarry.session import job_dir
from quarry.sources.files import read_csv, read_json_lines
from quarry.sources.tables import SCHEMAS

FILE_FORMATS = {"income": "csv", "questions": "csv", "image_labels": "csv", "business": "json", "review": "json"}


def load_file(spark: SparkSession, path: str, table: str) -> DataFrame:
    """One source file with the declared schema of its table; in CSV an empty text is a missing one."""
    schema = SCHEMAS[table]
    if FILE_FORMATS[table] == "json":
        return read_json_lines(spark, path, schema)
    rows = read_csv(spark, path, schema, multiline=True)
    return rows.select(*(F.nullif(F.col(f.name), F.lit("")).alias(f.name) if f.dataType == T.StringType() else f.name
                         for f in schema))


def load_source_files(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """Store each file as a typed table and report per column what arrived.

    ``paths`` gives the file or folder of each table in ``FILE_FORMATS`` that
    is to be loaded.  The tables are written below a run folder.
    """
    out = job_dir(spark, "source_files")
    reports = []
    for table, path in paths.items():
        load_file(spark, path, table).write.parquet(f"{out}/{table}")
        profile = column_profile(spark.read.parquet(f"{out}/{table}"))
        reports.append(profile.select(F.lit(table).alias("table_name"), "column_name",
                                      F.lit(FILE_FORMATS[table]).alias("file_format"),
                                      "n_rows", "n_null", "n_distinct", "n_chars"))
    return reduce(DataFrame.unionByName, reports)
