"""Training histories: a merged per-epoch table, early stopping, curves and a resumable text log."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators import history as hx
from quarry.session import job_dir
from quarry.sources.storage import finished_attempts
from quarry.sources.tables import SCHEMAS, read_table

LOG_SCHEMA = T.StructType([f for f in SCHEMAS["train_history"].fields])
HISTORY_COLUMNS = ["run_id", "epoch", *hx.METRICS]
# The text log keeps microsecond log times so versions compare exactly after a round trip.
LOG_OPTIONS = {"sep": ";", "header": "true", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def _stable_key(data_dir: str, name: str) -> str:
    return hashlib.sha1(f"{name}|{data_dir}".encode()).hexdigest()[:16]


def upsert_history(spark: SparkSession, table_dir: str, rows: DataFrame) -> DataFrame:
    """Merge ``rows`` into the history table at ``table_dir``: the last logged row per (run, epoch) wins.

    Each merge writes a new version folder and never touches older ones, so
    a stopped merge leaves the previous version intact; merging rows already
    present changes nothing.
    """
    versions = finished_attempts(spark, table_dir)
    merged = rows.select(*LOG_SCHEMA.fieldNames())
    if versions:
        merged = spark.read.schema(LOG_SCHEMA).parquet(versions[-1]).unionByName(merged)
    path = f"{table_dir}/v-{len(versions):06d}-{uuid.uuid4().hex[:8]}"
    hx.latest_per_epoch(merged).write.parquet(path)
    return spark.read.schema(LOG_SCHEMA).parquet(path)


def history_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The merged history of the raw training log, without storing it."""
    return hx.latest_per_epoch(read_table(spark, data_dir, "train_history"))


def latest_run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (run, epoch) the last logged metrics, upserted into a history table keyed by run and epoch."""
    table_dir = job_dir(spark, "train_history", _stable_key(data_dir, "history"))
    return upsert_history(spark, table_dir, read_table(spark, data_dir, "train_history")).select(
        *HISTORY_COLUMNS, "logged_at")


def early_stopping(spark: SparkSession, data_dir: str, patience: int = 10) -> DataFrame:
    """Per run, the epoch where early stopping on validation loss fires and the best epoch before it."""
    return hx.early_stopping(history_table(spark, data_dir), "val_loss", patience)


def learning_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loss and accuracy by epoch in long form, flagging diverging epochs."""
    return hx.learning_curves(history_table(spark, data_dir))


def best_epoch_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run, every metric at the epoch early stopping keeps, with the run family."""
    hist = history_table(spark, data_dir)
    stops = hx.early_stopping(hist)
    return (stops.join(hist.withColumnRenamed("epoch", "best_epoch"), ["run_id", "best_epoch"])
            .select("run_id", hx.run_family(F.col("run_id")).alias("family"), "best_epoch", *hx.METRICS))


def append_training_log(spark: SparkSession, data_dir: str, log_dir: str | None = None) -> DataFrame:
    """Append merged per-epoch metrics to a ';'-separated log and return the log's current view.

    Only (run, epoch, logged_at) versions not yet in the log are appended, so
    rerunning after a stop adds no repeats; a changed epoch is appended as a
    newer version and wins when the log is read.
    """
    log_dir = log_dir or job_dir(spark, "training_log", _stable_key(data_dir, "log"))
    current = history_table(spark, data_dir).select(*LOG_SCHEMA.fieldNames())
    if finished_attempts(spark, log_dir, "part-*", nested=False):
        logged = read_log(spark, log_dir).select("run_id", "epoch", "logged_at")
        current = current.join(logged, ["run_id", "epoch", "logged_at"], "left_anti")
    current.write.mode("append").options(**LOG_OPTIONS).csv(log_dir)
    return hx.latest_per_epoch(read_log(spark, log_dir)).select(*HISTORY_COLUMNS)


def read_log(spark: SparkSession, log_dir: str) -> DataFrame:
    return spark.read.schema(LOG_SCHEMA).options(**LOG_OPTIONS).csv(log_dir)


# --- the same results in SQL -------------------------------------------------------

_LATEST = """
SELECT run_id, epoch, loss, val_loss, acc, val_acc, logged_at FROM train_history
QUALIFY row_number() OVER (PARTITION BY run_id, epoch ORDER BY logged_at DESC) = 1
"""

LATEST_RUN_HISTORY_SQL = _LATEST

APPEND_TRAINING_LOG_SQL = f"SELECT run_id, epoch, loss, val_loss, acc, val_acc FROM ({_LATEST})"

EARLY_STOPPING_SQL = f"""
WITH r AS (SELECT *, row_number() OVER w AS rn,
                  min(CASE WHEN NOT isnan(val_loss) THEN val_loss END) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pb
           FROM ({_LATEST}) WHERE val_loss IS NOT NULL WINDOW w AS (PARTITION BY run_id ORDER BY epoch)),
i AS (SELECT *, rn = 1 OR (NOT isnan(val_loss) AND (pb IS NULL OR val_loss < pb)) AS imp FROM r),
m AS (SELECT *, rn - max(CASE WHEN imp THEN rn END) OVER (PARTITION BY run_id ORDER BY epoch
                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS wait FROM i),
s AS (SELECT run_id, coalesce(min(CASE WHEN wait >= 10 THEN epoch END), max(epoch)) AS stop_epoch,
             min(CASE WHEN wait >= 10 THEN epoch END) IS NOT NULL AS stopped FROM m GROUP BY run_id)
SELECT s.run_id, s.stop_epoch::INTEGER AS stop_epoch, s.stopped, arg_max(m.epoch, m.epoch)::INTEGER AS best_epoch,
       arg_max(m.val_loss, m.epoch) AS best_val_loss
FROM s JOIN m ON m.run_id = s.run_id AND m.imp AND m.epoch <= s.stop_epoch
GROUP BY s.run_id, s.stop_epoch, s.stopped
"""

LEARNING_CURVES_SQL = f"""
WITH l AS ({_LATEST}),
f AS (SELECT *, coalesce(lag(epoch) OVER w = epoch - 1
                AND NOT isnan(loss) AND NOT isnan(val_loss)
                AND NOT isnan(lag(loss) OVER w) AND NOT isnan(lag(val_loss) OVER w)
                AND val_loss > lag(val_loss) OVER w AND loss < lag(loss) OVER w, false) AS diverging
      FROM l WINDOW w AS (PARTITION BY run_id ORDER BY epoch))
SELECT run_id, epoch, 'loss' AS metric, loss AS train, val_loss AS val, diverging FROM f
UNION ALL SELECT run_id, epoch, 'acc', acc, val_acc, diverging FROM f
"""

BEST_EPOCH_METRICS_SQL = f"""
WITH e AS ({EARLY_STOPPING_SQL}), l AS ({_LATEST})
SELECT e.run_id, regexp_extract(e.run_id, '^(.*)-[^-]*$', 1) AS family, e.best_epoch,
       l.loss, l.val_loss, l.acc, l.val_acc
FROM e JOIN l ON l.run_id = e.run_id AND l.epoch = e.best_epoch
"""
