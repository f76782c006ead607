"""Model training histories: merging resumed runs, early stopping and learning curves.

Windows here are partitioned by run and ordered by epoch; a run has one row
per epoch, so each window partition stays small while runs spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

METRICS = ["loss", "val_loss", "acc", "val_acc"]


def latest_per_epoch(history: DataFrame) -> DataFrame:
    """One row per (run_id, epoch): the one logged last.  Idempotent.

    The rows are hash-partitioned by run, which also serves the per-run
    windows of early stopping and learning curves without another shuffle.
    """
    last = F.max_by(F.struct(*METRICS, "logged_at"), "logged_at")
    return (history.repartition("run_id").groupBy("run_id", "epoch").agg(last.alias("_r"))
            .select("run_id", "epoch", *[f"_r.{m}" for m in METRICS], "_r.logged_at"))


def _real(c: str):
    return F.col(c).isNotNull() & ~F.isnan(F.col(c))


def early_stopping(history: DataFrame, monitor: str = "val_loss", patience: int = 10) -> DataFrame:
    """Per run: the epoch where ``patience`` epochs passed without a strictly lower loss, and the best epoch.

    Rows with NULL ``monitor`` are ignored.  The first epoch always improves;
    a NaN loss never does.  Without a stop, stop_epoch is the last epoch.
    """
    rows = history.filter(F.col(monitor).isNotNull())
    w = Window.partitionBy("run_id").orderBy("epoch")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prev_best = F.min(F.when(_real(monitor), F.col(monitor))).over(before)
    rn = F.row_number().over(w)
    improves = (rn == 1) | (_real(monitor) & (prev_best.isNull() | (F.col(monitor) < prev_best)))
    marked = rows.withColumn("_rn", rn).withColumn("_imp", improves)
    marked = marked.withColumn("_wait", F.col("_rn") - F.max(F.when(F.col("_imp"), F.col("_rn"))).over(upto))
    stops = marked.groupBy("run_id").agg(
        F.min(F.when(F.col("_wait") >= patience, F.col("epoch"))).alias("_stop"),
        F.max("epoch").alias("_last"))
    stops = stops.select("run_id", F.coalesce("_stop", "_last").alias("stop_epoch"),
                         F.col("_stop").isNotNull().alias("stopped"))
    best = (marked.join(stops, "run_id")
            .filter(F.col("_imp") & (F.col("epoch") <= F.col("stop_epoch")))
            .groupBy("run_id", "stop_epoch", "stopped")
            .agg(F.max_by(F.struct(F.col("epoch").alias("best_epoch"),
                                   F.col(monitor).alias("best_val_loss")), "epoch").alias("_b")))
    return best.select("run_id", F.col("stop_epoch").cast("int"), "stopped",
                       F.col("_b.best_epoch").cast("int").alias("best_epoch"), "_b.best_val_loss")


def learning_curves(history: DataFrame) -> DataFrame:
    """Long form: one row per run, epoch and metric ('loss', 'acc') with train and validation values.

    ``diverging`` marks epochs whose validation loss rose and training loss
    fell against epoch - 1; any missing or NaN value makes it false.
    """
    w = Window.partitionBy("run_id").orderBy("epoch")

    def prev(c):
        return F.lag(c).over(w)

    cur_ok = _real("loss") & _real("val_loss")
    prev_ok = prev(F.col("loss")).isNotNull() & ~F.isnan(prev(F.col("loss"))) \
        & prev(F.col("val_loss")).isNotNull() & ~F.isnan(prev(F.col("val_loss")))
    diverging = F.coalesce(
        (prev(F.col("epoch")) == F.col("epoch") - 1) & cur_ok & prev_ok
        & (F.col("val_loss") > prev(F.col("val_loss"))) & (F.col("loss") < prev(F.col("loss"))),
        F.lit(False))
    flagged = history.withColumn("diverging", diverging)
    pairs = F.array(
        F.struct(F.lit("loss").alias("metric"), F.col("loss").alias("train"), F.col("val_loss").alias("val")),
        F.struct(F.lit("acc").alias("metric"), F.col("acc").alias("train"), F.col("val_acc").alias("val")))
    return (flagged.select("run_id", "epoch", F.explode(pairs).alias("_m"), "diverging")
            .select("run_id", "epoch", "_m.metric", "_m.train", "_m.val", "diverging"))


def run_family(run_id):
    """Run id text before its last '-'."""
    return F.regexp_extract(run_id, r"^(.*)-[^-]*$", 1)
