"""Evaluation aggregates over scored tables (label, score or prediction, grouped by model).

Each metric is one or two grouped aggregations: counts are combined
map-side, so the cost is a scan plus a shuffle of a few rows per group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.hashing import share_pct
from quarry.operators.ordering import bucket_offsets, ordered_parts


def valid_score(col: str = "score") -> Column:
    return F.col(col).isNotNull() & ~F.isnan(F.col(col))


def predicted(score: Column, cutoff: float) -> Column:
    """1 when the score is strictly above the cutoff, else 0."""
    return F.when(score > F.lit(cutoff), 1).otherwise(0)


def _ratio(num: Column, den: Column) -> Column:
    """num / den as a double, 0 when the denominator is 0."""
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den)


def roc_points(scored: DataFrame, by: str, label: str = "label", score: str = "score") -> DataFrame:
    """Per group and distinct score: positives and negatives at that score and at or above it.

    The running totals over descending scores are computed within ranges of
    about equally many distinct scores, plus each range's offset from a small
    table of range totals.  So one group with very many scores is spread over
    many tasks, also if its scores lie close together.
    Columns: by, score, pos, neg, tp, fp.
    """
    per_score = (scored.groupBy(by, score)
                 .agg(F.count_if(F.col(label) == 1).alias("pos"),
                      F.count_if(F.col(label) == 0).alias("neg")))
    per_score = ordered_parts(per_score, [F.col(by), F.col(score).desc()])
    totals = per_score.groupBy(by, "_pid").agg(F.sum("pos").alias("_bp"), F.sum("neg").alias("_bn"))
    offsets = bucket_offsets(totals, [by], "_pid", "_bp", "_op")
    offsets = bucket_offsets(offsets, [by], "_pid", "_bn", "_on").select(by, "_pid", "_op", "_on")
    w = (Window.partitionBy(by, "_pid").orderBy(F.col(score).desc())
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (per_score.join(offsets, [by, "_pid"])
            .select(by, score, "pos", "neg",
                    (F.col("_op") + F.sum("pos").over(w)).alias("tp"),
                    (F.col("_on") + F.sum("neg").over(w)).alias("fp")))


def roc_curve(scored: DataFrame, by: str = "model_id") -> DataFrame:
    """(threshold, tp, fp, tpr, fpr) per distinct score, plus a starting point at the origin."""
    pts = roc_points(scored, by)
    totals = pts.groupBy(by).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))

    def rate(c, d):
        return F.when(F.col(d) > 0, F.col(c) / F.col(d))

    curve = (pts.join(totals, by)
             .select(by, F.col("score").alias("threshold"), "tp", "fp",
                     rate("tp", "P").alias("tpr"), rate("fp", "N").alias("fpr")))
    origin = totals.select(by, F.lit(None).cast("double").alias("threshold"),
                           F.lit(0).cast("long").alias("tp"), F.lit(0).cast("long").alias("fp"),
                           F.lit(0.0).alias("tpr"), F.lit(0.0).alias("fpr"))
    return curve.unionByName(origin)


def roc_auc(scored: DataFrame, by: str = "model_id") -> DataFrame:
    """Trapezoid area under the ROC curve: P(positive > negative) + P(tie) / 2.

    Summed per distinct score as neg_s * (positives above s + pos_s / 2).
    """
    pts = roc_points(scored, by)
    return (pts.groupBy(by)
            .agg(F.sum(F.col("neg") * (F.col("tp") - F.col("pos") / F.lit(2.0))).alias("_area"),
                 F.sum("pos").alias("n_pos"), F.sum("neg").alias("n_neg"))
            .select(by, F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0),
                               F.col("_area") / (F.col("n_pos") * F.col("n_neg"))).alias("auc"),
                    "n_pos", "n_neg"))


def confusion_counts(scored: DataFrame, by: str, cutoff: float, label: str = "label",
                     score: str = "score") -> DataFrame:
    pred = F.col(score) > F.lit(cutoff)
    y = F.col(label) == 1
    return scored.groupBy(by).agg(
        F.count_if(pred & y).alias("tp"), F.count_if(pred & ~y).alias("fp"),
        F.count_if(~pred & ~y).alias("tn"), F.count_if(~pred & y).alias("fn"))


def f1_score(scored: DataFrame, by: str = "model_id", cutoff: float = 0.5) -> DataFrame:
    """F1 of the positive class: 2tp / (2tp + fp + fn), 0 when undefined."""
    c = confusion_counts(scored, by, cutoff)
    return c.select(by, "tp", "fp", "fn",
                    _ratio(2 * F.col("tp"), 2 * F.col("tp") + F.col("fp") + F.col("fn")).alias("f1"))


def threshold_sweep(scored: DataFrame, by: str = "model_id", cutoffs=(0.5, 0.3),
                    label: str = "label", score: str = "score") -> DataFrame:
    """Confusion counts, precision and recall at each cutoff, from one pass over the rows.

    The counts for all cutoffs are conditional aggregates of a single
    group-by, so rows are never copied once per cutoff.
    """
    y = F.col(label) == 1
    aggs = []
    for i, c in enumerate(cutoffs):
        pred = F.col(score) > F.lit(float(c))
        aggs += [F.count_if(pred & y).alias(f"tp{i}"), F.count_if(pred & ~y).alias(f"fp{i}"),
                 F.count_if(~pred & ~y).alias(f"tn{i}"), F.count_if(~pred & y).alias(f"fn{i}")]
    wide = scored.groupBy(by).agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(F.lit(float(c)).alias("cutoff"), F.col(f"tp{i}").alias("tp"), F.col(f"fp{i}").alias("fp"),
                 F.col(f"tn{i}").alias("tn"), F.col(f"fn{i}").alias("fn"))
        for i, c in enumerate(cutoffs)]))
    return (wide.select(by, rows.alias("r")).select(by, "r.*")
            .withColumn("precision", _ratio(F.col("tp"), F.col("tp") + F.col("fp")))
            .withColumn("recall", _ratio(F.col("tp"), F.col("tp") + F.col("fn"))))


def classification_report(scored: DataFrame, by: str = "model_id", cutoff: float = 0.5) -> DataFrame:
    """Per-class precision, recall, F1 and support, with accuracy, macro and weighted rows."""
    c = confusion_counts(scored, by, cutoff)
    tp, fp, tn, fn = (F.col(x) for x in ("tp", "fp", "tn", "fn"))
    n = tp + fp + tn + fn
    p1, r1 = _ratio(tp, tp + fp), _ratio(tp, tp + fn)
    p0, r0 = _ratio(tn, tn + fn), _ratio(tn, tn + fp)
    s1, s0 = tp + fn, tn + fp

    def f(p, r):
        return F.when(p + r == 0, F.lit(0.0)).otherwise(2 * p * r / (p + r))

    def wavg(a, b):
        return F.when(n == 0, F.lit(0.0)).otherwise((a * s1 + b * s0) / n)

    def row(name, p, r, f1, s):
        return F.struct(F.lit(name).alias("row_label"), p.cast("double").alias("precision"),
                        r.cast("double").alias("recall"), f1.cast("double").alias("f1"),
                        s.cast("long").alias("support"))

    null = F.lit(None).cast("double")
    rows = F.array(
        row("0", p0, r0, f(p0, r0), s0),
        row("1", p1, r1, f(p1, r1), s1),
        row("accuracy", null, null, _ratio(tp + tn, n), n),
        row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f(p0, r0) + f(p1, r1)) / 2, n),
        row("weighted avg", wavg(p1, p0), wavg(r1, r0), wavg(f(p1, r1), f(p0, r0)), n))
    return c.select(by, F.explode(rows).alias("r")).select(by, "r.*")


def log_loss(scored: DataFrame, by: str = "model_id", eps: float = 1e-7,
             label: str = "label", score: str = "score") -> DataFrame:
    """Mean binary cross-entropy with scores clipped to [eps, 1 - eps]."""
    p = F.least(F.greatest(F.col(score), F.lit(eps)), F.lit(1 - eps))
    y = F.col(label).cast("double")
    loss = -(y * F.log(p) + (F.lit(1.0) - y) * F.log(F.lit(1.0) - p))
    return scored.groupBy(by).agg(F.avg(loss).alias("log_loss"), F.count(F.lit(1)).alias("n"))


def accuracy(scored: DataFrame, by: str = "model_id", cutoff: float = 0.5,
             label: str = "label", score: str = "score") -> DataFrame:
    """Share of rows whose 0/1 prediction equals the label."""
    hit = (predicted(F.col(score), cutoff) == F.col(label)).cast("double")
    return scored.groupBy(by).agg(F.avg(hit).alias("accuracy"), F.count(F.lit(1)).alias("n"))


def class_balance(df: DataFrame, label: str, by: list[str] | None = None) -> DataFrame:
    """Count per class, group total and rounded percentage share, per optional grouping."""
    by = by or []
    counts = df.groupBy(*by, label).agg(F.count(F.lit(1)).alias("count"))
    # The grouped counts hold one row per class, so a window over them is cheap.
    total = F.sum("count").over(Window.partitionBy(*[F.col(c) for c in by]) if by
                                else Window.partitionBy(F.lit(0)))
    return (counts.withColumn("total", total)
            .select(*by, label, "count", "total", share_pct(F.col("count"), F.col("total")).alias("pct")))
