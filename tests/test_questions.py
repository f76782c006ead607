import pytest

from quarry.operators import metrics as m
from quarry.operators.splits import exact_split, split_sizes
from quarry.plans import questions as plans
from tests.compare import assert_frames_match, duck, sql_rows
from tests.conftest import data_root

CASES = [
    (plans.ingest_questions, plans.INGEST_QUESTIONS_SQL),
    (plans.exact_split, plans.EXACT_SPLIT_SQL),
    (plans.question_class_balance, plans.QUESTION_CLASS_BALANCE_SQL),
    (plans.apply_threshold, plans.APPLY_THRESHOLD_SQL),
    (plans.roc_curve, plans.ROC_CURVE_SQL),
    (plans.roc_auc, plans.ROC_AUC_SQL),
    (plans.f1_score, plans.F1_SCORE_SQL),
    (plans.classification_report, plans.CLASSIFICATION_REPORT_SQL),
    (plans.threshold_sweep, plans.THRESHOLD_SWEEP_SQL),
    (plans.log_loss, plans.LOG_LOSS_SQL),
    (plans.accuracy, plans.ACCURACY_SQL),
]


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, which, job, sql):
    data_dir = f"{data_root()}/{which}"
    assert_frames_match(job(spark, data_dir), sql_rows(duck(data_dir), sql))


def test_split_sizes():
    assert split_sizes(100, 0.2, 0.34) == (20, 28)
    assert split_sizes(150, 0.0, 0.34) == (0, 52)


def test_exact_split_is_independent_of_partitioning(spark):
    items = spark.range(0, 1000).selectExpr("cast(id as string) as k")
    a = {r.k: r.split for r in exact_split(items, "k", 0.2, 0.34, seed=7).collect()}
    b = {r.k: r.split for r in exact_split(items.repartition(13), "k", 0.2, 0.34, seed=7).collect()}
    assert a == b
    assert sorted(list(a.values()).count(s) for s in ("test", "val", "train")) == [200, 272, 528]


def test_auc_with_ties(spark):
    df = spark.createDataFrame([("m", 0, 0.1), ("m", 0, 0.4), ("m", 1, 0.4), ("m", 1, 0.8)],
                               "model_id string, label int, score double")
    assert m.roc_auc(df).collect()[0].auc == pytest.approx(0.875)
    curve = sorted((r.fpr, r.tpr) for r in m.roc_curve(df).collect())
    assert curve == [(0.0, 0.0), (0.0, 0.5), (0.5, 1.0), (1.0, 1.0)]


def test_threshold_is_strict(spark):
    df = spark.createDataFrame([("m", 0, 0.5), ("m", 1, 0.51)], "model_id string, label int, score double")
    row = m.f1_score(df).collect()[0]
    assert (row.tp, row.fp, row.fn, row.f1) == (1, 0, 0, 1.0)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_worst_predictions_match_sql(spark, which):
    data_dir = f"{data_root()}/{which}"
    assert_frames_match(plans.worst_predictions(spark, data_dir), sql_rows(duck(data_dir), plans.WORST_PREDICTIONS_SQL))


def test_empty_inputs(spark):
    empty = spark.createDataFrame([], "k string")
    assert exact_split(empty, "k", 0.2, 0.34, seed=1).count() == 0
    scored = spark.createDataFrame([], "model_id string, label int, score double")
    assert m.roc_curve(scored).count() == 0 and m.roc_auc(scored).count() == 0
    assert m.class_balance(spark.createDataFrame([], "target int"), "target").count() == 0
