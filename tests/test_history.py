import tempfile

import pytest

from quarry.operators import history as hx
from quarry.plans import history as hp
from tests.compare import assert_frames_match, duck, sql_rows
from tests.conftest import data_root

CASES = [
    (hp.latest_run_history, hp.LATEST_RUN_HISTORY_SQL),
    (hp.append_training_log, hp.APPEND_TRAINING_LOG_SQL),
    (hp.early_stopping, hp.EARLY_STOPPING_SQL),
    (hp.learning_curves, hp.LEARNING_CURVES_SQL),
    (hp.best_epoch_metrics, hp.BEST_EPOCH_METRICS_SQL),
]


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, which, job, sql):
    data_dir = f"{data_root()}/{which}"
    assert_frames_match(job(spark, data_dir), sql_rows(duck(data_dir), sql))


def test_early_stopping_example(spark):
    df = spark.createDataFrame([("r-1", e + 1, v) for e, v in enumerate([5.0, 4.0, 4.0, 6.0, 3.0])],
                               "run_id string, epoch int, val_loss double")
    row = hx.early_stopping(df, patience=2).first()
    assert (row.stop_epoch, row.stopped, row.best_epoch, row.best_val_loss) == (4, True, 2, 4.0)


def test_log_rerun_adds_no_repeats(spark, sf001):
    log = tempfile.mkdtemp(prefix="log-") + "/log"
    first = hp.append_training_log(spark, sf001, log).count()
    raw_after_first = hp.read_log(spark, log).count()
    second = hp.append_training_log(spark, sf001, log).count()
    assert first == second and hp.read_log(spark, log).count() == raw_after_first


def test_upsert_is_idempotent(spark, sf001):
    table = tempfile.mkdtemp(prefix="hist-")
    rows = hp.read_table(spark, sf001, "train_history")
    a = sorted(repr(tuple(r)) for r in hp.upsert_history(spark, table, rows).collect())
    b = sorted(repr(tuple(r)) for r in hp.upsert_history(spark, table, rows).collect())
    assert a == b
