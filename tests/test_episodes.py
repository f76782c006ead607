import math
import tempfile
from collections import defaultdict

import pytest

from quarry.functions import grid
from quarry.operators import trajectories as tr
from quarry.operators.fitted_q import fitted_q, next_round
from quarry.plans import episodes as ep
from tests.compare import assert_frames_match, duck, sql_rows
from tests.conftest import data_root

CASES = [
    (ep.load_episode_logs, ep.LOAD_EPISODE_LOGS_SQL),
    (ep.write_episode_logs, ep.WRITE_EPISODE_LOGS_SQL),
    (ep.score_steps, ep.SCORE_STEPS_SQL),
    (ep.episode_scores, ep.EPISODE_SCORES_SQL),
    (ep.score_summary, ep.SCORE_SUMMARY_SQL),
    (ep.state_features, ep.STATE_FEATURES_SQL),
    (ep.legal_actions, ep.LEGAL_ACTIONS_SQL),
    (ep.random_policy, ep.RANDOM_POLICY_SQL),
    (ep.evasive_policy, ep.EVASIVE_POLICY_SQL),
    (ep.epsilon_greedy, ep.EPSILON_GREEDY_SQL),
    (ep.mean_max_q, ep.MEAN_MAX_Q_SQL),
    (ep.build_transitions, ep.BUILD_TRANSITIONS_SQL),
    (ep.replay_window, ep.REPLAY_WINDOW_SQL),
    (ep.epsilon_schedule, ep.EPSILON_SCHEDULE_SQL),
    (ep.sample_minibatch, ep.SAMPLE_MINIBATCH_SQL),
    (ep.double_q_targets, ep.DOUBLE_Q_TARGETS_SQL),
]


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, which, job, sql):
    data_dir = f"{data_root()}/{which}"
    assert_frames_match(job(spark, data_dir), sql_rows(duck(data_dir), sql), tol=1e-5)


def test_legal_and_moves(spark):
    df = spark.createDataFrame([([0, 0], [[1, 1]], [1, 0])], "player array<int>, walls array<array<int>>, nxt array<int>")
    row = df.select(grid.legal_actions(df.player, df.walls).alias("legal"),
                    grid.action_from_move(df.player, df.nxt).alias("a")).first()
    assert row.legal == [2, 5, 6] and row.a == 2


def test_epsilon_schedule_points(spark):
    seqs = spark.createDataFrame([(1, 0, 0), (1, 1, 2_800_000), (1, 2, 7_000_000)], "episode_id long, t int, seq long")
    got = [r.epsilon for r in tr.epsilon_schedule(seqs).orderBy("step").collect()]
    assert got == pytest.approx([1.0, 0.525, 0.05])


def test_double_q_target(spark):
    df = spark.createDataFrame([(1, 0, 1, 1.0, False, [0.0, 0.0], [0.0, 0.0], [1.0, 3.0], [10.0, 2.0]),
                                (1, 1, 2, 1.0, True, [0.0, 0.0], [0.0, 0.0], [1.0, 3.0], [10.0, 2.0])],
                               "episode_id long, t int, action int, reward double, done boolean, q_online array<float>, "
                               "q_target array<float>, next_q_online array<float>, next_q_target array<float>")
    got = {r.t: (r.y, r.target_q) for r in tr.double_q_targets(df).collect()}
    assert got[0][0] == pytest.approx(2.9) and got[0][1] == pytest.approx([2.9, 0.0])
    assert got[1] == (1.0, [0.0, 1.0])


def test_fitted_q_chain_and_resume(spark):
    rows = [([0.0], 1, 1.0, [1.0], False), ([1.0], 1, 10.0, [2.0], True)]
    trans = spark.createDataFrame(rows, "state array<double>, action int, reward double, next_state array<double>, done boolean")
    run = tempfile.mkdtemp(prefix="fq-")
    q = {tuple(r.state): r.q for r in fitted_q(trans, run, 0.95, 2).collect()}
    assert q == {(0.0,): pytest.approx(10.5), (1.0,): pytest.approx(10.0)}
    again = {tuple(r.state): r.q for r in fitted_q(trans, run, 0.95, 3).collect()}
    assert again == q
    metrics = spark.read.parquet(f"{run}/metrics/*/*").orderBy("round").collect()
    assert [m["round"] for m in metrics] == [1, 2, 3]
    moves = spark.read.parquet(f"{run}/transitions/*/*")
    assert dict(moves.dtypes) == {"s": "bigint", "action": "int", "next_s": "bigint", "done": "boolean", "r_sum": "double", "n": "bigint"}


def test_fitted_q_rounds_send_no_values_to_the_driver(spark):
    moves = spark.createDataFrame([(0, 1, 1, False, 1.0, 1), (1, 1, None, True, 10.0, 1), (1, 2, None, False, 4.0, 2)],
                                  "s long, action int, next_s long, done boolean, r_sum double, n long")
    q = spark.createDataFrame([(0, 1, 0.0), (1, 1, 10.0), (1, 2, 2.0)], "s long, action int, q double")
    after = next_round(moves, q, 0.95)
    assert sorted((r["s"], r["action"], r["q"], r["n"]) for r in after.collect()) == [(0, 1, 10.5, 1), (1, 1, 10.0, 1), (1, 2, 2.0, 2)]
    assert "Broadcast" not in after._jdf.queryExecution().executedPlan().toString()


def test_fitted_q_matches_brute_force(spark, sf001):
    trans = ep.transitions_table(spark, sf001).select("state", "action", "reward", "next_state", "done").collect()
    got = {(tuple(r.state), r.action): r.q for r in
           fitted_q(spark.createDataFrame(trans), tempfile.mkdtemp(prefix="fq-"), 0.95, 5).collect()}
    q = defaultdict(float)
    groups = defaultdict(list)
    for r in trans:
        groups[(tuple(r.state), r.action)].append(r)
    for _ in range(5):
        best = defaultdict(lambda: -math.inf)
        for (s, a), v in q.items():
            best[s] = max(best[s], v)
        new = {}
        for key, rs in groups.items():
            vals = [r.reward + (0.0 if r.done else 0.95 * (best[tuple(r.next_state)]
                                                           if tuple(r.next_state) in best else 0.0)) for r in rs]
            new[key] = sum(vals) / len(vals)
        q = new
    assert set(got) == set(q)
    for k, v in q.items():
        assert got[k] == pytest.approx(v)


def test_percentiles_are_within_rank_error(spark, sf001):
    scores = ep.episode_score_table(spark, sf001).filter("complete").collect()
    by = defaultdict(list)
    for r in scores:
        by[r.policy].append(r.score)
    for r in ep.episode_score_percentiles(spark, sf001).collect():
        vals = sorted(by[r.policy])
        n = len(vals)
        assert r.n_episodes == n
        target = math.ceil(r.p * n)
        ranks = [i + 1 for i, v in enumerate(vals) if v == r.value]
        assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_policy_gap_matches_sql(spark, which):
    data_dir = f"{data_root()}/{which}"
    assert_frames_match(ep.policy_score_gap(spark, data_dir), sql_rows(duck(data_dir), ep.POLICY_SCORE_GAP_SQL))
