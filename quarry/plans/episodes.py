"""Game episode logs: cleaning, scores, policies, replay transitions and Q-learning targets.

The logs arrive in log order with repeated and late rows; every job starts
from ``episode_logs``, which keeps one row per (episode_id, t).
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import grid
from quarry.operators import trajectories as tr
from quarry.operators.fitted_q import fitted_q as _fitted_q
from quarry.session import job_dir
from quarry.sources import files
from quarry.sources.storage import content_version
from quarry.sources.tables import read_table, table_path

FIELD = (10, 10)


def episode_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned steps with Q arrays and earliest log time (internal columns included)."""
    return tr.clean_logs(read_table(spark, data_dir, "observations"))


def scored_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    return tr.score_steps(episode_logs(spark, data_dir))


def load_episode_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per episode step, repeats removed, flagged when the episode has an end row.

    The table is written partitioned by policy and returned from storage.
    """
    out = job_dir(spark, "episodes")
    logs = episode_logs(spark, data_dir).select(*tr.LOG_COLUMNS)
    logs.write.partitionBy("policy").parquet(out)
    return spark.read.parquet(out).select(*tr.LOG_COLUMNS)


def write_episode_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one JSON line per episode (observations in step order) and read it back flattened."""
    out = job_dir(spark, "episode_json")
    files.write_episode_logs(episode_logs(spark, data_dir), out)
    return files.read_episode_logs(spark, out)


def score_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reward of each logged step and the episode's running score."""
    return scored_steps(spark, data_dir).select("episode_id", "t", "reward", "total_score")


def episode_score_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return tr.episode_scores(scored_steps(spark, data_dir))


def episode_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final score and number of moves of each episode."""
    return episode_score_table(spark, data_dir)


def score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per policy: mean and exact median score and mean lifespan over complete episodes."""
    return tr.score_summary(episode_score_table(spark, data_dir))


def policy_score_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per policy, how far its mean and median episode score lie above the random policy's."""
    return tr.policy_score_gap(tr.score_summary(episode_score_table(spark, data_dir)))


def episode_score_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate score percentiles per policy from mergeable sketches."""
    return tr.score_percentiles(episode_score_table(spark, data_dir))


def state_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fixed-width state vector of each observation."""
    logs = episode_logs(spark, data_dir)
    return logs.select("episode_id", "t", grid.state_features(
        F.col("player"), F.col("monsters"), F.col("diamonds"), F.col("walls")).alias("features"))


def legal_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actions that keep the player on the field and off walls."""
    return tr.with_legal(episode_logs(spark, data_dir), *FIELD).select("episode_id", "t", "legal")


def random_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """A repeatable uniform choice among each observation's legal actions."""
    return tr.random_policy(episode_logs(spark, data_dir))


def evasive_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """The legal action that moves farthest from the nearest monster."""
    return tr.evasive_policy(episode_logs(spark, data_dir))


def epsilon_greedy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per agent state, an epsilon-greedy legal action."""
    return tr.epsilon_greedy(episode_logs(spark, data_dir))


def mean_max_q(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of the largest online action value per episode."""
    return tr.mean_max_q(episode_logs(spark, data_dir))


def transitions_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return tr.build_transitions(scored_steps(spark, data_dir))


def build_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay transitions from consecutive logged steps."""
    return transitions_table(spark, data_dir).select(*tr.TRANSITION_COLUMNS)


def replay_window(spark: SparkSession, data_dir: str, capacity: int = 1_000_000) -> DataFrame:
    """The most recent transitions that fit the replay buffer, with their global position."""
    return tr.replay_window(tr.replay_sequence(transitions_table(spark, data_dir)), capacity)


def epsilon_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linearly decayed exploration rate at each transition's global step."""
    return tr.epsilon_schedule(tr.replay_sequence(transitions_table(spark, data_dir)))


def sample_minibatch(spark: SparkSession, data_dir: str, n: int = 32) -> DataFrame:
    """A repeatable uniform sample of exactly n transitions from the replay window.

    The keys are drawn first; states are then built only for the episodes they come from.
    """
    picked = tr.sample_keys(tr.replay_window(tr.replay_sequence(transitions_table(spark, data_dir))), n, 42)
    steps = read_table(spark, data_dir, "observations").join(F.broadcast(picked.select("episode_id")), "episode_id", "left_semi")
    transitions = tr.build_transitions(tr.score_steps(tr.clean_logs(steps)))
    return (transitions.join(F.broadcast(picked), ["episode_id", "t"])
            .select("episode_id", "t", "state", "action", "reward", "next_state", "done"))


def double_q_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Double Q-learning regression targets of logged agent transitions."""
    return tr.double_q_targets(transitions_table(spark, data_dir))


def fitted_q(spark: SparkSession, data_dir: str, rounds: int = 20, gamma: float = 0.95,
             run_id: str | None = None) -> DataFrame:
    """Tabular fitted Q iteration; rounds are stored so a rerun resumes after the last one.

    The run folder is keyed by the logs' current files and the parameters unless
    ``run_id`` is given, so grown logs start a new run.
    """
    logs = content_version(spark, table_path(data_dir, "observations"))
    key = run_id or hashlib.sha1(f"{data_dir}|{logs}|{rounds}|{gamma}".encode()).hexdigest()[:16]
    trans = transitions_table(spark, data_dir).select("state", "action", "reward", "next_state", "done")
    return _fitted_q(trans, job_dir(spark, "fitted_q", key), gamma, rounds)


# --- the same results in SQL -------------------------------------------------------

_STEPS = """
SELECT episode_id, t, any_value(policy) AS policy, any_value(action) AS action, any_value(player) AS player,
       any_value(monsters) AS monsters, any_value(diamonds) AS diamonds, any_value(walls) AS walls,
       any_value(end_game) AS end_game, any_value(q_online) AS q_online, any_value(q_target) AS q_target,
       min(logged_at) AS logged_at
FROM observations GROUP BY episode_id, t
"""

_LOGS = f"""
SELECT s.*, c.complete FROM ({_STEPS}) s
JOIN (SELECT episode_id, coalesce(bool_or(end_game), false) AS complete FROM observations GROUP BY episode_id) c
USING (episode_id)
"""

LOAD_EPISODE_LOGS_SQL = f"""
SELECT episode_id, t, policy, action, player, monsters, diamonds, walls, end_game, complete FROM ({_LOGS})
"""

WRITE_EPISODE_LOGS_SQL = f"""
SELECT episode_id, t, policy, action, player, monsters, diamonds, walls, end_game FROM ({_LOGS})
"""

_SCORED = f"""
WITH l AS ({_LOGS}),
s AS (SELECT *, CASE WHEN lag(diamonds) OVER w IS NULL THEN 0
                     ELSE (CASE WHEN list_contains(lag(diamonds) OVER w, player) THEN 10 ELSE 0 END)
                        + (CASE WHEN list_contains(monsters, player) THEN 0 ELSE 1 END) END AS reward
      FROM l WINDOW w AS (PARTITION BY episode_id ORDER BY t))
SELECT *, sum(reward) OVER (PARTITION BY episode_id ORDER BY t
                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS total_score FROM s
"""

SCORE_STEPS_SQL = f"SELECT episode_id, t, reward::INTEGER AS reward, total_score::BIGINT AS total_score FROM ({_SCORED})"

EPISODE_SCORES_SQL = f"""
SELECT episode_id, arg_max(policy, t) AS policy, arg_max(total_score, t)::BIGINT AS score,
       max(t)::INTEGER AS moves, bool_or(complete) AS complete
FROM ({_SCORED}) GROUP BY episode_id
"""

SCORE_SUMMARY_SQL = f"""
SELECT policy, count(*) AS n_episodes, avg(score) AS mean_score, median(score)::DOUBLE AS median_score,
       avg(moves) AS mean_lifespan
FROM ({EPISODE_SCORES_SQL}) WHERE complete GROUP BY policy
"""

POLICY_SCORE_GAP_SQL = f"""
WITH s AS ({SCORE_SUMMARY_SQL}), b AS (SELECT mean_score AS bm, median_score AS bd FROM s WHERE policy = 'random')
SELECT policy, n_episodes, mean_score - (SELECT bm FROM b) AS mean_gap, median_score - (SELECT bd FROM b) AS median_gap
FROM s
"""

STATE_FEATURES_SQL = f"""
SELECT episode_id, t,
       list_concat(player::DOUBLE[], flatten(monsters)::DOUBLE[], flatten(diamonds)::DOUBLE[],
                   flatten(walls)::DOUBLE[],
                   list_transform(monsters, lambda m: sqrt(((player[1] - m[1]) ^ 2 + (player[2] - m[2]) ^ 2)::DOUBLE)))
       AS features
FROM ({_LOGS})
"""

_LEGAL = """list_filter(range(1, 10), lambda a:
    player[1] + 1 - (a - 1) // 3 BETWEEN 0 AND 9 AND player[2] + (a - 1) % 3 - 1 BETWEEN 0 AND 9
    AND NOT list_contains(walls, [player[1] + 1 - (a - 1) // 3, player[2] + (a - 1) % 3 - 1]::INTEGER[]))"""

LEGAL_ACTIONS_SQL = f"SELECT episode_id, t, {_LEGAL}::INTEGER[] AS legal FROM ({_LOGS})"


def _unit(seed: str) -> str:
    return f"('0x' || substr(md5('{seed}' || episode_id || ':' || t), 1, 8))::BIGINT / 4294967296.0"


RANDOM_POLICY_SQL = f"""
SELECT episode_id, t, legal[floor({_unit('42:')} * len(legal))::INTEGER + 1]::INTEGER AS action
FROM (SELECT *, {_LEGAL} AS legal FROM ({_LOGS}))
"""

EVASIVE_POLICY_SQL = f"""
WITH l AS (SELECT episode_id, t, player, monsters, unnest({_LEGAL}) AS a FROM ({_LOGS})),
d AS (SELECT episode_id, t, a, list_min(list_transform(monsters, lambda m:
        (player[1] + 1 - (a - 1) // 3 - m[1]) ^ 2 + (player[2] + (a - 1) % 3 - 1 - m[2]) ^ 2)) AS d FROM l)
SELECT episode_id, t, (CASE WHEN max(d) > 0 THEN arg_max(a, d * 10 + (9 - a)) ELSE 5 END)::INTEGER AS action
FROM d GROUP BY episode_id, t
"""

EPSILON_GREEDY_SQL = f"""
WITH r AS (SELECT *, {_LEGAL} AS legal, {_unit('42:')} AS u, {_unit('42:x:')} AS v
           FROM ({_LOGS}) WHERE q_online IS NOT NULL),
g AS (SELECT episode_id, t, a FROM (
        SELECT episode_id, t, a, row_number() OVER (PARTITION BY episode_id, t ORDER BY q_online[a] DESC, a) AS rn
        FROM (SELECT episode_id, t, q_online, unnest(legal) AS a FROM r)) WHERE rn = 1)
SELECT r.episode_id, r.t,
       (CASE WHEN r.u < 0.1 THEN r.legal[floor(r.v * len(r.legal))::INTEGER + 1] ELSE g.a END)::INTEGER AS action,
       r.u < 0.1 AS explored
FROM r JOIN g USING (episode_id, t)
"""

MEAN_MAX_Q_SQL = f"""
SELECT episode_id, avg(list_max(q_online)::DOUBLE) AS mean_max_q, count(*) AS n
FROM ({_STEPS}) WHERE q_online IS NOT NULL GROUP BY episode_id
"""

_FEATS = """list_concat({p}::DOUBLE[], flatten({m})::DOUBLE[], flatten({d})::DOUBLE[], flatten({w})::DOUBLE[],
       list_transform({m}, lambda x: sqrt((({p}[1] - x[1]) ^ 2 + ({p}[2] - x[2]) ^ 2)::DOUBLE)))"""

_TRANSITIONS = f"""
WITH s AS ({_SCORED}),
n AS (SELECT *, lead(player) OVER w AS np, lead(monsters) OVER w AS nm, lead(diamonds) OVER w AS nd,
             lead(walls) OVER w AS nw, lead(reward) OVER w AS nr, lead(end_game) OVER w AS ne,
             lead(logged_at) OVER w AS nl, lead(q_online) OVER w AS nqo, lead(q_target) OVER w AS nqt,
             lead(t) OVER w AS nt
      FROM s WINDOW w AS (PARTITION BY episode_id ORDER BY t))
SELECT episode_id, t, {_FEATS.format(p='player', m='monsters', d='diamonds', w='walls')} AS state,
       coalesce(action, CASE WHEN abs(np[1] - player[1]) <= 1 AND abs(np[2] - player[2]) <= 1
                             THEN (1 - (np[1] - player[1])) * 3 + (np[2] - player[2]) + 2 ELSE 5 END)::INTEGER AS action,
       nr::DOUBLE AS reward, {_FEATS.format(p='np', m='nm', d='nd', w='nw')} AS next_state, ne AS done,
       nl AS stored_at, q_online, q_target, nqo, nqt
FROM n WHERE nt IS NOT NULL
"""

BUILD_TRANSITIONS_SQL = f"""
SELECT episode_id, t, state, action, reward, next_state, done, stored_at FROM ({_TRANSITIONS})
"""

_SEQ = f"""
SELECT episode_id, t, row_number() OVER (ORDER BY stored_at, episode_id, t) - 1 AS seq, count(*) OVER () AS total
FROM ({_TRANSITIONS})
"""

REPLAY_WINDOW_SQL = f"SELECT episode_id, t, seq FROM ({_SEQ}) WHERE seq >= total - 1000000"

EPSILON_SCHEDULE_SQL = f"""
SELECT episode_id, t, seq AS step, greatest(0.05, 1.0 - 0.95 * seq / 5600000.0) AS epsilon FROM ({_SEQ})
"""

SAMPLE_MINIBATCH_SQL = f"""
SELECT episode_id, t, state, action, reward, next_state, done FROM ({_TRANSITIONS})
JOIN ({REPLAY_WINDOW_SQL}) USING (episode_id, t)
ORDER BY ('0x' || substr(md5('42:' || episode_id || ':' || t), 1, 8))::BIGINT, episode_id, t LIMIT 32
"""

DOUBLE_Q_TARGETS_SQL = f"""
WITH r AS (SELECT *, reward + (1 - done::INTEGER) * 0.95 * nqt[list_position(nqo, list_max(nqo))]::DOUBLE AS y
           FROM ({_TRANSITIONS}) WHERE q_online IS NOT NULL AND q_target IS NOT NULL AND nqo IS NOT NULL
             AND nqt IS NOT NULL)
SELECT episode_id, t, action, y,
       list_transform(q_online, lambda x, i: CASE WHEN i = action THEN y ELSE x::DOUBLE END) AS target_q
FROM r
"""
