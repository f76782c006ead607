"""Offline analysis of logged game episodes: cleaning, rewards, transitions and Q-value targets.

Per-step logic runs as windows partitioned by episode and ordered by step.
An episode is capped by the game's move limit, so each window partition is
small; episodes are spread over tasks by the hash of their id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions import grid
from quarry.functions.hashing import keyed_hash, keyed_unit
from quarry.operators.ordering import global_row_number

OBS_FIELDS = ["policy", "action", "player", "monsters", "diamonds", "walls", "end_game",
              "q_online", "q_target"]
LOG_COLUMNS = ["episode_id", "t", "policy", "action", "player", "monsters", "diamonds", "walls",
               "end_game", "complete"]


def by_episode() -> Window:
    return Window.partitionBy("episode_id").orderBy("t")


def clean_logs(obs: DataFrame) -> DataFrame:
    """One row per (episode_id, t), the earliest log time kept, with the episode's completeness.

    The rows are hash-partitioned by episode once; the de-duplication by
    (episode_id, t), the completeness flag and every later per-episode window
    reuse that partitioning, so the whole episode pipeline shuffles the logs
    a single time.
    """
    steps = (obs.repartition("episode_id").groupBy("episode_id", "t")
             .agg(F.min_by(F.struct(*OBS_FIELDS), "logged_at").alias("_r"),
                  F.min("logged_at").alias("logged_at"))
             .select("episode_id", "t", "_r.*", "logged_at"))
    whole = Window.partitionBy("episode_id")
    return steps.withColumn("complete", F.coalesce(F.max("end_game").over(whole), F.lit(False)))


def score_steps(logs: DataFrame, diamond: int = 10, survival: int = 1) -> DataFrame:
    """Reward of each step and the running episode score.

    0 at an episode's first step; otherwise ``diamond`` if the player stands
    on a diamond of the previous step plus ``survival`` unless on a monster.
    """
    w = by_episode()
    prev_diamonds = F.lag("diamonds").over(w)
    reward = F.when(prev_diamonds.isNull(), F.lit(0)).otherwise(
        F.when(F.array_contains(prev_diamonds, F.col("player")), F.lit(diamond)).otherwise(F.lit(0))
        + F.when(F.array_contains("monsters", F.col("player")), F.lit(0)).otherwise(F.lit(survival)))
    return (logs.withColumn("reward", reward.cast("int"))
            .withColumn("total_score", F.sum("reward").over(
                w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast("long")))


def episode_scores(scored: DataFrame) -> DataFrame:
    """Final score, moves (largest t) and completeness per episode."""
    return scored.groupBy("episode_id").agg(
        F.max_by("policy", "t").alias("policy"), F.max_by("total_score", "t").alias("score"),
        F.max("t").cast("int").alias("moves"), F.max("complete").alias("complete"))


def score_summary(episodes: DataFrame) -> DataFrame:
    """Per policy over complete episodes: count, mean score, exact median score, mean lifespan.

    The median comes from a histogram of (policy, score) counts and its
    running totals, so no policy's scores are ever gathered in one place;
    the histogram is bounded by the number of distinct scores.
    """
    done = episodes.filter("complete")
    base = done.groupBy("policy").agg(F.count(F.lit(1)).alias("n_episodes"),
                                      F.avg("score").alias("mean_score"), F.avg("moves").alias("mean_lifespan"))
    hist = done.groupBy("policy", "score").agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy("policy").orderBy("score").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = (hist.withColumn("_hi", F.sum("_c").over(w)).withColumn("_lo", F.col("_hi") - F.col("_c") + 1)
           .join(base.select("policy", "n_episodes"), "policy"))
    lo_rank = F.floor((F.col("n_episodes") + 1) / 2)
    hi_rank = F.floor(F.col("n_episodes") / 2) + 1

    def covers(r):
        return (F.col("_lo") <= r) & (F.col("_hi") >= r)

    med = cum.groupBy("policy").agg(
        F.max(F.when(covers(lo_rank), F.col("score"))).alias("_a"),
        F.max(F.when(covers(hi_rank), F.col("score"))).alias("_b"))
    return (base.join(med, "policy")
            .select("policy", "n_episodes", "mean_score",
                    ((F.col("_a") + F.col("_b")) / F.lit(2.0)).alias("median_score"), "mean_lifespan"))


def score_percentiles(episodes: DataFrame, ps=(0.1, 0.25, 0.5, 0.75, 0.9), accuracy: int = 10000) -> DataFrame:
    """Approximate score percentiles per policy (rank error at most n / accuracy), exact counts.

    ``percentile_approx`` keeps a bounded sketch per group and merges sketches
    across partitions, so it scales to any number of episodes.
    """
    done = episodes.filter("complete")
    agg = done.groupBy("policy").agg(
        F.percentile_approx("score", list(ps), accuracy).alias("_v"), F.count(F.lit(1)).alias("n_episodes"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(p)) for p in ps]).alias("p"), F.col("_v").alias("value"))
    return (agg.select("policy", "n_episodes", F.explode(pairs).alias("_pv"))
            .select("policy", F.col("_pv.p").alias("p"), F.col("_pv.value").cast("long").alias("value"),
                    "n_episodes"))


def with_legal(logs: DataFrame, width: int = 10, height: int = 10) -> DataFrame:
    return logs.withColumn("legal", grid.legal_actions(F.col("player"), F.col("walls"), width, height))


def build_transitions(scored: DataFrame) -> DataFrame:
    """(state, action, reward, next_state, done, stored_at) from each step and the next one.

    The last step of an episode yields nothing.  A missing action is read
    from the player's move (5 when the move is not a single cell).
    """
    w = by_episode()
    feats = grid.state_features(F.col("player"), F.col("monsters"), F.col("diamonds"), F.col("walls"))

    def nxt(c):
        return F.lead(c).over(w)

    base = scored.select(
        "episode_id", "t", "q_online", "q_target", feats.alias("state"), "action", "player",
        nxt(F.col("player")).alias("_np"), nxt(feats).alias("next_state"),
        nxt(F.col("reward")).alias("_nr"), nxt(F.col("end_game")).alias("done"),
        nxt(F.col("logged_at")).alias("stored_at"), nxt(F.col("q_online")).alias("next_q_online"),
        nxt(F.col("q_target")).alias("next_q_target"), nxt(F.col("t")).alias("_nt"))
    action = F.coalesce(F.col("action"), grid.action_from_move(F.col("player"), F.col("_np")))
    return (base.filter(F.col("_nt").isNotNull())
            .select("episode_id", "t", "state", action.cast("int").alias("action"),
                    F.col("_nr").cast("double").alias("reward"), "next_state", "done", "stored_at",
                    "q_online", "next_q_online", "next_q_target"))


TRANSITION_COLUMNS = ["episode_id", "t", "state", "action", "reward", "next_state", "done", "stored_at"]


def replay_sequence(transitions: DataFrame) -> DataFrame:
    """Global position ``seq`` of each transition by (stored_at, episode_id, t)."""
    keys = transitions.select("episode_id", "t", "stored_at")
    return global_row_number(keys, ["stored_at", "episode_id", "t"], "seq").select("episode_id", "t", "seq")


def replay_window(seqs: DataFrame, capacity: int = 1_000_000) -> DataFrame:
    """The ``capacity`` transitions with the largest seq."""
    total = seqs.count()
    return seqs.filter(F.col("seq") >= F.lit(total - capacity))


def epsilon_schedule(seqs: DataFrame, hi: float = 1.0, lo: float = 0.05, decay: int = 5_600_000) -> DataFrame:
    eps = F.greatest(F.lit(lo), F.lit(hi) - F.lit(hi - lo) * F.col("seq") / F.lit(float(decay)))
    return seqs.select("episode_id", "t", F.col("seq").alias("step"), eps.alias("epsilon"))


def sample_keys(window_rows: DataFrame, n: int = 32, seed: int = 42) -> DataFrame:
    """Keys of the n window rows with the smallest keyed hash (ties by key): a repeatable uniform sample."""
    h = keyed_hash(seed, F.col("episode_id"), F.col("t"))
    return window_rows.select("episode_id", "t", h.alias("_h")).orderBy("_h", "episode_id", "t").limit(n).drop("_h")


def epsilon_greedy(logs: DataFrame, epsilon: float = 0.1, seed: int = 42) -> DataFrame:
    """Per agent state: a random legal action with probability epsilon, else the greedy legal one."""
    rows = with_legal(logs.filter(F.col("q_online").isNotNull()))
    u = keyed_unit(seed, F.col("episode_id"), F.col("t"))
    v = keyed_unit(seed, "x", F.col("episode_id"), F.col("t"))
    explore = u < F.lit(epsilon)
    action = F.when(explore, grid.pick(F.col("legal"), v)).otherwise(grid.greedy_action(F.col("q_online"), F.col("legal")))
    return rows.select("episode_id", "t", action.cast("int").alias("action"), explore.alias("explored"))


def random_policy(logs: DataFrame, seed: int = 42) -> DataFrame:
    rows = with_legal(logs)
    u = keyed_unit(seed, F.col("episode_id"), F.col("t"))
    return rows.select("episode_id", "t", grid.pick(F.col("legal"), u).cast("int").alias("action"))


def evasive_policy(logs: DataFrame) -> DataFrame:
    rows = with_legal(logs)
    return rows.select("episode_id", "t",
                       grid.evasive_action(F.col("player"), F.col("monsters"), F.col("legal")).cast("int")
                       .alias("action"))


def mean_max_q(logs: DataFrame) -> DataFrame:
    rows = logs.filter(F.col("q_online").isNotNull())
    return rows.groupBy("episode_id").agg(F.avg(F.array_max("q_online").cast("double")).alias("mean_max_q"),
                                          F.count(F.lit(1)).alias("n"))


def double_q_targets(transitions: DataFrame, gamma: float = 0.95) -> DataFrame:
    """y = r + (1 - done) * gamma * Q_target(s')[argmax Q_online(s')], written into Q_online(s)."""
    rows = transitions.filter(F.col("q_online").isNotNull() & F.col("q_target").isNotNull()
                              & F.col("next_q_online").isNotNull() & F.col("next_q_target").isNotNull())
    b = F.array_position(F.col("next_q_online"), F.array_max("next_q_online"))
    done = F.col("done").cast("double")
    y = F.col("reward") + (F.lit(1.0) - done) * F.lit(gamma) * F.element_at("next_q_target", b.cast("int")).cast("double")
    target = F.transform("q_online", lambda x, i: F.when(i == F.col("action") - 1, F.col("y")).otherwise(x.cast("double")))
    return (rows.withColumn("y", y)
            .select("episode_id", "t", "action", "y", target.alias("target_q")))


def policy_score_gap(summary: DataFrame, baseline: str = "random") -> DataFrame:
    """Each policy's mean and median score minus those of the baseline policy."""
    every = Window.partitionBy(F.lit(0))  # one row for each policy

    def gap(score: str) -> Column:
        return F.col(score) - F.max(F.when(F.col("policy") == baseline, F.col(score))).over(every).cast("double")

    return summary.select("policy", "n_episodes", gap("mean_score").alias("mean_gap"), gap("median_score").alias("median_gap"))

