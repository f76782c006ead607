"""Question text to model input: tokens, vocabulary, fixed-length id sequences and embeddings.

The vocabulary is fitted on the training side of the seeded exact split only,
so no test question leaks into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import MISSING_TEXT, WORD_SEPARATOR_CLASS, word_tokens
from quarry.operators import text as tx
from quarry.operators.splits import exact_split
from quarry.session import job_dir
from quarry.sources.tables import read_table

MAXLEN = 100
NUM_WORDS = 50000
EMBED_SEED = 2018


def tokenize_questions(questions: DataFrame) -> DataFrame:
    """Fill missing text with the placeholder and split into word tokens."""
    return questions.select(
        "qid", word_tokens(F.coalesce(F.col("question_text"), F.lit(MISSING_TEXT))).alias("tokens"))


def question_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word tokens of every question row (repeated rows stay)."""
    return tokenize_questions(read_table(spark, data_dir, "questions"))


def training_tokens(spark: SparkSession, data_dir: str, seed: int = 2018) -> DataFrame:
    """Token rows of questions on the 'train' side of the exact split, repeats included."""
    questions = read_table(spark, data_dir, "questions")
    split = exact_split(questions.select("qid").distinct(), "qid", 0.2, 0.0, seed)
    train = split.filter(F.col("split") == "train").select("qid")
    return tokenize_questions(questions.join(train, "qid"))


def fit_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word ids by descending training count, capped below 50,000."""
    return tx.fit_vocabulary(training_tokens(spark, data_dir), ["qid"], "tokens", NUM_WORDS)


def encode_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct question as exactly 100 word ids, left-padded with zeros."""
    vocab = fit_vocabulary(spark, data_dir)
    tokens = tokenize_questions(read_table(spark, data_dir, "questions").dropDuplicates(["qid"]))
    return tx.encode_sequences(tokens, vocab, "qid", "tokens", MAXLEN)


def parsed_word_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return tx.parse_word_vectors(read_table(spark, data_dir, "word_vector_lines"))


def word_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted pretrained vectors, one per word, the last line winning (no side output)."""
    return tx.latest_word_vectors(parsed_word_vectors(spark, data_dir))


def stored_word_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """``word_vectors``, parsed once and read back, for jobs that need them more than once."""
    path = job_dir(spark, "parsed_vectors")
    word_vectors(spark, data_dir).write.parquet(path)
    return spark.read.parquet(path)


def load_word_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse pretrained vector lines; rejected lines are written with their line_no.

    Writes ``rejected`` below a run folder and returns one row per accepted word.
    """
    parsed = parsed_word_vectors(spark, data_dir)
    out = job_dir(spark, "word_vectors")
    parsed.filter(~F.col("accepted")).select("line_no", "line").write.parquet(f"{out}/rejected")
    return tx.latest_word_vectors(parsed)


def embedding_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and population deviation of all pretrained vector components, width and word count."""
    return tx.embedding_stats(word_vectors(spark, data_dir))


def embedding_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """One 300-value row per word id: pretrained where available, else seeded normal draws."""
    vectors = stored_word_vectors(spark, data_dir)
    return tx.embedding_matrix(fit_vocabulary(spark, data_dir), vectors, tx.embedding_stats(vectors),
                               NUM_WORDS, EMBED_SEED)


def embed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each padded question as 100 rows of (position, id, embedding vector)."""
    return tx.embed_positions(encode_sequences(spark, data_dir), embedding_matrix(spark, data_dir), "qid")


# --- the same results in SQL -------------------------------------------------------

QUESTION_TOKENS_SQL = f"""
SELECT qid, list_filter(regexp_split_to_array(lower(coalesce(question_text, '{MISSING_TEXT}')),
                        '{WORD_SEPARATOR_CLASS}+'), lambda t: t <> '') AS tokens
FROM questions
"""

_EXACT_TRAIN = """
SELECT qid FROM (
  SELECT qid, row_number() OVER (ORDER BY ('0x' || substr(md5('2018:' || qid), 1, 8))::BIGINT, qid) - 1 AS rk,
         count(*) OVER () AS n FROM (SELECT DISTINCT qid FROM questions))
WHERE rk >= ceil(0.2::DOUBLE * n)
"""

FIT_VOCABULARY_SQL = f"""
WITH t AS ({QUESTION_TOKENS_SQL}),
train AS (SELECT t.qid, t.tokens FROM t JOIN ({_EXACT_TRAIN}) s USING (qid)),
ex AS (SELECT qid, unnest(tokens) AS word, generate_subscripts(tokens, 1) AS pos FROM train),
c AS (SELECT word, count(*) AS count, min(qid) AS fq FROM ex GROUP BY word),
fp AS (SELECT ex.word, min(ex.pos) AS fpos FROM ex JOIN c ON ex.word = c.word AND ex.qid = c.fq GROUP BY ex.word),
r AS (SELECT c.word, row_number() OVER (ORDER BY c.count DESC, c.fq, fp.fpos) AS id, c.count
      FROM c JOIN fp USING (word))
SELECT word, id::INTEGER AS id, count FROM r WHERE id < 50000
"""

ENCODE_SEQUENCES_SQL = f"""
WITH v AS ({FIT_VOCABULARY_SQL}),
t AS (SELECT DISTINCT qid, tokens FROM ({QUESTION_TOKENS_SQL})),
ex AS (SELECT qid, unnest(tokens) AS word, generate_subscripts(tokens, 1) AS pos FROM t),
k AS (SELECT ex.qid, list(v.id ORDER BY ex.pos) AS ids FROM ex JOIN v USING (word) GROUP BY ex.qid),
j AS (SELECT t.qid, coalesce(k.ids, []::INTEGER[]) AS ids FROM t LEFT JOIN k USING (qid))
SELECT qid,
       CASE WHEN len(ids) >= 100 THEN list_slice(ids, len(ids) - 99, len(ids))
            ELSE list_concat(list_transform(range(100 - len(ids)), lambda x: 0::INTEGER), ids) END AS ids,
       len(ids)::INTEGER AS n_known
FROM j
"""

LOAD_WORD_VECTORS_SQL = """
WITH p AS (SELECT line_no, string_split(line, ' ') AS pieces FROM word_vector_lines),
q AS (SELECT line_no, pieces[1] AS word, list_transform(pieces[2:], lambda x: TRY_CAST(x AS DOUBLE)) AS nums,
             len(pieces) AS n FROM p),
ok AS (SELECT * FROM q WHERE n = 301
       AND list_bool_and(list_transform(nums, lambda x: x IS NOT NULL AND isfinite(x))))
SELECT word, list_transform(nums, lambda x: x::FLOAT) AS vector, line_no FROM ok
QUALIFY row_number() OVER (PARTITION BY word ORDER BY line_no DESC) = 1
"""

EMBEDDING_STATS_SQL = f"""
WITH v AS ({LOAD_WORD_VECTORS_SQL}),
c AS (SELECT unnest(vector)::DOUBLE AS x FROM v)
SELECT (SELECT avg(x) FROM c) AS emb_mean, (SELECT stddev_pop(x) FROM c) AS emb_std,
       (SELECT max(len(vector)) FROM v)::INTEGER AS dim, (SELECT count(*) FROM v) AS n_words
"""
