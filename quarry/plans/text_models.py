"""Text models: review word vectors and star ratings; toxic-question classification and scoring.

Both pipelines split before anything is fitted, so test rows never reach a
vocabulary, word vectors or model weights.
"""

from __future__ import annotations

import hashlib
import uuid

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, VectorAssembler, Word2Vec
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from quarry.operators import metrics as m
from quarry.operators import text as tx
from quarry.operators.epochs import fit_by_epoch
from quarry.operators.splits import exact_split, random_split
from quarry.plans.question_text import (EMBED_SEED, MAXLEN, NUM_WORDS, embedding_matrix, encode_sequences,
                                       stored_word_vectors, tokenize_questions)
from quarry.plans.reviews import restaurant_review_rows
from quarry.session import job_dir
from quarry.sources.storage import latest_finished
from quarry.sources.tables import read_table

W2V_SIZE, W2V_MIN_COUNT, W2V_SEED = 20, 10, 42


def _training_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = restaurant_review_rows(read_table(spark, data_dir, "business"), read_table(spark, data_dir, "review"))
    return random_split(rows, "review_id", (0.8, 0.2), 42)


def _filtered(df: DataFrame) -> DataFrame:
    return tx.remove_stop_words(tx.whitespace_tokens(df, "review_text", "tokens"), "tokens", "filtered")


def word2vec(min_count: int = W2V_MIN_COUNT, partitions: int = 4) -> Word2Vec:
    """Skip-gram word vectors of width 20 over filtered review tokens."""
    return Word2Vec(vectorSize=W2V_SIZE, minCount=min_count, seed=W2V_SEED, inputCol="filtered",
                    outputCol="wordVectors", numPartitions=partitions, maxIter=1)


def word2vec_tasks(reviews: DataFrame) -> int:
    """One training task for every 100,000 reviews, and at least four."""
    return max(4, -(-reviews.count() // 100_000))


def fit_word2vec(spark: SparkSession, data_dir: str) -> DataFrame:
    """20-dimensional skip-gram vectors of tokens seen at least 10 times in training reviews."""
    train = _filtered(_training_reviews(spark, data_dir).filter(F.col("split") == "train"))
    model = word2vec(partitions=word2vec_tasks(train)).fit(train.select("filtered"))
    return model.getVectors().select("word", vector_to_array("vector").alias("vector"))


def rating_model(features: str = "wordVectors", label: str = "label") -> LogisticRegression:
    """Multinomial logistic regression by L-BFGS: 100 iterations, no intercept, no penalty.

    The classes are taken from the labels present in the training rows.
    """
    return LogisticRegression(featuresCol=features, labelCol=label, family="multinomial",
                              fitIntercept=False, regParam=0.0, maxIter=100)


def fit_rating_model(train: DataFrame, features: str = "wordVectors", label: str = "label"):
    return rating_model(features, label).fit(train)


def star_rating_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict restaurant review stars from text; returns test rows with label and prediction.

    Word vectors are learned on training reviews only; each review's feature
    is its filtered tokens' vectors summed and divided by its token count.
    The multinomial logistic regression has no intercept and no penalty.
    Writes the fitted model and the test accuracy below a run folder.
    """
    out = job_dir(spark, "star_rating")
    rows = (_training_reviews(spark, data_dir)
            .filter(F.col("review_text").isNotNull() & F.col("review_stars").isNotNull())
            .dropDuplicates(["review_id"]))
    data = _filtered(rows).select("review_id", "filtered", "label", "split")
    train = data.filter(F.col("split") == "train").cache()
    model = Pipeline(stages=[word2vec(partitions=word2vec_tasks(train)), rating_model()]).fit(train)
    model.save(f"{out}/model")
    scored = model.transform(data.filter(F.col("split") == "test")).select("review_id", "label", "prediction")
    scored.write.parquet(f"{out}/test_predictions")
    result = spark.read.parquet(f"{out}/test_predictions")
    result.agg(F.avg((F.col("label") == F.col("prediction")).cast("double")).alias("accuracy"),
               F.count(F.lit(1)).alias("n")).write.parquet(f"{out}/report")
    train.unpersist()
    return result


# --- toxic questions --------------------------------------------------------------

def _toxicity_inputs(questions: DataFrame, vocab: DataFrame, matrix: DataFrame) -> DataFrame:
    """Per qid: the 100 padded ids, known ids as strings and their mean embedding."""
    tokens = tokenize_questions(questions)
    seqs = tx.encode_sequences(tokens, vocab, "qid", "tokens", MAXLEN)
    known = seqs.select("qid", "ids", F.transform(F.filter("ids", lambda i: i > 0), lambda i: i.cast("string"))
                        .alias("known"))
    emb = tx.document_vectors(known,
                              matrix.select(F.col("id").cast("string").alias("word"), "vector"),
                              "qid", "known", 300, keep=("ids", "known"))
    return emb.select("qid", "ids", "known", array_to_vector("vector").alias("emb"))


def _toxicity_pipeline() -> Pipeline:
    return Pipeline(stages=[
        CountVectorizer(inputCol="known", outputCol="bag", vocabSize=NUM_WORDS, minDF=1.0),
        VectorAssembler(inputCols=["bag", "emb"], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="target", weightCol="weight",
                           maxIter=100, regParam=0.01, elasticNetParam=0.0)])


def _prepared_questions(spark: SparkSession, data_dir: str, model_dir: str, val: float = 0.0) -> DataFrame:
    """Model inputs of every distinct question with its ``target`` and ``split``.

    The vocabulary comes from the training side only.  It is stored in ``model_dir``
    with its embedding matrix.
    """
    questions = read_table(spark, data_dir, "questions").dropDuplicates(["qid"])
    split = exact_split(questions.select("qid"), "qid", 0.2, val, 2018)
    labelled = questions.join(split, "qid")
    train_q = labelled.filter(F.col("split") == "train")
    vocab = tx.fit_vocabulary(tokenize_questions(
        read_table(spark, data_dir, "questions").join(train_q.select("qid"), "qid")), ["qid"], "tokens", NUM_WORDS)
    vocab.write.parquet(f"{model_dir}/vocabulary")
    vocab = spark.read.parquet(f"{model_dir}/vocabulary")
    vectors = stored_word_vectors(spark, data_dir)
    matrix = tx.embedding_matrix(vocab, vectors, tx.embedding_stats(vectors), NUM_WORDS, EMBED_SEED)
    matrix.write.parquet(f"{model_dir}/matrix")
    matrix = spark.read.parquet(f"{model_dir}/matrix")
    return _toxicity_inputs(labelled.select("qid", "question_text"), vocab, matrix) \
        .join(labelled.select("qid", F.col("target").cast("double").alias("target"), "split"), "qid")


def train_toxicity(spark: SparkSession, data_dir: str, model_dir: str) -> DataFrame:
    """Fit the classifier on the training side and store model, vocabulary and embedding matrix.

    Returns the scored test questions.  Class weights balance the rare toxic
    label, so the 0.5 cutoff is meaningful.
    """
    feats = _prepared_questions(spark, data_dir, model_dir)
    counts = {r["target"]: r["count"] for r in feats.filter(F.col("split") == "train").groupBy("target").count().collect()}
    total = sum(counts.values())
    weight = F.when(F.col("target") == 1.0, F.lit(total / (2.0 * max(counts.get(1.0, 1), 1)))) \
        .otherwise(F.lit(total / (2.0 * max(counts.get(0.0, 1), 1))))
    train = feats.filter(F.col("split") == "train").withColumn("weight", weight).cache()
    model = _toxicity_pipeline().fit(train)
    model.save(f"{model_dir}/pipeline")
    train.unpersist()
    scored = _score(model, feats.filter(F.col("split") == "test"))
    return scored.select("qid", F.col("target").cast("int").alias("target"), "score", "predicted")


def _score(model: PipelineModel, feats: DataFrame) -> DataFrame:
    return (model.transform(feats.withColumn("weight", F.lit(1.0)))
            .withColumn("score", vector_to_array("probability").getItem(1))
            .withColumn("predicted", m.predicted(F.col("score"), 0.5)))


def _model_root(spark: SparkSession, data_dir: str) -> str:
    return job_dir(spark, "toxicity_model", hashlib.sha1(data_dir.encode()).hexdigest()[:16])


def toxicity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a fresh toxic-question classifier on the seeded 80/20 split and score the hold-out.

    Stores the model (for ``score_batch``), the test scores and a
    classification report at cutoffs 0.5 and 0.3 below a new run folder.
    """
    run = f"{_model_root(spark, data_dir)}/run-{uuid.uuid4().hex}"
    scored = train_toxicity(spark, data_dir, run)
    scored.write.parquet(f"{run}/test_scores")
    result = spark.read.parquet(f"{run}/test_scores")
    g = result.withColumn("model_id", F.lit("toxicity")).withColumnRenamed("target", "label")
    reports = [m.classification_report(g, cutoff=c).withColumn("cutoff", F.lit(c)) for c in (0.5, 0.3)]
    reports[0].unionByName(reports[1]).write.parquet(f"{run}/report")
    spark.createDataFrame([(run,)], "run string").write.parquet(f"{run}/done")
    return result


def latest_toxicity_model(spark: SparkSession, data_dir: str) -> str | None:
    run = latest_finished(spark, _model_root(spark, data_dir), marker="done/_SUCCESS")
    return run.rsplit("/done", 1)[0] if run else None


def saved_toxicity_model(spark: SparkSession, data_dir: str) -> str:
    """The folder of the newest saved model, which is trained first if there is none."""
    if latest_toxicity_model(spark, data_dir) is None:
        toxicity_job(spark, data_dir)
    return latest_toxicity_model(spark, data_dir)


def score_questions(questions: DataFrame, run: str) -> DataFrame:
    """``qid``, ``score`` and ``predicted`` of each question by the model in the folder ``run``."""
    spark = questions.sparkSession
    model = PipelineModel.load(f"{run}/pipeline")
    vocab, matrix = spark.read.parquet(f"{run}/vocabulary"), spark.read.parquet(f"{run}/matrix")
    return _score(model, _toxicity_inputs(questions, vocab, matrix)).select("qid", "score", "predicted")


def score_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every distinct question with the saved toxicity model (trained first if none is saved)."""
    questions = read_table(spark, data_dir, "questions").dropDuplicates(["qid"])
    return score_questions(questions, saved_toxicity_model(spark, data_dir))


def toxicity_training_history(spark: SparkSession, data_dir: str, epochs: int = 3) -> DataFrame:
    """Loss and accuracy of the toxicity classifier after each pass, to see where it starts to overfit.

    A third of the questions outside the test side are kept for validation.  The best epoch's
    model is stored beside the vocabulary that it was fitted with.
    """
    run = job_dir(spark, "toxicity_history")
    feats = _prepared_questions(spark, data_dir, run, val=0.34)
    feats.select("qid", "split", F.col("target").alias("label"), F.filter("ids", lambda i: i > 0).alias("ids"),
                 vector_to_array("emb").alias("vector")).where("split <> 'test'").write.parquet(f"{run}/features")
    return fit_by_epoch(spark.read.parquet(f"{run}/features"), "qid", NUM_WORDS, 300, run, epochs)


# --- n-gram filter features -----------------------------------------------------------

def ngram_filters(widths=(1, 2, 3, 5), n_filters: int = 128, dim: int = 300, seed: int = 2018):
    """Seeded convolution filters (width x dim x n_filters) and zero biases per n-gram width."""
    rng = np.random.default_rng(seed)
    return {w: (rng.standard_normal((w, dim, n_filters)).astype(np.float32) / np.float32(np.sqrt(w * dim)),
                np.zeros(n_filters, dtype=np.float32)) for w in widths}


def pool_ngrams(emb: np.ndarray, filters) -> np.ndarray:
    """max over positions of ReLU(window . filter + bias) for every width and filter, concatenated."""
    outs = []
    n_pos = emb.shape[1]
    for w, (kernel, bias) in sorted(filters.items()):
        length = n_pos - w + 1
        acc = np.zeros((emb.shape[0], length, kernel.shape[2]), dtype=np.float32)
        for o in range(w):
            acc += emb[:, o:o + length, :] @ kernel[o]
        outs.append(np.maximum(acc + bias, 0.0).max(axis=1))
    return np.concatenate(outs, axis=1)


def ngram_pool_features(spark: SparkSession, data_dir: str, filters=None) -> DataFrame:
    """Per question, max-pooled rectified n-gram filter responses over its 100 embedded ids.

    The embedding matrix is capped by the vocabulary limit (at most 50,000
    rows), so it is shipped to executors once as a broadcast; each Arrow batch
    of id sequences is embedded and convolved with NumPy in chunks.
    """
    arrow = embedding_matrix(spark, data_dir).select("id", "vector").toArrow()
    ids = arrow.column("id").to_numpy()
    flat = arrow.column("vector").combine_chunks().flatten().to_numpy(zero_copy_only=False)
    dim = flat.size // max(len(ids), 1)
    table = np.zeros((int(ids.max()) + 1, dim), dtype=np.float32)
    table[ids] = flat.reshape(len(ids), dim)
    shipped = spark.sparkContext.broadcast((table, filters or ngram_filters(dim=dim)))

    @pandas_udf(T.ArrayType(T.FloatType()))
    def pooled(ids: pd.Series) -> pd.Series:
        mat, flt = shipped.value
        seq = np.stack([np.asarray(x, dtype=np.int64) for x in ids]) if len(ids) else np.zeros((0, MAXLEN), int)
        out = [pool_ngrams(mat[seq[i:i + 64]], flt) for i in range(0, len(seq), 64)]
        return pd.Series(list(np.concatenate(out))) if out else pd.Series([], dtype=object)

    return encode_sequences(spark, data_dir).select("qid", pooled("ids").alias("features"))
