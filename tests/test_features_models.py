"""Word n-grams, vocabulary, TF-IDF against a NumPy formula, and the saved classifier."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from reviewlens.operators import classifier, features
from reviewlens.operators.evaluation import classification_report


def test_ngrams_example(spark):
    df = spark.createDataFrame([(1, "It's a good TV")], "review_id BIGINT, text STRING")
    got = {(r.term, r["count"]) for r in features.term_counts(df).collect()}
    assert got == {("it", 1), ("good", 1), ("tv", 1), ("it good", 1), ("good tv", 1)}


def test_terms_of_single_row_reviews_need_no_shuffle(spark):
    rows = [(1, "good tv, good TV"), (2, "bad"), (3, ""), (4, None), (5, "a b c")]
    df = spark.createDataFrame(rows, "review_id BIGINT, text STRING")
    got = features.row_term_counts(df)
    assert "Exchange" not in got._jdf.queryExecution().executedPlan().toString()
    assert {tuple(r) for r in got.collect()} == {(1, "good", 2), (1, "tv", 2), (1, "good tv", 2), (1, "tv good", 1), (2, "bad", 1)}
    assert sorted(got.collect()) == sorted(features.term_counts(df).collect())


def test_fitted_vocabulary_does_not_read_the_reviews_again(spark):
    reviews = spark.createDataFrame([(1, "good tv"), (2, "bad tv")], "review_id BIGINT, text STRING")
    read = spark.sparkContext.accumulator(0)

    def seen(batches):
        for b in batches:
            read.add(b.num_rows)
            yield b

    vocab = features.fit_vocabulary(features.row_term_counts(reviews.mapInArrow(seen, reviews.schema)), 3)
    before = read.value
    assert [r.term for r in vocab.orderBy("term_index").collect()] == ["bad", "bad tv", "tv"]
    assert read.value == before > 0


def test_unicode_tokens(spark):
    df = spark.createDataFrame([(1, "Ünïcödé ÉTÉ x_y 42 a 中文 ab-cd")], "review_id BIGINT, text STRING")
    tokens = df.select(features.word_tokens("text")).first()[0]
    assert tokens == ["ünïcödé", "été", "x_y", "42", "中文", "ab", "cd"]


def test_tfidf_matches_numpy(spark):
    texts = ["good cable good", "bad cable", "cable ok fine"]
    df = spark.createDataFrame(list(enumerate(texts)), "review_id BIGINT, text STRING")
    counts = features.term_counts(df)
    vocab = features.fit_vocabulary(counts, 1000)
    weights = {(r[0], r[1]): r[2] for r in features.tfidf_long(counts, vocab, 3).collect()}
    assert weights[(0, "cable")] > 0
    terms = sorted({t for (_, t) in weights})
    df_counts = {t: sum(1 for (i, u) in weights if u == t) for t in terms}
    idf = {t: math.log(4 / (1 + df_counts[t])) + 1 for t in terms}
    assert idf["cable"] == pytest.approx(1.0)
    for i, text in enumerate(texts):
        toks = text.split()
        grams = toks + [f"{a} {b}" for a, b in zip(toks, toks[1:])]
        raw = {t: grams.count(t) * idf[t] for t in set(grams)}
        norm = math.sqrt(sum(v * v for v in raw.values()))
        for t, v in raw.items():
            assert weights[(i, t)] == pytest.approx(v / norm, abs=1e-12)
        assert sum(weights[(i, t)] ** 2 for t in raw) == pytest.approx(1.0)


def test_vocabulary_top_k_ties_by_term(spark):
    df = spark.createDataFrame([(1, "bb aa cc"), (2, "bb zz")], "review_id BIGINT, text STRING")
    vocab = features.fit_vocabulary(features.term_counts(df), 3).orderBy("term_index").collect()
    assert [(r.term, r.total_count, r.doc_freq) for r in vocab] == [("aa", 1, 1), ("aa cc", 1, 1), ("bb", 2, 2)]


def _toy_reviews(spark):
    rows = []
    words = {"positive": "great superb love", "neutral": "okay average fine", "negative": "awful broken junk"}
    for i in range(90):
        label = ["positive", "neutral", "negative"][i % 3]
        rows.append((i, f"{words[label]} item number {i}", label))
    return spark.createDataFrame(rows, "review_id BIGINT, text STRING, sentiment STRING")


def test_classifier_objective_is_stationary_and_reload_is_identical(spark, scratch):
    train = _toy_reviews(spark)
    model = classifier.fit_linear_classifier(train, max_iter=500, tol=1e-10)
    scored = classifier.score_texts(model, train)
    report = {r.label: r.f1 for r in classification_report(scored, "sentiment", "predicted").collect()}
    assert min(report.values()) == 1.0
    model.save(scratch + "/m")
    again = classifier.LinearTextModel.load(spark, scratch + "/m")
    a = scored.select("review_id", "predicted", "score").orderBy("review_id").collect()
    b = classifier.score_texts(again, train).select("review_id", "predicted", "score").orderBy("review_id").collect()
    assert a == b
    # gradient of C * sum(w * log_loss) + ||coef||^2 / 2 at the fitted coefficients is near zero
    lr = model.pipeline.stages[-1]
    feats = model.pipeline.transform(train.withColumn("weight", F.lit(1.0))).select("features", "sentiment").collect()
    x = np.array([r.features.toArray() for r in feats])
    y = np.array([["negative", "neutral", "positive"].index(r.sentiment) for r in feats])
    coef = lr.coefficientMatrix.toArray()
    b0 = lr.interceptVector.toArray()
    z = x @ coef.T + b0
    p = np.exp(z - z.max(axis=1, keepdims=True))
    p /= p.sum(axis=1, keepdims=True)
    onehot = np.eye(3)[y]
    grad = (p - onehot).T @ x + coef  # balanced weights are 1 here
    assert np.abs(grad).max() < 1e-3


def test_minimum_of_a_badly_scaled_function_takes_few_passes():
    from reviewlens.operators.logistic import minimise

    scale = np.logspace(0, 3, 50)
    passes = []

    def f(x):
        passes.append(1)
        return float(scale @ (x - 1) ** 2 / 2), scale * (x - 1)

    x, values = minimise(f, np.zeros(50), 1e-6, 500)
    assert np.allclose(x, 1, atol=1e-4) and len(passes) < 300
    assert all(a > b for a, b in zip(values, values[1:]))


def test_terms_are_counted_within_their_review(spark):
    rows = [(1, "good cable good"), (1, "good"), (2, "!"), (3, None), (None, "ok")]
    counts = features.term_counts(spark.createDataFrame(rows, "review_id BIGINT, text STRING"))
    want = {(1, "good", 3), (1, "cable", 1), (1, "good cable", 1), (1, "cable good", 1), (None, "ok", 1)}
    assert {tuple(r) for r in counts.collect()} == want
    plan = counts._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Aggregate") == 1 and plan.index("Generate") < plan.index("Aggregate")  # terms come after the grouping


def test_gradient_leaves_out_the_class_that_follows_from_the_others(spark):
    from pyspark.ml.linalg import Vectors

    from reviewlens.operators import logistic

    rng = np.random.default_rng(5)
    rows = [(Vectors.sparse(4, [i % 4], [1.0 + i]), float(i % 3), 0.5 + i % 2) for i in range(12)]
    blocks = logistic.packed(spark.createDataFrame(rows, ["features", "label", "weight"])).toArrow().to_batches()
    x = rng.normal(size=(3, 5))
    found = logistic._log_loss(blocks, x)
    assert len(found) == 2 * 5 + 1
    whole = logistic._all_classes(found[:-1], x.shape)
    for at in np.ndindex(x.shape):
        step = np.zeros_like(x)
        step[at] = 1e-6
        slope = (logistic._log_loss(blocks, x + step)[-1] - logistic._log_loss(blocks, x - step)[-1]) / 2e-6
        assert whole[at] == pytest.approx(slope, abs=1e-5)


def test_fit_takes_few_passes_with_frequent_and_rare_features(spark):
    from pyspark.ml.linalg import Vectors

    from reviewlens.operators import logistic

    rng = np.random.default_rng(3)
    share = np.arange(2.0, 42.0) ** -2  # from every fourth row down to a few
    rows = []
    for _ in range(3000):
        at = np.flatnonzero(rng.random(40) < share)
        rows.append((Vectors.sparse(40, at, np.ones(len(at))), float(rng.integers(3)), 10.0))
    frame = spark.createDataFrame(rows, ["features", "label", "weight"]).coalesce(1)
    model, values = logistic.fit_logistic(frame, 40, 3, max_iter=50)
    assert len(values) <= 40
    x = np.column_stack([model.coefficientMatrix.toArray(), model.interceptVector.toArray()])
    slope = logistic._all_classes(logistic._log_loss(logistic.packed(frame).toArrow().to_batches(), x)[:-1], x.shape)
    slope[:, :-1] += x[:, :-1]
    assert np.linalg.norm(slope) <= 1.01e-4 * np.linalg.norm(x)
