"""ML jobs against their laws (repeatable splits, exact least squares, tree and classifier
bounds, exact curves for given scores) and text operators against brute force."""

from __future__ import annotations

import collections
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.functions.columns import tokens
from quarry.operators import ml, text
from quarry.plans import cars, corpus, lab


def test_split_is_repeatable_and_near_target_share(spark, sf_medium):
    a = {r["car_id"]: r["split"] for r in cars.car_train_test_split(spark, sf_medium).collect()}
    b = {r["car_id"]: r["split"] for r in cars.car_train_test_split(spark, sf_medium).collect()}
    assert a == b
    ids = spark.range(0, 5000).withColumnRenamed("id", "car_id")
    share = ml.train_test_split(ids, "car_id", 0.2, 42).agg(F.avg((F.col("split") == "test").cast("double"))).first()[0]
    assert abs(share - 0.2) < 0.02
    fewer = ml.train_test_split(ids.where("car_id < 2000"), "car_id", 0.2, 42)
    more = {r["car_id"]: r["split"] for r in ml.train_test_split(ids, "car_id", 0.2, 42).collect()}
    assert all(more[r["car_id"]] == r["split"] for r in fewer.collect())


def test_linear_regression_equals_least_squares(spark, sf_small):
    train, rows = cars.modelling_rows(spark, sf_small)
    tr = train.collect()
    x = np.array([list(r["features"]) + [1.0] for r in tr])
    y = np.array([r["label"] for r in tr])
    beta = np.linalg.lstsq(x, y, rcond=None)[0]
    pred = {r["car_id"]: r["prediction"] for r in cars.car_mpg_linear_regression(spark, sf_small).collect()}
    for r in rows.collect():
        assert pred[r["car_id"]] == pytest.approx(float(np.dot(list(r["features"]) + [1.0], beta)), rel=1e-6)


def test_tree_predictions_are_leaf_means(spark, sf_small):
    pred = cars.car_mpg_tree_regression(spark, sf_small).collect()
    train = [r for r in pred if r["split"] == "train"]
    assert len({r["prediction"] for r in pred}) <= 32
    mean = sum(r["mpg"] for r in train) / len(train)
    rmse = (sum((r["prediction"] - r["mpg"]) ** 2 for r in train) / len(train)) ** 0.5
    base = (sum((mean - r["mpg"]) ** 2 for r in train) / len(train)) ** 0.5
    assert rmse <= base
    imp = [r["importance"] for r in cars.car_feature_importances(spark, sf_small).collect()]
    assert len(imp) == 7 and all(v >= 0 for v in imp) and sum(imp) == pytest.approx(1.0)


def test_regression_metrics_keep_digits_of_large_labels(spark):
    rows = [("a", 1e9 + x, 1e9 + x + e) for x, e in [(0, 0.5), (1, -0.5), (2, 0.5), (3, -0.5)]]
    pred = spark.createDataFrame([*rows, ("b", 2.0, 3.0)], "g string, label double, prediction double")
    got = {r["g"]: r for r in ml.regression_metrics(pred, ["g"]).collect()}
    assert (got["a"]["n"], got["a"]["rmse"]) == (4, 0.5)
    assert got["a"]["r2"] == pytest.approx(1 - 1 / 5)
    assert (got["b"]["rmse"], got["b"]["r2"]) == (1.0, None)


def test_imputation_keeps_doubles(spark, sf_small):
    rows = cars.car_mean_imputation(spark, sf_small).collect()
    known = [r["mpg"] for r in rows if r["mpg"] is not None and not np.isnan(r["mpg"])]
    mean = sum(known) / len(known)
    for r in rows:
        if r["mpg"] is None or np.isnan(r["mpg"]):
            assert r["mpg_imputed"] == pytest.approx(mean)


def test_classifier_beats_majority_and_curves_are_exact(spark, sf_medium):
    pred = lab.lab_logistic_classifier(spark, sf_medium).collect()
    assert all(0.0 <= r["probability"] <= 1.0 for r in pred)
    train = [r for r in pred if r["split"] == "train"]
    test = [r for r in pred if r["split"] == "test"]
    majority = collections.Counter(r["label"] for r in train).most_common(1)[0][0]
    acc = sum(r["prediction"] == r["label"] for r in test) / len(test)
    assert acc >= sum(r["label"] == majority for r in test) / len(test) - 0.02
    # Curves from fixed scores (with ties) against brute force.
    scores = [(0.9, 1.0), (0.8, 0.0), (0.8, 1.0), (0.5, 1.0), (0.3, 0.0), (0.3, 0.0), (0.1, 1.0)]
    df = spark.createDataFrame(scores, "probability double, label double")
    roc = ml.roc_curve(df).collect()
    p = sum(1 for _, lbl in scores if lbl == 1.0)
    n = len(scores) - p
    pts = [(None, 0.0, 0.0)] + [(t, sum(1 for s, lbl in scores if s >= t and lbl == 0.0) / n,
                                 sum(1 for s, lbl in scores if s >= t and lbl == 1.0) / p)
                                for t in sorted({s for s, _ in scores}, reverse=True)]
    got = sorted(((r["threshold"], r["fpr"], r["tpr"]) for r in roc), key=lambda x: (x[0] is not None, -(x[0] or 0)))
    assert got == [tuple(pytest.approx(v) if v is not None else None for v in x) for x in pts]
    auc = sum((b[1] - a[1]) * (a[2] + b[2]) / 2 for a, b in zip(pts, pts[1:]))
    assert roc[0]["auc"] == pytest.approx(auc)
    pr = {r["threshold"]: (r["recall"], r["precision"]) for r in ml.pr_curve(df).collect()}
    for t, (rec, prec) in pr.items():
        tp = sum(1 for s, lbl in scores if s >= t and lbl == 1.0)
        k = sum(1 for s, _ in scores if s >= t)
        assert rec == pytest.approx(tp / p) and prec == pytest.approx(tp / k)


def test_tokens_are_unicode_words_lowercased(spark):
    # Made-up lines for the test.
    df = spark.createDataFrame([("Café, STRASSE\tStraße  data.More",), ("",), (None,), ("x2 3y",)], "value string")
    got = [r["t"] for r in df.select(tokens("value").alias("t")).collect()]
    assert got == [["café", "strasse", "straße", "data", "more"], [], [], ["x2", "3y"]]


def test_word_frequencies_rank_every_token(spark, sf_small):
    lines = spark.read.parquet(f"{sf_small}/text_lines.parquet").collect()
    counts = collections.Counter(t.lower() for r in lines if r["value"]
                                 for t in re.findall(r"[^\W_]+", r["value"]))
    order = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0].encode()))
    got = {r["token"]: (r["count"], r["rank"]) for r in corpus.word_frequencies(spark, sf_small).collect()}
    assert got == {t: (c, i + 1) for i, (t, c) in enumerate(order)}
    top = corpus.word_frequencies(spark, sf_small, k=50).collect()
    assert sorted(r["rank"] for r in top) == list(range(1, min(50, len(order)) + 1))


def test_word_vectors_cover_exactly_frequent_tokens(spark, sf_small):
    lines = spark.read.parquet(f"{sf_small}/text_lines.parquet").collect()
    counts = collections.Counter(t.lower() for r in lines if r["value"]
                                 for t in re.findall(r"[^\W_]+", r["value"]))
    vecs = corpus.word_vector_training(spark, sf_small).collect()
    assert {r["word"] for r in vecs} == {t for t, c in counts.items() if c >= 5}
    assert all(len(r["vector"]) == 100 and all(np.isfinite(r["vector"])) for r in vecs)


def test_top_similar_matches_numpy(spark):
    rng = np.random.default_rng(5)
    words = [f"w{i:03d}" for i in range(300)]
    vec = rng.normal(size=(300, 8))
    vec[7] = 0.0
    df = spark.createDataFrame([(w, [float(x) for x in v]) for w, v in zip(words, vec)],
                               "word string, vector array<double>").repartition(4)
    q = vec[3]
    got = [(r["word"], r["rank"]) for r in text.top_similar(df, {"q": q}, 10, {"q": ["w003"]}).orderBy("rank").collect()]
    sims = [(0.0 if np.linalg.norm(v) == 0 else float(v @ q / (np.linalg.norm(v) * np.linalg.norm(q))), w)
            for w, v in zip(words, vec) if w != "w003"]
    want = sorted(sims, key=lambda x: (-x[0], x[1]))[:10]
    assert got == [(w, i + 1) for i, (_, w) in enumerate(want)]
    above = {r["word"] for r in text.similar_above(df, q, 0.4, ["w003"]).collect()}
    assert above == {w for s, w in sims if s > 0.4}
