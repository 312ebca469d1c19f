"""Machine-learning operators on MLlib: feature preparation, repeatable splits, linear and tree
regression, logistic classification, and evaluation (accuracy, ROC, PR, RMSE, R-squared).

Models are fitted by MLlib's distributed estimators; evaluation curves are computed as
DataFrame aggregates over the scored rows, so no scored table is collected.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Imputer, RFormula, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import DecisionTreeRegressor, LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.ordering import running_totals

_HASH_SCALE = 1 << 30


def train_test_split(df: DataFrame, key: str, test_fraction: float = 0.2, seed: int = 42,
                     name: str = "split") -> DataFrame:
    """Tag each row ``train`` or ``test`` from a hash of its key and the seed, so a row's side
    depends only on (key, seed): reruns agree and new rows never move old ones."""
    u = F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(_HASH_SCALE)) / F.lit(float(_HASH_SCALE))
    return df.withColumn(name, F.when(u < test_fraction, F.lit("test")).otherwise(F.lit("train")))


def impute_mean(df: DataFrame, cols: Sequence[str], fit_on: DataFrame | None = None,
                suffix: str = "_imputed") -> DataFrame:
    """Add ``<col><suffix>`` with nulls and NaNs replaced by the mean of the column's other
    values, computed on ``fit_on`` (default: ``df`` itself). Columns are cast to double first,
    so a mean is never truncated."""
    cast = {c: F.col(c).cast("double") for c in cols}
    data = df.withColumns({f"__in_{c}": v for c, v in cast.items()})
    fit = (fit_on if fit_on is not None else df).withColumns(
        {f"__in_{c}": v for c, v in cast.items()})
    imputer = Imputer(strategy="mean", inputCols=[f"__in_{c}" for c in cols],
                      outputCols=[f"{c}{suffix}" for c in cols])
    return imputer.fit(fit).transform(data).drop(*[f"__in_{c}" for c in cols])


def assemble_features(df: DataFrame, cols: Sequence[str], label: str | None = None,
                      out: str = "features") -> DataFrame:
    """Numeric columns to one vector column. A label among the features is rejected."""
    if label is not None and label in cols:
        raise ValueError(f"label {label!r} cannot also be a feature")
    cast = df.withColumns({c: F.col(c).cast("double") for c in cols})
    return VectorAssembler(inputCols=list(cols), outputCol=out, handleInvalid="error").transform(cast)


def min_max_scale(df: DataFrame, cols: Sequence[str], suffix: str = "_scaled") -> DataFrame:
    """Rescale each column to [0, 1] over its non-null values: (x - min) / (max - min), or 0.5
    when max = min; null stays null. The per-column minimum and maximum come from one
    aggregate (two numbers per column)."""
    aggs = []
    for c in cols:
        aggs += [F.min(F.col(c).cast("double")).alias(f"lo_{c}"), F.max(F.col(c).cast("double")).alias(f"hi_{c}")]
    stats = df.agg(*aggs).first()
    out = {}
    for c in cols:
        lo, hi = stats[f"lo_{c}"], stats[f"hi_{c}"]
        x = F.col(c).cast("double")
        if lo is None:
            out[f"{c}{suffix}"] = F.lit(None).cast("double")
        elif hi == lo:
            out[f"{c}{suffix}"] = F.when(x.isNotNull(), F.lit(0.5))
        else:
            out[f"{c}{suffix}"] = (x - F.lit(lo)) / F.lit(hi - lo)
    return df.withColumns(out)


def formula_features(df: DataFrame, formula: str, label_out: str = "label",
                     features_out: str = "features") -> DataFrame:
    """``label ~ terms`` to a numeric label and feature vector with ``RFormula``: string
    terms are one-hot encoded over categories by descending frequency (ties ascending), the
    last category dropped; the string label is indexed the same way."""
    rf = RFormula(formula=formula, labelCol=label_out, featuresCol=features_out,
                  stringIndexerOrderType="frequencyDesc")
    return rf.fit(df).transform(df)


def linear_regression(train: DataFrame, score: DataFrame, features: str = "features",
                      label: str = "label") -> tuple[DataFrame, object]:
    """Ordinary least squares with intercept (normal equations, no regularisation); returns
    ``score`` with a ``prediction`` column and the fitted model."""
    lr = LinearRegression(featuresCol=features, labelCol=label, solver="normal", regParam=0.0,
                          elasticNetParam=0.0, fitIntercept=True, standardization=False)
    model = lr.fit(train)
    return model.transform(score), model


def tree_regression(train: DataFrame, score: DataFrame, features: str = "features",
                    label: str = "label", max_depth: int = 5, seed: int = 42) -> tuple[DataFrame, object]:
    """Regression tree by variance reduction; each prediction is a leaf's mean training label."""
    dt = DecisionTreeRegressor(featuresCol=features, labelCol=label, maxDepth=max_depth, seed=seed)
    model = dt.fit(train)
    return model.transform(score), model


def feature_importances(model, names: Sequence[str]):
    """``(feature, importance)`` pairs from a tree model (shares summing to 1, or all 0)."""
    imp = model.featureImportances.toArray()
    return [(n, float(imp[i])) for i, n in enumerate(names)]


def logistic_classify(train: DataFrame, score: DataFrame, features: str = "features",
                      label: str = "label", max_iter: int = 100) -> tuple[DataFrame, object]:
    """Binary logistic regression with intercept; adds ``probability`` (of class 1.0) and
    ``prediction`` (1.0 when probability > 0.5)."""
    lr = LogisticRegression(featuresCol=features, labelCol=label, maxIter=max_iter,
                            probabilityCol="__prob", predictionCol="__pred", rawPredictionCol="__raw")
    model = lr.fit(train)
    p1 = vector_to_array(F.col("__prob"))[1]
    scored = (model.transform(score).withColumn("probability", p1)
              .withColumn("prediction", F.when(F.col("probability") > 0.5, 1.0).otherwise(0.0))
              .drop("__prob", "__pred", "__raw"))
    return scored, model


def classification_accuracy(pred: DataFrame, group: Sequence[str] = (), label: str = "label",
                            prediction: str = "prediction") -> DataFrame:
    """Total, right, wrong and error rate (wrong / total), per group, in one aggregate."""
    right = (F.col(prediction) == F.col(label))
    out = pred.groupBy(*group).agg(F.count(F.lit(1)).alias("total"),
                                   F.count_if(right).alias("right"),
                                   F.count_if(~right).alias("wrong"))
    return out.withColumn("error_rate", F.col("wrong") / F.col("total"))


def _score_counts(scores: DataFrame, score: str, label: str) -> DataFrame:
    return (scores.groupBy(F.col(score).alias("threshold"))
            .agg(F.count_if(F.col(label) == 1.0).alias("pos"),
                 F.count_if(F.col(label) != 1.0).alias("neg")))


def roc_curve(scores: DataFrame, score: str = "probability", label: str = "label") -> DataFrame:
    """ROC points per distinct score t (shares of negatives and positives with score >= t),
    plus the start point (null, 0, 0), and the exact area under the curve on every row."""
    counts = _score_counts(scores, score, label)
    cum = running_totals(counts, [F.col("threshold").desc()], ["pos", "neg"])
    totals = counts.agg(F.sum("pos").alias("P"), F.sum("neg").alias("N")).first()
    p, n = totals["P"] or 0, totals["N"] or 0
    pts = cum.select("threshold",
                     (F.col("neg_cum") / F.lit(n) if n else F.lit(0.0)).cast("double").alias("fpr"),
                     (F.col("pos_cum") / F.lit(p) if p else F.lit(0.0)).cast("double").alias("tpr"),
                     (F.col("neg") / F.lit(n) if n else F.lit(0.0)).cast("double").alias("__dfpr"),
                     (F.col("pos") / F.lit(p) if p else F.lit(0.0)).cast("double").alias("__dtpr"))
    # Each step adds a trapezoid: width d(fpr), mean height tpr - d(tpr) / 2.
    area = pts.agg(F.coalesce(F.sum(F.col("__dfpr") * (F.col("tpr") - F.col("__dtpr") / 2)),
                              F.lit(0.0)).alias("auc")).first()["auc"]
    start = scores.sparkSession.createDataFrame([(None, 0.0, 0.0)], "threshold double, fpr double, tpr double")
    return (start.unionByName(pts.select("threshold", "fpr", "tpr"))
            .withColumn("auc", F.lit(float(area))))


def area_under_roc(scores: DataFrame, score: str = "probability", label: str = "label") -> float:
    """Area under the ROC curve of the scores (exact, ties as one step)."""
    return roc_curve(scores, score, label).select("auc").first()["auc"]


def pr_curve(scores: DataFrame, score: str = "probability", label: str = "label") -> DataFrame:
    """Recall and precision per distinct score t over the rows with score >= t."""
    counts = _score_counts(scores, score, label)
    cum = running_totals(counts, [F.col("threshold").desc()], ["pos", "neg"])
    p = counts.agg(F.sum("pos")).first()[0] or 0
    return cum.select("threshold",
                      (F.col("pos_cum") / F.lit(p) if p else F.lit(0.0)).cast("double").alias("recall"),
                      (F.col("pos_cum") / (F.col("pos_cum") + F.col("neg_cum"))).cast("double").alias("precision"))


def regression_metrics(pred: DataFrame, group: Sequence[str] = (), label: str = "label",
                       prediction: str = "prediction") -> DataFrame:
    """RMSE and R-squared (1 - SSE / SST) per group from unrounded predictions, one pass."""
    err = F.col(prediction) - F.col(label)
    agg = pred.groupBy(*group).agg(F.count(F.lit(1)).alias("n"), F.sum(err * err).alias("sse"),
                                   (F.var_pop(label) * F.count(label)).alias("sst"))
    sst = F.col("sst")
    return agg.select(*group, "n", F.sqrt(F.col("sse") / F.col("n")).alias("rmse"),
                      F.when(sst > 0, 1 - F.col("sse") / sst).alias("r2"))


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence, k: int,
                    rank: str = "rank") -> DataFrame:
    """The first ``k`` rows per group in ``order`` with their 1-based rank."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= k)
