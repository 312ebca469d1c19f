"""Car mileage jobs: profile the cars table, impute and scale measures, split repeatably, and
model mileage (mpg) with least squares and a regression tree.

The label ``mpg`` is never a feature. Horsepower gaps in modelling are filled with the mean
over *training* rows only, so nothing about the test rows leaks into the model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import ml
from quarry.operators.relational import describe_columns, missing_profile
from quarry.session import scratch_path, stage_table
from quarry.sources.catalog import load_table

FEATURES = ["cylinders", "displacement", "horsepower", "weight", "acceleration", "model_year",
            "origin"]
NUMERIC = ["mpg", *FEATURES]
SCALED = ["displacement", "horsepower", "weight", "acceleration"]
SEED = 42


def _autos(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "autos")


def autos_missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null and NaN counts for every column, one pass, in table order."""
    return missing_profile(_autos(spark, data_dir)).orderBy("pos").drop("pos")


def autos_column_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample standard deviation, min and max of each numeric column."""
    return describe_columns(_autos(spark, data_dir), NUMERIC).orderBy("pos").drop("pos")


def car_train_test_split(spark: SparkSession, data_dir: str, test_fraction: float = 0.2,
                         seed: int = SEED) -> DataFrame:
    """Repeatable 80/20 split by car_id and seed."""
    return ml.train_test_split(_autos(spark, data_dir).select("car_id"), "car_id", test_fraction, seed)


def car_mean_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """mpg and horsepower with gaps (null or NaN) filled by the whole-table mean."""
    autos = _autos(spark, data_dir).select("car_id", "mpg", "horsepower")
    return ml.impute_mean(autos, ["mpg", "horsepower"]).select(
        "car_id", "mpg", "horsepower", "mpg_imputed", "horsepower_imputed")


def car_feature_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Displacement, horsepower, weight and acceleration rescaled to [0, 1]."""
    autos = _autos(spark, data_dir).select("car_id", *SCALED)
    return ml.min_max_scale(autos, SCALED).select("car_id", *[f"{c}_scaled" for c in SCALED])


def modelling_rows(spark: SparkSession, data_dir: str, test_fraction: float = 0.2,
                   seed: int = SEED) -> tuple[DataFrame, DataFrame]:
    """Rows with a label, split, horsepower imputed from training rows, features assembled.
    Returns (train, all rows)."""
    autos = _autos(spark, data_dir).where(F.col("mpg").isNotNull() & ~F.isnan("mpg"))
    split = ml.train_test_split(autos, "car_id", test_fraction, seed)
    train = split.where(F.col("split") == "train")
    imputed = ml.impute_mean(split, ["horsepower"], fit_on=train)
    imputed = imputed.withColumn("horsepower", F.col("horsepower_imputed")).drop("horsepower_imputed")
    rows = ml.assemble_features(imputed, FEATURES, label="mpg").withColumn("label", F.col("mpg"))
    rows = stage_table(rows.select("car_id", "split", "mpg", "label", "features"), "car-features")
    return rows.where(F.col("split") == "train"), rows


def car_mpg_linear_model(spark: SparkSession, data_dir: str):
    """Fit least squares on training rows; returns (predictions, coefficients, metrics)."""
    train, rows = modelling_rows(spark, data_dir)
    pred, model = ml.linear_regression(train, rows)
    coef = spark.createDataFrame(
        [(n, float(c)) for n, c in zip(FEATURES, model.coefficients.toArray())]
        + [("intercept", float(model.intercept))], "term string, value double")
    metrics = ml.regression_metrics(pred, ["split"]).withColumn("model", F.lit("linear"))
    return pred.select("car_id", "split", "mpg", "prediction"), coef, metrics


def car_mpg_linear_regression(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Least-squares predictions for every labelled car; coefficients, intercept and
    train/test RMSE and R-squared are written beside them as report tables."""
    out_dir = out_dir or scratch_path(spark, "car_mpg_linear_regression")
    pred, coef, metrics = car_mpg_linear_model(spark, data_dir)
    coef.write.mode("overwrite").parquet(f"{out_dir}/coefficients")
    metrics.write.mode("overwrite").parquet(f"{out_dir}/metrics")
    return pred


def car_mpg_tree_model(spark: SparkSession, data_dir: str, max_depth: int = 5):
    """Fit a depth-limited regression tree; returns (predictions, model, metrics)."""
    train, rows = modelling_rows(spark, data_dir)
    pred, model = ml.tree_regression(train, rows, max_depth=max_depth, seed=SEED)
    metrics = ml.regression_metrics(pred, ["split"]).withColumn("model", F.lit("tree"))
    return pred.select("car_id", "split", "mpg", "prediction"), model, metrics


def car_mpg_tree_regression(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Regression-tree predictions; test RMSE and R-squared of the tree and of the linear
    model are written side by side."""
    out_dir = out_dir or scratch_path(spark, "car_mpg_tree_regression")
    pred, _, metrics = car_mpg_tree_model(spark, data_dir)
    _, _, lin = car_mpg_linear_model(spark, data_dir)
    metrics.unionByName(lin).where(F.col("split") == "test").write.mode("overwrite").parquet(
        f"{out_dir}/test_metrics")
    return pred


def car_feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importance of each feature in the mileage tree."""
    _, model, _ = car_mpg_tree_model(spark, data_dir)
    return spark.createDataFrame(ml.feature_importances(model, FEATURES),
                                 "feature string, importance double")
