"""Lab-sample classification jobs: formula features, a logistic classifier on a repeatable
70/30 split, and its evaluation (accuracy per split, ROC with AUC, precision-recall)."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import ml
from quarry.session import scratch_path, stage_table
from quarry.sources.catalog import load_table

FORMULA = "lab ~ color + value1 + value2"
SEED = 42
TEST_FRACTION = 0.3


def _features(spark: SparkSession, data_dir: str) -> DataFrame:
    samples = load_table(spark, data_dir, "lab_samples").where(F.col("color").isNotNull())
    return ml.formula_features(samples, FORMULA)


def lab_formula_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric label and feature array per sample following ``lab ~ .`` (sample_id excluded;
    rows without a color skipped)."""
    return _features(spark, data_dir).select(
        "sample_id", "label", vector_to_array("features").alias("features"))


def lab_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classifier predictions for every sample with a color, tagged train or test."""
    rows = stage_table(ml.train_test_split(_features(spark, data_dir), "sample_id", TEST_FRACTION, SEED),
                       "lab-features")
    scored, _ = ml.logistic_classify(rows.where(F.col("split") == "train"), rows)
    return scored.select("sample_id", "split", "label", "probability", "prediction")


def lab_logistic_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic classifier trained on 70% of samples, predicting every sample."""
    return lab_predictions(spark, data_dir)


def lab_classification_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Right, wrong and error rate (wrong / total) of the classifier per split."""
    return ml.classification_accuracy(lab_predictions(spark, data_dir), ["split"]).select(
        "split", "total", "right", "wrong", "error_rate")


def lab_roc_curve(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """ROC curve with its area on test rows; the precision-recall curve is written beside it."""
    out_dir = out_dir or scratch_path(spark, "lab_roc_curve")
    test = stage_table(lab_predictions(spark, data_dir).where(F.col("split") == "test"), "lab-predictions")
    ml.pr_curve(test).write.mode("overwrite").parquet(f"{out_dir}/pr_curve")
    return ml.roc_curve(test)


def lab_pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision and recall per threshold on test rows."""
    test = lab_predictions(spark, data_dir).where(F.col("split") == "test")
    return ml.pr_curve(test)
