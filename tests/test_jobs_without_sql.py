"""Jobs whose result SQL cannot state, checked by their laws on the small data set."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from quarry.plans import flights, lab
from quarry.session import scratch_path


def test_accuracy_matches_predictions(spark, sf_small):
    pred = lab.lab_logistic_classifier(spark, sf_small).collect()
    acc = {r["split"]: r for r in lab.lab_classification_accuracy(spark, sf_small).collect()}
    for split in ("train", "test"):
        rows = [r for r in pred if r["split"] == split]
        right = sum(r["prediction"] == r["label"] for r in rows)
        a = acc[split]
        assert (a["total"], a["right"], a["wrong"]) == (len(rows), right, len(rows) - right)
        assert abs(a["error_rate"] - (len(rows) - right) / len(rows)) < 1e-12


def test_stored_ids_are_not_sent_to_every_task(spark, tmp_path):
    spark.range(1000).select(F.format_string("v%04d", "id").alias("id")).write.parquet(f"{tmp_path}/ids")
    edges = spark.createDataFrame([("v0001", "v0002"), ("v0001", "gone"), ("gone", "v0002")], "src string, dst string")
    kept = flights.edges_between(edges, spark.read.parquet(f"{tmp_path}/ids"))
    assert [(r["src"], r["dst"]) for r in kept.collect()] == [("v0001", "v0002")]
    plan = kept._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("SortMergeJoin") == 2 and "BroadcastHashJoin" not in plan


def test_graph_store_load_is_idempotent(spark, sf_small):
    store = scratch_path(spark, "store")
    first = sorted(tuple(r) for r in flights.flight_graph_store_load(spark, sf_small, store).collect())
    again = sorted(tuple(r) for r in flights.flight_graph_store_load(spark, sf_small, store).collect())
    assert first == again
    kept = flights.flight_edge_label_counts(spark, sf_small).collect()
    assert {("edge", r["label"], r["edges"]) for r in kept} <= set(first)
