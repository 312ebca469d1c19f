"""Tables that jobs write beside their result."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quarry.plans import bikes, flights


def test_every_trip_is_kept_or_quarantined(spark, sf_small, tmp_path):
    trips = {r.trip_id for r in bikes.bike_trip_ingest(spark, sf_small, str(tmp_path)).collect()}
    rows = spark.read.parquet(f"{tmp_path}/quarantine").collect()
    quarantined = {r.trip_id for r in rows}
    assert len(rows) == len(quarantined) and all(r.reason for r in rows) and not trips & quarantined
    raw = spark.read.parquet(f"{sf_small}/bike_trips.parquet").select("trip_id").distinct().collect()
    assert trips | quarantined == {r.trip_id for r in raw}
    names = [r.name for r in spark.read.parquet(f"{tmp_path}/stations").collect()]
    known = {r.name for r in spark.read.parquet(f"{sf_small}/stations.parquet").select("name").collect()}
    assert len(names) == len(known) and set(names) == known


def test_every_flight_has_an_edge_weight(spark, sf_small, tmp_path):
    flights.airport_pagerank(spark, sf_small, str(tmp_path))
    weights = spark.read.parquet(f"{tmp_path}/edge_weights")
    assert weights.count() == spark.read.parquet(f"{sf_small}/flights.parquet").count()
    for row in weights.groupBy("src").agg(F.sum("weight").alias("sum")).collect():
        assert row["sum"] == pytest.approx(1)


def test_dangling_edges_are_reported(spark, sf_small, tmp_path):
    flights.flight_graph_edges(spark, sf_small, str(tmp_path))
    dangling = {r.label: r.dangling for r in spark.read.parquet(f"{tmp_path}/dangling").collect()}
    passes = spark.read.parquet(f"{sf_small}/boarding_passes.parquet").select("ticket_no", "flight_id").distinct()
    lost = passes.join(spark.read.parquet(f"{sf_small}/flights.parquet"), "flight_id", "left_anti").count()
    assert dangling.get("boards", 0) >= lost


def test_edges_need_vertices_in_the_store(spark, sf_small, tmp_path):
    with pytest.raises(ValueError):
        flights.load_store_edges(spark, sf_small, str(tmp_path))
