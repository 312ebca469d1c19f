"""Physical-plan checks: the trip jobs use no Cartesian product or Python evaluation, and
selective filters reach the Parquet scan."""

from __future__ import annotations

import pytest

from quarry.plans import bikes, flights


def plan_text(df, capsys) -> str:
    df.explain(mode="formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("job", [bikes.same_day_round_trips, bikes.bike_relay_chains,
                                 bikes.station_triangles, bikes.station_mutual_links])
def test_no_cartesian_product_or_python(spark, sf_small, capsys, job):
    text = plan_text(job(spark, sf_small), capsys)
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in text


def test_filters_reach_the_scan(spark, sf_small, capsys):
    text = plan_text(flights.airport_neighbors(spark, sf_small), capsys)
    assert "EqualTo(departure_airport,VMV)" in text
    text = plan_text(flights.booking_itineraries(spark, sf_small), capsys)
    assert "EqualTo(book_ref,00011D)" in text
    text = plan_text(bikes.station_subgraph(spark, sf_small), capsys)
    assert "EqualTo(landmark,Bayside)" in text and "LessThan(duration,3600)" in text
