"""Sessions, histories, timed searches, carts and exact feeds on small made-up rows."""

from __future__ import annotations

import datetime as dt
import json
import random

import pytest
from pyspark.sql import functions as F

from quarry.operators.graph import earliest_arrivals, top_links
from quarry.operators.histories import row_changes, sessions, validity_periods
from quarry.operators.trips import parked_bikes, parking_peaks
from quarry.sources.files import read_exact_csv, write_exact_csv


def at(minutes: float) -> dt.datetime:
    return dt.datetime(2024, 3, 9, 20) + dt.timedelta(minutes=minutes)


def test_sessions_cross_midnight_and_include_the_exact_gap(spark):
    times = {"a": [0, 30, 60.5, 235, 250, 281], "b": [5, 5, 5]}  # midnight is at minute 240
    events = spark.createDataFrame([(k, at(m)) for k, ms in times.items() for m in ms], "who string, t timestamp")
    found = sessions(events, "who", "t", 1800, {"n": F.lit(1)}).orderBy("who", "session_start").collect()
    assert [tuple(r) for r in found] == [
        ("a", at(0), at(30), 2), ("a", at(60.5), at(60.5), 1), ("a", at(235), at(250), 2),
        ("a", at(281), at(281), 1), ("b", at(5), at(5), 3)]


def test_validity_periods_merge_equal_neighbours(spark):
    rows = [(1, "x", 1), (1, "x", 2), (1, None, 3), (1, None, 3), (1, "x", 4), (1, "w", 4), (2, None, 9)]
    found = validity_periods(spark.createDataFrame(rows, "k int, v string, t int"), "k", "v", "t").collect()
    assert set(map(tuple, found)) == {
        (1, None, 3, 4, 1), (1, "x", 1, 3, 2), (1, "x", 4, None, 1), (2, None, 9, None, 1)}


def test_row_changes(spark):
    old = spark.createDataFrame([(1, "a", 1), (2, "b", None), (3, "c", 3), (4, None, 4)], "k int, x string, y int")
    new = spark.createDataFrame([(1, "a", 1), (2, "b ", 2), (4, None, 5), (5, None, None)], "k int, x string, y int")
    found = {r.k: (r.change, r.changed_columns) for r in row_changes(old, new, "k", ["y", "x"]).collect()}
    assert found == {2: ("update", ["x", "y"]), 3: ("delete", []), 4: ("update", ["y"]), 5: ("insert", [])}


def test_arrivals_wait_for_later_edges(spark):
    hops = [("a", "b", 1, 5), ("a", "b", 2, 3), ("b", "c", 4, 9), ("b", "c", 3, 20), ("c", "d", 8, 10),
            ("c", "d", 9, 11), ("d", "a", 12, 13), ("x", "a", 1, 2)]
    found = earliest_arrivals(spark.createDataFrame(hops, "src string, dst string, departs int, arrives int"),
                              spark.createDataFrame([("a", 1)], "id string, arrival int"))
    assert {r.id: r.arrival for r in found.collect()} == {"a": 1, "b": 3, "c": 9, "d": 11}


def test_top_links_are_cut_before_the_shuffle(spark):
    edges = spark.createDataFrame([(f"p{i}", f"q{i % 3}", "p", "q") for i in range(20)],
                                  "src string, dst string, src_label string, dst_label string")
    found = top_links(edges, 2)
    assert sorted(map(tuple, found.collect())) == [
        ("p", "q", 1, "p0", 1), ("p", "q", 2, "p1", 1), ("q", "p", 1, "q0", 7), ("q", "p", 2, "q1", 7)]
    assert "Partial" in [x for x in found._jdf.queryExecution().executedPlan().toString().splitlines()
                         if "WindowGroupLimit" in x][-1]


def test_parked_bikes_equal_a_count_at_every_minute(spark):
    rng = random.Random(4)
    trips = []
    for bike in range(12):
        t = 0
        for _ in range(rng.randint(1, 8)):
            t += rng.randint(0, 20)
            trips.append((len(trips), bike, at(t), at(t + rng.randint(-3, 9)), rng.choice([1, 2, None])))
    rows = spark.createDataFrame(trips, "trip_id int, bike_no int, start_ts timestamp, end_ts timestamp, end_terminal int")
    docks = {1: 3, 2: 1, 3: 5}
    found = parking_peaks(parked_bikes(rows), spark.createDataFrame(list(docks.items()), "terminal int, docks int"),
                          rows.agg(F.max("end_ts")).scalar()).collect()
    last = max(t[3] for t in trips)
    stays = []
    for bike in range(12):
        own = sorted((t for t in trips if t[1] == bike), key=lambda t: (t[2], t[0]))
        stays += [(a[4], a[3], b[2] if b else dt.datetime.max) for a, b in zip(own, [*own[1:], None], strict=True)]
    expected = []
    for terminal in (1, 2):
        held = {m: sum(s[0] == terminal and s[1] <= at(m) < s[2] for s in stays) for m in range(-5, 400)}
        most = max(held.values())
        expected.append((terminal, most, at(min(m for m, n in held.items() if n == most)),
                         sum(n > docks[terminal] for m, n in held.items() if at(m) < last)))
    assert sorted(map(tuple, found)) == expected


ODD_TEXTS = ["", " ", "a,b", 'say "hi"', "back\\slash", "\\", '\\"', "two\nlines", "\r\n", "\r", " 007 ", "É€", None, "NULL", "'", "\t"]


def test_exact_csv_keeps_every_value(spark, tmp_path):
    rows = [(i, a, b) for i, (a, b) in enumerate((a, b) for a in ODD_TEXTS for b in ODD_TEXTS)]
    df = spark.createDataFrame(rows, "i int, a string, b string")
    write_exact_csv(df, f"{tmp_path}/feed")
    assert sorted(map(tuple, read_exact_csv(spark, f"{tmp_path}/feed", df.schema).collect())) == rows
