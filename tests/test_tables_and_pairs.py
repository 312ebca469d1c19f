"""Table maintenance, versioned snapshots, keyed loads and ordered-pair counting against
brute force on rows built here (including nulls, ties and repeats)."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from quarry.operators import snapshots
from quarry.operators.pairs import count_ordered_pairs
from quarry.operators.trips import relay_chains, round_trips


def test_count_ordered_pairs_matches_brute_force(spark):
    rnd = random.Random(3)
    first = [(rnd.choice("xy"), rnd.randint(0, 6)) for _ in range(60)] + [("x", None)]
    second = [(rnd.choice("xyz"), rnd.randint(0, 6), rnd.choice("pq")) for _ in range(60)]
    f = spark.createDataFrame(first, "k string, t int")
    s = spark.createDataFrame(second, "k string, u int, c string")
    for strict in (True, False):
        got = {(r["k"], r["c"]): r["pairs"] for r in
               count_ordered_pairs(f, s, ["k"], "t", "u", strict, ["c"]).collect()}
        want = {}
        for k, t in first:
            for k2, u, c in second:
                if t is not None and k == k2 and (t < u if strict else t <= u):
                    want[(k, c)] = want.get((k, c), 0) + 1
        assert got == want


def _trip_rows():
    day = dt.datetime(2024, 3, 1)
    rnd = random.Random(11)
    rows = []
    for i in range(80):
        a, b = rnd.choice("ABC"), rnd.choice("ABC")
        start = day + dt.timedelta(minutes=rnd.randint(0, 2 * 1440))
        end = start + dt.timedelta(minutes=rnd.randint(-30, 300))  # some end before they start
        rows.append((i, a, b, start, end, rnd.randint(1, 3)))
    return rows


def test_round_trips_and_relay_chains_match_brute_force(spark):
    rows = _trip_rows()
    df = spark.createDataFrame(rows, "trip_id long, src string, dst string, start_ts timestamp, "
                                     "end_ts timestamp, bike_no int")
    want = {}
    for e in rows:
        for e2 in rows:
            if e[0] != e2[0] and e2[1] == e[2] and e2[2] == e[1] and e[4] < e2[3] \
                    and e[4].date() == e2[3].date():
                want[(e[1], e[2])] = want.get((e[1], e[2]), 0) + 1
    got = {(r["start_station"], r["end_station"]): r["count"] for r in round_trips(df, None).collect()}
    assert got == want
    top = round_trips(df, 2).collect()
    assert [r["count"] for r in top] == sorted(want.values(), reverse=True)[:2]
    chains = {}
    for e in rows:
        for e2 in rows:
            if e[0] != e2[0] and e[5] == e2[5] and e[2] == e2[1] and e[4] <= e2[3] \
                    and e[4].date() == e2[3].date():
                key = (e[1], e[2], e2[2])
                chains[key] = chains.get(key, 0) + 1
    assert {(r["a"], r["b"], r["c"]): r["chains"] for r in relay_chains(df).collect()} == chains


def test_table_detail_counts_files_without_rows(spark, tmp_path):
    path = str(tmp_path / "t")
    snapshots.write_snapshot(spark.range(0), path, "CREATE")
    files = list((tmp_path / "t").glob("v*/*.parquet"))
    detail = snapshots.table_detail(spark, path).first()
    assert len(files) >= 1
    assert (detail["num_files"], detail["size_bytes"]) == (
        len(files), sum(f.stat().st_size for f in files))
