"""Graph operators against short pure-Python versions on small graphs built here, and the
station/airport jobs against the same brute force on the small data set."""

from __future__ import annotations

import collections
import itertools
import random

import pytest
from pyspark.sql import functions as F

from quarry.operators.graph import (
    Graph,
    all_pairs_paths,
    clustering_coefficients,
    connected_components,
    degrees,
    detach_delete,
    label_propagation,
    landmark_distances,
    mutual_friends,
    pagerank,
    shortest_paths_between,
    strongly_connected_components,
    to_undirected,
    triangle_counts,
)
from quarry.operators.graph.algorithms import contract, join_minima
from quarry.plans import bikes, flights


def make_graph(spark, ids, edges):
    v = spark.createDataFrame([(i,) for i in ids], "id string")
    e = spark.createDataFrame(edges, "src string, dst string")
    return Graph(v, e)


def random_graph(seed, n=14, m=26):
    rnd = random.Random(seed)
    ids = [f"v{i:02d}" for i in range(n)]
    edges = [(rnd.choice(ids), rnd.choice(ids)) for _ in range(m)]
    return ids, edges


def py_components(ids, edges):
    parent = {i: i for i in ids}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = collections.defaultdict(list)
    for i in ids:
        groups[find(i)].append(i)
    return {i: min(g) for g in groups.values() for i in g}


def py_reach(ids, edges):
    adj = collections.defaultdict(set)
    for a, b in edges:
        adj[a].add(b)
    reach = {}
    for s in ids:
        seen, stack = {s}, [s]
        while stack:
            x = stack.pop()
            for y in adj[x]:
                if y not in seen:
                    seen.add(y)
                    stack.append(y)
        reach[s] = seen
    return reach


def py_bfs(adj, s):
    dist, frontier = {s: 0}, [s]
    while frontier:
        nxt = []
        for x in frontier:
            for y in sorted(adj[x]):
                if y not in dist:
                    dist[y] = dist[x] + 1
                    nxt.append(y)
        frontier = nxt
    return dist


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_connected_components_match_union_find(spark, seed):
    ids, edges = random_graph(seed)
    got = {r["id"]: r["component"] for r in connected_components(make_graph(spark, ids, edges)).collect()}
    assert got == py_components(ids, edges)


def test_contraction_costs_little_more_than_its_first_round(spark):
    path = spark.range(400).select("id", (F.col("id") + 1).alias("next"))
    rounds = contract(path.select(F.xxhash64("id").alias("a"), F.xxhash64("next").alias("b")), 50)
    sizes = [r.count() for r in rounds]
    assert sizes[0] == 401 and sum(sizes) < 3 * 401


def test_components_through_ends_that_are_no_vertices(spark):
    g = make_graph(spark, ["b", "c", "d", None], [("b", "a"), ("a", "c"), ("d", "d"), ("d", None)])
    got = {r["id"]: r["component"] for r in connected_components(g).collect()}
    assert got == {"b": "a", "c": "a", "d": "d", None: None}


def test_edges_of_a_hub_are_split_over_tasks(spark):
    hub = spark.range(0, 40000, 1, 8).select(
        F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id")).alias("a"), (F.col("id") + 1).alias("b"))
    low = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
           "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k", "spark.sql.shuffle.partitions": "16",
           "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k"}
    before = {k: spark.conf.get(k, None) for k in low}
    try:
        for key, value in low.items():
            spark.conf.set(key, value)
        joined = join_minima(hub, hub.groupBy("a").agg(F.min("b").alias("m")))
        rows = joined.collect()
        plan = joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    assert len(rows) == 40000
    assert {r["m"] for r in rows if r["a"] == 0} == {1}
    assert "skew=true" in plan


@pytest.mark.parametrize("seed", [4, 5])
def test_strong_components_match_reachability(spark, seed):
    ids, edges = random_graph(seed, m=30)
    reach = py_reach(ids, edges)
    expect = {i: min(j for j in ids if j in reach[i] and i in reach[j]) for i in ids}
    got = {r["id"]: r["component"] for r in
           strongly_connected_components(make_graph(spark, ids, edges)).collect()}
    assert got == expect


def test_degrees_count_loops_twice_and_keep_isolated(spark):
    g = make_graph(spark, ["a", "b", "c"], [("a", "a"), ("a", "b"), ("a", "b")])
    got = {r["id"]: (r["in_degree"], r["out_degree"], r["degree"]) for r in degrees(g).collect()}
    assert got == {"a": (1, 3, 4), "b": (2, 0, 2), "c": (0, 0, 0)}


@pytest.mark.parametrize("seed", [6, 7])
def test_triangles_and_clustering_match_brute_force(spark, seed):
    ids, edges = random_graph(seed, n=10, m=30)
    adj = collections.defaultdict(set)
    for a, b in edges:
        if a != b:
            adj[a].add(b)
            adj[b].add(a)
    tri = {i: sum(1 for x, y in itertools.combinations(sorted(adj[i]), 2) if y in adj[x]) for i in ids}
    g = make_graph(spark, ids, edges)
    assert {r["id"]: r["triangles"] for r in triangle_counts(g).collect()} == tri
    for r in clustering_coefficients(g).collect():
        d = len(adj[r["id"]])
        want = 2.0 * tri[r["id"]] / (d * (d - 1)) if d >= 2 else 0.0
        assert r["neighbors"] == d and r["coefficient"] == pytest.approx(want)


def test_pagerank_fixed_rounds_match_power_iteration(spark):
    ids, edges = random_graph(8, n=9, m=25)
    out = collections.Counter(a for a, _ in edges)
    r = {i: 1.0 for i in ids}
    for _ in range(10):
        s = collections.defaultdict(float)
        for a, b in edges:
            s[b] += r[a] / out[a]
        r = {i: 0.15 + 0.85 * s[i] for i in ids}
    total = sum(r.values())
    want = {i: v * len(ids) / total for i, v in r.items()}
    ranks, weights = pagerank(make_graph(spark, ids, edges), rounds=10)
    got = {x["id"]: x["rank"] for x in ranks.collect()}
    assert got == pytest.approx(want, rel=1e-9)
    assert sum(got.values()) == pytest.approx(len(ids))
    for w in weights.collect():
        assert w["weight"] == pytest.approx(1.0 / out[w["src"]])


def test_shortest_paths_list_every_fewest_hop_path(spark):
    edges = [("a", "b"), ("a", "c"), ("b", "d"), ("c", "d"), ("d", "e"), ("a", "e2"), ("e", "e")]
    g = make_graph(spark, ["a", "b", "c", "d", "e", "e2", "lonely"], edges)
    got = sorted(tuple(r["path"]) for r in shortest_paths_between(g, "a", "e").collect())
    assert got == [("a", "b", "d", "e"), ("a", "c", "d", "e")]
    assert shortest_paths_between(g, "a", "lonely").count() == 0
    assert [tuple(r["path"]) for r in shortest_paths_between(g, "a", "a").collect()] == [("a",)]
    assert shortest_paths_between(g, "a", "e", max_len=2).count() == 0


@pytest.mark.parametrize("seed", [9])
def test_landmarks_and_all_pairs_match_bfs(spark, seed):
    ids, edges = random_graph(seed, n=10, m=22)
    fwd, back = collections.defaultdict(set), collections.defaultdict(set)
    for a, b in edges:
        if a != b:
            fwd[a].add(b)
            back[b].add(a)
    g = make_graph(spark, ids, edges)
    marks = ["v01", "v05", "nope"]
    got = {(r["id"], r["landmark"]): r["hops"] for r in landmark_distances(g, marks).collect()}
    want = {(v, m): d for m in marks[:2] for v, d in py_bfs(back, m).items()}
    assert got == want
    pairs = {(r["src"], r["dst"]): (r["hops"], tuple(r["path"])) for r in all_pairs_paths(g, 3).collect()}
    for s in ids:
        dist = py_bfs(fwd, s)
        for t, d in dist.items():
            if t == s or d > 3:
                continue
            # smallest path among shortest ones, by brute force over all walks of length d
            best = min(p for p in itertools.product(ids, repeat=d - 1)
                       if all(y in fwd[x] for x, y in zip((s, *p), (*p, t))))
            assert pairs[(s, t)] == (d, (s, *best, t))
        assert sum(1 for k in pairs if k[0] == s) == sum(1 for t, d in dist.items() if t != s and d <= 3)


def test_label_propagation_matches_python(spark):
    ids, edges = random_graph(10, n=12, m=24)
    w = collections.Counter()
    for a, b in edges:
        if a != b:
            w[(a, b)] += 1
            w[(b, a)] += 1
    lab = {i: i for i in ids}
    for _ in range(5):
        votes = collections.defaultdict(collections.Counter)
        for (a, b), n in w.items():
            votes[a][lab[b]] += n
        lab = {i: (min(votes[i].items(), key=lambda kv: (-kv[1], kv[0]))[0] if votes[i] else lab[i])
               for i in ids}
    got = {r["id"]: r["label"] for r in label_propagation(make_graph(spark, ids, edges), 5).collect()}
    assert got == lab


def test_mutual_friends_and_undirected(spark):
    e = spark.createDataFrame([("a", "b"), ("b", "a"), ("b", "c"), ("c", "b"), ("c", "a"), ("d", "a")],
                              "src string, dst string")
    assert sorted(tuple(r) for r in mutual_friends(e).collect()) == [("a", "b", "c"), ("c", "b", "a")]
    und = to_undirected(Graph(e.select(F.col("src").alias("id")), e), "n").edges
    assert sorted(tuple(r) for r in und.collect()) == [("a", "b", 2), ("a", "c", 1), ("a", "d", 1), ("b", "c", 2)]


def test_detach_delete_removes_touching_edges(spark):
    g = make_graph(spark, ["a", "b", "c"], [("a", "b"), ("b", "c"), ("c", "a")])
    out = detach_delete(g, F.col("id") == "b")
    assert sorted(r["id"] for r in out.vertices.collect()) == ["a", "c"]
    assert [tuple(r) for r in out.edges.collect()] == [("c", "a")]


def test_station_jobs_match_brute_force(spark, sf_small):
    trips = bikes.valid_trips(spark, sf_small).select("src", "dst").collect()
    adj = collections.defaultdict(set)
    back = collections.defaultdict(set)
    for r in trips:
        if r["src"] != r["dst"]:
            adj[r["src"]].add(r["dst"])
        back[r["dst"]].add(r["src"])
    src, dst = bikes.DEFAULT_STATION, "Mill Park"
    paths = [tuple(r["path"]) for r in bikes.station_shortest_paths(spark, sf_small, src, dst).collect()]
    d = py_bfs(adj, src).get(dst)
    assert d is not None and all(len(p) == d + 1 and p[0] == src and p[-1] == dst for p in paths)
    assert len(set(paths)) == len(paths) and all(y in adj[x] for p in paths for x, y in zip(p, p[1:]))
    got = {(r["station"], r["landmark"]): r["hops"]
           for r in bikes.station_landmark_distances(spark, sf_small, [src]).collect()}
    assert got == {(v, src): h for v, h in py_bfs(back, src).items()}


def test_booking_components_match_union_find(spark, sf_small):
    comp = {r["id"]: r["component"] for r in flights.booking_components(spark, sf_small).collect()}
    edges = [(r["src"], r["dst"]) for r in flights.flight_edges(spark, sf_small)
             .where(F.col("label") == "boards").collect()]
    assert comp == py_components(list(comp), edges)


def test_airport_pagerank_converges_near_fixed_point(spark, sf_small):
    fl = spark.read.parquet(f"{sf_small}/flights.parquet").select("departure_airport", "arrival_airport").collect()
    ids = sorted({r["airport_code"] for r in spark.read.parquet(f"{sf_small}/airports.parquet").collect()}
                 | {x for r in fl for x in r})
    out = collections.Counter(r[0] for r in fl)
    r = {i: 1.0 for i in ids}
    for _ in range(200):
        s = collections.defaultdict(float)
        for a, b in fl:
            s[b] += r[a] / out[a]
        r = {i: 0.15 + 0.85 * s[i] for i in ids}
    total = sum(r.values())
    got = {x["airport"]: x["rank"] for x in flights.airport_pagerank(spark, sf_small).collect()}
    for i in ids:
        assert got[i] == pytest.approx(r[i] * len(ids) / total, rel=0.1)


def test_personalised_pagerank_sums_to_one_and_favours_source(spark):
    ids, edges = random_graph(12, n=8, m=20)
    src = "v00"
    out = collections.Counter(a for a, _ in edges)
    r = {i: (1.0 if i == src else 0.0) for i in ids}
    for _ in range(10):
        s = collections.defaultdict(float)
        for a, b in edges:
            s[b] += r[a] / out[a]
        r = {i: (0.15 if i == src else 0.0) + 0.85 * s[i] for i in ids}
    total = sum(r.values())
    ranks, _ = pagerank(make_graph(spark, ids, edges), rounds=10, source=src)
    got = {x["id"]: x["rank"] for x in ranks.collect()}
    assert got == pytest.approx({i: v / total for i, v in r.items()}, rel=1e-9)


def test_bfs_between_vertex_sets(spark):
    edges = [("a", "b"), ("b", "c"), ("x", "c"), ("c", "d"), ("y", "d")]
    v = spark.createDataFrame([(i, i in "axy") for i in "abcdxy"], "id string, start boolean")
    g = Graph(v, spark.createDataFrame(edges, "src string, dst string"))
    from quarry.operators.graph import bfs_paths
    got = sorted(tuple(r["path"]) for r in bfs_paths(g, F.col("start"), F.col("id") == "d").collect())
    assert got == [("y", "d")]
    got = sorted(tuple(r["path"]) for r in bfs_paths(g, F.col("id").isin("a", "x"), F.col("id") == "d").collect())
    assert got == [("x", "c", "d")]


def test_station_paths_complete_on_farthest_pair(spark, sf_small):
    trips = bikes.valid_trips(spark, sf_small).select("src", "dst").collect()
    adj = collections.defaultdict(set)
    for r in trips:
        if r["src"] != r["dst"]:
            adj[r["src"]].add(r["dst"])
    names = sorted(set(adj) | {y for ys in adj.values() for y in ys})
    d, s, t = max((dd, a, b) for a in names for b, dd in py_bfs(adj, a).items())
    dist = py_bfs(adj, s)
    paths = {(s,)}
    for i in range(1, d + 1):
        paths = {p + (y,) for p in paths for y in adj[p[-1]] if dist.get(y) == i}
    want = {p for p in paths if p[-1] == t}
    got = {tuple(r["path"]) for r in bikes.station_shortest_paths(spark, sf_small, s, t).collect()}
    assert got == want and all(r["hops"] == d for r in bikes.station_shortest_paths(spark, sf_small, s, t).collect())


def test_all_pairs_from_given_sources(spark):
    ids, edges = random_graph(13, n=9, m=20)
    g = make_graph(spark, ids, edges)
    full = {(r["src"], r["dst"]): (r["hops"], tuple(r["path"])) for r in all_pairs_paths(g, 3).collect()}
    part = {(r["src"], r["dst"]): (r["hops"], tuple(r["path"])) for r in all_pairs_paths(g, 3, ["v01", "v02"]).collect()}
    assert part == {k: v for k, v in full.items() if k[0] in ("v01", "v02")}
