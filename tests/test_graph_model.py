"""Graph construction and change operators and pattern queries on small graphs built here."""

from __future__ import annotations

from pyspark.sql import functions as F

from quarry.operators.graph import (
    Graph,
    add_edges,
    build_graph,
    collapse_edges,
    edge_label_counts,
    filter_graph,
    find_pattern,
    graph_from_edges,
    graph_roundtrip,
    graph_size,
    neighbors,
    set_properties,
    shared_target,
    to_directed,
    triplets,
    upsert_vertices,
    weighted_degrees,
)
from quarry.session import scratch_path


def people(spark):
    v = spark.createDataFrame([("p1", "Ann", 30), ("p2", "Bo", 40), ("p3", "Cy", None), ("p1", "Ann", 30)],
                              "pid string, name string, age int")
    e = spark.createDataFrame([("p1", "p2", "knows", 2019), ("p2", "p3", "knows", 2021),
                               ("p1", "p3", "likes", 2022)], "a string, b string, label string, since int")
    return build_graph(v, e, id="pid", src="a", dst="b")


def test_build_and_size(spark):
    g = people(spark)
    assert graph_size(g).first().asDict() == {"vertices": 3, "edges": 3}
    assert {r["label"]: r["edges"] for r in edge_label_counts(g).collect()} == {"knows": 2, "likes": 1}
    g2 = graph_from_edges(spark.createDataFrame([("a", "b"), ("b", None)], "src string, dst string"))
    assert sorted(r["id"] for r in g2.vertices.collect()) == ["a", "b"]


def test_upserts_and_properties(spark):
    g = people(spark)
    new = spark.createDataFrame([("p1", "Anna", None), ("p4", "Di", 22)], "id string, name string, age int")
    kept = {r["id"]: r["name"] for r in upsert_vertices(g, new, "keep").vertices.collect()}
    assert kept == {"p1": "Ann", "p2": "Bo", "p3": "Cy", "p4": "Di"}
    upd = {r["id"]: (r["name"], r["age"]) for r in upsert_vertices(g, new, "update").vertices.collect()}
    assert upd["p1"] == ("Anna", 30) and upd["p4"] == ("Di", 22)
    changes = spark.createDataFrame([("p3", 50), ("zz", 1)], "id string, age int")
    ages = {r["id"]: r["age"] for r in set_properties(g, "vertices", changes).vertices.collect()}
    assert ages == {"p1": 30, "p2": 40, "p3": 50}


def test_add_edges_by_property_and_merge(spark):
    g = people(spark)
    rows = spark.createDataFrame([("Ann", "Cy", "knows", 2020), ("Ann", "Nobody", "knows", 2020),
                                  ("Ann", "Bo", "knows", 2019)], "src string, dst string, label string, since int")
    merged = add_edges(g, rows, match_on=("name", "name"), merge=True)
    assert merged.edges.count() == 4
    plain = add_edges(g, rows, match_on=("name", "name"))
    assert plain.edges.count() == 5


def test_filters_directions_and_collapse(spark):
    g = people(spark)
    young = filter_graph(g, F.col("age") < 35, None)
    assert young.edges.count() == 0 and young.vertices.count() == 1
    knows = filter_graph(g, None, F.col("label") == "knows")
    assert knows.edges.count() == 2
    und = Graph(g.vertices, spark.createDataFrame([("a", "b", 1.0), ("c", "c", 2.0)], "src string, dst string, w double"))
    assert sorted(tuple(r)[:2] for r in to_directed(und).edges.collect()) == [("a", "b"), ("b", "a"), ("c", "c")]
    multi = Graph(g.vertices, spark.createDataFrame([("1", "2", 0.5), ("1", "2", 1.0), ("2", "3", 0.5)],
                                                    "src string, dst string, weight double"))
    coll = {(r["src"], r["dst"]): r["weight"] for r in collapse_edges(multi, {"weight": F.min("weight")}).edges.collect()}
    assert coll == {("1", "2"): 0.5, ("2", "3"): 0.5}
    wd = {r["id"]: (r["out_weight"], r["weight"]) for r in
          weighted_degrees(Graph(spark.createDataFrame([("1",), ("2",), ("3",)], "id string"), multi.edges)).collect()}
    assert wd == {"1": (1.5, 1.5), "2": (0.5, 2.0), "3": (0.0, 0.5)}


def test_patterns(spark):
    g = people(spark)
    t = triplets(g, dst_pred=F.col("dst.age") > 35).collect()
    assert [(r["src"]["id"], r["dst"]["id"]) for r in t] == [("p1", "p2")]
    chain = find_pattern(g, [("a", "e1", "b"), ("b", "e2", "c")]).collect()
    assert [(r["a"]["id"], r["b"]["id"], r["c"]["id"]) for r in chain] == [("p1", "p2", "p3")]
    nb = {(r["start"], r["id"]) for r in neighbors(g, ["p2"], "both").collect()}
    assert nb == {("p2", "p1"), ("p2", "p3")}
    since = neighbors(g, ["p1"], "out", F.col("since") >= 2020).collect()
    assert [r["id"] for r in since] == ["p3"]
    acted = spark.createDataFrame([(1, "x", "m1"), (2, "y", "m1"), (3, "x", "m2"), (4, "x", "m1")],
                                  "eid int, src string, dst string")
    co = shared_target(acted, spark.createDataFrame([("x",)], "src string"), ["eid"])
    pairs = sorted((r["a_eid"], r["eid"]) for r in co.collect())
    assert pairs == [(1, 2), (1, 4), (4, 1), (4, 2)]


def test_roundtrip_keeps_rows_and_types(spark):
    g = people(spark)
    path = scratch_path(spark, "graph")
    back = graph_roundtrip(g, f"{path}/pq", "parquet")
    assert back.vertices.exceptAll(g.vertices).count() == 0 and back.edges.exceptAll(g.edges).count() == 0
    csv = graph_roundtrip(g, f"{path}/csv", "csv")
    from quarry.operators.graph import cast_like
    assert cast_like(csv.edges, g.edges).exceptAll(g.edges).count() == 0
