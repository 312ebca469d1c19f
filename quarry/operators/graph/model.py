"""Property graphs as a pair of DataFrames, and the operations that build and change them.

``Graph.vertices`` has an ``id`` column plus free properties; ``Graph.edges`` has ``src`` and
``dst`` plus free properties (often a ``label``). Graphs are immutable: every operation returns
a new pair of lazy plans. Changes that a graph database expresses as ``MERGE``/``SET``/
``DETACH DELETE`` are joins here, so they scale with the tables, not with the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Graph:
    vertices: DataFrame
    edges: DataFrame

    def cache(self) -> "Graph":
        return Graph(self.vertices.cache(), self.edges.cache())


def build_graph(vertices: DataFrame, edges: DataFrame, id: str = "id", src: str = "src",
                dst: str = "dst") -> Graph:
    """A graph from a vertex table and an edge table: renames the key columns to
    ``id``/``src``/``dst`` and keeps one vertex row per id."""
    v = vertices.withColumnRenamed(id, "id") if id != "id" else vertices
    e = edges
    if src != "src":
        e = e.withColumnRenamed(src, "src")
    if dst != "dst":
        e = e.withColumnRenamed(dst, "dst")
    return Graph(v.dropDuplicates(["id"]), e)


def graph_from_edges(edges: DataFrame) -> Graph:
    """A graph whose vertices are the distinct non-null edge endpoints."""
    v = (edges.select(F.explode(F.array("src", "dst")).alias("id"))
         .where(F.col("id").isNotNull()).distinct())
    return Graph(v, edges)


def vertex_ids_with(base: DataFrame, edges: DataFrame) -> DataFrame:
    """Distinct ids of ``base`` (column ``id``) plus every non-null endpoint of ``edges``."""
    ends = edges.select(F.explode(F.array("src", "dst")).alias("id"))
    return base.select("id").unionByName(ends).where(F.col("id").isNotNull()).distinct()


def upsert_vertices(g: Graph, rows: DataFrame, on_match: str = "keep") -> Graph:
    """Add vertices by id. For an id already present, ``on_match="keep"`` leaves the existing
    row unchanged (create only); ``"update"`` replaces its properties with non-null new ones.
    Columns missing on either side are null."""
    v = g.vertices
    new = rows.dropDuplicates(["id"])
    if on_match == "keep":
        added = new.join(v.select("id"), "id", "left_anti")
        return Graph(v.unionByName(added, allowMissingColumns=True), g.edges)
    if on_match == "update":
        cols = [c for c in new.columns if c != "id"]
        merged = v.join(new.select("id", *[F.col(c).alias(f"__n_{c}") for c in cols]), "id",
                        "full_outer")
        out = [F.coalesce(F.col(f"__n_{c}"), F.col(c)).alias(c) if c in v.columns
               else F.col(f"__n_{c}").alias(c) for c in cols]
        keep = [F.col(c) for c in v.columns if c != "id" and c not in cols]
        return Graph(merged.select("id", *keep, *out), g.edges)
    raise ValueError("on_match must be 'keep' or 'update'")


def add_edges(g: Graph, rows: DataFrame, match_on: tuple[str, str] | None = None,
              merge: bool = False) -> Graph:
    """Add edges whose ends are looked up among existing vertices.

    ``rows`` holds ``src``/``dst`` values compared with vertex ``id`` (or with the vertex
    properties named by ``match_on``). Rows whose ends match no vertex add nothing; with
    ``merge`` an edge equal on (src, dst) and the other edge columns to an existing one is not
    added again.
    """
    v = g.vertices
    s_key, d_key = match_on or ("id", "id")
    s = v.select(F.col(s_key).alias("__s"), F.col("id").alias("__src"))
    d = v.select(F.col(d_key).alias("__d"), F.col("id").alias("__dst"))
    props = [c for c in rows.columns if c not in ("src", "dst")]
    resolved = (rows.join(s, rows["src"] == s["__s"]).join(d, rows["dst"] == d["__d"])
                .select(F.col("__src").alias("src"), F.col("__dst").alias("dst"), *props))
    if merge:
        keys = ["src", "dst", *props]
        resolved = resolved.dropDuplicates(keys).join(g.edges.select(*keys), keys, "left_anti")
    return Graph(v, g.edges.unionByName(resolved, allowMissingColumns=True))


def set_properties(g: Graph, element: str, updates: DataFrame,
                   key: Sequence[str] | None = None) -> Graph:
    """Set properties of vertices (``element="vertices"``, keyed by ``id``) or edges (keyed by
    ``key``) from a table of changes. A null in a change keeps the old value; rows not named by
    a change, and properties not in it, stay as they were. Changes naming no element are
    ignored."""
    base = g.vertices if element == "vertices" else g.edges
    keys = list(key or (["id"] if element == "vertices" else ["src", "dst"]))
    cols = [c for c in updates.columns if c not in keys]
    ch = updates.dropDuplicates(keys).select(*keys, *[F.col(c).alias(f"__n_{c}") for c in cols])
    joined = base.join(ch, keys, "left")
    out = [F.coalesce(F.col(f"__n_{c}"), F.col(c)).alias(c) if c in cols else F.col(c)
           for c in base.columns]
    new = joined.select(*out)
    return Graph(new, g.edges) if element == "vertices" else Graph(g.vertices, new)


def detach_delete(g: Graph, predicate: Column | None = None) -> Graph:
    """Remove the vertices matching ``predicate`` together with every edge touching them;
    no predicate removes the whole graph."""
    if predicate is None:
        return Graph(g.vertices.limit(0), g.edges.limit(0))
    gone = g.vertices.where(predicate).select("id")
    v = g.vertices.join(gone, "id", "left_anti")
    e = (g.edges.join(gone.withColumnRenamed("id", "src"), "src", "left_anti")
         .join(gone.withColumnRenamed("id", "dst"), "dst", "left_anti"))
    return Graph(v, e.select(*g.edges.columns))


def remove_edges(g: Graph, pairs: DataFrame, directed: bool = True) -> Graph:
    """Remove edges whose (src, dst) equals a pair (and also (dst, src) when undirected),
    keeping every vertex."""
    p = pairs.select("src", "dst").distinct()
    if not directed:
        p = p.unionByName(p.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()
    e = g.edges.join(p, ["src", "dst"], "left_anti").select(*g.edges.columns)
    return Graph(g.vertices, e)


def filter_graph(g: Graph, vertex_pred: Column | None = None,
                 edge_pred: Column | None = None) -> Graph:
    """Keep vertices and edges matching the predicates; edges whose ends were dropped go too."""
    v = g.vertices.where(vertex_pred) if vertex_pred is not None else g.vertices
    e = g.edges.where(edge_pred) if edge_pred is not None else g.edges
    if vertex_pred is not None:
        ids = v.select("id")
        e = (e.join(ids.withColumnRenamed("id", "src"), "src", "left_semi")
             .join(ids.withColumnRenamed("id", "dst"), "dst", "left_semi"))
    return Graph(v, e)


def to_undirected(g: Graph, count_name: str | None = None) -> Graph:
    """One edge per unordered pair: ends ordered so ``src <= dst`` (binary string order), then
    deduplicated. With ``count_name`` the number of original edges per pair is kept."""
    ordered = g.edges.select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst"))
    if count_name:
        e = ordered.groupBy("src", "dst").agg(F.count(F.lit(1)).alias(count_name))
    else:
        e = ordered.distinct()
    return Graph(g.vertices, e)


def to_directed(g: Graph) -> Graph:
    """Both directions of every undirected edge; a loop stays a single edge."""
    cols = [c for c in g.edges.columns if c not in ("src", "dst")]
    back = g.edges.where(F.col("src") != F.col("dst")).select(
        F.col("dst").alias("src"), F.col("src").alias("dst"), *cols)
    return Graph(g.vertices, g.edges.select("src", "dst", *cols).unionByName(back))


def collapse_edges(g: Graph, aggs: Mapping[str, Column]) -> Graph:
    """Parallel edges to one per (src, dst), with the given aggregates (e.g. min weight)."""
    e = g.edges.groupBy("src", "dst").agg(*[c.alias(n) for n, c in aggs.items()])
    return Graph(g.vertices, e)


def graph_size(g: Graph) -> DataFrame:
    """Vertex and edge counts in one row (both tables scanned in one job)."""
    v = g.vertices.select(F.lit(1).alias("__v"), F.lit(0).alias("__e"))
    e = g.edges.select(F.lit(0).alias("__v"), F.lit(1).alias("__e"))
    return v.unionByName(e).agg(
        F.coalesce(F.sum("__v"), F.lit(0)).cast("bigint").alias("vertices"),
        F.coalesce(F.sum("__e"), F.lit(0)).cast("bigint").alias("edges"))


def edge_label_counts(g: Graph, label: str = "label") -> DataFrame:
    """Relationship types and the number of edges of each."""
    return g.edges.groupBy(label).agg(F.count(F.lit(1)).alias("edges"))


def graph_roundtrip(g: Graph, path: str, fmt: str = "parquet") -> Graph:
    """Save both tables (Parquet, or CSV with a header) under ``path`` and read them back.
    CSV values come back as strings; cast them with :func:`cast_like`."""
    spark = g.vertices.sparkSession
    for name, df in (("vertices", g.vertices), ("edges", g.edges)):
        w = df.write.mode("overwrite")
        if fmt == "csv":
            (w.option("header", True).option("ignoreLeadingWhiteSpace", False)
             .option("ignoreTrailingWhiteSpace", False).csv(f"{path}/{name}"))
        else:
            w.parquet(f"{path}/{name}")
    if fmt == "csv":
        v = spark.read.option("header", True).csv(f"{path}/vertices")
        e = spark.read.option("header", True).csv(f"{path}/edges")
    else:
        v = spark.read.parquet(f"{path}/vertices")
        e = spark.read.parquet(f"{path}/edges")
    return Graph(v, e)


def cast_like(df: DataFrame, like: DataFrame) -> DataFrame:
    """Cast ``df``'s columns to the types of the same-named columns of ``like``."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in like.schema.fields])
