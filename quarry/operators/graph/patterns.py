"""Pattern queries on ``Graph``: triplets, neighbourhoods, fixed-length motifs and the common
two-edge shapes (reciprocal pairs, mutual friends, shared targets).

Patterns are Python values, not query text: a motif is a list of ``(src_name, edge_name,
dst_name)`` steps and becomes a chain of aliased equi-joins. Every step must share a name
with an earlier one, so a motif never turns into a Cartesian product.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.graph.model import Graph


def _vstruct(g: Graph, name: str) -> DataFrame:
    return g.vertices.select(F.struct(*[F.col(f"`{c}`") for c in g.vertices.columns]).alias(name))


def _estruct(g: Graph, name: str) -> DataFrame:
    return g.edges.select(F.struct(*[F.col(f"`{c}`") for c in g.edges.columns]).alias(name))


def triplets(g: Graph, src_pred: Column | None = None, dst_pred: Column | None = None) -> DataFrame:
    """Source vertex, edge and target vertex of every edge, as struct columns ``src``,
    ``edge`` and ``dst``. Predicates refer to ``src.<prop>`` / ``dst.<prop>``."""
    return find_pattern(g, [("src", "edge", "dst")],
                        where=_and(src_pred, dst_pred))


def _and(*preds: Column | None) -> Column | None:
    out = None
    for p in preds:
        if p is not None:
            out = p if out is None else (out & p)
    return out


def find_pattern(g: Graph, steps: Sequence[tuple[str, str, str]],
                 where: Column | None = None) -> DataFrame:
    """Match a fixed-length motif. Each step ``(a, e, b)`` is an edge named ``e`` from the vertex
    named ``a`` to the vertex named ``b``; a repeated vertex name forces the same vertex. The
    result has one struct column per name. Anonymous names (starting with ``_``) are dropped
    from the output. ``where`` filters on the struct fields."""
    df = None
    bound: set[str] = set()
    for a, e, b in steps:
        ed = _estruct(g, e)
        if df is None:
            df = ed
        else:
            conds = []
            if a in bound:
                conds.append(F.col(f"{a}.id") == F.col(f"{e}.src"))
            if b in bound:
                conds.append(F.col(f"{b}.id") == F.col(f"{e}.dst"))
            if not conds:
                raise ValueError(f"step {(a, e, b)} shares no vertex with earlier steps")
            cond = conds[0]
            for c in conds[1:]:
                cond = cond & c
            df = df.join(ed, cond)
        for name, end in ((a, "src"), (b, "dst")):
            if name not in bound:
                v = _vstruct(g, name)
                df = df.join(v, F.col(f"{name}.id") == F.col(f"{e}.{end}"))
                bound.add(name)
        bound.add(e)
    if where is not None:
        df = df.where(where)
    keep = [c for c in df.columns if not c.startswith("_")]
    return df.select(*keep)


def neighbors(g: Graph, start: Sequence, direction: str = "out",
              edge_pred: Column | None = None) -> DataFrame:
    """One hop from the ``start`` vertex ids: ``(start, id, <edge columns>)`` joined to the
    neighbour's vertex row. ``direction`` is ``out``, ``in`` or ``both``."""
    e = g.edges.where(edge_pred) if edge_pred is not None else g.edges
    starts = list(start)
    parts = []
    if direction in ("out", "both"):
        parts.append(e.where(F.col("src").isin(starts))
                     .withColumn("__start", F.col("src")).withColumn("__other", F.col("dst")))
    if direction in ("in", "both"):
        parts.append(e.where(F.col("dst").isin(starts))
                     .withColumn("__start", F.col("dst")).withColumn("__other", F.col("src")))
    hop = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    return (hop.join(g.vertices, hop["__other"] == g.vertices["id"])
            .withColumnRenamed("__start", "start").drop("__other"))


def reciprocal_pairs(edges: DataFrame) -> DataFrame:
    """Ordered pairs (a, b), a != b, with edges both ways, and the edge count each way."""
    c = (edges.where(F.col("src") != F.col("dst")).groupBy("src", "dst")
         .agg(F.count(F.lit(1)).alias("n")))
    fwd = c.select(F.col("src").alias("a"), F.col("dst").alias("b"), F.col("n").alias("trips_ab"))
    back = c.select(F.col("dst").alias("a"), F.col("src").alias("b"), F.col("n").alias("trips_ba"))
    return fwd.join(back, ["a", "b"])


def mutual_friends(edges: DataFrame, edge_pred: Column | None = None) -> DataFrame:
    """Ordered triples (a, b, c), pairwise different, with a and b linked both ways and b and c
    linked both ways. The result is inherently quadratic in a hub's two-way links."""
    e = edges.where(edge_pred) if edge_pred is not None else edges
    both = reciprocal_pairs(e).select("a", "b")
    left = both.select("a", "b")
    right = both.select(F.col("a").alias("b"), F.col("b").alias("c"))
    return left.join(right, "b").where(F.col("a") != F.col("c")).select("a", "b", "c")


def shared_target(edges: DataFrame, start: DataFrame, edge_id: Sequence[str]) -> DataFrame:
    """``a -> m <- b`` for the ``a`` in ``start`` (column ``src``): every other edge into a
    target of a start edge. The two edges must differ (compared on ``edge_id`` columns), so
    the start edge itself is left out but a second edge of the same source still matches.
    Returns the start edge's columns prefixed ``a_`` and the other edge's columns."""
    first = edges.join(start.select("src").distinct(), "src", "left_semi")
    targets = first.select("dst").distinct()
    others = edges.join(targets, "dst", "left_semi")
    a = first.select(*[F.col(c).alias(f"a_{c}") for c in first.columns])
    joined = a.join(others, a["a_dst"] == others["dst"])
    differ = None
    for k in edge_id:
        d = ~F.col(f"a_{k}").eqNullSafe(F.col(k))
        differ = d if differ is None else (differ | d)
    return joined.where(differ)
