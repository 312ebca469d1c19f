"""Graph measures and iterative algorithms over ``Graph`` (vertices ``id``; edges ``src``/``dst``).

Every algorithm is a loop of joins and aggregates on DataFrames; no adjacency list is ever
collected. Loops checkpoint their state (see ``iterate``) and test convergence with one small
aggregate per round. Ids may be of any orderable type; "smallest id" means Spark's ordering,
which for strings is binary (UTF-8 byte) order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from quarry.operators.graph.iterate import NoConvergence, materialize, truncate
from quarry.operators.graph.model import Graph
from quarry.session import stage_table


def _ids(g: Graph) -> DataFrame:
    return g.vertices.select("id").distinct()


def _simple_pairs(g: Graph) -> DataFrame:
    """Distinct unordered adjacent pairs ``(u, v)`` with ``u < v``: loops and parallel or
    opposite edges add nothing."""
    return (g.edges.where(F.col("src") != F.col("dst"))
            .select(F.least("src", "dst").alias("u"), F.greatest("src", "dst").alias("v"))
            .distinct())


# -- degrees ----------------------------------------------------------------------------------

def degrees(g: Graph, include_zero: bool = True) -> DataFrame:
    """``in_degree``, ``out_degree`` and ``degree`` per vertex. Parallel edges all count and a
    loop adds 1 to each direction (2 to the total). Edges are first collapsed to (src, dst)
    counts so the fan-out to both ends happens once per distinct pair."""
    pair = g.edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n"))
    ends = pair.select(F.explode(F.array(
        F.struct(F.col("dst").alias("id"), F.col("n").alias("i"), F.lit(0).cast("bigint").alias("o")),
        F.struct(F.col("src").alias("id"), F.lit(0).cast("bigint").alias("i"), F.col("n").alias("o"))
    )).alias("e")).select("e.*")
    d = ends.groupBy("id").agg(F.sum("i").alias("in_degree"), F.sum("o").alias("out_degree"))
    if include_zero:
        d = _ids(g).join(d, "id", "left")
    return d.select("id", F.coalesce("in_degree", F.lit(0)).cast("bigint").alias("in_degree"),
                    F.coalesce("out_degree", F.lit(0)).cast("bigint").alias("out_degree")) \
        .withColumn("degree", F.col("in_degree") + F.col("out_degree"))


def weighted_degrees(g: Graph, weight: str = "weight", include_zero: bool = True) -> DataFrame:
    """Sums of incident edge weights: ``out_weight``, ``in_weight`` and ``weight`` (their sum,
    so a loop counts twice)."""
    pair = g.edges.groupBy("src", "dst").agg(F.sum(weight).alias("w"))
    ends = pair.select(F.explode(F.array(
        F.struct(F.col("dst").alias("id"), F.col("w").alias("i"), F.lit(0.0).alias("o")),
        F.struct(F.col("src").alias("id"), F.lit(0.0).alias("i"), F.col("w").alias("o"))
    )).alias("e")).select("e.*")
    d = ends.groupBy("id").agg(F.sum("o").alias("out_weight"), F.sum("i").alias("in_weight"))
    if include_zero:
        d = _ids(g).join(d, "id", "left")
    return d.select("id", F.coalesce("out_weight", F.lit(0.0)).cast("double").alias("out_weight"),
                    F.coalesce("in_weight", F.lit(0.0)).cast("double").alias("in_weight")) \
        .withColumn("weight", F.col("out_weight") + F.col("in_weight"))


def top_by_degree(g: Graph, k: int = 10, label: str | None = None,
                  label_col: str = "label") -> DataFrame:
    """The ``k`` vertices (optionally of one label) with the most incident edges, ties by id."""
    d = degrees(g, include_zero=False)
    if label is not None:
        d = d.join(g.vertices.where(F.col(label_col) == label).select("id"), "id", "left_semi")
    return d.orderBy(F.col("degree").desc(), F.col("id").asc()).limit(k)


def top_links(edges: DataFrame, k: int = 10) -> DataFrame:
    """For each ordered pair of vertex labels that an edge joins, the ``k`` vertices of the first
    with the most edges to vertices of the other: ``label, other_label, rank, id, links``.

    ``edges`` carry the labels of both ends as ``src_label`` and ``dst_label``; directions are
    ignored and ties go by id. Spark keeps only the first ``k`` of each pair and task before it
    brings them together, so no task ranks all vertices of a label.
    """
    ends = edges.select(F.explode(F.array(
        F.struct(F.col("src_label").alias("label"), F.col("dst_label").alias("other_label"), F.col("src").alias("id")),
        F.struct(F.col("dst_label").alias("label"), F.col("src_label").alias("other_label"), F.col("dst").alias("id")),
    )).alias("e")).select("e.*")
    links = ends.groupBy("label", "other_label", "id").agg(F.count(F.lit(1)).alias("links"))
    most = Window.partitionBy("label", "other_label").orderBy(F.col("links").desc(), "id")
    return (links.withColumn("rank", F.row_number().over(most)).where(F.col("rank") <= k)
            .select("label", "other_label", "rank", "id", "links"))


# -- searches in time -------------------------------------------------------------------------

def earliest_arrivals(hops: DataFrame, origin: DataFrame, max_rounds: int = 1000) -> DataFrame:
    """How soon each vertex can be reached over edges that run at set times: ``id, arrival``.

    ``hops`` has ``src, dst, departs, arrives``; an edge can be taken by whoever is at ``src`` by
    its departure. ``origin`` has the vertices and times to start from. Each round extends the
    arrivals that the last one improved by one edge, until none improves. Arrivals are written
    between rounds, so Spark knows their size and broadcasts them only while they are small.
    """
    hops = stage_table(hops.where(F.col("departs") >= origin.agg(F.min("arrival")).scalar()), "timed-edges")
    reached = stage_table(origin.withColumn("improved", F.lit(True)), "arrivals")
    for _ in range(max_rounds):
        found = (hops.join(reached.where("improved"), F.col("src") == F.col("id"))
                 .where(F.col("departs") >= F.col("arrival"))
                 .groupBy(F.col("dst").alias("id")).agg(F.min("arrives").alias("found")))
        better = F.coalesce(F.col("found") < F.col("arrival"), F.col("arrival").isNull())
        reached = stage_table(reached.drop("improved").join(found, "id", "full_outer").select(
            "id", F.least("arrival", "found").alias("arrival"), better.alias("improved")), "arrivals")
        if reached.where("improved").isEmpty():
            return reached.drop("improved")
    raise NoConvergence(f"arrivals still improve after {max_rounds} rounds")


# -- triangles and clustering -----------------------------------------------------------------

def triangle_counts(g: Graph) -> DataFrame:
    """Triangles through each vertex of the simple undirected graph (0 included).

    Edges are oriented from the lower to the higher (degree, id) end, which bounds every
    vertex's out-degree by O(sqrt(edges)); wedges are joined from those out-lists and closed by
    a join against the edge set, so each triangle is found exactly once.
    """
    adj = _simple_pairs(g)
    deg = (adj.select(F.explode(F.array("u", "v")).alias("id")).groupBy("id")
           .agg(F.count(F.lit(1)).alias("d")))
    du = deg.select(F.col("id").alias("u"), F.col("d").alias("du"))
    dv = deg.select(F.col("id").alias("v"), F.col("d").alias("dv"))
    ranked = adj.join(du, "u").join(dv, "v")
    u_first = (F.col("du") < F.col("dv")) | ((F.col("du") == F.col("dv")) & (F.col("u") < F.col("v")))
    oriented = ranked.select(F.when(u_first, F.col("u")).otherwise(F.col("v")).alias("a"),
                             F.when(u_first, F.col("v")).otherwise(F.col("u")).alias("b"))
    o1 = oriented.select(F.col("a"), F.col("b").alias("b1"))
    o2 = oriented.select(F.col("a"), F.col("b").alias("b2"))
    wedges = o1.join(o2, "a").where(F.col("b1") < F.col("b2"))
    closing = adj.select(F.col("u").alias("x"), F.col("v").alias("y"))
    tri = wedges.join(closing, (F.least("b1", "b2") == F.col("x")) &
                      (F.greatest("b1", "b2") == F.col("y"))).select("a", "b1", "b2")
    per = (tri.select(F.explode(F.array("a", "b1", "b2")).alias("id")).groupBy("id")
           .agg(F.count(F.lit(1)).alias("triangles")))
    return (_ids(g).join(per, "id", "left")
            .select("id", F.coalesce("triangles", F.lit(0)).cast("bigint").alias("triangles")))


def clustering_coefficients(g: Graph) -> DataFrame:
    """Local clustering ``2T / (d (d - 1))`` in the simple undirected graph, 0 when d < 2."""
    adj = _simple_pairs(g)
    d = (adj.select(F.explode(F.array("u", "v")).alias("id")).groupBy("id")
         .agg(F.count(F.lit(1)).alias("neighbors")))
    t = triangle_counts(g)
    out = (t.join(d, "id", "left")
           .select("id", F.coalesce("neighbors", F.lit(0)).cast("bigint").alias("neighbors"),
                   "triangles"))
    return out.withColumn("coefficient", F.when(
        F.col("neighbors") >= 2,
        2.0 * F.col("triangles") / (F.col("neighbors") * (F.col("neighbors") - 1))
    ).otherwise(F.lit(0.0)))


# -- connectivity -----------------------------------------------------------------------------

def join_minima(edges: DataFrame, minima: DataFrame) -> DataFrame:
    """``edges`` with the row of ``minima`` for their vertex ``a``.

    Spark splits a hot key only between inputs that it shuffles for the join, and minima
    aggregated by ``a`` already lie by that key. With the key's hash as a second key they are
    shuffled once more, one row per vertex, and a hub's edges spread over many tasks.
    """
    by_hash = F.hash("a")
    return (edges.withColumn("a_hash", by_hash).join(minima.withColumn("a_hash", by_hash), ["a", "a_hash"])
            .drop("a_hash"))


def contract(edges: DataFrame, max_iter: int) -> list[DataFrame]:
    """Shrink a graph of 64-bit ids to nothing; each round's table tells for every vertex ``a`` that
    still has edges the vertex ``m`` it became part of.

    In a round every vertex joins the smallest of itself and its neighbours, and edges within one
    of the new vertices go. New ids are hashes of the old ones, which for single 64-bit numbers are
    one-to-one: each round sees another random order, so a share of the vertices goes in each, and
    all rounds together cost little more than the first.
    """
    rounds = []
    while not edges.isEmpty():
        if len(rounds) == max_iter:
            raise NoConvergence(f"connected components did not converge in {max_iter} rounds")
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        joined = stage_table(both.groupBy("a").agg(F.min("b").alias("m"))
                             .select("a", F.xxhash64(F.least("a", "m")).alias("m")), "contracted")
        rounds.append(joined)
        half = join_minima(edges, joined).select(F.col("b").alias("a"), F.col("m").alias("b"))
        whole = join_minima(half, joined).where(F.col("b") != F.col("m"))
        edges = stage_table(whole.select(F.least("b", "m").alias("a"), F.greatest("b", "m").alias("b"))
                            .distinct(), "contracted-edges")
    return rounds


def number_ids(ids: DataFrame) -> tuple[DataFrame, int]:
    """Distinct ids with a 64-bit hash ``a`` of their ``id`` that no two share, and its seed."""
    for seed in range(100):
        numbered = stage_table(ids.withColumn("a", F.xxhash64("id", F.lit(seed))), "numbered-ids")
        if numbered.groupBy("a").count().where("count > 1").isEmpty():
            return numbered, seed
    raise ValueError("ids are not distinct")


def connected_components(g: Graph, max_iter: int = 200) -> DataFrame:
    """Component per vertex, ignoring direction; the component is named by its smallest id.

    The graph is contracted round by round on short numbers instead of ids (see ``contract``);
    going back through the rounds gives every vertex the one that its component ended as.
    Neighbour minima are partial aggregates and their joins can be split, so no task gathers a
    high-degree vertex's neighbours.
    """
    edges = stage_table(g.edges.where(F.col("src") != F.col("dst")).select("src", "dst"), "edges")
    ends = edges.select(F.explode(F.array("src", "dst")).alias("id"), F.lit(False).alias("listed"))
    ids, seed = number_ids(g.vertices.select("id", F.lit(True).alias("listed")).unionByName(ends)
                           .groupBy("id").agg(F.max("listed").alias("listed")))
    kind = ids.schema["id"].dataType
    src, dst = (F.xxhash64(F.col(end).cast(kind), F.lit(seed)) for end in ("src", "dst"))
    rounds = contract(edges.select(src.alias("a"), dst.alias("b")), max_iter)
    if not rounds:
        return ids.where("listed").select("id", F.col("id").alias("component"))
    root = rounds.pop()
    while rounds:
        last = root.select(F.col("a").alias("m"), F.col("m").alias("root"))
        root = rounds.pop().join(last, "m", "left").select("a", F.coalesce("root", "m").alias("m"))
    # Vertices without edges are components of their own.
    linked = stage_table(ids.join(root, "a", "left").select("id", "listed", F.col("m").alias("a")), "members")
    members = linked.where(F.col("a").isNotNull())
    named = join_minima(members, members.groupBy("a").agg(F.min("id").alias("component")))
    alone = linked.where(F.col("a").isNull()).withColumn("component", F.col("id"))
    return named.unionByName(alone).where("listed").select("id", "component")


def strongly_connected_components(g: Graph, max_iter: int = 1000) -> DataFrame:
    """Strongly connected component per vertex, named by its smallest id.

    Repeats on the not yet assigned vertices: (1) trim vertices with no incoming or no outgoing
    edge (each is its own component); (2) colour every vertex with the smallest id that reaches
    it (forward min-label propagation); (3) the vertices of colour c that reach c, found by a
    backward search inside the colour class, form c's component, and c is its smallest id.
    """
    edges_all = materialize(g.edges.where(F.col("src") != F.col("dst"))
                            .select("src", "dst").distinct())
    remaining = materialize(_ids(g))
    done: list[DataFrame] = []
    rounds = 0

    def restrict(e: DataFrame, ids: DataFrame) -> DataFrame:
        return (e.join(ids.withColumnRenamed("id", "src"), "src", "left_semi")
                .join(ids.withColumnRenamed("id", "dst"), "dst", "left_semi"))

    while not remaining.isEmpty():
        e = materialize(restrict(edges_all, remaining))
        while True:  # trim
            rounds += 1
            keep = (remaining.join(e.select(F.col("dst").alias("id")).distinct(), "id", "left_semi")
                    .join(e.select(F.col("src").alias("id")).distinct(), "id", "left_semi"))
            keep = materialize(keep)
            trimmed = remaining.join(keep, "id", "left_anti")
            if trimmed.isEmpty():
                break
            done.append(materialize(trimmed.select("id", F.col("id").alias("component"))))
            remaining = keep
            e = materialize(restrict(e, remaining))
        if remaining.isEmpty():
            break
        color = remaining.select("id", F.col("id").alias("color"))
        for i in range(1, max_iter + 1):  # forward colouring
            rounds += 1
            msg = (e.join(color.withColumnRenamed("id", "src"), "src")
                   .groupBy(F.col("dst").alias("id")).agg(F.min("color").alias("m")))
            nxt = (color.join(msg, "id", "left")
                   .select("id", F.least("color", F.coalesce("m", "color")).alias("color"),
                           (F.col("m") < F.col("color")).alias("moved")))
            nxt = truncate(nxt, i, every=1)
            moved = nxt.where(F.col("moved")).limit(1).count()
            color = nxt.select("id", "color")
            if moved == 0:
                break
        else:
            raise NoConvergence("colouring did not converge")
        color = materialize(color)
        marked = color.where(F.col("id") == F.col("color"))
        frontier = marked
        for i in range(1, max_iter + 1):  # backward search inside each colour class
            rounds += 1
            pred = (e.join(frontier.select(F.col("id").alias("dst"), F.col("color").alias("fc")), "dst")
                    .select(F.col("src").alias("id"), "fc"))
            cand = (pred.join(color, "id").where(F.col("color") == F.col("fc"))
                    .select("id", "color").distinct().join(marked, "id", "left_anti"))
            cand = truncate(cand, i, every=1)
            if cand.isEmpty():
                break
            marked = truncate(marked.unionByName(cand), i, every=1)
            frontier = cand
        marked = materialize(marked)
        done.append(marked.select("id", F.col("color").alias("component")))
        remaining = materialize(remaining.join(marked, "id", "left_anti"))
        if rounds > max_iter * 10:
            raise NoConvergence("strongly connected components did not finish")
    out = done[0]
    for part in done[1:]:
        out = out.unionByName(part)
    return out


# -- ranking ----------------------------------------------------------------------------------

def pagerank(g: Graph, reset: float = 0.15, tol: float | None = 0.01, max_iter: int = 100,
             rounds: int | None = None, source=None) -> tuple[DataFrame, DataFrame]:
    """PageRank of a multigraph (parallel edges counted) and the edge weights ``1 / out(src)``.

    Each round sets ``r(v) = reset + (1 - reset) * sum over edges u->v of r(u) / out(u)`` from
    the previous ranks, starting at 1.0; rank of vertices without out-edges is not passed on.
    With ``rounds`` exactly that many rounds run; otherwise it runs until no rank moves by more
    than ``tol``. Ranks are finally scaled to sum to the number of vertices. With ``source``
    the walk restarts only at that vertex (personalised PageRank: ``reset`` goes to the source,
    ranks start at 1 on the source and 0 elsewhere, and final ranks sum to 1).
    Returns ``(ranks(id, rank), weights(src, dst, weight))``, with one weight per edge.
    """
    ids = materialize(_ids(g))
    pair = g.edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n"))
    out = pair.groupBy("src").agg(F.sum("n").alias("out"))
    trans = materialize(pair.join(out, "src").select("src", "dst", (F.col("n") / F.col("out")).alias("p")))
    weights = g.edges.join(out, "src").select("src", "dst", (F.lit(1.0) / F.col("out")).alias("weight"))
    if source is None:
        teleport = F.lit(reset)
        ranks = ids.select("id", F.lit(1.0).alias("rank"))
    else:
        teleport = F.when(F.col("id") == F.lit(source), F.lit(reset)).otherwise(F.lit(0.0))
        ranks = ids.select("id", F.when(F.col("id") == F.lit(source), 1.0).otherwise(0.0).alias("rank"))
    def advance(current: DataFrame, with_delta: bool = False) -> DataFrame:
        contrib = (trans.join(current.withColumnRenamed("id", "src"), "src")
                   .groupBy(F.col("dst").alias("id")).agg(F.sum(F.col("p") * F.col("rank")).alias("s")))
        new_rank = teleport + (1.0 - reset) * F.coalesce("s", F.lit(0.0))
        if with_delta:
            return current.join(contrib, "id", "left").select(
                "id", new_rank.alias("rank"), F.abs(new_rank - F.col("rank")).alias("delta"))
        # The new ranks depend on the old ones only through the contributions, so a round
        # reads the previous ranks once and a chain of lazy rounds grows linearly.
        return ids.join(contrib, "id", "left").select("id", new_rank.alias("rank"))

    if rounds is not None:
        for i in range(1, rounds + 1):
            ranks = truncate(advance(ranks), i, every=5)
    else:
        # Rounds run in blocks: lazy rounds, then one round that also measures how far every
        # rank moved. Stopping at the first checked round within ``tol`` may run a few rounds
        # past the first such round, which only brings the ranks closer to the fixed point.
        block, done, converged = 5, 0, False
        while done < max_iter:
            for _ in range(min(block - 1, max_iter - done - 1)):
                ranks = advance(ranks)
                done += 1
            ranks = materialize(ranks)
            checked = materialize(advance(ranks, with_delta=True))
            done += 1
            ranks = checked.select("id", "rank")
            delta = checked.agg(F.max("delta")).first()[0]
            if delta is None or delta <= tol:
                converged = True
                break
        if not converged:
            raise NoConvergence(f"pagerank did not converge in {max_iter} rounds")
    ranks = materialize(ranks)
    total = ranks.agg(F.sum("rank").alias("t"), F.count(F.lit(1)).alias("n")).first()
    target_sum = total["n"] if source is None else 1.0
    scale = (target_sum / total["t"]) if total["t"] else 1.0
    return ranks.select("id", (F.col("rank") * F.lit(scale)).alias("rank")), weights


# -- searches ---------------------------------------------------------------------------------

def _distinct_edges(g: Graph, drop_loops: bool = True) -> DataFrame:
    e = g.edges.select("src", "dst")
    if drop_loops:
        e = e.where(F.col("src") != F.col("dst"))
    return e.distinct()


def bfs_paths(g: Graph, from_pred, to_pred, max_len: int = 10) -> DataFrame:
    """Every fewest-hop directed path (loops ignored, vertices not revisited) from a vertex
    matching ``from_pred`` to a vertex matching ``to_pred``, as ``(path array, hops)``; nothing
    when none is reachable within ``max_len``. Vertices matching both give one-vertex paths.

    A breadth-first search from all sources finds the first level D holding a target; the
    layers of vertices on some such path are found backwards from the targets, and paths are
    extended forward only through those layers, so no dead-end path is ever built.
    """
    spark = g.edges.sparkSession
    ends = materialize(g.vertices.select("id", from_pred.alias("__from"), to_pred.alias("__to"))
                       .where(F.col("__from") | F.col("__to"))
                       .groupBy("id").agg(F.max("__from").alias("__from"), F.max("__to").alias("__to")))
    sources = ends.where(F.col("__from")).select("id")
    targets = ends.where(F.col("__to")).select("id")
    both = sources.join(targets, "id", "left_semi")
    if not both.isEmpty():
        return both.select(F.array("id").alias("path"), F.lit(0).alias("hops"))
    e = materialize(_distinct_edges(g))
    layers = [sources]
    visited = sources
    found = None
    for h in range(1, max_len + 1):
        nxt = (layers[-1].join(e.withColumnRenamed("src", "id"), "id")
               .select(F.col("dst").alias("id")).distinct().join(visited, "id", "left_anti"))
        nxt = materialize(nxt)
        if nxt.isEmpty():
            break
        layers.append(nxt)
        visited = materialize(visited.unionByName(nxt))
        if not nxt.join(targets, "id", "left_semi").isEmpty():
            found = h
            break
    if found is None:
        return spark.createDataFrame([], StructType([StructField("path", ArrayType(g.vertices.schema["id"].dataType)),
                                                     StructField("hops", IntegerType())]))
    on_path = [None] * (found + 1)
    on_path[found] = layers[found].join(targets, "id", "left_semi")
    for i in range(found - 1, -1, -1):
        step = e.join(on_path[i + 1].withColumnRenamed("id", "dst"), "dst", "left_semi")
        on_path[i] = materialize(layers[i].join(step.withColumnRenamed("src", "id"), "id", "left_semi"))
    paths = on_path[0].select(F.array("id").alias("path"), F.col("id").alias("last"))
    for i in range(1, found + 1):
        step = e.join(on_path[i].withColumnRenamed("id", "dst"), "dst", "left_semi")
        paths = (paths.join(step, paths["last"] == step["src"])
                 .select(F.concat("path", F.array("dst")).alias("path"), F.col("dst").alias("last")))
        paths = truncate(paths, i, every=3)
    return paths.select("path", F.lit(found).alias("hops"))


def shortest_paths_between(g: Graph, source, target, max_len: int = 10) -> DataFrame:
    """Every fewest-hop directed path from ``source`` to ``target`` (loops ignored), as
    ``(path array, hops)``; nothing when unreachable within ``max_len``; ``[source]`` with 0
    hops when the two are the same."""
    spark = g.edges.sparkSession
    if source == target:
        return spark.createDataFrame([([source], 0)], "path array<string>, hops int")
    return bfs_paths(g, F.col("id") == F.lit(source), F.col("id") == F.lit(target), max_len)


def landmark_distances(g: Graph, landmarks: Sequence, max_iter: int = 10_000) -> DataFrame:
    """Hops from every vertex to each landmark along edge direction, ``(id, landmark, hops)``.
    A multi-source breadth-first search over reversed edges; unreachable pairs are omitted and
    a landmark that is not a vertex yields nothing."""
    e = materialize(_distinct_edges(g))
    start = (_ids(g).where(F.col("id").isin(list(landmarks)))
             .select("id", F.col("id").alias("landmark"), F.lit(0).alias("hops")))
    visited = materialize(start)
    frontier = visited
    for h in range(1, max_iter + 1):
        nxt = (frontier.join(e.withColumnRenamed("dst", "id"), "id")
               .select(F.col("src").alias("id"), "landmark").distinct()
               .join(visited.select("id", "landmark"), ["id", "landmark"], "left_anti")
               .withColumn("hops", F.lit(h)))
        nxt = materialize(nxt)
        if nxt.isEmpty():
            return visited
        visited = truncate(visited.unionByName(nxt), h, every=2)
        frontier = nxt
    raise NoConvergence("landmark search did not finish")


def all_pairs_paths(g: Graph, max_hops: int = 3, sources: Sequence | None = None) -> DataFrame:
    """For every ordered pair (src, dst), src != dst, with dst reachable in at most ``max_hops``
    edges: the fewest hops and, among shortest paths, the smallest path in element-by-element
    order. The smallest path to dst is the smallest path to some predecessor plus dst, so each
    level keeps one path per (src, vertex) with ``min``. ``sources`` limits the starting
    vertices."""
    e = materialize(_distinct_edges(g))
    first = e.where(F.col("src").isin(list(sources))) if sources is not None else e
    level = (first.groupBy("src", "dst").agg(F.lit(1).alias("hops"))
             .select("src", "dst", "hops", F.array("src", "dst").alias("path")))
    level = materialize(level)
    found = level
    for h in range(2, max_hops + 1):
        ext = (level.select("src", F.col("dst").alias("mid"), "path")
               .join(e.withColumnRenamed("src", "mid"), "mid")
               .where(F.col("dst") != F.col("src"))
               .join(found.select("src", "dst"), ["src", "dst"], "left_anti")
               .groupBy("src", "dst").agg(F.min(F.concat("path", F.array("dst"))).alias("path"))
               .select("src", "dst", F.lit(h).alias("hops"), "path"))
        level = materialize(ext)
        if level.isEmpty():
            break
        found = materialize(found.unionByName(level))
    return found


def label_propagation(g: Graph, max_iter: int = 5, weight: str | None = None) -> DataFrame:
    """Synchronous label propagation: each round, every vertex takes the label carried by the
    largest total link weight among its neighbours (ties: smallest label); vertices without
    links keep theirs. Edges link both ends in both directions; loops are ignored."""
    w = F.col(weight) if weight else F.lit(1)
    e = g.edges.where(F.col("src") != F.col("dst")).select("src", "dst", w.alias("w"))
    links = (e.unionByName(e.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "w"))
             .groupBy("src", "dst").agg(F.sum("w").alias("w")))
    links = materialize(links)
    ids = materialize(_ids(g))
    labels = ids.select("id", F.col("id").alias("label"))
    for i in range(1, max_iter + 1):
        votes = (links.join(labels.withColumnRenamed("id", "dst"), "dst")
                 .groupBy(F.col("src").alias("id"), "label").agg(F.sum("w").alias("w")))
        best = votes.groupBy("id").agg(
            F.min_by("label", F.struct((-F.col("w")).alias("nw"), F.col("label"))).alias("best"))
        # Every linked vertex receives votes; a vertex without links never changes, so its
        # label is still its own id. Each round therefore reads the previous labels only once.
        labels = (ids.join(best, "id", "left")
                  .select("id", F.coalesce("best", "id").alias("label")))
        # A fixed number of rounds needs no per-round action; the plan is cut every few rounds.
        labels = truncate(labels, i, every=5)
    return labels
