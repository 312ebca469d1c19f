"""Near-duplicate documents by a chosen-path similarity join.

Documents are linked when the Jaccard likeness of their distinct five-word shingles reaches a
limit (0.85 unless the caller sets another), and grouped by following links. Candidates come from
independent trees (Christiani, Pagh and Sivertsen, 2018): a tree sends each document down branches named by selected minwise tokens,
which like documents share; nodes that stay large branch again, small ones are compared
exhaustively. Every link is then confirmed on the full shingle sets.

What keeps the work in proportion to the input:

- Documents with equal shingle sets are one before any comparison.
- A node that branching cannot split holds documents that are alike. Its members are first compared
  in blocks that share a few members, which connects most of them. Only those still apart from the
  node's largest group are then compared with all its members, so no pair is lost, and the work
  grows with the node and not with its square.
- Tasks return the members of clusters, not pairs: a cluster of n documents is n rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.batches import map_batches
from quarry.llm.chunks import text_slices
from quarry.llm.columns import read_documents
from quarry.llm.shingles import mix, shingle_sets
from quarry.operators.graph.algorithms import connected_components
from quarry.operators.graph.model import Graph
from quarry.session import stage_table

#: Percent of the union that two sets share at least, if the caller does not say.
LIKENESS = 85
#: Share of the links just at the limit that the trees may miss, and as many the sketches.
MISSED = 1e-6
COORDINATES = 128
#: Documents of a node that are compared exhaustively, and how often larger nodes branch.
NODE = 1024
DEPTH = 3
#: Members of a large node that are in all of its blocks, about.
SHARED = 16

_FACTORS = np.random.default_rng(85).integers(1, 1 << 64, COORDINATES, np.uint64) | np.uint64(1)


def trees_for(likeness: int) -> int:
    """How many trees find all but ``MISSED`` of the pairs with a likeness of ``likeness`` percent.

    Such a pair shares its first branch with that probability, and at each further level at least
    one of two.
    """
    alike = likeness / 100
    found = alike * (1 - (1 - alike) ** 2) ** DEPTH
    for trees in range(1, COORDINATES // (1 + 2 * DEPTH) + 1):
        if (1 - found) ** trees <= MISSED:
            return trees
    raise ValueError(f"{COORDINATES} minwise tokens are too few for a likeness of {likeness}%")


def least_agreement(likeness: int) -> int:
    """Coordinates in which the sketches of all but ``MISSED`` of the links agree at least."""
    alike, below = likeness / 100, 0.0
    for agree in range(COORDINATES):
        below += comb(COORDINATES, agree) * alike ** agree * (1 - alike) ** (COORDINATES - agree)
        if below > MISSED:
            return agree
    return COORDINATES


def minwise(hashes: np.ndarray) -> np.ndarray:
    """The smallest value of a set under each of ``COORDINATES`` hash functions."""
    least = np.full(COORDINATES, np.iinfo(np.uint64).max, np.uint64)
    for a in range(0, len(hashes), 4096):
        x = hashes[a:a + 4096] * _FACTORS[:, None]
        np.minimum(least, (x ^ (x >> np.uint64(29))).min(1), out=least)
    return mix(least)


def sketch_documents(docs: DataFrame, trees: int) -> DataFrame:
    """``doc_id, n_shingles, set_a, set_b, nodes, sketch`` of every document.

    ``set_a`` and ``set_b`` together identify the shingle set, ``nodes`` are the document's first
    branches, one per tree, and ``sketch`` holds 8 bits of each minwise token.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        salts = np.arange(trees, dtype=np.uint64)
        for batch in batches:
            for part in text_slices(batch):
                rows = []
                for s in shingle_sets(part.column("text")):
                    if not len(s):
                        rows.append((0, None, None, None, None))
                        continue
                    least = minwise(s)
                    keys = (mix(s + np.uint64(1)).sum(), mix(s ^ np.uint64(0x5555)).sum())
                    rows.append((len(s), *(int(k.view(np.int64)) for k in keys),
                                 mix(least[:trees] + salts).view(np.int64).tolist(),
                                 (least & np.uint64(255)).astype(np.uint8).tobytes()))
                columns = zip(*rows, strict=True)
                kinds = pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.binary()
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), *map(pa.array, columns, kinds)],
                    ["doc_id", "n_shingles", "set_a", "set_b", "nodes", "sketch"])

    return map_batches(docs.select("doc_id", "text"), run,
                       "doc_id long, n_shingles long, set_a long, set_b long, "
                       "nodes array<long>, sketch binary")


def _sized(rows: DataFrame) -> DataFrame:
    """Add ``members``: how many documents a node has if they are more than ``NODE``, else null.
    There are few such nodes, so only they are joined back."""
    large = stage_table(rows.groupBy("node").agg(F.count(F.lit(1)).alias("members"))
                        .where(F.col("members") > NODE), "large-nodes")
    return rows.join(large, "node", "left")


def _branch(rows: DataFrame, level: int, trees: int) -> DataFrame:
    """Send the members of a node down two branches each, by tokens that no other level or tree
    uses: a pair that one tree parts is then no likelier to be parted by the next."""
    first = trees + 2 * (DEPTH * F.col("tree") + level) + 1
    return rows.select("id", "sketch", "tree", F.explode(F.array(*[
        F.xxhash64("node", t, F.substring("sketch", t, F.lit(1))) for t in (first, first + 1)]))
        .alias("node"))


def tree_nodes(sets: DataFrame, trees: int) -> tuple[DataFrame, DataFrame]:
    """Nodes with few documents as ``group, id, sketch``, and those that stay large as ``node, tree,
    id, sketch, members``."""
    rows = _sized(sets.select("id", "sketch", F.posexplode("nodes").alias("tree", "node")))
    small = rows.where("members is null")
    for level in range(DEPTH):
        large = rows.where("members is not null")
        if large.isEmpty():
            break
        rows = _sized(stage_table(_branch(large, level, trees), "tree-nodes"))
        small = small.unionByName(rows.where("members is null"))
    return (small.select(F.col("node").alias("group"), "id", "sketch"),
            stage_table(rows.where("members is not null").select("node", "tree", "id", "sketch", "members"),
                        "unsplit-nodes"))


def _blocks_of(members: Column) -> Column:
    return F.ceil(members / NODE).cast("int")


def overlapping_blocks(large: DataFrame) -> DataFrame:
    """``group, id, sketch``: the members of large nodes in blocks. A document is in one block of the
    first node that it has; those that a node shares among its blocks connect them, and connect
    what other trees have put elsewhere."""
    blocks = _blocks_of(F.col("members"))
    first = F.min(F.struct("tree", "node")).over(Window.partitionBy("id"))
    shared = F.pmod(F.xxhash64("id", F.lit("shared")), F.floor(F.col("members") / SHARED) + 1) == 0
    own = F.when(first == F.struct("tree", "node"), F.pmod(F.xxhash64("id", "node"), blocks))
    return (large.withColumn("own", own).select("node", "id", "sketch", F.explode(
        F.when(shared, F.sequence(F.lit(0), blocks - 1)).otherwise(F.array("own"))).alias("block"))
        .where("block is not null").select(F.xxhash64("node", "block").alias("group"), "id", "sketch"))


def unconnected_blocks(large: DataFrame, components: DataFrame) -> DataFrame:
    """``group, id, sketch, component, apart``: for each large node, the members outside its largest
    component (``apart``) beside all its members, both in blocks, every pair of which is a group."""
    rows = (large.join(components, "id", "left")
            .select("node", "id", "sketch", F.coalesce("component", "id").alias("component")))
    sizes = rows.groupBy("node", "component").agg(F.count(F.lit(1)).alias("n"))
    nodes = stage_table(sizes.groupBy("node").agg(
        F.max(F.struct("n", "component")).alias("largest"), F.sum("n").alias("members"))
        .select("node", F.col("largest.component").alias("main"), "members",
                (F.col("members") - F.col("largest.n")).alias("rest")).where("rest > 0"), "unconnected-nodes")
    rows = rows.join(nodes, "node").withColumn("place", F.xxhash64("id", "node"))
    blocks, rest_blocks = _blocks_of(F.col("members")), _blocks_of(F.col("rest"))

    def paired(rows: DataFrame, others: Column, group: Column, apart: bool) -> DataFrame:
        return (rows.select("*", F.explode(F.sequence(F.lit(0), others - 1)).alias("other"))
                .select(group.alias("group"), "id", "sketch", "component", F.lit(apart).alias("apart")))

    every = paired(rows, rest_blocks, F.xxhash64("node", F.pmod("place", blocks), "other"), False)
    rest = paired(rows.where("component <> main"), blocks,
                  F.xxhash64("node", "other", F.pmod("place", rest_blocks)), True)
    return every.unionByName(rest)


def by_group(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.RecordBatch]:
    """Record batches of whole groups, from batches sorted by ``key``; groups of one may be left
    out."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy()
        new = np.r_[True, keys[1:] != keys[:-1]]
        # Documents alone in their group need no comparison; one at an edge may not be alone.
        alone = np.flatnonzero(new[1:-1] & new[2:]) + 1
        if len(alone):
            rest = np.delete(np.arange(len(keys)), alone)
            batch, keys = batch.take(pa.array(rest)), keys[rest]
        edges = np.flatnonzero(keys[1:] != keys[:-1]) + 1
        if held and held[0].column(key)[0].as_py() != keys[0]:
            yield pa.concat_batches(held)
            held = []
        for a, b in zip(np.r_[0, edges], np.r_[edges, len(keys)], strict=True):
            held.append(batch.slice(a, b - a))
            if b < len(keys):
                yield pa.concat_batches(held) if len(held) > 1 else held[0]
                held = []
    if held:
        yield pa.concat_batches(held)


def agreement(sketches: np.ndarray, one: int) -> np.ndarray:
    """How many coordinates each earlier row shares with row ``one``."""
    return np.count_nonzero(sketches[:one] == sketches[one], axis=1)


def _merge(label: np.ndarray, a: int, b: int) -> None:
    label[label == max(label[a], label[b])] = min(label[a], label[b])


def candidate_clusters(nodes: DataFrame, likeness: int) -> DataFrame:
    """``cluster, id``: documents of one group whose sketches chain them together."""
    least = least_agreement(likeness)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[tuple[np.ndarray, np.ndarray]] = []
        for group in by_group(batches, "group"):
            ids = group.column("id").to_numpy()
            sketches = np.array([np.frombuffer(s.as_buffer(), np.uint8)
                                 for s in group.column("sketch")])
            label = np.arange(len(ids))
            for i in range(1, len(ids)):
                for j in np.flatnonzero(agreement(sketches, i) >= least):
                    if label[i] != label[j]:
                        _merge(label, i, j)
            out += _clusters(ids, label)
            if len(out) > 4096:
                yield _pairs(out, "cluster", "id")
        if out:
            yield _pairs(out, "cluster", "id")

    ordered = nodes.repartition("group").sortWithinPartitions("group")
    return map_batches(ordered, run, "cluster long, id long").distinct()


def _clusters(ids: np.ndarray, label: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Name and members of each label that several rows have."""
    for root in np.flatnonzero(np.bincount(label, minlength=len(ids)) > 1):
        members = np.unique(ids[label == root])
        # Named by its members, so that a cluster found by several trees is one.
        name = mix(mix(members.view(np.uint64)).sum(keepdims=True)).view(np.int64)
        yield np.repeat(name, len(members)), members


def remaining_clusters(blocks: DataFrame, likeness: int) -> DataFrame:
    """``cluster, id``: as ``candidate_clusters``, from ``unconnected_blocks``. Only documents that
    are apart are compared, with those of other components."""
    least = least_agreement(likeness)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in by_group(batches, "group"):
            ids, component = (group.column(c).to_numpy() for c in ("id", "component"))
            sketches = np.array([np.frombuffer(s.as_buffer(), np.uint8) for s in group.column("sketch")])
            label = np.arange(len(ids))
            for i in np.flatnonzero(group.column("apart").to_numpy(zero_copy_only=False)):
                agree = np.count_nonzero(sketches == sketches[i], axis=1)
                for j in np.flatnonzero((agree >= least) & (component != component[i])):
                    if label[i] != label[j]:
                        _merge(label, i, j)
            if found := list(_clusters(ids, label)):
                yield _pairs(found, "cluster", "id")

    ordered = blocks.repartition("group").sortWithinPartitions("group")
    return map_batches(ordered, run, "cluster long, id long").distinct()


def _pairs(rows: list[tuple[np.ndarray, np.ndarray]], *names: str) -> pa.RecordBatch:
    columns = [pa.array(np.concatenate(x)) for x in zip(*rows, strict=True)]
    rows.clear()
    return pa.RecordBatch.from_arrays(columns, list(names))


def linked(a: np.ndarray, b: np.ndarray, likeness: int) -> bool:
    """Whether two sorted sets share ``likeness`` percent of their union."""
    if 100 * min(len(a), len(b)) < likeness * max(len(a), len(b)):
        return False
    both = np.sort(np.concatenate([a, b]), kind="stable")
    shared = int(np.count_nonzero(both[1:] == both[:-1]))
    return 100 * shared >= likeness * (len(a) + len(b) - shared)


def confirmed_links(clusters: DataFrame, docs: DataFrame, likeness: int) -> DataFrame:
    """``src, dst``: links that connect what is connected within each cluster.

    Two documents already connected by confirmed links are not compared again.
    """
    least = least_agreement(likeness)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in by_group(batches, "cluster"):
            ids, links = group.column("id").to_numpy(), []
            sets = shingle_sets(group.column("text"))
            sketches = np.array([minwise(s) & np.uint64(255) for s in sets]).astype(np.uint8)
            label = np.arange(len(ids))
            for i in range(1, len(ids)):
                agree = agreement(sketches, i)
                near = np.flatnonzero(agree >= least)
                for j in near[np.argsort(-agree[near], kind="stable")]:
                    if label[i] != label[j] and linked(sets[i], sets[j], likeness):
                        _merge(label, i, j)
                        links.append((ids[i], ids[j]))
            if links:
                src, dst = zip(*links, strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(src), pa.array(dst)], ["src", "dst"])

    # The clusters grow with the corpus, so they are never broadcast.
    texts = docs.select(F.col("doc_id").alias("id"), "text").join(clusters.hint("merge"), "id")
    ordered = texts.repartition("cluster").sortWithinPartitions("cluster")
    return map_batches(ordered.select("cluster", "id", "text"), run, "src long, dst long").distinct()


def _components(links: DataFrame) -> DataFrame:
    ends = links.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    return connected_components(Graph(ends, links))


def near_duplicate_components(docs: DataFrame, likeness: int = LIKENESS) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` of every row of ``doc_id, text``.

    Documents that share ``likeness`` percent of their shingles or more are linked.

    ``component_id`` is the smallest id that links lead to; the document with that id is kept. A
    text without words is linked with nothing. A row without an id is kept, and has a component
    only if its shingle set is that of another document. Rows that repeat an id are one document.
    """
    trees = trees_for(likeness)
    sketched = stage_table(sketch_documents(docs, trees), "sketches")
    sets = stage_table(sketched.where("n_shingles > 0 and doc_id is not null")
                       .groupBy("set_a", "set_b")
                       .agg(F.min_by(F.struct("doc_id", "nodes", "sketch"), "doc_id").alias("x"))
                       .select("set_a", "set_b", F.col("x.doc_id").alias("id"), "x.nodes",
                               "x.sketch"), "shingle-sets")
    small, large = tree_nodes(sets, trees)
    clusters = stage_table(candidate_clusters(small.unionByName(overlapping_blocks(large)), likeness), "clusters")
    links = stage_table(confirmed_links(clusters, docs, likeness), "links")
    groups = _components(links)
    if not large.isEmpty():
        rest = stage_table(remaining_clusters(unconnected_blocks(large, groups), likeness), "clusters")
        if not rest.isEmpty():
            groups = _components(links.unionByName(confirmed_links(rest, docs, likeness)))
    named = (sets.select("set_a", "set_b", "id").join(groups, "id", "left")
             .select("set_a", "set_b", F.coalesce("component", "id").alias("component")))
    found = F.when(F.col("n_shingles") > 0, F.col("component"))
    component = F.coalesce(found, F.col("doc_id"))
    return (sketched.select("doc_id", "n_shingles", "set_a", "set_b")
            .join(named, ["set_a", "set_b"], "left")
            .select("doc_id", "n_shingles", component.alias("component_id"),
                    F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept")))


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document, and whether it is the one to keep."""
    return near_duplicate_components(read_documents(spark, data_dir))


def documents_without_near_duplicates(docs: DataFrame, likeness: int = LIKENESS) -> DataFrame:
    """``docs`` with one document of each near-duplicate group."""
    dropped = stage_table(near_duplicate_components(docs, likeness).where("not kept")
                          .select(F.col("doc_id").alias("__dropped")).distinct(), "dropped")
    return docs.join(dropped, F.col("doc_id") == F.col("__dropped"), "left_anti")
