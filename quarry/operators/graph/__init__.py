"""Property graphs as DataFrame pairs: construction, change, patterns and algorithms."""

from quarry.operators.graph.algorithms import (
    all_pairs_paths,
    bfs_paths,
    clustering_coefficients,
    connected_components,
    degrees,
    earliest_arrivals,
    label_propagation,
    landmark_distances,
    pagerank,
    shortest_paths_between,
    strongly_connected_components,
    top_by_degree,
    top_links,
    triangle_counts,
    weighted_degrees,
)
from quarry.operators.graph.model import (
    Graph,
    add_edges,
    build_graph,
    cast_like,
    collapse_edges,
    detach_delete,
    edge_label_counts,
    filter_graph,
    graph_from_edges,
    graph_roundtrip,
    graph_size,
    remove_edges,
    set_properties,
    to_directed,
    to_undirected,
    upsert_vertices,
    vertex_ids_with,
)
from quarry.operators.graph.patterns import (
    find_pattern,
    mutual_friends,
    neighbors,
    reciprocal_pairs,
    shared_target,
    triplets,
)

__all__ = [
    "Graph", "add_edges", "all_pairs_paths", "bfs_paths", "build_graph", "cast_like", "clustering_coefficients",
    "collapse_edges", "connected_components", "degrees", "detach_delete", "earliest_arrivals", "edge_label_counts",
    "filter_graph", "find_pattern", "graph_from_edges", "graph_roundtrip", "graph_size",
    "label_propagation", "landmark_distances", "mutual_friends", "neighbors", "pagerank",
    "reciprocal_pairs", "remove_edges", "set_properties", "shared_target",
    "shortest_paths_between", "strongly_connected_components", "to_directed", "to_undirected",
    "top_by_degree", "top_links", "triangle_counts", "triplets", "upsert_vertices", "vertex_ids_with",
    "weighted_degrees",
]
