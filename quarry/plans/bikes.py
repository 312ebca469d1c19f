"""Bike-share jobs: ingest raw trips into a typed station graph, then analyse it.

Raw trips carry text dates (``M/d/yyyy H:mm``, zero padding optional), station names that do
not always match the station table, exact duplicate rows, and impossible values. The ingest
job turns them into *valid trips* (one per ``trip_id``, both dates parsed, both stations
present) and quarantines the rest with a reason. Every other job here runs over valid trips,
recomputed from the raw tables so that each job stands alone.

Station names are compared exactly: an upper-case or space-padded variant is a station of its
own. All times are UTC.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import trips as T
from quarry.operators.graph import (
    Graph,
    cast_like,
    clustering_coefficients,
    connected_components,
    degrees,
    graph_roundtrip,
    label_propagation,
    landmark_distances,
    mutual_friends,
    reciprocal_pairs,
    remove_edges,
    shortest_paths_between,
    to_directed,
    to_undirected,
    top_by_degree,
    triangle_counts,
    upsert_vertices,
    vertex_ids_with,
    weighted_degrees,
)
from quarry.operators.tables import compare_copies
from quarry.session import scratch_path, stage_table, use_utc
from quarry.sources.catalog import load_table
from quarry.sources.files import write_csv

DEFAULT_STATION = "Harbor Transit Center"


# -- valid trips ------------------------------------------------------------------------------

def parsed_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct trip_id with its dates parsed (null when unparsable).

    Rows sharing a trip_id are exact copies, so a plain ``distinct`` of the typed row removes
    them: a hash aggregate with map-side combining, cheaper than keeping the first row per id.
    """
    use_utc(spark)
    raw = load_table(spark, data_dir, "bike_trips")
    return T.parse_trips(raw).distinct()


def _valid(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("start_ts").isNotNull() & F.col("end_ts").isNotNull()
                        & F.col("src").isNotNull() & F.col("dst").isNotNull())


def valid_trips(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Trips with both dates parsed and both stations present, one row per trip_id: the id,
    ``src``, ``dst`` and the given columns. Others are dropped before copies are, so they are
    neither read nor shuffled."""
    use_utc(spark)
    trips = _valid(T.parse_trips(load_table(spark, data_dir, "bike_trips")))
    return trips.select("trip_id", "src", "dst", *columns).distinct()


def station_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct ``stations.name`` values as ``id``."""
    return load_table(spark, data_dir, "stations").select(F.col("name").alias("id")).distinct()


def trip_graph(spark: SparkSession, data_dir: str, *columns: str, staged: bool = False) -> Graph:
    """Vertices: station names plus every valid-trip endpoint; edges: valid trips, with the given
    columns.

    Within one query plan the vertex set and the edges share the trips' dedupe shuffle.
    Iterative jobs run many separate Spark jobs over the graph, so for them (``staged``) the
    valid trips are written once to the shared work folder and read from there.
    """
    trips = valid_trips(spark, data_dir, *columns)
    if staged:
        trips = stage_table(trips, "valid_trips")
    return Graph(vertex_ids_with(station_names(spark, data_dir), trips), trips)


def _reason():
    """Why a parsed trip is quarantined (null when it is valid)."""
    reasons = F.concat_ws("; ",
                          F.when(F.col("start_ts").isNull(), F.lit("unparsable start_date")),
                          F.when(F.col("end_ts").isNull(), F.lit("unparsable end_date")),
                          F.when(F.col("src").isNull(), F.lit("null start_station")),
                          F.when(F.col("dst").isNull(), F.lit("null end_station")))
    return F.when(reasons != "", reasons)


def _with_known(trips: DataFrame, names: DataFrame) -> DataFrame:
    s = names.select(F.col("id").alias("src"), F.lit(True).alias("src_known"))
    d = names.select(F.col("id").alias("dst"), F.lit(True).alias("dst_known"))
    return (trips.join(s, "src", "left").join(d, "dst", "left")
            .select("trip_id", "src", "dst", "start_ts", "end_ts", "duration", "start_terminal",
                    "end_terminal", F.coalesce("src_known", F.lit(False)).alias("src_known"),
                    F.coalesce("dst_known", F.lit(False)).alias("dst_known")))


def bike_trip_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed trip table, quarantine and station vertices, written as Parquet under ``out_dir``.

    Raw tables are read with declared schemas. Every distinct trip is parsed once and staged
    with its quarantine reason (null when valid); the trip table and the quarantine are then
    cheap column reads of the staged table. The written trip table is returned (read back),
    after checking that trips plus quarantine cover every distinct trip_id exactly once.
    """
    out_dir = out_dir or scratch_path(spark, "bike_trip_ingest")
    parsed = parsed_trips(spark, data_dir)
    staged_path = f"{out_dir}/_staged"
    parsed.withColumn("reason", _reason()).write.mode("overwrite").parquet(staged_path)
    staged = spark.read.parquet(staged_path)
    names = station_names(spark, data_dir)
    _with_known(staged.where(F.col("reason").isNull()), names).write.mode("overwrite").parquet(
        f"{out_dir}/trips")
    (staged.where(F.col("reason").isNotNull()).select("trip_id", "reason")
     .write.mode("overwrite").parquet(f"{out_dir}/quarantine"))
    names.withColumnRenamed("id", "name").write.mode("overwrite").parquet(f"{out_dir}/stations")
    trips = spark.read.parquet(f"{out_dir}/trips")
    quarantine = spark.read.parquet(f"{out_dir}/quarantine")
    written = trips.select("trip_id").unionByName(quarantine.select("trip_id")).agg(
        F.count(F.lit(1)), F.count_distinct("trip_id")).first()
    read = load_table(spark, data_dir, "bike_trips").agg(F.count_distinct("trip_id")).first()
    if set(written) != set(read):
        raise AssertionError(f"of {read[0]} trip_ids, trips and quarantine hold {written[1]} in {written[0]} rows")
    return trips


# -- trip analytics ---------------------------------------------------------------------------

def same_day_round_trips(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Station pairs with the most same-day returns (a->b, then b->a later that day)."""
    return T.round_trips(valid_trips(spark, data_dir, "start_ts", "end_ts"), k)


def least_connected_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """The station name touching the fewest valid trips, with its distinct neighbours."""
    return T.least_connected(valid_trips(spark, data_dir))


def station_hourly_traffic(spark: SparkSession, data_dir: str, station: str = DEFAULT_STATION,
                           out_dir: str | None = None) -> DataFrame:
    """Trips touching one station by (src, dst, start hour), exported as CSV with a header."""
    out_dir = out_dir or scratch_path(spark, "station_hourly_traffic")
    counts = T.hourly_traffic(valid_trips(spark, data_dir, "start_ts", "end_ts"), station)
    write_csv(counts, out_dir)
    return (spark.read.option("header", True).schema("src string, dst string, start_hour int, trips bigint")
            .csv(out_dir))


def station_peak_hours(spark: SparkSession, data_dir: str,
                       station: str = DEFAULT_STATION) -> DataFrame:
    """Busiest arrival and departure hour at one station."""
    return T.peak_hours(valid_trips(spark, data_dir, "start_ts", "end_ts"), station)


def least_linked_station_traffic(spark: SparkSession, data_dir: str,
                                 out_dir: str | None = None) -> DataFrame:
    """Trips by hour between the station linked to the fewest others and each of those, over trips
    between two different known stations. The counts are also exported as CSV to
    ``out_dir/traffic``, and the station's peak hours to ``out_dir/peak_hours``."""
    out_dir = out_dir or scratch_path(spark, "least_linked_station")
    names = station_names(spark, data_dir)
    trips = valid_trips(spark, data_dir, "start_ts", "end_ts").where("src <> dst")
    for end in ("src", "dst"):
        trips = trips.join(names.withColumnRenamed("id", end), end, "left_semi")
    trips = stage_table(trips, "linked-trips")
    station, neighbors = T.least_linked(trips).first() or ("", 0)
    counts = T.hourly_traffic(trips, station).withColumnRenamed("start_hour", "hour")
    traffic = stage_table(counts.select(F.lit(station).alias("station"), F.lit(neighbors).cast("bigint").alias(
        "neighbors"), "src", "dst", "hour", "trips"), "least-linked-traffic")
    write_csv(traffic, f"{out_dir}/traffic")
    write_csv(T.peak_hours(trips, station), f"{out_dir}/peak_hours")
    return traffic


def bike_relocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where bikes were moved between trips, with the stations' names and the number of moves."""
    moves = T.relocations(valid_trips(spark, data_dir, "bike_no", "start_ts", "start_terminal", "end_terminal"))
    stations = load_table(spark, data_dir, "stations").select("station_id", "name")
    for end in ("from", "to"):
        moves = moves.join(stations.select(F.col("station_id").alias(f"{end}_terminal"),
                                           F.col("name").alias(f"{end}_station")), f"{end}_terminal", "left")
    return moves.select("from_terminal", "to_terminal", "from_station", "to_station", "relocations")


def station_peak_parking(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most bikes that stood at each station, since when, and for how many minutes there were
    more than its docks."""
    trips = stage_table(valid_trips(spark, data_dir, "bike_no", "start_ts", "end_ts", "end_terminal"), "trips")
    stations = load_table(spark, data_dir, "stations").select("station_id", "name", "dockcount")
    peaks = T.parking_peaks(
        T.parked_bikes(trips),
        stations.select(F.col("station_id").alias("terminal"), F.col("dockcount").alias("docks")),
        trips.agg(F.max("end_ts")).scalar())
    return (stations.join(peaks, F.col("terminal") == F.col("station_id"), "left")
            .select("station_id", "name", "dockcount", F.coalesce("peak_bikes", F.lit(0)).alias("peak_bikes"),
                    "peak_at", F.coalesce("overfull_minutes", F.lit(0)).alias("overfull_minutes")))


def station_star(spark: SparkSession, data_dir: str, station: str = DEFAULT_STATION,
                 out_dir: str | None = None) -> DataFrame:
    """Weighted spokes around one station; spokes and star vertices are written for a graph
    store, and the spokes are returned."""
    out_dir = out_dir or scratch_path(spark, "station_star")
    spokes, vertices = T.station_star(valid_trips(spark, data_dir), station)
    spokes.write.mode("overwrite").parquet(f"{out_dir}/spokes")
    vertices.write.mode("overwrite").parquet(f"{out_dir}/vertices")
    return spark.read.parquet(f"{out_dir}/spokes")


def station_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-, out- and total degree of every station, zeros included."""
    d = degrees(trip_graph(spark, data_dir))
    return d.select(F.col("id").alias("station"), "in_degree", "out_degree", "degree")


def station_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Triangles through each station in the simple undirected trip graph."""
    return triangle_counts(trip_graph(spark, data_dir)).withColumnRenamed("id", "station")


def station_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Local clustering coefficient of each station."""
    return clustering_coefficients(trip_graph(spark, data_dir)).withColumnRenamed("id", "station")


def bike_graph_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the station graph as CSV and Parquet, read both back and report its size and
    whether the CSV copy (cast back to the original types) equals the Parquet copy."""
    out_dir = out_dir or scratch_path(spark, "bike_graph_export")
    g = trip_graph(spark, data_dir, "start_ts", "end_ts", "duration")
    edges = g.edges.select("src", "dst", "trip_id", "start_ts", "end_ts", "duration")
    g = Graph(g.vertices, edges)
    pq = graph_roundtrip(g, f"{out_dir}/parquet", "parquet")
    csv = graph_roundtrip(g, f"{out_dir}/csv", "csv")
    csv_v, csv_e = cast_like(csv.vertices, pq.vertices), cast_like(csv.edges, pq.edges)

    v = compare_copies({"vertices": pq.vertices, "csv": csv_v})
    e = compare_copies({"edges": pq.edges, "csv": csv_e})
    both = (v.select(F.col("vertices_rows").alias("vertices"), F.lit(None).cast("bigint").alias("edges"),
                     "matches")
            .unionByName(e.select(F.lit(None).cast("bigint").alias("vertices"),
                                  F.col("edges_rows").alias("edges"), "matches")))
    return both.agg(F.max("vertices").alias("vertices"), F.max("edges").alias("edges"),
                    F.min(F.col("matches").cast("int")).cast("boolean").alias("csv_matches"))


def station_shortest_paths(spark: SparkSession, data_dir: str,
                           from_station: str = DEFAULT_STATION, to_station: str = "Mill Park",
                           max_len: int = 10) -> DataFrame:
    """All fewest-hop directed routes between two stations."""
    return shortest_paths_between(trip_graph(spark, data_dir, staged=True), from_station, to_station, max_len)


def station_landmark_distances(spark: SparkSession, data_dir: str,
                               landmarks: Sequence[str] = (DEFAULT_STATION, "Mill Park")) -> DataFrame:
    """Hops from every station to each landmark station along trip direction."""
    d = landmark_distances(trip_graph(spark, data_dir, staged=True), landmarks)
    return d.select(F.col("id").alias("station"), "landmark", F.col("hops").cast("int").alias("hops"))


def station_reciprocal_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station pairs with trips both ways and the count each way."""
    return reciprocal_pairs(valid_trips(spark, data_dir))


def station_mutual_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """(a, b, c) with a-b and b-c each linked both ways, all different."""
    return mutual_friends(valid_trips(spark, data_dir))


def station_undirected_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """One edge per unordered station pair with its trips either way."""
    g = to_undirected(Graph(station_names(spark, data_dir), valid_trips(spark, data_dir)),
                      count_name="trips")
    return g.edges.select(F.col("src").alias("u"), F.col("dst").alias("v"), "trips")


def station_links_both_directions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The undirected links as a directed graph with both directions of every link."""
    und = station_undirected_edges(spark, data_dir).select(
        F.col("u").alias("src"), F.col("v").alias("dst"), "trips")
    return to_directed(Graph(station_names(spark, data_dir), und)).edges


def station_fastest_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parallel trips collapsed to one edge per direction with the shortest duration."""
    return (valid_trips(spark, data_dir, "duration").groupBy("src", "dst")
            .agg(F.min("duration").alias("min_duration"), F.count(F.lit(1)).alias("trips")))


def station_weighted_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip hours leaving, entering and touching each station."""
    g = trip_graph(spark, data_dir, "duration")
    g = Graph(g.vertices, T.hours_weighted(g.edges))
    return weighted_degrees(g, "weight").withColumnRenamed("id", "station")


def station_label_propagation(spark: SparkSession, data_dir: str, max_iter: int = 5) -> DataFrame:
    """Station communities by synchronous label propagation (trips weight the links)."""
    labels = label_propagation(trip_graph(spark, data_dir, staged=True), max_iter=max_iter)
    return labels.withColumnRenamed("id", "station")


def bike_relay_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Same-bike, same-day two-hop chains a->b->c counted per station triple."""
    return T.relay_chains(valid_trips(spark, data_dir, "bike_no", "start_ts", "end_ts"))


def station_subgraph(spark: SparkSession, data_dir: str, landmark: str = "Bayside",
                     max_duration: int = 3600) -> DataFrame:
    """Short trips among the stations of one landmark area."""
    area = (load_table(spark, data_dir, "stations").where(F.col("landmark") == landmark)
            .select(F.col("name").alias("id")).distinct())
    trips = valid_trips(spark, data_dir, "duration").where(F.col("duration") < max_duration)
    kept = (trips.join(area.withColumnRenamed("id", "src"), "src", "left_semi")
            .join(area.withColumnRenamed("id", "dst"), "dst", "left_semi"))
    return kept.select("trip_id", "src", "dst", "duration")


def station_vertex_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known stations kept as they are, plus a new bare vertex for every trip endpoint name
    that matches no station (create only, so merging again adds nothing)."""
    stations = load_table(spark, data_dir, "stations")
    first = (stations.groupBy("name")
             .agg(F.min_by(F.struct("station_id", "landmark", "dockcount"), F.col("station_id"))
                  .alias("s"))
             .select(F.col("name").alias("id"), "s.station_id", "s.landmark", "s.dockcount",
                     F.lit(False).alias("created")))
    raw = load_table(spark, data_dir, "bike_trips")
    ends = (raw.select(F.explode(F.array("start_station", "end_station")).alias("id"))
            .where(F.col("id").isNotNull()).distinct()
            .select("id", F.lit(True).alias("created")))
    merged = upsert_vertices(Graph(first, raw.limit(0)), ends, on_match="keep").vertices
    return merged.select(F.col("id").alias("name"), "station_id", "landmark", "dockcount", "created")


def station_graph_remove_pairs(spark: SparkSession, data_dir: str,
                               pairs: Sequence[tuple[str, str]] = ((DEFAULT_STATION, "Mill Park"),),
                               directed: bool = False) -> DataFrame:
    """Remove the trips between given station pairs; every station stays."""
    g = trip_graph(spark, data_dir)
    p = spark.createDataFrame(list(pairs), "src string, dst string")
    return remove_edges(g, p, directed=directed).edges.select("trip_id", "src", "dst")


def station_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected components of the station graph, ignoring trip direction: each station with
    the smallest name (binary order) of the stations it is linked to by any chain of trips."""
    cc = connected_components(trip_graph(spark, data_dir, staged=True))
    return cc.select(F.col("id").alias("station"), "component")


def bike_daily_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid trips per UTC day of departure: trips, trips by subscribers and by casual
    customers, distinct bikes used, and the average duration in minutes."""
    use_utc(spark)
    raw = load_table(spark, data_dir, "bike_trips")
    typed = _valid(T.parse_trips(raw, extra=["subscriber_type"])).select(
        "trip_id", "start_ts", "bike_no", "duration", "subscriber_type").distinct()
    return (typed.groupBy(F.to_date("start_ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.count_if(F.col("subscriber_type") == "Subscriber").alias("subscriber_trips"),
                 F.count_if(F.col("subscriber_type") == "Customer").alias("customer_trips"),
                 F.count_distinct("bike_no").alias("bikes"),
                 (F.avg("duration") / 60.0).alias("avg_minutes")))


def busiest_stations(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` stations touched by the most valid trips (departures plus arrivals, a loop
    counting twice), ties by name ascending."""
    top = top_by_degree(trip_graph(spark, data_dir), k)
    return top.select(F.col("id").alias("station"), F.col("out_degree").alias("departures"),
                      F.col("in_degree").alias("arrivals"), F.col("degree").alias("trips"))
