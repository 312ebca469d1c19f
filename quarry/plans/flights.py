"""Flight-booking jobs: relational questions over flights, tickets and boarding passes, the
relational-to-graph load (labelled vertices and foreign-key edges), and graph questions on the
result (components, PageRank, routes, co-passengers).

Vertex ids are ``<label>:<key>`` (``aircraft:SU9``, ``airport:VMV``, ``flight:42``,
``ticket:0000000000002``), so keys of different tables never collide. A flight is keyed by
``flight_id``; ``flight_no`` is a route flown many times. All times are UTC.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.graph import (
    Graph,
    all_pairs_paths,
    connected_components,
    degrees,
    detach_delete,
    pagerank,
    set_properties,
    strongly_connected_components,
    top_links,
    vertex_ids_with,
)
from quarry.operators.graph import reciprocal_pairs
from quarry.operators.relational import anti_join, not_exists, rows_with_max
from quarry.operators.snapshots import read_latest_or_none, write_snapshot
from quarry.operators.tables import compare_copies, merge_rows
from quarry.session import scratch_path, use_utc
from quarry.sources import jdbc
from quarry.sources.catalog import load_table

DEFAULT_AIRPORT = "VMV"
DEFAULT_PASSENGER = "3044 447613"
DEFAULT_BOOKING = "00011D"

VERTEX_COLUMNS = ["id", "label", "model", "range", "airport_name", "city", "coordinates",
                  "timezone", "flight_no", "scheduled_departure", "status", "passenger_name",
                  "book_ref"]


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    use_utc(spark)
    return load_table(spark, data_dir, name)


def boarded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (ticket_no, flight_id) boarding pairs whose ticket and flight both exist, with
    the pass's seat and fare class. Exact repeats of a pass count once."""
    # Boarding-pass rows that agree on (ticket_no, flight_id) are exact copies, so a hash
    # distinct of the projected columns removes them.
    bp = (_t(spark, data_dir, "boarding_passes")
          .select("ticket_no", "flight_id", "seat_no", "fare_conditions").distinct())
    tickets = _t(spark, data_dir, "tickets").select("ticket_no")
    flights = _t(spark, data_dir, "flights").select("flight_id")
    return bp.join(tickets, "ticket_no", "left_semi").join(flights, "flight_id", "left_semi")


# -- relational questions ---------------------------------------------------------------------

def passengers_per_flight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every flight with its number of distinct ticketed passengers (0 when none)."""
    flights = _t(spark, data_dir, "flights").select("flight_id", "flight_no")
    pax = (_t(spark, data_dir, "boarding_passes").select("ticket_no", "flight_id").distinct()
           .join(_t(spark, data_dir, "tickets").select("ticket_no"), "ticket_no", "left_semi")
           .groupBy("flight_id").agg(F.count(F.lit(1)).alias("n")))
    return (flights.join(pax, "flight_id", "left")
            .select("flight_id", "flight_no", F.coalesce("n", F.lit(0)).cast("bigint").alias("passengers")))


def tickets_without_boarding(spark: SparkSession, data_dir: str, form: str = "anti") -> DataFrame:
    """Tickets with no boarding pass at all, as an anti join (``form="anti"``) or the
    equivalent ``NOT EXISTS`` (``form="not_exists"``)."""
    tickets = _t(spark, data_dir, "tickets").select("ticket_no", "book_ref", "passenger_name")
    bp = _t(spark, data_dir, "boarding_passes").select("ticket_no")
    return not_exists(tickets, bp, "ticket_no") if form == "not_exists" else anti_join(tickets, bp, "ticket_no")


def ticket_flight_memberships(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per ticket and boarded flight, both existing."""
    tickets = _t(spark, data_dir, "tickets").select("ticket_no", "passenger_name")
    flights = _t(spark, data_dir, "flights").select("flight_id", "flight_no", "scheduled_departure")
    bp = _t(spark, data_dir, "boarding_passes").select("ticket_no", "flight_id").distinct()
    return (bp.join(tickets, "ticket_no").join(flights, "flight_id")
            .select("ticket_no", "flight_id", "passenger_name", "flight_no", "scheduled_departure"))


def longest_passenger_names(spark: SparkSession, data_dir: str,
                            prefixes: Sequence[str] = ("A", "B", "C")) -> DataFrame:
    """Tickets whose passenger name starts with a prefix and is the longest such, ties kept."""
    t = _t(spark, data_dir, "tickets").select("ticket_no", "passenger_name")
    cond = F.lit(False)
    for p in prefixes:
        cond = cond | F.col("passenger_name").startswith(p)
    return rows_with_max(t.where(cond), F.char_length("passenger_name"), "name_length") \
        .select("ticket_no", "passenger_name", F.col("name_length").cast("int").alias("name_length"))


def top_routes_by_revenue(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` routes (flight_no) with the highest exact fare revenue and their seats sold."""
    bp = _t(spark, data_dir, "boarding_passes").select("ticket_no", "flight_id", "amount").distinct()
    flights = _t(spark, data_dir, "flights").select("flight_id", "flight_no")
    per_flight = bp.groupBy("flight_id").agg(F.count(F.lit(1)).alias("seats"),
                                             F.sum("amount").alias("revenue"))
    per_route = (per_flight.join(flights, "flight_id").groupBy("flight_no")
                 .agg(F.sum("seats").cast("bigint").alias("seats"),
                      F.sum("revenue").cast("decimal(20,2)").alias("revenue")))
    return per_route.orderBy(F.col("revenue").desc(), "flight_no").limit(k)


def flight_delay_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shortest and longest departure delay in minutes over departed flights."""
    f = _t(spark, data_dir, "flights").where(F.col("actual_departure").isNotNull())
    delay = F.floor((F.unix_seconds("actual_departure") - F.unix_seconds("scheduled_departure")) / 60)
    return f.agg(F.min(delay).cast("bigint").alias("min_delay_minutes"),
                 F.max(delay).cast("bigint").alias("max_delay_minutes"),
                 F.count(F.lit(1)).alias("departed"))


def flight_day_slips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departed flights whose actual departure day differs from the scheduled one."""
    f = _t(spark, data_dir, "flights").where(F.col("actual_departure").isNotNull())
    out = f.select("flight_id", "flight_no",
                   F.to_date("scheduled_departure").alias("scheduled_day"),
                   F.to_date("actual_departure").alias("actual_day"))
    return (out.withColumn("days", F.datediff("actual_day", "scheduled_day").cast("int"))
            .where(F.col("days") != 0))


def airport_neighbors(spark: SparkSession, data_dir: str, airport: str = DEFAULT_AIRPORT,
                      since: str = "2025-01-01 00:00:00") -> DataFrame:
    """Airports one flight away from ``airport`` since a time, with flight counts."""
    f = (_t(spark, data_dir, "flights").where((F.col("departure_airport") == airport)
                                              & (F.col("scheduled_departure") >= F.to_timestamp(F.lit(since)))))
    hops = f.groupBy("arrival_airport").agg(F.count(F.lit(1)).alias("flights"),
                                            F.min("scheduled_departure").alias("first_departure"))
    names = _t(spark, data_dir, "airports").select(F.col("airport_code").alias("arrival_airport"),
                                                   "airport_name")
    return hops.join(names, "arrival_airport", "left").select(
        "arrival_airport", "airport_name", "flights", "first_departure")


def booking_itineraries(spark: SparkSession, data_dir: str, book_ref: str = DEFAULT_BOOKING) -> DataFrame:
    """Boarded legs of the tickets of one booking with flight and airport details."""
    t = _t(spark, data_dir, "tickets").where(F.col("book_ref") == book_ref).select("ticket_no", "passenger_name")
    bp = (_t(spark, data_dir, "boarding_passes").join(t.select("ticket_no"), "ticket_no", "left_semi")
          .select("ticket_no", "flight_id", "seat_no").distinct())
    f = _t(spark, data_dir, "flights").select("flight_id", "flight_no", "departure_airport",
                                              "arrival_airport", "scheduled_departure")
    return (bp.join(t, "ticket_no").join(f, "flight_id")
            .select("ticket_no", "flight_id", "passenger_name", "flight_no", "departure_airport",
                    "arrival_airport", "scheduled_departure", "seat_no"))


# -- relational-to-graph load -----------------------------------------------------------------

def _vid(label: str, key) -> "F.Column":
    return F.concat(F.lit(f"{label}:"), key.cast("string"))


def flight_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled vertices of the flight graph with their properties (null where a label lacks
    one)."""
    a = _t(spark, data_dir, "aircrafts").select(
        _vid("aircraft", F.col("aircraft_code")).alias("id"), F.lit("aircraft").alias("label"),
        "model", "range")
    p = _t(spark, data_dir, "airports").select(
        _vid("airport", F.col("airport_code")).alias("id"), F.lit("airport").alias("label"),
        "airport_name", "city", "coordinates", "timezone")
    f = _t(spark, data_dir, "flights").select(
        _vid("flight", F.col("flight_id")).alias("id"), F.lit("flight").alias("label"),
        "flight_no", "scheduled_departure", "status")
    t = _t(spark, data_dir, "tickets").select(
        _vid("ticket", F.col("ticket_no")).alias("id"), F.lit("ticket").alias("label"),
        "passenger_name", "book_ref")
    v = a.unionByName(p, allowMissingColumns=True).unionByName(f, allowMissingColumns=True) \
        .unionByName(t, allowMissingColumns=True)
    return v.select(*VERTEX_COLUMNS)


def flight_edge_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every foreign-key edge before the existence check, with ``kept`` telling whether both
    end vertices exist. Existence is tested against the source keys, so no join on the long
    string ids is needed."""
    flights = _t(spark, data_dir, "flights")
    aircraft = _t(spark, data_dir, "aircrafts").select("aircraft_code").distinct() \
        .withColumn("__a", F.lit(True))
    airports = _t(spark, data_dir, "airports").select(F.col("airport_code").alias("arrival_airport")) \
        .distinct().withColumn("__p", F.lit(True))
    tickets = _t(spark, data_dir, "tickets").select("ticket_no").withColumn("__t", F.lit(True))
    flight_ids = flights.select("flight_id").withColumn("__f", F.lit(True))
    operates = (flights.select("flight_id", "aircraft_code").join(aircraft, "aircraft_code", "left")
                .select(_vid("flight", F.col("flight_id")).alias("src"),
                        _vid("aircraft", F.col("aircraft_code")).alias("dst"),
                        F.lit("operates").alias("label"), F.lit(None).cast("string").alias("seat_no"),
                        F.lit(None).cast("string").alias("fare_conditions"),
                        F.coalesce("__a", F.lit(False)).alias("kept")))
    routes = (flights.select("flight_id", "arrival_airport").join(airports, "arrival_airport", "left")
              .select(_vid("flight", F.col("flight_id")).alias("src"),
                      _vid("airport", F.col("arrival_airport")).alias("dst"),
                      F.lit("routes").alias("label"), F.lit(None).cast("string").alias("seat_no"),
                      F.lit(None).cast("string").alias("fare_conditions"),
                      F.coalesce("__p", F.lit(False)).alias("kept")))
    bp = (_t(spark, data_dir, "boarding_passes")
          .select("ticket_no", "flight_id", "seat_no", "fare_conditions").distinct()
          .join(tickets, "ticket_no", "left").join(flight_ids, "flight_id", "left"))
    boards = bp.select(_vid("ticket", F.col("ticket_no")).alias("src"),
                       _vid("flight", F.col("flight_id")).alias("dst"), F.lit("boards").alias("label"),
                       "seat_no", "fare_conditions",
                       (F.coalesce("__t", F.lit(False)) & F.coalesce("__f", F.lit(False))).alias("kept"))
    return operates.unionByName(routes).unionByName(boards)


def flight_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept edges (both ends exist)."""
    return flight_edge_candidates(spark, data_dir).where("kept").drop("kept")


def flight_graph(spark: SparkSession, data_dir: str) -> Graph:
    """The flight graph: labelled vertices and the kept foreign-key edges."""
    return Graph(flight_vertices(spark, data_dir), flight_edges(spark, data_dir))


def flight_graph_vertices(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the labelled vertex table for a graph store and return it (read back)."""
    out_dir = out_dir or scratch_path(spark, "flight_graph_vertices")
    flight_vertices(spark, data_dir).write.mode("overwrite").parquet(out_dir)
    return spark.read.parquet(out_dir)


def flight_graph_edges(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write kept edges for a graph store plus a per-label report of dangling edges (not
    loaded); return the kept edges (read back). Candidates are computed once and staged, so
    both outputs read the staged table."""
    out_dir = out_dir or scratch_path(spark, "flight_graph_edges")
    flight_edge_candidates(spark, data_dir).write.mode("overwrite").parquet(f"{out_dir}/_staged")
    cand = spark.read.parquet(f"{out_dir}/_staged")
    cand.where("kept").drop("kept").write.mode("overwrite").parquet(f"{out_dir}/edges")
    (cand.where(~F.col("kept")).groupBy("label").agg(F.count(F.lit(1)).alias("dangling"))
     .write.mode("overwrite").parquet(f"{out_dir}/dangling"))
    return spark.read.parquet(f"{out_dir}/edges")


def flight_edge_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relationship types of the flight graph and their edge counts."""
    return flight_edges(spark, data_dir).groupBy("label").agg(F.count(F.lit(1)).alias("edges"))


def flight_graph_top_links(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """For each pair of linked labels in the flight graph, the ``k`` vertices with the most
    relationships to the other label."""
    # Ids start with their vertex's label.
    labels = [F.split_part(end, F.lit(":"), F.lit(1)).alias(f"{end}_label") for end in ("src", "dst")]
    return top_links(flight_edges(spark, data_dir).select("src", "dst", *labels), k)


def top_flights_by_passengers(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` flights with the most boarded tickets, ties by flight_id."""
    per = boarded(spark, data_dir).groupBy("flight_id").agg(F.count(F.lit(1)).alias("passengers"))
    flights = _t(spark, data_dir, "flights").select("flight_id", "flight_no")
    return (per.orderBy(F.col("passengers").desc(), "flight_id").limit(k)
            .join(flights, "flight_id").select("flight_id", "flight_no", "passengers"))


def co_passengers(spark: SparkSession, data_dir: str, passenger_id: str = DEFAULT_PASSENGER) -> DataFrame:
    """Everyone who shared a flight with a passenger (ticket -> flight <- other ticket).

    Work starts from the passenger's few tickets: their existing flights are found first, and
    only boarding passes of those flights are read further, so the large tables are scanned
    against small, broadcastable key sets instead of being shuffled. A ticket qualifies when
    some *other* start ticket boards the same flight, so with two start tickets on one flight
    both appear.
    """
    tickets = _t(spark, data_dir, "tickets")
    bp = _t(spark, data_dir, "boarding_passes").select("ticket_no", "flight_id")
    flights = _t(spark, data_dir, "flights").select("flight_id")
    start = tickets.where(F.col("passenger_id") == passenger_id).select("ticket_no")
    start_legs = (bp.join(start, "ticket_no", "left_semi").distinct()
                  .join(flights, "flight_id", "left_semi")
                  .groupBy("flight_id")
                  .agg(F.count(F.lit(1)).alias("n_start"), F.min("ticket_no").alias("only_start")))
    on_those = bp.join(start_legs, "flight_id").distinct()
    keep = on_those.where((F.col("n_start") >= 2) | (F.col("ticket_no") != F.col("only_start")))
    return (keep.join(tickets.select("ticket_no", "passenger_name"), "ticket_no")
            .select("flight_id", "ticket_no", "passenger_name"))


def booking_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected components of the graph of tickets and the flights they board."""
    tickets = _t(spark, data_dir, "tickets").select(_vid("ticket", F.col("ticket_no")).alias("id"))
    flights = _t(spark, data_dir, "flights").select(_vid("flight", F.col("flight_id")).alias("id"))
    # Copies of a pass link nothing new, so they may stay.
    passes = (_t(spark, data_dir, "boarding_passes").select("ticket_no", "flight_id")
              .join(_t(spark, data_dir, "tickets").select("ticket_no"), "ticket_no", "left_semi")
              .join(_t(spark, data_dir, "flights").select("flight_id"), "flight_id", "left_semi"))
    edges = passes.select(_vid("ticket", F.col("ticket_no")).alias("src"),
                          _vid("flight", F.col("flight_id")).alias("dst"))
    return connected_components(Graph(tickets.unionByName(flights), edges))


def _airport_graph(spark: SparkSession, data_dir: str) -> Graph:
    f = _t(spark, data_dir, "flights").select(F.col("departure_airport").alias("src"),
                                              F.col("arrival_airport").alias("dst"))
    base = _t(spark, data_dir, "airports").select(F.col("airport_code").alias("id"))
    return Graph(vertex_ids_with(base, f), f)


def airport_strong_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sets of airports that can all reach each other by flights."""
    scc = strongly_connected_components(_airport_graph(spark, data_dir))
    return scc.select(F.col("id").alias("airport"), "component")


def airport_pagerank(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                     tol: float = 0.01) -> DataFrame:
    """PageRank of airports over the flight multigraph, run to convergence; the edge weights
    ``1 / out-degree`` are written as a side table."""
    out_dir = out_dir or scratch_path(spark, "airport_pagerank")
    ranks, weights = pagerank(_airport_graph(spark, data_dir), reset=0.15, tol=tol)
    weights.write.mode("overwrite").parquet(f"{out_dir}/edge_weights")
    return ranks.select(F.col("id").alias("airport"), "rank")


def airport_pagerank_rounds(spark: SparkSession, data_dir: str, rounds: int = 10) -> DataFrame:
    """PageRank of airports after exactly ``rounds`` synchronous rounds."""
    ranks, _ = pagerank(_airport_graph(spark, data_dir), reset=0.15, rounds=rounds)
    return ranks.select(F.col("id").alias("airport"), "rank")


def airport_all_pairs_hops(spark: SparkSession, data_dir: str, max_hops: int = 3) -> DataFrame:
    """Fewest-flight route between every pair of airports within ``max_hops`` flights."""
    p = all_pairs_paths(_airport_graph(spark, data_dir), max_hops=max_hops)
    return p.select("src", "dst", F.col("hops").cast("int").alias("hops"), "path")


def flight_vertex_property_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark arrived flights' vertices with status 'Arrived', keeping every other property."""
    vertices = flight_vertices(spark, data_dir)
    changes = (_t(spark, data_dir, "flights").where(F.col("actual_arrival").isNotNull())
               .select(_vid("flight", F.col("flight_id")).alias("id"), F.lit("Arrived").alias("status")))
    g = set_properties(Graph(vertices, vertices.limit(0)), "vertices", changes)
    return g.vertices.select("id", "label", "status", "flight_no")


def flight_vertex_detach_cancelled(spark: SparkSession, data_dir: str,
                                   out_dir: str | None = None) -> DataFrame:
    """Remove cancelled flights and every edge touching them; write the remaining tables and
    report the remaining count per vertex and edge label."""
    out_dir = out_dir or scratch_path(spark, "flight_vertex_detach_cancelled")
    g = detach_delete(flight_graph(spark, data_dir),
                      (F.col("label") == "flight") & (F.col("status") == "Cancelled"))
    g.vertices.write.mode("overwrite").parquet(f"{out_dir}/vertices")
    g.edges.write.mode("overwrite").parquet(f"{out_dir}/edges")
    v = spark.read.parquet(f"{out_dir}/vertices").groupBy("label").agg(F.count(F.lit(1)).alias("count"))
    e = spark.read.parquet(f"{out_dir}/edges").groupBy("label").agg(F.count(F.lit(1)).alias("count"))
    return (v.select(F.lit("vertex").alias("kind"), "label", "count")
            .unionByName(e.select(F.lit("edge").alias("kind"), "label", "count")))


def table_copy_reconcile(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                         writers: int = 10) -> DataFrame:
    """Copy flights, tickets and boarding passes to an embedded relational database (10
    parallel writers, overwrite) and to Parquet, read both back (the database side with
    partitioned reads over the key range) and reconcile them with the source.

    The embedded database lives in the job's own process; on a cluster, pass the URL of a
    shared database instead.
    """
    out_dir = out_dir or scratch_path(spark, "table_copy_reconcile")
    url = jdbc.embedded_derby_url(f"{out_dir}/db")
    keys = {"flights": ("flight_id", None), "tickets": (None, "ticket_no"),
            "boarding_passes": ("flight_id", None)}
    rows = []
    for name in ("flights", "tickets", "boarding_passes"):
        src = _t(spark, data_dir, name)
        table = name.upper()
        numeric, text = keys[name]
        jdbc.write_jdbc(src, url, table, mode="overwrite", partitions=writers,
                        varchar=[text] if text else None)
        src.write.mode("overwrite").parquet(f"{out_dir}/parquet/{name}")
        if numeric:
            lo, hi = jdbc.key_bounds(src, numeric)
            db = jdbc.read_jdbc_table(spark, url, table, partition_column=numeric,
                                      lower_bound=lo, upper_bound=hi + 1, num_partitions=writers)
        else:
            preds = [f"SUBSTR(\"{text}\", LENGTH(\"{text}\"), 1) = '{d}'" for d in "0123456789"]
            preds.append(f"NOT (SUBSTR(\"{text}\", LENGTH(\"{text}\"), 1) BETWEEN '0' AND '9')"
                         f" OR \"{text}\" IS NULL")
            db = spark.read.jdbc(url, table, predicates=preds,
                                 properties={"driver": jdbc.DERBY_DRIVER})
        types_kept = [db.schema[f.name].dataType for f in src.schema] == [f.dataType for f in src.schema]
        db = db.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in src.schema.fields])
        pq = spark.read.parquet(f"{out_dir}/parquet/{name}")

        cmp = compare_copies({"source": src, "db": db, "parquet": pq})
        rows.append(cmp.select(F.lit(name).alias("table_name"), "source_rows", "db_rows",
                               "parquet_rows", (F.col("matches") & F.lit(types_kept)).alias("matches")))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def load_store_vertices(spark: SparkSession, data_dir: str, store_dir: str) -> None:
    """Upsert the flight graph's vertices into the graph store under ``store_dir``."""
    new = flight_vertices(spark, data_dir)
    cur = read_latest_or_none(spark, f"{store_dir}/vertices")
    write_snapshot(new if cur is None else merge_rows(cur, new, ["id"]), f"{store_dir}/vertices", "MERGE")


def edges_between(edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """The edges whose two ends are among ``vertices``.

    Stored ids take little room on disk and many times as much in memory. Spark would judge by the
    files and send all of them to every task, so both joins are told to sort instead.
    """
    for end in ("src", "dst"):
        edges = edges.join(vertices.select(F.col("id").alias(end)).hint("merge"), end, "left_semi")
    return edges


def load_store_edges(spark: SparkSession, data_dir: str, store_dir: str) -> None:
    """Upsert the flight graph's edges whose two ends are in the store, after its vertices."""
    vs = read_latest_or_none(spark, f"{store_dir}/vertices")
    if vs is None:
        raise ValueError(f"load the vertices into {store_dir} first")
    new = edges_between(flight_edges(spark, data_dir), vs)
    cur = read_latest_or_none(spark, f"{store_dir}/edges")
    write_snapshot(new if cur is None else merge_rows(cur, new, ["src", "dst", "label"]), f"{store_dir}/edges", "MERGE")


def flight_graph_store_load(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Upsert the flight graph into a graph store kept as Parquet tables: vertices first, then
    edges. The two loads can also be submitted apart. Loading the same input again changes
    nothing. Returns the store's count per kind and label."""
    store_dir = store_dir or scratch_path(spark, "flight_graph_store")
    load_store_vertices(spark, data_dir, store_dir)
    load_store_edges(spark, data_dir, store_dir)
    v = read_latest_or_none(spark, f"{store_dir}/vertices")
    e = read_latest_or_none(spark, f"{store_dir}/edges")
    return (v.groupBy("label").agg(F.count(F.lit(1)).alias("count")).select(F.lit("vertex").alias("kind"), "label", "count")
            .unionByName(e.groupBy("label").agg(F.count(F.lit(1)).alias("count"))
                         .select(F.lit("edge").alias("kind"), "label", "count")))


def airport_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights arriving at, leaving and touching every airport (any status), zeros included."""
    d = degrees(_airport_graph(spark, data_dir))
    return d.select(F.col("id").alias("airport"), F.col("in_degree").alias("arrivals"),
                    F.col("out_degree").alias("departures"), F.col("degree").alias("flights"))


def reciprocal_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airport pairs flown in both directions, with the number of flights each way."""
    pairs = reciprocal_pairs(_airport_graph(spark, data_dir).edges)
    return pairs.select(F.col("a").alias("airport_a"), F.col("b").alias("airport_b"),
                        F.col("trips_ab").alias("flights_ab"), F.col("trips_ba").alias("flights_ba"))


def route_delay_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per route (flight_no): flights, departed flights, cancelled flights, and the average and
    largest departure delay in minutes over departed flights."""
    f = _t(spark, data_dir, "flights")
    delay = F.floor((F.unix_seconds("actual_departure") - F.unix_seconds("scheduled_departure")) / 60)
    return (f.groupBy("flight_no")
            .agg(F.count(F.lit(1)).alias("flights"),
                 F.count("actual_departure").alias("departed"),
                 F.count_if(F.col("status") == "Cancelled").alias("cancelled"),
                 F.avg(delay).alias("avg_delay_minutes"),
                 F.max(delay).cast("bigint").alias("max_delay_minutes")))
