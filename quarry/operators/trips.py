"""Trip analytics on timed edges ``(trip_id, src, dst, start_ts, end_ts, ...)``.

Trips are edges of a station graph that also carry a start and an end time. These operators
answer the questions a bike-share operator asks of them: which pairs see riders come back the
same day, which station is least used, and when a station is busiest.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.ordering import running_totals


def parse_trips(raw: DataFrame, fmt: str = "M/d/yyyy H:mm", extra: Sequence[str] = ()) -> DataFrame:
    """Typed trip edges from raw rows: ``start_date``/``end_date`` text parsed with ``fmt``
    (zero padding optional) and station names kept exactly as ``src``/``dst``; ``extra`` raw
    columns are carried along.

    Unparsable dates (empty, impossible such as ``0/0/0000 0:00``) become null.
    """
    return raw.select(
        "trip_id",
        F.col("start_station").alias("src"),
        F.col("end_station").alias("dst"),
        F.try_to_timestamp(F.col("start_date"), F.lit(fmt)).alias("start_ts"),
        F.try_to_timestamp(F.col("end_date"), F.lit(fmt)).alias("end_ts"),
        "duration", "start_terminal", "end_terminal", "bike_no", *extra,
    )


def round_trips(trips: DataFrame, k: int | None = 10) -> DataFrame:
    """Per ordered station pair (a, b): the number of pairs of different trips e = a->b and
    e2 = b->a with ``e.end_ts < e2.start_ts`` on the same calendar day of ``e.end_ts`` and
    ``e2.start_ts``. Top ``k`` by count, ties by names ascending (all rows when ``k`` is None).

    One pass over the trips: each trip becomes a first-side event (a, b, day of its end, end
    time) and a second-side event keyed by its reversed pair (day of its start, start time);
    events collapse to per-minute counts and a running count of outbound trips per
    (a, b, day) in time order gives the pairs without materialising them. A loop trip a->a
    that ends before it starts on the same day would pair with itself; those self-pairs are
    subtracted in the same aggregation.
    """
    self_pair = ((F.col("src") == F.col("dst")) & (F.col("end_ts") < F.col("start_ts"))
                 & (F.to_date("end_ts") == F.to_date("start_ts"))).cast("int")
    ev = trips.select(F.explode(F.array(
        F.struct(F.col("src").alias("a"), F.col("dst").alias("b"), F.to_date("end_ts").alias("day"),
                 F.col("end_ts").alias("t"), F.lit(0).alias("side"), self_pair.alias("self")),
        F.struct(F.col("dst").alias("a"), F.col("src").alias("b"), F.to_date("start_ts").alias("day"),
                 F.col("start_ts").alias("t"), F.lit(1).alias("side"), F.lit(0).alias("self")),
    )).alias("e")).select("e.*")
    per_minute = ev.groupBy("a", "b", "day", "t", "side").agg(
        F.count(F.lit(1)).alias("n"), F.sum("self").alias("self"))
    # A return must start strictly after the outbound trip ends, so at equal minutes returns
    # sort before arrivals and do not count them.
    w = (Window.partitionBy("a", "b", "day")
         .orderBy("t", F.when(F.col("side") == 0, F.lit(1)).otherwise(F.lit(0)))
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    before = F.sum(F.when(F.col("side") == 0, F.col("n")).otherwise(F.lit(0))).over(w)
    rows = per_minute.withColumn("__before", before).where((F.col("side") == 1) | (F.col("self") > 0))
    contrib = F.when(F.col("side") == 1, F.col("n") * F.col("__before")).otherwise(-F.col("self"))
    counted = (rows.groupBy(F.col("a").alias("start_station"), F.col("b").alias("end_station"))
               .agg(F.sum(contrib).cast("bigint").alias("count"))
               .where(F.col("count") > 0))
    if k is None:
        return counted
    return counted.orderBy(F.col("count").desc(), "start_station", "end_station").limit(k)


def station_touch_counts(trips: DataFrame) -> DataFrame:
    """Per station name: ``degree`` (trips as src plus trips as dst, a loop counting twice) and
    ``neighbors`` (distinct other names sharing a trip in either direction).

    Trips are first collapsed to (src, dst) counts, so the fan-out touches each station pair once.
    """
    pair = trips.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n"))
    ends = pair.select(F.explode(F.array(
        F.struct(F.col("src").alias("station"), F.col("dst").alias("other"), "n"),
        F.struct(F.col("dst").alias("station"), F.col("src").alias("other"), "n"))).alias("e")
    ).select("e.*")
    return ends.groupBy("station").agg(
        F.sum("n").cast("bigint").alias("degree"),
        F.count_distinct(F.when(F.col("other") != F.col("station"), F.col("other")))
        .alias("neighbors"))


def least_connected(trips: DataFrame) -> DataFrame:
    """The station with the smallest degree (ties by name ascending), with its neighbours."""
    return station_touch_counts(trips).orderBy("degree", "station").limit(1) \
        .select("station", "degree", "neighbors")


def least_linked(trips: DataFrame) -> DataFrame:
    """The station that shares trips with the fewest other stations, but at least one (ties by
    name ascending), with their number."""
    return (station_touch_counts(trips).where(F.col("neighbors") > 0)
            .orderBy("neighbors", "station").limit(1).select("station", "neighbors"))


def hourly_traffic(trips: DataFrame, station: str) -> DataFrame:
    """Trips touching ``station`` counted by (src, dst, hour of start). The station filter is a
    plain predicate, so it runs before any shuffle."""
    touching = trips.where((F.col("src") == station) | (F.col("dst") == station))
    return (touching.groupBy("src", "dst", F.hour("start_ts").alias("start_hour"))
            .agg(F.count(F.lit(1)).alias("trips")))


def peak_hours(trips: DataFrame, station: str) -> DataFrame:
    """Busiest arrival hour (by ``end_ts``) and departure hour (by ``start_ts``) at a station,
    ties by the smaller hour; one row per direction that has trips."""
    arrivals = trips.where(F.col("dst") == station).select(
        F.lit("in").alias("direction"), F.hour("end_ts").alias("hour"))
    departures = trips.where(F.col("src") == station).select(
        F.lit("out").alias("direction"), F.hour("start_ts").alias("hour"))
    counts = (arrivals.unionByName(departures).groupBy("direction", "hour")
              .agg(F.count(F.lit(1)).alias("trips")))
    w = Window.partitionBy("direction").orderBy(F.col("trips").desc(), F.col("hour").asc())
    return (counts.withColumn("__r", F.row_number().over(w)).where(F.col("__r") == 1)
            .select(F.lit(station).alias("station"), "direction", "hour", "trips"))


def station_star(trips: DataFrame, station: str) -> tuple[DataFrame, DataFrame]:
    """The star around ``station``: spokes ``(src, dst, trips)`` (one per direction and
    neighbour) and its vertices (the station and every neighbour)."""
    spokes = (trips.where((F.col("src") == station) | (F.col("dst") == station))
              .groupBy("src", "dst").agg(F.count(F.lit(1)).alias("trips")))
    vertices = spokes.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    return spokes, vertices


def relay_chains(trips: DataFrame) -> DataFrame:
    """Two-hop motifs a->b->c ridden by one bike on one day: per (a, b, c), the number of
    ordered pairs of different trips (e1, e2) with the same ``bike_no``, ``e1.dst = e2.src``,
    ``e1.end_ts <= e2.start_ts`` and the same calendar day of ``e1.end_ts`` and
    ``e2.start_ts``.

    One pass over the trips. Each trip is an arrival at its dst (from a, at its end) and a
    departure from its src (to c, at its start), both keyed by (bike, day, station b);
    events collapse to per-minute counts. A window over (bike, day, b) gathers the set of
    origins a (at most one entry per station), each departure is repeated once per origin,
    and a running count of arrivals per (bike, day, b, a) in time order gives the pairs; the
    work per key is bounded by stations x minutes, never by trips squared. A loop trip that
    ends before it starts on one day would pair with itself; it is subtracted in the same
    aggregation.
    """
    self_pair = ((F.col("src") == F.col("dst")) & (F.col("end_ts") <= F.col("start_ts"))
                 & (F.to_date("end_ts") == F.to_date("start_ts"))).cast("int")
    none = F.lit(None).cast("string")
    ev = trips.select(F.explode(F.array(
        F.struct("bike_no", F.to_date("end_ts").alias("day"), F.col("dst").alias("b"),
                 F.col("src").alias("a"), none.alias("c"), F.col("end_ts").alias("t"),
                 F.lit(0).alias("side"), self_pair.alias("self")),
        F.struct("bike_no", F.to_date("start_ts").alias("day"), F.col("src").alias("b"),
                 none.alias("a"), F.col("dst").alias("c"), F.col("start_ts").alias("t"),
                 F.lit(1).alias("side"), F.lit(0).alias("self")),
    )).alias("e")).select("e.*").where(F.col("t").isNotNull())
    group = ["bike_no", "day", "b"]
    per_minute = ev.groupBy(*group, "a", "c", "t", "side").agg(
        F.count(F.lit(1)).alias("n"), F.sum("self").alias("self"))
    with_origins = per_minute.withColumn("__origins", F.collect_set("a").over(Window.partitionBy(*group)))
    spread = with_origins.withColumn("a", F.explode(
        F.when(F.col("side") == 1, F.col("__origins")).otherwise(F.array("a")))).drop("__origins")
    # Arrivals sort before departures at the same minute, since e1.end_ts <= e2.start_ts.
    w = (Window.partitionBy(*group, "a").orderBy("t", "side")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    before = F.sum(F.when(F.col("side") == 0, F.col("n")).otherwise(F.lit(0))).over(w)
    counted = spread.withColumn("__before", before).where((F.col("side") == 1) | (F.col("self") > 0))
    contrib = F.when(F.col("side") == 1, F.col("n") * F.col("__before")).otherwise(-F.col("self"))
    c = F.when(F.col("side") == 1, F.col("c")).otherwise(F.col("b"))
    return (counted.groupBy("a", "b", c.alias("c")).agg(F.sum(contrib).cast("bigint").alias("chains"))
            .where(F.col("chains") > 0))


def hours_weighted(trips: DataFrame, weight: str = "duration", scale: float = 3600.0) -> DataFrame:
    """Trips with ``weight`` = ``weight`` column / ``scale`` (seconds to hours by default)."""
    return trips.withColumn("weight", F.col(weight) / F.lit(scale))


def touching(trips: DataFrame, stations: Sequence[str]) -> DataFrame:
    """Trips with either end in ``stations``."""
    return trips.where(F.col("src").isin(list(stations)) | F.col("dst").isin(list(stations)))


def with_next_trip(trips: DataFrame, *columns: str) -> DataFrame:
    """Add ``next_<column>`` of the same bike's next trip (null after its last), by start and id."""
    by_start = Window.partitionBy("bike_no").orderBy("start_ts", "trip_id")
    return trips.select("*", *[F.lead(c).over(by_start).alias(f"next_{c}") for c in columns])


def relocations(trips: DataFrame) -> DataFrame:
    """How often bikes were moved from the terminal where a trip ended to another one where their
    next trip began. Trips without one of the two terminals count as no move."""
    return (with_next_trip(trips, "start_terminal")
            .where(F.col("next_start_terminal") != F.col("end_terminal"))
            .groupBy(F.col("end_terminal").alias("from_terminal"),
                     F.col("next_start_terminal").alias("to_terminal"))
            .agg(F.count(F.lit(1)).alias("relocations")))


def parked_bikes(trips: DataFrame) -> DataFrame:
    """How many bikes stood at each terminal after every change: ``terminal, at, change, bikes``.

    A bike stands where its trip ended until its next trip starts, wherever that is. The running
    counts are taken over ranges of (terminal, time), so a busy terminal is counted by many tasks.
    """
    stays = with_next_trip(trips, "start_ts").where(
        F.col("end_terminal").isNotNull()
        & (F.col("next_start_ts").isNull() | (F.col("next_start_ts") > F.col("end_ts"))))
    changes = stays.select(F.col("end_terminal").alias("terminal"), F.explode(F.array(
        F.struct(F.col("end_ts").alias("at"), F.lit(1).alias("change")),
        F.struct(F.col("next_start_ts").alias("at"), F.lit(-1).alias("change")))).alias("c"))
    changes = (changes.select("terminal", "c.*").where(F.col("at").isNotNull())
               .groupBy("terminal", "at").agg(F.sum("change").alias("change")))
    running = running_totals(changes, [F.col("terminal"), F.col("at")], ["change"])
    # The running total goes on from one terminal to the next: take off what came before.
    first = running.groupBy("terminal").agg(F.min(F.struct(
        "at", (F.col("change_cum") - F.col("change")).alias("before"))).alias("first"))
    return running.join(first, "terminal").select(
        "terminal", "at", "change", (F.col("change_cum") - F.col("first.before")).alias("bikes"))


def parking_peaks(parked: DataFrame, capacity: DataFrame, until: Column) -> DataFrame:
    """Per terminal of ``capacity`` (``terminal, docks``): the most bikes it held, since when, and
    the minutes during which it held more than it has docks, up to the time ``until``."""
    end = F.unix_seconds("until")
    clipped = F.least(F.unix_seconds("at"), end)
    over, was_over = F.col("bikes") > F.col("docks"), F.col("bikes") - F.col("change") > F.col("docks")
    # Time over capacity: ends of such times less their starts; one that goes on ends at ``until``.
    seconds = F.when(over & ~was_over, end - clipped).when(
        ~over & was_over, clipped - end).otherwise(0)
    return (parked.join(F.broadcast(capacity), "terminal").withColumn("until", until)
            .groupBy("terminal")
            .agg(F.max(F.struct("bikes", (-F.unix_micros("at")).alias("at"))).alias("peak"),
                 F.sum(seconds).alias("seconds"))
            .select("terminal", F.col("peak.bikes").alias("peak_bikes"),
                    F.timestamp_micros(-F.col("peak.at")).alias("peak_at"),
                    F.floor(F.col("seconds") / 60).alias("overfull_minutes")))
