"""Stop-to-stop segments cut from route shapes, and how often they are served.

Work on geometry is done once per shape and stop, never per trip or date:
trips first collapse to distinct patterns ``(shape, stop_sequence, stop, line,
direction)``, only shapes that running trips use are built, and each stop of a
shape meets its polyline in one join.  Snapping a stop to the nearest
point of the polyline is evaluated for whole Arrow batches of such rows with
NumPy, so stop and edge pairs never become rows of their own, and segments
are cut from the vertex arrays with ``slice``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql import types as T

from transitlens.functions.geometry import point, utm_epsg, utm_zone
from transitlens.functions.projection import with_utm_length
from transitlens.functions.nearest import VERTEX_COLUMNS, nearest_batches
from transitlens.functions.windows import (DEFAULT_CUTOFFS, headway_minutes, per_hour, placed,
                                           window_label, window_length_s, window_table)
from transitlens.functions.times import to_seconds
from transitlens.operators.frequency import in_windows, served_stops, sorted_names, top_k, visits_of_lines
from transitlens.operators.services import DateRange
from transitlens.operators.shapes import shape_lines
from transitlens.operators.trips import BUS_ROUTE_TYPES, mode_trips, trip_kinds
from transitlens.operators.visits import STOP_TIME_COLUMNS, canonical_stops
from transitlens.session import reusable
from transitlens.sources.tables import Feed

PATTERN_KEYS = ["feed_id", "service_date", "shape_id", "stop_sequence", "stop_id", "route_id",
                "route_short_name", "direction_id"]

# Order of stops along a shape, and of segment rows when one must be chosen.
ALONG_SHAPE = ["measure", "stop_sequence", "route_id", "direction_id", "stop_id"]
FIRST_SEGMENT = ["shape_id", "start_measure", "stop_sequence", "route_id", "direction_id",
                 "start_stop_id"]

SNAP_KEYS = ["feed_id", "shape_id", "stop_id"]

ALL_LINES_ID, ALL_LINES_NAME, ALL_DIRECTIONS = "ALL_LINES", "All lines", "NA"


def shaped_trips(feed: Feed, days: DateRange,
                 route_types: Sequence[int] | None = BUS_ROUTE_TYPES) -> DataFrame:
    """Running trips that have a shape."""
    return mode_trips(feed, days, route_types).filter(F.col("shape_id").isNotNull())


def pattern_ids(feed: Feed, kinds: DataFrame, runs: DataFrame) -> DataFrame:
    """Distinct stop patterns of trips that have a shape, whatever their times (see ``trip_kinds``)."""
    return (feed.stop_times.select("feed_id", "trip_id", "stop_sequence", "stop_id")
            .join(kinds, ["feed_id", "trip_id"])
            .select("feed_id", "kind", "stop_sequence", "stop_id").distinct()
            .join(runs, ["feed_id", "kind"])
            .select(*PATTERN_KEYS)
            .distinct())


def shaped_kinds(feed: Feed, days: DateRange, route_types: Sequence[int] | None) -> tuple[DataFrame, DataFrame]:
    """Kinds of running trips and what they run as, where that has a shape."""
    kinds, runs = trip_kinds(feed, days, route_types, ["shape_id", "route_id", "route_short_name", "direction_id"])
    return kinds, runs.filter(F.col("shape_id").isNotNull())


def stop_patterns(feed: Feed, days: DateRange,
                  route_types: Sequence[int] | None = BUS_ROUTE_TYPES) -> DataFrame:
    """Distinct stops each shape serves, with line, direction, sequence and stop name."""
    names = feed.stops.select("feed_id", "stop_id", "stop_name").distinct()
    return (pattern_ids(feed, *shaped_kinds(feed, days, route_types))
            .join(names, ["feed_id", "stop_id"])
            .select("feed_id", "service_date", "shape_id", "stop_sequence", "stop_id", "route_id",
                    "route_short_name", "direction_id", "stop_name")
            .distinct())


def used_lines(feed: Feed, trips: DataFrame) -> DataFrame:
    """Polylines of the shapes the trips use; other shapes are never built."""
    used = trips.select("feed_id", "shape_id").distinct()
    return shape_lines(feed.shapes.join(used, ["feed_id", "shape_id"], "left_semi"))


def snap_stops(patterns: DataFrame, stops: DataFrame, lines: DataFrame) -> DataFrame:
    """Pattern rows with the measure, snapped point and distance of their stop on the shape.

    The place depends on shape and stop alone, so the dates, lines and sequences of a stop
    wait in one array beside it, which the date range and the lines of a shape bound.
    Each stop meets its shape's vertex arrays in one join; the nearest
    edge is then found for whole Arrow batches with NumPy, so stop and edge
    pairs never become rows.  Also returns the winning ``edge`` and ``t``.
    """
    uses = [c for c in patterns.columns if c not in SNAP_KEYS]
    located = (patterns.groupBy(*SNAP_KEYS).agg(F.collect_list(F.struct(*uses)).alias("uses"))
               .join(stops.select("feed_id", "stop_id", "stop_lat", "stop_lon"), ["feed_id", "stop_id"])
               .filter(F.col("stop_lat").isNotNull() & F.col("stop_lon").isNotNull())
               .withColumnRenamed("stop_lon", "px").withColumnRenamed("stop_lat", "py")
               .join(lines.select("feed_id", "shape_id", *VERTEX_COLUMNS, "total"),
                     ["feed_id", "shape_id"]))
    fields = [f for f in located.schema.fields if f.name not in VERTEX_COLUMNS]
    schema = T.StructType(fields + [T.StructField("edge", T.IntegerType()),
                                    T.StructField("t", T.DoubleType()),
                                    T.StructField("measure", T.DoubleType()),
                                    T.StructField("snap_x", T.DoubleType()),
                                    T.StructField("snap_y", T.DoubleType()),
                                    T.StructField("snap_dist", T.DoubleType())])
    snapped = located.mapInArrow(nearest_batches, schema)
    return snapped.select(*SNAP_KEYS, "edge", "t", "measure", "snap_dist",
                          point(F.col("snap_x"), F.col("snap_y")).alias("snap"), F.inline("uses"))


def snapped_stops(feed: Feed, days: DateRange,
                  route_types: Sequence[int] | None = BUS_ROUTE_TYPES) -> DataFrame:
    patterns = stop_patterns(feed, days, route_types)
    lines = used_lines(feed, shaped_trips(feed, days, route_types))
    return (snap_stops(patterns, canonical_stops(feed.stops), lines)
            .select("feed_id", "service_date", "shape_id", "stop_sequence", "stop_id", "route_id",
                    "direction_id", "measure", "snap", "snap_dist"))


def segment_path(geometry: Column, vcum: Column, total: Column, start: Column, end: Column) -> Column:
    """Start snap, the shape's vertices strictly between the two measures, end snap.

    ``start`` and ``end`` carry the snap point ``p``, its measure ``m`` and its
    ``edge``.  Measures grow along the shape, so the vertices between form one
    run of indexes: after the start edge (skipping its end vertex if the snap
    lies on it) up to the end edge's first vertex (skipped if the snap lies on
    it).  The run is cut with ``slice``, without visiting other vertices.
    """
    after = start["edge"] + 1
    lo = F.when(F.get(vcum, after) / total > start["m"], after).otherwise(after + 1)
    hi = F.when(F.get(vcum, end["edge"]) / total < end["m"], end["edge"]).otherwise(end["edge"] - 1)
    between = F.slice(geometry, lo + 1, F.greatest(hi - lo + 1, F.lit(0)))
    return F.concat(F.array(start["p"]), between, F.array(end["p"]))


def each_date(segments: DataFrame) -> DataFrame:
    """One row per segment and date from rows that hold their ``dates``."""
    return segments.withColumn("service_date", F.explode("dates")).drop("dates")


def route_segments(feed: Feed, days: DateRange,
                   route_types: Sequence[int] | None = BUS_ROUTE_TYPES) -> DataFrame:
    """Consecutive stops along each shape paired into segments with their path, per date."""
    return each_date(dated_segments(feed, days, route_types))


def dated_segments(feed: Feed, days: DateRange,
                   route_types: Sequence[int] | None = BUS_ROUTE_TYPES) -> DataFrame:
    """As ``route_segments``, with the ``dates`` of each segment in one row.

    What runs is needed twice and is worked out once.
    """
    kinds, runs = shaped_kinds(feed, days, route_types)
    runs = reusable(runs)
    return cut_segments(feed, pattern_ids(feed, kinds, runs), runs)


def cut_segments(feed: Feed, patterns: DataFrame, runs: DataFrame) -> DataFrame:
    """The ``dated_segments`` of stop patterns on the shapes of ``runs``.

    Dates on which a shape has the same patterns are worked out as one.  Stops of all patterns on a shape are ordered by measure (ties by
    stop_sequence, route_id, direction_id, stop_id, nulls first) and each is
    paired with the next; the last has no segment.  The window runs on slim
    rows; the path is cut afterwards from the shape's vertices.  The polylines are needed twice and are worked out once.
    """
    own = [c for c in PATTERN_KEYS if c not in ("feed_id", "service_date", "shape_id")]
    patterns = (patterns
                .groupBy("feed_id", "shape_id", "service_date").agg(F.sort_array(F.collect_list(F.struct(*own))).alias("patterns"))
                .groupBy("feed_id", "shape_id", "patterns").agg(F.sort_array(F.collect_list("service_date")).alias("dates"))
                .select("feed_id", "shape_id", "dates", F.inline("patterns")))
    lines = reusable(used_lines(feed, runs))
    stops = canonical_stops(feed.stops)
    snapped = snap_stops(patterns, stops, lines).join(
        stops.select("feed_id", "stop_id", "stop_name"), ["feed_id", "stop_id"])
    along = W.partitionBy("feed_id", "dates", "shape_id").orderBy(*ALONG_SHAPE)
    here = F.struct(F.col("stop_id").alias("id"), F.col("stop_name").alias("name"),
                    F.col("measure").alias("m"), F.col("snap").alias("p"), F.col("edge").alias("edge"))
    pairs = (snapped.withColumn("here", here).withColumn("next", F.lead("here").over(along))
             .filter(F.col("next").isNotNull()))
    shaped = pairs.join(lines.select("feed_id", "shape_id", "geometry", "vcum", "total"),
                        ["feed_id", "shape_id"])
    return shaped.select(
        "feed_id", "dates", "shape_id", "route_id", "route_short_name", "direction_id",
        "stop_sequence", F.col("here.id").alias("start_stop_id"),
        F.col("next.id").alias("end_stop_id"), F.col("here.name").alias("start_stop_name"),
        F.col("next.name").alias("end_stop_name"),
        F.concat(F.col("here.id"), F.lit(" - "), F.col("next.id")).alias("segment_id"),
        F.concat(F.col("here.name"), F.lit(" - "), F.col("next.name")).alias("segment_name"),
        F.col("here.m").alias("start_measure"),
        segment_path(F.col("geometry"), F.col("vcum"), F.col("total"), F.col("here"),
                     F.col("next")).alias("geometry"))


SEGMENT_FREQUENCY_COLUMNS = ["feed_id", "service_date", "route_id", "route_short_name",
                             "direction_id", "segment_id", "segment_name", "start_stop_id",
                             "end_stop_id", "start_stop_name", "end_stop_name", "window",
                             "ntrips", "frequency", "geometry"]


def segment_frequency(segments: DataFrame, counts: DataFrame) -> DataFrame:
    """Visit counts at each segment's start stop, attached to every segment of that line.

    Every branch leaving a stop gets the stop's full count; segments that are alike in all
    columns of the result, geometry included, are one before the counts of the windows join.
    """
    of_segment = [c for c in SEGMENT_FREQUENCY_COLUMNS if c not in ("window", "ntrips", "frequency")]
    return with_counts(segments.select(*of_segment).distinct(), counts)


def with_counts(segments: DataFrame, counts: DataFrame) -> DataFrame:
    """Distinct segments with the visits at their start stop, per window."""
    joined = segments.join(
        counts.withColumnRenamed("stop_id", "start_stop_id"),
        ["feed_id", "service_date", "route_id", "route_short_name", "direction_id", "start_stop_id"])
    return joined.select(*SEGMENT_FREQUENCY_COLUMNS, "window_idx")


def first_segments(segments: DataFrame, paths: bool = True) -> DataFrame:
    """One row per segment id and date: the segment row first in shape order, without its path if not needed."""
    first = F.min(F.struct(*[F.col(c) for c in FIRST_SEGMENT],
                           "segment_name", "end_stop_id", "start_stop_name", "end_stop_name",
                           *(["geometry"] if paths else [])))
    return (segments.groupBy("feed_id", "service_date", "segment_id").agg(first.alias("f"))
            .select("feed_id", "service_date", "segment_id", "f.*"))


def segment_totals(per_line: DataFrame, segments: DataFrame, windows_length: Column, paths: bool = True) -> DataFrame:
    """All-lines totals per segment and window with the first segment row's names and path."""
    sums = (per_line.groupBy("feed_id", "service_date", "segment_id", "window_idx", "window")
            .agg(F.sum("ntrips").alias("ntrips")))
    return (sums.join(first_segments(segments, paths), ["feed_id", "service_date", "segment_id"])
            .withColumn("length_s", windows_length)
            .select("feed_id", "service_date",
                    F.lit(ALL_LINES_ID).alias("route_id"), F.lit(ALL_LINES_NAME).alias("route_short_name"),
                    F.lit(ALL_DIRECTIONS).alias("direction_id"),
                    "segment_id", "segment_name", "start_stop_id", "end_stop_id",
                    "start_stop_name", "end_stop_name", "window", "ntrips",
                    per_hour(F.col("ntrips"), F.col("length_s")).alias("frequency"),
                    *(["geometry"] if paths else []), "window_idx", "length_s",
                    F.col("direction_id").alias("first_direction"), "stop_sequence"))


def line_frequency(feed: Feed, days: DateRange, cutoffs: Sequence[float] = DEFAULT_CUTOFFS,
                   route_types: Sequence[int] | None = BUS_ROUTE_TYPES,
                   paths: bool = True,
                   served: tuple[DataFrame, DataFrame] | None = None) -> tuple[DataFrame, DataFrame, list]:
    """Per-line segment frequency and the all-lines totals, sharing one segment table.

    The totals have no ``geometry`` without ``paths``.  ``served`` is what ``served_stops`` gave for the
    same feed, dates, windows and route types, if that is at hand.
    """
    windows = window_table(cutoffs)
    at_stops, runs = served or served_stops(feed, days, cutoffs, route_types)
    shaped = runs.filter(F.col("shape_id").isNotNull())
    patterns = (at_stops.select("kind", "stop_sequence", "stop_id").distinct()
                .join(shaped, "kind").select(*PATTERN_KEYS).distinct())
    counts = reusable(visits_of_lines(in_windows(at_stops, "n_visits"), runs, cutoffs))
    alike = [c for c in SEGMENT_FREQUENCY_COLUMNS if c not in ("service_date", "window", "ntrips", "frequency")]
    # paths are long, so rows that are alike meet once for both results
    once = reusable(cut_segments(feed, patterns, shaped).groupBy(*alike)
                    .agg(F.collect_list(F.struct("dates", "shape_id", "start_measure", "stop_sequence")).alias("uses")))
    dated = once.select(*alike, F.array_distinct(F.flatten("uses.dates")).alias("dates"))
    per_line = with_counts(each_date(dated), counts)
    totals = segment_totals(per_line, each_date(once.select(*alike, F.inline("uses"))),
                            window_length_s(F.col("window_idx"), windows), paths)
    return per_line, totals, windows


# Column of ``with_all_lines`` that orders the records of a written layer.
RECORD_ORDER = "record_order"


def with_all_lines(per_line: DataFrame, totals: DataFrame, ordered: bool = False) -> DataFrame:
    """Per-line rows (direction as text) followed by the all-lines totals; no null geometry.

    With ``ordered`` a further column ``record_order`` sorts a layer: lines by route, direction and
    window, then totals by their segment's own direction, window and place along the line.
    """
    def select(rows: DataFrame, kind: int, route: Column, direction: Column, sequence: Column) -> DataFrame:
        order = F.struct(F.lit(kind).alias("kind"), route.alias("route"), direction.alias("direction"),
                         F.col("window_idx").alias("window"), sequence.alias("sequence"), F.col("segment_id").alias("segment"))
        more = [order.alias(RECORD_ORDER)] if ordered else []
        return rows.withColumn("direction_id", F.col("direction_id").cast("string")).select(*SEGMENT_FREQUENCY_COLUMNS, *more)

    none = F.lit(None)
    return (select(per_line, 0, F.col("route_id"), F.col("direction_id").cast("bigint"), none.cast("bigint"))
            .unionByName(select(totals, 1, none.cast("string"), F.col("first_direction"), F.col("stop_sequence")))
            .filter(F.col("geometry").isNotNull()))


def all_lines_headway(totals: DataFrame) -> DataFrame:
    return totals.select("feed_id", "service_date", "segment_id", "segment_name", "start_stop_id",
                         "end_stop_id", "window", "ntrips", "frequency",
                         headway_minutes(F.col("ntrips"), F.col("length_s")).alias("min_per_trip"),
                         "geometry")


def busiest_segments(totals: DataFrame, k: int = 10) -> DataFrame:
    ranked = top_k(totals, ["feed_id", "service_date"],
                   [F.col("ntrips").desc(), F.col("segment_id").asc()], k)
    return ranked.select("feed_id", "service_date", "rank", "segment_id", "segment_name", "ntrips")


def segment_lines(segments: DataFrame) -> DataFrame:
    """Lines, routes and shapes running along each segment."""
    segments = reusable(segments)
    stats = (segments.groupBy("feed_id", "service_date", "segment_id")
             .agg(F.collect_set("route_short_name").alias("names"),
                  F.count_distinct("route_id").alias("n_routes"),
                  F.count_distinct("shape_id").alias("n_shapes")))
    names = first_segments(segments).select("feed_id", "service_date", "segment_id", "segment_name")
    return (stats.join(names, ["feed_id", "service_date", "segment_id"])
            .select("feed_id", "service_date", "segment_id", "segment_name",
                    sorted_names(F.col("names")).alias("lines"),
                    F.size("names").cast("bigint").alias("n_lines"), "n_routes", "n_shapes"))


def utm_zones(segments: DataFrame) -> DataFrame:
    """The UTM zone of every feed and date, from the first point of its first segment."""
    first = F.min(F.struct(*[F.col(c) for c in FIRST_SEGMENT],
                           F.col("geometry")[0].alias("p")))
    picked = segments.groupBy("feed_id", "service_date").agg(first.alias("f"))
    lon, lat = F.col("f.p.x"), F.col("f.p.y")
    return (picked
            .withColumn("utm_zone", utm_zone(lon, lat))
            .select("feed_id", "service_date", "utm_zone",
                    F.when(lat >= 0, F.lit("N")).otherwise(F.lit("S")).alias("hemisphere"),
                    utm_epsg(F.col("utm_zone"), lat).alias("epsg")))


def segment_lengths(segments: DataFrame) -> DataFrame:
    """Segments with ``epsg`` and ``distance_m``, measured in their feed's UTM zone."""
    segments = reusable(segments)
    zones = utm_zones(segments).withColumn("south", F.col("hemisphere") == "S")
    joined = segments.join(zones, ["feed_id", "service_date"])
    return with_utm_length(joined, "geometry", "utm_zone", "south", "distance_m")


def line_lengths(lengths: DataFrame) -> DataFrame:
    return (lengths.groupBy("feed_id", "service_date", "route_id", "direction_id", "shape_id")
            .agg(F.count(F.lit(1)).alias("n_segments"),
                 F.count(F.when(F.col("start_stop_id") == F.col("end_stop_id"), 1)).alias("zero_length"),
                 (F.sum("distance_m") / 1000).alias("length_km")))


def line_vehicle_km(lengths: DataFrame, counts: DataFrame) -> DataFrame:
    """Vehicle-kilometres per line and direction: visits at each segment's start × its length."""
    per_stop = (counts.groupBy("feed_id", "service_date", "route_id", "route_short_name",
                               "direction_id", "stop_id")
                .agg(F.sum("ntrips").alias("v")))
    joined = (lengths.withColumnRenamed("start_stop_id", "stop_id")
              .join(per_stop, ["feed_id", "service_date", "route_id", "route_short_name",
                               "direction_id", "stop_id"])
              .filter(F.col("v") > 0))
    return (joined.groupBy("feed_id", "service_date", "route_id", "direction_id")
            .agg(F.sum("v").alias("visits"),
                 F.sum(F.col("v") * F.col("distance_m") / 1000).alias("vehicle_km")))


def trip_segment_frequency(feed: Feed, days: DateRange,
                           cutoffs: Sequence[float] = DEFAULT_CUTOFFS,
                           route_types: Sequence[int] | None = BUS_ROUTE_TYPES) -> DataFrame:
    """Real traversals between consecutive stops of each running trip, per line and window.

    Each distinct visit pairs with the trip's visit of the next larger
    stop_sequence; the window comes from the start visit's departure.  Visits that share a
    sequence are one row until then, so each trip is walked through once.
    """
    windows = window_table(cutoffs)
    trips = (mode_trips(feed, days, route_types)
             .filter(F.col("route_short_name").isNotNull() & F.col("direction_id").isNotNull())
             .select("feed_id", "service_date", "trip_id", "route_id", "route_short_name",
                     "direction_id").distinct())
    visits = (feed.stop_times.select(*STOP_TIME_COLUMNS)
              .join(trips.select("feed_id", "trip_id"), ["feed_id", "trip_id"], "left_semi").distinct())
    by_trip = W.partitionBy("feed_id", "trip_id").orderBy("stop_sequence")
    paired = (visits.filter(F.col("stop_sequence").isNotNull())
              .groupBy("feed_id", "trip_id", "stop_sequence")
              .agg(F.min(F.struct("stop_id")).alias("first"),
                   F.collect_list(F.struct("stop_id", "departure_time")).alias("visits"))
              .withColumn("next", F.lead("first").over(by_trip))
              .filter(F.col("next").isNotNull())
              .select("feed_id", "trip_id", "next", F.inline("visits"))
              .withColumn("window_idx", placed(to_seconds(F.col("departure_time")), cutoffs,
                                               windows)["idx"])
              .filter(F.col("window_idx").isNotNull())
              .select("feed_id", "trip_id", F.col("stop_id").alias("start_stop_id"),
                      F.col("next.stop_id").alias("end_stop_id"), "window_idx"))
    length = window_length_s(F.col("window_idx"), windows)
    return (paired.join(trips, ["feed_id", "trip_id"])
            .groupBy("feed_id", "service_date", "route_id", "route_short_name", "direction_id",
                     "start_stop_id", "end_stop_id", "window_idx")
            .agg(F.count(F.lit(1)).alias("ntrips"))
            .select("feed_id", "service_date", "route_id", "route_short_name", "direction_id",
                    "start_stop_id", "end_stop_id",
                    F.concat(F.col("start_stop_id"), F.lit(" - "), F.col("end_stop_id")).alias("segment_id"),
                    window_label(F.col("window_idx"), windows).alias("window"), "ntrips",
                    per_hour(F.col("ntrips"), length).alias("frequency")))
