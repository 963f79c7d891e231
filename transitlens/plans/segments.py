"""Jobs over route shapes and stop-to-stop segments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlens.functions.windows import DEFAULT_CUTOFFS
from transitlens.operators import segments as seg
from transitlens.operators import shapes, travel_order
from transitlens.operators.frequency import line_stop_counts
from transitlens.operators.services import DEFAULT_DATE, DateRange
from transitlens.plans.stops import RANGE_FIRST, RANGE_LAST
from transitlens.session import reusable, run_folder
from transitlens.sources import layers
from transitlens.sources.tables import Feed, read_feed

ROUTE_SEGMENT_COLUMNS = ["feed_id", "service_date", "shape_id", "route_id", "route_short_name",
                         "direction_id", "stop_sequence", "start_stop_id", "end_stop_id",
                         "start_stop_name", "end_stop_name", "segment_id", "segment_name",
                         "start_measure", "geometry"]


def shape_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Straight edges between consecutive vertices of every shape."""
    return shapes.shape_edges(read_feed(spark, folder).shapes)


def shape_lines(spark: SparkSession, folder: str) -> DataFrame:
    """One ordered polyline per shape."""
    return shapes.shape_lines(read_feed(spark, folder).shapes).select(
        "feed_id", "shape_id", "n_points", "geometry")


def vertex_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Fraction of its shape's length at every vertex."""
    return shapes.vertex_measures(read_feed(spark, folder).shapes)


def shape_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Length of every shape in degrees and in metres."""
    return shapes.shape_lengths(read_feed(spark, folder).shapes)


def stop_patterns(spark: SparkSession, folder: str, date=DEFAULT_DATE) -> DataFrame:
    """Distinct stops each bus shape serves on ``date``."""
    return seg.stop_patterns(read_feed(spark, folder), DateRange.of(date))


def snapped_stops(spark: SparkSession, folder: str, date=DEFAULT_DATE) -> DataFrame:
    """Served stops projected onto their bus shape."""
    return seg.snapped_stops(read_feed(spark, folder), DateRange.of(date))


def route_segments(spark: SparkSession, folder: str, date=DEFAULT_DATE,
                   target: str | None = None) -> DataFrame:
    """Stop-to-stop segments of the bus shapes running on ``date``.

    Also written as a line layer below ``target``, by default a new folder in the shared folder.
    """
    days = DateRange.of(date)
    segments = seg.route_segments(read_feed(spark, folder), days)
    fields = layers.SEGMENT_LAYER_FIELDS | {"route_id": "route_id", "start_measure": "start_frac"}
    return layers.keep_layer(segments.select(*ROUTE_SEGMENT_COLUMNS), fields,
                             target or run_folder(spark, "route_segments"), layers.SEGMENT_ORDER, days)


def with_route_type(feed: Feed, segments: DataFrame) -> DataFrame:
    """Adds the route type of each segment's line (smallest type if rows disagree)."""
    types = (feed.routes.groupBy("feed_id", "route_id", "route_short_name")
             .agg(F.min("route_type").alias("route_type")))
    cond = ((segments["feed_id"] == types["feed_id"]) & (segments["route_id"] == types["route_id"])
            & segments["route_short_name"].eqNullSafe(types["route_short_name"]))
    return segments.join(types, cond).select(segments["*"], types["route_type"])


def route_segments_all_modes(spark: SparkSession, folder: str, date=DEFAULT_DATE) -> DataFrame:
    """Stop-to-stop segments for the lines of every mode."""
    feed = read_feed(spark, folder)
    segments = seg.route_segments(feed, DateRange.of(date), route_types=None)
    cols = ROUTE_SEGMENT_COLUMNS[:5] + ["route_type"] + ROUTE_SEGMENT_COLUMNS[5:]
    return with_route_type(feed, segments).select(*cols)


def segment_frequency(spark: SparkSession, folder: str, date=DEFAULT_DATE,
                      cutoffs=DEFAULT_CUTOFFS) -> DataFrame:
    """Per-line visit counts at each segment's start, per window."""
    per_line, _, _ = seg.line_frequency(read_feed(spark, folder), DateRange.of(date), cutoffs)
    return per_line.select(*seg.SEGMENT_FREQUENCY_COLUMNS)


def all_lines_segment_frequency(spark: SparkSession, folder: str, date=DEFAULT_DATE,
                                cutoffs=DEFAULT_CUTOFFS, target: str | None = None) -> DataFrame:
    """Per-line segment frequency plus one all-lines total per segment and window.

    Also written as a line layer below ``target``, by default a new folder in the shared folder.
    """
    days = DateRange.of(date)
    per_line, totals, _ = seg.line_frequency(read_feed(spark, folder), days, cutoffs)
    return layers.keep_layer(seg.with_all_lines(per_line, totals, ordered=True), layers.LINE_LAYER_FIELDS,
                             target or run_folder(spark, "segment_frequency"), [seg.RECORD_ORDER], days)


def segment_frequency_all_modes(spark: SparkSession, folder: str, date=DEFAULT_DATE,
                                cutoffs=DEFAULT_CUTOFFS) -> DataFrame:
    """Per-line and all-lines segment frequency for every mode."""
    per_line, totals, _ = seg.line_frequency(read_feed(spark, folder), DateRange.of(date), cutoffs,
                                             route_types=None)
    return seg.with_all_lines(per_line, totals)


def all_lines_headway(spark: SparkSession, folder: str, date=DEFAULT_DATE,
                      cutoffs=DEFAULT_CUTOFFS) -> DataFrame:
    """All-lines totals per segment and window with whole minutes between vehicles."""
    _, totals, _ = seg.line_frequency(read_feed(spark, folder), DateRange.of(date), cutoffs)
    return seg.all_lines_headway(totals)


def busiest_segments(spark: SparkSession, folder: str, date=DEFAULT_DATE, k: int = 10) -> DataFrame:
    """The ``k`` segments of every feed with the most bus trips of all lines together."""
    _, totals, _ = seg.line_frequency(read_feed(spark, folder), DateRange.of(date))
    return seg.busiest_segments(totals, k)


def segment_frequency_date_range(spark: SparkSession, folder: str, first=RANGE_FIRST,
                                 last=RANGE_LAST, cutoffs=DEFAULT_CUTOFFS) -> DataFrame:
    """All-lines segment totals for every date of ``[first, last]``."""
    _, totals, _ = seg.line_frequency(read_feed(spark, folder), DateRange.of(first, last), cutoffs, paths=False)
    return totals.select("feed_id", "service_date", "segment_id", "segment_name", "window",
                         "ntrips", "frequency")


def segment_lines(spark: SparkSession, folder: str, date=DEFAULT_DATE) -> DataFrame:
    """The bus lines running along each segment."""
    return seg.segment_lines(seg.route_segments(read_feed(spark, folder), DateRange.of(date)))


def segment_frequency_by_trip(spark: SparkSession, folder: str, date=DEFAULT_DATE,
                              cutoffs=DEFAULT_CUTOFFS) -> DataFrame:
    """Real traversals between consecutive stops of running bus trips."""
    return seg.trip_segment_frequency(read_feed(spark, folder), DateRange.of(date), cutoffs)


def utm_zones(spark: SparkSession, folder: str, date=DEFAULT_DATE) -> DataFrame:
    """The UTM coordinate system of every feed."""
    return seg.utm_zones(seg.route_segments(read_feed(spark, folder), DateRange.of(date)))


def segment_lengths(spark: SparkSession, folder: str, date=DEFAULT_DATE) -> DataFrame:
    """Length in metres of every stop-to-stop segment."""
    lengths = seg.segment_lengths(seg.route_segments(read_feed(spark, folder), DateRange.of(date)))
    return lengths.select("feed_id", "service_date", "shape_id", "route_id", "direction_id",
                          "stop_sequence", "start_stop_id", "segment_id", "epsg", "distance_m")


def line_lengths(spark: SparkSession, folder: str, date=DEFAULT_DATE) -> DataFrame:
    """Length in kilometres of every bus line, direction and shape."""
    lengths = seg.segment_lengths(seg.route_segments(read_feed(spark, folder), DateRange.of(date)))
    return seg.line_lengths(lengths)


def line_vehicle_km(spark: SparkSession, folder: str, date=DEFAULT_DATE) -> DataFrame:
    """Scheduled bus vehicle-kilometres per line and direction."""
    feed = read_feed(spark, folder)
    days = DateRange.of(date)
    lengths = seg.segment_lengths(seg.route_segments(feed, days))
    return seg.line_vehicle_km(lengths, line_stop_counts(feed, days, DEFAULT_CUTOFFS))


def travel_order_segments(spark: SparkSession, folder: str, date=DEFAULT_DATE, set_aside: str | None = None) -> DataFrame:
    """Segments of bus shapes in the order in which trips travel them, per list of stops.

    Lists that don't fit their shape are written below ``set_aside``, by default a new folder in
    the shared folder.
    """
    matched = reusable(travel_order.matched_lists(read_feed(spark, folder), DateRange.of(date)))
    (matched.filter(F.col("places").isNull()).select("feed_id", "service_date", "shape_id", "stops", "ntrips")
     .write.mode("overwrite").parquet(set_aside or run_folder(spark, "unfit_stop_lists")))
    return travel_order.travel_order_segments(matched)
