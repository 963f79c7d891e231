"""Route shapes: vertices in order, edges, polylines, measures and lengths.

File order of shape rows means nothing; vertices are ordered by
``shape_pt_sequence`` (ties by latitude, then longitude) in a window per shape,
and a vertex equal to the one before it is dropped.  The cumulative length of
the path is a running sum in that order, so every vertex keeps the measure of
its own place on the path, also where the path retraces itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from transitlens.functions.geometry import planar_distance, point, utm_epsg, utm_zone
from transitlens.functions.projection import with_utm_length

SHAPE_KEYS = ["feed_id", "shape_id"]


def _ordered(shapes: DataFrame) -> tuple[DataFrame, W]:
    order = W.partitionBy(*SHAPE_KEYS).orderBy("shape_pt_sequence", "shape_pt_lat", "shape_pt_lon")
    return shapes.select(*SHAPE_KEYS, "shape_pt_sequence", "shape_pt_lat", "shape_pt_lon").distinct(), order


def shape_edges(shapes: DataFrame) -> DataFrame:
    """One row per pair of consecutive distinct shape rows, ``seq`` from the later vertex."""
    rows, order = _ordered(shapes)
    return (rows
            .withColumn("start_lat", F.lag("shape_pt_lat").over(order))
            .withColumn("start_lng", F.lag("shape_pt_lon").over(order))
            .filter(F.col("start_lat").isNotNull())
            .select(*SHAPE_KEYS, "start_lat", "start_lng",
                    F.col("shape_pt_sequence").alias("seq"),
                    F.col("shape_pt_lat").alias("end_lat"), F.col("shape_pt_lon").alias("end_lng")))


def shape_vertices(shapes: DataFrame) -> DataFrame:
    """Vertices of every shape with consecutive repeats dropped.

    Columns: ``vertex_idx`` (from 0), ``x``, ``y``, ``cum`` (planar length
    from the first vertex), ``edge_len`` (length of the edge to the next
    vertex, 0 for the last), ``total`` (length of the whole path) and
    ``n_points``.
    """
    rows, order = _ordered(shapes)
    prev_lat = F.lag("shape_pt_lat").over(order)
    prev_lon = F.lag("shape_pt_lon").over(order)
    kept = (rows
            .withColumn("repeat", (F.col("shape_pt_lat") == prev_lat) & (F.col("shape_pt_lon") == prev_lon))
            .filter(~F.coalesce(F.col("repeat"), F.lit(False)))
            .select(*SHAPE_KEYS, "shape_pt_sequence",
                    F.col("shape_pt_lon").alias("x"), F.col("shape_pt_lat").alias("y")))
    # One ordering for every window below, so the rows are sorted once per shape.
    by_idx = W.partitionBy(*SHAPE_KEYS).orderBy("shape_pt_sequence", "y", "x")
    whole = W.partitionBy(*SHAPE_KEYS)
    running = by_idx.rowsBetween(W.unboundedPreceding, W.currentRow)
    vertex_order = by_idx
    step = planar_distance(F.lag("x").over(by_idx), F.lag("y").over(by_idx), F.col("x"), F.col("y"))
    return (kept
            .withColumn("vertex_idx", (F.row_number().over(vertex_order) - 1).cast("int"))
            .withColumn("step", F.coalesce(step, F.lit(0.0)))
            .withColumn("cum", F.sum("step").over(running))
            .withColumn("edge_len", F.coalesce(
                planar_distance(F.col("x"), F.col("y"), F.lead("x").over(by_idx), F.lead("y").over(by_idx)),
                F.lit(0.0)))
            .withColumn("total", F.max("cum").over(whole))
            .withColumn("n_points", F.count(F.lit(1)).over(whole).cast("int"))
            .select(*SHAPE_KEYS, "vertex_idx", "x", "y", "cum", "edge_len", "total", "n_points"))


def shape_lines(shapes: DataFrame) -> DataFrame:
    """One polyline per shape with at least two points after dropping repeats.

    Besides ``geometry`` the row keeps, as plain double arrays in vertex
    order, ``vx`` and ``vy`` (coordinates), ``vcum`` (length travelled before
    the vertex) and ``vlen`` (length of the edge starting there), which the
    stop-snapping and cutting steps need.  A polyline is one geometry, so its
    vertices are gathered into one row per shape.
    """
    verts = shape_vertices(shapes).filter(F.col("n_points") >= 2)
    vertex = F.struct("vertex_idx", point(F.col("x"), F.col("y")).alias("p"), "cum", "edge_len")
    grouped = (verts.groupBy(*SHAPE_KEYS)
               .agg(F.sort_array(F.collect_list(vertex)).alias("verts"),
                    F.max("total").alias("total"),
                    F.max("n_points").alias("n_points")))
    return grouped.select(*SHAPE_KEYS, "n_points", F.col("verts.p").alias("geometry"),
                          F.col("verts.p.x").alias("vx"), F.col("verts.p.y").alias("vy"),
                          F.col("verts.cum").alias("vcum"), F.col("verts.edge_len").alias("vlen"),
                          "total")


def vertex_measures(shapes: DataFrame) -> DataFrame:
    """Fraction of the shape's length travelled to reach each vertex."""
    verts = shape_vertices(shapes).filter((F.col("n_points") >= 2) & (F.col("total") > 0))
    return verts.select(*SHAPE_KEYS, "vertex_idx", "x", "y",
                        (F.col("cum") / F.col("total")).alias("measure"))


def shape_lengths(shapes: DataFrame) -> DataFrame:
    """Length of every polyline in degrees and in metres in the UTM zone of its first point."""
    first = F.col("geometry")[0]
    lines = (shape_lines(shapes)
             .select(*SHAPE_KEYS, "n_points", F.col("total").alias("length_deg"), "geometry",
                     utm_zone(first["x"], first["y"]).alias("zone"), (first["y"] < 0).alias("south"))
             .withColumn("epsg", utm_epsg(F.col("zone"), F.col("geometry")[0]["y"])))
    measured = with_utm_length(lines, "geometry", "zone", "south", "length_m")
    return measured.select(*SHAPE_KEYS, "n_points", "length_deg", "epsg", "length_m")
