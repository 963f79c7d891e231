"""Properties: results ignore row order, partitioning and the other feeds present."""

from pyspark.sql import functions as F

from golden import DATE, golden_frames
from transitlens.compare import diff_rows, spark_rows
from transitlens.operators import frequency, segments
from transitlens.operators.services import DateRange
from transitlens.operators.shapes import shape_lengths
from transitlens.sources.tables import feed_from_frames


def shuffled_copy(frames, feed_id, parts):
    """The same feed under another id, rows in another order and partitioning."""
    return {name: df.withColumn("feed_id", F.lit(feed_id)).repartition(parts).orderBy(F.rand(7))
            for name, df in frames.items()}


def test_feeds_are_independent_and_order_free(spark):
    frames = golden_frames(spark)
    copy = shuffled_copy(frames, "g2", 3)
    both = feed_from_frames(spark, {n: frames[n].unionByName(copy[n]) for n in frames})
    alone = feed_from_frames(spark, frames)
    day = DateRange.of(DATE)
    for job in (lambda f: frequency.stop_frequency(f, day),
                lambda f: segments.route_segments(f, day),
                lambda f: segments.line_frequency(f, day)[1]):
        together = job(both)
        g1 = spark_rows(together.filter(F.col("feed_id") == "g1"))
        g2 = [("g1",) + r[1:] for r in spark_rows(together.filter(F.col("feed_id") == "g2"))]
        single = spark_rows(job(alone))
        assert not diff_rows(g1, single)
        assert not diff_rows(g2, single)


def test_segment_lengths_add_up_along_a_shape(spark):
    frames = golden_frames(spark)
    feed = feed_from_frames(spark, frames)
    lengths = segments.segment_lengths(segments.route_segments(feed, DateRange.of(DATE)))
    rows = lengths.filter(F.col("shape_id") == "H1").collect()
    assert {r.epsg for r in rows} == {32633}
    total = sum(r.distance_m for r in rows)
    # A and C are both on H1's vertices, so the segments cover the whole shape
    shape = [r for r in shape_lengths(frames["shapes"]).collect() if r.shape_id == "H1"][0]
    assert abs(total - shape.length_m) < 1e-6 * shape.length_m
