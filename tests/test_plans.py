"""Physical plans of the main jobs: no pair explosions, filters at the scan, Python only where intended."""

import pytest

from golden import DATE, golden_feed
from transitlens.operators import frequency, quality, reach, segments, visits
from transitlens.operators.services import DateRange
from transitlens.sources.tables import Feed, read_feed


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def feed(spark):
    return golden_feed(spark)


def test_stop_frequency_plan(feed):
    text = plan_text(frequency.stop_frequency(feed, DateRange.of(DATE)))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "PythonUDF", "MapInArrow",
                "MapInPandas", "BatchEvalPython"):
        assert bad not in text, bad


def test_segment_plans_have_no_pair_explosion(feed):
    day = DateRange.of(DATE)
    for df in (segments.route_segments(feed, day), segments.line_frequency(feed, day)[1]):
        text = plan_text(df)
        assert "CartesianProduct" not in text
        assert "BroadcastNestedLoopJoin" not in text


def scans(df, column):
    """Scans of stored tables that read a column, before parts that are equal are shared."""
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    return sum(column in line and "Relation" in line for line in plan.splitlines())


def test_stop_times_are_read_once(spark, sf_dir):
    feed, day = read_feed(spark, sf_dir), DateRange.of(DATE)
    assert scans(segments.route_segments(feed, day), "stop_sequence") == 1
    assert scans(quality.feed_validation(feed), "departure_time") == 1


def above(df, column):
    """Steps above the scan that reads a column, from the scan upwards."""
    lines = df._jdf.queryExecution().optimizedPlan().toString().splitlines()
    depths = [len(line) - len(line.lstrip(" :+-")) for line in lines]
    at = next(i for i, line in enumerate(lines) if column in line and ("Relation" in line or "LogicalRDD" in line))
    depth = depths[at]
    for i in reversed(range(at)):
        if depths[i] < depth:
            depth = depths[i]
            yield lines[i]


def test_visits_are_counted_before_they_meet_the_dates(spark, sf_dir):
    feed, week = read_feed(spark, sf_dir), DateRange.of("2023-12-20", "2023-12-27")
    for df in (frequency.stop_frequency(feed, week), frequency.line_stop_counts(feed, week)):
        first = next(line for line in above(df, "departure_time") if "Aggregate" in line)
        assert "count" in first and "service_date" not in first


def moves(df, column):
    """Shuffles that rows of the scan which reads a column pass, before the run adapts the plan."""
    lines = plan_text(df).splitlines()
    depths = [len(line) - len(line.lstrip(" :+-")) for line in lines]
    at = next(i for i, line in enumerate(lines) if "ReadSchema" in line and column in line[line.index("ReadSchema"):])
    depth, found = depths[at], []
    for i in reversed(range(at)):
        if depths[i] < depth:
            depth = depths[i]
            found.append(lines[i])
    return [line for line in found if "Exchange" in line and "Broadcast" not in line]


def test_validated_rows_move_once(spark, sf_dir):
    assert len(moves(quality.feed_validation(read_feed(spark, sf_dir)), "departure_time")) == 1


def test_parsed_visits_are_compared_within_their_trip(spark, sf_dir):
    parsed = visits.stop_time_seconds(read_feed(spark, sf_dir).stop_times)
    assert len(moves(parsed, "departure_time")) == 1
    # no task keeps a table of all its rows, and tasks are not joined by their compressed size
    assert "HashAggregate" not in plan_text(parsed) and "REPARTITION_BY_NUM" in plan_text(parsed)


def test_tasks_that_count_visits_stay_small(spark, sf_dir):
    feed, day = read_feed(spark, sf_dir), DateRange.of(DATE)
    for df in (frequency.stop_frequency(feed, day), frequency.line_stop_counts(feed, day)):
        # tasks are not joined by their compressed size
        assert any("REPARTITION_BY_NUM" in line for line in moves(df, "departure_time"))


def test_modes_of_stops_are_counted_in_tasks_that_stay_small(spark, sf_dir):
    found = frequency.stop_mode_mix(read_feed(spark, sf_dir), DateRange.of(DATE))
    assert any("REPARTITION_BY_NUM" in line for line in moves(found, "departure_time"))


def test_a_stop_is_snapped_once_for_all_dates(feed):
    text = plan_text(segments.route_segments(feed, DateRange.of(DATE)))
    below = text[text.index("MapInArrow"):]
    assert "collect_list" in below
    before = text[:text.index("MapInArrow")]
    assert "inline(uses" in before


def test_scans_read_what_the_job_needs(spark, sf_dir):
    text = plan_text(frequency.stop_frequency(read_feed(spark, sf_dir), DateRange.of(DATE)))
    reads = {line[line.index("ReadSchema"):] for line in text.splitlines() if "ReadSchema" in line}
    assert "ReadSchema: struct<feed_id:string,trip_id:string,departure_time:string,stop_id:string>" in reads
    # routes of other modes are left out where they are stored
    assert any("In(route_type, [3,700])" in line and "PushedFilters" in line for line in text.splitlines())


def test_paths_of_segments_are_made_distinct_once_for_all_windows(feed):
    day = DateRange.of(DATE)
    found = segments.segment_frequency(segments.route_segments(feed, day),
                                       frequency.line_stop_counts(feed, day, (0, 6, 12, 24)))
    above = plan_text(found).split("Join", 1)[0]
    assert "HashAggregate" not in above and "SortAggregate" not in above


def test_top_k_is_limited_before_the_shuffle(feed):
    text = plan_text(frequency.busiest_stops(frequency.stop_frequency(feed, DateRange.of(DATE)), 10))
    assert "WindowGroupLimit" in text
    partial = text.index("row_number(), 10, Partial")
    final = text.index("row_number(), 10, Final")
    # the plan prints top-down, so the partial limit sits below (after) the final one
    assert partial > final


def test_segment_frequency_goes_through_the_visits_once(spark, small_dir, monkeypatch):
    reads = []
    monkeypatch.setattr(Feed, "stop_times", property(lambda feed: reads.append(1) or feed.table("stop_times")))
    segments.line_frequency(read_feed(spark, small_dir), DateRange.of(DATE))
    assert len(reads) == 1


def test_tasks_that_find_visits_within_reach_stay_small(spark, sf_dir):
    found = reach.visits_between(read_feed(spark, sf_dir), DateRange.of(DATE), 8 * 3600, 9 * 3600)
    assert any("REPARTITION_BY_NUM" in line for line in moves(found, "departure_time"))
