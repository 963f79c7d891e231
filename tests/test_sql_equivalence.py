"""Each job against a DuckDB statement of its result, on the sf0.01 and odd tables."""

import pytest

from transitlens.compare import diff_rows, duckdb_rows, spark_rows
from transitlens.plans import (quality, quality_sql, segments, segments_sql, service, service_sql,
                               stops, stops_sql)

CASES = {
    "active_services": (service.active_services, service_sql.ACTIVE_SERVICES_SQL),
    "active_services_range": (service.active_services_range, service_sql.ACTIVE_SERVICES_RANGE_SQL),
    "regular_services": (service.regular_services, service_sql.REGULAR_SERVICES_SQL),
    "service_exceptions": (service.service_exceptions, service_sql.SERVICE_EXCEPTIONS_SQL),
    "trips_on_date": (service.trips_on_date, service_sql.TRIPS_ON_DATE_SQL),
    "bus_trips": (service.bus_trips, service_sql.BUS_TRIPS_SQL),
    "stop_time_seconds": (service.stop_time_seconds, service_sql.STOP_TIME_SECONDS_SQL),
    "stop_visits": (service.stop_visits, service_sql.STOP_VISITS_SQL),
    "calendar_coverage": (service.calendar_coverage, service_sql.CALENDAR_COVERAGE_SQL),
    "service_day_kinds": (service.service_day_kinds, service_sql.SERVICE_DAY_KINDS_SQL),
    "stop_frequency": (stops.stop_frequency, stops_sql.STOP_FREQUENCY_SQL),
    "stop_frequency_all_modes": (stops.stop_frequency_all_modes, stops_sql.STOP_FREQUENCY_ALL_MODES_SQL),
    "stop_frequency_windows": (stops.stop_frequency_windows, stops_sql.STOP_FREQUENCY_WINDOWS_SQL),
    "stop_frequency_window_lines": (stops.stop_frequency_window_lines,
                                    stops_sql.STOP_FREQUENCY_WINDOW_LINES_SQL),
    "stop_frequency_date_range": (stops.stop_frequency_date_range,
                                  stops_sql.STOP_FREQUENCY_DATE_RANGE_SQL),
    "stop_frequency_change": (stops.stop_frequency_change, stops_sql.STOP_FREQUENCY_CHANGE_SQL),
    "stop_frequency_hourly": (stops.stop_frequency_hourly, stops_sql.STOP_FREQUENCY_HOURLY_SQL),
    "line_stop_counts": (stops.line_stop_counts, stops_sql.LINE_STOP_COUNTS_SQL),
    "peak_trips": (stops.peak_trips, stops_sql.PEAK_TRIPS_SQL),
    "busiest_stops": (stops.busiest_stops, stops_sql.BUSIEST_STOPS_SQL),
    "route_frequency": (stops.route_frequency, stops_sql.ROUTE_FREQUENCY_SQL),
    "route_service_span": (stops.route_service_span, stops_sql.ROUTE_SERVICE_SPAN_SQL),
    "stop_mode_mix": (stops.stop_mode_mix, stops_sql.STOP_MODE_MIX_SQL),
    "shape_edges": (segments.shape_edges, segments_sql.SHAPE_EDGES_SQL),
    "shape_lines": (segments.shape_lines, segments_sql.SHAPE_LINES_SQL),
    "vertex_measures": (segments.vertex_measures, segments_sql.VERTEX_MEASURES_SQL),
    "stop_patterns": (segments.stop_patterns, segments_sql.STOP_PATTERNS_SQL),
    "snapped_stops": (segments.snapped_stops, segments_sql.SNAPPED_STOPS_SQL),
    "route_segments": (segments.route_segments, segments_sql.ROUTE_SEGMENTS_SQL),
    "segment_frequency": (segments.segment_frequency, segments_sql.SEGMENT_FREQUENCY_SQL),
    "all_lines_segment_frequency": (segments.all_lines_segment_frequency,
                                    segments_sql.ALL_LINES_SEGMENT_FREQUENCY_SQL),
    "segment_lines": (segments.segment_lines, segments_sql.SEGMENT_LINES_SQL),
    "segment_frequency_by_trip": (segments.segment_frequency_by_trip,
                                  segments_sql.SEGMENT_FREQUENCY_BY_TRIP_SQL),
    "feed_summary": (quality.feed_summary, quality_sql.FEED_SUMMARY_SQL),
    "feed_validation": (quality.feed_validation, quality_sql.FEED_VALIDATION_SQL),
    "unserved_stops": (quality.unserved_stops, quality_sql.UNSERVED_STOPS_SQL),
    "feed_daily_trips": (quality.feed_daily_trips, quality_sql.FEED_DAILY_TRIPS_SQL),
    "route_patterns": (quality.route_patterns, quality_sql.ROUTE_PATTERNS_SQL),
}


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, request, folder, name):
    path = request.getfixturevalue(folder)
    job, sql = CASES[name]
    got = spark_rows(job(spark, path))
    want = duckdb_rows(path, sql)
    assert got or not want
    problems = diff_rows(got, want)
    assert not problems, "\n".join(problems)
