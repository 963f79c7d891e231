"""Kinds of service day, on calendars and trips made up for the tests."""

from test_calendar_edges import calendar_rows, daily, exception_rows
from transitlens.operators.day_kinds import service_day_kinds
from transitlens.sources.tables import feed_from_frames, table_schema


def trip_rows(spark, pairs):
    schema = table_schema("trips")
    row = {"feed_id": "f", "route_id": "r"}
    return spark.createDataFrame([tuple((row | {"trip_id": t, "service_id": s}).get(n) for n in schema.fieldNames())
                                  for t, s in pairs], schema)


def kinds(spark, calendar, exceptions, trips):
    feed = feed_from_frames(spark, {"calendar": calendar_rows(spark, calendar), "trips": trip_rows(spark, trips),
                                    "calendar_dates": exception_rows(spark, exceptions)})
    return sorted(([d.day for d in r.dates], r.ntrips) for r in service_day_kinds(feed).collect()
                  if r.n_dates == len(r.dates) and r.first_date == r.dates[0])


def test_dates_with_the_same_trips_are_one_kind_whatever_their_services(spark):
    # trip a runs by service S on the 1st and 2nd and by service T on the 4th; b runs on the 2nd alone
    calendar = [daily("S", "20231101", "20231102"), daily("S", "20231101", "20231102")]
    exceptions = [("f", "T", "20231104", 1), ("f", "U", "20231102", 1), ("f", "IDLE", "20231106", 1)]
    trips = [("a", "S"), ("a", "T"), ("b", "U"), ("b", "U")]
    assert kinds(spark, calendar, exceptions, trips) == [([1, 4], 1), ([2], 2)]


def test_removed_services_and_equal_counts_of_other_trips_are_kinds_of_their_own(spark):
    calendar = [daily("S", "20231101", "20231103")]
    exceptions = [("f", "S", "20231102", 2), ("f", "S", "20231102", 1), ("f", "T", "20231102", 1)]
    assert kinds(spark, calendar, exceptions, [("a", "S"), ("b", "T")]) == [([1, 3], 1), ([2], 1)]


def test_ends_that_are_no_dates_are_bounded_by_the_period(spark):
    calendar = [daily("S", "20231101", "20231131"), daily("T", "20231129", "20231201")]
    got = kinds(spark, calendar, [], [("a", "S"), ("b", "T")])
    assert got == [([1], 1), (list(range(1, 29)), 1), ([29, 30], 2)]


def test_no_calendar_gives_no_kinds(spark):
    assert kinds(spark, [], [], [("a", "S")]) == []
