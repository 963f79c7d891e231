"""Service calendar edge cases, on calendar rows made up for the tests."""

from transitlens.operators.services import DateRange, active_services, regular_services
from transitlens.sources.tables import feed_from_frames, table_schema


def calendar_rows(spark, rows):
    names = table_schema("calendar").fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], table_schema("calendar"))


def exception_rows(spark, rows):
    return spark.createDataFrame(rows, table_schema("calendar_dates"))


def daily(service, start, end):
    days = dict.fromkeys(["monday", "tuesday", "wednesday", "thursday", "friday", "saturday",
                          "sunday"], True)
    return dict(feed_id="f", service_id=service, start_date=start, end_date=end, **days)


def test_range_ends_are_inclusive_and_removal_wins(spark):
    cal = calendar_rows(spark, [daily("ENDS", "20230101", "20231127"),
                                daily("STARTS", "20231127", "20231231"),
                                daily("ONE", "20231127", "20231127"),
                                daily("BEFORE", "20230101", "20231126"),
                                daily("BOTH", "20230101", "20231231"),
                                daily("BOTH", "20230101", "20231231")])
    exc = exception_rows(spark, [("f", "BOTH", "20231127", 1), ("f", "BOTH", "20231127", 2),
                                 ("f", "EVENT", "20231127", 1), ("f", "EVENT", "20231127", 1),
                                 ("f", "BEFORE", "20231128", 1)])
    feed = feed_from_frames(spark, {"calendar": cal, "calendar_dates": exc})
    got = sorted(r.service_id for r in active_services(feed, DateRange.of("2023-11-27")).collect())
    assert got == ["ENDS", "EVENT", "ONE", "STARTS"]
    later = sorted((str(r.service_date), r.service_id)
                   for r in active_services(feed, DateRange.of("2023-11-27", "2023-11-28")).collect())
    assert ("2023-11-28", "BEFORE") in later and ("2023-11-28", "BOTH") in later


def test_weekday_flags(spark):
    row = daily("MON", "20231101", "20231130")
    for d in ["tuesday", "wednesday", "thursday", "friday", "saturday", "sunday"]:
        row[d] = False
    feed_cal = calendar_rows(spark, [row])
    got = sorted(str(r.service_date) for r in
                 regular_services(feed_cal, DateRange.of("2023-11-01", "2023-11-30")).collect())
    assert got == ["2023-11-06", "2023-11-13", "2023-11-20", "2023-11-27"]


def test_picked_dates(spark):
    cal = calendar_rows(spark, [daily("D", "20231101", "20231231")])
    got = sorted(str(r.service_date) for r in
                 regular_services(cal, DateRange.of_dates(["2023-12-25", "2023-11-27"])).collect())
    assert got == ["2023-11-27", "2023-12-25"]
