"""A tiny hand-made feed (made up for the tests) with results worked out by hand.

Service date Monday 2023-11-27.  Stops A (13.00, 52.00), B (13.01, 52.001) just
off the line, C (13.02, 52.01), D (13.03, 52.03).  Routes R1 'M41' (700),
R2 '100' (3), R3 'T1' (tram, 900).  Shapes H1 (13.00, 52.00) → (13.02, 52.00) →
(13.02, 52.01) and H2 (13.00, 52.00) → (13.01, 52.00).  Services: WK weekdays,
WE weekends, OFF daily (removed on the date), ADD only added on the date.
"""

from transitlens.sources.tables import feed_from_frames, table_schema

DATE = "2023-11-27"


def _rows(spark, table, rows):
    schema = table_schema(table)
    names = schema.fieldNames()
    full = [tuple(r.get(n) for n in names) for r in rows]
    return spark.createDataFrame(full, schema)


def golden_frames(spark):
    f = "g1"
    stops = [dict(feed_id=f, stop_id=s, stop_name=n, stop_lon=x, stop_lat=y)
             for s, n, x, y in [("A", "Alpha", 13.00, 52.00), ("B", "Beta", 13.01, 52.001),
                                ("C", "Gamma", 13.02, 52.01), ("D", "Delta", 13.03, 52.03)]]
    routes = [dict(feed_id=f, route_id=r, route_short_name=n, route_type=t)
              for r, n, t in [("R1", "M41", 700), ("R2", "100", 3), ("R3", "T1", 900)]]
    trips = [dict(feed_id=f, trip_id=t, route_id=r, service_id=s, shape_id=h, direction_id=0)
             for t, r, s, h in [("t1", "R1", "WK", "H1"), ("t2", "R1", "ADD", "H1"),
                                ("t3", "R2", "WK", "H2"), ("t4", "R1", "OFF", "H1"),
                                ("t5", "R1", "WE", "H1"), ("t6", "R3", "WK", None)]]
    visits = {"t1": [("A", "08:00:00"), ("B", "08:05:00"), ("C", "08:10:00")],
              "t2": [("A", "23:55:00"), ("B", "24:00:00"), ("C", "24:05:00")],
              "t3": [("A", "09:00:00"), ("B", "09:04:00")],
              "t4": [("A", "10:00:00"), ("B", "10:05:00")],
              "t5": [("A", "10:00:00"), ("B", "10:05:00")],
              "t6": [("C", "12:00:00"), ("D", "12:10:00")]}
    stop_times = [dict(feed_id=f, trip_id=t, stop_id=s, stop_sequence=i + 1, arrival_time=tm,
                       departure_time=tm)
                  for t, vs in visits.items() for i, (s, tm) in enumerate(vs)]
    shapes = [dict(feed_id=f, shape_id=h, shape_pt_lon=x, shape_pt_lat=y, shape_pt_sequence=i + 1)
              for h, pts in [("H1", [(13.00, 52.00), (13.02, 52.00), (13.02, 52.01)]),
                             ("H2", [(13.00, 52.00), (13.01, 52.00)])]
              for i, (x, y) in enumerate(pts)]
    week = dict(monday=True, tuesday=True, wednesday=True, thursday=True, friday=True)
    calendar = [dict(feed_id=f, service_id="WK", saturday=False, sunday=False, **week),
                dict(feed_id=f, service_id="WE", saturday=True, sunday=True,
                     **{k: False for k in week}),
                dict(feed_id=f, service_id="OFF", saturday=True, sunday=True, **week)]
    for c in calendar:
        c.update(start_date="20230101", end_date="20231231")
    calendar_dates = [dict(feed_id=f, service_id="ADD", date="20231127", exception_type=1),
                      dict(feed_id=f, service_id="OFF", date="20231127", exception_type=2)]
    agency = [dict(feed_id=f, agency_id="A1", agency_name="Golden", agency_url="https://a.example",
                   agency_timezone="Europe/Paris")]
    return {"stops": _rows(spark, "stops", stops), "routes": _rows(spark, "routes", routes),
            "trips": _rows(spark, "trips", trips), "stop_times": _rows(spark, "stop_times", stop_times),
            "shapes": _rows(spark, "shapes", shapes), "calendar": _rows(spark, "calendar", calendar),
            "calendar_dates": _rows(spark, "calendar_dates", calendar_dates),
            "agency": _rows(spark, "agency", agency)}


def golden_feed(spark, **replace):
    frames = golden_frames(spark)
    frames.update(replace)
    return feed_from_frames(spark, frames)
