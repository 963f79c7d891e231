"""DuckDB statements of what the stop and line frequency jobs return."""

from __future__ import annotations

from transitlens.plans.service_sql import (CANON_STOPS, DATE, HOLIDAY, RANGE_FIRST, RANGE_LAST,
                                           running, seconds, wrapped)

# The default window: the whole service day.
DAY_WINDOW = """windows AS (SELECT * FROM (VALUES (0, '0:00-24:00', 0, 86400))
  AS w(window_idx, "window", start_s, end_s))"""

# Example windows from 4:00 to 26:00; the last one runs past midnight, so
# night times are binned unwrapped.
PEAK_WINDOWS = """windows AS (SELECT * FROM (VALUES
  (0, '4:00-6:00', 14400, 21600), (1, '6:00-9:00', 21600, 32400), (2, '9:00-15:00', 32400, 54000),
  (3, '15:00-19:00', 54000, 68400), (4, '19:00-22:00', 68400, 79200), (5, '22:00-2:00', 79200, 93600))
  AS w(window_idx, "window", start_s, end_s))"""


def stop_frequency_sql(first: str, last: str, types: str | None, windows: str, wrap: bool,
                       scope: str = "stop", with_idx: bool = False) -> str:
    dep = wrapped("st.departure_time") if wrap else seconds("st.departure_time")
    part = "v.feed_id, v.service_date, v.stop_id" + (", v.window_idx" if scope == "window" else "")
    idx = "s.window_idx, " if with_idx else ""
    return f"""WITH {running(first, last, types)}, {windows}, {CANON_STOPS},
v AS (
  SELECT b.feed_id, b.service_date, b.trip_id, b.route_short_name, st.stop_id, w.window_idx
  FROM stop_times st
  JOIN mt b ON b.feed_id = st.feed_id AND b.trip_id = st.trip_id
  JOIN windows w ON {dep} >= w.start_s AND {dep} < w.end_s
  WHERE b.route_short_name IS NOT NULL),
sw AS (SELECT feed_id, service_date, stop_id, window_idx, count(DISTINCT trip_id) AS ntrips
       FROM v GROUP BY ALL),
sl AS (SELECT {part},
              array_to_string(list_sort(list_distinct(list(v.route_short_name))), ', ') AS lines
       FROM v GROUP BY ALL)
SELECT s.feed_id, s.service_date, s.stop_id, {idx}w."window", l.lines, s.ntrips,
       (w.end_s - w.start_s) // (60 * s.ntrips) AS headway,
       s.ntrips / ((w.end_s - w.start_s) / 3600.0) AS frequency,
       p.stop_name, {{'x': p.stop_lon, 'y': p.stop_lat}} AS geometry
FROM sw s JOIN windows w USING (window_idx)
JOIN sl l ON l.feed_id = s.feed_id AND l.service_date = s.service_date AND l.stop_id = s.stop_id
  {"AND l.window_idx = s.window_idx" if scope == "window" else ""}
JOIN cs p ON p.feed_id = s.feed_id AND p.stop_id = s.stop_id"""


# One window per hour of the service day.
HOUR_WINDOWS = """windows AS (SELECT h AS window_idx, printf('%d:00-%d:00', h, h + 1) AS "window",
  h * 3600 AS start_s, (h + 1) * 3600 AS end_s FROM range(24) AS t(h))"""

STOP_FREQUENCY_SQL = stop_frequency_sql(DATE, DATE, "3, 700", DAY_WINDOW, True)
STOP_FREQUENCY_ALL_MODES_SQL = stop_frequency_sql(DATE, DATE, None, DAY_WINDOW, True)
STOP_FREQUENCY_WINDOWS_SQL = stop_frequency_sql(DATE, DATE, "3, 700", PEAK_WINDOWS, False,
                                                with_idx=True)
STOP_FREQUENCY_WINDOW_LINES_SQL = stop_frequency_sql(DATE, DATE, "3, 700", DAY_WINDOW, True,
                                                     scope="window", with_idx=True)
STOP_FREQUENCY_HOURLY_SQL = stop_frequency_sql(DATE, DATE, "3, 700", HOUR_WINDOWS, True,
                                               with_idx=True)
STOP_FREQUENCY_DATE_RANGE_SQL = stop_frequency_sql(RANGE_FIRST, RANGE_LAST, "3, 700",
                                                   DAY_WINDOW, True)

PEAK_TRIPS_SQL = f"""WITH f AS ({STOP_FREQUENCY_SQL}),
m AS (SELECT feed_id, service_date, max(ntrips) AS peak_ntrips, count(DISTINCT stop_id) AS n_stops
      FROM f GROUP BY ALL)
SELECT m.feed_id, m.service_date, m.peak_ntrips,
       list_sort(list(DISTINCT f.stop_id)) AS peak_stops, m.n_stops
FROM m JOIN f ON f.feed_id = m.feed_id AND f.service_date = m.service_date
 AND f.ntrips = m.peak_ntrips
GROUP BY m.feed_id, m.service_date, m.peak_ntrips, m.n_stops"""

BUSIEST_STOPS_SQL = f"""WITH f AS ({STOP_FREQUENCY_SQL})
SELECT feed_id, service_date, CAST(rank AS INTEGER) AS rank, stop_id, stop_name, lines, ntrips, headway
FROM (SELECT *, row_number() OVER (PARTITION BY feed_id, service_date
                                   ORDER BY ntrips DESC, stop_id) AS rank FROM f)
WHERE rank <= 10"""

STOP_FREQUENCY_CHANGE_SQL = f"""WITH
a AS ({stop_frequency_sql(DATE, DATE, "3, 700", DAY_WINDOW, True)}),
b AS ({stop_frequency_sql(HOLIDAY, HOLIDAY, "3, 700", DAY_WINDOW, True)}),
k AS (SELECT feed_id, stop_id FROM a UNION SELECT feed_id, stop_id FROM b),
{CANON_STOPS}
SELECT k.feed_id, k.stop_id, p.stop_name, coalesce(a.ntrips, 0) AS ntrips_1,
       coalesce(b.ntrips, 0) AS ntrips_2, coalesce(b.ntrips, 0) - coalesce(a.ntrips, 0) AS change,
       a.lines AS lines_1, b.lines AS lines_2
FROM k LEFT JOIN a ON a.feed_id = k.feed_id AND a.stop_id = k.stop_id
LEFT JOIN b ON b.feed_id = k.feed_id AND b.stop_id = k.stop_id
JOIN cs p ON p.feed_id = k.feed_id AND p.stop_id = k.stop_id"""

LINE_STOP_COUNTS_SQL = f"""WITH {running(DATE, DATE)},
v AS (
  SELECT DISTINCT st.*, b.service_date, b.route_id, b.route_short_name, b.direction_id
  FROM stop_times st
  JOIN (SELECT DISTINCT feed_id, service_date, trip_id, route_id, route_short_name, direction_id
        FROM mt WHERE route_short_name IS NOT NULL AND direction_id IS NOT NULL) b
    ON b.feed_id = st.feed_id AND b.trip_id = st.trip_id)
SELECT feed_id, service_date, route_id, route_short_name, direction_id, stop_id,
       '0:00-24:00' AS "window", count(*) AS ntrips, count(*) / 24.0 AS frequency
FROM v WHERE {wrapped('departure_time')} < 86400
GROUP BY feed_id, service_date, route_id, route_short_name, direction_id, stop_id"""

CANON_ROUTES = """cr AS (
  SELECT feed_id, route_id, route_short_name, route_type FROM (
    SELECT *, row_number() OVER (PARTITION BY feed_id, route_id
              ORDER BY route_short_name NULLS LAST, route_type NULLS FIRST) AS rn
    FROM routes) WHERE rn = 1)"""

ROUTE_FREQUENCY_SQL = f"""WITH {running(DATE, DATE, None)}, {CANON_ROUTES},
t AS (SELECT DISTINCT d.feed_id, d.service_date, d.trip_id, d.route_id, d.direction_id FROM tod d
      WHERE EXISTS (SELECT 1 FROM routes r WHERE r.feed_id = d.feed_id AND r.route_id = d.route_id)),
s AS (SELECT feed_id, trip_id, arg_min(dep, struct_pack(q := stop_sequence, d := dep)) AS start_s FROM (
        SELECT feed_id, trip_id, stop_sequence, {seconds('departure_time')} AS dep FROM stop_times)
      WHERE dep IS NOT NULL GROUP BY ALL),
p AS (SELECT t.*, CASE WHEN s.start_s >= 86400 THEN s.start_s - 86400 ELSE s.start_s END AS start_s
      FROM t JOIN s ON s.feed_id = t.feed_id AND s.trip_id = t.trip_id),
g AS (SELECT feed_id, service_date, route_id, direction_id, count(DISTINCT trip_id) AS ntrips
      FROM p WHERE start_s < 86400 GROUP BY ALL)
SELECT g.feed_id, g.service_date, g.route_id, g.direction_id, '0:00-24:00' AS "window",
       r.route_short_name, r.route_type, g.ntrips, 86400 // (60 * g.ntrips) AS headway,
       g.ntrips / 24.0 AS frequency
FROM g JOIN cr r ON r.feed_id = g.feed_id AND r.route_id = g.route_id"""

ROUTE_SERVICE_SPAN_SQL = f"""WITH {running(DATE, DATE, None)}, {CANON_ROUTES},
t AS (SELECT DISTINCT d.feed_id, d.service_date, d.trip_id, d.route_id, d.direction_id FROM tod d
      WHERE EXISTS (SELECT 1 FROM routes r WHERE r.feed_id = d.feed_id AND r.route_id = d.route_id)),
v AS (SELECT t.*, {seconds('st.departure_time')} AS dep
      FROM t JOIN stop_times st ON st.feed_id = t.feed_id AND st.trip_id = t.trip_id),
g AS (SELECT feed_id, service_date, route_id, direction_id, min(dep) AS f, max(dep) AS l,
             count(DISTINCT trip_id) AS ntrips
      FROM v WHERE dep IS NOT NULL GROUP BY ALL)
SELECT g.feed_id, g.service_date, g.route_id, g.direction_id, r.route_short_name,
       g.f AS first_departure_s, g.l AS last_departure_s, g.l - g.f AS span_s,
       printf('%d:%02d:%02d', g.f // 3600, (g.f % 3600) // 60, g.f % 60) AS first_departure,
       printf('%d:%02d:%02d', g.l // 3600, (g.l % 3600) // 60, g.l % 60) AS last_departure,
       g.ntrips
FROM g JOIN cr r ON r.feed_id = g.feed_id AND r.route_id = g.route_id"""

STOP_MODE_MIX_SQL = f"""WITH {running(DATE, DATE, None)}, {CANON_STOPS},
v AS (SELECT b.feed_id, b.service_date, b.trip_id, b.route_type, b.route_short_name, st.stop_id
      FROM stop_times st JOIN mt b ON b.feed_id = st.feed_id AND b.trip_id = st.trip_id
      WHERE {seconds('st.departure_time')} IS NOT NULL)
SELECT v.feed_id, v.service_date, v.stop_id, v.route_type, count(DISTINCT v.trip_id) AS ntrips,
       list_sort(list_filter(list(DISTINCT v.route_short_name), lambda x: x IS NOT NULL)) AS lines,
       p.stop_name
FROM v JOIN cs p ON p.feed_id = v.feed_id AND p.stop_id = v.stop_id
GROUP BY v.feed_id, v.service_date, v.stop_id, v.route_type, p.stop_name"""
