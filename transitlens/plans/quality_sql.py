"""DuckDB statements of what the feed description jobs return."""

from __future__ import annotations

from transitlens.plans.service_sql import (ACTIVE, DATE, EXCEPTIONS, RANGE_FIRST, RANGE_LAST,
                                           REGULAR, TRIPS_ON_DATE, TIME_RE, days, seconds)

FEED_TABLES = ["agency", "stops", "routes", "trips", "stop_times", "shapes", "calendar",
               "calendar_dates"]

FEED_SUMMARY_SQL = f"""WITH
ids AS ({" UNION ".join(f"SELECT feed_id FROM {t}" for t in FEED_TABLES)}),
a AS (SELECT feed_id, count(*) AS n FROM (SELECT DISTINCT * FROM agency) GROUP BY feed_id),
r AS (SELECT feed_id, count(DISTINCT route_id) AS routes,
             count(DISTINCT CASE WHEN route_type IN (3, 700) THEN route_id END) AS bus_routes
      FROM routes GROUP BY feed_id),
s AS (SELECT feed_id,
             count(DISTINCT CASE WHEN location_type IS NULL OR location_type = 0 THEN stop_id END) AS stops,
             count(DISTINCT CASE WHEN location_type = 1 THEN stop_id END) AS stations
      FROM stops GROUP BY feed_id),
t AS (SELECT feed_id, count(DISTINCT trip_id) AS n FROM trips GROUP BY feed_id),
st AS (SELECT feed_id, count(*) AS n FROM (SELECT DISTINCT * FROM stop_times) GROUP BY feed_id),
sh AS (SELECT feed_id, count(DISTINCT shape_id) AS shapes, count(*) AS pts
       FROM (SELECT DISTINCT * FROM shapes) GROUP BY feed_id),
sv AS (SELECT feed_id, count(DISTINCT service_id) AS n FROM (
         SELECT feed_id, service_id FROM calendar UNION ALL
         SELECT feed_id, service_id FROM calendar_dates UNION ALL
         SELECT feed_id, service_id FROM trips) GROUP BY feed_id)
SELECT ids.feed_id, coalesce(a.n, 0) AS agencies, coalesce(r.routes, 0) AS routes,
       coalesce(r.bus_routes, 0) AS bus_routes, coalesce(s.stops, 0) AS stops,
       coalesce(s.stations, 0) AS stations, coalesce(t.n, 0) AS trips,
       coalesce(st.n, 0) AS stop_times, coalesce(sh.shapes, 0) AS shapes,
       coalesce(sh.pts, 0) AS shape_points, coalesce(sv.n, 0) AS services
FROM ids LEFT JOIN a USING (feed_id) LEFT JOIN r USING (feed_id) LEFT JOIN s USING (feed_id)
LEFT JOIN t USING (feed_id) LEFT JOIN st USING (feed_id) LEFT JOIN sh USING (feed_id)
LEFT JOIN sv USING (feed_id)"""

KEYS = {
    "stops": ["stop_id"],
    "routes": ["route_id"],
    "trips": ["trip_id"],
    "stop_times": ["trip_id", "stop_sequence"],
    "shapes": ["shape_id", "shape_pt_sequence"],
    "calendar": ["service_id"],
    "calendar_dates": ["service_id", "date"],
}


def key_sql(table: str, alias: str = "") -> str:
    p = f"{alias}." if alias else ""
    return " || '|' || ".join(f"coalesce(CAST({p}{c} AS VARCHAR), '')" for c in KEYS[table])


def _conflicts(table: str) -> str:
    return f"""SELECT feed_id, '{table}' AS table_name, 'conflicting_key' AS rule, k AS row_key,
       count(*) AS occurrences FROM (SELECT DISTINCT *, {key_sql(table)} AS k FROM {table})
GROUP BY feed_id, k HAVING count(*) > 1"""


def _offending(table: str, rule: str, where: str) -> str:
    return f"""SELECT feed_id, '{table}' AS table_name, '{rule}' AS rule, k AS row_key,
       count(*) AS occurrences FROM (
  SELECT DISTINCT o.*, {key_sql(table, 'o')} AS k FROM {table} o WHERE {where})
GROUP BY feed_id, k"""


def _bad_time(col: str) -> str:
    return f"(o.{col} IS NOT NULL AND NOT regexp_matches(o.{col}, '{TIME_RE}'))"


_RULES = []
for _t in KEYS:
    _RULES.append(f"""SELECT feed_id, '{_t}' AS table_name, 'repeated_row' AS rule, k AS row_key,
       CAST(sum(n - 1) AS BIGINT) AS occurrences FROM (
  SELECT feed_id, {key_sql(_t)} AS k, n FROM (
    SELECT *, count(*) AS n FROM {_t} GROUP BY ALL) WHERE n > 1)
GROUP BY feed_id, k""")
    _RULES.append(_conflicts(_t))
_RULES += [
    _offending("trips", "unknown_route", "NOT EXISTS (SELECT 1 FROM routes r WHERE r.feed_id = o.feed_id AND r.route_id = o.route_id)"),
    _offending("stop_times", "unknown_trip", "NOT EXISTS (SELECT 1 FROM trips t WHERE t.feed_id = o.feed_id AND t.trip_id = o.trip_id)"),
    _offending("stop_times", "unknown_stop", "NOT EXISTS (SELECT 1 FROM stops s WHERE s.feed_id = o.feed_id AND s.stop_id = o.stop_id)"),
    _offending("trips", "unknown_shape", "o.shape_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shapes s WHERE s.feed_id = o.feed_id AND s.shape_id = o.shape_id)"),
    _offending("trips", "unknown_service", "NOT EXISTS (SELECT 1 FROM calendar c WHERE c.feed_id = o.feed_id AND c.service_id = o.service_id) AND NOT EXISTS (SELECT 1 FROM calendar_dates c WHERE c.feed_id = o.feed_id AND c.service_id = o.service_id)"),
    _offending("stop_times", "bad_time", f"{_bad_time('arrival_time')} OR {_bad_time('departure_time')}"),
    _offending("stops", "bad_position", "(o.location_type IS NULL OR o.location_type IN (0, 1, 2)) AND (o.stop_lat IS NULL OR o.stop_lon IS NULL OR o.stop_lat < -90 OR o.stop_lat > 90 OR o.stop_lon < -180 OR o.stop_lon > 180)"),
]

FEED_VALIDATION_SQL = "\nUNION ALL\n".join(f"({r})" for r in _RULES)

UNSERVED_STOPS_SQL = f"""WITH {days(DATE, DATE)}, {REGULAR}, {EXCEPTIONS}, {ACTIVE}, {TRIPS_ON_DATE},
served AS (SELECT DISTINCT st.feed_id, st.stop_id FROM stop_times st
           JOIN tod t ON t.feed_id = st.feed_id AND t.trip_id = st.trip_id),
b AS (SELECT feed_id, stop_id, min(stop_name) AS stop_name FROM stops
      WHERE location_type IS NULL OR location_type = 0 GROUP BY feed_id, stop_id)
SELECT b.feed_id, DATE '{DATE}' AS service_date, b.stop_id, b.stop_name FROM b
WHERE NOT EXISTS (SELECT 1 FROM served s WHERE s.feed_id = b.feed_id AND s.stop_id = b.stop_id)"""

FEED_DAILY_TRIPS_SQL = f"""WITH {days(RANGE_FIRST, RANGE_LAST)}, {REGULAR}, {EXCEPTIONS}, {ACTIVE},
base AS (SELECT DISTINCT feed_id, service_date FROM active),
rt AS (SELECT DISTINCT t.feed_id, a.service_date, t.trip_id, t.route_id FROM trips t
       JOIN active a ON a.feed_id = t.feed_id AND a.service_id = t.service_id),
br AS (SELECT DISTINCT feed_id, route_id FROM routes WHERE route_type IN (3, 700)),
c AS (SELECT rt.feed_id, rt.service_date, count(DISTINCT rt.trip_id) AS trips,
             count(DISTINCT CASE WHEN br.route_id IS NOT NULL THEN rt.trip_id END) AS bus_trips
      FROM rt LEFT JOIN br ON br.feed_id = rt.feed_id AND br.route_id = rt.route_id
      GROUP BY rt.feed_id, rt.service_date),
v AS (SELECT r.feed_id, r.service_date, count(*) AS visits,
             count(*) FILTER (WHERE {seconds('st.departure_time')} >= 86400) AS after_midnight
      FROM (SELECT DISTINCT feed_id, service_date, trip_id FROM rt) r
      JOIN (SELECT DISTINCT * FROM stop_times) st ON st.feed_id = r.feed_id AND st.trip_id = r.trip_id
      GROUP BY r.feed_id, r.service_date)
SELECT base.feed_id, base.service_date, coalesce(c.trips, 0) AS trips,
       coalesce(c.bus_trips, 0) AS bus_trips, coalesce(v.visits, 0) AS visits,
       coalesce(v.after_midnight, 0) AS after_midnight
FROM base LEFT JOIN c USING (feed_id, service_date) LEFT JOIN v USING (feed_id, service_date)"""

ROUTE_PATTERNS_SQL = f"""WITH {days(DATE, DATE)}, {REGULAR}, {EXCEPTIONS}, {ACTIVE}, {TRIPS_ON_DATE},
pt AS (SELECT feed_id, trip_id, list(stop_id ORDER BY stop_sequence, stop_id) AS stops
       FROM (SELECT DISTINCT * FROM stop_times) GROUP BY feed_id, trip_id),
r AS (SELECT DISTINCT feed_id, service_date, trip_id, route_id, direction_id FROM tod)
SELECT r.feed_id, r.service_date, r.route_id, r.direction_id, pt.stops,
       CAST(len(pt.stops) AS INTEGER) AS n_stops, pt.stops[1] AS first_stop_id,
       pt.stops[-1] AS last_stop_id, count(DISTINCT r.trip_id) AS ntrips
FROM r JOIN pt ON pt.feed_id = r.feed_id AND pt.trip_id = r.trip_id
GROUP BY r.feed_id, r.service_date, r.route_id, r.direction_id, pt.stops"""
