"""DuckDB statements of what the calendar, trip and stop jobs return.

Each statement reads views named after the feed tables and restates a job's
result in plain SQL for the job's default parameters; the tests run both and
compare.  Fragments shared by several statements are built by the helpers
below.
"""

from __future__ import annotations

DATE = "2023-11-27"
CAL_FIRST, CAL_LAST = "2023-09-04", "2024-03-31"
RANGE_FIRST, RANGE_LAST = "2023-12-20", "2023-12-27"
HOLIDAY = "2023-12-25"

TIME_RE = "^([0-9]+):([0-5][0-9]):([0-5][0-9])$"


def seconds(col: str) -> str:
    """SQL for the seconds of an ``H:MM:SS`` text, null when malformed."""
    return (f"(CASE WHEN regexp_matches({col}, '{TIME_RE}') THEN "
            f"try_cast(regexp_extract({col}, '{TIME_RE}', 1) AS BIGINT) * 3600 "
            f"+ CAST(regexp_extract({col}, '{TIME_RE}', 2) AS BIGINT) * 60 "
            f"+ CAST(regexp_extract({col}, '{TIME_RE}', 3) AS BIGINT) END)")


def wrapped(col: str) -> str:
    s = seconds(col)
    return f"(CASE WHEN {s} >= 86400 THEN {s} - 86400 ELSE {s} END)"


def days(first: str, last: str) -> str:
    return f"""days AS (
  SELECT CAST(d AS DATE) AS service_date, strftime(d, '%Y%m%d') AS date_key, isodow(d) AS dow
  FROM range(TIMESTAMP '{first}', TIMESTAMP '{last}' + INTERVAL 1 DAY, INTERVAL 1 DAY) AS t(d))"""


REGULAR = """regular AS (
  SELECT DISTINCT c.feed_id, d.service_date, c.service_id
  FROM calendar c JOIN days d ON d.date_key >= c.start_date AND d.date_key <= c.end_date
  WHERE CASE d.dow WHEN 1 THEN c.monday WHEN 2 THEN c.tuesday WHEN 3 THEN c.wednesday
        WHEN 4 THEN c.thursday WHEN 5 THEN c.friday WHEN 6 THEN c.saturday ELSE c.sunday END)"""

EXCEPTIONS = """exc AS (
  SELECT DISTINCT x.feed_id, d.service_date, x.service_id, x.exception_type
  FROM calendar_dates x JOIN days d ON x.date = d.date_key
  WHERE x.exception_type IN (1, 2))"""

ACTIVE = """active AS (
  SELECT r.* FROM (
    SELECT feed_id, service_date, service_id FROM regular
    UNION SELECT feed_id, service_date, service_id FROM exc WHERE exception_type = 1) r
  WHERE NOT EXISTS (SELECT 1 FROM exc x WHERE x.exception_type = 2 AND x.feed_id = r.feed_id
                    AND x.service_date = r.service_date AND x.service_id = r.service_id))"""

TRIPS_ON_DATE = """tod AS (
  SELECT t.feed_id, a.service_date, t.trip_id, t.route_id, t.service_id, t.direction_id, t.shape_id
  FROM (SELECT DISTINCT * FROM trips) t
  JOIN active a ON a.feed_id = t.feed_id AND a.service_id = t.service_id)"""


def mode_trips(types: str | None) -> str:
    where = f"WHERE route_type IN ({types})" if types else ""
    return f"""mt AS (
  SELECT DISTINCT t.feed_id, t.service_date, t.trip_id, t.route_id, r.route_short_name,
         r.route_type, t.service_id, t.direction_id, t.shape_id
  FROM tod t JOIN (SELECT DISTINCT feed_id, route_id, route_short_name, route_type
                   FROM routes {where}) r
    ON r.feed_id = t.feed_id AND r.route_id = t.route_id)"""


def running(first: str, last: str, types: str | None = "3, 700") -> str:
    """CTEs up to ``mt``: the running trips joined to routes of the given types."""
    return ",\n".join([days(first, last), REGULAR, EXCEPTIONS, ACTIVE, TRIPS_ON_DATE,
                       mode_trips(types)])


CANON_STOPS = """cs AS (
  SELECT feed_id, stop_id, stop_name, stop_lat, stop_lon FROM (
    SELECT *, row_number() OVER (PARTITION BY feed_id, stop_id
              ORDER BY stop_name NULLS LAST, stop_lat NULLS LAST, stop_lon NULLS FIRST) AS rn
    FROM stops) WHERE rn = 1)"""

ACTIVE_SERVICES_SQL = f"""WITH {days(DATE, DATE)}, {REGULAR}, {EXCEPTIONS}, {ACTIVE}
SELECT feed_id, service_date, service_id FROM active"""

ACTIVE_SERVICES_RANGE_SQL = f"""WITH {days(CAL_FIRST, CAL_LAST)}, {REGULAR}, {EXCEPTIONS}, {ACTIVE}
SELECT feed_id, service_date, service_id FROM active"""

REGULAR_SERVICES_SQL = f"""WITH {days(CAL_FIRST, CAL_LAST)}, {REGULAR}
SELECT feed_id, service_date, service_id FROM regular"""

SERVICE_EXCEPTIONS_SQL = f"""WITH {days(CAL_FIRST, CAL_LAST)}, {EXCEPTIONS}
SELECT feed_id, service_date, service_id,
       CASE exception_type WHEN 1 THEN 'added' ELSE 'removed' END AS kind
FROM exc"""

TRIPS_ON_DATE_SQL = f"""WITH {days(DATE, DATE)}, {REGULAR}, {EXCEPTIONS}, {ACTIVE}, {TRIPS_ON_DATE}
SELECT * FROM tod"""

BUS_TRIPS_SQL = f"""WITH {running(DATE, DATE)}
SELECT * FROM mt"""

STOP_TIME_SECONDS_SQL = f"""SELECT feed_id, trip_id, stop_sequence, stop_id,
       {seconds('arrival_time')} AS arrival_s, {seconds('departure_time')} AS departure_s,
       {wrapped('departure_time')} AS departure_day_s
FROM (SELECT DISTINCT * FROM stop_times)"""

STOP_VISITS_SQL = f"""WITH {running(DATE, DATE)},
v AS (
  SELECT DISTINCT st.*, b.service_date, b.route_id, b.route_short_name, b.direction_id
  FROM stop_times st
  JOIN (SELECT DISTINCT feed_id, service_date, trip_id, route_id, route_short_name, direction_id
        FROM mt) b ON b.feed_id = st.feed_id AND b.trip_id = st.trip_id)
SELECT feed_id, service_date, trip_id, route_id, route_short_name, direction_id, stop_id,
       stop_sequence, {wrapped('departure_time')} AS departure_s, '0:00-24:00' AS "window"
FROM v WHERE {wrapped('departure_time')} < 86400"""

CALENDAR_COVERAGE_SQL = """WITH
bounds AS (
  SELECT feed_id, min(d) AS lo, max(d) AS hi FROM (
    SELECT feed_id, start_date AS d FROM calendar UNION ALL
    SELECT feed_id, end_date FROM calendar UNION ALL
    SELECT feed_id, date FROM calendar_dates) GROUP BY feed_id),
fd AS (
  SELECT b.feed_id, CAST(g.d AS DATE) AS service_date, strftime(g.d, '%Y%m%d') AS date_key,
         isodow(g.d) AS dow
  FROM bounds b, LATERAL (SELECT unnest(generate_series(strptime(b.lo, '%Y%m%d'),
                          strptime(b.hi, '%Y%m%d'), INTERVAL 1 DAY)) AS d) g),
regular AS (
  SELECT DISTINCT c.feed_id, d.service_date, c.service_id
  FROM calendar c JOIN fd d ON d.feed_id = c.feed_id
   AND d.date_key >= c.start_date AND d.date_key <= c.end_date
  WHERE CASE d.dow WHEN 1 THEN c.monday WHEN 2 THEN c.tuesday WHEN 3 THEN c.wednesday
        WHEN 4 THEN c.thursday WHEN 5 THEN c.friday WHEN 6 THEN c.saturday ELSE c.sunday END),
exc AS (
  SELECT DISTINCT x.feed_id, d.service_date, x.service_id, x.exception_type
  FROM calendar_dates x JOIN fd d ON d.feed_id = x.feed_id AND x.date = d.date_key
  WHERE x.exception_type IN (1, 2)),
active AS (
  SELECT r.* FROM (
    SELECT feed_id, service_date, service_id FROM regular
    UNION SELECT feed_id, service_date, service_id FROM exc WHERE exception_type = 1) r
  WHERE NOT EXISTS (SELECT 1 FROM exc x WHERE x.exception_type = 2 AND x.feed_id = r.feed_id
                    AND x.service_date = r.service_date AND x.service_id = r.service_id)),
served AS (SELECT DISTINCT feed_id, service_date FROM active)
SELECT feed_id, min(service_date) AS first_service_date, max(service_date) AS last_service_date,
       count(*) AS service_days,
       CAST(date_diff('day', min(service_date), max(service_date)) + 1 - count(*) AS BIGINT) AS gap_days
FROM served GROUP BY feed_id"""

# Lists the trips of every date in full and groups the dates by that list.
SERVICE_DAY_KINDS_SQL = """WITH
bounds AS (
  SELECT feed_id, min(d) AS lo, max(d) AS hi FROM (
    SELECT feed_id, try_strptime(start_date, '%Y%m%d') AS d FROM calendar UNION ALL
    SELECT feed_id, try_strptime(end_date, '%Y%m%d') FROM calendar UNION ALL
    SELECT feed_id, try_strptime(date, '%Y%m%d') FROM calendar_dates) GROUP BY feed_id),
fd AS (
  SELECT b.feed_id, CAST(g.d AS DATE) AS service_date, strftime(g.d, '%Y%m%d') AS date_key, isodow(g.d) AS dow
  FROM bounds b, LATERAL (SELECT unnest(generate_series(b.lo, b.hi, INTERVAL 1 DAY)) AS d) g),
exc AS (
  SELECT x.feed_id, d.service_date, x.service_id, x.exception_type
  FROM calendar_dates x JOIN fd d ON d.feed_id = x.feed_id AND x.date = d.date_key),
active AS (
  SELECT r.* FROM (
    SELECT c.feed_id, d.service_date, c.service_id
    FROM calendar c JOIN fd d ON d.feed_id = c.feed_id AND d.date_key BETWEEN c.start_date AND c.end_date
    WHERE CASE d.dow WHEN 1 THEN c.monday WHEN 2 THEN c.tuesday WHEN 3 THEN c.wednesday
          WHEN 4 THEN c.thursday WHEN 5 THEN c.friday WHEN 6 THEN c.saturday ELSE c.sunday END
    UNION SELECT feed_id, service_date, service_id FROM exc WHERE exception_type = 1) r
  WHERE NOT EXISTS (SELECT 1 FROM exc x WHERE x.exception_type = 2 AND x.feed_id = r.feed_id
                    AND x.service_date = r.service_date AND x.service_id = r.service_id)),
running AS (
  SELECT a.feed_id, a.service_date, list_sort(list(DISTINCT t.trip_id)) AS trips
  FROM active a JOIN trips t ON t.feed_id = a.feed_id AND t.service_id = a.service_id
  GROUP BY a.feed_id, a.service_date)
SELECT feed_id, min(service_date) AS first_date, list_sort(list(service_date)) AS dates,
       count(*) AS n_dates, CAST(len(trips) AS BIGINT) AS ntrips
FROM running GROUP BY feed_id, trips"""
