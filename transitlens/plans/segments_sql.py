"""DuckDB statements of what the shape and segment jobs return.

Snapping is stated the direct way, as every pattern row against every edge of
its shape with the nearest one kept; fine for checking small tables.
"""

from __future__ import annotations

from transitlens.plans.service_sql import CANON_STOPS, DATE, running, wrapped

VERTICES = """pts AS (
  SELECT DISTINCT feed_id, shape_id, shape_pt_sequence AS seq, shape_pt_lat AS y, shape_pt_lon AS x
  FROM shapes),
o AS (SELECT *, lag(x) OVER w AS px, lag(y) OVER w AS py FROM pts
      WINDOW w AS (PARTITION BY feed_id, shape_id ORDER BY seq, y, x)),
k AS (SELECT feed_id, shape_id, seq, x, y FROM o WHERE px IS NULL OR NOT (px = x AND py = y)),
vl AS (SELECT *, row_number() OVER w - 1 AS vertex_idx, x - lag(x) OVER w AS dx, y - lag(y) OVER w AS dy
       FROM k WINDOW w AS (PARTITION BY feed_id, shape_id ORDER BY seq, y, x)),
steps AS (SELECT feed_id, shape_id,
                 list(coalesce(sqrt(dx * dx + dy * dy), 0.0) ORDER BY vertex_idx) AS steps
          FROM vl GROUP BY feed_id, shape_id),
vc AS (SELECT vl.*, list_reduce(list_slice(s.steps, 1, vl.vertex_idx + 1), lambda a, b: a + b) AS cum,
              len(s.steps) AS n
       FROM vl JOIN steps s ON s.feed_id = vl.feed_id AND s.shape_id = vl.shape_id),
vt AS (SELECT feed_id, shape_id, vertex_idx, x, y, cum, n,
              max(cum) OVER (PARTITION BY feed_id, shape_id) AS total FROM vc WHERE n >= 2),
edges AS (
  SELECT feed_id, shape_id, vertex_idx AS i, x0, y0, x1, y1, cum, total,
         sqrt((x1 - x0) * (x1 - x0) + (y1 - y0) * (y1 - y0)) AS elen
  FROM (SELECT feed_id, shape_id, vertex_idx, x AS x0, y AS y0, cum, total,
               lead(x) OVER w AS x1, lead(y) OVER w AS y1 FROM vt
        WINDOW w AS (PARTITION BY feed_id, shape_id ORDER BY vertex_idx))
  WHERE x1 IS NOT NULL)"""

SHAPE_EDGES_SQL = """SELECT feed_id, shape_id, start_lat, start_lng, seq, end_lat, end_lng FROM (
  SELECT feed_id, shape_id, lag(shape_pt_lat) OVER w AS start_lat, lag(shape_pt_lon) OVER w AS start_lng,
         shape_pt_sequence AS seq, shape_pt_lat AS end_lat, shape_pt_lon AS end_lng,
         row_number() OVER w AS rn
  FROM (SELECT DISTINCT feed_id, shape_id, shape_pt_sequence, shape_pt_lat, shape_pt_lon FROM shapes)
  WINDOW w AS (PARTITION BY feed_id, shape_id ORDER BY shape_pt_sequence, shape_pt_lat, shape_pt_lon))
WHERE rn > 1"""

SHAPE_LINES_SQL = f"""WITH {VERTICES}
SELECT feed_id, shape_id, CAST(count(*) AS INTEGER) AS n_points,
       list({{'x': x, 'y': y}} ORDER BY vertex_idx) AS geometry
FROM vt GROUP BY feed_id, shape_id"""

VERTEX_MEASURES_SQL = f"""WITH {VERTICES}
SELECT feed_id, shape_id, CAST(vertex_idx AS INTEGER) AS vertex_idx, x, y, cum / total AS measure
FROM vt WHERE total > 0"""

PATTERNS = """pat AS (
  SELECT DISTINCT b.feed_id, b.service_date, b.shape_id, st.stop_sequence, st.stop_id, b.route_id,
         b.route_short_name, b.direction_id
  FROM stop_times st JOIN mt b ON b.feed_id = st.feed_id AND b.trip_id = st.trip_id
  WHERE b.shape_id IS NOT NULL)"""


def nearest(rows: str, keys: str) -> str:
    """CTE ``near``: rows of ``rows`` (with px, py) and the winning edge of their shape."""
    return f"""cand AS (
  SELECT r.*, e.i, e.x0, e.y0, e.x1 - e.x0 AS dx, e.y1 - e.y0 AS dy, e.cum, e.total, e.elen
  FROM {rows} r JOIN edges e ON e.feed_id = r.feed_id AND e.shape_id = r.shape_id),
cand_t AS (
  SELECT *, CASE WHEN dx * dx + dy * dy = 0 THEN 0.0 ELSE
              least(greatest(((px - x0) * dx + (py - y0) * dy) / (dx * dx + dy * dy), 0.0), 1.0) END AS t
  FROM cand),
cand_q AS (SELECT *, x0 + t * dx AS qx, y0 + t * dy AS qy FROM cand_t),
cand_d AS (SELECT *, sqrt((px - qx) * (px - qx) + (py - qy) * (py - qy)) AS dist,
                  (cum + t * elen) / total AS measure FROM cand_q),
near AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY dist, i) AS rn FROM cand_d) WHERE rn = 1)"""


STOP_PATTERNS_SQL = f"""WITH {running(DATE, DATE)}, {PATTERNS}
SELECT DISTINCT p.*, s.stop_name FROM pat p
JOIN (SELECT DISTINCT feed_id, stop_id, stop_name FROM stops) s
  ON s.feed_id = p.feed_id AND s.stop_id = p.stop_id"""

SNAPPED_STOPS_SQL = f"""WITH {running(DATE, DATE)}, {PATTERNS}, {CANON_STOPS}, {VERTICES},
sp AS (SELECT DISTINCT p.*, s.stop_name FROM pat p
       JOIN (SELECT DISTINCT feed_id, stop_id, stop_name FROM stops) s
         ON s.feed_id = p.feed_id AND s.stop_id = p.stop_id),
rows AS (SELECT sp.*, row_number() OVER () AS row_no, c.stop_lon AS px, c.stop_lat AS py
         FROM sp JOIN cs c ON c.feed_id = sp.feed_id AND c.stop_id = sp.stop_id
         WHERE c.stop_lat IS NOT NULL AND c.stop_lon IS NOT NULL),
{nearest("rows", "row_no")}
SELECT feed_id, service_date, shape_id, stop_sequence, stop_id, route_id, direction_id, measure,
       {{'x': qx, 'y': qy}} AS snap, dist AS snap_dist
FROM near"""


def segments_cte(types: str | None = "3, 700") -> str:
    """CTEs up to ``seg``: the route segments of the date for routes of the given types."""
    return f"""{running(DATE, DATE, types)}, {PATTERNS}, {CANON_STOPS}, {VERTICES},
rows AS (SELECT p.*, c.stop_name, c.stop_lon AS px, c.stop_lat AS py
         FROM pat p JOIN cs c ON c.feed_id = p.feed_id AND c.stop_id = p.stop_id
         WHERE c.stop_lat IS NOT NULL AND c.stop_lon IS NOT NULL),
{nearest("rows", "feed_id, service_date, shape_id, stop_sequence, stop_id, route_id, route_short_name, direction_id")},
ord AS (
  SELECT *, lead(stop_id) OVER w AS end_stop_id, lead(stop_name) OVER w AS end_stop_name,
         lead(measure) OVER w AS end_m, lead(qx) OVER w AS ex, lead(qy) OVER w AS ey
  FROM near
  WINDOW w AS (PARTITION BY feed_id, service_date, shape_id
               ORDER BY measure, stop_sequence, route_id NULLS FIRST, direction_id NULLS FIRST,
                        stop_id NULLS FIRST)),
seg AS (
  SELECT o.feed_id, o.service_date, o.shape_id, o.route_id, o.route_short_name, o.direction_id,
         o.stop_sequence, o.stop_id AS start_stop_id, o.end_stop_id, o.stop_name AS start_stop_name,
         o.end_stop_name, o.stop_id || ' - ' || o.end_stop_id AS segment_id,
         o.stop_name || ' - ' || o.end_stop_name AS segment_name, o.measure AS start_measure,
         list_concat([{{'x': o.qx, 'y': o.qy}}],
           coalesce((SELECT list({{'x': v.x, 'y': v.y}} ORDER BY v.vertex_idx) FROM vt v
                     WHERE v.feed_id = o.feed_id AND v.shape_id = o.shape_id
                       AND v.cum / v.total > o.measure AND v.cum / v.total < o.end_m), []),
           [{{'x': o.ex, 'y': o.ey}}]) AS geometry
  FROM ord o WHERE o.end_stop_id IS NOT NULL)"""


ROUTE_SEGMENTS_SQL = f"""WITH {segments_cte()}
SELECT * FROM seg"""

COUNTS = f"""cnt AS (
  SELECT feed_id, service_date, route_id, route_short_name, direction_id, stop_id,
         count(*) AS ntrips
  FROM (SELECT DISTINCT st.*, b.service_date, b.route_id, b.route_short_name, b.direction_id
        FROM stop_times st
        JOIN (SELECT DISTINCT feed_id, service_date, trip_id, route_id, route_short_name, direction_id
              FROM mt WHERE route_short_name IS NOT NULL AND direction_id IS NOT NULL) b
          ON b.feed_id = st.feed_id AND b.trip_id = st.trip_id)
  WHERE {wrapped('departure_time')} < 86400
  GROUP BY feed_id, service_date, route_id, route_short_name, direction_id, stop_id),
sf AS (
  SELECT DISTINCT s.feed_id, s.service_date, s.route_id, s.route_short_name, s.direction_id,
         s.segment_id, s.segment_name, s.start_stop_id, s.end_stop_id, s.start_stop_name,
         s.end_stop_name, '0:00-24:00' AS "window", c.ntrips, c.ntrips / 24.0 AS frequency, s.geometry
  FROM seg s JOIN cnt c ON c.feed_id = s.feed_id AND c.service_date = s.service_date
   AND c.route_id = s.route_id AND c.route_short_name = s.route_short_name
   AND c.direction_id = s.direction_id AND c.stop_id = s.start_stop_id)"""

SEGMENT_FREQUENCY_SQL = f"""WITH {segments_cte()}, {COUNTS}
SELECT * FROM sf"""

FIRSTSEG = """firstseg AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY feed_id, service_date, segment_id
              ORDER BY shape_id, start_measure, stop_sequence, route_id, direction_id NULLS FIRST,
                       start_stop_id) AS rn FROM seg) WHERE rn = 1)"""

TOTALS = FIRSTSEG + """,
tot AS (
  SELECT t.feed_id, t.service_date, 'ALL_LINES' AS route_id, 'All lines' AS route_short_name,
         'NA' AS direction_id, t.segment_id, f.segment_name, f.start_stop_id, f.end_stop_id,
         f.start_stop_name, f.end_stop_name, t."window", t.ntrips, t.ntrips / 24.0 AS frequency,
         f.geometry
  FROM (SELECT feed_id, service_date, segment_id, "window", CAST(sum(ntrips) AS BIGINT) AS ntrips
        FROM sf GROUP BY ALL) t
  JOIN firstseg f ON f.feed_id = t.feed_id AND f.service_date = t.service_date
   AND f.segment_id = t.segment_id)"""

ALL_LINES_SEGMENT_FREQUENCY_SQL = f"""WITH {segments_cte()}, {COUNTS}, {TOTALS}
SELECT feed_id, service_date, route_id, route_short_name, CAST(direction_id AS VARCHAR) AS direction_id,
       segment_id, segment_name, start_stop_id, end_stop_id, start_stop_name, end_stop_name,
       "window", ntrips, frequency, geometry FROM sf
UNION ALL
SELECT * FROM tot"""

SEGMENT_LINES_SQL = f"""WITH {segments_cte()}, {FIRSTSEG}
SELECT g.feed_id, g.service_date, g.segment_id, f.segment_name,
       array_to_string(list_sort(g.names), ', ') AS lines, CAST(len(g.names) AS BIGINT) AS n_lines,
       g.n_routes, g.n_shapes
FROM (SELECT feed_id, service_date, segment_id,
             list_filter(list(DISTINCT route_short_name), lambda x: x IS NOT NULL) AS names,
             count(DISTINCT route_id) AS n_routes, count(DISTINCT shape_id) AS n_shapes
      FROM seg GROUP BY ALL) g
JOIN firstseg f ON f.feed_id = g.feed_id AND f.service_date = g.service_date
 AND f.segment_id = g.segment_id"""

SEGMENT_FREQUENCY_BY_TRIP_SQL = f"""WITH {running(DATE, DATE)},
vis AS (SELECT DISTINCT * FROM stop_times),
nx AS (SELECT v.*, (SELECT min({{'s': w.stop_sequence, 'id': w.stop_id}}) FROM vis w
                    WHERE w.feed_id = v.feed_id AND w.trip_id = v.trip_id
                      AND w.stop_sequence > v.stop_sequence) AS nxt
       FROM vis v),
b AS (SELECT DISTINCT feed_id, service_date, trip_id, route_id, route_short_name, direction_id
      FROM mt WHERE route_short_name IS NOT NULL AND direction_id IS NOT NULL)
SELECT b.feed_id, b.service_date, b.route_id, b.route_short_name, b.direction_id,
       n.stop_id AS start_stop_id, n.nxt.id AS end_stop_id, n.stop_id || ' - ' || n.nxt.id AS segment_id,
       '0:00-24:00' AS "window", count(*) AS ntrips, count(*) / 24.0 AS frequency
FROM nx n JOIN b ON b.feed_id = n.feed_id AND b.trip_id = n.trip_id
WHERE n.nxt IS NOT NULL AND {wrapped('n.departure_time')} < 86400
GROUP BY ALL"""
