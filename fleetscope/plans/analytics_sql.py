"""Reference SQL (DuckDB dialect) for the jobs of :mod:`fleetscope.plans.analytics` and
:mod:`fleetscope.plans.trips`, written over whole-vehicle windows (no time slices), over views named ``pings``,
``pings_fw2`` and ``ping_files``; the tests compare each with its Spark job.
"""

from fleetscope.plans.stages_sql import FEATURES_CTE

_BASE = "WITH" + FEATURES_CTE
VKEY = "COALESCE('#' || vehicle_id, '')"

FLEET_DAILY_KPIS_SQL = _BASE + f""", pv AS (
  SELECT {VKEY} AS v, date_only, COUNT(*) AS n, SUM(distance_traveled_km) AS km, SUM(trip_start) AS starts,
         SUM(is_hired) AS hired, SUM(is_long_stop) AS long_stops
  FROM feat2 GROUP BY ALL
)
SELECT date_only, COUNT(*) AS vehicles, CAST(SUM(n) AS BIGINT) AS pings, SUM(km) AS distance_km,
       CAST(SUM(starts) AS BIGINT) AS trip_starts, SUM(hired) / SUM(n) AS hired_share,
       AVG(hired / n) AS mean_utilization, CAST(SUM(long_stops) AS BIGINT) AS long_stops
FROM pv GROUP BY date_only"""

HOURLY_UTILIZATION_PROFILE_SQL = _BASE + f"""SELECT day_of_week, hour, COUNT(*) AS pings,
       CAST(SUM(is_hired) AS BIGINT) AS hired_pings, SUM(is_hired) / COUNT(*) AS hired_share,
       SUM(is_searching_fare) / COUNT(*) AS searching_share, AVG(speed) AS avg_speed,
       COUNT(DISTINCT {VKEY}) AS vehicles
FROM feat2 GROUP BY day_of_week, hour"""

GRID_CELL_ACTIVITY_SQL = _BASE + f"""SELECT grid_cell, lat_grid, lon_grid, COUNT(*) AS pings,
       COUNT(DISTINCT {VKEY}) AS vehicles, CAST(SUM(is_hired) AS BIGINT) AS hired_pings,
       CAST(SUM(is_searching_fare) AS BIGINT) AS searching_pings, CAST(SUM(is_idle) AS BIGINT) AS idle_pings,
       AVG(speed) AS avg_speed, MIN(timestamp) AS first_seen, MAX(timestamp) AS last_seen
FROM feat2 GROUP BY grid_cell, lat_grid, lon_grid"""

AREA_SPEED_PROFILE_SQL = _BASE + """SELECT area_type, hour, COUNT(*) AS moving_pings, AVG(speed) AS avg_speed,
       MAX(speed) AS max_speed, COUNT(*) FILTER (WHERE speed <= 30) / COUNT(*) AS slow_share
FROM feat2 WHERE is_moving = 1 GROUP BY area_type, hour"""

CONGESTION_CELLS_SQL = _BASE + f""", agg AS (
  SELECT grid_cell, hour, COUNT(*) AS moving_pings, AVG(speed) AS avg_speed, COUNT(DISTINCT {VKEY}) AS vehicles
  FROM feat2 WHERE is_moving = 1 GROUP BY grid_cell, hour HAVING COUNT(*) >= 20
)
SELECT *, CAST(RANK() OVER (PARTITION BY hour ORDER BY avg_speed) AS INTEGER) AS speed_rank FROM agg"""

PROVINCE_DAILY_SUMMARY_SQL = _BASE + f"""SELECT nearest_province, date_only, COUNT(*) AS pings,
       COUNT(DISTINCT {VKEY}) AS vehicles, CAST(SUM(is_hired) AS BIGINT) AS hired_pings,
       CAST(SUM(trip_start) AS BIGINT) AS trip_starts, AVG(distance_to_nearest_center_km) AS avg_distance_to_centre_km
FROM feat2 GROUP BY nearest_province, date_only"""

PROVINCE_AREA_ROLLUP_SQL = _BASE + f"""SELECT CAST(2 - GROUPING(nearest_province) - GROUPING(area_type) AS INTEGER) AS level,
       nearest_province, area_type, COUNT(*) AS pings, COUNT(DISTINCT {VKEY}) AS vehicles
FROM feat2 GROUP BY ROLLUP (nearest_province, area_type)"""

TOURIST_ACTIVITY_BY_CELL_SQL = _BASE + f"""SELECT grid_cell, CAST(SUM(is_tourist_activity_proxy) AS BIGINT) AS proxy_pings,
       CAST(SUM(is_airport_fare_area) AS BIGINT) AS airport_fare_pings,
       COUNT(DISTINCT CASE WHEN is_tourist_activity_proxy = 1 OR is_airport_fare_area = 1 THEN {VKEY} END) AS vehicles,
       CAST(SUM(is_near_tourist_hub) AS BIGINT) AS near_hub_pings
FROM feat2 GROUP BY grid_cell
HAVING COUNT(*) FILTER (WHERE is_tourist_activity_proxy = 1 OR is_airport_fare_area = 1) > 0"""

LONG_STOP_HOTSPOTS_SQL = _BASE + f"""SELECT grid_cell, COUNT(*) AS long_stops, CAST(SUM(stop_duration) AS BIGINT) AS stop_seconds,
       COUNT(DISTINCT {VKEY}) AS vehicles, COUNT(*) FILTER (WHERE engine_acc = 1) AS engine_on_stops,
       MAX(stop_duration) AS max_stop_seconds
FROM feat2 WHERE is_long_stop = 1 GROUP BY grid_cell"""

CARDINAL_FLOW_BY_CELL_SQL = _BASE + """, agg AS (
  SELECT grid_cell, cardinal_direction, COUNT(*) AS pings, AVG(speed) AS avg_speed
  FROM feat2 WHERE is_moving = 1 GROUP BY grid_cell, cardinal_direction
)
SELECT grid_cell, cardinal_direction, pings, pings / SUM(pings) OVER (PARTITION BY grid_cell) AS share, avg_speed
FROM agg"""

VEHICLE_FIRST_LAST_PING_DAILY_SQL = _BASE + """, ordered AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY vehicle_id, date_only ORDER BY timestamp, lat, lon) AS rf,
            ROW_NUMBER() OVER (PARTITION BY vehicle_id, date_only ORDER BY timestamp DESC, lat DESC, lon DESC) AS rl,
            COUNT(*) OVER (PARTITION BY vehicle_id, date_only) AS n
  FROM feat2
)
SELECT f.vehicle_id, f.date_only, f.timestamp AS first_time, f.lat AS first_lat, f.lon AS first_lon,
       l.timestamp AS last_time, l.lat AS last_lat, l.lon AS last_lon, l.local_s - f.local_s AS span_seconds,
       f.n AS pings
FROM ordered f JOIN ordered l ON f.vehicle_id IS NOT DISTINCT FROM l.vehicle_id AND f.date_only = l.date_only
WHERE f.rf = 1 AND l.rl = 1"""

_MONTHLY = """monthly AS (
  SELECT vehicle_id, year, month, COUNT(DISTINCT date_only) AS active_days, COUNT(*) AS pings,
         SUM(distance_traveled_km) AS distance_km, CAST(SUM(trip_start) AS BIGINT) AS trip_starts,
         CAST(SUM(is_hired) AS BIGINT) AS hired_pings, SUM(is_hired) / COUNT(*) AS utilization,
         CAST(SUM(is_long_stop) AS BIGINT) AS long_stops
  FROM feat2 GROUP BY vehicle_id, year, month
)"""

VEHICLE_MONTHLY_SUMMARY_SQL = _BASE + ", " + _MONTHLY + " SELECT * FROM monthly"

VEHICLE_UTILIZATION_RANK_SQL = _BASE + ", " + _MONTHLY + """
SELECT year, month, vehicle_id, pings, utilization,
       CAST(RANK() OVER w AS INTEGER) AS rank, PERCENT_RANK() OVER w AS pct_rank
FROM monthly WHERE vehicle_id IS NOT NULL AND pings >= 100
WINDOW w AS (PARTITION BY year, month ORDER BY utilization DESC)"""

DATA_QUALITY_DAILY_SQL = _BASE + """SELECT vehicle_id, date_only, COUNT(*) AS pings,
       COUNT(*) FILTER (WHERE data_quality_flag = 'irregular') AS irregular_pings,
       COUNT(*) FILTER (WHERE speed_validation_flag = 'mismatch') AS mismatch_pings,
       COUNT(*) FILTER (WHERE data_quality_flag = 'irregular') / COUNT(*) AS irregular_share,
       COUNT(*) FILTER (WHERE speed_validation_flag = 'mismatch') / COUNT(*) AS mismatch_share,
       MAX(time_diff_seconds) AS max_gap_seconds, COUNT(*) FILTER (WHERE time_diff_seconds = 0) AS zero_gap_pings
FROM feat2 GROUP BY vehicle_id, date_only"""

CELL_TRANSITIONS_SQL = _BASE + f""", moves AS (
  SELECT *, CAST(round(prev_lat * 100) / 100 AS VARCHAR) || '_' || CAST(round(prev_lon * 100) / 100 AS VARCHAR) AS from_cell
  FROM feat2 WHERE prev_local_s IS NOT NULL
)
SELECT from_cell, grid_cell AS to_cell, COUNT(*) AS moves, COUNT(DISTINCT {VKEY}) AS vehicles,
       CAST(SUM(is_hired) AS BIGINT) AS hired_moves, AVG(time_diff_seconds) AS avg_seconds
FROM moves WHERE from_cell <> grid_cell GROUP BY from_cell, grid_cell"""

_HUBS = """, hubs(hub, hlat, hlon, radius) AS (
  VALUES ('bkk_airport', 13.6900, 100.7501, 5.0), ('dmk_airport', 13.9138, 100.6015, 5.0),
         ('grand_palace', 13.7500, 100.4917, 2.0), ('chatuchak', 13.8037, 100.5516, 2.0)
), visits AS (
  SELECT f.*, h.hub,
    COALESCE(2 * 6371.0 * asin(sqrt(LEAST(sin(radians(h.hlat - lat) / 2) ^ 2
      + cos(radians(lat)) * cos(radians(h.hlat)) * sin(radians(h.hlon - lon) / 2) ^ 2, 1.0))) <= h.radius, FALSE) AS inside,
    COALESCE(2 * 6371.0 * asin(sqrt(LEAST(sin(radians(h.hlat - prev_lat) / 2) ^ 2
      + cos(radians(prev_lat)) * cos(radians(h.hlat)) * sin(radians(h.hlon - prev_lon) / 2) ^ 2, 1.0))) <= h.radius, FALSE)
      AS prev_inside
  FROM feat2 f JOIN hubs h ON TRUE
)"""

HUB_ARRIVALS_SQL = _BASE + _HUBS + f"""SELECT hub, date_only, hour, COUNT(*) AS arrivals, COUNT(DISTINCT {VKEY}) AS vehicles,
       CAST(SUM(is_hired) AS BIGINT) AS hired_arrivals
FROM visits WHERE inside AND prev_local_s IS NOT NULL AND NOT prev_inside GROUP BY hub, date_only, hour"""

HUB_DWELL_TIME_SQL = _BASE + _HUBS + f"""SELECT hub, date_only, CAST(SUM(time_diff_seconds) AS BIGINT) AS dwell_seconds,
       CAST(COALESCE(SUM(time_diff_seconds) FILTER (WHERE is_hired = 1), 0) AS BIGINT) AS hired_seconds,
       COUNT(DISTINCT {VKEY}) AS vehicles
FROM visits WHERE inside AND prev_inside AND prev_local_s IS NOT NULL GROUP BY hub, date_only"""

GPS_OUTAGES_SQL = _BASE + """SELECT vehicle_id, TIMESTAMP '1970-01-01 00:00:00' + to_seconds(prev_local_s) AS gap_start,
       timestamp AS gap_end, time_diff_seconds AS gap_seconds, distance_traveled_km AS jump_km, date_only
FROM feat2 WHERE time_diff_seconds > 900 AND prev_engine = 1"""

TRAJECTORY_RESAMPLE_1MIN_SQL = _BASE + """, gaps AS (
  SELECT *, UNNEST(generate_series(CAST(floor(prev_local_s / 60) AS BIGINT) + 1, CAST(floor(local_s / 60) AS BIGINT))) AS k
  FROM feat2 WHERE prev_local_s IS NOT NULL AND time_diff_seconds > 0 AND time_diff_seconds <= 300
)
SELECT vehicle_id, TIMESTAMP '1970-01-01 00:00:00' + to_seconds(k * 60) AS minute,
       prev_lat + (lat - prev_lat) * (k * 60 - prev_local_s) / (local_s - prev_local_s) AS lat,
       prev_lon + (lon - prev_lon) * (k * 60 - prev_local_s) / (local_s - prev_local_s) AS lon,
       is_hired AS hired
FROM gaps"""

_TRIPS = f""", seg AS (
  SELECT *, CASE WHEN trip_start = 1 OR trip_end = 1 THEN 1 ELSE 0 END AS is_marker,
         SUM(CASE WHEN trip_start = 1 OR trip_end = 1 THEN 1 ELSE 0 END) OVER (
           PARTITION BY vehicle_id ORDER BY timestamp, lat, lon ROWS UNBOUNDED PRECEDING) AS seg_no
  FROM feat2
), seg_stats AS (
  SELECT vehicle_id, seg_no, COUNT(*) AS seg_pings,
         COALESCE(SUM(distance_traveled_km) FILTER (WHERE is_marker = 0), 0.0) AS seg_km
  FROM seg WHERE seg_no > 0 GROUP BY vehicle_id, seg_no
), markers AS (
  SELECT *, LEAD(trip_end) OVER w AS next_end, LEAD(timestamp) OVER w AS end_time, LEAD(lat) OVER w AS end_lat,
         LEAD(lon) OVER w AS end_lon, LEAD(local_s) OVER w AS end_s, LEAD(distance_traveled_km) OVER w AS end_km,
         LEAD(grid_cell) OVER w AS end_cell
  FROM seg WHERE is_marker = 1
  WINDOW w AS (PARTITION BY vehicle_id ORDER BY timestamp, lat, lon)
), trips AS (
  SELECT m.vehicle_id, m.timestamp AS start_time, m.lat AS start_lat, m.lon AS start_lon, m.end_time, m.end_lat,
         m.end_lon, m.end_s - m.local_s AS duration_seconds, s.seg_pings + 1 AS pings,
         s.seg_km + m.end_km AS distance_km, m.grid_cell AS start_cell, m.end_cell
  FROM markers m JOIN seg_stats s ON m.vehicle_id IS NOT DISTINCT FROM s.vehicle_id AND m.seg_no = s.seg_no
  WHERE m.trip_start = 1 AND m.next_end = 1
)"""

TRIPS_TABLE_SQL = _BASE + _TRIPS + " SELECT * FROM trips"


def _province(lat: str, lon: str) -> str:
    names = [
        ("Bangkok", 13.7563, 100.5018), ("Nakhon Pathom", 13.8199, 100.0622), ("Pathum Thani", 14.0208, 100.5250),
        ("Nonthaburi", 13.8621, 100.5144), ("Samut Prakan", 13.5990, 100.5998), ("Samut Sakhon", 13.5475, 100.2744),
    ]
    structs = ", ".join(
        f"{{'d': 2 * 6371.0 * asin(sqrt(sin(radians({la} - {lat}) / 2) ^ 2 + cos(radians({lat})) * cos(radians({la}))"
        f" * sin(radians({lo} - {lon}) / 2) ^ 2)), 'i': {i}, 'n': '{n}'}}"
        for i, (n, la, lo) in enumerate(names)
    )
    return f"list_min([{structs}]).n"


TRIP_OD_MATRIX_SQL = _BASE + _TRIPS + f"""SELECT {_province('start_lat', 'start_lon')} AS origin,
       {_province('end_lat', 'end_lon')} AS destination, COUNT(*) AS trips,
       AVG(duration_seconds) AS avg_duration_seconds, AVG(distance_km) AS avg_distance_km,
       COUNT(DISTINCT {VKEY}) AS vehicles
FROM trips GROUP BY 1, 2"""

TRIP_DURATION_MODEL_SQL = _BASE + _TRIPS + """, agg AS (
  SELECT CAST(hour(start_time) AS INTEGER) AS hour, COUNT(*) AS trips, VAR_POP(distance_km) AS vx,
         VAR_POP(CAST(duration_seconds AS DOUBLE)) AS vy, COVAR_POP(distance_km, CAST(duration_seconds AS DOUBLE)) AS cxy,
         AVG(distance_km) AS mx, AVG(CAST(duration_seconds AS DOUBLE)) AS my
  FROM trips GROUP BY 1
)
SELECT hour, trips,
       CASE WHEN trips >= 2 AND vx > 0 THEN my - cxy / vx * mx END AS intercept_seconds,
       CASE WHEN trips >= 2 AND vx > 0 THEN cxy / vx END AS seconds_per_km,
       CASE WHEN trips >= 2 AND vx > 0 AND vy > 0 THEN cxy * cxy / (vx * vy) END AS r2
FROM agg"""

AIRPORT_PICKUPS_DAILY_SQL = _BASE + f"""SELECT CASE WHEN distance_to_bkk_airport_km <= 1 THEN 'bkk_airport' ELSE 'dmk_airport' END AS airport,
       date_only, COUNT(*) AS pickups, COUNT(DISTINCT {VKEY}) AS vehicles
FROM feat2 WHERE trip_start = 1 AND (distance_to_bkk_airport_km <= 1 OR distance_to_dmk_airport_km <= 1)
GROUP BY 1, 2"""

PICKUP_HOTSPOTS_BY_HOUR_SQL = _BASE + f"""SELECT grid_cell, hour, COUNT(*) AS pickups, COUNT(DISTINCT {VKEY}) AS vehicles,
       COUNT(*) FILTER (WHERE is_weekend = 1) AS weekend_pickups
FROM feat2 WHERE trip_start = 1 GROUP BY grid_cell, hour"""

TOP_PICKUP_CELLS_SQL = _BASE + """, per_cell AS (
  SELECT grid_cell, lat_grid, lon_grid, COUNT(*) AS pickups FROM feat2 WHERE trip_start = 1 GROUP BY ALL
)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY pickups DESC, grid_cell) AS INTEGER) AS rank, grid_cell, lat_grid,
       lon_grid, pickups
FROM per_cell ORDER BY pickups DESC, grid_cell LIMIT 20"""

DRIVER_SHIFT_SESSIONS_SQL = _BASE + """, marked AS (
  SELECT *, CASE WHEN time_diff_seconds IS NULL OR time_diff_seconds > 1800 THEN 1 ELSE 0 END AS is_start
  FROM feat2
), numbered AS (
  SELECT *, SUM(is_start) OVER (PARTITION BY vehicle_id ORDER BY timestamp, lat, lon ROWS UNBOUNDED PRECEDING) AS s
  FROM marked
)
SELECT vehicle_id, MIN(timestamp) AS session_start, MAX(timestamp) AS session_end,
       MAX(local_s) - MIN(local_s) AS duration_seconds, COUNT(*) AS pings,
       COALESCE(SUM(distance_traveled_km) FILTER (WHERE is_start = 0), 0.0) AS distance_km,
       CAST(SUM(is_hired) AS BIGINT) AS hired_pings, CAST(SUM(trip_start) AS BIGINT) AS trip_starts
FROM numbered GROUP BY vehicle_id, s"""

STOP_ALERTS_SQL = _BASE + """, flagged AS (
  SELECT *, (is_stationary = 1 AND engine_acc = 1) AS in_state,
         COALESCE(LAG(is_stationary = 1 AND engine_acc = 1) OVER w, FALSE) AS prev_in_state
  FROM feat2 WINDOW w AS (PARTITION BY vehicle_id ORDER BY timestamp, lat, lon)
), numbered AS (
  SELECT *, SUM(CASE WHEN in_state AND NOT prev_in_state THEN 1 ELSE 0 END) OVER (
           PARTITION BY vehicle_id ORDER BY timestamp, lat, lon ROWS UNBOUNDED PRECEDING) AS run_no
  FROM flagged
), runs AS (
  SELECT vehicle_id, run_no, arg_min(timestamp, local_s) AS run_start, MAX(timestamp) AS run_end,
         MAX(local_s) - MIN(local_s) AS duration_seconds, COUNT(*) AS pings,
         arg_min(lat, local_s) AS lat, arg_min(lon, local_s) AS lon,
         MIN({'t': timestamp, 'la': lat, 'lo': lon}) AS first_point
  FROM numbered WHERE in_state GROUP BY vehicle_id, run_no
)
SELECT vehicle_id, first_point.t AS run_start, run_end, duration_seconds, pings, first_point.la AS lat,
       first_point.lo AS lon
FROM runs WHERE duration_seconds >= 900"""
