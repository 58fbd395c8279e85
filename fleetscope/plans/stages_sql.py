"""Reference SQL (DuckDB dialect) for the cleaning and feature stages, over views named ``pings``, ``pings_fw2`` and
``ping_files``. The tests run these in DuckDB and compare with the Spark jobs of :mod:`fleetscope.plans.stages`.

The text is written as a chain of common table expressions; each constant ends with the SELECT of one job.
"""

# Both feeds in one shape, time parsed to UTC epoch seconds (digits: seconds below 10^10, else milliseconds; date-time
# text is UTC with its fraction cut), plus the local time and every cleaning rule as a boolean.
RAW_REPORTS_CTE = r"""
raw AS (
  SELECT 'pings' AS source, file_id, date, vehicle_id,
         CAST(timestamp AS VARCHAR) AS timestamp_text,
         CASE WHEN timestamp < 10000000000 THEN timestamp ELSE timestamp // 1000 END AS epoch_s,
         lat, lon, speed, heading, for_hire_light, engine_acc, gpsvalid
  FROM pings
  UNION ALL
  SELECT 'pings_fw2', file_id, date, vehicle_id, timestamp,
         CASE
           WHEN regexp_full_match(trim(timestamp), '[0-9]+') THEN
             CASE WHEN TRY_CAST(trim(timestamp) AS BIGINT) < 10000000000 THEN TRY_CAST(trim(timestamp) AS BIGINT)
                  ELSE TRY_CAST(trim(timestamp) AS BIGINT) // 1000 END
           WHEN regexp_full_match(trim(timestamp),
                '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z?') THEN
             CAST(epoch(TRY_STRPTIME(substr(trim(timestamp), 1, 10) || ' ' || substr(trim(timestamp), 12, 8),
                                     '%Y-%m-%d %H:%M:%S')) AS BIGINT)
         END,
         lat, lon, speed, heading, for_hire_light, engine_acc, CAST(NULL AS INTEGER)
  FROM pings_fw2
),
timed AS (
  SELECT *,
         CASE WHEN epoch_s + 25200 BETWEEN -62135596800 AND 253402300799 THEN epoch_s + 25200 END AS local_s
  FROM raw
),
ruled AS (
  SELECT *,
         TIMESTAMP '1970-01-01 00:00:00' + to_seconds(local_s) AS ts_local,
         COALESCE(regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                  AND TRY_CAST(date AS DATE) >= DATE '2021-01-01', FALSE) AS valid_folder,
         COALESCE(local_s >= 1609459200, FALSE) AS valid_time,
         COALESCE(gpsvalid = 1 OR (lat <> 0 AND lon <> 0), FALSE) AS gps_fix,
         COALESCE(lat BETWEEN 5.6 AND 20.5 AND lon BETWEEN 97.3 AND 105.6, FALSE) AS in_country,
         COALESCE(lat BETWEEN 13.4 AND 14.2 AND lon BETWEEN 100.0 AND 100.9, FALSE) AS in_metro
  FROM timed
),
filtered AS (
  SELECT source, file_id, date, vehicle_id, ts_local AS timestamp, local_s, lat, lon,
         CASE WHEN speed IS NULL THEN 0.0 WHEN isnan(speed) THEN 150.0 WHEN speed < 0 THEN 0.0
              WHEN speed > 150 THEN 150.0 ELSE speed END AS speed,
         COALESCE(heading, 0) AS heading, for_hire_light, engine_acc, gpsvalid, in_metro
  FROM ruled
  WHERE valid_folder AND valid_time AND gps_fix AND in_country
),
ranked AS (
  SELECT *, ROW_NUMBER() OVER (
           PARTITION BY vehicle_id, timestamp, lat, lon
           ORDER BY speed, heading, for_hire_light NULLS LAST, engine_acc NULLS LAST, gpsvalid NULLS LAST) AS dup_rank
  FROM filtered
),
clean AS (
  SELECT * FROM ranked WHERE dup_rank = 1
),
metro AS (
  SELECT *, CAST(timestamp AS DATE) AS date_only,
         CAST(year(timestamp) AS INTEGER) AS year, CAST(month(timestamp) AS INTEGER) AS month
  FROM clean WHERE in_metro
)
"""

# Calendar, state, centre, grid and hub features plus the trajectory steps of every metro ping.
FEATURES_CTE = (
    RAW_REPORTS_CTE
    + r""",
cal AS (
  SELECT *,
         CAST(hour(timestamp) AS INTEGER) AS hour,
         CAST(dayofweek(timestamp) AS INTEGER) AS day_of_week,
         dayname(timestamp) AS day_name
  FROM metro
),
cal2 AS (
  SELECT *,
         CASE WHEN day_of_week IN (0, 6) THEN 1 ELSE 0 END AS is_weekend,
         CASE WHEN hour BETWEEN 5 AND 11 THEN 'morning' WHEN hour BETWEEN 12 AND 16 THEN 'afternoon'
              WHEN hour BETWEEN 17 AND 20 THEN 'evening' ELSE 'night' END AS time_of_day,
         CASE WHEN hour BETWEEN 6 AND 17 THEN 'day_shift' ELSE 'night_shift' END AS day_night_shift,
         CASE WHEN hour IN (7, 8, 9, 17, 18, 19) THEN 1 ELSE 0 END AS is_rush_hour,
         CASE WHEN day_of_week IN (0, 6) OR (day_of_week BETWEEN 1 AND 5 AND hour BETWEEN 10 AND 16)
              THEN 1 ELSE 0 END AS is_tourist_time,
         CASE WHEN for_hire_light = 0 AND engine_acc = 1 THEN 1 ELSE 0 END AS is_hired,
         CASE WHEN for_hire_light = 1 AND engine_acc = 1 THEN 1 ELSE 0 END AS is_searching_fare,
         CASE WHEN engine_acc = 0 THEN 1 ELSE 0 END AS is_idle,
         CASE WHEN speed > 3 THEN 1 ELSE 0 END AS is_moving,
         CASE WHEN speed <= 3 THEN 1 ELSE 0 END AS is_stationary,
         CASE WHEN speed <= 3 THEN 'stationary' WHEN speed <= 30 THEN 'slow' WHEN speed <= 60 THEN 'moderate'
              WHEN speed <= 90 THEN 'fast' ELSE 'very_fast' END AS speed_category,
         CASE WHEN heading BETWEEN 0 AND 22.5 OR heading BETWEEN 337.5 AND 360 THEN 'N'
              WHEN heading > 22.5 AND heading <= 67.5 THEN 'NE' WHEN heading > 67.5 AND heading <= 112.5 THEN 'E'
              WHEN heading > 112.5 AND heading <= 157.5 THEN 'SE' WHEN heading > 157.5 AND heading <= 202.5 THEN 'S'
              WHEN heading > 202.5 AND heading <= 247.5 THEN 'SW' WHEN heading > 247.5 AND heading <= 292.5 THEN 'W'
              WHEN heading > 292.5 AND heading <= 337.5 THEN 'NW' ELSE 'N' END AS cardinal_direction,
         round(lat * 100) / 100 AS lat_grid,
         round(lon * 100) / 100 AS lon_grid
  FROM cal
),
prev AS (
  SELECT *,
         LAG(local_s) OVER w AS prev_local_s, LAG(lat) OVER w AS prev_lat, LAG(lon) OVER w AS prev_lon,
         LAG(for_hire_light) OVER w AS prev_light, LAG(engine_acc) OVER w AS prev_engine
  FROM cal2
  WINDOW w AS (PARTITION BY vehicle_id ORDER BY timestamp, lat, lon)
),
dist AS (
  SELECT *,
         local_s - prev_local_s AS time_diff_seconds,
         CASE WHEN prev_local_s IS NULL THEN 0.0 ELSE 2 * 6371.0 * asin(sqrt(LEAST(
           sin(radians(lat - prev_lat) / 2) * sin(radians(lat - prev_lat) / 2)
           + cos(radians(prev_lat)) * cos(radians(lat)) * sin(radians(lon - prev_lon) / 2) * sin(radians(lon - prev_lon) / 2),
           1.0))) END AS distance_traveled_km,
         2 * 6371.0 * asin(sqrt(sin(radians(13.7563 - lat) / 2) ^ 2 + cos(radians(lat)) * cos(radians(13.7563)) * sin(radians(100.5018 - lon) / 2) ^ 2)) AS distance_from_bangkok_km,
         2 * 6371.0 * asin(sqrt(sin(radians(13.8199 - lat) / 2) ^ 2 + cos(radians(lat)) * cos(radians(13.8199)) * sin(radians(100.0622 - lon) / 2) ^ 2)) AS distance_from_nakhon_pathom_km,
         2 * 6371.0 * asin(sqrt(sin(radians(14.0208 - lat) / 2) ^ 2 + cos(radians(lat)) * cos(radians(14.0208)) * sin(radians(100.5250 - lon) / 2) ^ 2)) AS distance_from_pathum_thani_km,
         2 * 6371.0 * asin(sqrt(sin(radians(13.8621 - lat) / 2) ^ 2 + cos(radians(lat)) * cos(radians(13.8621)) * sin(radians(100.5144 - lon) / 2) ^ 2)) AS distance_from_nonthaburi_km,
         2 * 6371.0 * asin(sqrt(sin(radians(13.5990 - lat) / 2) ^ 2 + cos(radians(lat)) * cos(radians(13.5990)) * sin(radians(100.5998 - lon) / 2) ^ 2)) AS distance_from_samut_prakan_km,
         2 * 6371.0 * asin(sqrt(sin(radians(13.5475 - lat) / 2) ^ 2 + cos(radians(lat)) * cos(radians(13.5475)) * sin(radians(100.2744 - lon) / 2) ^ 2)) AS distance_from_samut_sakhon_km,
         2 * 6371.0 * asin(sqrt(sin(radians(13.6900 - lat) / 2) ^ 2 + cos(radians(lat)) * cos(radians(13.6900)) * sin(radians(100.7501 - lon) / 2) ^ 2)) AS distance_to_bkk_airport_km,
         2 * 6371.0 * asin(sqrt(sin(radians(13.9138 - lat) / 2) ^ 2 + cos(radians(lat)) * cos(radians(13.9138)) * sin(radians(100.6015 - lon) / 2) ^ 2)) AS distance_to_dmk_airport_km,
         2 * 6371.0 * asin(sqrt(sin(radians(13.7500 - lat) / 2) ^ 2 + cos(radians(lat)) * cos(radians(13.7500)) * sin(radians(100.4917 - lon) / 2) ^ 2)) AS distance_to_grand_palace_km,
         2 * 6371.0 * asin(sqrt(sin(radians(13.8037 - lat) / 2) ^ 2 + cos(radians(lat)) * cos(radians(13.8037)) * sin(radians(100.5516 - lon) / 2) ^ 2)) AS distance_to_chatuchak_km
  FROM prev
),
feat AS (
  SELECT *,
         CASE WHEN time_diff_seconds > 0 THEN distance_traveled_km / time_diff_seconds * 3600.0 ELSE 0.0 END
           AS calculated_speed_kmh,
         CASE WHEN prev_light = 1 AND for_hire_light = 0 THEN 1 ELSE 0 END AS trip_start,
         CASE WHEN prev_light = 0 AND for_hire_light = 1 THEN 1 ELSE 0 END AS trip_end,
         CAST(CASE WHEN is_stationary = 1 AND prev_local_s IS NOT NULL THEN time_diff_seconds ELSE 0 END AS BIGINT)
           AS stop_duration,
         CASE WHEN abs(time_diff_seconds / 60.0 - CASE WHEN engine_acc = 1 THEN 1.0 ELSE 3.0 END) > 2
              THEN 'irregular' ELSE 'normal' END AS data_quality_flag,
         1 AS is_in_bmr,
         LEAST(distance_from_bangkok_km, distance_from_nakhon_pathom_km, distance_from_pathum_thani_km,
               distance_from_nonthaburi_km, distance_from_samut_prakan_km, distance_from_samut_sakhon_km)
           AS distance_to_nearest_center_km,
         CAST(lat_grid AS VARCHAR) || '_' || CAST(lon_grid AS VARCHAR) AS grid_cell,
         CASE WHEN distance_to_bkk_airport_km <= 5 OR distance_to_dmk_airport_km <= 5
                OR distance_to_grand_palace_km <= 2 OR distance_to_chatuchak_km <= 2 THEN 1 ELSE 0 END
           AS is_near_tourist_hub
  FROM dist
),
feat2 AS (
  SELECT *,
         CASE distance_to_nearest_center_km
           WHEN distance_from_bangkok_km THEN 'Bangkok'
           WHEN distance_from_nakhon_pathom_km THEN 'Nakhon Pathom'
           WHEN distance_from_pathum_thani_km THEN 'Pathum Thani'
           WHEN distance_from_nonthaburi_km THEN 'Nonthaburi'
           WHEN distance_from_samut_prakan_km THEN 'Samut Prakan'
           ELSE 'Samut Sakhon' END AS nearest_province,
         CASE WHEN distance_from_bangkok_km <= 5 THEN 'bangkok_center_core'
              WHEN distance_from_bangkok_km <= 15 THEN 'bangkok_inner_ring'
              WHEN distance_from_bangkok_km <= 30 THEN 'bangkok_outer_belt'
              ELSE 'bmr_suburban_area' END AS area_type,
         CASE WHEN stop_duration > 300 THEN 1 ELSE 0 END AS is_long_stop,
         CASE WHEN abs(calculated_speed_kmh - speed) > 20 THEN 'mismatch' ELSE 'ok' END AS speed_validation_flag,
         CASE WHEN is_near_tourist_hub = 1 AND is_tourist_time = 1 AND is_rush_hour = 0 AND is_hired = 1
              THEN 1 ELSE 0 END AS is_tourist_activity_proxy,
         CASE WHEN is_hired = 1 AND LEAST(distance_to_bkk_airport_km, distance_to_dmk_airport_km) <= 1
              THEN 1 ELSE 0 END AS is_airport_fare_area
  FROM feat
)
"""
)

CLEAN_PINGS_SQL = (
    "WITH"
    + RAW_REPORTS_CTE
    + """SELECT vehicle_id, timestamp, lat, lon, speed, CAST(heading AS INTEGER) AS heading, for_hire_light,
       engine_acc, gpsvalid FROM clean"""
)

METRO_PINGS_SQL = (
    "WITH"
    + RAW_REPORTS_CTE
    + """SELECT vehicle_id, timestamp, lat, lon, speed, CAST(heading AS INTEGER) AS heading, for_hire_light,
       engine_acc, gpsvalid, date_only, year, month FROM metro"""
)

CALENDAR_FEATURES_SQL = (
    "WITH"
    + FEATURES_CTE
    + """SELECT vehicle_id, timestamp, lat, lon, hour, day_of_week, day_name, is_weekend, time_of_day,
       day_night_shift, is_rush_hour, is_tourist_time FROM feat2"""
)

VEHICLE_STATE_FEATURES_SQL = (
    "WITH"
    + FEATURES_CTE
    + """SELECT vehicle_id, timestamp, lat, lon, is_hired, is_searching_fare, is_idle, is_moving, is_stationary,
       speed_category, cardinal_direction FROM feat2"""
)

CENTRE_FEATURES_SQL = (
    "WITH"
    + FEATURES_CTE
    + """SELECT vehicle_id, timestamp, lat, lon, distance_from_bangkok_km, distance_from_nakhon_pathom_km,
       distance_from_pathum_thani_km, distance_from_nonthaburi_km, distance_from_samut_prakan_km,
       distance_from_samut_sakhon_km, is_in_bmr, distance_to_nearest_center_km, nearest_province, area_type
       FROM feat2"""
)

GRID_CELLS_SQL = (
    "WITH" + FEATURES_CTE + "SELECT vehicle_id, timestamp, lat, lon, lat_grid, lon_grid, grid_cell FROM feat2"
)

HUB_FEATURES_SQL = (
    "WITH"
    + FEATURES_CTE
    + """SELECT vehicle_id, timestamp, lat, lon, distance_to_bkk_airport_km, distance_to_dmk_airport_km,
       distance_to_grand_palace_km, distance_to_chatuchak_km, is_near_tourist_hub, is_tourist_activity_proxy,
       is_airport_fare_area FROM feat2"""
)

PING_STEPS_SQL = (
    "WITH"
    + FEATURES_CTE
    + """SELECT vehicle_id, timestamp, lat, lon, time_diff_seconds, distance_traveled_km, calculated_speed_kmh
       FROM feat2"""
)

TRIP_MARKERS_SQL = "WITH" + FEATURES_CTE + "SELECT vehicle_id, timestamp, lat, lon, trip_start, trip_end FROM feat2"

STOP_FEATURES_SQL = (
    "WITH" + FEATURES_CTE + "SELECT vehicle_id, timestamp, lat, lon, stop_duration, is_long_stop FROM feat2"
)

DATA_QUALITY_FLAGS_SQL = (
    "WITH"
    + FEATURES_CTE
    + "SELECT vehicle_id, timestamp, lat, lon, data_quality_flag, speed_validation_flag FROM feat2"
)

VEHICLE_DAY_STATS_SQL = (
    "WITH"
    + FEATURES_CTE
    + """, day AS (
  SELECT vehicle_id, date_only, COUNT(*) AS daily_ping_count, AVG(speed) AS daily_avg_speed,
         MAX(speed) AS daily_max_speed, SUM(distance_traveled_km) AS daily_total_distance_km,
         CAST(SUM(is_hired) AS BIGINT) AS daily_hired_pings,
         CAST(SUM(is_searching_fare) AS BIGINT) AS daily_searching_fare_pings,
         CAST(SUM(is_idle) AS BIGINT) AS daily_idle_pings,
         CAST(SUM(is_stationary) AS BIGINT) AS daily_stationary_pings,
         CAST(SUM(is_moving) AS BIGINT) AS daily_moving_pings,
         CAST(SUM(trip_start) AS BIGINT) AS daily_trip_starts,
         CAST(SUM(trip_end) AS BIGINT) AS daily_trip_ends,
         COUNT(*) FILTER (WHERE day_night_shift = 'day_shift') AS daily_day_shift_pings,
         COUNT(*) FILTER (WHERE day_night_shift = 'night_shift') AS daily_night_shift_pings,
         CAST(SUM(is_in_bmr) AS BIGINT) AS daily_bmr_pings
  FROM feat2 GROUP BY vehicle_id, date_only
)
SELECT *,
       COALESCE(CAST(daily_hired_pings AS DOUBLE) / NULLIF(daily_ping_count, 0), 0.0) AS daily_utilization_rate,
       COALESCE(CAST(daily_searching_fare_pings AS DOUBLE) / NULLIF(daily_moving_pings, 0), 0.0) AS daily_empty_rate,
       COALESCE(CAST(daily_night_shift_pings AS DOUBLE) / NULLIF(daily_ping_count, 0), 0.0) AS daily_night_ratio
FROM day"""
)
