"""Reference SQL (DuckDB dialect) for the load audits and data-quality reports of :mod:`fleetscope.plans.audit`,
over views named ``pings``, ``pings_fw2`` and ``ping_files``; the tests compare each with its Spark job.
"""

from fleetscope.plans.stages_sql import FEATURES_CTE, RAW_REPORTS_CTE

LISTING_CTE = r"""
listing AS (
  SELECT *, CASE WHEN contains(path, 'date=') THEN regexp_extract(path, 'date=([^/]*)', 1) END AS folder,
         suffix(path, '.parquet') AS is_parquet
  FROM ping_files
),
used AS (
  SELECT DISTINCT file_id FROM (SELECT file_id FROM pings UNION ALL SELECT file_id FROM pings_fw2)
)
"""

FOLDER_VALID = (
    "COALESCE(regexp_full_match({f}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
    "AND TRY_CAST({f} AS DATE) >= DATE '2021-01-01', FALSE)"
)

FAILED_FILES_REPORT_SQL = (
    "WITH"
    + LISTING_CTE
    + """SELECT file_id, root, path, size_bytes FROM listing
WHERE is_parquet AND file_id NOT IN (SELECT file_id FROM used)"""
)

PARTITION_INVENTORY_SQL = (
    "WITH"
    + LISTING_CTE
    + f"""SELECT root, folder, COUNT(*) AS files, COUNT(*) FILTER (WHERE is_parquet) AS parquet_files,
       CAST(SUM(size_bytes) AS BIGINT) AS bytes, {FOLDER_VALID.format(f='folder')} AS is_valid,
       CAST(MIN(modified_at) AS TIMESTAMP) AS first_upload, CAST(MAX(modified_at) AS TIMESTAMP) AS last_upload
FROM listing GROUP BY root, folder"""
)

LOAD_AUDIT_SQL = (
    "WITH"
    + LISTING_CTE
    + f""", per_folder AS (
  SELECT folder, COUNT(*) FILTER (WHERE is_parquet) AS files_listed,
         COUNT(*) FILTER (WHERE is_parquet AND file_id IN (SELECT file_id FROM used)) AS files_loaded
  FROM listing GROUP BY folder
), rows_per_date AS (
  SELECT date, COUNT(*) AS rows_read FROM (SELECT date FROM pings UNION ALL SELECT date FROM pings_fw2) GROUP BY date
)
SELECT folder, {FOLDER_VALID.format(f='folder')} AS is_valid, files_listed, files_loaded,
       files_listed - files_loaded AS files_failed, CAST(COALESCE(rows_read, 0) AS BIGINT) AS rows_read
FROM per_folder LEFT JOIN rows_per_date ON folder = date"""
)

RAW_SCHEMA_CHECK_SQL = """
WITH core(column_name) AS (
  VALUES ('vehicle_id'), ('timestamp'), ('lat'), ('lon'), ('speed'), ('heading'), ('for_hire_light'),
         ('engine_acc'), ('gpsvalid')
), feeds(source) AS (VALUES ('pings'), ('pings_fw2')),
cols AS (
  SELECT table_name AS source, column_name,
         CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int'
              WHEN 'DOUBLE' THEN 'double' ELSE lower(data_type) END AS raw_type
  FROM information_schema.columns WHERE table_name IN ('pings', 'pings_fw2')
)
SELECT f.source, c.column_name, cols.raw_type IS NOT NULL AS present, cols.raw_type
FROM feeds f CROSS JOIN core c LEFT JOIN cols ON cols.source = f.source AND cols.column_name = c.column_name
"""

# Every raw row with the form its time arrives in and its parsed local seconds.
FORMS_CTE = r"""
forms AS (
  SELECT 'pings' AS source, date,
         CASE WHEN timestamp IS NULL THEN 'null' WHEN timestamp < 10000000000 THEN 'epoch_seconds'
              ELSE 'epoch_millis' END AS format,
         CASE WHEN timestamp < 10000000000 THEN timestamp ELSE timestamp // 1000 END AS epoch_s
  FROM pings
  UNION ALL
  SELECT 'pings_fw2', date,
         CASE WHEN timestamp IS NULL THEN 'null'
              WHEN regexp_full_match(trim(timestamp), '[0-9]+') THEN
                CASE WHEN TRY_CAST(trim(timestamp) AS BIGINT) < 10000000000 THEN 'epoch_seconds' ELSE 'epoch_millis' END
              WHEN regexp_full_match(trim(timestamp), '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z?')
                   AND TRY_STRPTIME(substr(trim(timestamp), 1, 10) || ' ' || substr(trim(timestamp), 12, 8),
                                    '%Y-%m-%d %H:%M:%S') IS NOT NULL THEN 'datetime_text'
              ELSE 'unparseable' END,
         CASE
           WHEN regexp_full_match(trim(timestamp), '[0-9]+') THEN
             CASE WHEN TRY_CAST(trim(timestamp) AS BIGINT) < 10000000000 THEN TRY_CAST(trim(timestamp) AS BIGINT)
                  ELSE TRY_CAST(trim(timestamp) AS BIGINT) // 1000 END
           WHEN regexp_full_match(trim(timestamp),
                '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z?') THEN
             CAST(epoch(TRY_STRPTIME(substr(trim(timestamp), 1, 10) || ' ' || substr(trim(timestamp), 12, 8),
                                     '%Y-%m-%d %H:%M:%S')) AS BIGINT)
         END
  FROM pings_fw2
)
"""

TIMESTAMP_FORMAT_PROFILE_SQL = (
    "WITH"
    + FORMS_CTE
    + """SELECT source, format, COUNT(*) AS rows, COUNT(*) FILTER (WHERE epoch_s + 25200 < 1609459200) AS pre_2021
FROM forms GROUP BY source, format"""
)

LATE_ARRIVAL_REPORT_SQL = (
    "WITH"
    + FORMS_CTE
    + f"""SELECT source, CAST(CAST(date AS DATE) - CAST(floor(epoch_s / 86400) AS INTEGER) - DATE '1970-01-01' AS INTEGER)
         AS lag_days, COUNT(*) AS rows
FROM forms WHERE {FOLDER_VALID.format(f='date')} AND epoch_s >= 1609434000
GROUP BY 1, 2"""
)

TIME_RANGE_SQL = (
    "WITH"
    + RAW_REPORTS_CTE
    + """SELECT MIN(ts_local) AS earliest_timestamp, MAX(ts_local) AS latest_timestamp, COUNT(*) AS total_records
FROM ruled WHERE valid_folder"""
)

DATE_DISTRIBUTION_SQL = (
    "WITH"
    + RAW_REPORTS_CTE
    + "SELECT CAST(ts_local AS DATE) AS date, COUNT(*) AS count FROM ruled WHERE valid_folder GROUP BY 1"
)

EARLIEST_DATES_SQL = (
    "WITH"
    + RAW_REPORTS_CTE
    + """SELECT CAST(ts_local AS DATE) AS date, COUNT(*) AS count FROM ruled WHERE valid_folder GROUP BY 1
ORDER BY 1 NULLS FIRST LIMIT 20"""
)

STAGE_ROW_COUNTS_SQL = (
    "WITH"
    + RAW_REPORTS_CTE
    + """SELECT * FROM (VALUES
  (1, 'raw', (SELECT COUNT(*) FROM ruled)),
  (2, 'valid_folder', (SELECT COUNT(*) FROM ruled WHERE valid_folder)),
  (3, 'valid_time', (SELECT COUNT(*) FROM ruled WHERE valid_folder AND valid_time)),
  (4, 'gps_fix', (SELECT COUNT(*) FROM ruled WHERE valid_folder AND valid_time AND gps_fix)),
  (5, 'in_country', (SELECT COUNT(*) FROM filtered)),
  (6, 'deduplicated', (SELECT COUNT(*) FROM clean)),
  (7, 'in_metro', (SELECT COUNT(*) FROM metro))
) AS t(step, stage, rows)"""
)

DUPLICATE_REPORT_SQL = (
    "WITH"
    + RAW_REPORTS_CTE
    + """, per_row AS (
  SELECT CAST(timestamp AS DATE) AS date_only, vehicle_id, timestamp, lat, lon, speed, heading, for_hire_light,
         engine_acc, gpsvalid, COUNT(*) AS n
  FROM filtered GROUP BY ALL
), per_key AS (
  SELECT date_only, vehicle_id, timestamp, lat, lon, SUM(n) AS n, SUM(n - 1) AS copies FROM per_row GROUP BY ALL
)
SELECT date_only, CAST(SUM(n) AS BIGINT) AS rows_before, COUNT(*) AS distinct_keys,
       CAST(SUM(n) - COUNT(*) AS BIGINT) AS surplus_rows, CAST(SUM(copies) AS BIGINT) AS exact_copies
FROM per_key GROUP BY date_only"""
)

QUARANTINE_BAD_PINGS_SQL = (
    "WITH"
    + RAW_REPORTS_CTE
    + """, ranked_all AS (
  SELECT *,
         CASE WHEN valid_folder AND valid_time AND gps_fix AND in_country THEN ROW_NUMBER() OVER (
           PARTITION BY valid_folder AND valid_time AND gps_fix AND in_country, vehicle_id, ts_local, lat, lon
           ORDER BY CASE WHEN speed IS NULL THEN 0.0 WHEN isnan(speed) THEN 150.0 WHEN speed < 0 THEN 0.0
                         WHEN speed > 150 THEN 150.0 ELSE speed END,
                    COALESCE(heading, 0), for_hire_light NULLS LAST, engine_acc NULLS LAST, gpsvalid NULLS LAST,
                    source, file_id NULLS LAST, timestamp_text NULLS LAST)
         END AS dup_rank
  FROM ruled
)
SELECT source, file_id, date, vehicle_id, timestamp_text, lat, lon,
       CASE WHEN NOT valid_folder THEN 'bad_folder' WHEN NOT valid_time THEN 'bad_time'
            WHEN NOT gps_fix THEN 'no_fix' WHEN NOT in_country THEN 'outside_country'
            WHEN dup_rank > 1 THEN 'duplicate' ELSE 'outside_metro' END AS reason
FROM ranked_all
WHERE NOT (valid_folder AND valid_time AND gps_fix AND in_country AND dup_rank = 1 AND in_metro)"""
)

DEVICE_HEALTH_DAILY_SQL = (
    "WITH"
    + FORMS_CTE
    + """, health AS (
  SELECT 'pings' AS source, vehicle_id, date, COALESCE(gpsvalid <> 1, TRUE) AS no_fix,
         COALESCE(lat = 0 AND lon = 0, FALSE) AS zero_position,
         COALESCE(CASE WHEN timestamp < 10000000000 THEN timestamp ELSE timestamp // 1000 END + 25200 < 1609459200,
                  TRUE) AS bad_time,
         COALESCE(isnan(speed) OR speed < 0 OR speed > 150, TRUE) AS bad_speed,
         COALESCE(heading < 0 OR heading > 359, TRUE) AS bad_heading
  FROM pings
  UNION ALL
  SELECT 'pings_fw2', vehicle_id, date, COALESCE(satellites < 3, TRUE),
         COALESCE(lat = 0 AND lon = 0, FALSE),
         COALESCE(f.epoch_s + 25200 < 1609459200, TRUE),
         COALESCE(isnan(speed) OR speed < 0 OR speed > 150, TRUE),
         COALESCE(heading < 0 OR heading > 359, TRUE)
  FROM (SELECT *, """
    + r"""CASE
           WHEN regexp_full_match(trim(timestamp), '[0-9]+') THEN
             CASE WHEN TRY_CAST(trim(timestamp) AS BIGINT) < 10000000000 THEN TRY_CAST(trim(timestamp) AS BIGINT)
                  ELSE TRY_CAST(trim(timestamp) AS BIGINT) // 1000 END
           WHEN regexp_full_match(trim(timestamp),
                '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z?') THEN
             CAST(epoch(TRY_STRPTIME(substr(trim(timestamp), 1, 10) || ' ' || substr(trim(timestamp), 12, 8),
                                     '%Y-%m-%d %H:%M:%S')) AS BIGINT)
         END AS epoch_s FROM pings_fw2) f
)
SELECT source, vehicle_id, date, COUNT(*) AS reports, COUNT(*) FILTER (WHERE no_fix) AS no_fix,
       COUNT(*) FILTER (WHERE zero_position) AS zero_position, COUNT(*) FILTER (WHERE bad_time) AS bad_time,
       COUNT(*) FILTER (WHERE bad_speed) AS bad_speed, COUNT(*) FILTER (WHERE bad_heading) AS bad_heading
FROM health GROUP BY source, vehicle_id, date"""
)

FIRMWARE_QUALITY_REPORT_SQL = (
    "WITH"
    + RAW_REPORTS_CTE
    + """, fw AS (
  SELECT f.*, r.local_s FROM pings_fw2 f POSITIONAL JOIN (SELECT local_s FROM timed WHERE source = 'pings_fw2') r
)
SELECT fw_version, COUNT(*) AS reports, COUNT(*) FILTER (WHERE COALESCE(satellites < 3, TRUE)) AS no_fix,
       AVG(hdop) AS avg_hdop, COUNT(*) FILTER (WHERE COALESCE(local_s < 1609459200, TRUE)) AS bad_time,
       COUNT(*) FILTER (WHERE COALESCE(contains(status_text, '='), FALSE)) AS diag_dumps,
       COUNT(*) FILTER (WHERE COALESCE(status_text = '', TRUE)) AS empty_status,
       COUNT(DISTINCT COALESCE('#' || vehicle_id, '')) AS vehicles
FROM fw GROUP BY fw_version"""
)

DUAL_FEED_OVERLAP_SQL = (
    "WITH"
    + RAW_REPORTS_CTE
    + """, keys AS (
  SELECT vehicle_id, timestamp, lat, lon, bool_or(source = 'pings') AS in_first, bool_or(source = 'pings_fw2') AS in_second
  FROM filtered GROUP BY vehicle_id, timestamp, lat, lon
), per_vehicle AS (
  SELECT vehicle_id, COUNT(*) FILTER (WHERE in_first) AS keys_pings, COUNT(*) FILTER (WHERE in_second) AS keys_fw2,
         COUNT(*) FILTER (WHERE in_first AND in_second) AS shared_keys,
         MIN(timestamp) FILTER (WHERE in_second) AS first_fw2, MAX(timestamp) FILTER (WHERE in_first) AS last_pings
  FROM keys GROUP BY vehicle_id
)
SELECT * FROM per_vehicle WHERE keys_pings > 0 AND keys_fw2 > 0"""
)

DISTINCT_VEHICLES_SQL = (
    "WITH"
    + RAW_REPORTS_CTE
    + """SELECT (SELECT COUNT(DISTINCT COALESCE('#' || vehicle_id, '')) FROM raw) AS raw_vehicles,
       (SELECT COUNT(DISTINCT COALESCE('#' || vehicle_id, '')) FROM metro) AS metro_vehicles"""
)

OUTPUT_SUMMARY_SQL = (
    "WITH"
    + RAW_REPORTS_CTE
    + """SELECT COUNT(*) AS total_rows, 73 AS total_columns,
       COUNT(DISTINCT COALESCE('#' || vehicle_id, '')) AS unique_vehicles FROM metro"""
)

WRITE_PROCESSED_PARTITIONS_SQL = (
    "WITH"
    + RAW_REPORTS_CTE
    + """SELECT year, month, COUNT(*) AS rows, COUNT(DISTINCT COALESCE('#' || vehicle_id, '')) AS vehicles
FROM metro GROUP BY year, month"""
)

INCREMENTAL_MONTH_REFRESH_SQL = (
    "WITH"
    + FEATURES_CTE
    + """SELECT vehicle_id, date_only, COUNT(*) AS daily_ping_count, SUM(distance_traveled_km) AS daily_total_distance_km,
       CAST(SUM(trip_start) AS BIGINT) AS daily_trip_starts, CAST(SUM(trip_end) AS BIGINT) AS daily_trip_ends
FROM feat2 WHERE date_only >= DATE '2024-04-01' AND date_only < DATE '2024-05-01'
GROUP BY vehicle_id, date_only"""
)

UPSERT_LATE_PINGS_SQL = (
    "WITH"
    + RAW_REPORTS_CTE
    + """, per_batch AS (
  SELECT vehicle_id, timestamp, lat, lon, date AS folder,
         MIN({'s': speed, 'h': heading, 'lm': for_hire_light IS NULL, 'l': for_hire_light,
              'em': engine_acc IS NULL, 'e': engine_acc, 'gm': gpsvalid IS NULL, 'g': gpsvalid}) AS best
  FROM filtered GROUP BY ALL
), marked AS (
  SELECT *, MIN(best) OVER (PARTITION BY vehicle_id, timestamp, lat, lon ORDER BY folder
                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
  FROM per_batch
)
SELECT folder, COUNT(*) AS rows_in, COUNT(*) FILTER (WHERE prior IS NULL) AS new_keys,
       COUNT(*) FILTER (WHERE prior IS NOT NULL AND best < prior) AS replaced
FROM marked GROUP BY folder"""
)
