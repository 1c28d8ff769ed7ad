"""SQL statements (DuckDB dialect) of the source jobs over the landed tables, used as test
references for the Spark jobs."""

_RAW = ["bikes_available", "docks_available", "mechanical", "ebike"]


def _nan_null(col: str) -> str:
    return f"CASE WHEN isnan({col}) THEN NULL ELSE {col} END AS {col}"


_REPORTS_CTE = f"""
reports AS (
  SELECT station_id, last_reported, {", ".join(_nan_null(m) for m in _RAW)}, source_file, line_no
  FROM status_reports
)"""

# Epoch floored to the UTC hour, shown as Europe/Madrid wall clock.
_LOCAL_HOUR = "timezone('Europe/Madrid', to_timestamp(last_reported - (last_reported % 3600)))"

RAW_STATUS_TO_HOURLY_SILVER = f"""WITH {_REPORTS_CTE}
SELECT regexp_extract(source_file, '(\\d{{4}})_(\\d{{2}})', 1) || regexp_extract(source_file, '(\\d{{4}})_(\\d{{2}})', 2)
         AS part_month,
       station_id, {_LOCAL_HOUR} AS time_hour,
       avg(bikes_available) AS bikes_available_mean, avg(docks_available) AS docks_available_mean,
       avg(mechanical) AS mechanical_mean, avg(ebike) AS ebike_mean, count(*) AS obs_count
FROM reports WHERE last_reported IS NOT NULL
GROUP BY 1, 2, 3"""

STATUS_FILE_MANIFEST = """
SELECT source_file, CASE WHEN count(last_reported) = 0 THEN 'skipped_schema' ELSE 'ok' END AS status,
       count(*) AS rows, count(last_reported) AS rows_with_time, count(DISTINCT station_id) AS n_stations,
       min(last_reported) AS min_last_reported, max(last_reported) AS max_last_reported
FROM status_reports GROUP BY source_file"""

STATUS_HOURLY_ROLLUP_ALL_FILES = f"""WITH {_REPORTS_CTE},
first_polls AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY station_id, last_reported ORDER BY source_file, line_no) AS rn
    FROM reports WHERE last_reported > 0) WHERE rn = 1
)
SELECT station_id, {_LOCAL_HOUR} AS time_hour,
       avg(bikes_available) AS bikes_available_mean, avg(docks_available) AS docks_available_mean,
       avg(mechanical) AS mechanical_mean, avg(ebike) AS ebike_mean, count(*) AS obs_count
FROM first_polls GROUP BY 1, 2"""

CONFORM_PARTS_SCHEMA = f"""
SELECT station_id, time_hour, {", ".join(_nan_null(m) for m in
                                        ["bikes_available_mean", "docks_available_mean", "mechanical_mean",
                                         "ebike_mean"])},
       obs_count, part_month, row_no
FROM hourly_parts"""

_READINGS_CTE = """
readings AS (
  SELECT codi_estacio, v.codi AS codi_variable, try_strptime(r.data, '%Y-%m-%dT%H:%MZ') AS data,
         r.valor AS valor, r.estat AS codi_estat, r.baseHoraria AS codi_base,
         CASE v.codi WHEN 32 THEN 'Temperatura' WHEN 33 THEN 'Humedad relativa' WHEN 34 THEN 'Precipitación'
                     WHEN 35 THEN 'Presión' WHEN 30 THEN 'Vel. viento' END AS nom_variable
  FROM (SELECT codi_estacio, unnest(variables) AS v FROM readings_payloads
        WHERE codi_estacio IN ('Q1', 'Q3', 'Q7', 'R2')) AS per_var,
       unnest(per_var.v.lectures) AS t(r)
  WHERE v.codi IN (32, 33, 34, 35, 30)
)"""

READINGS_TO_LONG_TABLE = f"""WITH {_READINGS_CTE}
SELECT codi_estacio, codi_variable, data, valor, codi_estat, codi_base, nom_variable FROM readings
WHERE codi_estat = 'V' AND data IS NOT NULL AND valor IS NOT NULL"""

READINGS_SOURCE_SUMMARY = f"""WITH {_READINGS_CTE}
SELECT codi_estacio, codi_variable, max(nom_variable) AS nom_variable, count(*) AS n_readings,
       count(DISTINCT data::DATE) AS n_days, min(data) AS first_data, max(data) AS last_data
FROM readings WHERE codi_estat = 'V' AND data IS NOT NULL AND valor IS NOT NULL
GROUP BY codi_estacio, codi_variable"""

_NAME = "regexp_extract(file_name, '([^/]*)$', 1)"
_PATTERN = "'^(station_information|station_status|_meta)_(.+)_(\\d{8}T\\d{6}Z)\\.json$'"

FEED_SNAPSHOT_CATALOG = f"""
SELECT file_name,
       CASE WHEN regexp_extract({_NAME}, {_PATTERN}, 1) = '_meta' THEN 'meta'
            WHEN regexp_extract({_NAME}, {_PATTERN}, 1) = '' THEN NULL
            ELSE regexp_extract({_NAME}, {_PATTERN}, 1) END AS kind,
       nullif(regexp_extract({_NAME}, {_PATTERN}, 2), '') AS source,
       timezone('UTC', try_strptime(nullif(regexp_extract({_NAME}, {_PATTERN}, 3), ''), '%Y%m%dT%H%M%SZ'))
         AS snapshot_ts,
       payload, octet_length(encode(payload)) AS payload_bytes,
       coalesce(CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' END, false) AS is_valid_json
FROM feed_snapshots"""

_CATALOG_CTE = f"catalog AS ({FEED_SNAPSHOT_CATALOG})"
_HAS_STATIONS = "CASE WHEN is_valid_json THEN json_type(payload, '$.data.stations') = 'ARRAY' ELSE false END"

FEED_STATUS_ROWS = f"""WITH {_CATALOG_CTE},
elements AS (
  SELECT snapshot_ts, source, unnest(from_json(json_extract(payload, '$.data.stations'), '["JSON"]')) AS e
  FROM catalog WHERE kind = 'station_status' AND {_HAS_STATIONS}
)
SELECT snapshot_ts, source, TRY_CAST(e->>'station_id' AS BIGINT) AS station_id,
       TRY_CAST(e->>'last_reported' AS BIGINT) AS last_reported,
       TRY_CAST(e->>'num_bikes_available' AS DOUBLE) AS bikes_available,
       TRY_CAST(e->>'num_docks_available' AS DOUBLE) AS docks_available,
       TRY_CAST(e->'num_bikes_available_types'->>'mechanical' AS DOUBLE) AS mechanical,
       TRY_CAST(e->'num_bikes_available_types'->>'ebike' AS DOUBLE) AS ebike,
       e->>'status' AS status
FROM elements"""

FEED_STATION_DIRECTORY = f"""WITH {_CATALOG_CTE},
entries AS (
  SELECT file_name, snapshot_ts, TRY_CAST(e->>'station_id' AS BIGINT) AS station_id, e FROM (
    SELECT file_name, snapshot_ts, unnest(from_json(json_extract(payload, '$.data.stations'), '["JSON"]')) AS e
    FROM catalog WHERE kind = 'station_information' AND {_HAS_STATIONS})
  WHERE TRY_CAST(e->>'station_id' AS BIGINT) IS NOT NULL
),
latest AS (
  SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY snapshot_ts DESC, file_name DESC) AS rn FROM entries
),
counts AS (SELECT station_id, count(DISTINCT file_name) AS n_snapshots FROM entries GROUP BY station_id)
SELECT l.station_id, e->>'name' AS name, e->>'address' AS address, e->>'post_code' AS post_code,
       TRY_CAST(e->>'lat' AS DOUBLE) AS lat, TRY_CAST(e->>'lon' AS DOUBLE) AS lon,
       TRY_CAST(e->>'capacity' AS BIGINT) AS capacity, TRY_CAST(e->>'is_charging_station' AS BOOLEAN)
         AS is_charging_station, snapshot_ts, c.n_snapshots
FROM latest l JOIN counts c ON c.station_id = l.station_id WHERE rn = 1"""

SEARCH_STATION_NAMES = f"""
SELECT DISTINCT name AS value FROM ({FEED_STATION_DIRECTORY})
WHERE name IS NOT NULL AND contains(lower(name), 'olivera')
ORDER BY value LIMIT 50"""

FEED_STATUS_QUARANTINE = f"""WITH {_CATALOG_CTE}
SELECT file_name, snapshot_ts, source,
       CASE WHEN coalesce(length(payload), 0) = 0 THEN 'empty_payload' WHEN NOT is_valid_json THEN 'invalid_json'
            ELSE 'no_station_array' END AS reason
FROM catalog WHERE kind = 'station_status' AND NOT ({_HAS_STATIONS})"""

STREAM_LATEST_STATION_STATUS = f"""
SELECT station_id, snapshot_ts, source, last_reported, bikes_available, docks_available, mechanical, ebike, status
FROM (SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY last_reported IS NOT NULL DESC,
                                   last_reported DESC, snapshot_ts DESC, source DESC) AS rn
      FROM ({FEED_STATUS_ROWS})) WHERE rn = 1"""

READINGS_TO_HOURLY_WEATHER = """WITH readings AS (
  SELECT codi_estacio, codi, fetched_at, try_strptime(r.data, '%Y-%m-%dT%H:%MZ') AS data, r.valor AS valor FROM (
    SELECT codi_estacio, fetched_at, v.codi AS codi, unnest(v.lectures) AS r FROM (
      SELECT codi_estacio, fetched_at, unnest(variables) AS v FROM readings_payloads
      WHERE codi_estacio IN ('Q1', 'Q3', 'Q7', 'R2')))
  WHERE codi IN (30, 32, 33, 34, 35) AND r.estat = 'V' AND r.valor IS NOT NULL
),
used AS (
  SELECT * FROM readings WHERE data IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY codi_estacio, codi, data ORDER BY fetched_at DESC, valor DESC) = 1
)
SELECT codi_estacio, timezone('Europe/Madrid', timezone('UTC', date_trunc('hour', data))) AS time_hour,
       avg(valor) FILTER (codi = 32) AS temperature, avg(valor) FILTER (codi = 33) AS humidity,
       sum(valor) FILTER (codi = 34) AS precipitation, avg(valor) FILTER (codi = 30) AS wind_speed,
       avg(valor) FILTER (codi = 35) AS pressure, count(*) AS n_readings
FROM used GROUP BY ALL"""

EMPTY_FULL_EPISODES = """WITH states AS (
  SELECT station_id, last_reported, source_file, line_no, 'empty' AS kind, bikes_available AS x FROM status_reports
  UNION ALL
  SELECT station_id, last_reported, source_file, line_no, 'full' AS kind, docks_available AS x FROM status_reports
),
polls AS (
  SELECT * FROM states WHERE last_reported > 0 AND x >= 0 AND NOT isnan(x)
  QUALIFY row_number() OVER (PARTITION BY station_id, kind, last_reported ORDER BY source_file, line_no) = 1
),
placed AS (
  SELECT *, lead(last_reported) OVER w AS following,
         row_number() OVER w - row_number() OVER (PARTITION BY station_id, kind, x = 0 ORDER BY last_reported) AS island
  FROM polls WINDOW w AS (PARTITION BY station_id, kind ORDER BY last_reported)
)
SELECT station_id, kind, make_timestamp(min(last_reported) * 1000000) AS first_report,
       make_timestamp(max(last_reported) * 1000000) AS last_report,
       make_timestamp(arg_max(coalesce(following, -1), last_reported) * 1000000) AS ended_at, count(*) AS n_reports
FROM placed WHERE x = 0 GROUP BY station_id, kind, island"""
EMPTY_FULL_EPISODES = f"SELECT * REPLACE (CASE WHEN ended_at > last_report THEN ended_at END AS ended_at) FROM ({EMPTY_FULL_EPISODES})"

BIKE_FLOWS_BY_HOUR = f"""WITH polls AS (
  SELECT station_id, last_reported, bikes_available AS x FROM status_reports
  WHERE last_reported > 0 AND bikes_available >= 0 AND NOT isnan(bikes_available)
  QUALIFY row_number() OVER (PARTITION BY station_id, last_reported ORDER BY source_file, line_no) = 1
),
changes AS (
  SELECT *, coalesce(x - lag(x) OVER w, 0) AS change, last_reported - lag(last_reported) OVER w AS gap
  FROM polls WINDOW w AS (PARTITION BY station_id ORDER BY last_reported)
)
SELECT station_id, {_LOCAL_HOUR} AS time_hour, sum(greatest(-change, 0)) AS bikes_taken, sum(greatest(change, 0)) AS bikes_returned,
       count(*) AS n_reports, max(gap) AS longest_gap_s
FROM changes GROUP BY 1, 2"""

STATION_DIRECTORY_HISTORY = f"""WITH {_CATALOG_CTE.replace("FROM feed_snapshots", "FROM info_archive")},
listed AS (
  SELECT file_name, snapshot_ts, generate_subscripts(stations, 1) AS pos, unnest(stations) AS e FROM (
    SELECT file_name, snapshot_ts, from_json(json_extract(payload, '$.data.stations'), '["JSON"]') AS stations
    FROM catalog WHERE kind = 'station_information' AND snapshot_ts IS NOT NULL AND {_HAS_STATIONS})
),
entries AS (
  SELECT TRY_CAST(e->>'station_id' AS BIGINT) AS station_id, snapshot_ts, e->>'name' AS name, e->>'address' AS address,
         TRY_CAST(e->>'capacity' AS BIGINT) AS capacity FROM listed WHERE TRY_CAST(e->>'station_id' AS BIGINT) IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY station_id, snapshot_ts ORDER BY file_name DESC, pos DESC) = 1
),
changes AS (
  SELECT *, CASE WHEN row_number() OVER w > 1 AND lag(name) OVER w IS NOT DISTINCT FROM name
                  AND lag(address) OVER w IS NOT DISTINCT FROM address
                  AND lag(capacity) OVER w IS NOT DISTINCT FROM capacity THEN 0 ELSE 1 END AS changed
  FROM entries WINDOW w AS (PARTITION BY station_id ORDER BY snapshot_ts)
),
versions AS (SELECT *, sum(changed) OVER (PARTITION BY station_id ORDER BY snapshot_ts)::INT AS version FROM changes)
SELECT station_id, version, any_value(name) AS name, any_value(address) AS address, any_value(capacity) AS capacity,
       min(snapshot_ts) AS valid_from, lead(min(snapshot_ts)) OVER (PARTITION BY station_id ORDER BY version) AS valid_to,
       count(*) AS n_snapshots
FROM versions GROUP BY station_id, version"""

MONTHLY_STATION_REPORT = f"""WITH hours AS MATERIALIZED ({STATUS_HOURLY_ROLLUP_ALL_FILES}),
history AS MATERIALIZED ({STATION_DIRECTORY_HISTORY}),
placed AS (
  SELECT h.*, v.name, v.address, v.capacity
  FROM hours h LEFT JOIN history v
    ON h.station_id = v.station_id AND (v.valid_from::TIMESTAMPTZ AT TIME ZONE 'Europe/Madrid') <= h.time_hour
  QUALIFY row_number() OVER (PARTITION BY h.station_id, h.time_hour ORDER BY v.version DESC NULLS LAST) = 1
),
months AS (
  SELECT *, date_trunc('month', time_hour)::DATE AS month,
         row_number() OVER (PARTITION BY station_id, date_trunc('month', time_hour) ORDER BY time_hour DESC) AS back
  FROM placed
)
SELECT station_id, month, max(CASE WHEN back = 1 THEN name END) AS name, max(CASE WHEN back = 1 THEN address END) AS address,
       max(CASE WHEN back = 1 THEN capacity END) AS capacity, count(*) AS n_hours, avg(bikes_available_mean) AS mean_bikes,
       avg(CASE WHEN capacity > 0 THEN bikes_available_mean / capacity END) AS occupancy
FROM months GROUP BY station_id, month"""
