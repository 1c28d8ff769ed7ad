"""SQL statements (DuckDB dialect) of the panel layers over the landed tables, used as test
references for the Spark jobs. Tables are views named after the landed tables.

The chain mirrors the documented rules: NaN read as null, weighted dedup inside the range,
weather dimension from the payload arrays, holiday dates from the Spanish calendar files,
calendar parts and lags over each station's history; then the generated holiday calendar,
the dashboard table and the feature table.
"""


def _nan_null(col: str) -> str:
    return f"CASE WHEN isnan({col}) THEN NULL ELSE {col} END AS {col}"


_MEASURES = ["bikes_available_mean", "docks_available_mean", "mechanical_mean", "ebike_mean"]
_WEATHER = ["temperature_2m", "relative_humidity_2m", "precipitation", "wind_speed_10m", "pressure_msl"]

# Latin-1 bytes 0x80 to 0xFF as escaped by DuckDB's BLOB to VARCHAR cast, mapped back to text.
_LATIN1 = "content::VARCHAR"
for _b in range(0x80, 0x100):
    _LATIN1 = f"replace({_LATIN1}, '\\x{_b:02X}', chr({_b}))"
_LATIN1 = f"replace(replace({_LATIN1}, '\\x0D', chr(13)), '\\x0A', chr(10))"

PARTS_CTE = f"""
parts AS (
  SELECT station_id, time_hour, {", ".join(_nan_null(m) for m in _MEASURES)}, obs_count, part_month, row_no
  FROM hourly_parts
)"""

WEATHER_CTE = f"""
wx_elems AS (
  SELECT file_name, fetched_at, i AS pos,
         date_trunc('hour', try_strptime(hourly.time[i], '%Y-%m-%dT%H:%M')) AS time_hour,
         {", ".join(f"hourly.{w}[i]::DOUBLE AS {w}" for w in _WEATHER)}
  FROM (SELECT *, unnest(generate_series(1, len(hourly.time))) AS i FROM weather_payloads)
),
wx AS (
  SELECT time_hour, {", ".join(_WEATHER)} FROM (
    SELECT *, row_number() OVER (PARTITION BY time_hour ORDER BY fetched_at, file_name, pos) AS rn
    FROM wx_elems WHERE time_hour IS NOT NULL) WHERE rn = 1
)"""

CALENDAR_CTE = f"""
cal_text AS (
  SELECT regexp_extract(path, '([^/]*)$', 1) AS source_file,
         regexp_replace(replace(coalesce(try(decode(content)), {_LATIN1}), chr(13) || chr(10), chr(10)),
                        '\\n[ \\t]', '', 'g') AS txt
  FROM calendar_files
),
cal_blocks AS (
  SELECT source_file, unnest(regexp_extract_all(txt, '(?ms)^BEGIN:VEVENT[ \\t]*$(.*?)^END:VEVENT[ \\t]*$', 1)) AS block
  FROM cal_text
),
cal_fields AS (
  SELECT source_file, regexp_matches(block, '(?m)^DTSTART[^:\\n]*:') AS has_start,
         trim(regexp_extract(block, '(?m)^DTSTART[^:\\n]*:([^\\n]*)', 1)) AS v,
         regexp_replace(regexp_replace(regexp_extract(block, '(?m)^SUMMARY[^:\\n]*:([^\\n]*)', 1),
                                       '\\\\([,;\\\\])', '\\1', 'g'), '^\\s+|\\s+$', '', 'g') AS name,
         CASE WHEN contains(lower(source_file), '_ca') THEN 'ca' WHEN contains(lower(source_file), '_es') THEN 'es'
              WHEN contains(lower(source_file), '_en') THEN 'en' WHEN contains(lower(source_file), '_fr') THEN 'fr'
              ELSE 'unknown' END AS lang
  FROM cal_blocks
),
cal_events AS (
  SELECT CASE WHEN NOT has_start THEN NULL
              WHEN regexp_matches(v, '^\\d{{4}}-\\d{{2}}-\\d{{2}}$') THEN try_strptime(v, '%Y-%m-%d')::DATE
              WHEN regexp_matches(v, '^\\d{{8}}') THEN try_strptime(substr(v, 1, 8), '%Y%m%d')::DATE END AS date,
         name, lang, source_file
  FROM cal_fields
),
hol_dates AS (
  SELECT DISTINCT date FROM cal_events WHERE date IS NOT NULL AND lang = 'es'
)"""

GOLD_CTE = f"""{PARTS_CTE},
clipped AS (
  SELECT * FROM parts
  WHERE time_hour BETWEEN TIMESTAMP '2019-01-01 00:00:00' AND TIMESTAMP '2025-12-31 23:00:00'
),
merged AS (
  SELECT station_id, time_hour,
         {", ".join(f"coalesce(sum(CASE WHEN {m} IS NOT NULL AND obs_count > 0 THEN {m} * obs_count END)"
                    f" / sum(CASE WHEN {m} IS NOT NULL AND obs_count > 0 THEN obs_count END), avg({m})) AS {m}"
                    for m in _MEASURES)},
         coalesce(sum(obs_count), 0)::BIGINT AS obs_count
  FROM clipped GROUP BY station_id, time_hour
),{WEATHER_CTE},{CALENDAR_CTE},
gold AS (
  SELECT m.station_id, m.time_hour, {", ".join(f"m.{c}" for c in _MEASURES)}, m.obs_count,
         hour(m.time_hour) AS hour, isodow(m.time_hour) - 1 AS dayofweek, month(m.time_hour) AS month,
         m.time_hour::DATE AS date, CASE WHEN isodow(m.time_hour) >= 6 THEN 1 ELSE 0 END AS is_weekend,
         CASE WHEN h.date IS NULL THEN 0 ELSE 1 END AS is_holiday,
         {", ".join(f"w.{c}" for c in _WEATHER)},
         lag(m.bikes_available_mean, 1) OVER st AS lag_1h_bikes,
         lag(m.bikes_available_mean, 24) OVER st AS lag_24h_bikes,
         avg(m.bikes_available_mean) OVER (st ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS roll3h_bikes_mean
  FROM merged m LEFT JOIN wx w ON w.time_hour = m.time_hour LEFT JOIN hol_dates h ON h.date = m.time_hour::DATE
  WINDOW st AS (PARTITION BY m.station_id ORDER BY m.time_hour)
)"""

# The generated holiday calendar: fixed days and days tied to Easter Sunday (Gregorian
# computus), one row per date with sorted distinct scopes and names joined by '|'.
HOLIDAY_CTE = """
years AS (SELECT unnest(generate_series(2019, 2025)) AS y),
easter_parts AS (
  SELECT y, y % 19 AS a, y // 100 AS b, y % 100 AS c FROM years
),
easter_b AS (
  SELECT y, a, b, c, b // 4 AS d, b % 4 AS e, (b + 8) // 25 AS f, c // 4 AS i, c % 4 AS k FROM easter_parts
),
easter_h AS (
  SELECT *, (19 * a + b - d - ((b - f + 1) // 3) + 15) % 30 AS h FROM easter_b
),
easter_l AS (
  SELECT *, (32 + 2 * e + 2 * i - h - k) % 7 AS l FROM easter_h
),
easter AS (
  SELECT y, make_date(y::BIGINT, ((h + l - 7 * ((a + 11 * h + 22 * l) // 451) + 114) // 31)::BIGINT,
                      (((h + l - 7 * ((a + 11 * h + 22 * l) // 451) + 114) % 31) + 1)::BIGINT) AS sunday
  FROM easter_l
),
rules(mo, dy, off, name, scope) AS (VALUES
  (1, 1, NULL, 'Año Nuevo', 'spain'), (1, 6, NULL, 'Reyes', 'spain'), (5, 1, NULL, 'Fiesta del Trabajo', 'spain'),
  (8, 15, NULL, 'Asunción', 'spain'), (10, 12, NULL, 'Fiesta Nacional de España', 'spain'),
  (11, 1, NULL, 'Todos los Santos', 'spain'), (12, 6, NULL, 'Día de la Constitución', 'spain'),
  (12, 8, NULL, 'Inmaculada Concepción', 'spain'), (12, 25, NULL, 'Navidad', 'spain'),
  (6, 24, NULL, 'Sant Joan', 'catalunya'), (9, 11, NULL, 'Diada Nacional de Catalunya', 'catalunya'),
  (12, 26, NULL, 'Sant Esteve', 'catalunya'), (NULL, NULL, -2, 'Viernes Santo', 'catalunya'),
  (NULL, NULL, 1, 'Lunes de Pascua', 'catalunya'),
  (NULL, NULL, 50, 'Lunes de Pascua Granada (Segona Pasqua)', 'city'), (9, 24, NULL, 'La Mercè', 'city')
),
hol_events AS (
  SELECT CASE WHEN off IS NULL THEN make_date(y::BIGINT, mo::BIGINT, dy::BIGINT)
              ELSE (sunday + to_days(off::INTEGER))::DATE END AS date, name, scope
  FROM easter JOIN rules ON TRUE
),
holidays AS (
  SELECT date, array_to_string(list_sort(list_distinct(list(scope))), '|') AS scope,
         array_to_string(list_sort(list_distinct(list(name))), '|') AS name
  FROM hol_events GROUP BY date
)"""

GOLD_PLUS_CTE = f"""{GOLD_CTE},{HOLIDAY_CTE},
gold_plus AS (
  SELECT g.*, CASE WHEN h.date IS NULL THEN 0 ELSE 1 END AS is_holiday_new,
         CASE WHEN contains(lower(h.scope), 'city') THEN 1 ELSE 0 END AS is_holiday_city,
         CASE WHEN contains(lower(h.scope), 'catalunya') THEN 1 ELSE 0 END AS is_holiday_catalunya,
         CASE WHEN contains(lower(h.scope), 'spain') THEN 1 ELSE 0 END AS is_holiday_spain,
         h.scope AS holiday_scope, h.name AS holiday_name
  FROM gold g LEFT JOIN holidays h ON h.date = g.date
)"""

BI_CTE = f"""{GOLD_PLUS_CTE},
bi AS (
  SELECT * EXCLUDE (is_holiday, is_holiday_new),
         CASE WHEN is_holiday_city = 1 THEN 'city' WHEN is_holiday_catalunya = 1 THEN 'catalunya'
              WHEN is_holiday_spain = 1 THEN 'spain' ELSE 'none' END AS holiday_scope_final,
         CASE WHEN is_holiday_city = 1 OR is_holiday_catalunya = 1 OR is_holiday_spain = 1 THEN 1 ELSE 0 END
           AS holiday_any,
         CASE WHEN precipitation > 0 THEN 1 ELSE 0 END AS is_rain,
         CASE WHEN precipitation >= 1.0 THEN 1 ELSE 0 END AS is_heavy_rain,
         CASE WHEN wind_speed_10m >= 20 THEN 1 ELSE 0 END AS is_windy
  FROM gold_plus WHERE time_hour >= TIMESTAMP '2019-01-01 00:00:00'
)"""

FEATURES_CTE = f"""{GOLD_PLUS_CTE},
feat_raw AS (
  SELECT *, lag(bikes_available_mean, 2) OVER st AS lag_2h_bikes,
         lead(bikes_available_mean, 1) OVER st AS y_bikes_tplus1
  FROM gold_plus WINDOW st AS (PARTITION BY station_id ORDER BY time_hour)
),
features AS (
  SELECT * EXCLUDE (holiday_scope, holiday_name, is_holiday, is_holiday_new),
         CASE WHEN is_holiday_city = 1 THEN 'city' WHEN is_holiday_catalunya = 1 THEN 'catalunya'
              WHEN is_holiday_spain = 1 THEN 'spain' ELSE 'none' END AS holiday_scope_final,
         CASE WHEN is_holiday_city = 1 OR is_holiday_catalunya = 1 OR is_holiday_spain = 1 THEN 1 ELSE 0 END
           AS holiday_any,
         sin(2 * pi() * hour / 24) AS sin_hour, cos(2 * pi() * hour / 24) AS cos_hour,
         sin(2 * pi() * dayofweek / 7) AS sin_dow, cos(2 * pi() * dayofweek / 7) AS cos_dow,
         CASE WHEN precipitation >= 0.1 THEN 1 ELSE 0 END AS is_rain,
         CASE WHEN precipitation >= 2.0 THEN 1 ELSE 0 END AS is_heavy_rain,
         CASE WHEN wind_speed_10m >= 25 THEN 1 ELSE 0 END AS is_windy
  FROM feat_raw WHERE y_bikes_tplus1 IS NOT NULL
)"""

FINALIZE_GOLD = f"WITH {GOLD_CTE} SELECT * FROM gold"
GOLD_PLUS_HOLIDAYS = f"WITH {GOLD_PLUS_CTE} SELECT * FROM gold_plus"
BUILD_BI_TABLE = f"WITH {BI_CTE} SELECT * FROM bi"
_FEATURE_COLUMNS = ("station_id, time_hour, " + ", ".join(_MEASURES) + ", obs_count, hour, dayofweek, month, date, "
                    "is_weekend, " + ", ".join(_WEATHER) + ", lag_1h_bikes, lag_24h_bikes, roll3h_bikes_mean, "
                    "is_holiday_city, is_holiday_catalunya, is_holiday_spain, holiday_scope_final, holiday_any, "
                    "sin_hour, cos_hour, sin_dow, cos_dow, is_rain, is_heavy_rain, is_windy, lag_2h_bikes, "
                    "y_bikes_tplus1")
BUILD_FEATURE_TABLE = f"WITH {FEATURES_CTE} SELECT {_FEATURE_COLUMNS} FROM features"
HOLIDAY_DATES_FROM_CALENDAR = f"WITH {CALENDAR_CTE} SELECT date, 1 AS is_holiday FROM hol_dates"
CALENDAR_FILES_TO_EVENTS = (f"WITH {CALENDAR_CTE} SELECT date, name, lang, min(source_file) AS source_file "
                            "FROM cal_events WHERE date IS NOT NULL GROUP BY date, name, lang")
CALENDAR_EVENTS_BY_SCOPE = (f"WITH {CALENDAR_CTE} SELECT date, name, 'catalunya' AS scope, min(source_file) AS "
                            "source_file FROM cal_events WHERE date IS NOT NULL GROUP BY date, name")
WEATHER_PAYLOADS_TO_HOURLY = f"WITH {WEATHER_CTE} SELECT * FROM wx"

CALENDAR_SOURCE_SUMMARY = (f"SELECT lang, count(DISTINCT source_file) AS n_files, count(*) AS n_events, "
                           f"count(DISTINCT date) AS n_dates, min(date) AS min_date, max(date) AS max_date "
                           f"FROM ({CALENDAR_FILES_TO_EVENTS}) GROUP BY lang")

GOLD_PARTS_CTE = f"""{PARTS_CTE},{WEATHER_CTE},{CALENDAR_CTE},
gold_parts AS (
  SELECT p.part_month, p.row_no, p.station_id, p.time_hour, {", ".join(f"p.{c}" for c in _MEASURES)}, p.obs_count,
         hour(p.time_hour) AS hour, isodow(p.time_hour) - 1 AS dayofweek, month(p.time_hour) AS month,
         p.time_hour::DATE AS date, CASE WHEN isodow(p.time_hour) >= 6 THEN 1 ELSE 0 END AS is_weekend,
         CASE WHEN h.date IS NULL THEN 0 ELSE 1 END AS is_holiday,
         {", ".join(f"w.{c}" for c in _WEATHER)},
         lag(p.bikes_available_mean, 1) OVER pt AS lag_1h_bikes,
         lag(p.bikes_available_mean, 24) OVER pt AS lag_24h_bikes,
         avg(p.bikes_available_mean) OVER (pt ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS roll3h_bikes_mean
  FROM parts p LEFT JOIN wx w ON w.time_hour = p.time_hour LEFT JOIN hol_dates h ON h.date = p.time_hour::DATE
  WHERE p.time_hour IS NOT NULL
  WINDOW pt AS (PARTITION BY p.part_month, p.station_id ORDER BY p.time_hour, p.row_no)
)"""

BUILD_GOLD_PARTS = f"WITH {GOLD_PARTS_CTE} SELECT * FROM gold_parts"

REBUILD_GOLD_ROUTE_AVG = f"""WITH {GOLD_PARTS_CTE}
SELECT station_id, time_hour, {", ".join(f"avg({c}) AS {c}" for c in _MEASURES)}, max(obs_count) AS obs_count,
       max(hour) AS hour, max(dayofweek) AS dayofweek, max(month) AS month, max(date) AS date,
       max(is_weekend) AS is_weekend, max(is_holiday) AS is_holiday, {", ".join(f"avg({c}) AS {c}" for c in _WEATHER)},
       avg(lag_1h_bikes) AS lag_1h_bikes, avg(lag_24h_bikes) AS lag_24h_bikes, avg(roll3h_bikes_mean) AS roll3h_bikes_mean
FROM gold_parts
WHERE time_hour BETWEEN TIMESTAMP '2019-01-01 00:00:00' AND TIMESTAMP '2025-12-31 23:00:00'
GROUP BY station_id, time_hour"""
