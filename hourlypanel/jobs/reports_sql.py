"""SQL statements (DuckDB dialect) of the reports, used as test references for the Spark jobs.

They build on the panel chain of ``panel_sql`` (views ``gold``, ``gold_plus``, ``bi`` and
``features`` as common table expressions).
"""

from hourlypanel.jobs.panel_sql import BI_CTE, FEATURES_CTE, GOLD_CTE, GOLD_PLUS_CTE, PARTS_CTE

_MEASURES = ["bikes_available_mean", "docks_available_mean", "mechanical_mean", "ebike_mean"]
_RANGE = "time_hour BETWEEN TIMESTAMP '2019-01-01 00:00:00' AND TIMESTAMP '2025-12-31 23:00:00'"

# ---------------------------------------------------------------- dedup strategies

_TIMED = f"WITH {PARTS_CTE}, timed AS (SELECT * FROM parts WHERE time_hour IS NOT NULL)"

DEDUP_FIRST = f"""{_TIMED}
SELECT station_id, time_hour, {", ".join(_MEASURES)}, obs_count, part_month, row_no FROM (
  SELECT *, row_number() OVER (PARTITION BY station_id, time_hour ORDER BY part_month, row_no) AS rn FROM timed)
WHERE rn = 1"""

DEDUP_FIRST_PER_PART = f"""{_TIMED}
SELECT station_id, time_hour, {", ".join(_MEASURES)}, obs_count, part_month, row_no FROM (
  SELECT *, row_number() OVER (PARTITION BY part_month, station_id, time_hour ORDER BY row_no) AS rn FROM timed)
WHERE rn = 1"""

DEDUP_AVG_MAX = f"""{_TIMED}
SELECT station_id, time_hour, {", ".join(f"avg({m}) AS {m}" for m in _MEASURES)}, max(obs_count) AS obs_count
FROM timed GROUP BY station_id, time_hour"""

DEDUP_ANY_NONNULL = f"""{_TIMED}
SELECT station_id, time_hour,
       {", ".join(f"arg_min({c}, (part_month, row_no)) FILTER (WHERE {c} IS NOT NULL) AS {c}"
                  for c in _MEASURES + ["obs_count"])}
FROM timed GROUP BY station_id, time_hour"""

DEDUP_WEIGHTED = f"""{_TIMED}
SELECT station_id, time_hour,
       {", ".join(f"coalesce(sum(CASE WHEN {m} IS NOT NULL AND obs_count > 0 THEN {m} * obs_count END)"
                  f" / sum(CASE WHEN {m} IS NOT NULL AND obs_count > 0 THEN obs_count END), avg({m})) AS {m}"
                  for m in _MEASURES)},
       coalesce(sum(obs_count), 0)::BIGINT AS obs_count
FROM timed GROUP BY station_id, time_hour"""

# ---------------------------------------------------------------- duplicates and audit

DUPLICATE_REPORT = """
WITH k AS (SELECT station_id, time_hour, count(*) AS n FROM hourly_parts GROUP BY ALL)
SELECT coalesce(sum(n), 0)::BIGINT AS rows_total,
       coalesce(sum(n) FILTER (WHERE n > 1), 0)::BIGINT AS rows_in_dup_groups,
       count(*) FILTER (WHERE n > 1) AS dup_keys,
       coalesce(100.0 * coalesce(sum(n) FILTER (WHERE n > 1), 0) / nullif(sum(n), 0), 0.0) AS pct_rows_in_dup_groups
FROM k"""

SURPLUS_ROW_COUNT = """
WITH k AS (SELECT station_id, time_hour, count(*) AS n FROM hourly_parts GROUP BY ALL)
SELECT coalesce(sum(n), 0)::BIGINT AS rows, count(*) AS distinct_keys,
       (coalesce(sum(n), 0) - count(*))::BIGINT AS surplus_rows FROM k"""

REPEATED_KEY_COUNT = f"""WITH {GOLD_CTE},
landed AS (SELECT station_id, time_hour, count(*) AS n FROM hourly_parts GROUP BY ALL),
g AS (SELECT station_id, time_hour, count(*) AS n FROM gold GROUP BY ALL)
SELECT 'hourly_parts' AS input, count(*) FILTER (WHERE n > 1) AS repeated_keys FROM landed
UNION ALL SELECT 'gold', count(*) FILTER (WHERE n > 1) FROM g"""

CLIP_AUDIT_BY_PART = f"""
WITH per AS (
  SELECT part_month, count(*) AS rows_in, count(*) FILTER (WHERE {_RANGE}) AS rows_out,
         count(*) FILTER (WHERE time_hour < TIMESTAMP '2019-01-01 00:00:00') AS rows_before_range,
         count(*) FILTER (WHERE time_hour IS NULL) AS rows_null_time
  FROM hourly_parts GROUP BY part_month
),
both_levels AS (
  SELECT * FROM per
  UNION ALL SELECT 'total', sum(rows_in), sum(rows_out), sum(rows_before_range), sum(rows_null_time) FROM per
)
SELECT part_month, rows_in::BIGINT AS rows_in, rows_out::BIGINT AS rows_out,
       (rows_in - rows_out)::BIGINT AS rows_removed, rows_before_range::BIGINT AS rows_before_range,
       rows_null_time::BIGINT AS rows_null_time
FROM both_levels"""

# ---------------------------------------------------------------- coverage

_COVERAGE_CTE = f"""{GOLD_CTE},
cov AS (
  SELECT station_id, count(*) AS n_rows, count(DISTINCT time_hour) AS n_distinct_hours,
         count(DISTINCT time_hour::DATE) AS n_days, min(time_hour) AS min_time, max(time_hour) AS max_time,
         year(min(time_hour))::INTEGER AS first_year, year(max(time_hour))::INTEGER AS last_year,
         greatest(date_diff('hour', min(time_hour), max(time_hour)) + 1, 1)::BIGINT AS expected_hours
  FROM gold GROUP BY station_id
),
coverage AS (SELECT *, n_distinct_hours / expected_hours AS coverage_ratio FROM cov)"""

STATION_COVERAGE = f"WITH {_COVERAGE_CTE} SELECT * FROM coverage"

COVERAGE_ECDF = f"""WITH {_COVERAGE_CTE}
SELECT station_id, n_rows, row_number() OVER (ORDER BY n_rows, station_id) AS position,
       row_number() OVER (ORDER BY n_rows, station_id) / count(*) OVER () AS ecdf
FROM coverage"""

COVERAGE_EXTREMES = f"""WITH {_COVERAGE_CTE}
SELECT * FROM (
  SELECT 'top' AS side, row_number() OVER (ORDER BY n_rows DESC, station_id)::INTEGER AS rank, station_id, n_rows,
         coverage_ratio FROM coverage) WHERE rank <= 10
UNION ALL
SELECT * FROM (
  SELECT 'bottom' AS side, row_number() OVER (ORDER BY n_rows, station_id)::INTEGER AS rank, station_id, n_rows,
         coverage_ratio FROM coverage) WHERE rank <= 30"""

_TAGS_CTE = f"""{_COVERAGE_CTE},
tags AS (
  SELECT station_id, n_rows, first_year, coverage_ratio,
         CASE WHEN n_rows < 1000 THEN 'noise_very_sparse'
              WHEN first_year >= 2024 AND n_rows < 20000 THEN 'new_station'
              WHEN n_rows < 20000 OR coverage_ratio < 0.90 THEN 'sparse_or_gappy'
              ELSE 'full_coverage' END AS coverage_tag
  FROM coverage
)"""

COVERAGE_TAGS_LOCAL = f"WITH {_TAGS_CTE} SELECT * FROM tags"

COVERAGE_TAG_COUNTS = f"""WITH {_TAGS_CTE}
SELECT 'coverage_tag' AS dimension, coverage_tag AS value, count(*) AS n_stations FROM tags GROUP BY 2
UNION ALL SELECT 'first_year', first_year::VARCHAR, count(*) FROM tags GROUP BY 2"""

STATION_ROWS_HISTOGRAM = f"""WITH {_COVERAGE_CTE},
cnt AS (SELECT n_rows::DOUBLE AS x FROM coverage),
cap AS (SELECT quantile_cont(x, 0.99) AS cap FROM cnt),
capped AS (SELECT least(x, cap) AS x FROM cnt, cap),
b AS (SELECT min(x) AS lo, max(x) AS hi, (max(x) - min(x)) / 50 AS w FROM capped),
bins AS (SELECT unnest(generate_series(0, CASE WHEN hi > lo THEN 49 ELSE 0 END)) AS bin, lo, hi, w FROM b),
idx AS (SELECT CASE WHEN hi > lo THEN least(floor((x - lo) / w), 49) ELSE 0 END AS bin FROM capped, b)
SELECT bin::INTEGER AS bin, CASE WHEN w > 0 THEN lo + bin * w ELSE lo END AS bin_lo,
       CASE WHEN w > 0 THEN lo + (bin + 1) * w ELSE hi END AS bin_hi,
       (SELECT count(*) FROM idx WHERE idx.bin = bins.bin) AS n_stations
FROM bins"""

STATIONS_BELOW_THRESHOLDS = f"""WITH {_COVERAGE_CTE},
t(threshold) AS (VALUES (100), (1000), (10000), (20000))
SELECT threshold::BIGINT AS threshold, (SELECT count(*) FROM coverage WHERE n_rows < threshold) AS n_stations,
       (SELECT count(*) FROM coverage) AS n_total_stations
FROM t"""

ELIGIBLE_STATIONS = f"""WITH {_COVERAGE_CTE}
SELECT station_id, n_rows, coverage_ratio, n_rows >= 10000 AS for_dashboards,
       n_rows >= 20000 AND coverage_ratio >= 0.9 AS for_models
FROM coverage"""

ELIGIBLE_PANEL_ROWS = f"""WITH {_COVERAGE_CTE}
SELECT g.* FROM gold g JOIN coverage c ON c.station_id = g.station_id
WHERE c.n_rows >= 20000 AND c.coverage_ratio >= 0.9"""

STATION_QUALITY = f"""WITH {_COVERAGE_CTE},
span AS (SELECT greatest(date_diff('hour', min(time_hour), max(time_hour)) + 1, 1)::BIGINT AS h FROM gold),
q AS (
  SELECT c.station_id, c.n_rows, c.n_distinct_hours, c.min_time, c.max_time, c.first_year, c.last_year,
         c.expected_hours AS expected_hours_local, c.coverage_ratio, span.h AS expected_hours_global,
         c.n_distinct_hours / span.h AS coverage_ratio_global
  FROM coverage c, span
)
SELECT *, CASE WHEN n_rows < 1000 THEN 'noise_very_sparse' WHEN first_year >= 2024 THEN 'new_station'
               WHEN coverage_ratio >= 0.90 AND coverage_ratio_global >= 0.90 THEN 'full_coverage'
               ELSE 'sparse_or_gappy' END AS coverage_tag
FROM q"""

LAG_COMPLETENESS = f"""WITH {GOLD_CTE}
SELECT station_id, count(*) AS n_rows, min(time_hour) AS min_time, max(time_hour) AS max_time,
       count(*) FILTER (WHERE lag_1h_bikes IS NULL) / count(*) AS null_share_lag_1h,
       count(*) FILTER (WHERE lag_24h_bikes IS NULL) / count(*) AS null_share_lag_24h,
       count(*) FILTER (WHERE roll3h_bikes_mean IS NULL) / count(*) AS null_share_roll3h,
       avg(obs_count) AS mean_obs_count
FROM gold GROUP BY station_id"""

# ---------------------------------------------------------------- table checks

RULE_VIOLATIONS = f"""WITH {GOLD_CTE}
SELECT 'bikes_negative' AS rule, count(*) FILTER (WHERE bikes_available_mean < 0) AS n_rows FROM gold
UNION ALL SELECT 'docks_negative', count(*) FILTER (WHERE docks_available_mean < 0) FROM gold
UNION ALL SELECT 'precipitation_negative', count(*) FILTER (WHERE precipitation < 0) FROM gold
UNION ALL SELECT 'temperature_below_minus_10', count(*) FILTER (WHERE temperature_2m < -10) FROM gold
UNION ALL SELECT 'temperature_above_45', count(*) FILTER (WHERE temperature_2m > 45) FROM gold"""

CAPACITY_CHECK = f"""WITH {GOLD_CTE},
c AS (SELECT bikes_available_mean AS b, bikes_available_mean + docks_available_mean AS cap FROM gold)
SELECT count(*) AS n_rows, count(*) FILTER (WHERE cap <= 0) AS n_capacity_le_0,
       count(*) FILTER (WHERE b > cap) AS n_bikes_gt_capacity, count(*) FILTER (WHERE cap IS NULL) AS n_capacity_null,
       avg(CASE WHEN cap > 0 THEN b / cap END) AS mean_occ_ratio
FROM c"""

OCCUPANCY_BY_STATION = f"""WITH {GOLD_CTE},
c AS (SELECT station_id, bikes_available_mean + docks_available_mean AS cap,
             CASE WHEN bikes_available_mean + docks_available_mean > 0
                  THEN bikes_available_mean / (bikes_available_mean + docks_available_mean) END AS occ FROM gold)
SELECT station_id, count(*) AS n_rows, avg(cap) AS mean_capacity, avg(occ) AS mean_occ_ratio,
       count(*) FILTER (WHERE occ IS NULL) AS n_occ_ratio_null
FROM c GROUP BY station_id"""

TABLE_PROFILE = f"""WITH {BI_CTE}
SELECT count(*) AS n_rows, count(DISTINCT station_id) AS n_stations, min(time_hour) AS min_time,
       max(time_hour) AS max_time, sum(is_holiday_city)::BIGINT AS sum_is_holiday_city,
       sum(is_holiday_catalunya)::BIGINT AS sum_is_holiday_catalunya, sum(is_holiday_spain)::BIGINT AS sum_is_holiday_spain,
       sum(holiday_any)::BIGINT AS sum_holiday_any, sum(is_rain)::BIGINT AS sum_is_rain,
       sum(is_heavy_rain)::BIGINT AS sum_is_heavy_rain, sum(is_windy)::BIGINT AS sum_is_windy,
       max(obs_count) AS max_obs_count
FROM bi"""

HOLIDAY_TOTALS = f"""WITH {BI_CTE}
SELECT count(*) AS n_rows, coalesce(sum(holiday_any), 0)::BIGINT AS n_holiday_any,
       coalesce(sum(is_holiday_city), 0)::BIGINT AS n_city, coalesce(sum(is_holiday_catalunya), 0)::BIGINT AS n_catalunya,
       coalesce(sum(is_holiday_spain), 0)::BIGINT AS n_spain,
       count(*) FILTER (WHERE holiday_any IS DISTINCT FROM
                        CASE WHEN is_holiday_city = 1 OR is_holiday_catalunya = 1 OR is_holiday_spain = 1
                             THEN 1 ELSE 0 END) AS n_any_mismatch
FROM bi"""

FLAG_RATES = f"""WITH {BI_CTE}
SELECT count(*) FILTER (WHERE precipitation >= 1) / nullif(count(*), 0) AS rate_rain_ge_1,
       count(*) FILTER (WHERE wind_speed_10m >= 25) / nullif(count(*), 0) AS rate_wind_ge_25,
       count(*) FILTER (WHERE temperature_2m <= 5) / nullif(count(*), 0) AS rate_temp_le_5,
       count(*) FILTER (WHERE temperature_2m >= 30) / nullif(count(*), 0) AS rate_temp_ge_30,
       count(*) FILTER (WHERE holiday_any = 1) / nullif(count(*), 0) AS rate_holiday,
       count(*) FILTER (WHERE is_weekend = 1) / nullif(count(*), 0) AS rate_weekend
FROM bi"""

# ---------------------------------------------------------------- exploratory statistics

MEAN_BY_HOUR = f"""WITH {GOLD_CTE}
SELECT hour, count(*) AS n_rows, avg(bikes_available_mean) AS mean_bikes, avg(temperature_2m) AS mean_temperature,
       avg(precipitation) AS mean_precipitation
FROM gold GROUP BY hour"""

MEAN_BY_WEEKDAY = f"""WITH {GOLD_CTE}
SELECT dayofweek, count(*) AS n_rows, avg(bikes_available_mean) AS mean_bikes, avg(docks_available_mean) AS mean_docks
FROM gold GROUP BY dayofweek"""

MEAN_BY_MONTH = f"""WITH {GOLD_CTE}
SELECT month, count(*) AS n_rows, avg(bikes_available_mean) AS mean_bikes, avg(temperature_2m) AS mean_temperature
FROM gold GROUP BY month"""

WEEKLY_HEATMAP = f"""WITH {GOLD_CTE}
SELECT dayofweek, {", ".join(f"avg(bikes_available_mean) FILTER (WHERE hour = {h}) AS h{h}" for h in range(24))}
FROM gold GROUP BY dayofweek"""

HOLIDAY_EFFECT_BY_HOUR = f"""WITH {BI_CTE}
SELECT hour, avg(bikes_available_mean) FILTER (WHERE holiday_any = 1) AS mean_on,
       avg(bikes_available_mean) FILTER (WHERE holiday_any = 0) AS mean_off,
       avg(bikes_available_mean) FILTER (WHERE holiday_any = 1)
         - avg(bikes_available_mean) FILTER (WHERE holiday_any = 0) AS diff
FROM bi GROUP BY hour"""

RAIN_BINNED_MEAN = f"""WITH {GOLD_CTE},
bins(bin_index, label, lo, hi) AS (VALUES (0, '0', -0.001, 0.0), (1, '0-0.1', 0.0, 0.1), (2, '0.1-0.5', 0.1, 0.5),
  (3, '0.5-1', 0.5, 1.0), (4, '1-2', 1.0, 2.0), (5, '2-5', 2.0, 5.0), (6, '5-100', 5.0, 100.0))
SELECT b.bin_index, b.label, count(g.precipitation) AS n_rows, avg(g.bikes_available_mean) AS mean_bikes
FROM bins b LEFT JOIN gold g ON g.precipitation > b.lo AND g.precipitation <= b.hi
GROUP BY b.bin_index, b.label"""

BIKES_UNIT_HISTOGRAM = f"""WITH {GOLD_CTE}
SELECT floor(bikes_available_mean)::BIGINT AS unit, count(*) AS n_rows FROM gold
WHERE bikes_available_mean BETWEEN 0 AND 60 GROUP BY 1"""

_PCT = ["bikes_available_mean", "docks_available_mean", "temperature_2m", "precipitation", "wind_speed_10m"]

MEASURE_PERCENTILES = f"WITH {GOLD_CTE} " + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count({c}) AS n_values, "
    + ", ".join(f"quantile_cont({c}, {p}) AS {n}" for p, n in
                [(0.01, "p01"), (0.05, "p05"), (0.5, "p50"), (0.95, "p95"), (0.99, "p99")])
    + " FROM gold" for c in _PCT)

_DESC = _MEASURES + ["obs_count", "temperature_2m", "relative_humidity_2m", "precipitation", "wind_speed_10m",
                     "pressure_msl", "lag_1h_bikes", "lag_24h_bikes", "roll3h_bikes_mean"]

DESCRIBE_MEASURES = f"WITH {GOLD_CTE} " + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count({c}) AS count, avg({c}::DOUBLE) AS mean, stddev_samp({c}::DOUBLE) AS std, "
    f"min({c})::DOUBLE AS min, quantile_cont({c}::DOUBLE, 0.25) AS q25, quantile_cont({c}::DOUBLE, 0.5) AS q50, "
    f"quantile_cont({c}::DOUBLE, 0.75) AS q75, max({c})::DOUBLE AS max FROM gold" for c in _DESC)

_CORR = ["bikes_available_mean", "docks_available_mean", "temperature_2m", "relative_humidity_2m", "precipitation",
         "wind_speed_10m", "pressure_msl", "lag_1h_bikes", "lag_24h_bikes", "roll3h_bikes_mean", "obs_count"]

PEARSON_CORRELATIONS = f"WITH {GOLD_CTE} " + " UNION ALL ".join(
    f"SELECT '{a}' AS col_a, '{b}' AS col_b, count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) AS n_pairs, "
    f"CASE WHEN count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) >= 2 AND NOT isnan(corr({a}, {b})) "
    f"THEN corr({a}, {b}) END AS r FROM gold"
    for a in _CORR for b in _CORR)

TOP_CORRELATIONS_WITH_BIKES = f"""
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY r DESC NULLS LAST, col_b)::INTEGER AS rank, col_b, r
  FROM ({PEARSON_CORRELATIONS}) WHERE col_a = 'bikes_available_mean') WHERE rank <= 10"""

MOST_VARIABLE_STATIONS = f"""WITH {GOLD_CTE},
per AS (SELECT station_id, count(*) AS n_rows, avg(bikes_available_mean) AS mean_bikes,
               stddev_samp(bikes_available_mean) AS std_bikes FROM gold GROUP BY station_id)
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY std_bikes DESC NULLS LAST, station_id)::INTEGER AS rank, station_id, n_rows,
         mean_bikes, std_bikes FROM per) WHERE rank <= 50"""

STATS_BY_HOLIDAY_SCOPE = f"""WITH {BI_CTE}
SELECT holiday_scope_final, count(*) AS n_rows, avg(bikes_available_mean) AS mean_bikes,
       stddev_samp(bikes_available_mean) AS std_bikes FROM bi GROUP BY 1"""

BOX_STATS_BY_FLAG = f"""WITH {BI_CTE},
long AS (
  SELECT 'holiday_any' AS flag, holiday_any AS value, bikes_available_mean AS x FROM bi
  UNION ALL SELECT 'is_rain', is_rain, bikes_available_mean FROM bi
  UNION ALL SELECT 'is_windy', is_windy, bikes_available_mean FROM bi
)
SELECT flag, value::INTEGER AS value, count(x) AS n_values, min(x) AS min, quantile_cont(x, 0.25) AS q1,
       quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3, max(x) AS max
FROM long GROUP BY flag, value"""

HOLIDAY_LISTING = f"""WITH {BI_CTE},
g AS (SELECT date, holiday_scope, holiday_name, count(*) AS n_rows FROM bi WHERE holiday_any = 1 GROUP BY ALL)
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY date, holiday_scope NULLS FIRST, holiday_name NULLS FIRST)::INTEGER AS rank,
         date, holiday_scope, holiday_name, n_rows FROM g) WHERE rank <= 30"""

TOP_HOLIDAY_SCOPES = f"""WITH {GOLD_PLUS_CTE},
g AS (SELECT holiday_scope, count(*) AS n_rows FROM gold_plus GROUP BY ALL)
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY n_rows DESC, holiday_scope NULLS LAST)::INTEGER AS rank, holiday_scope, n_rows
  FROM g) WHERE rank <= 30"""

FLAGSHIP_HOLIDAY_HOUR_PROFILE = f"""WITH {FEATURES_CTE}
SELECT CASE WHEN holiday_any = 1 THEN 'holiday' ELSE 'ordinary' END AS day_type, hour, count(*) AS n_rows,
       avg(bikes_available_mean) AS mean_bikes, avg(abs(y_bikes_tplus1 - bikes_available_mean)) AS naive_mae
FROM features GROUP BY 1, 2"""

HASH_SAMPLE = f"""WITH {FEATURES_CTE},
h AS (SELECT station_id, time_hour,
             md5('42|' || station_id::VARCHAR || '|' || strftime(time_hour, '%Y-%m-%d %H:%M:%S')) AS h FROM features)
SELECT * FROM h ORDER BY h LIMIT 100000"""

# ---------------------------------------------------------------- splits and baselines

_SPLIT_Q = f"""{FEATURES_CTE},
ranked AS (SELECT time_hour, row_number() OVER (ORDER BY time_hour) AS r, count(*) OVER () AS n FROM features),
cut AS (SELECT min(time_hour) AS cut FROM ranked WHERE r = ceil(0.8 * n)),
split AS (SELECT f.*, CASE WHEN f.time_hour < cut.cut THEN 'train' ELSE 'test' END AS side, cut.cut
          FROM features f, cut)"""

SPLIT_TIME_QUANTILE = f"WITH {_SPLIT_Q} SELECT station_id, time_hour, side, cut FROM split"

SPLIT_TIME_INDEX = f"""WITH {FEATURES_CTE},
ranked AS (SELECT time_hour, row_number() OVER (ORDER BY time_hour) AS r, count(*) OVER () AS n FROM features),
cut AS (SELECT min(time_hour) AS cut FROM ranked WHERE r = floor(0.8 * n) + 1)
SELECT station_id, f.time_hour, CASE WHEN f.time_hour < cut.cut THEN 'train' ELSE 'test' END AS side, cut.cut
FROM features f, cut"""

SPLIT_FIXED_CUT = f"""WITH {FEATURES_CTE}
SELECT station_id, time_hour, CASE WHEN time_hour < TIMESTAMP '2025-01-01 00:00:00' THEN 'train' ELSE 'test' END
  AS side FROM features"""

SPLIT_BY_POSITION = f"""WITH {FEATURES_CTE}
SELECT station_id, time_hour,
       CASE WHEN row_number() OVER (ORDER BY time_hour, station_id) <= floor(0.8 * count(*) OVER ())
            THEN 'train' ELSE 'test' END AS side
FROM features"""

SPLIT_RANDOM_HASH = f"""WITH {FEATURES_CTE},
h AS (SELECT station_id, time_hour,
             md5('42|' || station_id::VARCHAR || '|' || strftime(time_hour, '%Y-%m-%d %H:%M:%S')) AS h FROM features)
SELECT station_id, time_hour,
       CASE WHEN row_number() OVER (ORDER BY h) <= floor(0.8 * count(*) OVER ()) THEN 'train' ELSE 'test' END AS side
FROM h"""

_FEATURES_30 = ["station_id", *_MEASURES, "obs_count", "hour", "dayofweek", "month", "is_weekend", "temperature_2m",
                "relative_humidity_2m", "precipitation", "wind_speed_10m", "pressure_msl", "lag_1h_bikes",
                "lag_24h_bikes", "roll3h_bikes_mean", "lag_2h_bikes", "is_holiday_city", "is_holiday_catalunya",
                "is_holiday_spain", "holiday_any", "sin_hour", "cos_hour", "sin_dow", "cos_dow", "is_rain",
                "is_heavy_rain", "is_windy"]

TRAINING_MEDIANS = f"WITH {_SPLIT_Q} " + " UNION ALL ".join(
    f"SELECT '{c}' AS feature, count({c}) AS n_values, median({c}::DOUBLE) AS median FROM split WHERE side = 'train'"
    for c in _FEATURES_30)

ONE_HOT_SCOPE = f"""WITH {FEATURES_CTE}
SELECT station_id, time_hour, holiday_scope_final,
       {", ".join(f"CASE WHEN holiday_scope_final = '{lv}' THEN 1 ELSE 0 END AS scope_{lv}"
                  for lv in ["city", "catalunya", "spain", "none"])}
FROM features"""

NAIVE_BASELINE_ERRORS = f"WITH {_SPLIT_Q} " + " UNION ALL ".join(
    f"SELECT '{name}' AS forecast, count(*) FILTER (WHERE {col} IS NOT NULL AND y_bikes_tplus1 IS NOT NULL) AS n_rows, "
    f"avg(abs(y_bikes_tplus1 - {col})) AS mae, sqrt(avg((y_bikes_tplus1 - {col}) ^ 2)) AS rmse "
    f"FROM split WHERE side = 'test'"
    for name, col in [("lag_1h", "lag_1h_bikes"), ("roll3h", "roll3h_bikes_mean"), ("current", "bikes_available_mean")])
