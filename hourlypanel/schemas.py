"""Declared schemas and column groups of each panel layer.

Every layer has one declared column order. Inputs are conformed to it on read
(``sources.parts.conform``), so type drift between landed files never leaks downstream.
"""

from __future__ import annotations

from pyspark.sql import types as T

KEYS = ["station_id", "time_hour"]
MEASURES = ["bikes_available_mean", "docks_available_mean", "mechanical_mean", "ebike_mean"]
WEIGHT = "obs_count"
CALENDAR = ["hour", "dayofweek", "month", "date", "is_weekend"]
WEATHER = ["temperature_2m", "relative_humidity_2m", "precipitation", "wind_speed_10m", "pressure_msl"]
LAGS = ["lag_1h_bikes", "lag_24h_bikes", "roll3h_bikes_mean"]
SCOPE_FLAGS = ["is_holiday_city", "is_holiday_catalunya", "is_holiday_spain"]
WEATHER_FLAGS = ["is_rain", "is_heavy_rain", "is_windy"]

# The scope words matched by the scope flags, in priority order for the final scope.
SCOPES = ["city", "catalunya", "spain"]

SILVER = T.StructType([
    T.StructField("station_id", T.LongType()),
    T.StructField("time_hour", T.TimestampNTZType()),
    *[T.StructField(m, T.DoubleType()) for m in MEASURES],
    T.StructField("obs_count", T.LongType()),
])

PARTS = T.StructType(SILVER.fields + [
    T.StructField("part_month", T.StringType()),
    T.StructField("row_no", T.LongType()),
])

WEATHER_DIM = T.StructType([
    T.StructField("time_hour", T.TimestampNTZType()),
    *[T.StructField(w, T.DoubleType()) for w in WEATHER],
])

STATUS_REPORTS = T.StructType([
    T.StructField("station_id", T.LongType()),
    T.StructField("last_reported", T.LongType()),
    T.StructField("bikes_available", T.DoubleType()),
    T.StructField("docks_available", T.DoubleType()),
    T.StructField("mechanical", T.DoubleType()),
    T.StructField("ebike", T.DoubleType()),
    T.StructField("status", T.StringType()),
    T.StructField("is_installed", T.ByteType()),
    T.StructField("is_renting", T.ByteType()),
    T.StructField("is_returning", T.ByteType()),
    T.StructField("last_updated", T.LongType()),
    T.StructField("ttl", T.IntegerType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
])

RAW_MEASURES = ["bikes_available", "docks_available", "mechanical", "ebike"]

GOLD_COLUMNS = (KEYS + MEASURES + [WEIGHT] + CALENDAR + ["is_holiday"] + WEATHER + LAGS)

GOLD_PLUS_COLUMNS = GOLD_COLUMNS + ["is_holiday_new"] + SCOPE_FLAGS + ["holiday_scope", "holiday_name"]

BI_COLUMNS = (KEYS + MEASURES + [WEIGHT] + CALENDAR + WEATHER + LAGS + SCOPE_FLAGS
              + ["holiday_scope", "holiday_name", "holiday_scope_final", "holiday_any"] + WEATHER_FLAGS)

FEATURE_COLUMNS = (KEYS + MEASURES + [WEIGHT] + CALENDAR + WEATHER + LAGS + SCOPE_FLAGS
                   + ["holiday_scope_final", "holiday_any", "sin_hour", "cos_hour", "sin_dow", "cos_dow"]
                   + WEATHER_FLAGS + ["lag_2h_bikes", "y_bikes_tplus1"])

TARGET = "y_bikes_tplus1"

# The 30 numeric model inputs, in the order of the feature table, which is also the order the models store.
MODEL_FEATURES = [c for c in FEATURE_COLUMNS if c not in ("time_hour", "date", "holiday_scope_final", TARGET)]

SCOPE_LEVELS = ["city", "catalunya", "spain", "none"]
ONE_HOT_COLUMNS = [f"scope_{level}" for level in SCOPE_LEVELS]

SCORED_COLUMNS = (KEYS + [TARGET, "y_pred", "abs_error"] + MEASURES + [WEIGHT]
                  + ["hour", "dayofweek", "month", "is_weekend"] + WEATHER + LAGS
                  + ["lag_2h_bikes", "holiday_any"] + SCOPE_FLAGS + ["is_heavy_rain", "is_windy"])

GOLD_SCHEMA = T.StructType(
    SILVER.fields
    + [T.StructField(c, T.IntegerType()) for c in ["hour", "dayofweek", "month"]]
    + [T.StructField("date", T.DateType()), T.StructField("is_weekend", T.ByteType()),
       T.StructField("is_holiday", T.ByteType())]
    + [T.StructField(w, T.DoubleType()) for w in WEATHER]
    + [T.StructField(lag, T.DoubleType()) for lag in LAGS])

#: The written gold layer: gold with the columns that next-hour models add.
GOLD_LAYER = T.StructType(GOLD_SCHEMA.fields + [T.StructField(c, T.DoubleType()) for c in ("lag_2h_bikes", TARGET)])
