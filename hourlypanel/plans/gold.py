"""The panel layers: per-part gold, final gold, gold plus holidays, dashboard and feature tables.

Each builder is a ``DataFrame -> DataFrame`` plan. The final panel merges repeated station-hours
before they are shuffled, and computes lags on the years of each station, so no task holds a
whole station. Dimensions (weather, holiday dates, holiday calendar) are broadcast because they
hold at most one row per hour or per day of the panel's span.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourlypanel.functions.flags import holiday_any, holiday_scope_final, scope_flags, weather_flags
from hourlypanel.functions.timeparts import add_calendar, add_cyclical
from hourlypanel.operators.dedup import dedup_avg_max, dedup_weighted
from hourlypanel.operators.joins import join_bounded
from hourlypanel.operators.windows import LAGS, NEXT_HOUR, over_history, within_parts
from hourlypanel.schemas import (BI_COLUMNS, FEATURE_COLUMNS, GOLD_COLUMNS, GOLD_PLUS_COLUMNS, KEYS,
                                 SCOPE_FLAGS, TARGET, WEATHER)

# The panel's time range, both ends included.
RANGE_START = dt.datetime(2019, 1, 1, 0, 0)
RANGE_END = dt.datetime(2025, 12, 31, 23, 0)


def in_range(col: str = "time_hour", start=RANGE_START, end=RANGE_END):
    """Rows inside the range, both ends included; nulls fall outside."""
    return F.col(col).between(F.lit(start).cast("timestamp_ntz"), F.lit(end).cast("timestamp_ntz"))


def clip_time(df: DataFrame, col: str = "time_hour", start=RANGE_START, end=RANGE_END) -> DataFrame:
    return df.where(in_range(col, start, end))


def _weather_in(weather: DataFrame, start, end) -> DataFrame:
    return weather.select("time_hour", *WEATHER).where(in_range("time_hour", start, end))


def _dates_in(dates: DataFrame, start, end) -> DataFrame:
    return (dates.select("date", F.col("is_holiday").cast("tinyint").alias("is_holiday"))
                 .where(F.col("date").between(F.lit(start.date()), F.lit(end.date()))))


def _add_dimensions(df: DataFrame, weather: DataFrame, dates: DataFrame, start=None, end=None) -> DataFrame:
    """Calendar parts, holiday flag and weather of the same hour (null without a match)."""
    df = add_calendar(df)
    if start is not None:
        df = join_bounded(df, _dates_in(dates, start, end), "date")
        df = join_bounded(df, _weather_in(weather, start, end), "time_hour")
    else:
        d = dates.select("date", F.col("is_holiday").cast("tinyint").alias("is_holiday"))
        df = df.join(d, "date", "left")
        df = df.join(weather.select("time_hour", *WEATHER), "time_hour", "left")
    return df.withColumn("is_holiday", F.coalesce(F.col("is_holiday"), F.lit(0)).cast("tinyint"))


def build_gold_parts(parts: DataFrame, weather: DataFrame, dates: DataFrame) -> DataFrame:
    """Each landed part joined with calendar, weather and holiday flag; lags inside each part."""
    rows = parts.where(F.col("time_hour").isNotNull())
    rows = _add_dimensions(rows, weather, dates)
    return within_parts(rows).select("part_month", "row_no", *GOLD_COLUMNS)


def finalize_gold(parts: DataFrame, weather: DataFrame, dates: DataFrame,
                  start=RANGE_START, end=RANGE_END, next_hour: bool = False) -> DataFrame:
    """The unique in-range panel: weighted dedup over all parts, then dimensions and lags
    over each station's whole history. ``next_hour`` adds the columns that only models need."""
    merged = dedup_weighted(clip_time(parts, "time_hour", start, end))
    return gold_from_merged(merged, weather, dates, start, end, next_hour)


def gold_from_merged(merged: DataFrame, weather: DataFrame, dates: DataFrame,
                     start=RANGE_START, end=RANGE_END, next_hour: bool = False, before: DataFrame | None = None) -> DataFrame:
    """Dimensions and station-wide lags on top of a unique (station, hour) silver table.

    ``before`` holds each station's last rows ahead of the table, for its first lags; they are not returned.
    """
    more = NEXT_HOUR if next_hour else {}
    if before is not None:
        merged = merged.withColumn("__own", F.lit(True)).unionByName(before, allowMissingColumns=True)
    rows = over_history(merged, LAGS | more)
    if before is not None:
        rows = rows.where("__own")
    return _add_dimensions(rows, weather, dates, start, end).select(*GOLD_COLUMNS, *more)


def rebuild_gold_route_avg(gold_parts: DataFrame, start=RANGE_START, end=RANGE_END) -> DataFrame:
    """The older route: per-part gold rows clipped, then repeated keys merged by averages
    (measures, weather, lags) and maxima (count, calendar parts, flags)."""
    max_cols = ["obs_count", "hour", "dayofweek", "month", "date", "is_weekend", "is_holiday"]
    rows = clip_time(gold_parts.drop("part_month", "row_no"), "time_hour", start, end)
    return dedup_avg_max(rows, KEYS, max_cols=max_cols).select(*GOLD_COLUMNS)


def gold_plus_holidays(gold: DataFrame, holidays: DataFrame) -> DataFrame:
    """Every gold row once, with scope flags, scope and name of the holiday calendar.

    The calendar is one row per date (``merge_holidays``), so the left join keeps the row
    count; it is broadcast because it holds at most one row per day of its years.
    """
    h = holidays.select("date", F.lit(1).alias("is_holiday_new"),
                        F.col("scope").alias("holiday_scope"), F.col("name").alias("holiday_name"))
    out = join_bounded(gold, h, "date")
    out = out.withColumn("is_holiday_new", F.coalesce(F.col("is_holiday_new"), F.lit(0)).cast("int"))
    out = scope_flags(out, "holiday_scope")
    return out.select(*GOLD_PLUS_COLUMNS, *[c for c in NEXT_HOUR if c in gold.columns])


def build_bi_table(gold_plus: DataFrame, start=RANGE_START) -> DataFrame:
    """The 30-column dashboard table: scopes, final scope, any-holiday and dashboard weather flags."""
    rows = gold_plus.where(F.col("time_hour") >= F.lit(start).cast("timestamp_ntz"))
    rows = (rows.withColumn("holiday_scope_final", holiday_scope_final())
                .withColumn("holiday_any", holiday_any(SCOPE_FLAGS)))
    rows = weather_flags(rows, "bi")
    return rows.select(*BI_COLUMNS)


def build_feature_table(gold_plus: DataFrame, labelled_only: bool = True) -> DataFrame:
    """The 34-column next-hour modelling table; rows without a target are dropped unless a forecast needs them."""
    rows = gold_plus if TARGET in gold_plus.columns else over_history(gold_plus, NEXT_HOUR, back=2)
    if labelled_only:
        rows = rows.where(F.col(TARGET).isNotNull())
    rows = add_cyclical(rows)
    rows = (rows.withColumn("holiday_scope_final", holiday_scope_final())
                .withColumn("holiday_any", holiday_any(SCOPE_FLAGS)))
    rows = weather_flags(rows, "ml")
    return rows.select(*FEATURE_COLUMNS)


def step_audit(parts: DataFrame, part_col: str = "part_month", start=RANGE_START, end=RANGE_END) -> DataFrame:
    """Range-filter audit per part plus a ``total`` row: in, out, removed, before range, null time.

    One ``rollup`` aggregation gives the per-part rows and the total in a single pass.
    """
    t = F.col("time_hour")
    audit = parts.rollup(part_col).agg(
        F.count(F.lit(1)).alias("rows_in"),
        F.count_if(in_range("time_hour", start, end)).alias("rows_out"),
        F.count_if(t < F.lit(start).cast("timestamp_ntz")).alias("rows_before_range"),
        F.count_if(t.isNull()).alias("rows_null_time"),
        F.grouping(part_col).alias("_is_total"))
    return audit.select(
        F.when(F.col("_is_total") == 1, F.lit("total")).otherwise(F.col(part_col)).alias(part_col),
        F.col("rows_in").cast("bigint"), F.col("rows_out").cast("bigint"),
        (F.col("rows_in") - F.col("rows_out")).cast("bigint").alias("rows_removed"),
        F.col("rows_before_range").cast("bigint"), F.col("rows_null_time").cast("bigint"))
