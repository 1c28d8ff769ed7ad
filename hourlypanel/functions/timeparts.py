"""Time expressions: local hours from epochs, calendar parts, cyclical encodings, hour spans.

All of them are plain column expressions, so they stay inside whole-stage code generation and
never depend on the session time zone: wall-clock values are ``TIMESTAMP_NTZ`` and zone
changes go through ``convert_timezone`` with explicit zones.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LOCAL_TZ = "Europe/Madrid"
EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_ntz_from_epoch(epoch_col: str) -> Column:
    """UTC wall clock of an epoch in seconds, as ``TIMESTAMP_NTZ``."""
    return F.expr(f"timestampadd(SECOND, `{epoch_col}`, {EPOCH_NTZ})")


def local_hour_from_epoch(epoch_col: str, tz: str = LOCAL_TZ) -> Column:
    """Floor an epoch to the whole UTC hour, then show it as local wall clock.

    Flooring happens in UTC, so the two UTC hours of the autumn clock change both read 02:00
    locally and fall into one local hour, and spring's missing local hour never occurs.
    """
    floored = f"`{epoch_col}` - pmod(`{epoch_col}`, 3600)"
    return F.expr(f"convert_timezone('UTC', '{tz}', timestampadd(SECOND, {floored}, {EPOCH_NTZ}))")


def floor_hour_ntz(ts: str | Column) -> Column:
    """Floor a wall-clock timestamp to its hour, keeping ``TIMESTAMP_NTZ``."""
    return F.date_trunc("hour", _col(ts)).cast("timestamp_ntz")


def add_calendar(df: DataFrame, time_col: str = "time_hour") -> DataFrame:
    """Add ``hour``, ``dayofweek`` (Monday 0), ``month``, ``date`` and ``is_weekend``."""
    t = F.col(time_col)
    return (df.withColumn("hour", F.hour(t).cast("int"))
              .withColumn("dayofweek", F.weekday(t).cast("int"))
              .withColumn("month", F.month(t).cast("int"))
              .withColumn("date", F.to_date(t))
              .withColumn("is_weekend", (F.weekday(t) >= 5).cast("tinyint")))


def add_cyclical(df: DataFrame) -> DataFrame:
    """Sine and cosine of the hour of day and of the weekday."""
    two_pi = 2.0 * math.pi
    return (df.withColumn("sin_hour", F.sin(F.col("hour") * two_pi / 24.0))
              .withColumn("cos_hour", F.cos(F.col("hour") * two_pi / 24.0))
              .withColumn("sin_dow", F.sin(F.col("dayofweek") * two_pi / 7.0))
              .withColumn("cos_dow", F.cos(F.col("dayofweek") * two_pi / 7.0)))


def hour_span(lo: str, hi: str) -> Column:
    """Whole wall-clock hours from column ``lo`` to column ``hi`` plus one, at least one."""
    hours = F.expr(f"timestampdiff(HOUR, `{lo}`, `{hi}`)")
    return F.greatest(hours + F.lit(1), F.lit(1)).cast("bigint")
