"""Layer loaders shared by the jobs: each takes a session and a data folder of landed tables.

The gold panel is written once for the landed tables as they are (``jobs.store``), and every job that
stands on it reads that layer. What follows gold is a plan over its rows without a shuffle, so a job reads
only the columns and months that it needs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from hourlypanel.functions.holidays import holiday_dimension_for_years
from hourlypanel.jobs import store
from hourlypanel.plans import gold as layers
from hourlypanel.schemas import GOLD_COLUMNS, GOLD_LAYER
from hourlypanel.session import table_path, use_utc
from hourlypanel.sources import calendar as cal
from hourlypanel.sources.parts import read_hourly_parts
from hourlypanel.sources.weather import weather_dimension


def hourly_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_hourly_parts(spark, data_dir)


def weather(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return weather_dimension(spark.read.parquet(table_path(data_dir, "weather_payloads")))


def calendar_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every dated event of the landed calendar files, repeats kept."""
    use_utc(spark)
    return cal.parse_events(spark.read.parquet(table_path(data_dir, "calendar_files")))


def holiday_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return cal.holiday_dates(calendar_events(spark, data_dir), "es")


def gold_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    return layers.build_gold_parts(hourly_parts(spark, data_dir), weather(spark, data_dir),
                                   holiday_dates(spark, data_dir))


def gold_layer(spark: SparkSession, data_dir: str) -> store.Layer:
    """The written gold panel, with the columns that next-hour models add to it."""
    def build(parts: DataFrame) -> DataFrame:
        return layers.finalize_gold(parts, weather(spark, data_dir), holiday_dates(spark, data_dir), next_hour=True)

    use_utc(spark)
    return store.layer(spark, data_dir, "gold", GOLD_LAYER, hourly_parts(spark, data_dir), build)


def gold(spark: SparkSession, data_dir: str) -> DataFrame:
    return gold_layer(spark, data_dir).rows().select(*GOLD_COLUMNS)


def holiday_dimension(spark: SparkSession) -> DataFrame:
    """The generated holiday calendar for every year of the panel's range."""
    return holiday_dimension_for_years(spark, layers.RANGE_START.year, layers.RANGE_END.year)


def gold_plus(spark: SparkSession, data_dir: str) -> DataFrame:
    return layers.gold_plus_holidays(gold(spark, data_dir), holiday_dimension(spark))


def bi(spark: SparkSession, data_dir: str, since: dt.datetime | None = None) -> DataFrame:
    """The dashboard table, or its months from that of ``since`` on."""
    rows = gold_layer(spark, data_dir).rows(since).select(*GOLD_COLUMNS)
    return layers.build_bi_table(layers.gold_plus_holidays(rows, holiday_dimension(spark)))


def features(spark: SparkSession, data_dir: str, since: dt.datetime | None = None, labelled_only: bool = True) -> DataFrame:
    """The next-hour modelling table, or its months from that of ``since`` on."""
    rows = gold_layer(spark, data_dir).rows(since)
    return layers.build_feature_table(layers.gold_plus_holidays(rows, holiday_dimension(spark)), labelled_only)
