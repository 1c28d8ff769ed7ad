"""The panel layers as jobs: per-part gold, final gold, incremental gold, gold plus holidays,
dashboard table and feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourlypanel.functions.holidays import holiday_dimension_for_panel
from hourlypanel.jobs import inputs
from hourlypanel.operators.windows import outages
from hourlypanel.plans import gold as layers
from hourlypanel.plans import incremental
from hourlypanel.session import work_dir


def build_gold_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each landed part joined with calendar, weather and holiday flag; lags inside each part."""
    return inputs.gold_parts(spark, data_dir)


def finalize_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """The unique in-range gold panel."""
    return inputs.gold(spark, data_dir)


def rebuild_gold_route_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-part gold rows clipped to the range and merged by averages and maxima."""
    return layers.rebuild_gold_route_avg(inputs.gold_parts(spark, data_dir))


def gold_plus_holidays(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.gold_plus(spark, data_dir)


def build_bi_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.bi(spark, data_dir)


def build_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.features(spark, data_dir)


def incremental_gold_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold built by applying the landed parts one month at a time into a fresh table."""
    return incremental.run_incremental(spark, inputs.hourly_parts(spark, data_dir), inputs.weather(spark, data_dir),
                                       inputs.holiday_dates(spark, data_dir))


def deliver(spark: SparkSession, parts: DataFrame, data_dir: str, root: str) -> DataFrame:
    """Update the gold table below ``root`` with delivered parts; return the rows that changed, for services that hold a copy.

    Parts delivered again unchanged are skipped. Weather and calendar files come from ``data_dir``.
    """
    before = incremental.read_state(spark, root)
    incremental.run_incremental(spark, parts, inputs.weather(spark, data_dir), inputs.holiday_dates(spark, data_dir), root, at_once=1000)
    return incremental.gold_changes(spark, root, before, incremental.read_state(spark, root))


def holiday_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """The generated holiday calendar for the years of the landed parts, written as CSV and read back."""
    in_range = F.year("time_hour").between(layers.RANGE_START.year, layers.RANGE_END.year)
    path = work_dir(spark, "holidays")
    calendar = holiday_dimension_for_panel(inputs.hourly_parts(spark, data_dir).where(in_range), "time_hour")
    calendar.write.option("header", True).option("encoding", "UTF-8").csv(path)
    return spark.read.option("header", True).schema("date DATE, is_holiday INT, scope STRING, name STRING").csv(path)


def holiday_calendar_check(spark: SparkSession, data_dir: str, landed_dir: str | None = None) -> DataFrame:
    """The generated holiday calendar against the Spanish-language calendar files, one row per date on either side.

    The files come from the landed tables in ``landed_dir``, if they lie apart from the panel's.
    """
    rules = holiday_dimension(spark, data_dir).select("date", F.lit(1).alias("in_rules"), "scope", F.col("name").alias("rule_name"))
    events = inputs.calendar_events(spark, landed_dir or data_dir).where("lang = 'es'")
    years = rules.select(F.year("date").alias("year")).distinct()
    files = events.withColumn("year", F.year("date")).join(years, "year", "left_semi").groupBy("date").agg(
        F.lit(1).alias("in_files"), F.array_join(F.array_sort(F.collect_set("name")), "|").alias("event_names"))
    return rules.join(files, "date", "full").select("date", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("in_rules", "in_files")],
                                                    "scope", "rule_name", "event_names")


def station_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every gap in each station's hourly history, with the number of hours that are missing."""
    return outages(inputs.gold(spark, data_dir))
