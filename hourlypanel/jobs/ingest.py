"""Jobs over the landed sources: raw status exports, weather payloads, weather-network readings,
calendar files and live-feed snapshots. Each takes a session and the folder of landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourlypanel.jobs import inputs
from hourlypanel.operators import rollup
from hourlypanel.operators.directory import station_months
from hourlypanel.operators.windows import bike_flows, zero_episodes
from hourlypanel.schemas import PARTS, SILVER
from hourlypanel.session import folder_entries, table_path, use_utc
from hourlypanel.sources import calendar as cal
from hourlypanel.sources import feed
from hourlypanel.sources.parts import conform, read_parts_files, read_status_reports
from hourlypanel.sources.weather import flatten_readings, readings_summary, readings_to_hours


def raw_status_to_hourly_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw status reports rolled up per export month, station and local hour."""
    use_utc(spark)
    out = rollup.hourly_rollup(read_status_reports(spark, data_dir))
    return out.select("part_month", "station_id", "time_hour", "bikes_available_mean", "docks_available_mean",
                      "mechanical_mean", "ebike_mean", "obs_count")


def status_file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per export file: rows read, rows with a report time, stations, range, ok or skipped."""
    use_utc(spark)
    return rollup.file_manifest(read_status_reports(spark, data_dir))


def status_hourly_rollup_all_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly station means over every file, each repeated poll counted once."""
    use_utc(spark)
    return rollup.hourly_rollup_distinct_polls(read_status_reports(spark, data_dir))


def empty_full_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each station stood empty (no bikes) or full (no docks), from first to last such report."""
    use_utc(spark)
    return zero_episodes(read_status_reports(spark, data_dir), {"empty": "bikes_available", "full": "docks_available"})


def part_files_in_order(spark: SparkSession, folder: str) -> DataFrame:
    """The monthly part files of a folder as one table, each row with its position in its file."""
    use_utc(spark)
    paths = [f"{folder.rstrip('/')}/{name}" for name, _, _ in folder_entries(spark, folder) if not name.startswith(("_", "."))]
    return read_parts_files(spark, paths).select("part_month", F.col("row_no").alias("position"), *SILVER.fieldNames())


def conform_parts_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed hourly parts in the declared silver schema, repeats included."""
    use_utc(spark)
    return conform(spark.read.parquet(table_path(data_dir, "hourly_parts")), PARTS)


def weather_payloads_to_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hourly weather dimension flattened from the yearly payloads."""
    return inputs.weather(spark, data_dir)


def readings_to_long_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated long-format weather-network readings with variable names."""
    use_utc(spark)
    return flatten_readings(spark.read.parquet(table_path(data_dir, "readings_payloads")))


def readings_source_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated readings per station and variable: count, distinct days, first and last time."""
    return readings_summary(readings_to_long_table(spark, data_dir))


def readings_to_hourly_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weather network's half-hourly readings as hourly weather per network station."""
    use_utc(spark)
    return readings_to_hours(spark.read.parquet(table_path(data_dir, "readings_payloads")))


def calendar_files_to_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct dated events of the landed calendar files, by date, name and language."""
    return cal.distinct_events(inputs.calendar_events(spark, data_dir)).select("date", "name", "lang", "source_file")


def calendar_events_by_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (date, name) events across languages with the constant regional scope."""
    return cal.events_by_scope(inputs.calendar_events(spark, data_dir))


def holiday_dates_from_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spanish-language calendar dates, one flagged row per date."""
    return inputs.holiday_dates(spark, data_dir)


def calendar_source_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed calendar per language: files, events, distinct dates and date range."""
    return cal.calendar_summary(calendar_files_to_events(spark, data_dir))


def _snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return spark.read.parquet(table_path(data_dir, "feed_snapshots"))


def feed_snapshot_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed live-feed files by kind, source and snapshot time, payload unparsed."""
    return feed.catalog(_snapshots(spark, data_dir))


def feed_status_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per status snapshot and station; unreadable payloads are set aside."""
    return feed.status_rows(_snapshots(spark, data_dir))


def feed_status_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status snapshots that could not be read, with file name and reason."""
    return feed.status_rows_and_quarantine(_snapshots(spark, data_dir))[1]


def feed_station_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest name, address, coordinates and capacity per station from information snapshots."""
    return feed.station_directory(_snapshots(spark, data_dir))


def station_directory_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every change of a station's name, address or capacity over the archived information snapshots."""
    use_utc(spark)
    return feed.directory_history(spark.read.parquet(table_path(data_dir, "info_archive")))


def live_feed_to_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly station means from the live feed, which keep the panel current between two monthly exports."""
    return rollup.means_of_polls(feed.status_polls(_snapshots(spark, data_dir)))


def bike_flows_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bikes taken from and returned to each station in each hour."""
    use_utc(spark)
    return bike_flows(read_status_reports(spark, data_dir))


def monthly_station_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each station's month: how full it was, with the name, address and capacity that it had then."""
    return station_months(status_hourly_rollup_all_files(spark, data_dir), station_directory_history(spark, data_dir))


def search_station_names(spark: SparkSession, data_dir: str, col_part: str = "name",
                         needle: str = "olivera", n: int = 50) -> DataFrame:
    """Distinct station-directory values containing a search text, ignoring case."""
    return feed.search_values(feed_station_directory(spark, data_dir), col_part, needle, n)

