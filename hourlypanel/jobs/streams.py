"""Streaming jobs over a folder of landed tables, each with fresh state below the checkpoint root."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hourlypanel.session import table_path, use_utc, work_dir
from hourlypanel.streaming import status


def stream_status_to_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly station means kept current from the status reports read as a stream."""
    use_utc(spark)
    return status.run_status_stream(spark, table_path(data_dir, "status_reports"), work_dir(spark, "status-hourly"))


def stream_latest_station_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest status per station from the feed snapshots read as a stream."""
    use_utc(spark)
    return status.run_station_stream(spark, table_path(data_dir, "feed_snapshots"), work_dir(spark, "station-status"))
