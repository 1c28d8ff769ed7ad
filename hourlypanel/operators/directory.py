"""Station hours joined with the station directory as it was at that hour."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourlypanel.functions.timeparts import LOCAL_TZ


def with_version(hours: DataFrame, history: DataFrame, tz: str = LOCAL_TZ) -> DataFrame:
    """Adds ``version``: the station's last directory version that began by the hour, null if there is none.

    A station has few versions. They are joined as one array per station, so hours are never multiplied.
    """
    begins = F.convert_timezone(F.lit("UTC"), F.lit(tz), F.col("valid_from").cast("timestamp_ntz"))
    entry = F.struct("version", begins.alias("begins"), "name", "address", "capacity")
    versions = history.groupBy("station_id").agg(F.array_sort(F.collect_list(entry)).alias("versions"))
    begun = F.filter("versions", lambda v: v["begins"] <= F.col("time_hour"))
    return hours.join(versions, "station_id", "left").withColumn("version", F.try_element_at(begun, F.lit(-1))).drop("versions")


def station_months(hours: DataFrame, history: DataFrame) -> DataFrame:
    """Per station and month: hours, mean bikes, mean share of the capacity, and the directory entry of its last hour."""
    capacity, bikes = F.col("version.capacity"), F.col("bikes_available_mean")
    months = with_version(hours, history).groupBy("station_id", F.trunc(F.to_date("time_hour"), "month").alias("month")).agg(
        F.max_by("version", "time_hour").alias("last"), F.count(F.lit(1)).alias("n_hours"), F.avg(bikes).alias("mean_bikes"),
        F.avg(F.when(capacity > 0, bikes / capacity)).alias("occupancy"))
    return months.select("station_id", "month", "last.name", "last.address", "last.capacity", "n_hours", "mean_bikes", "occupancy")
