"""Raw status reports to hourly station means.

The roll-up key always contains the hour, so even a station that floods the feed spreads over
many keys, and the hash aggregation combines rows map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourlypanel.functions.timeparts import LOCAL_TZ, local_hour_from_epoch
from hourlypanel.schemas import MEASURES, RAW_MEASURES

PART_FROM_FILE = r"(\d{4})_(\d{2})"


def part_month_from_file(col: str = "source_file"):
    """``YYYYMM`` of the first ``YYYY_MM`` in an export file name."""
    return F.concat(F.regexp_extract(F.col(col), PART_FROM_FILE, 1), F.regexp_extract(F.col(col), PART_FROM_FILE, 2))


def _utc_hour_sums(rows: DataFrame, keys, raw=RAW_MEASURES) -> DataFrame:
    """Sums, non-null counts and row count per key and whole UTC hour of ``last_reported``.

    The hour is integer arithmetic on the epoch, so this first aggregation (combined map-side)
    needs no time zone work at all.
    """
    utc_hour = (F.col("last_reported") - F.pmod(F.col("last_reported"), F.lit(3600))).alias("_utc_hour")
    aggs = [a for r in raw for a in (F.sum(r).alias(f"_s_{r}"), F.count(r).alias(f"_n_{r}"))]
    return rows.groupBy(*keys, utc_hour).agg(*aggs, F.count(F.lit(1)).alias("_c"))


def _local_hour_means(sums: DataFrame, keys, tz: str, raw=RAW_MEASURES, out=MEASURES) -> DataFrame:
    """Local hours from the UTC-hour groups, converted once per group, and the final means.

    The two UTC hours of the autumn clock change read the same local 02:00; the second
    aggregation adds their sums and counts, so their means are those of all their reports.
    """
    hourly = sums.withColumn("time_hour", local_hour_from_epoch("_utc_hour", tz))
    merged = hourly.groupBy(*keys, "time_hour").agg(
        *[a for r in raw for a in (F.sum(f"_s_{r}").alias(f"_s_{r}"), F.sum(f"_n_{r}").alias(f"_n_{r}"))],
        F.sum("_c").alias("_c"))
    means = [F.try_divide(F.col(f"_s_{r}"), F.col(f"_n_{r}").cast("double")).alias(o) for r, o in zip(raw, out)]
    return merged.select(*keys, "time_hour", *means, F.col("_c").cast("bigint").alias("obs_count"))


def hourly_rollup(reports: DataFrame, by_file: bool = True, tz: str = LOCAL_TZ) -> DataFrame:
    """One row per (export month, station, local hour): four means and the report count.

    Every report with a time counts, repeated polls included. A file in which no row has a
    report time contributes nothing, which is exactly the rule that skips station-information
    exports. Measures are expected NaN-free (``conform`` turns NaN into null).
    """
    rows = reports.where(F.col("last_reported").isNotNull())
    keys = ["station_id"]
    if by_file:
        rows = rows.withColumn("part_month", part_month_from_file())
        keys = ["part_month"] + keys
    return _local_hour_means(_utc_hour_sums(rows, keys), keys, tz)


def hourly_rollup_distinct_polls(reports: DataFrame, tz: str = LOCAL_TZ) -> DataFrame:
    """Hourly means over all files, each (station, report time) counted once.

    The repeated poll that counts is the first by (``source_file``, ``line_no``); both
    aggregations combine map-side, so the flooding station never lands in one task whole.
    """
    rows = reports.where(F.col("last_reported") > 0)
    first = F.min_by(F.struct(*[F.col(m) for m in RAW_MEASURES]), F.struct("source_file", "line_no")).alias("r")
    polls = rows.groupBy("station_id", "last_reported").agg(first) \
        .select("station_id", "last_reported", *[F.col(f"r.{m}").alias(m) for m in RAW_MEASURES])
    return means_of_polls(polls, tz)


def means_of_polls(polls: DataFrame, tz: str = LOCAL_TZ) -> DataFrame:
    """Hourly means of reports that are already distinct."""
    return _local_hour_means(_utc_hour_sums(polls, ["station_id"]), ["station_id"], tz)


def file_manifest(reports: DataFrame) -> DataFrame:
    """Per export file: rows, rows with a report time, stations, time range and ``ok``/``skipped_schema``."""
    agg = reports.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("last_reported").alias("rows_with_time"),
        F.count_distinct("station_id").alias("n_stations"),
        F.min("last_reported").alias("min_last_reported"),
        F.max("last_reported").alias("max_last_reported"))
    status = F.when(F.col("rows_with_time") == 0, F.lit("skipped_schema")).otherwise(F.lit("ok"))
    return agg.select("source_file", status.alias("status"), "rows", "rows_with_time", "n_stations",
                      "min_last_reported", "max_last_reported")
