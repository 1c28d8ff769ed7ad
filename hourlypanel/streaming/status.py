"""Streaming jobs over landed files: hourly station means and the latest status per station.

Both are Structured Streaming queries with ``foreachBatch`` writes into Parquet tables below the shared
checkpoint root. The streaming checkpoint records which files each micro-batch read. A batch only ever
adds files: nothing stored is replaced, so a stop at any moment loses no row. A batch that runs again
after a stop adds rows that say the same, and readers count them once.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourlypanel.functions.timeparts import LOCAL_TZ, local_hour_from_epoch
from hourlypanel.schemas import MEASURES, RAW_MEASURES, STATUS_REPORTS
from hourlypanel.session import folder_entries
from hourlypanel.sources import feed
from hourlypanel.sources.parts import conform

POLL_ORDER = ["source_file", "line_no"]
SNAPSHOT_SCHEMA = "file_name STRING, payload STRING"
HOURLY_SCHEMA = "station_id BIGINT, time_hour TIMESTAMP_NTZ, " + ", ".join(f"{m} DOUBLE" for m in MEASURES) + ", obs_count BIGINT"
#: Landed bytes that one micro-batch reads, beyond its first file.
BATCH_BYTES = 1 << 30


def _exists(spark: SparkSession, path: str) -> bool:
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))


def stream_reader(spark: SparkSession, path: str, schema, batch_bytes: int = BATCH_BYTES):
    """A file-stream reader over ``path``; a single landed file is read through its folder.

    The file source watches folders, so a path that is one file becomes its parent folder
    with a file-name filter.
    """
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes)
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        return reader.option("pathGlobFilter", p.getName()), p.getParent().toString()
    return reader, path


# ---------------------------------------------------------------- hourly means

def first_polls(reports: DataFrame, tz: str = LOCAL_TZ) -> DataFrame:
    """One row per (station, report time) with a positive time: the first poll by file and line.

    Adds the local ``time_hour`` and its ``week`` (the Monday it starts, ``yyyyMMdd``), the
    partition of the stored polls: reports arrive at most days late, so a batch reads back one
    or two weeks.
    """
    first = F.min_by(F.struct(*[F.col(m) for m in RAW_MEASURES]), F.struct(*POLL_ORDER))
    polls = (reports.where(F.col("last_reported") > 0)
             .groupBy("station_id", "last_reported")
             .agg(first.alias("r"), F.min(F.struct(*POLL_ORDER)).alias("pos"))
             .select("station_id", "last_reported", "pos", *[F.col(f"r.{m}").alias(m) for m in RAW_MEASURES]))
    hour = local_hour_from_epoch("last_reported", tz)
    week = F.date_format(F.date_trunc("week", hour), "yyyyMMdd")
    return polls.withColumn("time_hour", hour).withColumn("week", week)


def merge_polls(polls: DataFrame) -> DataFrame:
    """Union of poll states reduced to the earliest poll per (station, report time)."""
    first = F.min_by(F.struct(*[F.col(m) for m in RAW_MEASURES]), F.col("pos"))
    return (polls.groupBy("station_id", "last_reported", "time_hour", "week")
                 .agg(first.alias("r"), F.min("pos").alias("pos"))
                 .select("station_id", "last_reported", "pos", *[F.col(f"r.{m}").alias(m) for m in RAW_MEASURES],
                         "time_hour", "week"))


def hourly_from_polls(polls: DataFrame) -> DataFrame:
    """Hourly means of the kept polls and their count."""
    return polls.groupBy("station_id", "time_hour").agg(
        *[F.avg(r).alias(o) for r, o in zip(RAW_MEASURES, MEASURES)], F.count(F.lit(1)).alias("obs_count"))


def upsert_status_batch(spark: SparkSession, batch: DataFrame, batch_id: int, state: str) -> None:
    """Store one micro-batch's polls and a new version of each station-hour they belong to.

    The polls are stored first. Then the touched station-hours are computed anew from all their stored
    polls and added under the batch's number; ``read_hourly`` takes the newest version of each.
    """
    polls_path = f"{state}/polls"
    new = first_polls(conform(batch, STATUS_REPORTS))
    weeks = [r["week"] for r in new.select("week").distinct().collect()]
    if not weeks:
        return
    # Rebalancing by week splits a week with many polls over several tasks and files.
    new.hint("rebalance", F.col("week")).write.mode("append").partitionBy("week").parquet(polls_path)
    touched = new.select("station_id", "time_hour").distinct()
    stored = spark.read.schema(new.schema).parquet(polls_path).where(F.col("week").isin(weeks))
    polls = merge_polls(stored.join(touched, ["station_id", "time_hour"], "left_semi"))
    hourly_from_polls(polls).withColumn("version", F.lit(batch_id).cast("bigint")) \
        .write.mode("append").parquet(f"{state}/hourly")


def run_status_stream(spark: SparkSession, source_path: str, state: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Stream landed status files through the hourly upsert until no file is left; the hourly table."""
    reader, folder = stream_reader(spark, source_path, STATUS_REPORTS, batch_bytes)
    stream = reader.parquet(folder)
    query = (stream.writeStream.foreachBatch(lambda df, n: upsert_status_batch(spark, df, n, state))
             .option("checkpointLocation", f"{state}/_checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    return read_hourly(spark, state)


def read_hourly(spark: SparkSession, state: str) -> DataFrame:
    """The newest version of every station-hour."""
    path = f"{state}/hourly"
    if not _exists(spark, path):
        return spark.createDataFrame([], HOURLY_SCHEMA)
    values = [*MEASURES, "obs_count"]
    rows = spark.read.schema(f"{HOURLY_SCHEMA}, version BIGINT").parquet(path)
    return rows.groupBy("station_id", "time_hour").agg(F.max_by(F.struct(*values), "version").alias("r")) \
        .select("station_id", "time_hour", *[F.col(f"r.{v}").alias(v) for v in values])


# ---------------------------------------------------------------- latest station status

STATION_COLUMNS = ["station_id", "snapshot_ts", "source", "last_reported", "bikes_available", "docks_available",
                   "mechanical", "ebike", "status"]


STATION_SCHEMA = ("station_id BIGINT, snapshot_ts TIMESTAMP, source STRING, last_reported BIGINT, bikes_available DOUBLE, "
                  "docks_available DOUBLE, mechanical DOUBLE, ebike DOUBLE, status STRING")


def _versions(spark: SparkSession, table: str) -> dict[int, str]:
    """Completely written folders of a table by the number of the batch that wrote them."""
    names = [name for name, _, _ in folder_entries(spark, table)]
    return {int(n.split("-")[0]): f"{table}/{n}" for n in names if _exists(spark, f"{table}/{n}/_SUCCESS")}


def _write_version(df: DataFrame, table: str, batch_id: int) -> None:
    df.write.parquet(f"{table}/{batch_id:010d}-{uuid.uuid4().hex[:8]}")


def upsert_station_batch(spark: SparkSession, batch: DataFrame, batch_id: int, state: str) -> None:
    """Merge one micro-batch of snapshot files into the station table; set aside unreadable files.

    The station table holds one row per station, so each batch writes a whole new version of it from the
    version before and the batch's rows. A version counts once it is complete.
    """
    rows, quarantine = feed.status_rows_and_quarantine(batch)
    _write_version(quarantine, f"{state}/quarantine", batch_id)
    candidates = rows.select(*STATION_COLUMNS)
    before = {n: path for n, path in _versions(spark, f"{state}/stations").items() if n < batch_id}
    if before:
        candidates = candidates.unionByName(spark.read.schema(STATION_SCHEMA).parquet(before[max(before)]))
    _write_version(feed.latest_status(candidates).select(*STATION_COLUMNS), f"{state}/stations", batch_id)


def run_station_stream(spark: SparkSession, source_path: str, state: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Stream landed snapshot tables through the station upsert; the station table."""
    reader, folder = stream_reader(spark, source_path, SNAPSHOT_SCHEMA, batch_bytes)
    stream = reader.parquet(folder)
    query = (stream.writeStream.foreachBatch(lambda df, n: upsert_station_batch(spark, df, n, state))
             .option("checkpointLocation", f"{state}/_checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    return read_stations(spark, state)


def read_stations(spark: SparkSession, state: str) -> DataFrame:
    """The newest complete version of the station table."""
    found = _versions(spark, f"{state}/stations")
    if not found:
        return spark.createDataFrame([], STATION_SCHEMA)
    return spark.read.schema(STATION_SCHEMA).parquet(found[max(found)])


def read_quarantine(spark: SparkSession, state: str) -> DataFrame | None:
    """The unreadable files of all batches, each batch once; None before the first batch."""
    found = _versions(spark, f"{state}/quarantine")
    return spark.read.parquet(*found.values()) if found else None
