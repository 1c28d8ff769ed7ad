"""Landed live-feed snapshots: catalogue, status rows and the station directory.

Snapshots are JSON files named ``<kind>_<source>_<yyyyMMddTHHmmssZ>.json``. Payloads are
validated with ``try_parse_json`` (the whole text must be one JSON object) and the station
arrays are read with ``from_json`` against declared schemas, all inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hourlypanel.sources.calendar import file_name

NAME_PATTERN = r"^(station_information|station_status|_meta)_(.+)_(\d{8}T\d{6}Z)\.json$"
STAMP_FORMAT = "yyyyMMdd'T'HHmmssX"

STATUS_ENTRY = T.StructType([
    T.StructField("station_id", T.LongType()),
    T.StructField("num_bikes_available", T.DoubleType()),
    T.StructField("num_bikes_available_types", T.StructType([
        T.StructField("mechanical", T.DoubleType()),
        T.StructField("ebike", T.DoubleType()),
    ])),
    T.StructField("num_docks_available", T.DoubleType()),
    T.StructField("last_reported", T.LongType()),
    T.StructField("status", T.StringType()),
])

INFO_ENTRY = T.StructType([
    T.StructField("station_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("post_code", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("capacity", T.LongType()),
    T.StructField("is_charging_station", T.BooleanType()),
])


def catalog(snapshots: DataFrame) -> DataFrame:
    """One row per landed file: kind, source, snapshot time, payload, size and JSON validity."""
    name = file_name(F.col("file_name"))
    kind_raw = F.regexp_extract(name, NAME_PATTERN, 1)
    matched = kind_raw != ""
    kind = F.when(kind_raw == "_meta", F.lit("meta")).when(matched, kind_raw)
    parsed = F.try_parse_json(F.col("payload"))
    # The parser ignores what follows a value. Inside an array and inside an object it does not.
    alone = F.try_parse_json(F.concat(F.lit("["), "payload", F.lit("]"))).isNotNull() \
        & F.try_parse_json(F.concat(F.lit('{"a":'), "payload", F.lit("}"))).isNotNull()
    is_object = F.coalesce(F.schema_of_variant(parsed).startswith("OBJECT") & alone, F.lit(False))
    return snapshots.select(
        "file_name",
        kind.alias("kind"),
        F.when(matched, F.regexp_extract(name, NAME_PATTERN, 2)).alias("source"),
        F.when(matched, F.try_to_timestamp(F.regexp_extract(name, NAME_PATTERN, 3), F.lit(STAMP_FORMAT)))
         .alias("snapshot_ts"),
        "payload",
        F.octet_length(F.col("payload")).cast("bigint").alias("payload_bytes"),
        (F.col("payload").isNotNull() & is_object).alias("is_valid_json"),
    )


def _stations_json(payload):
    return F.get_json_object(payload, "$.data.stations")


def _with_station_array(cat: DataFrame, entry: T.StructType) -> DataFrame:
    """Adds ``stations`` (parsed array, null when unusable) and a quarantine ``reason``."""
    raw = _stations_json(F.col("payload"))
    is_array = F.coalesce(F.json_array_length(raw).isNotNull(), F.lit(False))
    reason = (F.when(F.coalesce(F.length("payload"), F.lit(0)) == 0, F.lit("empty_payload"))
               .when(~F.col("is_valid_json"), F.lit("invalid_json"))
               .when(~is_array, F.lit("no_station_array")))
    return (cat.withColumn("reason", reason)
               .withColumn("stations", F.when(F.col("reason").isNull(),
                                              F.from_json(raw, T.ArrayType(entry)))))


def status_rows_and_quarantine(snapshots: DataFrame):
    """Status snapshots to one row per (snapshot, station), and the files set aside with a reason."""
    cat = _with_station_array(catalog(snapshots).where(F.col("kind") == "station_status"), STATUS_ENTRY)
    quarantine = cat.where(F.col("reason").isNotNull()).select("file_name", "snapshot_ts", "source", "reason")
    rows = (cat.where(F.col("reason").isNull())
               .select("snapshot_ts", "source", F.explode("stations").alias("s"))
               .select("snapshot_ts", "source",
                       F.col("s.station_id").alias("station_id"),
                       F.col("s.last_reported").alias("last_reported"),
                       F.col("s.num_bikes_available").alias("bikes_available"),
                       F.col("s.num_docks_available").alias("docks_available"),
                       F.col("s.num_bikes_available_types.mechanical").alias("mechanical"),
                       F.col("s.num_bikes_available_types.ebike").alias("ebike"),
                       F.col("s.status").alias("status")))
    return rows, quarantine


def status_rows(snapshots: DataFrame) -> DataFrame:
    return status_rows_and_quarantine(snapshots)[0]


def status_polls(snapshots: DataFrame) -> DataFrame:
    """Each station's reports over all valid status snapshots, one per report time.

    Snapshots repeat a report until the next one. The first by snapshot time, file name and place in the file counts.
    """
    cat = _with_station_array(catalog(snapshots).where(F.col("kind") == "station_status"), STATUS_ENTRY)
    listed = (cat.where(F.col("reason").isNull()).select("snapshot_ts", "file_name", F.posexplode("stations").alias("pos", "s"))
                 .where(F.col("s.station_id").isNotNull() & (F.col("s.last_reported") > 0)))
    values = F.struct(F.col("s.num_bikes_available").alias("bikes_available"), F.col("s.num_docks_available").alias("docks_available"),
                      F.col("s.num_bikes_available_types.mechanical").alias("mechanical"), F.col("s.num_bikes_available_types.ebike").alias("ebike"))
    return (listed.groupBy(F.col("s.station_id").alias("station_id"), F.col("s.last_reported").alias("last_reported"))
            .agg(F.min_by(values, F.struct("snapshot_ts", "file_name", "pos")).alias("v")).select("station_id", "last_reported", "v.*"))


def station_directory(snapshots: DataFrame) -> DataFrame:
    """Latest directory entry per station from valid information snapshots.

    The entry comes from the snapshot with the latest time, ties to the greatest file name;
    ``n_snapshots`` counts the valid snapshots listing the station.
    """
    cat = _with_station_array(catalog(snapshots).where(F.col("kind") == "station_information"), INFO_ENTRY)
    entries = (cat.where(F.col("reason").isNull())
                  .select("file_name", "snapshot_ts", F.explode("stations").alias("s"))
                  .where(F.col("s.station_id").isNotNull()))
    order = F.struct(F.col("snapshot_ts"), F.col("file_name"))
    return (entries.groupBy(F.col("s.station_id").alias("station_id"))
            .agg(F.max_by(F.struct(F.col("s"), F.col("snapshot_ts")), order).alias("latest"),
                 F.count_distinct("file_name").alias("n_snapshots"))
            .select("station_id",
                    *[F.col(f"latest.s.{c}").alias(c) for c in
                      ["name", "address", "post_code", "lat", "lon", "capacity", "is_charging_station"]],
                    F.col("latest.snapshot_ts").alias("snapshot_ts"), "n_snapshots"))


def directory_history(snapshots: DataFrame) -> DataFrame:
    """Every version of a station's name, address and capacity over all valid information snapshots.

    A version starts at a station's first entry and wherever one of the three differs from the entry before,
    null counting as a value. Of files with the same time, the one with the greatest name counts, and of a
    station listed twice in it the last entry. Snapshots that leave a station out change nothing.
    """
    kept = ["name", "address", "capacity"]
    cat = _with_station_array(catalog(snapshots).where(F.col("kind") == "station_information"), INFO_ENTRY)
    listed = (cat.where(F.col("reason").isNull() & F.col("snapshot_ts").isNotNull())
                 .select("file_name", "snapshot_ts", F.posexplode("stations").alias("pos", "s"))
                 .where(F.col("s.station_id").isNotNull()))
    entries = (listed.groupBy(F.col("s.station_id").alias("station_id"), "snapshot_ts")
               .agg(F.max_by(F.struct(*[F.col(f"s.{c}") for c in kept]), F.struct("file_name", "pos")).alias("s")))
    in_time = Window.partitionBy("station_id").orderBy("snapshot_ts")
    changed = F.lag("snapshot_ts").over(in_time).isNull() | ~F.lag("s").over(in_time).eqNullSafe(F.col("s"))
    versions = (entries.withColumn("changed", changed.cast("int"))
                .withColumn("version", F.sum("changed").over(in_time).cast("int"))
                .groupBy("station_id", "version")
                .agg(F.first("s").alias("s"), F.min("snapshot_ts").alias("valid_from"), F.count(F.lit(1)).alias("n_snapshots")))
    following = F.lead("valid_from").over(Window.partitionBy("station_id").orderBy("version"))
    return versions.select("station_id", "version", *[F.col(f"s.{c}").alias(c) for c in kept], "valid_from",
                           following.alias("valid_to"), "n_snapshots")


def latest_status(rows: DataFrame) -> DataFrame:
    """One row per station: the row with the greatest report time, then snapshot time, then source.

    Rows without a report time only win when the station has no other row.
    """
    order = F.struct(F.col("last_reported").isNotNull(), F.col("last_reported"),
                     F.col("snapshot_ts"), F.col("source"))
    cols = ["snapshot_ts", "source", "last_reported", "bikes_available", "docks_available",
            "mechanical", "ebike", "status"]
    return (rows.groupBy("station_id")
            .agg(F.max_by(F.struct(*cols), order).alias("r"))
            .select("station_id", *[F.col(f"r.{c}").alias(c) for c in cols]))


def search_values(df: DataFrame, col_part: str = "name", needle: str = "olivera", n: int = 50) -> DataFrame:
    """Distinct values containing ``needle`` (both lower-cased) in the first column named like ``col_part``."""
    matches = [c for c in df.columns if col_part in c]
    if not matches:
        raise ValueError(f"no column whose name contains {col_part!r}")
    c = F.col(matches[0]).cast("string")
    return (df.select(c.alias("value")).where(F.col("value").isNotNull())
              .where(F.lower(F.col("value")).contains(needle.lower()))
              .distinct().orderBy("value").limit(n))

