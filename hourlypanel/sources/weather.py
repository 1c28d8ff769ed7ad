"""Hourly weather payloads to the weather dimension, and weather-network readings to long rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hourlypanel.functions.timeparts import LOCAL_TZ, floor_hour_ntz
from hourlypanel.schemas import WEATHER

# Names of the weather-network variables we keep, by variable code.
READING_VARIABLES = {
    32: "Temperatura",
    33: "Humedad relativa",
    34: "Precipitación",
    35: "Presión",
    30: "Vel. viento",
}
# Weather-network stations of the city we keep.
READING_STATIONS = ["Q1", "Q3", "Q7", "R2"]

LOCAL_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm"
READING_TIME_FORMAT = "yyyy-MM-dd'T'HH:mmX"


def flatten_hourly_arrays(payloads: DataFrame, variables=WEATHER, struct_col: str = "hourly") -> DataFrame:
    """Parallel arrays under ``hourly`` become one row per element.

    Element ``i`` of each variable array belongs to ``time[i]``; a missing or null array gives
    nulls. The arrays are zipped before the explode, so each output row carries its own
    elements only, not copies of the whole payload. A payload without a time array stops the
    job with a clear error. Adds ``time_hour`` (the local time floored to the hour, null when it
    does not parse), ``pos`` and keeps ``file_name`` and ``fetched_at``.
    """
    fields = {f.name for f in payloads.schema[struct_col].dataType.fields}
    time = F.when(F.col(f"{struct_col}.time").isNull(),
                  F.raise_error(F.concat(F.lit("weather payload without a time array: "), F.col("file_name")))) \
        .otherwise(F.col(f"{struct_col}.time"))
    n = F.size(time)
    nulls = F.array_repeat(F.lit(None).cast("double"), n)
    arrays = [time.alias("time")]
    for v in variables:
        arr = F.col(f"{struct_col}.{v}").cast("array<double>") if v in fields else nulls
        arrays.append(F.coalesce(arr, nulls).alias(v))
    zipped = payloads.select("file_name", "fetched_at", F.posexplode(F.arrays_zip(*arrays)).alias("pos", "e"))
    parsed = F.try_to_timestamp(F.col("e.time"), F.lit(LOCAL_TIME_FORMAT))
    return zipped.select("file_name", "fetched_at", "pos",
                         floor_hour_ntz(parsed.cast("timestamp_ntz")).alias("time_hour"),
                         *[F.col(f"e.{v}").alias(v) for v in variables])


def weather_dimension(payloads: DataFrame, variables=WEATHER) -> DataFrame:
    """One row per local hour with the five measures.

    Where an hour occurs more than once (the autumn repeat hour, a re-fetched year) the element
    kept is from the earliest fetched payload, then the lowest position. Elements whose time does
    not parse are dropped; values stay as they are.
    """
    rows = flatten_hourly_arrays(payloads, variables).where(F.col("time_hour").isNotNull())
    order = F.struct(F.col("fetched_at"), F.col("pos"), F.col("file_name"))
    best = F.min_by(F.struct(*[F.col(v) for v in variables]), order).alias("w")
    return rows.groupBy("time_hour").agg(best).select("time_hour", *[F.col(f"w.{v}").alias(v) for v in variables])


def flatten_readings(payloads: DataFrame, stations=READING_STATIONS, variables=READING_VARIABLES,
                     keep: tuple = ()) -> DataFrame:
    """Station-day responses to validated long rows with variable names.

    One row per reading of a listed variable in a row of a listed station, kept when its status
    is exactly ``V`` and its time and value are present. Repeated payload rows repeat readings.
    ``keep`` names columns of the response to carry along.
    """
    names = F.create_map(*[x for code, name in variables.items() for x in (F.lit(code).cast("bigint"), F.lit(name))])
    per_var = (payloads.where(F.col("codi_estacio").isin(list(stations)))
               .select("codi_estacio", *keep, F.explode("variables").alias("v"))
               .where(F.col("v.codi").isin(list(variables.keys()))))
    readings = per_var.select("codi_estacio", F.col("v.codi").cast("bigint").alias("codi_variable"), *keep,
                              F.explode("v.lectures").alias("r"))
    return (readings.select(
                "codi_estacio", "codi_variable",
                F.try_to_timestamp(F.col("r.data"), F.lit(READING_TIME_FORMAT)).alias("data"),
                F.col("r.valor").cast("double").alias("valor"),
                F.col("r.estat").alias("codi_estat"),
                F.col("r.baseHoraria").alias("codi_base"),
                F.element_at(names, F.col("codi_variable")).alias("nom_variable"), *keep)
            .where((F.col("codi_estat") == "V") & F.col("data").isNotNull() & F.col("valor").isNotNull()))


def readings_to_hours(payloads: DataFrame, tz: str = LOCAL_TZ) -> DataFrame:
    """Validated readings per network station and local hour: means, and the sum of the precipitation.

    Of readings of the same variable and time, the one fetched last counts, then the greatest value, so
    repeated responses change nothing. October's two hours that read 02:00 are one.
    """
    newest = flatten_readings(payloads, keep=("fetched_at",)).groupBy("codi_estacio", "codi_variable", "data") \
        .agg(F.max_by("valor", F.struct("fetched_at", "valor")).alias("valor"))
    hour = F.convert_timezone(F.lit("UTC"), F.lit(tz), F.date_trunc("hour", "data").cast("timestamp_ntz"))

    def only(code: int):
        return F.when(F.col("codi_variable") == code, F.col("valor"))

    return newest.groupBy("codi_estacio", hour.alias("time_hour")).agg(
        F.avg(only(32)).alias("temperature"), F.avg(only(33)).alias("humidity"), F.sum(only(34)).alias("precipitation"),
        F.avg(only(30)).alias("wind_speed"), F.avg(only(35)).alias("pressure"), F.count(F.lit(1)).alias("n_readings"))


def readings_summary(readings: DataFrame) -> DataFrame:
    """Per station and variable: readings, distinct UTC days, first and last time."""
    day = F.to_date(F.col("data"))
    return (readings.groupBy("codi_estacio", "codi_variable")
            .agg(F.max("nom_variable").alias("nom_variable"),
                 F.count(F.lit(1)).alias("n_readings"),
                 F.count_distinct(day).alias("n_days"),
                 F.min("data").alias("first_data"), F.max("data").alias("last_data")))


READINGS_COLUMNS = T.StructType([
    T.StructField("codi_estacio", T.StringType()),
    T.StructField("codi_variable", T.LongType()),
    T.StructField("data", T.TimestampType()),
    T.StructField("valor", T.DoubleType()),
    T.StructField("codi_estat", T.StringType()),
    T.StructField("codi_base", T.StringType()),
    T.StructField("nom_variable", T.StringType()),
])
