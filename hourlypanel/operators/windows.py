"""Per-entity window features. Offsets count rows, not hours: after a gap the previous row is
simply the previous row.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from hourlypanel.functions.timeparts import local_hour_from_epoch
from hourlypanel.schemas import TARGET

VALUE = "bikes_available_mean"
RowFeatures = dict[str, Callable[[WindowSpec], Column]]

#: Values 1 and 24 rows earlier, and the mean of a row and the two before it (nulls skipped).
LAGS: RowFeatures = {
    "lag_1h_bikes": lambda w: F.lag(VALUE, 1).over(w),
    "lag_24h_bikes": lambda w: F.lag(VALUE, 24).over(w),
    "roll3h_bikes_mean": lambda w: F.avg(VALUE).over(w.rowsBetween(-2, 0)),
}
#: What next-hour models add: the value 2 rows earlier, and the next row's as the target.
NEXT_HOUR: RowFeatures = {
    "lag_2h_bikes": lambda w: F.lag(VALUE, 2).over(w),
    TARGET: lambda w: F.lead(VALUE, 1).over(w),
}


def within_parts(df: DataFrame, features: RowFeatures = LAGS, keys=("part_month", "station_id"),
                 order=("time_hour", "row_no")) -> DataFrame:
    """Features over the rows of each part of an entity, as if nothing lay before or after it."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumns({name: feature(w) for name, feature in features.items()})


def over_history(df: DataFrame, features: RowFeatures, back: int = 24, ahead: int = 1, key: str = "station_id",
                 time: str = "time_hour", cut: Column | None = None) -> DataFrame:
    """Features over an entity's whole history, in which no task holds that history.

    Histories are cut into years (or by ``cut``), and features are computed inside each. Rows near a cut can need up
    to ``back`` rows before it and ``ahead`` rows after it, from however many years those come. So the first and last
    rows of all of an entity's years form one small group, in which what lies across the cuts is next to each other.
    An entity has one row per time.
    """
    df = df.withColumn("__year", F.year(time) if cut is None else cut)
    inside = Window.partitionBy(key, "__year").orderBy(time)
    rows = df.withColumns({"__from_start": F.row_number().over(inside), "__rows": F.count("*").over(Window.partitionBy(key, "__year")),
                           **{f"__{name}": feature(inside) for name, feature in features.items()}})
    from_start, to_end = F.col("__from_start"), F.col("__rows") - F.col("__from_start") + 1
    far = (from_start > back + ahead) & (to_end > back + ahead)
    rows = rows.withColumns({"__group": F.when(far, F.col("__year")), "__crosses": (from_start <= back) | (to_end <= ahead)})
    across = Window.partitionBy(key, "__group").orderBy(time)
    rows = rows.withColumns({name: F.when(F.col("__crosses"), feature(across)).otherwise(F.col(f"__{name}"))
                             for name, feature in features.items()})
    return rows.drop("__year", "__from_start", "__rows", "__group", "__crosses", *[f"__{name}" for name in features])


def zero_episodes(reports: DataFrame, measures: dict, span: int = 86_400) -> DataFrame:
    """Longest runs of successive reports of a station in which a measure is 0, one row per run.

    ``measures`` maps a kind of episode to its column. Reports lacking a valid measure are left out, and of
    reports of the same second the first by file and line counts. Runs are found inside each ``span`` of
    seconds, then the first and last run of every span are joined across spans, so that no task holds a whole
    station, however often it reports.
    """
    arrival = F.struct("source_file", "line_no")
    first = [F.min_by(c, F.when(F.col(c) >= 0, arrival)).alias(kind) for kind, c in measures.items()]
    polls = reports.where(F.col("last_reported") > 0).groupBy("station_id", "last_reported").agg(*first)
    kinds = F.explode(F.array(*[F.struct(F.lit(k).alias("kind"), (F.col(k) == 0).alias("zero")) for k in measures]))
    states = polls.select("station_id", F.col("last_reported").alias("at"), kinds.alias("k")).select(
        "station_id", "at", "k.*", F.floor(F.col("at") / span).alias("span")).where("zero is not null")

    keys = ["station_id", "kind"]
    inside = Window.partitionBy(*keys, "span").orderBy("at")
    turns = F.coalesce(F.col("zero") != F.lag("zero").over(inside), F.lit(True)).cast("int")
    runs = (states.withColumn("turn", turns).withColumn("run", F.sum("turn").over(inside))
            .groupBy(*keys, "span", "run").agg(F.first("zero").alias("zero"), F.min("at").alias("first"),
                                               F.max("at").alias("last"), F.count(F.lit(1)).alias("n")))
    runs = runs.withColumn("then", F.lead("first").over(Window.partitionBy(*keys, "span").orderBy("run")))

    # Only runs at the edge of a span can go on in the next one; they form one group per station.
    edge = (F.col("run") == 1) | F.col("then").isNull()
    runs = runs.withColumn("part", F.when(~edge, F.col("span")))
    across = Window.partitionBy(*keys, "part").orderBy("first")
    goes_on = F.lag("then").over(across).isNull() & (F.lag("zero").over(across) == F.col("zero"))
    joined = (runs.withColumn("new", F.when(goes_on, 0).otherwise(1))
              .withColumn("ended", F.coalesce("then", F.lead("first").over(across)))
              .withColumn("episode", F.sum("new").over(across)))
    return (joined.where("zero").groupBy(*keys, "part", "episode")
            .agg(F.min("first").alias("first"), F.max("last").alias("last"), F.max_by("ended", "first").alias("ended"), F.sum("n").alias("n"))
            .select(*keys, F.timestamp_seconds("first").alias("first_report"), F.timestamp_seconds("last").alias("last_report"),
                    F.timestamp_seconds("ended").alias("ended_at"), F.col("n").alias("n_reports")))


def bike_flows(reports: DataFrame, span: int = 7 * 86_400) -> DataFrame:
    """Bikes taken from and returned to each station per local hour, from the changes between successive reports.

    Reports without a valid number of bikes are left out, and of reports of the same second the first by file and
    line counts. ``longest_gap_s`` is the longest silence before a report of the hour. Histories are cut by ``span``
    seconds, so that no task holds a whole station.
    """
    bikes = F.min_by("bikes_available", F.when(F.col("bikes_available") >= 0, F.struct("source_file", "line_no"))).alias("bikes")
    polls = reports.where(F.col("last_reported") > 0).groupBy("station_id", "last_reported").agg(bikes).where("bikes is not null")
    before = {"bikes_before": lambda w: F.lag("bikes").over(w), "reported_before": lambda w: F.lag("last_reported").over(w)}
    rows = over_history(polls, before, back=1, ahead=0, time="last_reported", cut=F.floor(F.col("last_reported") / span))
    change = F.coalesce(F.col("bikes") - F.col("bikes_before"), F.lit(0.0))
    return rows.groupBy("station_id", local_hour_from_epoch("last_reported").alias("time_hour")).agg(
        F.sum(F.greatest(-change, F.lit(0.0))).alias("bikes_taken"), F.sum(F.greatest(change, F.lit(0.0))).alias("bikes_returned"),
        F.count(F.lit(1)).alias("n_reports"), F.max(F.col("last_reported") - F.col("reported_before")).alias("longest_gap_s"))


def outages(panel: DataFrame) -> DataFrame:
    """Gaps between a station's successive hours: station_id, last_hour, next_hour, missing_hours.

    The local hour that clocks skip on the last Sunday of March is not missing.
    """
    rows = over_history(panel.select("station_id", "time_hour"), {"last_hour": lambda w: F.lag("time_hour").over(w)}, back=1, ahead=0)
    gaps = rows.select("station_id", "last_hour", F.col("time_hour").alias("next_hour")).where("last_hour is not null")
    march = F.transform(F.sequence(F.year("last_hour"), F.year("next_hour")), lambda y: F.make_date(y, F.lit(3), F.lit(31)))
    skipped = F.transform(march, lambda d: F.date_sub(d, F.dayofweek(d) - 1).cast("timestamp_ntz") + F.expr("interval 2 hours"))
    between = F.size(F.filter(skipped, lambda t: (t > F.col("last_hour")) & (t < F.col("next_hour"))))
    missing = F.timestamp_diff("HOUR", F.col("last_hour"), F.col("next_hour")) - 1 - between
    return gaps.withColumn("missing_hours", missing.cast("bigint")).where("missing_hours > 0")
