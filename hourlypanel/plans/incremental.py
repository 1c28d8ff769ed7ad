"""Incremental gold: landed monthly parts merged as they come, ending in the table of a full rebuild.

State lives in one folder, and files are only ever added to it:

* ``stats``: per (station, hour) of a part, the sums behind the weighted dedup. Sums of several parts add up
  like one pass over all their rows.
* ``gold``: the gold rows, by month of their hour.
* ``commits``: one small table per step. It names the version of each part's sums, with a fingerprint of the
  part's content, and the version of each gold month.

A part is applied when it is new and again when its fingerprint changed, be it by corrections or by rows that
landed late. Only months from the first changed hour on are rebuilt; their lags start from the last rows before
it. What a stopped step wrote is named in no commit, so nobody reads it. Two commits show what changed between them.
"""

from __future__ import annotations

import datetime as dt
import uuid
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hourlypanel.operators.windows import VALUE
from hourlypanel.plans import gold as layers
from hourlypanel.schemas import GOLD_COLUMNS, GOLD_SCHEMA, KEYS, MEASURES, WEIGHT
from hourlypanel.session import folder_entries, work_dir

#: Rows before a rebuilt month that its lags can reach.
REACH = 24
#: Largest relative difference of two numbers that count as alike.
ALIKE = 1e-9

_SUMS = [("wsum", T.DoubleType()), ("w", T.LongType()), ("sum", T.DoubleType()), ("n", T.LongType())]
_VERSION = [T.StructField("version", T.StringType())]
_MONTH = [T.StructField("time_month", T.IntegerType())]
STATS = T.StructType([
    T.StructField("station_id", T.LongType()), T.StructField("time_hour", T.TimestampNTZType()),
    *[T.StructField(f"{m}__{name}", kind) for m in MEASURES for name, kind in _SUMS], T.StructField(f"{WEIGHT}__sum", T.LongType()),
    *_VERSION, T.StructField("part_month", T.StringType()), *_MONTH])


class State(NamedTuple):
    """What a commit names: each part's version and fingerprint, and each gold month's version."""

    number: int
    parts: dict[str, tuple[str, str]]
    months: dict[int, str]


def read_state(spark: SparkSession, root: str) -> State:
    """The last complete commit."""
    for name, _, _ in reversed(folder_entries(spark, f"{root}/commits")):
        path = f"{root}/commits/{name}"
        if any(entry == "_SUCCESS" for entry, _, _ in folder_entries(spark, path)):
            rows = spark.read.parquet(path).collect()  # one row per part and month
            return State(int(name.split("-")[0]), {r.key: (r.version, r.fingerprint) for r in rows if r.kind == "part"},
                         {int(r.key): r.version for r in rows if r.kind == "month"})
    return State(0, {}, {})


def _commit(spark: SparkSession, root: str, state: State) -> None:
    rows = [("part", key, *named) for key, named in state.parts.items()]
    rows += [("month", str(key), version, None) for key, version in state.months.items()]
    table = spark.createDataFrame(rows, "kind string, key string, version string, fingerprint string")
    table.coalesce(1).write.parquet(f"{root}/commits/{state.number:08d}-{uuid.uuid4().hex[:8]}")


def fingerprints(parts: DataFrame) -> dict[str, str]:
    """A digest of each part's rows that doesn't depend on their order."""
    row = F.xxhash64(*[F.col(c) for c in sorted(parts.columns)]).cast("decimal(38,0)")
    found = parts.groupBy("part_month").agg(F.count(F.lit(1)).alias("n"), F.sum(row).alias("digest"))
    return {r.part_month: f"{r.n}:{r.digest}" for r in found.collect()}  # one row per part


def _time_month() -> Column:
    return F.date_format("time_hour", "yyyyMM").cast("int").alias("time_month")


def part_stats(parts: DataFrame) -> DataFrame:
    """Per part, station and hour: the sums that the weighted dedup combines."""
    w = F.col(WEIGHT)
    aggs = []
    for m in MEASURES:
        v = F.col(m)
        usable = v.isNotNull() & w.isNotNull() & (w > 0)
        aggs += [F.sum(F.when(usable, v * w)).alias(f"{m}__wsum"), F.sum(F.when(usable, w)).alias(f"{m}__w"),
                 F.sum(v).alias(f"{m}__sum"), F.count(v).alias(f"{m}__n")]
    aggs.append(F.sum(w).alias(f"{WEIGHT}__sum"))
    return layers.clip_time(parts).groupBy("part_month", "station_id", "time_hour").agg(*aggs).select("*", _time_month())


def merge_stats(stats: DataFrame) -> DataFrame:
    """One silver row per (station, hour) from the stats of every part."""
    sums = [F.sum(c).alias(c) for c in stats.columns if "__" in c]
    merged = stats.groupBy("station_id", "time_hour").agg(*sums)
    out = [F.col("station_id"), F.col("time_hour")]
    for m in MEASURES:
        weighted = F.try_divide(F.col(f"{m}__wsum"), F.col(f"{m}__w"))
        plain = F.try_divide(F.col(f"{m}__sum"), F.col(f"{m}__n").cast("double"))
        out.append(F.when(F.col(f"{m}__w") > 0, weighted).otherwise(plain).alias(m))
    out.append(F.coalesce(F.col(f"{WEIGHT}__sum"), F.lit(0)).cast("bigint").alias(WEIGHT))
    return merged.select(*out)


def _read_stats(spark: SparkSession, root: str, versions: dict[str, str]) -> DataFrame:
    named = F.concat_ws("/", "part_month", "version").isin([f"{part}/{version}" for part, version in versions.items()])
    return spark.read.schema(STATS).parquet(f"{root}/stats").where(named)


def _read_months(spark: SparkSession, root: str, months: dict[int, str]) -> DataFrame:
    schema = T.StructType([*GOLD_SCHEMA, *_VERSION, *_MONTH])
    if not months:
        return spark.createDataFrame([], schema)
    named = F.concat_ws("/", "time_month", "version").isin([f"{month}/{version}" for month, version in months.items()])
    return spark.read.schema(schema).parquet(f"{root}/gold").where(named)


def _first_change(spark: SparkSession, root: str, old: dict[str, str], new: dict[str, str]) -> dt.datetime | None:
    """The first hour whose sums differ between the old and the new versions of the same parts."""
    after = _read_stats(spark, root, new).drop("version")
    if old:
        before = _read_stats(spark, root, old).drop("version")
        after = after.exceptAll(before).union(before.exceptAll(after))
    return after.agg(F.min("time_hour")).first()[0]


def apply_parts(spark: SparkSession, root: str, parts: DataFrame, weather: DataFrame, dates: DataFrame,
                applied: dict[str, str] | None = None) -> State:
    """Merge whole parts into the state, each in place of its earlier version; safe to repeat.

    ``applied`` maps the parts' months to their fingerprints, if they are known already.
    """
    applied = fingerprints(parts) if applied is None else applied
    state, version = read_state(spark, root), uuid.uuid4().hex
    part_stats(parts).write.partitionBy("part_month", "time_month").parquet(f"{root}/stats/version={version}")
    old = {part: state.parts[part][0] for part in applied if part in state.parts}
    first = _first_change(spark, root, old, dict.fromkeys(applied, version))
    known = state.parts | {part: (version, mark) for part, mark in applied.items()}
    months = state.months
    if first is not None:
        start = int(first.strftime("%Y%m"))
        earlier = {month: v for month, v in months.items() if month < start}
        merged = merge_stats(_read_stats(spark, root, {part: v for part, (v, _) in known.items()}).where(F.col("time_month") >= start))
        last = F.row_number().over(Window.partitionBy("station_id").orderBy(F.desc("time_hour")))
        before = _read_months(spark, root, earlier).select(*KEYS, VALUE, last.alias("n")).where(F.col("n") <= REACH).drop("n")
        gold = layers.gold_from_merged(merged, weather, dates, before=before)
        gold.select("*", _time_month()).write.partitionBy("time_month").parquet(f"{root}/gold/version={version}")
        written = [name.removeprefix("time_month=") for name, _, _ in folder_entries(spark, f"{root}/gold/version={version}")]
        months = earlier | {int(month): version for month in written if month.isdigit()}
    state = State(state.number + 1, known, months)
    _commit(spark, root, state)
    return state


def run_incremental(spark: SparkSession, parts: DataFrame, weather: DataFrame, dates: DataFrame,
                    root: str | None = None, at_once: int = 1) -> DataFrame:
    """Apply the landed parts that are new or changed, in ascending order and ``at_once`` in a step; return the gold table."""
    root = root or work_dir(spark, "incremental-gold")
    done = read_state(spark, root).parts
    pending = {part: mark for part, mark in sorted(fingerprints(parts).items()) if done.get(part, ("", ""))[1] != mark}
    if pending:
        landed = work_dir(spark, "landed-parts")  # by part, so that a step reads only its own
        parts.where(F.col("part_month").isin(list(pending))).write.partitionBy("part_month").parquet(landed)
        staged = spark.read.schema(parts.schema).parquet(landed)
        names = list(pending)
        for k in range(0, len(names), at_once):
            step = names[k:k + at_once]
            apply_parts(spark, root, staged.where(F.col("part_month").isin(step)), weather, dates, {part: pending[part] for part in step})
    return read_gold(spark, root)


def read_gold(spark: SparkSession, root: str) -> DataFrame:
    """The gold rows of the last complete commit."""
    return _read_months(spark, root, read_state(spark, root).months).select(*GOLD_COLUMNS)


def gold_changes(spark: SparkSession, root: str, before: State, after: State) -> DataFrame:
    """The gold rows that two commits don't hold alike: keys, change, and the later values (null where removed).

    ``change`` is added, removed or changed. Nulls are alike, and so are numbers up to rounding. Months that both
    commits share are not read.
    """
    values = [c for c in GOLD_COLUMNS if c not in KEYS]
    old, new = (_read_months(spark, root, {m: v for m, v in one.months.items() if other.months.get(m) != v})
                for one, other in ((before, after), (after, before)))
    old = old.select(*KEYS, F.struct(*values).alias("old"))
    new = new.select(*KEYS, F.struct(*values).alias("new"))

    def alike(name: str) -> Column:
        a, b = F.col(f"old.{name}"), F.col(f"new.{name}")
        if not isinstance(GOLD_SCHEMA[name].dataType, T.DoubleType):
            return a.eqNullSafe(b)
        return a.eqNullSafe(b) | F.coalesce(F.abs(a - b) <= ALIKE * F.greatest(F.abs(a), F.abs(b)), F.lit(False))

    same = alike(values[0])
    for name in values[1:]:
        same = same & alike(name)
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").when(~same, "changed")
    return old.join(new, KEYS, "full").withColumn("change", change).where("change is not null").select(*KEYS, "change", "new.*")
