"""Train/test splits of the feature table.

The time splits need the value at a given rank of ``time_hour`` among all rows. Instead of a
global sort, rows are counted per hour (at most one group per hour of the panel's span) and a
running total over those hour counts locates the rank. The cut is a one-row result used as a
scalar subquery, so ``side`` is a plain filter expression on every row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourlypanel.operators.sampling import hash_split

TIME = "time_hour"
ENTITY = "station_id"
FIXED_CUT = dt.datetime(2025, 1, 1, 0, 0)


def hour_counts(df: DataFrame, time: str = TIME) -> DataFrame:
    """Rows per hour with the rows of earlier hours; one row per distinct hour."""
    counts = df.groupBy(time).agg(F.count(F.lit(1)).alias("_c"))
    # One row per hour of the span (about 61k for seven years): ranked in one task.
    w = Window.orderBy(time).rowsBetween(Window.unboundedPreceding, -1)
    return counts.withColumn("_before", F.coalesce(F.sum("_c").over(w), F.lit(0)))


def time_at_rank(df: DataFrame, rank: Column, time: str = TIME) -> Column:
    """Scalar column: the ``time`` value at 1-based ``rank`` in ascending order, repeats kept."""
    hc = hour_counts(df, time)
    hit = hc.where((F.col("_before") < rank) & (F.col("_before") + F.col("_c") >= rank))
    return hit.agg(F.min(time)).scalar()


def _n(df: DataFrame) -> Column:
    return df.agg(F.count(F.lit(1))).scalar()


def time_cut(df: DataFrame, q: float = 0.8, rule: str = "quantile", time: str = TIME) -> Column:
    """The cut time: rank ``ceil(q*n)`` (``quantile``) or ``floor(q*n) + 1`` (``index``)."""
    n = _n(df)
    rank = F.ceil(F.lit(q) * n) if rule == "quantile" else F.floor(F.lit(q) * n) + 1
    return time_at_rank(df, rank, time)


def split_by_time(df: DataFrame, q: float = 0.8, rule: str = "quantile", time: str = TIME,
                  keep=(ENTITY, TIME)) -> DataFrame:
    """``side`` is ``train`` before the cut and ``test`` from it on; adds ``cut``."""
    cut = time_cut(df, q, rule, time)
    side = F.when(F.col(time) < cut, "train").otherwise("test")
    return df.select(*keep, side.alias("side"), cut.alias("cut"))


def split_at(df: DataFrame, cut=FIXED_CUT, time: str = TIME, keep=(ENTITY, TIME)) -> DataFrame:
    """Fixed cut: ``train`` strictly before it, ``test`` from it on."""
    c = F.lit(cut).cast("timestamp_ntz")
    return df.select(*keep, F.when(F.col(time) < c, "train").otherwise("test").alias("side"))


def split_by_position(df: DataFrame, q: float = 0.8, time: str = TIME, entity: str = ENTITY,
                      keep=(ENTITY, TIME)) -> DataFrame:
    """The first ``floor(q*n)`` rows by (time, entity) are ``train``; one hour may straddle the cut.

    Only the rows of the hour that holds the last training row are ranked, at most one per entity; every other
    row's side follows from its time.
    """
    n_train = F.floor(F.lit(q) * _n(df))
    boundary = hour_counts(df, time).where((F.col("_before") < n_train) & (F.col("_before") + F.col("_c") >= n_train))
    cut, room = boundary.agg(F.max(time)).scalar(), n_train - boundary.agg(F.max("_before")).scalar()
    ranked = df.where(F.col(time) == cut).select(entity, F.row_number().over(Window.orderBy(entity)).alias("_rank"))
    last = ranked.agg(F.max(F.when(F.col("_rank") <= room, F.col(entity)))).scalar()
    in_train = (F.col(time) < cut) | ((F.col(time) == cut) & (F.col(entity) <= last))
    return df.select(*keep, F.when(in_train, "train").otherwise("test").alias("side"))


def split_random(df: DataFrame, q: float = 0.8, seed: str = "42") -> DataFrame:
    """Repeatable split by key hash, for tables without a usable time column."""
    return hash_split(df, q, seed)
