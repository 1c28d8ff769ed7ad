"""Strategies that merge repeated station-hours. They give different answers on the same input.

All of them are single grouped aggregations, so Spark combines map-side before the shuffle: a key
that repeats many times costs one partial buffer per task, never one task for all its rows.
"Arrival order" is an explicit ordering struct (``part_month``, ``row_no`` by default),
because Spark rows have no order of their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourlypanel.schemas import KEYS, MEASURES, WEIGHT

ARRIVAL = ["part_month", "row_no"]


def _order(order_cols) -> Column:
    return F.struct(*[F.col(c) for c in order_cols])


def dedup_first(df: DataFrame, keys=KEYS, order=ARRIVAL, within=None) -> DataFrame:
    """The whole first row per key in arrival order; with ``within``, per key inside each part."""
    group = ([within] if isinstance(within, str) else list(within or [])) + list(keys)
    cols = df.columns
    first = F.min_by(F.struct(*[F.col(c) for c in cols]), _order(order)).alias("r")
    return df.groupBy(*group).agg(first).select(*[F.col(f"r.{c}").alias(c) for c in cols])


def rows_per_part(df: DataFrame, keys=KEYS, part: str = "part_month") -> DataFrame:
    """What a dedup inside each part does to it: rows in, and rows out (one per key)."""
    per_key = df.groupBy(part, *keys).agg(F.count(F.lit(1)).alias("n"))
    return per_key.groupBy(part).agg(F.sum("n").alias("rows_in"), F.count(F.lit(1)).alias("rows_out"))


def dedup_avg_max(df: DataFrame, keys=KEYS, max_cols=(WEIGHT,), avg_cols=None) -> DataFrame:
    """``max`` of the listed columns and ``avg`` of every other non-key column (nulls skipped)."""
    keys = list(keys)
    max_cols = [c for c in max_cols if c in df.columns]
    if avg_cols is None:
        avg_cols = [c for c in df.columns if c not in keys and c not in max_cols]
    aggs = {c: F.max(c).alias(c) for c in max_cols}
    aggs.update({c: F.avg(c).alias(c) for c in avg_cols})
    ordered = [c for c in df.columns if c in aggs]
    return df.groupBy(*keys).agg(*[aggs[c] for c in ordered])


def dedup_any(df: DataFrame, keys=KEYS, cols=None, order=ARRIVAL) -> DataFrame:
    """Per column, its first non-null value in arrival order; values may come from different rows."""
    keys = list(keys)
    cols = cols or [c for c in df.columns if c not in keys and c not in order]
    o = _order(order)
    return df.groupBy(*keys).agg(*[F.min_by(F.col(c), F.when(F.col(c).isNotNull(), o)).alias(c) for c in cols])


def weighted_mean(value: str, weight: str = WEIGHT) -> Column:
    """Weighted mean over rows with a value and a positive weight, else the plain mean."""
    v, w = F.col(value), F.col(weight)
    valid = v.isNotNull() & w.isNotNull() & (w > 0)
    num = F.sum(F.when(valid, v * w))
    den = F.sum(F.when(valid, w))
    return F.coalesce(F.try_divide(num, den), F.avg(v))


def dedup_weighted(df: DataFrame, keys=KEYS, measures=MEASURES, weight: str = WEIGHT) -> DataFrame:
    """Report-count-weighted means per key; the weight itself is summed (0 if none)."""
    keys = list(keys)
    if weight not in df.columns:
        df = df.withColumn(weight, F.lit(1).cast("bigint"))
    aggs = [weighted_mean(m, weight).alias(m) for m in measures]
    aggs.append(F.coalesce(F.sum(weight), F.lit(0)).cast("bigint").alias(weight))
    return df.groupBy(*keys).agg(*aggs)
