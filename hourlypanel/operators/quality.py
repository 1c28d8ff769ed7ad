"""Data-quality and coverage checks over a keyed hourly panel.

Every check is one or two hash aggregations (map-side partial, then a shuffle of partial
buffers), followed where needed by a reshape of a handful of result rows. Per-entity results
are keyed by entity; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourlypanel.functions.flags import capacity, occupancy_ratio
from hourlypanel.functions.timeparts import hour_span
from hourlypanel.operators.reshape import stack_columns
from hourlypanel.schemas import KEYS


def _ratio(num: Column, den: Column) -> Column:
    return F.try_divide(num.cast("double"), den.cast("double"))


# ---------------------------------------------------------------- duplicates

def key_counts(df: DataFrame, keys=KEYS) -> DataFrame:
    """Rows per key; a null key part is one key value, as in ``GROUP BY``."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))


def duplicate_report(df: DataFrame, keys=KEYS) -> DataFrame:
    """Rows, rows in repeated keys, repeated keys, and their share of rows in percent."""
    c = key_counts(df, keys)
    out = c.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows_total"),
                F.coalesce(F.sum(F.when(F.col("_n") > 1, F.col("_n"))), F.lit(0)).cast("bigint")
                .alias("rows_in_dup_groups"),
                F.count_if(F.col("_n") > 1).cast("bigint").alias("dup_keys"))
    pct = F.coalesce(_ratio(100.0 * F.col("rows_in_dup_groups"), F.col("rows_total")), F.lit(0.0))
    return out.withColumn("pct_rows_in_dup_groups", pct)


def repeated_keys(df: DataFrame, keys=KEYS) -> DataFrame:
    """Number of keys that occur in more than one row (one row, ``repeated_keys``)."""
    return key_counts(df, keys).agg(F.count_if(F.col("_n") > 1).cast("bigint").alias("repeated_keys"))


def surplus_rows(df: DataFrame, keys=KEYS) -> DataFrame:
    """Rows, distinct keys and rows beyond one per key."""
    return (key_counts(df, keys)
            .agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows"),
                 F.count(F.lit(1)).cast("bigint").alias("distinct_keys"))
            .withColumn("surplus_rows", F.col("rows") - F.col("distinct_keys")))


# ---------------------------------------------------------------- coverage

def coverage(df: DataFrame, entity: str = "station_id", time: str = "time_hour") -> DataFrame:
    """Per entity: rows, distinct hours and days, first and last time and year, the hours its
    own span allows, and the share of them present."""
    t = F.col(time)
    agg = df.groupBy(entity).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.count_distinct(t).cast("bigint").alias("n_distinct_hours"),
        F.count_distinct(F.to_date(t)).cast("bigint").alias("n_days"),
        F.min(t).alias("min_time"), F.max(t).alias("max_time"))
    return (agg.withColumn("first_year", F.year("min_time").cast("int"))
               .withColumn("last_year", F.year("max_time").cast("int"))
               .withColumn("expected_hours", hour_span("min_time", "max_time"))
               .withColumn("coverage_ratio", _ratio(F.col("n_distinct_hours"), F.col("expected_hours")))
               .select(entity, "n_rows", "n_distinct_hours", "n_days", "min_time", "max_time",
                       "first_year", "last_year", "expected_hours", "coverage_ratio"))


def coverage_global(df: DataFrame, entity: str = "station_id", time: str = "time_hour") -> DataFrame:
    """``coverage`` plus the hours of the whole panel's span and the share of them present.

    The panel span is a one-row aggregate used as a scalar subquery, so it is computed once
    and never passes through the driver.
    """
    span = df.agg(F.min(time).alias("lo"), F.max(time).alias("hi")) \
        .select(hour_span("lo", "hi").alias("h"))
    cov = coverage(df, entity, time)
    return (cov.withColumnRenamed("expected_hours", "expected_hours_local")
               .withColumn("expected_hours_global", span.scalar())
               .withColumn("coverage_ratio_global",
                           _ratio(F.col("n_distinct_hours"), F.col("expected_hours_global"))))


def tag_coverage_local(cov: DataFrame, noise_rows: int = 1000, min_rows: int = 20000,
                       new_year: int = 2024, min_ratio: float = 0.90) -> Column:
    """Coverage tag from rows, first year and own-span coverage; the first rule that holds wins."""
    n, y, r = F.col("n_rows"), F.col("first_year"), F.col("coverage_ratio")
    return (F.when(n < noise_rows, "noise_very_sparse")
             .when((y >= new_year) & (n < min_rows), "new_station")
             .when((n < min_rows) | (r < min_ratio), "sparse_or_gappy")
             .otherwise("full_coverage"))


def tag_coverage_global(noise_rows: int = 1000, new_year: int = 2024, min_ratio: float = 0.90) -> Column:
    """Coverage tag that also asks for coverage of the whole panel's span."""
    n, y = F.col("n_rows"), F.col("first_year")
    full = (F.col("coverage_ratio") >= min_ratio) & (F.col("coverage_ratio_global") >= min_ratio)
    return (F.when(n < noise_rows, "noise_very_sparse")
             .when(y >= new_year, "new_station")
             .when(full, "full_coverage")
             .otherwise("sparse_or_gappy"))


def entities_below(cov: DataFrame, thresholds=(100, 1000, 10000, 20000)) -> DataFrame:
    """Per threshold, entities with strictly fewer rows, and all entities."""
    aggs = [F.count_if(F.col("n_rows") < t).cast("bigint").alias(f"t{i}") for i, t in enumerate(thresholds)]
    wide = cov.agg(F.count(F.lit(1)).cast("bigint").alias("n_total_stations"), *aggs)
    rows = F.explode(F.array(*[F.struct(F.lit(t).cast("bigint").alias("threshold"),
                                        F.col(f"t{i}").alias("n_stations"))
                               for i, t in enumerate(thresholds)]))
    return wide.select(rows.alias("r"), "n_total_stations") \
        .select("r.threshold", "r.n_stations", "n_total_stations")


def eligible_entities(cov: DataFrame, dashboard_min_rows: int = 10000, model_min_rows: int = 20000,
                      model_min_ratio: float = 0.9, entity: str = "station_id") -> DataFrame:
    """Entities fit for dashboards (enough rows) and for models (enough rows and coverage)."""
    return cov.select(entity, "n_rows", "coverage_ratio",
                      (F.col("n_rows") >= dashboard_min_rows).alias("for_dashboards"),
                      ((F.col("n_rows") >= model_min_rows) & (F.col("coverage_ratio") >= model_min_ratio))
                      .alias("for_models"))


def lag_completeness(df: DataFrame, entity: str = "station_id",
                     lags=(("lag_1h_bikes", "null_share_lag_1h"), ("lag_24h_bikes", "null_share_lag_24h"),
                           ("roll3h_bikes_mean", "null_share_roll3h"))) -> DataFrame:
    """Per entity: rows, time range, share of rows missing each lag, mean report count."""
    n = F.count(F.lit(1))
    return df.groupBy(entity).agg(
        n.cast("bigint").alias("n_rows"),
        F.min("time_hour").alias("min_time"), F.max("time_hour").alias("max_time"),
        *[(F.count_if(F.col(c).isNull()) / n).alias(name) for c, name in lags],
        F.avg("obs_count").alias("mean_obs_count"))


# ---------------------------------------------------------------- table checks

def table_profile(df: DataFrame, flags, entity: str = "station_id", time: str = "time_hour",
                  max_cols=("obs_count",)) -> DataFrame:
    """One row: rows, distinct entities, time range, sum of each flag, maxima of some columns."""
    return df.agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"),
                  F.count_distinct(entity).cast("bigint").alias("n_stations"),
                  F.min(time).alias("min_time"), F.max(time).alias("max_time"),
                  *[F.sum(F.col(f)).cast("bigint").alias(f"sum_{f}") for f in flags],
                  *[F.max(c).alias(f"max_{c}") for c in max_cols])


def null_counts(df: DataFrame, cols=None) -> DataFrame:
    """Nulls per column, with share in percent and rank (most nulls first, then name)."""
    cols = list(cols or df.columns)
    wide = df.agg(F.count(F.lit(1)).alias("_rows"),
                  *[F.count_if(F.col(f"`{c}`").isNull()).alias(f"n{i}") for i, c in enumerate(cols)])
    long = stack_columns(wide, {c: F.col(f"n{i}") for i, c in enumerate(cols)}, "n_null", keep=["_rows"])
    ranked = long.select("column_name", F.col("n_null").cast("bigint").alias("n_null"),
                         F.coalesce(_ratio(100.0 * F.col("n_null"), F.col("_rows")), F.lit(0.0)).alias("pct_null"))
    # One row per column of the table: a few dozen rows, ranked in one task.
    w = Window.orderBy(F.col("n_null").desc(), F.col("column_name").asc())
    return ranked.withColumn("rank", F.row_number().over(w).cast("int"))


# Plausibility rules as SQL conditions: (rule, condition that breaks it).
PLAUSIBILITY_RULES = [
    ("bikes_negative", "bikes_available_mean < 0"),
    ("docks_negative", "docks_available_mean < 0"),
    ("precipitation_negative", "precipitation < 0"),
    ("temperature_below_minus_10", "temperature_2m < -10"),
    ("temperature_above_45", "temperature_2m > 45"),
]


def rule_violations(df: DataFrame, rules=None) -> DataFrame:
    """Rows breaking each rule; a null value breaks no rule; every rule gets a row."""
    rules = rules or PLAUSIBILITY_RULES
    wide = df.agg(*[F.count_if(F.coalesce(F.expr(cond), F.lit(False))).alias(f"r{i}")
                    for i, (_, cond) in enumerate(rules)])
    long = stack_columns(wide, {name: F.col(f"r{i}") for i, (name, _) in enumerate(rules)}, "n_rows", name_col="rule")
    return long.select("rule", F.col("n_rows").cast("bigint"))


def holiday_totals(df: DataFrame) -> DataFrame:
    """Rows, rows on any holiday, rows per scope, and rows whose any-flag disagrees with the scopes."""
    c = {f: F.coalesce(F.col(f), F.lit(0)) for f in ["is_holiday_city", "is_holiday_catalunya", "is_holiday_spain"]}
    either = F.when((c["is_holiday_city"] == 1) | (c["is_holiday_catalunya"] == 1) | (c["is_holiday_spain"] == 1), 1) \
        .otherwise(0)
    return df.agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"),
                  F.coalesce(F.sum("holiday_any"), F.lit(0)).cast("bigint").alias("n_holiday_any"),
                  F.sum(c["is_holiday_city"]).cast("bigint").alias("n_city"),
                  F.sum(c["is_holiday_catalunya"]).cast("bigint").alias("n_catalunya"),
                  F.sum(c["is_holiday_spain"]).cast("bigint").alias("n_spain"),
                  F.count_if(~F.col("holiday_any").eqNullSafe(either)).cast("bigint").alias("n_any_mismatch")) \
        .na.fill(0, ["n_city", "n_catalunya", "n_spain"])


# Exploratory conditions as SQL: (rate name, condition).
EXPLORATORY_CONDITIONS = [
    ("rate_rain_ge_1", "precipitation >= 1"),
    ("rate_wind_ge_25", "wind_speed_10m >= 25"),
    ("rate_temp_le_5", "temperature_2m <= 5"),
    ("rate_temp_ge_30", "temperature_2m >= 30"),
    ("rate_holiday", "holiday_any = 1"),
    ("rate_weekend", "is_weekend = 1"),
]


def flag_rates(df: DataFrame, conditions=None) -> DataFrame:
    """Share of all rows meeting each condition; a null value does not meet it; null when empty."""
    conditions = conditions or EXPLORATORY_CONDITIONS
    n = F.count(F.lit(1))
    return df.agg(*[_ratio(F.count_if(F.coalesce(F.expr(cond), F.lit(False))), n).alias(name)
                    for name, cond in conditions])


def capacity_check(df: DataFrame) -> DataFrame:
    """Rows with capacity at most 0, with more bikes than capacity, without capacity; mean occupancy."""
    cap = capacity()
    return df.agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"),
                  F.count_if(cap <= 0).cast("bigint").alias("n_capacity_le_0"),
                  F.count_if(F.col("bikes_available_mean") > cap).cast("bigint").alias("n_bikes_gt_capacity"),
                  F.count_if(cap.isNull()).cast("bigint").alias("n_capacity_null"),
                  F.avg(occupancy_ratio()).alias("mean_occ_ratio"))


def occupancy_by_entity(df: DataFrame, entity: str = "station_id") -> DataFrame:
    """Per entity: rows, mean capacity, mean occupancy ratio and rows without a ratio."""
    occ = occupancy_ratio()
    return df.groupBy(entity).agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"),
                                  F.avg(capacity()).alias("mean_capacity"),
                                  F.avg(occ).alias("mean_occ_ratio"),
                                  F.count_if(occ.isNull()).cast("bigint").alias("n_occ_ratio_null"))
