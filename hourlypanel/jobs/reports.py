"""Quality, coverage and exploratory reports over the gold panel and the dashboard table.

Each report takes a session and the folder of landed tables, and returns a lazy DataFrame
built on the panel layers of ``jobs.inputs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hourlypanel.jobs import inputs
from hourlypanel.models.splits import hour_counts
from hourlypanel.operators import quality, stats
from hourlypanel.operators.dedup import dedup_any, dedup_avg_max, dedup_first, dedup_weighted, rows_per_part
from hourlypanel.operators.sampling import hash_sample as _hash_sample
from hourlypanel.operators.sampling import sample_n, stratified_sample
from hourlypanel.plans import gold as layers
from hourlypanel.schemas import BI_COLUMNS, GOLD_COLUMNS, GOLD_PLUS_COLUMNS, LAGS, MEASURES, SCOPE_FLAGS, WEATHER

# Columns of the correlation matrices, in report order.
CORRELATION_COLUMNS = ["bikes_available_mean", "docks_available_mean", "temperature_2m", "relative_humidity_2m",
                       "precipitation", "wind_speed_10m", "pressure_msl", "lag_1h_bikes", "lag_24h_bikes",
                       "roll3h_bikes_mean", "obs_count"]
# Columns of the percentile reports.
PERCENTILE_COLUMNS = ["bikes_available_mean", "docks_available_mean", "temperature_2m", "precipitation",
                      "wind_speed_10m"]
DESCRIBE_COLUMNS = MEASURES + ["obs_count"] + WEATHER + LAGS


def _parts_timed(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.hourly_parts(spark, data_dir).where(F.col("time_hour").isNotNull())


# ---------------------------------------------------------------- dedup strategies

def dedup_first_per_part(spark: SparkSession, data_dir: str) -> DataFrame:
    """First row per station and hour inside each landed part."""
    return dedup_first(_parts_timed(spark, data_dir), within="part_month")


def dedup_rows_per_part(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of each landed part before and after its repeated station-hours are dropped."""
    return rows_per_part(_parts_timed(spark, data_dir))


def dedup_first_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """First whole row per station and hour over all parts, in arrival order."""
    return dedup_first(_parts_timed(spark, data_dir))


def dedup_avg_max_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Means of the measures and the largest report count per station and hour."""
    rows = _parts_timed(spark, data_dir).drop("part_month", "row_no")
    return dedup_avg_max(rows)


def dedup_any_nonnull(spark: SparkSession, data_dir: str) -> DataFrame:
    """First non-null value per column and station-hour in arrival order."""
    return dedup_any(_parts_timed(spark, data_dir), cols=MEASURES + ["obs_count"])


def dedup_weighted_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report-count-weighted means per station and hour, no range filter."""
    return dedup_weighted(_parts_timed(spark, data_dir))


# ---------------------------------------------------------------- duplicates and audit

def duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_report(inputs.hourly_parts(spark, data_dir))


def repeated_key_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated station-hour keys in the landed parts and in the gold panel (0 there)."""
    landed = quality.repeated_keys(inputs.hourly_parts(spark, data_dir)).select(F.lit("hourly_parts").alias("input"),
                                                                                 "repeated_keys")
    gold = quality.repeated_keys(inputs.gold(spark, data_dir)).select(F.lit("gold").alias("input"), "repeated_keys")
    return landed.unionByName(gold)


def surplus_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.surplus_rows(inputs.hourly_parts(spark, data_dir))


def clip_audit_by_part(spark: SparkSession, data_dir: str) -> DataFrame:
    return layers.step_audit(inputs.hourly_parts(spark, data_dir))


# ---------------------------------------------------------------- coverage

def station_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.coverage(inputs.gold(spark, data_dir))


def coverage_ecdf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each station's position among stations sorted by rows then id, over the station count.

    Rows per station take at most one value per hour of the span, so counting stations per
    row count and a running total over those counts gives positions without a global sort.
    """
    cov = station_coverage(spark, data_dir).select("station_id", "n_rows")
    per_count = hour_counts(cov, "n_rows").select("n_rows", "_before")
    n = cov.agg(F.count(F.lit(1))).scalar()
    pos = F.col("_before") + F.row_number().over(Window.partitionBy("n_rows").orderBy("station_id"))
    return (cov.join(F.broadcast(per_count), "n_rows")
               .select("station_id", "n_rows", pos.cast("bigint").alias("position"))
               .withColumn("ecdf", F.col("position") / n))


def coverage_extremes(spark: SparkSession, data_dir: str, k_top: int = 10, k_bottom: int = 30) -> DataFrame:
    cov = station_coverage(spark, data_dir).select("station_id", "n_rows", "coverage_ratio")
    top = stats.top_k(cov, [F.col("n_rows").desc(), F.col("station_id").asc()], k_top)
    bottom = stats.top_k(cov, [F.col("n_rows").asc(), F.col("station_id").asc()], k_bottom)
    cols = ["rank", "station_id", "n_rows", "coverage_ratio"]
    return (top.select(F.lit("top").alias("side"), *cols)
               .unionByName(bottom.select(F.lit("bottom").alias("side"), *cols)))


def coverage_tags_local(spark: SparkSession, data_dir: str) -> DataFrame:
    cov = station_coverage(spark, data_dir)
    return cov.select("station_id", "n_rows", "first_year", "coverage_ratio",
                      quality.tag_coverage_local(cov).alias("coverage_tag"))


def coverage_tag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    tags = coverage_tags_local(spark, data_dir)
    per = F.explode(F.array(F.struct(F.lit("coverage_tag").alias("dimension"), F.col("coverage_tag").alias("value")),
                            F.struct(F.lit("first_year").alias("dimension"),
                                     F.col("first_year").cast("string").alias("value"))))
    return (tags.select(per.alias("dv")).select("dv.dimension", "dv.value").where(F.col("value").isNotNull())
                .groupBy("dimension", "value").agg(F.count(F.lit(1)).cast("bigint").alias("n_stations")))


def stations_below_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.entities_below(station_coverage(spark, data_dir))


def eligible_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.eligible_entities(station_coverage(spark, data_dir))


def eligible_panel_rows(spark: SparkSession, data_dir: str, use: str = "for_models") -> DataFrame:
    """The gold rows of stations fit for the given use (``for_dashboards`` or ``for_models``)."""
    ok = eligible_stations(spark, data_dir).where(F.col(use)).select("station_id")
    return inputs.gold(spark, data_dir).join(ok, "station_id", "left_semi")


def station_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    cov = quality.coverage_global(inputs.gold(spark, data_dir))
    return cov.select("station_id", "n_rows", "n_distinct_hours", "min_time", "max_time", "first_year", "last_year",
                      "expected_hours_local", "coverage_ratio", "expected_hours_global", "coverage_ratio_global",
                      quality.tag_coverage_global().alias("coverage_tag"))


def station_rows_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.capped_histogram(station_coverage(spark, data_dir), "n_rows", 50, 0.99)


def lag_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.lag_completeness(inputs.gold(spark, data_dir))


def rows_per_station_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations, exact minimum and maximum, and quartiles within 1% of the station count in rank."""
    per = inputs.bi(spark, data_dir).groupBy("station_id").agg(F.count(F.lit(1)).alias("n"))
    q = F.percentile_approx("n", [0.25, 0.5, 0.75], 1000)
    return per.agg(F.count(F.lit(1)).cast("bigint").alias("n_stations"), F.min("n").cast("bigint").alias("min_rows"),
                   q.alias("q"), F.max("n").cast("bigint").alias("max_rows")) \
        .select("n_stations", "min_rows", *[F.col("q")[i].cast("bigint").alias(n) for i, n in
                                            enumerate(["q25", "q50", "q75"])], "max_rows")


# ---------------------------------------------------------------- table checks

def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    flags = SCOPE_FLAGS + ["holiday_any", "is_rain", "is_heavy_rain", "is_windy"]
    return quality.table_profile(inputs.bi(spark, data_dir), flags)


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.null_counts(inputs.bi(spark, data_dir), BI_COLUMNS)


def rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.rule_violations(inputs.gold(spark, data_dir))


def holiday_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.holiday_totals(inputs.bi(spark, data_dir))


def flag_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.flag_rates(inputs.bi(spark, data_dir))


def capacity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.capacity_check(inputs.gold(spark, data_dir))


def occupancy_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.occupancy_by_entity(inputs.gold(spark, data_dir))


# ---------------------------------------------------------------- exploratory statistics

def mean_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.mean_by(inputs.gold(spark, data_dir), "hour",
                         {"mean_bikes": "bikes_available_mean", "mean_temperature": "temperature_2m",
                          "mean_precipitation": "precipitation"})


def mean_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.mean_by(inputs.gold(spark, data_dir), "dayofweek",
                         {"mean_bikes": "bikes_available_mean", "mean_docks": "docks_available_mean"})


def mean_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.mean_by(inputs.gold(spark, data_dir), "month",
                         {"mean_bikes": "bikes_available_mean", "mean_temperature": "temperature_2m"})


def weekly_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.weekly_heatmap(inputs.gold(spark, data_dir))


def holiday_effect_by_hour(spark: SparkSession, data_dir: str, flag: str = "holiday_any") -> DataFrame:
    return stats.flag_effect(inputs.bi(spark, data_dir), flag, "hour")


def rain_binned_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.binned_mean(spark, inputs.gold(spark, data_dir))


def bikes_unit_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.unit_histogram(inputs.gold(spark, data_dir))


def measure_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.exact_quantiles(inputs.gold(spark, data_dir), PERCENTILE_COLUMNS)


def approx_measure_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.approx_quantiles(inputs.gold(spark, data_dir), PERCENTILE_COLUMNS, rank_error=0.001)


def describe_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.describe(inputs.gold(spark, data_dir), DESCRIBE_COLUMNS)


def pearson_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.pearson_matrix(inputs.gold(spark, data_dir), CORRELATION_COLUMNS)


def spearman_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.spearman_matrix(inputs.gold(spark, data_dir), CORRELATION_COLUMNS)


def top_correlations_with_bikes(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    r = pearson_correlations(spark, data_dir).where(F.col("col_a") == "bikes_available_mean")
    return stats.top_k(r, [F.col("r").desc_nulls_last(), F.col("col_b").asc()], k).select("rank", "col_b", "r")


def most_variable_stations(spark: SparkSession, data_dir: str, k: int = 50) -> DataFrame:
    per = stats.group_stats(inputs.gold(spark, data_dir), "station_id")
    return stats.top_k(per, [F.col("std_bikes").desc_nulls_last(), F.col("station_id").asc()], k) \
        .select("rank", "station_id", "n_rows", "mean_bikes", "std_bikes")


def stats_by_holiday_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.group_stats(inputs.bi(spark, data_dir), "holiday_scope_final")


def box_stats_by_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.box_stats(inputs.bi(spark, data_dir), ["holiday_any", "is_rain", "is_windy"])


def holiday_listing(spark: SparkSession, data_dir: str, n: int = 30) -> DataFrame:
    groups = (inputs.bi(spark, data_dir).where(F.col("holiday_any") == 1)
              .groupBy("date", "holiday_scope", "holiday_name").agg(F.count(F.lit(1)).cast("bigint").alias("n_rows")))
    order = [F.col("date").asc(), F.col("holiday_scope").asc_nulls_first(), F.col("holiday_name").asc_nulls_first()]
    return stats.top_k(groups, order, n).select("rank", "date", "holiday_scope", "holiday_name", "n_rows")


def top_holiday_scopes(spark: SparkSession, data_dir: str, k: int = 30) -> DataFrame:
    groups = inputs.gold_plus(spark, data_dir).groupBy("holiday_scope") \
        .agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"))
    return stats.top_k(groups, [F.col("n_rows").desc(), F.col("holiday_scope").asc_nulls_last()], k) \
        .select("rank", "holiday_scope", "n_rows")


def flagship_holiday_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean bikes and the error of the "no change" next-hour forecast, by hour, holidays against other days."""
    f = inputs.features(spark, data_dir)
    day_type = F.when(F.col("holiday_any") == 1, "holiday").otherwise("ordinary")
    naive = F.abs(F.col("y_bikes_tplus1") - F.col("bikes_available_mean"))
    return f.groupBy(day_type.alias("day_type"), "hour").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"), F.avg("bikes_available_mean").alias("mean_bikes"),
        F.avg(naive).alias("naive_mae"))


# ---------------------------------------------------------------- samples

def random_sample(spark: SparkSession, data_dir: str, n: int = 5000, seed: int = 42) -> DataFrame:
    return sample_n(inputs.gold(spark, data_dir), n, seed).select(*GOLD_COLUMNS)


def hash_sample(spark: SparkSession, data_dir: str, n: int = 100_000, seed: str = "42") -> DataFrame:
    return _hash_sample(inputs.features(spark, data_dir), n, seed)


def stratified_holiday_sample(spark: SparkSession, data_dir: str, total: int = 1_000_000,
                              quota: int = 300_000, seed: int = 42) -> DataFrame:
    gp = inputs.gold_plus(spark, data_dir)
    any_scope = None
    for f in SCOPE_FLAGS:
        c = F.coalesce(F.col(f), F.lit(0)) == 1
        any_scope = c if any_scope is None else (any_scope | c)
    return stratified_sample(gp, any_scope, total, quota, seed).select(*GOLD_PLUS_COLUMNS, "stratum")
