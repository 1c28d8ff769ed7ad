"""Splits, next-hour models, scoring and monitoring reports over the feature table.

Training inputs are checkpointed to the shared checkpoint folder first: the feature table is
a long lineage (dedup, joins, two window passes) that an iterative learner would otherwise
re-run, and a checkpoint also lets a lost executor's work be re-read instead of recomputed.
Fitted models are stored below the same folder with their ordered features and medians.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourlypanel.jobs import inputs, store
from hourlypanel.models import forecast as fc
from hourlypanel.models import folds, splits
from hourlypanel.schemas import KEYS, MODEL_FEATURES, ONE_HOT_COLUMNS, SCORED_COLUMNS, TARGET
from hourlypanel.session import checkpoint_root

FOREST_FEATURES = MODEL_FEATURES + ONE_HOT_COLUMNS
NAIVE_FORECASTS = {"lag_1h": "lag_1h_bikes", "roll3h": "roll3h_bikes_mean", "current": "bikes_available_mean"}
SEGMENTS = ["holiday_any", "is_heavy_rain", "is_weekend", "is_windy"]
SCORING_DAYS = 90


def _features(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.features(spark, data_dir)


def _split_rows(spark: SparkSession, data_dir: str, how: str) -> DataFrame:
    """Every feature row with its ``side`` (and ``cut`` for the time splits), checkpointed."""
    f = _features(spark, data_dir)
    if how in ("quantile", "index"):
        out = splits.split_by_time(f, 0.8, how, keep=f.columns)
    elif how == "position":
        out = splits.split_by_position(f, 0.8, keep=f.columns)
    elif how == "fixed":
        complete = f.where(F.col("lag_1h_bikes").isNotNull() & F.col("lag_24h_bikes").isNotNull()
                           & F.col("roll3h_bikes_mean").isNotNull())
        out = splits.split_at(fc.one_hot(complete), keep=fc.one_hot(complete).columns)
    else:
        raise ValueError(f"unknown split {how!r}")
    checkpoint_root(spark)
    return out.checkpoint(eager=True)


# ---------------------------------------------------------------- splits

def split_time_quantile(spark: SparkSession, data_dir: str) -> DataFrame:
    return splits.split_by_time(_features(spark, data_dir), 0.8, "quantile")


def split_time_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return splits.split_by_time(_features(spark, data_dir), 0.8, "index")


def split_fixed_cut(spark: SparkSession, data_dir: str) -> DataFrame:
    return splits.split_at(_features(spark, data_dir))


def split_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    return splits.split_by_position(_features(spark, data_dir), 0.8)


def split_random_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    return splits.split_random(_features(spark, data_dir), 0.8, "42")


def training_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    f = _features(spark, data_dir)
    train = splits.split_by_time(f, 0.8, "quantile", keep=f.columns).where(F.col("side") == "train")
    return fc.median_table(train, MODEL_FEATURES)


def one_hot_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    f = fc.one_hot(_features(spark, data_dir))
    return f.select(*KEYS, "holiday_scope_final", *ONE_HOT_COLUMNS)


def naive_baseline_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    f = _features(spark, data_dir)
    test = splits.split_by_time(f, 0.8, "quantile", keep=f.columns).where(F.col("side") == "test")
    return fc.errors_by_forecast(test, NAIVE_FORECASTS)


# ---------------------------------------------------------------- ridge

def _fit_ridge(train: DataFrame, medians: dict):
    filled = fc.fill_features(train, medians, MODEL_FEATURES)
    scaling = fc.feature_scaling(filled, MODEL_FEATURES)
    return fc.fit_ridge(filled, MODEL_FEATURES, scaling=scaling), scaling


def _ridge(spark: SparkSession, data_dir: str):
    """The split rows and the scored test rows; the model is fitted once for the same landed tables."""
    rows = _split_rows(spark, data_dir, "quantile")
    train, test = rows.where(F.col("side") == "train"), rows.where(F.col("side") == "test")
    path = model_path(spark, data_dir, "ridge", {"alpha": fc.RIDGE_ALPHA})
    if not fc.model_exists(spark, path):
        medians = fc.training_medians(train, MODEL_FEATURES)
        model, scaling = _fit_ridge(train, medians)
        fc.save_model(model, path, MODEL_FEATURES, medians, scaling)
    model, features, medians = fc.load_model(spark, path)
    return rows, fc.with_abs_error(fc.predict(model, test, features, medians))


def train_ridge_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ridge predictions for every test row of the time-quantile split."""
    _, scored = _ridge(spark, data_dir)
    return scored.select(*KEYS, TARGET, fc.PREDICTION, "abs_error")


def ridge_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    rows, scored = _ridge(spark, data_dir)
    sides = rows.agg(F.count_if(F.col("side") == "train").cast("bigint").alias("n_train"),
                     F.count_if(F.col("side") == "test").cast("bigint").alias("n_test"),
                     F.max("cut").alias("cut"))
    err = scored.agg(F.avg("abs_error").alias("mae"),
                     F.sqrt(F.avg((F.col(TARGET) - F.col(fc.PREDICTION)) ** 2)).alias("rmse"))
    return sides.select(F.lit("ridge").alias("model"), "n_train", "n_test", F.lit(len(MODEL_FEATURES)).alias("n_features"),
                        "cut", err.select("mae").scalar().alias("mae"), err.select("rmse").scalar().alias("rmse"))


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ridge model next to the naive forecasts on the same test rows."""
    rows, scored = _ridge(spark, data_dir)
    forecasts = {"ridge": fc.PREDICTION, **{f"naive_{k}": v for k, v in NAIVE_FORECASTS.items()}}
    out = fc.errors_by_forecast(scored, forecasts, name_col="model")
    cut = rows.agg(F.max("cut")).scalar()
    return out.select("model", "n_rows", "mae", "rmse", cut.alias("cut"))


def segment_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    _, scored = _ridge(spark, data_dir)
    return fc.segment_errors(scored, SEGMENTS)


def error_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    _, scored = _ridge(spark, data_dir)
    return scored.groupBy("hour").agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"),
                                      F.avg("abs_error").alias("mae"))


def ridge_model_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """The saved ridge model's features with fill values, scaling and weights, read back from storage."""
    path = model_path(spark, data_dir, "ridge", {"alpha": fc.RIDGE_ALPHA})
    if not fc.model_exists(spark, path):
        _ridge(spark, data_dir)
    return fc.ridge_weights(spark, path)


def ridge_yearly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ridge and previous-hour errors of each year, the model trained on all years before it."""
    rows = _features(spark, data_dir).withColumn("test_year", F.year("time_hour"))
    years = sorted(r[0] for r in rows.select("test_year").distinct().collect())
    return folds.ridge_by_fold(rows, "test_year", {y: years[:k] for k, y in enumerate(years) if k}, MODEL_FEATURES).select(
        "test_year", "n_train", "n_test", "mae", "rmse", "naive_mae")


def ridge_unseen_stations(spark: SparkSession, data_dir: str, n_folds: int = 5) -> DataFrame:
    """Ridge and previous-hour errors of each fifth of the stations, the model trained on the other stations.

    This is how the forecast does on a newly opened station. Its id says nothing then, so it is no feature.
    """
    rows = _features(spark, data_dir).withColumn("fold", F.pmod("station_id", F.lit(n_folds)).cast("int"))
    stations = {r.fold: r.n for r in rows.groupBy("fold").agg(F.count_distinct("station_id").alias("n")).collect()}
    features = fc.numeric_features(rows, exclude=(TARGET, "station_id", "fold"))
    others = {f: [g for g in stations if g != f] for f in stations} if len(stations) > 1 else {}
    found = folds.ridge_by_fold(rows, "fold", others, features)
    sizes = spark.createDataFrame(list(stations.items()), "fold int, n_stations long")
    return found.join(F.broadcast(sizes), "fold").select("fold", "n_stations", "n_train", "n_test", "mae", "rmse", "naive_mae")


# ---------------------------------------------------------------- trees

def _metrics_row(spark: SparkSession, name: str, rows: DataFrame, scored: DataFrame, n_features: int,
                 with_cut: bool = False) -> DataFrame:
    sides = rows.agg(F.count_if(F.col("side") == "train").cast("bigint").alias("n_train"),
                     F.count_if(F.col("side") == "test").cast("bigint").alias("n_test"),
                     *([F.max("cut").alias("cut")] if with_cut else []))
    err = scored.agg(F.avg("abs_error").alias("mae"),
                     F.sqrt(F.avg((F.col(TARGET) - F.col(fc.PREDICTION)) ** 2)).alias("rmse"))
    cols = [F.lit(name).alias("model"), "n_train", "n_test", F.lit(n_features).alias("n_features")]
    if with_cut:
        cols.append("cut")
    return sides.select(*cols, err.select("mae").scalar().alias("mae"), err.select("rmse").scalar().alias("rmse"))


def model_path(spark: SparkSession, data_dir: str, name: str, params: dict) -> str:
    """Where models of the landed tables as they are now are stored, below the shared checkpoint folder.

    A model never scores tables that changed after it was trained.
    """
    return f"{checkpoint_root(spark)}/models/{name}-{store.landed_state(spark, data_dir, [fc.STORED_FORM, params])}"


def _train_trees(spark: SparkSession, data_dir: str, name: str, split: str, features, params, kind: str):
    rows = _split_rows(spark, data_dir, split)
    train, test = rows.where(F.col("side") == "train"), rows.where(F.col("side") == "test")
    medians = fc.training_medians(train, features)
    filled = fc.fill_features(train, medians, features)
    model = fc.fit_boosted(filled, features, params) if kind == "boosted" else fc.fit_forest(filled, features, params)
    path = model_path(spark, data_dir, name, params)
    fc.save_model(model, path, features, medians)
    model, features, medians = fc.load_model(spark, path)
    scored = fc.with_abs_error(fc.predict(model, test, features, medians))
    return rows, model, scored


def train_boosted_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    rows, _, scored = _train_trees(spark, data_dir, "boosted", "position", MODEL_FEATURES, fc.BOOSTED_FULL, "boosted")
    return _metrics_row(spark, "boosted", rows, scored, len(MODEL_FEATURES))


def train_boosted_sample_preset(spark: SparkSession, data_dir: str) -> DataFrame:
    rows, _, scored = _train_trees(spark, data_dir, "boosted_sample", "index", MODEL_FEATURES, fc.BOOSTED_SAMPLE,
                                   "boosted")
    return _metrics_row(spark, "boosted_sample", rows, scored, len(MODEL_FEATURES), with_cut=True)


def train_forest_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    rows, _, scored = _train_trees(spark, data_dir, "forest", "fixed", FOREST_FEATURES, fc.FOREST, "forest")
    return _metrics_row(spark, "forest", rows, scored, len(FOREST_FEATURES))


def forest_feature_importance(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    path = model_path(spark, data_dir, "forest", fc.FOREST)
    if not fc.model_exists(spark, path):
        train_forest_forecast(spark, data_dir)
    model, features, _ = fc.load_model(spark, path)
    return fc.feature_importance(model, features, k, spark)


# ---------------------------------------------------------------- scoring and monitoring

def _saved_boosted(spark: SparkSession, data_dir: str):
    """The saved boosted model with its features and medians; trained first if there is none for these tables."""
    path = model_path(spark, data_dir, "boosted", fc.BOOSTED_FULL)
    if not fc.model_exists(spark, path):
        train_boosted_forecast(spark, data_dir)
    return fc.load_model(spark, path)


def forecast_next_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each station's latest hour with the saved boosted model's forecast of the hour after it."""
    model, features, medians = _saved_boosted(spark, data_dir)
    rows = inputs.features(spark, data_dir, labelled_only=False)
    latest = rows.groupBy("station_id").agg(F.max_by(F.struct("*"), "time_hour").alias("r")).select("r.*")
    return fc.predict(model, latest, features, medians).select(*KEYS, "bikes_available_mean", fc.PREDICTION)


def scoring_start(spark: SparkSession, data_dir: str, days: int = SCORING_DAYS) -> dt.datetime | None:
    """``days`` days before the last feature row; nothing for an empty table."""
    last = _features(spark, data_dir).agg(F.max("time_hour")).first()[0]
    return last and last - dt.timedelta(days=days)


def score_last_90_days(spark: SparkSession, data_dir: str, days: int = SCORING_DAYS) -> DataFrame:
    """Feature rows of the last ``days`` days of the table scored with the saved boosted model."""
    model, features, medians = _saved_boosted(spark, data_dir)
    start = scoring_start(spark, data_dir, days)
    window = inputs.features(spark, data_dir, since=start).where(F.col("time_hour") >= F.lit(start).cast("timestamp_ntz"))
    scored = fc.with_abs_error(fc.predict(model, window, features, medians))
    return scored.select(*SCORED_COLUMNS)


def enrich_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored rows with their date and the dashboard weather flags of the same station-hour."""
    scored = score_last_90_days(spark, data_dir)
    bi = inputs.bi(spark, data_dir, since=scoring_start(spark, data_dir)).select(
        *KEYS, "date", "is_rain", F.col("is_heavy_rain").alias("is_heavy_rain_bi"), F.col("is_windy").alias("is_windy_bi"))
    return scored.join(bi, KEYS, "left")


def model_scoring_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day of the scored window, the model's mean error against the previous-hour forecast's on the same rows.

    A falling ``mae_gain`` shows that the model ages. Days on which no row has a previous hour have null errors.
    """
    compared = F.col("lag_1h_bikes").isNotNull()
    daily = score_last_90_days(spark, data_dir).groupBy(F.to_date("time_hour").alias("date")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(compared).alias("n_compared"),
        F.avg(F.when(compared, F.col("abs_error"))).alias("mae_model"),
        F.avg(F.abs(F.col(TARGET) - F.col("lag_1h_bikes"))).alias("mae_naive"))
    return daily.withColumn("mae_gain", F.col("mae_naive") - F.col("mae_model"))


def error_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    return score_last_90_days(spark, data_dir).groupBy("station_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"), F.avg("abs_error").alias("mae"),
        F.max("abs_error").alias("max_abs_error"), F.avg(TARGET).alias("mean_y"), F.avg(fc.PREDICTION).alias("mean_pred"))
