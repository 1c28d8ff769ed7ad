"""Next-hour forecast models: median filling, ridge, boosted trees and forest, scoring, errors.

All fitting runs on the distributed feature rows, by ``pyspark.ml`` or, for trees, ``models.boosting`` and ``models.forest``.
The only values that reach the driver are model parameters: the training medians of the features (one number
per feature), the label's spread used to express the ridge penalty, and the boosted trees.
"""

from __future__ import annotations

import json
import time
import uuid

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourlypanel.models import boosting, forest
from hourlypanel.operators.stats import exact_quantiles
from hourlypanel.schemas import MODEL_FEATURES, ONE_HOT_COLUMNS, SCOPE_LEVELS, TARGET
from hourlypanel.session import folder_entries

PREDICTION = "y_pred"

# Boosted trees: squared error, rate 0.08, at least 50 rows per leaf, 255 bins, seed 42.
BOOSTED_FULL = {"maxIter": 400, "stepSize": 0.08, "minInstancesPerNode": 50, "maxBins": 255, "maxDepth": 5, "seed": 42}
BOOSTED_SAMPLE = {**BOOSTED_FULL, "maxIter": 300}
# Forest: 200 trees of depth at most 20, every feature at each split, bootstrap rows, 32 bins, seed 42.
FOREST = {"numTrees": 200, "maxDepth": 20, "featureSubsetStrategy": "all", "bootstrap": True, "maxBins": 32, "seed": 42}
RIDGE_ALPHA = 1.0

# The form of saved models. Raise it when they hold something new, so that those in an older form are trained again.
STORED_FORM = 4


# ---------------------------------------------------------------- features

def median_table(train: DataFrame, features=MODEL_FEATURES) -> DataFrame:
    """Per feature over the training rows: non-null count and median (mean of the middle two)."""
    return exact_quantiles(train, features, [0.5], ["median"], name_col="feature")


def training_medians(train: DataFrame, features=MODEL_FEATURES) -> dict:
    """The medians as model parameters (one number per feature; null stays None)."""
    return {r["feature"]: r["median"] for r in median_table(train, features).collect()}


def fill_features(df: DataFrame, medians: dict, features=None) -> DataFrame:
    """Features as doubles with nulls replaced by the stored medians; refuses missing features.

    A feature without any training value has no median; it is filled with 0, which makes it
    constant on the training side, so ridge gives it no weight and trees never split on it:
    the same as leaving it out.
    """
    features = list(features or medians.keys())
    missing = [f for f in features if f not in df.columns]
    if missing:
        raise ValueError(f"input lacks model features: {missing}")
    filled = []
    for f in features:
        m = medians.get(f)
        fill = float(m) if m is not None else 0.0
        filled.append(F.coalesce(F.col(f).cast("double"), F.lit(fill)).alias(f"_f_{f}"))
    return df.select("*", *filled)


def assemble(df: DataFrame, features) -> DataFrame:
    assembler = VectorAssembler(inputCols=[f"_f_{f}" for f in features], outputCol="features", handleInvalid="keep")
    return assembler.transform(df)


def numeric_features(df: DataFrame, exclude=(TARGET, "time_hour", "date")) -> list:
    """Numeric columns usable as features: all numeric columns except target, time and date;
    ``station_id`` stays in as a number."""
    numeric = ("int", "bigint", "smallint", "tinyint", "double", "float")
    return [f.name for f in df.schema.fields
            if f.dataType.simpleString() in numeric and f.name not in set(exclude)]


def one_hot(df: DataFrame, col: str = "holiday_scope_final", levels=SCOPE_LEVELS, names=ONE_HOT_COLUMNS) -> DataFrame:
    """One 0/1 column per level (exact match), none dropped; a null level sets none."""
    for level, name in zip(levels, names):
        df = df.withColumn(name, F.when(F.col(col) == level, 1).otherwise(0).cast("int"))
    return df


def feature_scaling(filled: DataFrame, features=MODEL_FEATURES) -> dict:
    """Mean and population deviation of each filled feature; a constant has a deviation of exactly 0."""
    aggs = []
    for f in features:
        x = F.col(f"_f_{f}")
        std = F.when(F.max(x) > F.min(x), F.stddev_pop(x)).otherwise(F.lit(0.0))
        aggs.append(F.struct(F.avg(x).alias("mean"), std.alias("std")).alias(f))
    row = filled.agg(*aggs).first()
    return {f: row[f].asDict() for f in features}


# ---------------------------------------------------------------- fitting

def ridge_reg_param(train: DataFrame, alpha: float = RIDGE_ALPHA, label: str = TARGET) -> float:
    """MLlib's ``regParam`` that makes its objective the ridge objective used here.

    We minimise ``SSE + alpha * sum((beta_j * sd_j)^2)`` with population deviations ``sd_j``.
    MLlib's normal-equation solver with standardised features and label minimises
    ``SSE / (2n) + regParam / (2 sd_y) * sum((beta_j * sd_j)^2)``; both have the same optimum
    when ``regParam = alpha * sd_y / n``.
    """
    r = train.agg(F.count(F.lit(1)).alias("n"), F.stddev_pop(F.col(label).cast("double")).alias("sd")).first()
    n, sd = r["n"], r["sd"] or 0.0
    return float(alpha * sd / n) if n else 0.0


def fit_ridge(train: DataFrame, features, alpha: float = RIDGE_ALPHA, label: str = TARGET,
              scaling: dict | None = None) -> LinearRegressionModel:
    """Ridge regression on standardised features.

    With ``scaling`` (``feature_scaling`` of the same rows), features that are constant there are fitted as
    zeros, so that rounding in their variance can't give them a weight.
    """
    constant = [f for f, s in (scaling or {}).items() if s["std"] == 0]
    train = train.withColumns({f"_f_{f}": F.lit(0.0) for f in constant}) if constant else train
    lr = LinearRegression(featuresCol="features", labelCol=label, predictionCol=PREDICTION, solver="normal",
                          regParam=ridge_reg_param(train, alpha, label), elasticNetParam=0.0,
                          standardization=True, fitIntercept=True)
    return lr.fit(assemble(train, features))


def fit_boosted(train: DataFrame, features, params=None, label: str = TARGET) -> boosting.BoostedTrees:
    """Boosted trees; they draw no random numbers, so the seed changes nothing."""
    p = params or BOOSTED_FULL
    return boosting.fit(train, [f"_f_{f}" for f in features], label, rounds=p["maxIter"], rate=p["stepSize"],
                        depth=p["maxDepth"], least=p["minInstancesPerNode"], bins=p["maxBins"])


def fit_forest(train: DataFrame, features, params=None, label: str = TARGET) -> forest.Forest:
    """A forest of deep trees. It is grown while it is saved, so forecast with the saved one."""
    p = params or FOREST
    return forest.fit(train, [f"_f_{f}" for f in features], label, trees=p["numTrees"], depth=p["maxDepth"], bins=p["maxBins"], seed=p["seed"])


def predict(model, df: DataFrame, features, medians: dict) -> DataFrame:
    """Rows with ``y_pred``; features are aligned to the model's list and filled with its medians.

    A forest, whose trees are spread over tasks, gives the label and ``y_pred`` alone.
    """
    filled = fill_features(df, medians, features)
    if isinstance(model, forest.Forest):
        return model.forecast(filled, [f"_f_{f}" for f in features], TARGET, PREDICTION)
    if isinstance(model, boosting.BoostedTrees):
        scored = filled.withColumn(PREDICTION, model.column([F.col(f"_f_{f}") for f in features]))
    else:
        scored = model.transform(assemble(filled, features))
    return scored.drop("features", *[f"_f_{f}" for f in features])


def with_abs_error(df: DataFrame, label: str = TARGET) -> DataFrame:
    return df.withColumn("abs_error", F.abs(F.col(label) - F.col(PREDICTION)))


# ---------------------------------------------------------------- errors

def error_metrics(df: DataFrame, forecast: str = PREDICTION, label: str = TARGET, suffix: str = "") -> list:
    """Aggregates over rows where forecast and target are present: ``n_rows``, ``mae``, ``rmse``."""
    both = F.col(forecast).isNotNull() & F.col(label).isNotNull()
    err = F.when(both, F.col(label) - F.col(forecast))
    return [F.count_if(both).cast("bigint").alias(f"n_rows{suffix}"), F.avg(F.abs(err)).alias(f"mae{suffix}"),
            F.sqrt(F.avg(err * err)).alias(f"rmse{suffix}")]


def errors_by_forecast(df: DataFrame, forecasts: dict, label: str = TARGET, name_col: str = "forecast") -> DataFrame:
    """One row per forecast column: rows with both values, MAE and RMSE; one pass over ``df``."""
    aggs = [a for i, col in enumerate(forecasts.values()) for a in error_metrics(df, col, label, f"_{i}")]
    wide = df.agg(*aggs)
    arr = F.array(*[F.struct(F.lit(name).alias(name_col), F.col(f"n_rows_{i}").alias("n_rows"),
                             F.col(f"mae_{i}").alias("mae"), F.col(f"rmse_{i}").alias("rmse"))
                    for i, name in enumerate(forecasts)])
    return wide.select(F.explode(arr).alias("kv")).select("kv.*")


def segment_errors(df: DataFrame, segments, error: str = "abs_error") -> DataFrame:
    """Rows and MAE per (segment, value) for each non-null value of each segment column."""
    per = F.explode(F.array(*[F.struct(F.lit(s).alias("segment"), F.col(s).cast("int").alias("value"))
                              for s in segments]))
    long = df.select(per.alias("sv"), F.col(error).alias("e")).select("sv.segment", "sv.value", "e") \
        .where(F.col("value").isNotNull())
    return long.groupBy("segment", "value").agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"),
                                                F.avg("e").alias("mae"))


def feature_importance(model, features, k: int = 20, spark: SparkSession | None = None) -> DataFrame:
    """The ``k`` features that take most off a forest's squared error; all features sum to 1."""
    rows = sorted(zip(features, model.importance()), key=lambda t: (-t[1], t[0]))[:k]
    spark = spark or SparkSession.getActiveSession()
    return spark.createDataFrame([(i + 1, f, float(v)) for i, (f, v) in enumerate(rows)],
                                 "rank INT, feature STRING, importance DOUBLE")


# ---------------------------------------------------------------- storage

def save_model(model, path: str, features, medians: dict | None = None, scaling: dict | None = None) -> None:
    """Add a fitted model to the folder ``path``, its ordered feature names, medians and scaling beside it as JSON.

    Each save has a folder of its own, and it counts once the description, written last, is complete.
    """
    own = f"{path}/{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    spark = SparkSession.getActiveSession()
    if isinstance(model, (boosting.BoostedTrees, forest.Forest)):
        model.save(spark, f"{own}/model")
    else:
        model.write().save(f"{own}/model")
    meta = json.dumps({"features": list(features), "medians": medians or {}, "scaling": scaling or {},
                       "kind": type(model).__name__})
    spark.createDataFrame([(meta,)], "meta STRING").coalesce(1).write.text(f"{own}/meta")


def _newest(spark: SparkSession, path: str) -> str | None:
    for name, _, _ in reversed(folder_entries(spark, path)):
        if any(n == "_SUCCESS" for n, _, _ in folder_entries(spark, f"{path}/{name}/meta")):
            return f"{path}/{name}"
    return None


def _newest_with_notes(spark: SparkSession, path: str) -> tuple[str, dict]:
    own = _newest(spark, path)
    if own is None:
        raise FileNotFoundError(f"no saved model in {path}")
    return own, json.loads(spark.read.text(f"{own}/meta").first()[0])


def load_model(spark: SparkSession, path: str):
    """The newest model saved in ``path`` with its feature list and medians."""
    own, meta = _newest_with_notes(spark, path)
    trees = {"BoostedTrees": boosting.BoostedTrees, "Forest": forest.Forest}
    if meta["kind"] in trees:
        model = trees[meta["kind"]].load(spark, f"{own}/model")
    else:
        model = LinearRegressionModel.load(f"{own}/model")
    return model, meta["features"], meta["medians"]


def ridge_weights(spark: SparkSession, path: str) -> DataFrame:
    """What a saved ridge model holds, one row per feature in its order.

    ``coefficient`` is the weight of the standardised feature, and ``intercept`` the forecast where every
    feature is at its mean. A feature without training values has only its coefficient, 0.
    """
    own, meta = _newest_with_notes(spark, path)
    model, medians = LinearRegressionModel.load(f"{own}/model"), meta["medians"]
    rows, intercept = [], float(model.intercept)
    for position, (f, weight) in enumerate(zip(meta["features"], model.coefficients.toArray().tolist()), 1):
        mean, std = meta["scaling"][f]["mean"], meta["scaling"][f]["std"]
        intercept += weight * mean if std else 0.0
        known = medians[f] is not None
        rows.append((position, f, medians[f], mean if known else None, std if known else None, weight * std if std else 0.0))
    schema = "position INT, feature STRING, fill_value DOUBLE, mean DOUBLE, std DOUBLE, coefficient DOUBLE"
    return spark.createDataFrame(rows, schema).withColumn("intercept", F.lit(intercept))


def model_exists(spark: SparkSession, path: str) -> bool:
    return _newest(spark, path) is not None
