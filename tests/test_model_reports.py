"""Ridge reports agree with each other, and samples keep their size and rows, on the landed tables."""

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from hourlypanel.jobs import inputs, modeling, reports
from hourlypanel.models import forecast as fc
from hourlypanel.models import splits
from hourlypanel.schemas import MODEL_FEATURES


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.01")


def test_ridge_reports_agree(spark, small):
    metrics = modeling.ridge_metrics(spark, small).collect()[0]
    preds = modeling.train_ridge_forecast(spark, small)
    split = modeling.split_time_quantile(spark, small)
    assert preds.count() == metrics["n_test"] == split.where("side = 'test'").count()
    assert metrics["n_train"] == split.where("side = 'train'").count() and metrics["n_features"] == 30
    assert metrics["rmse"] >= metrics["mae"]
    comparison = {r["model"]: r for r in modeling.model_comparison(spark, small).collect()}
    assert set(comparison) == {"ridge", "naive_lag_1h", "naive_roll3h", "naive_current"}
    assert comparison["ridge"]["mae"] == pytest.approx(metrics["mae"])
    assert comparison["ridge"]["n_rows"] == metrics["n_test"]
    by_hour = modeling.error_by_hour(spark, small).agg(F.sum("n_rows")).collect()[0][0]
    assert by_hour == metrics["n_test"]
    seg = modeling.segment_errors(spark, small).groupBy("segment").agg(F.sum("n_rows").alias("n")).collect()
    assert {r["segment"] for r in seg} == {"holiday_any", "is_heavy_rain", "is_weekend", "is_windy"}
    assert all(r["n"] == metrics["n_test"] for r in seg)


def test_ridge_is_saved_and_predicts_the_same(spark, small):
    first = {(r["station_id"], r["time_hour"]): r["y_pred"] for r in modeling.train_ridge_forecast(spark, small).collect()}
    path = modeling.model_path(spark, small, "ridge", {"alpha": fc.RIDGE_ALPHA})
    model, features, medians = fc.load_model(spark, path)
    assert features == MODEL_FEATURES and set(medians) == set(MODEL_FEATURES)
    test = splits.split_by_time(inputs.features(spark, small), 0.8, "quantile", keep=inputs.features(spark, small).columns)
    again = fc.predict(model, test.where("side = 'test'"), features, medians)
    assert {(r["station_id"], r["time_hour"]): r["y_pred"] for r in again.collect()} == pytest.approx(first)


def _ridge_by_hand(train, test, features=MODEL_FEATURES):
    """Medians, scaling, weights, constant and forecasts of a ridge regression with penalty 1, by linear algebra."""
    x, y = train[features].astype(float), train["y_bikes_tplus1"].to_numpy()
    fill = x.median()
    x = x.fillna(fill).fillna(0.0)
    std = x.std(ddof=0).where(x.max() > x.min(), 0.0)
    scale = std.where(std > 0, np.inf)
    z = ((x - x.mean()) / scale).to_numpy()
    weights = np.linalg.solve(z.T @ z + np.eye(z.shape[1]), z.T @ (y - y.mean()))
    later = (test[features].astype(float).fillna(fill).fillna(0.0) - x.mean()) / scale
    return fill, x.mean(), std, weights, y.mean(), later.to_numpy() @ weights + y.mean()


def test_saved_ridge_weights_equal_linear_algebra(spark, small):
    rows = splits.split_by_time(inputs.features(spark, small), 0.8, "quantile", keep=inputs.features(spark, small).columns).toPandas()
    fill, mean, std, weights, constant, _ = _ridge_by_hand(rows[rows.side == "train"], rows[rows.side == "test"])
    got = modeling.ridge_model_coefficients(spark, small).toPandas().sort_values("position")
    assert list(got.feature) == MODEL_FEATURES and list(got.position) == list(range(1, 31))
    for column, want in (("fill_value", fill), ("mean", mean), ("std", std), ("coefficient", weights)):
        np.testing.assert_allclose(got[column], want, rtol=1e-6, atol=1e-7)
    np.testing.assert_allclose(got.intercept, constant, rtol=1e-9)


def test_yearly_backtest_equals_linear_algebra(spark, small):
    rows = inputs.features(spark, small).toPandas()
    year = rows["time_hour"].dt.year
    got = {r.test_year: r for r in modeling.ridge_yearly_backtest(spark, small).collect()}
    assert sorted(got) == sorted(year.unique())[1:]
    for y, r in got.items():
        train, test = rows[year < y], rows[year == y]
        error = test["y_bikes_tplus1"] - _ridge_by_hand(train, test)[-1]
        naive = (test["y_bikes_tplus1"] - test["lag_1h_bikes"]).abs().mean()
        assert (r.n_train, r.n_test) == (len(train), len(test))
        assert (r.mae, r.rmse, r.naive_mae) == pytest.approx((error.abs().mean(), (error ** 2).mean() ** 0.5, naive), rel=1e-6)


def test_errors_of_unseen_stations_equal_linear_algebra(spark, small):
    rows = inputs.features(spark, small).toPandas()
    fold, features = rows.station_id % 5, [f for f in MODEL_FEATURES if f != "station_id"]
    got = {r.fold: r for r in modeling.ridge_unseen_stations(spark, small).collect()}
    assert set(got) == set(fold.unique()) and len(features) == 29
    for k, r in got.items():
        train, test = rows[fold != k], rows[fold == k]
        error = test["y_bikes_tplus1"] - _ridge_by_hand(train, test, features)[-1]
        naive = (test["y_bikes_tplus1"] - test["lag_1h_bikes"]).abs().mean()
        assert (r.n_stations, r.n_train, r.n_test) == (test.station_id.nunique(), len(train), len(test))
        assert (r.mae, r.rmse, r.naive_mae) == pytest.approx((error.abs().mean(), (error ** 2).mean() ** 0.5, naive), rel=1e-6)


def test_models_belong_to_the_tables_they_were_trained_on(spark, tmp_path):
    (tmp_path / "a.parquet").write_bytes(b"1")
    before = modeling.model_path(spark, str(tmp_path), "ridge", {})
    assert modeling.model_path(spark, str(tmp_path), "ridge", {}) == before
    (tmp_path / "b.parquet").write_bytes(b"22")
    assert modeling.model_path(spark, str(tmp_path), "ridge", {}) != before


def test_tree_models_and_scoring(spark, small, monkeypatch):
    """All tree reports with few trees: sizes, errors below the previous-hour forecast, reuse of the saved model."""
    monkeypatch.setattr(fc, "BOOSTED_FULL", {**fc.BOOSTED_FULL, "maxIter": 20, "stepSize": 0.3})
    monkeypatch.setattr(fc, "BOOSTED_SAMPLE", {**fc.BOOSTED_SAMPLE, "maxIter": 2})
    monkeypatch.setattr(fc, "FOREST", {**fc.FOREST, "numTrees": 3, "maxDepth": 5})
    n = inputs.features(spark, small).count()
    boosted = modeling.train_boosted_forecast(spark, small).collect()[0]
    assert boosted["n_train"] + boosted["n_test"] == n and boosted["rmse"] >= boosted["mae"] > 0
    naive = {r["forecast"]: r["mae"] for r in modeling.naive_baseline_errors(spark, small).collect()}
    assert boosted["mae"] < naive["lag_1h"]
    sample = modeling.train_boosted_sample_preset(spark, small).collect()[0]
    assert sample["n_train"] + sample["n_test"] == n and sample["cut"] is not None
    forest = modeling.train_forest_forecast(spark, small).collect()[0]
    assert 0 < forest["n_train"] + forest["n_test"] <= n and forest["n_features"] == len(modeling.FOREST_FEATURES)
    importance = modeling.forest_feature_importance(spark, small, k=5).collect()
    assert [r["rank"] for r in importance] == [1, 2, 3, 4, 5]
    assert all(a["importance"] >= b["importance"] for a, b in zip(importance, importance[1:]))

    monkeypatch.setattr(modeling, "train_boosted_forecast", None)  # scoring must use the saved model
    scored = modeling.score_last_90_days(spark, small).toPandas()
    assert len(scored) and (scored["time_hour"].max() - scored["time_hour"].min()).days <= 90
    drift = modeling.model_scoring_drift(spark, small).toPandas()
    assert drift["n_rows"].sum() == len(scored) and drift["date"].is_unique
    compared = scored[scored["lag_1h_bikes"].notna()]
    assert drift["n_compared"].sum() == len(compared)
    assert (drift["mae_gain"] * drift["n_compared"]).sum() == pytest.approx(
        ((compared["y_bikes_tplus1"] - compared["lag_1h_bikes"]).abs() - compared["abs_error"]).sum())
    coming = modeling.forecast_next_hour(spark, small).toPandas().set_index("station_id")
    panel = inputs.gold_plus(spark, small).toPandas()
    assert coming["time_hour"].to_dict() == panel.groupby("station_id")["time_hour"].max().to_dict()
    assert coming["y_pred"].notna().all()
    enriched = modeling.enrich_predictions(spark, small)
    assert enriched.count() == len(scored) and {"date", "is_rain", "is_heavy_rain_bi", "is_windy_bi"} <= set(enriched.columns)
    stations = modeling.error_by_station(spark, small).toPandas().set_index("station_id")
    assert stations["n_rows"].sum() == len(scored)
    assert stations["mae"].to_dict() == pytest.approx(scored.groupby("station_id")["abs_error"].mean().to_dict(), nan_ok=True)


def test_random_sample_size_and_rows(spark, small):
    gold = inputs.gold(spark, small)
    n = gold.count()
    for size in (100, n + 10):
        sample = reports.random_sample(spark, small, n=size)
        assert sample.count() == min(size, n)
        assert sample.columns == gold.columns
        assert sample.exceptAll(gold).count() == 0
    assert sorted(reports.random_sample(spark, small, n=100).collect()) == \
        sorted(reports.random_sample(spark, small, n=100).collect())


def test_stratified_sample_on_panel(spark, data_root):
    d = os.path.join(data_root, "sf0.1")
    gp = inputs.gold_plus(spark, d)
    holiday = F.greatest("is_holiday_city", "is_holiday_catalunya", "is_holiday_spain") == 1
    h, o = gp.where(holiday).count(), gp.where(~holiday).count()
    out = reports.stratified_holiday_sample(spark, d, total=1000, quota=300)
    got = {r["stratum"]: r["count"] for r in out.groupBy("stratum").count().collect()}
    n_h = min(300, h)
    n_o = min(700, o) if n_h + min(700, o) >= 1000 else min(o, 1000 - n_h)
    assert got.get("holiday", 0) == n_h and got.get("other", 0) == n_o
    assert out.drop("stratum").exceptAll(gp).count() == 0


def test_approximate_reports_within_rank_error(spark, small):
    exact = {r["column_name"]: r for r in reports.measure_percentiles(spark, small).collect()}
    approx = {r["column_name"]: r for r in reports.approx_measure_percentiles(spark, small).collect()}
    gold = inputs.gold(spark, small)
    for col, row in approx.items():
        assert row["n_values"] == exact[col]["n_values"]
        values = sorted(r[0] for r in gold.select(col).where(F.col(col).isNotNull()).collect())
        n = len(values)
        for p, name in [(0.01, "p01"), (0.05, "p05"), (0.5, "p50"), (0.95, "p95"), (0.99, "p99")]:
            target = math.ceil(p * n)
            lo = values[max(0, math.floor(target - 0.001 * n) - 1)]
            hi = values[min(n - 1, math.ceil(target + 0.001 * n) - 1)]
            assert lo <= row[name] <= hi
