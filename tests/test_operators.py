"""Operators on small hand-built frames with odd rows, checked against worked examples and
brute-force computations in plain Python."""

import datetime as dt
import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from hourlypanel.functions.holidays import easter_sunday, holiday_dimension_for_years
from hourlypanel.functions.timeparts import local_hour_from_epoch
from hourlypanel.models import forecast as fc
from hourlypanel.models import splits
from hourlypanel.operators import dedup, quality, sampling, stats
from hourlypanel.sources import calendar as cal

T0 = dt.datetime(2024, 1, 1, 0, 0)


def hour(h):
    return T0 + dt.timedelta(hours=h)


def test_weighted_dedup_examples(spark):
    rows = [(1, hour(0), 10.0, 1), (1, hour(0), 20.0, 3), (2, hour(0), 4.0, 0), (2, hour(0), 6.0, None),
            (3, hour(0), None, None)]
    df = spark.createDataFrame(rows, "station_id BIGINT, time_hour TIMESTAMP_NTZ, bikes_available_mean DOUBLE, "
                                     "obs_count BIGINT")
    out = {r["station_id"]: r for r in dedup.dedup_weighted(df, measures=["bikes_available_mean"]).collect()}
    assert out[1]["bikes_available_mean"] == pytest.approx(17.5) and out[1]["obs_count"] == 4
    assert out[2]["bikes_available_mean"] == pytest.approx(5.0) and out[2]["obs_count"] == 0
    assert out[3]["bikes_available_mean"] is None and out[3]["obs_count"] == 0


def test_dedup_first_is_idempotent_and_any_mixes_rows(spark):
    rows = [(1, hour(0), None, 5, "202401", 2), (1, hour(0), 7.0, None, "202401", 1), (1, hour(0), 9.0, 3, "202312", 9)]
    df = spark.createDataFrame(rows, "station_id BIGINT, time_hour TIMESTAMP_NTZ, bikes_available_mean DOUBLE, "
                                     "obs_count BIGINT, part_month STRING, row_no BIGINT")
    first = dedup.dedup_first(df)
    assert first.collect()[0]["part_month"] == "202312"
    assert sorted(dedup.dedup_first(first).collect()) == sorted(first.collect())
    per_part = dedup.dedup_first(df, within="part_month")
    assert per_part.count() == 2
    anyv = dedup.dedup_any(df.where(F.col("part_month") == "202401"), cols=["bikes_available_mean", "obs_count"])
    r = anyv.collect()[0]
    assert (r["bikes_available_mean"], r["obs_count"]) == (7.0, 5)


def test_local_hour_clock_changes(spark):
    # 2024-10-27 00:30 and 01:30 UTC both read 02:xx in Madrid; 2024-03-31 01:30 UTC reads 03:30.
    epochs = [1729989000, 1729992600, 1711848600, 0]
    df = spark.createDataFrame([(e,) for e in epochs], "e BIGINT").select(local_hour_from_epoch("e").alias("t"))
    got = [r["t"] for r in df.collect()]
    assert got[0] == got[1] == dt.datetime(2024, 10, 27, 2, 0)
    assert got[2] == dt.datetime(2024, 3, 31, 3, 0)
    assert got[3] == dt.datetime(1970, 1, 1, 1, 0)


def test_easter_and_holiday_calendar(spark):
    years = spark.createDataFrame([(2019,), (2024,), (2025,)], "y INT")
    got = [r[0] for r in years.select(easter_sunday(F.col("y"))).orderBy(F.col("y")).collect()]
    assert got == [dt.date(2019, 4, 21), dt.date(2024, 3, 31), dt.date(2025, 4, 20)]
    h = {r["date"]: r for r in holiday_dimension_for_years(spark, 2024, 2024).collect()}
    assert len(h) == 16
    assert h[dt.date(2024, 3, 29)]["scope"] == "catalunya"
    assert h[dt.date(2024, 5, 20)]["scope"] == "city"
    assert h[dt.date(2024, 12, 25)]["scope"] == "spain"


def test_calendar_parsing_odd_files(spark):
    # Made-up calendar files for the test: CRLF lines, a folded summary, escaped commas, a
    # Latin-1 file, an event without SUMMARY, one without DTSTART and an HTML page.
    utf8 = ("BEGIN:VCALENDAR\r\nBEGIN:VEVENT\r\nDTSTART;VALUE=DATE:20240101\r\nSUMMARY:Any\r\n  Nou\\, festa \r\n"
            "END:VEVENT\r\nBEGIN:VEVENT\r\nDTSTART:2024-01-06\r\nEND:VEVENT\r\nBEGIN:VEVENT\r\nSUMMARY:Sense data\r\n"
            "END:VEVENT\r\nEND:VCALENDAR\r\n").encode("utf-8")
    latin = "BEGIN:VEVENT\nDTSTART:20241225T000000Z\nSUMMARY:Navidad ñ\nEND:VEVENT\n".encode("latin-1")
    html = b"<html><body>error</body></html>"
    files = spark.createDataFrame([("file:/x/fest_ca_2024.ics", bytearray(utf8)), ("file:/x/fest_es_2024.ics", bytearray(latin)),
                                   ("file:/x/download.ics", bytearray(html))], "path STRING, content BINARY")
    ev = sorted((r["date"], r["name"], r["lang"]) for r in cal.parse_events(files).collect())
    assert ev == [(dt.date(2024, 1, 1), "Any Nou, festa", "ca"), (dt.date(2024, 1, 6), "", "ca"),
                  (dt.date(2024, 12, 25), "Navidad ñ", "es")]


def test_quantiles_and_describe(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (None,)], "x DOUBLE")
    q = stats.exact_quantiles(df, ["x"], [0.5], ["p50"]).collect()[0]
    assert q["n_values"] == 4 and q["p50"] == pytest.approx(2.5)
    d = stats.describe(df, ["x"]).collect()[0]
    assert d["count"] == 4 and d["q25"] == pytest.approx(1.75) and d["std"] == pytest.approx(np.std([1, 2, 3, 4], ddof=1))
    empty = stats.exact_quantiles(df.where("x > 10"), ["x"], [0.5], ["p50"]).collect()[0]
    assert empty["n_values"] == 0 and empty["p50"] is None


def test_quantiles_and_ranks_over_many_slices(spark):
    """Frequent values, an outlier and ties, against a direct computation."""
    rnd = random.Random(3)
    rows = [(0.0 if rnd.random() < 0.6 else round(rnd.gauss(0, 3), 2), round(rnd.gauss(5, 1), 1)) for _ in range(3000)]
    rows += [(1e6, 4.0), (None, 7.0)]
    df = spark.createDataFrame(rows, "a DOUBLE, b DOUBLE")
    full = pd.DataFrame(rows, columns=["a", "b"])
    for r in stats.exact_quantiles(df, ["a", "b"]).collect():
        want = full[r["column_name"]].dropna().quantile(stats.PERCENTILES).tolist()
        assert [r[n] for n in stats.PERCENTILE_NAMES] == pytest.approx(want)
    out = {(r["col_a"], r["col_b"]): r["rho"] for r in stats.spearman_matrix(df, ["a", "b"]).collect()}
    ranks = full.dropna().rank()
    assert out[("a", "b")] == pytest.approx(ranks["a"].corr(ranks["b"]))


def test_approx_quantiles_rank_error(spark):
    rnd = random.Random(7)
    vals = [rnd.gauss(0, 1) for _ in range(5000)]
    df = spark.createDataFrame([(v,) for v in vals], "x DOUBLE")
    out = stats.approx_quantiles(df, ["x"]).collect()[0]
    s = sorted(vals)
    for p, name in zip(stats.PERCENTILES, stats.PERCENTILE_NAMES):
        target = math.ceil(p * len(s))
        lo, hi = s[max(0, int(target - 0.001 * len(s)) - 1)], s[min(len(s) - 1, int(target + 0.001 * len(s)) - 1)]
        assert lo <= out[name] <= hi


def test_spearman_example(spark):
    rows = [(1.0, 3.0), (2.0, None), (3.0, 1.0), (4.0, None), (5.0, 9.0), (6.0, 4.0)]
    df = spark.createDataFrame(rows, "a DOUBLE, b DOUBLE")
    out = {(r["col_a"], r["col_b"]): r for r in stats.spearman_matrix(df, ["a", "b"]).collect()}
    assert out[("a", "b")]["n_pairs"] == 4 and out[("a", "b")]["rho"] == pytest.approx(0.6)
    assert out[("b", "a")]["rho"] == pytest.approx(0.6)
    assert out[("a", "a")]["rho"] == pytest.approx(1.0)


def test_pearson_constant_side_is_null(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "a DOUBLE, b DOUBLE")
    out = {(r["col_a"], r["col_b"]): r["r"] for r in stats.pearson_matrix(df, ["a", "b"]).collect()}
    assert out[("a", "b")] is None and out[("a", "a")] == pytest.approx(1.0)


def test_rain_bins_edges(spark):
    rows = [(0.1, 10.0), (1.0, 20.0), (101.0, 30.0), (0.0, 40.0), (None, 50.0)]
    df = spark.createDataFrame(rows, "precipitation DOUBLE, bikes_available_mean DOUBLE")
    out = {r["label"]: (r["n_rows"], r["mean_bikes"]) for r in stats.binned_mean(spark, df).collect()}
    assert out["0-0.1"] == (1, 10.0) and out["0.5-1"] == (1, 20.0) and out["0"] == (1, 40.0)
    assert out["5-100"] == (0, None) and len(out) == 7


def test_capped_histogram_constant_and_bins(spark):
    const = spark.createDataFrame([(5,), (5,), (5,)], "n BIGINT")
    rows = stats.capped_histogram(const, "n").collect()
    assert [(r["bin"], r["n_stations"]) for r in rows] == [(0, 3)]
    spread = spark.createDataFrame([(i,) for i in range(101)], "n BIGINT")
    hist = sorted((r["bin"], r["n_stations"]) for r in stats.capped_histogram(spread, "n").collect())
    assert len(hist) == 50 and sum(n for _, n in hist) == 101


def test_smallest_k_matches_sort(spark):
    rnd = random.Random(3)
    keys = [(rnd.randint(1, 40), hour(rnd.randint(0, 2000))) for _ in range(3000)]
    df = spark.createDataFrame(list(set(keys)), "station_id BIGINT, time_hour TIMESTAMP_NTZ")
    hashed = df.select("station_id", "time_hour", sampling.key_hash("42").alias("h"))
    brute = sorted(r["h"] for r in hashed.collect())
    for k in [0, 1, 17, 500, len(brute), len(brute) + 5]:
        got = sorted(r["h"] for r in sampling.hash_sample(df, k).collect())
        assert got == brute[:k]


def test_sample_n_and_stratified_counts(spark):
    df = spark.createDataFrame([(s, hour(h), int(h % 10 == 0)) for s in range(1, 4) for h in range(100)],
                               "station_id BIGINT, time_hour TIMESTAMP_NTZ, hol INT")
    a = sampling.sample_n(df, 50, seed=1)
    assert a.count() == 50 and a.distinct().count() == 50
    assert sorted(a.collect()) == sorted(sampling.sample_n(df, 50, seed=1).collect())
    assert sampling.sample_n(df, 10_000).count() == 300
    st = sampling.stratified_sample(df, F.col("hol") == 1, total=10, quota=3)
    counts = {r["stratum"]: r["count"] for r in st.groupBy("stratum").count().collect()}
    assert counts == {"holiday": 3, "other": 7}
    few = sampling.stratified_sample(df.where("hol = 0 or station_id = 1").limit(105), F.col("hol") == 1, 200, 3)
    assert few.where("stratum = 'holiday'").count() <= 3


def test_stratified_examples(spark):
    def make(h, o):
        rows = [(i, hour(i), 1) for i in range(h)] + [(i, hour(10_000 + i), 0) for i in range(o)]
        return spark.createDataFrame(rows, "station_id BIGINT, time_hour TIMESTAMP_NTZ, hol INT")
    for (h, o), want in [((1, 100), {"holiday": 1, "other": 9}), ((100, 2), {"holiday": 3, "other": 2})]:
        st = sampling.stratified_sample(make(h, o), F.col("hol") == 1, total=10, quota=3)
        assert {r["stratum"]: r["count"] for r in st.groupBy("stratum").count().collect()} == want


def test_time_splits_examples(spark):
    ten = spark.createDataFrame([(1, hour(h)) for h in range(10)], "station_id BIGINT, time_hour TIMESTAMP_NTZ")
    q = splits.split_by_time(ten, 0.8, "quantile").collect()
    assert q[0]["cut"] == hour(7) and sum(r["side"] == "train" for r in q) == 7
    i = splits.split_by_time(ten, 0.8, "index").collect()
    assert i[0]["cut"] == hour(8) and sum(r["side"] == "train" for r in i) == 8
    grid = spark.createDataFrame([(s, hour(h)) for s in (1, 2, 3) for h in range(4)],
                                 "station_id BIGINT, time_hour TIMESTAMP_NTZ")
    assert splits.split_by_time(grid, 0.8, "index").where("side = 'train'").count() == 9
    pos = splits.split_by_position(grid, 0.85).collect()
    train = [r for r in pos if r["side"] == "train"]
    assert len(train) == 10 and {r["time_hour"] for r in pos if r["side"] == "test"} == {hour(3)}


def test_quality_counts(spark):
    rows = [(1, hour(0)), (1, hour(0)), (1, hour(0)), (1, None), (1, None), (2, None), (2, hour(1))]
    df = spark.createDataFrame(rows, "station_id BIGINT, time_hour TIMESTAMP_NTZ")
    rep = quality.duplicate_report(df).collect()[0]
    assert (rep["rows_total"], rep["rows_in_dup_groups"], rep["dup_keys"]) == (7, 5, 2)
    sur = quality.surplus_rows(df).collect()[0]
    assert (sur["rows"], sur["distinct_keys"], sur["surplus_rows"]) == (7, 4, 3)
    assert quality.repeated_keys(df).collect()[0][0] == 2
    empty = quality.duplicate_report(df.where("false")).collect()[0]
    assert empty["pct_rows_in_dup_groups"] == 0.0


def test_ridge_matches_closed_form(spark):
    rnd = np.random.default_rng(5)
    n = 400
    x = rnd.normal(size=(n, 3)) * [1.0, 10.0, 0.1] + [0.0, 5.0, 1.0]
    x[:, 2] = 2.0  # a constant feature adds nothing
    y = 1.5 * x[:, 0] - 0.3 * x[:, 1] + rnd.normal(size=n)
    df = spark.createDataFrame([tuple(map(float, r)) + (float(t),) for r, t in zip(x, y)], "a DOUBLE, b DOUBLE, c DOUBLE, y DOUBLE")
    feats = ["a", "b", "c"]
    med = {f: 0.0 for f in feats}
    model = fc.fit_ridge(fc.fill_features(df, med, feats), feats, alpha=1.0, label="y")
    # Brute force: centred, standardised by population deviation, penalty on standardised coefficients.
    xs = x[:, :2]
    mu, sd = xs.mean(0), xs.std(0)
    z = (xs - mu) / sd
    beta = np.linalg.solve(z.T @ z + np.eye(2), z.T @ (y - y.mean()))
    coef = beta / sd
    assert np.allclose(model.coefficients.toArray()[:2], coef, rtol=1e-6, atol=1e-8)
    assert abs(model.coefficients.toArray()[2]) < 1e-9
    assert model.intercept == pytest.approx(y.mean() - coef @ mu, rel=1e-6)


def test_fill_features_refuses_missing(spark):
    df = spark.createDataFrame([(1.0,)], "a DOUBLE")
    with pytest.raises(ValueError):
        fc.fill_features(df, {"a": 0.0, "b": 1.0})


def test_complement_value_counts_and_numeric_features(spark):
    df = spark.createDataFrame([(1, hour(0), "a"), (1, hour(1), None), (2, hour(0), "a")],
                               "station_id BIGINT, time_hour TIMESTAMP_NTZ, tag STRING")
    drawn = df.where("station_id = 2")
    rest = sampling.complement(df, drawn)
    assert rest.count() == 2 and rest.where("station_id = 2").count() == 0
    counts = [(r["tag"], r["n_rows"]) for r in stats.value_counts(df, "tag").collect()]
    assert counts == [("a", 2), (None, 1)]
    assert fc.numeric_features(df) == ["station_id"]
