"""Worked examples of landed inputs that are easy to get wrong. All rows are made up for the tests."""

import datetime as dt
import json
import tempfile

from pyspark.sql import functions as F

import oracle
from hourlypanel.jobs import inputs, panel, pipeline
from hourlypanel.operators import stats
from hourlypanel.operators.rollup import means_of_polls
from hourlypanel.operators.windows import outages, zero_episodes
from hourlypanel.plans import gold as layers
from hourlypanel.plans import incremental
from hourlypanel.sources import feed, parts, weather


def test_incremental_gold_takes_a_month_that_lands_later(spark, data_root):
    d = f"{data_root}/sf0.001"
    rows, hours, dates = inputs.hourly_parts(spark, d), inputs.weather(spark, d), inputs.holiday_dates(spark, d)
    first, second = sorted(r[0] for r in rows.groupBy("part_month").count().orderBy(F.desc("count")).limit(2).collect())
    root = f"{tempfile.mkdtemp(prefix='later-')}/state"
    incremental.run_incremental(spark, rows.where(F.col("part_month") == first), hours, dates, root=root)
    both = rows.where(F.col("part_month").isin(first, second))
    got = incremental.run_incremental(spark, both, hours, dates, root=root)
    want = layers.finalize_gold(both, hours, dates)
    oracle.assert_same_rows(got, want.toPandas(), keys=["station_id", "time_hour"], rel=1e-9, abs_=1e-9)


def test_constant_column_has_no_correlation(spark):
    df = spark.range(23).select(F.lit(21.3).alias("a"), (F.col("id") * 0.7).alias("b")).repartition(4)
    r = {(x.col_a, x.col_b): x.r for x in stats.pearson_matrix(df, ["a", "b"]).collect()}
    assert r["a", "b"] is None and r["a", "a"] is None and r["b", "b"] == 1


def test_payload_with_text_after_its_object_is_not_valid(spark):
    payloads = ['{"a": 1}', ' {"a": [1]} ', '{"a": 1} x', '{"a": 1}]', '{"a": 1}}', '{"a": 1},{"b": 2}', "[1]", "", None]
    df = spark.createDataFrame([(f"station_status_primary_{k}.json", p) for k, p in enumerate(payloads)], "file_name string, payload string")
    valid = {r.file_name[-6]: r.is_valid_json for r in feed.catalog(df).collect()}
    assert [valid[str(k)] for k in range(len(payloads))] == [True, True] + [False] * 7


def test_values_on_a_bin_edge_fall_into_the_bin_above(spark):
    df = spark.createDataFrame([(0,), (633,), *[(2110,)] * 98], "n long")
    bins = {r.bin: r for r in stats.capped_histogram(df, "n").collect()}
    assert bins[15].bin_lo <= 633 < bins[15].bin_hi and bins[15].n_stations == 1


def test_repeated_hour_comes_from_the_lowest_place_when_fetched_together(spark):
    at = dt.datetime(2024, 1, 1)
    kind = "file_name string, fetched_at timestamp, hourly struct<time:array<string>,t:array<double>>"
    df = spark.createDataFrame([("a", at, (["2023-01-01T01:00", "2023-01-01T00:00"], [1.0, 2.0])),
                                ("b", at, (["2023-01-01T00:00"], [3.0]))], kind)
    got = {r.time_hour.hour: r.t for r in weather.weather_dimension(df, ["t"]).collect()}
    assert got == {0: 3.0, 1: 1.0}


def test_exports_with_different_headers_are_read_together(spark, tmp_path):
    (tmp_path / "estat_2021_01.csv").write_text("station_id,last_reported,num\n5,1609459260.0,1\n5,1609459320,2\n")
    (tmp_path / "info_2021_02.csv").write_text("name,station_id\nPlaza,7\n")
    got = parts.read_status_csv(spark, str(tmp_path)).orderBy("source_file", "line_no").collect()
    assert [(r.source_file, r.station_id, r.last_reported) for r in got] == [
        ("estat_2021_01.csv", 5, 1609459260), ("estat_2021_01.csv", 5, 1609459320), ("info_2021_02.csv", 7, None)]


def test_part_files_without_row_numbers_keep_their_order(spark, tmp_path):
    for month, stations in (("2021_02", [9, 3, 5]), ("2021_01", [8, 2])):
        spark.createDataFrame([(s,) for s in stations], "station_id long").coalesce(1).write.parquet(f"{tmp_path}/part_{month}")
    got = parts.read_parts_files(spark, [f"{tmp_path}/part_2021_02", f"{tmp_path}/part_2021_01"]).orderBy("part_month", "row_no").collect()
    assert [(r.part_month, r.station_id) for r in got] == [("202101", 8), ("202101", 2), ("202102", 9), ("202102", 3), ("202102", 5)]


def test_outages_leave_out_the_hour_that_clocks_skip(spark):
    hours = [(1, "2024-03-31 01:00"), (1, "2024-03-31 03:00"), (1, "2024-03-31 06:00"), (2, "2024-03-30 23:00"), (2, "2024-03-31 04:00")]
    df = spark.createDataFrame(hours, "station_id long, t string").selectExpr("station_id", "cast(t as timestamp_ntz) time_hour")
    got = sorted((r.station_id, r.last_hour.hour, r.next_hour.hour, r.missing_hours) for r in outages(df).collect())
    assert got == [(1, 3, 6, 2), (2, 23, 4, 3)]


def test_holiday_calendar_covers_the_years_of_the_parts(spark, data_root):
    rows = panel.holiday_dimension(spark, f"{data_root}/sf0.001").collect()
    names = {str(r.date): (r.scope, r.name) for r in rows}
    assert len(rows) == 112 and names["2024-04-01"] == ("catalunya", "Lunes de Pascua") and names["2024-05-20"][0] == "city"


def test_exports_become_the_dashboard_table(spark, data_root, tmp_path):
    """Two reports lie in one hour but in different exports; the export without report times is skipped."""
    exports, out = tmp_path / "exports", tmp_path / "out"
    exports.mkdir()
    (exports / "estat_2021_01.csv").write_text("station_id,last_reported,bikes_available\n5,1612130400,4\n5,1612130460,6\n")
    (exports / "estat_2021_02.csv").write_text("bikes_available,station_id,docks_available,last_reported\n8,5,1,1612130520\n2,5,,1612134000\n")
    (exports / "info_2021_02.csv").write_text("name,station_id\nPlaza,7\n")
    got = pipeline.exports_to_dashboard(spark, str(exports), f"{data_root}/sf0.001", str(out)).orderBy("time_hour").collect()
    assert [(r.station_id, r.time_hour, r.bikes_available_mean, r.docks_available_mean, r.obs_count, r.lag_1h_bikes) for r in got] == [
        (5, dt.datetime(2021, 1, 31, 23), 6.0, 1.0, 3, None), (5, dt.datetime(2021, 2, 1, 0), 2.0, None, 1, 6.0)]
    manifest = {r.source_file: r.status for r in spark.read.parquet(f"{out}/manifest").collect()}
    assert manifest == {"estat_2021_01.csv": "ok", "estat_2021_02.csv": "ok", "info_2021_02.csv": "skipped_schema"}


def test_episodes_go_on_over_days_and_exports(spark):
    day = 86_400
    reports = [(1, 10, 0.0, "a"), (1, day - 5, 0.0, "a"), (1, day + 5, 0.0, "b"), (1, day + 9, 3.0, "b"), (1, day + 9, 0.0, "c"),
               (1, 3 * day, 0.0, "b"), (1, 3 * day + 1, -1.0, "b"), (1, 5 * day, 0.0, "b"), (2, 0, 0.0, "a"), (2, 7, 1.0, "a")]
    df = spark.createDataFrame([(*r, k) for k, r in enumerate(reports)],
                               "station_id long, last_reported long, bikes double, source_file string, line_no long")
    seconds = [F.unix_timestamp(c).alias(c) for c in ("first_report", "last_report", "ended_at")]
    got = zero_episodes(df, {"empty": "bikes"}).select("station_id", *seconds, "n_reports").orderBy("first_report").collect()
    assert [tuple(r) for r in got] == [(1, 10, day + 5, day + 9, 3), (1, 3 * day, 5 * day, None, 2)]


def test_live_hours_count_each_report_once(spark):
    # Made-up snapshots: a repeated report, one without a time, and one that only the mirror has.
    def snapshot(name, *stations):
        return f"file:/feed/station_status_{name}.json", json.dumps({"data": {"stations": [
            {"station_id": s, "last_reported": at, "num_bikes_available": bikes, "num_docks_available": None} for s, at, bikes in stations]}})

    hour = 1_764_547_200  # 2025-12-01 00:00 UTC
    rows = [snapshot("primary_20251201T000500Z", (1, hour + 60, 4), (2, hour, 9)), snapshot("primary_20251201T001000Z", (1, hour + 60, 5), (1, None, 7)),
            snapshot("mirror_20251201T003000Z", (1, hour + 1200, 8), (1, hour + 1200, 2)), ("file:/feed/station_status_primary_20251201T004000Z.json", "{")]
    df = spark.createDataFrame(rows, "file_name string, payload string")
    got = {r.station_id: r for r in means_of_polls(feed.status_polls(df)).collect()}
    assert (got[1].bikes_available_mean, got[1].obs_count, got[1].docks_available_mean) == (6.0, 2, None)
    assert str(got[1].time_hour) == "2025-12-01 01:00:00" and got[2].bikes_available_mean == 9


def test_slices_hold_equal_shares_despite_outliers(spark):
    values = spark.range(5000).selectExpr("1 AS g", "CASE WHEN id = 7 THEN 1e300 ELSE id / 7 END AS x", "1L AS c")
    got = stats.running_counts(values, ["g"], "x").orderBy("x").collect()
    assert [r.below for r in got] == list(range(5000)) and {r.total for r in got} == {5000}
    shares = [k / stats.SLICES for k in range(1, stats.SLICES)]
    borders = values.agg(F.percentile_approx("x", shares, 20 * stats.SLICES)).first()[0]
    sizes = [sum(a < r.x <= b for r in got) for a, b in zip([float("-inf"), *borders], [*borders, float("inf")])]
    assert max(sizes) < 3 * 5000 / stats.SLICES
