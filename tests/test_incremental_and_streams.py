"""Incremental gold and the streaming jobs: restarts, repeats and late files end in the same
tables as one batch pass."""

import os
import tempfile

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from hourlypanel.jobs import inputs, ingest
from hourlypanel.plans import gold as layers
from hourlypanel.plans import incremental
from hourlypanel.sources import feed
from hourlypanel.streaming import status

import oracle


def _dir(data_root, scale="sf0.001"):
    return os.path.join(data_root, scale)


def _state_dir(spark, name):
    return tempfile.mkdtemp(prefix=f"{name}-", dir=spark.sparkContext.getCheckpointDir().replace("file:", ""))


def _same_gold(spark, root, parts, weather, dates):
    want = layers.finalize_gold(parts, weather, dates)
    oracle.assert_same_rows(incremental.read_gold(spark, root), want.toPandas(), keys=["station_id", "time_hour"], rel=1e-9, abs_=1e-9)


def test_incremental_repeat_and_resume(spark, data_root, monkeypatch):
    d = _dir(data_root)
    parts, weather, dates = inputs.hourly_parts(spark, d), inputs.weather(spark, d), inputs.holiday_dates(spark, d)
    months = sorted(r[0] for r in parts.select("part_month").distinct().collect())
    root, half = _state_dir(spark, "incr"), F.col("part_month") <= months[len(months) // 2]
    # A step that stops before its commit leaves the table as it was; the next run takes it up again.
    incremental.run_incremental(spark, parts.where(half), weather, dates, root=root, at_once=9)
    with monkeypatch.context() as m:
        m.setattr(incremental, "_commit", lambda *_: (_ for _ in ()).throw(Stopped()))
        with pytest.raises(Stopped):
            incremental.run_incremental(spark, parts, weather, dates, root=root, at_once=9)
    _same_gold(spark, root, parts.where(half), weather, dates)
    # One part is applied twice, then the rest one by one.
    incremental.apply_parts(spark, root, parts.where(F.col("part_month") == months[0]), weather, dates)
    incremental.run_incremental(spark, parts, weather, dates, root=root)
    _same_gold(spark, root, parts, weather, dates)
    state = incremental.read_state(spark, root)
    incremental.run_incremental(spark, parts, weather, dates, root=root)
    assert incremental.read_state(spark, root) == state and set(state.parts) == set(months)


def test_rows_that_land_late_and_corrections_reach_the_table(spark, data_root):
    d = _dir(data_root)
    parts, weather, dates = inputs.hourly_parts(spark, d), inputs.weather(spark, d), inputs.holiday_dates(spark, d)
    root, months = _state_dir(spark, "late"), sorted(r[0] for r in parts.select("part_month").distinct().collect())
    changed = months[-5]
    first = parts.where((F.col("part_month") != changed) | (F.col("row_no") % 2 == 0))
    incremental.run_incremental(spark, first, weather, dates, root=root, at_once=100)
    before = incremental.read_state(spark, root)
    incremental.run_incremental(spark, parts, weather, dates, root=root)
    _same_gold(spark, root, parts, weather, dates)
    after = incremental.read_state(spark, root)
    rebuilt = {m for m, v in after.months.items() if before.months.get(m) != v}
    assert after.number == before.number + 1 and rebuilt and min(rebuilt) >= int(changed) - 1  # a part can hold days of the month before
    assert set(before.months) - rebuilt

    # The changes, applied to the earlier table, give the later one.
    changes = incremental.gold_changes(spark, root, before, after).toPandas()
    old = layers.finalize_gold(first, weather, dates).toPandas().set_index(["station_id", "time_hour"])
    new = layers.finalize_gold(parts, weather, dates)
    kept = old.drop(index=[k for k in zip(changes.station_id, changes.time_hour) if k in old.index]).reset_index()
    both = pd.concat([kept, changes[changes.change != "removed"].drop(columns="change")])[new.columns]
    oracle.assert_same_rows(new, both, keys=["station_id", "time_hour"])
    assert len(kept) and set(changes.change) <= {"added", "removed", "changed"}
    assert incremental.gold_changes(spark, root, after, after).count() == 0


def _split_status_files(data_root, out_dir, n_files=4):
    """Landed status files in several pieces, by source file name, to stream one by one."""
    table = pq.read_table(os.path.join(_dir(data_root, "sf0.01"), "status_reports.parquet"))
    names = sorted(set(table.column("source_file").to_pylist()))
    chunk = max(1, len(names) // n_files)
    for i in range(0, len(names), chunk):
        part = table.filter(pc.is_in(table.column("source_file"), value_set=pa.array(names[i:i + chunk])))
        pq.write_table(part, os.path.join(out_dir, f"status_{i:04d}.parquet"))


def test_status_stream_matches_batch_and_restarts(spark, data_root):
    landing = tempfile.mkdtemp(prefix="landing-")
    _split_status_files(data_root, landing)
    state = tempfile.mkdtemp(prefix="state-", dir=spark.sparkContext.getCheckpointDir().replace("file:", ""))
    first = status.run_status_stream(spark, landing, state, batch_bytes=1)
    # A restart with nothing new changes nothing.
    again = status.run_status_stream(spark, landing, state)
    want = ingest.status_hourly_rollup_all_files(spark, _dir(data_root, "sf0.01"))
    keys = ["station_id", "time_hour"]
    oracle.assert_same_rows(first, want.toPandas(), keys=keys)
    oracle.assert_same_rows(again, want.toPandas(), keys=keys)


def test_status_stream_late_file(spark, data_root):
    """A file landing after the others (late reports, repeated polls) merges into its hours."""
    landing = tempfile.mkdtemp(prefix="landing-")
    _split_status_files(data_root, landing)
    files = sorted(os.listdir(landing))
    held = os.path.join(tempfile.mkdtemp(prefix="held-"), files[0])
    os.replace(os.path.join(landing, files[0]), held)
    state = tempfile.mkdtemp(prefix="state-", dir=spark.sparkContext.getCheckpointDir().replace("file:", ""))
    status.run_status_stream(spark, landing, state)
    os.replace(held, os.path.join(landing, "zz_late.parquet"))
    got = status.run_status_stream(spark, landing, state)
    want = ingest.status_hourly_rollup_all_files(spark, _dir(data_root, "sf0.01"))
    oracle.assert_same_rows(got, want.toPandas(), keys=["station_id", "time_hour"])


def test_station_stream_latest_wins(spark, data_root):
    d = _dir(data_root, "sf0.01")
    state = tempfile.mkdtemp(prefix="state-", dir=spark.sparkContext.getCheckpointDir().replace("file:", ""))
    got = status.run_station_stream(spark, os.path.join(d, "feed_snapshots.parquet"), state)
    want = feed.latest_status(ingest.feed_status_rows(spark, d)).select(*status.STATION_COLUMNS)
    oracle.assert_same_rows(got, want.toPandas(), keys=["station_id"])
    quarantined = status.read_quarantine(spark, state)
    assert quarantined.where(F.col("reason").isNull()).count() == 0


class Stopped(Exception):
    pass


def test_status_batch_stopped_between_its_writes(spark, data_root, monkeypatch):
    """A batch that stops after storing its polls, then runs again, neither loses nor repeats a row."""
    reports = spark.read.parquet(os.path.join(_dir(data_root), "status_reports.parquet"))
    names = sorted(r[0] for r in reports.select("source_file").distinct().collect())
    early = F.col("source_file") <= names[len(names) // 2]
    state = tempfile.mkdtemp(prefix="state-", dir=spark.sparkContext.getCheckpointDir().replace("file:", ""))
    status.upsert_status_batch(spark, reports.where(early), 0, state)
    before = status.read_hourly(spark, state).toPandas()

    def stop(polls):
        raise Stopped

    with monkeypatch.context() as m:
        m.setattr(status, "hourly_from_polls", stop)
        with pytest.raises(Stopped):
            status.upsert_status_batch(spark, reports.where(~early), 1, state)
    keys = ["station_id", "time_hour"]
    oracle.assert_same_rows(status.read_hourly(spark, state), before, keys=keys)
    for _ in range(2):  # the second run repeats a batch that was complete
        status.upsert_status_batch(spark, reports.where(~early), 1, state)
    want = ingest.status_hourly_rollup_all_files(spark, _dir(data_root))
    oracle.assert_same_rows(status.read_hourly(spark, state), want.toPandas(), keys=keys)


def test_station_batch_stopped_during_its_write(spark, data_root):
    """An incomplete version of the station table is ignored, and the batch that left it can run again."""
    snapshots = spark.read.parquet(os.path.join(_dir(data_root), "feed_snapshots.parquet"))
    early = F.crc32("file_name") % 2 == 0
    state = tempfile.mkdtemp(prefix="state-", dir=spark.sparkContext.getCheckpointDir().replace("file:", ""))
    status.upsert_station_batch(spark, snapshots.where(early), 0, state)
    before = status.read_stations(spark, state).toPandas()
    os.makedirs(f"{state}/stations/0000000001-stopped/_temporary")
    oracle.assert_same_rows(status.read_stations(spark, state), before, keys=["station_id"])
    for _ in range(2):
        status.upsert_station_batch(spark, snapshots.where(~early), 1, state)
    want = feed.latest_status(ingest.feed_status_rows(spark, _dir(data_root))).select(*status.STATION_COLUMNS)
    oracle.assert_same_rows(status.read_stations(spark, state), want.toPandas(), keys=["station_id"])
    want = ingest.feed_status_quarantine(spark, _dir(data_root))
    assert status.read_quarantine(spark, state).count() == want.count()


def test_latest_status_rules(spark):
    # Made-up status rows for the test.
    rows = [("2025-12-01 10:00:00", "primary", 1, 100, 5.0), ("2025-12-01 11:00:00", "mirror", 1, 90, 6.0),
            ("2025-12-01 09:00:00", "primary", 1, 100, 7.0), ("2025-12-01 12:00:00", "primary", 2, None, 1.0)]
    df = spark.createDataFrame(rows, "ts STRING, source STRING, station_id BIGINT, last_reported BIGINT, "
                                     "bikes_available DOUBLE") \
        .select(F.to_timestamp("ts").alias("snapshot_ts"), "source", "station_id", "last_reported", "bikes_available",
                F.lit(None).cast("double").alias("docks_available"), F.lit(None).cast("double").alias("mechanical"),
                F.lit(None).cast("double").alias("ebike"), F.lit(None).cast("string").alias("status"))
    out = {r["station_id"]: r for r in feed.latest_status(df).collect()}
    # The greatest report time wins; the later snapshot breaks the tie; a file with an older
    # report never replaces it, and a row without report time counts only when alone.
    assert out[1]["bikes_available"] == 5.0
    assert out[2]["bikes_available"] == 1.0


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_quarantine_reasons(spark, data_root, scale):
    rows, quarantine = feed.status_rows_and_quarantine(ingest._snapshots(spark, _dir(data_root, scale)))
    reasons = {r["reason"] for r in quarantine.collect()}
    assert reasons <= {"empty_payload", "invalid_json", "no_station_array"}
