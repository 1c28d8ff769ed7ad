"""Folders of landed files against the tables of their payloads."""

import os
import tempfile

import pyarrow.parquet as pq

from hourlypanel.jobs import ingest, landing
from hourlypanel.sources.calendar import file_name

import oracle


def _write(folder, files):
    for name, content in files:
        with open(os.path.join(folder, name), "wb") as file:
            file.write(content)


def test_calendar_folder_equals_its_table_and_only_new_files_are_read(spark, data_root):
    given = os.path.join(data_root, "odd")
    files = [(r["path"].rsplit("/", 1)[-1], r["content"])
             for r in pq.read_table(os.path.join(given, "calendar_files.parquet")).to_pylist()]
    folder, data = tempfile.mkdtemp(prefix="calendars-"), tempfile.mkdtemp(prefix="landed-")
    _write(folder, files[:-3])
    first = landing.land_calendar_files(spark, folder, data).count()
    before = set(os.listdir(f"{data}/calendar_files.parquet"))
    assert first == len(files) - 3 and landing.land_calendar_files(spark, folder, data).count() == first
    _write(folder, files[-3:])
    table = landing.land_calendar_files(spark, folder, data)
    added = [f for f in os.listdir(f"{data}/calendar_files.parquet") if f not in before and f.endswith(".parquet")]
    assert sum(pq.read_metadata(f"{data}/calendar_files.parquet/{f}").num_rows for f in added) == 3
    assert table.select(file_name(table["path"])).distinct().count() == len(files)
    want = ingest.calendar_files_to_events(spark, given)
    oracle.assert_same_rows(ingest.calendar_files_to_events(spark, data), want.toPandas(), keys=["date", "name", "lang"])


def test_feed_folder_equals_its_table(spark, data_root):
    given = os.path.join(data_root, "sf0.01")
    files = [(r["file_name"].rsplit("/", 1)[-1], r["payload"].encode()) for r in pq.read_table(os.path.join(given, "feed_snapshots.parquet")).to_pylist()]
    folder, data = tempfile.mkdtemp(prefix="feed-"), tempfile.mkdtemp(prefix="landed-")
    _write(folder, files + [("notes.txt", b"no snapshot")])
    landing.land_feed_snapshots(spark, folder, data)
    for job, keys in [(ingest.feed_status_rows, ["snapshot_ts", "source", "station_id"]), (ingest.feed_station_directory, ["station_id"]),
                      (ingest.feed_status_quarantine, ["file_name"])]:
        got, want = (job(spark, d) for d in (data, given))
        if "file_name" in got.columns:
            got, want = (x.withColumn("file_name", file_name(x["file_name"])).where("reason <> 'empty_payload'") for x in (got, want))
        oracle.assert_same_rows(got, want.toPandas(), keys=keys)
