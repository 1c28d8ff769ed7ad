"""The whole batch pipeline: every layer, its order on disk, and a second run."""

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from hourlypanel import sinks
from hourlypanel.jobs import ingest, pipeline
from hourlypanel.models import forecast as fc


def files_in_order(path):
    """The rows of a written table as they lie on disk, file after file."""
    names = sorted(n for n in os.listdir(path) if n.endswith(".parquet"))
    return pa.concat_tables([pq.read_table(os.path.join(path, n)) for n in names])


def sizes(folder):
    return {os.path.join(at, n): os.path.getmtime(os.path.join(at, n)) for at, _, names in os.walk(folder) for n in names}


def test_pipeline_writes_every_layer_and_a_second_run_changes_none(spark, data_root, monkeypatch):
    monkeypatch.setattr(fc, "BOOSTED_FULL", {**fc.BOOSTED_FULL, "maxIter": 2})
    data, out = os.path.join(data_root, "sf0.001"), tempfile.mkdtemp(prefix="panel-")
    first = pipeline.run(spark, data, out)
    before = sizes(out)
    to = first["path"]

    gold = spark.read.parquet(f"{to}/gold")
    assert gold.count() == first["range_audit"]["rows_kept"] - _repeats(spark, data) > 0
    assert {n for n in os.listdir(f"{to}/gold") if n.startswith("time_month=")} == {
        f"time_month={r[0]}" for r in gold.selectExpr("date_format(time_hour, 'yyyyMM')").distinct().collect()}
    for name, by in {"weather_readings": pipeline.READING_ORDER, "gold_route_avg": ["station_id", "time_hour"]}.items():
        rows = files_in_order(f"{to}/{name}").select(by).to_pylist()
        assert rows and rows == sorted(rows, key=lambda r: tuple(r.values()))
    per_part = {r.part_month: (r.rows_in, r.rows_out) for r in spark.read.parquet(f"{to}/dedup_rows_per_part").collect()}
    parts = spark.read.parquet(f"{to}/gold_parts")
    assert sum(n for n, _ in per_part.values()) == parts.count()
    assert sum(n for _, n in per_part.values()) == parts.select("part_month", "station_id", "time_hour").distinct().count()
    assert spark.read.parquet(f"{to}/monitoring").count() > 0

    second = pipeline.run(spark, data, out, train_models=False)
    assert {k: v for k, v in second.items() if k != "path"} == {k: v for k, v in first.items() if k != "path"}
    assert before.items() <= sizes(out).items()


def _repeats(spark, data):
    """In-range rows of the landed parts beyond one per station and hour."""
    rows = ingest.conform_parts_schema(spark, data).where(pipeline.layers.in_range())
    return rows.count() - rows.select("station_id", "time_hour").distinct().count()


def test_writers_never_replace_a_table(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="sinks-"), "t")
    rows = spark.range(10).selectExpr("id", "id % 2 AS part")
    sinks.write_partitioned(rows, path, "part")
    for write in (sinks.write_table, sinks.write_csv, lambda df, p: sinks.write_sorted(df, p, ["id"])):
        with pytest.raises(Exception, match="already exists"):
            write(rows, path)
    sinks.write_once(rows.limit(1), path)
    assert spark.read.parquet(path).count() == 10 and sorted(os.listdir(path))[-2:] == ["part=0", "part=1"]
    sinks.write_csv(rows, f"{path}-csv")
    assert spark.read.option("header", True).csv(f"{path}-csv").count() == 10
    with pytest.raises(ValueError, match="2 keys occur"):
        sinks.assert_unique(rows, ["part"])
