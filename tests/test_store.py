"""Written layers: found again, written anew when a landed table changes, and read by month."""

import os
import shutil
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from hourlypanel.jobs import inputs, modeling
from hourlypanel.plans import gold as plans
from hourlypanel.schemas import GOLD_COLUMNS, GOLD_LAYER

import oracle


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_layer_is_written_once_for_each_state_of_the_tables(spark, data_root):
    data = os.path.join(tempfile.mkdtemp(prefix="landed-"), "tables")
    shutil.copytree(os.path.join(data_root, "sf0.001"), data)
    for name, mode in [("", 0o755), ("hourly_parts.parquet", 0o644)]:
        os.chmod(os.path.join(data, name), mode)
    first = inputs.gold_layer(spark, data)
    assert inputs.gold_layer(spark, data).path == first.path
    assert first.rows().schema.names == GOLD_LAYER.names
    parts = inputs.hourly_parts(spark, data)
    want = plans.finalize_gold(parts, inputs.weather(spark, data), inputs.holiday_dates(spark, data))
    oracle.assert_same_rows(first.rows().select(*GOLD_COLUMNS), want.toPandas(), keys=["station_id", "time_hour"])
    audit = first.audit().first()
    assert (audit.rows_in, audit.rows_kept) == (parts.count(), parts.where(plans.in_range()).count())
    assert audit.rows_removed == audit.rows_in - audit.rows_kept

    pq.write_table(parts.where("station_id % 2 = 0").toArrow(), os.path.join(data, "hourly_parts.parquet"))
    second = inputs.gold_layer(spark, data)
    assert second.path != first.path and second.rows().where("station_id % 2 = 1").count() == 0
    assert first.rows().count() > second.rows().count() > 0


def test_an_empty_table_has_an_empty_layer(spark, data_root):
    data = os.path.join(tempfile.mkdtemp(prefix="landed-"), "tables")
    shutil.copytree(os.path.join(data_root, "sf0.001"), data)
    for name, mode in [("", 0o755), ("hourly_parts.parquet", 0o644)]:
        os.chmod(os.path.join(data, name), mode)
    pq.write_table(inputs.hourly_parts(spark, data).limit(0).toArrow(), os.path.join(data, "hourly_parts.parquet"))
    assert inputs.gold(spark, data).count() == 0 and modeling.scoring_start(spark, data) is None


def test_scoring_reads_only_the_last_months(spark, data_root):
    data = os.path.join(data_root, "sf0.01")
    start = modeling.scoring_start(spark, data)
    months = f"{start:%Y%m}"
    recent = inputs.features(spark, data, since=start).where(F.col("time_hour") >= F.lit(start).cast("timestamp_ntz"))
    assert f">= {months})" in plan_of(recent).split("PartitionFilters")[1].split("]")[0]
    every = inputs.features(spark, data).where(F.col("time_hour") >= F.lit(start).cast("timestamp_ntz"))
    assert recent.count() == every.count() > 0
    assert "Window" not in plan_of(recent)
