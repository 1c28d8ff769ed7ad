"""Written layers of the panel, each tied to the landed tables that it was built from.

A layer lies below the shared checkpoint folder, in a folder named after the state of the landed tables: their
names, sizes and times of change. The first job that needs it writes it; later ones, in other sessions too, find
it. When a table changes, the next job writes a new version. Files are only added: a version counts once its
checks have passed and its audit, written last, is complete. Older versions can be deleted as whole folders.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hourlypanel.plans.gold import RANGE_START, in_range
from hourlypanel.schemas import KEYS
from hourlypanel.session import checkpoint_root, folder_entries, work_dir
from hourlypanel.sinks import assert_unique

#: Raised when layers are built or stored in another form, so that older ones are not read.
STORED_FORM = 1


class Layer(NamedTuple):
    """One complete version of a layer."""

    spark: SparkSession
    path: str
    schema: T.StructType

    def rows(self, since: dt.datetime | None = None) -> DataFrame:
        """The layer's rows; with ``since`` those of its month and later ones, and no other month is read."""
        rows = self.spark.read.schema(T.StructType([*self.schema, T.StructField("time_month", T.IntegerType())])).parquet(f"{self.path}/rows")
        if since is not None:
            rows = rows.where(F.col("time_month") >= int(since.strftime("%Y%m")))
        return rows.drop("time_month")

    def audit(self) -> DataFrame:
        """Landed rows in the layer's input, kept and removed by the range filter, and removed for lying before it."""
        return self.spark.read.parquet(f"{self.path}/audit")


def landed_state(spark: SparkSession, data_dir: str, more: object = None) -> str:
    """A short digest of the landed tables as they are now, and of ``more``."""
    state = json.dumps([data_dir.rstrip("/"), folder_entries(spark, data_dir), more], sort_keys=True)
    return hashlib.sha1(state.encode("utf-8")).hexdigest()[:12]


def layer(spark: SparkSession, data_dir: str, name: str, schema: T.StructType, source: DataFrame,
          build: Callable[[DataFrame], DataFrame]) -> Layer:
    """The complete version of a layer for the landed tables as they are; if there is none, ``build`` makes it from ``source``.

    Rows are written by month, and no key may occur twice. The write also counts the source's rows for the audit.
    """
    folder = f"{checkpoint_root(spark)}/layers/{name}-{landed_state(spark, data_dir, STORED_FORM)}"
    for version, _, _ in folder_entries(spark, folder):
        if any(entry == "_SUCCESS" for entry, _, _ in folder_entries(spark, f"{folder}/{version}/audit")):
            return Layer(spark, f"{folder}/{version}", schema)
    found = Layer(spark, f"{folder}/{work_dir(spark, 'version').rsplit('/', 1)[1]}", schema)
    before = F.col("time_hour") < F.lit(RANGE_START).cast("timestamp_ntz")
    counts = [F.count(F.lit(1)).alias("rows_in"), F.count_if(in_range()).alias("rows_kept"), F.count_if(before).alias("rows_before_range")]
    seen = Observation(f"{name}-audit")
    rows = build(source.observe(seen, *counts)).withColumn("time_month", F.date_format("time_hour", "yyyyMM").cast("int"))
    rows.hint("rebalance", F.col("time_month")).write.partitionBy("time_month").parquet(f"{found.path}/rows")
    assert_unique(found.rows(), KEYS, name)
    # Spark can skip what an empty result is made from, and then it observes nothing.
    n = source.agg(*counts).first().asDict() if found.rows().isEmpty() else seen.get
    audit = (n["rows_in"], n["rows_kept"], n["rows_in"] - n["rows_kept"], n["rows_before_range"])
    spark.createDataFrame([audit], "rows_in long, rows_kept long, rows_removed long, rows_before_range long").write.parquet(f"{found.path}/audit")
    return found
