"""Reading landed tables into declared schemas.

``conform`` is the one place where types are fixed: one ``select`` of casts that turn
unparseable values and NaN into null, typed nulls for missing columns, and no extras.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hourlypanel.schemas import PARTS, STATUS_REPORTS
from hourlypanel.session import folder_entries, table_path


def clean_value(c: Column, dtype: T.DataType) -> Column:
    """Cast that never fails: unparseable values become null, and so does NaN.

    A whole number written with a fraction, such as ``1609459260.0``, is read as that number.
    """
    out = c.try_cast(dtype)
    if isinstance(dtype, T.IntegralType):
        exact = c.try_cast("decimal(38,6)")
        out = F.coalesce(out, F.when(exact == F.floor(exact), exact.try_cast(dtype)))
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        out = F.when(F.isnan(out), F.lit(None).cast(dtype)).otherwise(out)
    return out


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Fixed column order and types; missing columns as typed nulls; extra columns dropped."""
    have = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for field in schema.fields:
        if field.name in have:
            src = F.col(f"`{field.name}`")
            if have[field.name] == field.dataType and not isinstance(field.dataType, (T.DoubleType, T.FloatType)):
                cols.append(src.alias(field.name))
            else:
                cols.append(clean_value(src, field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def union_parts(dfs, schema: T.StructType | None = None) -> DataFrame:
    """Bag union of parts; each part is conformed first when a schema is given."""
    dfs = list(dfs)
    if not dfs:
        raise ValueError("no parts to union")
    if schema is not None:
        dfs = [conform(d, schema) for d in dfs]
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d, allowMissingColumns=True)
    return out


def read_parts_files(spark: SparkSession, paths, schema: T.StructType = PARTS) -> DataFrame:
    """Parts landed as separate Parquet files whose types drift, in one table that keeps their order of arrival.

    Files with the same types are scanned together, the others apart: a single scan would refuse a file with
    integer counts beside one with doubles. A file without ``part_month`` gets the month in its name (``YYYYMM``,
    with or without a sign between), and one without ``row_no`` the position of each row in the file, from 1,
    however the file is split for reading. A part can also be a folder that Spark wrote.
    """
    alike: dict[str, list[str]] = {}
    for path in sorted(paths):
        if not _MONTH.search(path.rstrip("/").rsplit("/", 1)[-1]):
            raise ValueError(f"no month in the name of {path}")
        alike.setdefault(spark.read.parquet(path).schema.json(), []).append(path)
    if not alike:
        raise FileNotFoundError("no landed parts match")
    return union_parts([_with_arrival(spark.read.parquet(*same)) for same in alike.values()], schema)


_MONTH = re.compile(r"(\d{4})[_-]?(\d{2})(?!\d)")


def _with_arrival(part: DataFrame) -> DataFrame:
    names = F.split(F.col("_metadata.file_path"), "/")
    written = F.regexp_extract(F.element_at(names, -1), r"^part-(\d{5})-", 1)  # set if the part is a folder
    name = F.element_at(names, F.when(written == "", -1).otherwise(-2))
    month = F.concat(*[F.regexp_extract(name, _MONTH.pattern, k) for k in (1, 2)])
    position = F.shiftleft(F.coalesce(written.try_cast("bigint"), F.lit(0)), 40) + F.col("_metadata.row_index") + 1
    own = {"part_month": month, "row_no": position}
    return part.select("*", *[c.alias(n) for n, c in own.items() if n not in part.columns])


def read_hourly_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed hourly parts in the declared silver schema; NaN read as null."""
    return conform(spark.read.parquet(table_path(data_dir, "hourly_parts")), PARTS)


def read_status_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw status rows in their declared schema; NaN measures read as null."""
    return conform(spark.read.parquet(table_path(data_dir, "status_reports")), STATUS_REPORTS)


def read_status_csv(spark: SparkSession, path: str, schema: T.StructType = STATUS_REPORTS) -> DataFrame:
    """A folder of monthly CSV exports read with a declared schema; ``source_file`` from the file name.

    Files may differ in their header: those with the same one are read together, every column as
    text, and conformed, with nulls where a column is missing (a station information export has no
    report times). ``line_no`` increases with the row's position in its file (not dense), which is
    all that ordering repeated polls needs.
    """
    headers: dict[tuple, list[str]] = {}
    for name, _, _ in folder_entries(spark, path):
        if not name.startswith(("_", ".")):
            file = f"{path.rstrip('/')}/{name}"
            headers.setdefault(tuple(spark.read.option("header", True).csv(file).columns), []).append(file)
    if not headers:
        raise FileNotFoundError(f"no exports in {path}")
    found = []
    for files in headers.values():
        raw = spark.read.option("header", True).option("mode", "PERMISSIVE").csv(sorted(files))
        found.append(raw.withColumn("source_file", F.element_at(F.split(F.col("_metadata.file_path"), "/"), -1))
                     .withColumn("line_no", F.monotonically_increasing_id()))
    return union_parts(found, schema)
