"""Writers for the panel tables: whole tables, sorted ones, tables by month or part, and CSV.

Writers add tables and never replace one: an existing path is an error, except for samples that are written once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str) -> None:
    """A Parquet table."""
    df.write.parquet(path)


def write_sorted(df: DataFrame, path: str, by: list[str]) -> None:
    """A Parquet table in the order of ``by``: each file holds one range of keys, sorted, and files follow each other.

    Readers that filter by the first keys skip most files and row groups. No task sorts more than its own range.
    """
    df.repartitionByRange(*by).sortWithinPartitions(*by).write.parquet(path)


def write_partitioned(df: DataFrame, path: str, by: str) -> None:
    """One output partition per value of ``by``.

    Rebalancing gives small partitions one file each and splits large ones over several tasks.
    """
    df.hint("rebalance", F.col(by)).write.partitionBy(by).parquet(path)


def write_monthly(df: DataFrame, path: str, time_col: str = "time_hour", fmt: str = "yyyyMM",
                  name: str = "time_month") -> None:
    """One output partition per month (or per year with ``fmt='yyyy'``) of ``time_col``."""
    write_partitioned(df.withColumn(name, F.date_format(F.col(time_col), fmt)), path, name)


def write_csv(df: DataFrame, path: str) -> None:
    """UTF-8 CSV with a header, for reports, samples and metrics."""
    df.write.option("header", True).option("encoding", "UTF-8").csv(path)


def write_once(df: DataFrame, path: str) -> None:
    """Write a table only if none exists at ``path`` (an existing sample stays in place)."""
    df.write.mode("ignore").parquet(path)


def assert_unique(df: DataFrame, keys, what: str = "table") -> None:
    """Stop when any key occurs twice; one aggregation, nothing but a count reaches the driver."""
    dup = df.groupBy(*keys).count().where(F.col("count") > 1).count()
    if dup:
        raise ValueError(f"{what}: {dup} keys occur more than once")
