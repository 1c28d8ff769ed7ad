"""Reshaping small aggregate results: wide one-row aggregates into long rows.

Aggregating many columns in one wide ``agg`` reads the data once; the result (one row, or a
few) is then turned into one row per column with ``explode`` of an array of structs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def stack_columns(wide: DataFrame, values: dict, value_col: str, keep=(), name_col: str = "column_name") -> DataFrame:
    """One output row per ``values`` entry and input row: ``name_col``, ``value_col`` and ``keep``."""
    items = [F.struct(F.lit(name).alias(name_col), (v if isinstance(v, Column) else F.col(v)).alias(value_col))
             for name, v in values.items()]
    return wide.select(*keep, F.explode(F.array(*items)).alias("_kv")) \
        .select(*keep, F.col(f"_kv.{name_col}").alias(name_col), F.col(f"_kv.{value_col}").alias(value_col))


def stack_structs(wide: DataFrame, rows: dict, name_col: str = "column_name", keep=()) -> DataFrame:
    """Like ``stack_columns`` for several values per name: ``rows`` maps a name to a struct column."""
    items = [F.struct(F.lit(name).alias(name_col), s.alias("v")) for name, s in rows.items()]
    return wide.select(*keep, F.explode(F.array(*items)).alias("_kv")) \
        .select(*keep, F.col(f"_kv.{name_col}").alias(name_col), "_kv.v.*")
