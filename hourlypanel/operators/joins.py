"""Joins with dimensions whose size is bounded by construction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_bounded(fact: DataFrame, dim: DataFrame, on, how: str = "left") -> DataFrame:
    """Broadcast join for a dimension whose size is bounded by construction (unique key, fixed range)."""
    return fact.join(F.broadcast(dim), on, how)
