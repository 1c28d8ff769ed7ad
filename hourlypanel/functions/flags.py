"""0/1 flags and derived measures of the dashboard and modelling layers.

Flags are integers, never booleans, because reports sum them. A null input gives 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourlypanel.schemas import SCOPE_FLAGS, SCOPES

# Weather thresholds of the two presets: (rain above, heavy rain at least, windy at least).
# The dashboard counts any rain, the modelling preset needs 0.1 mm.
BI_THRESHOLDS = {"rain_gt": 0.0, "rain_ge": None, "heavy_ge": 1.0, "windy_ge": 20.0}
ML_THRESHOLDS = {"rain_gt": None, "rain_ge": 0.1, "heavy_ge": 2.0, "windy_ge": 25.0}


def flag(condition: Column) -> Column:
    """1 where the condition holds, 0 where it fails or is null."""
    return F.when(condition, F.lit(1)).otherwise(F.lit(0)).cast("int")


def scope_flags(df: DataFrame, scope_col: str = "holiday_scope", scopes=SCOPES,
                names=SCOPE_FLAGS) -> DataFrame:
    """One 0/1 column per scope word found in the scope text, ignoring case."""
    for word, name in zip(scopes, names):
        df = df.withColumn(name, flag(F.lower(F.col(scope_col)).contains(word.lower())))
    return df


def holiday_any(flags=SCOPE_FLAGS) -> Column:
    """1 if any scope flag is 1; nulls count as 0."""
    cond = None
    for f in flags:
        c = F.coalesce(F.col(f), F.lit(0)) == 1
        cond = c if cond is None else (cond | c)
    return flag(cond)


def holiday_scope_final(flags=SCOPE_FLAGS, scopes=SCOPES) -> Column:
    """The highest-priority scope whose flag is 1, else ``none``."""
    expr = F.lit("none")
    for f, word in reversed(list(zip(flags, scopes))):
        expr = F.when(F.coalesce(F.col(f), F.lit(0)) == 1, F.lit(word)).otherwise(expr)
    return expr


def weather_flags(df: DataFrame, preset: str = "bi", precipitation: str = "precipitation",
                  wind: str = "wind_speed_10m") -> DataFrame:
    """``is_rain``, ``is_heavy_rain`` and ``is_windy`` for the ``bi`` or ``ml`` preset."""
    t = BI_THRESHOLDS if preset == "bi" else ML_THRESHOLDS
    p, w = F.col(precipitation), F.col(wind)
    rain = (p > t["rain_gt"]) if t["rain_gt"] is not None else (p >= t["rain_ge"])
    return (df.withColumn("is_rain", flag(rain))
              .withColumn("is_heavy_rain", flag(p >= t["heavy_ge"]))
              .withColumn("is_windy", flag(w >= t["windy_ge"])))


def capacity(bikes: str = "bikes_available_mean", docks: str = "docks_available_mean") -> Column:
    """Bikes plus free docks; null if either is null."""
    return F.col(bikes) + F.col(docks)


def occupancy_ratio(bikes: str = "bikes_available_mean", docks: str = "docks_available_mean") -> Column:
    """Bikes over capacity where capacity is positive, else null."""
    cap = capacity(bikes, docks)
    return F.when(cap > 0, F.col(bikes) / cap)
