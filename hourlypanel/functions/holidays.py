"""Generated holiday calendar: Easter dates and the yearly holiday rules.

The calendar is built as a Spark plan: one row per year, exploded into one row per rule, with
dates from ``make_date`` or from Easter Sunday plus an offset. No Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Holiday rules of the city calendar: (month, day, Easter offset, name, scope).
# Fixed rules give month and day; movable rules give the offset in days from Easter Sunday.
# Nine national days, five regional days (two tied to Easter), two local city days.
HOLIDAY_RULES = [
    (1, 1, None, "Año Nuevo", "spain"),
    (1, 6, None, "Reyes", "spain"),
    (5, 1, None, "Fiesta del Trabajo", "spain"),
    (8, 15, None, "Asunción", "spain"),
    (10, 12, None, "Fiesta Nacional de España", "spain"),
    (11, 1, None, "Todos los Santos", "spain"),
    (12, 6, None, "Día de la Constitución", "spain"),
    (12, 8, None, "Inmaculada Concepción", "spain"),
    (12, 25, None, "Navidad", "spain"),
    (6, 24, None, "Sant Joan", "catalunya"),
    (9, 11, None, "Diada Nacional de Catalunya", "catalunya"),
    (12, 26, None, "Sant Esteve", "catalunya"),
    (None, None, -2, "Viernes Santo", "catalunya"),
    (None, None, 1, "Lunes de Pascua", "catalunya"),
    (None, None, 50, "Lunes de Pascua Granada (Segona Pasqua)", "city"),
    (9, 24, None, "La Mercè", "city"),
]

RULE_TYPE = T.StructType([
    T.StructField("month", T.IntegerType()),
    T.StructField("day", T.IntegerType()),
    T.StructField("easter_offset", T.IntegerType()),
    T.StructField("name", T.StringType()),
    T.StructField("scope", T.StringType()),
])


def easter_sunday(year: Column) -> Column:
    """Gregorian Easter Sunday of an integer year column (anonymous Gregorian algorithm)."""
    y = year.cast("int")
    a = F.pmod(y, F.lit(19))
    b = F.floor(y / 100).cast("int")
    c = F.pmod(y, F.lit(100))
    d = F.floor(b / 4).cast("int")
    e = F.pmod(b, F.lit(4))
    f = F.floor((b + 8) / 25).cast("int")
    g = F.floor((b - f + 1) / 3).cast("int")
    h = F.pmod(19 * a + b - d - g + 15, F.lit(30))
    i = F.floor(c / 4).cast("int")
    k = F.pmod(c, F.lit(4))
    l_ = F.pmod(32 + 2 * e + 2 * i - h - k, F.lit(7))
    m = F.floor((a + 11 * h + 22 * l_) / 451).cast("int")
    n = h + l_ - 7 * m + 114
    month = F.floor(n / 31).cast("int")
    day = F.pmod(n, F.lit(31)) + 1
    return F.make_date(y, month, day)


def _rules_column(rules) -> Column:
    structs = [F.struct(F.lit(mo).cast("int").alias("month"), F.lit(dy).cast("int").alias("day"),
                        F.lit(off).cast("int").alias("easter_offset"), F.lit(nm).alias("name"),
                        F.lit(sc).alias("scope"))
               for mo, dy, off, nm, sc in rules]
    return F.array(*structs)


def holiday_events(years: DataFrame, rules=HOLIDAY_RULES, year_col: str = "year") -> DataFrame:
    """One row per (year, rule): ``date``, ``name``, ``scope``. Years is a one-column frame."""
    r = years.select(F.col(year_col).cast("int").alias("year")).distinct() \
        .select("year", F.explode(_rules_column(rules)).alias("rule"))
    date = F.when(F.col("rule.easter_offset").isNotNull(),
                  F.date_add(easter_sunday(F.col("year")), F.col("rule.easter_offset"))) \
        .otherwise(F.make_date(F.col("year"), F.col("rule.month"), F.col("rule.day")))
    return r.select(date.alias("date"), F.col("rule.name").alias("name"), F.col("rule.scope").alias("scope"))


def merge_holidays(events: DataFrame) -> DataFrame:
    """One row per date: sorted distinct scopes and names joined by ``|``; ``is_holiday`` 1."""
    return (events.groupBy("date")
                  .agg(F.array_join(F.array_sort(F.collect_set("scope")), "|").alias("scope"),
                       F.array_join(F.array_sort(F.collect_set("name")), "|").alias("name"))
                  .select("date", F.lit(1).alias("is_holiday"), "scope", "name"))


def holiday_dimension_for_years(spark: SparkSession, first_year: int, last_year: int,
                                rules=HOLIDAY_RULES) -> DataFrame:
    """The holiday dimension for an explicit range of years."""
    years = spark.range(first_year, last_year + 1).select(F.col("id").cast("int").alias("year"))
    return merge_holidays(holiday_events(years, rules))


def holiday_dimension_for_panel(panel: DataFrame, date_col: str = "date", rules=HOLIDAY_RULES) -> DataFrame:
    """The holiday dimension for every year between the panel's first and last date.

    The year range comes from one aggregate of the panel, kept lazy: ``sequence`` of the two
    bounds is exploded into years, so no value goes through the driver.
    """
    bounds = panel.agg(F.year(F.min(date_col)).alias("lo"), F.year(F.max(date_col)).alias("hi"))
    years = bounds.where(F.col("lo").isNotNull()).select(F.explode(F.sequence("lo", "hi")).alias("year"))
    return merge_holidays(holiday_events(years, rules))
