"""Features over histories that are cut into years, against the same windows over whole stations."""

import datetime as dt
import random
import re

from pyspark.sql import Window
from pyspark.sql import functions as F

from hourlypanel.operators.windows import LAGS, NEXT_HOUR, over_history


def test_features_across_years_equal_whole_stations(spark):
    own, rows = random.Random(2), []
    for station, sizes in {1: [90, 80, 70], 2: [3, 1, 2, 30], 3: [0, 60, 0, 5], 4: [1], 5: [26, 25, 24, 49, 50, 51]}.items():
        for year, n in enumerate(sizes):  # few rows in a year: lags reach over several years
            for hour in own.sample(range(8000), n):
                rows.append((station, dt.datetime(2019 + year, 1, 1) + dt.timedelta(hours=hour), own.choice([None, own.random()])))
    df = spark.createDataFrame(rows, "station_id long, time_hour timestamp_ntz, bikes_available_mean double").repartition(5)
    features = LAGS | NEXT_HOUR
    whole = Window.partitionBy("station_id").orderBy("time_hour")
    want = df.withColumns({name: feature(whole) for name, feature in features.items()})
    got = over_history(df, features)
    assert got.columns == want.columns
    key = ["station_id", "time_hour"]
    assert got.orderBy(*key).collect() == want.orderBy(*key).collect()


def test_no_task_holds_a_station_and_unused_features_cost_nothing(spark):
    df = spark.range(20_000).select((F.col("id") % 2).alias("station_id"), F.col("id").cast("double").alias("bikes_available_mean"),
                                    (F.lit("2019-01-01").cast("timestamp_ntz") + F.make_interval(hours=F.col("id").cast("int"))).alias("time_hour"))
    plan = over_history(df, LAGS)._jdf.queryExecution().optimizedPlan().toString()
    assert set(re.findall(r"\], \[station_id#\d+L?, (\w+)#\d+\]", plan)) == {"__year", "__group"}
    unused = over_history(df, LAGS).groupBy("station_id").count()
    assert "Window" not in unused._jdf.queryExecution().optimizedPlan().toString()
