"""Exploratory statistics: group means, heat maps, bins, histograms, quantiles, correlations.

Each statistic is a built-in aggregate, so it is computed with map-side partial aggregation.
Many columns are aggregated in one wide pass and reshaped into long rows afterwards.

Exact quantiles and ranks count the rows of each distinct value first, then add the counts up in
slices of the value range, so neither a frequent value nor a long list of values ends in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hourlypanel.operators.reshape import stack_structs
from hourlypanel.session import checkpoint_root

PERCENTILES = [0.01, 0.05, 0.50, 0.95, 0.99]
PERCENTILE_NAMES = ["p01", "p05", "p50", "p95", "p99"]
#: Parts of a column's distinct values, about equal in number; each is added up on its own.
SLICES = 64


def mean_by(df: DataFrame, by: str, cols: dict) -> DataFrame:
    """Rows and the mean of non-null values of each column per group; ``cols`` maps output to input."""
    return df.groupBy(by).agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"),
                              *[F.avg(src).alias(out) for out, src in cols.items()])


def group_stats(df: DataFrame, by: str, value: str = "bikes_available_mean", prefix: str = "bikes") -> DataFrame:
    """Rows, mean and sample deviation (null below two values) per group."""
    return df.groupBy(by).agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"),
                              F.avg(value).alias(f"mean_{prefix}"),
                              F.stddev_samp(value).alias(f"std_{prefix}"))


def weekly_heatmap(df: DataFrame, value: str = "bikes_available_mean") -> DataFrame:
    """Mean per weekday (rows) and hour of day (columns ``h0`` to ``h23``).

    The pivot values are given, so Spark needs no extra job to find them.
    """
    wide = df.groupBy("dayofweek").pivot("hour", list(range(24))).agg(F.avg(value))
    return wide.select(F.col("dayofweek").cast("int"),
                       *[F.col(f"`{h}`").cast("double").alias(f"h{h}") for h in range(24)])


def flag_effect(df: DataFrame, flag: str = "holiday_any", by: str = "hour",
                value: str = "bikes_available_mean") -> DataFrame:
    """Mean with the flag on, off, and on minus off, per group."""
    on = F.avg(F.when(F.col(flag) == 1, F.col(value)))
    off = F.avg(F.when(F.col(flag) == 0, F.col(value)))
    return df.groupBy(by).agg(on.alias("mean_on"), off.alias("mean_off")) \
        .withColumn("diff", F.col("mean_on") - F.col("mean_off"))


RAIN_EDGES = [-0.001, 0.0, 0.1, 0.5, 1.0, 2.0, 5.0, 100.0]
RAIN_LABELS = ["0", "0-0.1", "0.1-0.5", "0.5-1", "1-2", "2-5", "5-100"]


def binned_mean(spark: SparkSession, df: DataFrame, col: str = "precipitation", edges=None, labels=None,
                value: str = "bikes_available_mean") -> DataFrame:
    """Rows and mean value per right-closed bin ``(edge_i, edge_i+1]``; empty bins show null.

    The bin table is a tiny fixed dimension (one row per bin), joined to the aggregate.
    """
    edges = edges or RAIN_EDGES
    labels = labels or RAIN_LABELS
    x = F.col(col)
    idx = F.lit(None).cast("int")
    for i in reversed(range(len(labels))):
        idx = F.when((x > edges[i]) & (x <= edges[i + 1]), F.lit(i)).otherwise(idx)
    agg = df.select(idx.alias("bin_index"), F.col(value).alias("v")).where(F.col("bin_index").isNotNull()) \
        .groupBy("bin_index").agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"), F.avg("v").alias("mean_bikes"))
    schema = T.StructType([T.StructField("bin_index", T.IntegerType()), T.StructField("label", T.StringType())])
    bins = spark.createDataFrame(list(enumerate(labels)), schema)
    return (bins.join(F.broadcast(agg), "bin_index", "left")
                .select("bin_index", "label", F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
                        "mean_bikes"))


def unit_histogram(df: DataFrame, col: str = "bikes_available_mean", lo: int = 0, hi: int = 60) -> DataFrame:
    """Rows per whole unit ``floor(value)`` for values within ``[lo, hi]``."""
    x = F.col(col)
    return (df.where(x.between(lo, hi)).select(F.floor(x).cast("bigint").alias("unit"))
              .groupBy("unit").agg(F.count(F.lit(1)).cast("bigint").alias("n_rows")))


def capped_histogram(values: DataFrame, col: str, bins: int = 50, cap_q: float = 0.99) -> DataFrame:
    """Equal-width histogram after capping at the ``cap_q`` quantile (linear interpolation).

    Bin i holds ``lo + i*w <= x < lo + (i+1)*w``, the last also ``cap``; with all values equal
    there is one bin. The bounds are a one-row aggregate exploded into bins, and the counts a
    second aggregate joined to them, so the bin table never exceeds ``bins`` rows.
    """
    cap = values.agg(F.percentile(F.col(col).cast("double"), cap_q).alias("cap"))
    capped = values.select(F.least(F.col(col).cast("double"), F.lit(cap.scalar())).alias("x")) \
        .where(F.col("x").isNotNull())
    bounds = capped.agg(F.min("x").alias("lo"), F.max("x").alias("hi"))
    w = (F.col("hi") - F.col("lo")) / bins
    n_bins = F.when(F.col("hi") > F.col("lo"), F.lit(bins)).otherwise(F.lit(1))
    edges = bounds.select("lo", "hi", w.alias("w"), F.explode(F.sequence(F.lit(0), n_bins - 1)).alias("bin"))
    edges = edges.select(F.col("bin").cast("int"),
                         F.when(F.col("w") > 0, F.col("lo") + F.col("bin") * F.col("w")).otherwise(F.col("lo"))
                         .alias("bin_lo"),
                         F.when(F.col("w") > 0, F.col("lo") + (F.col("bin") + 1) * F.col("w")).otherwise(F.col("hi"))
                         .alias("bin_hi"))
    lo, hi = bounds.select("lo").scalar(), bounds.select("hi").scalar()
    width = (hi - lo) / bins
    near = F.floor((F.col("x") - lo) / width)
    # Rounding can put a value on an edge one bin off, so the edges themselves decide.
    exact = near + F.when(F.col("x") >= lo + (near + 1) * width, 1).when(F.col("x") < lo + near * width, -1).otherwise(0)
    idx = F.when(hi > lo, F.least(exact, F.lit(bins - 1))).otherwise(F.lit(0))
    counts = capped.select(idx.cast("int").alias("bin")).groupBy("bin") \
        .agg(F.count(F.lit(1)).cast("bigint").alias("n_stations"))
    return (edges.join(F.broadcast(counts), "bin", "left")
                 .select("bin", "bin_lo", "bin_hi", F.coalesce("n_stations", F.lit(0)).cast("bigint").alias("n_stations")))


# ---------------------------------------------------------------- quantiles and summaries

def _nonnull_double(c: str) -> Column:
    return F.col(c).cast("double")


def _count_once(counts: DataFrame) -> DataFrame:
    """Writes the counts to the shared checkpoint folder, since several steps read them."""
    checkpoint_root(counts.sparkSession)
    return counts.checkpoint()


def running_counts(counts: DataFrame, by: list, x: str) -> DataFrame:
    """Adds ``below``, the rows with a smaller value in the group, and ``total``, all its rows.

    ``counts`` has one row per group and distinct value ``x`` (a double) with its number of rows ``c``. Values are
    added up in slices whose borders come from a quantile sketch of the distinct values, so outliers don't crowd
    the rest into one slice. Both broadcast sides are small whatever the data: ``SLICES`` values per group.
    """
    shares = [k / SLICES for k in range(1, SLICES)]
    borders = counts.groupBy(*by).agg(F.percentile_approx(x, shares, 20 * SLICES).alias("_borders"))
    place = F.size(F.filter(F.coalesce("_borders", F.array().cast("array<double>")), lambda border: border < F.col(x)))
    sliced = counts.join(F.broadcast(borders), by).withColumn("_slice", place).drop("_borders")
    group = Window.partitionBy(*by)
    before = group.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    sums = sliced.groupBy(*by, "_slice").agg(F.sum("c").alias("_c")).select(
        *by, "_slice", F.coalesce(F.sum("_c").over(before), F.lit(0)).alias("_before"), F.sum("_c").over(group).alias("total"))
    inside = Window.partitionBy(*by, "_slice").orderBy(x).rowsBetween(Window.unboundedPreceding, -1)
    return (sliced.withColumn("_inside", F.coalesce(F.sum("c").over(inside), F.lit(0)))
                  .join(F.broadcast(sums), [*by, "_slice"])
                  .withColumn("below", F.col("_before") + F.col("_inside")).drop("_slice", "_before", "_inside"))


def grouped_quantiles(values: DataFrame, by: list, x: str, ps, names) -> DataFrame:
    """Per group: ``n_values`` (non-null) and quantiles interpolated at ``p * (n - 1)``, null without values."""
    counts = _count_once(values.groupBy(*by, x).agg(F.count(x).alias("c")))
    position = [F.greatest(F.col("total") - 1, F.lit(0)) * F.lit(float(p)) for p in ps]

    def value_at(rank: Column) -> Column:
        return F.min(F.when(F.col("below") + F.col("c") > rank, F.col(x)))

    found = running_counts(counts, by, x).groupBy(*by).agg(
        F.max("total").cast("bigint").alias("n_values"),
        *[F.struct(value_at(F.floor(q)).alias("a"), value_at(F.ceil(q)).alias("b"), F.max(q - F.floor(q)).alias("part")).alias(f"_{n}")
          for q, n in zip(position, names)])
    return found.select(*by, "n_values", *[
        F.when(F.col(f"_{n}.a") == F.col(f"_{n}.b"), F.col(f"_{n}.a"))
        .otherwise(F.col(f"_{n}.a") * (1 - F.col(f"_{n}.part")) + F.col(f"_{n}.b") * F.col(f"_{n}.part")).alias(n) for n in names])


def exact_quantiles(df: DataFrame, cols, ps=PERCENTILES, names=PERCENTILE_NAMES, name_col: str = "column_name") -> DataFrame:
    """Per column: non-null count and interpolated quantiles at ``p*(n-1)``; null when empty."""
    each = F.explode(F.array(*[F.struct(F.lit(c).alias(name_col), _nonnull_double(c).alias("x")) for c in cols]))
    found = grouped_quantiles(df.select(each.alias("v")).select("v.*"), [name_col], "x", ps, names)
    every = df.sparkSession.range(1).select(F.explode(F.array(*[F.lit(c) for c in cols])).alias(name_col))
    return every.join(F.broadcast(found), name_col, "left") \
        .select(name_col, F.coalesce("n_values", F.lit(0)).cast("bigint").alias("n_values"), *names)


def approx_quantiles(df: DataFrame, cols, ps=PERCENTILES, names=PERCENTILE_NAMES,
                     rank_error: float = 0.001) -> DataFrame:
    """Per column: exact non-null count and quantiles within ``rank_error * n`` ranks.

    ``percentile_approx`` keeps a fixed-size sketch per column whatever the row count; its
    accuracy parameter is the inverse of the relative rank error, here ten times tighter than
    the stated error.
    """
    accuracy = int(round(10.0 / rank_error))
    aggs = []
    for i, c in enumerate(cols):
        aggs += [F.count(c).alias(f"n{i}"), F.percentile_approx(_nonnull_double(c), list(ps), accuracy).alias(f"q{i}")]
    wide = df.agg(*aggs)
    rows = {c: F.struct(F.col(f"n{i}").cast("bigint").alias("n_values"),
                        *[F.col(f"q{i}")[j].alias(nm) for j, nm in enumerate(names)])
            for i, c in enumerate(cols)}
    return stack_structs(wide, rows)


def describe(df: DataFrame, cols) -> DataFrame:
    """Per column: count, mean, sample deviation, minimum, quartiles and maximum."""
    aggs = []
    for i, c in enumerate(cols):
        x = _nonnull_double(c)
        aggs += [F.count(c).alias(f"n{i}"), F.avg(x).alias(f"m{i}"), F.stddev_samp(x).alias(f"s{i}"),
                 F.min(x).alias(f"lo{i}"), F.max(x).alias(f"hi{i}")]
    wide = df.agg(*aggs)
    rows = {c: F.struct(F.col(f"n{i}").cast("bigint").alias("count"), F.col(f"m{i}").alias("mean"),
                        F.col(f"s{i}").alias("std"), F.col(f"lo{i}").alias("min"),
                        F.col(f"hi{i}").alias("max"))
            for i, c in enumerate(cols)}
    quartiles = exact_quantiles(df, cols, [0.25, 0.5, 0.75], ["q25", "q50", "q75"])
    return stack_structs(wide, rows).join(F.broadcast(quartiles), "column_name") \
        .select("column_name", "count", "mean", "std", "min", "q25", "q50", "q75", "max")


def box_stats(df: DataFrame, flags, value: str = "bikes_available_mean") -> DataFrame:
    """Five-number summary of ``value`` per (flag, flag value) that occurs.

    Each row is emitted once per flag (an explode of a few structs) and counted by value at once.
    """
    per_flag = F.explode(F.array(*[F.struct(F.lit(f).alias("flag"), F.col(f).cast("int").alias("value"))
                                   for f in flags]))
    long = df.select(per_flag.alias("fv"), F.col(value).cast("double").alias("x")) \
        .select("fv.flag", "fv.value", "x").where(F.col("value").isNotNull())
    return grouped_quantiles(long, ["flag", "value"], "x", [0.0, 0.25, 0.5, 0.75, 1.0], ["min", "q1", "median", "q3", "max"])


# ---------------------------------------------------------------- correlations

def _nan_to_null(c: Column) -> Column:
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def safe_corr(a: Column, b: Column) -> Column:
    """Pearson correlation over rows where both are present; null when a side is constant.

    Built from population covariance and variances of the complete rows. Rounding can leave a
    constant column a tiny variance, so its smallest and largest values decide.
    """
    both = a.isNotNull() & b.isNotNull()
    x, y = F.when(both, a), F.when(both, b)
    varies = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return F.when(varies, F.try_divide(F.covar_pop(x, y), F.sqrt(F.var_pop(x) * F.var_pop(y))))


def _pairs(cols):
    return [(i, j) for i in range(len(cols)) for j in range(i, len(cols))]


def _pair_rows(df: DataFrame, cols) -> DataFrame:
    """One row per (unordered pair, input row) with both values present: ``pair``, ``x``, ``y``.

    The explode feeds a grouped aggregation directly, so the expanded rows are combined
    map-side and never shuffled.
    """
    items = [F.struct(F.lit(k).alias("pair"), F.col(cols[i]).cast("double").alias("x"),
                      F.col(cols[j]).cast("double").alias("y")) for k, (i, j) in enumerate(_pairs(cols))]
    return df.select(F.explode(F.array(*items)).alias("p")).select("p.*") \
        .where(F.col("x").isNotNull() & F.col("y").isNotNull())


def _pair_names(spark: SparkSession, cols) -> DataFrame:
    """Both orders of every unordered pair: ``pair``, ``col_a``, ``col_b`` (a few hundred rows)."""
    names = []
    for k, (i, j) in enumerate(_pairs(cols)):
        names.append(F.struct(F.lit(k).alias("pair"), F.lit(cols[i]).alias("col_a"), F.lit(cols[j]).alias("col_b")))
        if i != j:
            names.append(F.struct(F.lit(k).alias("pair"), F.lit(cols[j]).alias("col_a"), F.lit(cols[i]).alias("col_b")))
    return spark.range(1).select(F.explode(F.array(*names)).alias("p")).select("p.*")


def _long_matrix(spark: SparkSession, per_pair: DataFrame, cols, value: str) -> DataFrame:
    out = _pair_names(spark, cols).join(F.broadcast(per_pair), "pair", "left")
    return out.select("col_a", "col_b", F.coalesce("n_pairs", F.lit(0)).cast("bigint").alias("n_pairs"),
                      F.when(F.col("n_pairs") >= 2, F.col(value)).alias(value))


def pearson_matrix(df: DataFrame, cols) -> DataFrame:
    """Long Pearson matrix ``(col_a, col_b, n_pairs, r)``, nulls dropped per pair.

    Rows are expanded into one row per unordered pair with both values present and grouped by
    pair: four aggregates per group instead of hundreds in one row. Each pair is computed once
    and mirrored, so ``r(a, b) = r(b, a)`` exactly; the diagonal is 1 where defined.
    """
    cols = list(cols)
    diag = [k for k, (i, j) in enumerate(_pairs(cols)) if i == j]
    per_pair = _pair_rows(df, cols).groupBy("pair").agg(
        F.count(F.lit(1)).alias("n_pairs"), safe_corr(F.col("x"), F.col("y")).alias("r"))
    per_pair = per_pair.withColumn("r", F.when(F.col("pair").isin(diag) & F.col("r").isNotNull(), F.lit(1.0))
                                   .otherwise(_nan_to_null(F.col("r"))))
    return _long_matrix(df.sparkSession, per_pair, cols, "r")


def _centred_ranks(counts: DataFrame, side: str) -> DataFrame:
    """Tie-averaged rank of each distinct value per pair, less the mean rank of the pair.

    The rank is the rows below plus (ties + 1) / 2, and the mean rank (rows + 1) / 2.
    """
    values = counts.groupBy("pair", side).agg(F.sum("c").alias("c"))
    return running_counts(values, ["pair"], side).select(
        "pair", side, (F.col("below") + (F.col("c") - F.col("total")) / 2.0).alias(f"r{side}"))


def spearman_matrix(df: DataFrame, cols) -> DataFrame:
    """Long Spearman matrix ``(col_a, col_b, n_pairs, rho)``: ranks per pair over complete rows.

    Rows are counted per unordered pair of columns and pair of values before anything is shuffled. Ranks
    are computed over distinct values and joined to these counts, never to rows. rho is null when a side
    is constant, and the mirror half repeats the value.
    """
    cols = list(cols)
    counts = _count_once(_pair_rows(df, cols).groupBy("pair", "x", "y").agg(F.count(F.lit(1)).alias("c")))
    ranked = counts.join(_centred_ranks(counts, "x"), ["pair", "x"]).join(_centred_ranks(counts, "y"), ["pair", "y"])
    c, x, y = F.col("c"), F.col("rx"), F.col("ry")
    per_pair = ranked.groupBy("pair").agg(
        F.sum("c").cast("bigint").alias("n_pairs"),
        F.try_divide(F.sum(c * x * y), F.sqrt(F.sum(c * x * x)) * F.sqrt(F.sum(c * y * y))).alias("rho"))
    return _long_matrix(df.sparkSession, per_pair, cols, "rho")


def top_k(df: DataFrame, order, k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with their rank from 1.

    ``orderBy().limit()`` plans as a per-partition top-k plus a merge of ``k`` rows per
    partition, so the data is never sorted globally; the rank is then added over ``k`` rows.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def value_counts(df: DataFrame, col: str, name: str = "n_rows") -> DataFrame:
    """Rows per value of ``col``, a null value being its own group, commonest first."""
    return df.groupBy(col).agg(F.count(F.lit(1)).cast("bigint").alias(name)) \
        .orderBy(F.col(name).desc(), F.col(col).asc_nulls_last())
