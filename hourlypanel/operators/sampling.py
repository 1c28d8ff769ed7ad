"""Repeatable samples and hash splits that pick the rows with the smallest hash.

Choosing the ``k`` smallest of ``n`` hashes needs no global sort. Lower-case hexadecimal
hashes of equal length order like numbers, so their first four characters split rows into at
most 65,536 ordered buckets:

1. count rows per bucket (a grouped aggregation; at most 65,536 result rows, whatever ``n``);
2. a running total over those bucket counts finds the one bucket where the ``k``-th row lies;
3. rows of earlier buckets are in, rows of later buckets out, and only the rows of that one
   bucket (about ``n / 65,536``) are ranked by their full hash.

The bucket table has a size bound by construction, so it is broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourlypanel.session import checkpoint_root

PREFIX_CHARS = 4


def key_hash(seed: str, entity: str = "station_id", time: str = "time_hour") -> Column:
    """Lower-case hex MD5 of ``seed|entity|yyyy-MM-dd HH:mm:ss``: the same in any engine."""
    text = F.concat_ws("|", F.lit(seed), F.col(entity).cast("string"),
                       F.date_format(F.col(time), "yyyy-MM-dd HH:mm:ss"))
    return F.md5(F.encode(text, "UTF-8"))


def smallest_k(df: DataFrame, hash_col: str, k, flag_col: str = "_in") -> DataFrame:
    """All rows with a boolean ``flag_col``: true for the ``k`` rows with the smallest hash.

    ``k`` is an integer or a scalar column (for example a fraction of a count). Hashes must be
    unique for the result to be exactly ``k`` rows.
    """
    k = F.lit(k) if not isinstance(k, Column) else k
    bucket = F.substring(F.col(hash_col), 1, PREFIX_CHARS)
    rows = df.withColumn("_bucket", bucket)
    counts = rows.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_c"))
    w = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    # At most 16**PREFIX_CHARS rows: a bounded table, ranked in one task and broadcast.
    counts = counts.withColumn("_before", F.coalesce(F.sum("_c").over(w), F.lit(0)))
    rows = rows.join(F.broadcast(counts), "_bucket")
    inside = (F.col("_before") + F.col("_c")) <= k
    outside = F.col("_before") >= k
    decided = rows.where(inside | outside).withColumn(flag_col, inside)
    edge = rows.where(~inside & ~outside)
    pos = F.row_number().over(Window.partitionBy("_bucket").orderBy(hash_col))
    edge = edge.withColumn(flag_col, (F.col("_before") + pos) <= k)
    return decided.unionByName(edge).drop("_bucket", "_c", "_before")


def hash_sample(df: DataFrame, n: int, seed: str = "42", entity: str = "station_id",
                time: str = "time_hour") -> DataFrame:
    """The ``min(n, rows)`` rows with the smallest key hash: ``entity``, ``time`` and ``h``."""
    hashed = df.select(entity, time, key_hash(seed, entity, time).alias("h"))
    return smallest_k(hashed, "h", n).where("_in").drop("_in")


def hash_split(df: DataFrame, q: float = 0.8, seed: str = "42", entity: str = "station_id",
               time: str = "time_hour") -> DataFrame:
    """``train`` for the ``floor(q * n)`` rows with the smallest key hash, ``test`` for the rest."""
    hashed = df.select(entity, time, key_hash(seed, entity, time).alias("h"))
    n_train = F.floor(F.lit(q) * hashed.agg(F.count(F.lit(1))).scalar())
    return (smallest_k(hashed, "h", n_train)
            .select(entity, time, F.when(F.col("_in"), "train").otherwise("test").alias("side")))


def sample_n(df: DataFrame, n: int, seed: int = 42, keys=("station_id", "time_hour")) -> DataFrame:
    """Exactly ``min(n, rows)`` distinct rows, each equally likely, the same for the same seed.

    Rows are ordered by a hash of their key and the seed, which is a uniform random
    permutation for unique keys; the first ``n`` are kept. Columns are unchanged.
    """
    h = F.md5(F.encode(F.concat_ws("|", F.lit(f"sample-{seed}"), *[F.col(c).cast("string") for c in keys]), "UTF-8"))
    cols = df.columns
    return smallest_k(df.withColumn("_h", h), "_h", n).where("_in").select(*cols)


def stratified_sample(df: DataFrame, is_stratum: Column, total: int = 1_000_000, quota: int = 300_000,
                      seed: int = 42, keys=("station_id", "time_hour"), names=("holiday", "other")) -> DataFrame:
    """Up to ``quota`` rows of the stratum, the rest of ``total`` from the other rows.

    With H stratum rows and O others: ``n_h = min(quota, H)``, ``n_o = min(total - quota, O)``,
    and when ``n_h + n_o < total`` the others fill up to ``min(O, total - n_h)``. Rows are drawn
    uniformly within each stratum by key hash; a ``stratum`` column names the side.
    """
    cols = df.columns
    h = F.md5(F.encode(F.concat_ws("|", F.lit(f"strata-{seed}"), *[F.col(c).cast("string") for c in keys]), "UTF-8"))
    # The input is read by the stratum counts and by both selections; one checkpoint (in the
    # session's checkpoint folder) computes it once instead of once per reader.
    checkpoint_root(df.sparkSession)
    tagged = (df.withColumn("stratum", F.when(F.coalesce(is_stratum, F.lit(False)), names[0]).otherwise(names[1]))
                .withColumn("_h", h).checkpoint())
    counts = tagged.agg(F.count_if(F.col("stratum") == names[0]).alias("H"),
                        F.count_if(F.col("stratum") == names[1]).alias("O"))
    n_h = F.least(F.lit(quota), counts.select("H").scalar())
    n_o0 = F.least(F.lit(total - quota), counts.select("O").scalar())
    n_o = F.when(n_h + n_o0 < total, F.least(counts.select("O").scalar(), F.lit(total) - n_h)).otherwise(n_o0)
    hashed = tagged
    picks = [smallest_k(hashed.where(F.col("stratum") == names[0]), "_h", n_h).where("_in"),
             smallest_k(hashed.where(F.col("stratum") == names[1]), "_h", n_o).where("_in")]
    return picks[0].unionByName(picks[1]).select(*cols, "stratum")


def shuffled(df: DataFrame, seed: int = 42, keys=("station_id", "time_hour")) -> DataFrame:
    """The rows in a repeatable random order (for writing a sample in shuffled order)."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in keys])
    return df.orderBy(h)


def complement(df: DataFrame, sample: DataFrame, keys=("station_id", "time_hour")) -> DataFrame:
    """The rows of ``df`` not drawn into ``sample`` (an anti join on the keys)."""
    return df.join(sample.select(*keys), list(keys), "left_anti")
