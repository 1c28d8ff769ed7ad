"""Hard negatives: for an anchor and each of its nearest rows of the same label, close rows of other labels.

Anchors are clustered by direction. A cluster's members share one list of candidates, sorted once by how high
any member could score them: the candidate's length times the cosine of its least possible angle to the
cluster. Every member walks that list and stops when the bound proves that nothing better can follow.

Candidates lie in shards and anchors in blocks of one cluster each, both written once to the shared folder. A
task holds one shard and reads the blocks one after the other, so candidates are never copied per cluster.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourlypanel.llm.files import read_file, write_file
from hourlypanel.llm.shared import stage
from hourlypanel.session import work_dir

#: Candidates of a shard, at most and (where that gives every core a shard) at least; anchors of a block.
SHARD, LEAST_SHARD, BLOCK = 1 << 16, 1 << 12, 1 << 10
#: Anchors that the clusters' directions are fitted on, and clusters, at most. Every anchor is assigned to one.
SAMPLE, CLUSTERS = 4096, 256
#: Candidates that members meet in their first step and in later ones, at most.
FIRST_STEP, STEP = 64, 1024
_LOWEST = -(1 << 62)


class Rows(NamedTuple):
    """Rows of a block or shard: ids, labels, whole-number vectors and their lengths."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    norms: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> Rows:
        vectors = table.column("vector").combine_chunks().flatten().to_numpy().reshape(len(table), -1)
        return cls(table.column("id").to_numpy(), table.column("label").to_numpy(), vectors,
                   np.sqrt((vectors.astype(float) ** 2).sum(axis=1)))

    def angles(self, direction: np.ndarray) -> np.ndarray:
        """Angle of each vector to a direction of length 1; vectors of zeros have none."""
        return np.arccos(np.clip(self.vectors @ direction / np.maximum(self.norms, 1e-300), -1, 1))


class Asks(NamedTuple):
    """What is looked for: the anchor's place in its block, a tag to return, and the lowest and highest score."""

    anchor: np.ndarray
    tag: np.ndarray
    low: np.ndarray
    high: np.ndarray


def fit_directions(vectors: np.ndarray, n: int) -> np.ndarray:
    """Directions of up to ``n`` clusters by some rounds of spherical k-means."""
    if not len(vectors):
        return vectors
    units = vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-300)
    centres = units[:n]
    for _ in range(8):
        own = (units @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, own, units)
        sizes = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(sizes > 1e-9, sums / np.maximum(sizes, 1e-9), centres)
    return centres


def _products(a: np.ndarray, b: np.ndarray, largest: float) -> np.ndarray:
    """Exact inner products; below 2^53 floating-point sums of whole numbers are exact, and much faster."""
    return (a.astype(float) @ b.T.astype(float)).astype(np.int64) if largest < 2 ** 52 else a @ b.T


def walk(members: Rows, asks: Asks, shard: Rows, direction: np.ndarray, same_label: bool, k: int) -> tuple[np.ndarray, ...]:
    """The shard's ``k`` highest scores for each ask, ties to smaller ids: place of the ask, id, score."""
    spread = members.angles(direction).max(initial=0)
    reach = shard.norms * np.cos(np.maximum(0, shard.angles(direction) - spread))
    order = np.argsort(-reach, kind="stable")
    largest = members.norms.max(initial=0) * shard.norms.max(initial=0)
    floor = asks.low.copy()
    ask, found, score = (np.empty(0, np.int64) for _ in range(3))
    start, step = 0, FIRST_STEP
    while start < len(order):
        # The slack covers rounding in the angles.
        bound = members.norms * reach[order[start]] + 1e-6 * largest + 1
        open_ = np.flatnonzero((bound[asks.anchor] >= floor) & (floor <= asks.high))
        if not len(open_):
            break
        at = order[start:start + step]
        active, row = np.unique(asks.anchor[open_], return_inverse=True)
        scores = _products(members.vectors[active], shard.vectors[at], largest)
        fits = (shard.labels[at] == members.labels[active, None]) == same_label
        fits &= shard.ids[at] != members.ids[active, None]
        scores = np.where(fits, scores, _LOWEST - 1)[row]
        hit, column = np.nonzero((scores >= floor[open_, None]) & (scores <= asks.high[open_, None]))
        ask = np.append(ask, open_[hit])
        found, score = np.append(found, shard.ids[at[column]]), np.append(score, scores[hit, column])
        best = np.lexsort((found, -score, ask))
        place = np.arange(len(best)) - np.searchsorted(ask[best], ask[best])
        ask, found, score = (x[best[place < k]] for x in (ask, found, score))
        last = place[place < k] == k - 1
        floor[ask[last]] = score[last]
        start, step = start + step, min(2 * step, STEP)
    return ask, found, score


def _write_groups(rows: DataFrame, keys: list[str], folder: str) -> DataFrame:
    """Write each group to a file of its own and return the table of files: file, and the keys."""
    def write(table: pa.Table) -> pa.Table:
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, table.schema) as out:
            out.write_table(table)
        name = write_file(folder, ".arrow", sink.getvalue().to_pybytes())
        return pa.table({"file": [name], **{k: table.column(k)[:1].cast(pa.int64()) for k in keys}})

    return stage(rows.groupBy(*keys).applyInArrow(write, ", ".join(["file string", *(f"{k} long" for k in keys)])), "hard-negatives-files")


def _read(folder: str, name: str) -> pa.Table:
    return pa.ipc.open_stream(read_file(folder, name)).read_all()


def _search(shards: DataFrame, blocks: DataFrame, folder: str, directions: np.ndarray, same_label: bool, k: int) -> DataFrame:
    """The best rows of all shards for the asks of all blocks: anchor_id, tag, id, score, rank."""
    every = [(r.file, r.cluster) for r in blocks.collect()]  # one name for up to BLOCK anchors

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.column("file").to_pylist():
                shard = Rows.of(_read(folder, file))
                _, first = np.unique(shard.ids, return_index=True)  # rows that repeat an id lie in one shard
                shard = Rows(*(x[first] for x in shard))
                for name, cluster in every:
                    table = _read(folder, name)
                    members, asked = Rows.of(table), table.column("asks").combine_chunks()
                    own = np.repeat(np.arange(len(table)), asked.value_lengths().to_numpy())
                    asks = Asks(own, *(asked.flatten().field(f).to_numpy() for f in ("tag", "low", "high")))
                    ask, ids, scores = walk(members, asks, shard, directions[cluster], same_label, k)
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in (members.ids[own[ask]], asks.tag[ask], ids, scores)],
                                                     ["anchor_id", "tag", "id", "score"])

    found = shards.repartition(max(1, shards.count())).mapInArrow(run, "anchor_id long, tag long, id long, score long")
    best = Window.partitionBy("anchor_id", "tag").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, n_positives: int = 5, n_negatives: int = 3,
                        least_percent: int = 50, most_percent: int = 95, id_col: str = "vec_id",
                        vector_col: str = "embedding", label_col: str = "label", scale: int = 256) -> DataFrame:
    """Negatives of each anchor and positive: anchor_id, positive_id, rank, negative_id, positive_score, negative_score.

    A score is the inner product with the anchor, of components ``floor(scale * x)``. An anchor's positives are its
    ``n_positives`` best other rows of the same label. Their negatives are the best rows of other labels that score
    between ``least_percent`` and ``most_percent`` of the positive. Ties go to the smaller id. Pairs without such rows
    are left out. Rows with a null label or vector, or with null or non-finite components, take no part. Shorter vectors
    count as if filled up with zeros. Rows that repeat an id are equal to that id's row and are taken once. Ids and
    labels are integers; ids are not null. Other columns are ignored, and an empty table gives no rows.
    """
    spark, x = vectors.sparkSession, F.col(vector_col)
    usable = F.col(label_col).isNotNull() & x.isNotNull() & F.forall(
        x, lambda v: F.coalesce(F.abs(v.cast("double")) < float("inf"), F.lit(False)))
    rows = vectors.where(usable).select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
        F.transform(x, lambda v: F.floor(v.cast("double") * scale)).alias("vector"), is_anchor.alias("is_anchor"))
    n, n_anchors, dims = rows.agg(F.count("*"), F.count_if("is_anchor"), F.max(F.size("vector"))).first()
    dims = max(1, dims or 0)
    rows = rows.withColumn("vector", F.concat("vector", F.array_repeat(F.lit(0).cast("long"), F.lit(dims) - F.size("vector"))))
    n_shards = max(1, -(-n // SHARD), min(spark.sparkContext.defaultParallelism, n // LEAST_SHARD))
    folder = work_dir(spark, "hard-negatives")
    shards = _write_groups(rows.select("id", "label", "vector", F.pmod(F.xxhash64("id"), F.lit(n_shards)).alias("shard")), ["shard"], folder)

    anchors = rows.where("is_anchor").dropDuplicates(["id"]).select("id", "label", "vector")
    sample = anchors.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("vector").toArrow().column("vector").to_pylist()
    directions = fit_directions(np.array(sample, float).reshape(len(sample), dims), min(CLUSTERS, -(-n_anchors // BLOCK)))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = (Rows.of(pa.Table.from_batches([batch])).vectors @ directions.T).argmax(axis=1) if batch.num_rows else []
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(own, pa.int64())], [*batch.schema.names, "cluster"])

    assigned = stage(anchors.mapInArrow(assign, "id long, label long, vector array<long>, cluster long"), "hard-negatives-anchors")
    parts = assigned.groupBy("cluster").agg(F.ceil(F.count("*") / BLOCK).alias("parts"))
    assigned = assigned.join(parts, "cluster").withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts"))).drop("parts")

    def ask(tag: Column, low: Column, high: Column) -> Column:
        return F.struct(*[c.cast("long").alias(name) for c, name in ((tag, "tag"), (low, "low"), (high, "high"))])

    any_score = F.array(ask(F.lit(0), F.lit(_LOWEST), F.lit(-_LOWEST)))
    blocks = _write_groups(assigned.withColumn("asks", any_score), ["cluster", "part"], folder)
    positives = stage(_search(shards, blocks, folder, directions, True, n_positives).select(
        "anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score")), "hard-negatives-positives")

    def percent(share: int) -> Column:
        """Rounded down, in whole numbers."""
        part = F.col("positive_score") * share
        return F.call_function("div", part - F.pmod(part, F.lit(100)), F.lit(100))

    window = ask(F.col("positive_id"), -percent(-least_percent), percent(most_percent))
    asked = positives.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(window).alias("asks"))
    blocks = _write_groups(assigned.join(asked, "id"), ["cluster", "part"], folder)
    found = _search(shards, blocks, folder, directions, False, n_negatives).withColumnRenamed("tag", "positive_id")
    return found.join(positives, ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
