"""Near-duplicate groups by MinHash: one permutation, densified bins, banded buckets, star-shaped candidates.

A text's set holds its distinct runs of ``width`` words. Texts with equal sets form a class, and one
of each class goes on. Its set is hashed once; the smallest hash of each of 256 bins is its signature,
and an empty bin borrows from the first filled one in an order of its own. Signatures are cut into
bands, and texts with an equal band share a bucket. Each bucket links its members only to its hub, the
member met most often, so candidate edges grow with the texts and not with the square of a group.
The members of one hub are then compared on their full sets, and only a spanning set of the links found
leaves a task. Pairs are never rows. A large group is first compared with its hub alone, each text once. Texts
linked to the hub need no links among themselves, so only the rest meets the others, in blocks of bounded size.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourlypanel.llm.components import connected_components
from hourlypanel.llm.shared import hash_windows, hash_words, join_groups, mix, stage, text_slices

BINS = 256
#: Shingles of one block of a star; two blocks are compared in one task.
BLOCK_SHINGLES = 1 << 18
#: Largest chance that a pair at the threshold shares no bucket.
MISS = 1e-4

_DONORS = np.argsort(mix(np.arange(BINS * BINS, dtype=np.uint64)).reshape(BINS, BINS), axis=1)


def rows_per_band(threshold: float) -> int:
    """The longest band that still lets fewer than ``MISS`` of the pairs at the threshold slip through."""
    fits = [r for r in range(1, 33) if (1 - threshold ** r) ** (BINS // r) <= MISS]
    return max(fits, default=1)


def shingle_set(words: np.ndarray, width: int) -> np.ndarray:
    """Sorted distinct hashes of all word runs; a shorter text is one run, a text without words has none."""
    return np.unique(hash_windows(words, min(width, len(words)))) if len(words) else words


def signature(shingles: np.ndarray) -> np.ndarray:
    """Smallest hash per bin, bins being the top byte of the sorted hashes; empty bins borrow."""
    bins, first = np.unique(shingles >> np.uint64(56), return_index=True)
    filled = np.zeros(BINS, bool)
    filled[bins.astype(np.int64)] = True
    slots = np.zeros(BINS, np.uint64)
    slots[filled] = shingles[first]
    empty = np.flatnonzero(~filled)
    if len(empty):
        order = _DONORS[empty]
        slots[empty] = slots[order[np.arange(len(empty)), filled[order].argmax(axis=1)]]
    return slots


def band_keys(slots: np.ndarray, rows: int) -> np.ndarray:
    """One 64-bit key per band; equal bands at different places get different keys."""
    bands = slots[:BINS // rows * rows].reshape(-1, rows)
    keys = np.arange(len(bands), dtype=np.uint64)
    for k in range(rows):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + bands[:, k])
    return keys.view(np.int64)


def _signatures(width: int, rows: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches):
            words = hash_words(texts, fold=True)
            sizes, ids, keys = [], [], []
            for a, b in zip(words.first, words.first[1:]):
                shingles = shingle_set(words.hashes[a:b], width)
                sizes.append(len(shingles))
                ids.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest() if len(shingles) else None)
                keys.append(band_keys(signature(shingles), rows) if len(shingles) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(sizes, pa.int64()), pa.array(ids, pa.binary()),
                 pa.array(keys, pa.list_(pa.int64()))], ["id", "n_shingles", "set_id", "bands"])
    return run


def _sets(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches):
            words = hash_words(texts, fold=True)
            sets = [shingle_set(words.hashes[a:b], width).tobytes() for a, b in zip(words.first, words.first[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("cells"), pa.array(sets, pa.binary())], ["id", "cells", "shingles"])
    return run


def links_within(sets: list[np.ndarray], threshold: float) -> np.ndarray:
    """For each set, the index of the group it belongs to when sets of at least this similarity are linked.

    The set that meets the most others is compared first. Everything outside the largest group is then
    compared with all sets, so that no link between two groups is missed.
    """
    n = len(sets)
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(n), sizes)
    _, code = np.unique(np.concatenate(sets), return_inverse=True)
    counts = np.bincount(code)
    order = np.argsort(code, kind="stable")
    ends = np.cumsum(counts)
    posting, own_ends = owner[order], np.cumsum(sizes)
    group = np.arange(n)

    def compare(x: int) -> None:
        mine = code[own_ends[x] - sizes[x]:own_ends[x]]
        mine = mine[counts[mine] > 1]
        spans = counts[mine]
        if not len(mine):
            return
        at = np.arange(spans.sum()) + np.repeat(ends[mine] - spans - (np.cumsum(spans) - spans), spans)
        shared = np.bincount(posting[at], minlength=n)
        near = np.flatnonzero(shared >= threshold * (sizes + sizes[x] - shared) - 1e-9)
        found = np.unique(np.append(group[near], group[x]))
        if len(found) > 1:
            group[np.isin(group, found)] = found[0]

    weight = np.add.reduceat(counts[code], own_ends - sizes) / sizes
    centre = int(weight.argmax())
    compare(centre)
    for x in np.flatnonzero(group != group[centre]):
        if group[x] != group[centre]:
            compare(x)
    return group


def _link_block(threshold: float):
    def run(table: pa.Table) -> pa.Table:
        ids = table.column("id").to_numpy()
        ids, first = np.unique(ids, return_index=True)
        raw = table.column("shingles")
        group = links_within([np.frombuffer(raw[int(k)].as_py(), np.uint64) for k in first], threshold)
        lowest = np.full(len(ids), np.iinfo(np.int64).max)
        np.minimum.at(lowest, group, ids)
        a, b = ids, lowest[group]
        return pa.table({"a": a[a != b], "b": b[a != b]})
    return run


def _link_hub(threshold: float):
    """Links between a star's hub, which every block holds, and the texts of one block."""
    def run(table: pa.Table) -> pa.Table:
        ids, raw, hub = table.column("id").to_numpy(), table.column("shingles"), table.column("hub")[0].as_py()
        own = np.frombuffer(raw[int(np.flatnonzero(ids == hub)[0])].as_py(), np.uint64)
        sets = [np.frombuffer(s.as_py(), np.uint64) for s in raw]
        sizes = np.array([len(s) for s in sets])
        found = np.isin(np.concatenate(sets), own)
        shared = np.add.reduceat(found, np.cumsum(sizes) - sizes, dtype=np.int64)
        near = np.unique(ids[shared >= threshold * (sizes + len(own) - shared) - 1e-9])
        return pa.table({"a": np.full(len(near), hub), "b": near})
    return run


def _link_stars(source: DataFrame, stars: DataFrame, width: int, threshold: float) -> DataFrame:
    """Links (a, b) that connect the members of each star (hub, id, n_shingles) wherever their sets do."""
    cell = "struct<hub:long,i:int,j:int>"

    def compare(cells: DataFrame, link) -> DataFrame:
        """``link`` applied to the texts of each cell; ``cells`` has id and cell."""
        wanted = cells.groupBy("id").agg(F.collect_set("cell").alias("cells"))
        # Texts that share a bucket grow with the corpus, so small inputs don't get a broadcast plan of their own.
        sets = source.join(wanted.hint("merge"), "id").mapInArrow(_sets(width), f"id long, cells array<{cell}>, shingles binary")
        return sets.select("id", "shingles", F.explode("cells").alias("cell")).select(
            "id", "shingles", "cell.*").groupBy("hub", "i", "j").applyInArrow(link, "a long, b long")

    def place(i: Column, j: Column) -> Column:
        return F.struct("hub", i.cast("int").alias("i"), j.cast("int").alias("j")).alias("cell")

    def count_blocks(rows: DataFrame, by: list[str]) -> DataFrame:
        return rows.groupBy(*by).agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks"))

    def each(n: Column) -> Column:
        return F.sequence(F.lit(0), n - 1)

    sized = stars.join(count_blocks(stars, ["hub"]), "hub")
    small, large = sized.where("blocks = 1"), sized.where("blocks > 1")
    block = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    to_hub = large.select("id", place(block, F.lit(0))).union(
        large.select("hub", "blocks").distinct().select("*", F.explode(each(F.col("blocks"))).alias("b")).select(F.col("hub").alias("id"), place(F.col("b"), F.lit(0))))
    linked = stage(compare(to_hub, _link_hub(threshold)), "near-dups-hub-links")

    members = large.drop("blocks").join(linked.select(F.col("a").alias("hub"), F.col("b").alias("id"), F.lit(True).alias("near")).distinct(),
                                        ["hub", "id"], "left").withColumn("near", F.coalesce("near", F.lit(False)))
    far = count_blocks(members.where("not near"), ["hub"]).withColumnRenamed("blocks", "far")
    near = count_blocks(members.where("near"), ["hub"]).withColumnRenamed("blocks", "near_blocks")
    rest = members.join(far, "hub").join(near, "hub", "left").withColumn("near_blocks", F.coalesce("near_blocks", F.lit(0)))
    own_far, own_near = (F.pmod(F.xxhash64("id"), F.greatest(F.col(c), F.lit(1))).cast("int") for c in ("far", "near_blocks"))
    # Near blocks have numbers from ``far`` on; each meets every far block, and far blocks meet each other.
    of_near = F.transform(each(F.col("far")), lambda other: place(other, F.col("far") + own_near))
    of_far = F.transform(each(F.col("far") + F.col("near_blocks")), lambda other: place(F.least(own_far, other), F.greatest(own_far, other)))
    among = rest.select("id", F.explode(F.when(F.col("near"), of_near).otherwise(of_far)).alias("cell"))
    return compare(among.union(small.select("id", place(F.lit(0), F.lit(0)))), _link_block(threshold)).union(linked)


def find_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         width: int = 5, threshold: float = 0.8) -> DataFrame:
    """Group texts whose sets of word runs have at least this Jaccard similarity, directly or by a chain.

    Returns id, n_shingles (size of the set), component_id (smallest id of the group) and kept (true for
    that one). Words are split at ASCII white space and A to Z count as a to z. A text with fewer words
    than ``width`` is one run. Null and empty texts have an empty set, link with nothing and are kept.
    Rows that repeat an id are one text (the result repeats them too). Ids must be integers, not null.
    """
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    rows = rows_per_band(threshold)
    sign = stage(source.mapInArrow(_signatures(width, rows), "id long, n_shingles long, set_id binary, bands array<long>"),
                 "near-dups-signatures")
    classes = sign.where("set_id is not null").groupBy("set_id").agg(F.min("id").alias("rep"), F.count("*").alias("n"))
    reps = sign.join(classes.select(F.col("rep").alias("id"), "set_id"), ["id", "set_id"], "left_semi").select(
        "id", "n_shingles", F.explode("bands").alias("key"))
    shared = reps.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    entries = stage(reps.join(shared, "key"), "near-dups-buckets")
    met = entries.groupBy("id").agg(F.sum("n").alias("met"))
    hubs = entries.join(met, "id").groupBy("key").agg(
        F.max(F.struct("met", (-F.col("id")).alias("low"))).alias("top")).select("key", (-F.col("top.low")).alias("hub"))
    stars = stage(entries.join(hubs, "key").select("hub", "id", "n_shingles").distinct(), "near-dups-stars")
    links = _link_stars(source, stars, width, threshold)
    groups = connected_components(links)
    shared_sets = classes.join(groups.withColumnRenamed("node", "rep"), "rep", "left").where("n > 1 or component is not null")
    member = join_groups(sign.select("id", "n_shingles", "set_id"), shared_sets, "set_id", "id")
    component = F.coalesce("component", "rep", "id")
    return member.select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id"),
                         (F.col("id") == component).alias("kept"))
