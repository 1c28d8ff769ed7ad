"""Helpers of the corpus operators: bounded Arrow slices, word hashes and staged tables."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourlypanel.session import work_dir

#: Bytes of text that one step of a Python task holds at once; a longer text is a step of its own.
SLICE_BYTES = 2 << 20

_SPACE = np.zeros(256, bool)
_SPACE[list(b" \t\n\v\f\r")] = True


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text",
                limit: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Slices of at most ``limit`` bytes of text, each with its texts as UTF-8; null counts as empty."""
    for batch in batches:
        if not batch.num_rows:
            continue
        texts = batch.column(column).cast(pa.binary())
        sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes) // limit
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            if end > start:
                yield (batch.slice(start, end - start),
                       [t or b"" for t in texts.slice(start, end - start).to_pylist()])


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all bits (the splitmix64 finaliser)."""
    x = values.astype(np.uint64)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64))
_LOWER = np.arange(256)
_LOWER[65:91] += 32
_BYTE_FOLDED = _BYTE[_LOWER]


class Words(NamedTuple):
    """The words of several texts: hash, where each text's words start (one more entry than texts), and
    where each word starts in the texts joined by one byte."""

    hashes: np.ndarray
    first: np.ndarray
    at: np.ndarray


def hash_words(texts: list[bytes], fold: bool = False, block: int = 1 << 20) -> Words:
    """64-bit hashes of all words, split at ASCII white space; ``fold`` ignores the case of A to Z."""
    data = np.frombuffer(b" ".join(texts) + b" ", np.uint8)
    inside = ~_SPACE[data]
    edges = np.flatnonzero(np.diff(inside.view(np.int8), prepend=np.int8(0)))
    starts, sizes = edges[0::2], edges[1::2] - edges[0::2]
    table, chars = _BYTE_FOLDED if fold else _BYTE, data[inside]
    ends = np.cumsum(sizes)
    hashes = np.empty(len(sizes), np.uint64)
    k = 0
    while k < len(sizes):
        low = ends[k] - sizes[k]
        stop = max(k + 1, int(np.searchsorted(ends, low + block, "right")))
        own = sizes[k:stop]
        offsets = ends[k:stop] - own - low
        place = np.arange(ends[stop - 1] - low) - np.repeat(offsets, own)
        power = np.full(own.max(), 0x9E3779B97F4A7C15, np.uint64)
        power[0] = 1
        hashes[k:stop] = np.add.reduceat(table[chars[low:ends[stop - 1]]] * np.cumprod(power)[place], offsets)
        k = stop
    text_starts = np.cumsum([0, *(len(t) + 1 for t in texts)])
    return Words(mix(hashes), np.searchsorted(starts, text_starts), starts)


def hash_windows(words: np.ndarray, width: int) -> np.ndarray:
    """One hash for every run of ``width`` consecutive words."""
    n = len(words) - width + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for k in range(width):
        total = total * np.uint64(0x9E3779B97F4A7C15) + words[k:k + n]
    return mix(total)


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write a result below the shared checkpoint folder and read it back, which cuts its lineage."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_groups(rows: DataFrame, groups: DataFrame, key: str, spread: str, salts: int = 16) -> DataFrame:
    """Left join of rows with a table of one row per key, where one key may hold a third of all rows.

    Each key's row is repeated for every salt, and the column ``spread`` deals a key's rows over the salts.
    Both sides are shuffled for the join alone, so Spark can split what is still large.
    """
    salt = "__salt"
    repeated = groups.withColumn(salt, F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    dealt = rows.withColumn(salt, F.pmod(F.xxhash64(spread), F.lit(salts)).cast("int"))
    return dealt.join(repeated, [key, salt], "left").drop(salt)


def fold_number(key: Column, folds: int = 5) -> Column:
    """The fold of a row: CRC-32 of its key as text, modulo ``folds``. Fold 0 is held out."""
    return F.crc32(key.cast("string").cast("binary")) % folds


def labelled_sample(df: DataFrame, key: str, limit: int) -> DataFrame:
    """At most ``limit`` rows, the same ones in every run: those with the smallest hash of ``key``."""
    return df.orderBy(F.xxhash64(key), key).limit(limit)


def gather(flat: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The runs of ``flat`` with these starts and sizes, one after the other."""
    ends = np.cumsum(sizes)
    total = int(ends[-1]) if len(ends) else 0
    return flat[np.arange(total) + np.repeat(starts - (ends - sizes), sizes)]


def map_texts(docs: DataFrame, score: Callable[[], Callable[[list[bytes]], list[pa.Array]]], columns: str,
              id_col: str = "doc_id", text_col: str = "text", keep: list[str] | None = None, limit: int = SLICE_BYTES) -> DataFrame:
    """Add columns computed from texts in bounded slices; the result has the id, or ``keep``, and ``columns``.

    ``score`` is called once per task and returns the function that maps a slice to the new columns.
    """
    kept = keep or [id_col]
    source = docs.select(*[F.col(c).alias(f"k{n}") for n, c in enumerate(kept)], F.col(text_col).alias("text"))
    new = [c.split()[0] for c in columns.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        per_slice = score()
        for batch, texts in text_slices(batches, limit=limit):
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(kept)], *per_slice(texts)],
                                             [*batch.schema.names[:len(kept)], *new])

    kinds = ", ".join(f"k{n} {source.schema[n].dataType.simpleString()}" for n in range(len(kept)))
    return source.mapInArrow(run, f"{kinds}, {columns}").withColumnsRenamed({f"k{n}": c for n, c in enumerate(kept)})
