"""How the words of each source differ from those of the other sources of its language.

Words are counted once per language and source. The counts are kept by term: each term with the sources that
use it. To compare a source with all others, its terms are scattered through that index into one accumulator
per peer, as in Gustavson's product of sparse matrices, so pairs of postings are never rows. Smoothing gives a
source some share of terms that it never uses; those baselines are added from sums, not term by term.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourlypanel.llm.shared import gather, stage, text_slices

#: Documents of a language that must hold a term.
LEAST_DOCUMENTS = 10
#: Postings of one task's part of the index, and counted terms that a task holds before it passes them on.
SHARD_POSTINGS, HELD_TERMS = 1 << 20, 500_000
#: Sources that one task compares with all others.
BLOCK_SOURCES = 1024

#: Terms are runs of letters: A to Z as a to z, and every character beyond ASCII.
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def count_terms(docs: DataFrame) -> DataFrame:
    """Counts per task: lang, source, term, n (occurrences), docs; the term is null where documents are counted.

    ``docs`` has the columns text, lang and source; null counts as empty.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple[str, str], tuple[Counter, Counter]] = {}

        def flush() -> Iterator[pa.RecordBatch]:
            for (lang, source), (n, in_docs) in held.items():
                terms = [t and t.decode() for t in in_docs]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(terms)), pa.array([source] * len(terms)), pa.array(terms, pa.string()),
                     pa.array([n[t] for t in in_docs], pa.int64()), pa.array(list(in_docs.values()), pa.int64())],
                    ["lang", "source", "term", "n", "docs"])
            held.clear()

        for batch, texts in text_slices(batches):
            for text, lang, source in zip(texts, batch.column("lang").to_pylist(), batch.column("source").to_pylist()):
                n, in_docs = held.setdefault((lang or "", source or ""), (Counter(), Counter()))
                words = text.translate(_TERM_BYTES).split(b" ")
                n.update(words)
                in_docs.update({*words, None} - {b""})
            if sum(len(in_docs) for _, in_docs in held.values()) > HELD_TERMS:
                yield from flush()
        yield from flush()

    return docs.select("text", "lang", "source").mapInArrow(run, "lang string, source string, term string, n long, docs long")


def share(n: Column, total: Column) -> Column:
    """1 + floor(10^9 * n / total) for 0 <= n <= total, by long division: no step leaves 64 bits below 9 * 10^15."""
    rest, found = n, F.lit(0).cast("long")
    for scale in (1, 1000, 1000, 1000):
        found = found * scale + F.call_function("div", rest * scale, total)
        rest = (rest * scale) % total
    return found + 1


def gap(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """floor((p - q)^2 / (p + q))"""
    return (p - q) ** 2 // (p + q)


def _to_baselines(values: np.ndarray, base: np.ndarray) -> np.ndarray:
    """For each baseline, the sum of its gaps to all values."""
    distinct, times = np.unique(values, return_counts=True)
    total = np.zeros(len(base), np.int64)
    for k in range(0, len(distinct), 1024):
        total += times[k:k + 1024] @ gap(distinct[k:k + 1024, None], base[None, :])
    return total


def compare_rows(term: np.ndarray, peer: np.ndarray, p: np.ndarray, base: np.ndarray, rows: range) -> Iterator[np.ndarray]:
    """For each peer of ``rows``, the sums over all terms of its gaps to the peers after it.

    Postings (term, peer, p) are sorted by term; terms are numbered from 0, and each occurs at least once.
    """
    n_terms = int(term[-1]) + 1 if len(term) else 0
    ends = np.searchsorted(term, np.arange(n_terms), "right")
    sizes = np.diff(ends, prepend=0)
    order = np.argsort(peer, kind="stable")
    borders = np.searchsorted(peer[order], np.arange(len(base) + 1))
    own, used = [p[order[a:b]] for a, b in zip(borders, borders[1:])], np.diff(borders)
    to_rows = np.array([_to_baselines(values, base[rows.start:rows.stop]) for values in own])
    for x in rows:
        mine = order[borders[x]:borders[x + 1]]
        spans = sizes[term[mine]]
        at = gather(np.arange(len(term)), (ends - sizes)[term[mine]], spans)
        mine = np.repeat(mine, spans)
        later = peer[at] > x
        at, mine = at[later], mine[later]
        other = peer[at]
        # Terms that only one of the two uses meet the other one's baseline; terms that neither uses, both baselines.
        total = _to_baselines(own[x], base) + to_rows[:, x - rows.start] + (n_terms - used[x] - used) * gap(base[x], base)
        np.add.at(total, other, gap(p[mine], p[at]) - gap(p[mine], base[other]) - gap(base[x], p[at]) + gap(base[x], base[other]))
        yield total[x + 1:]


def _compare_shard(postings: pa.Table, sources: pa.Table) -> pa.Table:
    found = {"lang": [], "a": [], "b": [], "value": []}
    if len(sources):
        names = sorted(sources.column("source").to_pylist())
        place = {s: k for k, s in enumerate(names)}
        base = np.empty(len(names), np.int64)
        base[[place[s] for s in sources.column("source").to_pylist()]] = sources.column("base").to_numpy()
        term = postings.column("term").combine_chunks().dictionary_encode().indices.to_numpy()
        order = np.argsort(term, kind="stable")
        peer = np.fromiter((place[s] for s in postings.column("source").to_pylist()), np.int64, len(term))
        lang, start = sources.column("lang")[0].as_py(), sources.column("block")[0].as_py() * BLOCK_SOURCES
        rows = range(start, min(start + BLOCK_SOURCES, len(names)))
        for x, total in zip(rows, compare_rows(term[order], peer[order], postings.column("p").to_numpy()[order], base, rows)):
            found["lang"] += [lang] * len(total)
            found["a"] += [names[x]] * len(total)
            found["b"] += names[x + 1:]
            found["value"] += total.tolist()
    return pa.table({k: pa.array(v, pa.int64() if k == "value" else pa.string()) for k, v in found.items()})


def audit_sources(docs: DataFrame, top_terms: int = 10) -> DataFrame:
    """Compare the sources of each language: lang, source, part, item, value, rank.

    Part ``pair`` ranks all other sources by the sum of ``gap`` between both sources' shares of each term; part
    ``term`` holds the ``top_terms`` terms that stand out most against the whole language. Ranks go by value, then
    by item. Terms in fewer than 10 documents of a language don't count. Null text, lang and source are empty
    strings, very long texts are counted whole, repeated rows count again, and other columns are ignored. A language
    without terms has pairs of value 0; an empty table gives no rows.
    """
    counts = count_terms(docs).groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    kept = F.col("term").isNull() | (F.sum("docs") >= LEAST_DOCUMENTS)
    index = stage(counts.groupBy("lang", "term").agg(
        F.collect_list(F.struct("source", "n")).alias("sources"), F.sum("n").alias("term_n"), kept.alias("kept"),
    ).where("kept").drop("kept"), "source-audit-index")
    postings = index.where("term is not null").select("lang", "term", "term_n", F.inline("sources"))
    langs = index.groupBy("lang").agg(
        F.count("term").alias("n_terms"), F.coalesce(F.sum(F.when(F.col("term").isNotNull(), F.col("term_n"))), F.lit(0)).alias("lang_n"),
        F.greatest(F.lit(1), F.ceil(F.sum(F.when(F.col("term").isNotNull(), F.size("sources"))) / SHARD_POSTINGS)).cast("int").alias("shards"),
        F.ceil(F.max(F.when(F.col("term").isNull(), F.size("sources"))) / BLOCK_SOURCES).cast("int").alias("blocks"))
    own = postings.groupBy("lang", "source").agg(F.sum("n").alias("source_n"))
    every = index.where("term is null").select("lang", F.inline("sources")).drop("n")
    smoothed = F.greatest(F.lit(1), F.coalesce("source_n", F.lit(0)) + 2 * F.col("n_terms"))
    sources = stage(every.join(own, ["lang", "source"], "left").join(langs, "lang").select(
        "lang", "source", smoothed.alias("total"), (F.col("lang_n") + 2 * F.col("n_terms")).alias("lang_total"), "shards", "blocks",
        share(F.least(F.lit(2).cast("long"), smoothed), smoothed).alias("base")), "source-audit-sources")
    rows = postings.join(sources, ["lang", "source"]).select(
        "lang", "source", "term", F.col("blocks").alias("blocks"), share(F.col("n") + 2, F.col("total")).alias("p"),
        share(F.col("term_n") + 2, F.col("lang_total")).alias("q"), F.pmod(F.xxhash64("term"), F.col("shards")).cast("int").alias("shard"))

    def for_blocks(df: DataFrame) -> DataFrame:
        return df.withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))

    key = ["lang", "shard", "block"]
    peers = sources.withColumn("shard", F.explode(F.sequence(F.lit(0), F.col("shards") - 1))).select("lang", "source", "base", "shard", "blocks")
    halves = for_blocks(rows.drop("q")).groupBy(*key).cogroup(for_blocks(peers).groupBy(*key)).applyInArrow(
        _compare_shard, "lang string, a string, b string, value long").groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))
    pairs = halves.select("lang", "value", F.inline(F.array(
        F.struct(F.col("a").alias("source"), F.col("b").alias("item")), F.struct(F.col("b").alias("source"), F.col("a").alias("item")))))
    excess = F.call_function("div", (F.col("p") - F.col("q")) * (F.col("p") - F.col("q")), F.col("p") + F.col("q"))
    terms = rows.where("p > q").select("lang", "source", F.col("term").alias("item"), excess.alias("value"))

    place = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")).alias("rank")
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return pairs.withColumn("part", F.lit("pair")).select(*columns[:5], place).union(
        terms.withColumn("part", F.lit("term")).select(*columns[:5], place).where(F.col("rank") <= top_terms))
