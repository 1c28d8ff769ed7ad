"""Toxicity by a weighted lexicon.

Texts are folded first: look-alike letters, full-width forms and digits that stand for letters become
plain small letters, and other characters part words. An Aho-Corasick automaton finds all lexicon entries
at once. Phrases in which an entry is harmless cancel it. The sum of weights is normalised by length and
turned into a probability. Entries, weights, phrases and the final scale are learned from labelled texts.
"""

from __future__ import annotations

import math
import unicodedata
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourlypanel.llm.shared import hash_windows, hash_words, labelled_sample, map_texts, mix, stage, text_slices

#: Labelled texts that the lexicon is learned from, at most. They bound its entries and phrases too.
SAMPLE = 12_000
#: Least weight of an entry: the logarithm of how much commoner it is in toxic texts.
LEAST_WEIGHT = 2.0
#: Letters of word beginnings that can become entries; whole words can too.
PREFIXES = range(4, 9)

#: Cyrillic and Greek letters that look like Latin ones, and digits and signs written for letters.
LOOKALIKES = dict(zip("аеорсухіјѕԁһкмтвнαβεηικνορτυχω013457@$", "aeopcyxijsdhkmtbnabenikvoptuxwoieastas"))


class _Fold(dict):
    """Character table for ``str.translate``, filled as characters occur."""

    def __missing__(self, code: int) -> str:
        character = unicodedata.normalize("NFKC", chr(code)).lower()
        character = LOOKALIKES.get(character, character)
        hidden = unicodedata.category(chr(code)) in ("Cf", "Mn")
        self[code] = "" if hidden else character if character.isalpha() else " "
        return self[code]


_FOLD = _Fold()


def fold(text: str) -> str:
    """The folded text, its words parted and surrounded by single or more spaces."""
    return f" {text.translate(_FOLD)} "


class Lexicon(NamedTuple):
    """Entries begin with a space, so they match at the start of words. One that ends in a space is a whole word,
    any other stands for longer words that begin so: a common word can have harmful compounds."""

    weights: dict[str, float]
    exceptions: frozenset[str] = frozenset()
    slope: float = 1.0
    offset: float = -4.0


def _word_before(text: str, at: int) -> str:
    while at > 0 and text[at - 1] == " ":
        at -= 1
    return text[text.rfind(" ", 0, at) + 1:at]


def _word_after(text: str, at: int) -> str:
    while at < len(text) and text[at] == " ":
        at += 1
    return text[at:text.find(" ", at)] if at < len(text) else ""


class Matcher:
    """Scores folded texts with one lexicon."""

    def __init__(self, lexicon: Lexicon):
        import ahocorasick
        self.lexicon, self.automaton = lexicon, None
        if lexicon.weights:
            self.automaton = ahocorasick.Automaton()
            for entry, weight in lexicon.weights.items():
                self.automaton.add_word(entry, (len(entry), weight))
            self.automaton.make_automaton()

    def hits(self, text: str) -> Iterator[tuple[float, tuple[str, str]]]:
        """Weight of each match, and the phrases of its word with the word before and the one after."""
        for end, (size, weight) in self.automaton.iter(text) if self.automaton else ():
            if text[end] != " " and text[end + 1] == " ":
                continue
            start = end - size + 2
            stop = text.index(" ", start)
            word = text[start:stop]
            yield weight, (f"{_word_before(text, start)} {word}", f"{word} {_word_after(text, stop)}")

    def density(self, text: str) -> float:
        """Weight of the matches that no exception cancels, over a slowly growing measure of length."""
        total = sum(w for w, phrases in self.hits(text) if not self.lexicon.exceptions.intersection(phrases))
        return total / (1 + math.log1p(text.count(" ") / 100)) if total else 0.0

    def score(self, text: str) -> float:
        """Probability that the text is toxic."""
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, self.lexicon.slope * self.density(text) + self.lexicon.offset))))


def _distinct_texts(labelled: DataFrame) -> DataFrame:
    """Folded labelled texts (text, toxic), one of each group of near copies, so that no text's words count often.

    Of texts with an equal mark the one with the smallest hash stays, whatever the order in which they are read.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches):
            words = hash_words(texts, fold=True)
            marks = []
            for a, b in zip(words.first, words.first[1:]):
                runs = hash_windows(words.hashes[a:b], min(3, max(1, b - a)))
                marks.append([int(mix(runs + np.uint64(k)).min().view(np.int64)) if len(runs) else 0 for k in range(4)])
            yield pa.RecordBatch.from_arrays(
                [pa.array([fold(t.decode()) for t in texts], pa.string()), batch.column("toxic").cast(pa.int32()),
                 *[pa.array([m[k] for m in marks], pa.int64()) for k in range(4)]], ["text", "toxic", "m0", "m1", "m2", "m3"])

    found = labelled.select("text", "toxic").mapInArrow(run, "text string, toxic int, m0 long, m1 long, m2 long, m3 long")
    for k in range(4):
        found = found.groupBy(f"m{k}").agg(F.min(F.struct(F.xxhash64("text", "toxic"), "text", "toxic", *[
            F.col(f"m{j}").alias(f"n{j}") for j in range(k + 1, 4)])).alias("r")).select(
            "r.text", "r.toxic", *[F.col(f"r.n{j}").alias(f"m{j}") for j in range(k + 1, 4)])
    return found.select("text", "toxic")


def _entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, texts in text_slices(batches):
        counts: tuple[Counter, Counter] = (Counter(), Counter())
        for text, toxic in zip(texts, batch.column("toxic").to_pylist()):
            words = set(text.decode().split())
            counts[toxic].update({f" {w[:n]}" for w in words for n in PREFIXES if len(w) > n} | {f" {w} " for w in words})
        names = list(counts[0].keys() | counts[1].keys())
        yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), *[pa.array([c[n] for n in names], pa.int64()) for c in counts]],
                                         ["entry", "clean", "toxic"])


def learn_lexicon(labelled: DataFrame) -> Lexicon:
    """Learn from the columns text and toxic (0 or 1) of a bounded sample.

    An entry's texts must be toxic so often that chance would hardly do that for any entry. Of entries that
    begin alike the one with most evidence stays. Without toxic or without clean texts the lexicon is empty.
    """
    texts = stage(_distinct_texts(labelled.where("toxic in (0, 1)")), "toxicity-sample")
    sizes = {r.toxic: r["count"] for r in texts.groupBy("toxic").count().collect()}
    n_toxic, n_clean = sizes.get(1, 0), sizes.get(0, 0)
    if not n_toxic or not n_clean:
        return Lexicon({})
    counted = stage(texts.mapInArrow(_entries, "entry string, clean long, toxic long").groupBy("entry").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).where("clean + toxic > 1"), "toxicity-entries")
    share, n = n_toxic / (n_toxic + n_clean), F.col("toxic") + F.col("clean")
    clean_part = F.when(F.col("clean") > 0, F.col("clean") * F.log(F.col("clean") / n / (1 - share))).otherwise(0)
    rows = counted.withColumn("weight", F.log((F.col("toxic") / n_toxic) / ((F.col("clean") + 0.5) / n_clean))).withColumn(
        "evidence", F.col("toxic") * F.log(F.col("toxic") / n / share) + clean_part).where(
        (F.col("weight") > LEAST_WEIGHT) & (F.col("evidence") > math.log(20 * max(1, counted.count())))).orderBy(
        F.desc("evidence"), F.length("entry"), "entry").collect()
    weights: dict[str, float] = {}
    within: set[str] = set()  # all beginnings of chosen entries
    for r in rows:
        begins = [r.entry[:k] for k in range(2, len(r.entry) + 1)]
        if r.entry not in within and not any(x in weights for x in begins):
            weights[r.entry] = r.weight
            within.update(begins)
    return _calibrate(texts, Lexicon(weights))


def _calibrate(texts: DataFrame, lexicon: Lexicon) -> Lexicon:
    """Find harmless phrases and fit the scale on the sample's densities."""
    def phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = Matcher(lexicon)
        for batch, raw in text_slices(batches):
            found = [(p, toxic) for t, toxic in zip(raw, batch.column("toxic").to_pylist())
                     for p in {p for _, both in matcher.hits(t.decode()) for p in both}]
            yield pa.RecordBatch.from_arrays([pa.array([f[0] for f in found], pa.string()),
                                              pa.array([f[1] for f in found], pa.int32())], ["phrase", "toxic"])

    harmless = texts.mapInArrow(phrases, "phrase string, toxic int").groupBy("phrase").agg(
        F.sum("toxic").alias("toxic"), F.count("*").alias("n")).where("toxic = 0 and n >= 3")
    lexicon = lexicon._replace(exceptions=frozenset(r.phrase for r in harmless.collect()))

    def densities(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = Matcher(lexicon)
        for batch, raw in text_slices(batches):
            yield pa.RecordBatch.from_arrays([pa.array([matcher.density(t.decode()) for t in raw], pa.float64()),
                                              batch.column("toxic")], ["density", "toxic"])

    rows = texts.mapInArrow(densities, "density double, toxic int").toPandas()
    x, y = rows.density.to_numpy(), rows.toxic.to_numpy()
    design = np.column_stack([x, np.ones(len(x))])
    weight = np.zeros(2)
    for _ in range(50):  # Newton steps of a logistic regression with a small penalty
        p = 1 / (1 + np.exp(-np.clip(design @ weight, -30, 30)))
        hessian = design.T @ (design * (p * (1 - p))[:, None]) + 0.1 * np.eye(2)
        weight += np.linalg.solve(hessian, design.T @ (y - p) - 0.1 * weight)
    return lexicon._replace(slope=float(weight[0]), offset=float(weight[1]))


def score_toxicity(docs: DataFrame, lexicon: Lexicon, id_col: str = "doc_id", text_col: str = "text",
                   keep: list[str] | None = None) -> DataFrame:
    """The probability that each text is toxic: id, score. Null and empty texts score as texts without a match.

    ``keep`` names the columns to return instead of the id. Repeated rows get the same score.
    """
    def start():
        matcher = Matcher(lexicon)
        return lambda texts: [pa.array([matcher.score(fold(t.decode())) for t in texts], pa.float64())]

    return map_texts(docs, start, "score double", id_col, text_col, keep)


def sample_for_lexicon(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", limit: int = SAMPLE) -> DataFrame:
    """A bounded, repeatable sample of the labelled texts: text, toxic."""
    some = labelled_sample(labels.where("toxic is not null").select(id_col, "toxic"), id_col, limit)
    return docs.select(id_col, "text").join(F.broadcast(some), id_col).select("text", "toxic")
