"""Language identification by rank order of n-grams.

Each language's profile lists its most frequent runs of one to three letters, spaces included. A
text's own most frequent runs are compared with each profile by how far each run is out of place.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourlypanel.llm.shared import labelled_sample, map_texts, text_slices

#: N-grams in a profile, and the distance of one that a profile lacks.
PROFILE = 300
#: Labelled texts that the profiles are learned from, at most.
SAMPLE = 12_000


@cache
def _letters() -> np.ndarray:
    """A 10-bit code for every character: 0 for what is no letter, capitals like small letters."""
    codes = np.zeros(0x110000, np.int64)
    for c in range(0x32000):
        if chr(c).isalpha():
            codes[c] = ord(chr(c).lower()[0]) % 1023 + 1
    return codes


def letter_runs(text: str) -> np.ndarray:
    """Codes of all runs of one to three letters; a space parts words. Empty without any letter."""
    codes = _letters()[np.frombuffer(text.encode("utf-32-le"), "<u4")]
    codes = np.concatenate([[0], codes, [0]])
    codes = codes[np.append(True, (codes[1:] != 0) | (codes[:-1] != 0))]
    if not codes.any():
        return np.empty(0, np.int64)
    two, middle = codes[:-1] << 10 | codes[1:], codes[1:-1] != 0
    three = (two[:-1] << 10 | codes[2:])[middle]
    return np.concatenate([codes[codes > 0], two + (1 << 30), three + (1 << 31)])


def most_frequent(runs: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The first ``PROFILE`` runs by falling count, ties by code."""
    return runs[np.lexsort((runs, -counts))[:PROFILE]]


def learn_profiles(texts: DataFrame) -> dict[str, np.ndarray]:
    """Profiles from the columns text and lang. Counts are summed by Spark; only profiles reach the driver."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, raw in text_slices(batches):
            langs = np.array(batch.column("lang").to_pylist(), object)
            for lang in set(langs):
                runs = np.concatenate([letter_runs(t.decode()) for t in (raw[k] for k in np.flatnonzero(langs == lang))])
                codes, counts = np.unique(runs, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(codes), pa.string()), pa.array(codes),
                                                  pa.array(counts)], ["lang", "run", "n"])

    counted = texts.where("lang is not null").mapInArrow(run, "lang string, run long, n long").groupBy("lang", "run").agg(F.sum("n").alias("n"))
    top = counted.groupBy("lang").agg(F.slice(F.array_sort(F.collect_list(F.struct((-F.col("n")).alias("n"), "run"))), 1, PROFILE).alias("top"))
    return {r.lang: np.array([x.run for x in r.top], np.int64) for r in top.orderBy("lang").collect() if r.top}


def identify_languages(docs: DataFrame, profiles: dict[str, np.ndarray], id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """The nearest profile of every text: id, lang_pred, score.

    The score is 1 for a perfect match and 0 if no run is in the profile. Null texts, texts without a letter,
    and all texts when there are no profiles get ``und`` and 0. Ties go to the first name. Repeated rows stay.
    """
    names = sorted(profiles)
    known = np.unique(np.concatenate([profiles[n] for n in names])) if names else np.empty(0, np.int64)
    places = np.full((len(known) + 1, len(names)), -1)
    for k, name in enumerate(names):
        places[np.searchsorted(known, profiles[name]), k] = np.arange(len(profiles[name]))

    def judge(text: str) -> tuple[str, float]:
        runs = letter_runs(text)
        if not len(runs) or not len(known):
            return "und", 0.0
        top = most_frequent(*np.unique(runs, return_counts=True))
        at = np.searchsorted(known, top)
        at[(at == len(known)) | (known[np.minimum(at, len(known) - 1)] != top)] = len(known)
        there = places[at]
        far = np.where(there < 0, PROFILE, np.abs(there - np.arange(len(top))[:, None])).sum(axis=0)
        best = int(far.argmin())
        return names[best], 1 - float(far[best]) / (PROFILE * len(top))

    def judge_all(texts: list[bytes]) -> list[pa.Array]:
        found = [judge(t.decode()) for t in texts]
        return [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())]

    return map_texts(docs, lambda: judge_all, "lang_pred string, score double", id_col, text_col)


def sample_for_profiles(docs: DataFrame, id_col: str = "doc_id", limit: int = SAMPLE) -> DataFrame:
    """A bounded, repeatable sample of the texts with a known language: text, lang."""
    ids = labelled_sample(docs.where("lang is not null").select(id_col), id_col, limit)
    return docs.join(F.broadcast(ids), id_col, "left_semi").select("text", "lang")
