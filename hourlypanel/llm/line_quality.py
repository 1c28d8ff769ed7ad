"""Quality of texts by labelling their lines.

A linear-chain conditional random field marks each line as content or boilerplate: a line's looks speak
for one of the two, and neighbours tend to agree. Viterbi decoding finds the best sequence of marks, and
the share of words in content lines decides whether a text stays. Plain counts per text come along.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourlypanel.llm.shared import hash_windows, hash_words, labelled_sample, map_texts, mix, text_slices

#: Labelled texts that the weights are learned from, at most.
SAMPLE = 4_000
#: Least share of words in content lines.
CONTENT_SHARE = 0.5
SYMBOLS = b"#*$%&|<>"
WINDOW = 8


def _bytes(values) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(values)] = True
    return table


_IS_SYMBOL, _IS_CAPITAL, _IS_DIGIT = _bytes(SYMBOLS), _bytes(range(65, 91)), _bytes(range(48, 58))
_IS_MARK, _IS_SPACE, _STARTS = _bytes(b"!?"), _bytes(b" \t\n\v\f\r"), _bytes([*range(128), *range(192, 256)])


class Lines(NamedTuple):
    """Counts per text, and per line with a word its text, number of words and features."""

    counts: dict[str, np.ndarray]
    text: np.ndarray
    words: np.ndarray
    features: np.ndarray


def measure(texts: list[bytes]) -> Lines:
    """Counts and line features of several texts."""
    n = len(texts)
    words = hash_words(texts)
    data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    text_of_word = np.repeat(np.arange(n), np.diff(words.first))
    text_at = np.cumsum([0, *(len(t) + 1 for t in texts)])[:-1]

    def per_text(mask: np.ndarray) -> np.ndarray:
        return np.add.reduceat(mask, text_at, dtype=np.int64)

    repeated = _repeated_words(words.hashes, text_of_word)
    line_at = np.append(0, np.flatnonzero(data == 10)[:-1] + 1)
    line_of_word = np.searchsorted(line_at, words.at, "right") - 1
    in_line = np.bincount(line_of_word, minlength=len(line_at))
    full = in_line > 0
    text_of_line = np.searchsorted(text_at, line_at, "right") - 1
    seen: set = set()
    again = np.zeros(len(line_at), bool)
    ends = np.append(line_at[1:], len(data)) - 1
    joined = data.tobytes()
    owner = -1
    for k in np.flatnonzero(full):
        if text_of_line[k] != owner:
            owner, seen = text_of_line[k], set()
        line = joined[line_at[k]:ends[k]]
        again[k] = line in seen
        seen.add(line)
    same = np.append(False, words.hashes[1:] == words.hashes[:-1])
    size = np.maximum(1, ends - line_at)

    def share(mask: np.ndarray) -> np.ndarray:
        return np.add.reduceat(mask, line_at, dtype=np.int64) / size

    marks = share(_IS_SYMBOL[data])
    features = np.column_stack([
        np.ones(len(line_at)), marks > 0.03, marks, share(_IS_CAPITAL[data]) > 0.3, share(_IS_DIGIT[data]),
        share(_IS_MARK[data]) > 0.05, np.bincount(line_of_word, same, len(line_at)) / np.maximum(1, in_line), again,
        np.minimum(1, in_line / 20)])[full]
    counts = {
        "n_words": np.diff(words.first),
        "word_chars": per_text(_STARTS[data] & ~_IS_SPACE[data]),
        "n_symbols": per_text(_IS_SYMBOL[data]),
        "n_dup_lines": np.bincount(text_of_line, again, n).astype(np.int64),
        "n_repeat_words": np.bincount(text_of_word, repeated, n).astype(np.int64),
    }
    return Lines(counts, text_of_line[full], in_line[full], features)


def _repeated_words(hashes: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Whether each word lies in a window of eight words that its text holds more than once."""
    cover = np.zeros(len(hashes) + 1, np.int64)
    windows = hash_windows(hashes, WINDOW)
    own = text[:len(windows)]
    inside = np.flatnonzero(own == text[WINDOW - 1:]) if len(windows) else np.empty(0, np.int64)
    keys = mix(windows[inside] + mix(own[inside].astype(np.uint64) + np.uint64(1)))
    order = np.argsort(keys)
    equal = keys[order][1:] == keys[order][:-1]
    twice = inside[order[np.append(equal, False) | np.append(False, equal)]] if len(keys) else inside
    np.add.at(cover, twice, 1)
    np.add.at(cover, twice + WINDOW, -1)
    return np.cumsum(cover[:-1]) > 0


class Chain(NamedTuple):
    """Weights of the field: features by mark (0 boilerplate, 1 content), and pairs of neighbouring marks."""

    features: np.ndarray
    pairs: np.ndarray


def _layers(text: np.ndarray) -> list[np.ndarray]:
    """Lines by their place in a text: the first lines of all texts, the second ones, and so on."""
    starts = np.flatnonzero(np.append(True, text[1:] != text[:-1])) if len(text) else np.empty(0, np.int64)
    sizes = np.diff(np.append(starts, len(text)))
    order = np.argsort(-sizes, kind="stable")
    starts, sizes = starts[order], sizes[order]
    left = np.searchsorted(-sizes, -np.arange(1, (sizes[0] if len(sizes) else 0) + 1), "right")
    return [starts[:m] + k for k, m in enumerate(left)]


def decode(chain: Chain, features: np.ndarray, text: np.ndarray) -> np.ndarray:
    """The most likely mark of every line (Viterbi), for many texts at once."""
    score, layers = features @ chain.features.T, _layers(text)
    back = np.zeros((len(text), 2), np.int8)
    for before, now in zip(layers, layers[1:]):
        both = score[before[:len(now)]][:, :, None] + chain.pairs
        back[now] = both.argmax(axis=1)
        score[now] += both.max(axis=1)
    marks = score.argmax(axis=1)
    for before, now in zip(layers[-2::-1], layers[:0:-1]):
        marks[before[:len(now)]] = back[now, marks[now]]
    return marks.astype(np.int8)


def fit_chain(features: np.ndarray, text: np.ndarray, marks: np.ndarray, steps: int = 150, penalty: float = 1e-3) -> Chain:
    """Maximise the likelihood of given marks by gradient steps (Adam) over forward-backward sums."""
    layers, n = _layers(text), max(1, len(text))
    target = np.eye(2)[marks]
    follows = np.concatenate([np.column_stack([b[:len(a)], a]) for b, a in zip(layers, layers[1:])]) \
        if len(layers) > 1 else np.empty((0, 2), np.int64)
    seen_pairs = np.zeros((2, 2))
    np.add.at(seen_pairs, (marks[follows[:, 0]], marks[follows[:, 1]]), 1)
    weight = np.zeros(2 * features.shape[1] + 4)
    mean, square = np.zeros_like(weight), np.zeros_like(weight)
    for k in range(1, steps + 1):
        w, pairs = weight[:-4].reshape(2, -1), weight[-4:].reshape(2, 2)
        emit = features @ w.T
        ahead, behind = emit.copy(), np.zeros_like(emit)
        for b, a in zip(layers, layers[1:]):
            ahead[a] += np.logaddexp.reduce(ahead[b[:len(a)]][:, :, None] + pairs, axis=1)
        for b, a in zip(layers[-2::-1], layers[:0:-1]):
            behind[b[:len(a)]] = np.logaddexp.reduce(pairs + (emit[a] + behind[a])[:, None, :], axis=2)
        total = np.logaddexp.reduce(ahead + behind, axis=1)
        chance = np.exp(ahead + behind - total[:, None])
        b, a = follows.T
        joint = np.exp(ahead[b][:, :, None] + pairs + (emit[a] + behind[a])[:, None, :] - total[b][:, None, None]).sum(axis=0)
        gradient = np.append(((target - chance).T @ features).ravel(), (seen_pairs - joint).ravel()) / n - penalty * weight
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient ** 2
        weight = weight + 0.2 * (mean / (1 - 0.9 ** k)) / (np.sqrt(square / (1 - 0.99 ** k)) + 1e-8)
    return Chain(weight[:-4].reshape(2, -1), weight[-4:].reshape(2, 2))


def learn_chain(labelled: DataFrame) -> Chain | None:
    """Learn from the columns text and quality (0 or 1) of a bounded sample; the lines take their text's label.

    Only line features reach the driver. Without texts of both kinds there is nothing to learn: None.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches):
            lines = measure(texts)
            cuts = np.searchsorted(lines.text, np.arange(len(texts) + 1))
            yield pa.RecordBatch.from_arrays(
                [pa.array([lines.features[a:b].astype("<f4").tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary()),
                 batch.column("quality").cast(pa.int32())], ["lines", "quality"])

    rows = labelled.where("quality in (0, 1)").select("text", "quality").mapInArrow(run, "lines binary, quality int").collect()
    found = [(np.frombuffer(r.lines, "<f4").reshape(-1, 9), r.quality) for r in rows if len(r.lines)]
    if len({q for _, q in found}) < 2:
        return None
    found.sort(key=lambda f: (f[1], f[0].tobytes()))  # the order in which tasks end doesn't matter
    sizes = [len(f) for f, _ in found]
    return fit_chain(np.concatenate([f for f, _ in found]).astype(float), np.repeat(np.arange(len(found)), sizes),
                     np.repeat([q for _, q in found], sizes))


def judge_quality(docs: DataFrame, chain: Chain | None, id_col: str = "doc_id", text_col: str = "text",
                  content_share: float = CONTENT_SHARE, keep: list[str] | None = None) -> DataFrame:
    """Counts and verdict of every text.

    Columns: the id (or those that ``keep`` names), n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    content_share, base_failed (under 20 words, or over 30 % of them in repeated windows of eight) and kept.
    Null and empty texts have no words and fail. Without a chain every line is content. Repeated rows get the
    same verdict.
    """
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def judge(texts: list[bytes]) -> list[pa.Array]:
        lines = measure(texts)
        marks = decode(chain, lines.features, lines.text) if chain else np.ones(len(lines.text))
        n_words = lines.counts["n_words"]
        share = np.bincount(lines.text, marks * lines.words, len(texts)) / np.maximum(1, n_words)
        failed = (n_words < 20) | (100 * lines.counts["n_repeat_words"] > 30 * n_words)
        return [*[pa.array(lines.counts[c].astype(np.int64)) for c in names], pa.array(share), pa.array(failed),
                pa.array(~failed & (share >= content_share))]

    return map_texts(docs, lambda: judge, f"{', '.join(f'{c} long' for c in names)}, content_share double, "
                                          "base_failed boolean, kept boolean", id_col, text_col, keep)


def sample_for_chain(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", limit: int = SAMPLE) -> DataFrame:
    """A bounded, repeatable sample of the labelled texts: text, quality."""
    some = labelled_sample(labels.where("quality is not null").select(id_col, "quality"), id_col, limit)
    return docs.select(id_col, "text").join(F.broadcast(some), id_col).select("text", "quality")
