"""Byte-level BPE in batched numpy rounds.

The symbols of many words lie in one flat array. Each round finds every word's pair of lowest rank by a
binary search over the sorted keys of all known pairs, and merges those pairs in all words at once.
"""

from __future__ import annotations

import json
import re

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from hourlypanel.llm.piece_cache import PieceCache, read_tokenizer
from hourlypanel.llm.shared import gather, map_texts

#: Characters with the Unicode property White_Space.
_WHITE = r"\t-\r \x85\xa0  -     　"
#: The split pattern of the byte-level tokenizers.
_WORDS = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{_WHITE}\p{{L}}\p{{N}}]+"
                       rf"|[{_WHITE}]+(?![^{_WHITE}])|[{_WHITE}]+")
#: White space and what follows it: no word of the pattern above crosses the border of such a piece.
_PIECES = re.compile(f"[{_WHITE}]*[^{_WHITE}]+|[{_WHITE}]+")
_NEVER = np.iinfo(np.int64).max


def _byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in a vocabulary file."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}


class ByteBpe:
    """Encoder and decoder of one vocabulary, given as the JSON text of the tokenizers library."""

    def __init__(self, spec: str):
        model, added = json.loads(spec)["model"], json.loads(spec)["added_tokens"]
        vocab, bytes_of = model["vocab"], _byte_characters()
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.symbol = np.empty(256, np.int64)
        for character, byte in bytes_of.items():
            self.symbol[byte] = vocab[character]
        left, right = (np.array([vocab[p[k]] for p in pairs], np.int64) for k in (0, 1))
        self.merged = np.array([vocab[a + b] for a, b in pairs], np.int64)
        keys = left << 32 | right
        self.rank_of = np.argsort(keys)
        self.keys = keys[self.rank_of]
        # A merge whose result takes part in a pair of lower rank has to be made one at a time.
        rank = np.arange(len(pairs))
        first = np.full(max(vocab.values()) + 1, _NEVER)
        np.minimum.at(first, left, rank)
        np.minimum.at(first, right, rank)
        self.alone = first[self.merged] < rank
        self.special = {t["content"]: t["id"] for t in added}
        self.split_special = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")")
        words = {i: bytes(bytes_of[c] for c in t) for t, i in vocab.items() if t not in self.special}
        words |= {i: t.encode() for t, i in self.special.items()}
        self.token_bytes = [words.get(i, b"") for i in range(max(words) + 1)]
        self.token_sizes = np.fromiter(map(len, self.token_bytes), np.int64)
        self.token_starts = np.cumsum(self.token_sizes) - self.token_sizes
        self.flat_bytes = np.frombuffer(b"".join(self.token_bytes), np.uint8)
        self.cache = PieceCache(self._encode_pieces)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and the number of ids of each text."""
        return self.cache.encode([self._pieces(t) for t in texts])

    def decode(self, ids: np.ndarray, sizes: np.ndarray) -> list[str]:
        """The texts of runs of ids with these sizes."""
        data = gather(self.flat_bytes, self.token_starts[ids], self.token_sizes[ids]).tobytes()
        ends = np.append(0, np.cumsum(self.token_sizes[ids]))[np.append(0, np.cumsum(sizes))]
        return [data[a:b].decode("utf-8", "replace") for a, b in zip(ends, ends[1:])]

    def _pieces(self, text: str) -> list:
        if not any(s in text for s in self.special):
            return _PIECES.findall(text)
        found: list = []
        for part in self.split_special.split(text):
            found += [(part,)] if part in self.special else _PIECES.findall(part)
        return found

    def _encode_pieces(self, pieces: list) -> tuple[np.ndarray, np.ndarray]:
        words, counts = [], []
        for piece in pieces:
            own = [piece] if isinstance(piece, tuple) else _WORDS.findall(piece)
            words += own
            counts.append(len(own))
        known = [k for k, w in enumerate(words) if isinstance(w, tuple)]
        ids, sizes = self.merge([b"\0" if isinstance(w, tuple) else w.encode() for w in words])
        for k in known:
            ids[sizes[:k].sum()] = self.special[words[k][0]]
        ends = np.append(0, np.cumsum(sizes))[np.append(0, np.cumsum(counts))]
        return ids, np.diff(ends)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.rank_of[at], _NEVER)

    def merge(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words that are not empty, in one array, and the number of ids of each word."""
        symbols = self.symbol[np.frombuffer(b"".join(words), np.uint8)]
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        owner = np.arange(len(words))
        ranks = np.full(len(symbols), _NEVER)
        ends = np.cumsum(sizes)
        inner = np.ones(len(symbols), bool)
        inner[ends - 1] = False
        at = np.flatnonzero(inner)
        ranks[at] = self._ranks(symbols[at], symbols[at + 1])
        done: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        while len(owner):
            starts = np.cumsum(sizes) - sizes
            best = np.minimum.reduceat(ranks, starts)
            open_ = best < _NEVER
            if not open_.all():
                stay = np.repeat(open_, sizes)
                done.append((owner[~open_], sizes[~open_], symbols[~stay]))
                owner, sizes, symbols, ranks, best = owner[open_], sizes[open_], symbols[stay], ranks[stay], best[open_]
                starts = np.cumsum(sizes) - sizes
            if not len(owner):
                break
            hits = np.flatnonzero(ranks == np.repeat(best, sizes))
            word = np.searchsorted(starts, hits, "right") - 1
            # In a run of one symbol, such as "aaaa", every second pair is free to merge.
            fresh = np.append(True, np.diff(hits) > 1)
            run = np.flatnonzero(fresh)[np.cumsum(fresh) - 1]
            take = (hits - hits[run]) % 2 == 0
            if self.alone[best].any():
                take &= ~self.alone[best[word]] | np.append(True, np.diff(word) > 0)
            hits, word = hits[take], word[take]
            symbols[hits] = self.merged[best[word]]
            keep = np.ones(len(symbols), bool)
            keep[hits + 1] = False
            ranks[hits] = ranks[hits + 1]  # a word's last symbol keeps the mark of an end
            sizes = sizes - np.bincount(word, minlength=len(sizes))
            place = np.cumsum(keep) - 1
            symbols, ranks, hits = symbols[keep], ranks[keep], place[hits]
            last = np.cumsum(sizes) - 1
            first = last - sizes + 1
            changed = np.unique(np.concatenate([hits[hits < last[word]], hits[hits > first[word]] - 1]))
            ranks[hits[hits == last[word]]] = _NEVER
            if len(changed):
                ranks[changed] = self._ranks(symbols[changed], symbols[changed + 1])
        order = np.argsort(np.concatenate([d[0] for d in done])) if done else np.empty(0, np.int64)
        counts = np.concatenate([d[1] for d in done]) if done else np.empty(0, np.int64)
        flat = np.concatenate([d[2] for d in done]) if done else np.empty(0, np.int64)
        return gather(flat, (np.cumsum(counts) - counts)[order], counts[order]), counts[order]


_MODELS: dict[int, ByteBpe] = {}


def byte_bpe(spec: str) -> ByteBpe:
    """The worker's encoder for this vocabulary, built once."""
    if hash(spec) not in _MODELS:
        _MODELS[hash(spec)] = ByteBpe(spec)
    return _MODELS[hash(spec)]


def encode_round_trip(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      tokenizer_dir: str | None = None, name: str = "byte_bpe_50k.json") -> DataFrame:
    """Encode every text and decode its ids again: id, ids (array of int), decoded.

    Null and empty texts have no ids and decode to an empty text. The names of special tokens inside a
    text become those tokens. Repeated rows and ids of any type, null included, pass through.
    """
    spec = read_tokenizer(name, tokenizer_dir)

    def start():
        model = byte_bpe(spec)

        def round_trip(texts: list[bytes]) -> list[pa.Array]:
            ids, sizes = model.encode([t.decode() for t in texts])
            ends = np.append(0, np.cumsum(sizes)).astype(np.int32)
            return [pa.ListArray.from_arrays(ends, pa.array(ids.astype(np.int32))), pa.array(model.decode(ids, sizes), pa.string())]
        return round_trip

    return map_texts(docs, start, "ids array<int>, decoded string", id_col, text_col)
