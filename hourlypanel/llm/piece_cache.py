"""Token ids of texts through a bounded cache of their pieces.

Most pieces of a corpus repeat. Where a tokenizer never joins text across a piece's border, a text's ids are
those of its pieces in a row, so only pieces that are new to a worker need encoding. Pieces are cut in numpy
and counted off by Arrow, so that Python handles each distinct piece of a slice once.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Hashable, Iterable
from itertools import chain, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from hourlypanel.llm.shared import gather

#: Pieces in one generation of a worker's cache, and their characters. Two are kept: the full one before and the current one.
CACHE_PIECES, CACHE_CHARACTERS = 250_000, 16 << 20
#: Bytes of text to encode at once; in larger slices more pieces repeat.
TOKEN_SLICE = 3 << 20


class Generation:
    """Pieces with their runs of ids in one flat array."""

    def __init__(self):
        self.places: dict[Hashable, int] = {}
        self.characters = 0
        self.flat, self.starts, self.sizes = np.empty(0, np.uint32), np.empty(0, np.int64), np.empty(0, np.int64)

    def find(self, pieces: Iterable[Hashable], n: int) -> np.ndarray:
        return np.fromiter(map(self.places.get, pieces, repeat(-1)), np.int64, n)

    def add(self, pieces: list, ids: np.ndarray, sizes: np.ndarray) -> None:
        self.places.update(zip(pieces, range(len(self.places), len(self.places) + len(pieces))))
        self.characters += sum(map(len, pieces))
        self.starts = np.append(self.starts, len(self.flat) + np.cumsum(sizes) - sizes)
        self.sizes = np.append(self.sizes, sizes)
        self.flat = np.append(self.flat, ids.astype(np.uint32))


class PieceCache:
    """Maps pieces to runs of ids; ``encode_new`` gives the ids and their number for unknown pieces."""

    def __init__(self, encode_new: Callable[[list], tuple[np.ndarray, np.ndarray]]):
        self.encode_new = encode_new
        self.now, self.before = Generation(), Generation()

    def encode(self, pieces: list[Iterable]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of several texts in one array, and the number of ids of each text."""
        return self._runs(self._places(list(chain.from_iterable(pieces))), np.fromiter(map(len, pieces), np.int64, len(pieces)))

    def encode_cut(self, cut: Cut) -> tuple[np.ndarray, np.ndarray]:
        """The same for texts that are cut already."""
        return self._runs(self._places(cut.distinct)[cut.codes], cut.counts)

    def _places(self, every: list) -> np.ndarray:
        if len(self.now.places) > CACHE_PIECES or self.now.characters > CACHE_CHARACTERS:
            self.now, self.before = Generation(), self.now
        at = self.now.find(every, len(every))
        missing = np.flatnonzero(at < 0)
        if len(missing):
            absent = [every[k] for k in missing]
            new = list(dict.fromkeys(absent))
            old = self.before.find(new, len(new))
            known = [p for p, k in zip(new, old) if k >= 0]
            old = old[old >= 0]
            self.now.add(known, gather(self.before.flat, self.before.starts[old], self.before.sizes[old]),
                         self.before.sizes[old])
            unknown = [p for p in new if p not in self.now.places] if len(known) else new
            if unknown:
                self.now.add(unknown, *self.encode_new(unknown))
            at[missing] = self.now.find(absent, len(absent))
        return at

    def _runs(self, at: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        sizes = self.now.sizes[at]
        ends = np.append(0, np.cumsum(sizes))
        borders = ends[np.append(0, np.cumsum(counts))]
        return gather(self.now.flat, self.now.starts[at], sizes), np.diff(borders)


class Cut(NamedTuple):
    """Texts cut into pieces: the distinct pieces, the place there of every piece in a row, and pieces per text."""

    distinct: list[str]
    codes: np.ndarray
    counts: np.ndarray


def cut_at(data: np.ndarray, first: np.ndarray, ends: np.ndarray, inside: np.ndarray | None = None) -> Cut:
    """Cut joined texts before every byte marked in ``first``; ``ends`` are the texts' ends in the data.

    Bytes outside ``inside`` belong to no piece. Marks must not fall within a character.
    """
    at = np.flatnonzero(first)
    counts = np.diff(np.searchsorted(at, ends), prepend=0)
    if inside is not None:
        data, at = data[inside], np.cumsum(inside, dtype=np.int32)[at] - 1
    offsets = np.append(at, len(data)).astype(np.int32)
    pieces = pa.Array.from_buffers(pa.string(), len(at), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data))])
    coded = pieces.dictionary_encode()
    return Cut(coded.dictionary.to_numpy(zero_copy_only=False).tolist(), coded.indices.to_numpy(), counts)


def read_tokenizer(name: str, folder: str | None = None) -> str:
    """Content of a tokenizer file; the folder defaults to the environment's TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


#: The splitter of the tokenizers that ``WordTokenizer`` can cut texts for; they also ignore case and white space.
_SPLITTER = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_LETTER_RUN = re.compile("[a-z\xdf-\xf6\xf8-\xff]+")
#: New words that the library encodes in one string.
WORDS_AT_ONCE = 64
_BY_SPEC: dict[int, WordTokenizer] = {}

#: Kinds of bytes. Texts are cut between letters and other characters, but never next to a byte that joins: those of
#: contractions, of special tokens' names, and of characters that can change when a text is normalised.
_WHITE, _LETTER, _OTHER, _JOINS = range(4)
_KIND = np.full(256, _JOINS, np.uint8)
_KIND[:128] = _OTHER
_KIND[list(b" \t\n\v\f\r")] = _WHITE
_KIND[[*range(65, 91), *range(97, 123)]] = _LETTER
_KIND[list(b"'|")] = _JOINS
#: Lead byte of the letters from U+00C0 to U+00FF, and the second bytes of the two signs among them.
_LATIN, _SIGNS = 0xC3, (0x97, 0xB7)


class WordTokenizer:
    """A tokenizer such as ``word_bpe_49k.json`` behind a piece cache; one of another kind encodes whole texts."""

    def __init__(self, spec: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, pre_tokenizers
        self.full, self.letters = Tokenizer.from_str(spec), Tokenizer.from_str(spec)
        for tokenizer in (self.full, self.letters):
            tokenizer.no_truncation()
            tokenizer.no_padding()
        # A run of small letters is one word already, so normaliser and splitter would change nothing in it.
        self.letters.normalizer = None
        self.letters.pre_tokenizer = pre_tokenizers.Sequence([
            pre_tokenizers.Split(" ", "removed"), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        self.cache = PieceCache(self._encode_new)
        settings = json.loads(spec)
        self.special = [t["content"].encode() for t in settings["added_tokens"]]
        steps = [settings[k] or {} for k in ("normalizer", "pre_tokenizer")]
        names = [s["type"] for s in steps[0].get("normalizers", [])]
        splits = [s.get("pattern", {}).get("Regex") for s in steps[1].get("pretokenizers", [])]
        suffix, vocabulary = settings["model"].get("end_of_word_suffix"), settings["model"]["vocab"]
        self.can_cut = bool(suffix) and names == ["NFC", "Replace", "Lowercase"] and splits[:1] == [_SPLITTER]
        #: Whether an id ends a word.
        self.closes = np.zeros(max(vocabulary.values()) + 1, bool)
        self.closes[[i for t, i in vocabulary.items() if suffix and t.endswith(suffix)]] = True

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of UTF-8 texts in one array, and the number of ids of each text."""
        if self.can_cut:
            return self.cache.encode_cut(self._cut(texts))
        return self._flat(self.full.encode_batch_fast([t.decode() for t in texts], add_special_tokens=False))

    def _cut(self, texts: list[bytes]) -> Cut:
        data = np.frombuffer(b" ".join(texts) + b" ", np.uint8)
        kind = _KIND[data]
        lead = np.flatnonzero(data == _LATIN)
        lead = lead[~np.isin(data[lead + 1], _SIGNS)]
        kind[lead] = kind[lead + 1] = _LETTER
        before = np.append(np.uint8(_WHITE), kind[:-1])
        inside = kind != _WHITE
        first = inside & ((before == _WHITE) | ((kind != before) & (kind != _JOINS) & (before != _JOINS)))
        # A capital before a character that may combine with it stays, and so do all where a special token would appear.
        capital = (data >= 65) & (data <= 90) & (np.append(data[1:], np.uint8(32)) <= _LATIN)
        small = data + (capital.view(np.uint8) << 5)
        if not any(s in small.tobytes() for s in self.special):
            data = small
        return cut_at(data, first, np.cumsum([len(t) + 1 for t in texts]), inside)

    @staticmethod
    def _flat(encodings: Iterable) -> tuple[np.ndarray, np.ndarray]:
        ids = [e.ids for e in encodings]
        sizes = np.fromiter(map(len, ids), np.int64, len(ids))
        return np.fromiter(chain.from_iterable(ids), np.uint32, int(sizes.sum())), sizes

    def _encode_new(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        plain = np.fromiter((_LETTER_RUN.fullmatch(p) is not None for p in pieces), bool, len(pieces))
        words = [p for p, own in zip(pieces, plain) if own]
        joined = [" ".join(words[k:k + WORDS_AT_ONCE]) for k in range(0, len(words), WORDS_AT_ONCE)]
        ids, _ = self._flat(self.letters.encode_batch_fast(joined, add_special_tokens=False))
        ends = np.flatnonzero(self.closes[ids]) + 1
        others, other_sizes = self._flat(self.full.encode_batch_fast(
            [p for p, own in zip(pieces, plain) if not own], add_special_tokens=False))
        sizes = np.empty(len(pieces), np.int64)
        starts = np.empty(len(pieces), np.int64)
        sizes[plain], starts[plain] = np.diff(ends, prepend=0), np.append(0, ends)[:-1]
        sizes[~plain], starts[~plain] = other_sizes, len(ids) + np.cumsum(other_sizes) - other_sizes
        return gather(np.concatenate([ids, others]), starts, sizes), sizes


def word_tokenizer(spec: str) -> WordTokenizer:
    """The worker's tokenizer for this JSON text of the tokenizers library, built once.

    The text travels with the job, so executors need no file of their own.
    """
    if hash(spec) not in _BY_SPEC:
        _BY_SPEC[hash(spec)] = WordTokenizer(spec)
    return _BY_SPEC[hash(spec)]
