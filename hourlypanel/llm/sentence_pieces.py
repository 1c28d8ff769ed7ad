"""SentencePiece BPE without merging: the last token of every prefix, then the ids backwards.

A run of tokens is a text's encoding exactly if each two neighbours are: merging them from characters gives those
two again. So each prefix of a text has one last token. An automaton finds the tokens that end at a place, and
the one that is compatible with the last token before it is kept. Whether two tokens are compatible is found out
once. Texts are first cut where no token holds both neighbouring bytes, since no merge can cross such a border.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hourlypanel.llm.piece_cache import TOKEN_SLICE, Cut, PieceCache, cut_at
from hourlypanel.llm.shared import gather, map_texts

#: Pairs of tokens whose compatibility a worker remembers, at most.
KNOWN_PAIRS = 2_000_000
#: The sign that the library writes for a space, and a character that parts pieces here.
SPACE_SIGN, _BORDER = "▁", "\U0010ffff"
_PROBE = " ﬁ  x "


class PieceBpe:
    """Encoder and decoder of one model, given as the content of its file.

    The model must be a BPE model with byte fallback that leaves texts as they are, but for a space put first.
    """

    def __init__(self, model: bytes):
        import ahocorasick
        from sentencepiece import SentencePieceProcessor
        library = SentencePieceProcessor(model_proto=model)
        every = range(library.get_piece_size())
        if library.normalize(_PROBE) != f" {_PROBE}".replace(" ", SPACE_SIGN) or not library.is_byte(library.piece_to_id("<0x00>")):
            raise ValueError("only models with byte fallback and without normalisation are supported")
        self.byte_ids = [library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.tokens = [library.id_to_piece(i).replace(SPACE_SIGN, " ") for i in every]
        hidden = [library.is_control(i) or library.is_unknown(i) or library.is_byte(i) or library.is_unused(i) for i in every]
        self.scores = {t: library.get_score(i) for i, (t, h) in enumerate(zip(self.tokens, hidden)) if not h}
        self.sizes = [len(t) for t in self.tokens]
        self.automaton = ahocorasick.Automaton()
        for i, (token, h) in enumerate(zip(self.tokens, hidden)):
            if not h:
                self.automaton.add_word(token, i)
        self.automaton.make_automaton()
        self.neighbours = {t[k:k + 2] for t in self.scores for k in range(len(t) - 1)}
        self.joined = np.zeros((256, 256), bool)
        self.joined[:, 0x80:0xC0] = True  # bytes within a character
        for pair in self.neighbours:
            self.joined[pair[0].encode()[-1], pair[1].encode()[0]] = True
        self.compatible: dict[tuple[int, int], bool] = {}

        spelled = [b"" if h else t.encode() for t, h in zip(self.tokens, hidden)]
        for byte, i in enumerate(self.byte_ids):
            spelled[i] = bytes([byte])
        self.lengths = np.fromiter(map(len, spelled), np.int64, len(spelled))
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.flat = np.frombuffer(b"".join(spelled), np.uint8)
        self.cache = PieceCache(self._encode_pieces)

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of UTF-8 texts in one array, and the number of ids of each text."""
        return self.cache.encode_cut(self._cut(texts))

    def decode(self, ids: np.ndarray, sizes: np.ndarray) -> list[str]:
        """The texts of runs of ids with these sizes, as ``encode`` gives them."""
        data = gather(self.flat, self.starts[ids], self.lengths[ids]).tobytes()
        ends = np.append(0, np.cumsum(self.lengths[ids]))[np.append(0, np.cumsum(sizes))]
        return [data[a:b].removeprefix(b" ").decode("utf-8", "replace") for a, b in zip(ends, ends[1:])]

    def _cut(self, texts: list[bytes]) -> Cut:
        sign = SPACE_SIGN.encode()
        spaced = [b" " + t.replace(sign, b" ") if t else t for t in texts]
        data = np.frombuffer(b"".join(spaced), np.uint8)
        ends = np.cumsum([len(t) for t in spaced])
        first = np.ones(len(data), bool)
        first[1:] = ~self.joined[data[:-1], data[1:]]
        first[ends[ends < len(data)]] = True
        return cut_at(data, first, ends)

    def _encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        text = _BORDER.join(pieces) + _BORDER
        last, sizes, compatible = [-1] * (len(text) + 1), self.sizes, self.compatible
        if len(compatible) > KNOWN_PAIRS:
            compatible.clear()
        for end, token in self.automaton.iter(text):
            if last[end + 1] < 0:
                pair = last[end + 1 - sizes[token]], token
                fits = compatible.get(pair)
                if fits is None:
                    fits = compatible[pair] = self._fits(*pair)
                if fits:
                    last[end + 1] = token
        ids: list[int] = []
        counts, at = [], len(text) - 1
        for piece in reversed(pieces):
            start, before = at - len(piece), len(ids)
            while at > start:
                token = last[at]
                if token < 0:  # a character that is no token: its bytes
                    at -= 1
                    ids += [self.byte_ids[b] for b in reversed(text[at].encode())]
                else:
                    ids.append(token)
                    at -= sizes[token]
            counts.append(len(ids) - before)
            at -= 1
        return np.array(ids[::-1], np.uint32), np.array(counts[::-1], np.int64)

    def _fits(self, left: int, right: int) -> bool:
        """Whether merging gives these two neighbours again; ``left`` is -1 where no token can reach across."""
        if left < 0:
            return self._merge(self.tokens[right]) == [self.tokens[right]]
        a, b = self.tokens[left], self.tokens[right]
        if a[-1] + b[0] not in self.neighbours:
            return self._merge(b) == [b]
        return self._merge(a + b) == [a, b]

    def _merge(self, text: str) -> list[str]:
        """Merge the neighbours of highest score, the leftmost first, until none are left."""
        parts = list(text)
        while True:
            found = [(-self.scores[p + q], k) for k, (p, q) in enumerate(zip(parts, parts[1:])) if p + q in self.scores]
            if not found:
                return parts
            k = min(found)[1]
            parts[k:k + 2] = [parts[k] + parts[k + 1]]


_MODELS: dict[int, PieceBpe] = {}


def piece_bpe(model: bytes) -> PieceBpe:
    """The worker's encoder for this model, built once."""
    if hash(model) not in _MODELS:
        _MODELS[hash(model)] = PieceBpe(model)
    return _MODELS[hash(model)]


def encode_pieces_round_trip(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             tokenizer_dir: str | None = None, name: str = "piece_bpe_32k.model") -> DataFrame:
    """Encode every text and decode its ids again: id, ids (array of int), decoded.

    The model's file is read once, by the caller; the folder defaults to the environment's TOKENIZER_DIR. Null and
    empty texts have no ids and decode to an empty text. Names of control tokens inside a text are plain text, and
    the library's sign for a space counts as one. Texts of any length are encoded whole. Repeated rows and ids of any
    type, null included, pass through; other columns are ignored.
    """
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        model = file.read()

    def start():
        coder = piece_bpe(model)

        def round_trip(texts: list[bytes]) -> list[pa.Array]:
            ids, sizes = coder.encode(texts)
            ends = np.append(0, np.cumsum(sizes)).astype(np.int32)
            return [pa.ListArray.from_arrays(ends, pa.array(ids.astype(np.int32))), pa.array(coder.decode(ids, sizes), pa.string())]
        return round_trip

    return map_texts(docs, start, "ids array<int>, decoded string", id_col, text_col, limit=TOKEN_SLICE)
