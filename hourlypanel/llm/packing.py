"""Packing of tokenised documents into training windows of several lengths.

Each document is cut into full long windows, and what remains goes to the shortest tier of context
sizes that holds it. Longer windows are packed first. Their gaps are filled with the largest remainders
of shorter tiers that fit, and at last with a piece cut to size, so windows end full. Windows of one
tier are grouped into steps with the same number of tokens. A task packs what it reads, so nothing is
shuffled and each task leaves at most one window that is not full.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourlypanel.llm.piece_cache import TOKEN_SLICE, read_tokenizer, word_tokenizer
from hourlypanel.llm.shared import text_slices

TIERS = (256, 512, 1024, 2048)
#: Tokens of one step group: sixteen of the longest windows, or as many more of a shorter tier.
STEP_TOKENS = 16 * TIERS[-1]


class Piece(NamedTuple):
    """A run of one document's tokens; ordered by length, then by what makes the order repeatable."""

    length: int
    start: int
    row: int
    doc: object
    total: int
    ids: np.ndarray


class TierPacker:
    """Packs pieces as they come; holds no more than one slice's remainders and one open window."""

    def __init__(self, tiers: tuple[int, ...] = TIERS, step_tokens: int = STEP_TOKENS):
        self.tiers, self.step_tokens = tiers, step_tokens
        self.waiting: list[Piece] = []
        self.made = dict.fromkeys(tiers, 0)

    def add(self, row: int, doc: object, ids: np.ndarray) -> Iterator[tuple[int, int, list[Piece]]]:
        """Yield the document's full long windows and keep its remainder."""
        top, total = self.tiers[-1], len(ids)
        for start in range(0, total - top + 1, top):
            yield self._window(top, [Piece(top, start, row, doc, total, ids[start:start + top])])
        rest = total % top
        if rest:
            self.waiting.append(Piece(rest, total - rest, row, doc, total, ids[total - rest:]))

    def pack(self, last: bool = False) -> Iterator[tuple[int, int, list[Piece]]]:
        """Yield (tier, step, pieces) for the waiting remainders; without ``last`` the final one may stay."""
        pool = sorted(self.waiting, key=lambda p: p[:3])
        while pool:
            window = [pool.pop()]
            size = window[0].length
            tier = next(t for t in self.tiers if t >= size)
            while size < tier and pool:
                fit = bisect_right(pool, tier - size, key=lambda p: p.length)
                piece = pool.pop(fit - 1) if fit else self._cut(pool, tier - size)
                window.append(piece)
                size += piece.length
            if size < tier and not last:
                self.waiting = window
                return
            yield self._window(tier, window)
        self.waiting = []

    @staticmethod
    def _cut(pool: list[Piece], size: int) -> Piece:
        """The first ``size`` tokens of the shortest piece; the rest stays in the pool."""
        whole = pool.pop(0)
        rest = whole._replace(length=whole.length - size, start=whole.start + size, ids=whole.ids[size:])
        pool.insert(bisect_right(pool, rest.length, key=lambda p: p.length), rest)
        return whole._replace(length=size, ids=whole.ids[:size])

    def _window(self, tier: int, pieces: list[Piece]) -> tuple[int, int, list[Piece]]:
        self.made[tier] += 1
        return tier, (self.made[tier] - 1) * tier // self.step_tokens, pieces


def pack_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", end_id: int = 1,
                   tokenizer_dir: str | None = None, name: str = "word_bpe_49k.json") -> DataFrame:
    """Tokenise and pack every document; one row per piece.

    Columns: the id, start (tokens of the document before the piece), length, ids (little-endian unsigned
    32-bit integers), doc_tokens, sequence_id, offset (place in the sequence), context (tier of the
    sequence) and step (its group; all of one context and task). ``end_id`` closes every document, so
    null and empty texts are one token. Repeated rows are documents of their own.
    """
    spec = read_tokenizer(name, tokenizer_dir)
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    columns = ["id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset", "context", "step"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, packer = word_tokenizer(spec), TierPacker()
        sequence = TaskContext.get().partitionId() << 33
        steps = TaskContext.get().partitionId() << 33
        id_type, row = None, 0

        def table(windows: list) -> pa.RecordBatch:
            nonlocal sequence
            rows = []
            for tier, step, pieces in windows:
                offset = 0
                for p in pieces:
                    rows.append((p.doc, p.start, p.length, p.ids.astype("<u4").tobytes(), p.total, sequence, offset,
                                 tier, steps + step * len(TIERS) + TIERS.index(tier)))
                    offset += p.length
                sequence += 1
            types = [id_type, pa.int64(), pa.int64(), pa.binary(), *[pa.int64()] * 5]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], columns)

        for batch, texts in text_slices(batches, limit=TOKEN_SLICE):
            id_type = batch.schema.field("id").type
            ids, sizes = tokenizer.encode(texts)
            ends, windows = np.cumsum(sizes), []
            for doc, end, size in zip(batch.column("id").to_pylist(), ends, sizes):
                windows += packer.add(row, doc, np.append(ids[end - size:end], np.uint32(end_id)))
                row += 1
            windows += packer.pack()
            if windows:
                yield table(windows)
        windows = list(packer.pack(last=True))
        if windows:
            yield table(windows)

    packed = source.mapInArrow(run, f"id {kind}, start long, length long, ids binary, doc_tokens long, "
                                    "sequence_id long, offset long, context long, step long")
    return packed.withColumnRenamed("id", id_col)
