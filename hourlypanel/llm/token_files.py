"""Token ids in binary files: ids ranked by frequency, variable length in whole bytes, lengths apart.

A file holds documents in order of their keys. Its header lists the file's ids from the most to the
least frequent, and the ids are stored as places in that list, so common ones take one byte. Two bits
per id give its length. They stand in control bytes of their own, and a table of all 256 control bytes
decodes them with numpy lookups.

Layout, all little-endian: six unsigned 32-bit integers (magic, documents, ids, listed ids, control
bytes, data bytes), ids per document, the list, the control bytes, the data bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourlypanel.llm.files import read_file, write_file
from hourlypanel.llm.piece_cache import TOKEN_SLICE, read_tokenizer, word_tokenizer
from hourlypanel.llm.shared import stage, text_slices

MAGIC = 0x544F4B31
#: Ids after which a task closes a file; a longer document still stays in one file.
FILE_IDS = 4 << 20
#: Tasks that read files back, at most; with more files than that a task reads several, one after the other.
READ_TASKS = 10_000

#: The four lengths (1 to 4 bytes) that each control byte stands for.
_LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1


def encode_file(ids: np.ndarray, sizes: np.ndarray) -> bytes:
    """One file's bytes for the ids of several documents and the number of ids of each."""
    counts = np.bincount(ids) if len(ids) else np.empty(0, np.int64)
    listed = np.flatnonzero(counts)
    listed = listed[np.argsort(-counts[listed], kind="stable")]
    place = np.zeros(len(counts), "<u4")
    place[listed] = np.arange(len(listed))
    ranks = place[ids] if len(ids) else np.empty(0, "<u4")
    extra = (ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    padded = np.zeros(-(-len(ranks) // 4) * 4, np.uint8)
    padded[:len(ranks)] = extra
    control = (padded.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1, dtype=np.uint8)
    data = ranks.view(np.uint8).reshape(-1, 4)[np.arange(4) <= extra[:, None]]
    head = np.array([MAGIC, len(sizes), len(ids), len(listed), len(control), len(data)], "<u4")
    return b"".join(x.tobytes() for x in (head, sizes.astype("<u4"), listed.astype("<u4"), control, data))


def decode_file(content: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The ids of a file's documents and the number of ids of each."""
    magic, n_docs, n_ids, n_listed, n_control, n_data = np.frombuffer(content, "<u4", 6).tolist()
    if magic != MAGIC:
        raise ValueError("not a token file")
    sizes = np.frombuffer(content, "<u4", n_docs, 24)
    listed = np.frombuffer(content, "<u4", n_listed, 24 + 4 * n_docs)
    at = 24 + 4 * (n_docs + n_listed)
    lengths = _LENGTHS[np.frombuffer(content, np.uint8, n_control, at)].ravel()[:n_ids]
    data = np.frombuffer(content, np.uint8, n_data, at + n_control)
    starts = np.cumsum(lengths) - lengths
    ranks = data[starts].astype(np.uint32) if n_ids else np.empty(0, np.uint32)
    for k in (1, 2, 3):
        longer = np.flatnonzero(lengths > k)
        ranks[longer] |= data[starts[longer] + k].astype(np.uint32) << np.uint32(8 * k)
    return listed[ranks], sizes.astype(np.int64)


def write_token_files(docs: DataFrame, folder: str, id_col: str = "doc_id", text_col: str = "text",
                      end_id: int = 2, tokenizer_dir: str | None = None, name: str = "word_bpe_49k.json") -> DataFrame:
    """Write all documents in ascending key order; return the table of files.

    One row per file: file, start (ids in all files before it), n_ids, and keys (of its documents, in
    order). ``end_id`` closes every document; null and empty texts hold only that. Null keys come first.
    Documents with equal keys are ordered by their text's hash.
    """
    spec = read_tokenizer(name, tokenizer_dir)
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).withColumn("hash", F.xxhash64("text"))
    kind = source.schema["id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, part, number = word_tokenizer(spec), TaskContext.get().partitionId(), 0
        keys, ids, sizes, held = [], [], [], 0

        def close() -> pa.RecordBatch:
            nonlocal number, held
            file = write_file(folder, ".tok", encode_file(np.concatenate(ids), np.concatenate(sizes)))
            all_keys = pa.concat_arrays(keys)
            row = [pa.array([part]), pa.array([number]), pa.array([file]), pa.array([held]),
                   pa.ListArray.from_arrays(pa.array([0, len(all_keys)], pa.int32()), all_keys)]
            number, held = number + 1, 0
            for kept in (keys, ids, sizes):
                kept.clear()
            return pa.RecordBatch.from_arrays(row, ["part", "number", "file", "n_ids", "keys"])

        for batch, texts in text_slices(batches, limit=TOKEN_SLICE):
            found, counts = tokenizer.encode(texts)
            keys.append(batch.column("id").take(pa.array(range(batch.num_rows))))  # a copy, so that the texts can go
            ids.append(np.insert(found, np.cumsum(counts), end_id))
            sizes.append(counts + 1)
            held += len(ids[-1])
            if held >= FILE_IDS:
                yield close()
        if held:
            yield close()

    ordered = source.repartitionByRange("id", "hash").sortWithinPartitions("id", "hash").select("id", "text")
    files = stage(ordered.mapInArrow(run, f"part long, number long, file string, n_ids long, keys array<{kind}>"),
                  "token-files-table")
    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.select("part", "number", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("start"))
    return files.join(starts, ["part", "number"]).select("file", "start", "n_ids", "keys")


def read_token_files(files: DataFrame, folder: str, id_col: str = "doc_id") -> DataFrame:
    """Decode the listed files: id, start (ids of all documents before), n_tokens and ids (unsigned 32-bit).

    Each task opens the files that its rows name, so only the list is shuffled. An empty list gives no rows.
    """
    kind = files.schema["keys"].dataType.elementType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                ids, sizes = decode_file(read_file(folder, batch.column("file")[k].as_py()))
                ends = np.append(0, np.cumsum(sizes))
                blob = pa.py_buffer(ids.astype("<u4").tobytes())
                runs = pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer((4 * ends).astype(np.int32)), blob])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("keys")[k].values, pa.array(batch.column("start")[k].as_py() + ends[:-1]),
                     pa.array(sizes), runs], ["id", "start", "n_tokens", "ids"])

    spread = files.select("file", "start", "keys").repartition(min(max(1, files.count()), READ_TASKS))
    return spread.mapInArrow(run, f"id {kind}, start long, n_tokens long, ids binary").withColumnRenamed("id", id_col)
