"""Packing documents into fixed windows of token ids.

Each document gives its full windows at once. For the rest of the
documents a task has at hand, counted by length, non-negative least squares
says how often to use each short combination of lengths that fills a
window. The repeat counts are rounded down, and the documents left over are
cut to fill the gaps and the last windows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargolens.llm.tables import documents
from cargolens.llm.tokens import default_tokenizer, word_tokenizer
from cargolens.llm.words import text_slices

WINDOW = 2048
#: Length classes of a window, and the most documents that a combination joins.
CLASSES = 32
DEPTH = 4
#: A task packs as soon as it holds so many ids.
POOL_IDS = 4 << 20


@cache
def combinations(classes: int = CLASSES, depth: int = DEPTH) -> np.ndarray:
    """One row for each way to fill ``classes`` with at most ``depth`` lengths: how often it has each length 1 to ``classes``."""

    def ways(left: int, most: int, depth: int) -> Iterator[list[int]]:
        if not left:
            yield []
        elif depth:
            for first in range(min(left, most), 0, -1):
                yield from ([first, *rest] for rest in ways(left - first, first, depth - 1))

    return np.array([np.bincount(way, minlength=classes + 1)[1:] for way in ways(classes, classes, depth)])


def non_negative_least_squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The x >= 0 that brings a @ x nearest to b, by growing the set of columns in use."""
    x, used = np.zeros(a.shape[1]), np.zeros(a.shape[1], bool)
    for _ in range(3 * a.shape[1]):
        slope = np.where(used, -np.inf, a.T @ (b - a @ x))
        if used.all() or slope.max() <= 1e-9 * max(1.0, np.abs(b).max()):
            break
        used[slope.argmax()] = True
        while True:
            trial = np.zeros_like(x)
            trial[used] = np.linalg.lstsq(a[:, used], b, rcond=None)[0]
            low = used & (trial <= 1e-12)
            if not low.any():
                x = trial
                break
            gap = x[low] - trial[low]
            x = x + (np.min(x[low] / np.where(gap > 0, gap, 1)) if (gap > 0).all() else 0) * (trial - x)
            used &= ~low | (x > 1e-12)
            x[~used] = 0
    return x


def pack_lengths(lengths: np.ndarray, window: int = WINDOW) -> np.ndarray:
    """Pieces (document, start, length, sequence, offset) that hold each id of documents of these lengths once.

    All sequences are full windows, but for the last ids, which fill
    sequences whose lengths are powers of two.
    """
    pieces: list[tuple[int, int, int, int, int]] = []
    sequence = 0
    for doc in np.flatnonzero(lengths >= window).tolist():
        for start in range(0, int(lengths[doc]) - window + 1, window):
            pieces.append((doc, start, window, sequence, 0))
            sequence += 1
    rest = lengths % window
    order = np.flatnonzero(rest)
    classes = -(-rest[order] * CLASSES // window)
    shelves = [order[classes == c].tolist() for c in range(1, CLASSES + 1)]
    ways = combinations()
    counts = np.floor(non_negative_least_squares(ways.T.astype(float), np.array([len(s) for s in shelves], float)) + 1e-6).astype(int)
    joined = []
    for way, count in zip(ways, counts.tolist()):
        kinds = np.repeat(np.arange(CLASSES), way).tolist()
        for _ in range(count):
            if all(len(shelves[k]) >= n for k, n in enumerate(way.tolist()) if n):
                joined.append([shelves[k].pop() for k in kinds])
    left = [doc for shelf in shelves for doc in shelf]
    gaps = [window - int(rest[docs].sum()) for docs in joined]
    spare, missing = int(rest[left].sum()), sum(gaps)
    while missing > spare:  # open sequences again until what is left over can fill the gaps
        missing -= gaps.pop()
        docs = joined.pop()
        left += docs
        spare += int(rest[docs].sum())
    for docs in joined:
        at = 0
        for doc in docs:
            pieces.append((doc, int(lengths[doc] - rest[doc]), int(rest[doc]), sequence, at))
            at += int(rest[doc])
        sequence += 1
    rooms = [(sequence - len(joined) + k, window - gap, gap) for k, gap in enumerate(gaps) if gap]
    spare -= missing
    while spare:
        size = window if spare >= window else 1 << (spare.bit_length() - 1)
        rooms.append((sequence, 0, size))
        sequence, spare = sequence + 1, spare - size
    at = [int(lengths[doc] - rest[doc]) for doc in left]
    doc = 0
    for number, offset, room in rooms:
        while room:
            taken = min(room, int(lengths[left[doc]]) - at[doc])
            pieces.append((left[doc], at[doc], taken, number, offset))
            at[doc], offset, room = at[doc] + taken, offset + taken, room - taken
            doc += at[doc] == lengths[left[doc]]
    return np.array(pieces, np.int64).reshape(-1, 5)


def pack_documents(docs: DataFrame, tokenizer: str, window: int = WINDOW) -> DataFrame:
    """Pieces: doc_id, start, length, ids (little-endian 32-bit), doc_tokens, sequence_id, offset.

    A null text is an empty one, which has the end id alone. Repeated rows
    are packed each. Sequence ids are unique, not consecutive; they repeat
    as long as the input is read in the same splits.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, sequence = word_tokenizer(tokenizer), TaskContext.get().partitionId() << 40
        doc_ids, ids, lengths, held = [], [], [], 0

        def pack() -> pa.RecordBatch:
            nonlocal sequence
            flat, sizes, docs = np.concatenate(ids), np.concatenate(lengths), np.concatenate(doc_ids)
            starts = np.cumsum(sizes) - sizes
            doc, start, length, number, offset = pack_lengths(sizes, window).T
            begin = starts[doc] + start
            order = np.argsort(begin)
            doc, start, length, number, offset, begin = (x[order] for x in (doc, start, length, number, offset, begin))
            buffers = [None, pa.py_buffer(np.append(4 * begin, 4 * len(flat)).astype(np.int32)), pa.py_buffer(flat)]
            batch = {
                "doc_id": docs[doc], "start": start, "length": length, "ids": pa.Array.from_buffers(pa.binary(), len(begin), buffers),
                "doc_tokens": sizes[doc], "sequence_id": sequence + number, "offset": offset,
            }
            sequence += int(number.max()) + 1
            return pa.RecordBatch.from_pydict(batch)

        for part in text_slices(batches):
            flat, bounds = encoder.encode(part.column("text"))
            doc_ids.append(part.column("doc_id").to_numpy(zero_copy_only=False))
            ids.append(flat.astype("<u4", copy=False))
            lengths.append(np.diff(bounds))
            held += len(flat)
            if held >= POOL_IDS:
                yield pack()
                doc_ids, ids, lengths, held = [], [], [], 0
        if held:
            yield pack()

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")


def with_digest(pieces: DataFrame) -> DataFrame:
    """Pieces with the CRC-32 of their ids in place of the ids."""
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def pack_stage(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The documents as pieces of full windows, ids included."""
    return pack_documents(docs, default_tokenizer())


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where each piece of every document is packed."""
    return with_digest(pack_documents(documents(spark, source_dir), default_tokenizer()))
