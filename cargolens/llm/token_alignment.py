"""Aligning two tokenizers' tokens, and how widely each pair of linked tokens is used.

Both tokenizers cut a text's bytes; where both cut at the same place, a
group of tokens ends. Every token of the one links with every token of the
other in its group. How many documents hold a pair is counted outside
memory: the documents are aligned chunk by chunk, and a chunk's pairs are
stored as sorted runs, dealt by the first token's last digits and compressed
with zstd. One task merges the runs of a digit through a heap, in order of
the first token, so it meets all pairs of a token one after another, knows
their greatest count before it goes on, and sends each run its totals back.
A run holds a pair once, however many documents of the chunk have it.
"""

from __future__ import annotations

import heapq
import os
from array import array
from collections.abc import Iterable, Iterator
from functools import cache
from hashlib import sha256
from itertools import count, groupby, repeat
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from cargolens.llm.tables import documents
from cargolens.llm.words import per_text, text_slices
from cargolens.session import run_dir

#: Bytes of text whose pairs make one set of runs.
CHUNK_BYTES = 16 << 20
#: A chunk's pairs go to four runs for each partition of a shuffle, but to no more than this.
MOST_RUNS = 1 << 14
#: Stretches of text that a worker process remembers before it starts anew.
REMEMBERED = 500_000


def cut_texts(texts: pa.Array) -> tuple[pa.StringArray, np.ndarray]:
    """Each text, with a space before it, in stretches that no token crosses, and where each text's stretches begin.

    A stretch begins at a space or line feed after a character that is
    surely no white space: no token of either kind reaches from such a
    character over the white space behind it. A null text is an empty one.
    """
    spaced = pc.binary_join_element_wise(" ", pc.fill_null(texts, ""), "")
    _, ends, data = spaced.buffers()
    ends = np.frombuffer(ends, np.int32)[spaced.offset : spaced.offset + len(spaced) + 1]
    signs = np.frombuffer(data, np.uint8)[ends[0] : ends[-1]]
    before = np.concatenate((np.zeros(2, np.uint8), signs))
    last, second = before[1:-1], before[:-2]
    # The bytes before the last one in characters of white space beyond ASCII, such as no-break spaces.
    wide = (last >= 128) & np.isin(second, [0x80, 0x81, 0x9A, 0xC2])
    cut = ((signs == 32) | (signs == 10)) & (last > 32) & ~wide
    cut[ends[:-1] - ends[0]] = True
    starts = np.flatnonzero(cut)
    offsets = np.searchsorted(starts, ends - ends[0])
    bounds = np.append(starts + ends[0], ends[-1]).astype(np.int32)
    return pa.StringArray.from_buffers(len(starts), pa.py_buffer(bounds), data), offsets


class TokenAligner:
    """Aligns a byte-level tokenizer's tokens with those of a SentencePiece model that keeps white space."""

    def __init__(self, first: str, second: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.first = Tokenizer.from_file(first)
        self.first.encode_special_tokens = True
        self.second = SentencePieceProcessor(model_file=second)
        # Byte-level vocabularies write printable bytes as themselves and the others as the letters from 256 on.
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in shown]
        byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
        self.first_bytes = {i: bytes(byte_of[c] for c in token) for token, i in self.first.get_vocab().items()}
        self.second_bytes = [
            bytes([int(self.second.id_to_piece(i)[3:5], 16)]) if self.second.is_byte(i) else self.second.id_to_piece(i).replace("▁", " ").encode()
            for i in range(self.second.get_piece_size())
        ]
        self.first_sizes = np.array([len(self.first_bytes.get(i, b"")) for i in range(max(self.first_bytes) + 1)])
        self.second_sizes = np.array([len(x) for x in self.second_bytes])
        self.known: dict[str, tuple[bytes, bytes]] = {}

    def learn(self, stretches: list[str]) -> None:
        """Encode ``stretches``; one that a tokenizer changes is remembered without tokens."""
        first = self.first.encode_batch_fast(stretches, add_special_tokens=False)
        # The model puts a space before a text; after a line feed the stretch stands as within a text.
        second = self.second.encode(["\n" + s for s in stretches], num_threads=1)
        for stretch, a, b in zip(stretches, first, second):
            a, b, text = a.ids, b[2:], stretch.encode()
            same = b"".join([self.first_bytes[t] for t in a]) == text == b"".join([self.second_bytes[t] for t in b])
            self.known[stretch] = (array("i", a).tobytes(), array("i", b).tobytes()) if same else (b"", b"")

    def align(self, stretches: list[str]) -> tuple[np.ndarray, pa.Array, np.ndarray]:
        """For each stretch its numbers of first and second tokens, groups and links, and its groups as text; then all links.

        A link is ``first << 32 | second``.
        """
        if len(self.known) > REMEMBERED:
            self.known = {}
        self.learn([s for s in stretches if s not in self.known])
        first, second = zip(*(self.known[s] for s in stretches))
        ends_a, ends_b = (np.cumsum([len(x) // 4 for x in ids]) for ids in (first, second))
        a, b = (np.frombuffer(b"".join(ids), np.int32).astype(np.int64) for ids in (first, second))
        # Both cover the same bytes, so that all stretches can be aligned as one text.
        cuts_a, cuts_b = np.cumsum(self.first_sizes[a]), np.cumsum(self.second_sizes[b])
        cuts = np.intersect1d(cuts_a, cuts_b, assume_unique=True)
        bounds_a, bounds_b = (np.concatenate(([0], np.searchsorted(x, cuts) + 1)) for x in (cuts_a, cuts_b))
        groups = np.searchsorted(bounds_a, ends_a)

        n_a, n_b = np.diff(bounds_a), np.diff(bounds_b)
        n, group = n_a * n_b, np.repeat(np.arange(len(cuts)), n_a * n_b)
        at = np.arange(len(group)) - (np.cumsum(n) - n)[group]
        links = a[bounds_a[group] + at // n_b[group]] << 32 | b[bounds_b[group] + at % n_b[group]]
        link_ends = np.concatenate(([0], np.cumsum(n)))[groups]

        sides = [pc.binary_join(_lists(pa.array(x).cast("string"), bounds), ",") for x, bounds in ((a, bounds_a), (b, bounds_b))]
        text = pc.binary_join(_lists(pc.binary_join_element_wise(*sides, "|"), np.concatenate(([0], groups))), ";")
        return np.diff([ends_a, ends_b, groups, link_ends], prepend=0), text, links


def _lists(values: pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


_INTS = pa.list_(pa.int32())
#: A chunk's rows: its documents, and after them its runs.
STORED = pa.schema({
    "chunk": pa.int64(), "doc_id": pa.int64(), "n_a": pa.int64(), "n_b": pa.int64(), "n_groups": pa.int64(), "n_links": pa.int64(),
    "groups_sha256": pa.string(), "links": _INTS, "times": _INTS, "digit": pa.int32(), "pairs": pa.list_(pa.int64()), "documents": _INTS,
})


def _stored_rows(columns: dict) -> pa.RecordBatch:
    """A batch of the given columns, the others null."""
    n = len(columns["chunk"])
    return pa.RecordBatch.from_arrays([pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(n, f.type) for f in STORED], schema=STORED)


@cache
def token_aligner(first: str, second: str) -> TokenAligner:
    """The worker process's own aligner, so that it aligns a stretch once, whichever of its tasks meet it."""
    return TokenAligner(first, second)


def _align_slice(aligner: TokenAligner, part: pa.RecordBatch) -> tuple[dict, np.ndarray, np.ndarray, np.ndarray]:
    """Columns of a slice's documents, and its sorted links: document, link, how often."""
    stretches, offsets = cut_texts(part.column("text"))
    coded = stretches.dictionary_encode()
    which = coded.indices.to_numpy()
    sizes, groups, links = aligner.align(coded.dictionary.to_pylist())
    none = (per_text(sizes[0][which] == 0, offsets) > 0) | (pc.fill_null(pc.binary_length(part.column("text")), 0).to_numpy() == 0)
    totals = [np.where(none, 0, per_text(column[which], offsets)) for column in sizes]
    columns = {"doc_id": part.column("doc_id").to_pylist(), **dict(zip(("n_a", "n_b", "n_groups", "n_links"), totals))}
    joined = pc.binary_join(_lists(groups.take(coded.indices), offsets), ";")
    columns["groups_sha256"] = ["" if x else sha256(text.as_buffer()).hexdigest() for x, text in zip(none, joined)]

    texts = np.repeat(np.arange(len(none)), np.diff(offsets))
    held, times = np.unique((texts * len(groups) + which)[~none[texts]], return_counts=True)
    text, stretch = np.divmod(held, len(groups))
    ends, n = np.cumsum(sizes[3]), sizes[3][stretch]
    place = np.repeat(ends[stretch] - np.cumsum(n), n) + np.arange(n.sum())
    distinct, link = np.unique(links, return_inverse=True)
    held, of = np.unique(np.repeat(text, n) * len(distinct) + link[place], return_inverse=True)
    text, link = np.divmod(held, max(len(distinct), 1))
    return columns, text, distinct[link], np.bincount(of, np.repeat(times, n), len(held)).astype(np.int32)


def _store_chunk(chunk: int, radix: int, slices: list[tuple]) -> Iterator[pa.RecordBatch]:
    """A chunk's documents, whose links are places among its pairs, and the runs that hold these pairs."""
    pairs = np.concatenate([link for _, _, link, _ in slices])
    distinct, place = np.unique(((pairs >> 32) % radix) << 48 | pairs >> 32 << 24 | pairs & 0xFFFFFF, return_inverse=True)
    start = 0
    for columns, text, link, times in slices:
        bounds = np.searchsorted(text, np.arange(len(columns["doc_id"]) + 1))
        own = {"links": _lists(pa.array(place[start : start + len(link)], pa.int32()), bounds), "times": _lists(pa.array(times), bounds)}
        yield _stored_rows({"chunk": [chunk] * len(columns["doc_id"]), **columns, **own})
        start += len(link)
    digits = distinct >> 48
    bounds = np.flatnonzero(np.diff(digits, prepend=-1, append=-1)) if len(digits) else np.zeros(1, int)
    yield _stored_rows({
        "chunk": [chunk] * (len(bounds) - 1), "digit": digits[bounds[:-1]] if len(digits) else [],
        "pairs": _lists(pa.array(distinct & ((1 << 48) - 1)), bounds), "documents": _lists(pa.array(np.bincount(place, minlength=len(distinct)), pa.int32()), bounds),
    })


def _merge_runs(runs: pa.Table) -> pa.Table:
    """The runs of one digit, with each pair's count over all of them and whether it is the greatest of its first token."""
    pairs = [x.values.to_numpy() for x in runs.column("pairs")]
    documents = [x.values.to_numpy() for x in runs.column("documents")]
    totals = [np.zeros(len(x), np.int64) for x in pairs]
    greatest: dict[int, int] = {}

    def read(run: int) -> Iterator[tuple[int, int, int, int]]:
        for start in range(0, len(pairs[run]), 1024):
            part = slice(start, start + 1024)
            yield from zip(pairs[run][part].tolist(), repeat(run), count(start), documents[run][part].tolist())

    for pair, found in groupby(heapq.merge(*map(read, range(len(pairs)))), key=itemgetter(0)):
        found = list(found)
        total = sum(n for _, _, _, n in found)
        for _, run, place, _ in found:
            totals[run][place] = total
        greatest[pair >> 24] = max(total, greatest.get(pair >> 24, 0))
    best = [t == np.array([greatest[a] for a in (x >> 24).tolist()], np.int64) for x, t in zip(pairs, totals)]
    return pa.table({"chunk": runs.column("chunk"), "digit": runs.column("digit"), "totals": pa.array(totals, pa.list_(pa.int64())), "best": pa.array(best, pa.list_(pa.bool_()))})


RESULT = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"


def _add_up(docs: pa.Table, runs: pa.Table) -> pa.Table:
    """A chunk's documents with the sums over their links."""
    runs = runs.sort_by("digit")
    totals, best = (pc.list_flatten(runs.column(c)).to_numpy() for c in ("totals", "best"))
    links, times = (docs.column(c).combine_chunks() for c in ("links", "times"))
    bounds = np.concatenate(([0], np.cumsum(pc.list_value_length(links).to_numpy())))
    links, times = links.flatten().to_numpy(), times.flatten().to_numpy().astype(np.int64)
    sums = {"n_best": per_text(times * best[links], bounds), "count_sum": per_text(times * totals[links], bounds)}
    names = [f.split()[0] for f in RESULT.split(", ")]
    return pa.table({name: sums[name] if name in sums else docs.column(name) for name in names})


def align_tokens(docs: DataFrame, first: str, second: str) -> DataFrame:
    """For every row of ``docs`` (doc_id, text) its tokens by the vocabularies in the files ``first`` and ``second``, aligned.

    Columns: doc_id, n_a and n_b (tokens), n_groups, n_links, n_best (links
    whose pair is in at least as many documents as any other pair of its
    first token), count_sum (documents that hold the link's pair, summed
    over the links), groups_sha256 (of the groups written as
    ``a1,a2|b1;a3|b2``). A text that is null, empty or changed by a
    tokenizer has no tokens: zeros and an empty digest. Repeated rows are
    documents each; of equally frequent pairs all are best.
    """
    spark = docs.sparkSession
    radix = min(4 * int(spark.conf.get("spark.sql.shuffle.partitions")), MOST_RUNS)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, chunk = token_aligner(first, second), TaskContext.get().partitionId() << 32
        slices, size = [], 0
        for part in text_slices(batches):
            slices.append(_align_slice(aligner, part))
            size += part.column("text").nbytes
            if size >= CHUNK_BYTES:
                yield from _store_chunk(chunk, radix, slices)
                chunk, slices, size = chunk + 1, [], 0
        if slices:
            yield from _store_chunk(chunk, radix, slices)

    path = f"{run_dir(spark, 'token_alignment')}/chunks"
    docs.select("doc_id", "text").mapInArrow(run, from_arrow_schema(STORED)).write.option("compression", "zstd").parquet(path)
    stored = spark.read.parquet(path)
    runs = stored.where("digit is not null").select("chunk", "digit", "pairs", "documents")
    merged = runs.groupBy("digit").applyInArrow(_merge_runs, "chunk long, digit int, totals array<long>, best array<boolean>")
    aligned = stored.where("digit is null").drop("digit", "pairs", "documents")
    return aligned.groupBy("chunk").cogroup(merged.groupBy("chunk")).applyInArrow(_add_up, RESULT)


def document_alignments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aligned tokens of every document by the byte-level and the SentencePiece vocabulary in the folder that TOKENIZER_DIR names."""
    folder = os.environ["TOKENIZER_DIR"]
    return align_tokens(documents(spark, source_dir), os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
