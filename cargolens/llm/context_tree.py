"""Scoring texts by context-tree weighting over bytes.

Every byte is coded as eight binary choices. For each choice and each
context of the bytes before it, from none to DEPTH, a Krichevsky-Trofimov
estimator learns from the training texts. All depths are mixed by the
weights of the context tree. With the counts fixed, the cost of a byte
depends on it and its context alone, so each distinct string of DEPTH + 1
bytes is priced once.

The documents are dealt to chunks of bounded size. A chunk asks for the
strings and words that it holds and gets back their prices and counts; no
task ever needs the whole model.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargolens.llm.tables import documents
from cargolens.llm.words import per_text, split_words, text_slices
from cargolens.session import run_dir

DEPTH = 5
#: Bytes of text that one task scores at a time.
CHUNK_BYTES = 32 << 20
#: Contexts of one task share their last bytes; so many are left to the small table of short contexts.
SHARED = 2
#: Byte strings that are handled in one go, however long a text is.
STRINGS_AT_ONCE = 1 << 18
#: Bytes of texts that are cut into words in one go, unless one text is longer.
SLICE_BYTES = 1 << 20
#: Keys that a chunk gathers before it adds up their counts.
GATHERED_KEYS = 1 << 21
END = b"\n"
_WORD_BIT = np.uint64(1 << 63)


def word_keys(words: list[str]) -> np.ndarray:
    """A 64-bit key for each word, apart from all keys of byte strings."""
    return np.fromiter((xxhash.xxh3_64_intdigest(w) for w in words), np.uint64, len(words)) | _WORD_BIT


def byte_strings(words: pa.Array, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The strings of DEPTH bytes and the next one in all texts, as numbers, and each one's text, some at a time.

    A text is its words with single spaces between them and an end byte;
    before it stand end bytes.
    """
    joined = pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), words), " ").cast(pa.binary())
    gap = END * (DEPTH + 1)
    buffer = np.frombuffer(gap[1:] + gap.join(joined.to_pylist()) + END, np.uint8)
    starts = np.cumsum(pc.binary_length(joined).to_numpy().astype(np.int64) + 1 + DEPTH)
    for begin in range(0, len(buffer) - DEPTH, STRINGS_AT_ONCE):
        part = buffer[begin : begin + STRINGS_AT_ONCE + DEPTH]
        keys = np.zeros(len(part) - DEPTH, np.uint64)
        for k in range(DEPTH + 1):
            keys <<= np.uint64(8)
            keys |= part[k : len(keys) + k]
        first, last = np.searchsorted(starts, (begin, begin + len(keys) - 1), side="right")
        ends = np.clip(starts[first : last + 1] - begin, 0, len(keys))
        text = np.repeat(np.arange(first, last + 1), np.diff(ends, prepend=0))
        # The strings that end in the bytes before the next text are none of this one's.
        coded = np.arange(begin, begin + len(keys)) < starts[text] - DEPTH
        yield keys[coded], text[coded]


def _log_gamma(x: np.ndarray) -> np.ndarray:
    shift = np.zeros_like(x)
    for k in range(6):
        shift += np.log(x + k)
    y = x + 6
    return (y - 0.5) * np.log(y) - y + 0.5 * math.log(2 * math.pi) + 1 / (12 * y) - 1 / (360 * y**3) + 1 / (1260 * y**5) - shift


def estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log of the Krichevsky-Trofimov probability of so many zeros and ones."""
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1) - math.log(math.pi)


def _weigh(own: np.ndarray, deeper: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log of the even mix of a context's own estimate and its longer contexts' product, and the own part's weight."""
    mixed = np.logaddexp(own, deeper) - math.log(2)
    return mixed, np.exp(own - math.log(2) - mixed)


def weigh_contexts(keys: np.ndarray, counts: np.ndarray, shortest: int = SHARED) -> tuple[np.ndarray, list[tuple[np.ndarray, ...]]]:
    """Mix the contexts of ``shortest`` bytes and more for sorted distinct ``keys`` that share those bytes.

    Returns each key's probability for each of its eight choices, and for
    each choice the nodes of the shortest context: node, zeros, ones, log
    of the mixed probability.
    """
    levels, above = {DEPTH: (keys, counts.astype(float))}, {}
    for d in range(DEPTH - 1, shortest - 1, -1):
        longer, held = levels[d + 1]
        distinct, above[d + 1] = np.unique(longer & np.uint64((1 << 8 * (d + 1)) - 1), return_inverse=True)
        levels[d] = distinct, np.bincount(above[d + 1], held, len(distinct))
    chances, roots = np.empty((len(keys), 8)), []
    for bit in range(8):
        deeper, nodes_below, chance = None, None, None
        at = np.arange(len(keys))
        for d in range(DEPTH, shortest - 1, -1):
            strings, held = levels[d]
            prefix = strings >> np.uint64(8 - bit)
            new = np.concatenate(([True], prefix[1:] != prefix[:-1]))
            starts, node = np.flatnonzero(new), np.cumsum(new) - 1
            one = (strings >> np.uint64(7 - bit)) & np.uint64(1) == 1
            ones, both = np.add.reduceat(np.where(one, held, 0), starts), np.add.reduceat(held, starts)
            own = estimate(both - ones, ones)
            if d == DEPTH:
                mixed, weight = own, np.ones(len(own))
            else:
                parents = node[above[d + 1][nodes_below]]
                mixed, weight = _weigh(own, np.bincount(parents, deeper, len(starts)))
                at = above[d + 1][at]
            n = node[at]
            simple = (np.where(one[at], ones[n], both[n] - ones[n]) + 0.5) / (both[n] + 1)
            chance = simple if chance is None else weight[n] * simple + (1 - weight[n]) * chance
            deeper, nodes_below = mixed, starts
        chances[:, bit] = chance
        roots.append(((1 << bit) | (prefix[starts] & np.uint64((1 << bit) - 1)).astype(np.int64), both - ones, ones, mixed))
    return chances, roots


class ShortContexts:
    """Weights and estimates of the contexts of no and one byte: 2 x 256 x 256 numbers each, whatever the corpus."""

    def __init__(self, byte: np.ndarray, node: np.ndarray, zeros: np.ndarray, ones: np.ndarray, deeper: np.ndarray) -> None:
        self.weight, self.one = np.zeros((2, 256, 256)), np.full((2, 256, 256), 0.5)
        a, b, below = (np.zeros((256, 256)) for _ in range(3))
        a[byte, node], b[byte, node], below[byte, node] = zeros, ones, deeper
        mixed, self.weight[1] = _weigh(estimate(a, b), below)
        self.one[1] = (b + 0.5) / (a + b + 1)
        a, b, below = a.sum(axis=0), b.sum(axis=0), mixed.sum(axis=0)
        self.weight[0] = _weigh(estimate(a, b), below)[1]
        self.one[0] = (b + 0.5) / (a + b + 1)

    def log10(self, keys: np.ndarray, chances: np.ndarray) -> np.ndarray:
        """Log10 probability of each key's last byte, from the longer contexts' ``chances``."""
        last, total = (keys & np.uint64(255)).astype(np.int64), np.zeros(len(keys))
        before = (keys >> np.uint64(8)).astype(np.int64) & 255
        for bit in range(8):
            node, one = (1 << bit) | (last >> (8 - bit)), last >> (7 - bit) & 1 == 1
            chance = chances[:, bit]
            for level in (1, 0):
                place = (level, before if level else 0, node)
                simple, weight = self.one[place], self.weight[place]
                chance = weight * np.where(one, simple, 1 - simple) + (1 - weight) * chance
            total += np.log10(chance)
        return total


def _sums(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct of several lists of sorted keys, with their summed counts; one range of keys after another, to save memory."""
    spread = np.sort(np.concatenate([k[:: 1 << 12] for k in keys]))
    borders = np.unique(spread[:: len(spread) // 32 + 1])[1:]
    cuts = [[0, *np.searchsorted(k, borders), len(k)] for k in keys]
    parts, totals = [], []
    for part in range(len(borders) + 1):
        some = [slice(c[part], c[part + 1]) for c in cuts]
        distinct, which = np.unique(np.concatenate([k[x] for k, x in zip(keys, some)]), return_inverse=True)
        parts.append(distinct)
        totals.append(np.bincount(which, np.concatenate([n[x] for n, x in zip(counts, some)]), len(distinct)).astype(np.int64))
    return np.concatenate(parts), np.concatenate(totals)


def _requests(chunk: pa.Table) -> pa.Table:
    """Every byte string and word of a chunk, with its count in the training texts."""
    keys, counts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for part in text_slices(chunk.to_batches(), limit=SLICE_BYTES):
        words, offsets = split_words(part.column("text"), lower=True)
        learn = part.column("training").to_numpy(zero_copy_only=False)
        coded = words.dictionary_encode()
        named = word_keys(coded.dictionary.to_pylist())
        used = np.bincount(coded.indices.to_numpy(), np.repeat(learn, np.diff(offsets)), len(named))
        for strings, text in byte_strings(words, offsets):
            for some, n in ((strings[learn[text]], 1), (strings[~learn[text]], 0)):
                distinct, found = np.unique(some, return_counts=True)
                keys.append(distinct)
                counts.append(found.astype(np.int32) * n)
        order = np.argsort(named)
        keys += [named[order], word_keys([END.decode()])]
        counts += [used[order], np.array([learn.sum()])]
        if sum(map(len, keys)) > len(keys[0]) + GATHERED_KEYS:
            keys, counts = ([x] for x in _sums(keys, counts))
    distinct, total = _sums(keys, counts)
    return pa.table({"chunk": np.full(len(distinct), chunk.column("chunk")[0].as_py(), np.int32), "key": distinct.view(np.int64), "n": total})


def _find(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Places of ``wanted`` in the sorted ``keys``, which hold them all; most are found by one look into a hash table."""
    shift = np.uint64(64 - max(len(keys), 2).bit_length() - 1)
    spread = np.uint64(0x9E3779B97F4A7C15)
    table = np.zeros(1 << int(64 - shift), np.int32)
    table[(keys * spread) >> shift] = np.arange(len(keys), dtype=np.int32)
    place = table[(wanted * spread) >> shift]
    wrong = np.flatnonzero(keys[place] != wanted)
    place[wrong] = np.searchsorted(keys, wanted[wrong])
    return place


def _score(chunk: pa.Table, answers: pa.Table, n_tokens: int, n_words: int) -> pa.Table:
    """Scores of a chunk's texts from the prices of its byte strings and the counts of its words."""
    keys = answers.column("key").to_numpy().view(np.uint64)
    order = np.argsort(keys)
    keys, values = keys[order], answers.column("value").to_numpy()[order]
    scale = math.log10(n_tokens + 0.1 * (n_words + 1))
    ends = values[_find(keys, word_keys([END.decode()]))][0] if chunk.num_rows else 0
    parts = []
    for part in text_slices(chunk.to_batches(), limit=SLICE_BYTES):
        words, offsets = split_words(part.column("text"), lower=True)
        score, n_bytes = np.zeros(part.num_rows), np.zeros(part.num_rows, np.int64)
        for strings, text in byte_strings(words, offsets):
            score += np.bincount(text, values[_find(keys, strings)], part.num_rows)
            n_bytes += np.bincount(text, minlength=part.num_rows)
        coded = words.dictionary_encode()
        found = values[_find(keys, word_keys(coded.dictionary.to_pylist()))][coded.indices.to_numpy()]
        parts.append(pa.table({
            "doc_id": part.column("doc_id"), "held_out": pc.invert(part.column("training")), "n_tokens": np.diff(offsets) + 1,
            "n_known": per_text(found > 0, offsets) + int(ends > 0), "train_tokens": np.full(part.num_rows, n_tokens),
            "base_score": per_text(np.log10(found + 0.1) - scale, offsets) + math.log10(ends + 0.1) - scale,
            "score": score, "n_bytes": n_bytes,
        }))
    return pa.concat_tables(parts)


RESULT = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double, n_bytes long"


def score_documents(docs: DataFrame) -> DataFrame:
    """Log10 probability of every text of ``docs`` (doc_id, text, training) by the context tree and by word counts.

    Columns: doc_id, held_out, n_tokens, n_known, train_tokens, base_score,
    score, n_bytes (bytes coded, for a code length per byte). A-Z count as
    lower case; a null text is an empty one, which still has its end. With
    no training texts every choice is even. Repeated rows are scored, and
    learned from, each.
    """
    spark = docs.sparkSession
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    chunks = -(-size // CHUNK_BYTES) or 1
    docs = docs.select("doc_id", "text", "training", F.pmod(F.xxhash64("doc_id"), F.lit(chunks)).cast("int").alias("chunk"))
    stage = run_dir(spark, "context_tree")
    docs.groupBy("chunk").applyInArrow(_requests, "chunk int, key long, n long").write.option("compression", "zstd").parquet(f"{stage}/requests")
    requests = spark.read.parquet(f"{stage}/requests")
    requests.groupBy("key").agg(F.sum("n").alias("n")).write.option("compression", "zstd").parquet(f"{stage}/counts")
    counts = spark.read.parquet(f"{stage}/counts")
    words = counts.where("key < 0")
    n_tokens, n_words = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.when(F.col("n") > 0, 1))).first()

    strings = counts.where("key >= 0").groupBy(F.expr(f"shiftright(key, 8) & {(1 << 8 * SHARED) - 1}").alias("context"))

    def shortest(group: pa.Table) -> pa.Table:
        group = group.sort_by("key")
        keys = group.column("key").to_numpy().view(np.uint64)
        roots = weigh_contexts(keys, group.column("n").to_numpy())[1]
        node, zeros, ones, mixed = (np.concatenate(x) for x in zip(*roots))
        return pa.table({"byte": np.full(len(node), int(keys[0]) >> 8 & 255), "node": node, "zeros": zeros, "ones": ones, "mixed": mixed})

    nodes = strings.applyInArrow(shortest, "byte long, node long, zeros double, ones double, mixed double")
    # At most 256 x 255 rows.
    short = nodes.groupBy("byte", "node").agg(F.sum("zeros"), F.sum("ones"), F.sum("mixed")).toPandas()
    tree = ShortContexts(*(short[c].to_numpy() for c in short.columns))

    def price(group: pa.Table) -> pa.Table:
        group = group.sort_by("key")
        keys = group.column("key").to_numpy().view(np.uint64)
        return pa.table({"key": group.column("key"), "value": tree.log10(keys, weigh_contexts(keys, group.column("n").to_numpy())[0])})

    values = strings.applyInArrow(price, "key long, value double").union(words.select("key", F.col("n").cast("double")))
    answers = requests.select("chunk", "key").join(values, "key")
    scored = docs.groupBy("chunk").cogroup(answers.groupBy("chunk"))
    return scored.applyInArrow(lambda chunk, found: _score(chunk, found, n_tokens, n_words), RESULT)


def document_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scores of every document, learned from nine tenths of them."""
    training = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 != 0
    return score_documents(documents(spark, source_dir).withColumn("training", training))
