"""SimHash near-duplicates by the general pigeonhole principle.

The 64 bits are dealt to parts so that bits that vary together share a
part. If the parts' thresholds t satisfy sum(t + 1) = d + 1, two
fingerprints that differ in at most d bits differ in at most t bits of some
part. The thresholds are chosen to make the expected number of candidates
small; every candidate pair is then verified on all 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargolens.llm.components import connected_components, spanning_links
from cargolens.llm.tables import documents
from cargolens.llm.words import split_words, text_slices
from cargolens.session import work_dir

BITS = 64
SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
#: Shingles whose bits are counted in one go, however long a text is.
SHINGLES_AT_ONCE = 1 << 16
#: Rows of a bucket that are compared in one go; a larger bucket is compared block by block.
BLOCK_ROWS = 4096


def fingerprints_of(texts: pa.Array, shingle: int = SHINGLE_WORDS) -> np.ndarray:
    """The 64-bit SimHash of each text's word shingles; zero for a text without words."""
    words, offsets = split_words(texts, lower=True)
    if not len(words):
        return np.zeros(len(offsets) - 1, np.uint64)
    joined = pc.binary_join(pa.ListArray.from_arrays(pa.array([0, len(words)], pa.int32()), words), " ")[0].as_buffer().to_pybytes()
    ends = np.cumsum(pc.binary_length(words).to_numpy().astype(np.int64) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n_words = np.diff(offsets)
    n_shingles = np.where(n_words > 0, np.maximum(n_words - shingle + 1, 1), 0)
    bounds = np.concatenate(([0], np.cumsum(n_shingles)))
    ones = np.zeros((len(n_words), BITS), np.int64)
    digest = xxhash.xxh64_intdigest
    for begin in range(0, int(bounds[-1]), SHINGLES_AT_ONCE):
        own = np.arange(begin, min(begin + SHINGLES_AT_ONCE, bounds[-1]))
        text = np.searchsorted(bounds, own, side="right") - 1
        first = offsets[text] + own - bounds[text]
        last = np.minimum(first + shingle, offsets[text + 1]) - 1
        hashes = np.fromiter((digest(joined[a:b], HASH_SEED) for a, b in zip(starts[first].tolist(), ends[last].tolist())), np.uint64, len(own))
        new = np.flatnonzero(np.diff(text, prepend=-1))
        ones[text[new]] += np.add.reduceat(_unpack(hashes), new, axis=0, dtype=np.int64)
    return np.packbits(2 * ones > n_shingles[:, None], axis=1).view(">u8").ravel().astype(np.uint64)


def _unpack(values: np.ndarray) -> np.ndarray:
    """One row of 64 zeros and ones for each value, the highest bit first."""
    return np.unpackbits(values.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)


def fingerprints(docs: DataFrame, shingle: int = SHINGLE_WORDS) -> DataFrame:
    """Columns doc_id, simhash (the 64 bits as a long), one row per document."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            yield pa.RecordBatch.from_pydict({"doc_id": part.column("doc_id"), "simhash": fingerprints_of(part.column("text"), shingle).view(np.int64)})

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, simhash long")


def bit_counts(prints: DataFrame) -> tuple[int, np.ndarray]:
    """The number of fingerprints, and for each pair of bits how many have both set."""

    def run(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        both, n = np.zeros((BITS, BITS)), 0
        for frame in frames:
            for start in range(0, len(frame), 1 << 16):
                bits = _unpack(frame["simhash"].to_numpy()[start : start + (1 << 16)].view(np.uint64)).astype(np.float32)
                both += bits.T @ bits
                n += len(bits)
        yield pd.DataFrame({"cell": np.arange(BITS * BITS + 1), "n": np.append(both.ravel(), n).astype(np.int64)})

    cells = prints.select("simhash").mapInPandas(run, "cell int, n long").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    values = np.zeros(BITS * BITS + 1)
    values[cells["cell"]] = cells["n"]
    return int(values[-1]), values[:-1].reshape(BITS, BITS)


def group_bits(n: int, both: np.ndarray, parts: int) -> list[list[int]]:
    """Deal the bits to equal parts, each filled with the bits that correlate most with those it has."""
    share = both / max(n, 1)
    p = np.diag(share)
    spread = np.sqrt(np.maximum(p * (1 - p), 1e-9))
    related = np.abs((share - np.outer(p, p)) / np.outer(spread, spread))
    left, groups = set(range(BITS)), []
    for k in range(parts):
        group = [min(left)]
        left.discard(group[0])
        while len(group) < (BITS * (k + 1)) // parts - (BITS * k) // parts:
            group.append(max(left, key=lambda b: (related[b, group].sum(), -b)))
            left.discard(group[-1])
        groups.append(sorted(group))
    return groups


def choose_thresholds(n: int, both: np.ndarray, max_distance: int = MAX_DISTANCE) -> list[tuple[list[int], int]]:
    """The parts to probe, each with its threshold, of the least expected work over all numbers of parts."""
    n = max(n, 2)
    p = np.diag(both) / n
    differ = 2 * p * (1 - p)
    best: tuple[float, list[tuple[list[int], int]]] = (np.inf, [])
    for parts in range(1, max_distance + 2):
        groups = group_bits(n, both, parts)
        plans = {0: (0.0, [])}  # by the sum of t + 1 so far
        for group in groups:
            chance = np.zeros(max_distance + 1)  # of so many differing bits
            chance[0] = 1
            for b in group:
                chance = chance * (1 - differ[b]) + np.concatenate(([0], chance[:-1])) * differ[b]
            longer: dict[int, tuple[float, list]] = {}
            for used, (cost, plan) in plans.items():
                for t in range(-1, max_distance - used + 1):
                    rows = n * len(list(_masks(group, (t + 1) // 2))) if t >= 0 else 0
                    total = cost + 50 * rows + n * n / 2 * chance[: t + 1].sum()
                    if total < longer.get(used + t + 1, (np.inf,))[0]:
                        longer[used + t + 1] = total, plan + [(group, t)] * (t >= 0)
            plans = longer
        best = min(best, plans[max_distance + 1], key=lambda x: x[0])
    return best[1]


def _masks(bits: list[int], radius: int) -> Iterator[int]:
    for r in range(radius + 1):
        for some in combinations(bits, r):
            yield sum(1 << (BITS - 1 - b) for b in some)


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def _probes(prints: DataFrame, plan: list[tuple[list[int], int]]) -> DataFrame:
    """Rows (part, value, simhash): each fingerprint under its own bits of a part and those half the threshold away.

    Two fingerprints within a part's threshold meet at a value between them.
    """
    keys = F.array(*(
        F.struct(F.lit(k).alias("part"), F.col("simhash").bitwiseAND(F.lit(_signed(sum(1 << (BITS - 1 - b) for b in bits)))).bitwiseXOR(F.lit(_signed(mask))).alias("value"))
        for k, (bits, t) in enumerate(plan)
        for mask in _masks(bits, (t + 1) // 2)
    ))
    return prints.select("simhash", F.inline(keys))


def _spread_buckets(rows: DataFrame) -> DataFrame:
    """Adds a column ``pair``: a bucket over BLOCK_ROWS is cut into blocks, and each row goes to every pair of blocks with its own."""
    large = rows.groupBy("part", "value").count().where(F.col("count") > BLOCK_ROWS).select("part", "value", F.ceil(F.col("count") / BLOCK_ROWS).alias("blocks"))
    own = F.pmod(F.xxhash64("simhash"), F.col("blocks"))
    pairs = F.transform(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda other: F.least(own, other) * F.col("blocks") + F.greatest(own, other))
    joined = rows.join(large, ["part", "value"], "left")
    return joined.select("part", "value", "simhash", F.explode(F.when(F.col("blocks").isNull(), F.array(F.lit(0).cast("long"))).otherwise(pairs)).alias("pair"))


def _compare(frames: Iterable[pd.DataFrame], max_distance: int) -> Iterator[pd.DataFrame]:
    """Links between the rows of each bucket, thinned to a forest; the rows come sorted by bucket."""

    def links(frame: pd.DataFrame) -> pd.DataFrame:
        prints = frame["simhash"].to_numpy().view(np.uint64)
        changed = (frame[["part", "value", "pair"]].diff().to_numpy()[1:] != 0).any(axis=1) if len(frame) > 1 else np.zeros(0, bool)
        bucket = np.concatenate(([0], np.cumsum(changed)))
        a, b, held = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], 0
        rows, step = np.arange(len(frame) - 1), 1
        while len(rows := rows[rows + step < len(frame)]) and len(rows := rows[bucket[rows] == bucket[rows + step]]):
            near = rows[np.bitwise_count(prints[rows] ^ prints[rows + step]) <= max_distance]
            a.append(prints[near].view(np.int64))
            b.append(prints[near + step].view(np.int64))
            held, step = held + len(near), step + 1
            if held > 1 << 20:
                thin = spanning_links(np.concatenate(a), np.concatenate(b))
                a, b, held = [thin[0]], [thin[1]], 0
        return pd.DataFrame(dict(zip("ab", spanning_links(np.concatenate(a), np.concatenate(b)))))

    rest = None
    for frame in frames:
        frame = frame if rest is None else pd.concat([rest, frame], ignore_index=True)
        last = frame[["part", "value", "pair"]].iloc[-1] if len(frame) else None
        same = (frame[["part", "value", "pair"]] == last).all(axis=1) if last is not None else None
        if same is not None:
            rest = frame[same].reset_index(drop=True)
            yield links(frame[~same].reset_index(drop=True))
    if rest is not None:
        yield links(rest)


def near_links(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Links (a, b) that join all fingerprints (distinct, column simhash) chained by at most ``max_distance`` differing bits."""
    plan = choose_thresholds(*bit_counts(prints), max_distance)
    rows = _spread_buckets(_probes(prints, plan))
    keys = ["part", "value", "pair"]
    return rows.repartition(*keys).sortWithinPartitions(*keys).mapInPandas(lambda frames: _compare(frames, max_distance), "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Columns doc_id, simhash, component_id (the smallest doc_id reachable), one row per document.

    Documents of one fingerprint are linked through it, however many they
    are; fingerprints are compared once each. Null and empty texts have
    fingerprint zero. Repeated rows are copies; a null doc_id counts only
    where its component has no other.
    """
    work_dir(docs.sparkSession)
    prints = fingerprints(docs, shingle).checkpoint()
    groups = prints.groupBy("simhash").agg(F.min("doc_id").alias("first"))
    joined = connected_components(near_links(groups.select("simhash"), max_distance))
    groups = groups.join(joined, F.col("simhash") == F.col("node"), "left").select("simhash", "first", F.coalesce("component", "simhash").alias("component"))
    smallest = groups.groupBy("component").agg(F.min("first").alias("component_id"))
    return prints.join(groups.join(smallest, "component").select("simhash", "component_id"), "simhash").select("doc_id", "simhash", "component_id")


def keep_first_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, the one of the smallest id; repeated rows count once."""
    firsts = near_duplicates(docs).select(F.col("component_id").alias("doc_id")).distinct()
    return docs.dropDuplicates(["doc_id"]).join(firsts, "doc_id", "left_semi")


def document_fingerprints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    found = near_duplicates(documents(spark, source_dir))
    return found.select("doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")
