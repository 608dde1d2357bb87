"""Embedding near-duplicates by random projection passes.

A pass gives every vector a bit string, the signs of its projections on
random directions, and compares all vectors of equal bits, however many
they are. A pair at the threshold has equal bits with a known probability,
which sets the number of passes. The length of the bit strings is the one
that makes the least work of the vectors at hand, so where most are alike
it falls to zero, and all are compared with all.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargolens.llm.components import connected_components, spanning_links
from cargolens.llm.tables import embeddings
from cargolens.session import work_dir

MIN_COSINE = 0.95
#: The share of pairs at exactly the threshold that may be missed; nearer pairs are missed less.
MISSED_SHARE = 0.001
MAX_BITS = 32
#: Vectors and passes from which the work is estimated.
SAMPLE_ROWS, SAMPLE_PASSES = 20_000, 8
#: Handing a vector to a task takes about as long as so many comparisons.
ROW_COST = 5000
#: Runs of equal bits are compared in blocks of so many bytes of vectors.
BLOCK_BYTES = 8 << 20
#: Vectors of short runs that one call compares.
TILE_ROWS = 8192
RUN = ["size", "pass", "run"]


def unit_rows(vectors: Iterable) -> np.ndarray:
    """The vectors in double precision and of length one."""
    rows = np.array([np.asarray(v, np.float64) for v in vectors])
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def pass_count(bits: int, min_cosine: float = MIN_COSINE, missed: float = MISSED_SHARE) -> int:
    """Passes after which a pair at the threshold has had equal bits in all but ``missed`` of cases."""
    met = (1 - math.acos(min_cosine) / math.pi) ** bits
    return 1 if met >= 1 - missed else math.ceil(math.log(missed) / math.log(1 - met))


def choose_bits(n: int, shared: np.ndarray, block_rows: int, min_cosine: float = MIN_COSINE) -> int:
    """The length of bit strings that takes the least work; ``shared`` has the share of all pairs with equal bits for each length."""
    pairs = shared * n * n / 2
    work = pairs + ROW_COST * (n + 2 * pairs / block_rows)
    return int(np.argmin([pass_count(bits, min_cosine) * w for bits, w in enumerate(work)]))


def distinct_vectors(vectors: DataFrame) -> DataFrame:
    """Usable vectors once each: columns rep (smallest vec_id), copies, embedding.

    Vectors that are null, empty, zero or hold null or non-finite parts are left out.
    """
    usable = F.expr("size(embedding) > 0 and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity')) and exists(embedding, x -> x <> 0)")
    cleaned = vectors.where(F.coalesce(usable, F.lit(False))).select("vec_id", F.transform("embedding", lambda x: x.cast("double") + F.lit(0.0)).alias("embedding"))
    return cleaned.groupBy("embedding").agg(F.min("vec_id").alias("rep"), F.count("*").alias("copies"))


def _keys(frames: Iterable[pd.DataFrame], passes: int, bits: int, whole: bool) -> Iterator[pd.DataFrame]:
    """Each vector's run in every pass; if ``whole``, with the vector and its runs in the passes before."""
    for frame in frames:
        for size, same_size in frame.groupby(frame["embedding"].map(len)):
            rows = unit_rows(same_size["embedding"])
            units, runs = [row.tobytes() for row in rows], np.zeros((len(rows), passes), np.int64)
            for p in range(passes):
                directions = np.random.default_rng([p, size]).standard_normal((size, MAX_BITS))[:, :bits]
                runs[:, p] = (rows @ directions > 0) @ (1 << np.arange(bits - 1, -1, -1, dtype=np.int64))
                keys = pd.DataFrame({"size": size, "pass": p, "run": runs[:, p]})
                if whole:
                    before = [row.tobytes() for row in runs[:, :p].astype(np.uint32)]
                    keys = keys.assign(rep=same_size["rep"].to_numpy(), copies=same_size["copies"].to_numpy(), unit=units, before=before)
                yield keys


def _compare(tile: pd.DataFrame, min_cosine: float) -> pd.DataFrame:
    """For each vector with links in the tile: rep, the rows it is linked with (others), and a vector it hangs together with (root).

    A pair counts in the first pass in which its bits are equal. Of two
    different blocks, only pairs across them are compared.
    """
    cell = [*RUN, "low", "high"]
    found = [pd.DataFrame({"rep": [], "others": [], "root": []}, dtype=np.int64)]
    for (_, p, _, low, high), rows in tile[tile.duplicated(cell, keep=False)].sort_values("block").groupby(cell):
        n, rep, copies = len(rows), rows["rep"].to_numpy(), rows["copies"].to_numpy()
        unit = np.frombuffer(b"".join(rows["unit"])).reshape(n, -1)
        before = np.frombuffer(b"".join(rows["before"]), np.uint32).reshape(n, p)
        middle = int((rows["block"] == low).sum()) if low < high else n
        others, label = np.zeros(n, np.int64), np.arange(n)
        for start in range(0, middle, 256):
            first = middle if low < high else start
            i, j = np.nonzero(unit[start : min(start + 256, middle)] @ unit[first:].T >= min_cosine)
            i, j = i + start, j + first
            new = (i < j) & (rep[i] != rep[j])
            i, j = i[new], j[new]
            for earlier in range(p):
                new = before[i, earlier] != before[j, earlier]
                i, j = i[new], j[new]
            if not len(i):
                continue
            others += (np.bincount(i, copies[j], n) + np.bincount(j, copies[i], n)).astype(np.int64)
            apart = label[i] != label[j]
            moved, root = spanning_links(label[i[apart]], label[j[apart]])
            joined = np.arange(n)
            joined[moved] = root
            label = joined[label]
        linked = others > 0
        if linked.any():
            found.append(pd.DataFrame({"rep": rep[linked], "others": others[linked], "root": rep[label[linked]]}))
    return pd.concat(found)


def shared_bits(distinct: DataFrame, n: int) -> np.ndarray:
    """The share of pairs of ``distinct`` whose first 0, 1, ... MAX_BITS bits are equal, from a sample of its ``n`` vectors."""
    sample = distinct.where(F.pmod(F.xxhash64("rep"), F.lit(max(n, 1))) < SAMPLE_ROWS).select("rep", "embedding")
    keys = sample.mapInPandas(lambda frames: _keys(frames, SAMPLE_PASSES, MAX_BITS, False), "size int, pass int, run long").toPandas()
    rows = len(keys) / SAMPLE_PASSES
    least = 0.5 ** np.arange(MAX_BITS + 1)
    if rows < 2:
        return least
    runs = [keys.groupby(["size", "pass", keys["run"] // (1 << (MAX_BITS - bits))]).size() for bits in range(MAX_BITS + 1)]
    return np.maximum(least, [(r * (r - 1)).sum() / SAMPLE_PASSES / rows / (rows - 1) for r in runs])


def linked_vectors(distinct: DataFrame, min_cosine: float = MIN_COSINE, bits: int | None = None, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Columns rep, others, root: what ``distinct`` (rep, copies, embedding) has of cosine ``min_cosine`` or more.

    A vector has a row for each comparison that found links of it;
    ``others`` adds up to the rows linked with it, and the links (rep, root)
    join what hangs together. A run of equal bits that is longer than a
    block is compared block by block, by as many tasks as that takes.
    """
    n, longest = distinct.agg(F.count("*"), F.max(F.size("embedding"))).first()
    if bits is None:
        bits = choose_bits(n, shared_bits(distinct, n), max(1, block_bytes // (8 * (longest or 1))), min_cosine)
    passes = pass_count(bits, min_cosine)
    runs = distinct.select("rep", "embedding").mapInPandas(lambda frames: _keys(frames, passes, bits, False), "size int, pass int, run long")
    blocks = F.ceil(F.col("count") * F.col("size") * 8 / block_bytes).cast("int")
    long_runs = runs.groupBy(RUN).count().select(*RUN, blocks.alias("blocks")).where("blocks > 1")
    schema = "size int, pass int, run long, rep long, copies long, unit binary, before binary"
    rows = distinct.select("rep", "copies", "embedding").mapInPandas(lambda frames: _keys(frames, passes, bits, True), schema)
    rows = rows.join(F.broadcast(long_runs), RUN, "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    rows = rows.withColumn("block", F.pmod(F.xxhash64("rep"), "blocks").cast("int")).withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
    rows = rows.withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
    short = F.pmod(F.xxhash64(*RUN), F.lit(-(-n * passes // TILE_ROWS) or 1))
    tiles = rows.withColumn("tile", F.when(F.col("blocks") == 1, short).otherwise(F.xxhash64(*RUN, "low", "high"))).drop("blocks", "other")
    return tiles.groupBy("tile").applyInPandas(lambda tile: _compare(tile, min_cosine), "rep long, others long, root long")


def near_duplicate_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """Columns vec_id, n_links, component_id, kept, one row per row of ``vectors`` (vec_id, embedding).

    Equal vectors are linked with each other and share the links of one of
    them. A vector that is null, zero or not finite stands alone.
    """
    work_dir(vectors.sparkSession)
    vectors = vectors.select("vec_id", "embedding")
    distinct = distinct_vectors(vectors).checkpoint()
    linked = linked_vectors(distinct, min_cosine).checkpoint()
    others = linked.groupBy(F.col("rep").alias("a")).agg(F.sum("others").alias("others"))
    found = connected_components(linked.select(F.col("rep").alias("a"), F.col("root").alias("b")))
    groups = (
        distinct.join(others, F.col("rep") == F.col("a"), "left")
        .join(found, F.col("rep") == F.col("node"), "left")
        .select(F.col("embedding").alias("same"), (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"), F.coalesce("component", "rep").alias("component_id"))
    )
    as_double = F.transform("embedding", lambda x: x.cast("double") + F.lit(0.0))
    joined = vectors.select("vec_id", as_double.alias("embedding")).join(groups, F.col("embedding") == F.col("same"), "left")
    component = F.coalesce("component_id", "vec_id")
    return joined.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (component == F.col("vec_id")).alias("kept"))


def embedding_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Links, component and verdict of every embedding."""
    return near_duplicate_vectors(embeddings(spark, source_dir))
