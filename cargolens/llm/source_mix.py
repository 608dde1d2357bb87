"""Mixing sources to target weights by balanced sampling with the cube method.

Every document of a source has the same expected number of copies, target
size over source size. Its whole part is given to all; the fractions are
moved to 0 or 1 three documents at a time, along the one direction that
changes neither the words nor the documents taken. At most two documents
of a group stay fractional; these meet in ever fewer groups until at most
two a source are left, which are rounded to come nearest the target.
"""

from __future__ import annotations

from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cargolens.llm.tables import documents
from cargolens.session import work_dir

WEIGHTS = (5, 2, 1)
TOTAL_SHARE = 1.5
MAX_COPIES = 2
#: Documents that one task balances together; larger sources are split.
GROUP_ROWS = 20_000
WORDS = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, total_share: float = TOTAL_SHARE, max_copies: int = MAX_COPIES) -> DataFrame:
    """Columns source, source_id, docs, source_size, target for the sources of ``sizes`` (source, size).

    Sources in code point order, null last, take the weights in turn. They
    share ``total_share`` of all words by weight; what would exceed
    ``max_copies`` times a source's size is shared again among the others.
    """
    sources = sizes.groupBy("source").agg(F.count("*").alias("docs"), F.sum("size").alias("source_size"))
    order = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    sources = sources.withColumn("source_id", order).withColumn("weight", F.array(*map(F.lit, weights))[F.col("source_id") % len(weights)])
    # In order of the level at which sources fill up, the level that uses up the total rises to its final value and then falls.
    by_level = Window.orderBy(F.col("source_size") / F.col("weight"), "source_id")
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    full = max_copies * F.coalesce(F.sum("source_size").over(before), F.lit(0))
    total = total_share * F.sum("source_size").over(Window.partitionBy())
    level = (total - full) / F.sum("weight").over(by_level.rowsBetween(0, Window.unboundedFollowing))
    sources = sources.withColumn("level", level).withColumn("level", F.max("level").over(Window.partitionBy()))
    target = F.least(max_copies * F.col("source_size").cast("double"), F.col("level") * F.col("weight"))
    return sources.select("source", "source_id", "docs", "source_size", target.alias("target"))


def balance(sizes: np.ndarray, shares: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Shares moved to 0 or 1, but for two at most, with the sums of shares and of sizes * shares kept."""
    shares = shares.astype(float).copy()
    size, share = sizes.tolist(), shares.tolist()
    open_, draws = [], iter(rng.random(len(size) + 1).tolist())
    for new in range(len(size)):
        if not 1e-9 < share[new] < 1 - 1e-9:
            share[new] = float(round(share[new]))
            continue
        open_.append(new)
        if len(open_) < 3:
            continue
        i, j, k = open_
        way = (size[j] - size[k], size[k] - size[i], size[i] - size[j])
        way = way if any(way) else (1, -1, 0)
        up = min((1 - share[x]) / w if w > 0 else -share[x] / w for x, w in zip(open_, way) if w)
        down = min(share[x] / w if w > 0 else (share[x] - 1) / w for x, w in zip(open_, way) if w)
        step = up if next(draws) * (up + down) < down else -down
        for x, w in zip(open_, way):
            share[x] += step * w
            if not 1e-9 < share[x] < 1 - 1e-9:
                share[x] = float(round(share[x]))
        open_ = [x for x in open_ if 0 < share[x] < 1]
    return np.array(share)


def land(sizes: np.ndarray, shares: np.ndarray, due: float) -> np.ndarray:
    """The last fractions rounded so that the words taken come nearest to ``due``; then single documents are swapped in or out as long as that helps."""
    left = np.flatnonzero((shares > 0) & (shares < 1))
    shares = shares.copy()
    shares[left] = 0
    off = (sizes * shares).sum() - due
    shares[left] = min(product((0.0, 1.0), repeat=len(left)), key=lambda taken: abs(off + (sizes[left] * taken).sum()))
    while len(shares):
        off = (sizes * shares).sum() - due
        change = np.abs(off + sizes * (1 - 2 * shares))
        best = change.argmin()
        if change[best] >= abs(off):
            break
        shares[best] = 1 - shares[best]
    return shares


def _settle(frame: pd.DataFrame) -> pd.DataFrame:
    frame = frame.sort_values(["size", "doc_id"], ascending=False, kind="stable").reset_index(drop=True)
    seed = [int(frame["source_id"][0]), int(frame["part"][0]), len(frame)]
    sizes, due = frame["size"].to_numpy(), (frame["size"] * frame["share"]).sum()
    share = balance(sizes, frame["share"].to_numpy(), np.random.default_rng(seed))
    frame["share"] = land(sizes, share, due) if frame["last"][0] else share
    return frame


def sample_copies(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """Columns doc_id, size, source_size, target, copies for the documents of ``sized`` (doc_id, source, size).

    Reruns agree, and a source is sampled alike whatever the other sources
    hold. Sources without words take no copies; repeated rows are documents
    of their own.
    """
    work_dir(sized.sparkSession)
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rows = sized.join(targets, sized["source"].eqNullSafe(targets["source"])).select("doc_id", "size", "source_id", "docs", "source_size", "target", ratio.alias("ratio"))
    rows = rows.select("*", F.floor("ratio").alias("whole"), (F.col("ratio") - F.floor("ratio")).alias("share")).drop("ratio")
    most = targets.agg(F.max("docs")).first()[0] or 0
    done, level = [], 0
    while True:
        parts = F.ceil(F.col("docs") / GROUP_ROWS)
        rows = rows.withColumn("part", F.pmod(F.xxhash64("doc_id", F.lit(level)), parts)).withColumn("last", parts == 1)
        rows = rows.groupBy("source_id", "part").applyInPandas(lambda frame: _settle(frame), rows.schema).checkpoint()
        if most <= GROUP_ROWS:
            break
        done.append(rows.where("last or share in (0, 1)"))
        # Two documents at most are open in each part, and so many parts were there.
        most = 2 * -(-most // GROUP_ROWS)
        rows = rows.where("not last and share not in (0, 1)").withColumn("docs", 2 * parts)
        level += 1
    for settled in done:
        rows = rows.unionByName(settled)
    return rows.select("doc_id", "size", "source_size", "target", (F.col("whole") + F.col("share")).cast("long").alias("copies"))


def mix_sources(docs: DataFrame) -> DataFrame:
    """Columns doc_id, size, source_size, target, copies; a null text has size 0, a null source is a source."""
    work_dir(docs.sparkSession)
    size = F.coalesce(F.regexp_count("text", F.lit(WORDS)), F.lit(0)).cast("long")
    sized = docs.select("doc_id", "source", size.alias("size")).checkpoint()
    return sample_copies(sized, source_targets(sized))


def take_mix(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The documents of the mix, each as often as it is taken; documents that share an id count as one."""
    docs = docs.dropDuplicates(["doc_id"])
    copies = mix_sources(docs).where("copies > 0").select("doc_id", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy"))
    return docs.join(copies, "doc_id").select("doc_id", "text", "lang", "source", "n_chars")


def document_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of every document the mix takes, repeats counted."""
    mix = mix_sources(documents(spark, source_dir))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
