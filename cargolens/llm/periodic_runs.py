"""Finding stretches of a text that say the same words over and over, by a dictionary of basic factors.

Every factor of 1, 2, 4, 8... words gets a number, equal ones the same:
a longer factor is named by its two halves. Where a factor occurs again
within twice its length, the distance may be a period; neighbouring places
with the same distance propose it once. The names then say in a few steps
how far the words agree with those one period on, to both sides.

No run is missed. Take the longest factor shorter than a run's period p, or
the SHORTEST / REPEATS words if p is below that. It has at least p / 2 words, and
not all factors of that length can occur twice in one turn of the period
without a shorter period, so one of them returns after exactly p words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cargolens.llm.words import split_words, text_slices

#: A run has at least so many words and so many turns of its period.
SHORTEST = 24
REPEATS = 3


def _longer_factors(names: np.ndarray, size: int, stops: np.ndarray) -> np.ndarray:
    """Names of the factors of twice ``size`` words; -1 where one occurs nowhere else or would leave its text."""
    longer = np.full(len(names), -1, np.int32)
    places = np.flatnonzero(names[: len(names) - size] >= 0)
    places = places[(names[places + size] >= 0) & (places + 2 * size <= stops[places])]
    found = pd.factorize(names[places].astype(np.int64) << 32 | names[places + size])[0]
    again = np.bincount(found)[found] > 1 if len(found) else np.zeros(0, bool)
    longer[places[again]] = found[again]
    return longer


def _proposals(names: np.ndarray, size: int, shortest: int, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and distances of factors that occur again ``shortest`` to twice ``size`` words on, once for each row of neighbours."""
    places = np.flatnonzero(names >= 0)
    places = places[np.argsort(names[places], kind="stable")]
    gap = np.diff(places)
    near = (names[places[1:]] == names[places[:-1]]) & (gap >= shortest) & (gap <= 2 * size) & (places[1:] < stops[places[:-1]])
    start, gap = places[:-1][near], gap[near]
    order = np.lexsort((start, gap))
    start, gap = start[order], gap[order]
    first = np.ones(len(start), bool)
    first[1:] = (np.diff(start) != 1) | (np.diff(gap) != 0)
    return start[first], gap[first]


def find_runs(words: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and period of every run in texts of numbered words, by start and period.

    Text i has the words from ``offsets[i]`` to ``offsets[i + 1]``. A run
    keeps its smallest period as far as it can to both sides.
    """
    sizes = np.diff(offsets)
    begins, stops = np.repeat(offsets[:-1], sizes), np.repeat(offsets[1:], sizes)
    names, size, levels, starts, periods = words.astype(np.int32), 1, [], [], []
    while (names >= 0).any():
        # Every second level is kept; three steps make up for the one between.
        if size.bit_length() % 2:
            levels.append((size, names))
        if size * 2 > SHORTEST // REPEATS:
            start, period = _proposals(names, size, size + 1 if starts else 1, stops)
            starts.append(start)
            periods.append(period)
        names, size = _longer_factors(names, size, stops), 2 * size
    if not starts:
        return (np.zeros(0, np.int64),) * 3
    start, period = np.concatenate(starts), np.concatenate(periods)
    left, right = start.copy(), start.copy()
    for size, names in reversed(levels):
        for _ in range(3):
            for side, step, at in ((right, size, right), (left, -size, left - size)):
                inside = (at >= begins[start]) & (at + period + size <= stops[start])
                one, other = names[np.where(inside, at, 0)], names[np.where(inside, at + period, 0)]
                side += step * (inside & (one >= 0) & (one == other))
    length = right - left + period
    whole = length >= np.maximum(SHORTEST, REPEATS * period)
    found = np.unique(np.stack((left, period, length))[:, whole], axis=1)
    return found[0], found[2], found[1]


def collapse_runs(docs: DataFrame) -> DataFrame:
    """For every row of ``docs`` (doc_id, text) its runs and its text with one turn of each.

    Columns: doc_id, runs (an array of start, length and period in words,
    by start and period), text. A word goes if any run has it after its
    first turn; the others are joined by single spaces. A null or empty
    text has no runs and becomes an empty one. Repeated rows are handled
    each.
    """
    run_type = pa.struct({"start": pa.int64(), "length": pa.int64(), "period": pa.int64()})

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            words, offsets = split_words(part.column("text"))
            start, length, period = find_runs(words.dictionary_encode().indices.to_numpy(), offsets)
            turns = np.zeros(len(words) + 1, np.int64)
            np.add.at(turns, start + period, 1)
            np.add.at(turns, start + length, -1)
            kept = np.cumsum(turns)[:-1] == 0
            before = np.concatenate(([0], np.cumsum(kept)))[offsets]
            texts = pc.binary_join(pa.ListArray.from_arrays(pa.array(before, pa.int32()), words.filter(pa.array(kept))), " ")
            text = np.searchsorted(offsets, start, side="right") - 1
            runs = pa.StructArray.from_arrays([pa.array(x) for x in (start - offsets[text], length, period)], fields=list(run_type))
            bounds = pa.array(np.searchsorted(text, np.arange(part.num_rows + 1)), pa.int32())
            yield pa.RecordBatch.from_pydict({"doc_id": part.column("doc_id"), "runs": pa.ListArray.from_arrays(bounds, runs), "text": texts})

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, runs array<struct<start: long, length: long, period: long>>, text string")


def summarize_runs(collapsed: DataFrame) -> DataFrame:
    """One row for each row of ``collapse_runs``: the number of runs, the one of the most turns, and digests of all runs and of the text.

    Among runs of equally many turns the first counts, then the one of the
    shortest period. Without runs its columns are null.
    """
    best = F.expr("""array_sort(runs, (x, y) -> CASE
        WHEN x.length * y.period <> y.length * x.period THEN IF(x.length * y.period > y.length * x.period, -1, 1)
        WHEN x.start <> y.start THEN IF(x.start < y.start, -1, 1)
        ELSE CAST(sign(x.period - y.period) AS INT) END)""")
    lines = F.expr("array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\\n')), '')")
    return collapsed.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), F.get(best, F.lit(0)).alias("best"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"),
    ).select(
        "doc_id", "n_runs", "best.*", F.floor(1000 * F.col("best.length") / F.col("best.period")).alias("exponent_milli"), "runs_sha256", "collapsed_sha256",
    )
