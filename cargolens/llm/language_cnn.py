"""Language identification by a small convolutional network over bytes."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cargolens.llm.tables import documents
from cargolens.llm.words import text_slices

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 12
UNKNOWN = "und"
#: Labelled texts of each language that the network learns from, one window of each.
TEXTS_PER_LANGUAGE = 800
#: Documents below this mean probability are in none of the known languages.
MIN_SCORE = 0.4


@dataclass
class ByteNetwork:
    """Filters over 2, 3 and 4 bytes, the maximum of each over a window, and a softmax over the languages."""

    languages: list[str]
    filters: list[np.ndarray]  # for each width: (width, 256, FILTERS)
    dense: np.ndarray  # (filters and a constant, languages)

    def pooled(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Largest response of each filter in each window, and its place."""
        best, places = [], []
        for table in self.filters:
            width = len(table)
            response = table[0][windows[:, : WINDOW - width + 1]]
            for k in range(1, width):
                response += table[k][windows[:, k : WINDOW - width + 1 + k]]
            places.append(response.argmax(axis=1) if self.training else np.zeros((len(windows), FILTERS), np.int64))
            best.append(response.max(axis=1))
        return np.concatenate(best, axis=1), np.concatenate(places, axis=1)

    training = False

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """One row of language probabilities for each window of bytes."""
        return self._softmax(np.maximum(self.pooled(windows)[0], 0))

    def _softmax(self, features: np.ndarray) -> np.ndarray:
        scores = features @ self.dense[:-1] + self.dense[-1]
        scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        return scores / scores.sum(axis=1, keepdims=True)


def train(windows: np.ndarray, labels: np.ndarray, languages: list[str], epochs: int = 6, rate: float = 0.01, seed: int = 7) -> ByteNetwork:
    """Fit the network to labelled windows; every language counts alike, however many windows it has."""
    rng = np.random.default_rng(seed)
    filters = [rng.normal(0, 0.1, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS]
    net = ByteNetwork(languages, filters, rng.normal(0, 0.1, (len(WIDTHS) * FILTERS + 1, len(languages))).astype(np.float32))
    net.training = True
    weight = (len(labels) / np.maximum(np.bincount(labels, minlength=len(languages)), 1) / len(languages)).astype(np.float32)
    values = [*net.filters, net.dense]
    means, squares, step = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values], 0
    for _ in range(epochs):
        order = rng.permutation(len(labels))
        for start in range(0, len(order), 64):
            rows = order[start : start + 64]
            best, places = net.pooled(windows[rows])
            features = np.maximum(best, 0)
            error = net._softmax(features)
            error[np.arange(len(rows)), labels[rows]] -= 1
            error *= weight[labels[rows], None] / len(rows)
            back = (error @ net.dense[:-1].T) * (best > 0)
            slopes = []
            for k, table in enumerate(net.filters):
                slope, own = np.zeros_like(table), slice(k * FILTERS, (k + 1) * FILTERS)
                for j in range(len(table)):
                    np.add.at(slope[j], (windows[rows][np.arange(len(rows))[:, None], places[:, own] + j], np.arange(FILTERS)), back[:, own])
                slopes.append(slope)
            slopes.append(np.vstack((features.T @ error, error.sum(axis=0))))
            step += 1
            for value, slope, mean, square in zip(values, slopes, means, squares):
                mean += 0.1 * (slope - mean)
                square += 0.001 * (slope * slope - square)
                value -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    net.training = False
    return net


def byte_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Every text's bytes (A-Z lower-cased) in windows of fixed length, the last one filled up with zeros, and the windows' texts."""
    lowered = [t.encode() for t in pc.ascii_lower(pc.fill_null(texts, "")).to_pylist()]
    counts = np.array([-(-len(t) // WINDOW) for t in lowered], np.int64)
    filled = b"".join(t.ljust(int(n) * WINDOW, b"\0") for t, n in zip(lowered, counts))
    return np.frombuffer(filled, np.uint8).reshape(-1, WINDOW), np.repeat(np.arange(len(lowered)), counts)


def learn_languages(labelled: DataFrame, per_language: int = TEXTS_PER_LANGUAGE) -> ByteNetwork | None:
    """A network trained on a bounded sample of ``labelled`` (doc_id, text, lang); None if no text has a language.

    For each language it takes the ``per_language`` texts whose ids hash
    lowest, and one window from a place that the hash chooses.
    """
    place = F.xxhash64("doc_id", F.lit("window"))
    start = F.pmod(place, F.greatest(F.length("text") - WINDOW, F.lit(1))).cast("int") + 1
    rows = labelled.where("lang is not null and text rlike '\\\\p{L}'").select("lang", place.alias("place"), F.col("text").substr(start, F.lit(WINDOW)).alias("text"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("place", "text"))
    sample = rows.withColumn("rank", rank).where(F.col("rank") <= per_language).select("lang", "text").toPandas().sort_values(["lang", "text"])
    if not len(sample):
        return None
    languages = sorted(set(sample["lang"]))
    windows, texts = byte_windows(pa.array(sample["text"], pa.string()))
    first = np.flatnonzero(np.diff(texts, prepend=-1))
    return train(windows[first], np.searchsorted(languages, sample["lang"].to_numpy()), languages)


def identify_languages(docs: DataFrame, network: ByteNetwork | None) -> DataFrame:
    """The rows of ``docs`` (doc_id, text, lang, source, n_chars) with lang_pred and score.

    The language is the one of the highest mean probability over all
    windows of the text, which is the score. A text that is null or has no
    letter is ``und`` with score 0; so are all texts without a network.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            texts = part.column("text")
            letters = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
            names, score = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
            if network:
                windows, owner = byte_windows(texts)
                total = np.zeros((len(texts), len(network.languages)))
                for at in range(0, len(windows), 1024):
                    np.add.at(total, owner[at : at + 1024], network.probabilities(windows[at : at + 1024]))
                mean = total / np.maximum(np.bincount(owner, minlength=len(texts)), 1)[:, None]
                names[letters] = np.array(network.languages, object)[mean.argmax(axis=1)][letters]
                score[letters] = np.clip(mean.max(axis=1)[letters], 0, 1)
            own = {c: part.column(c) for c in part.schema.names}
            yield pa.RecordBatch.from_pydict(own | {"lang_pred": pa.array(names, pa.string()), "score": score})

    docs = docs.select("doc_id", "text", "lang", "source", "n_chars")
    return docs.mapInArrow(run, f"doc_id long, text string, lang string, source string, n_chars {dict(docs.dtypes)['n_chars']}, lang_pred string, score double")


def held_out(folds: int = 3, fold: int = 1):
    """Documents that are kept from training, by the checksum of their id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold


def keep_known_languages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The documents in a language that the labels know, under the language found; all documents as they are if none has a label."""
    network = learn_languages(docs)
    if network is None:
        return docs.select("doc_id", "text", "lang", "source", "n_chars")
    found = identify_languages(docs, network).where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= MIN_SCORE))
    return found.select("doc_id", "text", F.col("lang_pred").alias("lang"), "source", "n_chars")


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted language of every document; a third of them are held out from training."""
    docs = documents(spark, source_dir)
    found = identify_languages(docs, learn_languages(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
