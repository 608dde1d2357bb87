"""Line-first cleaning: drop the lines that are no prose, and stock sentences in the others, then the documents that lose too much by it."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargolens.llm.tables import documents
from cargolens.llm.words import per_text, split_words, text_slices

WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
#: A document goes if its failed lines hold more than this share of its words.
MAX_LOST_SHARE = 0.5

#: A stock phrase makes so many words of its sentence boilerplate; a longer sentence needs more phrases, or merely mentions them.
PHRASE_WORDS = 40

#: Sentences that sites and publishers put on every page.
BOILERPLATE = re.compile(
    r"all rights reserved|licensed under|terms (?:of (?:use|service)|and conditions)|privacy policy|cookie (?:policy|settings)|"
    r"©|copyright (?:\(c\)|\d{4})|(?:uses?|accept) cookies|enable javascript|subscribe to our newsletter|share (?:this|on) (?:page|article|facebook|twitter)",
    re.IGNORECASE,
)
_SYMBOL = re.compile(r"[#*$%&|<>]")
_BREAKS = re.compile(r"[|»›•·]| / | > ")
_SENTENCE_END = re.compile(r"[.!?…:;。！？؟।\"'”’»)\]]\s*$")
_SENTENCE = re.compile(r"""\s*.+?(?:[.!?؟।]["'”’»)\]]*(?=\s|$)|[。！？]|$)""", re.DOTALL)
_WORD = re.compile(r"[^\x20\x09-\x0D]+")

COLUMNS = "doc_id long, text string, lang string, source string, n_chars {n_chars}, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_lost_words long, base_failed boolean, kept boolean"


def line_fault(line: str, n_words: int) -> str | None:
    """The first rule that a line with ``n_words`` words breaks: punctuation, navigation or boilerplate; None if it is fine."""
    if 3 * len(_SYMBOL.findall(line)) > n_words and n_words > 2 or 3 * line.count("!!") > n_words:
        return "punctuation"
    if n_words > 3 and line.isupper():
        return "punctuation"
    if len(_BREAKS.findall(line)) >= 3 and 4 * len(_BREAKS.findall(line)) > n_words:
        return "navigation"
    if n_words <= 3 and not _SENTENCE_END.search(line) and line.istitle():
        return "navigation"
    return "boilerplate" if BOILERPLATE.search(line) else None


def without_boilerplate(line: str) -> str:
    """The line without its boilerplate sentences; empty if it has no others."""
    kept = []
    for sentence in _SENTENCE.findall(line):
        phrases = len(BOILERPLATE.findall(sentence))
        if not phrases or phrases * PHRASE_WORDS < len(_WORD.findall(sentence)):
            kept.append(sentence)
    return "".join(kept).strip()


def clean_text(text: str) -> tuple[str, int, int]:
    """The text without its failed lines and sentences, the words lost with them, and the lines that repeat an earlier one."""
    kept, lost, seen, repeats = [], 0, set(), 0
    for line in text.split("\n"):
        n = len(_WORD.findall(line))
        if n:
            repeats += line in seen
            seen.add(line)
            if fault := line_fault(line, n):
                line = without_boilerplate(line) if fault == "boilerplate" else ""
                lost += n - len(_WORD.findall(line))
                if not line:
                    continue
        kept.append(line)
    return "\n".join(kept), lost, repeats


def repeated_words(words: pa.Array, offsets: np.ndarray, window: int = WINDOW) -> np.ndarray:
    """For each text, its words inside a ``window``-word passage that the text holds twice or more, the first included."""
    n = len(words)
    texts = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    if n < window:
        return np.zeros(len(offsets) - 1, np.int64)
    codes, span = words.dictionary_encode().indices.to_numpy().astype(np.int64), 1
    while span < window:  # ids of passages of twice the length, from pairs of ids
        pairs = codes[:-span] * (codes.max() + 1) + codes[span:]
        codes, span = np.unique(pairs, return_inverse=True)[1], 2 * span
    inside = np.flatnonzero(texts[: n - window + 1] == texts[window - 1 :])
    if not len(inside):
        return np.zeros(len(offsets) - 1, np.int64)
    _, which, found = np.unique(texts[inside] * (codes.max() + 1) + codes[inside], return_inverse=True, return_counts=True)
    starts = inside[found[which] > 1]
    edges = np.zeros(n + 1, np.int64)
    edges[starts] += 1
    edges[starts + window] -= 1
    return per_text((np.cumsum(edges[:-1]) > 0).astype(np.int64), offsets)


def _measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in text_slices(batches):
        words, offsets = split_words(part.column("text"))
        n_words = np.diff(offsets)
        repeats = repeated_words(words, offsets)
        cleaned, lost, dup_lines = zip(*(clean_text(t or "") for t in part.column("text").to_pylist()))
        failed = (n_words < MIN_WORDS) | (100 * repeats > MAX_REPEAT_PERCENT * n_words)
        symbols = pc.fill_null(pc.count_substring_regex(part.column("text"), _SYMBOL.pattern), 0)
        lost = np.array(lost, np.int64)
        text = pc.if_else(part.column("text").is_valid(), pa.array(cleaned, pa.string()), None)
        added = {
            "n_words": n_words, "word_chars": per_text(pc.utf8_length(words).to_numpy(), offsets), "n_symbols": symbols.cast(pa.int64()),
            "n_dup_lines": np.array(dup_lines, np.int64), "n_repeat_words": repeats, "n_lost_words": lost,
            "base_failed": failed, "kept": ~failed & (lost <= MAX_LOST_SHARE * n_words),
        }
        own = {c: text if c == "text" else part.column(c) for c in part.schema.names}
        yield pa.RecordBatch.from_pydict(own | added)


def clean_lines(docs: DataFrame) -> DataFrame:
    """Documents without their failed lines, with what was measured in the whole text and the verdict ``kept``.

    Counts refer to the text as it came. A null text stays null, has no
    words and fails, as an empty one does. Repeated rows are judged alike;
    columns other than those of a document are left out.
    """
    docs = docs.select("doc_id", "text", "lang", "source", "n_chars")
    return docs.mapInArrow(_measure, COLUMNS.format(n_chars=dict(docs.dtypes)["n_chars"]))


def keep_prose(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The documents that pass, without their failed lines."""
    kept = clean_lines(docs).where("kept")
    n_chars = F.length("text").cast(docs.schema["n_chars"].dataType).alias("n_chars")
    return kept.select("doc_id", "text", "lang", "source", n_chars)


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measures and verdict of every document."""
    return clean_lines(documents(spark, source_dir)).drop("text", "lang", "source", "n_chars")
