"""Periodic runs against a search over all periods and places."""

from __future__ import annotations

import random
import re

import numpy as np

from cargolens.llm.periodic_runs import collapse_runs, find_runs, summarize_runs


def all_runs(words: list) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run, by trying each period."""
    found = []
    for p in range(1, len(words) // 3 + 1):
        i = 0
        while i + p < len(words):
            j = i
            while j + p < len(words) and words[j] == words[j + p]:
                j += 1
            length = j - i + p
            run = words[i : i + length]
            if length >= max(24, 3 * p) and not any(run[q:] == run[:-q] for q in range(1, p)):
                found.append((i, length, p))
            i = max(j, i + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_finds_the_runs_of_random_texts():
    rng, total = random.Random(3), 0
    for _ in range(400):
        texts = []
        for _ in range(rng.randint(1, 4)):
            text = [rng.randrange(rng.choice([1, 2, 3, 10])) for _ in range(rng.choice([0, 1, 23, 24, 60, 130]))]
            for _ in range(rng.randint(0, 3) if len(text) > 20 else 0):
                start = rng.randrange(len(text) - 10)
                period = rng.randint(1, (len(text) - start) // 3)
                for k in range(start + period, rng.randint(start, len(text))):
                    text[k] = text[k - period]
            texts.append(text)
        offsets = np.cumsum([0, *map(len, texts)])
        found = find_runs(np.array(sum(texts, []), np.int64), offsets)
        expected = [(int(at) + s, n, p) for at, text in zip(offsets, texts) for s, n, p in all_runs(text)]
        assert list(zip(*(x.tolist() for x in found))) == expected
        total += len(expected)
    assert total > 100


def test_one_turn_of_each_run_stays(odd_docs):
    rows = {(r.doc_id, r.text) for r in odd_docs.where("text IS NULL OR length(text) < 20000").collect()}
    texts = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in rows}
    got = {r.doc_id: r for r in collapse_runs(odd_docs).collect()}
    for i, words in texts.items():
        runs = all_runs(words)
        gone = {k for s, n, p in runs for k in range(s + p, s + n)}
        assert [tuple(r) for r in got[i].runs] == runs
        assert got[i].text == " ".join(w for k, w in enumerate(words) if k not in gone)
    assert collapse_runs(odd_docs).count() == odd_docs.count()


def test_the_run_of_most_turns_is_named(spark):
    texts = [(1, "a b " * 20 + "- " + "c " * 30 + "- " + "d " * 30), (2, "x y z"), (3, None)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    rows = {r.doc_id: r for r in summarize_runs(collapse_runs(docs)).collect()}
    assert tuple(rows[1])[:6] == (1, 3, 41, 30, 1, 30_000)
    assert tuple(rows[2])[:6] == (2, 0, None, None, None, None)
    assert rows[3].runs_sha256 == rows[2].runs_sha256 != rows[1].runs_sha256
    assert summarize_runs(collapse_runs(docs.limit(0))).collect() == []
