"""Token alignment against a version that handles each whole text by itself."""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import accumulate

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, decoders

from cargolens.llm.token_alignment import align_tokens

FIRST, SECOND = "byte_bpe_50k.json", "piece_bpe_32k.model"


@pytest.fixture(scope="module")
def files() -> tuple[str, str]:
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, FIRST), os.path.join(folder, SECOND)


def whole_text_groups(files: tuple[str, str], texts: list[str | None]) -> list[list[tuple[list[int], list[int]]]]:
    first, second = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1])
    first.encode_special_tokens = True
    found = []
    for text in texts:
        groups: list[tuple[list[int], list[int]]] = []
        found.append(groups)
        if not text:
            continue
        whole = " " + text
        a, b = first.encode(whole, add_special_tokens=False), second.encode(text)
        assert decoders.ByteLevel().decode(a.tokens) == whole
        pieces = [second.id_to_piece(i) for i in b]
        pieces = [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, pieces)]
        if b"".join(pieces) != whole.encode():
            continue
        # A letter of a byte-level token stands for one byte.
        ends_a, ends_b = list(accumulate(map(len, a.tokens))), list(accumulate(map(len, pieces)))
        i = j = 0
        for end in sorted(set(ends_a) & set(ends_b)):
            x, y = ends_a.index(end) + 1, ends_b.index(end) + 1
            groups.append((a.ids[i:x], b[j:y]))
            i, j = x, y
    return found


def test_alignment_matches_whole_texts(spark, odd_docs, files):
    short = odd_docs.where("text IS NULL OR length(text) < 20000")
    rows = short.select("doc_id", "text").collect()
    aligned = whole_text_groups(files, [r.text for r in rows])
    links = [[(x, y) for a, b in groups for x in a for y in b] for groups in aligned]
    held = Counter(pair for some in links for pair in set(some))
    most: dict[int, int] = defaultdict(int)
    for (a, _), n in held.items():
        most[a] = max(most[a], n)
    expected = []
    for row, groups, some in zip(rows, aligned, links):
        text = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        expected.append((
            row.doc_id, sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), len(some),
            sum(held[p] == most[p[0]] for p in some), sum(held[p] for p in some), sha256(text.encode()).hexdigest() if groups else "",
        ))
    got = [tuple(r) for r in align_tokens(short.repartition(5), *files).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)
    assert sum(not groups for groups in aligned) >= 3  # null, empty and changed texts


def test_long_texts_and_empty_tables(spark, odd_docs, files):
    long = odd_docs.where("length(text) >= 20000")
    assert align_tokens(long, *files).first().n_groups > 20_000
    assert align_tokens(odd_docs.limit(0), *files).collect() == []
    assert [r.n_a for r in align_tokens(odd_docs.where("text IS NULL"), *files).collect()] == [0]
