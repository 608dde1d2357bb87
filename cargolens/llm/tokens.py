"""Token ids of whole texts, encoding each distinct word once."""

from __future__ import annotations

import os
from array import array
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from cargolens.llm.words import split_words

END_ID = 1
#: Words whose ids a worker process remembers before it starts anew.
REMEMBERED_WORDS = 1_000_000


def default_tokenizer() -> str:
    """The word-level byte-pair vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def split_endings(words: pa.StringArray) -> pa.StringArray:
    """Two pieces for each word: the signs at its end are the second, which is empty if the word has none or is nothing else.

    The tokenizer encodes such signs apart from a letter or digit before
    them, so most words are encoded once whatever follows them.
    """
    cores = pc.ascii_rtrim(words, characters=".,;:!?%*#$&")
    apart = pc.match_substring_regex(cores, r"[\p{L}\p{N}]$")
    sizes = pc.if_else(apart, pc.binary_length(cores), pc.binary_length(words)).to_numpy()
    _, offsets, text = words.buffers()
    ends = np.frombuffer(offsets, np.int32)[words.offset : words.offset + len(words) + 1]
    bounds = np.insert(ends, np.arange(1, len(ends)), ends[:-1] + sizes)
    return pa.StringArray.from_buffers(len(bounds) - 1, pa.py_buffer(bounds), text)


class WordTokenizer:
    """Encodes texts with a tokenizer that drops white space, never joins words across it and keeps runs of letters whole."""

    def __init__(self, path: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.known: dict[str, bytes] = {"": b""}  # 32-bit ids

    def learn(self, pieces: list[str]) -> None:
        """Encode ``pieces``; those of the letters a-z alone need none of the tokenizer's preparation."""
        others = []
        for piece in pieces:
            if piece.isascii() and piece.isalpha():
                self.known[piece] = array("I", [token.id for token in self.model.tokenize(piece)]).tobytes()
            else:
                others.append(piece)
        for piece, found in zip(others, self.tokenizer.encode_batch_fast(others, add_special_tokens=False)):
            self.known[piece] = array("I", found.ids).tobytes()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in one array, each text's closed by END_ID, and where each text begins."""
        words, offsets = split_words(texts, lower=True)
        coded = words.dictionary_encode()
        pieces = split_endings(coded.dictionary).dictionary_encode()
        distinct = pieces.dictionary.to_pylist()
        if len(self.known) > REMEMBERED_WORDS:
            self.known = {"": b""}
        self.learn([p for p in distinct if p not in self.known])
        ids = [self.known[p] for p in distinct]
        bounds = np.cumsum([0, *map(len, ids)], dtype=np.int32) // 4
        by_piece = pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.frombuffer(b"".join(ids), np.uint32)))
        halves = by_piece.take(pieces.indices)
        # Two pieces make a word; one more entry closes a text.
        flat = np.append(halves.flatten().to_numpy(), np.uint32(END_ID))
        by_word = pa.ListArray.from_arrays(pa.array(np.append(halves.offsets.to_numpy()[::2], np.int32(len(flat)))), pa.array(flat))
        which = np.insert(coded.indices.to_numpy(), offsets[1:], len(coded.dictionary))
        taken = by_word.take(pa.array(which))
        ends = np.concatenate(([0], offsets[1:] + np.arange(1, len(offsets))))
        return taken.flatten().to_numpy(), taken.offsets.to_numpy()[ends].astype(np.int64)


@cache
def word_tokenizer(path: str) -> WordTokenizer:
    """The worker process's own encoder, so that it encodes a word once, whichever of its tasks meet it."""
    return WordTokenizer(path)
