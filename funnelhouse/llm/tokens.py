"""Encode texts quickly with a byte-level BPE tokenizer file.

BPE never merges across the start of white space, so a text's ids are those of its
chunks, one after the other. Each distinct chunk is encoded once per worker.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from functools import lru_cache
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

#: White space as the tokenizers' patterns see it (the Unicode property White_Space).
SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
CHUNK = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
#: The cache starts anew at this many chunks, about 100 MB; longer chunks aren't kept.
CACHED_CHUNKS, CACHED_LENGTH = 500_000, 40
MARKS = ",.;:!?)#$%&*"


def byte_alphabet() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


BYTE_CHARS = {byte: char for char, byte in byte_alphabet().items()}


class _Known(dict):
    """Ids of the chunks seen so far, as bytes; a new chunk is encoded when it is looked up."""

    def __init__(self, encode):
        super().__init__()
        self.encode = encode

    def __missing__(self, chunk: str | bytes) -> bytes:
        ids = self.encode(chunk if isinstance(chunk, str) else chunk.decode())
        if len(chunk) <= CACHED_LENGTH:
            self[chunk] = ids
        return ids


class ChunkEncoder:
    """Gives the ids that the tokenizers library gives, without special tokens added."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.lowers = "Lowercase" in json.dumps(json.loads(self.tokenizer.to_str())["normalizer"])
        self.known = _Known(self._chunk)

    def whole(self, text: str) -> bytes:
        """Ids of a text encoded in one go, as little-endian unsigned 32-bit integers."""
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _model_ids(self, unit: str) -> bytes:
        """Ids of one unit of the split pattern, straight from the BPE model."""
        if not unit.isascii() or unit[0] == " ":  # ASCII letters stand for themselves
            unit = "".join(map(BYTE_CHARS.__getitem__, unit.encode()))
        return array("I", [token.id for token in self.tokenizer.model.tokenize(unit)]).tobytes()

    def _unit(self, word: str) -> bool:
        """Whether the split pattern keeps a word whole and the normalizer leaves it as it is."""
        return word.isalpha() and (word.isascii() or not self.lowers or (word == word.lower() and is_normalized("NFC", word)))

    def _chunk(self, chunk: str) -> bytes:
        """Ids of a chunk. A word of letters is one unit of the split pattern and goes
        straight to the BPE model; a run of marks at its end is a unit of its own."""
        stem = chunk.rstrip(MARKS)
        if self._unit(stem[1:] if stem[:1] == " " else stem):
            if len(stem) == len(chunk):
                return self._model_ids(chunk)
            parts = (stem, chunk[len(stem):])
            return b"".join(self.known[p.encode() if self.lowers else p] for p in parts)
        return self.whole(chunk)

    def __call__(self, text: str) -> bytes:
        if any(s in text for s in self.special):
            return self.whole(text)
        if len(self.known) > CACHED_CHUNKS:
            self.known.clear()
        # a tokenizer that lower-cases also drops white space
        chunks = text.encode().lower().split() if self.lowers else CHUNK.findall(text)
        return b"".join(map(self.known.__getitem__, chunks))

    def column(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of a column of texts (null: empty), one after the other, and where each text's ids start; the end comes last.

        A tokenizer that lower-cases gets each distinct word of the column once; nothing is kept afterwards.
        """
        texts = pa.array(texts.fill_null("").to_pylist(), pa.large_string())  # lower-casing misreads slices
        if not self.lowers or any(pc.any(pc.match_substring(texts, s)).as_py() for s in self.special):
            parts = [self(text) for text in texts.to_pylist()]
            return np.frombuffer(b"".join(parts), "<u4"), np.cumsum([0, *map(len, parts)]) // 4
        words = pc.ascii_split_whitespace(pc.ascii_lower(texts))
        coded = words.values.dictionary_encode()
        ids = pa.array(self._words(coded.dictionary), pa.large_binary()).take(coded.indices)
        starts = np.frombuffer(ids.buffers()[1], np.int64)[np.asarray(words.offsets)] // 4
        return np.frombuffer(ids.buffers()[2] or b"", "<u4")[:starts[-1]], starts

    def _words(self, words: pa.Array) -> list[bytes]:
        """Ids of distinct lower-case words, as ``_chunk`` gives them one by one."""
        units, found = _Known(self._model_ids), []
        for word in words.to_pylist():
            stem = word.rstrip(MARKS)
            if not self._unit(stem):
                found.append(self.whole(word))
            elif len(stem) == len(word):
                found.append(units[word])
            else:
                found.append(units[stem] + units[word[len(stem):]])
        return found


@lru_cache(maxsize=2)
def chunk_encoder(path: str) -> ChunkEncoder:
    """One encoder per worker and tokenizer file."""
    return ChunkEncoder(path)
