"""Token ids of whole texts by a word-level BPE tokenizer, cut into pieces.

White space separates words that a word-level tokenizer encodes independently,
so ids are looked up per word and each worker remembers the words it has seen.
Null texts count as empty; an empty text still ends with its end mark.
"""

import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: Words, and word parts, that a worker remembers before it starts afresh.
CACHE_WORDS = 400_000

PIECES_TYPE = "array<struct<piece: int, start: bigint, length: bigint, ids: binary>>"

#: Separators that str.split() takes for white space and the tokenizer doesn't.
SEPARATORS = re.compile("[\x1c-\x1f]")
#: The tokenizer's own split of a word, for the Latin letters below.
PARTS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
#: Words up to this letter have no composed forms or special lower case.
LAST_PLAIN = "ɏ"


def _byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    rest = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(rest)}


class WordIds(dict):
    """Ids of words, remembered as little-endian 32-bit integers."""

    def __init__(self, definition: bytes):
        self.tokenizer = Tokenizer.from_str(definition.decode())
        self.model = self.tokenizer.model
        self.letters = _byte_letters()
        self.parts: dict[str, bytes] = {}

    def _part(self, part: str) -> bytes:
        ids = self.parts.get(part)
        if ids is None:
            if len(self.parts) >= CACHE_WORDS:
                self.parts.clear()
            letters = part.encode().decode("latin-1").translate(self.letters)
            ids = self.parts[part] = np.array([t.id for t in self.model.tokenize(letters)], dtype="<u4").tobytes()
        return ids

    def whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        if len(self) >= CACHE_WORDS:
            self.clear()
        plain = word.lower()
        if max(word) > LAST_PLAIN or "<|" in word:
            ids = self.whole(word)
        elif plain.isalpha():
            ids = self._part(plain)
        elif plain[-1] in ".,;:!?" and plain[:-1].isalpha():
            ids = self._part(plain[:-1]) + self._part(plain[-1])
        else:
            ids = b"".join(map(self._part, PARTS.findall(plain)))
        if len(word) <= 64:
            self[word] = ids
        return ids

    def of(self, text: str) -> bytes:
        if SEPARATORS.search(text):
            return self.whole(text)
        return b"".join(map(self.__getitem__, text.split()))


@lru_cache(maxsize=2)
def _words(definition: bytes) -> WordIds:
    return WordIds(definition)


def token_pieces(text: Column, definition: bytes, most: int, end_id: int) -> Column:
    """Token ids of each text and its end mark, in pieces of at most ``most`` tokens.

    Every piece but a text's last is full. ``start`` counts the text's ids
    before the piece; ``ids`` holds little-endian unsigned 32-bit integers.
    """
    end = np.array([end_id], dtype="<u4").tobytes()

    @F.arrow_udf(PIECES_TYPE)
    def pieces(texts: pa.Array) -> pa.Array:
        words = _words(definition)
        found = [words.of(t or "") + end for t in texts.to_pylist()]
        counts = [-(-len(ids) // (4 * most)) for ids in found]
        number = np.concatenate([np.arange(c) for c in counts]) if counts else np.zeros(0)
        cut = [ids[a : a + 4 * most] for ids in found for a in range(0, len(ids), 4 * most)]
        fields = {
            "piece": pa.array(number, pa.int32()),
            "start": pa.array(number * most, pa.int64()),
            "length": pa.array([len(c) // 4 for c in cut], pa.int64()),
            "ids": pa.array(cut, pa.binary()),
        }
        ends = pa.array(np.cumsum([0, *counts]), pa.int32())
        return pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays(list(fields.values()), list(fields)))

    return pieces.asNondeterministic()(text)
