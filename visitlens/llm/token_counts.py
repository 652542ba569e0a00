"""Token counts of whole texts under a byte-level BPE vocabulary, without encoding them.

Texts are split into pieces and each piece starts as one symbol per byte. The
pair of neighbours with the lowest rank is merged over and over: a heap finds
it, and a linked list holds what is left of the piece. Every merge takes one
symbol away, so the count is that of the bytes less that of the merges, and no
identifiers are ever made. Pieces repeat, so workers remember their counts.

Strings of added tokens inside a text count as one token each, as the library
for these vocabularies has it by default. Null and empty texts have none.
"""

import json
import re
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from visitlens.llm.byte_bpe import chunks, piece_starts

#: Code points split into pieces together; a longer text is split alone.
CHUNK_CHARS = 1_000_000
#: Pieces whose counts a worker remembers before it starts afresh, and the longest of them.
CACHE_PIECES = 1_000_000
CACHE_PIECE_CHARS = 64


def byte_letters() -> list[str]:
    """The letter by which such vocabularies write each byte.

    Printable bytes stand for themselves, the others for the letters from U+0100 on.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class PieceCounts(dict):
    """The number of tokens of every piece met so far."""

    def __init__(self, vocabulary: bytes):
        tokenizer = json.loads(vocabulary)
        model, added = tokenizer["model"], tokenizer["added_tokens"]
        if model["type"] != "BPE" or tokenizer["normalizer"] or (tokenizer["pre_tokenizer"] or {}).get("type") != "ByteLevel":
            raise ValueError("not a byte-level BPE vocabulary without a normalizer")
        if any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in added):
            raise ValueError("added tokens that take in their surroundings are not supported")
        numbers = {letter: b for b, letter in enumerate(byte_letters())}
        #: The rank of each pair of symbols that merges, and by rank the symbol it becomes.
        self.ranks: dict[tuple[int, int], int] = {}
        self.becomes: list[int] = []
        for rank, pair in enumerate(model["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.becomes.append(numbers.setdefault(left + right, len(numbers)))
            self.ranks.setdefault((numbers[left], numbers[right]), rank)
        longest_first = sorted((t["content"] for t in added), key=len, reverse=True)
        self.added = re.compile("|".join(map(re.escape, longest_first))) if added else None

    def __missing__(self, piece: str) -> int:
        if len(self) >= CACHE_PIECES:
            self.clear()
        count = self.merged(piece.encode())
        if len(piece) <= CACHE_PIECE_CHARS:
            self[piece] = count
        return count

    def merged(self, piece: bytes) -> int:
        """How many symbols are left when no more pair of neighbours can merge; the leftmost of equal pairs goes first."""
        symbols, count = list(piece), len(piece)
        rank_of, becomes = self.ranks.get, self.becomes
        # A heap entry is a pair's rank and, in the lower bits, the position of its left symbol.
        ranks = map(rank_of, zip(symbols, symbols[1:]))
        heap = [rank << 40 | i for i, rank in enumerate(ranks) if rank is not None]
        if not heap:
            return count
        heapify(heap)
        end = count
        before, after = list(range(-1, end - 1)), list(range(1, end + 1))
        symbols.append(-1)  # stands for the end; merged symbols become -1 too
        while heap:
            entry = heappop(heap)
            i, rank = entry & 0xFFFFFFFFFF, entry >> 40
            j = after[i]
            if rank_of((symbols[i], symbols[j])) != rank:
                continue  # one of the two has merged since
            symbols[i] = merged = becomes[rank]
            symbols[j] = -1
            count -= 1
            after[i] = k = after[j]
            if k < end:
                before[k] = i
                if (rank := rank_of((merged, symbols[k]))) is not None:
                    heappush(heap, rank << 40 | i)
            h = before[i]
            if h >= 0 and (rank := rank_of((symbols[h], merged))) is not None:
                heappush(heap, rank << 40 | h)
        return count

    def count(self, texts: list[str]) -> np.ndarray:
        """Tokens of each text; the texts are split into pieces together."""
        parts, owners = texts, np.arange(len(texts))
        counts = np.zeros(len(texts), np.int64)
        if self.added and self.added.search("\0".join(texts)):
            split = [self.added.split(t) for t in texts]
            parts, sizes = [p for s in split for p in s], [len(s) for s in split]
            owners = np.repeat(owners, sizes)
            counts += np.array(sizes) - 1
        text = "".join(parts)
        if not text:
            return counts
        sizes = np.fromiter(map(len, parts), np.int64, len(parts))
        begins = np.cumsum(sizes) - sizes
        codes = np.frombuffer(text.encode("utf-32-le"), dtype="<u4")
        cuts = piece_starts(codes, begins[sizes > 0])
        at = cuts.tolist()
        found = [self[text[a:b]] for a, b in zip(at, [*at[1:], len(text)])]
        upto = np.concatenate([[0], np.cumsum(found)])
        inside = upto[np.searchsorted(cuts, begins + sizes)] - upto[np.searchsorted(cuts, begins)]
        np.add.at(counts, owners, inside)
        return counts


@lru_cache(maxsize=2)
def _counts(vocabulary: bytes) -> PieceCounts:
    return PieceCounts(vocabulary)


def token_count(text: Column, vocabulary: bytes) -> Column:
    """The number of tokens of a text column by a vocabulary file (JSON) of byte-level BPE."""

    @F.arrow_udf("bigint")
    def counted(texts: pa.Array) -> pa.Array:
        counts = _counts(vocabulary)
        runs = [counts.count(run) for run in chunks([t or "" for t in texts.to_pylist()], CHUNK_CHARS)]
        return pa.array(np.concatenate(runs) if runs else [], pa.int64())

    return counted.asNondeterministic()(text)
