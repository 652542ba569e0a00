"""Byte-level BPE encoding and decoding of a text column.

Encoding finds the piece boundaries of many texts at once, without a regular
expression: every code point is reduced to a class, each class acts on the
splitter's state as a transition function, and an associative scan over those
functions gives the state before every code point. The pieces then go through
pair merging, whose results are cached per worker. Each token keeps the byte
offset at which it starts, and decoding writes every token's bytes there.

The pieces are those of the pattern

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

Null and empty texts give no tokens and decode to no bytes.
"""

import base64
import sys
import unicodedata
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Code points processed together; a longer text is processed alone.
CHUNK_CHARS = 1_000_000
#: Pieces whose tokens a worker remembers before it starts afresh.
CACHE_PIECES = 400_000

ENCODED_TYPE = "struct<ids: array<int>, starts: array<int>>"

# Classes of code points and, for some, what follows them.
LETTER, NUMBER, OTHER, SPACE_RUN, BLANK_BEFORE_TEXT, SPACE_BEFORE_TEXT, SHORT_CONTRACTION, LONG_CONTRACTION = range(8)
# States: what the piece that holds the last code point is.
IN_LETTERS, IN_NUMBERS, IN_OTHERS, AFTER_BLANK, IN_SPACES, ONE_TO_GO, TWO_TO_GO, FRESH = range(8)

#: Code points that the pattern's \\s matches.
WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]


def _step(state: int, symbol: int) -> tuple[int, bool]:
    """The state after a symbol, and whether the symbol starts a piece."""
    if symbol in (LETTER, NUMBER, OTHER):
        if state == TWO_TO_GO:
            return ONE_TO_GO, False
        if state == ONE_TO_GO:
            return FRESH, False
        return symbol, state not in (symbol, AFTER_BLANK)
    if symbol in (SHORT_CONTRACTION, LONG_CONTRACTION):
        if state in (IN_OTHERS, AFTER_BLANK):
            return IN_OTHERS, False
        return (ONE_TO_GO if symbol == SHORT_CONTRACTION else TWO_TO_GO), True
    if symbol == SPACE_RUN:
        return IN_SPACES, state != IN_SPACES
    return (AFTER_BLANK if symbol == BLANK_BEFORE_TEXT else IN_SPACES), True


@lru_cache(maxsize=1)
def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Function number of each symbol, compositions, effect on each state, and piece starts.

    Symbols 8 to 15 are symbols 0 to 7 at the first code point of a text, where
    the state is always FRESH. The functions they generate are few, so every
    composition fits a small table.
    """
    starts = np.array([[_step(s, y)[1] for y in range(8)] for s in range(8)])
    first = [tuple(_step(s, y)[0] for s in range(8)) for y in range(8)]
    first += [(_step(FRESH, y)[0],) * 8 for y in range(8)]
    functions = {tuple(range(8)): 0}
    for f in first:
        functions.setdefault(f, len(functions))
    found = list(functions)
    for f in found:  # grows while it is read
        for g in first:
            h = tuple(g[s] for s in f)
            if h not in functions:
                functions[h] = len(functions)
                found.append(h)
    compose = np.array([[functions[tuple(g[s] for s in f)] for g in found] for f in found], dtype=np.uint16)
    return np.array([functions[f] for f in first], dtype=np.uint16), compose.ravel(), np.array(found, dtype=np.uint8), starts


@lru_cache(maxsize=1)
def code_point_classes() -> np.ndarray:
    """LETTER, NUMBER, OTHER or SPACE_RUN for each code point.

    Libraries know different Unicode versions. Letters and numbers come from
    the newest one here, less those that the tokenizer library doesn't know.
    """
    table = np.full(sys.maxunicode + 1, OTHER, dtype=np.uint8)
    everything = "".join(map(chr, range(sys.maxunicode + 1)))
    single_bytes = {bytes([b]): b for b in range(256)}
    for kind, pattern in ((LETTER, r"\p{L}"), (NUMBER, r"\p{N}")):
        known = tiktoken.Encoding("class", pat_str=pattern, mergeable_ranks=single_bytes, special_tokens={})
        for run in regex.finditer(pattern + "+", everything):
            table[run.start() : run.end()] = kind
            for c in run[0]:
                if unicodedata.category(c) == "Cn" and not known.encode_ordinary(c):
                    table[ord(c)] = OTHER
    table[WHITE_SPACE] = SPACE_RUN
    return table


def _prefix(functions: np.ndarray, compose: np.ndarray) -> np.ndarray:
    """Composition of the functions up to each position, by lanes scanned side by side."""
    n, size = len(functions), int(len(compose) ** 0.5)
    if n <= 64:
        out = functions.copy()
        for i in range(1, n):
            out[i] = compose[int(out[i - 1]) * size + int(out[i])]
        return out
    steps = min(256, max(8, int(n**0.5)))
    lanes = -(-n // steps)
    grid = np.zeros(lanes * steps, dtype=np.uint16)
    grid[:n] = functions
    grid = np.ascontiguousarray(grid.reshape(lanes, steps).T)
    for i in range(1, steps):
        grid[i] = compose[grid[i - 1].astype(np.int32) * size + grid[i]]
    before = np.zeros(lanes, dtype=np.int32)
    before[1:] = _prefix(grid[-1], compose)[:-1]
    return compose[before * size + grid].T.ravel()[:n]


def piece_starts(codes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Positions at which pieces start, in code points of texts laid end to end.

    ``first`` holds the position of each text's first code point.
    """
    number, compose, effect, starts = _tables()
    n = len(codes)
    symbols = code_point_classes()[codes]
    opens = np.zeros(n + 1, dtype=bool)
    opens[first] = opens[n] = True
    space = symbols == SPACE_RUN
    before_text = np.zeros(n, dtype=bool)
    before_text[:-1] = space[:-1] & ~space[1:] & ~opens[1:n]
    symbols[before_text] = np.where(codes[before_text] == 0x20, BLANK_BEFORE_TEXT, SPACE_BEFORE_TEXT)
    quotes = np.flatnonzero(codes == ord("'"))
    if len(quotes):
        padded = np.concatenate([codes, np.zeros(2, dtype=codes.dtype)])
        edge = np.concatenate([opens, [True, True]])
        one = np.where(edge[quotes + 1], 0, padded[quotes + 1])
        two = np.where((one == 0) | edge[quotes + 2], 0, padded[np.minimum(quotes + 2, n + 1)])
        short = np.isin(one, [ord(c) for c in "stmd"])
        long = np.zeros(len(quotes), dtype=bool)
        for a, b in ("re", "ve", "ll"):
            long |= (one == ord(a)) & (two == ord(b))
        symbols[quotes[short]] = SHORT_CONTRACTION
        symbols[quotes[long]] = LONG_CONTRACTION
    acting = symbols.copy()
    acting[first] += 8
    states = effect[_prefix(number[acting], compose), FRESH]
    before = np.full(n, FRESH, dtype=np.uint8)
    before[1:] = states[:-1]
    before[first] = FRESH
    return np.flatnonzero(starts[before, symbols])


class ByteBpe(dict):
    """Tokens of pieces by one rank file, remembered as little-endian 32-bit ids."""

    def __init__(self, rank_file: bytes):
        ranks = {base64.b64decode(t): int(r) for t, r in (line.split() for line in rank_file.splitlines() if line)}
        self.merger = tiktoken.Encoding("pieces", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={})
        size = max(ranks.values()) + 1
        self.lengths = np.zeros(size, dtype=np.int64)
        for token, rank in ranks.items():
            self.lengths[rank] = len(token)
        self.begins = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(sorted(ranks, key=ranks.get)), dtype=np.uint8)

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= CACHE_PIECES:
            self.clear()
        ids = np.array(self.merger.encode_ordinary(piece), dtype="<i4").tobytes()
        if len(piece) <= 64:
            self[piece] = ids
        return ids

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all texts end to end, the byte offset of each in its text, and token counts per text."""
        text = "".join(texts)
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        if not text:
            return np.zeros(0, np.int32), np.zeros(0, np.int32), np.zeros(len(texts), np.int64)
        ends = np.cumsum(sizes)
        codes = np.frombuffer(text.encode("utf-32-le"), dtype="<u4")
        cuts = piece_starts(codes, (ends - sizes)[sizes > 0])
        at = cuts.tolist()
        found = [self[text[a:b]] for a, b in zip(at, [*at[1:], len(text)])]
        ids = np.frombuffer(b"".join(found), dtype="<i4")
        tokens = np.concatenate([[0], np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) // 4)])
        upto = tokens[np.searchsorted(cuts, ends)]
        counts = np.diff(upto, prepend=0)
        lengths = self.lengths[ids]
        starts = np.cumsum(lengths) - lengths
        filled = counts > 0
        starts -= np.repeat(starts[(upto - counts)[filled]], counts[filled])
        return ids, starts.astype(np.int32), counts

    def decode(self, ids: np.ndarray, starts: np.ndarray) -> bytes:
        """The text's bytes: each token written at its offset."""
        if not len(ids):
            return b""
        lengths = self.lengths[ids]
        source = np.repeat(self.begins[ids] - starts, lengths)
        return self.bytes[source + np.arange(len(source))].tobytes()


@lru_cache(maxsize=2)
def _bpe(rank_file: bytes) -> ByteBpe:
    return ByteBpe(rank_file)


def chunks(texts: list[str], most: int):
    """Runs of texts of about ``most`` characters; a longer text comes alone."""
    run, size = [], 0
    for text in texts:
        if run and size + len(text) > most:
            yield run
            run, size = [], 0
        run.append(text)
        size += len(text)
    if run:
        yield run


def encode(text: Column, rank_file: bytes) -> Column:
    """Token ids of a text column and the byte offset at which each token starts."""

    @F.arrow_udf(ENCODED_TYPE)
    def encoded(texts: pa.Array) -> pa.Array:
        bpe = _bpe(rank_file)
        parts = [bpe.encode(run) for run in chunks([t or "" for t in texts.to_pylist()], CHUNK_CHARS)]
        ids, starts, counts = (np.concatenate(p) for p in zip(*parts)) if parts else (np.zeros(0, np.int32),) * 3
        ends = pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32())
        lists = [pa.ListArray.from_arrays(ends, pa.array(v, pa.int32())) for v in (ids, starts)]
        return pa.StructArray.from_arrays(lists, ["ids", "starts"])

    return encoded.asNondeterministic()(text)


def decode(encoded: Column, rank_file: bytes) -> Column:
    """The UTF-8 bytes of what ``encode`` returned."""

    @F.arrow_udf("binary")
    def decoded(tokens: pa.Array) -> pa.Array:
        bpe = _bpe(rank_file)
        ids, starts = tokens.field("ids"), tokens.field("starts")
        ends = ids.offsets.to_numpy()
        ids, starts = ids.values.to_numpy(), starts.values.to_numpy()
        return pa.array([bpe.decode(ids[a:b], starts[a:b]) for a, b in zip(ends[:-1], ends[1:])], pa.binary())

    return decoded.asNondeterministic()(encoded)
