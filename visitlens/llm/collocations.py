"""Phrases whose words keep company: found by fingerprints, verified against the text.

Prefix sums of a polynomial give the fingerprint of any run of words in a few
vector operations. Fingerprints are counted length by length: a longer phrase
can only be frequent if the phrases within it are, which a table of bits of
bounded size tells, so most rare phrases are never sent around. Then the texts
are read once more. Every occurrence of a frequent fingerprint points to the
first one near it and is compared with it letter by letter, so phrases that share
a fingerprint are told apart, and only frequent ones ever become strings.

Texts are split at punctuation and line breaks into pieces, and those at blanks
into words. Phrases stay within a piece, and only A-Z are lower-cased. Null texts
are empty, a null group is called ``und``, and a repeated row counts again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visitlens.workspace import materialise

#: Bytes of text that are worked on together; a longer text is taken alone.
CHUNK_BYTES = 1_000_000
#: Fingerprints, and phrases, that a task counts before it passes them on.
PENDING_PRINTS, PENDING_PHRASES = 1_500_000, 250_000
#: A table of frequent fingerprints has about so many bits for each, and at most 2**27 (16 MB) in all.
BITS_EACH, MOST_BITS = 16, 27
#: Parts into which a group's phrases are split before the best are sought in all of them.
PARTS = 64

#: What bytes do: end a piece, end a word, or belong to one.
PIECE_END, WORD_END, LETTER = range(3)
_KIND = np.full(256, LETTER, np.uint8)
_KIND[list(b".,;:!?\x0a\x0b\x0c\x0d")] = PIECE_END
_KIND[list(b" \t")] = WORD_END
_SMALL = np.arange(256, dtype=np.uint8)
_SMALL[ord("A") : ord("Z") + 1] += 32
#: A random value for each byte, and an odd base, which has an inverse modulo 2**64.
_RANDOM = np.random.default_rng(20240601)
_VALUES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64)
_BASE = int(_RANDOM.integers(2**62, 2**63)) | 1
LAST_ID = np.iinfo(np.int64).max
_MIXER = np.uint64(0x9E3779B97F4A7C15)


def _powers(base: int, n: int) -> np.ndarray:
    """1, base, base**2 and so on, modulo 2**64."""
    powers = np.full(n, base, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


class Tally(NamedTuple):
    """Phrases with their counts; the letters of all phrases lie end to end."""

    prints: np.ndarray
    groups: np.ndarray
    counts: np.ndarray
    ids: np.ndarray
    sizes: np.ndarray
    letters: np.ndarray


def _runs(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order that brings equal fingerprints together, and where each run of them starts."""
    order = np.argsort(prints, kind="stable")
    prints = prints[order]
    new = np.ones(len(prints), bool)
    new[1:] = prints[1:] != prints[:-1]
    return order, np.flatnonzero(new)


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All positions of ranges, one range after the other."""
    shifts = np.repeat((starts - np.cumsum(sizes) + sizes).astype(np.int32), sizes)  # one chunk's places fit 32 bits
    shifts += np.arange(len(shifts), dtype=np.int32)
    return shifts


def _same(letters: np.ndarray, begins: np.ndarray, sizes: np.ndarray, groups: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Whether each phrase has the letters and group of the first one in its run."""
    pointer = np.repeat(starts, np.diff(starts, append=len(begins)))
    same = (sizes == sizes[pointer]) & (groups == groups[pointer])
    rows = np.flatnonzero(same & (pointer != np.arange(len(begins))))
    sizes = sizes[rows]
    wrong = letters[_ranges(begins[rows], sizes)] != letters[_ranges(begins[pointer[rows]], sizes)]
    same[rows[np.searchsorted(np.cumsum(sizes), np.flatnonzero(wrong), "right")]] = False
    return same


def merged(tallies: list[Tally]) -> Tally:
    """One tally of several; equal phrases are added up where their letters agree."""
    prints, groups, counts, ids, sizes, letters = (np.concatenate(parts) for parts in zip(*tallies))
    order, starts = _runs(prints)
    begins = (np.cumsum(sizes) - sizes)[order]
    groups, counts, ids, sizes = groups[order], counts[order], ids[order], sizes[order]
    same = _same(letters, begins, sizes, groups, starts)
    others = np.flatnonzero(~same)
    rows = np.concatenate([starts, others])
    counts = np.concatenate([np.add.reduceat(np.where(same, counts, 0), starts), counts[others]])
    ids = np.concatenate([np.minimum.reduceat(np.where(same, ids, LAST_ID), starts), ids[others]])
    return Tally(prints[order][rows], groups[rows], counts, ids, sizes[rows], letters[_ranges(begins[rows], sizes[rows])])


class Words:
    """The words of many texts, laid end to end with one blank after each.

    ``starts`` and ``ends`` are their places there, ``left`` counts the words
    from each to the end of its piece, and ``text`` says which text it is from.
    """

    def __init__(self, texts: list[bytes], groups: np.ndarray):
        raw = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
        kind = _KIND[raw]
        letter = kind == LETTER
        after = np.zeros(len(raw), bool)
        after[1:] = letter[:-1] & ~letter[1:]
        kept = letter | after
        self.bytes = np.where(after, np.uint8(0x20), _SMALL[raw])[kept]
        self.ends = np.flatnonzero(after[kept])
        self.starts = np.concatenate([[0], self.ends + 1])[:-1]
        last_letters = np.flatnonzero(after) - 1
        piece = np.cumsum(kind == PIECE_END)[last_letters]
        self.left = np.searchsorted(piece, piece, "right") - np.arange(len(piece))
        self.text = np.searchsorted(np.cumsum([len(t) + 1 for t in texts]), last_letters, "right")
        self.text_groups, self.group = groups, groups[self.text]
        self.sums = np.zeros(len(self.bytes) + 1, np.uint64)
        np.cumsum(_VALUES[self.bytes] * _powers(_BASE, len(self.bytes) + 1)[:-1], out=self.sums[1:])
        self.inverse = _powers(pow(_BASE, -1, 2**64), len(self.bytes) + 1)

    def phrases(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """The first words of all phrases of ``n`` words, and their fingerprints; these differ between groups."""
        first = np.flatnonzero(self.left >= n)
        a, b = self.starts[first], self.ends[first + n - 1]
        prints = (self.sums[b] - self.sums[a]) * self.inverse[a]
        prints = (prints ^ prints >> np.uint64(32) ^ self.group[first]) * _MIXER
        return first, prints ^ prints >> np.uint64(29)

    def tally(self, n: int, first: np.ndarray, prints: np.ndarray, ids: np.ndarray) -> Tally:
        """Counts of the phrases of ``n`` words at ``first``."""
        order, starts = _runs(prints)
        first, ids = first[order], ids[self.text[first[order]]]
        places = self.starts[first], self.ends[first + n - 1] - self.starts[first]
        same = _same(self.bytes, *places, self.group[first], starts)
        # Phrases that only share a fingerprint with the one they point to count by themselves.
        others = np.flatnonzero(~same)
        rows = np.concatenate([starts, others])
        counts = np.concatenate([np.add.reduceat(same.astype(np.int64), starts), np.ones(len(others), np.int64)])
        least = np.concatenate([np.minimum.reduceat(np.where(same, ids, LAST_ID), starts), ids[others]])
        letters = self.bytes[_ranges(places[0][rows], places[1][rows])]
        return Tally(prints[order][rows], self.group[first][rows], counts, least, places[1][rows], letters)


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Words, list[str], np.ndarray]]:
    """Words of runs of texts, with each text's group and id, from batches of group, id and text."""
    rows, size = [], 0

    def words() -> tuple[Words, list[str], np.ndarray]:
        groups, ids, texts = zip(*rows)
        numbers = {g: xxhash.xxh64_intdigest(g) for g in set(groups)}
        return Words(list(texts), np.array([numbers[g] for g in groups], np.uint64)), groups, np.array(ids, np.int64)

    for batch in batches:
        for group, key, text in zip(*(c.to_pylist() for c in batch.columns)):
            text = text.encode()
            if rows and size + len(text) > CHUNK_BYTES:
                yield words()
                rows, size = [], 0
            rows.append((group, key, text))
            size += len(text)
    if rows:
        yield words()


def _listed(prints: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Whether a table of bits has each fingerprint; now and then it has one that isn't frequent."""
    at = prints >> np.uint64(64 - (8 * len(table)).bit_length() + 1)
    return table[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1 == 1


def _likely(words: Words, n: int, tables: dict[int, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Phrases of ``n`` words that the tables don't rule out, by themselves or by the phrases within them."""
    first, prints = words.phrases(n)
    if n in tables:
        kept = _listed(prints, tables[n])
    elif n - 1 in tables:
        at, parts = words.phrases(n - 1)
        frequent = np.zeros(len(words.left) + 1, bool)
        frequent[at] = _listed(parts, tables[n - 1])
        kept = frequent[first] & frequent[first + 1]
    else:
        return first, prints
    return first[kept], prints[kept]


def _print_counter(lengths: list[int], tables: dict[int, np.ndarray]) -> Callable:
    """A task's counts of the fingerprints of phrases with these numbers of words."""

    def summed(found: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        prints, counts = map(np.concatenate, zip(*found))
        order, starts = _runs(prints)
        return prints[order][starts], np.add.reduceat(counts[order], starts) if len(starts) else counts

    def sent(n: int, found: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        prints, counts = summed(found)
        columns = [pa.array(np.full(len(prints), n, np.int32)), pa.array(prints.view(np.int64)), pa.array(counts)]
        return pa.RecordBatch.from_arrays(columns, ["n_words", "print", "n"])

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending: dict[int, list] = {n: [] for n in lengths}
        for words, _, _ in _read(batches):
            for n, found in pending.items():
                _, prints = _likely(words, n, tables)
                found.append(summed([(prints, np.ones(len(prints), np.int64))]))
                if sum(len(p) for p, _ in found) > PENDING_PRINTS:
                    yield sent(n, found)
                    found.clear()
        yield from (sent(n, found) for n, found in pending.items() if found)

    return counted


def _phrase_counter(longest: int, tables: dict[int, np.ndarray]) -> Callable:
    """A task's counts of the frequent phrases themselves; the empty phrase stands for all words of a group."""

    def sent(tally: Tally, names: dict[int, str]) -> pa.RecordBatch:
        ends = np.concatenate([[0], np.cumsum(tally.sizes)]).astype(np.int32)
        phrases = pa.StringArray.from_buffers(len(tally.sizes), pa.py_buffer(ends), pa.py_buffer(tally.letters))
        known, at = np.unique(tally.groups, return_inverse=True)
        groups = pa.array([names[g] for g in known.tolist()], pa.string()).take(pa.array(at))
        return pa.RecordBatch.from_arrays([groups, phrases, pa.array(tally.counts), pa.array(tally.ids)], ["group", "phrase", "n", "first_id"])

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names: dict[int, str] = {}
        pending: list[Tally] = []
        for words, groups, ids in _read(batches):
            names |= {g: name for g, name in zip(words.text_groups.tolist(), groups)}
            nothing = np.zeros(len(groups), np.int64)
            totals = np.bincount(words.text, minlength=len(groups))
            pending.append(Tally(words.text_groups, words.text_groups, totals, ids, nothing, words.bytes[:0]))
            for n in range(1, longest + 1):
                first, prints = _likely(words, n, tables)
                if len(first):
                    pending.append(words.tally(n, first, prints, ids))
            if sum(len(t.sizes) for t in pending) > 2 * PENDING_PHRASES:
                pending = [merged(pending)]
                if len(pending[0].sizes) > PENDING_PHRASES:
                    yield sent(pending.pop(), names)
        if pending:
            yield sent(merged(pending), names)

    return counted


def _bit_table(frequent: DataFrame) -> np.ndarray:
    """A table of bits that has the fingerprints of ``frequent``; its size is bounded whatever their number."""
    bits = min(MOST_BITS, max(16, (frequent.count() * BITS_EACH).bit_length()))
    at = frequent.select(F.shiftrightunsigned("print", 64 - bits).alias("at"))
    rows = at.groupBy(F.shiftright("at", 6).alias("row")).agg(F.expr("bit_or(shiftleft(1L, cast(at & 63 as int)))").alias("bits")).toArrow()
    table = np.zeros(1 << bits - 6, "<i8")
    table[rows["row"].to_numpy()] = rows["bits"].to_numpy()
    return table.view(np.uint8)


def frequent_phrases(texts: DataFrame, longest: int, at_least: int) -> DataFrame:
    """(group, phrase, n, first_id) of the phrases of up to ``longest`` words that a group holds ``at_least`` times.

    ``texts`` holds ``group``, ``id`` and ``text``; ``first_id`` is the smallest
    id of a text with the phrase. The empty phrase counts all words of its group.
    """
    tables: dict[int, np.ndarray] = {}
    for lengths in [[1, 2], *([n] for n in range(3, longest + 1))]:
        prints = texts.mapInArrow(_print_counter(lengths, tables), "n_words int, print bigint, n bigint")
        frequent = materialise(prints.groupBy("n_words", "print").agg(F.sum("n").alias("n")).where(F.col("n") >= at_least))
        tables |= {n: _bit_table(frequent.where(F.col("n_words") == n)) for n in lengths}
    counts = texts.mapInArrow(_phrase_counter(longest, tables), "group string, phrase string, n bigint, first_id bigint")
    counts = counts.groupBy("group", "phrase").agg(F.sum("n").alias("n"), F.min("first_id").alias("first_id"))
    return counts.where((F.col("n") >= at_least) | (F.col("phrase") == ""))


def _parts(lengths: str) -> str:
    """SQL for the runs of a phrase's words that have the given lengths."""
    return f"flatten(transform({lengths}, k -> transform(sequence(1, size(words) - k + 1), i -> array_join(slice(words, i, k), ' '))))"


def collocations(
    documents: DataFrame, id_column: str, text_column: str, group_column: str, first: int, longest: int = 3, at_least: int = 10, inside_percent: int = 50
) -> DataFrame:
    """Each group's ``first`` phrases by how much more often their words meet than chance would have it.

    A phrase that occurs a times is cut in two in every way; parts that occur l
    and r times give the score floor(1000000 * a * a / (l * r)), and the lowest
    counts. Phrases found mostly (``inside_percent`` of the time) inside one longer
    frequent phrase are left out. Output: group, rank, phrase, a, l, r, n (all
    words of the group), score, first_id.
    """
    group = F.coalesce(F.col(group_column), F.lit("und")).alias("group")
    key = F.coalesce(F.col(id_column).cast("long"), F.lit(2**63 - 1)).alias("id")
    texts = documents.select(group, key, F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    counts = materialise(frequent_phrases(texts, longest, at_least))
    phrases = counts.where("phrase != ''").withColumn("words", F.split("phrase", " "))
    candidates = phrases.where("size(words) > 1")

    longer = candidates.where("size(words) > 2").select("group", "n", F.explode(F.expr(_parts("sequence(2, size(words) - 1)"))).alias("phrase"))
    longer = longer.groupBy("group", "phrase").agg(F.max("n").alias("inside"))
    kept = candidates.join(longer, ["group", "phrase"], "left").where(F.expr(f"inside is null or 100 * inside < {inside_percent} * n")).drop("inside")

    cuts = kept.select("*", F.explode(F.expr("sequence(1, size(words) - 1)")).alias("k"))
    cuts = cuts.withColumn("left", F.expr("array_join(slice(words, 1, k), ' ')")).withColumn("right", F.expr("array_join(slice(words, k + 1, size(words)), ' ')"))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("group", F.col("phrase").alias(side), F.col("n").alias(name)), ["group", side])
    wide = {c: f"cast({c} as decimal(38, 0))" for c in "nlr"}
    cuts = cuts.withColumn("score", F.expr(f"(1000000 * {wide['n']} * {wide['n']}) div ({wide['l']} * {wide['r']})"))
    lowest = F.min(F.struct("score", "k", "l", "r")).alias("cut")
    scored = cuts.groupBy("group", "phrase", F.col("n").alias("a"), "first_id").agg(lowest).select("group", "phrase", "a", "cut.l", "cut.r", "cut.score", "first_id")

    # The best of each part of a group first, so that no task orders a whole group.
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    part = F.pmod(F.xxhash64("phrase"), F.lit(PARTS))
    best = scored.withColumn("_r", F.row_number().over(Window.partitionBy("group", part).orderBy(*order))).where(F.col("_r") <= first)
    best = best.withColumn("rank", F.row_number().over(Window.partitionBy("group").orderBy(*order))).where(F.col("rank") <= first)
    totals = counts.where("phrase = ''").select("group", "n")
    return best.join(totals, "group").select("group", "rank", "phrase", "a", "l", "r", "n", "score", "first_id")
