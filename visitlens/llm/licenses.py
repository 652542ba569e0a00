"""Licence notices in texts, found by how well known wordings compress them.

Every mention of a licence makes the text around it a candidate. A candidate is
compressed by itself and with each known wording as a raw dictionary, and the
wordings are ranked by the bytes that they save. The first one down this ranking
that stands at the mention, word by word but for small differences, names the
licence; a notice of another version compresses almost as well, but fails there.
"""

import re
from bisect import bisect_right
from difflib import SequenceMatcher
from functools import lru_cache

import pyarrow as pa
import zstandard
from pyspark.sql import Column
from pyspark.sql import functions as F

from visitlens.llm.license_texts import WORDINGS

#: What a candidate line mentions.
CANDIDATE = r"(?i)licen[cs]e|copyright|permission|redistribute|public domain|creative commons|\bCC[ -]BY\b|\bCC0\b|endorse or promote"
#: Characters read before and after a mention: more than the longest known wording has.
CONTEXT = 1800
#: Compression levels for wide contexts, and for short ones, where single bytes decide.
LEVELS = 3, 13
#: Words around a notice when it is ranked again.
FEW_WORDS = 8
#: Long wordings may differ in this share of their words; short ones and all numbers must agree.
MOST_DIFFERENT = 0.1
#: Words that tell licences apart: a notice never differs from its wording in one of them.
TELLING = frozenset(
    """
    affero lesser noderivatives noderivs noncommercial sampling sharealike nd nc sa commercial alike derivative derivatives
    apache mit bsd isc mozilla eclipse boost artistic academic python postgresql european microsoft
    """.split()
)
#: Candidates that a worker remembers, as notices repeat.
CACHE_CANDIDATES = 10_000

FOUND_TYPE = "array<struct<license: string, start: int, end: int, saved: int, differences: int>>"
WORD = re.compile(r"\w+(?:[.]\w+)*")


class Wording:
    def __init__(self, license: str, text: str):
        self.license = license
        places = list(WORD.finditer(text.lower()))
        self.words = [p[0] for p in places]
        self.mentions = sorted({_word_at(places, m.start()) for m in re.finditer(CANDIDATE, text)})
        self.most_different = int(MOST_DIFFERENT * len(self.words))
        content = " ".join(self.words).encode()
        dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        self.compressors = [zstandard.ZstdCompressor(level, dict_data=dictionary, write_content_size=False) for level in LEVELS]


def _word_at(places: list[re.Match], at: int) -> int:
    """The number of the word that a character stands in."""
    return bisect_right(places, at, key=lambda p: p.start()) - 1


@lru_cache(maxsize=1)
def _wordings() -> list[Wording]:
    return [Wording(name, text) for name, texts in WORDINGS.items() for text in texts]


def _differences(wording: list[str], words: list[str]) -> tuple[int, int, int] | None:
    """Where a wording stands among words, and in how many words it differs; None where it isn't there."""
    blocks = [b for b in SequenceMatcher(None, wording, words, autojunk=False).get_matching_blocks() if b.size]
    if not blocks:
        return None
    first, last = blocks[0], blocks[-1]
    start, end = first.b, last.b + last.size
    same = sum(b.size for b in blocks)
    different = max(len(wording), end - start) - same
    if different > MOST_DIFFERENT * len(wording):
        return None
    matched = {i for b in blocks for i in range(b.a, b.a + b.size)}
    found = {i for b in blocks for i in range(b.b, b.b + b.size)}
    missing = [w for i, w in enumerate(wording) if i not in matched]
    added = [words[i] for i in range(start, end) if i not in found]
    if any(c.isdigit() for w in missing for c in w) or not TELLING.isdisjoint(missing + added):
        return None
    return start, end, different


def _savings(content: bytes, closer: bool) -> list[int]:
    """The bytes that each wording saves when it is the dictionary."""
    alone = len(zstandard.ZstdCompressor(LEVELS[closer], write_content_size=False).compress(content))
    return [alone - len(w.compressors[closer].compress(content)) for w in _wordings()]


def _confirmed(words: tuple[str, ...], at: int, closer: bool) -> tuple[str, int, int, int, int] | None:
    """The first wording that stands at a mention, from the one that saves most down."""
    known = _wordings()
    savings = _savings(" ".join(words).encode(), closer)
    present = set(words)
    for i in sorted(range(len(known)), key=lambda i: (-savings[i], -len(known[i].words))):
        wording = known[i]
        if sum(word not in present for word in wording.words) > wording.most_different:
            continue  # too many differences wherever it stands
        for mention in wording.mentions:
            first = max(0, at - mention - wording.most_different)
            place = _differences(wording.words, list(words[first : at - mention + len(wording.words) + wording.most_different]))
            if place and first + place[0] <= at < first + place[1]:
                start, end, different = place
                return wording.license, first + start, first + end, savings[i], different
    return None


@lru_cache(maxsize=CACHE_CANDIDATES)
def _notice(words: tuple[str, ...], at: int) -> tuple[str, int, int, int, int] | None:
    """The notice that a mention belongs to.

    Other notices nearby save bytes too, so the place found is ranked again with
    few words around it, and by itself as long as some words differ.
    """
    found = _confirmed(words, at, False)
    for margin in (FEW_WORDS, 0):
        if found and (margin or found[4]):
            begin = max(0, found[1] - margin)
            closer = _confirmed(words[begin : found[2] + margin], at - begin, True)
            if closer:
                license, start, end, saved, different = closer
                found = license, begin + start, begin + end, saved, different
    return found


def text_licenses(text: str | None) -> list[dict]:
    """Notices in one text in order, with their place in characters; none for null and empty texts."""
    text = text or ""
    found: list[dict] = []
    done = 0  # where the last notice ends
    for match in re.finditer(CANDIDATE, text):
        mention = match.start()
        if mention < done:
            continue
        places = list(WORD.finditer(text, max(done, mention - CONTEXT), mention + CONTEXT))
        notice = _notice(tuple(p[0].lower() for p in places), _word_at(places, mention))
        if notice:
            license, first, last, saved, different = notice
            done = places[last - 1].end()
            found.append({"license": license, "start": places[first].start(), "end": done, "saved": saved, "differences": different})
    return found


def licenses(text: Column) -> Column:
    """Licence notices of a text column: name, place, compressed bytes saved, and words that differ."""

    @F.arrow_udf(FOUND_TYPE)
    def found(texts: pa.Array) -> pa.Array:
        notice = pa.struct([("license", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("saved", pa.int32()), ("differences", pa.int32())])
        return pa.array([text_licenses(t) for t in texts.to_pylist()], pa.list_(notice))

    return found.asNondeterministic()(text)
