"""Near duplicates by SimHash fingerprints and multi-index hashing.

A text's fingerprint has 64 bits; each is the majority vote of its shingles'
hashes. Two fingerprints at most ``most_bits`` apart agree up to
``most_bits // segments`` bits in at least one of their segments, so looking up
every value in that small Hamming ball, segment by segment, finds all of them.
Complete distances decide. Equal fingerprints are looked up once, however many
documents share them.
"""

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitlens.llm.components import smallest_members
from visitlens.workspace import materialise

SEED = 42
#: Segments of a fingerprint: two of 32 bits, so that few fingerprints share one by chance.
SEGMENTS = 2
#: Hashes whose bits are counted at a time.
VOTES_TOGETHER = 100_000


def text_fingerprint(text: str | None, shingle_words: int) -> int:
    """The unsigned fingerprint of one text; zero without words.

    Words are separated by ASCII white space and lower-cased from A to Z only. A
    text with fewer words than a shingle is one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    last = ends[min(shingle_words, len(words)) - 1 :].tolist()
    first = [0, *(ends[: len(last) - 1] + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(first, last)], dtype="<u8")
    votes = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), VOTES_TOGETHER):
        octets = hashes[at : at + VOTES_TOGETHER].view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint(text: Column, shingle_words: int) -> Column:
    """The fingerprint of a text column, its 64 bits in a signed long."""

    @F.arrow_udf("long")
    def fingerprinted(texts: pa.Array) -> pa.Array:
        found = np.array([text_fingerprint(t.as_py(), shingle_words) for t in texts], dtype=np.uint64)
        return pa.array(found.view(np.int64))

    return fingerprinted.asNondeterministic()(text)


def links(fingerprints: DataFrame, most_bits: int, segments: int = SEGMENTS) -> DataFrame:
    """Pairs (``low``, ``high``) of distinct fingerprints at most ``most_bits`` apart.

    Every pair is found; a fingerprint has a bounded number of such partners.
    ``fingerprints`` has one column, ``fingerprint``, without repeats.
    """
    width = 64 // segments
    radius = most_bits // segments
    ball = [sum(1 << b for b in bits) for r in range(radius + 1) for bits in combinations(range(width), r)]
    number = F.explode(F.sequence(F.lit(0), F.lit(segments - 1)))
    cut = fingerprints.select("fingerprint", number.alias("segment"))
    value = F.expr(f"shiftrightunsigned(fingerprint, segment * {width}) & {(1 << width) - 1}L")
    table = cut.select(F.col("fingerprint").alias("high"), "segment", value.alias("value"))
    flips = F.explode(F.array(*[F.lit(b).cast("long") for b in ball]))
    probes = cut.select("fingerprint", "segment", value.alias("own"), flips.alias("flip"))
    probes = probes.select(F.col("fingerprint").alias("low"), "segment", F.col("own").bitwiseXOR(F.col("flip")).alias("value"))
    near = (F.col("low") < F.col("high")) & (F.bit_count(F.col("low").bitwiseXOR(F.col("high"))) <= most_bits)
    same = (probes["segment"] == table["segment"]) & (probes["value"] == table["value"])
    return probes.join(table, same & near).select("low", "high").distinct()


def near_duplicates(documents: DataFrame, key: str, text: str, shingle_words: int = 3, most_bits: int = 3) -> DataFrame:
    """``key``, ``fingerprint`` and ``component_id``, the smallest key reachable over links.

    Documents whose fingerprints differ in at most ``most_bits`` bits are
    linked, those without words too (their fingerprint is zero). A null key is
    never the smallest unless its component has no other.
    """
    marked = materialise(documents.select(F.col(key), fingerprint(F.col(text), shingle_words).alias("fingerprint")))
    groups = materialise(marked.groupBy("fingerprint").agg(F.min(key).alias("least")))
    reached = smallest_members(links(groups.select("fingerprint"), most_bits))
    near = groups.join(reached, F.col("fingerprint") == F.col("member")).select("fingerprint", "least", "root")
    shared = near.groupBy("root").agg(F.min("least").alias("shared"))
    named = near.join(shared, "root").select("fingerprint", "shared")
    named = groups.join(named, "fingerprint", "left").select("fingerprint", F.coalesce("shared", "least").alias("component_id"))
    # Written first, so that adaptive execution can split a fingerprint that very many documents share.
    return marked.join(materialise(named), "fingerprint").select(key, "fingerprint", "component_id")


def keep_one(documents: DataFrame, key: str, text: str, shingle_words: int = 3, most_bits: int = 3) -> DataFrame:
    """The documents without near duplicates: of each component, the one with the smallest key stays.

    Rows that repeat a kept document, key and text alike, go too. Documents
    without a key can't be told apart by it; they stay unless a row repeats them.
    """
    columns = documents.columns
    documents = documents.toDF(*[f"c{i}" for i in range(len(columns))])  # so that no column clashes with those added here
    key, text = (documents.columns[columns.index(name)] for name in (key, text))
    found = near_duplicates(documents, key, text, shingle_words, most_bits)
    others = found.where(F.col(key) != F.col("component_id")).select(F.col(key).alias("_other")).distinct()
    kept = documents.join(others, F.col(key) == F.col("_other"), "left_anti")
    return kept.withColumn("_text", F.xxhash64(text)).dropDuplicates([key, "_text"]).drop("_text").toDF(*columns)
