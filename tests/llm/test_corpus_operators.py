"""Operators across documents, against brute force over small rows."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from visitlens.llm import host_rules, jobs, nearest, packing, simhash


def check_places(rows, capacity: int) -> int:
    """Sequences without gaps or overflow; returns how many there are."""
    sequences: dict[int, list[tuple[int, int]]] = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= capacity
    return len(sequences)


def test_packing_fills_sequences_without_gaps(spark):
    rng = random.Random(4)
    lengths = [rng.choice([7, 7, 7, rng.randint(1, 100)]) for _ in range(3000)]
    pieces = spark.createDataFrame([(i % 2900, n, i) for i, n in enumerate(lengths)], "id int, length long, count int")
    packed = packing.pack(pieces, ["id"], 100)
    assert packed.columns == ["id", "length", "count", "sequence_id", "offset"]
    rows = packed.collect()
    assert sorted(r["count"] for r in rows) == list(range(3000))
    assert check_places(rows, 100) <= 1.02 * sum(lengths) / 100 + 1


def test_pieces_that_fit_nowhere_have_no_place(spark):
    pieces = spark.createDataFrame([(1, None), (2, 0), (3, 11), (4, 10)], "id int, length long")
    places = {r.id: (r.sequence_id, r.offset) for r in packing.pack(pieces, ["id"], 10).collect()}
    assert places == {1: (None, None), 2: (None, None), 3: (None, None), 4: (0, 0)}
    assert packing.pack(pieces.limit(0), ["id"], 10).count() == 0


def test_packed_documents_are_complete(spark):
    texts = [None, "", "a b c", "word " * 9000, "a b c"]
    documents = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, length string")
    rows = jobs.packed(documents).collect()
    check_places(rows, 4096)
    pieces = {i: sorted((r.piece, r.start, r.length) for r in rows if r.doc_id == i) for i in range(5)}
    assert pieces[0] == pieces[1] == [(0, 0, 1)]
    assert pieces[3] == [(0, 0, 4096), (1, 4096, 4096), (2, 8192, 809)]
    assert next(r.ids_crc32 for r in rows if r.doc_id == 0) == zlib.crc32(np.array([1], "<u4").tobytes())


def plain_fingerprint(text: str | None, size: int) -> int:
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    shingles = [b" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_are_all_those_within_the_distance(spark):
    rng = random.Random(6)
    vocabulary = [f"w{i}" for i in range(300)]
    texts: list[str | None] = [None, "", "one", "One", "a b", "É a", "é a"]
    for _ in range(12):
        base = [rng.choice(vocabulary) for _ in range(150)]
        for _ in range(12):
            copy = list(base)
            for _ in range(rng.randint(0, 2)):
                copy[rng.randrange(150)] = rng.choice(vocabulary)
            texts.append(" ".join(copy))
    documents = spark.createDataFrame([(1000 - i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, fingerprint int")
    prints = {1000 - i: plain_fingerprint(t, 3) for i, t in enumerate(texts)}
    component = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            component[a] = min(component[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 3)
    found = simhash.near_duplicates(documents, "doc_id", "text").collect()
    assert {r.doc_id: r.fingerprint % 2**64 for r in found} == prints
    assert {r.doc_id: r.component_id for r in found} == component
    kept = simhash.keep_one(documents.union(documents), "doc_id", "text")
    assert kept.columns == documents.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(component.values()))
    assert simhash.near_duplicates(documents.limit(0), "doc_id", "text").count() == 0


def test_long_chains_of_links_form_one_component(spark):
    from visitlens.llm.components import smallest_members

    order = random.Random(8).sample(range(1, 400), 399)
    chain = [(min(a, b), max(a, b)) for a, b in zip(order, order[1:])]
    found = smallest_members(spark.createDataFrame([*chain, (1000, 1001), (1000, 1001)], "low long, high long")).collect()
    assert {r.member: r.root for r in found} == {i: 1 for i in range(1, 400)} | {1000: 1000, 1001: 1000}
    assert len(found) == 401


@pytest.mark.parametrize("spread", [0.05, 1.0])
def test_top_products_equal_brute_force(spark, monkeypatch, spread):
    monkeypatch.setattr(nearest, "BLOCK_ROWS", 300)
    rng = np.random.default_rng(9)
    centers = rng.normal(size=(8, 6))
    rows = centers[rng.integers(0, 8, 1500)] + spread * rng.normal(size=(1500, 6))
    rows[100:140] = rows[100]  # ties
    data = [(i, [float(x) for x in v]) for i, v in enumerate(rows)]
    odd = [(5000, None), (5050, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (5100, [float("nan")] * 6), (5150, [float("inf")] * 6), (None, [9.0] * 6), (5200, [1.0, 2.0])]
    table = spark.createDataFrame([*data, *odd], "vec_id long, v array<double>")
    vectors = table.select(F.col("vec_id").alias("id"), nearest.scaled(F.col("v"), 256.0).alias("vector"))
    found = nearest.top_products(vectors, F.col("id") % 50 == 0, 5).collect()
    whole = np.floor(256 * rows)
    expected = set()
    for q in range(0, 1500, 50):
        scores = whole @ whole[q]
        best = sorted((-scores[i], i) for i in range(1500) if i != q)[:5]
        expected |= {(q, rank, i, int(-s)) for rank, (s, i) in enumerate(best, 1)}
    assert {tuple(r) for r in found} == expected
    assert len(found) == len(expected)


def test_repeated_vectors_count_once(spark):
    rows = [(0, [2.0, 1.0]), (0, [2.0, 1.0]), (1, [3.0, 0.0]), (1, [3.0, 0.0]), (2, [1.0, 1.0]), (3, [0.0, 1.0]), (None, [9.0, 9.0]), (4, None)]
    vectors = spark.createDataFrame(rows, "id long, vector array<double>")
    found = nearest.top_products(vectors, F.col("id") == 0, 2).collect()
    assert sorted(map(tuple, found)) == [(0, 1, 1, 6), (0, 2, 2, 3)]
    assert nearest.top_products(vectors.limit(0), F.col("id") == 0, 2).count() == 0


def test_filters_keep_columns_of_any_name(spark):
    text = " ".join(f"word{i}" for i in range(80))
    names = ["doc_id", "text", "source", "_stats", "_text", "_host", "_host_kept", "_other", "fingerprint", "component_id"]
    rows = [(i, text, "a", *"stxyzuv") for i in range(2)]
    documents = spark.createDataFrame(rows, names)
    assert sorted(map(tuple, host_rules.keep_good(documents, "text", "source").collect())) == rows
    kept = simhash.keep_one(documents, "doc_id", "text")
    assert kept.columns == names and list(map(tuple, kept.collect())) == rows[:1]


def test_pipeline_keeps_columns_and_ends_in_packed_pieces(spark, sf0001):
    documents = spark.read.parquet(f"{sf0001}/documents.parquet")
    docs = documents
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf0001)
        assert docs.columns == documents.columns
    rows = corpus_pipeline.run(spark, sf0001).collect()
    check_places(rows, 4096)
    assert {r.doc_id for r in rows} <= {r.doc_id for r in documents.select("doc_id").collect()}
