"""Ranked search, phrase mining and token counts, against plain versions over small rows."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from visitlens.llm import collocations as phrases
from visitlens.llm import jobs, ranked_search
from visitlens.llm.token_counts import PieceCounts
from visitlens.llm.vocab_files import read_vocabulary, vocabulary_path

SMALL = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def text_of(rng: random.Random, words: list[str], size: int) -> str:
    return "".join(rng.choice(words) + rng.choice([" ", " ", " ", "  ", "\t", ", ", ".\n", "-"]) for _ in range(size))


# Ranked search ----------------------------------------------------------------------


def plain_search(documents, queries, k: int) -> list[tuple]:
    word = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    bags = [(d, Counter(word.findall((t or "").translate(SMALL)))) for d, t in documents]
    bags = [(d, b) for d, b in bags if b]
    n_words = sum(sum(b.values()) for _, b in bags)
    df = Counter(w for _, b in bags for w in b)
    terms = defaultdict(set)
    for q, text in queries:
        terms[q] |= set(word.findall((text or "").translate(SMALL)))
    found = []
    for q, held in terms.items():
        scores = []
        for d, b in bags:
            m = 100 - 90 + 90 * sum(b.values()) * len(bags) // n_words
            weights = {w: math.floor(1000 * math.log((2 * len(bags) + 2) / (2 * df[w] + 1))) for w in held if w in b}
            scores.append((-sum(v * (10**9 * b[w] // (1000 * b[w] + 8 * m)) for w, v in weights.items()), d))
        best = sorted(s for s in scores if s[0] < 0)[:k]
        found += [(q, rank, d, -score) for rank, (score, d) in enumerate(best, 1)]
    return sorted(found)


def test_search_equals_scoring_every_document(spark, monkeypatch):
    rng = random.Random(2)
    words = [f"w{i}" for i in range(60)] + ["Été", "the", "The", "naïve", "x9"]
    texts = [text_of(rng, words, rng.choice([0, 1, 3, 20, 200])) for _ in range(300)]
    texts += [None, "", "...", *["the w1 w2"] * 40, *["W1 other words, the w2"] * 30]
    documents = list(zip(rng.sample(range(10_000), len(texts)), texts))
    documents += documents[:20]  # repeated rows are documents of their own
    queries = [(i, text_of(rng, words, 6)) for i in range(25)] + [(30, None), (31, "?"), (32, "w1 w2"), (32, "w3"), (33, "unseen")]
    docs = spark.createDataFrame([(d, t, 1, "b") for d, t in documents], "doc_id long, text string, hash int, bag string")
    asked = spark.createDataFrame(queries, "query_id long, text string")
    expected = plain_search(documents, queries, 10)
    assert sorted(map(tuple, ranked_search.top_documents(docs, "doc_id", "text", asked, 10).collect())) == expected
    monkeypatch.setattr(ranked_search, "BLOCK_CHARS", 300)  # several blocks of queries
    assert sorted(map(tuple, ranked_search.top_documents(docs, "doc_id", "text", asked, 10).collect())) == expected


def test_search_without_documents_or_queries(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    asked = spark.createDataFrame([(1, "a")], "query_id long, text string")
    assert ranked_search.top_documents(docs.limit(0), "doc_id", "text", asked, 3).count() == 0
    assert ranked_search.top_documents(docs, "doc_id", "text", asked.limit(0), 3).count() == 0


# Phrases ----------------------------------------------------------------------------


def plain_phrases(documents, first: int, longest: int, at_least: int) -> list[tuple]:
    counts, totals = Counter(), Counter()
    for _, text, group in documents:
        group = "und" if group is None else group
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(SMALL)):
            words = tuple(re.findall(r"[^\x20\x09]+", piece))
            totals[group] += len(words)
            counts.update((group, words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1))
    frequent = {p: a for p, a in counts.items() if len(p[1]) > 1 and a >= at_least}
    inside = {
        (g, w[i : i + n]) for (g, w), a in frequent.items() for n in range(2, len(w)) for i in range(len(w) - n + 1) if 2 * a >= counts[g, w[i : i + n]]
    }
    ranked = defaultdict(list)
    for (g, w), a in frequent.items():
        if (g, w) not in inside:
            sides = [(counts[g, w[:k]], counts[g, w[k:]]) for k in range(1, len(w))]
            score, _, l, r = min((10**6 * a * a // (l * r), k, l, r) for k, (l, r) in enumerate(sides))
            ranked[g].append((-score, -a, " ".join(w).encode(), l, r))
    return sorted((g, i, p.decode(), -a, l, r, totals[g], -s) for g, rows in ranked.items() for i, (s, a, p, l, r) in enumerate(sorted(rows)[:first], 1))


@pytest.mark.parametrize("longest", [2, 3, 4])
def test_phrases_equal_plain_counts(spark, monkeypatch, longest):
    monkeypatch.setattr(phrases, "PENDING_PRINTS", 500)
    monkeypatch.setattr(phrases, "PENDING_PHRASES", 50)
    monkeypatch.setattr(phrases, "CHUNK_BYTES", 2000)
    rng = random.Random(3)
    words = ["a", "b", "New", "new", "york", "é", "ÉTÉ", "x-y", "1", "longer"]
    rows = [(i, text_of(rng, words, rng.choice([0, 1, 5, 40, 400])), rng.choice(["en", "fr", None, "und"])) for i in range(60)]
    rows += [(100, None, "en"), (101, "", "de"), (102, " \t ", "en"), (103, "New York City. " * 30, "en"), (103, "New York City. " * 30, "en")]
    docs = spark.createDataFrame([(*r, 5) for r in rows], "doc_id long, text string, lang string, n int")
    found = phrases.collocations(docs, "doc_id", "text", "lang", first=15, longest=longest, at_least=4)
    assert sorted(tuple(r)[:8] for r in found.collect()) == plain_phrases(rows, 15, longest, 4)
    assert phrases.collocations(docs.limit(0), "doc_id", "text", "lang", first=5).count() == 0


def test_phrases_with_equal_fingerprints_are_told_apart():
    texts, ids = [b"Red fox red fox", b"blue fox, red fox"], np.array([7, 3])
    words = phrases.Words(texts, np.array([1, 1], np.uint64))
    first, _ = words.phrases(2)
    collided = words.tally(2, first, np.zeros(len(first), np.uint64), ids)
    both = phrases.merged([collided, collided])
    ends = np.cumsum(both.sizes)
    found = Counter()
    for a, b, n in zip(ends - both.sizes, ends, both.counts):
        found[both.letters[a:b].tobytes()] += int(n)
    assert found == {b"red fox": 6, b"fox red": 2, b"blue fox": 2}


def test_equal_phrases_have_equal_fingerprints_anywhere():
    texts = [b"zz  one\ttwo three", b"One two", b"x. one two"]
    words = phrases.Words(texts, np.array([5, 5, 6], np.uint64))
    first, prints = words.phrases(2)
    by_text = dict(zip(words.text[first[words.bytes[words.starts[first]] == ord("o")]].tolist(), prints[words.bytes[words.starts[first]] == ord("o")].tolist()))
    assert by_text[0] == by_text[1] != by_text[2]  # another group


# Token counts -----------------------------------------------------------------------


@pytest.fixture(scope="module")
def vocabulary() -> bytes:
    return read_vocabulary(vocabulary_path("byte_bpe_50k.json"))


def test_token_counts_equal_those_of_the_library(vocabulary):
    rng = random.Random(1)
    parts = ["<|endoftext|>", "<|endof", "text|>", " ", "  ", "\n", "don't", "'ll", "é", "١٢", "ab", "the", "😀", "　", "!!", "a" * 50, "\0"]
    texts = ["", " ", *("".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(3000)), "ab" * 50_000, "word " * 20_000]
    library = Tokenizer.from_str(vocabulary.decode())
    assert PieceCounts(vocabulary).count(texts).tolist() == [len(e.ids) for e in library.encode_batch(texts, add_special_tokens=False)]


def test_merges_go_by_rank_and_from_the_left(vocabulary):
    counts = PieceCounts(vocabulary)
    a, b = ord("a"), ord("b")
    counts.ranks, counts.becomes = {(a, a): 0, (300, b): 1}, [300, 301]
    assert counts.merged(b"aaab") == 3  # aa, a, b: the left pair merged, so none is left next to b
    assert counts.merged(b"aab") == 1
    assert counts.merged(b"") == 0


def test_registered_jobs_return_their_columns(spark, scratch):
    text = "The new car. The new car is here, the new car!"
    docs = [(0, None, None), (1, "", "en"), *((i, text, "en") for i in range(2, 14)), (20, "<|endoftext|>" + "x " * 600, "de")]
    spark.createDataFrame(docs, "doc_id long, text string, lang string").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(5, "new car"), (6, None)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")

    found = jobs.search_documents(spark, scratch)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect())) == plain_search([d[:2] for d in docs], [(5, "new car")], 10)

    found = jobs.mine_phrases(spark, scratch)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score", "first_doc_id"]
    rows = found.collect()
    assert sorted(tuple(r)[:8] for r in rows) == plain_phrases(docs, 2000, 3, 10)
    assert {r.first_doc_id for r in rows} == {2, 20}

    rows = {r.doc_id: tuple(r)[1:] for r in jobs.count_tokens(spark, scratch).collect()}
    library = Tokenizer.from_file(vocabulary_path("byte_bpe_50k.json"))
    sizes = {d: (len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for d, t, _ in docs}
    assert rows == {d: (size, n, n > 512) for d, (size, n) in sizes.items()}
