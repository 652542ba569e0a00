"""The best documents for each of many queries, by the words they share.

Only words of the queries matter, so every document is reduced to a bag: how
often it holds each such word, and a length figure. Very many documents have
equal bags (copies, and texts that differ in other words alone). Equal bags form
a class, found by hash and verified bag by bag; each class is scored once for all
queries, and the classes that win are expanded into their documents.

Words are runs of characters other than ASCII white space, control characters,
punctuation and symbols; only A-Z are lower-cased. All scores are integers, so
results don't depend on the order of additions.

Defined results for odd rows: null texts have no words; a document given twice
is two documents; queries with the same id count as one query with the words of
all; queries without words find nothing; documents without an id come last.
"""

from __future__ import annotations

import math
from collections import Counter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visitlens.workspace import materialise

#: Characters of queries handled in one pass over the documents; more queries take more passes.
BLOCK_CHARS = 8_000_000
#: Pairs of a class and a query scored together.
SCORES_AT_ONCE = 2_000_000

#: Separators become spaces and A-Z become small; bytes of other letters stay.
_BYTES = bytes(b + 32 if chr(b).isupper() and b < 128 else b if b > 127 or chr(b).isalnum() else 0x20 for b in range(256))

BAG = np.dtype([("word", "<i4"), ("times", "<i4")])


class Queries(NamedTuple):
    """A block of queries: their ids, and for each word the queries that hold it (``holders[starts[w]:starts[w + 1]]``)."""

    ids: list
    words: dict[bytes, int]
    starts: np.ndarray
    holders: np.ndarray


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_BYTES).split()


def read_queries(rows: list[tuple]) -> Queries:
    """Queries from rows of an id and a text."""
    held: dict = {}
    for key, text in rows:
        held.setdefault(key, set()).update(words_of(text))
    words = {w: i for i, w in enumerate(sorted(set().union(*held.values())))}
    pairs = np.array([(words[w], q) for q, ws in enumerate(held.values()) for w in ws], np.int64).reshape(-1, 2)
    pairs = pairs[np.lexsort((pairs[:, 1], pairs[:, 0]))]
    starts = np.searchsorted(pairs[:, 0], np.arange(len(words) + 1))
    return Queries(list(held), words, starts, pairs[:, 1])


def bags(documents: DataFrame, id_column: str, text_column: str, queries: Queries) -> DataFrame:
    """(id, n_words, bag) of every document with words; the bag lists query words by number, as bytes."""
    known = queries.words

    @F.arrow_udf("struct<n_words: bigint, bag: binary>")
    def reduced(texts: pa.Array) -> pa.Array:
        sizes, found = [], []
        for text in texts:
            words = words_of(text.as_py())
            sizes.append(len(words))
            held = sorted((known[w], n) for w, n in Counter(words).items() if w in known)
            found.append(np.array(held, BAG).tobytes())
        return pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), pa.array(found, pa.binary())], ["n_words", "bag"])

    rows = documents.select(F.col(id_column).alias("id"), reduced.asNondeterministic()(F.col(text_column)).alias("_b"))
    return rows.select("id", "_b.n_words", "_b.bag").where("n_words > 0")


def document_counts(found: DataFrame, n_words: int) -> np.ndarray:
    """In how many documents each query word occurs; tasks count first, so few rows are added up."""

    def counted(batches):
        counts = np.zeros(n_words, np.int64)
        for batch in batches:
            bag = np.frombuffer(b"".join(batch.column(0).to_pylist()), BAG)
            counts += np.bincount(bag["word"], minlength=n_words)
        held = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(held, pa.int64()), pa.array(counts[held], pa.int64())], ["word", "n"])

    rows = found.select("bag").mapInArrow(counted, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(n_words, np.int64)
    counts[rows["word"].to_numpy()] = rows["n"].to_numpy()
    return counts


class Best:
    """The ``k`` best classes for each query so far: by score, then by first document."""

    def __init__(self, queries: int, k: int):
        self.k = k
        self.least = np.ones(queries, np.int64)  # a score must be above zero
        self.rows = np.zeros((0, 4), np.int64)  # query, score, first document, class

    def add(self, rows: np.ndarray) -> None:
        rows = np.concatenate([self.rows, rows])
        rows = rows[np.lexsort((rows[:, 3], rows[:, 2], -rows[:, 1], rows[:, 0]))]
        starts = np.searchsorted(rows[:, 0], np.arange(len(self.least) + 1))
        place = np.arange(len(rows)) - starts[rows[:, 0]]
        last = rows[place == self.k - 1]
        self.least[last[:, 0]] = last[:, 1]
        self.rows = rows[place < self.k]


def best_classes(classes: DataFrame, queries: Queries, weights: np.ndarray, k: int) -> DataFrame:
    """(query, score, first, class) of each task's ``k`` best classes for each query."""
    starts, holders, n = queries.starts, queries.holders, len(queries.ids)
    held_by = np.diff(starts)

    def scored(batches):
        best = Best(n, k)
        most = max(1, SCORES_AT_ONCE // max(1, n))
        for batch in batches:
            for at in range(0, batch.num_rows, most):
                number, first, m, bag = batch.slice(at, most).columns
                size = len(bag)
                lengths = np.array([len(b) // BAG.itemsize for b in bag.to_pylist()], np.int64)
                pairs = np.frombuffer(b"".join(bag.to_pylist()), BAG)
                word, times = pairs["word"].astype(np.int64), pairs["times"].astype(np.int64)
                owner = np.repeat(np.arange(size), lengths)
                worth = weights[word] * (1_000_000_000 * times // (1000 * times + 8 * m.to_numpy()[owner]))
                # One entry for each query that holds the word.
                many = held_by[word]
                inside = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
                query = holders[np.repeat(starts[word], many) + inside]
                scores = np.zeros(size * n, np.int64)
                np.add.at(scores, np.repeat(owner, many) * n + query, np.repeat(worth, many))
                scores = scores.reshape(size, n)
                row, query = np.nonzero(scores >= best.least)
                best.add(np.stack([query, scores[row, query], first.to_numpy()[row], number.to_numpy()[row]], 1))
        names = ["query", "score", "first", "class"]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in best.rows.T], names)

    return classes.select("class", "first", "m", "bag").mapInArrow(scored, "query bigint, score bigint, first bigint, class bigint")


def _search(documents: DataFrame, id_column: str, text_column: str, queries: Queries, k: int) -> DataFrame:
    spark = documents.sparkSession
    last = F.lit(2**63 - 1)
    found = materialise(bags(documents, id_column, text_column, queries))
    total = found.agg(F.count(F.lit(1)), F.sum("n_words")).first()
    n_documents, n_words = total[0], total[1] or 1
    counts = document_counts(found, len(queries.words))
    weights = np.array([math.floor(1000 * math.log((2 * n_documents + 2) / (2 * df + 1))) for df in counts.tolist()], np.int64)

    m = F.expr(f"100 - 90 + (90 * n_words * {n_documents}L) div {n_words}L")
    found = found.where("length(bag) > 0").select("id", "bag", m.alias("m")).withColumn("hash", F.xxhash64("bag", "m"))
    # Equal hashes group fast; equal bags and length figures make them one class.
    classes = found.groupBy("hash", "m", "bag").agg(F.coalesce(F.min("id"), last).cast("long").alias("first"))
    classes = materialise(classes.withColumn("class", F.monotonically_increasing_id()))
    best = best_classes(classes, queries, weights, k)
    order = Window.partitionBy("query").orderBy(F.desc("score"), "first", "class")
    # No document of a class ranked lower can be among the k best.
    best = best.withColumn("_r", F.row_number().over(order)).where(F.col("_r") <= k).select("query", "score", "class")

    best = materialise(best)
    winners = classes.join(best.select("class").distinct(), "class", "left_semi").select("class", "hash", "m", "bag")
    members = found.join(winners, ["hash", "m", "bag"]).select("class", "id")
    by_id = Window.partitionBy("class").orderBy(F.asc_nulls_last("id"))
    members = members.withColumn("_r", F.row_number().over(by_id)).where(F.col("_r") <= k).drop("_r")
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("id"))
    ranked = best.join(members, "class").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    names = spark.createDataFrame(pa.table({"query": pa.array(range(len(queries.ids)), pa.int64()), "query_id": pa.array(queries.ids)}))
    return ranked.join(names, "query").select("query_id", "rank", "id", "score")


def top_documents(documents: DataFrame, id_column: str, text_column: str, queries: DataFrame, k: int) -> DataFrame:
    """(query_id, rank, id, score) of the ``k`` best documents for each query, equal scores by ascending id.

    ``queries`` holds the columns ``query_id`` and ``text``. They are taken in
    blocks of bounded size, each against all documents; ids are integers.
    """
    size = queries.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = size // BLOCK_CHARS + 1
    parts = []
    for block in range(blocks):
        rows = queries.where(F.pmod(F.xxhash64("query_id"), F.lit(blocks)) == block).select("query_id", "text").toArrow()
        held = read_queries(list(zip(*(c.to_pylist() for c in rows.columns))))
        if held.words:
            parts.append(_search(documents, id_column, text_column, held, k))
    if not parts:
        return queries.sparkSession.createDataFrame([], "query_id bigint, rank int, id bigint, score bigint")
    found = parts[0]
    for part in parts[1:]:
        found = found.unionByName(part)
    return found
