"""Toxic passages of whole texts, and a calibrated score for each text.

Words are weighed by how much more often toxic documents hold them, with
Dirichlet priors: a rare word leans on its beginning, as related words share one,
and a rare beginning on a shorter one. A
linear scan over a text's word scores then finds every maximal-scoring passage.
Extreme-value statistics say how often clean text of the same length would hold
such a passage by chance, which turns the passages into one probability.
"""

import math
import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitlens.workspace import materialise

#: Lengths of the word beginnings that are weighed; a shorter word counts whole, with a dollar sign as its end.
BEGINNINGS = (4, 6, 8)
#: Labelled documents that are learned from, about, if there are more; their ids and weights go to every executor.
TRAINING_DOCUMENTS = 200_000
#: Documents that the prior weighs as much as.
PRIOR_DOCUMENTS = 20.0
#: What each word without a score of its own takes from a passage; words that score less count as such.
WORD_COST = 1.0
#: A scored word is at least this share of the toxic documents' words, so at most a million or so have scores.
LEAST_SHARE = 1e-6
#: And in at least so many different toxic documents.
LEAST_DOCUMENTS = 3.0
SHARE_IF_UNKNOWN = 0.1
#: Words whose scores a worker remembers before it starts afresh.
CACHE_WORDS = 400_000

WORD = re.compile(r"[^\W\d_]+")
RESULT_TYPE = "struct<score: double, passages: array<struct<start: int, end: int, score: double>>>"


class Model(NamedTuple):
    """Scores of words' beginnings, of which the longest known one counts; ``decay`` and ``share`` calibrate passages."""

    scores: dict[str, float]
    decay: float
    share: float


def ladder(word: str) -> list[str]:
    """A word's beginnings, shortest first."""
    whole = word + "$"
    return list(dict.fromkeys(whole[:n] for n in BEGINNINGS))


def units(texts: pa.Array) -> pa.Array:
    """The distinct beginnings of a text's words."""
    found = (set(WORD.findall((t or "").lower())) for t in texts.to_pylist())
    return pa.array([list({u for w in words for u in ladder(w)}) for words in found], pa.list_(pa.string()))


#: Odd factors that make independent hashes of one.
HASHES = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB], np.uint64)


def signed(texts: pa.Array) -> pa.Array:
    """A text's number of words and a signature that most near copies of it share, and hardly any other text.

    The smallest hash of any two neighbouring words seldom changes with a few
    words, but other texts may have it too; they don't share several such hashes.
    """
    rows = []
    for text in texts.to_pylist():
        words = WORD.findall((text or "").lower())
        pairs = {a + " " + b for a, b in zip(words, words[1:])} or set(words)
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, pairs), np.uint64, len(pairs))
        smallest = b"".join((hashes * by ^ hashes >> np.uint64(32)).min().tobytes() for by in HASHES) if pairs else b""
        rows.append({"signature": xxhash.xxh64_intdigest(smallest) >> 1, "n_words": len(words)})
    return pa.array(rows, pa.struct([("signature", pa.int64()), ("n_words", pa.int64())]))


def fit(documents: DataFrame, labels: DataFrame) -> Model:
    """Learn from ``documents`` (``id``, ``text``) by ``labels`` (``id``, ``toxic``: 0 or 1; others take no part).

    Copies of a document count as one document together. Without toxic or clean
    rows no word has a score.
    """
    signature = F.arrow_udf(signed, "struct<signature: bigint, n_words: bigint>")
    beginnings = F.arrow_udf(units, "array<string>")
    labels = labels.where(F.col("toxic").isin(0, 1))
    share = min(1.0, TRAINING_DOCUMENTS / max(1, labels.count()))
    labels = labels.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < share * 1_000_000)
    known = documents.join(F.broadcast(labels), "id").select("id", "toxic", signature(F.col("text")).alias("_s"))
    known = materialise(known.select("id", "toxic", "_s.*"))
    copies = known.groupBy("signature", "toxic").agg((1 / F.count(F.lit(1))).alias("weight"))
    weights = materialise(known.join(copies, ["signature", "toxic"]).select("id", "toxic", "n_words", "weight"))
    toxic = F.col("toxic") == 1
    totals = weights.agg(
        F.sum(F.when(toxic, F.col("weight"))),
        F.sum(F.when(~toxic, F.col("weight"))),
        F.sum(F.when(toxic, F.col("weight") * F.col("n_words"))),
        F.sum(F.when(~toxic, F.col("weight") * F.col("n_words"))),
    ).first()
    toxic_documents, clean_documents, toxic_words, clean_words = (float(t or 0) for t in totals)
    if not toxic_documents or not clean_documents:
        return Model({}, 1.0, float(toxic_documents > 0) if toxic_documents or clean_documents else SHARE_IF_UNKNOWN)
    share = toxic_documents / (toxic_documents + clean_documents)

    weights = F.broadcast(weights.select("id", "toxic", "weight").distinct())
    counted = documents.join(weights, "id").select("toxic", F.col("weight").cast("float"), F.explode(beginnings(F.col("text"))).alias("unit"))
    bad = F.sum(F.when(toxic, F.col("weight")).otherwise(F.lit(0).cast("float")))
    counted = counted.groupBy("unit").agg(bad.alias("bad"), F.sum("weight").alias("all"))
    enough = max(LEAST_DOCUMENTS, LEAST_SHARE * toxic_words)
    least = 1 / (1 + math.exp(-(math.log(share / (1 - share)) + WORD_COST)))  # no prior lifts a smaller share over the cost
    counted = materialise(counted.where(F.col("all") >= enough))
    listed = counted.where((F.col("bad") >= enough) & (F.col("bad") >= least * F.col("all")))
    rows = {r["unit"]: (r["bad"], r["all"]) for r in listed.collect()}
    # Longer units below a listed one that clean text holds after all.
    shorter = F.explode(F.array(*[F.substring("unit", 1, n) for n in BEGINNINGS])).alias("_listed")
    others = counted.where(F.col("bad") < least * F.col("all")).select("*", shorter)
    above = F.broadcast(listed.select(F.col("unit").alias("_listed")))  # as bounded as the list collected before
    others = others.where("unit != _listed").join(above, "_listed", "left_semi").select("unit", "bad", "all").distinct()
    rows |= {r["unit"]: (r["bad"], r["all"]) for r in others.collect()}

    usual = math.log(share / (1 - share))
    rates: dict[str, float] = {}
    scores: dict[str, float] = {}
    by_chance = []
    for unit in sorted(rows, key=lambda u: (len(u), u)):
        bad, every = rows[unit]
        prior = next((rates[unit[:n]] for n in reversed(BEGINNINGS) if n < len(unit) and unit[:n] in rates), share)
        rates[unit] = rate = (bad + PRIOR_DOCUMENTS * prior) / (every + PRIOR_DOCUMENTS)
        score = math.log(rate / (1 - rate)) - usual
        scores[unit] = score if score > WORD_COST else 0.0
        if scores[unit]:
            by_chance.append((score, every - bad))
    spare = 1 / max(1, len(by_chance))  # one more chance meeting, shared by all
    return Model(scores, _decay([(s, (max(0.0, n) + spare) / (clean_words + 1)) for s, n in by_chance]), share)


def _decay(by_chance: list[tuple[float, float]]) -> float:
    """The rate at which passages of clean text thin out with their score.

    It is the positive root of sum(p * exp(rate * score)) = 1 over the scores of
    clean text's words, found by bisection.
    """
    if not by_chance:
        return 1.0
    scores, shares = np.array(by_chance).T
    low, high = 0.0, 50.0 / scores.max()
    for _ in range(60):
        rate = (low + high) / 2
        total = (shares * np.exp(rate * scores)).sum() + max(0.0, 1 - shares.sum()) * math.exp(-rate * WORD_COST)
        low, high = (rate, high) if total < 1 else (low, rate)
    return max(low, 1e-3)


def passages(positions: list[int], scores: list[float]) -> list[tuple[int, int, float]]:
    """All maximal-scoring passages as (first word, end, score), in time linear in the scored words.

    Every word between two scored ones costs WORD_COST. Each passage in hand
    keeps the total before and after it; a new one joins those it would raise.
    """
    found: list[tuple[int, int, float, float, int]] = []  # first, end, totals, the nearest that starts lower
    total, last = 0.0, -1
    for at, score in zip(positions, scores):
        total -= WORD_COST * (at - last - 1)
        first, before, last = at, total, at
        total += score
        while True:
            # The nearest earlier passage that starts from a lower total.
            j = len(found) - 1
            while j >= 0 and found[j][2] >= before:
                j = found[j][4]
            if j < 0 or found[j][3] >= total:
                found.append((first, at + 1, before, total, j))
                break
            first, before = found[j][0], found[j][2]
            del found[j:]
    return [(a, b, after - before) for a, b, before, after, _ in found]


class Scorer(dict):
    """Scores of the words met so far; zero for words without one."""

    def __init__(self, model: Model):
        self.model = model

    def __missing__(self, word: str) -> float:
        if len(self) >= CACHE_WORDS:
            self.clear()
        scores = self.model.scores
        score = self[word] = next((scores[u] for u in reversed(ladder(word)) if u in scores), 0.0)
        return score

    def judge(self, text: str) -> tuple[float, list[dict]]:
        """The probability that a text is toxic, and its significant passages in characters."""
        share, text = self.model.share, text.lower() if len(text.lower()) == len(text) else text
        words = WORD.findall(text)
        bad = {w for w in set(words) if self[w]}
        if not bad:
            return share * 0.5, []
        at = [i for i, w in enumerate(words) if w in bad]
        found = sorted(((self.model.decay * s, a, b) for a, b, s in passages(at, [self[words[i]] for i in at])), reverse=True)
        # Clean text of n words has r such passages by chance n**r / r! * exp(-their scores) times.
        surprise = np.cumsum([s - math.log(len(words)) + math.log(r) for r, (s, *_) in enumerate(found, 1)])
        best = int(surprise.argmax()) + 1
        evidence = max(0.0, float(surprise[best - 1]))
        kept = sorted((a, b, s) for s, a, b in found[:best]) if evidence else []
        odds = math.log(max(share, 1e-9) / max(1 - share, 1e-9)) + evidence
        spans = [m.span() for m in WORD.finditer(text)] if kept else []
        return 1 / (1 + math.exp(-min(odds, 700))), [{"start": spans[a][0], "end": spans[b - 1][1], "score": e} for a, b, e in kept]


def judged(text: Column, model: Model) -> Column:
    """Each text's ``score`` from 0 to 1 and its ``passages``, with the evidence in each; null texts count as empty."""

    scorer = Scorer(model)

    @F.arrow_udf(RESULT_TYPE)
    def scored(texts: pa.Array) -> pa.Array:
        found = [scorer.judge(t or "") for t in texts.to_pylist()]
        passage = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())])
        fields = [pa.array([s for s, _ in found], pa.float64()), pa.array([p for _, p in found], pa.list_(passage))]
        return pa.StructArray.from_arrays(fields, ["score", "passages"])

    return scored.asNondeterministic()(text)
