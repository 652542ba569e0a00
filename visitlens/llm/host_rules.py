"""Quality rules for documents and for the hosts they come from.

A document is judged by its own text first. Rule failures are then counted per
host, each host's failure rate is shrunk towards the rate usual among hosts (an
empirical beta prior, so that a host with few documents isn't condemned by
them), and the documents of hosts that mostly fail are dropped with the rest.
"""

import math
from functools import reduce
from operator import mul

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitlens.operators.joins import join_small
from visitlens.workspace import materialise

#: Documents with fewer words fail.
LEAST_WORDS = 50
#: Documents with a larger share of their words in repeated three-word windows fail.
MOST_REPEATED = 0.5
#: Hosts whose shrunk failure rate is higher are dropped whole.
MOST_FAILING = 0.5
#: Documents that the prior weighs as much as, as long as the hosts don't tell.
USUAL_WEIGHT = 10.0
#: Weights tried for the prior, from 0.08 to 1,280 documents.
WEIGHTS = [USUAL_WEIGHT * 2 ** (i / 2) for i in range(-14, 15)]
#: Host verdicts, of some 100 bytes each, that may be sent to every executor.
HOSTS_BROADCAST = 100_000

SYMBOLS = b"#*$%&|<>"
STATS_TYPE = "struct<n_words: bigint, word_chars: bigint, n_symbols: bigint, n_dup_lines: bigint, n_repeat_words: bigint>"


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a three-word window found at least twice in the text."""
    if len(words) < 4:
        return 0
    numbers: dict[bytes, int] = {}
    ids = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    if len(numbers) == len(words):
        return 0
    size = len(numbers)
    pairs = ids[:-1] * size + ids[1:]
    if size > 2_000_000:  # three factors would overflow
        pairs = np.unique(pairs, return_inverse=True)[1]
    windows = pairs[:-1] * size + ids[2:]
    order = np.argsort(windows, kind="stable")
    same = windows[order[1:]] == windows[order[:-1]]
    again = np.zeros(len(words), dtype=bool)
    for found in (order[1:][same], order[:-1][same]):
        for shift in range(3):
            again[found + shift] = True
    return int(again.sum())


def text_stats(text: str | None) -> tuple[int, int, int, int, int]:
    """Words, code points in words, symbols, lines seen before, and repeated words of one text."""
    if not text:
        return 0, 0, 0, 0, 0
    raw = text.encode()
    words = raw.split()  # bytes split at ASCII white space only
    lines = [line for line in raw.split(b"\n") if line.strip()]
    return (
        len(words),
        len(b"".join(words).decode()),
        len(raw) - len(raw.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
    )


def stats(text: Column) -> Column:
    """``text_stats`` of a text column, as a struct; all zero for null and empty texts."""

    @F.arrow_udf(STATS_TYPE)
    def measured(texts: pa.Array) -> pa.Array:
        rows = np.array([text_stats(t.as_py()) for t in texts], dtype=np.int64).reshape(-1, 5)
        names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
        return pa.StructArray.from_arrays([pa.array(rows[:, i]) for i in range(5)], names)

    return measured.asNondeterministic()(text)


def fails(stats: Column) -> Column:
    """Whether a document's own text fails: too short, or mostly repeated."""
    few = stats["n_words"] < LEAST_WORDS
    return few | (stats["n_repeat_words"] > MOST_REPEATED * stats["n_words"])


def _log_gamma(x: Column) -> Column:
    """Logarithm of the gamma function, less half that of 2 pi, by Stirling's series from x + 8 on."""
    z = x + 8
    return (z - 0.5) * F.log(z) - z + 1 / (12 * z) - 1 / (360 * z * z * z) - F.log(reduce(mul, [x + i for i in range(8)]))


def prior_weight(hosts: DataFrame, mean: float) -> float:
    """The number of documents that a beta prior of this mean weighs as much as, from ``documents`` and ``failures``.

    The likeliest of WEIGHTS, given how many documents of each host fail: chance
    alone spreads the rates of small hosts, which says nothing about the prior.
    Weights far from the usual one need more hosts to speak for them.
    """
    if not 0 < mean < 1:
        return USUAL_WEIGHT
    alike = hosts.where(F.col("documents") > 1).groupBy("documents", "failures").agg(F.count(F.lit(1)).alias("_hosts"))
    tried = alike.withColumn("_weight", F.explode(F.array(*map(F.lit, WEIGHTS))))
    weight, documents, failures = F.col("_weight"), F.col("documents"), F.col("failures")
    failing, passing = weight * mean, weight * (1 - mean)
    likelihood = (
        _log_gamma(failures + failing) - _log_gamma(failing)
        + _log_gamma(documents - failures + passing) - _log_gamma(passing)
        - _log_gamma(documents + weight) + _log_gamma(weight)
    )
    found = dict(tried.groupBy("_weight").agg(F.sum(F.col("_hosts") * likelihood)).collect())  # one row for each weight
    return max(WEIGHTS, key=lambda w: found.get(w, 0.0) - math.log(w / USUAL_WEIGHT) ** 2 / 2)


def host_verdicts(judged: DataFrame) -> DataFrame:
    """``host``, its documents, its shrunk ``fail_rate`` and ``host_kept``, from rows of ``host`` and ``failed``.

    The prior is a beta distribution with the mean of the hosts' failure rates
    and the weight that explains their failures best. Hosts are dropped only if
    their own documents mostly fail too. Documents without a host form no group.
    """
    hosts = (
        judged.where(F.col("host").isNotNull())
        .groupBy("host")
        .agg(F.count(F.lit(1)).alias("documents"), F.sum(F.col("failed").cast("long")).alias("failures"))
    )
    hosts = materialise(hosts)  # measured once, read three times
    rate = F.col("failures") / F.col("documents")
    mean = hosts.agg(F.avg(rate)).first()[0] or 0.0
    weight = prior_weight(hosts, mean)
    shrunk = (F.col("failures") + mean * weight) / (F.col("documents") + weight)
    kept = (shrunk <= MOST_FAILING) | (rate <= MOST_FAILING)
    return hosts.select("host", "documents", shrunk.alias("fail_rate"), kept.alias("host_kept"))


def join_verdicts(rows: DataFrame, host: str, verdicts: DataFrame) -> DataFrame:
    """``rows`` with ``_host_kept``: true where the host is kept or unknown."""
    small = verdicts.where(~F.col("host_kept")).select(F.col("host").alias("_host"), F.lit(False).alias("_bad_host"))
    joined = join_small(rows, small, F.col(host) == F.col("_host"), "left", HOSTS_BROADCAST)
    return joined.withColumn("_host_kept", F.isnull("_bad_host")).drop("_host", "_bad_host")


def judge(documents: DataFrame, keys: list[str], text: str, host: str) -> DataFrame:
    """``keys``, the text's stats, ``base_failed``, and ``kept`` after the host's verdict."""
    measured = documents.select(*keys, F.col(host).alias("_from"), stats(F.col(text)).alias("_stats"))
    measured = materialise(measured.withColumn("base_failed", fails(F.col("_stats"))))
    verdicts = host_verdicts(measured.select(F.col("_from").alias("host"), F.col("base_failed").alias("failed")))
    joined = join_verdicts(measured, "_from", verdicts)
    return joined.select(*keys, "_stats.*", "base_failed", (~F.col("base_failed") & F.col("_host_kept")).alias("kept"))


def keep_good(documents: DataFrame, text: str, host: str) -> DataFrame:
    """The documents, with their own columns, that pass both their own rules and their host's.

    Texts are measured in both passes, for the hosts and for the documents:
    reading them again costs less than writing or shuffling them.
    """
    columns = documents.columns
    documents = documents.toDF(*[f"c{i}" for i in range(len(columns))])  # so that no column clashes with those added here
    text, host = (documents.columns[columns.index(name)] for name in (text, host))
    measured = documents.withColumn("_stats", stats(F.col(text)))  # a column of its own, so that it is measured once
    verdicts = host_verdicts(measured.select(F.col(host).alias("host"), fails(F.col("_stats")).alias("failed")))
    joined = join_verdicts(measured, host, verdicts)
    return joined.where(~fails(F.col("_stats")) & F.col("_host_kept")).select(*documents.columns).toDF(*columns)
