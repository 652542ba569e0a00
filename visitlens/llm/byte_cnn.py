"""A small convolutional network over bytes that rates the quality of texts.

A document is read whole, as overlapping chunks of bytes. Learned filters slide
over each chunk, and their strongest answers describe it. Learned traits, such
as few different answers in a chunk that repeats itself, are sums over such
answers; their strongest values in the document are combined into one
probability. Training and scoring are plain numpy.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitlens.workspace import materialise

#: Bytes between a filter's positions; it sees twice as many.
STRIDE = 2
#: Positions in a chunk; neighbouring chunks overlap by STRIDE bytes or more.
POSITIONS = 32
CHUNK = (POSITIONS + 1) * STRIDE
CHANNELS, FILTERS, TRAITS = 6, 24, 8

#: Labelled documents that training uses at most, half of them from each class, each with its whole text.
TRAINING_DOCUMENTS = 3000
EPOCHS, BATCH, RATE = 12, 64, 0.02
#: Chunks whose answers are computed together.
TOGETHER = 2000


class Network(NamedTuple):
    """``bytes`` gives each byte's channels, ``filters`` and ``traits`` are sums over them, ``weights`` and ``offset`` the verdict."""

    bytes: np.ndarray
    filters: np.ndarray
    traits: np.ndarray
    weights: np.ndarray
    offset: np.ndarray


def chunks(text: str | None, shift: int = 0) -> np.ndarray:
    """Chunks that cover a text, the first at its start and the last at its end, those between moved by ``shift`` bytes.

    A text that is shorter than a chunk is filled up with zero bytes.
    """
    data = np.frombuffer((text or "").encode(), dtype=np.uint8)
    if len(data) <= CHUNK:
        return np.pad(data, (0, CHUNK - len(data)))[None]
    last = len(data) - CHUNK
    between = np.arange(shift or POSITIONS * STRIDE, last, POSITIONS * STRIDE)
    return np.lib.stride_tricks.sliding_window_view(data, CHUNK)[np.concatenate([[0], between, [last]])]


def answers(net: Network, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each filter's strongest answer in each chunk, and the position that gave it."""
    top, where = np.empty((len(data), FILTERS), np.float32), np.empty((len(data), FILTERS), np.int64)
    half = STRIDE * CHANNELS
    for at in range(0, len(data), TOGETHER):
        seen = net.bytes[data[at : at + TOGETHER]].reshape(-1, half)
        # A filter's halves are applied to every group of STRIDE bytes once, and added where they meet.
        left, right = ((seen @ part).reshape(-1, POSITIONS + 1, FILTERS) for part in (net.filters[:half], net.filters[half:]))
        both = left[:, :-1] + right[:, 1:]
        where[at : at + TOGETHER] = both.argmax(axis=1)
        top[at : at + TOGETHER] = both.max(axis=1)
    return top, where


def slopes(net: Network, data: np.ndarray, begins: np.ndarray, labels: np.ndarray) -> Network:
    """How the mean loss of documents changes with each number of the network.

    ``data`` holds the documents' chunks one after another, from ``begins`` on.
    Only chunks with a document's strongest trait, and there only the positions
    with the strongest answers, have a part in the result.
    """
    top, where = answers(net, data)
    found = top @ net.traits
    ends = np.append(begins[1:], len(data))
    winner = np.stack([a + found[a:b].argmax(axis=0) for a, b in zip(begins, ends)])  # document, trait
    strongest = np.take_along_axis(found, winner, axis=0)
    error = ((_probability(net, strongest) - labels) / len(labels)).astype(np.float32)
    to_trait = error[:, None] * net.weights
    to_traits = np.einsum("dt,dtf->ft", to_trait, top[winner])
    rows, own = np.unique(winner, return_inverse=True)
    shares = np.zeros((len(rows), TRAITS), np.float32)
    np.add.at(shares, (own.reshape(winner.shape), np.arange(TRAITS)), to_trait)
    to_answer = shares @ net.traits.T  # chunk, filter
    places = where[rows][:, :, None] * STRIDE + np.arange(2 * STRIDE)
    read = data[rows[:, None, None], places]  # chunk, filter, byte
    to_filters = np.einsum("cf,cfx->xf", to_answer, net.bytes[read].reshape(len(rows), FILTERS, -1))
    to_seen = (to_answer[:, :, None] * net.filters.T).reshape(-1, CHANNELS)
    to_bytes = np.stack([np.bincount(read.ravel(), to_seen[:, c], 256) for c in range(CHANNELS)], axis=1)
    return Network(to_bytes, to_filters, to_traits, strongest.T @ error, error.sum(keepdims=True))


def _probability(net: Network, strongest: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip((strongest @ net.weights + net.offset).astype(np.float64), -500, 500)))


def train(texts: list[str | None], labels: np.ndarray, share: float) -> Network:
    """Fit to whole texts by Adam; each pass cuts them into chunks at other places.

    ``share`` is the usual share of label 1; training sees both labels equally
    often, and the offset is corrected for it afterwards.
    """
    rng = np.random.default_rng(0)
    draw = lambda *shape, by=1.0: (rng.normal(size=shape) * by).astype(np.float32)
    wide = 2 * STRIDE * CHANNELS
    net = Network(draw(256, CHANNELS, by=0.5), draw(wide, FILTERS, by=wide**-0.5), draw(FILTERS, TRAITS, by=FILTERS**-0.5), draw(TRAITS, by=0.1), np.zeros(1, np.float32))
    first, second = ([np.zeros_like(p) for p in net] for _ in range(2))
    step = 0
    for epoch in range(EPOCHS):
        shuffled = rng.permutation(len(labels))
        for at in range(0, len(labels), BATCH):
            chosen = shuffled[at : at + BATCH]
            cut = [chunks(texts[d], int(rng.integers(POSITIONS * STRIDE))) for d in chosen]
            sizes = np.array([len(c) for c in cut])
            found = slopes(net, np.concatenate(cut), np.cumsum(sizes) - sizes, labels[chosen])
            step += 1
            rate = RATE * (1 - epoch / EPOCHS)
            for value, slope, m, v in zip(net, found, first, second):
                m += 0.1 * (slope - m)
                v += 0.001 * (slope**2 - v)
                value -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    balance = labels.mean()
    net.offset[:] += np.log(share / (1 - share)) - np.log(balance / (1 - balance))
    return net


def fit(documents: DataFrame, labels: DataFrame) -> Network | float:
    """Learn from ``documents`` (``id``, ``text``) by ``labels`` (``id``, ``label``: 0 or 1; others take no part).

    Training uses the whole texts of at most TRAINING_DOCUMENTS rows, chosen by
    hashes of their ids, which are brought to the driver. With one label only,
    the result is that label.
    """
    known = materialise(labels.where(F.col("label").isin(0, 1)).join(documents.select("id"), "id").select("id", "label"))
    counts = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    if len(counts) < 2:
        return float(next(iter(counts), 1))
    order = F.xxhash64(F.col("id").cast("string"), F.lit("sample"))
    halves = [known.where(F.col("label") == k).orderBy(order, "id").limit(TRAINING_DOCUMENTS // 2).collect() for k in (0, 1)]
    sample = known.sparkSession.createDataFrame([tuple(r) for half in halves for r in half], known.schema).distinct()

    rows = documents.join(F.broadcast(sample), "id").select("id", "label", F.coalesce("text", F.lit("")).alias("text")).collect()
    rows.sort(key=lambda r: (r["id"], r["text"]))
    return train([r["text"] for r in rows], np.array([r["label"] for r in rows], np.float32), counts[1] / sum(counts.values()))


def score_texts(net: Network, texts: list[str | None]) -> np.ndarray:
    """The probability of label 1 for each text, from all of its chunks."""
    scores = np.empty(len(texts))
    run: list[np.ndarray] = []
    done = held = 0
    for number, text in enumerate(texts, 1):
        run.append(chunks(text))
        held += len(run[-1])
        if held >= TOGETHER or number == len(texts):
            sizes = np.array([len(c) for c in run])
            found = answers(net, np.concatenate(run))[0] @ net.traits
            scores[done:number] = _probability(net, np.maximum.reduceat(found, np.cumsum(sizes) - sizes, axis=0))
            run, done, held = [], number, 0
    return scores


def quality(text: Column, network: Network | float) -> Column:
    """The probability of label 1 for a text column; null texts count as empty."""
    if isinstance(network, float):
        return F.lit(network)

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        return pa.array(score_texts(network, texts.to_pylist()))

    return scored.asNondeterministic()(text)
