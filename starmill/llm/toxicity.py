"""Score texts for toxicity with a small bidirectional recurrent network.

A word's input is the sum of a vector for the word and one for each short run of
its characters, so inflected and compounded forms of a term are recognised. A
gated recurrent network reads each window of words in both directions, and
attention pools its states into the window's score. All overlapping windows of
a text are scored; the text's own score weighs their mean and their greatest.

The network is trained in numpy on a bounded sample of labelled texts and then
sent to the tasks, which only multiply matrices.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.llm.tables import corpus_table, share_package, text_frame
from starmill.llm.words import ALNUM_LOWER, Block, all_words, inner_windows, mix, window_hashes, word_blocks

WINDOW, STRIDE = 64, 32
#: Rows of the vector table, size of a vector, and states in each direction.
ROWS, WIDTH, STATES = 1 << 16, 8, 8
CHARACTER_RUNS = (5, 6)
#: Labelled texts of each class that training takes at most.
SAMPLE_PER_CLASS = 1_000
EPOCHS, BATCH, RATE = 5, 256, 0.05


@dataclass
class Features:
    """The distinct words of a block: their table rows, and those of their character runs."""

    word: np.ndarray
    runs: list[tuple[np.ndarray, np.ndarray]]

    def inputs(self, table: np.ndarray) -> np.ndarray:
        total = table[self.word]
        for rows, counts in self.runs:
            some = counts > 0
            if some.any():
                total[some] += np.add.reduceat(table[rows], (np.cumsum(counts) - counts)[some])
        return total

    def add_gradient(self, gradient: np.ndarray, to: np.ndarray) -> None:
        rows = np.concatenate([self.word, *(r for r, _ in self.runs)])
        each = np.concatenate([gradient, *(np.repeat(gradient, c, axis=0) for _, c in self.runs)])
        for k in range(to.shape[1]):
            to[:, k] += np.bincount(rows, each[:, k], len(to))


def distinct_words(block: Block) -> tuple[Features, np.ndarray]:
    """Features of the block's distinct words, and the number of each word among them."""
    hashes, at, number = np.unique(block.hashes, return_index=True, return_inverse=True)
    size = block.end[at] - block.start[at]
    first = np.concatenate([[0], np.cumsum(size + 2)])
    # Each word stands between two marks.
    letters = np.zeros(first[-1], np.uint8)
    inside = np.ones(first[-1], bool)
    inside[first[:-1]] = inside[first[1:] - 1] = False
    shift = np.repeat(block.start[at] - (np.cumsum(size) - size), size)
    letters[inside] = block.data[np.arange(len(shift)) + shift]
    codes, runs = ALNUM_LOWER.code[letters], []
    for n in CHARACTER_RUNS:
        rows = mix(window_hashes(codes, n)[inner_windows(first, n)] + np.uint64(n)) & np.uint64(ROWS - 1)
        runs.append((rows.astype(np.int64), np.maximum(size + 3 - n, 0)))
    return Features((hashes & np.uint64(ROWS - 1)).astype(np.int64), runs), number


def word_windows(first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words of every overlapping window, -1 past a text's end, and the text of each window.

    A text without words has one empty window.
    """
    n = np.diff(first)
    count = 1 + np.maximum(0, -(-(n - WINDOW) // STRIDE))
    text = np.repeat(np.arange(len(n)), count)
    turn = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)
    at = (first[:-1][text] + turn * STRIDE)[:, None] + np.arange(WINDOW)
    return np.where(at < first[1:][text][:, None], at, -1), text


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Network:
    """Gated recurrent units in two directions with attention pooling."""

    def __init__(self, seed: int = 7):
        draw = np.random.default_rng(seed)

        def weights(*shape: int, scale: float) -> np.ndarray:
            return (draw.standard_normal(shape) * scale).astype(np.float32)

        self.weights = {
            "table": weights(ROWS, WIDTH, scale=0.05),
            "enter": weights(WIDTH, 2 * 3 * STATES, scale=0.4),
            "bias": np.zeros(2 * 3 * STATES, np.float32),
            "turn": weights(2, STATES, 3 * STATES, scale=0.3),
            "look": weights(2 * STATES, scale=0.3),
            "out": weights(2 * STATES, scale=0.3),
            "base": np.zeros(1, np.float32),
        }
        self.blend = np.array([0.0, 1.0, 0.0, 0.0])

    def run(self, entered: np.ndarray, windows: np.ndarray, keep: list | None = None) -> np.ndarray:
        """The score, before the sigmoid, of each window; ``entered`` holds each distinct word's gate inputs, zero last."""
        w, rows, states = self.weights, len(windows), []
        h = np.zeros((2, rows, STATES), np.float32)
        by_side = np.ascontiguousarray(entered.reshape(-1, 2, 3 * STATES).transpose(1, 0, 2))
        for t in range(WINDOW):
            x = np.stack([by_side[0][windows[:, t]], by_side[1][windows[:, WINDOW - 1 - t]]])
            u = h @ w["turn"]
            gates = _sigmoid(x[..., : 2 * STATES] + u[..., : 2 * STATES])
            z, r = gates[..., :STATES], gates[..., STATES:]
            new = np.tanh(x[..., 2 * STATES :] + r * u[..., 2 * STATES :])
            if keep is not None:
                keep.append((h, z, r, new, u[..., 2 * STATES :]))
            h = new + z * (h - new)
            states.append(h)
        both = np.stack(states)
        both = np.concatenate([both[:, 0], both[::-1, 1]], axis=-1)
        look = both @ w["look"]
        look[windows.T == len(entered) - 1] = -30
        share = np.exp(look - look.max(axis=0))
        share /= share.sum(axis=0)
        pooled = np.einsum("tb,tbs->bs", share, both)
        if keep is not None:
            keep.append((both, share, pooled))
        return pooled @ w["out"] + w["base"][0]

    def gradients(self, error: np.ndarray, windows: np.ndarray, kept: list, words: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of all weights but the table, and of ``words``, the summed vectors that entered."""
        w = self.weights
        both, share, pooled = kept.pop()
        g = {k: np.zeros_like(v) for k, v in w.items() if k != "table"}
        g["out"], g["base"] = error @ pooled, np.array([error.sum()], np.float32)
        d_pooled = error[:, None] * w["out"]
        d_look = share * np.einsum("tbs,bs->tb", both - pooled, d_pooled)
        g["look"] = np.einsum("tb,tbs->s", d_look, both)
        d_both = share[..., None] * d_pooled + d_look[..., None] * w["look"]
        d_states = np.stack([d_both[..., :STATES], d_both[::-1, :, STATES:]], axis=1)
        d_entered = np.zeros((2, len(words) + 1, 3 * STATES), np.float32)
        d_h = np.zeros_like(d_states[0])
        for t in reversed(range(WINDOW)):
            h, z, r, new, u_new = kept.pop()
            d = d_h + d_states[t]
            d_new = d * (1 - z) * (1 - new * new)
            d_z, d_r = d * (h - new) * z * (1 - z), d_new * u_new * r * (1 - r)
            d_x = np.concatenate([d_z, d_r, d_new], axis=-1)
            d_u = np.concatenate([d_z, d_r, d_new * r], axis=-1)
            g["turn"] += h.transpose(0, 2, 1) @ d_u
            d_h = d * z + d_u @ w["turn"].transpose(0, 2, 1)
            for side, at in enumerate((windows[:, t], windows[:, WINDOW - 1 - t])):
                order = np.argsort(at, kind="stable")
                starts = np.flatnonzero(np.diff(at[order], prepend=-1))
                d_entered[side][at[order][starts]] += np.add.reduceat(d_x[side][order], starts)
        flat = np.concatenate([d_entered[0], d_entered[1]], axis=-1)[:-1]
        g["enter"], g["bias"] = words.T @ flat, flat.sum(axis=0)
        g["words"] = flat @ w["enter"].T
        return g

    def enter(self, words: np.ndarray) -> np.ndarray:
        gates = words @ self.weights["enter"] + self.weights["bias"]
        return np.concatenate([gates, np.zeros((1, gates.shape[1]), np.float32)])

    def window_scores(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """The score of each window of the block, and its text."""
        windows, text = word_windows(block.first)
        if not len(block.hashes):
            return np.full(len(text), -30.0), text
        features, number = distinct_words(block)
        entered = self.enter(features.inputs(self.weights["table"]))
        numbers = np.append(number, len(entered) - 1)[windows]
        return np.concatenate([self.run(entered, part) for part in np.array_split(numbers, len(numbers) // 1024 + 1)]), text

    def summaries(self, block: Block) -> np.ndarray:
        """For each text: 1, the mean and greatest chance of its windows, and how long it is."""
        scores, text = self.window_scores(block)
        chance, n = _sigmoid(scores), np.bincount(text)
        starts = np.cumsum(n) - n
        mean, top = np.add.reduceat(chance, starts) / n, np.maximum.reduceat(chance, starts)
        return np.stack([np.ones(len(n)), mean, top, np.log(n)], axis=1)

    def text_scores(self, block: Block) -> np.ndarray:
        scores = _sigmoid(self.summaries(block) @ self.blend)
        return np.where(np.diff(block.first) > 0, scores, 0.0)


def train(texts: list[str], toxic: list[int], seed: int = 7) -> Network:
    """Fit a network: windows carry their text's label; every fifth text fits how a text's windows are weighed."""
    network, draw = Network(seed), np.random.default_rng(seed)
    labels = np.array(toxic, np.float32)
    aside = np.arange(len(texts)) % 5 == 4
    block = all_words(pa.array(texts, pa.string()), ALNUM_LOWER)
    if not len(block.hashes) or labels[~aside].min() == labels[~aside].max():
        network.blend = np.array([-3.0 if not labels.sum() > 0.5 * len(labels) else 3.0, 0, 0, 0])
        return network
    features, number = distinct_words(block)
    windows, text = word_windows(block.first)
    use = np.flatnonzero(~aside[text] & (windows[:, 0] >= 0))
    # A long text counts as much as a few windows, and both labels alike.
    weight = 1 / np.sqrt(np.bincount(text)[text])
    for label in (0, 1):
        own = use[labels[text[use]] == label]
        weight[own] /= weight[own].sum() / len(use) * 2
    squares = {k: np.full_like(v, 1e-6) for k, v in network.weights.items()}
    numbers = np.append(number, -1)[windows]
    for _ in range(EPOCHS):
        for part in np.array_split(draw.permutation(use), max(1, len(use) // BATCH)):
            seen, local = np.unique(numbers[part], return_inverse=True)
            local = local.reshape(len(part), WINDOW)
            if seen[0] < 0:
                seen, local = seen[1:], np.where(local == 0, len(seen) - 1, local - 1)
            own = _subset(features, seen)
            words, kept = own.inputs(network.weights["table"]), []
            score = network.run(network.enter(words), local, kept)
            error = ((_sigmoid(score) - labels[text[part]]) * weight[part] / len(part)).astype(np.float32)
            g = network.gradients(error, local, kept, words)
            g["table"] = np.zeros_like(network.weights["table"])
            own.add_gradient(g.pop("words"), g["table"])
            for k, v in g.items():
                squares[k] += v * v
                network.weights[k] -= RATE * v / np.sqrt(squares[k])
    chosen = np.flatnonzero(aside)
    if len(set(labels[chosen])) < 2:
        # Too few labelled texts to set some of both classes aside.
        chosen = np.arange(len(texts))
    summary = network.summaries(block)[chosen]
    network.blend = _logistic(summary, labels[chosen])
    return network


def _subset(features: Features, words: np.ndarray) -> Features:
    runs = []
    for rows, counts in features.runs:
        start = (np.cumsum(counts) - counts)[words]
        size = counts[words]
        runs.append((rows[np.repeat(start - (np.cumsum(size) - size), size) + np.arange(size.sum())], size))
    return Features(features.word[words], runs)


def _logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton steps with a small penalty."""
    w = np.zeros(x.shape[1])
    for _ in range(25):
        p = _sigmoid(x @ w)
        slope = x.T @ (p - y) + 0.05 * w
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.05 * np.eye(len(w)), slope)
    return w


def _scores(batches: Iterator[pa.RecordBatch], network: Broadcast) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in word_blocks(batch.column(1), ALNUM_LOWER):
            score = pa.array(network.value.text_scores(block), pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(block.row, len(block)), score], ["doc_id", "score"])


def _harmless(batches: Iterator[pa.RecordBatch], network: Broadcast, limit: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column(batch.schema.get_field_index("text"))
        scores = [network.value.text_scores(block) for block in word_blocks(texts, ALNUM_LOWER)]
        if scores:
            yield batch.filter(pa.array(np.concatenate(scores) < limit))


def keep_harmless(docs: DataFrame, network: Network, limit: float = 0.5) -> DataFrame:
    """The rows whose ``text`` scores below ``limit``, with all their columns; NULL and empty texts stay."""
    share_package(docs.sparkSession)
    sent = docs.sparkSession.sparkContext.broadcast(network)
    return docs.mapInArrow(partial(_harmless, network=sent, limit=limit), docs.schema)


def learned_network(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> Network:
    """Train on at most ``per_class`` labelled texts of each class, picked by a digest of their id."""
    texts = text_frame(docs, "doc_id", "text").where("doc_id IS NOT NULL")
    marked = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("toxic").cast("int").alias("toxic"))
    picked = [
        marked.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for label in (0, 1)
    ]
    rows = texts.join(F.broadcast(picked[0].union(picked[1])), "doc_id").orderBy(F.xxhash64("doc_id", F.lit(1)), "doc_id").toPandas()
    return train(rows["text"].tolist(), rows["toxic"].tolist())


def score_toxicity(docs: DataFrame, network: Network, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The chance that each text is toxic: (doc_id, score), a row for each input row.

    Only the text counts. NULL and empty texts, and those without a letter or
    digit, score 0. Rows may repeat; other columns are ignored.
    """
    share_package(docs.sparkSession)
    return text_frame(docs, id_col, text_col).mapInArrow(
        partial(_scores, network=docs.sparkSession.sparkContext.broadcast(network)), "doc_id long, score double"
    )


def held_out(doc_id: str = "doc_id"):
    """Whether an id belongs to the fifth of all ids that training never sees."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Every document's toxicity score and class, and whether training was barred from its label."""
    docs = corpus_table(spark, root, "documents")
    labels = corpus_table(spark, root, "labels").where(~held_out())
    return score_toxicity(docs, learned_network(docs, labels)).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
