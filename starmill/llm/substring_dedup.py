"""Remove long passages that occur more than once in a corpus, found by counting windows that recompression picks.

Recompression rewrites a word sequence in rounds: first each run of one symbol,
then each pair whose left symbol belongs to one half of the alphabet and right
symbol to the other, becomes a new symbol. A new symbol's name is a fingerprint
of what it replaces, so names agree over the whole corpus without a table of
them. How a stretch is rewritten depends only on the symbols next to it; hence
two equal passages get the same symbols except near their ends.

In each window of words, the smallest-named of the symbols that its own words
settle marks a place; equal windows have it at the same distance from their
start. The half window of words beside that place represents the window, and one
representative serves many windows. Spark counts the representatives over the
corpus. Windows whose representative occurs once cannot repeat; the others are
compared by a fingerprint of all their words.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from starmill.llm.members import maybe_members, member_filter
from starmill.llm.tables import Workspace, corpus_table
from starmill.llm.words import SPACED, Block, inner_windows, mix, window_hashes, word_blocks

#: Rounds of rewriting; each makes symbols about a third longer.
ROUNDS = 3
_RUN, _PAIR = np.uint64(0xA0761D6478BD642F), np.uint64(0xE7037ED1A0B428DB)
NO_SYMBOL = np.uint64(0)


class Symbols:
    """The symbols of a block of texts, with the words that settle each: from ``low`` up to ``high``."""

    def __init__(self, block: Block):
        self.name = block.hashes
        self.low = np.arange(len(self.name))
        self.high = self.low + 1
        self.text = block.text_of_word()
        self.first = block.first

    def _neighbours(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Whether the next symbol is in the same text, and how far knowing either neighbour reaches.

        At the edge of a text that is past its last word, where no window reaches.
        """
        joined = self.text[1:] == self.text[:-1]
        before, after = self.first[self.text] - 1, self.first[self.text + 1] + 1
        before[1:][joined], after[:-1][joined] = self.low[:-1][joined], self.high[1:][joined]
        return joined, before, after, self.name

    def name_runs(self) -> None:
        joined, before, after, name = self._neighbours()
        opens = np.ones(len(name), bool)
        opens[1:] = ~(joined & (name[1:] == name[:-1]))
        start = np.flatnonzero(opens)
        size = np.diff(np.append(start, len(name)))
        last = start + size - 1
        self.name = np.where(size > 1, mix(name[start] + _RUN * size.astype(np.uint64)), name[start])
        self.low, self.high, self.text = before[start], after[last], self.text[start]

    def name_pairs(self, turn: int) -> None:
        joined, before, after, name = self._neighbours()
        right = (mix(name + np.uint64(turn)) >> np.uint64(63)).astype(bool)
        pair = np.zeros(len(name), bool)
        pair[:-1] = joined & ~right[:-1] & right[1:]
        tail = np.zeros(len(name), bool)
        tail[1:] = pair[:-1]
        new = name.copy()
        at = np.flatnonzero(pair)
        new[at] = mix(name[at] * _PAIR + mix(name[at + 1]))
        low = np.where(pair | ~right, self.low, before)
        high = np.where(right, self.high, after)
        high[at] = self.high[at + 1]
        self.name, self.low, self.high, self.text = new[~tail], low[~tail], high[~tail], self.text[~tail]


def recompress(block: Block, rounds: int = ROUNDS) -> Symbols:
    symbols = Symbols(block)
    if len(symbols.name):
        for turn in range(rounds):
            symbols.name_runs()
            symbols.name_pairs(turn)
    return symbols


def representatives(symbols: Symbols, at: np.ndarray, window: int) -> np.ndarray:
    """For the window starting at each word of ``at``: its smallest-named settled symbol, the leftmost of equals, or -1."""
    name = symbols.name
    first = np.searchsorted(symbols.low, at)
    count = np.searchsorted(symbols.high, at + window, "right") - first
    chosen = np.full(len(at), -1)
    best, span = np.arange(len(name)), 1
    while span <= max(0, int(count.max(initial=0))):
        rows = np.flatnonzero((count >= span) & (count < 2 * span))
        a, b = best[first[rows]], best[first[rows] + count[rows] - span]
        chosen[rows] = np.where(name[b] < name[a], b, a)
        if len(best) > span:
            a, b = best[:-span], best[span:]
            best = np.where(name[b] < name[a], b, a)
        span *= 2
    return chosen


def marked_stretches(block: Block, at: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """For the window starting at each word of ``at``: where its representative half starts, or -1, and all halves' fingerprints."""
    half = window // 2
    symbols = recompress(block)
    chosen = representatives(symbols, at, window)
    if not len(at):
        return chosen, np.zeros(0, np.uint64)
    place = symbols.low[chosen]
    # One side of the place always has half a window of words.
    start = np.where(place - at >= half, place - half, place)
    return np.where(chosen < 0, -1, start), window_hashes(block.hashes, half)


def _stretch_counts(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [np.zeros(0, np.uint64)]
        for block in word_blocks(batch.column(0), SPACED):
            start, names = marked_stretches(block, inner_windows(block.first, window), window)
            start = np.unique(start)
            found.append(names[start[start >= 0]])
        names, times = np.unique(np.concatenate(found), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(names.view(np.int64)), pa.array(times)], ["name", "times"])


def _lists(values: np.ndarray, owner: np.ndarray, n: int) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(n + 1)), pa.int32()), pa.array(values))


def _open_windows(batches: Iterator[pa.RecordBatch], members: Broadcast, window: int) -> Iterator[pa.RecordBatch]:
    """Each text's windows that may repeat.

    ``repeated`` starts are already known to repeat from this batch alone, and
    one fingerprint of each such window (``seen``) tells other batches; ``asked``
    windows are new to this batch.
    """
    for batch in batches:
        hashes, starts, owners = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for block in word_blocks(batch.column(1), SPACED):
            at = inner_windows(block.first, window)
            half, names = marked_stretches(block, at, window)
            shared = maybe_members(members.value, names)
            maybe = (half < 0) | shared[half] if len(at) else np.zeros(0, bool)
            at = at[maybe]
            text = np.searchsorted(block.first, at, "right") - 1
            hashes.append(window_hashes(block.hashes, window)[at])
            starts.append(at - block.first[text])
            owners.append(text + block.row)
        hashed, start, owner = np.concatenate(hashes), np.concatenate(starts).astype(np.int32), np.concatenate(owners)
        order = np.argsort(hashed, kind="stable")
        opens = np.ones(len(order), bool)
        opens[1:] = hashed[order][1:] != hashed[order][:-1]
        alone, once = np.zeros(len(order), bool), np.zeros(len(order), bool)
        alone[order] = opens & np.append(opens[1:], True)
        once[order] = opens
        told, n = once & ~alone, len(batch)
        yield pa.RecordBatch.from_arrays(
            [
                batch.column(0),
                _lists(start[~alone], owner[~alone], n),
                _lists(hashed[told].view(np.int64), owner[told], n),
                _lists(hashed[alone].view(np.int64), owner[alone], n),
                _lists(start[alone], owner[alone], n),
            ],
            ["row", "repeated", "seen", "asked", "starts"],
        )


def _cut(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        carried = batch.columns[4:]
        found = [np.asarray(c.flatten()) for c in (batch.column(2), batch.column(3))]
        first = [np.concatenate([[0], np.cumsum(np.asarray(c.value_lengths().fill_null(0)))]) for c in (batch.column(2), batch.column(3))]
        for block in word_blocks(batch.column(1), SPACED):
            change = np.zeros(len(block.hashes) + 1, np.int64)
            for values, at in zip(found, first, strict=True):
                own = at[block.row : block.row + len(block) + 1]
                start = values[own[0] : own[-1]] + np.repeat(block.first[:-1], np.diff(own))
                np.add.at(change, start, 1)
                np.add.at(change, start + window, -1)
            kept = np.cumsum(change[:-1]) == 0
            texts, removed = [], []
            for i in range(len(block)):
                low, high = block.first[i], block.first[i + 1]
                keep = kept[low:high]
                removed.append(int(high - low - keep.sum()))
                data = block.data[block.offsets[i] : block.offsets[i + 1]].tobytes()
                if removed[-1]:
                    zero = block.offsets[i]
                    # Whole stretches between removed passages, with their white space.
                    edge = np.flatnonzero(np.diff(np.concatenate([[False], keep, [False]]).astype(np.int8)))
                    data = b"\n".join(
                        data[block.start[low + a] - zero : block.end[low + b - 1] - zero]
                        for a, b in zip(edge[::2], edge[1::2], strict=True)
                    )
                texts.append(data)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).slice(block.row, len(block)),
                    pa.array(np.diff(block.first), pa.int64()),
                    pa.array(removed, pa.int64()),
                    pa.array(texts, pa.binary()).cast(pa.string()),
                    *(c.slice(block.row, len(block)) for c in carried),
                ],
                ["doc_id", "n_words", "n_removed", "kept", *batch.schema.names[4:]],
            )


def remove_repeats(
    docs: DataFrame,
    work: Workspace,
    window: int = 35,
    id_col: str = "doc_id",
    text_col: str = "text",
    carried: Sequence[str] = (),
) -> DataFrame:
    """Cut from every text each word in a window of ``window`` words that also starts elsewhere.

    Elsewhere may be in the same text; all occurrences are judged on the input and
    all are cut. Returns (doc_id, n_words, n_removed, kept) for every input row:
    ``kept`` is the text as it was if nothing was cut, else its remaining
    stretches, joined by line breaks. Words are split at white space and compared
    as written. Texts shorter than a window, empty and NULL texts lose nothing.
    Rows that repeat an id, or have none, are texts of their own. Of the
    other columns those ``carried`` follow unchanged, and the rest are ignored.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    # Numbered names cannot clash with those used here.
    others = [F.col(c).alias(f"carried_{i}") for i, c in enumerate(carried)]
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), text.alias("text"), *others)
    names = (
        rows.select("text")
        .mapInArrow(partial(_stretch_counts, window=window), "name long, times long")
        .groupBy("name")
        .agg(F.sum("times").alias("times"))
        .where("times > 1")
        .select("name")
    )
    members = member_filter(work.keep(names))
    # Equal rows may share a key: each of their windows repeats anyway.
    row = F.xxhash64("doc_id", "text")
    windows = work.keep(
        rows.select(row.alias("row"), "text").mapInArrow(
            partial(_open_windows, members=members, window=window),
            "row long, repeated array<int>, seen array<long>, asked array<long>, starts array<int>",
        ).where("size(repeated) > 0 OR size(asked) > 0")
    )
    each = windows.select("row", F.inline(F.arrays_zip(F.col("asked").alias("hash"), F.col("starts").alias("start")))).union(
        windows.select(F.lit(None).cast("long"), F.explode("seen"), F.lit(None).cast("int"))
    )
    # No window comes more than once from a batch of texts, so none gathers many rows here.
    times = F.count("*").over(W.partitionBy("hash"))
    answered = (
        each.withColumn("times", times).where("times > 1 AND row IS NOT NULL").groupBy("row").agg(F.collect_set("start").alias("more"))
    )
    known = windows.groupBy("row").agg(F.first("repeated").alias("repeated"))
    marks = known.join(answered, "row", "left").where("size(repeated) > 0 OR more IS NOT NULL")
    marked = (
        rows.withColumn("row", row)
        .join(marks, "row", "left")
        .select("doc_id", "text", "repeated", "more", *(f"carried_{i}" for i in range(len(carried))))
    )
    types = "".join(f", {f.name} {f.dataType.simpleString()}" for f in marked.schema.fields[4:])
    cut = marked.mapInArrow(partial(_cut, window=window), f"doc_id long, n_words long, n_removed long, kept string{types}")
    return cut.select(*cut.columns[:4], *(F.col(f"carried_{i}").alias(c) for i, c in enumerate(carried)))


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its words, those cut as repeated passages, and a digest of the words kept."""
    cut = remove_repeats(corpus_table(spark, root, "documents"), Workspace(spark, "repeats"))
    words = F.trim(F.regexp_replace("kept", r"[\x20\x09-\x0D]+", " "))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))
