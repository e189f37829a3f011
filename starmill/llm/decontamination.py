"""Find benchmark items in documents by a prefix-filtered set join.

Every window of an item is a set of word shingles with their offsets. A document
contains the window only if it contains all of them, so one shingle is enough to
find it: the rarest among the documents. Windows with a shingle that no document
has drop out at once. The rest are joined on their rarest shingle; bounds on the
position and length discard windows that would leave the document, and the words
themselves are compared last.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from starmill.llm.members import maybe_members, member_filter
from starmill.llm.tables import Workspace, corpus_table
from starmill.llm.words import ALNUM_LOWER, Block, inner_windows, window_hashes, word_blocks

SHINGLE = 3


def _block_shingles(block: Block, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The shingles of ``size`` words inside the texts, and the words they start at."""
    at = inner_windows(block.first, size)
    return window_hashes(block.hashes, size)[at].view(np.int64), at


def _strings(block: Block, start: int, end: int) -> list[str]:
    folded = ALNUM_LOWER.folded
    return [folded[block.data[block.start[i] : block.end[i]]].tobytes().decode() for i in range(start, end)]


def _item_windows(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Each distinct window of an item with its words, and each of its shingles with the offset."""
    for batch in batches:
        rows = []
        for block in word_blocks(batch.column(1), ALNUM_LOWER):
            for i in range(len(block)):
                item = batch.column(0)[block.row + i].as_py()
                low, high = int(block.first[i]), int(block.first[i + 1])
                size = min(window, high - low)
                step = min(SHINGLE, size)
                if not size:
                    continue
                words = _strings(block, low, high)
                shingles = window_hashes(block.hashes[low:high], step).view(np.int64).tolist()
                for at in range(high - low - size + 1):
                    rows += [(item, words[at : at + size], size, step, shingles[at + k], k) for k in range(size - step + 1)]
        names = ["item_id", "words", "size", "step", "shingle", "offset"]
        columns = [list(c) for c in zip(*rows, strict=True)] or [[]] * 6
        types = [pa.string(), pa.list_(pa.string()), pa.int32(), pa.int32(), pa.int64(), pa.int32()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)


def _shingle_counts(batches: Iterator[pa.RecordBatch], members: Broadcast, steps: list[int]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [np.zeros(0, np.int64)]
        for block in word_blocks(batch.column(0), ALNUM_LOWER):
            for step in steps:
                shingles, _ = _block_shingles(block, step)
                found.append(shingles[maybe_members(members.value, shingles)])
        shingles, times = np.unique(np.concatenate(found), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(shingles), pa.array(times)], ["shingle", "times"])


def _places(
    batches: Iterator[pa.RecordBatch], members: Broadcast, steps: list[int], window: int
) -> Iterator[pa.RecordBatch]:
    """Each text's word count, and its places of possible prefix shingles with the words around them."""
    place = pa.struct(
        [("shingle", pa.int64()), ("at", pa.int32()), ("before", pa.int32()), ("around", pa.list_(pa.string()))]
    )
    for batch in batches:
        for block in word_blocks(batch.column(2), ALNUM_LOWER):
            places: list[list] = [[] for _ in range(len(block))]
            for step in steps:
                shingles, at = _block_shingles(block, step)
                hit = np.flatnonzero(maybe_members(members.value, shingles))
                texts = np.searchsorted(block.first, at[hit], "right") - 1
                for shingle, word, text in zip(shingles[hit].tolist(), at[hit].tolist(), texts.tolist(), strict=True):
                    first, last = int(block.first[text]), int(block.first[text + 1])
                    low = max(first, word - window + 1)
                    around = _strings(block, low, min(last, word + window))
                    places[text].append((shingle, word - first, word - low, around))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).slice(block.row, len(block)),
                    batch.column(1).slice(block.row, len(block)),
                    pa.array(np.diff(block.first), pa.int64()),
                    pa.array(places, pa.list_(place)),
                ],
                ["row", "doc_id", "n_words", "places"],
            )


def find_items(
    docs: DataFrame,
    items: DataFrame,
    work: Workspace,
    window: int = 10,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """Mark the words of every text that lie in a window of a benchmark item.

    Returns (doc_id, n_words, n_hit, items) for every input row: the words, those
    inside an occurrence of ``window`` consecutive words of an item, and the
    sorted ids of such items. An item of fewer words is one window; items
    without words or id match nothing. Words are letters, digits and non-ASCII
    characters, with A-Z in lower case; NULL texts have none. Repeated rows get
    a row each, and other columns are ignored.
    """
    windows = work.keep(
        items.where(F.col(item_col).isNotNull())
        .select(F.col(item_col).cast("string"), F.coalesce(F.col(item_text_col).cast("string"), F.lit("")))
        .mapInArrow(
            partial(_item_windows, window=window),
            "item_id string, words array<string>, size int, step int, shingle long, offset int",
        )
    )
    # At most SHINGLE different lengths.
    steps = sorted(r[0] for r in windows.select("step").distinct().collect())
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    counts = (
        docs.select(text.alias("text"))
        .mapInArrow(
            partial(_shingle_counts, members=member_filter(windows.select("shingle")), steps=steps), "shingle long, times long"
        )
        .groupBy("shingle")
        .agg(F.sum("times").alias("times"))
    )
    rarest = F.min(F.struct("times", "shingle", "offset")).alias("rarest")
    prefixes = work.keep_small(
        windows.join(counts, "shingle", "left")
        .groupBy("words", "size", "item_id")
        .agg(rarest, F.count_if(F.col("times").isNull()).alias("missing"))
        .where("missing = 0")
        .select("item_id", "words", "size", "rarest.shingle", "rarest.offset"),
        "prefixes",
    )
    # Equal rows have equal results, so a digest names a row even where ids repeat or are NULL.
    id_value = F.col(id_col).cast("long")
    rows = work.keep(
        docs.select(F.xxhash64(id_value, text).alias("row"), id_value.alias("doc_id"), text.alias("text")).mapInArrow(
            partial(_places, members=member_filter(prefixes.select("shingle")), steps=steps, window=window),
            "row long, doc_id long, n_words long, places array<struct<shingle long, at int, before int, around array<string>>>",
        )
    )
    hits = (
        rows.select("row", "n_words", F.inline("places"))
        .join(prefixes, "shingle")
        .withColumn("start", F.col("at") - F.col("offset"))
        .where("start >= 0 AND start + size <= n_words")
        .where(F.slice("around", F.greatest(F.lit(1), F.col("before") - F.col("offset") + 1), F.col("size")) == F.col("words"))
        .select("row", "start", (F.col("start") + F.col("size")).alias("end"), "item_id")
        .distinct()
    )
    earlier = W.partitionBy("row").orderBy("start", "end", "item_id").rowsBetween(W.unboundedPreceding, -1)
    covered = F.greatest(F.lit(0), F.col("end") - F.greatest("start", F.coalesce(F.max("end").over(earlier), F.lit(0))))
    per_row = (
        hits.withColumn("new", covered)
        .groupBy("row")
        .agg(F.sum("new").alias("n_hit"), F.sort_array(F.collect_set("item_id")).alias("items"))
    )
    return rows.join(per_row, "row", "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its number of words from benchmark items and a digest of those items' ids."""
    found = find_items(
        corpus_table(spark, root, "documents"), corpus_table(spark, root, "benchmark"), Workspace(spark, "leaks")
    )
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
