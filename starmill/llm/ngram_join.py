"""Near copies by a blocked sparse product of the document-by-shingle incidence.

Row i of the incidence matrix marks the word 5-grams of document i. Two rows
link when their overlap, an entry of the product of the matrix with its
transpose, reaches the given share of their union. Only entries that could reach
it are computed: two blocks of columns choose the rows and pairs, under bounds
from the sizes of the rows, and each chosen entry is then counted at once:

1. Equal rows collapse into one. A linked row of size a shares at least t*a
   columns, so among its first (1-t)*a + l columns, in any order all rows agree
   on, at least l are shared. Rows with fewer are done after this one block.
2. For the rows left, columns are ordered by frequency. A linked pair meets in
   the first, rarest (1-t)*a + 1 columns. Rows of a column are first joined to
   one hub of that column, so a large group of copies costs its size, not its
   square. Rows still in different components are paired only if their
   differences from the hub could be the same ones: two rows that differ from
   it in other places are less alike than the worse of them and the hub.
3. The overlap of every pair that meets is counted over all the columns that it shares.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from starmill.llm.components import connected_components
from starmill.llm.members import maybe_members, member_filter
from starmill.llm.tables import Workspace, corpus_table, text_frame
from starmill.llm.words import SPACED_LOWER, inner_windows, mix, window_hashes, word_blocks


def _rows(column: pa.Array, words: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each block of texts: its first row, the sorted distinct shingles of its texts, and where each text's start.

    A text with fewer words than a shingle has its whole word sequence as its only one.
    """
    for block in word_blocks(column, SPACED_LOWER):
        counts = np.diff(block.first)
        at = inner_windows(block.first, words)
        owner = np.searchsorted(block.first, at, "right") - 1
        shingles = window_hashes(block.hashes, words)[at]
        for i in np.flatnonzero((counts > 0) & (counts < words)):
            whole = window_hashes(block.hashes[block.first[i] : block.first[i + 1]], int(counts[i]))
            shingles, owner = np.append(shingles, whole), np.append(owner, i)
        order = np.lexsort((shingles, owner))
        shingles, owner = shingles[order], owner[order]
        new = np.ones(len(shingles), bool)
        new[1:] = (shingles[1:] != shingles[:-1]) | (owner[1:] != owner[:-1])
        shingles, owner = shingles[new], owner[new]
        yield block.row, shingles, np.searchsorted(owner, np.arange(len(block) + 1))


def _digest(shingles: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One number for each set of shingles, equal for equal sets."""
    total = np.zeros(len(shingles) + 1, np.uint64)
    np.cumsum(mix(shingles + np.uint64(0x632BE59BD9B4E019)), out=total[1:])
    return mix(total[first[1:]] - total[first[:-1]] + np.diff(first).astype(np.uint64))


def _needed(n: np.ndarray, percent: int) -> np.ndarray:
    return -(-n * percent // 100)


def _lists(values: np.ndarray, first: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(values.view(np.int64)))


def _first_block(batches: Iterator[pa.RecordBatch], words: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Each row's size, digest and first columns, with what is already known from this batch.

    Of equal rows only one counts. A column met in several rows here is shared at
    once for all of them (``met``); one of them passes it on (``known``) to other
    batches, so a column that most rows have stays a few records.
    """
    for batch in batches:
        ids, keys, sizes, parts, owners = batch.column(0), [], [], [], []
        for row, shingles, first in _rows(batch.column(1), words):
            n = np.diff(first)
            keys.append(_digest(shingles, first))
            sizes.append(n)
            length = n - _needed(n, percent) + -(-n // 10)
            place = np.arange(len(shingles)) - np.repeat(first[:-1], n)
            early = place < np.repeat(length, n)
            parts.append(shingles[early])
            owners.append(np.repeat(np.arange(row, row + len(n)), n)[early])
        if not sizes:
            continue
        sizes, keys = np.concatenate(sizes), np.concatenate(keys)
        part, owner = np.concatenate(parts), np.concatenate(owners)
        counted = np.zeros(len(ids), bool)
        counted[np.unique(keys, return_index=True)[1]] = True
        part, owner = part[counted[owner]], owner[counted[owner]]
        order = np.argsort(part, kind="stable")
        part, owner = part[order], owner[order]
        opens = np.ones(len(part), bool)
        opens[1:] = part[1:] != part[:-1]
        alone = opens & np.append(opens[1:], True)
        met = np.bincount(owner[~alone], minlength=len(ids))
        columns = []
        for kind in (alone, opens & ~alone):
            back = np.argsort(owner[kind], kind="stable")
            columns.append(_lists(part[kind][back], np.searchsorted(owner[kind][back], np.arange(len(ids) + 1))))
        yield pa.RecordBatch.from_arrays(
            [ids, pa.array(sizes, pa.int64()), pa.array(keys.view(np.int64)), pa.array(counted), pa.array(met, pa.int64()), *columns],
            ["doc_id", "n", "key", "counted", "met", "alone", "known"],
        )


def _whole_rows(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, shingles, first in _rows(batch.column(1), words):
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(row, len(first) - 1), pa.array(np.diff(first), pa.int64()), _lists(shingles, first)],
                ["key", "n", "shingles"],
            )


def _passed(batches: Iterator[pa.RecordBatch], members: Broadcast) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.filter(pa.array(maybe_members(members.value, np.asarray(batch.column(0)))))


def _at_least(percent: int, n: Column) -> Column:
    """The overlap that a row of n columns needs with any row it links to."""
    return F.floor((n * percent + 99) / 100)


def _overlaps(pairs: DataFrame, rows: DataFrame) -> DataFrame:
    """The pairs (a, b) with both sizes and their overlap, accumulated over all shared columns."""
    one = rows.select(F.col("key").alias("a"), F.col("n").alias("n_a"), F.col("shared").alias("s_a"))
    two = rows.select(F.col("key").alias("b"), F.col("n").alias("n_b"), F.col("shared").alias("s_b"))
    overlap = F.size(F.array_intersect("s_a", "s_b")).alias("overlap")
    return pairs.join(one, "a").join(two, "b").select("a", "b", "n_a", "n_b", overlap)


def _links(overlaps: DataFrame, percent: int) -> DataFrame:
    """The pairs whose overlap reaches the share of the union."""
    return overlaps.where(F.col("overlap") * (100 + percent) >= (F.col("n_a") + F.col("n_b")) * percent).select("a", "b")


def _open_pairs(member: DataFrame, to_hub: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of rows in different components that meet in a column and may link.

    Against the column's hub of n_h columns, a row lacks some (``lacks``) and adds
    some (``adds``), of which others have ``spread``. If two rows lack r of the
    same columns and add s of the same ones, their overlap is
    n_h - lacks_a - lacks_b + r + s and their union n_h + adds_a + adds_b - r - s.
    Where they first meet, neither shares more than the columns it has left from there.
    """
    sides = ("key", "component", "n", "left", "lacks", "adds", "spread")
    split = member.groupBy("column").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    placed = (
        member.join(split.select("column"), "column")
        .join(to_hub.select(F.col("a").alias("key"), F.col("b").alias("hub"), F.col("n_b").alias("n_h"), "overlap"), ["key", "hub"])
        .withColumn("left", F.col("m") - F.col("at"))
        .withColumn("lacks", F.col("n_h") - F.col("overlap"))
        .withColumn("adds", F.col("n") - F.col("overlap"))
        .withColumn("spread", F.col("m") - F.col("overlap"))
        # A row linked to the hub can only gain rows that are not; for those it must have enough to share.
        .where(
            (F.col("overlap") * (100 + percent) < (F.col("n") + F.col("n_h")) * percent)
            | ((F.col("lacks") + F.col("spread")) * (100 + percent) > F.col("lacks") * 100 + F.col("adds") * percent)
        )
        .select("column", "n_h", *sides)
    )
    one, two = (placed.select("column", "n_h", *(F.col(c).alias(f"{c}_{side}") for c in sides)) for side in "ab")
    same = F.least("lacks_a", "lacks_b") + F.least("spread_a", "spread_b")
    union = F.col("n_h") + F.col("adds_a") + F.col("adds_b")
    overlap = F.col("n_h") - F.col("lacks_a") - F.col("lacks_b")
    met = one.join(two, ["column", "n_h"]).where(
        (F.col("key_a") < F.col("key_b"))
        & (F.col("component_a") != F.col("component_b"))
        & ((overlap + same) * 100 >= (union - same) * percent)
        & (F.least("left_a", "left_b") * (100 + percent) >= (F.col("n_a") + F.col("n_b")) * percent)
    )
    return met.select(F.col("key_a").alias("a"), F.col("key_b").alias("b")).distinct()


def _candidate_rows(first: DataFrame, percent: int) -> DataFrame:
    """The keys of rows that share enough of their first columns to link with another row."""
    columns = first.select("key", F.explode("alone").alias("column")).union(
        first.select(F.lit(None).cast("long"), F.explode("known"))
    )
    same = W.partitionBy("column")
    spread = columns.select(
        "key", ((F.min("key").over(same) < F.max("key").over(same)) | (F.count("*").over(same) > F.count("key").over(same))).alias("shared")
    )
    gained = spread.where("shared AND key IS NOT NULL").groupBy("key").agg(F.count("*").alias("gained"))
    near = _at_least(10, _at_least(percent, F.col("n")))
    # Equal rows share equally often, so their sums compare like one row.
    return (
        first.where("counted AND n > 0")
        .groupBy("key", "n")
        .agg(F.min("doc_id").alias("doc_id"), F.sum("met").alias("met"), F.count("*").alias("rows"))
        .join(gained, "key", "left")
        .where(F.col("met") + F.coalesce("gained", F.lit(0)) >= near * F.col("rows"))
        .select("key", "doc_id")
    )


def _rare_columns(rows: DataFrame, percent: int) -> DataFrame:
    """Of rows that share enough columns: those columns, and the rarest ones, where a linked pair must meet."""
    columns = rows.select("key", F.explode("shingles").alias("column"))
    often = columns.groupBy("column").agg(F.count("*").alias("times")).where("times > 1")
    shared = (
        columns.join(often, "column")
        .groupBy("key")
        .agg(F.sort_array(F.collect_list(F.struct("times", "column"))).alias("shared"))
    )
    n, needed = F.col("n"), _at_least(percent, F.col("n"))
    return (
        rows.select("key", "n")
        .join(shared, "key")
        .where(F.size("shared") >= needed)
        .select("key", "n", F.col("shared.column").alias("shared"), (F.size("shared") - needed + 1).cast("int").alias("n_rare"))
        .withColumn("rare", F.slice("shared", F.lit(1), F.col("n_rare")))
        .drop("n_rare")
    )


def link_near_copies(
    docs: DataFrame, work: Workspace, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 80
) -> DataFrame:
    """Group texts whose sets of word shingles overlap by at least ``percent`` of their union.

    Returns (doc_id, n_shingles, component_id) for every input row: the size of
    its set and the smallest id reachable over links, its own included. Words
    are split at white space, with A-Z in lower case. A text with fewer words
    than a shingle has its whole sequence as one; a text without words (or NULL)
    has none and links with nothing. Rows that repeat an id keep a row each and
    count as one document with several texts; rows with a NULL id are left out,
    as nothing could name them. Other columns are ignored.
    """
    texts = text_frame(docs, id_col, text_col).where("doc_id IS NOT NULL")
    first = work.keep(
        texts.mapInArrow(
            partial(_first_block, words=words, percent=percent),
            "doc_id long, n long, key long, counted boolean, met long, alone array<long>, known array<long>",
        )
    )
    chosen = work.keep(_candidate_rows(first, percent))
    rows = work.keep(
        texts.mapInArrow(partial(_passed, members=member_filter(chosen.select("doc_id"))), texts.schema)
        .join(chosen, "doc_id")
        .select("key", "text")
        .mapInArrow(partial(_whole_rows, words=words), "key long, n long, shingles array<long>")
    )
    rare = work.keep(_rare_columns(rows, percent))
    copies = first.groupBy("key").agg(F.count("*").alias("copies"))
    meetings = work.keep(
        rare.select("key", "n", F.size("shared").alias("m"), F.posexplode("rare").alias("at", "column")).join(copies, "key")
    )

    # The text with most copies is the likeliest source of the others.
    hubs = (
        meetings.groupBy("column")
        .agg(F.max(F.struct("copies", F.col("m") - F.col("n"), "key")).alias("hub"), F.min("key").alias("low"), F.max("key").alias("high"))
        .where("low < high")
        .select("column", F.col("hub.key").alias("hub"))
    )
    member = work.keep(meetings.drop("copies").join(hubs, "column"))
    to_hub = work.keep(_overlaps(member.select(F.col("key").alias("a"), F.col("hub").alias("b")).distinct(), rare))
    links = _links(to_hub, percent)
    groups = connected_components(links, work)
    member = member.join(groups.withColumnRenamed("node", "key"), "key", "left").withColumn("component", F.coalesce("component", "key"))
    more = work.keep(_links(_overlaps(_open_pairs(work.keep(member), to_hub, percent), rare), percent))
    groups = connected_components(links.union(more), work)

    placed = first.select("doc_id", "n", "key").join(groups.withColumnRenamed("node", "key"), "key", "left").select(
        "doc_id", "n", F.when(F.col("n") > 0, F.coalesce("component", "key")).alias("component")
    )
    named = placed.where("component IS NOT NULL").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return placed.join(named, "component", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")
    )


def near_copy_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the size of its shingle set and the group of near copies it belongs to."""
    return link_near_copies(corpus_table(spark, root, "documents"), Workspace(spark, "near-copies"))
