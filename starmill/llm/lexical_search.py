"""Rank documents for queries of words, with a trie of documents that bounds whole subtrees.

A document is cut down to the query terms it holds, most frequent term first, so
that similar documents share the start of their paths. Documents are sorted by
path across the cluster, and each run of them becomes a trie. A node knows the
greatest count of every term below it and the least length factor: no document
below can score more than one with these. For each query the trie is searched
depth first, best bound first, and subtrees that cannot reach the best documents
found so far are skipped.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmill.llm.tables import Workspace, corpus_table, text_frame
from starmill.llm.words import ALNUM_LOWER, word_blocks

#: Different terms of all queries that are searched together; more queries are searched in several passes.
PASS_TERMS = 20_000
#: Documents of one trie, and documents below which a subtree is scored as a whole.
TRIE_DOCS, LEAF_DOCS = 16_384, 64


def _term_counts(batches: Iterator[pa.RecordBatch], terms: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    """Each text's size in terms and its counts of the wanted terms (all, as fingerprints, if none are named)."""
    likely = np.zeros(1 << 16, bool)
    if terms is not None:
        likely[terms & 0xFFFF] = True
    for batch in batches:
        for block in word_blocks(batch.column(1), ALNUM_LOWER):
            words, text = block.hashes.view(np.int64), block.text_of_word()
            if terms is not None:
                some = np.flatnonzero(likely[words & 0xFFFF])
                words, text = words[some], text[some]
                at = np.searchsorted(terms, words)
                hit = np.append(terms, 0)[at] == words
                words, text = at[hit], text[hit]
            order = np.lexsort((words, text))
            words, text = words[order], text[order]
            new = np.ones(len(words), bool)
            new[1:] = (words[1:] != words[:-1]) | (text[1:] != text[:-1])
            starts = np.flatnonzero(new)
            counts = np.diff(np.append(starts, len(words)))
            offsets = pa.array(np.searchsorted(text[starts], np.arange(len(block) + 1)), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).slice(block.row, len(block)),
                    pa.array(np.diff(block.first)),
                    pa.ListArray.from_arrays(offsets, pa.array(words[starts])),
                    pa.ListArray.from_arrays(offsets, pa.array(counts)),
                ],
                ["doc_id", "n", "terms", "counts"],
            )


_COUNTED = "doc_id long, n long, terms array<long>, counts array<long>"


def _paths(batches: Iterator[pa.RecordBatch], place: np.ndarray, mean: tuple[int, int]) -> Iterator[pa.RecordBatch]:
    """Each document's path, most frequent term first, its counts along the path and its length factor."""
    n_docs, n_terms = mean
    for batch in batches:
        terms, counts = batch.column(2), batch.column(3)
        first = np.asarray(terms.offsets).astype(np.int64)
        flat = place[np.asarray(terms.values)[first[0] : first[-1]]]
        order = np.lexsort((flat, np.repeat(np.arange(len(batch)), np.diff(first))))
        offsets = pa.array(first - first[0], pa.int32())
        n = np.asarray(batch.column(1))
        yield pa.RecordBatch.from_arrays(
            [
                batch.column(0),
                pa.array(50 + 50 * n * n_docs // n_terms),
                pa.ListArray.from_arrays(offsets, pa.array(flat[order], pa.int32())),
                pa.ListArray.from_arrays(offsets, pa.array(np.asarray(counts.values)[first[0] : first[-1]][order])),
            ],
            ["doc_id", "m", "path", "counts"],
        )


def _gains(counts: np.ndarray, m: np.ndarray) -> np.ndarray:
    """What a term's count adds for each unit of its weight: more for higher counts, less for a greater ``m``."""
    return 1_000_000_000 * counts.astype(np.int64) // np.maximum(1000 * counts.astype(np.int64) + 20 * m, 1)


class DocumentTrie:
    """Documents with at least one term each, in path order; a node is a run of documents that share the start of their paths."""

    def __init__(self, ids: np.ndarray, m: np.ndarray, first: np.ndarray, path: np.ndarray, counts: np.ndarray, n_terms: int):
        self.ids, self.first, self.path = ids, first, path
        self.gains = _gains(counts, np.repeat(m, np.diff(first)))
        self.children: list[list[int]] = []
        self.spans: list[tuple[int, int]] = []
        self._grow()
        most = np.zeros((len(self.spans), n_terms), np.int32)
        least_m = np.zeros(len(self.spans), np.int64)
        for node in range(len(self.spans) - 1, -1, -1):
            if below := self.children[node]:
                most[node], least_m[node] = most[below].max(axis=0), least_m[below].min()
            else:
                low, high = self.spans[node]
                held = slice(first[low], first[high])
                np.maximum.at(most[node], path[held], counts[held].astype(np.int32))
                least_m[node] = m[low:high].min()
        # No document below a node gains more from a term than with the greatest count and the least m there.
        self.bounds = most
        for node in range(len(most)):
            self.bounds[node] = _gains(most[node], least_m[node])

    def _grow(self) -> None:
        """Split runs where their paths part, parents before children."""
        waiting = [(0, len(self.ids), 0, -1)]
        while waiting:
            low, high, depth, parent = waiting.pop()
            size = np.diff(self.first[low : high + 1])
            # Documents that share further terms stay on one node until they part.
            while high - low > LEAF_DOCS:
                ends = size <= depth
                term = np.where(ends, -1, self.path[np.minimum(self.first[low:high] + depth, len(self.path) - 1)])
                cuts = np.flatnonzero(np.diff(term)) + 1
                if len(cuts) or term[0] < 0:
                    break
                depth += 1
            node = len(self.spans)
            self.spans.append((low, high))
            self.children.append([])
            if parent >= 0:
                self.children[parent].append(node)
            if high - low <= LEAF_DOCS:
                continue
            if not len(cuts):
                # Equal paths: plain pieces of the run.
                cuts = np.arange(LEAF_DOCS, high - low, LEAF_DOCS)
            edges = [0, *cuts.tolist(), high - low]
            start = 0
            for i in range(1, len(edges)):
                # Small neighbours share a node, so that nodes stay few.
                if i == len(edges) - 1 or edges[i + 1] - start > LEAF_DOCS:
                    waiting.append((low + start, low + edges[i], depth + 1, node))
                    start = edges[i]

    def search(self, terms: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` best documents with a score above 0; equal scores go to smaller ids."""
        ids, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        weight_of = np.zeros(self.bounds.shape[1], np.int64)
        weight_of[terms] = weights
        waiting, least = [(np.iinfo(np.int64).max, 0)], 1
        while waiting:
            bound, node = waiting.pop()
            # A document that ties with the last one kept may have a smaller id, so equal bounds are followed.
            if bound < least:
                continue
            if below := self.children[node]:
                bounds = (self.bounds[np.ix_(below, terms)] * weights).sum(axis=1)
                waiting += [(int(bounds[i]), below[i]) for i in np.argsort(bounds) if bounds[i] >= least]
                continue
            low, high = self.spans[node]
            first = self.first[low : high + 1]
            worth = weight_of[self.path[first[0] : first[-1]]] * self.gains[first[0] : first[-1]]
            worth = np.add.reduceat(worth, first[:-1] - first[0])
            good = np.flatnonzero(worth >= least)
            if len(good):
                ids, scores = np.concatenate([ids, self.ids[low:high][good]]), np.concatenate([scores, worth[good]])
                order = np.lexsort((ids, -scores))[:k]
                ids, scores = ids[order], scores[order]
                if len(ids) == k:
                    least = max(int(scores[-1]), 1)
        return ids, scores


def _searched(batches: Iterator[pa.RecordBatch], queries: list, n_terms: int, k: int) -> Iterator[pa.RecordBatch]:
    """Build a trie of every run of documents and search it for each query."""
    waiting: list[pa.RecordBatch] = []

    def found() -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(waiting).combine_chunks()
        waiting.clear()
        path, counts = rows.column("path").combine_chunks(), rows.column("counts").combine_chunks()
        trie = DocumentTrie(
            np.asarray(rows.column("doc_id")), np.asarray(rows.column("m")),
            np.asarray(path.offsets).astype(np.int64), np.asarray(path.values), np.asarray(counts.values), n_terms,
        )
        for item, terms, weights in queries:
            ids, scores = trie.search(terms, weights, k)
            if len(ids):
                yield pa.RecordBatch.from_arrays([pa.array([item] * len(ids), pa.int64()), pa.array(ids), pa.array(scores)], ["item_id", "doc_id", "score"])

    for batch in batches:
        waiting.append(batch)
        if sum(map(len, waiting)) >= TRIE_DOCS:
            yield from found()
    if sum(map(len, waiting)):
        yield from found()


def _query_terms(queries: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(item_id, term): the fingerprints of the different terms of every query."""
    texts = text_frame(queries, id_col, text_col)
    counted = texts.mapInArrow(partial(_term_counts, terms=None), _COUNTED)
    return counted.select(F.col("doc_id").alias("item_id"), F.explode("terms").alias("term")).distinct()


def rank_documents(
    docs: DataFrame,
    queries: DataFrame,
    work: Workspace,
    k: int = 50,
    id_col: str = "doc_id",
    text_col: str = "text",
    query_id_col: str = "item_id",
    query_text_col: str = "text",
) -> DataFrame:
    """The ``k`` best documents of each query: (item_id, rank, doc_id, score), for scores above 0.

    Terms are runs of letters, digits and non-ASCII characters, with A-Z in lower
    case. The score adds up, over the query's different terms, the term's rarity times
    its damped count in the document, less for long documents; all in whole numbers.
    Equal scores go to the smaller document id.

    NULL and empty texts have no terms: such queries get no rows, such documents are
    never found and do not count. Queries that share an id are one query; every
    document row is a document of its own. Other columns are ignored.
    """
    asked = work.keep(_query_terms(queries, query_id_col, query_text_col))
    passes = max(1, -(-asked.count() // PASS_TERMS))
    ranked = [_one_pass(docs, asked.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == i), work, k, id_col, text_col) for i in range(passes)]
    out = ranked[0]
    for part in ranked[1:]:
        out = out.unionByName(part)
    return out


def _one_pass(docs: DataFrame, asked: DataFrame, work: Workspace, k: int, id_col: str, text_col: str) -> DataFrame:
    asked = asked.toArrow()
    terms, own = np.unique(np.asarray(asked.column("term")), return_inverse=True)
    counted = work.keep(text_frame(docs, id_col, text_col).mapInArrow(partial(_term_counts, terms=terms), _COUNTED))

    n_docs, n_terms = counted.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    held = counted.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow()
    df = np.zeros(len(terms), np.int64)
    df[np.asarray(held.column("term"))] = np.asarray(held.column("count"))
    order = np.lexsort((terms, -df))
    place = np.empty(len(terms), np.int64)
    place[order] = np.arange(len(terms))
    weights = np.floor(1000 * np.log((2 * n_docs + 2) / (2 * df[order] + 1))).astype(np.int64)

    items = asked.column("item_id").to_pylist()
    of_item: dict = {}
    for item, term in zip(items, place[own].tolist(), strict=True):
        of_item.setdefault(item, []).append(term)
    wanted = [(item, at := np.sort(np.array(found)), weights[at]) for item, found in of_item.items()]

    schema = "doc_id long, m long, path array<int>, counts array<long>"
    holding = counted.where("size(terms) > 0")
    paths = holding.mapInArrow(partial(_paths, place=place, mean=(n_docs, max(n_terms, 1))), schema)
    # The start of a path tells most apart, and keeps the sampled bounds small; the id splits runs of equal paths.
    runs = paths.repartitionByRange(F.slice("path", 1, 8), "doc_id").sortWithinPartitions("path")
    best = runs.mapInArrow(partial(_searched, queries=wanted, n_terms=len(terms), k=k), "item_id long, doc_id long, score long")
    first = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return best.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def benchmark_documents(spark: SparkSession, root: str) -> DataFrame:
    """The fifty documents that rank highest for each benchmark item."""
    return rank_documents(corpus_table(spark, root, "documents"), corpus_table(spark, root, "benchmark"), Workspace(spark, "lexical-search"))
