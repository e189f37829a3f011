"""Nearest vectors by cosine, found with cross-polytope hashing.

Three rounds of random signs and a Hadamard transform turn each unit vector like
a random rotation would; the signed axis it then lies nearest to names its bucket.
Every table turns the vectors its own way. A query probes the buckets of its next
nearest axes too, and all vectors found there are compared exactly.

How many buckets to probe is measured, not guessed: a bounded sample of the
queries is compared with every vector, and the search probes as many buckets as
bring back the wanted share of those true neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from starmill.llm.tables import Workspace, corpus_table
from starmill.llm.words import mix

#: Queries compared with every vector to set the number of probes.
SAMPLED_QUERIES = 256
#: Vectors and queries compared in one piece; a fuller bucket is cut into several.
PIECE_VECTORS, PIECE_QUERIES = 4096, 1024
#: Rows hashed at once.
STEP = 256
#: What sending a query to one more bucket costs, in comparisons of two vectors.
PROBE_COST = 500
_FOUND = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class Hashing:
    """The turns of every table and how finely each divides the vectors.

    With ``fine`` above 0 a second turn adds the nearest of its first ``fine`` axes to the bucket.
    """

    dim: int
    tables: int
    fine: int
    probes: int = 1

    @property
    def axes(self) -> int:
        return 1 << max(self.dim - 1, 0).bit_length()

    @property
    def buckets(self) -> int:
        return 2 * self.axes * max(1, 2 * self.fine)

    def _turned(self, rows: np.ndarray, table: int, turn: int) -> np.ndarray:
        x = np.zeros((len(rows), self.axes))
        x[:, : self.dim] = rows / _lengths(rows)[:, None]
        for signs in np.random.default_rng([table, turn]).choice([-1.0, 1.0], (3, self.axes)):
            x, span = x * signs, 1
            while span < self.axes:
                pairs = x.reshape(len(rows), -1, 2, span)
                x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(len(rows), -1)
                span *= 2
            x = x / np.sqrt(self.axes)
        return np.stack([x, -x], 2).reshape(len(rows), -1)

    def nearness(self, rows: np.ndarray, table: int) -> np.ndarray:
        """How near each row lies to the axes of every bucket."""
        first = self._turned(rows, table, 0)
        if not self.fine:
            return first
        second = self._turned(rows, table, 1)[:, : 2 * self.fine]
        return (first[:, :, None] + second[:, None, :]).reshape(len(rows), -1)

    def bucket(self, rows: np.ndarray, table: int) -> np.ndarray:
        first = self._turned(rows, table, 0).argmax(axis=1)
        if not self.fine:
            return first
        return first * 2 * self.fine + self._turned(rows, table, 1)[:, : 2 * self.fine].argmax(axis=1)

    def probed(self, rows: np.ndarray, table: int) -> np.ndarray:
        """The buckets that each row probes as a query."""
        return np.argpartition(-self.nearness(rows, table), self.probes - 1, axis=1)[:, : self.probes]


def _lengths(rows: np.ndarray) -> np.ndarray:
    return np.sqrt((rows * rows).sum(axis=1))


def _read(ids: pa.Array, vectors: pa.Array, dim: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors of the rows that have a direction, in double precision."""
    if isinstance(vectors, pa.ChunkedArray):
        ids, vectors = ids.combine_chunks(), vectors.combine_chunks()
    rows = vectors.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, dim)
    with np.errstate(all="ignore"):
        length = _lengths(rows)
    good = np.isfinite(length) & (length > 0)
    return np.asarray(ids)[good], rows[good]


def _nearest(query_ids, queries, ids, rows, k: int) -> pa.RecordBatch:
    """The ``k`` rows nearest to each query; equal cosines go to smaller ids."""
    if not len(ids) or not len(query_ids):
        return _batch(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
    length, other = _lengths(queries), _lengths(rows)
    near = (queries / length[:, None]) @ (rows / other[:, None]).T
    near[query_ids[:, None] == ids[None, :]] = -3.0
    most = min(k, len(ids))
    least = np.partition(near, -most, axis=1)[:, -most]
    # The product rounds differently from row to row: what may tie is summed again in one fixed order.
    at, to = np.nonzero(near >= np.maximum(least - 1e-9, -2.0)[:, None])
    score = np.concatenate(
        [np.zeros(0)]
        + [(queries[at[i : i + 65536]] * rows[to[i : i + 65536]]).sum(axis=1) for i in range(0, len(at), 65536)]
    ) / (length[at] * other[to])
    order = np.lexsort((ids[to], -score, at))
    at, to, score = at[order], to[order], score[order]
    first = np.searchsorted(at, at)
    kept = np.arange(len(at)) - first < k
    return _batch(query_ids[at[kept]], ids[to[kept]], score[kept])


def _batch(query_ids, ids, score) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(query_ids), pa.array(ids), pa.array(score)], ["query_id", "vec_id", "score"])


def _scanned(batches: Iterator[pa.RecordBatch], query_ids, queries, k: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, rows = _read(batch.column(0), batch.column(1), queries.shape[1])
        for low in range(0, len(ids), PIECE_VECTORS):
            yield _nearest(query_ids, queries, ids[low : low + PIECE_VECTORS], rows[low : low + PIECE_VECTORS], k)


def best_found(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best different vectors of each query, ranked from 1."""
    once = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return once.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def scan_all(vectors: DataFrame, query_ids: np.ndarray, queries: np.ndarray, k: int) -> DataFrame:
    """The true neighbours of a bounded set of queries, each compared with every vector."""
    return best_found(vectors.mapInArrow(partial(_scanned, query_ids=query_ids, queries=queries, k=k), _FOUND), k)


def _fit(vectors: DataFrame, queries: DataFrame, dim: int, rows: int, k: int, tables: int, recall: float) -> Hashing:
    """Choose the division and the probes that find ``recall`` of the sampled queries' neighbours at least cost."""
    sample = queries.orderBy(F.xxhash64("id"), "id").limit(SAMPLED_QUERIES).toArrow()
    ids, asked = _read(sample.column(0), sample.column(1), dim)
    plain = Hashing(dim, tables, 0)
    if not len(ids):
        return plain
    true = scan_all(vectors, ids, asked, k).join(vectors, F.col("vec_id") == F.col("id")).select("query_id", "vector").toArrow()
    if not len(true):
        return plain
    owners, neighbours = _read(true.column(0), true.column(1), dim)
    order = np.argsort(ids)
    owner = order[np.searchsorted(ids[order], owners)]
    best = None
    for fine in (0, 1, 4, 16, 64):
        if fine > plain.axes:
            break
        trial, needed = Hashing(dim, tables, fine), np.full(len(owner), np.iinfo(np.int64).max)
        for table in range(tables):
            bucket = trial.bucket(neighbours, table)
            near = trial.nearness(asked, table)
            for low in range(0, len(owner), 128):
                part = slice(low, low + 128)
                rows_near = near[owner[part]]
                own = rows_near[np.arange(len(rows_near)), bucket[part]]
                needed[part] = np.minimum(needed[part], (rows_near >= own[:, None]).sum(axis=1))
        probes = int(np.quantile(needed, recall, method="higher"))
        cost = probes * (rows / trial.buckets + PROBE_COST)
        if best is None or cost < best[0]:
            best = cost, Hashing(dim, tables, fine, probes)
    return best[1]


def _counted(batches: Iterator[pa.RecordBatch], hashing: Hashing, probing: bool) -> Iterator[pa.RecordBatch]:
    total = np.zeros(hashing.tables * hashing.buckets, np.int64)
    for batch in batches:
        _, rows = _read(batch.column(0), batch.column(1), hashing.dim)
        for low in range(0, len(rows), STEP):
            for table in range(hashing.tables):
                part = rows[low : low + STEP]
                cells = hashing.probed(part, table).ravel() if probing else hashing.bucket(part, table)
                total += np.bincount(cells + table * hashing.buckets, minlength=len(total))
    cells = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(total[cells])], ["cell", "n"])


def _sizes(frame: DataFrame, hashing: Hashing, probing: bool) -> np.ndarray:
    """How many rows each bucket of each table gets; there are no more buckets than the hashing has."""
    counts = frame.mapInArrow(partial(_counted, hashing=hashing, probing=probing), "cell long, n long")
    found = counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    sizes = np.zeros(hashing.tables * hashing.buckets, np.int64)
    sizes[np.asarray(found.column("cell").combine_chunks())] = np.asarray(found.column("n").combine_chunks())
    return sizes


def _dealt(
    batches: Iterator[pa.RecordBatch], hashing: Hashing, own: np.ndarray, met: np.ndarray, probing: bool, kind: str
) -> Iterator[pa.RecordBatch]:
    """Send every row to the pieces of its buckets: one piece of its own side, each piece of the other side."""
    for batch in batches:
        ids, rows = _read(batch.column(0), batch.column(1), hashing.dim)
        for low in range(0, len(ids), STEP):
            part, part_ids = rows[low : low + STEP], ids[low : low + STEP]
            for table in range(hashing.tables):
                cells = hashing.probed(part, table) if probing else hashing.bucket(part, table)[:, None]
                row = np.repeat(np.arange(len(part)), cells.shape[1])
                cell = cells.ravel() + table * hashing.buckets
                copies = met[cell]
                row, cell = np.repeat(row, copies), np.repeat(cell, copies)
                other = np.arange(len(row)) - np.repeat(np.cumsum(copies) - copies, copies)
                mine = (mix(part_ids[row].astype(np.uint64)) % own[cell].astype(np.uint64)).astype(np.int64)
                piece = other * own[cell] + mine if probing else mine * met[cell] + other
                for i in range(0, len(row), 16384):
                    some = row[i : i + 16384]
                    values = pa.array(part[some].ravel().astype(kind))
                    lists = pa.ListArray.from_arrays(pa.array(np.arange(len(some) + 1) * hashing.dim, pa.int32()), values)
                    columns = [pa.array(cell[i : i + 16384]), pa.array(piece[i : i + 16384]), pa.array(part_ids[some]), lists]
                    yield pa.RecordBatch.from_arrays(columns, ["cell", "piece", "id", "vector"])


def _compared(key, vectors: pa.Table, queries: pa.Table, dim: int, k: int) -> pa.Table:
    ids, rows = _read(vectors.column("id"), vectors.column("vector"), dim) if len(vectors) else (np.zeros(0, np.int64), np.zeros((0, dim)))
    query_ids, asked = _read(queries.column("id"), queries.column("vector"), dim) if len(queries) else (ids[:0], rows[:0])
    parts = [_nearest(query_ids[i : i + PIECE_QUERIES], asked[i : i + PIECE_QUERIES], ids, rows, k) for i in range(0, max(len(query_ids), 1), PIECE_QUERIES)]
    return pa.Table.from_batches(parts)


def find_nearest(
    vectors: DataFrame,
    queries: DataFrame,
    work: Workspace,
    k: int = 5,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    tables: int = 2,
    recall: float = 0.97,
) -> DataFrame:
    """The ``k`` vectors nearest to each query by cosine: (query_id, rank, vec_id, score).

    A query's own id is never among its neighbours; equal cosines go to the smaller
    id. ``recall`` is the share of true neighbours that the sampled queries must find.
    A query for which the probed buckets hold fewer than ``k`` vectors is compared with all.

    Vectors that are NULL, empty, of zero length, or that hold a NULL or non-finite
    component take no part, nor do those of another size than the most common one, nor
    rows without an id. Rows that share an id count as one item with several vectors,
    as near as its nearest one. Other columns are ignored; empty tables give no rows.
    """
    def usable(frame: DataFrame) -> DataFrame:
        return frame.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector")).where("id IS NOT NULL AND size(vector) > 0")

    vectors, queries = usable(vectors), usable(queries)
    common = vectors.groupBy(F.size("vector").alias("dim")).count().orderBy(F.desc("count"), F.desc("dim")).first()
    if common is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    dim, rows = common["dim"], common["count"]
    # Of equal vectors only those with the smallest ids can be among the k nearest, one of them being the query itself.
    alike = F.dense_rank().over(Window.partitionBy("vector").orderBy("id"))
    vectors = work.keep(vectors.where(F.size("vector") == dim).withColumn("alike", alike).where(F.col("alike") <= k + 1).drop("alike"))
    queries = queries.where(F.size("vector") == dim)

    hashing = _fit(vectors, queries, dim, rows, k, tables, recall)
    held, asked = _sizes(vectors, hashing, probing=False), _sizes(queries, hashing, probing=True)
    vector_pieces, query_pieces = -(-held // PIECE_VECTORS), -(-asked // PIECE_QUERIES)
    # Single-precision vectors travel as such; comparisons are in double precision.
    kind = "float32" if vectors.schema["vector"].dataType.elementType == FloatType() else "float64"
    deal = partial(_dealt, hashing=hashing, kind=kind)
    dealt = f"cell long, piece long, id long, vector array<{'float' if kind == 'float32' else 'double'}>"
    left = vectors.mapInArrow(partial(deal, own=vector_pieces, met=query_pieces, probing=False), dealt)
    right = queries.mapInArrow(partial(deal, own=query_pieces, met=vector_pieces, probing=True), dealt)
    compared = left.groupBy("cell", "piece").cogroup(right.groupBy("cell", "piece")).applyInArrow(
        lambda key, a, b: _compared(key, a, b, dim, k), _FOUND
    )
    found = work.keep(best_found(compared, k))

    # Few or no queries are left here; those that are go through all vectors, a block at a time.
    full = found.where(F.col("rank") == k).select(F.col("query_id").alias("id"))
    short = work.keep(queries.join(full, "id", "left_anti"))
    blocks = -(-short.count() // PIECE_QUERIES)
    if blocks:
        found = found.join(short.select(F.col("id").alias("query_id")).distinct(), "query_id", "left_anti")
    for i in range(blocks):
        block = short.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == i).toArrow()
        found = found.unionByName(work.keep(scan_all(vectors, *_read(block.column(0), block.column(1), dim), k)))
    return found.select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest other embeddings of every fiftieth id."""
    vectors = corpus_table(spark, root, "embeddings")
    return find_nearest(vectors, vectors.where("vec_id % 50 = 0"), Workspace(spark, "vector-search"))
