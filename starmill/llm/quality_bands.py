"""Quality rules: counts of words, symbols and repeats, and bands of compression ratios.

Ordinary prose of one length compresses about equally well. A text that shrinks
far more repeats itself; one that hardly shrinks is noise, such as encoded
binary data. Both the whole text and its fixed-size chunks are held against
limits for their length, so a long repeated or random stretch is seen although
the text around it is fine. Wide limits hold for any corpus; within them, the
corpus sets its own from the quartiles of each length class.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.llm.tables import Workspace, corpus_table, text_frame
from starmill.llm.words import SPACED, Block, inner_windows, mix, window_hashes, word_blocks

#: For texts (or chunks) of at least so many bytes: the least and greatest ratio of size to compressed size.
BANDS = ((0, 0.0, 3.0), (256, 1.1, 3.0), (1_024, 1.4, 3.2), (4_096, 1.5, 3.6), (16_384, 1.6, 4.2))
CHUNK_BYTES = 4_096
#: A text fails when more than this share of its chunks lies outside the band.
BAD_CHUNKS = 0.3
#: So many chunks outside the band in a row fail a text of any length.
BAD_RUN = 2
#: A ratio is outside when it lies further from the quartiles of its length class than so many times their distance.
FENCE = 3.0
#: The least distance between quartiles, as a share of the upper one: a class full of near copies is no measure of the rest.
LEAST_SPREAD = 0.025
COLUMNS = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "content long, ratio double, parts array<struct<kind:int,ratio:double,outside:boolean>>"
)
NAMES = [c.split()[0] for c in COLUMNS.split(", ")]
_PARTS = pa.list_(pa.struct([("kind", pa.int32()), ("ratio", pa.float64()), ("outside", pa.bool_())]))
#: Added to the length class of a chunk, as chunks differ from whole texts of their length.
_CHUNK = 1_000
_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))


def repeated_words(block: Block, words: int = 3) -> np.ndarray:
    """For each word of the block, whether a window of ``words`` words over it occurs again in its text."""
    at = inner_windows(block.first, words)
    text = block.text_of_word()[at].astype(np.uint64)
    key = mix(window_hashes(block.hashes, words)[at] + text * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(key)
    same = key[order][1:] == key[order][:-1]
    again = np.zeros(len(key), bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    change = np.zeros(len(block.hashes) + 1, np.int64)
    np.add.at(change, at[again], 1)
    np.add.at(change, at[again] + words, -1)
    return np.cumsum(change[:-1]) > 0


def _sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return total[first[1:]] - total[first[:-1]]


def _repeated_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip(b" \t\n\r\v\f")]
    return len(lines) - len(set(lines))


def band_limits(size: int) -> tuple[float, float]:
    """The least and greatest compression ratio for so many bytes."""
    return next((low, high) for least, low, high in reversed(BANDS) if size >= least)


def _part(data: bytes, press: zstandard.ZstdCompressor, kind: int) -> dict:
    low, high = band_limits(len(data))
    # Rounded, so that a class has few different ratios however many texts it holds.
    ratio = round(len(data) / len(press.compress(data)), 3)
    return {"kind": kind + int(2 * math.log2(len(data))), "ratio": ratio, "outside": not low <= ratio <= high}


def compression(text: bytes, press: zstandard.ZstdCompressor) -> list[dict]:
    """Compression ratios of the whole text and, if it has several, of its chunks; two length classes for each doubling."""
    if not text:
        return []
    chunks = [text[i : i + CHUNK_BYTES] for i in range(0, len(text), CHUNK_BYTES)]
    if len(chunks) > 1 and len(chunks[-1]) < CHUNK_BYTES // 2:
        chunks[-2:] = [chunks[-2] + chunks[-1]]
    return [_part(text, press, 0), *(_part(c, press, _CHUNK) for c in chunks if len(chunks) > 1)]


def corpus_limits(measured: DataFrame) -> DataFrame:
    """The least and greatest ordinary ratio of each length class: a few dozen rows (kind, low, high).

    Exact copies count once, so that a text with many of them sets no limits.
    """
    quartiles = F.percentile("ratio", F.array(F.lit(0.25), F.lit(0.75)))
    spread = F.greatest(F.col("q")[1] - F.col("q")[0], F.col("q")[1] * LEAST_SPREAD) * FENCE
    return (
        measured.groupBy("content")
        .agg(F.first("parts").alias("parts"))
        .select(F.inline("parts"))
        .groupBy("kind")
        .agg(quartiles.alias("q"))
        .select("kind", (F.col("q")[0] - spread).alias("low"), (F.col("q")[1] + spread).alias("high"))
    )


def _outside(parts: Column, limits: dict[int, tuple[float, float]]) -> Column:
    """For each part, whether its ratio lies outside the fixed limits or those of the corpus."""
    if not limits:
        return F.transform(parts, lambda p: p["outside"])
    of_kind = F.create_map(*[F.lit(x) for kind, pair in limits.items() for x in (kind, list(pair))])
    return F.transform(parts, lambda p: p["outside"] | ~F.coalesce(p["ratio"].between(of_kind[p["kind"]][0], of_kind[p["kind"]][1]), F.lit(True)))


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    press = zstandard.ZstdCompressor(level=3)
    for batch in batches:
        for block in word_blocks(batch.column(1), SPACED):
            starts = np.concatenate([[0], np.cumsum((block.data & 0xC0) != 0x80)])
            texts = [block.data[a:b].tobytes() for a, b in zip(block.offsets, block.offsets[1:], strict=False)]
            parts = [compression(t, press) for t in texts]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).slice(block.row, len(block)),
                    pa.array(np.diff(block.first), pa.int64()),
                    pa.array(_sums(starts[block.end] - starts[block.start], block.first)),
                    pa.array(_sums(_SYMBOL[block.data], block.offsets)),
                    pa.array([_repeated_lines(t) for t in texts], pa.int64()),
                    pa.array(_sums(repeated_words(block), block.first)),
                    pa.array([xxhash.xxh3_64_intdigest(t) - (1 << 63) for t in texts], pa.int64()),
                    pa.array([p[0]["ratio"] if p else 1.0 for p in parts]),
                    pa.array(parts, _PARTS),
                ],
                NAMES,
            )


def quality_bands(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Measure every text and judge it: a row for each input row.

    ``word_chars`` are the characters in words, ``n_symbols`` those of
    ``#*$%&|<>``, ``n_dup_lines`` the lines that repeat an earlier one, and
    ``n_repeat_words`` the words in three-word windows that occur again.
    ``base_failed`` marks texts under 50 words or more than half repeated;
    ``kept`` texts passed that and the compression bands. ``ratio`` is that of the
    whole text, ``bad_chunks`` the share of its chunks outside their band. The
    corpus's own limits come from all texts that are not ``base_failed``. NULL and
    empty texts count as zero words, and fail. Other columns are ignored.
    """
    base_failed = (F.col("n_words") < 50) | (F.col("n_repeat_words") * 100 > F.col("n_words") * 50)
    measured = text_frame(docs, id_col, text_col).mapInArrow(_measured, COLUMNS).withColumn("base_failed", base_failed)
    measured = Workspace(docs.sparkSession, "quality-bands").keep(measured)
    # One row for each length class, of which there are two for a doubling of the length.
    limits = {r.kind: (r.low, r.high) for r in corpus_limits(measured.where("NOT base_failed")).collect()}
    chunks = F.slice("outside", 2, F.greatest(F.size("outside") - 1, F.lit(0)))
    bad = F.coalesce(F.size(F.filter(chunks, lambda c: c)) / F.nullif(F.size(chunks), F.lit(0)), F.lit(0.0))
    run = F.array_join(F.transform(chunks, lambda c: F.when(c, "x").otherwise("-")), "").contains("x" * BAD_RUN)
    kept = ~F.col("base_failed") & ~F.get("outside", F.lit(0)) & (F.col("bad_chunks") <= BAD_CHUNKS) & ~run
    counts = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return (
        measured.withColumn("outside", _outside(F.col("parts"), limits))
        .withColumn("bad_chunks", bad)
        .select(*counts, "base_failed", F.coalesce(kept, F.lit(False)).alias("kept"), "ratio", "bad_chunks")
    )


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Every document's word, symbol and repeat counts, its compression ratio, and whether it is kept."""
    return quality_bands(corpus_table(spark, root, "documents"))
