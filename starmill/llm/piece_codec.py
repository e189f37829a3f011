"""Encode and decode texts with a merge-type SentencePiece vocabulary.

A text becomes symbols, one per character. An agenda holds every adjacent pair
of symbols that forms a piece, the best score first and the leftmost among
equals; its head is merged and the pairs around it renewed until none is left.
Characters without a piece become byte pieces.

No piece of a vocabulary with word-start marks runs over a word boundary, so
words have agendas of their own: each distinct word of a task is encoded once,
many words at a time, one merge per word and step.
"""

from __future__ import annotations

import heapq
import os
import re
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.llm.tables import corpus_table, share_package, text_frame

MARK = "▁"
NONE = np.iinfo(np.int32).max
#: Words longer than this are encoded one by one from a heap.
SHORT_WORD = 24
#: Words merged at once. The worker process keeps the room that this takes.
MERGED_WORDS = 4_000
#: Distinct words that a task remembers before it starts afresh, to bound its memory.
REMEMBERED_WORDS = 250_000
#: Distinct words that may stay for the next task. With more, most are rare and would only take memory from other steps.
KEPT_WORDS = 50_000


class PieceCodec:
    """A merge-type vocabulary with byte pieces, read from a SentencePiece model file."""

    def __init__(self, model_file: str):
        self.library = sentencepiece.SentencePieceProcessor(model_file=model_file)
        size = len(self.library)
        kinds = [self._kind(i) for i in range(size)]
        self.pieces = [self.library.id_to_piece(i) for i in range(size)]
        normal = {p: i for i, p in enumerate(self.pieces) if kinds[i] == "piece"}
        self.bytes = {int(p[1:-1], 16): i for i, p in enumerate(self.pieces) if kinds[i] == "byte"}
        if len(self.bytes) != 256:
            raise ValueError("the vocabulary has no byte pieces")

        # Symbols are piece ids; characters without a piece get numbers above them.
        singles = sorted({c for p in normal for c in p})
        self.symbols = {c: normal.get(c, size + k) for k, c in enumerate(singles)}
        self.chars = np.array([ord(c) for c in singles], np.uint32)
        self.char_symbols = np.array([self.symbols[c] for c in singles], np.int64)
        self.other = size + len(singles)
        order = sorted(normal.values(), key=lambda i: (-self.library.get_score(i), i))
        self.rank_to_id = np.array(order, np.int32)
        rank, merges = {i: r for r, i in enumerate(order)}, {}
        for piece, i in normal.items():
            for cut in range(1, len(piece)):
                a, b = (normal.get(x, self.symbols.get(x)) for x in (piece[:cut], piece[cut:]))
                if a is not None and b is not None:
                    merges[a, b] = rank[i]
        self.merges = merges
        keys = np.array([a << 32 | b for a, b in merges], np.int64)
        at = np.argsort(keys)
        self.pair_keys, self.pair_ranks = keys[at], np.array(list(merges.values()), np.int32)[at]

        joined = {c for p in normal if len(p) > 1 for c in p}
        inner = any(MARK in p.lstrip(MARK) for p in normal)
        alone = "".join(c for c in "\n\t\r" if c not in joined)
        self.line_ids = len(self.library.encode("\n"))
        self.word = re.compile("(?s:.+)" if inner else f"{MARK}*[^{MARK}{alone}]+|{MARK}+" + (f"|[{alone}]" if alone else ""))
        self.forget()

    def _kind(self, i: int) -> str:
        sp = self.library
        return "byte" if sp.is_byte(i) else "control" if sp.is_control(i) else "unknown" if sp.is_unknown(i) else "piece"

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids, self.used = np.zeros(1 << 16, np.int32), 0
        self.starts, self.sizes, self.doubted = np.zeros(1 << 16, np.int64), np.zeros(1 << 16, np.int64), np.zeros(1 << 16, bool)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts, and where each text's start."""
        return self._encode(self.library.normalize(texts))[:2]

    def _encode(self, normal: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        if len(self.known) > REMEMBERED_WORDS:
            self.forget()
        words = [self.word.findall(t) if t else [] for t in normal]
        flat = [w for text in words for w in text]
        known = self.known
        fresh = list({w for w in flat if w not in known})
        if fresh:
            self._learn(fresh)
        at = np.fromiter(map(known.__getitem__, flat), np.int64, len(flat))
        sizes = self.sizes[at]
        ids = self.ids[_runs(self.starts[at], sizes)]
        ends, edges = np.concatenate([[0], np.cumsum(sizes)]), np.concatenate([[0], np.cumsum([len(t) for t in words])]).astype(np.int64)
        doubts = np.concatenate([[0], np.cumsum(self.doubted[at])])
        return ids, ends[edges].astype(np.int64), np.diff(doubts[edges]) > 0

    def encode_checked(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, list[str], list[int]]:
        """As ``encode``, with the texts that the library decodes from the ids and the numbers of texts it encodes otherwise.

        Each different word was compared with the library when it was learned, and a
        text's ids must decode to the normalised text. Where either fails, the library
        encodes the whole text to settle it.
        """
        normal = self.library.normalize(texts)
        ids, first, doubted = self._encode(normal)
        lists = [ids[a:b].tolist() for a, b in zip(first[:-1], first[1:])]
        decoded = self.library.decode(lists, num_threads=1)
        unsure = [i for i, (n, d) in enumerate(zip(normal, decoded)) if doubted[i] or n.removeprefix(MARK).replace(MARK, " ") != d]
        right = self.library.encode([texts[i] for i in unsure], num_threads=1) if unsure else []
        return ids, first, decoded, [i for i, expected in zip(unsure, right) if expected != lists[i]]

    def _learn(self, words: list[str]) -> None:
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        for low, high in ((0, 6), (6, 10), (10, 16), (16, SHORT_WORD)):
            rows = np.flatnonzero((sizes > low) & (sizes <= high))
            for part in np.array_split(rows, len(rows) // MERGED_WORDS + 1):
                if len(part):
                    found.append((part, *self._merge_rows([words[i] for i in part], sizes[part])))
        for i in np.flatnonzero(sizes > SHORT_WORD):
            ids = np.array(self.merge_word(words[i]), np.int32)
            found.append((np.array([i]), ids, np.array([len(ids)])))
        starts, counts, base = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64), self.used
        for rows, ids, lengths in found:
            starts[rows], counts[rows] = base + np.cumsum(lengths) - lengths, lengths
            while base + len(ids) > len(self.ids):
                self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
            self.ids[base : base + len(ids)] = ids
            base += len(ids)
        self.used, low = base, len(self.known)
        self.known.update(zip(words, range(low, low + len(words)), strict=True))
        while len(self.known) > len(self.starts):
            self.starts, self.sizes, self.doubted = (np.concatenate([x, np.zeros_like(x)]) for x in (self.starts, self.sizes, self.doubted))
        new = slice(low, len(self.known))
        self.starts[new], self.sizes[new] = starts, counts
        # A word inside a text follows a mark or a line break; the library adds the first mark of a text itself.
        shown = [w[1:].replace(MARK, " ") if w[0] == MARK else "\n" + w for w in words]
        skipped = [0 if w[0] == MARK else self.line_ids for w in words]
        right = self.library.encode(shown, num_threads=1)
        self.doubted[new] = [r[n:] != self.ids[a : a + c].tolist() for r, n, a, c in zip(right, skipped, starts.tolist(), counts.tolist())]

    def merge_word(self, word: str) -> list[int]:
        """Encode one stretch of normalised text from a heap of its pairs."""
        symbols = [self.symbols.get(c, self.other) for c in word]
        end = len(symbols)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        agenda: list[tuple[int, int, int, int]] = []

        def offer(i: int) -> None:
            j = after[i] if i >= 0 else end
            if j < end and (rank := self.merges.get((symbols[i], symbols[j]))) is not None:
                heapq.heappush(agenda, (rank, i, symbols[i], symbols[j]))

        for i in range(end):
            offer(i)
        while agenda:
            rank, i, a, b = heapq.heappop(agenda)
            j = after[i]
            if symbols[i] != a or j >= end or symbols[j] != b:
                continue
            symbols[i], symbols[j], after[i] = int(self.rank_to_id[rank]), -1, after[j]
            if after[j] < end:
                before[after[j]] = i
            offer(before[i])
            offer(i)
        size, out = len(self.pieces), []
        for i, s in enumerate(symbols):
            if s >= size:
                out += [self.bytes[x] for x in word[i].encode()]
            elif s >= 0:
                out.append(s)
        return out

    def _ranks(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        keys = a << 32 | b
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where((self.pair_keys[at] == keys) & (a >= 0) & (b >= 0), self.pair_ranks[at], NONE)

    def _merge_rows(self, words: list[str], sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Encode many words, one merge for each word in a step."""
        rows, width = len(words), int(sizes.max())
        chars = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        at = np.minimum(np.searchsorted(self.chars, chars), len(self.chars) - 1)
        # A column before the first and one after the last symbol stand for the ends.
        symbols = np.full((rows, width + 2), -1, np.int64)
        inside = np.zeros((rows, width + 2), bool)
        inside[:, 1:-1] = np.arange(width) < sizes[:, None]
        symbols[inside] = np.where(self.chars[at] == chars, self.char_symbols[at], self.other)
        letters = np.zeros((rows, width + 2), np.uint32)
        letters[inside] = chars
        after = np.tile(np.minimum(np.arange(1, width + 3), width + 1), (rows, 1))
        before = np.tile(np.maximum(np.arange(-1, width + 1), 0), (rows, 1))
        ranks = np.full((rows, width + 2), NONE, np.int32)
        ranks[:, :-1] = self._ranks(symbols[:, :-1], symbols[:, 1:])
        live = np.arange(rows)
        while True:
            i = ranks[live].argmin(axis=1)
            best = ranks[live, i]
            going = best < NONE
            live, i, best = live[going], i[going], best[going]
            if not len(live):
                break
            j = after[live, i]
            k = after[live, j]
            symbols[live, i], symbols[live, j], ranks[live, j] = self.rank_to_id[best], -1, NONE
            after[live, i], before[live, k] = k, i
            h = before[live, i]
            ranks[live, i] = self._ranks(symbols[live, i], symbols[live, k])
            ranks[live, h] = self._ranks(symbols[live, h], symbols[live, i])
        left = symbols >= 0
        counts = left.sum(axis=1)
        ids = symbols[left].astype(np.int32)
        if (unknown := ids >= len(self.pieces)).any():
            spelled = [[self.bytes[x] for x in chr(c).encode()] for c in letters[left][unknown].tolist()]
            owner = np.repeat(np.arange(rows), counts)[unknown]
            np.add.at(counts, owner, [len(s) - 1 for s in spelled])
            parts, last = [], 0
            for where, ids_of in zip(np.flatnonzero(unknown).tolist(), spelled, strict=True):
                parts += [ids[last:where], np.array(ids_of, np.int32)]
                last = where + 1
            ids = np.concatenate([*parts, ids[last:]])
        return ids, counts


def _runs(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers start, start + 1, ... of every run, one run after the other."""
    return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(int(sizes.sum()))


@lru_cache(maxsize=2)
def codec(model_file: str) -> PieceCodec:
    """The codec of a model file, kept by the worker process."""
    return PieceCodec(model_file)


def _encoded(batches: Iterator[pa.RecordBatch], model_file: str, decoded: bool) -> Iterator[pa.RecordBatch]:
    coder = codec(model_file)
    try:
        for batch in batches:
            for low in range(0, len(batch), 256):
                part = batch.slice(low, 256)
                ids, first, texts, wrong = coder.encode_checked(part.column(1).to_pylist())
                if wrong:
                    raise ValueError(f"text {part.column(0)[wrong[0]]} is encoded differently by the library")
                columns = [part.column(0), pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(ids))]
                if decoded:
                    columns.append(pa.array(texts, pa.string()))
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "ids", "text"][: len(columns)])
    finally:
        # Spark gives the worker process to later steps, which need the memory.
        if len(coder.known) > KEPT_WORDS:
            coder.forget()


def encode_texts(
    docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text", decoded: bool = False, id_type: str = "long"
) -> DataFrame:
    """The piece ids of every text: (doc_id, ids array<int>), a row for each input row.

    With ``decoded``, the text that the SentencePiece library decodes from the ids
    comes along as ``text``. No begin or end ids are added; NULL and empty texts have
    no ids. All texts are checked against the library, and a difference stops the
    job. Other columns are ignored.
    """
    return text_frame(docs, id_col, text_col, id_type).mapInArrow(
        partial(_encoded, model_file=model_file, decoded=decoded), f"doc_id {id_type}, ids array<int>" + ", text string" * decoded
    )


def piece_counts(text: Column, model_file: str) -> Column:
    """The number of pieces of each text."""

    @F.arrow_udf("int")
    def counts(texts: pa.Array) -> pa.Array:
        coder = codec(model_file)
        parts = [coder.encode(texts.slice(low, 256).to_pylist())[1] for low in range(0, len(texts), 256)]
        return pa.array(np.concatenate([np.zeros(0, np.int64), *map(np.diff, parts)]), pa.int32())

    return counts(text)


def _ids_text() -> Column:
    return F.array_join(F.col("ids").cast("array<string>"), ",")


def encoded_documents(spark: SparkSession, root: str, model_file: str | None = None) -> DataFrame:
    """Every document's token count with digests of its ids and of the text they decode to."""
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    share_package(spark)
    decoded = encode_texts(corpus_table(spark, root, "documents"), model_file, decoded=True)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(_ids_text(), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )
