"""Words of UTF-8 texts as numpy arrays, a block of texts at a time.

Both word rules used here split on ASCII characters only, so they can be
applied to the bytes of a text. Every word gets a 64-bit fingerprint that
depends on its bytes alone: equal words have equal fingerprints in every task
and every run.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BASE = 0x9E3779B97F4A7C15
_STEP = 0xD6E8FEB86659FD93
_MASK = (1 << 64) - 1


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass(frozen=True)
class WordRule:
    """Which bytes separate words, and what each byte counts as."""

    separator: np.ndarray
    folded: np.ndarray
    code: np.ndarray


def _rule(separators: list[int], fold: bool) -> WordRule:
    separator = np.zeros(256, bool)
    separator[separators] = True
    folded = np.arange(256, dtype=np.uint8)
    if fold:
        folded[65:91] += 32
    code = mix((np.arange(256, dtype=np.uint64) + np.uint64(1)) * np.uint64(_BASE))
    return WordRule(separator, folded, code[folded])


_SPACE = [0x20, *range(0x09, 0x0E)]
_NOT_ALNUM = [*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]

#: Words are runs of anything but white space, as written.
SPACED = _rule(_SPACE, fold=False)
#: The same, with A-Z in lower case.
SPACED_LOWER = _rule(_SPACE, fold=True)
#: Words are runs of letters, digits and non-ASCII characters, with A-Z in lower case.
ALNUM_LOWER = _rule(_NOT_ALNUM, fold=True)


class _Powers:
    """Powers of the hash base and of its inverse, grown as texts need them."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def get(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = 1 << (n - 1).bit_length()
            up, down = np.full(size, _BASE, np.uint64), np.full(size, pow(_BASE, -1, 1 << 64), np.uint64)
            up[0] = down[0] = 1
            self.up, self.down = np.cumprod(up), np.cumprod(down)
        return self.up, self.down


_POWERS = _Powers()


@dataclass(frozen=True)
class Block:
    """The words of some consecutive texts.

    ``first[i]:first[i + 1]`` are the words of text ``row + i``; ``start`` and
    ``end`` are byte offsets into ``data``, whose texts lie at ``offsets``.
    """

    row: int
    data: np.ndarray
    offsets: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    hashes: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self)), np.diff(self.first))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the offsets of its texts; NULL counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = pc.fill_null(column, "")
    column = column.cast(pa.large_string())
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    return (np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)), at


def word_blocks(column: pa.Array, rule: WordRule, block_bytes: int = 1 << 18) -> Iterator[Block]:
    """Cut the texts into words, about ``block_bytes`` of whole texts at a time.

    Empty texts have no words; a text longer than a block forms one by itself.
    """
    data, at = text_bytes(column)
    row, n = 0, len(at) - 1
    while row < n:
        last = max(row + 1, int(np.searchsorted(at, at[row] + block_bytes, "right")) - 1)
        last = min(last, n)
        yield words_of(row, data[at[row] : at[last]], at[row : last + 1] - at[row], rule)
        row = last


def all_words(column: pa.Array, rule: WordRule) -> Block:
    """The words of all texts as one block; cutting them a piece at a time takes a fraction of the memory."""
    data, at = text_bytes(column)
    offsets, parts = at - at[0], list(word_blocks(column, rule))
    if not parts:
        return words_of(0, data[:0], offsets, rule)
    start, end = (np.concatenate([getattr(p, side) + offsets[p.row] for p in parts]) for side in ("start", "end"))
    hashes = np.concatenate([p.hashes for p in parts])
    return Block(0, data[at[0] : at[-1]], offsets, start, end, np.searchsorted(start, offsets), hashes)


def words_of(row: int, data: np.ndarray, offsets: np.ndarray, rule: WordRule) -> Block:
    """The words of the texts that lie at ``offsets`` in ``data``."""
    n = len(data)
    inside = ~rule.separator[data]
    opens, closes = np.zeros(n + 1, bool), np.zeros(n + 1, bool)
    opens[:n], closes[1:] = inside, inside
    opens[1:n] &= ~inside[:-1]
    closes[1:n] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < n)]
    opens[edges] = inside[edges]
    closes[edges] = inside[edges - 1]
    start, end = np.flatnonzero(opens[:n]), np.flatnonzero(closes)
    up, down = _POWERS.get(n + 1)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(rule.code[data] * up[:n], out=total[1:])
    hashes = mix((total[end] - total[start]) * down[start])
    return Block(row, data, offsets, start, end, np.searchsorted(start, offsets), hashes)


def window_hashes(hashes: np.ndarray, k: int) -> np.ndarray:
    """A fingerprint of every ``k`` consecutive word fingerprints; element i starts at word i."""
    if len(hashes) < k:
        return np.zeros(0, np.uint64)
    done, out, span, part = 0, None, 1, hashes
    while True:
        if k & span:
            shifted = part[done:] * np.uint64(pow(_STEP, done, 1 << 64))
            out = shifted if out is None else out[: len(shifted)] + shifted[: len(out)]
            done += span
        if done == k:
            return mix(out[: len(hashes) - k + 1])
        part = part[:-span] + part[span:] * np.uint64(pow(_STEP, span, 1 << 64))
        span *= 2


def inner_windows(first: np.ndarray, k: int) -> np.ndarray:
    """The word numbers at which ``k`` consecutive words of one text start."""
    counts = np.maximum(np.diff(first) - k + 1, 0)
    total = int(counts.sum())
    skipped = np.repeat(first[:-1] - (np.cumsum(counts) - counts), counts)
    return np.arange(total) + skipped
