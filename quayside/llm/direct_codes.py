"""Directly addressable codes (Brisaboa, Ladra and Navarro, 2013): compressed integers with random access.

Each value is split into chunks of bits, least significant first. Level 1 stores the first chunk of every
value, level 2 the second chunk of those that need one, and so on. A bitmap flags the values that continue,
and a value's rank (the number of set bits before it) is its index in the next level.

Layout, in little-endian 64-bit words:

    the number of levels
    for each level: the chunk width in bits and the chunk count
    for each level: the chunks, packed from the low bits up without crossing word boundaries
        except for the last level: the continuation bitmap, then the rank of every 512th bit
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

WORD_DTYPE = np.dtype("<u8")
RANK_BLOCK_WORDS = 8


def _count_words_needed(count: int, per_word: int) -> int:
    return -(-count // per_word)


def _bit_offsets(width: int) -> np.ndarray:
    return np.arange(64 // width, dtype=WORD_DTYPE) * width


def find_optimal_widths(values: np.ndarray) -> list[int]:
    """Find the chunk widths that minimize the encoded size, using dynamic programming."""
    n_bits = max(int(values.max(initial=0)).bit_length(), 1)

    def bits_per_chunk(low: int, high: int) -> float:
        return 64 / (64 // (high - low)) + (
            1 + 1 / RANK_BLOCK_WORDS if high < n_bits else 0
        )

    best = {n_bits: (0.0, [])}
    for low in reversed(range(n_bits)):
        n_chunks = np.count_nonzero(values >= 1 << low) if low else len(values)
        candidates = [
            (n_chunks * bits_per_chunk(low, high) + cost, [high - low, *rest])
            for high, (cost, rest) in best.items()
        ]
        best[low] = min(candidates)
    return best[0][1]


def encode(values: np.ndarray) -> bytes:
    """Encode unsigned 32-bit integers as directly addressable codes."""
    widths = find_optimal_widths(values)
    header, sections = [len(widths)], []
    for level, width in enumerate(widths, 1):
        header += [width, len(values)]
        chunks = np.pad(values & (1 << width) - 1, (0, -len(values) % (64 // width)))
        sections.append(chunks.reshape(-1, 64 // width) @ (1 << _bit_offsets(width)))
        if level < len(widths):
            has_next_chunk = values >= 1 << width
            bitmap = np.packbits(
                np.pad(has_next_chunk, (0, -len(values) % 64)), bitorder="little"
            ).view(WORD_DTYPE)
            popcounts = np.bitwise_count(bitmap)
            sections += [bitmap, (np.cumsum(popcounts) - popcounts)[::RANK_BLOCK_WORDS]]
            values = values.compress(has_next_chunk) >> width
    return np.concatenate(
        [np.array(header, WORD_DTYPE), *sections], dtype=WORD_DTYPE
    ).tobytes()


class _Level(NamedTuple):
    """A level's chunk width and the word offsets of its sections."""

    width: int
    chunks: int
    bitmap: int
    ranks: int


class DirectAccessCodes:
    """Random-access reader for codes at byte offset `start` of a file, accessed through `read(n_bytes, offset)`."""

    def __init__(self, read: Callable[[int, int], bytes], start: int = 0):
        self._read, self._start = read, start
        n_levels = self._words(0, 1).item()
        self._levels, offset = [], 1 + 2 * n_levels
        for width, count in self._words(1, offset).reshape(-1, 2).tolist():
            bitmap_offset = offset + _count_words_needed(count, 64 // width)
            bitmap_words = _count_words_needed(count, 64)
            self._levels.append(
                _Level(width, offset, bitmap_offset, bitmap_offset + bitmap_words)
            )
            offset = (
                bitmap_offset
                + bitmap_words
                + _count_words_needed(bitmap_words, RANK_BLOCK_WORDS)
            )

    def _words(self, first: int, stop: int) -> np.ndarray:
        return np.frombuffer(
            self._read(
                WORD_DTYPE.itemsize * (stop - first),
                self._start + WORD_DTYPE.itemsize * first,
            ),
            WORD_DTYPE,
        )

    def slice(self, start: int, stop: int) -> np.ndarray:
        """Decode the values in the range [start, stop). A single value reads at most ten words per level."""
        return self._slice(0, start, stop)

    def _slice(self, depth: int, start: int, stop: int) -> np.ndarray:
        if start >= stop:
            return np.empty(0, np.uint32)
        level = self._levels[depth]
        per_word = 64 // level.width
        words = self._words(
            level.chunks + start // per_word,
            level.chunks + _count_words_needed(stop, per_word),
        )
        chunks = (words[:, None] >> _bit_offsets(level.width)).astype(np.uint32).ravel()
        values = chunks[start % per_word :][: stop - start] & (1 << level.width) - 1
        if depth + 1 < len(self._levels):
            block, bit_offset = divmod(start, 64 * RANK_BLOCK_WORDS)
            words = self._words(
                level.bitmap + block * RANK_BLOCK_WORDS,
                level.bitmap + _count_words_needed(stop, 64),
            )
            has_next_chunk = np.unpackbits(
                words.view(np.uint8), bitorder="little"
            ).view(bool)
            rank = self._words(
                level.ranks + block, level.ranks + block + 1
            ).item() + int(has_next_chunk[:bit_offset].sum())
            continuation_indices = np.flatnonzero(
                has_next_chunk[bit_offset:][: stop - start]
            )
            values[continuation_indices] |= (
                self._slice(depth + 1, rank, rank + len(continuation_indices))
                << level.width
            )
        return values
