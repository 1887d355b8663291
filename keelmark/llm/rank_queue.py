"""A priority queue for small integer ranks, with operation cost independent of the number of queued ranks."""

from __future__ import annotations

from collections.abc import Iterator

_WORD_BITS = 64


class RankQueue:
    """A bucket queue with one list of positions per rank, indexed by a hierarchical bitmap.

    A set bit marks an occupied bucket at the lowest level, and a nonzero child word at higher levels.
    Three find-first-set operations are therefore enough to find the lowest of 262,144 ranks.
    """

    def __init__(self, size: int) -> None:
        self._buckets: list[list[int]] = [[] for _ in range(size)]
        self._bitmaps: list[list[int]] = []
        while not self._bitmaps or size > 1:
            size = -(-size // _WORD_BITS)
            self._bitmaps.append([0] * size)

    def bucket(self, rank: int) -> list[int]:
        """Return the list of positions queued at ``rank``, for the caller to append to."""
        positions = self._buckets[rank]
        if not positions:
            self._mark(rank)
        return positions

    def drain(self, limit: int) -> Iterator[tuple[int, list[int]]]:
        """Repeatedly pop and yield the lowest rank and its sorted positions while that rank is below ``limit``."""
        while self._bitmaps[-1][0] and (rank := self._first_marked()) < limit:
            positions, self._buckets[rank] = self._buckets[rank], []
            self._unmark(rank)
            yield rank, sorted(positions)

    def _first_marked(self) -> int:
        index = 0
        for bitmap in reversed(self._bitmaps):
            word = bitmap[index]
            index = index * _WORD_BITS + (word & -word).bit_length() - 1
        return index

    def _mark(self, index: int) -> None:
        for bitmap in self._bitmaps:
            index, bit = divmod(index, _WORD_BITS)
            bitmap[index] |= 1 << bit

    def _unmark(self, index: int) -> None:
        for bitmap in self._bitmaps:
            index, bit = divmod(index, _WORD_BITS)
            bitmap[index] &= ~(1 << bit)
            if bitmap[index]:
                break
