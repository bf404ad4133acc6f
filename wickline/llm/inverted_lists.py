"""T-occurrence search over the inverted lists of one tile.

Implements MergeSkip and DivideSkip from Li, Lu and Lu, "Efficient Merging and Filtering
Algorithms for Approximate String Searches" (ICDE 2008). Each posting list entry is a bitmask over
a page of 64 sets, so a cluster of near-duplicates costs one heap operation per page, not per set.
"""

from __future__ import annotations

import heapq
import math
from bisect import bisect_left
from collections.abc import Iterator, Sequence

import numpy as np

PAGE_SIZE = 64
# Cost of a binary search probe relative to a heap operation, as tuned in the paper.
_PROBE_COST = 0.0085


def find_sorted_positions(sorted_keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the position of each value in ``sorted_keys``, or -1 if it is absent."""
    if not len(sorted_keys):
        return np.full(values.shape, -1)
    positions = np.minimum(sorted_keys.searchsorted(values), len(sorted_keys) - 1)
    return np.where(sorted_keys[positions] == values, positions, -1)


class InvertedIndex:
    """Maps each token to the sorted pages of the sets that contain it. Sets must be non-empty."""

    def __init__(self, token_sets: Sequence[np.ndarray]) -> None:
        set_ids = np.repeat(
            np.arange(len(token_sets)), [len(tokens) for tokens in token_sets]
        )
        self._page_count = -(-len(token_sets) // PAGE_SIZE)
        self._tokens, list_ids = np.unique(
            np.concatenate(token_sets), return_inverse=True
        )
        self._lengths = np.bincount(list_ids)
        # Posting lists are stored contiguously, so one sorted key array serves every binary search.
        keys = list_ids * self._page_count + set_ids // PAGE_SIZE
        self._keys, entries = np.unique(keys, return_inverse=True)
        self._masks = np.zeros(len(self._keys), "<u8")
        np.add.at(
            self._masks,
            entries,
            np.uint64(1) << (set_ids % PAGE_SIZE).astype(np.uint64),
        )
        self._starts = self._keys.searchsorted(
            np.arange(len(self._tokens) + 1) * self._page_count
        )
        self._pages = (self._keys % self._page_count).tolist()

    def search(
        self, query: np.ndarray, min_overlap: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and overlaps of sets with at least ``min_overlap`` tokens of ``query``."""
        empty_result = np.empty(0, np.int64), np.empty(0, np.int64)
        list_ids = find_sorted_positions(self._tokens, query)
        list_ids = list_ids[list_ids >= 0]
        if len(list_ids) < min_overlap:
            return empty_result
        list_ids = list_ids[np.argsort(-self._lengths[list_ids])]
        target_long_count = min_overlap / (
            _PROBE_COST * math.log2(self._lengths[list_ids[0]]) + 1
        )
        long_count = min(min_overlap - 1, int(target_long_count))
        long_lists = list_ids[:long_count]
        short_lists = list_ids[long_count:]

        pages, counts = [], []
        for page, entries in self._merge_skip(short_lists, min_overlap - long_count):
            page_overlaps = _bit_counts(self._masks[entries])
            if page_overlaps.max() >= min_overlap - long_count:
                pages.append(page)
                counts.append(page_overlaps)
        if not pages:
            return empty_result
        pages = np.array(pages)
        overlaps = np.array(counts) + self._probe(long_lists, pages)
        rows, bits = np.nonzero(overlaps >= min_overlap)
        return pages[rows] * PAGE_SIZE + bits, overlaps[rows, bits].astype(np.int64)

    def _merge_skip(
        self, list_ids: np.ndarray, min_lists: int
    ) -> Iterator[tuple[int, list[int]]]:
        """Yield each page found in at least ``min_lists`` posting lists, with its entry indices."""
        pages = self._pages
        spans = zip(
            self._starts[list_ids].tolist(), self._starts[list_ids + 1].tolist()
        )
        heap = [(pages[start], start, end) for start, end in spans]
        heapq.heapify(heap)
        while len(heap) >= min_lists:
            page, popped = heap[0][0], []
            while heap and heap[0][0] == page:
                popped.append(heapq.heappop(heap))
            if len(popped) >= min_lists:
                yield page, [entry for _, entry, _ in popped]
                next_page = page + 1
            else:
                # Skip to the head of the min_lists-th list: no earlier page can be in enough lists.
                while len(popped) < min_lists - 1:
                    popped.append(heapq.heappop(heap))
                next_page = heap[0][0]
            for _, entry, end in popped:
                entry = bisect_left(pages, next_page, entry, end)
                if entry < end:
                    heapq.heappush(heap, (pages[entry], entry, end))

    def _probe(self, list_ids: np.ndarray, pages: np.ndarray) -> np.ndarray:
        """Count how many of the lists contain each set in ``pages``, using binary search."""
        entries = find_sorted_positions(
            self._keys, list_ids * self._page_count + pages[:, None]
        )
        return _bit_counts(
            np.where(entries >= 0, self._masks[entries], 0).astype("<u8")
        )


def _bit_counts(masks: np.ndarray) -> np.ndarray:
    """Count how often each of the 64 bits is set along the last axis."""
    bits = np.unpackbits(masks[..., None].view(np.uint8), axis=-1, bitorder="little")
    return bits.sum(axis=-2, dtype=np.int32)
