"""Byte-level substring deduplication using a bucketed suffix array.

Suffixes are bucketed by the minimizer (minimum substring hash) of their first window. Like prefix
bucketing, this co-locates suffixes with identical windows, but it also balances the buckets and
lets adjacent suffixes be shuffled as one text segment. Each bucket is ordered with deep-shallow
sorting. Adjacent entries that match over a full window are duplicates.

Texts are read as UTF-8. Nothing is removed from texts shorter than a window, including null and
empty ones. Rows with the same id are never deduplicated against each other, and null ids sort last.
"""

import numpy as np
from pyspark.sql import DataFrame

from copyproof.llm.arrays import (
    ODD_MULTIPLIER,
    RaggedArray,
    sliding_int64_windows,
    hash_ranges,
    mix64,
)
from copyproof.llm.repeats import (
    BLOCK_BYTES,
    HOT_ANCHOR_SEGMENTS,
    WindowMatcher,
    remove_repeats,
)
from copyproof.llm.suffix_sort import SHALLOW_DEPTH, sort_suffixes


def remove_repeated_bytes(
    docs: DataFrame,
    window: int = 50,
    *,
    block_bytes: int = BLOCK_BYTES,
    hot_anchor: int = HOT_ANCHOR_SEGMENTS,
) -> DataFrame:
    """Remove every ``window``-byte substring that also occurs in a document with a smaller id.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, the maximal ``removed`` ranges, and
    ``kept_bytes``, which is binary because a removal may split a multi-byte character.
    ``block_bytes`` and ``hot_anchor`` only affect load balancing.
    """
    if window <= SHALLOW_DEPTH:
        raise ValueError(f"a window needs more than {SHALLOW_DEPTH} bytes")
    return remove_repeats(
        docs, ByteMatcher, window, block_bytes, hot_anchor
    ).selectExpr(
        "doc_id", "n_units AS n_bytes", "n_removed", "removed", "kept AS kept_bytes"
    )


class ByteMatcher(WindowMatcher):
    def __init__(self, texts: RaggedArray, window: int) -> None:
        super().__init__(texts, window)
        self.offsets = texts.offsets

    def byte_range(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return starts, ends

    def anchors(self, start: int, stop: int) -> np.ndarray:
        """Return each window's minimizer: the minimum hash of substrings about half its length."""
        length = 8 * (self.window // 16)
        chunk_hashes = mix64(
            sliding_int64_windows(
                self.texts.values[start : stop + self.window - 1]
            ).copy()
        )
        hashes = chunk_hashes[: len(chunk_hashes) - length + 1]
        for offset in range(8, length, 8):
            hashes = (
                hashes * ODD_MULTIPLIER + chunk_hashes[offset : offset + len(hashes)]
            )
        span = 1
        while step := min(span, len(hashes) - (stop - start)):
            hashes = np.minimum(hashes[:-step], hashes[step:])
            span += step
        return hashes

    def hashes(self, windows: np.ndarray) -> np.ndarray:
        return hash_ranges(self.texts.values, windows, windows + self.window)

    def classes(self, windows: np.ndarray, bucket_ids: np.ndarray) -> np.ndarray:
        order, is_group_start = sort_suffixes(
            self.texts.values, windows, bucket_ids, self.window
        )
        class_ids = np.empty_like(order)
        class_ids[order] = np.cumsum(is_group_start) - 1
        return class_ids
