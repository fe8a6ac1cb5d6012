"""Task-local word shingle sets, with MinHash signatures and exact Jaccard similarity matching."""

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from copyproof.llm.arrays import (
    RaggedArray,
    hash_ranges,
    mix64,
    factorize_windows,
    sizes_to_offsets,
    is_run_start,
    sizes_to_row_indices,
    ranges,
)
from copyproof.llm.words import Words

N_TOKENS = 128
SLICE_BYTES = 2**19

_MATRIX_CELLS = 2**22


class ShingleSets:
    """The distinct shingles of each text, encoded as collision-free integer ids.

    ASCII letters are lowercased first. A text with fewer than ``width`` words yields a single
    padded shingle, or none if it has no words.
    """

    def __init__(self, texts: pa.Array | pa.ChunkedArray, width: int) -> None:
        words = Words(RaggedArray.of_bytes(pc.ascii_lower(texts)))
        encoded = words.encoded()
        n_words = np.diff(words.offsets)
        pad_sizes = np.where(n_words > 0, np.maximum(width - n_words, 0), 0)
        pad_id = len(encoded.dictionary)
        pad_positions = np.repeat(words.offsets[1:], pad_sizes)
        counts = np.maximum(n_words + pad_sizes - width + 1, 0)

        self._width = width
        self._vocabulary = encoded.dictionary
        self._words = np.insert(encoded.indices.to_numpy(), pad_positions, pad_id)
        text_starts = sizes_to_offsets(n_words + pad_sizes)[:-1]
        self._starts = RaggedArray(
            ranges(text_starts, counts), sizes_to_offsets(counts)
        )
        shingle_ids = factorize_windows(self._words, self._starts.values, width)
        packed_keys = np.sort(sizes_to_row_indices(counts) << 32 | shingle_ids)
        packed_keys = packed_keys[is_run_start(packed_keys)]
        self._texts = packed_keys >> 32
        self._shingles = packed_keys & 0xFFFFFFFF
        self.sizes = np.bincount(self._texts, minlength=len(texts))

    def hashes(self) -> RaggedArray:
        """Return each text's 64-bit shingle hashes, including duplicates. Stable across tasks."""
        data, offsets = RaggedArray.of_bytes(self._vocabulary)
        word_hashes = np.append(
            hash_ranges(data, offsets[:-1], offsets[1:]), np.uint64(0)
        )[self._words]
        hashes = np.zeros(len(self._starts.values), np.uint64)
        for i in range(self._width):
            hashes = mix64(hashes + word_hashes[self._starts.values + i])
        return RaggedArray(hashes.view(np.int64), self._starts.offsets)

    def minwise_tokens(self, seed: int) -> np.ndarray:
        """Return each set's MinHash signature: the minimum 32-bit hash under each permutation."""
        hashes = self.hashes().values.astype(np.uint32) | 1
        set_starts = self._starts.offsets[:-1][self.sizes > 0]
        factors = (
            np.random.default_rng(seed).integers(2**32, size=N_TOKENS, dtype=np.uint32)
            | 1
        )
        signatures = np.zeros((len(self.sizes), N_TOKENS), "<u4")
        min_hashes = [
            np.minimum.reduceat(hashes * factor, set_starts) for factor in factors
        ]
        signatures[self.sizes > 0] = np.column_stack(min_hashes)
        return signatures

    def links(
        self, n_queries: int, threshold: Fraction
    ) -> tuple[np.ndarray, np.ndarray]:
        """Pair the first ``n_queries`` sets with all sets at Jaccard similarity >= threshold."""
        n_sets = len(self.sizes)
        # Only shingles shared by a query set and another set contribute to an intersection.
        is_shared = np.bincount(self._shingles) > 1
        is_shared &= (
            np.bincount(
                self._shingles[self._texts < n_queries], minlength=len(is_shared)
            )
            > 0
        )
        mask = is_shared[self._shingles]
        rows = self._texts[mask]
        columns = (np.cumsum(is_shared) - 1)[self._shingles[mask]]

        intersection = np.zeros((n_queries, n_sets), np.int64)
        n_columns = np.count_nonzero(is_shared)
        chunk_size = max(1, _MATRIX_CELLS // n_sets)
        for start in range(0, n_columns, chunk_size):
            in_chunk = (columns >= start) & (columns < start + chunk_size)
            matrix = np.zeros((n_sets, min(chunk_size, n_columns - start)), np.float32)
            matrix[rows[in_chunk], columns[in_chunk] - start] = 1
            intersection += (matrix[:n_queries] @ matrix.T).astype(np.int64)
        union = self.sizes[:n_queries, None] + self.sizes - intersection
        return np.nonzero(
            intersection * threshold.denominator >= union * threshold.numerator
        )


def least_linked(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node with the smallest node id in its connected component."""
    labels = np.arange(n_nodes)
    while np.any(unmerged := labels[src] != labels[dst]):
        src = labels[src[unmerged]]
        dst = labels[dst[unmerged]]
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while np.any(labels[labels] != labels):
            labels = labels[labels]
    return labels
