"""Deep-shallow suffix sorting (Manzini and Ferragina, 2004), batched over many small buckets.

Multikey quicksort orders suffixes by their leading bytes. Groups still tied at the shallow depth
are sorted with blind tries, which compare each suffix in full only with the leaf its search
reaches. Every step is vectorized across all groups.
"""

import numpy as np

from copyproof.llm.arrays import (
    sliding_int64_windows,
    sizes_to_offsets,
    is_run_start,
    sizes_to_row_indices,
    ranges,
)

SHALLOW_DEPTH = 16


def sort_suffixes(
    data: np.ndarray, suffixes: np.ndarray, buckets: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes within each bucket by their first ``depth`` bytes.

    Buckets must be contiguous, suffixes must be at least ``depth`` bytes long, and ``depth`` must
    exceed ``SHALLOW_DEPTH``. Returns the sort indices and a mask of the sorted positions whose
    suffix differs from the previous one within ``depth`` bytes.
    """
    characters = sliding_int64_windows(data, ">u8").astype(np.uint64)
    order = np.arange(len(suffixes))
    is_group_start = is_run_start(buckets)
    for offset in range(0, SHALLOW_DEPTH, 8):
        _quicksort(characters[suffixes + offset], order, is_group_start)

    starts, sizes = _find_tied_groups(is_group_start)
    if len(sizes):
        positions = ranges(starts, sizes)
        tails = characters[
            suffixes[order[positions], None] + np.arange(SHALLOW_DEPTH, depth, 8)
        ]
        tails[:, -1] >>= np.uint64(8 * (-depth % 8))
        ranks = _BlindTries(tails, sizes).ranks()
        deep_order = np.argsort(ranks, kind="stable")
        order[positions] = order[positions[deep_order]]
        is_group_start[positions] = is_run_start(ranks[deep_order])
    return order, is_group_start


def _find_tied_groups(is_group_start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    starts = np.flatnonzero(is_group_start)
    sizes = np.diff(starts, append=len(is_group_start))
    return starts[sizes > 1], sizes[sizes > 1]


def _quicksort(keys: np.ndarray, order: np.ndarray, is_group_start: np.ndarray) -> None:
    """Run multikey quicksort in place on one character, with three-way partitioning of tied groups.

    Partitions below and above the pivot are split again. Ties are left for the next character.
    """
    starts, sizes = _find_tied_groups(is_group_start)
    while len(sizes):
        members = order[ranges(starts, sizes)]
        offsets = sizes_to_offsets(sizes)
        values = keys[members]
        low = values[offsets[:-1]]
        middle = values[offsets[:-1] + sizes // 2]
        high = values[offsets[1:] - 1]
        pivots = np.repeat(
            np.clip(middle, np.minimum(low, high), np.maximum(low, high)), sizes
        )
        partitions = []
        for mask in (values < pivots, values == pivots, values > pivots):
            selected = np.flatnonzero(mask)
            counts = np.add.reduceat(mask, offsets[:-1], dtype=np.int64)
            order[ranges(starts, counts)] = members[selected]
            is_group_start[starts[counts > 0]] = True
            partitions.append((starts[counts > 1], counts[counts > 1]))
            starts = starts + counts
        starts, sizes = map(np.concatenate, zip(partitions[0], partitions[2]))


class _BlindTries:
    """One binary blind trie per group of strings. Each string is a row of 64-bit characters.

    A node stores only the index of the bit at which its two subtrees differ. ``_links`` holds
    both children of each node, followed by the roots. Negative links encode leaves as ``~index``.
    """

    def __init__(self, strings: np.ndarray, sizes: np.ndarray) -> None:
        self._strings = strings
        self._n_nodes = 0
        self._bits = np.zeros(len(strings), np.int64)
        self._links = np.append(
            np.zeros(2 * len(strings), np.int64), ~sizes_to_offsets(sizes)[:-1]
        )
        self._root_of = 2 * len(strings) + sizes_to_row_indices(sizes)
        self._leaf_of = np.arange(len(strings))
        pending = np.flatnonzero(~is_run_start(self._root_of))
        while len(pending):
            pending = self._insert(pending)

    def ranks(self) -> np.ndarray:
        """Return each string's left-to-right rank among the leaves of all tries."""
        links = self._links[2 * len(self._strings) :]
        while np.any(is_node := links >= 0):
            left_links = 2 * links[is_node]
            positions = np.flatnonzero(is_node) + np.arange(len(left_links))
            links = np.repeat(links, 1 + is_node)
            links[positions], links[positions + 1] = (
                self._links[left_links],
                self._links[left_links + 1],
            )
        ranks = np.empty(len(self._strings), np.int64)
        ranks[~links] = np.arange(len(links))
        return ranks[self._leaf_of]

    def _insert(self, string_ids: np.ndarray) -> np.ndarray:
        """Insert at most one new string per link and return the string ids to retry."""
        no_limit = np.full(len(string_ids), 64 * self._strings.shape[1])
        leaves = ~self._links[self._descend(string_ids, no_limit)]
        difference = self._strings[string_ids] ^ self._strings[leaves]
        column = (difference != 0).argmax(axis=1)
        first_diff = difference[np.arange(len(string_ids)), column]
        is_new = first_diff != 0
        self._leaf_of[string_ids[~is_new]] = leaves[~is_new]

        string_ids = string_ids[is_new]
        bits = 64 * column[is_new] + _count_leading_zeros(first_diff[is_new])
        links, selected = np.unique(self._descend(string_ids, bits), return_index=True)
        nodes = self._n_nodes + np.arange(len(links))
        side = self._bit(string_ids[selected], bits[selected])
        self._bits[nodes] = bits[selected]
        self._links[2 * nodes + side] = ~string_ids[selected]
        self._links[2 * nodes + 1 - side] = self._links[links]
        self._links[links] = nodes
        self._n_nodes += len(nodes)
        return np.delete(string_ids, selected)

    def _descend(self, string_ids: np.ndarray, bit_limits: np.ndarray) -> np.ndarray:
        """Return each string's link to a leaf or to the first node at or beyond its bit limit."""
        links = self._root_of[string_ids]
        active = np.arange(len(string_ids))
        while len(active):
            nodes = self._links[links[active]]
            can_descend = (nodes >= 0) & (self._bits[nodes] < bit_limits[active])
            active = active[can_descend]
            nodes = nodes[can_descend]
            links[active] = 2 * nodes + self._bit(string_ids[active], self._bits[nodes])
        return links

    def _bit(self, string_ids: np.ndarray, bits: np.ndarray) -> np.ndarray:
        return (
            self._strings[string_ids, bits >> 6].view(np.int64) >> 63 - (bits & 63) & 1
        )


def _count_leading_zeros(values: np.ndarray) -> np.ndarray:
    for shift in (1, 2, 4, 8, 16, 32):
        values = values | values >> np.uint64(shift)
    return 64 - np.bitwise_count(values).astype(np.int64)
