"""Word-level passage deduplication using recompression (Jeż, 2015).

Rounds alternate between compressing runs of one symbol and compressing pairs of a left and a right
symbol. A symbol is identified by a hash of what it replaces, and one bit of that hash marks it as
left or right. All tasks therefore derive the same symbols without shuffling a dictionary, and
identical passages get the same symbols except near their boundaries. Each symbol tracks its
context, the range of words that determines it. A window's anchor is the highest-ranked symbol whose
context lies entirely within the window, so every duplicate of the window has the same anchor.
Windows that share an anchor are then compared word by word.

Words are delimited by ASCII whitespace. Nothing is removed from texts shorter than one window,
including null or empty texts. Rows with the same id are never deduplicated against each other, and
null ids sort last.
"""

from collections.abc import Iterator
from functools import cached_property
from itertools import count
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from copyproof.llm.arrays import (
    ODD_MULTIPLIER,
    RaggedArray,
    hash_ranges,
    mix64,
    factorize_windows,
    is_run_start,
)
from copyproof.llm.repeats import (
    BLOCK_BYTES,
    HOT_ANCHOR_SEGMENTS,
    WindowMatcher,
    remove_repeats,
)
from copyproof.llm.words import Words

# Symbols of this many bytes rarely match by chance, so longer symbols are no better as anchors.
_WORD_PREFIX_BYTES = 24


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 50,
    *,
    block_bytes: int = BLOCK_BYTES,
    hot_anchor: int = HOT_ANCHOR_SEGMENTS,
) -> DataFrame:
    """Remove every passage of ``window`` words that also occurs in a document with a smaller id.

    Returns ``doc_id``, ``n_words``, ``n_removed``, the ``removed`` word ranges, and the remaining
    ``text`` with its original whitespace. ``block_bytes`` and ``hot_anchor`` only affect load
    balancing.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    return remove_repeats(
        docs, WordMatcher, window, block_bytes, hot_anchor
    ).selectExpr(
        "doc_id",
        "n_units AS n_words",
        "n_removed",
        "removed",
        "CAST(kept AS STRING) AS text",
    )


class Symbols(NamedTuple):
    """Recompression symbols, each fully determined by its context: words ``first`` through ``last``."""

    names: np.ndarray
    n_bytes: np.ndarray
    first: np.ndarray
    last: np.ndarray

    def take(self, indices: np.ndarray) -> "Symbols":
        return Symbols(*(column[indices] for column in self))


class WordMatcher(WindowMatcher):
    def __init__(self, texts: RaggedArray, window: int) -> None:
        super().__init__(texts, window)
        self._words = Words(texts)
        self.offsets = self._words.offsets

    def byte_range(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return self._words.starts[starts], self._words.ends[ends - 1]

    def anchors(self, start: int, stop: int) -> np.ndarray:
        words = self._word_symbols(slice(start, stop + self.window - 1))
        symbols = Symbols(
            *map(np.concatenate, zip(words, *recompress(words, self.window)))
        )
        length_penalty = (
            _WORD_PREFIX_BYTES - np.minimum(symbols.n_bytes, _WORD_PREFIX_BYTES)
        ).astype(np.uint64)
        return _min_over_covering_ranges(
            length_penalty << np.uint64(59) | symbols.names >> np.uint64(5),
            np.maximum(symbols.last - self.window + 1, 0),
            np.minimum(symbols.first + 1, stop - start),
        )

    def hashes(self, windows: np.ndarray) -> np.ndarray:
        window_hashes = np.zeros(len(windows), np.uint64)
        for offset in range(self.window):
            window_hashes = mix64(window_hashes) + self._word_names[windows + offset]
        return window_hashes

    def classes(self, windows: np.ndarray, tags: np.ndarray) -> np.ndarray:
        return factorize_windows(
            self._words.encoded().indices.to_numpy(), windows, self.window
        )

    @cached_property
    def _word_names(self) -> np.ndarray:
        return self._word_symbols(slice(None)).names

    def _word_symbols(self, word_slice: slice) -> Symbols:
        starts = self._words.starts[word_slice]
        ends = self._words.ends[word_slice]
        data = self.texts.values[starts[0] : ends[-1]]
        hashes = hash_ranges(data, starts - starts[0], ends - starts[0])
        positions = np.arange(len(hashes), dtype=np.int32)
        return Symbols(hashes, (ends - starts).astype(np.int32), positions, positions)


def recompress(symbols: Symbols, window: int) -> Iterator[Symbols]:
    """Yield each round's new symbols whose context fits in a window, until no symbol's context fits."""
    for level in count():
        if not np.any(symbols.last - symbols.first < window):
            return
        symbols, is_new = (
            _compress_pairs(symbols, level // 2)
            if level % 2
            else _compress_runs(symbols)
        )
        yield symbols.take(
            np.flatnonzero(is_new & (symbols.last - symbols.first < window))
        )


def _compress_runs(symbols: Symbols) -> tuple[Symbols, np.ndarray]:
    """Merge runs of equal symbols. A run depends on both neighbours, so the first and last are dropped."""
    boundaries = np.flatnonzero(is_run_start(symbols.names))
    starts, ends = boundaries[1:-1], boundaries[2:]
    hashes = symbols.names[starts]
    n_bytes = symbols.n_bytes[starts]
    lengths = ends - starts
    runs = np.flatnonzero(lengths > 1)
    hashes[runs] = mix64(hashes[runs] + mix64(lengths[runs].astype(np.uint64)))
    n_bytes[runs] *= lengths[runs]
    return (
        Symbols(hashes, n_bytes, symbols.first[starts - 1], symbols.last[ends]),
        lengths > 1,
    )


def _compress_pairs(symbols: Symbols, round_number: int) -> tuple[Symbols, np.ndarray]:
    """Merge left-right pairs. A left symbol depends on its successor, a right one on its predecessor."""
    is_left = symbols.names & np.uint64(1 << round_number % 64) != 0
    is_pair_start = np.append(is_left[:-1] & ~is_left[1:], False)
    is_dropped = np.append(~is_left[0], is_pair_start[:-1])
    is_dropped[-1] |= is_left[-1]
    retained = np.flatnonzero(~is_dropped)
    hashes = symbols.names[retained]
    n_bytes = symbols.n_bytes[retained]
    is_pair = is_pair_start[retained]
    pairs = np.flatnonzero(is_pair)
    right_indices = retained[pairs] + 1
    hashes[pairs] = mix64(hashes[pairs] * ODD_MULTIPLIER + symbols.names[right_indices])
    n_bytes[pairs] += symbols.n_bytes[right_indices]
    context_ends = retained + is_left[retained]
    return (
        Symbols(
            hashes, n_bytes, symbols.first[context_ends - 1], symbols.last[context_ends]
        ),
        is_pair,
    )


def _min_over_covering_ranges(
    values: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Return the minimum value over all ranges covering each position.

    Uses a reverse sparse table: each range is split into two overlapping ranges of power-of-two
    length, and minima are pushed down to the halves one level at a time.
    """
    size = int(stops.max())
    levels = np.frexp(stops - starts)[1] - 1
    sparse_table = np.full((levels.max() + 1, size), np.iinfo(np.uint64).max, np.uint64)
    for positions in (starts, stops - (1 << levels)):
        np.minimum.at(sparse_table.reshape(-1), levels * size + positions, values)
    for level in range(len(sparse_table) - 1, 0, -1):
        half = 1 << level - 1
        parent_mins = sparse_table[level]
        child_mins = sparse_table[level - 1]
        np.minimum(child_mins, parent_mins, out=child_mins)
        np.minimum(child_mins[half:], parent_mins[:-half], out=child_mins[half:])
    return sparse_table[0]
