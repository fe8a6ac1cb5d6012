"""Spark job that removes every text window that also occurs in an earlier document.

Shuffling all windows would multiply the corpus size by the window length. Instead, a
``WindowMatcher`` assigns each window a content-defined anchor, so identical windows have the same
anchor and adjacent windows usually share one. A run of windows with the same anchor is a segment.

1. Materialize the corpus in blocks of a few megabytes.
2. Shuffle each block's anchors, four bytes each, into buckets to find the anchors that occur in
   more than one document. Only windows with these anchors can be duplicates.
3. Shuffle the text of the segments with those anchors. Within a block, each distinct segment's text
   is sent only for its earliest document. Each bucket compares the actual windows and returns the
   spans to remove, so hashes determine partitioning but never equality.
4. Remove the spans from each block.

To avoid skew, the windows of a hot anchor are partitioned individually by a hash of their full
content. Even a passage in a third of all documents then reaches a bucket at most once per block.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from copyproof.llm.arrays import (
    RaggedArray,
    min_by_group,
    mix64,
    sizes_to_offsets,
    is_run_start,
    sizes_to_row_indices,
    ranges,
    iter_row_ranges,
    extract_byte_ranges,
    split_text_batches,
)
from copyproof.llm.corpus import select_id_and_text, materialize

BLOCK_BYTES = 2**22
HOT_ANCHOR_SEGMENTS = 20_000

_WINDOW_BATCH_SIZE = 2**16
_CODEC = pa.Codec("zstd", compression_level=5)
_NULL_ID_SENTINEL = np.iinfo(np.int64).max
_SPAN_DTYPE = np.dtype([("start", "<u4"), ("end", "<u4")])

# Each message row holds all data sent from one block to one bucket, or vice versa.
# Binary columns are packed arrays.
_BLOCK_SCHEMA = "doc_ids array<long>, sizes array<long>, n_bytes long, texts binary"
_ANCHOR_SCHEMA = (
    "bucket long, block long, tags binary, counts binary, in_several binary"
)
_SHARED_ANCHOR_SCHEMA = "block long, keys binary, hot binary"
_SEGMENT_SCHEMA = """bucket long, block long, tags binary, doc_ids binary, starts binary,
    n_windows binary, sizes binary, texts binary"""
_REMOVAL_SCHEMA = "block long, spans binary"
_RESULT_SCHEMA = """doc_id long, n_units long, n_removed long,
    removed array<struct<start: long, end: long>>, kept binary"""


class WindowMatcher(ABC):
    """Base class for matching windows of units, such as bytes or words, in concatenated texts.

    A window is identified by its start offset. ``offsets[i]`` is the first unit of text i.
    """

    offsets: np.ndarray

    def __init__(self, texts: RaggedArray, window: int) -> None:
        self.texts, self.window = texts, window

    @abstractmethod
    def byte_range(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert unit ranges to byte ranges in the concatenated texts."""

    @abstractmethod
    def anchors(self, start: int, stop: int) -> np.ndarray:
        """Return a 64-bit anchor for each window in a range, based only on that window's content."""

    @abstractmethod
    def hashes(self, windows: np.ndarray) -> np.ndarray:
        """Return a 64-bit hash of each window's full content."""

    @abstractmethod
    def classes(self, windows: np.ndarray, tags: np.ndarray) -> np.ndarray:
        """Return zero-based ids that are equal exactly when the windows are. Input is sorted by tag."""


def remove_repeats(
    docs: DataFrame,
    matcher: type[WindowMatcher],
    window: int,
    block_bytes: int,
    hot_anchor: int,
) -> DataFrame:
    """Deduplicate windows; return ``doc_id``, ``n_units``, ``n_removed``, ``removed`` spans and ``kept`` bytes."""
    materialized = materialize(
        select_id_and_text(docs)
        .mapInArrow(partial(_make_blocks, block_bytes=block_bytes), _BLOCK_SCHEMA)
        .withColumn("block", F.monotonically_increasing_id()),
        "sum(n_bytes) AS n_bytes",
    )
    blocks = materialized.rows
    n_buckets = 1 + (materialized.measures["n_bytes"] or 0) // block_bytes

    def apply_to_blocks(df: DataFrame, step, schema: str) -> DataFrame:
        map_fn = partial(
            _map_blocks, step=step, matcher=matcher, window=window, buckets=n_buckets
        )
        return df.mapInArrow(map_fn, schema)

    def join_responses(responses: DataFrame) -> DataFrame:
        response_list = F.collect_list(
            F.struct(*responses.drop("block").columns)
        ).alias("answers")
        return blocks.join(
            responses.groupBy("block").agg(response_list), "block", "left"
        )

    shared_anchors = materialize(
        apply_to_blocks(blocks, _Block.send_anchors, _ANCHOR_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(
            lambda messages: _find_shared_anchors(messages, hot_anchor),
            _SHARED_ANCHOR_SCHEMA,
        )
    )
    removals = materialize(
        apply_to_blocks(
            join_responses(shared_anchors.rows), _Block.send_segments, _SEGMENT_SCHEMA
        )
        .groupBy("bucket")
        .applyInArrow(
            lambda messages: _find_repeats(messages, matcher, window), _REMOVAL_SCHEMA
        )
    )
    shared_anchors.discard()
    return apply_to_blocks(
        join_responses(removals.rows), _Block.cut_out, _RESULT_SCHEMA
    )


class _Segments(NamedTuple):
    """Segments as parallel arrays. A key packs the anchor's bucket (high 32 bits) and tag (low 32 bits)."""

    keys: np.ndarray
    doc_ids: np.ndarray
    starts: np.ndarray
    n_windows: np.ndarray

    def take(self, indexer: np.ndarray | slice) -> "_Segments":
        return _Segments(*(column[indexer] for column in self))


class _Block:
    """One row of the block table, with any bucket responses joined to it."""

    def __init__(
        self,
        row: pa.RecordBatch,
        matcher: type[WindowMatcher],
        window: int,
        buckets: int,
    ) -> None:
        self._row = row
        self._window = window
        self._buckets = buckets
        self._number = row["block"][0].as_py()
        self._doc_ids = row["doc_ids"][0].values
        data = _CODEC.decompress(row["texts"][0].as_buffer(), row["n_bytes"][0].as_py())
        sizes = row["sizes"][0].values.to_numpy()
        self._units = matcher(
            RaggedArray(np.frombuffer(data, np.uint8), sizes_to_offsets(sizes)), window
        )

    def send_anchors(self) -> Iterator[pa.RecordBatch]:
        segments = self._segments()
        if not len(segments.keys):
            return
        run_starts = np.flatnonzero(is_run_start(segments.keys))
        keys = segments.keys[run_starts]
        doc_ids = segments.doc_ids
        counts = np.diff(run_starts, append=len(doc_ids))
        in_multiple_docs = np.minimum.reduceat(
            doc_ids, run_starts
        ) < np.maximum.reduceat(doc_ids, run_starts)
        yield self._to_buckets(
            keys, counts=counts.astype("<u4"), in_several=in_multiple_docs
        )

    def send_segments(self) -> Iterator[pa.RecordBatch]:
        keys = self._answer("keys", np.int64)
        is_hot = self._answer("hot", bool)
        if not len(keys):
            return
        segments = self._segments()
        yield self._message(
            *self._with_texts(segments.take(np.isin(segments.keys, keys[~is_hot])))
        )

        hot_segments, texts, is_duplicate = self._with_texts(
            segments.take(np.isin(segments.keys, keys[is_hot]))
        )
        # Any bucket can return a known duplicate's span, so key by block id to spread the load.
        block_keys = self._keys(
            np.full(np.count_nonzero(is_duplicate), self._number, np.uint64)
        )
        duplicates = hot_segments.take(is_duplicate)._replace(keys=block_keys)
        yield self._message(
            duplicates, texts.filter(is_duplicate), is_duplicate[is_duplicate]
        )
        originals = hot_segments.take(~is_duplicate)
        for start, stop in iter_row_ranges(
            sizes_to_offsets(originals.n_windows), _WINDOW_BATCH_SIZE // 4
        ):
            yield self._message(
                *self._with_texts(self._singly(originals.take(slice(start, stop))))
            )

    def cut_out(self) -> Iterator[pa.RecordBatch]:
        offsets, (data, byte_offsets) = self._units.offsets, self._units.texts
        spans = self._answer("spans", _SPAN_DTYPE)
        starts, ends = (
            np.sort(spans[field]).astype(np.int64) for field in ("start", "end")
        )
        doc_indices = np.searchsorted(offsets, starts, "right") - 1
        is_span_start = is_run_start(doc_indices)
        is_span_start[1:] |= starts[1:] > ends[:-1]
        doc_indices = doc_indices[is_span_start]
        starts = starts[is_span_start]
        ends = ends[np.roll(is_span_start, -1)]
        span_offsets = np.searchsorted(doc_indices, np.arange(len(offsets)))
        merged_spans = pa.StructArray.from_arrays(
            [starts - offsets[doc_indices], ends - offsets[doc_indices]],
            ["start", "end"],
        )

        byte_starts, byte_ends = self._units.byte_range(starts, ends)
        kept_bytes = extract_byte_ranges(
            data, np.append(0, byte_ends), np.append(byte_starts, len(data))
        )
        kept_offsets = (
            byte_offsets - sizes_to_offsets(byte_ends - byte_starts)[span_offsets]
        )
        yield pa.record_batch(
            {
                "doc_id": self._doc_ids,
                "n_units": np.diff(offsets),
                "n_removed": np.diff(sizes_to_offsets(ends - starts)[span_offsets]),
                "removed": pa.ListArray.from_arrays(
                    pa.array(span_offsets, pa.int32()), merged_spans
                ),
                "kept": RaggedArray(
                    RaggedArray.of_bytes(kept_bytes).values, kept_offsets
                ).to_binary(),
            }
        )

    def _segments(self) -> _Segments:
        """Return the segments that do not cross a document boundary, sorted by key."""
        offsets = self._units.offsets
        n_windows = max(0, offsets[-1] - self._window + 1)
        stops = np.maximum(offsets[1:] - self._window + 1, offsets[:-1])
        is_boundary = np.zeros(offsets[-1] + 1, bool)
        is_boundary[offsets] = is_boundary[stops] = True
        starts = [np.empty(0, np.int64)]
        anchors = [np.empty(0, np.uint64)]
        for batch_start in range(0, n_windows, _WINDOW_BATCH_SIZE):
            batch_stop = min(batch_start + _WINDOW_BATCH_SIZE, n_windows)
            batch_anchors = self._units.anchors(batch_start, batch_stop)
            split_points = np.flatnonzero(
                is_run_start(batch_anchors) | is_boundary[batch_start:batch_stop]
            )
            starts.append(batch_start + split_points)
            anchors.append(batch_anchors[split_points])
        starts = np.concatenate(starts)
        keys = self._keys(np.concatenate(anchors))
        doc_indices = sizes_to_row_indices(np.diff(np.searchsorted(starts, offsets)))
        doc_ids = self._doc_ids.fill_null(_NULL_ID_SENTINEL).to_numpy()[doc_indices]
        valid_indices = np.flatnonzero(starts < stops[doc_indices])
        segments = _Segments(keys, doc_ids, starts, np.diff(starts, append=n_windows))
        return segments.take(valid_indices[np.argsort(keys[valid_indices])])

    def _singly(self, segments: _Segments) -> _Segments:
        """Explode segments into one segment per window, keyed by a hash of its full content."""
        windows = ranges(segments.starts, segments.n_windows)
        keys = self._keys(self._units.hashes(windows))
        doc_ids = np.repeat(segments.doc_ids, segments.n_windows)
        return _Segments(keys, doc_ids, windows, np.ones_like(windows)).take(
            np.argsort(keys)
        )

    def _keys(self, anchors: np.ndarray) -> np.ndarray:
        return (mix64(anchors) % np.uint64(self._buckets << 32)).astype(np.int64)

    def _with_texts(
        self, segments: _Segments
    ) -> tuple[_Segments, pa.Array, np.ndarray]:
        """Return the segments, their texts, and a mask of those seen in an earlier document of this block."""
        ends = segments.starts + segments.n_windows + self._window - 1
        texts = extract_byte_ranges(
            self._units.texts.values, *self._units.byte_range(segments.starts, ends)
        )
        text_codes = texts.dictionary_encode().indices.to_numpy()
        return (
            segments,
            texts,
            min_by_group(text_codes, segments.doc_ids)[text_codes] < segments.doc_ids,
        )

    def _message(
        self, segments: _Segments, texts: pa.Array, is_duplicate: np.ndarray
    ) -> pa.RecordBatch:
        """Serialize segments. Known duplicates omit their text, as the bucket only returns their spans."""
        sizes = np.where(is_duplicate, 0, RaggedArray.of_bytes(texts).sizes)
        return self._to_buckets(
            segments.keys,
            doc_ids=segments.doc_ids,
            starts=segments.starts.astype("<u4"),
            n_windows=segments.n_windows.astype("<u4"),
            sizes=sizes.astype("<u4"),
            texts=RaggedArray(
                RaggedArray.of_bytes(texts.filter(~is_duplicate)).values,
                sizes_to_offsets(sizes),
            ),
        )

    def _to_buckets(
        self, keys: np.ndarray, **columns: np.ndarray | RaggedArray
    ) -> pa.RecordBatch:
        messages = _pack_messages(
            "bucket", keys >> 32, tags=keys.astype("<u4"), **columns
        )
        return messages.add_column(
            1, "block", pa.array(np.full(len(messages), self._number))
        )

    def _answer(self, name: str, dtype) -> np.ndarray:
        return _unpack_column(self._row["answers"].flatten().field(name), dtype)


def _make_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches, block_bytes):
        texts = RaggedArray.of_bytes(batch["text"])
        yield pa.record_batch(
            {
                "doc_ids": pa.ListArray.from_arrays([0, len(batch)], batch["doc_id"]),
                "sizes": [texts.sizes],
                "n_bytes": [len(texts.values)],
                "texts": [_CODEC.compress(texts.values, asbytes=True)],
            }
        )


def _map_blocks(
    batches: Iterator[pa.RecordBatch], step, **layout
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_index in range(len(batch)):
            yield from step(_Block(batch.slice(row_index, 1), **layout))


def _find_shared_anchors(messages: pa.Table, hot_anchor: int) -> pa.Table:
    tags = _unpack_column(messages["tags"], "<u4")
    row_indices = _get_tag_row_indices(messages)
    anchor_codes = pa.array(tags).dictionary_encode().indices.to_numpy()
    is_shared = (
        np.bincount(anchor_codes, 1 + _unpack_column(messages["in_several"], bool))[
            anchor_codes
        ]
        > 1
    )
    is_hot = (
        np.bincount(anchor_codes, _unpack_column(messages["counts"], "<u4"))[
            anchor_codes
        ]
        > hot_anchor
    )
    keys = messages["bucket"][0].as_py() << 32 | tags[is_shared].astype(np.int64)
    block_ids = messages["block"].to_numpy()[row_indices[is_shared]]
    return pa.table(
        _pack_messages("block", block_ids, keys=keys, hot=is_hot[is_shared])
    )


def _find_repeats(
    messages: pa.Table, matcher: type[WindowMatcher], window: int
) -> pa.Table:
    doc_ids = _unpack_column(messages["doc_ids"], np.int64)
    tags, starts, n_windows, sizes = (
        _unpack_column(messages[name], "<u4").astype(np.int64)
        for name in ("tags", "starts", "n_windows", "sizes")
    )
    # Store the message row index in the high 32 bits so positions from different blocks cannot collide.
    starts |= _get_tag_row_indices(messages) << 32
    text_indices = np.flatnonzero(sizes)
    text_stream = pa.input_stream(
        pa.py_buffer(_unpack_column(messages["texts"], np.uint8)), _CODEC.name
    )
    texts = RaggedArray(
        np.frombuffer(text_stream.read(), np.uint8),
        sizes_to_offsets(sizes[text_indices]),
    )
    is_duplicate = np.repeat(sizes == 0, n_windows)
    is_duplicate[~is_duplicate] = _occurs_in_earlier_doc(
        texts,
        tags[text_indices],
        doc_ids[text_indices],
        n_windows[text_indices],
        matcher,
        window,
    )
    windows = ranges(starts, n_windows)[is_duplicate]
    is_span_start = is_run_start(windows - np.arange(len(windows)))
    spans = np.empty(np.count_nonzero(is_span_start), _SPAN_DTYPE)
    spans["start"], spans["end"] = (
        windows[is_span_start],
        windows[np.roll(is_span_start, -1)] + window,
    )
    block_ids = messages["block"].to_numpy()[windows[is_span_start] >> 32]
    return pa.table(_pack_messages("block", block_ids, spans=spans))


def _occurs_in_earlier_doc(
    texts: RaggedArray,
    tags: np.ndarray,
    doc_ids: np.ndarray,
    n_windows: np.ndarray,
    matcher: type[WindowMatcher],
    window: int,
) -> np.ndarray:
    """Return a mask of the segments' windows that also occur in a document with a smaller id."""
    encoded = texts.to_binary().dictionary_encode()
    text_codes = encoded.indices.to_numpy()
    order = np.argsort(min_by_group(text_codes, tags))
    distinct_texts = encoded.dictionary.take(order)
    sorted_tags, min_ids, counts = (
        min_by_group(text_codes, column)[order] for column in (tags, doc_ids, n_windows)
    )
    offsets = sizes_to_offsets(counts)

    earliest_ids = np.empty(offsets[-1], np.int64)
    group_offsets = np.append(
        np.flatnonzero(is_run_start(sorted_tags)), len(sorted_tags)
    )
    for start, stop in iter_row_ranges(offsets[group_offsets], _WINDOW_BATCH_SIZE):
        chunk = slice(group_offsets[start], group_offsets[stop])
        chunk_matcher = matcher(RaggedArray.of_bytes(distinct_texts[chunk]), window)
        windows = ranges(chunk_matcher.offsets[:-1], counts[chunk])
        class_ids = chunk_matcher.classes(
            windows, np.repeat(sorted_tags[chunk], counts[chunk])
        )
        window_doc_ids = np.repeat(min_ids[chunk], counts[chunk])
        earliest_ids[offsets[chunk.start] : offsets[chunk.stop]] = min_by_group(
            class_ids, window_doc_ids
        )[class_ids]
    window_indices = ranges(offsets[np.argsort(order)][text_codes], n_windows)
    return earliest_ids[window_indices] < np.repeat(doc_ids, n_windows)


def _pack_messages(
    name: str, destinations: np.ndarray, **columns: np.ndarray | RaggedArray
) -> pa.RecordBatch:
    """Build one row per run of equal destinations, serializing its slice of each column as bytes.

    Text is compressed here, which saves a third compared with shuffle compression alone.
    """
    run_starts = np.flatnonzero(is_run_start(destinations))
    boundaries = np.append(run_starts, len(destinations))
    packed_columns = {name: destinations[run_starts]}
    for column_name, column in columns.items():
        if isinstance(column, RaggedArray):
            chunks = (
                column.values[start:end]
                for start, end in pairwise(column.offsets[boundaries].tolist())
            )
            packed_columns[column_name] = pa.array(
                (_CODEC.compress(c, asbytes=True) for c in chunks), pa.binary()
            )
        else:
            packed_columns[column_name] = RaggedArray(column, boundaries).to_binary()
    return pa.record_batch(packed_columns)


def _unpack_column(column: pa.Array | pa.ChunkedArray, dtype) -> np.ndarray:
    return RaggedArray.of_bytes(column).values.view(dtype)


def _get_tag_row_indices(messages: pa.Table) -> np.ndarray:
    """Return the index of the message row that contains each tag."""
    return sizes_to_row_indices(RaggedArray.of_bytes(messages["tags"]).sizes // 4)
