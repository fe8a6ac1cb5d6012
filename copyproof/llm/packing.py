"""Pack documents into training sequences with little padding and few splits.

Each document is split into full-sequence chunks and one shorter remainder. Remainders are packed
across the corpus using minimum bin slack, which needs only a histogram of their lengths. Each chunk
is then assigned a slot by its rank among chunks of the same length. Ranks are computed within each
task, so even a length shared by a third of the corpus is never shuffled into a single partition.

A null or empty text is encoded as just the end token. Every row is packed, including duplicates and
rows with a null id. Chunks of equal length are assigned to slots in input order.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from copyproof.frames import create_local_df
from copyproof.llm import tokens
from copyproof.llm.arrays import (
    RaggedArray,
    sizes_to_offsets,
    sizes_to_row_indices,
    ranges,
    split_text_batches,
)
from copyproof.llm.bin_slack import plan_slots
from copyproof.llm.corpus import select_id_and_text, materialize

DEFAULT_SEQUENCE_LENGTH = 1024
TOKEN_ID_BYTES = 4

_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, task_rank long, token_ids binary"
_SLOT_SCHEMA = (
    "length long, first_rank long, count long, position long, abreast long, stride long"
)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    *,
    capacity: int = DEFAULT_SEQUENCE_LENGTH,
    max_slack: int = 4,
    end_id: int = tokens.END_ID,
) -> DataFrame:
    """Return one row per packed chunk, with ``token_ids`` as little-endian 32-bit integers.

    ``doc_id``, ``start``, ``length`` and ``doc_tokens`` describe the chunk's source, and
    ``sequence_id`` and ``offset`` give its packed position. Every sequence except the last has at
    most ``max_slack`` unused positions: a remainder that would leave more is split in two. With
    ``max_slack=capacity``, remainders are never split.
    """
    if capacity < 1 or max_slack < 0:
        raise ValueError("capacity must be positive and max_slack must not be negative")
    path = tokens.resolve_tokenizer_path(tokenizer_path)
    chunk_fn = partial(_tokenize_and_split, path=path, capacity=capacity, end_id=end_id)
    chunks_df = materialize(
        select_id_and_text(docs)
        .mapInArrow(chunk_fn, _PIECE_SCHEMA)
        .withColumn("task", F.spark_partition_id())
    ).rows
    rank_offset = F.expr("sum(count) OVER (PARTITION BY length ORDER BY task) - count")
    counts = materialize(
        chunks_df.groupBy("length", "task").count().withColumn("earlier", rank_offset)
    )
    histogram = dict(counts.rows.groupBy("length").sum("count").collect())
    slots_df = create_local_df(
        docs.sparkSession, plan_slots(histogram, capacity, max_slack), _SLOT_SCHEMA
    )

    task_offsets_df = counts.rows.drop("count")
    positioned_df = (
        chunks_df.join(
            (
                F.broadcast(task_offsets_df)
                if counts.fits_broadcast
                else task_offsets_df.hint("shuffle_hash")
            ),
            ["length", "task"],
        )
        .join(F.broadcast(slots_df), "length")
        .withColumn("nth", F.expr("earlier + task_rank - first_rank"))
        .filter("nth >= 0 AND nth < count")
        .withColumn(
            "at",
            F.expr("position + (nth DIV abreast) * stride + nth % abreast * length"),
        )
    )
    return _split_at_sequence_boundaries(positioned_df, capacity)


def assemble_sequences(
    chunks_df: DataFrame,
    *,
    capacity: int = DEFAULT_SEQUENCE_LENGTH,
    pad_id: int = tokens.END_ID,
) -> DataFrame:
    """Return one row per sequence with ``n_tokens``, chunk ``doc_ids`` and ``offsets``, and ``token_ids``.

    Token ids are padded to ``capacity`` unless the token count is a power of two.
    """
    sorted_chunks = F.expr(
        "sort_array(collect_list(struct(offset, doc_id, token_ids))) AS members"
    )
    concat_expr = (
        "aggregate(members, X'', (ids, member) -> concat(ids, member.token_ids))"
    )
    padded_bytes_expr = f"CAST({TOKEN_ID_BYTES} * if(bit_count(n_tokens) = 1, n_tokens, {capacity}) AS INT)"
    pad_literal = f"X'{pad_id.to_bytes(TOKEN_ID_BYTES, 'little').hex()}'"
    return (
        chunks_df.groupBy("sequence_id")
        .agg(F.sum("length").alias("n_tokens"), sorted_chunks)
        .selectExpr(
            "sequence_id",
            "n_tokens",
            "members.doc_id AS doc_ids",
            "members.offset AS offsets",
            f"rpad({concat_expr}, {padded_bytes_expr}, {pad_literal}) AS token_ids",
        )
    )


def _split_at_sequence_boundaries(positioned_df: DataFrame, capacity: int) -> DataFrame:
    """Convert global positions to sequence ids and offsets, splitting chunks that cross a boundary."""
    head_length_expr = f"least(length, {capacity} - at % {capacity})"
    split_expr = f"""inline(array(
        named_struct('skipped', 0L, 'taken', {head_length_expr}),
        named_struct('skipped', {head_length_expr}, 'taken', length - {head_length_expr})))"""
    return (
        positioned_df.selectExpr("*", split_expr)
        .filter("taken > 0")
        .selectExpr(
            "doc_id",
            "start + skipped AS start",
            "taken AS length",
            "doc_tokens",
            f"(at + skipped) DIV {capacity} AS sequence_id",
            f"(at + skipped) % {capacity} AS offset",
            f"substring(token_ids, {TOKEN_ID_BYTES} * skipped + 1, {TOKEN_ID_BYTES} * taken) AS token_ids",
        )
    )


def _tokenize_and_split(
    batches: Iterator[pa.RecordBatch], path: str, capacity: int, end_id: int
) -> Iterator[pa.RecordBatch]:
    running_counts = np.zeros(capacity + 1, np.int64)
    for batch in split_text_batches(batches, tokens.SLICE_BYTES):
        token_ids = tokens.encode(batch["text"], path, end_id)
        chunk_counts = -(-token_ids.sizes // capacity)
        doc_indices = sizes_to_row_indices(chunk_counts)
        starts = ranges(0, chunk_counts) * capacity
        lengths = np.minimum(token_ids.sizes[doc_indices] - starts, capacity)
        histogram = np.bincount(lengths, minlength=capacity + 1)
        ranks = np.empty_like(lengths)
        ranks[np.argsort(lengths, kind="stable")] = ranges(running_counts, histogram)
        running_counts += histogram
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "start": starts,
                "length": lengths,
                "doc_tokens": token_ids.sizes[doc_indices],
                "task_rank": ranks,
                "token_ids": RaggedArray(
                    token_ids.values.astype("<u4"), sizes_to_offsets(lengths)
                ).to_binary(),
            }
        )
