"""Queries that run each corpus operator on a full stored table and return auditable results.

``data_dir`` contains the ``documents``, ``labels`` and ``pages`` Parquet tables. Texts and token
ids are reported as digests, so two runs can be compared without moving the corpus.
"""

import zlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from copyproof.llm.corpus import read_table
from copyproof.llm.exact_dedup import find_exact_duplicates
from copyproof.llm.mixing import fit_mixture
from copyproof.llm.near_dedup import find_near_duplicates
from copyproof.llm.packing import pack_documents
from copyproof.llm.pii import find_personal_data, fit_detector
from copyproof.llm.pii_examples import generate_example_sentences
from copyproof.llm.quality import score_quality
from copyproof.llm.recompression import remove_repeated_passages
from copyproof.llm.suffix_dedup import remove_repeated_bytes
from copyproof.llm.token_store import read_token_store, write_token_store
from copyproof.llm.warc import read_warc, write_warc
from copyproof.scratch import new_scratch_path

LANGUAGE_WEIGHTS = {"en": 0.52, "de": 0.18, "fr": 0.18, "es": 0.12}
# The raw corpus mixture retains a small share of junk, and upsampling is capped at four epochs.
RAW_CORPUS_WEIGHTS = {"en": 0.40, "de": 0.20, "fr": 0.20, "es": 0.18, "junk": 0.02}
MAX_EPOCHS = 4
MAX_LABELS = 500_000


def report_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the near-duplicate cluster of each document."""
    return find_near_duplicates(_read_documents(spark, data_dir))


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC and report the record read back for each page."""
    warc_dir = new_scratch_path(spark, "warc")
    write_warc(read_table(spark, data_dir, "pages"), warc_dir)
    return read_warc(spark, warc_dir).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def report_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical copy retained by exact deduplication."""
    return find_exact_duplicates(_read_documents(spark, data_dir)).selectExpr(
        "doc_id", "keep_id", "group_size", "kept", "lower(hex(digest)) AS text_sha256"
    )


def report_mixture_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's domain shares and its sampling rate for the target domain weights."""
    docs = _read_documents(spark, data_dir)
    training_set = build_domain_training_set(
        docs, spark.read.parquet(f"{data_dir}/labels.parquet")
    )
    return fit_mixture(
        docs, training_set, RAW_CORPUS_WEIGHTS, max_rate=MAX_EPOCHS
    ).rates()


def report_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document results of removing 50-word passages found in an earlier document."""
    normalized_text = F.trim(
        F.regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return remove_repeated_passages(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def report_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's text statistics and whether it passes the quality rules."""
    return score_quality(_read_documents(spark, data_dir))


def report_repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document results of removing 50-byte substrings found in an earlier document."""
    return remove_repeated_bytes(_read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "CAST(size(removed) AS BIGINT) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )


def token_store_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all token ids to ORC and report what is read back for each document."""
    store_dir = new_scratch_path(spark, "tokens")
    write_token_store(_read_documents(spark, data_dir), store_dir)
    checksum = F.arrow_udf(_ids_crc32, "long")("token_ids").alias("ids_crc32")
    return read_token_store(spark, store_dir).select(
        "doc_id", "start", "n_tokens", checksum
    )


def report_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report all PII spans per document, with counts and a digest of those marked ``certain``."""

    def serialize_spans_expr(spans: str) -> str:
        return f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    count_exprs = (
        f"CAST(size(filter(spans, s -> s.certain AND s.kind = '{kind}')) AS BIGINT) AS n_{kind}"
        for kind in ("email", "ip", "card", "phone")
    )
    detector = fit_detector(generate_example_sentences(spark))
    return find_personal_data(_read_documents(spark, data_dir), detector).selectExpr(
        "doc_id",
        *count_exprs,
        f"sha2({serialize_spans_expr('filter(spans, s -> s.certain)')}, 256) AS base_sha256",
        f"{serialize_spans_expr('spans')} AS spans",
    )


def report_packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the position of each document piece after packing into 1,024-token sequences."""
    return add_piece_checksums(pack_documents(_read_documents(spark, data_dir)))


def build_domain_training_set(
    docs: DataFrame, labels: DataFrame, max_labels: int = MAX_LABELS
) -> DataFrame:
    """Return ``text`` and ``domain`` (the language, or ``junk`` if low quality) for labelled documents.

    Labels are downsampled to at most ``max_labels`` for classifier training, so they can always
    be broadcast and no text is shuffled.
    """
    non_null_labels = labels.filter("quality IS NOT NULL")
    sampled_labels = (
        non_null_labels.sample(
            fraction=min(1.0, max_labels / max(non_null_labels.count(), 1)), seed=1
        )
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
        .limit(max_labels)
    )
    return (
        docs.select("doc_id", "text", "lang")
        .join(F.broadcast(sampled_labels), "doc_id")
        .selectExpr("text", "if(quality = 0, 'junk', lang) AS domain")
    )


def add_piece_checksums(pieces: DataFrame, *extra_columns: str) -> DataFrame:
    """Return packed piece metadata with a CRC32 checksum of each piece's token ids."""
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        *extra_columns,
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def _ids_crc32(token_ids: pa.Array) -> pa.Array:
    ids = token_ids.values.to_numpy().astype("<i4", copy=False)
    offsets = token_ids.offsets.to_pylist()
    return pa.array(
        [zlib.crc32(ids[start:end]) for start, end in zip(offsets, offsets[1:])],
        pa.int64(),
    )
