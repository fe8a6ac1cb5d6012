"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output, and the directory of input tables. All
but the last return rows of their input with the schema unchanged. See each stage's operator for
how it handles null texts and ids, duplicate rows and empty tables.
"""

from pyspark.sql import DataFrame, SparkSession

from copyproof.llm.corpus import read_table, materialize
from copyproof.llm.exact_dedup import drop_exact_duplicates
from copyproof.llm.mixing import fit_mixture
from copyproof.llm.near_dedup import drop_near_duplicates
from copyproof.llm.packing import pack_documents
from copyproof.llm.quality import drop_low_quality
from copyproof.llm.queries import (
    LANGUAGE_WEIGHTS,
    build_domain_training_set,
    add_piece_checksums,
)
from copyproof.scratch import scratch_scope


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text."""
    return drop_low_quality(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping one row with the largest id."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the smallest id from each cluster of near duplicates."""
    return drop_near_duplicates(docs)


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample languages that exceed their target weight. Keep all rows if none are labelled.

    Sampling rates are capped at one, so resampling cannot reintroduce duplicates.
    """
    labelled = build_domain_training_set(
        docs, spark.read.parquet(f"{sf_dir}/labels.parquet")
    )
    return fit_mixture(docs, labelled, LANGUAGE_WEIGHTS, max_rate=1).resample(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ids and its position in a sequence."""
    return add_piece_checksums(pack_documents(docs), "token_ids")


STAGES = [
    ("quality_rules", filter_quality),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("mixing", mix_languages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    previous_result = None
    for _, stage in STAGES:
        with scratch_scope() as intermediates:
            result = materialize(stage(spark, docs, sf_dir))
            intermediates.remove(result)
        if previous_result:
            previous_result.discard()
        docs, previous_result = result.rows, result
    return docs
