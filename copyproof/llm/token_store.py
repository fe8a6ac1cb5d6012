"""Store a tokenized corpus as ORC files sorted by document id.

``<path>/tokens`` holds one row per document. Token ids are stored as an integer array, which ORC
run-length encodes. Stripes are small so that many tasks can read one file in parallel. Row indexes
and Bloom filters on ``doc_id`` let readers skip non-matching stripes and row groups.
``<path>/shards`` is written last and records each file's global token offset.

A null or empty text is encoded as just the end token. All rows are stored, including duplicates.
Ties on ``doc_id`` are broken by a hash of the text, and null ids sort last.
"""

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from copyproof.functions.sql import exprs
from copyproof.llm import tokens
from copyproof.llm.arrays import split_text_batches
from copyproof.llm.corpus import select_id_and_text, override_session_conf

_ENCODED_SCHEMA = (
    "doc_id long, start_in_shard long, n_tokens long, token_ids array<int>"
)
_STORED_SCHEMA = f"{_ENCODED_SCHEMA}, shard int"


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer_path: str | None = None,
    *,
    end_id: int = tokens.END_ID,
    stripe_bytes: int = 2**23,
    index_stride: int = 1000,
) -> None:
    """Tokenize all documents and write a new store, with one file per shuffle partition.

    ``index_stride`` is the number of documents per row group; ORC requires at least 1,000.
    """
    spark = docs.sparkSession
    sort_keys = [F.asc_nulls_last("doc_id"), F.col("tie_break")]
    encode = partial(
        _encode, path=tokens.resolve_tokenizer_path(tokenizer_path), end_id=end_id
    )
    encoded = (
        select_id_and_text(docs)
        .withColumn("tie_break", F.xxhash64("text"))
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(encode, _ENCODED_SCHEMA)
        .withColumn("shard", F.spark_partition_id())
    )
    orc_options = {
        "compression": "zstd",
        "orc.stripe.size": stripe_bytes,
        "orc.rows.between.memory.checks": min(index_stride, 5000),
        "orc.create.index": True,
        "orc.row.index.stride": index_stride,
        "orc.bloom.filter.columns": "doc_id",
        "orc.bloom.filter.fpp": 0.01,
    }
    # The ORC writer copies a batch's token ids on every appended row, so keep batches small.
    with override_session_conf(spark, "spark.sql.orc.columnarWriterBatchSize", "32"):
        encoded.write.options(**orc_options).orc(f"{path}/tokens")

    shards = _files(spark, path).groupBy("shard")
    agg_exprs = exprs(
        "min(doc_id) AS first_doc_id",
        "max(doc_id) AS last_doc_id",
        "count(1) AS n_documents",
        "sum(n_tokens) AS n_tokens",
    )
    shard_start = F.expr("sum(n_tokens) OVER (ORDER BY shard) - n_tokens")
    shards.agg(*agg_exprs).withColumn("shard_start", shard_start).write.parquet(
        f"{path}/shards"
    )


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """Read ``doc_id``, ``start`` (the global token offset), ``n_tokens`` and ``token_ids``.

    Filters on ``doc_id`` are pushed down to the ORC indexes. Reading an incomplete store fails.
    """
    shards = spark.read.parquet(f"{path}/shards").select("shard", "shard_start")
    return (
        _files(spark, path)
        .join(shards, "shard")
        .selectExpr(
            "doc_id", "shard_start + start_in_shard AS start", "n_tokens", "token_ids"
        )
    )


def _files(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_STORED_SCHEMA).orc(f"{path}/tokens")


def _encode(
    batches: Iterator[pa.RecordBatch], path: str, end_id: int
) -> Iterator[pa.RecordBatch]:
    token_offset = 0
    for batch in split_text_batches(batches, tokens.SLICE_BYTES):
        token_ids = tokens.encode(batch["text"], path, end_id)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "start_in_shard": token_offset + token_ids.offsets[:-1],
                "n_tokens": token_ids.sizes,
                "token_ids": token_ids.to_lists(),
            }
        )
        token_offset += len(token_ids.values)
