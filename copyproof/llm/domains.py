"""A naive Bayes classifier over byte bigrams that estimates the domain mixture of a text."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from copyproof.llm.arrays import (
    RaggedArray,
    sizes_to_offsets,
    sizes_to_row_indices,
    ranges,
    split_text_batches,
)
from copyproof.llm.corpus import TEXT_EXPR, make_importable

_N_BYTE_BIGRAMS = 2**16
_SEGMENT_BYTES = 256
_SLICE_BYTES = 2**20
_SMOOTHING = 0.01


@dataclass(frozen=True)
class DomainModel:
    """A fitted model. ``log_likelihoods`` has one row per domain and one column per byte bigram."""

    domains: tuple[str, ...]
    log_likelihoods: np.ndarray

    def posteriors(self, texts: pa.Array) -> np.ndarray:
        """Return each text's probability distribution over domains, uniform for empty text.

        Segments of a few lines are classified separately and averaged. Classifying the whole text
        would be overconfident, even for a text that is split evenly between two domains.
        """
        if not self.domains or not len(texts):
            return np.zeros((len(texts), len(self.domains)))
        data = RaggedArray.of_bytes(texts)
        n_segments = np.maximum(-(-data.sizes // _SEGMENT_BYTES), 1)
        text_indices = sizes_to_row_indices(n_segments)
        offsets = ranges(0, n_segments) * _SEGMENT_BYTES
        sizes = np.minimum(data.sizes[text_indices] - offsets, _SEGMENT_BYTES)
        starts = (data.offsets[text_indices] + offsets)[sizes > 0]
        bigrams = _extract_byte_bigrams(data)
        scores = np.zeros((len(sizes), len(self.domains)))
        scores[sizes > 0] = np.column_stack(
            [np.add.reduceat(row.take(bigrams), starts) for row in self.log_likelihoods]
        )
        odds = np.exp(scores - scores.max(axis=1, keepdims=True))
        weighted = odds * (np.maximum(sizes, 1) / odds.sum(axis=1))[:, None]
        totals = np.add.reduceat(weighted, sizes_to_offsets(n_segments)[:-1])
        return totals / totals.sum(axis=1, keepdims=True)


def fit_domain_model(training_df: DataFrame, domains: Sequence[str]) -> DomainModel:
    """Fit the model on all rows of ``text`` and ``domain``, omitting domains that have no text.

    Tasks emit only bigram counts, at most 65,536 per domain.
    """
    make_importable(training_df.sparkSession)
    totals = (
        training_df.selectExpr(
            f"{TEXT_EXPR} AS text", "CAST(domain AS STRING) AS domain"
        )
        .filter(F.col("domain").isin(*domains))
        .mapInArrow(
            partial(_count_bigrams, domains=list(domains)), "cell long, count long"
        )
        .groupBy("cell")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    counts = np.zeros((len(domains), _N_BYTE_BIGRAMS))
    counts.flat[totals["cell"].to_numpy()] = totals["count"].to_numpy()
    observed = np.flatnonzero(counts.any(axis=1))
    # Smooth relative frequencies, not counts, so an unseen bigram scores the same in every domain.
    frequencies = counts[observed] / counts[observed].sum(axis=1, keepdims=True)
    background = frequencies.sum(axis=0) / max(len(observed), 1) + 1 / _N_BYTE_BIGRAMS
    likelihoods = (1 - _SMOOTHING) * frequencies + _SMOOTHING * background / 2
    return DomainModel(
        tuple(domains[k] for k in observed), np.log(likelihoods).astype(np.float32)
    )


def _extract_byte_bigrams(texts: RaggedArray) -> np.ndarray:
    """Return the bigram index at each byte, pairing the last byte of each text with zero."""
    next_bytes = np.roll(texts.values, -1)
    next_bytes[texts.offsets[texts.offsets > 0] - 1] = 0
    return (texts.values.astype(np.uint16) << 8 | next_bytes).astype(np.intp)


def _count_bigrams(
    batches: Iterator[pa.RecordBatch], domains: list[str]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((len(domains), _N_BYTE_BIGRAMS), np.int64)
    for batch in split_text_batches(batches, _SLICE_BYTES):
        for domain_counts, domain in zip(counts, domains):
            texts = batch["text"].filter(pc.equal(batch["domain"], domain))
            domain_counts += np.bincount(
                _extract_byte_bigrams(RaggedArray.of_bytes(texts)),
                minlength=_N_BYTE_BIGRAMS,
            )
    flat_indices = np.flatnonzero(counts)
    yield pa.record_batch({"cell": flat_indices, "count": counts.flat[flat_indices]})
