"""Resample a corpus to target domain weights when documents may belong to several domains.

A classifier assigns each document domain posteriors p. A document with t tokens and sampling rate r
contributes r * t * p expected tokens to the domains. Rates are fitted by least squares on the
residual between these totals and the targets, using accelerated gradient descent projected onto
[0, max_rate]. The residual is weighted by the inverse of the domains' Gram matrix, which makes 1
the correct step size. Each step is one Spark aggregation over all documents. Steps are stored as
small gradient vectors from which any task can recompute its rates, so no table is ever rewritten.

A null or empty text counts as one token, split equally across domains. Every row is counted, and
duplicate rows get the same rate and random draw. Domains without labelled text are dropped and the
remaining weights are renormalized; if none remain, every rate is 1. Infeasible targets are
approximated as closely as possible.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace
from functools import partial
from math import inf

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from copyproof.llm import tokens
from copyproof.llm.arrays import RaggedArray, split_text_batches
from copyproof.llm.corpus import (
    DOC_ID_EXPR,
    TEXT_EXPR,
    select_id_and_text,
    materialize,
    unique_column_name,
)
from copyproof.llm.domains import DomainModel, fit_domain_model

# Multi-domain documents couple the domain totals, so the scarcest domain cannot be fully used.
_HEADROOM = 0.95
_CLASSIFY_BYTES = 2**19
_PROFILE_SCHEMA = "doc_id long, draw double, n_tokens long, posteriors array<double>"


@dataclass(frozen=True)
class GradientDescentState:
    """Gradient history from which sampling rates can be computed for any posteriors."""

    first_rate: float
    max_rate: float
    gradients: tuple[np.ndarray, ...] = ()

    @property
    def momentum(self) -> float:
        """Nesterov momentum coefficient for the next step."""
        return _momentum(len(self.gradients))

    def replay(self, posteriors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Replay the gradients and return the rates and their deltas from the last projected step."""
        rates = prev_rates = lookahead = np.full(
            len(posteriors), self.first_rate, float
        )
        for step, gradient in enumerate(self.gradients):
            lookahead = rates + _momentum(step) * (rates - prev_rates)
            prev_rates = rates
            rates = np.clip(lookahead - posteriors @ gradient, 0, self.max_rate)
        return rates, rates - lookahead


@dataclass(frozen=True)
class Mixture:
    """Fitted sampling rates, with per-domain token ``targets`` and ``expected`` token counts."""

    model: DomainModel
    descent: GradientDescentState
    targets: dict[str, float]
    expected: dict[str, float]
    seed: int
    profiles: DataFrame

    def rates(self) -> DataFrame:
        """Return each fitted row's ``doc_id``, ``n_tokens``, ``posteriors``, ``rate`` and ``n_copies``."""
        descent = self.descent
        domains = self.model.domains
        rate_udf = F.arrow_udf(
            lambda posteriors: pa.array(
                descent.replay(_lists_to_matrix(posteriors))[0]
            ),
            "double",
        )
        domain_names = F.array(*map(F.lit, domains)).cast("array<string>")
        return self.profiles.withColumn("rate", rate_udf("posteriors")).select(
            "doc_id",
            "n_tokens",
            F.map_from_arrays(domain_names, "posteriors").alias("posteriors"),
            "rate",
            F.expr("floor(rate + draw) AS n_copies"),
        )

    def resample(self, docs: DataFrame) -> DataFrame:
        """Emit each row once per sampled copy, keeping all columns. Requires no shuffle."""
        model, descent = self.model, self.descent

        @F.arrow_udf("double")
        def rate_udf(texts: pa.Array) -> pa.Array:
            return pa.array(descent.replay(_classify(texts, model))[0])

        n_copies = F.floor(
            rate_udf(F.expr(TEXT_EXPR)) + F.expr(_deterministic_uniform_expr(self.seed))
        ).cast("int")
        copy_col = unique_column_name(docs, "copy")
        return docs.withColumn(
            copy_col, F.explode(F.array_repeat(F.lit(0), n_copies))
        ).drop(copy_col)


def fit_mixture(
    docs: DataFrame,
    labelled_df: DataFrame,
    weights: Mapping[str, float],
    tokenizer_path: str | None = None,
    *,
    total_tokens: float | None = None,
    max_rate: float = inf,
    tolerance: float = 1e-4,
    seed: int = 1,
) -> Mixture:
    """Fit sampling rates for ``docs``, training the classifier on ``text`` and ``domain`` rows.

    By default the mixture has as many tokens as the corpus, or fewer if ``max_rate`` prevents a
    domain from reaching its target. Fitting stops when no domain's error exceeds ``tolerance``
    times the total target, or when the rates have converged.
    """
    if not weights or min(weights.values()) < 0 or not sum(weights.values()) > 0:
        raise ValueError("weights must not be negative, and one must be positive")
    if (
        max_rate <= 0
        or tolerance <= 0
        or (total_tokens is not None and total_tokens <= 0)
    ):
        raise ValueError("max_rate, tolerance and total_tokens must be positive")
    model = fit_domain_model(labelled_df, list(weights))
    profile_fn = partial(
        _profile_documents,
        model=model,
        path=tokens.resolve_tokenizer_path(tokenizer_path),
    )
    draws_df = select_id_and_text(docs).withColumn(
        "draw", F.expr(_deterministic_uniform_expr(seed))
    )
    profiles = materialize(draws_df.mapInArrow(profile_fn, _PROFILE_SCHEMA))
    proportions = np.array([weights[domain] for domain in model.domains], float)
    if not profiles.count or not proportions.any():
        return Mixture(
            model,
            GradientDescentState(min(1, max_rate), max_rate),
            {},
            {},
            seed,
            profiles.rows,
        )

    proportions /= proportions.sum()
    gram_matrix = _sum_over_batches(profiles.rows, _compute_gram_matrix).reshape(
        len(proportions), -1
    )
    domain_tokens = gram_matrix.sum(axis=1)
    with np.errstate(invalid="ignore"):
        feasible_total = (
            _HEADROOM
            * max_rate
            * np.min(domain_tokens[proportions > 0] / proportions[proportions > 0])
        )
    total = total_tokens or np.fmin(domain_tokens.sum(), feasible_total)
    descent, expected = _descend(
        profiles.rows, gram_matrix, total * proportions, max_rate, tolerance
    )
    targets, expected = (
        dict(zip(model.domains, x.tolist())) for x in (total * proportions, expected)
    )
    return Mixture(model, descent, targets, expected, seed, profiles.rows)


def _descend(
    profiles: DataFrame,
    gram_matrix: np.ndarray,
    targets: np.ndarray,
    max_rate: float,
    tolerance: float,
) -> tuple[GradientDescentState, np.ndarray]:
    descent = GradientDescentState(
        min(targets.sum() / gram_matrix.sum(), max_rate), max_rate
    )
    preconditioner = np.linalg.pinv(gram_matrix, rcond=1e-9, hermitian=True)
    totals = prev_totals = descent.first_rate * gram_matrix.sum(axis=1)
    convergence_threshold = (
        gram_matrix.sum() * (descent.first_rate * tolerance / 10) ** 2
    )
    step_norm_sq = inf
    while (
        np.abs(totals - targets).max() > tolerance * targets.sum()
        and step_norm_sq > convergence_threshold
    ):
        lookahead = totals + descent.momentum * (totals - prev_totals)
        descent = replace(
            descent,
            gradients=(*descent.gradients, preconditioner @ (lookahead - targets)),
        )
        step_stats = _sum_over_batches(
            profiles, partial(_compute_step_stats, descent=descent)
        )
        prev_totals = totals
        totals = step_stats[:-1]
        step_norm_sq = step_stats[-1]
    return descent, totals


def _momentum(step: int) -> float:
    return max(step - 1, 0) / (step + 2)


def _compute_gram_matrix(n_tokens: np.ndarray, posteriors: np.ndarray) -> np.ndarray:
    return ((posteriors.T * n_tokens) @ posteriors).reshape(-1)


def _compute_step_stats(
    n_tokens: np.ndarray, posteriors: np.ndarray, descent: GradientDescentState
) -> np.ndarray:
    rates, deltas = descent.replay(posteriors)
    return np.append((rates * n_tokens) @ posteriors, n_tokens @ deltas**2)


def _sum_over_batches(profiles: DataFrame, stats_fn) -> np.ndarray:
    """Apply ``stats_fn`` to each batch's token counts and posteriors, and sum the resulting vectors."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = stats_fn(
                batch["n_tokens"].to_numpy(), _lists_to_matrix(batch["posteriors"])
            )
            yield pa.record_batch({"place": np.arange(len(sums)), "value": sums})

    input_df = profiles.select("n_tokens", "posteriors")
    partial_sums_df = input_df.mapInArrow(
        compute_partial_sums, "place long, value double"
    )
    return np.array(
        [
            value
            for _, value in sorted(
                partial_sums_df.groupBy("place").sum("value").collect()
            )
        ]
    )


def _deterministic_uniform_expr(seed: int) -> str:
    """Build SQL that hashes each row to a value in [0, 1), so task retries sample identically."""
    return f"shiftrightunsigned(xxhash64({seed:d}, {DOC_ID_EXPR}, {TEXT_EXPR}), 32) / {2**32}D"


def _profile_documents(
    batches: Iterator[pa.RecordBatch], model: DomainModel, path: str
) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches, tokens.SLICE_BYTES):
        posteriors = _classify(batch["text"], model)
        offsets = len(model.domains) * np.arange(len(batch) + 1)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "draw": batch["draw"],
                "n_tokens": tokens.encode(batch["text"], path, tokens.END_ID).sizes,
                "posteriors": RaggedArray(posteriors.reshape(-1), offsets).to_lists(),
            }
        )


def _classify(texts: pa.Array, model: DomainModel) -> np.ndarray:
    batches = split_text_batches([pa.record_batch({"text": texts})], _CLASSIFY_BYTES)
    return np.concatenate([model.posteriors(batch["text"]) for batch in batches])


def _lists_to_matrix(lists: pa.Array) -> np.ndarray:
    values = lists.flatten().to_numpy()
    return values.reshape(len(lists), len(values) // len(lists))
