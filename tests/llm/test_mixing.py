import numpy as np
import pytest

from copyproof.frames import create_local_df
from copyproof.llm import queries
from copyproof.llm.domains import fit_domain_model
from copyproof.llm.mixing import fit_mixture
from tests.llm.corpora import EDGE_CASE_ROWS, make_corpus, generate_text, token_ids
from tests.support import assert_same_rows

# Two synthetic domains, distinguished by letter case. Some documents are an even mix of both.
ROWS = [
    *((i, generate_text(i, 150)) for i in range(200)),
    *((i, generate_text(i, 100).upper()) for i in range(200, 240)),
    *(
        (i, f"{generate_text(i, 200)} {generate_text(i, 200).upper()}")
        for i in range(240, 280)
    ),
    *EDGE_CASE_ROWS,
]


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (generate_text(1, 999), "quiet"),
        (generate_text(2, 999).upper(), "loud"),
        (None, "loud"),
        ("x", None),
    ]
    return create_local_df(spark, rows, "text string, domain string")


def expected_tokens(rows, domain):
    return sum(row.rate * row.n_tokens * row.posteriors[domain] for row in rows)


def test_expected_token_counts_match_targets(spark, labelled):
    docs = make_corpus(spark, ROWS)
    weights = {"quiet": 1, "loud": 49, "absent": 5}
    mixture = fit_mixture(docs, labelled, weights, total_tokens=50_000)
    rows = mixture.rates().collect()
    assert_same_rows(
        [row[:2] for row in rows], [(i, len(token_ids(text))) for i, text in ROWS]
    )
    assert expected_tokens(rows, "quiet") == pytest.approx(1_000, abs=5)
    assert expected_tokens(rows, "loud") == pytest.approx(49_000, abs=5)
    # Without the projection, even the first gradient step would make some rates negative.
    assert mixture.descent.first_rate < mixture.descent.gradients[0].max()
    assert min(row.rate for row in rows) >= 0
    mixed_posteriors = [
        row.posteriors["loud"] for row in rows if row.doc_id in range(240, 280)
    ]
    assert all(0.3 < posterior < 0.7 for posterior in mixed_posteriors)

    resampled = mixture.resample(docs)
    assert resampled.columns == docs.columns
    expected = [(row.doc_id, "rate") for row in rows for _ in range(row.n_copies)]
    assert_same_rows(resampled.select("doc_id", "rate"), expected)
    assert len(expected) == pytest.approx(sum(row.rate for row in rows), rel=0.15)


def test_max_rate_downsamples_and_preserves_weights(spark, labelled):
    mixture = fit_mixture(
        make_corpus(spark, ROWS[:240]), labelled, {"quiet": 1, "loud": 1}, max_rate=1
    )
    rows = mixture.rates().collect()
    assert 0.9 < max(row.rate for row in rows) <= 1
    assert expected_tokens(rows, "quiet") == pytest.approx(
        expected_tokens(rows, "loud"), rel=1e-3
    )


def test_infeasible_targets_saturate_at_max_rate(spark, labelled):
    weights = {"quiet": 1, "loud": 1}
    mixture = fit_mixture(
        make_corpus(spark, ROWS), labelled, weights, total_tokens=1e9, max_rate=2
    )
    assert {row.rate for row in mixture.rates().collect()} == {2}
    assert mixture.expected["loud"] < mixture.targets["loud"]


def test_resampling_without_labels_keeps_each_row_once(spark, labelled):
    docs = make_corpus(spark, EDGE_CASE_ROWS)
    mixture = fit_mixture(docs, labelled.limit(0), {"quiet": 1})
    assert {(row.rate, row.n_copies) for row in mixture.rates().collect()} == {(1, 1)}
    assert_same_rows(mixture.resample(docs).select("doc_id", "text"), EDGE_CASE_ROWS)


def test_empty_input_returns_no_rates(spark, labelled):
    assert (
        fit_mixture(make_corpus(spark, []), labelled, {"quiet": 1}).rates().count() == 0
    )


def test_domain_model_predicts_language_of_held_out_documents(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    model = fit_domain_model(
        queries.build_domain_training_set(docs, labels), list(queries.LANGUAGE_WEIGHTS)
    )
    held_out = docs.join(labels, "doc_id", "left_anti").toArrow()
    predictions = model.posteriors(held_out["text"].combine_chunks()).argmax(axis=1)
    assert (
        np.mean(np.array(model.domains)[predictions] == held_out["lang"].to_numpy())
        > 0.9
    )


def test_query_matches_target_weights(spark, data_dir):
    rows = queries.report_mixture_rates(spark, data_dir).collect()
    total_tokens = sum(row.rate * row.n_tokens for row in rows)
    shares = {
        domain: expected_tokens(rows, domain) / total_tokens
        for domain in rows[0].posteriors
    }
    assert shares == pytest.approx(queries.RAW_CORPUS_WEIGHTS, abs=1e-3)
