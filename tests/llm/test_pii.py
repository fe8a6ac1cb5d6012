"""PII detection and redaction tests. All addresses, numbers and keys are synthetic."""

import hashlib
import random
import re

import numpy as np
import pyarrow.parquet as pq
import pytest

from copyproof.frames import create_local_df
from copyproof.llm import queries
from copyproof.llm.boosting import fit_trees
from copyproof.llm.pii import find_personal_data, fit_detector, redact_personal_data
from copyproof.llm.pii_examples import generate_example_sentences
from tests.llm.corpora import EDGE_CASE_ROWS, make_corpus
from tests.support import assert_same_rows, get_physical_plan, collect_rows


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_card(text):
    luhn_terms = [
        digit * (1 + i % 2) for i, digit in enumerate(reversed(extract_digits(text)))
    ]
    return (
        12 <= len(luhn_terms) <= 19
        and sum(sum(divmod(term, 10)) for term in luhn_terms) % 10 == 0
    )


STRICT_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}


def strict_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (regex, is_valid) in STRICT_RULES.items()
        if kind != "email" or "@" in (text or "")
        for match in re.finditer(regex, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def detector(spark):
    return fit_detector(generate_example_sentences(spark))


def test_strict_spans_match_reference_regexes(spark, detector):
    rng = random.Random(1)
    fragments = [
        *"@.+-_ (é𝔘",
        "a",
        "b.c",
        "0",
        "00",
        "25",
        "256",
        "1.2.3",
        "4111 1111 ",
        "0000000",
    ]
    rows = [(i, "".join(rng.choices(fragments, k=60))) for i in range(300)] + [
        (
            400,
            "a@b.c_d@e.f 1.2.3.4.5.6.7.8 0000000000001.2.3.4 1.2.3.99999999999999999999",
        ),
        (401, "1 " * 50_000 + "x@" + "y." * 50_000 + "z"),
        (402, "𝔘 10.0.0.1 " * 5000),
        *EDGE_CASE_ROWS,
    ]
    detections = collect_rows(find_personal_data(make_corpus(spark, rows), detector))
    assert_same_rows(
        [
            (doc_id, [(s["kind"], s["start"], s["end"]) for s in spans if s["certain"]])
            for doc_id, spans in detections
        ],
        [(doc_id, strict_spans(text)) for doc_id, text in rows],
    )


def test_redaction_depends_on_context(spark, detector):
    cases = {
        "𝔘 Mail jo [at] example [dot] org, or jo@example.org.": "𝔘 Mail [EMAIL], or [EMAIL].",
        "Please call (212) 555-0147 today": "Please call [PHONE] today",
        "it was 4111111111111112 then": "it was [CARD] then",
        "Your order 4111111111111112 has left": None,
        'token = "00a1b2c3d4e5f60718293a4b5c6d7e8f90a1b2c3"': 'token = "[SECRET]"',
        "see commit 00a1b2c3d4e5f60718293a4b5c6d7e8f90a1b2c3": None,
        "On 2021-03-14 at 12:30:45, pi was 3.14159265.": None,
        "+4111 1111 1117 and 10.0.0.1\ufeff é": "[PHONE] and [IP]\ufeff é",
        "": None,
        None: None,
    }
    docs = make_corpus(spark, list(enumerate(cases)))
    redacted = redact_personal_data(docs, detector)
    assert redacted.columns == docs.columns
    assert_same_rows(
        redacted.select("doc_id", "text"),
        [
            (i, expected or original)
            for i, (original, expected) in enumerate(cases.items())
        ],
    )


def test_precision_and_recall_on_held_out_sentences(spark, detector):
    examples = generate_example_sentences(spark, 1500, seed=99).collect()
    docs = make_corpus(spark, [(i, row.text) for i, row in enumerate(examples)])
    predicted = {
        (doc_id, span["start"], span["end"])
        for doc_id, spans in collect_rows(find_personal_data(docs, detector))
        for span in spans
    }
    expected = {
        (i, span.start, span.end)
        for i, row in enumerate(examples)
        for span in row.spans
    }
    strict = {
        (i, *span[1:])
        for i, row in enumerate(examples)
        for span in strict_spans(row.text)
    }
    assert len(predicted & expected) > 0.95 * len(expected) > 3 * len(strict & expected)
    assert len((predicted - strict) & expected) > 0.95 * len(predicted - strict)


def test_sql_tree_predictions_match_numpy(spark):
    features = np.random.default_rng(1).integers(0, 4, (400, 3)).astype(float)
    labels = (features[:, 0] > 1) ^ (features[:, 1] > 2)
    trees = fit_trees(features[:300], labels[:300], 10, 3).calibrated(
        features[300:], labels[300:]
    )
    df = create_local_df(
        spark, [(row,) for row in features.tolist()], "features array<double>"
    )
    sql_scores = [
        score
        for (score,) in collect_rows(df.selectExpr(trees.probability_sql("features")))
    ]
    assert sql_scores == pytest.approx(trees.probabilities(features))
    assert np.array_equal(np.array(sql_scores) > 0.5, labels)


def test_empty_input_returns_no_spans_and_fails_training(spark, detector):
    assert find_personal_data(make_corpus(spark, []), detector).count() == 0
    with pytest.raises(ValueError, match="too few"):
        fit_detector(generate_example_sentences(spark, 0))


def test_plan_has_no_shuffle_or_python_udf(spark, data_dir, detector):
    spans = find_personal_data(
        spark.read.parquet(f"{data_dir}/documents.parquet"), detector
    )
    assert not re.search("Exchange|Python|Arrow", get_physical_plan(spans))


def test_query_reports_strict_spans(spark, data_dir):
    table = pq.read_table(f"{data_dir}/documents.parquet", columns=["doc_id", "text"])
    texts = dict(collect_rows(table))
    report = collect_rows(queries.report_personal_data(spark, data_dir))
    assert len(report) == len(texts) and any(row[-1] for row in report)
    for doc_id, *counts, digest, reported_spans in report:
        spans = strict_spans(texts[doc_id])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert counts == [
            sum(span[0] == kind for span in spans) for kind in STRICT_RULES
        ]
        assert digest == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        assert set(serialized_spans) <= set(reported_spans.split(","))
        assert re.search("[0-9@]", texts[doc_id]) or not reported_spans
