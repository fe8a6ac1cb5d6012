from collections import Counter

import pytest

from copyproof.llm import queries
from copyproof.llm.quality import QualityRule, drop_low_quality, score_quality
from tests.llm.corpora import EDGE_CASE_ROWS, make_corpus, generate_text, split_words
from tests.support import assert_same_rows, get_physical_plan, collect_rows

BASE_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def base_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated = {
        i + k
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(char in "#*$%&|<>" for char in text or ""),
        len(lines) - len(set(lines)),
        len(repeated),
        len(words) < 10 or 100 * len(repeated) > 20 * len(words),
    )


def test_counts_match_brute_force(spark):
    rows = [
        (seed, generate_text(seed, 3 * seed, vocabulary=2)) for seed in range(40)
    ] + [
        (50, "a a a a a"),
        (51, "a a a a a a"),
        (52, "x\nx\n\n \n \nx \nx\r\nx\r\n#*$%&|<>"),
        (53, generate_text(1, 60_000, vocabulary=12)),
        *EDGE_CASE_ROWS,
    ]
    scores = score_quality(make_corpus(spark, rows)).select("doc_id", *BASE_COLUMNS)
    assert_same_rows(scores, [(doc_id, *base_counts(text)) for doc_id, text in rows])


def test_repeated_word_threshold_is_inclusive(spark):
    repeated_phrase = "p q r s t"
    rows = [
        (n, f"{repeated_phrase} {generate_text(3, n)} {repeated_phrase}")
        for n in (39, 40)
    ]
    scores = score_quality(make_corpus(spark, rows)).select(
        "doc_id", "base_failed", "kept"
    )
    assert_same_rows(scores, [(39, True, False), (40, False, True)])


def test_each_violation_is_reported_in_failed_rules(spark):
    # Start from clean text and corrupt it to violate one rule at a time.
    words = generate_text(7, 120).split()
    texts_by_rule = {
        "": " ".join(words),
        "mean_word_length": " ".join(w if w in ("the", "of") else w * 9 for w in words),
        "symbols_per_word": " ".join(
            w + "#" * (i % 5 == 0) for i, w in enumerate(words)
        ),
        "punctuation_share": " ".join(w if w == "the" else w + "!!" for w in words),
        "stop_word_share": " ".join(w + "z" for w in words),
        "duplicate_line_share": " ".join(words) + "\nmenu" * 5,
        "bullet_line_share": "\n".join(f"• {w}" for w in words),
        "ellipsis_line_share": "\n".join(
            " ".join(words[i : i + 20]) + "…" for i in (0, 20, 40)
        ),
    }
    scores = score_quality(make_corpus(spark, list(enumerate(texts_by_rule.values()))))
    assert_same_rows(
        scores.select("doc_id", "failed_rules", "kept"),
        [(doc_id, rule, not rule) for doc_id, rule in enumerate(texts_by_rule)],
    )


def test_filter_applies_custom_rules_and_preserves_columns(spark):
    docs = make_corpus(
        spark,
        [
            (1, generate_text(1, 20)),
            (2, generate_text(2, 21)),
            (2, generate_text(2, 21)),
            (3, None),
        ],
    )
    filtered = drop_low_quality(
        docs, [QualityRule("words", at_least=21)], stop_words=[]
    )
    assert_same_rows(filtered, collect_rows(docs.filter("doc_id = 2")))
    with pytest.raises(ValueError):
        QualityRule("beauty", at_least=1)


def test_empty_input_returns_no_scores(spark):
    assert score_quality(make_corpus(spark, [])).count() == 0


def test_plan_prunes_columns_and_has_no_shuffle_or_python_udf(spark, data_dir):
    plan = get_physical_plan(
        score_quality(spark.read.parquet(f"{data_dir}/documents.parquet"))
    )
    assert "Exchange" not in plan and "Python" not in plan
    assert "struct<doc_id:bigint,text:string>" in plan


def test_quality_predictions_agree_with_labels(spark, data_dir):
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    scores = queries.report_quality_scores(spark, data_dir).join(labels, "doc_id")
    agreement = collect_rows(
        scores.filter("NOT base_failed").selectExpr("kept = (quality = 1)")
    )
    assert len(agreement) > 50 and agreement.count((True,)) >= 0.97 * len(agreement)
