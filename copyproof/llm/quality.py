"""Threshold-based quality filters, compiled into a single projection of built-in functions.

Words are delimited by ASCII whitespace, and lines without a word are ignored. Each row is scored
on its text alone, so there is no shuffle, ids are irrelevant, and duplicate rows get the same
result. Null or empty text has no words and fails. A ratio with a zero denominator is zero.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from copyproof.functions.sql import string_literal, record
from copyproof.llm.corpus import DOC_ID_EXPR, TEXT_EXPR
from copyproof.llm.expressions import let

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5

# Common function words of English, German, French and Spanish.
STOP_WORDS = tuple("""
    a and are as at be by for from have in is it of on that the this to was with
    als auf das dem den der des die ein eine für im ist mit nicht sich und von zu
    au avec dans de du en est et la le les par pas pour que qui sur un une
    al con del el es las lo los no para por se su una y
    """.split())

_WORD_REGEX = string_literal(r"[^\x20\x09-\x0D]+")
_SYMBOL_REGEX = string_literal(r"[#*$%&|<>]")
_PUNCTUATION_REGEX = string_literal(r"[!-/:-@\[-`{-~]")
_BULLET_REGEX = string_literal(r"^\s*+[-*•‣◦]\s")
_ELLIPSIS_REGEX = string_literal(r"(?:\.\.\.|…)\s*+$")

# Metrics available to rules, as (numerator, denominator) pairs.
QUALITY_METRICS = {
    "words": ("n_words", "1"),
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "punctuation_share": ("n_punctuation", "word_chars"),
    "stop_word_share": ("n_stop_words", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
    "bullet_line_share": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_share": ("n_ellipsis_lines", "n_lines"),
}


@dataclass(frozen=True)
class QualityRule:
    """Inclusive bounds on a metric, applied to texts with at least ``from_words`` words."""

    measure: str
    at_least: float | None = None
    at_most: float | None = None
    from_words: int = 0

    def __post_init__(self) -> None:
        if self.measure not in QUALITY_METRICS:
            raise ValueError(
                f"no measure {self.measure!r} among {', '.join(QUALITY_METRICS)}"
            )
        if self.at_least is None and self.at_most is None:
            raise ValueError(f"the rule on {self.measure} has no bound")

    def is_broken(self) -> str:
        numerator, denominator = QUALITY_METRICS[self.measure]
        ratio = f"{numerator} / greatest({denominator}, 1)"
        bounds = (("<", self.at_least), (">", self.at_most))
        violations = [
            f"{ratio} {op} {bound:e}" for op, bound in bounds if bound is not None
        ]
        return f"(n_words >= {self.from_words:d} AND ({' OR '.join(violations)}))"


# The stop-word rule assumes the four languages above; pass ``stop_words`` for other languages.
RULES = (
    QualityRule("mean_word_length", at_least=2, at_most=15),
    QualityRule("symbols_per_word", at_most=0.1),
    QualityRule("punctuation_share", at_most=0.2),
    QualityRule("stop_word_share", at_least=0.02, from_words=50),
    QualityRule("duplicate_line_share", at_most=0.5),
    QualityRule("bullet_line_share", at_most=0.9, from_words=50),
    QualityRule("ellipsis_line_share", at_most=0.5, from_words=50),
)


def score_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Iterable[str] = STOP_WORDS,
) -> DataFrame:
    """Return ``doc_id``, text statistics, ``base_failed``, ``kept`` and ``failed_rules`` per row.

    ``base_failed`` is independent of ``rules``: it is true if the text has fewer than ten words,
    or more than 20% of its words are in repeated 5-grams. ``failed_rules`` is a comma-separated
    list of the metrics that are out of bounds.
    """
    quality_expr = _build_quality_expr(rules, stop_words)
    return docs.selectExpr(
        f"{DOC_ID_EXPR} AS doc_id", f"{quality_expr} AS verdict"
    ).select("doc_id", "verdict.*")


def drop_low_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Iterable[str] = STOP_WORDS,
) -> DataFrame:
    """Return the rows that ``score_quality`` marks as ``kept``, preserving all input columns."""
    return docs.filter(f"{_build_quality_expr(rules, stop_words)}.kept")


def _build_quality_expr(rules: Sequence[QualityRule], stop_words: Iterable[str]) -> str:
    stop_word_literals = (
        ", ".join(string_literal(word.lower()) for word in stop_words) or "''"
    )
    base_counts = {
        "n_words": "size(words)",
        "word_chars": "length(concat_ws('', words))",
        "n_symbols": f"regexp_count(body, {_SYMBOL_REGEX})",
        "n_dup_lines": "size(lines) - size(array_distinct(lines))",
        "n_repeat_words": _repeated_word_count_expr(),
    }
    extra_counts = {
        "n_punctuation": f"regexp_count(body, {_PUNCTUATION_REGEX})",
        "n_stop_words": f"size(filter(words, word -> lower(word) IN ({stop_word_literals})))",
        "n_lines": "size(lines)",
        "n_bullet_lines": f"size(filter(lines, line -> line RLIKE {_BULLET_REGEX}))",
        "n_ellipsis_lines": f"""if(contains(body, '...') OR contains(body, '…'),
            size(filter(lines, line -> line RLIKE {_ELLIPSIS_REGEX})), 0)""",
    }
    failed_rule_args = "".join(
        f", if({rule.is_broken()}, '{rule.measure}', NULL)" for rule in rules
    )
    fields = {
        **{name: name for name in base_counts},
        "base_failed": "base_failed",
        "kept": "NOT base_failed AND failed_rules = ''",
        "failed_rules": "failed_rules",
        **{name: name for name in extra_counts},
    }
    return let(
        record(fields),
        body=TEXT_EXPR,
        words=f"regexp_extract_all(body, {_WORD_REGEX}, 0)",
        lines=f"filter(split(body, '\\n'), line -> line RLIKE {_WORD_REGEX})",
        **{
            name: f"CAST({count} AS BIGINT)"
            for name, count in (base_counts | extra_counts).items()
        },
        base_failed=f"""n_words < {MIN_WORDS}
            OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words""",
        failed_rules=f"concat_ws(','{failed_rule_args})",
    )


def _repeated_word_count_expr() -> str:
    """Build SQL that counts the ``words`` in repeated n-grams, sorting to make duplicates adjacent."""
    ngram_words = ", ".join(f"words[i + {offset}]" for offset in range(REPEAT_WINDOW))
    is_duplicate = "one.phrase = get(ordered, i - 1).phrase OR one.phrase = get(ordered, i + 1).phrase"
    newly_covered = f"least({REPEAT_WINDOW}, place - get(places, i - 1))"
    covered_count = let(
        f"aggregate(transform(places, (place, i) -> {newly_covered}), 0, (sum, n) -> sum + n)",
        ordered="sort_array(transform(phrases, (p, i) -> named_struct('phrase', p, 'place', i)))",
        places=f"sort_array(filter(ordered, (one, i) -> {is_duplicate}).place)",
    )
    repeated_count = let(
        f"if(size(array_distinct(phrases)) = size(phrases), 0, {covered_count})",
        phrases=f"""transform(
            sequence(0, size(words) - {REPEAT_WINDOW}), i -> concat_ws(' ', {ngram_words}))""",
    )
    return f"if(size(words) <= {REPEAT_WINDOW}, 0, {repeated_count})"
