"""Finding and redacting personal data with built-in functions only.

Strict patterns with checksums give spans that are always redacted. Loose generators propose many
more, which may overlap. Boosted trees score each from its format and the words around it, and a
calibrated threshold for its kind decides. The trees are compiled into the same projection as the
patterns, so the corpus is read once and never shuffled.

Each row is judged on its own text: ids play no part, and repeated rows get the same spans. A null
or empty text has none.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from copyproof.functions.sql import record
from copyproof.llm.boosting import BoostedTrees, fit_trees
from copyproof.llm.corpus import DOC_ID_EXPR, TEXT_EXPR
from copyproof.llm.expressions import let, prefix_scan
from copyproof.llm.pii_spans import (
    KINDS,
    candidate_spans_expr,
    strict_spans_expr,
    bind_text,
)

_KIND_NAMES = f"array({', '.join(map(repr, KINDS))})"
_DISABLED_THRESHOLD = 2.0
_BYTE_ORDER_MARK = "X'0000FEFF'"


@dataclass(frozen=True)
class PiiDetector:
    """The trees, and for each of ``KINDS`` the probability from which a candidate is redacted."""

    trees: BoostedTrees
    thresholds: tuple[float, ...]


def fit_detector(
    labelled: DataFrame,
    *,
    max_candidates: int = 20_000,
    precision: float = 0.97,
    n_trees: int = 40,
    depth: int = 5,
) -> PiiDetector:
    """Train on rows of ``text`` and ``spans``, an array of ``kind``, ``start`` and ``end``.

    A sample of at most ``max_candidates`` proposals is fetched. Those of a quarter of the texts
    are held out, to calibrate the scores and to find thresholds that reach ``precision``.
    """
    overlap = "least(s.end, stop) - greatest(s.start, start)"
    extent = "greatest(s.end, stop) - least(s.start, start)"
    sample = (
        labelled.selectExpr(
            "text", "spans", f"inline({bind_text(TEXT_EXPR, candidate_spans_expr())})"
        )
        .selectExpr(
            "features",
            "kind",
            f"exists(spans, s -> s.kind = {_KIND_NAMES}[kind] AND {overlap} >= 0.8 * ({extent}))",
            "pmod(xxhash64(text), 4) = 0",
            "xxhash64(text, kind, start) AS draw",
        )
        .orderBy("draw")
        .limit(max_candidates)
        .collect()
    )
    if len({row[3] for row in sample}) < 2:
        raise ValueError("too few candidates to train on some and calibrate on others")
    features, kinds, labels, held_out, _ = map(np.array, zip(*sample))
    labels = labels.astype(bool)
    trees = fit_trees(features[~held_out], labels[~held_out], n_trees, depth)
    trees = trees.calibrated(features[held_out], labels[held_out])
    scores = trees.probabilities(features)
    of_kinds = (held_out & (kinds == kind) for kind in range(len(KINDS)))
    return PiiDetector(
        trees,
        tuple(_select_threshold(scores[k], labels[k], precision) for k in of_kinds),
    )


def find_personal_data(docs: DataFrame, detector: PiiDetector) -> DataFrame:
    """Each row's ``doc_id`` and ``spans``, ordered by start and kind.

    A span has a ``kind``, ``start`` and exclusive ``end`` in code points, and is ``certain`` if a
    strict pattern found it. Other spans are left out where they lie within another.
    """
    return docs.selectExpr(
        f"{DOC_ID_EXPR} AS doc_id",
        f"{bind_text(TEXT_EXPR, _build_spans_expr(detector))} AS spans",
    )


def redact_personal_data(docs: DataFrame, detector: PiiDetector) -> DataFrame:
    """All rows and columns, with a mark such as ``[EMAIL]`` for each span. Null stays null.

    Spans that overlap share the mark of the first.
    """

    def between(start: str, end: str) -> str:
        # With four bytes to each code point, a piece is found without counting from the front.
        piece = f"substring(wide, 4 * {start} + 1, 4 * ({end} - {start}))"
        return f"decode(concat({_BYTE_ORDER_MARK}, {piece}), 'UTF-32')"

    covered = "coalesce(get(reach, i - 1), 0)"
    marked = f"concat({between(covered, 's.start')}, '[', upper(s.kind), ']')"
    rewritten = let(
        f"""concat_ws('', transform(spans, (s, i) -> if(s.start >= {covered}, {marked}, '')),
            {between("reach[size(reach) - 1]", "length(body)")})""",
        wide="encode(body, 'UTF-32')",
        reach=prefix_scan("spans.end", "greatest({}, {})"),
    )
    redacted = let(
        f"if(size(spans) = 0, text, {rewritten})", spans=_build_spans_expr(detector)
    )
    return docs.withColumn("text", F.expr(bind_text(TEXT_EXPR, redacted)))


def _select_threshold(
    scores: np.ndarray, labels: np.ndarray, precision: float
) -> float:
    """The lowest score, from even odds up, above which enough held-out candidates are right."""
    for border in [0.5, *np.unique(scores[scores > 0.5]).tolist()]:
        above = labels[scores >= border]
        if above.size and above.mean() >= precision:
            return border
    return _DISABLED_THRESHOLD


def _build_spans_expr(detector: PiiDetector) -> str:
    """Sorting puts each span after any that holds it, so a running maximum shows nested ones."""

    def sortable(doubt: str) -> str:
        return f"struct(c.start AS start, -c.stop AS minus_end, {doubt} AS doubt, c.kind AS kind)"

    thresholds = f"array({', '.join(f'{border!r}D' for border in detector.thresholds)})"
    doubt = let(
        f"1 - {detector.trees.probability_sql('features')}", features="c.features"
    )
    accepted = f"""filter(
        transform({candidate_spans_expr()}, c -> {sortable(doubt)}),
        s -> 1 - s.doubt >= {thresholds}[s.kind])"""
    certain = f"transform({strict_spans_expr()}, c -> {sortable('-1D')})"
    listed = record(
        {
            "start": "s.start",
            "kind": "s.kind",
            "end": "-s.minus_end",
            "certain": "s.doubt < 0",
        }
    )
    unchanged = {name: f"s.{name}" for name in ("start", "end", "certain")}
    named = record({"kind": f"{_KIND_NAMES}[s.kind]", **unchanged})
    return let(
        f"transform(sort_array(transform(outermost, s -> {listed})), s -> {named})",
        ordered=f"sort_array(concat({certain}, {accepted}))",
        reach=prefix_scan("ordered.minus_end", "least({}, {})"),
        outermost="filter(ordered, (s, i) -> s.doubt < 0 OR i = 0 OR s.minus_end < reach[i - 1])",
    )
