"""Spark SQL expressions that extract candidate PII spans from text and compute their features.

The expressions expect the text in a variable named ``body``. Offsets are in code points. Repeated
groups use possessive quantifiers and runs are matched only from their start. This does not change
the matches, but stops Java's regex engine from recursing or rescanning on very long words and
numbers.
"""

from collections.abc import Callable
from typing import NamedTuple

from copyproof.functions.sql import string_literal, record
from copyproof.llm.expressions import let, prefix_scan

# Tie-break order for spans with the same start offset.
KINDS = ("email", "ip", "card", "phone", "ssn", "iban", "secret")

_CONTEXT_CHARS = 32
_DIGITS = "regexp_replace(m.value, '[^0-9]', '')"
_OCTETS_IN_RANGE = """forall(
    regexp_extract_all(m.value, '[0-9]+', 0),
    part -> coalesce(try_cast(part AS INT) <= 255, false))"""
_PASSES_LUHN = f"""aggregate(
    transform(regexp_extract_all(reverse({_DIGITS}), '.', 0),
        (digit, i) -> (ascii(digit) - ascii('0')) * (1 + i % 2)),
    0, (sum, term) -> sum + if(term > 9, term - 9, term)) % 10 = 0"""


class PiiPattern(NamedTuple):
    """A PII regex with SQL predicates to prefilter texts (``needs``) and validate a match ``m`` (``check``)."""

    kind: str
    regex: str
    needs: str = "has_digit"
    check: str = "true"


# Matches of these patterns are always treated as PII.
STRICT_PATTERNS = (
    PiiPattern(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        needs="contains(body, '@')",
    ),
    PiiPattern("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", check=_OCTETS_IN_RANGE),
    PiiPattern(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        check=f"length({_DIGITS}) BETWEEN 12 AND 19 AND {_PASSES_LUHN}",
    ),
    PiiPattern(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        check=f"length({_DIGITS}) BETWEEN 9 AND 15",
    ),
)

# High-recall patterns that produce many false positives and often match the same text as several
# kinds. The tree-based classifier filters the candidates.
CANDIDATE_PATTERNS = (
    PiiPattern(
        "email",
        r"(?iU)(?<![\w.%+-])[\w.%+-]++ ?(?:@|[\[({]at[\])}]) ?"
        r"[\w-]++(?:(?:\.| ?[\[({]dot[\])}] ?| dot )[\w-]++)*+",
        needs=f"body RLIKE {string_literal(r'[@\[({]')}",
    ),
    PiiPattern("ip", r"(?<![0-9])[0-9]{1,3}(?:(?:\.|\[\.\])[0-9]{1,3}){3}(?![0-9])"),
    PiiPattern(
        "ip",
        r"(?<![\w:])(?:\p{XDigit}{0,4}:){2,7}\p{XDigit}{1,4}",
        "contains(body, ':')",
    ),
    PiiPattern("card", r"(?<![0-9])[0-9](?:[ .-]?[0-9]){11,18}(?![0-9])"),
    PiiPattern(
        "card", r"(?<![0-9])[0-9]{4}([ .-]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}(?![0-9])"
    ),
    PiiPattern("phone", r"(?<![0-9])[+(0-9][0-9 ()./-]{5,20}[0-9](?![0-9])"),
    PiiPattern("ssn", r"(?<![0-9])[0-9]{3}([ -]?)[0-9]{2}\1[0-9]{4}(?![0-9])"),
    PiiPattern("iban", r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?"),
    PiiPattern("secret", r"[A-Za-z0-9_/+-]{20,}+"),
)

# Keywords that typically precede each kind of PII, and keywords that precede non-PII numbers.
CONTEXT_KEYWORDS = {
    "email": "mail|contact|write|courriel|correo|kontakt",
    "ip": "ip|host|server|client|address|login|logged",
    "card": "card|visa|mastercard|amex|karte|carte|tarjeta|paid",
    "phone": "phone|tel|tél|call|mobil|fax|cell|handy|móvil|llam",
    "ssn": "ssn|social|taxpayer",
    "iban": "iban|account|konto|compte|cuenta|transfer",
    "secret": "token|key|secret|passw|bearer|clave",
}
NEGATIVE_KEYWORDS = (
    "order|invoice|isbn|version|build|commit|checksum|sha|md5|serial|tracking|part no|sku|total|"
    "timestamp|doi|page|revision|bestellung|rechnung|commande|facture|pedido"
)


def _regex_count_expr(regex: str) -> str:
    return f"regexp_count(c.value, {string_literal(regex)})"


def _rlike_expr(field: str, regex: str) -> str:
    return f"c.{field} RLIKE {string_literal(regex)}"


def _preceded_by_expr(keywords: str) -> str:
    return _rlike_expr("before", rf"(?iu)(?<!\p{{L}})(?:{keywords})")


_HAS_KIND_KEYWORD = " ".join(
    f"WHEN {KINDS.index(kind)} THEN {_preceded_by_expr(CONTEXT_KEYWORDS[kind])}"
    for kind in CONTEXT_KEYWORDS
)

# Classifier features for a candidate span ``c``.
FEATURES = {
    **{f"is_{kind}": f"c.kind = {kind_index}" for kind_index, kind in enumerate(KINDS)},
    "length": "c.stop - c.start",
    "digits": _regex_count_expr("[0-9]"),
    "digit_groups": _regex_count_expr("[0-9]+"),
    "first_group": "length(regexp_extract(c.value, '[0-9]+', 0))",
    "lower_case": _regex_count_expr("[a-z]"),
    "upper_case": _regex_count_expr("[A-Z]"),
    "dots": _regex_count_expr(r"\.|dot"),
    "dashes": _regex_count_expr("[-/_]"),
    "colons": _regex_count_expr(":"),
    "dial_prefix": _rlike_expr("value", "^[+(0]"),
    "like_a_date": _rlike_expr(
        "value", r"^(?:(?:19|20)\d\d[-/.]\d\d|\d\d?[-/.]\d\d?[-/.](?:19|20)\d\d)"
    ),
    "like_a_time": _rlike_expr("value", r"^\d\d?:\d\d:\d\d$"),
    "like_a_file": _rlike_expr("value", r"\.(?:png|jpe?g|gif|svg|js|css|\d+)$"),
    "octets_fit": let(_OCTETS_IN_RANGE, m="c"),
    "passes_luhn": let(f"length(m.value) < 40 AND {_PASSES_LUHN}", m="c"),
    "cue_before": f"CASE c.kind {_HAS_KIND_KEYWORD} END",
    "counter_cue_before": _preceded_by_expr(rf"(?:{NEGATIVE_KEYWORDS})(?!\p{{L}})"),
    "assigned": _rlike_expr("before", r"""[=:] ?["']?$"""),
    "joined_before": _rlike_expr("before", r"[\w$€£#/.-]$"),
    "joined_after": _rlike_expr("after", r"^(?:\w|[.,/-]\d)"),
    "unit_after": _rlike_expr("after", r"^ ?(?:€|EUR|USD|km|ms|bytes)(?!\p{L})"),
}


def bind_text(text_expr: str, expression: str) -> str:
    """Bind ``text_expr`` as the input text of an expression from this module."""
    return let(expression, body=text_expr, has_digit="body RLIKE '[0-9]'")


def strict_spans_expr() -> str:
    """Build SQL for an array of strict matches with ``kind``, ``start`` and ``stop``."""
    return _search_patterns_expr(
        STRICT_PATTERNS,
        lambda kind: {"kind": kind, "start": "m.start", "stop": "m.stop"},
    )


def candidate_spans_expr() -> str:
    """Build SQL for an array of candidates with ``kind``, ``start``, ``stop`` and ``features``."""
    match_fields = {
        name: f"m.{name}" for name in ("start", "stop", "value", "before", "after")
    }
    features = ", ".join(f"CAST({feature} AS DOUBLE)" for feature in FEATURES.values())
    candidate_struct = record(
        {
            "kind": "c.kind",
            "start": "c.start",
            "stop": "c.stop",
            "features": f"array({features})",
        }
    )
    candidates = _search_patterns_expr(
        CANDIDATE_PATTERNS, lambda kind: {"kind": kind} | match_fields
    )
    return f"transform({candidates}, c -> {candidate_struct})"


def _search_patterns_expr(
    patterns: tuple[PiiPattern, ...], build_fields: Callable[[str], dict[str, str]]
) -> str:
    match_arrays = (
        f"""if({pattern.needs}, transform(
            filter({_regex_matches_expr(pattern.regex)}, m -> {pattern.check}),
            m -> {record(build_fields(str(KINDS.index(pattern.kind))))}), array())"""
        for pattern in patterns
    )
    return f"concat({', '.join(match_arrays)})"


def _regex_matches_expr(regex: str) -> str:
    """Build SQL for all matches in order, deriving offsets from cumulative gap and match lengths."""
    match_struct = record(
        {
            "start": "stops[i] - length(value)",
            "stop": "stops[i]",
            "value": "value",
            "before": f"substring(gaps[i], -{_CONTEXT_CHARS})",
            "after": f"substring(gaps[i + 1], 1, {_CONTEXT_CHARS})",
        }
    )
    matches_with_offsets = let(
        f"transform(found, (value, i) -> {match_struct})",
        gaps=f"split(body, {string_literal(regex)}, -1)",
        stops=prefix_scan(
            "transform(found, (value, i) -> length(gaps[i]) + length(value))", "{} + {}"
        ),
    )
    return let(
        f"if(size(found) = 0, array(), {matches_with_offsets})",
        found=f"regexp_extract_all(body, {string_literal(regex)}, 0)",
    )
