"""Semantic comparison of two JSON documents.

This is the library's only per-row Python function. Spark's JSON parsers accept trailing content,
lose precision on long numbers and handle duplicate keys differently, so they cannot be used for a
strict semantic equality check.
"""

import json
import re
from decimal import Decimal

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

_TOKEN_PATTERN = re.compile(
    r"""(?P<string>"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+")
    |(?P<number>(?P<sign>-?)(?P<whole>0|[1-9][0-9]*+)
        (?:\.(?P<fraction>[0-9]++))?(?:[eE](?P<exponent>[+-]?[0-9]++))?)
    |(?P<word>true|false|null)
    |[^ \t\n\r]""",
    re.VERBOSE,
)
_VALUE_START_TOKENS = {"string", "number", "word", "{", "["}


def find_changed_keys(before: Column, after: Column) -> Column:
    """Return the sorted top-level keys whose values differ, or null unless both are JSON objects.

    Key order, whitespace and escaping are ignored at every depth. Numbers are compared by exact
    value, and duplicate keys keep their last value. Parsing is iterative, so nesting is unlimited.
    """

    # Nested helpers are serialised with the UDF, so executors don't need to import them.
    def normalize_scalar(token: re.Match) -> tuple:
        if token.lastgroup != "number":
            return token.lastgroup, json.loads(token[0])
        fraction = token["fraction"] or ""
        digits = (token["whole"] + fraction).lstrip("0")
        magnitude = int(Decimal(token["exponent"] or 0)) + len(digits) - len(fraction)
        return (token["sign"], digits.rstrip("0"), magnitude) if digits else ("zero",)

    def parse_object(text: str | None, value_ids: dict) -> dict[str, int] | None:
        """Map each top-level key to a value id, interning values bottom-up in ``value_ids``."""
        stack, expected, result = [], {"{"}, None
        for token in _TOKEN_PATTERN.finditer(text or ""):
            kind = token.lastgroup or token[0]
            if kind not in expected:
                return None
            if kind in ("{", "["):
                stack.append(("}" if kind == "{" else "]", []))
                expected = (
                    {"string", "}"} if kind == "{" else _VALUE_START_TOKENS | {"]"}
                )
                continue
            end_token, items = stack[-1]
            expects_key = end_token == "}" and len(items) % 2 == 0
            if kind in (",", ":"):
                expected = {"string"} if expects_key else _VALUE_START_TOKENS
            elif kind == "string" and expects_key:
                items.append(json.loads(token[0]))
                expected = {":"}
            elif kind == "}" and len(stack) == 1:
                result = dict(zip(items[::2], items[1::2]))
                expected = set()
            else:
                value = (
                    normalize_container(*stack.pop())
                    if kind == end_token
                    else normalize_scalar(token)
                )
                stack[-1][1].append(value_ids.setdefault(value, len(value_ids)))
                expected = {",", stack[-1][0]}
        return result

    def normalize_container(end_token: str, items: list) -> tuple:
        if end_token == "]":
            return end_token, *items
        return end_token, frozenset(dict(zip(items[::2], items[1::2])).items())

    def diff_objects(*texts: str | None) -> list[str] | None:
        value_ids = {}
        old, new = (parse_object(text, value_ids) for text in texts)
        if old is None or new is None:
            return None
        changed_keys = sorted({key for key, _ in old.items() ^ new.items()})
        # A JSON escape can produce a lone surrogate, which cannot be encoded as UTF-8.
        return [key.encode(errors="replace").decode() for key in changed_keys]

    @F.pandas_udf("array<string>")
    def compare(old_docs: pd.Series, new_docs: pd.Series) -> pd.Series:
        return pd.Series(list(map(diff_objects, old_docs, new_docs)), dtype=object)

    return compare(before, after)
