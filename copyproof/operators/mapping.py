"""Align source and target columns and null handling before comparison."""

from collections.abc import Mapping
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame

from copyproof.functions.canonical import get_type_family
from copyproof.functions.sql import quote_identifier
from copyproof.model import MissingColumn, TablePair, find_field


class AlignmentResult(NamedTuple):
    pair: TablePair
    unpaired: list[tuple[str, str]]


def align_columns(
    pair: TablePair, renames: Mapping[str, str] | None = None
) -> AlignmentResult:
    """Match columns by name instead of position, ignoring case.

    ``renames`` maps source names to target names where they differ. Both sides of the returned pair
    use the source's names and order. ``unpaired`` lists the (side, name) of each dropped column.
    """
    column_mapping = {
        find_field(pair.source, source_name)
        .name: find_field(pair.target, target_name)
        .name
        for source_name, target_name in (renames or {}).items()
    }
    for name in pair.source.columns:
        try:
            matching_name = find_field(pair.target, name).name
        except MissingColumn:
            continue
        if matching_name not in column_mapping.values():
            column_mapping.setdefault(name, matching_name)

    paired = [name for name in pair.source.columns if name in column_mapping]
    unpaired = [
        ("source", name) for name in pair.source.columns if name not in column_mapping
    ]
    unpaired += [
        ("target", name)
        for name in pair.target.columns
        if name not in column_mapping.values()
    ]
    source = pair.source.selectExpr(*map(quote_identifier, paired))
    target = pair.target.selectExpr(
        *(
            f"{quote_identifier(column_mapping[n])} AS {quote_identifier(n)}"
            for n in paired
        )
    )
    return AlignmentResult(replace(pair, source=source, target=target), unpaired)


def empty_as_null(pair: TablePair) -> TablePair:
    """Convert empty and all-space strings to null, for databases that don't distinguish them."""

    def nullify_blank_strings(rows: DataFrame) -> DataFrame:
        columns = []
        for field in rows.schema:
            name = quote_identifier(field.name)
            is_string = get_type_family(field.dataType) == "string"
            columns.append(
                f"if(rtrim({name}) = '', NULL, {name}) AS {name}" if is_string else name
            )
        return rows.selectExpr(*columns)

    return replace(
        pair,
        source=nullify_blank_strings(pair.source),
        target=nullify_blank_strings(pair.target),
    )
