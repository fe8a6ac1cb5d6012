"""Go/no-go sign-off for the cutover to the target."""

import logging
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from copyproof.frames import run_in_parallel, create_local_df, union_all
from copyproof.functions.sql import string_literal
from copyproof.model import ForeignKey, TablePair
from copyproof.operators.integrity import as_key_parts, key_parts, newly_broken_values
from copyproof.operators.joins import lookup
from copyproof.operators.rows import row_diff
from copyproof.plans.outcomes import describe_error
from copyproof.scratch import Saved, scratch_scope
from copyproof.sources.reports import write_report, write_reports

log = logging.getLogger(__name__)

_SIGNOFF_SCHEMA = (
    "pair string, rows_source bigint, rows_copy bigint, bad_keys bigint, new_orphans bigint, "
    "verdict string, error string"
)
_EVIDENCE_SCHEMAS = {
    "bad_keys": "pair string, row_key string, status string, rows_source long, rows_target long",
    "new_orphans": "pair string, row_key string, broken_keys string",
}


class _CheckResult(NamedTuple):
    row_counts: Sequence[int | None]
    evidence: Mapping[str, Saved]
    error: str | None = None

    @property
    def passed(self) -> bool:
        return self.error is None and not any(
            findings.count for findings in self.evidence.values()
        )


@scratch_scope()
def sign_off(
    pairs: Sequence[TablePair], foreign_keys: Sequence[ForeignKey], output_dir: str
) -> DataFrame:
    """Validate each table and write ``signoff``, ``bad_keys``, ``new_orphans`` and ``decision``.

    A table is REJECTED if its rows differ for any key, if it has a foreign key violation that is
    not in the source, or if its check fails to run. It is BLOCKED if it references a rejected
    table, directly or transitively, and ACCEPTED otherwise. The decision is reset to "undecided"
    at the start so that a failed run cannot leave a stale "go", and is set to "go" only if every
    table is accepted.
    """
    spark = pairs[0].source.sparkSession
    pairs_by_name = {pair.name: pair for pair in pairs}

    def write_decision(decision: str) -> None:
        write_report(
            create_local_df(spark, [(decision,)], "decision string"),
            output_dir,
            "decision",
        )

    def check_pair(pair: TablePair) -> _CheckResult:
        try:
            table_fks = [fk for fk in foreign_keys if fk.child == pair.name]
            evidence = {
                "bad_keys": Saved(row_diff([pair])),
                "new_orphans": _find_new_orphans(pair, table_fks, pairs_by_name),
            }
            return _CheckResult([table.rows.count() for table in pair.tables], evidence)
        except Exception as error:
            log.warning(
                "cannot check %s: %s", pair.name, message := describe_error(error)
            )
            return _CheckResult([None, None], {}, message)

    write_decision("undecided")
    results = dict(zip(pairs_by_name, run_in_parallel(spark, check_pair, pairs)))
    verdicts = {
        name: "REJECTED" for name, result in results.items() if not result.passed
    }
    while (
        blocked := {fk.child for fk in foreign_keys if fk.parent in verdicts}
        - verdicts.keys()
    ):
        verdicts |= dict.fromkeys(blocked, "BLOCKED")

    signoff_rows = [
        (
            name,
            *row_counts,
            *(evidence[e].count if evidence else None for e in _EVIDENCE_SCHEMAS),
        )
        + (verdicts.get(name, "ACCEPTED"), error)
        for name, (row_counts, evidence, error) in results.items()
    ]
    all_evidence = [result.evidence for result in results.values() if result.evidence]
    reports = {
        name: union_all(
            [create_local_df(spark, [], schema), *(e[name].rows for e in all_evidence)]
        )
        for name, schema in _EVIDENCE_SCHEMAS.items()
    }
    reports["signoff"] = create_local_df(spark, signoff_rows, _SIGNOFF_SCHEMA).coalesce(
        1
    )
    write_reports(spark, reports, output_dir)
    write_decision("no-go" if verdicts else "go")
    return reports["signoff"]


def _find_new_orphans(
    pair: TablePair,
    foreign_keys: Sequence[ForeignKey],
    pairs_by_name: Mapping[str, TablePair],
) -> Saved:
    """Return target rows with new foreign key violations and the names of the violated keys."""
    target = pair.side("target")
    flagged_df = target.rows.selectExpr("*", "CAST(NULL AS STRING) AS _broken")
    for fk in foreign_keys:
        orphan_keys = Saved(newly_broken_values(pair, pairs_by_name[fk.parent], fk))
        flagged_df = lookup(
            flagged_df.selectExpr("*", *as_key_parts(target.rows, fk.child_columns)),
            orphan_keys.rows.selectExpr("*", f"{string_literal(fk.name)} AS _name"),
            key_parts(fk),
            "left",
            fits_broadcast=orphan_keys.fits_broadcast,
            probe=target.rows.selectExpr(*as_key_parts(target.rows, fk.child_columns)),
        ).selectExpr(
            *map(target.column, target.rows.columns),
            "nullif(concat_ws(',', _broken, _name), '') AS _broken",
        )
    return Saved(
        flagged_df.filter("_broken IS NOT NULL").selectExpr(
            f"{string_literal(pair.name)} AS pair",
            f"{target.row_key} AS row_key",
            "_broken AS broken_keys",
        )
    )
