"""Count and checksum a database against its copy, and write the results as CSV reports.

The exit status is 0 if every table matches and every audited foreign key holds, and 1 otherwise.
"""

import argparse
import logging
from collections.abc import Sequence
from dataclasses import replace

from copyproof.plans.configured_run import run_with_settings
from copyproof.session import build_session
from copyproof.settings import Settings
from copyproof.sources.manifest import read_manifest_lines

log = logging.getLogger("copyproof")


def main(argv: Sequence[str] | None = None) -> int:
    parser = _build_parser()
    args = parser.parse_args(argv)
    settings = Settings.load(args.settings)
    if not (args.manifest or settings.source.schema):
        parser.error(
            "give --manifest, or set the source's schema so that tables can be discovered"
        )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)

    spark = build_session()
    lines = read_manifest_lines(spark, args.manifest) if args.manifest else None
    settings = replace(settings, fk_schema=args.fk_schema or settings.fk_schema)
    _, accepted = run_with_settings(spark, settings, lines, args.state_dir, args.strict)
    status = "accepted" if accepted else "not accepted"
    log.info("%s; reports are in %s", status, settings.output_dir)
    return 0 if accepted else 1


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="copyproof", description=__doc__)
    parser.add_argument(
        "settings", help="TOML file that says where both sides and the reports are"
    )
    parser.add_argument(
        "--manifest", help="list of table pairs; without it, tables are discovered"
    )
    parser.add_argument(
        "--strict", action="store_true", help="stop if a manifest line is unusable"
    )
    parser.add_argument(
        "--fk-schema", help="also audit the foreign keys of this target schema"
    )
    parser.add_argument(
        "--state-dir", help="save progress here, and carry on from what it holds"
    )
    return parser
