"""End-to-end tests for the CLI (manifests, reports, foreign key audit) and settings loading."""

from pathlib import Path

import pytest
from copyproof.cli import main
from copyproof.settings import Settings
from tests.support import read_report_rows

MANIFEST_LINE_SCHEMA = "manifest string, line_no long, line_text string"


def test_cli_writes_pair_results_and_foreign_key_audit(
    spark, data_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr("copyproof.cli.build_session", lambda: spark)
    store_config = f'folder = "{data_dir}"\nlayout = "src_{{table}}.parquet"\nname_case = "lower"\n'
    settings_path = tmp_path / "settings.toml"
    manifest_path = tmp_path / "tables.txt"
    settings_path.write_text(
        f'output_dir = "{tmp_path}/out"\n'
        f'catalog_columns = "{data_dir}/catalog_columns.parquet"\n'
        f'catalog_constraints = "{data_dir}/catalog_constraints.parquet"\n'
        f"[source]\n{store_config}[target]\n{store_config}"
    )
    manifest_path.write_text(
        "\ufeff# the price list\r\nB,TARIFFS,b,tariffs,tariff_code,4\r\n"
    )
    arguments = [str(settings_path), "--manifest", str(manifest_path), "--strict"]

    assert main(arguments) == 0
    (result,) = read_report_rows(tmp_path / "out" / "pair_results")
    assert (result["pair"], result["status"]) == ("tables.txt:2", "MATCH")

    # The source's only orphan rows have null foreign keys, which are reported but don't fail the run.
    assert main([*arguments, "--fk-schema", "billing"]) == 0
    audit_rows = read_report_rows(tmp_path / "out" / "fk_orphans_billing")
    assert len(audit_rows) == 5 and any(row["orphan_rows"] != "0" for row in audit_rows)


def test_example_settings_load_without_exposing_password_in_repr(spark, monkeypatch):
    # Dummy password for this test.
    monkeypatch.setenv("SOURCE_PASSWORD", "open-sesame")
    settings = Settings.load(
        str(Path(__file__).parents[1] / "examples" / "settings.toml")
    )
    store = settings.source.store(spark)
    assert store.connection.options["password"] == "open-sesame"
    assert "open-sesame" not in repr(store) + repr(settings)
