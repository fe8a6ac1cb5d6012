"""DuckDB reference queries that define the expected output of each billing job.

The queries are not optimized for scale, which keeps them short enough to read as specifications.
The tests compare each job with its reference query. A ``-- uses: a, b`` directive on the first line
includes other queries as CTEs with those names.
"""

from importlib.resources import files

_USES_DIRECTIVE = "-- uses:"


def build_statement(name: str) -> str:
    """Build a self-contained SELECT over views named after the stored tables."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = files(__name__).joinpath(f"{cte_name}.sql").read_text(encoding="utf-8")
        if sql.startswith(_USES_DIRECTIVE):
            for dependency in (
                sql.splitlines()[0].removeprefix(_USES_DIRECTIVE).split(",")
            ):
                add_cte(dependency.strip())
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    cte_definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}"
