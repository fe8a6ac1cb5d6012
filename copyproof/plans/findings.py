"""Track row differences across comparison runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from copyproof.sources.versioned import VersionedTable

_KEY = ["pair", "row_key"]


class FindingsLog:
    """A persistent table with one row for each key that has mismatched in any run.

    The ``outcome`` is new, open or fixed, as of the ``run`` that last updated the key.
    ``status_before`` is the key's previous status and ``status_after`` is its status in that run.
    """

    def __init__(self, spark: SparkSession, state_dir: str) -> None:
        self._table = VersionedTable(spark, f"{state_dir}/findings", _latest_per_key)

    @property
    def findings(self) -> DataFrame:
        return self._table.read()

    def record(self, run_number: int, differences: DataFrame) -> None:
        """Upsert a ``row_diff`` result. Runs at or before the last recorded run are ignored."""
        statuses_df = differences.selectExpr(*_KEY, "status AS status_after")
        if self._table.exists:
            unresolved_df = self.findings.filter("outcome != 'fixed'")
            statuses_df = statuses_df.join(
                unresolved_df.selectExpr(*_KEY, "status_after AS before"), _KEY, "full"
            )
        else:
            statuses_df = statuses_df.selectExpr("*", "CAST(NULL AS STRING) AS before")
        entries = statuses_df.selectExpr(
            *_KEY,
            "before AS status_before",
            "status_after",
            """CASE WHEN status_after IS NULL THEN 'fixed' WHEN before IS NULL THEN 'new'
                ELSE 'open' END AS outcome""",
            f"{run_number:d} AS run",
        )
        self._table.add(entries, run_number)


def _latest_per_key(entries: DataFrame) -> DataFrame:
    return (
        entries.groupBy(*_KEY)
        .agg(F.expr("max_by(struct(*), run) AS latest"))
        .select("latest.*")
    )
