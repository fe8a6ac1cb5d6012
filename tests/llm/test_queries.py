"""Run every query against empty and all-null input tables."""

from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from copyproof.llm import queries

ROW_LEVEL_QUERIES = (
    queries.report_near_duplicates,
    queries.warc_round_trip,
    queries.report_exact_duplicates,
    queries.report_mixture_rates,
    queries.report_repeated_passages,
    queries.report_quality_scores,
    queries.report_repeated_bytes,
    queries.token_store_round_trip,
    queries.report_personal_data,
    queries.report_packed_pieces,
)


@pytest.mark.parametrize("n_rows", [0, 3])
def test_queries_preserve_row_count_for_all_null_input(
    spark, data_dir, tmp_path, n_rows
):
    for name in ("documents", "labels", "pages"):
        schema = pq.read_schema(f"{data_dir}/{name}.parquet")
        pq.write_table(
            pa.Table.from_pylist([{}] * n_rows, schema), tmp_path / f"{name}.parquet"
        )

    def count_result_rows(query) -> int:
        return query(spark, str(tmp_path)).toArrow().num_rows

    with ThreadPoolExecutor(4) as pool:
        n_packed, *row_counts = pool.map(
            count_result_rows, [corpus_pipeline.run, *ROW_LEVEL_QUERIES]
        )
    assert n_packed == 0 and row_counts == [n_rows] * len(ROW_LEVEL_QUERIES)
    assert (
        spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled")
        == "false"
    )
