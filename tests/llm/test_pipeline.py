from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from copyproof.frames import create_local_df
from copyproof.llm.corpus import materialize
from tests.llm.corpora import EDGE_CASE_ROWS, make_corpus, generate_text, token_ids
from tests.support import collect_rows


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    # Simulate a second language by substituting letters.
    char_map = str.maketrans("bacdiku", "üßzwäör")
    rows = [
        *((i, generate_text(i, 100)) for i in range(100)),
        *((i, generate_text(i, 100).translate(char_map)) for i in range(100, 110)),
        (3, generate_text(3, 100)),
        (200, generate_text(1, 100).upper()),
        (201, generate_text(2, 100) + " and more"),
        (202, "spam " * 100),
        (None, generate_text(300, 20_000).translate(char_map)[:900]),
        *EDGE_CASE_ROWS,
    ]
    label_rows = [(i, 1) for i in range(0, 110, 2)] + [(4, 1), (None, 1), (5, None)]
    labels = create_local_df(spark, label_rows, "doc_id long, quality int")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    docs = make_corpus(spark, rows).withColumn(
        "lang", F.expr("if(doc_id < 100, 'en', 'de')")
    )
    columns, ids_by_stage = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, str(tmp_path))).rows
        assert docs.columns == columns
        ids_by_stage[name] = Counter(
            doc_id for (doc_id,) in collect_rows(docs.select("doc_id"))
        )

    # Of the edge-case rows, only 1004 meets the ten-word minimum.
    assert ids_by_stage["quality_rules"] == Counter(
        [*range(110), 3, 200, 201, 1004, None]
    )
    assert ids_by_stage["quality_rules"] - ids_by_stage["exact_dedup"] == Counter(
        [1, 3]
    )
    assert ids_by_stage["exact_dedup"] - ids_by_stage["near_dedup"] == Counter([201])
    assert ids_by_stage["mixing"] < ids_by_stage["near_dedup"]
    assert sum(ids_by_stage["mixing"][i] for i in range(100)) < 70
    assert sum(ids_by_stage["mixing"][i] for i in range(100, 110)) > 7
    pieces = corpus_pipeline.pack_sequences(spark, docs, str(tmp_path))
    assert dict(collect_rows(pieces.groupBy("doc_id").sum("length"))) == {
        doc_id: len(token_ids(text))
        for doc_id, text in collect_rows(docs.select("doc_id", "text"))
    }


def test_every_stage_handles_empty_input(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, data_dir).count() == 0


def test_end_to_end_run_produces_full_sequences(spark, data_dir):
    pieces = corpus_pipeline.run(spark, data_dir)
    sizes = sorted(
        size for _, size in collect_rows(pieces.groupBy("sequence_id").sum("length"))
    )
    assert len(sizes) > 20 and 1020 <= sizes[1] <= sizes[-1] <= 1024
