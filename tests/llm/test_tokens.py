import os

import pyarrow as pa
import pyarrow.orc as orc
import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st

from copyproof.llm import queries, tokens
from copyproof.llm.token_store import read_token_store, write_token_store
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_corpus,
    ids_crc32,
    generate_text,
    token_ids,
)
from tests.support import assert_same_rows, get_physical_plan, collect_rows

EDGE_CASE_STRINGS = [
    *" \n\t\r\x1c\x85\xa0 ᠎  　aZé漢7.|'",
    "'ll",
    "'s",
    "<|endoftext|>",
]


def encoded(texts, path):
    return tokens.encode(pa.array(texts, pa.string()), path, 0).to_lists().to_pylist()


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_STRINGS), max_size=30).map("".join)
        | st.text()
    )
)
def test_per_word_encoding_matches_full_text_encoding(texts):
    assert encoded(texts, tokens.resolve_tokenizer_path()) == [
        token_ids(text) for text in texts
    ]


def test_word_cache_resets_when_full(monkeypatch):
    monkeypatch.setattr(tokens, "_MAX_KNOWN_BYTES", 100)
    for text in (generate_text(seed, 200) for seed in range(3)):
        assert encoded([text], tokens.resolve_tokenizer_path()) == [token_ids(text)]


def test_other_tokenizers_fall_back_to_full_text_encoding():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["It's  Two words.", "", generate_text(1, 50)]
    assert encoded(texts, path) == [token_ids(text, path) for text in texts]


def test_token_store_returns_all_rows_in_id_order(spark, tmp_path, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = (
        [(7 * i % 200, generate_text(i, i)) for i in range(200)]
        + EDGE_CASE_ROWS
        + [(3, generate_text(0, 200_000))]
    )
    write_token_store(make_corpus(spark, rows), str(tmp_path))
    stored_rows = sorted(
        collect_rows(read_token_store(spark, str(tmp_path))), key=lambda row: row[1]
    )
    assert len(list(tmp_path.glob("tokens/*.orc"))) > 1
    assert_same_rows(
        [(row[0], row[3]) for row in stored_rows], [(i, token_ids(t)) for i, t in rows]
    )
    doc_ids = [row[0] for row in stored_rows]
    assert doc_ids == sorted(doc_ids, key=lambda doc_id: (doc_id is None, doc_id))
    offset = 0
    for _, start, n_tokens, stored_ids in stored_rows:
        assert (start, n_tokens) == (offset, len(stored_ids))
        offset += n_tokens


def test_lookup_uses_orc_stripes_and_bloom_filters(spark, tmp_path):
    rows = [(2 * i, generate_text(i, 20)) for i in range(8000)]
    write_token_store(make_corpus(spark, rows), str(tmp_path), stripe_bytes=2**16)
    files = [orc.ORCFile(path) for path in tmp_path.glob("tokens/*.orc")]
    assert sum(file.nstripes for file in files) > len(files)
    assert {file.row_index_stride for file in files} == {1000}
    assert "EqualTo(doc_id,150)" in get_physical_plan(
        read_token_store(spark, str(tmp_path)).filter("doc_id = 150")
    )

    def count_scanned_rows(doc_id):
        lookup_df = spark.read.orc(f"{tmp_path}/tokens").filter(f"doc_id = {doc_id}")
        lookup_df.collect()
        scan = lookup_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return scan.metrics().apply("numOutputRows").value()

    assert 0 < count_scanned_rows(150) <= 1000
    # An odd ID is within a row group's min/max range, so only a Bloom filter can rule it out.
    assert count_scanned_rows(151) == 0


def test_empty_token_store_round_trip(spark, tmp_path):
    write_token_store(make_corpus(spark, []), str(tmp_path))
    assert read_token_store(spark, str(tmp_path)).count() == 0


def test_token_store_query_matches_reference_tokenization(spark, data_dir):
    expected, start = [], 0
    table = pq.read_table(f"{data_dir}/documents.parquet", columns=["doc_id", "text"])
    for doc_id, text in sorted(collect_rows(table)):
        ids = token_ids(text)
        expected.append((doc_id, start, len(ids), ids_crc32(ids)))
        start += len(ids)
    assert_same_rows(queries.token_store_round_trip(spark, data_dir), expected)
