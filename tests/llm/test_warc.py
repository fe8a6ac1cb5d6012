import gzip
import hashlib
import io
import random

import pytest

from copyproof.frames import create_local_df
from copyproof.llm import queries
from copyproof.llm.statements import WARC_RECORDS_SQL
from copyproof.llm.warc import read_warc, resolve_revisits, write_warc
from copyproof.llm.warc_records import (
    CorruptArchiveError,
    compress_record,
    read_records,
)
from tests.support import assert_matches_sql, assert_same_rows

SCHEMA = "page_id long, url string, html string, payload string"
LARGE, SMALL = "é" * 500, "x" * 999
# Synthetic pages and URLs. Some mimic WARC record framing.
PAGES = [
    (1, "https://a.example/1", LARGE, 9),
    (None, "https://a.example/none", LARGE, 9),
    (9, "https://a.example/9", LARGE, None),
    (9, "https://a.example/9", LARGE, None),
    (2, "https://a.example/é", SMALL, None),
    (3, "https://a.example/3", SMALL, None),
    (-4, None, None, None),
    (5, "https://a.example/\r\nWARC-Type: revisit", "", None),
    (6, "https://a.example/6", "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n", None),
    (7, "https://a.example/7", random.Random(1).randbytes(2**20).hex(), None),
]
# Synthetic third-party record with a folded header line and a base16 digest.
THIRD_PARTY_RECORD = (
    b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Target-URI:\r\n https://b.example/\r\n"
    b"WARC-Block-Digest: sha256:%s\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
) % hashlib.sha256(b"hello").hexdigest().encode()


def make_pages(spark, rows=PAGES):
    return create_local_df(spark, [(*row[:3], "clash") for row in rows], SCHEMA)


@pytest.mark.parametrize("broadcast", ["10m", "-1"])
def test_round_trip_preserves_pages(spark, tmp_path, configure, broadcast):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast)
    warc_dir = f"file:{tmp_path}/web archive"
    write_warc(make_pages(spark), warc_dir, archive_bytes=1000)
    records_df = resolve_revisits(read_warc(spark, warc_dir))
    expected = []
    for page_id, _, html, refers_to in PAGES:
        payload = (html or "").encode()
        record_type = "revisit" if refers_to else "response"
        digest = hashlib.sha1(payload).hexdigest()
        expected.append(
            (page_id, record_type, refers_to, payload, len(payload), digest)
        )
    assert_same_rows(records_df.drop("url", "archive", "offset"), expected)
    urls = dict(records_df.select("page_id", "url").collect())
    assert (
        urls[2] == "https://a.example/é"
        and urls[-4] == "about:blank"
        and "%0D%0A" in urls[5]
    )


def test_each_offset_points_to_its_gzip_member(spark, tmp_path):
    write_warc(make_pages(spark).coalesce(1), f"{tmp_path}/warc")
    for record in read_warc(spark, f"{tmp_path}/warc").collect():
        with open(record.archive.removeprefix("file:"), "rb") as archive:
            archive.seek(record.offset)
            assert next(read_records(archive)).headers["warc-target-uri"] == record.url


def test_ignores_uncommitted_files_and_detects_missing_records(spark, tmp_path):
    warc_dir = tmp_path / "warc"
    write_warc(make_pages(spark).coalesce(1), str(warc_dir))
    (archive,) = warc_dir.glob("*.warc.gz")
    (warc_dir / "failed-attempt.warc.gz").write_bytes(archive.read_bytes())
    offsets = [record.offset for record in read_warc(spark, str(warc_dir)).collect()]
    assert len(offsets) == len(PAGES)
    archive.write_bytes(archive.read_bytes()[: max(offsets)])
    with pytest.raises(Exception, match="were written"):
        read_warc(spark, str(warc_dir)).collect()
    with pytest.raises(FileExistsError):
        write_warc(make_pages(spark), str(warc_dir))


def test_reads_third_party_archives(spark, tmp_path):
    (tmp_path / "crawl 1.warc.gz").write_bytes(2 * gzip.compress(THIRD_PARTY_RECORD))
    records_df = read_warc(spark, str(tmp_path)).select(
        "page_id", "url", "record_type", "payload"
    )
    assert_same_rows(
        records_df, 2 * [(None, "https://b.example/", "resource", b"hello")]
    )


# Each archive is deliberately corrupted.
@pytest.mark.parametrize(
    "archive, reason",
    [
        (gzip.compress(THIRD_PARTY_RECORD.replace(b"hello", b"jello")), "block-digest"),
        (
            gzip.compress(THIRD_PARTY_RECORD.replace(b"Length: 5", b"Length: 4")),
            "Content-Length",
        ),
        (gzip.compress(2 * THIRD_PARTY_RECORD), "Content-Length"),
        (gzip.compress(THIRD_PARTY_RECORD)[:-3], "ends within"),
        (gzip.compress(b"WARC/1.1\r\n"), "no end"),
        (gzip.compress(THIRD_PARTY_RECORD) + b"junk", "header check"),
        (
            compress_record({"WARC-Payload-Digest": "sha1:" + "A" * 32}, b"x", 1),
            "payload-digest",
        ),
    ],
    ids=["block", "length", "shared member", "cut", "header", "junk", "payload"],
)
def test_corrupt_archive_raises(archive, reason):
    with pytest.raises(CorruptArchiveError, match=reason):
        list(read_records(io.BytesIO(archive)))


def test_empty_table_produces_empty_archive(spark, tmp_path):
    write_warc(make_pages(spark, []), f"{tmp_path}/warc")
    assert read_warc(spark, f"{tmp_path}/warc").count() == 0


def test_warc_query_matches_sql(spark, data_dir):
    result = queries.warc_round_trip(spark, data_dir).toArrow()
    assert_matches_sql(result, WARC_RECORDS_SQL, data_dir)
