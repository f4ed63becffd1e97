"""Tests for WARC round trips and for reading deliberately corrupted archives. All pages are synthetic."""

import base64
import gzip
import hashlib
from io import BytesIO

import pytest
from pyspark.errors import PythonException

from tallyhouse.llm.queries import archived_pages
from tallyhouse.llm.warc import read_archives, write_archives
from tallyhouse.llm.warc_records import encode_record, compute_warc_digest, read_records
from tallyhouse.sources.literals import create_local_df
from tests.llm.corpora import random_text, collect_dicts, add_conflicting_columns
from tests.support import assert_rows_equal

PAGES_SCHEMA = "page_id long, url string, html string"
FAKE_RECORD_BOUNDARY = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\x1f\x8b\x08\0é"


def make_resource_record(payload: bytes) -> bytes:
    return encode_record(
        {"WARC-Type": "resource", "WARC-Payload-Digest": compute_warc_digest(payload)},
        payload,
    )


def replace_in_gzip_member(member: bytes, old: bytes, new: bytes) -> bytes:
    return gzip.compress(gzip.decompress(member).replace(old, new))


def test_edge_case_pages_round_trip(spark, tmp_path):
    rows = [
        (5, "http://example.org/a b\r\nWARC-Type: forged", "<p>same</p>"),
        (-2, None, "<p>same</p>"),
        (None, "", "<p>same</p>"),
        (7, "http://example.org/é", None),
        (8, "http://example.org/", ""),
        (9, "http://example.org/", FAKE_RECORD_BOUNDARY),
        (9, "http://example.org/", FAKE_RECORD_BOUNDARY),
        (10, "http://example.org/", random_text(1, 300_000)),
    ]
    refers_to = {5: -2, None: -2, 8: 7}
    add_conflicting_columns(create_local_df(spark, rows, PAGES_SCHEMA)).write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    expected = []
    for page_id, _, html in rows:
        payload = (html or "").encode()
        record_type = "revisit" if page_id in refers_to else "response"
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected.append(
            (page_id, len(payload), digest, record_type, refers_to.get(page_id))
        )
    archive_dir = tmp_path / "crawl 100%"
    assert_rows_equal(archived_pages(spark, str(tmp_path), str(archive_dir)), expected)

    manifest = collect_dicts(spark.read.parquet(f"{archive_dir}/manifest"))
    assert sum(row["records"] for row in manifest) == len(rows)
    assert all(
        gzip.decompress((archive_dir / row["file"]).read_bytes()).startswith(
            b"WARC/1.1\r\n"
        )
        for row in manifest
    )


def test_small_payloads_are_not_deduplicated(spark, tmp_path):
    pages_df = create_local_df(
        spark,
        [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")],
        PAGES_SCHEMA,
    )
    write_archives(pages_df, str(tmp_path), min_revisit_bytes=3)
    actual = [
        (row["payload"], row["headers"]["warc-type"])
        for row in collect_dicts(read_archives(spark, str(tmp_path)))
    ]
    assert sorted(actual) == [
        (b"", "revisit"),
        (b"ab", "response"),
        (b"ab", "response"),
        (b"abc", "response"),
    ]


def test_empty_table(spark, tmp_path):
    write_archives(create_local_df(spark, [], PAGES_SCHEMA), str(tmp_path))
    assert collect_dicts(read_archives(spark, str(tmp_path))) == []


def test_record_offsets_match_gzip_member_boundaries():
    members = [
        make_resource_record(random_text(seed, n_words).encode())
        for seed, n_words in enumerate((0, 20_000, 3))
    ]
    offsets = [record.offset for record in read_records(BytesIO(b"".join(members)))]
    assert offsets == [0, len(members[0]), len(members[0]) + len(members[1])]


@pytest.mark.parametrize(
    ("damaged", "complaint"),
    [
        (
            replace_in_gzip_member(
                make_resource_record(b"second"), b"second", b"sekond"
            ),
            "warc-block-digest",
        ),
        (
            encode_record(
                {"WARC-Payload-Digest": compute_warc_digest(b"other")}, b"second"
            ),
            "warc-payload-digest",
        ),
        (
            replace_in_gzip_member(
                make_resource_record(b"second"), b"Length: 6", b"Length: 5"
            ),
            "Content-Length",
        ),
        (
            replace_in_gzip_member(
                make_resource_record(b"second"), b"Length: 6", b"Length: 99"
            ),
            "Content-Length",
        ),
        (gzip.compress(b"plain text\r\n\r\n"), "no WARC record"),
        (make_resource_record(b"second")[:-8] + bytes(8), "incorrect data check"),
        (b"stray bytes \x1f\x8b\x08 and more", "header check"),
    ],
    ids=["block", "payload", "short", "long", "foreign", "crc", "stray"],
)
def test_reports_corrupt_record_and_continues_reading(damaged, complaint):
    first, second, third = read_records(
        BytesIO(
            make_resource_record(b"first") + damaged + make_resource_record(b"third")
        )
    )
    assert (first.payload, first.error, third.payload, third.error) == (
        b"first",
        None,
        b"third",
        None,
    )
    assert complaint in second.error


def test_truncated_archive_raises_only_in_strict_mode(spark, tmp_path):
    (tmp_path / "cut.warc.gz").write_bytes(
        make_resource_record(b"first") + make_resource_record(b"second")[:-20]
    )
    errors = [
        row["error"]
        for row in collect_dicts(read_archives(spark, str(tmp_path), strict=False))
    ]
    assert errors == [None, "the file ends inside a gzip member"]
    with pytest.raises(PythonException, match="cut.warc.gz"):
        read_archives(spark, str(tmp_path)).collect()
