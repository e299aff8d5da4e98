"""Web archives: what is written comes back, each payload stands there once, and archives of other programs can be read."""

from __future__ import annotations

import gzip
import hashlib

import pytest

from quarry.llm import jobs
from quarry.llm.warc import read_archives, resolve_revisits, write_archives

LONG, TRICKY = "é" * 60, "WARC/1.1\r\n\r\n\r\nContent-Length: 3\r\n\r\n" * 9  # made-up payloads, one that looks like records


def expected(rows, least=100):
    """Id, type, length, digest and response of each row."""
    found = []
    for i, _, text in rows:
        payload = (text or "").encode()
        ids = [j for j, _, t in rows if (t or "").encode() == payload and j is not None]
        first = min(ids, default=None)
        copy = len(payload) >= least and i != first
        found.append((i, "revisit" if copy else "response", len(payload), hashlib.sha256(payload).hexdigest(), first if copy else None))
    return sorted(found, key=str)


def test_round_trip(spark, tmp):
    texts = [LONG, LONG, None, "", "short", "short", TRICKY, TRICKY, "x" * 99, "x" * 99, "x" * 100, "x" * 100, "end\r\n\r\n", *[LONG] * 300]
    rows = [(900 - i, f"http://a/{i}\r\nb" if i % 5 else None, t) for i, t in enumerate(texts)] + [(None, "u", LONG), (None, "u", "alone" * 30), (7, "u", TRICKY)]
    pages = spark.createDataFrame([(*r, "more") for r in rows], "id bigint, uri string, payload string, digest string").repartition(6)
    write_archives(pages, f"{tmp}/out", per_file=20)
    records = read_archives(spark, f"{tmp}/out")
    got = [(r.id, r.type, r.payload_bytes, r.payload_digest, r.refers_to) for r in resolve_revisits(records).collect()]
    assert sorted(got, key=str) == expected(rows)
    back = {r.id: r for r in records.where("id IS NOT NULL").collect()}
    assert back[900 - 6].payload is None and back[7].payload.decode() == TRICKY and back[900 - 12].payload == b"end\r\n\r\n"
    assert back[900 - 1].uri == "http://a/1%0D%0Ab" and back[900].uri is None
    assert sum(r.payload == LONG.encode() for r in back.values()) == 1


def test_empty_table(spark, tmp):
    write_archives(spark.createDataFrame([], "id bigint, uri string, payload string"), f"{tmp}/out")
    assert resolve_revisits(read_archives(spark, f"{tmp}/out")).count() == 0


def test_archives_of_other_programs(spark, tmp_path):
    """Made-up records: packed one by one, with other header names and a payload that is no HTTP answer."""
    one = b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID: <urn:uuid:12>\r\nContent-Type: text/plain\r\nContent-Length: 4\r\n\r\n\r\nab\r\n\r\n"
    two = b"WARC/1.0\r\nWARC-Type: revisit\r\nWARC-Refers-To: <urn:record:5>\r\nContent-Length: 0\r\n\r\n\r\n\r\n"
    (tmp_path / "a.warc.gz").write_bytes(gzip.compress(one) + gzip.compress(two))
    (tmp_path / "b.warc").write_bytes(one)
    got = read_archives(spark, str(tmp_path))
    assert sorted((r.type, r.payload and bytes(r.payload), r.refers_to) for r in got.collect()) == [("resource", b"\r\nab"[:4], None)] * 2 + [("revisit", None, 5)]
    assert resolve_revisits(got).where("payload_bytes IS NULL").count() == 1  # its response is in no file
    (tmp_path / "c.warc").write_bytes(one[:-6])
    with pytest.raises(Exception, match="cut short"):
        read_archives(spark, str(tmp_path)).collect()


def test_pages_of_the_tables(spark, data_dir):
    pages = [(r.page_id, r.url, r.html) for r in jobs.table(spark, f"{data_dir}/odd", "pages").collect()]
    got = jobs.archived_pages(spark, f"{data_dir}/odd").collect()
    assert sorted(((r.page_id, r.record_type, r.payload_bytes, r.payload_digest, r.refers_to) for r in got), key=str) == expected(pages)
